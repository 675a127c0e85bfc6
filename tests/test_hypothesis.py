"""Randomised properties of cell parsing and key rounding. Inputs are generated, not real data."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roastbook.functions.cells import NUMBER_PATTERN, number

CELL_TEXT = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(-10**6, 10**6).map(str),
    st.sampled_from(["", " ", "#N/A", "#DIV/0!", "#REF!", " n.a. ", "1,5", "1e3", " 2.50 ", ".5", "5.", "-0",
                     "+7", "1d", "0x10", "Infinity", "NaN"]),
    st.text(max_size=6),
)


def expected(text):
    t = text.strip(" ")
    if not re.fullmatch(NUMBER_PATTERN, t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


@settings(max_examples=15, deadline=None)
@given(st.lists(CELL_TEXT, min_size=1, max_size=20))
def test_cell_numbers_match_a_plain_parser(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = {r["i"]: r["n"] for r in df.select("i", number(F.col("value")).alias("n")).collect()}
    for i, t in enumerate(texts):
        e = expected(t)
        assert (got[i] is None and e is None) or got[i] == e, (t, got[i], e)
