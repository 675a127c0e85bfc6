"""Fill-in-the-middle texts against a version that splits each text into units. All rows are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from roastbook.llm import fill_middle
from roastbook.llm.fill_middle import UnitIndex, fill_in_middle, fill_in_middle_documents, restored_text

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = UNIT.findall(text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, n)))
    if h[3] % 100 < 20:
        return doc_id, n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


ROWS = [
    (k, text, "clash", "clash")
    for k, text in enumerate(
        ["a", "ab", "abcdefgh", "abcdefghi jklm", "@[`{AZaz", "Grüße, 東京!\U0001f600x", "é" * 9, " ", "\n\n", "has a <M> in it", "<P", "x<S", "P><",
         "word " * 3000, "ab1" * 5000, "\x00z\x7f", "ſK", None, "", "ending in letters", "letters at the start"] * 12
    )
] + [(None, "no id here", None, None), (5, "repeated row", None, None), (5, "repeated row", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, n string, output string").repartition(3)


@pytest.mark.parametrize("chunk", [50, 16_000_000])
def test_equals_splitting_into_units(docs, monkeypatch, chunk):
    monkeypatch.setattr(fill_middle, "CHUNK_BYTES", chunk)
    got = sorted(map(tuple, fill_in_middle(docs).collect()), key=repr)
    assert got == sorted((expected(i, t) for i, t, *_ in ROWS), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_texts_are_restored(docs):
    back = fill_in_middle(docs).select("doc_id", restored_text(F.col("form"), F.col("output")).alias("text"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(((i, t or "") for i, t, *_ in ROWS), key=repr)


def test_end_of_every_unit_is_found():
    texts = ["one, two", "", "Three", "é-", "f" * 40]
    data = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, data)])
    index = UnitIndex(np.frombuffer(b"".join(data), np.uint8), offsets)
    ends, at = [], 0
    for text in texts:
        for unit in UNIT.findall(text):
            at += len(unit.encode())
            ends.append(at)
    assert index.after_unit(np.arange(1, len(ends) + 1)).tolist() == ends


def test_digests_and_empty_table(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    got = {r.doc_id: r for r in fill_in_middle_documents(spark, f"{tmp_path}/some").filter("doc_id is not null and doc_id != 5").collect()}
    for doc_id, text, *_ in ROWS[:30]:
        if doc_id != 5:
            assert got[doc_id].output_sha256 == hashlib.sha256(expected(doc_id, text)[5].encode()).hexdigest()
            assert got[doc_id].restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert fill_in_middle_documents(spark, f"{tmp_path}/none").count() == 0
