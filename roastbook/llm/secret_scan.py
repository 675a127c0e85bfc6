"""Secret scans over a trigram inverted index.

Each rule is a regular expression. Its literal parts give a Boolean query over
trigrams that every match must contain. The index lists, for each trigram that
some query asks for, the documents that hold it; intersecting those lists leaves
the few documents in which a rule can match at all, and only they are verified
with the expression. A rule without a mandatory trigram is run over every text.
"""

from __future__ import annotations

import re
import re._parser as sre
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds a secret; the match counts if its part ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))

    def spans(self, text: str, pattern: re.Pattern | None = None) -> list[tuple[int, int]]:
        """(start, end) of the leftmost non-overlapping matches that are long enough."""
        found = (pattern or self.compiled()).finditer(text)
        return [m.span() for m in found if m.end(self.group) - m.start(self.group) >= self.least]


#: Assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=8, group=2, any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]+", least=32),
)
#: Formats that issuers publish so that leaked keys can be found.
ISSUED_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
    # Only at the start of a run of token characters, so that no run is read more than once.
    Rule("signed_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=40),
)
RULES = BASE_RULES + ISSUED_RULES

#: A character class of up to so many letters counts as alternatives.
FEW = 8

#: A query is True (any text), a trigram, or ("and" | "or", queries).
Query = bool | str | tuple[str, tuple]


def _join(how: str, parts: list[Query]) -> Query:
    parts = list(dict.fromkeys(p for p in parts if how == "or" or p is not True))
    if True in parts:
        return True
    return parts[0] if len(parts) == 1 else (how, tuple(parts)) if parts else True


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that every text matched by ``pattern`` holds; True if there are none.

    Follows the parsed expression: literals in a row make strings, branches and
    optional parts make alternatives. A part of any other kind ends a string.
    """

    def strings(tree) -> list[list[str]]:
        """The alternatives of a sequence, each as the literal runs it holds."""
        ways: list[list[str]] = [[""]]
        for op, arg in tree:
            name = str(op)
            if name == "LITERAL":
                more = [[chr(arg).lower()]]
            elif name == "IN" and len(arg) <= FEW and all(str(kind) == "LITERAL" for kind, _ in arg):
                more = [[chr(c).lower()] for _, c in arg]
            elif name == "SUBPATTERN":
                more = strings(arg[-1])
            elif name == "BRANCH":
                more = [way for branch in arg[1] for way in strings(branch)]
            elif name == "MAX_REPEAT" and arg[:2] == (0, 1):
                more = [[""], *strings(arg[2])]
            elif name == "MAX_REPEAT" and arg[0] > 0:
                more = [[*way, ""] if len(way) > 1 else [way[0], ""] for way in strings(arg[2])]
            else:
                more = [["", ""]]
            # Runs that meet are joined: the last of the left way and the first of the right one.
            ways = [[*left[:-1], left[-1] + right[0], *right[1:]] for left in ways for right in more]
        return ways

    def all_of(way: list[str]) -> Query:
        return _join("and", [run[i : i + 3] for run in way for i in range(len(run) - 2)])

    return _join("or", [all_of(way) for way in strings(sre.parse(pattern))])


def _trigrams(query: Query) -> set[str]:
    if isinstance(query, tuple):
        return set().union(*map(_trigrams, query[1]))
    return {query} if isinstance(query, str) else set()


def trigram_index(docs: DataFrame, trigrams: set[str], id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Postings (trigram, id): the documents whose lower-case text holds each of ``trigrams``."""
    wanted = sorted(trigrams)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                low = (text or "").lower()
                here = [t for t in wanted if t in low]
                found += here
                ids += [key] * len(here)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(ids, pa.int64())], ["trigram", "id"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(post, "trigram string, id long")


def _candidates(postings: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """(id, kinds): documents whose postings satisfy the query of a rule."""

    def holds(query: Query) -> Column:
        if isinstance(query, str):
            return F.max(F.col("trigram") == query)
        return reduce(Column.__and__ if query[0] == "and" else Column.__or__, map(holds, query[1]))

    kinds = F.array_compact(F.array(*(F.when(holds(q), F.lit(kind)) for kind, q in queries.items())))
    return postings.groupBy("id").agg(kinds.alias("kinds")).filter(F.size("kinds") > 0)


def scan_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text",
    redact: Callable[[str], str] | None = None,
) -> DataFrame:
    """``docs`` with ``secrets``: every match as (kind, start, end), in code points, by start and then by rule.

    With ``redact``, the text is replaced too: each secret by what ``redact`` gives for its kind, overlapping ones by
    one replacement. A null text has no secrets and stays null. Rows that share an id are scanned for the rules of
    either, which changes no result. Rows without an id are scanned with every rule. Columns named ``secrets`` or
    ``kinds`` in ``docs`` are replaced.
    """
    docs = docs.drop("secrets", "kinds")
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query is not True}
    if indexed:
        postings = trigram_index(docs, _trigrams(("or", tuple(indexed.values()))), id_col, text_col)
        found = _candidates(postings.filter("id is not null"), indexed).withColumnRenamed("id", "_candidate")
        docs = docs.join(found, F.col(id_col) == F.col("_candidate"), "left").drop("_candidate")
    else:
        docs = docs.withColumn("kinds", F.lit(None).cast("array<string>"))
    docs = docs.withColumn("kinds", F.when(F.col(id_col).isNull(), F.array(*map(F.lit, indexed))).otherwise(F.col("kinds")))
    columns = [c for c in docs.columns if c != "kinds"]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = [(k, rule, rule.compiled()) for k, rule in enumerate(rules) if rule.kind not in indexed]
        some = {rule.kind: (k, rule, rule.compiled()) for k, rule in enumerate(rules) if rule.kind in indexed}
        for batch in batches:
            texts, secrets = batch.column(text_col).to_pylist(), []
            for row, kinds in enumerate(batch.column("kinds").to_pylist()):
                text = texts[row] or ""
                found = sorted(
                    (start, k, end, rule.kind)
                    for k, rule, pattern in (*full, *(some[kind] for kind in kinds or ()))
                    for start, end in rule.spans(text, pattern)
                )
                secrets.append([{"kind": kind, "start": start, "end": end} for start, _, end, kind in found])
                if redact and found:
                    pieces, at = [], 0
                    for start, _, end, kind in found:
                        if start >= at:
                            pieces += [text[at:start], redact(kind)]
                        at = max(at, end)
                    texts[row] = "".join(pieces) + text[at:]
            arrays = [pa.array(texts, pa.string()) if c == text_col else batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(secrets, pa.list_(span))], [*columns, "secrets"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "kinds")
    return docs.mapInArrow(verify, f"{schema}, secrets array<struct<kind:string,start:bigint,end:bigint>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark, data_dir: str) -> DataFrame:
    """The secrets of every document: counts and digest of the base rules' spans, and all spans."""
    found = scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin([rule.kind for rule in BASE_RULES]))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(rule.kind) for rule in BASE_RULES), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    )
