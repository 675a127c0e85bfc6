"""Personal data and the terms that give it away.

Mail addresses, network addresses, card and phone numbers are found by pattern.
Each distinct value is a protected entity. Words that stand near an entity and
hardly anywhere else reveal it even where the value itself is masked. How much a
term reveals is the pointwise mutual information of term and entity, as a share
of the entity's own information content; both come from counts over the whole
corpus. Terms above a threshold are protected too, wherever they stand: also far
from the entity, and in documents that do not hold it.

All of it is column expressions, joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastbook.llm.staging import staged
from roastbook.llm.words import words

# A possessive quantifier takes what a greedy one would, as nothing that follows could match less. The look-behind skips
# places inside a run where the run's start has failed already, unless the last match ended there.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Tests that every text with a match passes. They need no look at what stands before, so they rule out most texts quickly.
SIGNS = {
    "email": lambda text: text.contains("@"),
    "ip": lambda text: text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
    "card": lambda text: text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}"),
    "phone": lambda text: text.contains("+"),
}
_BYTE = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Characters before and after an entity in which terms are looked for.
NEAR = 80
#: Characters of a block of text.
BLOCK = 2000
TERM = r"\p{L}[\p{L}\p{N}'-]{2,}+"
#: An entity and a term must meet in so many different surroundings: every rare word stands beside some entity once.
LEAST_TOGETHER = 2
#: Matches whose places are summed up one by one; longer lists are put together from such pieces.
PIECE = 256
#: Share of an entity's information that a term may reveal.
MOST_REVEALED = 0.9


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str, wanted: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """(start, end, value) of every wanted match, in code points: the lengths of matches and of what lies between them add up.

    Each step of an aggregation copies what it has gathered, so long lists of matches are gathered in pieces.
    """
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"))
    none = F.array().cast("array<struct<start:long,end:long,value:string>>")

    def placed(start: Column, end: Column, value: Column) -> Column:
        return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"), value.alias("value"))

    def gather(piece: Column) -> Column:
        return F.aggregate(piece, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), lambda seen, p: F.struct(
            (seen["at"] + F.length(p["gap"]) + F.length(p["value"])).alias("at"),
            F.when(wanted(p["value"]), F.concat(seen["spans"], F.array(placed(
                seen["at"] + F.length(p["gap"]), seen["at"] + F.length(p["gap"]) + F.length(p["value"]), p["value"]
            )))).otherwise(seen["spans"]).alias("spans"),
        ))

    def gather_all(parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1)), F.lit(PIECE))
        return F.transform(firsts, lambda first: gather(F.slice(parts, first, F.lit(PIECE))))

    def shifted(pieces: Column) -> Column:
        before = lambda k: F.aggregate(F.slice(pieces, F.lit(1), k), F.lit(0).cast("long"), lambda total, piece: total + piece["at"])
        return F.flatten(F.transform(pieces, lambda piece, k: _with(
            before(k), lambda at: F.transform(piece["spans"], lambda s: placed(s["start"] + at, s["end"] + at, s["value"]))
        )))

    found = _with(_with(F.filter(parts, lambda p: p["value"].isNotNull()), gather_all), shifted)
    return F.when(text.rlike(pattern), found).otherwise(none)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$"),
        "card": (F.length(digits) <= 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _blocks(text: Column) -> Column:
    """``text`` in blocks, so that what stands near a span is read from few characters, not from the start of a long text."""
    firsts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)), F.lit(BLOCK))
    return F.transform(firsts, lambda first: F.substring(text, first, F.lit(BLOCK)))


def _terms_near(blocks: Column, span: Column) -> Column:
    """The words close to a span, in lower case; a word cut by the edge of the surroundings is left out."""
    first = F.greatest(span["start"] - NEAR, F.lit(0))
    block = F.floor(first / BLOCK).cast("int")
    last = F.floor((span["end"] + NEAR) / BLOCK).cast("int")
    text, skipped = F.array_join(F.slice(blocks, block + 1, last - block + 1), ""), block * BLOCK
    before = F.substring(text, (first - skipped + 1).cast("int"), (span["start"] - first).cast("int"))
    after = F.substring(text, (span["end"] - skipped + 1).cast("int"), F.lit(NEAR))
    whole = F.concat(
        F.filter(_matches(before, TERM), lambda s: (s["start"] > 0) | (first == 0)), F.filter(_matches(after, TERM), lambda s: s["end"] < NEAR)
    )
    return F.array_distinct(F.transform(whole, lambda s: F.lower(s["value"])))


def _terms(text: Column) -> Column:
    """The distinct words of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), 0), lambda t: F.lower(t)))


def _term_spans(text: Column, terms: Column, base: Column) -> Column:
    """(kind, start, end) of every place of ``terms`` in a text, but for those inside the spans of ``base``."""
    places = _matches(text, TERM, lambda value: F.array_contains(terms, F.lower(value)))
    apart = F.filter(places, lambda s: ~F.exists(base, lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"])))
    return F.transform(apart, lambda s: F.struct(F.lit("term").alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _text_key(text: Column) -> Column:
    """Equal for texts that differ in letter case and white space only."""
    return F.xxhash64(words(F.lower(text)))


def _revealing(near: DataFrame, docs: DataFrame) -> DataFrame:
    """The terms that reveal more of some entity than allowed."""
    # Copies of one text are one observation, however many there are, in each of the counts.
    entities = near.groupBy("entity").agg(F.count_distinct("text_key").alias("with_entity"))
    # Near copies differ in a few words, but hardly in what surrounds the entity.
    pairs = near.groupBy("entity", "term").agg(F.count_distinct("text_key").alias("together"), F.count_distinct("surroundings").alias("surroundings"))
    pairs = staged(pairs.filter(F.least("together", "surroundings") >= LEAST_TOGETHER).drop("surroundings"), "pairs")
    if pairs.isEmpty():
        return pairs.select("term")
    firsts = staged(docs.groupBy("text_key").agg(F.min("row").alias("first"), F.count("*").alias("copies")), "texts")
    copies = docs.select("row", "text_key").join(firsts.filter("copies > 1"), "text_key").filter("row <> first").select("row")
    # With one row for each text, rows can be counted where they lie: a task passes on each of its terms once, not once for each text.
    counts = docs.select("row", _terms(F.col("text")).alias("terms")).join(staged(copies, "copies"), "row", "left_anti").select(
        F.explode("terms").alias("term")
    ).groupBy("term").agg(F.count("*").alias("with_term"))
    texts = float(firsts.count())
    content = F.log(F.lit(texts) / F.col("with_entity"))
    information = F.log(F.lit(texts) * F.col("together") / (F.col("with_entity") * F.col("with_term")))
    return pairs.join(entities, "entity").join(counts, "term").filter((content > 0) & (information >= MOST_REVEALED * content)).select("term").distinct()


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of every row: all personal data and revealing terms as (kind, start, end), in code points.

    Spans are ordered by kind (email, ip, card, phone, term) and then by start. Null and empty texts have none. Repeated
    rows are documents of their own with equal spans; texts that are alike count once as evidence for a term. Null ids stay null. Other
    columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    none = F.array().cast("array<struct<start:long,end:long,value:string>>")
    found = docs.withColumns({
        kind: F.when(SIGNS[kind](F.col("text")), _matches(F.col("text"), pattern)).otherwise(none) for kind, pattern in PATTERNS.items()
    })
    labelled = lambda kind: F.transform(
        F.filter(kind, lambda s: _valid(kind, s["value"])),
        lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")),
    )
    found = found.withColumn("base", F.concat(*map(labelled, PATTERNS)))
    near = _with(_blocks(F.col("text")), lambda blocks: F.transform(
        "base", lambda s: F.struct(F.lower(s["value"]).alias("entity"), _terms_near(blocks, s).alias("terms"))
    ))
    found = staged(
        found.select("id", "text", "base", F.when(F.size("base") > 0, near).alias("near"), _text_key(F.col("text")).alias("text_key"))
        .withColumn("row", F.monotonically_increasing_id()),
        "private-data",
    )
    near = found.filter("near is not null").select("text_key", F.inline("near")).select(
        "text_key", "entity", F.xxhash64("terms").alias("surroundings"), F.explode("terms").alias("term")
    )
    # Staged tables have a known size, so small ones are broadcast and the texts are not shuffled.
    revealing = staged(_revealing(near, found), "revealing")
    terms = found.select("row", F.explode(_terms(F.col("text"))).alias("term")).join(revealing, "term", "left_semi")
    terms = staged(terms.groupBy("row").agg(F.collect_list("term").alias("terms")), "terms")
    none = F.array().cast("array<struct<kind:string,start:long,end:long>>")
    base = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    places = F.when(F.col("terms").isNotNull(), _term_spans(F.col("text"), F.col("terms"), F.col("base"))).otherwise(none)
    return found.select("row", "id", "text", "base").join(terms, "row", "left").select(F.col("id").alias(id_col), F.concat(base, places).alias("spans"))


def mask(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans, the first one."""
    done = F.aggregate(
        F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))),
        F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")),
        lambda seen, s: F.when(s["start"] < seen["at"], F.struct(F.greatest(seen["at"], s["end"]).alias("at"), seen["out"].alias("out"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(
                seen["out"], F.substring(text, (seen["at"] + 1).cast("int"), (s["start"] - seen["at"]).cast("int")), F.lit("["), s["kind"], F.lit("]")
            ).alias("out"))
        ),
    )
    return F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))


def document_private_data(spark, data_dir: str) -> DataFrame:
    """The personal data of every document: counts and digest of what the patterns find, and all spans."""
    found = find_private_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(list(PATTERNS)))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
