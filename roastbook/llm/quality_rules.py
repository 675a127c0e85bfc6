"""Line-first cleaning of documents.

Does a line read as prose, or as a menu, a banner, a notice, or noise? Lines that
fail are removed. Prose may be wrapped, so a sentence may end on any line of a
paragraph; all else is judged line by line. A document that loses too large
a part of its words is rejected, as is one with too few words or too many
repeated ones. All of it is column expressions on the row, so nothing is
shuffled and a document's cost follows its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastbook.llm.words import SPACES, n_words, words

SYMBOLS = "#*$%&|<>"
#: Notices that pages and repositories add to a text, in lower case.
NOTICES = (
    r"all rights reserved|licensed under|released under|copyright ©|\(c\) \d{4}|terms of (use|service)|privacy policy"
    r"|cookie policy|we use cookies|accept cookies|enable javascript|subscribe to our newsletter|sign up|log ?in to continue"
)
#: The end of a sentence, anywhere in a line, with closing quotes or brackets. Marks of other scripts need no space after them.
SENTENCE_END = r"[.!?…:;][\"'”’»)\]]*([\x20\x09-\x0D]|$)|[。！？｡．：；।॥۔؟؛։።፧፨។៕။།]"
#: A line break before a line without words. What it parts are paragraphs, each with the empty line before it.
PARAGRAPH_GAP = r"\n(?=[\x20\x09\x0B-\x0D]*+(?:\n|\z))"
#: Short entries between separators from the start of a line on, as in a menu or a table row.
NAVIGATION = r"^(?:[^|›»•·]{0,40}[|›»•·]){3}"
#: Words in a row that end in several symbols.
NOISE = r"(?:[#*$%&|<>]{2,}[\x20\x09-\x0D]+[^\x20\x09-\x0D#*$%&|<>]+){4}"
LEAST_WORDS = 50
#: A document is rejected when more than this share of its words stands in removed lines.
MOST_LOST = 0.5
#: Bits of a packed value that hold a word's place in its text.
PLACE_BITS = 26


def _line_fails(line: Column) -> Column:
    """True for a line that is not prose, whatever stands around it."""
    shouting = (F.length(line) >= 20) & (F.upper(line) == line) & (F.lower(line) != line)
    notice = (F.length(line) <= 200) & F.lower(line).rlike(NOTICES)
    return line.rlike(NAVIGATION) | line.rlike(NOISE) | shouting | notice


def _prose(text: Column) -> Column:
    """The lines that pass, in order. Long lines also fail if no sentence ends in what passes of their paragraph."""
    passing = F.transform(F.split(text, PARAGRAPH_GAP), lambda p: F.filter(F.split(p, "\n"), lambda line: ~_line_fails(line)))
    return F.flatten(F.transform(
        passing,
        lambda lines: F.when(F.exists(lines, lambda line: line.rlike(SENTENCE_END)), lines).otherwise(F.filter(lines, lambda line: F.length(line) < 60)),
    ))


def _repeated_words(found: Column, places: Column) -> Column:
    """Number of words that lie in a three-word window that the text holds twice or more.

    ``places`` are sorted values of window hash and place, so equal windows are neighbours.
    """
    place = lambda p: p.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    same = lambda p, q: (F.shiftright(p, PLACE_BITS) == F.shiftright(q, PLACE_BITS)) & (
        F.slice(found, place(p) + 1, 3) == F.slice(found, place(q) + 1, 3)
    )
    pairs = F.transform(
        places,
        lambda p, k: F.when(same(F.get(places, k - 1), p), F.array(place(F.get(places, k - 1)), place(p))),
    )
    repeated = F.sort_array(F.flatten(F.array_compact(pairs)))
    return F.aggregate(
        repeated,
        F.struct(F.lit(0).alias("covered"), F.lit(-3).alias("last")),
        lambda seen, at: F.struct((seen["covered"] + F.least(F.lit(3), at - seen["last"])).alias("covered"), at.alias("last")),
        lambda seen: seen["covered"].cast("long"),
    )


def quality_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with word and line counts, the cleaned text and the verdict in new columns.

    Added: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer
    than 50 words, or more than half of them in repeated three-word windows), ``clean_text`` (the lines that pass, in
    order), ``lost_words`` (words in removed lines) and ``kept``. Columns of these names in ``docs`` are replaced.

    A null text counts as empty: it has no words and is rejected. Rows are judged one by one, so repeated rows get
    the same verdict.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumn("_words", words(text)).withColumn("_lines", F.split(text, "\n"))
    windows = F.transform(
        F.col("_words"),
        lambda w, k: F.shiftleft(F.xxhash64(w, F.get("_words", k + 1), F.get("_words", k + 2)), PLACE_BITS).bitwiseOR(k.cast("long")),
    )
    found = found.withColumn("_places", F.sort_array(F.slice(windows, 1, F.greatest(F.size("_words") - 2, F.lit(0)))))
    found = found.withColumn("_prose", _prose(text))
    with_word = F.filter("_lines", lambda line: F.translate(line, SPACES, "") != "")
    found = found.withColumn("_with_word", with_word).withColumn("clean_text", F.array_join("_prose", "\n"))
    found = found.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_with_word") - F.size(F.array_distinct("_with_word"))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_words"), F.col("_places")),
    })
    all_pass = F.size("_prose") == F.size("_lines")
    found = found.withColumn("lost_words", F.when(all_pass, F.lit(0)).otherwise(F.col("n_words") - n_words(F.col("clean_text"))))
    found = found.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    kept = ~F.col("base_failed") & (F.col("lost_words") <= MOST_LOST * F.col("n_words"))
    # The row number keeps a filter on the verdict above these columns; moved below, it would split the text anew for each word.
    kept = kept & (F.monotonically_increasing_id() >= 0)
    return found.withColumn("kept", kept).drop("_words", "_lines", "_places", "_prose", "_with_word")


def document_quality(spark, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words"
    )
