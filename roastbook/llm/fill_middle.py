"""Fill-in-the-middle documents: a text cut in three, with the middle moved to the end.

A text is cut between units, a unit being a run of ASCII letters or any other single character. Units are found eight
bytes at a time: the UTF-8 bytes are viewed as 64-bit words, arithmetic on whole words marks each byte that ends a unit,
and the marks of a word are counted with one instruction. The end of the k-th unit is then a search in the running
counts, and a selection inside the word found. No text is decoded or split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text handled in one go; a longer text is handled alone.
CHUNK_BYTES = 16_000_000

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_SEVEN, _ONE, _EIGHT, _TOP = np.uint64(7), np.uint64(1), np.uint64(8), np.uint64(56)


def _every_byte(value: int) -> np.uint64:
    return np.uint64(value) * _ONES


class UnitIndex:
    """Where the units of several texts end, given their bytes one after the other and the offsets between them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        padded = np.zeros(-(-len(data) // 8) * 8 + 8, np.uint8)
        padded[: len(data)] = data
        words = padded.view("<u8")
        folded = (words | _every_byte(0x20)) & _every_byte(0x7F)
        letters = (folded + _every_byte(0x80 - ord("a"))) & ~(folded + _every_byte(0x7F - ord("z"))) & ~words & _HIGH
        inside = words & ~(words << _ONE) & _HIGH  # bytes 10xxxxxx continue a character
        self.first = ~inside & _HIGH
        self.ends = ~self._next(inside) & ~(letters & self._next(letters)) & _HIGH
        last = offsets[1:][np.diff(offsets) > 0] - 1  # a text's last byte ends a unit, whatever follows
        np.bitwise_or.at(self.ends, last // 8, np.uint64(0x80) << (_EIGHT * (last % 8).astype(np.uint64)))
        self.ends_before = self._running(self.ends)
        self.first_before = self._running(self.first)

    @staticmethod
    def _next(marks: np.ndarray) -> np.ndarray:
        """Each byte's mark replaced by that of the byte after it."""
        after = marks >> _EIGHT
        after[:-1] |= marks[1:] << _TOP
        return after

    @staticmethod
    def _running(marks: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    @staticmethod
    def _rank(marks: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Marks on the bytes before each position."""
        below = (_ONE << (_EIGHT * (at % 8).astype(np.uint64))) - _ONE
        return before[at // 8] + np.bitwise_count(marks[at // 8] & below)

    def units(self, at: np.ndarray) -> np.ndarray:
        """Units that end before each position."""
        return self._rank(self.ends, self.ends_before, at)

    def characters(self, at: np.ndarray) -> np.ndarray:
        """Characters that start before each position."""
        return self._rank(self.first, self.first_before, at)

    def after_unit(self, k: np.ndarray) -> np.ndarray:
        """The position just after the k-th unit of all texts, k from 1."""
        word = np.searchsorted(self.ends_before, k, side="left") - 1
        rank = (k - self.ends_before[word]).astype(np.uint64)
        upto = (self.ends[word] >> _SEVEN) * _ONES  # byte j: marks on the bytes 0 to j
        reached = ((upto | _HIGH) - rank * _ONES) & _HIGH
        return word * 8 + 8 - np.bitwise_count(reached).astype(np.int64) + 1


def _split(texts: pa.Array, first: np.ndarray, second: np.ndarray, forms: list[int]) -> tuple[list, ...]:
    """Output texts, unit counts and the characters of prefix and middle.

    ``first`` and ``second`` are large random numbers that pick the cuts; a form is 0 (plain), 1 (suffix first) or 2.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    index = UnitIndex(data, offsets)
    before = index.units(offsets[:-1])
    n = index.units(offsets[1:]) - before
    cuts = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    a, b = (np.where(k > 0, index.after_unit(np.maximum(before + k, 1)), offsets[:-1]) for k in cuts)
    chars = [index.characters(p) for p in (offsets[:-1], a, b)]
    view, outputs = memoryview(data), []
    p_mark, s_mark, m_mark = (m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
    for form, start, x, y, end in zip(forms, offsets[:-1], a, b, offsets[1:]):
        if form == 0:
            outputs.append(bytes(view[start:end]))
        elif form == 1:
            outputs.append(b"".join((s_mark, view[y:end], p_mark, view[start:x], m_mark, view[x:y])))
        else:
            outputs.append(b"".join((p_mark, view[start:x], s_mark, view[y:end], m_mark, view[x:y])))
    plain = np.array(forms) == 0
    return outputs, n, pa.array(chars[1] - chars[0], mask=plain), pa.array(chars[2] - chars[1], mask=plain)


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, percent: int = 90, suffix_first: int = 20,
) -> DataFrame:
    """Every document with its middle moved to the end, for ``percent`` of them; the others stay plain.

    Columns: the id, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` (characters, null if plain) and ``output``.
    Form ``psm`` is prefix, suffix, middle, each behind its mark; ``spm``, taken by ``suffix_first`` percent of the
    documents, puts the suffix first. Cuts and forms follow from a hash of ``seed`` and the id alone, so reruns agree and
    another seed gives other cuts. Texts that hold a mark stay plain, as they couldn't be restored.

    Null texts count as empty and are plain. Repeated rows get the same cuts; rows without an id are cut as if theirs were
    the empty text. Other columns are ignored, whatever their names.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *numbers)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64))
            first = 0
            while first < len(batch):
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, side="right")))
                part = batch.slice(first, last - first)
                texts = part.column(1).cast(pa.large_string())
                h1, h2, h3, h4 = (c.to_numpy() for c in part.columns[2:])
                marked = [pc.match_substring(texts, m).to_numpy(zero_copy_only=False) for m in (PREFIX, SUFFIX, MIDDLE)]
                empty = pc.binary_length(texts).to_numpy(zero_copy_only=False) == 0
                plain = np.any(marked, axis=0) | empty | (h3 % 100 >= percent)
                forms = np.where(plain, 0, np.where(h4 % 100 < suffix_first, 1, 2))
                outputs, n, prefix, middle = _split(texts, h1, h2, forms.tolist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n), pa.array(["plain", "spm", "psm"]).take(pa.array(forms)), prefix, middle,
                     pa.array(outputs, pa.binary()).cast(pa.string())],
                    [id_col, "n", "form", "prefix_chars", "middle_chars", "output"],
                )
                first = last

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(cut, schema)


def restored_text(form: Column, output: Column) -> Column:
    """The text that :func:`fill_in_middle` gave ``output`` for."""
    one, two = F.when(form == "spm", SUFFIX).otherwise(PREFIX), F.when(form == "spm", PREFIX).otherwise(SUFFIX)
    head = F.split_part(F.split_part(output, one, F.lit(2)), two, F.lit(1))
    after = F.split_part(F.split_part(output, two, F.lit(2)), F.lit(MIDDLE), F.lit(1))
    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    pieces = F.when(form == "spm", F.concat(after, middle, head)).otherwise(F.concat(head, middle, after))
    return F.when(form == "plain", output).otherwise(pieces)


def fill_in_middle_documents(spark, data_dir: str) -> DataFrame:
    """Every document in fill-in-the-middle form, as digests of its output and of the text restored from it."""
    rows = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def sha256(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", sha256(F.col("output")).alias("output_sha256"),
        sha256(restored_text(F.col("form"), F.col("output"))).alias("restored_sha256"),
    )
