"""Harmonic packing of tokenised documents into training sequences.

A sequence takes a fixed number of pieces of one size class: class ``k`` holds
pieces of up to a ``k``-th of the capacity, and ``k`` of them fill a sequence.
Documents are cut so that pieces come close to the upper end of their class:
first whole sequences, then the largest reciprocal share that fits, and so on.
Each task fills its sequences on its own, in one pass over its documents, and
keeps only the open sequence of each class. At its end the open ones are merged.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

CAPACITY = 2048
#: A rest of a document shorter than this is not cut again.
SHORT = 64
#: Id put after each document.
END_ID = 1
#: Bytes of text tokenised in one go.
CHUNK_BYTES = 4_000_000

#: New words encoded as one text.
WORDS_AT_ONCE = 2000
#: Words whose ids a task remembers.
MOST_WORDS = 1_000_000


def cut(length: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(class, length) of the pieces of a document with ``length`` tokens, in order."""
    pieces = [(1, capacity)] * (length // capacity)
    rest = length % capacity
    while rest > SHORT:
        k = -(-capacity // rest)
        pieces.append((k, capacity // k))
        rest -= capacity // k
    return [*pieces, (capacity // rest, rest)] if rest else pieces


class _Bins:
    """Open sequences of one task, one for each class, as lists of piece numbers."""

    def __init__(self, capacity: int):
        self.capacity, self.open, self.made = capacity, {}, 0

    def add(self, k: int, piece: dict) -> list[dict]:
        """Puts a piece in its class's sequence; returns the pieces of the sequence if that completes it."""
        waiting = self.open.setdefault(k, [])
        waiting.append(piece)
        return self._close(self.open.pop(k)) if len(waiting) == k else []

    def rest(self) -> Iterator[list[dict]]:
        """The pieces that are left, largest first, each in the first sequence with room."""
        left = sorted((p for ps in self.open.values() for p in ps), key=lambda p: -p["length"])
        bins: list[tuple[int, list[dict]]] = []
        for piece in left:
            at = next((i for i, (used, _) in enumerate(bins) if used + piece["length"] <= self.capacity), None)
            if at is None:
                bins.append((piece["length"], [piece]))
            else:
                bins[at] = (bins[at][0] + piece["length"], [*bins[at][1], piece])
        self.open = {}
        for _, pieces in bins:
            yield self._close(pieces)

    def _close(self, pieces: list[dict]) -> list[dict]:
        at = 0
        for piece in pieces:
            piece["sequence_id"], piece["offset"] = self.made, at
            at += piece["length"]
        self.made += 1
        return pieces


class _Words:
    """Ids of texts by a tokenizer that never joins characters across white space: each word is encoded once.

    Holds the ids of at most about ``MOST_WORDS`` words, then starts anew.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        # A mark with an id of its own lets many words be encoded as one text, which is quicker than one by one.
        marks = ((c, self._encode([c])[0]) for c in "|~^*#")
        self.mark, self.mark_id = next(((c, ids[0]) for c, ids in marks if len(ids) == 1), (None, None))
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.starts, self.flat = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remembers the ids of new words."""
        plain = [w for w in words if self.mark not in w] if self.mark else []
        texts = [f" {self.mark} ".join([*plain[k : k + WORDS_AT_ONCE], ""]) for k in range(0, len(plain), WORDS_AT_ONCE)]
        flat = np.concatenate([np.zeros(0, np.uint32), *(np.array(ids, np.uint32) for ids in self._encode(texts))])
        ends = np.flatnonzero(flat == self.mark_id) if self.mark else np.zeros(0, np.int64)
        lengths, flat = np.diff(ends, prepend=-1) - 1, flat[flat != self.mark_id] if self.mark else flat
        rest = [w for w in words if self.mark in w] if self.mark else words
        ids = self._encode(rest)
        lengths = np.concatenate([lengths, np.fromiter(map(len, ids), np.int64, len(ids))])
        self.number.update(zip(chain(plain, rest), range(len(self.number), len(self.number) + len(words))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.flat = np.concatenate([self.flat, flat, np.fromiter(chain.from_iterable(ids), np.uint32)])

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        words = lists.flatten().dictionary_encode()
        known = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.number) > MOST_WORDS:
            self._forget()
        self._learn([w for w in known if w not in self.number])
        at = np.fromiter(map(self.number.__getitem__, known), np.int64, len(known))[words.indices.to_numpy()]
        n = self.starts[at + 1] - self.starts[at]
        upto = np.concatenate([[0], np.cumsum(n)])
        ids = self.flat[np.arange(int(upto[-1])) + np.repeat(self.starts[at] - upto[:-1], n)]
        bounds = upto[lists.offsets.to_numpy() - lists.offsets[0].as_py()].tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield ids[start:end]


_PIECE = {
    "start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long", "sequence_id": "long", "offset": "long",
}


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
    with_ids: bool = False,
) -> DataFrame:
    """The pieces of every document and their places in sequences of at most ``capacity`` tokens.

    Columns: the id, ``start`` and ``length`` of the piece in its document's tokens, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``; with ``with_ids`` also ``ids``. The
    tokenizer file must belong to a tokenizer that drops white space.

    Null and empty texts are documents of one token, the end id. Repeated rows and rows without an id are packed like
    any others. Other columns are ignored. A sequence lies in one task, so its id holds the number of its partition.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        words = _Words(Tokenizer.from_file(tokenizer_file))
        bins, ready, part = _Bins(capacity), [], TaskContext.get().partitionId() << 40

        def emit() -> pa.RecordBatch:
            columns = [pa.array([p["id"] for p in ready], key_type)]
            for c in _PIECE:
                shift = part if c == "sequence_id" else 0
                columns.append(pa.array([p[c] + shift for p in ready], pa.int64()))
            if with_ids:
                columns.append(pa.array([p["ids"] for p in ready], pa.list_(pa.int64())))
            ready.clear()
            return pa.RecordBatch.from_arrays(columns, [id_col, *_PIECE, *["ids"] * with_ids])

        key_type = pa.int64()
        for batch in batches:
            key_type = batch.column(0).type
            keys, texts = batch.column(0).to_pylist(), batch.column(1).fill_null("")
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
            first = 0
            while first < len(texts):
                last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + CHUNK_BYTES, side="right")))
                for key, ids in zip(keys[first:last], words.ids(texts[first:last])):
                    ids, start = np.append(ids, np.uint32(END_ID)), 0
                    for k, length in cut(len(ids), capacity):
                        piece = ids[start : start + length]
                        ready += bins.add(k, {
                            "id": key, "start": start, "length": length, "doc_tokens": len(ids),
                            "ids_crc32": zlib.crc32(piece.astype("<u4").tobytes()), **({"ids": piece} if with_ids else {}),
                        })
                        start += length
                first = last
                yield emit()
        for pieces in bins.rest():
            ready += pieces
        if ready:
            yield emit()

    kind = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"`{id_col}` {kind}", *(f"{c} {t}" for c, t in _PIECE.items()), *["ids array<long>"] * with_ids])
    return docs.select(id_col, text_col).mapInArrow(pack, schema)


def packed_sequences(spark, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens of the word tokenizer in the folder TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
