"""Word shingles of whole texts as sorted arrays of 64-bit hashes, a column batch at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed in one go; bounds the memory of a batch of long texts.
CHUNK_BYTES = 4 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LETTERS = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]
_BASE = np.uint64(0xD1342543DE82EF95)
_PLACES = np.random.Generator(np.random.PCG64(12)).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts ``data[bounds[i]:bounds[i + 1]]``, and the words in each text.

    Words are maximal runs without ASCII white space; A-Z count as a-z.
    """
    in_word = ~_SPACE[data]
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[firsts] = in_word[firsts]
    words_before = np.concatenate([[0], np.cumsum(begins)])
    counts = np.diff(words_before[bounds])
    letters = data[in_word]
    if not len(letters):
        return np.zeros(0, np.uint64), counts
    starts = np.flatnonzero(begins[in_word])
    lengths = np.diff(np.append(starts, len(letters)))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _BASE))
    return _mixed(np.add.reduceat(_LETTERS[letters] * powers[place], starts)), counts


def _sets(data: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    words, counts = _word_hashes(data, bounds)
    windows = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        windows += words[k : k + len(windows)] * _PLACES[k]
    windows = _mixed(windows)
    at = 0
    for n in counts.tolist():
        if n >= size:
            found = np.sort(windows[at : at + n - size + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        elif n:
            yield _mixed((words[at : at + n] * _PLACES[:n]).sum(keepdims=True) + _PLACES[32 + n])
        else:
            yield np.zeros(0, np.uint64)
        at += n


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text, its distinct ``size``-word shingles as a sorted array of hashes.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words, or null, has none.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, values = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, side="right")) - 1)
        yield from _sets(data[ends[first] : ends[last]], ends[first : last + 1] - ends[first], size)
        first = last
