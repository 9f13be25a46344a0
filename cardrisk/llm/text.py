"""Words of many texts as NumPy arrays, for functions that Spark runs on Arrow batches.

A batch is handled in slices of a few megabytes of text, so that memory follows
the longest single text and not the size of a partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 2 << 20
CACHED_WORDS = 300_000

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, texts) for runs of texts of ``limit`` bytes; NULL reads as empty.

    A longer text is a run of its own.
    """
    start, size, run = 0, 0, []
    for i, value in enumerate(texts.cast(pa.large_binary())):
        data = value.as_py() or b""
        if run and size + len(data) > limit:
            yield start, run
            start, size, run = i, 0, []
        run.append(data)
        size += len(data)
    if run:
        yield start, run


class WordIds(dict):
    """64-bit ids of words, each hashed once while the word stays cached."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def word_ids(texts: list[bytes], ids: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all words in order, word count of each text); words end at ASCII white space."""
    words = [text.split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.fromiter(map(ids.__getitem__, chain.from_iterable(words)), np.uint64, int(counts.sum()))
    return flat, counts


def joined_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of neighbouring hashes; the order matters."""
    out = left * _SPREAD
    out += right
    out ^= out >> np.uint64(32)
    out *= _MIX
    out ^= out >> np.uint64(29)
    return out


def run_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive ids, built from runs of doubling length."""
    total = len(ids) - length + 1
    if total <= 0:
        return np.empty(0, np.uint64)
    out, covered, power, width = None, 0, ids, 1
    while True:
        if length & width:
            if out is None:
                out = power
            else:
                n = len(ids) - covered - width + 1
                out = joined_hash(out[:n], power[covered : covered + n])
            covered += width
        if covered == length:
            return out[:total]
        power = joined_hash(power[: len(power) - width], power[width:])
        width *= 2


def first_positions(counts: np.ndarray) -> np.ndarray:
    """Where each text's words begin, with the total at the end."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def arrow_lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Arrow lists of ``counts`` consecutive values each."""
    return pa.ListArray.from_arrays(pa.array(first_positions(counts), pa.int32()), pa.array(values, kind))
