"""Whole-batch text arithmetic: words, word hashes and shingles of many documents at once.

Texts arrive as Arrow arrays. They are cut into slices of about a megabyte, so memory
stays bounded whatever the length or number of texts in a batch, and every step works on
all bytes or words of a slice with numpy instead of looping over words.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D; A-Z count
as lower case. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stream(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    with np.errstate(over="ignore"):
        return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15))


_BYTE_CODES = stream(256, 1)
_BYTE_CODES[_SPACE] = 0
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_PLACES = stream(1024, 2) | np.uint64(1)
_WORD_PLACES = stream(64, 3) | np.uint64(1)


@dataclass
class Slice:
    """Some consecutive rows of a batch: their bytes, and where each row begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes()


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of at most SLICE_ROWS texts and ``limit`` bytes, or one longer text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, places, data = texts.buffers()
    off = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = min(row + SLICE_ROWS, max(row + 1, int(np.searchsorted(off, off[row] + limit, "right")) - 1))
        yield Slice(row, data[off[row]:off[end]], off[row:end + 1] - off[row])
        row = end


@dataclass
class Words:
    """The words of a slice in order. Word ``i`` covers bytes ``start[i]`` to ``end[i]``;
    row ``r`` owns words ``first[r]`` to ``first[r + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def words(part: Slice) -> Words:
    data, off = part.data, part.offsets
    if not len(data):
        return Words(*(np.zeros(0, np.int64),) * 2, np.zeros(len(off), np.int64))
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[off] = True
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = solid[:-1]
    start = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = solid[1:]
    end = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return Words(start, end, np.searchsorted(start, off))


def hashes(part: Slice, w: Words) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal words in either case."""
    if not len(w.start):
        return np.zeros(0, np.uint64)
    a = w.start[0]
    place = np.arange(a, len(part.data)) - np.repeat(w.start, np.diff(w.start, append=len(part.data)))
    codes = _BYTE_CODES[part.data[a:]]
    far = place >= len(_PLACES)
    if far.any():
        codes = np.where(far, mix(codes + place.astype(np.uint64)) * (codes != 0), codes)
        place = place % len(_PLACES)
    return mix(np.add.reduceat(codes * _PLACES[place], w.start - a) + (w.end - w.start).astype(np.uint64))


def shingles(word_hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the first shingle of each row.

    A row with fewer words has one shingle, its whole sequence; a row without words none.
    """
    count = np.diff(first)
    made = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(made)])
    at = np.repeat(first[:-1] - begin[:-1], made) + np.arange(begin[-1])
    padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total += padded[at + k] * _WORD_PLACES[k]
    for row in np.flatnonzero((count > 0) & (count < width)):
        own = word_hashes[first[row]:first[row + 1]]
        total[begin[row]] = (own * _WORD_PLACES[:len(own)]).sum(dtype=np.uint64)
    return mix(total), begin


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as the signed numbers of Spark's long type."""
    return np.ascontiguousarray(x).view(np.int64)


def lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """One Arrow list per row from flat values and the rows' offsets."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values))
