"""Hashed word shingles of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_draw = np.random.default_rng(20)
#: One random number for each byte value; A-Z have those of a-z.
BYTE_CODES = _draw.integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_CODES[65:91] = BYTE_CODES[97:123]
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
SLICE_BYTES = 2_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in ``data``, where a new text begins at each of ``starts``, and each word's place."""
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = starts[starts < len(data)]
    begins[firsts] = inside[firsts]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.empty(0, np.uint64), at
    room = 1 << int(len(data)).bit_length()
    coded = BYTE_CODES[data] * _powers(int(BASE), room)[:len(data)]
    coded[~inside] = 0
    return mixed(np.add.reduceat(coded, at) * _powers(int(BASE_INVERSE), room)[at]), at


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes in ascending order.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. A text with fewer words than
    ``width`` has all its words as one shingle; one without words, or null, has none.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + SLICE_BYTES, "right")))
        yield from _slice_sets(texts[start:stop], width)
        start = stop


def _slice_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    base = bounds[0]
    data = np.frombuffer(data, np.uint8)[base:bounds[-1]] if data else np.empty(0, np.uint8)
    words, at = _word_hashes(data, bounds[:-1] - base)
    first = np.searchsorted(at, bounds - base)
    rows = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rows = (rows + words[k:k + len(rows)]) * BASE
    rows = mixed(rows)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a < width:
            few = np.zeros(min(1, b - a), np.uint64)
            for w in words[a:b]:
                few = (few + w) * BASE
            yield mixed(few + np.uint64(b - a))
        else:
            one = np.sort(rows[a:b - width + 1])
            keep = np.ones(len(one), bool)
            np.not_equal(one[1:], one[:-1], out=keep[1:])
            yield one[keep]
