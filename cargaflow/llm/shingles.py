"""Hashes of words and of word shingles for many texts at once, in numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Random 64-bit values: one for each byte, then an odd factor and one factor for each word of a shingle.
RANDOM = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 300, dtype=np.uint64)
BYTES, FACTOR, PLACES = RANDOM[:256].copy(), int(RANDOM[256]) | 1, RANDOM[257:] | np.uint64(1)
#: A-Z become a-z; other bytes stay.
BYTES[65:91] = BYTES[97:123]
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
#: ASCII bytes that are neither letters nor digits, to find words beside punctuation.
NO_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@lru_cache(maxsize=2)
def powers(factor: int, n: int) -> np.ndarray:
    steps = np.full(n, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads each value over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * PLACES[30]
    return h ^ (h >> np.uint64(29))


def word_hashes(texts: pa.Array, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, and where each text's words begin and end among them.

    Words are runs of bytes other than those that ``between`` marks, ASCII white space by default, with A-Z in
    lower case. A null text has none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64, texts.offset + len(texts) + 1)[texts.offset :]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, bool)  # a word ends with its text
    edge[bounds] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.r_[True, ~inside[:-1]]))
    stops = np.flatnonzero(inside & (edge[1:] | np.r_[~inside[1:], True])) + 1
    size = 1 << int(len(data)).bit_length()
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * powers(FACTOR, size)[: len(data)], out=total[1:])
    hashes = (total[stops] - total[starts]) * powers(pow(FACTOR, -1, 1 << 64), size)[starts]
    return mixed(hashes), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``words`` words as sorted 62-bit hashes.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    hashes, bounds = word_hashes(texts)
    joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        joined += hashes[k : k + len(joined)] * PLACES[k]
    joined = mixed(joined) >> np.uint64(2)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(joined[a : b - words + 1]))
        else:
            short = (hashes[a:b] * PLACES[words : words + b - a]).sum(keepdims=True, dtype=np.uint64)
            sets.append(mixed(short)[: b - a] >> np.uint64(2))
    return sets
