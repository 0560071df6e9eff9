"""Document fingerprints that stay alike when a part of the text changes.

A rolling hash over the last few bytes decides where chunks end, so boundaries move with the text. Each chunk
gives one letter of the signature. Chunks have about the block size, chosen for some 32 to 64 letters, and a
second signature is made at twice that size, so texts of somewhat different lengths compare.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from cargaflow.llm.shingles import BYTES, FACTOR, mixed, powers
from cargaflow.session import ship_package

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Letters in a signature, at most, unless the text is cut into more chunks at every size.
LETTERS_WANTED = 64
#: Bytes that the rolling hash sees.
SEEN = 7
#: Letters in a row that two signatures must share to count as alike at all.
SHARED_RUN = 4


def fingerprint(text: str | None) -> str:
    """``block size:signature:signature at twice the size``; a null or empty text has empty signatures."""
    data = (text or "").encode()
    n = len(data)
    size = 1 << int(n).bit_length()
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTES[np.frombuffer(data, np.uint8)] * powers(FACTOR, size)[:n], out=total[1:])
    begins = np.maximum(np.arange(n) + 1 - SEEN, 0)
    rolling = mixed((total[1:] - total[begins]) * powers(pow(FACTOR, -1, 1 << 64), size)[begins])
    block = 1
    while n > block * LETTERS_WANTED:
        block *= 2
    ends = np.flatnonzero(rolling % np.uint64(block) == 0)
    while len(ends) < LETTERS_WANTED // 2 and block > 1:
        block //= 2
        ends = np.flatnonzero(rolling % np.uint64(block) == 0)
    wider = ends[rolling[ends] % np.uint64(2 * block) == 0]
    return f"{block}:{signature(data, ends)}:{signature(data, wider)}"


def signature(data: bytes, ends: np.ndarray) -> str:
    cuts = [0, *(ends + 1).tolist()]
    if cuts[-1] < len(data):
        cuts.append(len(data))
    return "".join([LETTERS[zlib.crc32(data[a:b]) & 63] for a, b in zip(cuts, cuts[1:])])


def likeness(one: str, other: str) -> float:
    """From 0 (nothing in common, or block sizes too far apart) to 1 (equal fingerprints)."""
    if one == other:
        return 1.0
    (block, a, wide_a), (other_block, b, wide_b) = one.split(":"), other.split(":")
    ratio = int(block) / int(other_block)
    pairs = {1: [(a, b), (wide_a, wide_b)], 2: [(a, wide_b)], 0.5: [(wide_a, b)]}.get(ratio, [])
    return max([signature_likeness(*pair) for pair in pairs], default=0.0)


def signature_likeness(a: str, b: str) -> float:
    """One less the edit distance (letters put in or taken out) over both lengths."""
    run = min(SHARED_RUN, len(a), len(b))
    if not run or not {a[i : i + run] for i in range(len(a) - run + 1)} & {b[i : i + run] for i in range(len(b) - run + 1)}:
        return 0.0
    # The longest common subsequence, a column of the usual table at a time as the bits of a number.
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for letter in b:
        match = row & places.get(letter, 0)
        row = (row + match | row - match) & every
    distance = len(a) + len(b) - 2 * (len(a) - row.bit_count())
    return 1 - distance / (len(a) + len(b))


def with_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Adds the fingerprint of each text column under the name given for it: ``{"text": "fingerprint"}``.

    Equal texts have equal fingerprints; a null text has that of an empty one. Existing columns of those names
    are replaced, other columns, repeated rows and row order within a partition stay. An empty table stays empty.
    """
    ship_package(texts.sparkSession)
    of = F.pandas_udf(fingerprints, StringType())
    return texts.withColumns({name: of(text) for text, name in columns.items()})


def likeness_of(one: str, other: str) -> Column:
    """Likeness of two fingerprint columns; null if either is null."""
    return F.pandas_udf(likenesses, DoubleType())(one, other)


def fingerprints(texts: pd.Series) -> pd.Series:
    return texts.map(fingerprint)


def likenesses(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([None if a is None or b is None else likeness(a, b) for a, b in zip(one, other)], dtype="float64")
