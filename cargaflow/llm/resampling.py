"""Importance resampling: draw the documents whose words are dealt like those of a target corpus.

Features are hashed into buckets. A bucket's gain is the log ratio of its share in the target to its share in the
raw corpus, and a document's weight is its features' mean gain. Weights are exact integers, summed bit by bit: the
document's bucket counts become planes, one bit for each bucket, as do the gains in two's complement; the set bits
that two planes share count for the product of their powers of two. Documents are drawn without replacement by
adding Gumbel noise, derived from the document's id, to the weight.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargaflow.llm.word_bpe import text_slices
from cargaflow.operators.ordering import with_rank
from cargaflow.session import checkpoint_root, ship_package

#: A-Z become a-z; ASCII characters that are neither letters nor digits part words.
LETTERS = bytes(b + 32 * (65 <= b <= 90) if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Bytes of a text that are cut into words at a time, about.
AT_ONCE = 4 << 20


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The text's words in lower case, a stretch of it at a time."""
    text, start = text.translate(LETTERS), 0
    while start < len(text):
        end = text.find(b" ", start + AT_ONCE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def bucket_counts(text: bytes | None, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """How many features fall into each bucket, and how many words the text has.

    Features are runs of 1 to ``longest`` neighbouring words, joined by a space.
    """
    counts, n_words, before = np.zeros(buckets, np.int64), 0, []
    for new in word_lists(text or b""):
        words, n_words = before + new, n_words + len(new)
        for n in range(1, longest + 1):
            own = words[max(0, len(before) - n + 1) :]
            runs = own if n == 1 else list(map(b" ".join, zip(*(own[k:] for k in range(n)))))
            counts += np.bincount(np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets, minlength=buckets)
        before = words[len(words) - min(len(words), longest - 1) :]
    return counts, n_words


def corpus_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Features of all texts in each bucket; tasks send one number for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in text_slices(batches):
            for text in batch.column("text").cast(pa.large_binary()).to_pylist():
                total += bucket_counts(text, longest, buckets)[0]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the corpus, each count raised by 1."""
    ratio = (target + 1.0) * (corpus.sum() + len(corpus)) / ((corpus + 1.0) * (target.sum() + len(target)))
    return np.array([math.floor(1000 * math.log(x)) for x in ratio])


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Row ``j`` holds bit ``j`` of every value, 64 values to a word; negative values in two's complement."""
    bits = (values.astype(np.int64) >> np.arange(planes)[:, None]) & 1
    packed = np.packbits(bits.astype(bool), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def total_gain(counts: np.ndarray, gains: np.ndarray) -> int:
    """Sum of counts times gains, of which ``gains`` holds the bit planes, the sign's last."""
    own = bit_planes(counts, int(counts.max()).bit_length())
    shared = np.bitwise_count(own[:, None] & gains).sum(axis=2, dtype=np.int64)
    powers = 1 << np.arange(len(gains), dtype=np.int64)
    powers[-1] *= -1
    return int((1 << np.arange(len(own), dtype=np.int64)) @ shared @ powers)


def noise(seed: int, doc_id: int | None) -> int:
    """Thousandths of a Gumbel-distributed number, fixed by the seed and the id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
             longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """Weights every document by its likeness to the target and draws ``percent`` of those with ``min_words`` words.

    Takes ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target``; other columns are ignored. Returns for each
    row ``doc_id``, ``n_features``, ``weight`` (mean gain in thousandths, rounded down), ``score`` (weight plus
    noise) and ``rank``: 1, 2, 3... for the documents drawn, by score, then ``doc_id``; null for the others. A null
    or empty text has no features and weight 0. Repeated rows are weighted alike and each counts; an empty table
    gives an empty one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    gains = bucket_gains(corpus_counts(docs, longest, buckets), corpus_counts(target, longest, buckets))
    planes = bit_planes(gains, int(abs(gains).max()).bit_length() + 1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist()):
                counts, n_words = bucket_counts(text, longest, buckets)
                n = int(counts.sum())
                weight = total_gain(counts, planes) // n if n else 0
                rows.append((doc_id, n_words, n, weight, weight + noise(seed, doc_id)))
            names = ["doc_id", "n_words", "n_features", "weight", "score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5, names)

    checkpoint_root(spark)
    # Stored, so that ranking doesn't read the texts again.
    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long, score long").checkpoint()
    drawn = percent * weighed.where(F.col("n_words") >= min_words).count() // 100
    ranked = with_rank(weighed, [F.col("n_words") < min_words, F.desc("score"), F.col("doc_id")], "place")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
