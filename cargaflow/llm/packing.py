"""Packing of tokenised documents into training sequences of a fixed capacity.

Best-fit decreasing: the longest piece first, each into the open sequence with the least room that holds it.
Documents of one length are alike for this, so the packing is worked out on the histogram of lengths, at most
``capacity`` numbers however many documents there are. A segment tree over the remaining capacities finds the
tightest open sequence in logarithmic time. Spark then numbers the pieces of each length and deals the places
out to them.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargaflow.llm.word_bpe import encoder, text_slices
from cargaflow.session import checkpoint_root, ship_package

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"
#: Pieces that one task numbers, about.
NUMBERED_TOGETHER = 200_000


class RoomTree:
    """Segment tree over room left: the least room of at least ``n`` that some open sequence has."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)

    def add(self, room: int, sequences: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += sequences
            node >>= 1

    def tightest(self, n: int) -> int | None:
        node = n + self.leaves
        if self.open[node]:
            return n
        while node > 1 and (node & 1 or not self.open[node + 1]):
            node >>= 1
        if node <= 1:
            return None
        node += 1
        while node < self.leaves:
            node *= 2
            if not self.open[node]:
                node += 1
        return node - self.leaves


def best_fit(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Places for all pieces, given how many there are of each length.

    Returns runs ``(length, first, sequence, offset)``: piece number ``first + i`` of that length goes to
    ``sequence + i`` at ``offset``, up to the next run's ``first``.
    """
    tree, groups, runs, made = RoomTree(capacity), defaultdict(deque), [], 0
    for length in sorted(lengths, reverse=True):
        left, first = lengths[length], 0

        def place(sequence: int, n: int, room: int) -> None:
            nonlocal first, left
            runs.append((length, first, sequence, capacity - room))
            first, left = first + n, left - n

        while left and (room := tree.tightest(length)) is not None:
            sequence, n = groups[room].popleft()
            used = min(n, left)
            if used < n:
                groups[room].appendleft((sequence + used, n - used))
            tree.add(room, -used)
            place(sequence, used, room)
            groups[room - length].append((sequence, used))
            tree.add(room - length, used)
        # No open sequence has room: new ones are filled with this length one after the other.
        each = capacity // length
        for sequences, pieces in ((left // each, each), (left % each > 0, left % each)):
            if sequences:
                for i in range(pieces):
                    place(made, sequences, capacity - i * length)
                groups[capacity - pieces * length].append((made, sequences))
                tree.add(capacity - pieces * length, sequences)
                made += sequences
    return runs


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids and the end id, cut only where longer than ``capacity``."""
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        for batch in text_slices(batches):
            ids, bounds = words.encode(batch.column("text"))
            rows = []
            for doc_id, (a, b) in zip(batch.column("doc_id").to_pylist(), pairwise(bounds.tolist())):
                data = ids[a:b].tobytes() + end_id.to_bytes(4, "little")
                for start in range(0, b - a + 1, capacity):
                    part = data[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, start // capacity, start, len(part) // 4, zlib.crc32(part)))
            types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Packs every document into as few sequences of at most ``capacity`` tokens as best-fit decreasing finds.

    Takes ``doc_id`` and ``text``; other columns are ignored. A document's tokens are its ids by the vocabulary
    and ``end_id``; a null or empty text has the end id alone. Returns per piece ``doc_id``, ``piece`` (from 0),
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``
    (its place in the sequence, without gaps from 0). Repeated rows are packed as often as they occur; an
    empty table gives an empty one.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    # Stored, so that the counted lengths are those that are dealt out, and texts are encoded once.
    pieces = token_pieces(docs, vocabulary, capacity, end_id).checkpoint()
    lengths = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = np.array(sorted(best_fit(lengths, capacity)), np.int64).reshape(-1, 4)
    shares = 1 + sum(lengths.values()) // NUMBERED_TOGETHER

    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)).alias("share")
    counts = pieces.groupBy("length", share).agg(F.count("*").alias("n"))
    before = counts.select("length", "share", (F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")).alias("before"))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    numbered = pieces.withColumn("share", share).withColumn("number", F.row_number().over(within) - 1)
    numbered = numbered.join(before, ["length", "share"]).withColumn("number", F.col("number") + F.col("before"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = runs[:, 0] * (1 << 40) + runs[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "number"))
            run = runs[np.searchsorted(firsts, length * (1 << 40) + number, "right") - 1]
            columns = [*batch.columns[:5], pa.array(run[:, 2] + number - run[:, 1]), pa.array(run[:, 3])]
            yield pa.RecordBatch.from_arrays(columns, PLACED_NAMES)

    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(deal, PLACED)


PLACED_NAMES = [column.split()[0] for column in PLACED.split(", ")]
