"""Near-duplicate documents: an exact similarity join on word shingles, and the groups its links make.

Every set of shingles is ordered alike, rare ones first. Two similar sets then share one of their first few
shingles, which yields the candidates. A candidate's partners are laid out as a prefix tree of their ordered
sets and walked once: what partners share is counted once, and a branch is left as soon as the elements to
come cannot make up for those missed.

Texts with equal sets are one class. Links are sought between classes that are not connected yet, first to a few
common partners for each shared shingle, again and again while that connects many, then between all that are still
apart. No link between different groups is missed, and no group's pairs are all written out.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargaflow.llm.shingles import shingle_sets
from cargaflow.llm.word_bpe import text_slices
from cargaflow.session import checkpoint_root, ship_package

#: Frequent shingles that get a place of their own at the end of the order, at most (8 bytes each).
FREQUENT = 1 << 20
#: From here on numbers stand for frequent shingles.
LAST = 1 << 62
#: Partners of one candidate that are compared in one task.
TOGETHER = 500
#: Bits in the outline of a set.
OUTLINE = 4096
#: 64-bit numbers in the brief form of an outline, its parts laid over each other.
BRIEF = 8
#: The same in the finer form that tells long sets apart, for the last step.
FINE = 16
#: Common partners of a shingle's classes in one step.
PARTNERS = 8
#: Partner steps go on while they link at least one in so many classes that are still apart.
WORTHWHILE = 100
#: Slots that ids are hashed to when rows are filtered before a shuffle; the broadcast has a row for 64 of them.
SLOTS = 1 << 23
#: Links that a task connects at a time.
LINKS = 1 << 20
#: An odd number near 2^64 divided by the golden ratio, whose multiples mix ascending ids well.
SPREAD = 0x9E3779B97F4A7C15


def frequent_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Shingles that many documents have, the rarer first: the end of the common order.

    Any order that is the same for all documents gives right results; this one keeps passages that many
    documents quote from making candidates of them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1 << 20):
            found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column("text"), words)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[n > 1].astype(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    most = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas()
    return most.shingle.to_numpy(np.int64)[::-1]


def ordered_sets(texts: pa.Array, words: int, frequent: np.ndarray, by_value: np.ndarray) -> list[np.ndarray]:
    """The texts' sets of shingles as ascending numbers in the common order."""
    sets = [s.astype(np.int64) for s in shingle_sets(texts, words)]
    if not len(frequent) or not sets:
        return sets
    joined = np.concatenate(sets)
    at = by_value[np.minimum(np.searchsorted(frequent, joined, sorter=by_value), len(frequent) - 1)]
    joined = np.where(frequent[at] == joined, LAST + at, joined)
    return [np.sort(s) for s in np.split(joined, np.cumsum([len(s) for s in sets])[:-1])]


def linked(query: np.ndarray, partners: list[np.ndarray], percent: int) -> list[int]:
    """Which of the ordered sets have at least ``percent`` of their union with the query in common.

    In sorted order the partners are the leaves of their prefix tree from left to right. ``seen[i]`` is how
    many of the first ``i`` elements on the path are in the query.
    """
    inside = set(query.tolist())
    found, before, seen, dead = [], [], [0], None
    for i, partner in sorted(enumerate(p.tolist() for p in partners), key=lambda x: x[1]):
        n, shared, most = len(partner), 0, min(len(partner), len(before))
        while shared < most and partner[shared] == before[shared]:
            shared += 1
        need = -(-percent * (len(query) + n) // (100 + percent))
        # A branch is dead below ``dead`` for partners as long as this one or shorter.
        if dead and shared >= dead[0] and n <= dead[1]:
            continue
        shared = min(shared, len(seen) - 1)
        del seen[shared + 1 :]
        dead = None
        for at in range(shared, n):
            seen.append(seen[-1] + (partner[at] in inside))
            if seen[-1] + n - at - 1 < need:
                dead = at + 1, n
                break
        else:
            if seen[-1] >= need:
                found.append(i)
        before = partner
    return found


def likely(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is among ``ids``, and a few others, found without a shuffle.

    For a join that needs few rows of a large table, so that only those are shuffled. However many ids there are, at most
    ``SLOTS / 64`` rows are broadcast; with more ids more of the other rows stay.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    block, place = F.floor(slot / 64).alias("block"), (slot % 64).cast("int").alias("place")
    used = ids.select(block, place).groupBy("block").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("used"))
    return rows.select("*", block, place).join(F.broadcast(used), "block").where(F.getbit("used", "place") == 1).select(rows.columns)


def possible(pairs: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` without those whose outlines alone show that too much differs.

    A bit of an outline says whether an odd number of shingles fall on it, so two sets differ in at least as
    many shingles as their outlines do in bits.
    """
    both = pairs.join(outlines.toDF("a", "n", "outline"), "a").join(outlines.toDF("b", "m", "other"), "b")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1) for c in ("outline", "other"))
            sizes = batch.column("n").to_numpy() + batch.column("m").to_numpy()
            near = np.bitwise_count(one ^ other).sum(axis=1, dtype=np.int64) * (100 + percent) <= sizes * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return both.mapInArrow(keep, "a long, b long")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose sets are similar enough."""
    share = F.pmod(F.xxhash64("b"), F.ceil(F.col("n_partners") / TOGETHER)).alias("share")
    pairs = pairs.join(pairs.groupBy("a").agg(F.count("*").alias("n_partners")), "a").select("a", "b", share)
    # The set of ``a`` goes along to each share of its partners, as its own partner.
    rows = pairs.union(pairs.select("a", F.col("a").alias("b"), "share").distinct()).join(sets.withColumnRenamed("id", "b"), "b")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = rows.b == key[0]
        partners = rows[~own]
        found = linked(rows.shingles[own].iloc[0], partners.shingles.tolist(), percent)
        return pd.DataFrame({"a": key[0], "b": partners.b.iloc[found]}, dtype="int64")

    return rows.groupBy("a", "share").applyInPandas(compare, "a long, b long")


def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every id in the links ``(a, b)`` a root, the same for all ids that a task's links connect, ``LINKS`` at a time.

    The root is the id with the smallest multiple of ``SPREAD``: were it the smallest id, a chain of ascending ids
    could lose only one of them at a time.
    """
    def connected(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ends = np.concatenate([batch.column(i).to_numpy() for i in (0, 1) for batch in held])
        spread, at = np.unique(ends.view(np.uint64) * np.uint64(SPREAD), return_inverse=True)
        pairs, root = at.reshape(2, -1), np.arange(len(spread))
        while (pairs := root[pairs[:, root[pairs[0]] != root[pairs[1]]]]).size:
            np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
        ids = (spread * np.uint64(pow(SPREAD, -1, 1 << 64))).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[root])], ["id", "root"])

    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= LINKS:
            yield connected(held)
            held = []
    if held:
        yield connected(held)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in the links ``(a, b)``.

    Every task connects the links it holds, which gives an id one root a task. The roots of one id are the links of a
    smaller graph, and so on until no id has two.
    """
    links, levels = links.select(F.col("a").cast("long"), F.col("b").cast("long")), []
    while True:
        roots = links.mapInArrow(forests, "id long, root long").groupBy("id").agg(F.min("root").alias("root"), F.collect_set("root").alias("roots")).checkpoint()
        levels.append(roots.select("id", "root"))
        links = roots.where("size(roots) > 1").select(F.explode("roots").alias("a"), F.col("root").alias("b")).where("a <> b")
        if not links.count():
            break
    found = levels.pop()
    while levels:
        found = levels.pop().join(found.toDF("root", "last"), "root", "left").select("id", F.coalesce("last", "root").alias("root"))
    return found.join(found.groupBy("root").agg(F.min("id").alias("component")), "root").select("id", "component")


def free_disk(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle and checkpoint files of finished steps, which it does when the driver's JVM collects garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def set_frames(docs: DataFrame, words: int, order: Broadcast, columns: str, row: Callable[[np.ndarray], tuple]) -> DataFrame:
    """``doc_id`` and the columns that ``row`` makes of each document's ordered set."""
    schema = f"doc_id long, {columns}"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
        names, kinds = zip(*(column.split(" ") for column in columns.split(", ")))
        for batch in text_slices(batches, 1 << 20):
            rows = [row(s) for s in ordered_sets(batch.column("text"), words, *order.value)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([r[i] for r in rows], types[k]) for i, k in enumerate(kinds))], ["doc_id", *names])

    return docs.mapInArrow(read, schema)


def classes_and_places(docs: DataFrame, words: int, percent: int, order: Broadcast) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Each document's class and number of shingles, the classes that share one of their first shingles, outlines, and their finer brief form.

    The second table has ``shingle``, ``id`` (the class's smallest document) and ``component``.
    """
    def marks(s: np.ndarray) -> tuple:
        # Two independent sums over the set stand for it.
        outline = np.packbits(np.bincount(s % OUTLINE, minlength=OUTLINE).astype(np.uint8) & 1)
        brief, fine = (np.bitwise_xor.reduce(outline.view(np.int64).reshape(-1, size)) for size in (BRIEF, FINE))
        return len(s), int((s * 2 + 1).prod()), int((s * s).sum()), s[: len(s) - -(-percent * len(s) // 100) + 1], outline.tobytes(), brief, fine

    found = set_frames(docs, words, order, "n long, x long, y long, first array<long>, outline binary, brief array<long>, fine array<long>", marks).checkpoint()
    same = found.where("n > 0").groupBy("n", "x", "y").agg(F.min("doc_id").alias("class"))
    members = found.select("doc_id", "n", "x", "y", "brief").join(same, ["n", "x", "y"], "left").select("doc_id", "n", "brief", F.coalesce("class", "doc_id").alias("class")).checkpoint()
    free_disk(docs.sparkSession)
    own = found.select("doc_id", "first").join(members.where("doc_id = class").select("doc_id"), "doc_id", "left_semi")
    places = own.select(F.col("doc_id").alias("id"), F.explode_outer("first").alias("shingle")).where("shingle is not null")
    places = places.repartition("shingle").withColumn("component", F.col("id"))
    return members, apart(places).checkpoint(), found.select("doc_id", "n", "outline"), found.select("doc_id", "n", "fine")


def apart(places: DataFrame) -> DataFrame:
    """The places of shingles that are in more than one component.

    Takes the places partitioned by ``shingle``, so that they are counted and joined from one exchange. Texts that share
    a passage share all its shingles, so of shingles that the same classes have only one stays; two sums over the
    classes stand for them.
    """
    ends = places.groupBy("shingle").agg(
        F.min("component").alias("x"), F.max("component").alias("y"),
        *(F.sum(F.xxhash64("id", F.lit(seed)).cast("decimal(20,0)")).alias(name) for seed, name in ((-1, "p"), (-2, "q"))))
    one = ends.where("x < y").groupBy("p", "q").agg(F.min("shingle").alias("shingle"))
    return places.join(one.select("shingle"), "shingle")


def common_partners(places: DataFrame, step: int) -> DataFrame:
    """Each place with a few of its shingle's classes ``a``, one a row; every step draws others."""
    places = places.repartition("shingle")  # counted and joined from one exchange
    drawn = [F.min_by("id", F.xxhash64("id", F.lit(step * PARTNERS + i))) for i in range(PARTNERS)]
    centres = places.groupBy("shingle").agg(F.array_distinct(F.array(*drawn)).alias("centres"))
    return places.join(centres, "shingle").select("component", "id", F.explode("centres").alias("a"))


def similar(one: str, other: str, percent: int, size: int = BRIEF) -> Column:
    """Whether the sizes and brief outlines of two sets leave it open that they are similar."""
    n, m = F.col(f"{one}.n"), F.col(f"{other}.n")
    differ = sum(F.bit_count(F.get(f"{one}.brief", F.lit(i)).bitwiseXOR(F.get(f"{other}.brief", F.lit(i)))) for i in range(size))
    return (n * 100 >= m * percent) & (m * 100 >= n * percent) & (differ * (100 + percent) <= (n + m) * (100 - percent))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose sets of word shingles are similar, directly or through others.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are runs of anything but ASCII white space,
    with A-Z in lower case. Two documents link when the shingles they share are at least ``percent`` of those
    either has. Returns for each row ``doc_id``, ``n_shingles`` (distinct) and ``component_id``, the smallest
    ``doc_id`` reachable by links, itself included. A text with fewer words than a shingle has one shingle, all
    of it; a text without words, or null, has none and links with nothing. Repeated rows are one document; rows
    without a ``doc_id`` are left out, as nothing can refer to them. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    frequent = frequent_shingles(docs, words)
    order = spark.sparkContext.broadcast((frequent, np.argsort(frequent)))
    members, places, outlines, fine = classes_and_places(docs, words, percent, order)
    free_disk(spark)

    briefs = members.where("doc_id = class").select(F.col("doc_id").alias("id"), F.struct("n", "brief").alias("mark"))
    links = groups = spark.createDataFrame([], "id long, component long")
    step, last = 0, False
    while True:
        if last:
            # Long sets that only quote the same passages look alike in the short form.
            marks = fine.select(F.col("doc_id").alias("id"), F.struct("n", F.col("fine").alias("brief")).alias("mark"))
            marked = places.select("id", "shingle", "component").join(marks, "id")
            one, other = marked.toDF("a", "shingle", "x", "one"), marked.toDF("b", "shingle", "y", "other")
            pairs = one.join(other, "shingle").where((F.col("x") < F.col("y")) & similar("one", "other", percent, FINE))
        else:
            pairs = common_partners(places, step).withColumnRenamed("id", "b").where("a <> b").distinct()
            centres = briefs.join(groups, "id", "left").select(F.col("id").alias("a"), F.coalesce("component", "id").alias("x"), F.col("mark").alias("one"))
            pairs = pairs.join(centres, "a").where("x <> component").join(briefs.toDF("b", "other"), "b").where(similar("one", "other", percent))
        pairs = possible(pairs.select("a", "b").distinct(), outlines, percent).checkpoint()
        free_disk(spark)
        ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        # Not a semi join, which Spark would do first, with all texts.
        sets = set_frames(likely(docs, ends).join(ends, "doc_id"), words, order, "shingles array<long>", lambda s: (s,))
        found = verified(pairs, sets.withColumnRenamed("doc_id", "id"), percent).checkpoint()
        links = links.union(found) if step else found
        free_disk(spark)
        if last:
            break
        step += 1
        groups = components(links)
        free_disk(spark)
        places = places.select("shingle", "id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        places = apart(places.repartition("shingle")).checkpoint()
        free_disk(spark)
        last = WORTHWHILE * found.count() <= places.select("id").distinct().count()
    order.destroy()  # all that was made with it is stored
    groups = components(links).withColumnRenamed("id", "class")
    # A class's smallest id stands for it, so the smallest class reachable is the smallest document reachable.
    return members.join(groups, "class", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "class").alias("component_id"))
