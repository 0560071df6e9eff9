"""Collocations: phrases that occur about as often as the parts they can be cut into.

A phrase scores by its weakest cut: twice its count over the sum of its two parts' counts. The best phrases of each
language are found by best-first branch and bound. Phrases grow from shorter ones, and the count of a beginning
bounds the score of all that starts with it: an ending adds to the parts but never to the phrase. So do the counts of
endings. Only what can still reach the current threshold is grown, a pass over the texts for each length; while a
language has fewer surviving phrases above its threshold than asked for, the frontier is widened and grown again.

Counts are exact. Tasks test phrases against bit maps of a fixed size, which let through too many phrases at worst.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargaflow.llm.shingles import BYTES, FACTOR, PLACES, mixed, powers
from cargaflow.llm.word_bpe import text_slices
from cargaflow.session import checkpoint_root, ship_package

SCALE = 2_000_000
#: A-Z become a-z, tabs spaces, and what ends a piece of text a line break.
PIECES = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 * (65 <= b <= 90) for b in range(256))
SPACES = re.compile(rb"  +")
#: Pairs grown at first for each phrase asked for, and times as many in each further round, since a pass over the texts costs more.
WIDER = 8
#: Bits of a filter; 4 MB.
FILTER_BITS = 1 << 25
#: Words that are hashed together.
AT_ONCE = 1 << 16
COUNTED = "lang string, phrase string, a long"


class Words:
    """Hashed words of a run of texts, and the phrases that they form."""

    def __init__(self, texts: list[bytes | None], languages: list[str]) -> None:
        texts = [SPACES.sub(b" ", (text or b"").translate(PIECES)) for text in texts]
        self.data = b"\n".join(texts)
        ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
        data = np.frombuffer(self.data, np.uint8)
        inside = np.r_[False, (data != 32) & (data != 10), False]
        self.starts, self.stops = np.flatnonzero(inside[1:-1] & ~inside[:-2]), np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
        self.piece = np.searchsorted(np.flatnonzero(data == 10), self.starts)
        self.languages, codes = np.unique(np.array(languages, object), return_inverse=True)
        self.language = codes[np.searchsorted(ends, self.starts, "right")]
        self.salts = np.array([hash_bytes(x.encode()) for x in self.languages], np.uint64)
        self.hashes = np.zeros(len(self.starts), np.uint64)
        for a in range(0, len(self.starts), AT_ONCE):
            own = slice(a, a + AT_ONCE)
            first = self.starts[a]
            self.hashes[own] = span_hashes(data[first : self.stops[own][-1]], self.starts[own] - first, self.stops[own] - first)

    def phrases(self, length: int) -> np.ndarray:
        """A hash of the language and the ``length`` words from each word on."""
        n = max(0, len(self.hashes) - length + 1)
        total = self.salts[self.language[:n]] if len(self.salts) else np.zeros(0, np.uint64)
        for k in range(length):
            total = total + self.hashes[k : k + n] * PLACES[k]
        return mixed(total)

    def texts(self, first: np.ndarray, length: int) -> list[bytes]:
        """The phrases of ``length`` words that begin at the words ``first``."""
        return [self.data[a:b] for a, b in zip(self.starts[first].tolist(), self.stops[first + length - 1].tolist())]


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    size = 1 << int(len(data)).bit_length()
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * powers(FACTOR, size)[: len(data)], out=total[1:])
    return mixed((total[stops] - total[starts]) * powers(pow(FACTOR, -1, 1 << 64), size)[starts])


def hash_bytes(data: bytes) -> np.uint64:
    return span_hashes(np.frombuffer(data, np.uint8), np.array([0]), np.array([len(data)]))[0]


def passes(bits: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a filter lets through; no filter lets all through."""
    if bits is None:
        return np.ones(len(hashes), bool)
    at = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def phrase_filter(phrases: DataFrame, length: int) -> np.ndarray:
    """A bit map of the phrases, all of ``length`` words; at most its fixed size comes to the driver."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words(batch.column("phrase").cast(pa.binary()).to_pylist(), batch.column("lang").to_pylist())
            at = words.phrases(length)[::length] & np.uint64(FILTER_BITS - 1)
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], ["word", "bits"])

    found = phrases.select("lang", "phrase").mapInArrow(place, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS >> 6, np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def count_phrases(texts: DataFrame, length: int, least: int, allowed: list[tuple[np.ndarray | None, np.ndarray | None]]) -> DataFrame:
    """Exact counts ``a`` of the phrases of ``length`` words that occur ``least`` times or more.

    A phrase counts if for one of the pairs ``allowed`` its words but the last pass the first filter and its words
    but the first pass the second. With single words, the phrase ``''`` has the number of all words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("lang").to_pylist())
            n = max(0, len(words.starts) - length + 1)
            own = words.piece[:n] == words.piece[length - 1 :]
            if length > 1:
                parts = words.phrases(length - 1)
                own &= np.any([passes(starts, parts[:-1]) & passes(ends, parts[1:]) for starts, ends in allowed], axis=0)
            own = np.flatnonzero(own)
            _, first, counts = np.unique(words.phrases(length)[own], return_index=True, return_counts=True)
            first = own[first]
            found, languages = words.texts(first, length), words.languages[words.language[first]].tolist()
            if length == 1:
                found, languages = found + [b""] * len(words.languages), languages + words.languages.tolist()
                counts = np.r_[counts, np.bincount(words.language, minlength=len(words.languages))]
            yield pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), pa.array(found, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["lang", "phrase", "a"])

    counts = texts.mapInArrow(count, COUNTED).groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return counts.where((F.col("a") >= least) | (F.col("phrase") == "")).checkpoint()


def ratio(a: Column, parts: Column) -> Column:
    """``SCALE * a / parts``, rounded down; exact beyond 64 bits."""
    return F.call_function("div", a.cast("decimal(20,0)") * F.lit(SCALE), parts.cast("decimal(20,0)"))


def with_scores(phrases: DataFrame, counts: dict[int, DataFrame], length: int) -> DataFrame:
    """Adds the weakest cut's ``score``, ``l`` and ``r``, and the bounds ``from_start`` and ``from_end``.

    These are the most that a phrase can score that starts, or ends, with this one. Phrases with a part that was not
    counted are left out.
    """
    for k in range(1, length):
        for name, part, words in ((f"l{k}", F.substring_index("phrase", " ", k), k), (f"r{k}", F.substring_index("phrase", " ", k - length), length - k)):
            other = counts[words].select("lang", F.col("phrase").alias("part"), F.col("a").alias(name))
            phrases = phrases.withColumn("part", part).join(other, ["lang", "part"]).drop("part")
    cuts = [F.struct(ratio(F.col("a"), F.col(f"l{k}") + F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in range(1, length)]
    weakest = F.array_min(F.array(*cuts))
    return phrases.select("lang", "phrase", "a", weakest["score"].alias("score"), weakest["l"].alias("l"), weakest["r"].alias("r"),
                          ratio(F.col("a"), F.col("l1") + F.col("a")).alias("from_start"), ratio(F.col("a"), F.col(f"r{length - 1}") + F.col("a")).alias("from_end"))


def surviving(phrases: DataFrame, longer: DataFrame, length: int, percent: int) -> DataFrame:
    """The phrases but for those with ``percent`` of their occurrences inside one phrase that is a word longer.

    Longer ones than that needn't be looked at: the phrase between occurs as often at least.
    """
    parts = F.explode(F.array(F.substring_index("phrase", " ", length), F.substring_index("phrase", " ", -length)))
    most = longer.select("lang", parts.alias("phrase"), F.col("a").alias("inside")).groupBy("lang", "phrase").agg(F.max("inside").alias("inside"))
    kept = F.col("inside").isNull() | (F.col("inside").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * percent)
    return phrases.join(most, ["lang", "phrase"], "left").where(kept).drop("inside")


def thresholds(pairs: DataFrame, reach: int) -> DataFrame:
    """For each language the bound that ``reach`` pairs of words attain, 0 if there are fewer."""
    steps = pairs.groupBy("lang", F.greatest("from_start", "from_end").alias("bound")).agg(F.count("*").alias("n"))
    upto = steps.withColumn("upto", F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("bound"))))
    return upto.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("upto") >= reach, F.col("bound"))), F.lit(0)).alias("least"))


def find_collocations(docs: DataFrame, top: int = 2_000, least: int = 30, percent: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by score, then count, then text.

    Takes ``text`` and ``lang``; other columns are ignored, a null language is ``und``. Texts are put in lower case
    (A-Z) and end phrases at ``. , ; : ! ?`` and line breaks; spaces and tabs part words. Phrases that occur fewer than
    ``least`` times don't count, nor those of whose occurrences ``percent`` lie inside one longer phrase. Returns
    ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its count), ``l`` and ``r`` (the counts of the weakest cut's parts),
    ``n`` (all words of the language) and ``score``, in ``SCALE / 2`` ths. A null or empty text has no words; repeated
    rows count as often as they occur; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = count_phrases(texts, 1, least, [])
    totals = words.where("phrase = ''").select("lang", F.col("a").alias("n"))
    counts = {1: words.where("phrase <> ''")}
    often = phrase_filter(counts[1], 1)
    counts[2] = count_phrases(texts, 2, least, [(often, often)])
    pairs = with_scores(counts[2], counts, 2).checkpoint()
    often, reach, found = phrase_filter(counts[2], 2), WIDER * top, []
    while not pairs.isEmpty():
        bound = F.broadcast(thresholds(pairs, reach).checkpoint())  # one row for each language
        scored = {2: pairs.join(bound, "lang")}
        starts, ends = (phrase_filter(scored[2].where(f"{side} >= least"), 2) for side in ("from_start", "from_end"))
        counts[3] = count_phrases(texts, 3, least, [(starts, often), (often, ends)])
        scored[3] = with_scores(counts[3], counts, 3).join(bound, "lang").checkpoint()
        starts, ends, good = (phrase_filter(scored[3].where(f"{side} >= least"), 3) for side in ("from_start", "from_end", "score"))
        counts[4] = count_phrases(texts, 4, least, [(starts, ends), (good, None), (None, good)])
        scored[4] = with_scores(counts[4], counts, 4).join(bound, "lang")
        good = {n: scored[n].where("score >= least") for n in scored}
        kept = surviving(good[2], counts[3], 2, percent).unionByName(surviving(good[3], counts[4], 3, percent)).unionByName(good[4]).checkpoint()
        settled = kept.groupBy("lang").agg(F.count("*").alias("kept")).join(bound, "lang", "right").where((F.col("kept") >= top) | (F.col("least") == 0)).select("lang")
        found.append(kept.join(F.broadcast(settled), "lang", "left_semi"))
        pairs = pairs.join(F.broadcast(settled), "lang", "left_anti").checkpoint()
        reach *= WIDER
    if not found:
        return spark.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = whole.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
