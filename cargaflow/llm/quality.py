"""Quality rules for documents: basic counts, and likeness to trusted text.

Likeness is a log-likelihood ratio. Words and word pairs are hashed into a fixed number of buckets; two
multinomials over the buckets are estimated, one from trusted documents and one from the whole corpus. A
document's score is its mean log ratio, so long and short texts compare.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
SYMBOLS = "[#*$%&|<>]"
#: Words in a window whose repetition counts.
WINDOW = 5
#: Buckets for single words, and as many again for pairs.
BUCKETS = 1 << 15
#: Labelled documents used for the target, and as many for the threshold, at most.
LABELLED_DOCS = 20_000
#: Documents with fewer words are not kept.
MIN_WORDS = 10
GOOD_WEIGHT = 5
DEFAULT_THRESHOLD = -0.25
ADDED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"]


def spaced(text: Column) -> Column:
    """The text with each ASCII white-space character as a plain space; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    for char in SPACE[1:]:
        text = F.replace(text, F.lit(char), F.lit(" "))
    return text


def words(text: Column) -> Column:
    return F.array_remove(F.split(spaced(text), " "), "")


def hashed_words(docs: DataFrame) -> DataFrame:
    """Adds ``__hashes`` and ``__pairs``, 64-bit hashes of the text's words and of its neighbouring pairs.

    Here and below each step is a column of its own: an expression used inside a lambda would be computed for
    each element.
    """
    hashed = docs.withColumn("__hashes", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)))
    ahead = F.slice("__hashes", 2, F.greatest(F.size("__hashes"), F.lit(1)))
    return hashed.withColumn("__pairs", F.slice(F.zip_with("__hashes", ahead, lambda h, after: F.xxhash64(h, after)), 1, F.size(ahead)))


def bucket(hashed: Column) -> Column:
    return hashed.bitwiseAND(BUCKETS - 1)


def with_repeated_words(hashed: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in a window of five that occurs twice or more, the first time included."""
    steps = hashed.withColumn("__windows", F.transform(
        F.slice("__pairs", 1, F.greatest(F.size("__hashes") - WINDOW + 1, F.lit(0))),
        lambda p, i: F.xxhash64(p, F.get("__pairs", i + 2), F.get("__hashes", i + 4))))
    # Equal windows are neighbours after sorting; their positions, in order, cover up to five words each.
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    steps = steps.withColumn("__placed", F.when(repeats, F.transform("__windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))
    steps = steps.withColumn("__placed", F.sort_array("__placed"))
    same = lambda x, other: F.coalesce(x["w"] == other["w"], F.lit(False))
    twice = F.filter("__placed", lambda x, i: same(x, F.get("__placed", i + 1)) | same(x, F.get("__placed", i - 1)))
    steps = steps.withColumn("__starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    covered = F.zip_with(F.slice("__starts", 2, F.size("__starts")), "__starts",
                         lambda after, start: F.least(F.coalesce(after - start, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0), lambda n, more: n + more)
    return steps.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("__windows", "__placed", "__starts")


def labelled_ids(labels: DataFrame, share: int, most: int = LABELLED_DOCS) -> DataFrame:
    """``doc_id`` and ``good`` of one half (0 or 1) of the labelled documents, at most ``most``, chosen by hash.

    A document labelled more than once is good if all its labels say so.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    half = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == share)
    return half.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of trusted to corpus probability for each bucket, over all words of all documents.

    ``trusted`` holds the ids of the target's documents, few enough to broadcast. The target starts from a
    tenth of a count for each bucket, dealt as in the corpus, so a bucket that it has not met says little.
    """
    marked = hashed_words(docs.select("doc_id", "text").join(F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted"))), "doc_id", "left"))
    features = F.concat(F.transform("__hashes", bucket), F.transform("__pairs", lambda p: bucket(p) + BUCKETS))
    counts = (marked.select(F.explode_outer(features).alias("bucket"), "trusted").where("bucket is not null")
              .groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("t")).collect())
    corpus, target = np.ones(2 * BUCKETS), np.zeros(2 * BUCKETS)
    for row in counts:
        corpus[row.bucket] += row.n
        target[row.bucket] = row.t
    ratios = np.zeros(2 * BUCKETS)
    for half in (slice(0, BUCKETS), slice(BUCKETS, None)):
        share, prior = corpus[half] / corpus[half].sum(), 0.1 * BUCKETS
        ratios[half] = np.log((target[half] + prior * share) / (target[half].sum() + prior)) - np.log(share)
    return ratios


def with_scores(hashed: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Adds ``score``, the mean log ratio of the text's words and pairs; null without words.

    Ratios count in whole thousandths: sums are exact, and the plan, which holds them all, stays short.
    """
    # As one text, which the optimizer turns into one constant array.
    single, pair = (F.split(F.lit(",".join(map(str, half.tolist()))), ",").cast("array<int>") for half in np.split((1000 * ratios).round().astype(int), 2))
    each = F.zip_with("__hashes", "__pairs", lambda h, p: F.get(single, bucket(h).cast("int")) + F.coalesce(F.get(pair, bucket(p).cast("int")), F.lit(0)))
    total = F.aggregate(each, F.lit(0).cast("long"), lambda s, x: s + x)
    return hashed.withColumn("score", total / F.nullif(1000 * (F.size("__hashes") + F.size("__pairs")), F.lit(0)))


def threshold(scores: DataFrame) -> float:
    """The score that parts labelled documents best; a good one lost weighs as much as ``GOOD_WEIGHT`` bad ones kept.

    ``scores`` has ``score`` and ``good`` of labelled documents, few enough to collect. Without documents of
    both kinds it is ``DEFAULT_THRESHOLD``.
    """
    rows = np.array([(r.score, r.good) for r in scores.select("score", "good").collect() if r.score is not None]).reshape(-1, 2)
    good, bad = np.sort(rows[rows[:, 1] == 1, 0]), np.sort(rows[rows[:, 1] == 0, 0])
    if not len(good) or not len(bad):
        return DEFAULT_THRESHOLD
    cuts = np.concatenate([bad + 1e-9, good])
    lost = GOOD_WEIGHT * np.searchsorted(good, cuts) / len(good) + 1 - np.searchsorted(bad, cuts) / len(bad)
    best = cuts[lost == lost.min()]
    return float((best.min() + best.max()) / 2)


def rate_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds the counts, the score and the verdict of every document.

    Takes ``doc_id`` and ``text``, and ``doc_id`` and ``quality`` (1 good, 0 bad) of labelled documents. One
    half of them, by hash, estimates the trusted text and the other half sets the threshold. Columns added,
    replacing any of those names: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word, equal to an earlier line), ``n_repeat_words`` (words in windows of
    five that occur twice or more), ``base_failed`` (fewer than ``MIN_WORDS`` words, or more than a fifth of
    them repeated), ``score`` and ``kept``. A null or empty text has no words and is not kept. Repeated rows
    are rated alike; an empty table gives an empty one.
    """
    ratios = log_ratios(docs, labelled_ids(labels, 0).where("good = 1"))
    tried = docs.select("doc_id", "text").join(F.broadcast(labelled_ids(labels, 1)), "doc_id")
    least = threshold(with_scores(hashed_words(tried), ratios))

    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    own = [c for c in docs.columns if c.lower() not in ADDED]
    counted = docs.select(*own).withColumn("__lines", lines)
    counted = counted.withColumns({
        "word_chars": F.char_length(F.replace(spaced(text), F.lit(" "))).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
    }).drop("__lines")
    rated = with_scores(with_repeated_words(hashed_words(counted)), ratios).withColumn("n_words", F.size("__hashes").cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rated.withColumn("base_failed", failed).select(*own, *ADDED[:-1], (~F.col("base_failed") & (F.col("score") >= least)).alias("kept"))


def kept_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``rate_documents`` keeps, with their own columns.

    A plain filter on the verdict would be moved below the steps that lead to it and repeat them many times
    over, so documents that fail go as a list of nothing instead.
    """
    once = F.explode_outer(F.when(F.col("kept"), F.array(F.lit(1)))).alias("__once")
    own = [c for c in docs.columns if c.lower() not in ADDED]
    return rate_documents(docs, labels).select(*own, once).where("__once = 1").drop("__once")
