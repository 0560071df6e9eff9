"""Toxic documents, found by a chain of linear classifiers.

Each category has a logistic regression on the words of a text. The categories are predicted one after the
other, and each model also sees the probabilities of those before it. In training these come from models that
have not seen the text (out-of-fold), so later models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargaflow.llm.logistic import Examples, Model, fit
from cargaflow.llm.shingles import NO_WORD, word_hashes
from cargaflow.llm.word_bpe import text_slices
from cargaflow.session import ship_package

#: Labelled documents that the models are trained on, at most.
LABELLED_DOCS = 10_000
FOLDS = 3


@dataclass
class Chain:
    """Models in the order of prediction, and the probability from which the last category holds."""

    models: list[Model]
    threshold: float

    def predict(self, texts: Examples) -> np.ndarray:
        """A column of probabilities for each category."""
        for model in self.models:
            texts.known = np.column_stack([texts.known, model.predict(texts)])
        return texts.known


def text_words(texts: pa.Array) -> Examples:
    """The distinct words of each text, punctuation left out."""
    hashes, bounds = word_hashes(texts, NO_WORD)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])][: len(rows)]
    return Examples(rows[new], hashes[new], np.zeros((len(texts), 0)))


def train_chain(texts: Examples, truths: np.ndarray) -> Chain:
    """Fits a model for each column of ``truths`` (0 or 1); the threshold gives the last one the best F1 score."""
    fold, models = np.arange(len(texts)) % FOLDS, []
    unseen = np.zeros(len(texts))
    for truth in truths.T:
        for k in range(FOLDS):
            unseen[fold == k] = fit(texts.take(fold != k), truth[fold != k]).predict(texts.take(fold == k))
        models.append(fit(texts, truth))
        texts = Examples(texts.row, texts.feature, np.column_stack([texts.known, unseen]))
    order = np.argsort(-unseen, kind="stable")
    hits = np.cumsum(truths[order, -1]) if len(texts) else np.zeros(0)
    score = 2 * hits / (np.arange(len(hits)) + 1 + truths[:, -1].sum())
    if not score.any():
        return Chain(models, 0.5)
    best = int(np.argmax(score))
    after = unseen[order[best + 1]] if best + 1 < len(order) else 0.0
    return Chain(models, float((unseen[order[best]] + after) / 2))


def rate_toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, Column] | None = None) -> DataFrame:
    """Adds a probability for each category, and whether the last one holds.

    Takes ``doc_id`` and ``text``, and labels by ``doc_id``. ``categories`` names conditions on the labels in the
    order of prediction; by default whether a text is ``unreadable`` (``quality`` 0), then ``toxic``. Columns added,
    replacing any of those names: ``p_<category>`` for each, and the last category's name as a boolean. A null or
    empty text gets the probabilities of a text without known words. Without labels nothing is toxic. Repeated
    rows are rated alike; an empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    categories = categories or {"unreadable": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    names = list(categories)
    truth = [F.max(F.coalesce(c, F.lit(False)).cast("int")).alias(f"is_{k}") for k, c in categories.items()]
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(*truth).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCS)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "text", *(f"is_{k}" for k in names))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = text_words(batch.column("text"))
            own = np.split(texts.feature.astype(np.int64), np.searchsorted(texts.row, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own[: batch.num_rows], pa.list_(pa.int64())), *batch.columns[2:]],
                                             ["doc_id", "words", *batch.schema.names[2:]])

    rows = sample.mapInArrow(read, "doc_id long, words array<long>, " + ", ".join(f"is_{k} int" for k in names)).toArrow().sort_by("doc_id")
    words = rows["words"].combine_chunks()
    texts = Examples(np.repeat(np.arange(len(rows)), np.diff(words.offsets.to_numpy())) if len(rows) else np.zeros(0, int),
                     words.flatten().to_numpy().astype(np.uint64), np.zeros((len(rows), 0)))
    chain = train_chain(texts, np.column_stack([rows[f"is_{k}"].to_numpy() for k in names]).astype(float))

    added = {**{f"p_{k}": "double" for k in names}, names[-1]: "boolean"}
    docs = docs.select(*(c for c in docs.columns if c not in added))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = chain.predict(text_words(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found.T), pa.array(found[:, -1] > chain.threshold)], [*batch.schema.names, *added])

    return docs.mapInArrow(rate, ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"{k} {v}" for k, v in added.items()]))
