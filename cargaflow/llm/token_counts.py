"""Token counts of a corpus for every context limit at once.

Documents are counted by their encoded length. From that exact histogram, sums over the longer lengths answer
how many tokens there are, how many documents a limit cuts, and how many tokens it keeps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargaflow.llm.word_bpe import encoder, text_slices
from cargaflow.session import ship_package


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``n_tokens`` and ``n_docs``: how many documents have each encoded length.

    A null or empty text has length 0; repeated rows count as often as they occur; an empty table gives an
    empty histogram. Only ``text`` is read.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        for batch in text_slices(batches):
            lengths, docs = np.unique(np.diff(words.encode(batch.column("text"))[1]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64()), pa.array(docs, pa.int64())], ["n_tokens", "n_docs"])

    return docs.select("text").mapInArrow(count, "n_tokens long, n_docs long").groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def limit_table(histogram: DataFrame) -> DataFrame:
    """What a context limit of each occurring length would do.

    Adds to the histogram ``docs_longer`` and ``tokens_longer`` (documents that the limit cuts, and all their
    tokens), ``tokens_kept`` (after cutting), ``tokens_total`` and ``quantile`` (share of documents that fit).
    Between two neighbouring lengths, ``tokens_kept`` grows by ``docs_longer`` for each token of the limit.
    The histogram has one row for each distinct length, which bounds the one task that sums it.
    """
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    tokens = F.col("n_tokens") * F.col("n_docs")
    sums = histogram.select(
        "n_tokens",
        "n_docs",
        F.coalesce(F.sum("n_docs").over(longer), F.lit(0)).alias("docs_longer"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_longer"),
        F.sum(tokens).over(whole).alias("tokens_total"),
        F.sum("n_docs").over(whole).alias("docs_total"),
    )
    kept = F.col("tokens_total") - F.col("tokens_longer") + F.col("n_tokens") * F.col("docs_longer")
    return sums.select(
        "n_tokens", "n_docs", "docs_longer", "tokens_longer", kept.alias("tokens_kept"), "tokens_total",
        (1 - F.col("docs_longer") / F.col("docs_total")).alias("quantile"),
    )


def tokens_within(limits: DataFrame, limit: int) -> DataFrame:
    """One row: documents cut and tokens kept at any ``limit``, from the table of ``limit_table``.

    A corpus without documents gives zeros.
    """
    above = F.col("n_tokens") > limit
    kept = F.sum(F.when(above, limit).otherwise(F.col("n_tokens")) * F.col("n_docs"))
    return limits.agg(
        F.coalesce(F.sum(F.when(above, F.col("n_docs"))), F.lit(0)).alias("docs_cut"),
        F.coalesce(kept, F.lit(0)).alias("tokens_kept"),
    )
