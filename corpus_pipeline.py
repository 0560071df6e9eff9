"""From raw documents to packed training sequences, a stage at a time.

Each stage takes what the one before it kept, reads it from Parquet and returns documents with the same columns;
the last one returns the places of all documents left in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargaflow.llm.jobs import table, vocabulary
from cargaflow.llm.line_dedup import drop_common_lines
from cargaflow.llm.ngram_join import near_duplicates
from cargaflow.llm.packing import pack_documents
from cargaflow.llm.quality import kept_documents
from cargaflow.llm.toxicity import rate_toxicity
from cargaflow.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return kept_documents(docs, table(spark, sf_dir, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return rate_toxicity(docs, table(spark, sf_dir, "labels")).where("not toxic").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long lines that many of them share; ``n_chars`` counts the new text."""
    return drop_common_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest ``doc_id``."""
    others = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents in training sequences."""
    return pack_documents(docs, vocabulary())


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; what each one kept stays in the shared checkpoint folder."""
    docs, root = table(spark, sf_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
