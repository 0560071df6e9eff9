"""The operators applied to a folder of stored tables: ``(spark, folder) -> DataFrame``, each over whole tables.

The vocabulary is ``word_bpe_49k.json`` in the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargaflow.llm.collocations import find_collocations
from cargaflow.llm.language import identify_languages, train
from cargaflow.llm.license_scan import scan_licenses
from cargaflow.llm.line_dedup import drop_common_lines, line_report
from cargaflow.llm.ngram_join import near_duplicates
from cargaflow.llm.packing import pack_documents
from cargaflow.llm.quality import rate_documents
from cargaflow.llm.resampling import resample
from cargaflow.llm.token_counts import length_histogram, limit_table
from cargaflow.llm.toxicity import rate_toxicity
from cargaflow.llm.word_bpe import encode_documents


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being unreadable and toxic, and whether it counts as toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return rate_toxicity(docs, table(spark, folder, "labels")).drop("text")


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Documents cut and tokens kept by a context limit of each length that occurs."""
    return limit_table(length_histogram(table(spark, folder, "documents"), vocabulary()))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs with a licence notice, and the licence's family."""
    return scan_licenses(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), vocabulary())


def lines_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once lines that five documents share are gone."""
    return line_report(drop_common_lines(table(spark, folder, "documents").select("doc_id", "text")))


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts, likeness to trusted text and verdict."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return rate_documents(docs, table(spark, folder, "labels")).drop("text")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return encode_documents(table(spark, folder, "documents"), vocabulary())


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and the tenth of the documents drawn by it."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them by a checksum of ``doc_id``."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = table(spark, folder, "documents").withColumn("held_out", held_out)
    models = train(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), models).drop("text")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language that hold together best."""
    return find_collocations(table(spark, folder, "documents"))
