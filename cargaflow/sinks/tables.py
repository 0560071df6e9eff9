"""Append-style tables written per batch: outbox, quarantine and archive log.

Each is partitioned by its batch column and written with dynamic partition
overwrite, so writing a batch again (a replay) replaces only that batch's
partition and leaves every other batch as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_by_batch(df: DataFrame, path: str, batch_column: str) -> None:
    """Write ``df`` under ``path`` partitioned by ``batch_column``, replacing only the batches it holds.

    A batch's rows go to one task first. Otherwise every task would write a file into nearly every batch's folder.
    """
    (df.repartition(batch_column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(batch_column).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every batch of a table written by ``write_by_batch``, columns in ``schema`` order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
