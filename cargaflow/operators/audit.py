"""Dated audit workbooks: one named workbook and one audit row per request."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargaflow import config as C
from cargaflow.schemas import AUDIT
from cargaflow.session import ship_package
from cargaflow.sinks.files import open_output
from cargaflow.sinks.snapshots import open_table
from cargaflow.sinks.xlsx import workbook_bytes


def audit_rows(requests: DataFrame, now: Column) -> DataFrame:
    """Requests with a name to ``request_id, file_name, Fecha, Usuario, Nota, run_date``.

    The name is used exactly as given (blank names included); ``now`` is the
    run's clock instant, so a rerun with the same clock gives the same rows.
    """
    return (requests.where(F.col("name").isNotNull())
                    .select("request_id",
                            F.concat(F.col("name"), F.lit("_"), F.date_format(now, "yyyyMMdd"),
                                     F.lit(".xlsx")).alias("file_name"),
                            now.alias("Fecha"),
                            F.col("user_mail").alias("Usuario"),
                            F.lit(C.AUDIT_NOTE).alias("Nota"),
                            F.to_date(now).alias("run_date")))


def append_audit(rows: DataFrame, path: str) -> DataFrame:
    """Append to the audit table, one folder per run date, what it doesn't hold yet; returns the whole table."""
    spark = rows.sparkSession
    stored = open_table(spark, path, AUDIT)
    rows.join(stored.select("request_id"), "request_id", "left_anti").write.mode("append").partitionBy("run_date").parquet(path)
    return spark.read.schema(AUDIT).parquet(path).select(*AUDIT.fieldNames())


def stored_name(file_name: Column) -> Column:
    """Where a workbook is stored: legible, apart from all others, and never a hidden file."""
    legible = F.regexp_replace(F.right(file_name, F.lit(80)), r"[^\p{L}\p{N} .-]|\A[.]", "-")
    return F.concat(F.left(F.sha2(file_name, 256), F.lit(32)), F.lit("/"), legible)


def write_workbooks(requests: DataFrame, folder: str) -> DataFrame:
    """Write the workbook that each named request asks for; requests for one file name and day share a workbook.

    Its table has a row for each request, by time, then id. Returns ``file_name, stored_as, n_rows`` per workbook. A
    workbook is one task's, so it holds at most what a worksheet can.
    """
    ship_package(requests.sparkSession)
    root = folder.rstrip("/")

    def write(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["requested_at", "request_id"])
        times = [t.to_pydatetime(warn=False) for t in own["requested_at"]]
        rows = [list(C.AUDIT_HEADINGS), *([time, mail, C.AUDIT_NOTE] for time, mail in zip(times, own["user_mail"]))]
        table = (C.AUDIT_TABLE, 0, len(rows) - 1, len(C.AUDIT_HEADINGS), 0, C.AUDIT_HEADINGS)
        with open_output(f"{root}/{own['stored_as'].iloc[0]}") as out:
            out.write(workbook_bytes(rows, table=table))
        return own[["file_name", "stored_as"]].head(1).assign(n_rows=len(own))

    dated = F.concat("name", F.lit("_"), F.date_format("requested_at", "yyyyMMdd"), F.lit(".xlsx"))
    named = requests.where("name is not null").withColumn("file_name", dated).withColumn("stored_as", stored_name(F.col("file_name")))
    return named.groupBy("file_name").applyInPandas(write, "file_name string, stored_as string, n_rows long")
