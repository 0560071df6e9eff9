"""Audit log of requested dated workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargaflow import config as C
from cargaflow.functions import serial_time
from cargaflow.operators import audit as A
from cargaflow.plans.files import read_purchase_tables
from cargaflow.session import run_folder
from cargaflow.sinks import snapshots
from cargaflow.sources.tables import read_table


def audit_sheet_log(spark: SparkSession, folder: str, now_micros: int | None = None,
                    state: str | None = None) -> DataFrame:
    """Audit rows of every named request, appended to the audit table.

    ``now_micros`` is the clock instant in microseconds since the epoch (UTC);
    by default the latest request time, so the run is reproducible. The table is
    ``state/audit``, where requests of earlier runs keep their rows; without ``state`` it is a new one.
    """
    requests = read_table(spark, folder, "sheet_requests")
    if now_micros is None:
        now_micros = requests.agg(F.unix_micros(F.max("requested_at")).alias("t")).first()["t"]
    rows = A.audit_rows(requests, F.timestamp_micros(F.lit(now_micros)))
    return A.append_audit(rows, f"{state or run_folder(spark, 'audit')}/audit")


AUDIT_SQL = """
SELECT request_id, name || '_' || strftime((SELECT max(requested_at) FROM sheet_requests) AT TIME ZONE 'UTC', '%Y%m%d') || '.xlsx' AS file_name,
       (SELECT max(requested_at) FROM sheet_requests) AS Fecha, user_mail AS Usuario,
       'Planilla creada automáticamente' AS Nota,
       CAST((SELECT max(requested_at) FROM sheet_requests) AT TIME ZONE 'UTC' AS DATE) AS run_date
FROM sheet_requests WHERE name IS NOT NULL"""

def audit_workbook_run(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Write the dated audit workbooks that users ask for; returns their table rows, read back from the files."""
    root = f"{state or run_folder(spark, 'audit_workbooks')}/workbooks"
    version = snapshots.next_version(spark, root)
    books = f"{snapshots.version_path(root, version)}/files"
    # Stored, so that reading the list doesn't write the workbooks again.
    snapshots.write_snapshot(A.write_workbooks(read_table(spark, folder, "sheet_requests"), books), f"{root}/listing", version)
    listing = spark.read.parquet(snapshots.version_path(f"{root}/listing", version))
    listed = listing.select("stored_as", F.lit(None).cast("long").alias("file_id"), F.col("file_name").alias("path"))
    rows = read_purchase_tables(spark, books, listed, C.AUDIT_TABLE)
    cell = lambda name: F.col("record")[name]
    return rows.select(F.col("path").alias("file_name"), "row_no", serial_time(cell("Fecha")).alias("Fecha"), cell("Usuario").alias("Usuario"), cell("Nota").alias("Nota"))


AUDIT_WORKBOOK_SQL = """
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY requested_at, request_id) - 1)::BIGINT AS row_no,
       requested_at AS Fecha, user_mail AS Usuario, 'Planilla creada automáticamente' AS Nota
FROM (SELECT *, name || '_' || strftime(requested_at AT TIME ZONE 'UTC', '%Y%m%d') || '.xlsx' AS file_name FROM sheet_requests WHERE name IS NOT NULL)"""


#: Jobs this module offers on the command line.
JOBS = (
    "audit_sheet_log",
    "audit_workbook_run",
)
