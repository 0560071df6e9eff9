"""The purchase run on a folder of raw workbooks: read, apply in order, store, archive, notify.

Workbooks are applied one after the other, oldest first, each to the stock that the one before left. What each of them
changes is worked out in one pass over all waiting workbooks. A run writes these tables under its ``root``, all with
the same version number, and the stock last:

* ``purchase_rows``    the workbooks' purchases
* ``purchase_files``   the workbooks applied, by ``pos``
* ``orders``, ``inserted``, ``formula``    what each workbook changed
* ``messages``         one notification for each workbook
* ``failed_workbooks`` those that can't be read or have no purchases table
* ``stock``            the stock after the last workbook

A version counts once its stock is complete. Only then are workbooks moved to the archive; one that a stopped run
applied but didn't move is moved by the next run and not applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargaflow import config as C
from cargaflow.operators import stock as K
from cargaflow.operators.ordering import with_rank
from cargaflow.schemas import OUTBOX, STOCK_ROWS
from cargaflow.sinks import snapshots
from cargaflow.sinks.files import move_files
from cargaflow.sources import files as SF

#: A waiting workbook: its place in the inbox, and what the jobs know it by.
LISTING = ("stored_as", "file_id", "path", "file_name", "created_at")
APPLIED = "pos long, file_id long, path string, file_name string, created_at timestamp, stored_as string, run_date date"


def list_inbox(spark: SparkSession, inbox: str, first_id: int = 0) -> DataFrame:
    """The workbooks in a folder, numbered from ``first_id`` by modification time, then path."""
    found = SF.scan_files(spark, inbox, recursive=True).where(F.lower("file_name").endswith(".xlsx")).drop("content")
    ranked = with_rank(found, ["modified_at", "path"], "n")
    return ranked.select(F.col("path").alias("stored_as"), (F.col("n") + first_id).alias("file_id"), "path", "file_name", F.col("modified_at").alias("created_at"))


def committed(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """Rows of ``table`` from every run whose stock was stored."""
    done = set(snapshots.complete_versions(spark, f"{root}/stock"))
    paths = [snapshots.version_path(f"{root}/{table}", v) for v in snapshots.complete_versions(spark, f"{root}/{table}") if v in done]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def messages(spark: SparkSession, root: str) -> DataFrame:
    """The notifications of all applied workbooks."""
    return committed(spark, root, "messages", OUTBOX)


def apply_inbox(spark: SparkSession, inbox: str, archive: str, stock: DataFrame, root: str, listing: DataFrame | None = None,
                recipient: str = C.DEFAULT_RECIPIENT, table: str = C.PURCHASES_TABLE) -> DataFrame:
    """Apply every waiting workbook in ``inbox`` and return the stock after the last.

    Starts from the newest stock under ``root``, or from ``stock`` before the first run. ``listing`` (see ``LISTING``)
    gives the workbooks' ids and times; by default they are numbered by modification time. A workbook that can't be
    read, or has no table named ``table``, changes nothing and stays in the inbox.
    """
    newest = snapshots.read_latest(spark, f"{root}/stock", STOCK_ROWS)
    base = stock.select(*STOCK_ROWS.fieldNames()) if newest is None else newest
    applied = committed(spark, root, "purchase_files", APPLIED)
    if listing is None:
        last = applied.agg(F.max("file_id").alias("id")).first().id
        listing = list_inbox(spark, inbox, 0 if last is None else last + 1)
    move = lambda rows, version: move_files(spark, ((f"{inbox}/{r.stored_as}", f"{archive}/{version}/{r.stored_as}") for r in rows.select("stored_as").toLocalIterator()))
    version = snapshots.next_version(spark, *(f"{root}/{t}" for t in ("stock", "purchase_rows", "failed_workbooks")))

    def store(rows: DataFrame, name: str) -> DataFrame:
        snapshots.write_snapshot(rows, f"{root}/{name}", version)
        return spark.read.schema(rows.schema).parquet(snapshots.version_path(f"{root}/{name}", version))

    # Left in the inbox by a run that stopped between storing and moving.
    times = applied.select("stored_as", "created_at")
    listing = listing.select(*LISTING)
    left = listing.join(times, ["stored_as", "created_at"], "left_semi")
    waiting = listing.join(times, ["stored_as", "created_at"], "left_anti")
    found = SF.scan_files(spark, inbox, recursive=True).select(F.col("path").alias("stored_as"), "content")
    # Stored before anything is moved: later steps read the rows there.
    rows = store(SF.read_named_tables(found.join(waiting, "stored_as"), table), "purchase_rows")
    errors = rows.where("decode_error is not null").select("file_id", F.col("decode_error").alias("error"))
    unseen = waiting.join(found.select("stored_as"), "stored_as", "left_anti").select("file_id", F.lit("empty or missing file").alias("error"))
    failed = store(waiting.join(errors.unionByName(unseen), "file_id"), "failed_workbooks")
    good = waiting.join(failed.select("file_id"), "file_id", "left_anti").withColumn("run_date", F.to_date("created_at"))
    files = store(with_rank(good, ["created_at", "file_id"], "pos"), "purchase_files")
    last = files.agg(F.max("pos").alias("pos")).first().pos
    if last is not None:
        purchases = K.project_purchases(rows.where("decode_error is null"))
        changes = K.changes_per_file(base, purchases, files.select("pos", "file_id", "run_date"), K.next_free_row(base))
        orders, inserted, formula = (store(rows, name) for rows, name in zip(changes, ("orders", "inserted", "formula")))
        store(K.notifications(K.processed_counts(files, rows.where("decode_error is null")), recipient), "messages")
        after = K.materialize(base, inserted, formula, orders.where(F.col("pos") == last))
        snapshots.write_snapshot(after, f"{root}/stock", version)
        base = snapshots.read_version(spark, f"{root}/stock", version, STOCK_ROWS)
        move(files, version)
    move(left, version)
    return base


def stock_after(spark: SparkSession, root: str, stock: DataFrame, version: int, pos: int) -> DataFrame:
    """The stock as the workbook ``pos`` of run ``version`` left it; ``stock`` is the one before the first run."""
    before = snapshots.read_latest(spark, f"{root}/stock", STOCK_ROWS, below=version)
    orders, inserted, formula = (spark.read.parquet(snapshots.version_path(f"{root}/{t}", version)) for t in ("orders", "inserted", "formula"))
    upto = F.col("pos") <= pos
    return K.materialize(stock if before is None else before, inserted.where(upto), formula.where(upto), orders.where(F.col("pos") == pos))
