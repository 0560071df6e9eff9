"""File jobs: decode the manifest inbox, read purchase workbooks, export the ledger as workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargaflow import config as C
from cargaflow.functions import clean
from cargaflow.operators.ordering import with_rank
from cargaflow.plans.ledger import store_ledger
from cargaflow.schemas import MANIFEST_CELLS, SHIPMENT_LEDGER
from cargaflow.session import run_folder
from cargaflow.sinks import snapshots
from cargaflow.sinks import workbooks as WB
from cargaflow.sources import files as SF

#: Ledger fields in the order of their display headings.
LEDGER_FIELDS = ("carrier", "tracking_number", "consignee", "company", "reference", "status")


def decode_manifest_folder(spark: SparkSession, root: str, listing: DataFrame, folder: str = C.MANIFEST_FOLDER,
                           pdf_tables: SF.PdfTables | None = None, xls_rows: SF.XlsRows | None = None) -> DataFrame:
    """Decode every listed file lying directly in ``root/folder`` into ordered headerless rows.

    ``listing`` (``file_id, path``, paths relative to ``root``) gives each
    file its id; files in subfolders are not read. Output has the
    ``manifest_cells`` layout.
    """
    found = SF.scan_files(spark, f"{root.rstrip('/')}/{folder}")
    found = found.select(F.concat(F.lit(folder.rstrip("/") + "/"), "path").alias("path"), "content")
    return SF.decode_manifests(found.join(listing.select("file_id", "path"), "path"), pdf_tables, xls_rows)


def read_purchase_tables(spark: SparkSession, root: str, listing: DataFrame, table: str = C.PURCHASES_TABLE) -> DataFrame:
    """Records of the purchases table of every listed workbook under ``root``.

    ``listing`` holds ``file_id``, ``path`` (as reported) and ``stored_as``
    (location relative to ``root``). Output: ``file_id, path, row_no, record,
    decode_error``, every body row of every file.
    """
    found = SF.scan_files(spark, root, recursive=True).select(F.col("path").alias("stored_as"), "content")
    files = found.join(listing.select("stored_as", "file_id", "path"), "stored_as")
    return SF.read_named_tables(files, table)


def export_ledger(ledger: DataFrame, folder: str, rows_per_book: int = WB.ROWS_PER_BOOK) -> DataFrame:
    """The ledger as workbooks under its six display headings, in ledger order (``row_no``)."""
    return WB.export_workbooks(ledger, folder, "row_no", LEDGER_FIELDS, C.LEDGER_HEADINGS, "ledger",
                               rows_per_book)


def ledger_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored ledger as workbooks into a fresh run folder; one row per written book."""
    stored = snapshots.open_table(spark, f"{folder.rstrip('/')}/shipment_ledger.parquet", SHIPMENT_LEDGER)
    return export_ledger(stored, f"{run_folder(spark, 'ledger_export')}/books")


def import_ledger_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """A ledger kept as workbooks (first sheet, six display headings) read back in the stored layout.

    Each workbook's header is the first row holding every display heading as
    a whole cell; fields are taken by heading, wherever the columns stand.
    Rows are numbered in file-name, then row order; every field stays text
    (no type inference), blank cells read as "". ``batch_id`` is -1
    (imported) and ``added_at`` NULL.
    """
    found = SF.scan_files(spark, root, glob="*.xlsx").withColumn("file_id", F.lit(0).cast("bigint"))
    # Stored once, since both the search for headers and the fields need the cells.
    cells = snapshots.write_snapshot(SF.decode_manifests(found.select("file_id", "path", "content")), f"{run_folder(spark, 'ledger_import')}/cells", 0)
    grid = spark.read.schema(MANIFEST_CELLS).parquet(cells)
    heads = [F.lit(h) for h in C.LEDGER_HEADINGS]
    folded = F.transform("cells", lambda x: clean(x))
    has_all = F.forall(F.array(*heads), lambda h: F.array_contains(F.col("_f"), h))
    header = (grid.where(F.col("cells").isNotNull()).withColumn("_f", folded).where(has_all)
                  .groupBy("path").agg(F.min_by("_f", "row_no").alias("_h"), F.min("row_no").alias("_hr")))
    body = grid.join(header, "path").where(F.col("row_no") > F.col("_hr"))
    fields = [F.coalesce(F.get(F.col("cells"), F.array_position("_h", h).cast("int") - 1), F.lit("")).alias(name)
              for name, h in zip(LEDGER_FIELDS, C.LEDGER_HEADINGS)]
    rows = body.select("path", "row_no", *fields)
    ranked = with_rank(rows, ["path", "row_no"], "_pos")
    return ranked.select(F.col("_pos").alias("row_no"), *LEDGER_FIELDS, F.lit(-1).cast("bigint").alias("batch_id"),
                         F.lit(None).cast("timestamp").alias("added_at")).select(*SHIPMENT_LEDGER.fieldNames())

def take_over_ledger(spark: SparkSession, workbooks: str, state: str) -> DataFrame:
    """Import a ledger kept in workbooks as the next version of the ledger under ``state``, from which later runs start."""
    stored = store_ledger(spark, import_ledger_workbooks(spark, workbooks), state)
    return stored.select(F.col("ledger_row_no").alias("row_no"), *LEDGER_FIELDS, "batch_id")


#: Jobs this module offers on the command line.
JOBS = (
    "ledger_export",
)


def shipments_from_folder(spark: SparkSession, root: str, listing: DataFrame, folder: str = C.MANIFEST_FOLDER,
                          pdf_tables: SF.PdfTables | None = None, xls_rows: SF.XlsRows | None = None) -> DataFrame:
    """The manifest intake from raw files: decode the inbox, route by name, extract all four layouts.

    ``listing`` (``manifest_files`` layout, paths relative to ``root``) names
    and identifies the files. Output as ``all_manifest_shipments``, with
    ``seq`` and ``file_id``.
    """
    from cargaflow.operators import manifests as M

    cells = decode_manifest_folder(spark, root, listing, folder, pdf_tables, xls_rows)
    return M.all_shipments(M.routed_grid(M.route_files(listing, folder), cells))


def _arrival_files(spark: SparkSession, root: str, arrival: DataFrame) -> DataFrame:
    """``file_id, path, content`` of the arriving file(s), read directly by path under ``root``."""
    rows = arrival.select("file_id", "path").collect()  # one arrival record per batch
    if not rows:
        return spark.createDataFrame([], "file_id bigint, path string, content binary")
    base = root.rstrip("/")
    found = spark.read.format("binaryFile").load([f"{base}/{r['path']}" for r in rows])
    prefix = SF.qualified(spark, base)
    rel = F.substring(F.col("path"), len(prefix) + 2, 1 << 30)
    return found.select(rel.alias("path"), "content").join(arrival.select("file_id", "path"), "path")


def decode_arrival(root: str, pdf_tables: SF.PdfTables | None = None, xls_rows: SF.XlsRows | None = None):
    """For the intake stream: a function decoding just the arriving manifest file under ``root``."""

    def cells(arrival: DataFrame) -> DataFrame:
        return SF.decode_manifests(_arrival_files(arrival.sparkSession, root, arrival), pdf_tables, xls_rows)

    return cells


def read_arrival_table(root: str, table: str = C.PURCHASES_TABLE, location=None):
    """For the stock stream: a function reading the arriving workbook's purchases table.

    ``location`` is a column over the arrival record giving the file's place
    under ``root``; by default its ``path``.
    """

    def rows(arrival: DataFrame) -> DataFrame:
        where = F.col("path") if location is None else location
        located = arrival.select("file_id", where.alias("path"))
        files = _arrival_files(arrival.sparkSession, root, located)
        return SF.read_named_tables(files, table).where(F.col("decode_error").isNull())

    return rows
