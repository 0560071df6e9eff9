"""Manifest intake jobs over a folder of stored tables.

Each function takes ``(spark, folder)`` where ``folder`` holds the tables as
``<name>.parquet`` and returns a DataFrame. The SQL constants beside them state
the same results in DuckDB SQL over those tables and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargaflow import config as C
from cargaflow.operators import manifests as M
from cargaflow.plans import sqltext as Q
from cargaflow.schemas import SHIPMENT_COLUMNS
from cargaflow.sources.tables import read_table


def routed(spark: SparkSession, folder: str) -> DataFrame:
    return M.route_files(read_table(spark, folder, "manifest_files"), C.MANIFEST_FOLDER)


def grid(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded rows of routed files only: the name test runs before any cell is read."""
    return M.routed_grid(routed(spark, folder), read_table(spark, folder, "manifest_cells"))


def route_manifest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files directly in the inbox that a carrier uses, with that carrier."""
    return routed(spark, folder)


ROUTED_FILES_SQL = f"SELECT file_id, path, carrier FROM ({Q.routed_files()})"


def starken_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Starken sheets: header by set priority, columns by leftmost matching heading."""
    return M.starken_shipments(grid(spark, folder)).select(*SHIPMENT_COLUMNS)


STARKEN_SHIPMENTS_SQL = Q.sheet_shipments("Starken")


def cruz_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Cruz del Sur sheets: header holding exactly ORDEN TRANSPORTE and DESTINATARIO."""
    return M.cruz_shipments(grid(spark, folder)).select(*SHIPMENT_COLUMNS)


CRUZ_SHIPMENTS_SQL = Q.sheet_shipments("Cruz del Sur")


def fedex_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """FedEx PDF tables: digit keys of eight or more, first line of the consignee."""
    return M.fedex_shipments(grid(spark, folder)).select(*SHIPMENT_COLUMNS)


FEDEX_SHIPMENTS_SQL = Q.fedex_shipments()


def correos_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Correos de Chile PDF pages with a header row: digit keys with an F-36 reference."""
    return M.correos_shipments(grid(spark, folder)).select(*SHIPMENT_COLUMNS)


CORREOS_SHIPMENTS_SQL = Q.correos_shipments()


def all_manifest_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """All four layouts, duplicates kept, with ``seq`` = rank in (path, page_no, row_no)."""
    return M.all_shipments(grid(spark, folder)).select(*SHIPMENT_COLUMNS, "seq")


ALL_SHIPMENTS_SQL = f"SELECT {Q.SHIPMENT_COLUMNS}, seq FROM ({Q.all_shipments()})"


def manifest_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Inbox to one shipment table: route, read the decoded rows, extract all layouts."""
    return all_manifest_shipments(spark, folder)


def rejected_manifest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Routed files that could not be decoded, and sheets with no valid header."""
    g = grid(spark, folder)
    return M.rejected_files(routed(spark, folder), g)


REJECTED_FILES_SQL = f"""
SELECT r.file_id, r.path, r.carrier,
  CASE WHEN r.file_id IN (SELECT file_id FROM manifest_cells WHERE decode_error IS NOT NULL)
       THEN 'undecodable' ELSE 'no header' END AS reason
FROM ({Q.routed_files()}) r
WHERE r.file_id IN (SELECT file_id FROM manifest_cells WHERE decode_error IS NOT NULL)
   OR (r.carrier IN ('Starken', 'Cruz del Sur')
       AND r.file_id NOT IN (SELECT file_id FROM ({Q.sheet_headers()})))"""


def manifest_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments extracted per routed file before the ledger check; zero when none."""
    g = grid(spark, folder)
    return M.file_counts(routed(spark, folder), M.extract_shipments(g))


FILE_COUNTS_SQL = f"""
SELECT r.file_id, r.path, r.carrier, count(s.path)::BIGINT AS n
FROM ({Q.routed_files()}) r LEFT JOIN ({Q.all_shipments()}) s ON s.path = r.path
GROUP BY r.file_id, r.path, r.carrier"""


def cruz_probe_key(spark: SparkSession, folder: str) -> DataFrame:
    """The one Cruz del Sur key to look up: first key of the last-listed file with rows."""
    return M.probe_key(M.cruz_shipments(grid(spark, folder)))


CRUZ_PROBE_KEY_SQL = f"""
SELECT path, tracking_number FROM ({Q.sheet_shipments('Cruz del Sur')})
WHERE path = (SELECT max(path) FROM ({Q.sheet_shipments('Cruz del Sur')}))
ORDER BY page_no, row_no LIMIT 1"""


def manifest_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Header row, matched set and key/consignee positions of each routed sheet."""
    return M.header_rows(M.sheet_headers(grid(spark, folder)))


HEADER_ROWS_SQL = f"""
SELECT path, carrier, header_row::BIGINT AS header_row, header_set::INTEGER AS header_set,
       key_pos::INTEGER AS key_pos, consignee_pos::INTEGER AS consignee_pos
FROM ({Q.sheet_headers()})"""

#: Jobs this module offers on the command line.
JOBS = (
    "route_manifest_files",
    "starken_shipments",
    "cruz_shipments",
    "fedex_shipments",
    "correos_shipments",
    "all_manifest_shipments",
    "manifest_intake",
    "rejected_manifest_files",
    "manifest_file_counts",
    "cruz_probe_key",
    "manifest_header_rows",
)
