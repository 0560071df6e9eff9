"""Each query with a SQL statement of its result, run on Spark and in DuckDB over the same tables.

Compared order-insensitively, on the smallest scale and on the small tables
holding nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from cargaflow.plans import audit as PA
from cargaflow.plans import ledger as PL
from cargaflow.plans import manifests as PM
from cargaflow.plans import status as PS
from cargaflow.plans import stock as PK

TABLES = ("manifest_files", "manifest_cells", "shipment_ledger", "tracking_pages", "purchase_files",
          "purchase_rows", "stock_rows", "sheet_requests")

CASES = {
    "route_manifest_files": (PM.route_manifest_files, PM.ROUTED_FILES_SQL),
    "starken_shipments": (PM.starken_shipments, PM.STARKEN_SHIPMENTS_SQL),
    "cruz_shipments": (PM.cruz_shipments, PM.CRUZ_SHIPMENTS_SQL),
    "fedex_shipments": (PM.fedex_shipments, PM.FEDEX_SHIPMENTS_SQL),
    "correos_shipments": (PM.correos_shipments, PM.CORREOS_SHIPMENTS_SQL),
    "all_manifest_shipments": (PM.all_manifest_shipments, PM.ALL_SHIPMENTS_SQL),
    "rejected_manifest_files": (PM.rejected_manifest_files, PM.REJECTED_FILES_SQL),
    "manifest_file_counts": (PM.manifest_file_counts, PM.FILE_COUNTS_SQL),
    "cruz_probe_key": (PM.cruz_probe_key, PM.CRUZ_PROBE_KEY_SQL),
    "manifest_header_rows": (PM.manifest_header_rows, PM.HEADER_ROWS_SQL),
    "ledger_keys": (PL.ledger_keys, PL.LEDGER_KEYS_SQL),
    "new_shipments": (PL.new_shipments, PL.NEW_SHIPMENTS_SQL),
    "ledger_append": (PL.ledger_append, PL.LEDGER_APPEND_SQL),
    "ledger_intake_run": (PL.ledger_intake_run, PL.LEDGER_INTAKE_RUN_SQL),
    "ledger_intake_in_arrival_order": (PL.ledger_intake_in_arrival_order, PL.LEDGER_INTAKE_IN_ARRIVAL_ORDER_SQL),
    "ledger_snapshot": (PL.ledger_snapshot, PL.LEDGER_SNAPSHOT_SQL),
    "ledger_duplicate_keys": (PL.ledger_duplicate_keys, PL.DUPLICATE_KEYS_SQL),
    "cross_carrier_collisions": (PL.cross_carrier_collisions, PL.CROSS_CARRIER_SQL),
    "ledger_status_summary": (PL.ledger_status_summary, PL.STATUS_SUMMARY_SQL),
    "keys_needing_lookup": (PL.keys_needing_lookup, PL.KEYS_NEEDING_LOOKUP_SQL),
    "latest_tracking_pages": (PS.latest_tracking_pages, PS.LATEST_PAGES_SQL),
    "failed_lookups": (PS.failed_lookups, PS.FAILED_LOOKUPS_SQL),
    "lookup_outcomes": (PS.lookup_outcomes, PS.LOOKUP_OUTCOMES_SQL),
    "stale_lookups": (PS.stale_lookups, PS.STALE_LOOKUPS_SQL),
    "purchase_projection": (PK.purchase_projection, PK.PROJECTION_SQL),
    "purchase_row_issues": (PK.purchase_row_issues, PK.ROW_ISSUES_SQL),
    "duplicate_purchase_rows": (PK.duplicate_purchase_rows, PK.DUPLICATE_ROWS_SQL),
    "collapse_purchases": (PK.collapse_purchases, PK.COLLAPSE_SQL),
    "processed_counts": (PK.processed_counts, PK.PROCESSED_COUNTS_SQL),
    "clear_orders": (PK.clear_orders, PK.CLEAR_ORDERS_SQL),
    "stock_first_rows": (PK.stock_first_rows, PK.FIRST_ROWS_SQL),
    "stock_projection": (PK.stock_projection, PK.PROJECTED_SQL),
    "upsert_stock": (PK.upsert_stock, PK.UPSERT_STOCK_SQL),
    "hot_purchase_codes": (PK.hot_purchase_codes, PK.HOT_CODES_SQL),
    "codes_not_in_stock": (PK.codes_not_in_stock, PK.CODES_NOT_IN_STOCK_SQL),
    "duplicate_stock_codes": (PK.duplicate_stock_codes, PK.DUPLICATE_CODES_SQL),
    "late_purchase_files": (PK.late_purchase_files, PK.LATE_FILES_SQL),
    "purchase_batch_run": (PK.purchase_batch_run, PK.PURCHASE_BATCH_SQL),
    "notification_outbox": (PK.notification_outbox, PK.OUTBOX_SQL),
    "arrivals_calendar": (PK.arrivals_calendar, PK.ARRIVALS_CALENDAR_SQL),
    "order_changes": (PK.order_changes, PK.ORDER_CHANGES_SQL),
    "ledger_key_repair": (PL.ledger_key_repair, PL.LEDGER_KEY_REPAIR_SQL),
    "audit_workbook_run": (PA.audit_workbook_run, PA.AUDIT_WORKBOOK_SQL),
    "audit_sheet_log": (PA.audit_sheet_log, PA.AUDIT_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    df = job(spark, folder)
    got = _sorted(df.collect())
    rel = con.sql(sql)
    want = _sorted(rel.fetchall())
    assert df.columns == rel.columns
    assert len(got) == len(want)
    assert got == want
