"""Fixed schemas of the stored tables and of the jobs' outputs. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS, DT = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                         T.BooleanType(), T.TimestampType(), T.DateType())


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MANIFEST_FILES = struct(("file_id", L), ("path", S), ("file_name", S), ("modified_at", TS),
                        ("size_bytes", L))
MANIFEST_CELLS = struct(("file_id", L), ("path", S), ("page_no", I), ("row_no", L),
                        ("cells", T.ArrayType(S)), ("decode_error", S))
SHIPMENT_LEDGER = struct(("row_no", L), ("carrier", S), ("tracking_number", S), ("consignee", S),
                         ("company", S), ("reference", S), ("status", S), ("batch_id", L),
                         ("added_at", TS))
TRACKING_PAGES = struct(("response_id", L), ("carrier", S), ("tracking_number", S),
                        ("fetched_at", TS), ("html", S), ("error", S), ("attempts", I))
PURCHASE_FILES = struct(("file_id", L), ("path", S), ("file_name", S), ("created_at", TS),
                        ("size_bytes", L))
PURCHASE_ROWS = struct(("file_id", L), ("row_no", L), ("record", T.MapType(S, S)))
STOCK_ROWS = struct(("row_no", L), ("code", S), ("product", S), ("stock", D), ("on_order", S),
                    ("extra", S), ("order_date", DT), ("ordered_qty", D), ("arrival_date", S),
                    ("projected_stock", D), ("has_formula", B), ("batch_id", L))
SHEET_REQUESTS = struct(("request_id", L), ("name", S), ("user_mail", S), ("requested_at", TS))

# Raw files waiting to be read, and recorded answers of the carriers' sites.
MANIFEST_INBOX = struct(("file_id", L), ("path", S), ("file_name", S), ("modified_at", TS),
                        ("content", T.BinaryType()))
PURCHASE_WORKBOOKS = struct(("file_id", L), ("path", S), ("file_name", S), ("created_at", TS),
                            ("content", T.BinaryType()))
SITE_RESPONSES = struct(("url", S), ("attempt_no", I), ("http_status", I), ("body", S))

TABLES = {
    "manifest_files": MANIFEST_FILES,
    "manifest_cells": MANIFEST_CELLS,
    "shipment_ledger": SHIPMENT_LEDGER,
    "tracking_pages": TRACKING_PAGES,
    "purchase_files": PURCHASE_FILES,
    "purchase_rows": PURCHASE_ROWS,
    "stock_rows": STOCK_ROWS,
    "sheet_requests": SHEET_REQUESTS,
    "manifest_inbox": MANIFEST_INBOX,
    "purchase_workbooks": PURCHASE_WORKBOOKS,
    "site_responses": SITE_RESPONSES,
}

# Extracted shipment rows, in ledger field order plus their source position.
SHIPMENTS = struct(("carrier", S), ("tracking_number", S), ("consignee", S), ("company", S),
                   ("reference", S), ("status", S), ("path", S), ("page_no", I), ("row_no", L))
SHIPMENT_COLUMNS = [f.name for f in SHIPMENTS.fields]

# The ledger after an intake: stored rows keep their position, new rows carry their source.
LEDGER_OUT = struct(("carrier", S), ("tracking_number", S), ("consignee", S), ("company", S),
                    ("reference", S), ("status", S), ("batch_id", L), ("ledger_row_no", L),
                    ("source_path", S), ("source_page", I), ("source_row", L))
LEDGER_OUT_COLUMNS = [f.name for f in LEDGER_OUT.fields]

STOCK_COLUMNS = [f.name for f in STOCK_ROWS.fields]

OUTBOX = struct(("batch_id", L), ("path", S), ("n", L), ("recipient", S), ("subject", S),
                ("body", S))
AUDIT = struct(("request_id", L), ("file_name", S), ("Fecha", TS), ("Usuario", S), ("Nota", S),
               ("run_date", DT))

# What a stock stream batch stores: the rows it orders, and of what code and product those are that it inserts.
STOCK_ORDERS = struct(("row_no", L), ("on_order", S), ("order_date", DT), ("ordered_qty", D), ("arrival_date", S),
                      ("code", S), ("product", S), ("batch_id", L), ("is_new", B))
