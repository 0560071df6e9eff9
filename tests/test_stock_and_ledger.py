"""Hand-worked cases: appending to the ledger, a purchases batch on the stock, messages and audit rows.

Products, codes, people and mail addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cargaflow.operators import audit as A
from cargaflow.operators import ledger as L
from cargaflow.operators import stock as K
from cargaflow.schemas import LEDGER_OUT_COLUMNS, PURCHASE_FILES, PURCHASE_ROWS, SHIPMENT_LEDGER, SHIPMENTS, STOCK_ROWS

T0 = dt.datetime(2024, 1, 5)
D = dt.date(2024, 2, 1)


def test_append_keeps_batch_repeats_and_a_rerun_adds_nothing(spark):
    ledger = spark.createDataFrame([(0, "FedEx", "00123456", "Ana", "FedEx", "", "x", -1, T0)], SHIPMENT_LEDGER)
    incoming = spark.createDataFrame(
        [("Starken", k, "c", "Starken", "", "", "in/s.xlsx", 0, r) for r, k in enumerate(["00123456", "9", "9"], 1)],
        SHIPMENTS)
    appended = L.append_ledger(ledger, L.new_shipments(incoming, ledger), 4)
    rows = sorted((r.tracking_number, r.batch_id, r.source_row) for r in appended.collect())
    assert rows == [("00123456", -1, None), ("9", 4, 2), ("9", 4, 3)]
    assert appended.columns == LEDGER_OUT_COLUMNS
    as_ledger = appended.select(F.coalesce("ledger_row_no", F.lit(99) + F.col("source_row")).alias("row_no"),
                                "carrier", "tracking_number", "consignee", "company", "reference", "status",
                                "batch_id", F.lit(T0).alias("added_at"))
    assert L.new_shipments(incoming, as_ledger).count() == 0


STOCK = [  # row_no, code, product, stock, on_order, extra, order_date, ordered_qty, arrival, projected, has_formula, batch
    (0, "A", "Perno", 10.0, None, None, None, None, None, None, False, -1),
    (1, "B", "Tuerca", 5.0, "Sí", None, dt.date(2024, 1, 2), 8.0, "d0", 13.0, True, -1),
    (2, "A", "Duplicado", 1.0, None, None, None, None, None, None, False, -1),
    (3, "C", "Clavo", 2.0, None, None, None, None, None, 99.0, False, -1),
]
PURCHASES = [(7, 0, {"Código": "A", "Producto": "Otro", "Pedido": "3", "Fecha llegada": "d1"}),
             (7, 1, {"Código": "N", "Producto": "Nuevo", "Pedido": "2", "Fecha llegada": "d2"}),
             (7, 2, {"Código": "A", "Producto": "Otro", "Pedido": "7", "Fecha llegada": "d3"}),
             (7, 3, {"Código": "N", "Producto": "Cambio", "Pedido": "4", "Fecha llegada": "d4"})]


def _view(df):
    return {r.row_no: (r.code, r.product, r.on_order, r.ordered_qty, r.arrival_date, r.projected_stock, r.order_date)
            for r in df.collect()}


def test_purchases_batch_then_an_empty_file(spark):
    stock = spark.createDataFrame(STOCK, STOCK_ROWS)
    purchases = K.project_purchases(spark.createDataFrame(PURCHASES, PURCHASE_ROWS))
    after = K.upsert(stock, K.collapse_batch(purchases, F.col("row_no")), D, 7, 4)
    assert _view(after) == {
        0: ("A", "Perno", "Sí", 7.0, "d3", 17.0, D),
        1: ("B", "Tuerca", None, None, None, 5.0, None),
        2: ("A", "Duplicado", None, None, None, None, None),
        3: ("C", "Clavo", None, None, None, 99.0, None),
        4: ("N", "Nuevo", "Sí", 4.0, "d4", 4.0, D),
    }
    empty = K.project_purchases(spark.createDataFrame([], PURCHASE_ROWS))
    cleared = K.upsert(after, K.collapse_batch(empty, F.col("row_no")), D, 8, 5)
    assert {n: v[5] for n, v in _view(cleared).items()} == {0: 10.0, 1: 5.0, 2: None, 3: 99.0, 4: 0.0}
    assert all(v[2] is None and v[3] is None for v in _view(cleared).values())


def test_messages_and_audit_rows(spark):
    files = spark.createDataFrame([(7, "c/compras.xlsx", "compras.xlsx", dt.datetime(2024, 2, 1, 23, 59), 1),
                                   (8, "c/vacio.xlsx", "vacio.xlsx", dt.datetime(2024, 2, 2), 1)], PURCHASE_FILES)
    counts = K.processed_counts(files, spark.createDataFrame(PURCHASES, PURCHASE_ROWS))
    msgs = {r.batch_id: (r.n, r.subject, r.body) for r in K.notifications(counts, "bodega@example.com").collect()}
    assert msgs[7] == (4, "Flow Stock actualizado - 2024-02-01", "Se procesaron 4 productos desde compras.xlsx.")
    assert msgs[8][0] == 0
    requests = spark.createDataFrame([(1, "informe", "ana@example.com", T0), (2, None, "ana@example.com", T0),
                                      (3, " ", "luz@example.com", T0)],
                                     "request_id bigint, name string, user_mail string, requested_at timestamp")
    now = F.timestamp_micros(F.lit(int(dt.datetime(2024, 2, 1, 8, tzinfo=dt.timezone.utc).timestamp() * 1e6)))
    rows = {r.request_id: (r.file_name, r.Usuario, r.Nota, r.run_date) for r in A.audit_rows(requests, now).collect()}
    assert rows == {1: ("informe_20240201.xlsx", "ana@example.com", "Planilla creada automáticamente", D),
                    3: (" _20240201.xlsx", "luz@example.com", "Planilla creada automáticamente", D)}


def test_late_files_against_all_pairs(spark):
    import random

    from cargaflow.schemas import PURCHASE_FILES
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    # Arrival times with many ties and overtakes (made up for the test).
    files = [(i, f"c/f{i}.xlsx", f"f{i}.xlsx", base + dt.timedelta(hours=rng.randint(0, 12)), 1) for i in range(60)]
    got = sorted((r.file_id, r.first_overtaken) for r in K.late_files(spark.createDataFrame(files, PURCHASE_FILES)).collect())
    want = []
    for fid, _, _, created, _ in files:
        earlier = [g for g, _, _, c, _ in files if g < fid and created < c]
        if earlier:
            want.append((fid, min(earlier)))
    assert got == want and want


def test_all_files_in_turn_equals_applying_each_file_in_duckdb(spark, data_dir):
    import os

    import duckdb

    from cargaflow.plans import stock as PK
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("purchase_files", "purchase_rows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    con.execute(f"CREATE TABLE stock_rows AS SELECT * FROM '{folder}/stock_rows.parquet'")
    order = con.sql("SELECT file_id, CAST(created_at AS DATE) FROM purchase_files ORDER BY created_at, file_id").fetchall()
    for file_id, day in order:
        step = PK._upsert_sql(f"SELECT * FROM ({PK.PROJECTION_SQL}) WHERE file_id = {file_id}",
                              f"DATE '{day.isoformat()}'", str(file_id), "row_no")
        con.execute(f"CREATE OR REPLACE TABLE next_stock AS {step}")
        con.execute("CREATE OR REPLACE TABLE stock_rows AS SELECT * FROM next_stock")
    want = sorted(con.sql("SELECT * FROM stock_rows").fetchall(), key=str)
    got = sorted((tuple(r) for r in PK.stock_after_all_files(spark, folder).collect()), key=str)
    assert len(got) == len(want) and got == want


def test_batch_run_of_a_chosen_file_dated_by_its_arrival(spark, data_dir):
    import os

    import duckdb

    from cargaflow.plans import stock as PK
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("purchase_files", "purchase_rows", "stock_rows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    file_id, day = con.sql("SELECT file_id, CAST(created_at AS DATE) FROM purchase_files "
                           "ORDER BY created_at, file_id LIMIT 1").fetchall()[0]
    sql = PK._upsert_sql(f"SELECT * FROM ({PK.PROJECTION_SQL}) WHERE file_id = {file_id}",
                         f"DATE '{day.isoformat()}'", str(file_id), "row_no")
    want = sorted(con.sql(sql).fetchall(), key=str)
    got = sorted((tuple(r) for r in PK.purchase_batch_run(spark, folder, file_id=file_id).collect()), key=str)
    assert got == want


def test_append_with_a_chosen_batch_id(spark, data_dir):
    import os

    import duckdb

    from cargaflow.plans import ledger as PL
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for t in ("manifest_files", "manifest_cells", "shipment_ledger"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    want = sorted(((r[0], r[1], 77 if r[7] is None else r[6]) for r in con.sql(PL.LEDGER_APPEND_SQL).fetchall()), key=str)
    got = sorted(((r.carrier, r.tracking_number, r.batch_id) for r in PL.ledger_append(spark, folder, batch_id=77).collect()),
                 key=str)
    assert got == want
