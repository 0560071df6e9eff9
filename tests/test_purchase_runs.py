"""The purchase run on a folder of workbooks, against the same batches applied one by one. The workbooks are made up."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from cargaflow.operators import stock as K
from cargaflow.plans import purchases as PP
from cargaflow.plans import stock as PK
from cargaflow.schemas import PURCHASE_ROWS, STOCK_ROWS
from cargaflow.sinks.xlsx import workbook_bytes

HEADINGS = ["Pedido", "Código", "Fecha llegada", "Producto"]
SEED = [(0, "A", "old A", 1.0, "Sí", None, dt.date(2024, 1, 1), 5.0, "soon", 6.0, True, -1),
        (1, "B", "old B", 2.0, None, "x", None, None, None, 9.0, False, -1),
        (2, "A", "second A", None, None, None, None, None, None, None, False, -1)]
BOOKS = {
    "a.xlsx": [["3", "A", "2024-01-02", "new A"], ["4", "C", None, "first C"], ["5", "C", "45292", "second C"]],
    "b.xlsx": "damaged",
    "c.xlsx": [],
    "d.xlsx": [["1,5", "D", "", None], ["7", "C", "x", "third C"], ["2", "B", None, None], ["2", None, None, None]],
    "e.xlsx": "other table",
    "f.xlsx": [["8", "E", None, "E"], ["9", "D", None, "D"]],
}


def workbook(rows: list | str) -> bytes:
    if rows == "damaged":
        return workbook_bytes([["Código"]])[:200]
    name, rows = ("Ventas", []) if rows == "other table" else ("Compras", rows)
    return workbook_bytes([["Pedidos"], HEADINGS, *rows, ["Total"]], table=(name, 1, len(rows) + 2, 4, 1, HEADINGS))


def put(inbox: str, names: list[str]) -> None:
    os.makedirs(inbox, exist_ok=True)
    for name in names:
        with open(f"{inbox}/{name}", "wb") as out:
            out.write(workbook(BOOKS[name]))
        at = dt.datetime(2024, 3, 1 + list(BOOKS).index(name), tzinfo=dt.timezone.utc).timestamp()
        os.utime(f"{inbox}/{name}", (at, at))


def without_ids(df) -> list[str]:
    """Rows with neither new row numbers nor batch ids, which differ between the two ways."""
    return sorted(str([v for k, v in r.asDict().items() if k != "batch_id" and (k != "row_no" or r.batch_id == -1)]) for r in df.collect())


def one_by_one(spark, names: list[str]):
    stock = spark.createDataFrame(SEED, STOCK_ROWS)
    for i, name in enumerate(names):
        rows = [(i, n, dict(zip(HEADINGS, row))) for n, row in enumerate(BOOKS[name])]
        purchases = K.project_purchases(spark.createDataFrame(rows, PURCHASE_ROWS))
        stock = PK.apply_file(stock, purchases, i, dt.date(2024, 3, 1 + list(BOOKS).index(name)), K.next_free_row(stock)).checkpoint()
    return stock


def test_workbooks_are_applied_in_turn_and_archived(spark, scratch):
    inbox, archive, root = f"{scratch}/inbox", f"{scratch}/archive", f"{scratch}/state"
    seed = spark.createDataFrame(SEED, STOCK_ROWS)
    put(inbox, ["d.xlsx", "a.xlsx", "b.xlsx", "c.xlsx"])
    first = PP.apply_inbox(spark, inbox, archive, seed, root)
    assert without_ids(first) == without_ids(one_by_one(spark, ["a.xlsx", "c.xlsx", "d.xlsx"]))
    assert without_ids(PP.stock_after(spark, root, seed, 0, 1)) == without_ids(one_by_one(spark, ["a.xlsx", "c.xlsx"]))
    assert os.listdir(inbox) == ["b.xlsx"] and sorted(os.listdir(f"{archive}/0")) == ["a.xlsx", "c.xlsx", "d.xlsx"]
    assert [r.file_name for r in spark.read.parquet(f"{root}/failed_workbooks/v=0").collect()] == ["b.xlsx"]

    # The next run starts from that stock. One workbook is back, as if the first run had stopped before moving it.
    put(inbox, ["e.xlsx", "f.xlsx"])
    shutil.copy2(f"{archive}/0/a.xlsx", inbox)
    second = PP.apply_inbox(spark, inbox, archive, seed, root)
    assert without_ids(second) == without_ids(one_by_one(spark, ["a.xlsx", "c.xlsx", "d.xlsx", "f.xlsx"]))
    assert sorted(os.listdir(inbox)) == ["b.xlsx", "e.xlsx"] and sorted(os.listdir(f"{archive}/1")) == ["a.xlsx", "f.xlsx"]
    sent = [(r.n, r.subject[-10:]) for r in PP.messages(spark, root).orderBy("batch_id").collect()]
    assert sent == [(3, "2024-03-01"), (0, "2024-03-03"), (4, "2024-03-04"), (2, "2024-03-06")]

    # Only workbooks that can't be applied are left: nothing changes, not even old orders.
    assert without_ids(PP.apply_inbox(spark, inbox, archive, seed, root)) == without_ids(second)
    assert second.where(F.col("on_order") == "Sí").count() == 2
