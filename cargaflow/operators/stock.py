"""Purchases and the stock table: projection, collapse, first rows, upsert, counts.

A batch clears every order, then writes the last purchase of each bought code
onto the first stock row holding that code, and appends codes the stock lacks.
All of it is one pass keyed on ``code``: the stock is shuffled once by code,
and the per-code purchase collapse and first-row tables are co-partitioned
with it, so the update is a pair of equi-joins without further exchanges.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargaflow import config as C
from cargaflow.functions import arrival_day, clean, field, to_quantity
from cargaflow.operators.ordering import with_next_value, with_prior_max, with_rank
from cargaflow.schemas import STOCK_COLUMNS

ORDER_COLUMNS = ("on_order", "order_date", "ordered_qty", "arrival_date")


# ---------------------------------------------------------------- purchases

def project_purchases(rows: DataFrame) -> DataFrame:
    """Records keyed by heading to ``file_id, row_no, code, product, qty, arrival_date``."""
    rec = F.col("record")
    return rows.select(
        "file_id", "row_no",
        F.coalesce(field(rec, C.PURCHASE_CODE), F.lit("")).alias("code"),
        F.coalesce(field(rec, C.PURCHASE_PRODUCT), F.lit("")).alias("product"),
        to_quantity(field(rec, C.PURCHASE_QTY)).alias("qty"),
        field(rec, C.PURCHASE_ARRIVAL).alias("arrival_date"))


def purchase_issues(rows: DataFrame) -> DataFrame:
    """``file_id, row_no, issue`` for rows to quarantine; identical repeats give one row."""
    rec = F.col("record")
    code = field(rec, C.PURCHASE_CODE)
    qty = field(rec, C.PURCHASE_QTY)
    has_qty_key = F.array_contains(F.map_keys(rec), F.lit(C.PURCHASE_QTY))
    issues = F.array(
        F.when(code.isNull(), F.lit("missing code")),
        F.when(code.isNotNull() & (clean(code) == ""), F.lit("blank code")),
        F.when(to_quantity(qty).isNull(), F.lit("bad quantity")),
        F.when(~has_qty_key, F.lit("missing quantity")))
    return (rows.select("file_id", "row_no", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
                .distinct())


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Rows delivered more than once, identical in every column (the map compared whole)."""
    entries = F.array_sort(F.map_entries("record"))
    return (rows.groupBy("file_id", "row_no", entries.alias("_r"))
                .agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1)
                .select("file_id", "row_no", "copies"))


def collapse_per_file(purchases: DataFrame) -> DataFrame:
    """One row per (file_id, code): last row's qty and arrival, first row's product and position."""
    return (purchases.groupBy("file_id", "code")
                     .agg(F.max_by(F.struct("qty", "arrival_date"), "row_no").alias("_last"),
                          F.min_by("product", "row_no").alias("product"),
                          F.min("row_no").alias("first_row_no"),
                          F.count(F.lit(1)).alias("n"))
                     .select("file_id", "code", F.col("_last.qty").alias("qty"),
                             F.col("_last.arrival_date").alias("arrival_date"), "product",
                             "first_row_no", "n"))


def collapse_batch(purchases: DataFrame, order: Column) -> DataFrame:
    """One row per code over a whole batch ordered by ``order``: ``code, qty, arrival_date, product, first``."""
    p = purchases.withColumn("_o", order)
    return (p.groupBy("code")
             .agg(F.max_by(F.struct("qty", "arrival_date"), "_o").alias("_last"),
                  F.min_by("product", "_o").alias("product"),
                  F.min("_o").alias("first"))
             .select("code", F.col("_last.qty").alias("qty"),
                     F.col("_last.arrival_date").alias("arrival_date"), "product", "first"))


def processed_counts(files: DataFrame, rows: DataFrame) -> DataFrame:
    counts = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    return (files.join(counts, "file_id", "left")
                 .select("file_id", "file_name", "path", "created_at",
                         F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def notifications(counts: DataFrame, recipient: str) -> DataFrame:
    """One message per processed file, dated by its UTC arrival day."""
    day = F.date_format(F.to_date("created_at"), "yyyy-MM-dd")
    return counts.select(
        F.col("file_id").alias("batch_id"), "path", "n", F.lit(recipient).alias("recipient"),
        F.format_string(C.NOTIFY_SUBJECT, day).alias("subject"),
        F.format_string(C.NOTIFY_BODY, F.col("n"), F.col("file_name")).alias("body"))


def hot_codes(purchases: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` codes with the most rows (ties by code); a bounded top-k, not a global sort."""
    top = (purchases.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
                    .orderBy(F.desc("n"), F.asc("code")).limit(k))
    w = Window.orderBy(F.desc("n"), F.asc("code"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "code", "n")


def qty_quantiles(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("qty", [0.5, 0.9], accuracy)
    return (purchases.groupBy("file_id")
                     .agg(q.alias("_q"), F.count("qty").alias("n_qty"))
                     .select("file_id", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), "n_qty"))


def codes_not_in_stock(purchases: DataFrame, stock: DataFrame) -> DataFrame:
    per_code = (purchases.groupBy("code")
                         .agg(F.count(F.lit(1)).alias("n"), F.min("file_id").alias("first_file_id")))
    return per_code.join(stock.select("code").distinct(), "code", "left_anti")


def late_files(files: DataFrame) -> DataFrame:
    """Files that arrived before some file with a smaller id, with the least such id.

    A file is late when its arrival precedes the latest arrival among smaller
    ids. The least overtaken id is the first "record" file (one arriving later
    than every smaller id) whose arrival is later than the late file's: a
    next-value scan over arrivals, with records ordered ahead of equal times.
    """
    prior = with_prior_max(files.select("file_id", "created_at"), ["file_id"], "created_at", "_prior")
    late = prior.where(F.col("created_at") < F.col("_prior"))
    records = prior.where(F.col("_prior").isNull() | (F.col("created_at") > F.col("_prior")))
    marks = (late.select("file_id", "created_at", F.lit(1).alias("_kind"),
                         F.lit(None).cast("bigint").alias("_rec"))
             .unionByName(records.select("file_id", "created_at", F.lit(0).alias("_kind"),
                                         F.col("file_id").alias("_rec"))))
    scanned = with_next_value(marks, ["created_at", "_kind", "file_id"], "_rec", "first_overtaken")
    return scanned.where(F.col("_kind") == 1).select("file_id", "created_at", "first_overtaken")


def order_changes(orders: DataFrame, files: DataFrame) -> DataFrame:
    """How each file's orders differ from those of the file before it.

    ``orders`` holds one row per file and code (``file_id, code, qty, arrival``), ``files`` each file's ``pos`` in
    order. Both sides meet on place and code, so a code that every file orders is spread over the tasks.
    """
    placed = orders.join(files.select("file_id", "pos"), "file_id").select("pos", "code", "qty", "arrival", F.lit(True).alias("here"))
    before = placed.select((F.col("pos") + 1).alias("pos"), "code", F.col("qty").alias("old_qty"), F.col("arrival").alias("old_arrival"), F.lit(True).alias("there"))
    both = placed.join(before, ["pos", "code"], "full_outer")
    same = F.col("qty").eqNullSafe(F.col("old_qty")) & F.col("arrival").eqNullSafe(F.col("old_arrival"))
    change = F.when(F.col("there").isNull(), "added").when(F.col("here").isNull(), "dropped").when(~same, "changed")
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
                .join(files.select("file_id", "pos"), "pos")  # nothing comes after the last file
                .select("file_id", "code", "change", "old_qty", "qty", "old_arrival", "arrival"))


# ---------------------------------------------------------------- stock

def clear_orders(stock: DataFrame) -> DataFrame:
    """Order flag, date, quantity and arrival blanked on every row; projection kept."""
    return stock.withColumns({
        "on_order": F.lit(None).cast("string"),
        "order_date": F.lit(None).cast("date"),
        "ordered_qty": F.lit(None).cast("double"),
        "arrival_date": F.lit(None).cast("string"),
    })


def projection(stock_col: Column, qty_col: Column, has_formula: Column, stored: Column) -> Column:
    return F.when(has_formula, F.coalesce(stock_col, F.lit(0.0)) + F.coalesce(qty_col, F.lit(0.0))) \
            .otherwise(stored)


def with_projection(stock: DataFrame) -> DataFrame:
    return stock.withColumn("projected_stock", projection(F.col("stock"), F.col("ordered_qty"),
                                                          F.col("has_formula"), F.col("projected_stock")))


def first_rows(stock: DataFrame) -> DataFrame:
    """Per exact code: the row purchases update (least batch_id, row_no) and the row count."""
    return (stock.groupBy("code")
                 .agg(F.min(F.struct("batch_id", "row_no")).alias("_f"), F.count(F.lit(1)).alias("n_same"))
                 .select("code", F.col("_f.row_no").alias("first_row_no"), "n_same"))


def mark_first(stock: DataFrame) -> DataFrame:
    firsts = first_rows(stock)
    return (stock.join(firsts, "code")
                 .select("row_no", "code", (F.col("row_no") == F.col("first_row_no")).alias("is_first"),
                         "n_same"))


def duplicate_codes(stock: DataFrame) -> DataFrame:
    return first_rows(stock).where(F.col("n_same") > 1) \
        .select("code", F.col("n_same").alias("n"), "first_row_no")


def upsert(stock: DataFrame, collapsed: DataFrame, run_date: _dt.date | Column, batch_id,
           next_row_no: int) -> DataFrame:
    """Apply one collapsed batch (``code, qty, arrival_date, product, first``) to the stock.

    ``next_row_no`` is the first free table position; new codes take positions
    from it in order of their first purchase.
    """
    d = run_date if isinstance(run_date, Column) else F.lit(run_date).cast("date")
    b = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    firsts = first_rows(stock).select("code", "first_row_no")
    bought = collapsed.select("code", F.col("qty").alias("_qty"), F.col("arrival_date").alias("_arr"))
    rows = (clear_orders(stock).join(firsts, "code")
            .join(bought.withColumn("_matched", F.lit(True)), "code", "left"))
    hit = (F.col("row_no") == F.col("first_row_no")) & F.coalesce(F.col("_matched"), F.lit(False))
    updated = rows.select(
        "row_no", "code", "product", "stock",
        F.when(hit, F.lit(C.ON_ORDER_MARK)).alias("on_order"), "extra",
        F.when(hit, d).alias("order_date"),
        F.when(hit, F.col("_qty")).alias("ordered_qty"),
        F.when(hit, F.col("_arr")).alias("arrival_date"),
        "projected_stock",
        (F.col("has_formula") | hit).alias("has_formula"),
        "batch_id")
    new = collapsed.join(firsts, "code", "left_anti")
    new = with_rank(new, ["first", "code"], "_pos")
    inserted = new.select(
        (F.lit(next_row_no) + F.col("_pos")).cast("bigint").alias("row_no"), "code", "product",
        F.lit(0.0).alias("stock"), F.lit(C.ON_ORDER_MARK).alias("on_order"),
        F.lit(None).cast("string").alias("extra"), d.alias("order_date"),
        F.col("qty").alias("ordered_qty"), "arrival_date",
        F.lit(None).cast("double").alias("projected_stock"), F.lit(True).alias("has_formula"),
        b.cast("bigint").alias("batch_id"))
    return with_projection(updated.unionByName(inserted)).select(*STOCK_COLUMNS)


def arrivals(stock: DataFrame) -> DataFrame:
    """Products on order and their quantities for each expected day; NULL holds those without a readable date."""
    return (stock.where(F.col("on_order") == C.ON_ORDER_MARK).groupBy(arrival_day("arrival_date").alias("arrival_day"))
                 .agg(F.count(F.lit(1)).alias("n_products"), F.coalesce(F.sum("ordered_qty"), F.lit(0.0)).alias("qty")))


def next_free_row(stock: DataFrame) -> int:
    row = stock.agg(F.max("row_no").alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"]) + 1


def stream_final_stock(stock: DataFrame, purchases: DataFrame, last_file_id: int, last_date: Column,
                       next_row_no: int) -> DataFrame:
    """Stock after every purchases file was applied in turn, from one keyed pass.

    ``purchases`` carries ``pos``, the file's place in arrival order. Because
    each batch clears every order, only the last file's collapse sets order
    columns; a code's first stock row keeps the live formula once any file
    bought it; a code no stock row holds is inserted once, by the first file
    that buys it, with that file's first product text and its id as batch.
    """
    first_of_code = (purchases.groupBy("code")
                     .agg(F.min(F.struct("pos", "row_no", "file_id", "product")).alias("_f")))
    last = collapse_batch(purchases.where(F.col("file_id") == last_file_id), F.col("row_no"))
    last = last.select("code", F.col("qty").alias("_qty"), F.col("arrival_date").alias("_arr"),
                       F.lit(True).alias("_in_last"))
    firsts = first_rows(stock).select("code", "first_row_no")
    rows = (clear_orders(stock).join(firsts, "code")
            .join(first_of_code.select("code", F.lit(True).alias("_bought")), "code", "left")
            .join(last, "code", "left"))
    is_first = F.col("row_no") == F.col("first_row_no")
    hit = is_first & F.coalesce(F.col("_in_last"), F.lit(False))
    updated = rows.select(
        "row_no", "code", "product", "stock",
        F.when(hit, F.lit(C.ON_ORDER_MARK)).alias("on_order"), "extra",
        F.when(hit, last_date).alias("order_date"),
        F.when(hit, F.col("_qty")).alias("ordered_qty"),
        F.when(hit, F.col("_arr")).alias("arrival_date"),
        "projected_stock",
        (F.col("has_formula") | (is_first & F.coalesce(F.col("_bought"), F.lit(False)))).alias("has_formula"),
        "batch_id")
    new = first_of_code.join(firsts, "code", "left_anti").join(last, "code", "left")
    new = with_rank(new, [F.col("_f.pos"), F.col("_f.row_no"), F.col("code")], "_rank")
    in_last = F.coalesce(F.col("_in_last"), F.lit(False))
    inserted = new.select(
        (F.lit(next_row_no) + F.col("_rank")).cast("bigint").alias("row_no"), "code",
        F.col("_f.product").alias("product"), F.lit(0.0).alias("stock"),
        F.when(in_last, F.lit(C.ON_ORDER_MARK)).alias("on_order"),
        F.lit(None).cast("string").alias("extra"),
        F.when(in_last, last_date).alias("order_date"),
        F.col("_qty").alias("ordered_qty"), F.col("_arr").alias("arrival_date"),
        F.lit(None).cast("double").alias("projected_stock"), F.lit(True).alias("has_formula"),
        F.col("_f.file_id").cast("bigint").alias("batch_id"))
    return with_projection(updated.unionByName(inserted)).select(*STOCK_COLUMNS)


# ---------------------------------------------------------------- per-batch changes

def place_purchases(existing: DataFrame, collapsed: DataFrame, next_row_no: int) -> DataFrame:
    """The stock row that each code of one purchases file goes to: ``collapsed`` with ``row_no`` and ``is_new``.

    ``existing`` holds ``code, row_no, batch_id`` of every stock row (stored and inserted so far). A code goes to its
    first stock row; codes that no row holds take the rows from ``next_row_no`` on, in order of their first purchase.
    One file buys at most as many codes as a sheet has rows: they are sent to the scan of the stock, and the few rows
    found there meet them in one partition.
    """
    present = existing.join(F.broadcast(collapsed.select("code")), "code").repartition(1)
    firsts = first_rows(present).select("code", "first_row_no")
    is_new = F.col("first_row_no").isNull()
    new_first = Window.orderBy(F.desc("is_new"), "first", "code")
    return (collapsed.join(firsts, "code", "left").withColumn("is_new", is_new)
                     .withColumn("row_no", F.coalesce("first_row_no", F.row_number().over(new_first) - 1 + F.lit(next_row_no).cast("bigint")))
                     .drop("first_row_no", "first"))


def batch_changes(placed: DataFrame, run_date: _dt.date, batch_id: int) -> DataFrame:
    """What one batch changes in the stock, from its purchases with their rows (see ``place_purchases``).

    One row for each stock row ordered now, all on the live formula from then on, with the order columns and, where
    ``is_new``, what ``inserted_rows`` needs.
    """
    return placed.select("row_no", F.lit(C.ON_ORDER_MARK).alias("on_order"), F.lit(run_date).cast("date").alias("order_date"),
                         F.col("qty").alias("ordered_qty"), "arrival_date", "code", "product",
                         F.lit(batch_id).cast("bigint").alias("batch_id"), "is_new")


def inserted_rows(changes: DataFrame) -> DataFrame:
    """The stock rows that batches added for codes no row held, order columns left NULL."""
    return changes.where("is_new").select(
        "row_no", "code", "product", F.lit(0.0).alias("stock"), F.lit(None).cast("string").alias("on_order"),
        F.lit(None).cast("string").alias("extra"), F.lit(None).cast("date").alias("order_date"),
        F.lit(None).cast("double").alias("ordered_qty"), F.lit(None).cast("string").alias("arrival_date"),
        F.lit(None).cast("double").alias("projected_stock"), F.lit(True).alias("has_formula"), "batch_id")


def changes_per_file(stock: DataFrame, purchases: DataFrame, files: DataFrame, next_row_no: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What each of many files changes when they are applied in turn, from one keyed pass.

    ``files`` has ``pos`` (place in order), ``file_id`` and ``run_date``; ``purchases`` the projected rows of those
    files. Returns the orders, the inserted rows and the existing rows put on the live formula, with the ``pos`` of the
    file that made each change. The stock
    after a file is ``materialize`` of the inserted and formula rows up to it and its own orders. A code in many files
    is collapsed to one row a file by a partial aggregate first.
    """
    collapsed = collapse_per_file(purchases).join(files, "file_id")
    firsts = first_rows(stock).select("code", F.col("first_row_no").alias("row_no"))
    first = F.min(F.struct("pos", "first_row_no", "product", "file_id"))
    new = collapsed.join(firsts, "code", "left_anti").groupBy("code").agg(first.alias("at")).select("code", "at.*")
    new = with_rank(new, ["pos", "first_row_no", "code"], "rank").withColumn("row_no", F.col("rank") + next_row_no)
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    inserted = new.select(
        "pos", "row_no", "code", "product", F.lit(0.0).alias("stock"), text.alias("on_order"), text.alias("extra"),
        F.lit(None).cast("date").alias("order_date"), number.alias("ordered_qty"), text.alias("arrival_date"),
        number.alias("projected_stock"), F.lit(True).alias("has_formula"), F.col("file_id").alias("batch_id"))
    rows = firsts.unionByName(new.select("code", "row_no"))
    orders = collapsed.join(rows, "code").select(
        "pos", "row_no", F.lit(C.ON_ORDER_MARK).alias("on_order"), F.col("run_date").alias("order_date"),
        F.col("qty").alias("ordered_qty"), "arrival_date")
    formula = orders.where(F.col("row_no") < next_row_no).groupBy("row_no").agg(F.min("pos").alias("pos"))
    return orders, inserted, formula


def materialize(seed: DataFrame, inserted: DataFrame, formula: DataFrame, orders: DataFrame) -> DataFrame:
    """The stock after a batch from its changes: every order cleared but the batch's own, rows
    inserted by any batch kept, and the live formula on every row any batch ordered."""
    flagged = formula.select("row_no").distinct().withColumn("_f", F.lit(True))
    current = orders.select("row_no", *[F.col(c).alias(f"_{c}") for c in ORDER_COLUMNS])
    rows = (clear_orders(seed.select(*STOCK_COLUMNS).unionByName(inserted.select(*STOCK_COLUMNS)))
            .join(flagged, "row_no", "left").join(current, "row_no", "left"))
    out = rows.select(
        "row_no", "code", "product", "stock", F.col("_on_order").alias("on_order"), "extra",
        F.col("_order_date").alias("order_date"), F.col("_ordered_qty").alias("ordered_qty"),
        F.col("_arrival_date").alias("arrival_date"), "projected_stock",
        (F.col("has_formula") | F.coalesce(F.col("_f"), F.lit(False))).alias("has_formula"), "batch_id")
    return with_projection(out).select(*STOCK_COLUMNS)
