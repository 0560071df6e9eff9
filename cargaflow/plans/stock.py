"""Purchase and stock jobs over a folder of stored tables.

Run parameters are derived from the tables so a run is reproducible: a batch
over all purchases is dated by the latest arrival and numbered after the
stock's highest batch; a single-file run takes the latest arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargaflow import config as C
from cargaflow.functions import arrival_day
from cargaflow.operators import stock as K
from cargaflow.operators.ordering import with_rank
from cargaflow.plans import sqltext as Q
from cargaflow.schemas import OUTBOX, STOCK_COLUMNS, STOCK_ROWS
from cargaflow.session import run_folder
from cargaflow.sinks import snapshots, tables
from cargaflow.sources.tables import read_table


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    return K.project_purchases(read_table(spark, folder, "purchase_rows"))


def stock(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_rows")


def files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchase_files")


# ------------------------------------------------------------------ purchases

def purchase_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Code, product, quantity and arrival text of every purchase record."""
    return purchases(spark, folder)


def qty_sql(expr: str) -> str:
    s = Q.clean(expr)
    number = r"\A[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
    return (f"CASE WHEN {s} = '' THEN 0.0 WHEN regexp_matches({s}, '{number}') "
            f"THEN TRY_CAST({s} AS DOUBLE) ELSE NULL END")


PROJECTION_SQL = f"""
SELECT file_id, row_no, coalesce(record['Código'], '') AS code,
       coalesce(record['Producto'], '') AS product, {qty_sql("record['Pedido']")} AS qty,
       record['Fecha llegada'] AS arrival_date
FROM purchase_rows"""


QUARANTINE = "file_id bigint, row_no bigint, issue string, record map<string,string>"


def quarantine_rows(rows: DataFrame, path: str) -> DataFrame:
    """Write flagged purchase rows (with their record) to the quarantine table, one partition per file.

    Flagged rows are only reported: the upsert still applies them, as the
    spreadsheet workflow did. Returns the flags read back from the table.
    """
    flags = K.purchase_issues(rows)
    records = rows.select("file_id", "row_no", "record").dropDuplicates(["file_id", "row_no"])
    tables.write_by_batch(flags.join(records, ["file_id", "row_no"]), path, "file_id")
    return rows.sparkSession.read.schema(QUARANTINE).parquet(path).select("file_id", "row_no", "issue")


def purchase_row_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Rows to quarantine: missing or blank code, quantity that is not a number; written to the quarantine table."""
    rows = read_table(spark, folder, "purchase_rows")
    return quarantine_rows(rows, f"{run_folder(spark, 'purchase_quarantine')}/quarantine")


ROW_ISSUES_SQL = f"""
SELECT DISTINCT file_id, row_no, issue FROM (
  SELECT file_id, row_no, 'missing code' AS issue FROM purchase_rows WHERE record['Código'] IS NULL
  UNION ALL SELECT file_id, row_no, 'blank code' FROM purchase_rows
    WHERE record['Código'] IS NOT NULL AND {Q.clean("record['Código']")} = ''
  UNION ALL SELECT file_id, row_no, 'bad quantity' FROM purchase_rows
    WHERE ({qty_sql("record['Pedido']")}) IS NULL
  UNION ALL SELECT file_id, row_no, 'missing quantity' FROM purchase_rows
    WHERE NOT list_contains(map_keys(record), 'Pedido'))"""


def duplicate_purchase_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows delivered more than once, identical in every column."""
    return K.duplicate_rows(read_table(spark, folder, "purchase_rows"))


DUPLICATE_ROWS_SQL = """
SELECT file_id, row_no, count(*)::BIGINT AS copies FROM purchase_rows
GROUP BY file_id, row_no, list_sort(map_entries(record)) HAVING count(*) > 1"""


def collapse_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file and code: last row's quantity and arrival, first row's product."""
    return K.collapse_per_file(purchases(spark, folder))


COLLAPSE_SQL = f"""
WITH p AS ({PROJECTION_SQL}),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id, code ORDER BY row_no DESC) rn FROM p) WHERE rn = 1),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id, code ORDER BY row_no) rn FROM p) WHERE rn = 1),
cnt AS (SELECT file_id, code, count(*)::BIGINT AS n FROM p GROUP BY file_id, code)
SELECT l.file_id, l.code, l.qty, l.arrival_date, f.product, f.row_no AS first_row_no, c.n
FROM last l JOIN first f USING (file_id, code) JOIN cnt c USING (file_id, code)"""


def processed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows processed per file, zero for a file with an empty table."""
    return K.processed_counts(files(spark, folder), read_table(spark, folder, "purchase_rows")) \
        .select("file_id", "file_name", "n")


PROCESSED_COUNTS_SQL = """
SELECT f.file_id, f.file_name, count(r.file_id)::BIGINT AS n
FROM purchase_files f LEFT JOIN purchase_rows r ON r.file_id = f.file_id
GROUP BY f.file_id, f.file_name"""


def hot_purchase_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty codes with the most purchase rows."""
    return K.hot_codes(purchases(spark, folder), 20)


HOT_CODES_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, code))::INTEGER AS rank, code, n FROM (
  SELECT code, count(*)::BIGINT AS n FROM ({PROJECTION_SQL}) GROUP BY code
  ORDER BY n DESC, code LIMIT 20)"""


def approx_qty_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of the ordered quantity per file."""
    return K.qty_quantiles(purchases(spark, folder))


def codes_not_in_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Purchased codes no stock row holds: the products a batch would insert."""
    return K.codes_not_in_stock(purchases(spark, folder), stock(spark, folder))


CODES_NOT_IN_STOCK_SQL = f"""
SELECT code, count(*)::BIGINT AS n, min(file_id) AS first_file_id FROM ({PROJECTION_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM stock_rows s WHERE s.code = p.code) GROUP BY code"""


def late_purchase_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that arrived before a file with a smaller id."""
    return K.late_files(files(spark, folder))


LATE_FILES_SQL = """
SELECT f.file_id, f.created_at, min(g.file_id) AS first_overtaken
FROM purchase_files f JOIN purchase_files g ON g.file_id < f.file_id AND f.created_at < g.created_at
GROUP BY f.file_id, f.created_at"""


# ------------------------------------------------------------------ stock

def clear_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every stock row with its order columns blanked."""
    return K.clear_orders(stock(spark, folder)).select(*STOCK_COLUMNS)


CLEAR_ORDERS_SQL = """
SELECT row_no, code, product, stock, NULL::VARCHAR AS on_order, extra, NULL::DATE AS order_date,
       NULL::DOUBLE AS ordered_qty, NULL::VARCHAR AS arrival_date, projected_stock, has_formula, batch_id
FROM stock_rows"""


def stock_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """For each stock row: whether purchases update it, and how many rows share its code."""
    return K.mark_first(stock(spark, folder))


FIRST_ROWS_SQL = """
SELECT row_no, code, row_number() OVER (PARTITION BY code ORDER BY batch_id, row_no) = 1 AS is_first,
       (count(*) OVER (PARTITION BY code))::BIGINT AS n_same
FROM stock_rows"""


def stock_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Projected stock: live formula rows recomputed, the rest as stored."""
    return K.with_projection(stock(spark, folder)).select("row_no", "projected_stock")


PROJECTED_SQL = """
SELECT row_no, CASE WHEN has_formula THEN coalesce(stock, 0) + coalesce(ordered_qty, 0)
                    ELSE projected_stock END AS projected_stock
FROM stock_rows"""


def duplicate_stock_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes held by more than one stock row, with the row purchases update."""
    return K.duplicate_codes(stock(spark, folder))


DUPLICATE_CODES_SQL = f"""
SELECT code, n_same AS n, row_no AS first_row_no FROM ({FIRST_ROWS_SQL}) WHERE is_first AND n_same > 1"""


def batch_parameters(spark: SparkSession, folder: str):
    """(run date, batch id, next free row) for one batch over all purchases."""
    f = files(spark, folder).agg(F.to_date(F.max("created_at")).alias("d")).first()
    s = stock(spark, folder).agg(F.max("batch_id").alias("b"), F.max("row_no").alias("r")).first()
    batch = 0 if s["b"] is None else int(s["b"]) + 1
    nxt = 0 if s["r"] is None else int(s["r"]) + 1
    return f["d"], batch, nxt


def upsert_stock(spark: SparkSession, folder: str, run_date=None, batch_id: int | None = None) -> DataFrame:
    """All purchases applied to the stock as one batch.

    By default the batch is dated by the latest arrival and numbered after the stock's highest batch.
    """
    default_date, default_batch, nxt = batch_parameters(spark, folder)
    run_date = default_date if run_date is None else run_date
    batch = default_batch if batch_id is None else batch_id
    p = purchases(spark, folder).join(files(spark, folder).select("file_id", "created_at"), "file_id")
    collapsed = K.collapse_batch(p, F.struct("created_at", "file_id", "row_no"))
    return K.upsert(stock(spark, folder), collapsed, run_date, batch, nxt)


def _upsert_sql(purchases_sql: str, run_date: str, batch: str, order: str) -> str:
    """SQL of one upsert given the batch's projected purchases, ordered by ``order``."""
    desc = ", ".join(c.strip() + " DESC" for c in order.split(","))
    return f"""
WITH p AS ({purchases_sql}),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY {desc}) rn FROM p) WHERE rn = 1),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY {order}) rn FROM p) WHERE rn = 1),
firsts AS (SELECT * FROM ({FIRST_ROWS_SQL}) WHERE is_first),
upd AS (
  SELECT s.row_no, s.code, s.product, s.stock,
    CASE WHEN hit THEN 'Sí' END AS on_order, s.extra,
    CASE WHEN hit THEN {run_date} END AS order_date,
    CASE WHEN hit THEN l.qty END AS ordered_qty,
    CASE WHEN hit THEN l.arrival_date END AS arrival_date,
    s.projected_stock, s.has_formula OR hit AS has_formula, s.batch_id
  FROM (SELECT s.*, (f.row_no IS NOT NULL AND s.code IN (SELECT code FROM p)) AS hit
        FROM stock_rows s LEFT JOIN firsts f ON f.row_no = s.row_no) s
  LEFT JOIN last l ON l.code = s.code),
ins AS (
  SELECT (SELECT coalesce(max(row_no) + 1, 0) FROM stock_rows)
           + row_number() OVER (ORDER BY {', '.join('f.' + c.strip() for c in order.split(','))}) - 1 AS row_no,
         l.code, f.product, 0.0 AS stock, 'Sí' AS on_order, NULL::VARCHAR AS extra, {run_date} AS order_date,
         l.qty AS ordered_qty, l.arrival_date, NULL::DOUBLE AS projected_stock, true AS has_formula,
         ({batch})::BIGINT AS batch_id
  FROM last l JOIN first f ON f.code = l.code
  WHERE NOT EXISTS (SELECT 1 FROM stock_rows s WHERE s.code = l.code))
SELECT row_no, code, product, stock, on_order, extra, order_date, ordered_qty, arrival_date,
  CASE WHEN has_formula THEN coalesce(stock, 0) + coalesce(ordered_qty, 0) ELSE projected_stock END
    AS projected_stock, has_formula, batch_id
FROM (SELECT * FROM upd UNION ALL SELECT * FROM ins)"""


UPSERT_STOCK_SQL = _upsert_sql(
    f"SELECT p.*, f.created_at FROM ({PROJECTION_SQL}) p JOIN purchase_files f USING (file_id)",
    "(SELECT CAST(max(created_at) AS DATE) FROM purchase_files)",
    "SELECT coalesce(max(batch_id) + 1, 0) FROM stock_rows",
    "created_at, file_id, row_no")


def latest_file(spark: SparkSession, folder: str):
    """(file_id, UTC arrival date) of the most recent arrival (ties to the greater id)."""
    row = (files(spark, folder)
           .agg(F.max(F.struct("created_at", "file_id", F.to_date("created_at").alias("d"))).alias("f"))
           .first()["f"])
    return int(row["file_id"]), row["d"]


def apply_file(stock_df: DataFrame, rows: DataFrame, file_id: int, run_date, next_row: int) -> DataFrame:
    """One purchases file (its projected rows) applied to ``stock_df`` as batch ``file_id``."""
    collapsed = K.collapse_batch(rows, F.col("row_no"))
    return K.upsert(stock_df, collapsed, run_date, file_id, next_row)


def purchase_batch_run(spark: SparkSession, folder: str, file_id: int | None = None, run_date=None,
                       recipient: str = C.DEFAULT_RECIPIENT, state: str | None = None) -> DataFrame:
    """One purchases file applied to the stock; snapshot, outbox and archive record written.

    By default the latest arrival, dated by its UTC arrival day. With a ``state``
    folder the run continues from the stock that the last one left there.
    """
    if file_id is None:
        file_id, arrived_on = latest_file(spark, folder)
        run_date = arrived_on if run_date is None else run_date
    f = files(spark, folder).where(F.col("file_id") == file_id)
    if run_date is None:
        run_date = f.select(F.to_date("created_at").alias("d")).first()["d"]
    rows = purchases(spark, folder).where(F.col("file_id") == file_id)
    out = state or run_folder(spark, "purchase_batch")
    newest = snapshots.read_latest(spark, f"{out}/stock", STOCK_ROWS)
    base = stock(spark, folder) if newest is None else newest
    new_stock = apply_file(base, rows, file_id, run_date, K.next_free_row(base))
    version = snapshots.write_next(new_stock, f"{out}/stock")
    counts = K.processed_counts(f, read_table(spark, folder, "purchase_rows").where(F.col("file_id") == file_id))
    tables.write_by_batch(K.notifications(counts, recipient), f"{out}/outbox", "batch_id")
    # Both writes succeeded: only now is the file recorded as archived.
    archived = f.select(F.col("file_id").alias("batch_id"), "path", F.lit(run_date).cast("date").alias("archived_on"))
    tables.write_by_batch(archived, f"{out}/archived", "batch_id")
    return snapshots.read_version(spark, f"{out}/stock", version, STOCK_ROWS)


_LATEST_FILE_SQL = "(SELECT file_id FROM purchase_files ORDER BY created_at DESC, file_id DESC LIMIT 1)"

PURCHASE_BATCH_SQL = _upsert_sql(
    f"SELECT * FROM ({PROJECTION_SQL}) WHERE file_id = {_LATEST_FILE_SQL}",
    f"(SELECT CAST(created_at AS DATE) FROM purchase_files WHERE file_id = {_LATEST_FILE_SQL})",
    _LATEST_FILE_SQL,
    "row_no")


def notification_outbox(spark: SparkSession, folder: str, recipient: str = C.DEFAULT_RECIPIENT,
                        state: str | None = None) -> DataFrame:
    """One message per purchases file (its date and how many rows it held), written to the outbox by batch id."""
    counts = K.processed_counts(files(spark, folder), read_table(spark, folder, "purchase_rows"))
    path = f"{state or run_folder(spark, 'notification_outbox')}/outbox"
    tables.write_by_batch(K.notifications(counts, recipient), path, "batch_id")
    return tables.read_batches(spark, path, OUTBOX)


OUTBOX_SQL = f"""
SELECT f.file_id AS batch_id, f.path, count(r.file_id)::BIGINT AS n, '{C.DEFAULT_RECIPIENT}' AS recipient,
  'Flow Stock actualizado - ' || strftime(CAST(f.created_at AS DATE), '%Y-%m-%d') AS subject,
  'Se procesaron ' || count(r.file_id) || ' productos desde ' || f.file_name || '.' AS body
FROM purchase_files f LEFT JOIN purchase_rows r ON r.file_id = f.file_id
GROUP BY f.file_id, f.path, f.file_name, f.created_at"""


def stock_after_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stock after applying every purchases file in arrival order, one file per batch.

    Equal to running the batches one after another: each batch clears all
    orders, so order columns come from the last file alone; a code's first row
    (or the row its first file inserted) gets the live formula once any file
    buys it. Computed in one pass keyed on code, without a per-file loop.
    """
    f = files(spark, folder).select("file_id", "created_at")
    pos = with_rank(f, ["created_at", "file_id"], "pos")
    last = pos.agg(F.max(F.struct("pos", "file_id", F.to_date("created_at").alias("d"))).alias("l")).first()["l"]
    base = stock(spark, folder)
    if last is None:
        return base
    last_id, last_date = int(last["file_id"]), last["d"]
    p = purchases(spark, folder).join(pos.select("file_id", "pos"), "file_id")
    return K.stream_final_stock(base, p, last_id, F.lit(last_date).cast("date"), K.next_free_row(base))



def arrivals_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """What arrives when: products on order and their quantities per expected day, after all purchases."""
    return K.arrivals(upsert_stock(spark, folder))


def arrival_day_sql(expr: str) -> str:
    s = Q.clean(expr)
    return f"""CASE WHEN regexp_matches({s}, '\\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\z') AND {s} >= '1900' THEN TRY_CAST({s} AS DATE)
  WHEN regexp_matches({s}, '\\A[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}\\z') AND substr({s}, 7) >= '1900'
    THEN TRY_CAST(substr({s}, 7) || '-' || substr({s}, 4, 2) || '-' || substr({s}, 1, 2) AS DATE)
  WHEN regexp_matches({s}, '\\A[0-9]+\\z') AND TRY_CAST({s} AS BIGINT) BETWEEN 61 AND 2958465
    THEN DATE '1899-12-30' + TRY_CAST({s} AS INTEGER) END"""


ARRIVALS_CALENDAR_SQL = f"""
SELECT {arrival_day_sql('arrival_date')} AS arrival_day, count(*)::BIGINT AS n_products, coalesce(sum(ordered_qty), 0.0) AS qty
FROM ({UPSERT_STOCK_SQL}) WHERE on_order = 'Sí' GROUP BY 1"""


def order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each purchases file changed against the file before it: orders added, dropped or altered.

    The stock update clears earlier orders without a trace; this tells a buyer what went missing or moved.
    """
    order = with_rank(files(spark, folder).select("file_id", "created_at"), ["created_at", "file_id"], "pos")
    orders = K.collapse_per_file(purchases(spark, folder)).select("file_id", "code", "qty", arrival_day("arrival_date").alias("arrival"))
    return K.order_changes(orders, order)


ORDER_CHANGES_SQL = f"""
WITH f AS (SELECT file_id, row_number() OVER (ORDER BY created_at, file_id) AS pos FROM purchase_files),
o AS (SELECT pos, code, qty, {arrival_day_sql('arrival_date')} AS arrival FROM ({COLLAPSE_SQL}) JOIN f USING (file_id)),
b AS (SELECT coalesce(n.pos, p.pos + 1) AS pos, coalesce(n.code, p.code) AS code,
        CASE WHEN p.pos IS NULL THEN 'added' WHEN n.pos IS NULL THEN 'dropped' ELSE 'changed' END AS change,
        p.qty AS old_qty, n.qty, p.arrival AS old_arrival, n.arrival
      FROM o n FULL JOIN o p ON p.pos + 1 = n.pos AND p.code = n.code
      WHERE n.pos IS NULL OR p.pos IS NULL OR n.qty IS DISTINCT FROM p.qty OR n.arrival IS DISTINCT FROM p.arrival)
SELECT file_id, code, change, old_qty, qty, old_arrival, arrival FROM b JOIN f USING (pos)"""


#: Jobs this module offers on the command line.
JOBS = (
    "purchase_projection",
    "purchase_row_issues",
    "duplicate_purchase_rows",
    "collapse_purchases",
    "processed_counts",
    "hot_purchase_codes",
    "approx_qty_quantiles",
    "codes_not_in_stock",
    "late_purchase_files",
    "clear_orders",
    "stock_first_rows",
    "stock_projection",
    "duplicate_stock_codes",
    "upsert_stock",
    "purchase_batch_run",
    "notification_outbox",
    "stock_after_all_files",
    "arrivals_calendar",
    "order_changes",
)
