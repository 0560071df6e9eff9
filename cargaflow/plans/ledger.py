"""Ledger jobs: known keys, new shipments, the appended ledger and ledger reports.

The first ledger is the folder's ``shipment_ledger`` table. Runs that change
the ledger take a ``state`` folder: they start from the newest ledger version in
it, write the next one and return the table read back from it. Without one, a
run starts from the folder's table and writes under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargaflow import config as C
from cargaflow.operators import ledger as L
from cargaflow.operators import manifests as M
from cargaflow.operators.ordering import with_rank
from cargaflow.plans import manifests as PM
from cargaflow.plans import sqltext as Q
from cargaflow.schemas import LEDGER_OUT, SHIPMENT_COLUMNS, SHIPMENT_LEDGER
from cargaflow.session import run_folder
from cargaflow.sinks import snapshots
from cargaflow.sources.tables import read_table


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ledger with fixed types, or an empty ledger when none is stored."""
    return snapshots.open_table(spark, f"{folder.rstrip('/')}/shipment_ledger.parquet", SHIPMENT_LEDGER)


def newest_ledger(spark: SparkSession, folder: str, state: str | None) -> DataFrame:
    """The ledger as the last run with this ``state`` folder left it, or the stored one before the first run."""
    newest = snapshots.read_latest(spark, f"{state}/ledger", LEDGER_OUT) if state else None
    return ledger(spark, folder) if newest is None else newest


def ledger_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored tracking numbers, compared as exact strings."""
    return L.ledger_keys(ledger(spark, folder))


LEDGER_KEYS_SQL = "SELECT DISTINCT tracking_number FROM shipment_ledger"


def new_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted shipments whose key is in no ledger row, under any carrier."""
    incoming = PM.all_manifest_shipments(spark, folder)
    return L.new_shipments(incoming, ledger(spark, folder)).select(*SHIPMENT_COLUMNS, "seq")


NEW_SHIPMENTS_SQL = f"""
SELECT {Q.SHIPMENT_COLUMNS}, seq FROM ({Q.all_shipments()}) s
WHERE NOT EXISTS (SELECT 1 FROM shipment_ledger l WHERE l.tracking_number = s.tracking_number)"""


def ledger_append(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Stored rows, then new shipments stamped with ``batch_id`` (by default the next batch id)."""
    stored = ledger(spark, folder)
    # Ledger order is carried by (batch_id, source path, page, row), so no global rank is needed here.
    incoming = M.extract_shipments(PM.grid(spark, folder))
    batch = L.next_batch_id(stored) if batch_id is None else batch_id
    return L.append_ledger(stored, L.new_shipments(incoming, stored), batch)


LEDGER_APPEND_SQL = f"""
SELECT carrier, tracking_number, consignee, company, reference, status, batch_id,
       row_no AS ledger_row_no, NULL::VARCHAR AS source_path, NULL::INTEGER AS source_page,
       NULL::BIGINT AS source_row
FROM shipment_ledger
UNION ALL
SELECT carrier, tracking_number, consignee, company, reference, '' AS status,
       (SELECT coalesce(max(batch_id) + 1, 0) FROM shipment_ledger)::BIGINT AS batch_id,
       NULL::BIGINT AS ledger_row_no, path, page_no, row_no
FROM ({NEW_SHIPMENTS_SQL})"""


def store_ledger(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """``rows`` written as the next version of the ledger in ``root``, and read back."""
    version = snapshots.write_next(L.ledger_rows_out(rows), f"{root}/ledger")
    return snapshots.read_version(spark, f"{root}/ledger", version, LEDGER_OUT)


def intake(spark: SparkSession, routed: DataFrame, grid: DataFrame, stored: DataFrame, out_root: str) -> DataFrame:
    """Extract, keep unseen keys, append with a new batch id and persist; reports go beside it.

    Takes the routed files and their decoded rows. Writes the next version of each of ``out_root/ledger``,
    ``extracted``, ``rejected`` and ``file_counts``; returns the appended ledger read back.
    """
    # Taken once and stored on the shared file system; the report and the key check read it there.
    version = snapshots.write_next(M.extract_shipments(grid), f"{out_root}/extracted")
    extracted = spark.read.parquet(snapshots.version_path(f"{out_root}/extracted", version))
    snapshots.write_next(M.rejected_files(routed, grid), f"{out_root}/rejected")
    snapshots.write_next(M.file_counts(routed, extracted), f"{out_root}/file_counts")
    return store_ledger(spark, L.append_ledger(stored, L.new_shipments(extracted, stored), L.next_batch_id(stored)), out_root)


def ledger_intake_run(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The appended ledger of one intake run, written as a new snapshot version."""
    return intake(spark, PM.routed(spark, folder), PM.grid(spark, folder), newest_ledger(spark, folder, state),
                  state or run_folder(spark, "ledger_intake"))


LEDGER_INTAKE_RUN_SQL = LEDGER_APPEND_SQL


def ledger_intake_in_arrival_order(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after taking routed manifests one per batch by (modified_at, path), in one pass.

    Equal to the intake stream's final ledger: a file's rows are appended,
    with the file's id as batch id, when their key is neither stored nor
    appended by an earlier file.
    """
    routed = PM.routed(spark, folder)
    listed = read_table(spark, folder, "manifest_files").select("file_id", "modified_at")
    order = with_rank(routed.join(listed, "file_id"), ["modified_at", "path"], "pos")
    incoming = M.extract_shipments(PM.grid(spark, folder))
    return L.intake_in_arrival_order(incoming, order, ledger(spark, folder))


LEDGER_INTAKE_IN_ARRIVAL_ORDER_SQL = f"""
WITH o AS (SELECT r.file_id, r.path, row_number() OVER (ORDER BY f.modified_at, r.path) AS pos
           FROM ({Q.routed_files()}) r JOIN manifest_files f USING (file_id)),
n AS (SELECT s.*, o.file_id, o.pos FROM ({Q.all_shipments()}) s JOIN o ON o.path = s.path
      WHERE NOT EXISTS (SELECT 1 FROM shipment_ledger l WHERE l.tracking_number = s.tracking_number)),
f AS (SELECT tracking_number, min(pos) AS first_pos FROM n GROUP BY tracking_number)
SELECT carrier, tracking_number, consignee, company, reference, status, batch_id,
       row_no AS ledger_row_no, NULL::VARCHAR AS source_path, NULL::INTEGER AS source_page,
       NULL::BIGINT AS source_row
FROM shipment_ledger
UNION ALL
SELECT n.carrier, n.tracking_number, n.consignee, n.company, n.reference, '' AS status,
       n.file_id AS batch_id, NULL::BIGINT AS ledger_row_no, n.path, n.page_no, n.row_no
FROM n JOIN f ON f.tracking_number = n.tracking_number AND f.first_pos = n.pos"""


def ledger_snapshot(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The stored ledger persisted as a new snapshot version (under ``state/stored_ledger``) and read back from it."""
    root = f"{state or run_folder(spark, 'ledger_snapshot')}/stored_ledger"
    version = snapshots.write_next(ledger(spark, folder), root)
    return snapshots.read_version(spark, root, version, SHIPMENT_LEDGER)


LEDGER_SNAPSHOT_SQL = "SELECT * FROM shipment_ledger"


def ledger_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on more than one ledger row, with row count and distinct carriers."""
    return L.duplicate_keys(ledger(spark, folder))


DUPLICATE_KEYS_SQL = """
SELECT tracking_number, count(*)::BIGINT AS n_rows, count(DISTINCT carrier)::BIGINT AS n_carriers
FROM shipment_ledger GROUP BY tracking_number HAVING count(*) > 1"""


def cross_carrier_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming rows dropped only because their key is stored under another carrier."""
    incoming = M.extract_shipments(PM.grid(spark, folder))
    return L.cross_carrier_collisions(incoming, ledger(spark, folder))


CROSS_CARRIER_SQL = f"""
SELECT s.path, s.page_no, s.row_no, s.carrier, s.tracking_number,
       (SELECT list_sort(list(DISTINCT l.carrier)) FROM shipment_ledger l
        WHERE l.tracking_number = s.tracking_number) AS ledger_carriers
FROM ({Q.all_shipments()}) s
WHERE EXISTS (SELECT 1 FROM shipment_ledger l WHERE l.tracking_number = s.tracking_number)
  AND NOT EXISTS (SELECT 1 FROM shipment_ledger l WHERE l.tracking_number = s.tracking_number
                  AND lower({Q.clean('l.carrier')}) = lower(s.carrier))"""


def ledger_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per carrier and status exactly as written (NULL and '' apart)."""
    return L.status_summary(ledger(spark, folder)).select(
        "carrier", "status", F.col("n").cast("bigint"))


STATUS_SUMMARY_SQL = "SELECT carrier, status, count(*)::BIGINT AS n FROM shipment_ledger GROUP BY carrier, status"


def approx_distinct_keys_per_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct keys per canonical carrier."""
    return L.approx_distinct_keys(ledger(spark, folder))


def canonical_carrier_sql(expr: str) -> str:
    folded = f"lower({Q.clean(expr)})"
    cases = " ".join(f"WHEN {folded} = '{c.lower()}' THEN '{c}'" for c in C.CARRIERS)
    return f"CASE {cases} ELSE 'other' END"


APPROX_DISTINCT_KEYS_SQL = f"""
SELECT {canonical_carrier_sql('carrier')} AS carrier, count(DISTINCT tracking_number)::BIGINT AS n_keys
FROM shipment_ledger GROUP BY 1"""


def keys_needing_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger keys of looked-up carriers without a successful stored page."""
    return L.keys_needing_lookup(ledger(spark, folder), read_table(spark, folder, "tracking_pages"))


KEYS_NEEDING_LOOKUP_SQL = """
SELECT DISTINCT lower(carrier) AS carrier, tracking_number FROM shipment_ledger l
WHERE lower(carrier) IN ('fedex', 'correos de chile', 'starken', 'cruz del sur')
  AND NOT EXISTS (SELECT 1 FROM tracking_pages p
                  WHERE lower(p.carrier) = lower(l.carrier) AND p.tracking_number = l.tracking_number
                    AND p.error IS NULL AND p.html IS NOT NULL)"""

def ledger_key_repair(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Tracking numbers that lost leading zeros or gained ``.0`` restored, so that known shipments aren't appended again.

    The repaired ledger is stored as the next version; returns every row's old and new number.
    """
    stored = L.ledger_rows_out(newest_ledger(spark, folder, state))
    repaired = L.repaired_keys(stored, M.extract_shipments(PM.grid(spark, folder)))
    root = state or run_folder(spark, "ledger_key_repair")
    version = snapshots.write_next(repaired, f"{root}/ledger")
    written = spark.read.parquet(snapshots.version_path(f"{root}/ledger", version))
    return written.select(F.col("ledger_row_no").alias("row_no"), "old_number", "tracking_number",
                          (F.col("old_number") != F.col("tracking_number")).alias("changed"))


LEDGER_KEY_REPAIR_SQL = f"""
WITH n AS (SELECT tracking_number FROM shipment_ledger UNION SELECT tracking_number FROM ({Q.all_shipments()})),
d AS (SELECT regexp_replace(tracking_number, '\\.0$', '') AS d FROM n),
longest AS (SELECT ltrim(d, '0') AS v, max(length(d)) AS n FROM d WHERE regexp_full_match(d, '[0-9]+') GROUP BY 1),
l AS (SELECT row_no, tracking_number AS old_number, regexp_replace(tracking_number, '\\.0$', '') AS d FROM shipment_ledger)
SELECT row_no, old_number, coalesce(repeat('0', n - length(v)) || v, old_number) AS tracking_number,
       old_number <> coalesce(repeat('0', n - length(v)) || v, old_number) AS changed
FROM l LEFT JOIN longest ON regexp_full_match(d, '[0-9]+') AND v = ltrim(d, '0')"""


#: Jobs this module offers on the command line.
JOBS = (
    "ledger_keys",
    "new_shipments",
    "ledger_append",
    "ledger_intake_run",
    "ledger_intake_in_arrival_order",
    "ledger_snapshot",
    "ledger_duplicate_keys",
    "cross_carrier_collisions",
    "ledger_status_summary",
    "approx_distinct_keys_per_carrier",
    "keys_needing_lookup",
    "ledger_key_repair",
)
