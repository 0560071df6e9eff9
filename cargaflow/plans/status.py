"""Status jobs over stored tracking pages: latest pages, page rules, timelines, refresh.

Pages are parsed once per run, in one Arrow-batched Python pass; every rule
after that is a native expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargaflow import config as C
from cargaflow.operators import legacy as V
from cargaflow.operators import status as S
from cargaflow.operators.ledger import canonical_carrier
from cargaflow.plans.ledger import canonical_carrier_sql, ledger, newest_ledger, store_ledger
from cargaflow.schemas import TRACKING_PAGES
from cargaflow.session import run_folder
from cargaflow.sinks import snapshots
from cargaflow.sources.pages import page_features
from cargaflow.sources.tables import read_table


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tracking_pages")


def latest(spark: SparkSession, folder: str) -> DataFrame:
    return S.latest_pages(pages(spark, folder))


def latest_tracking_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Newest stored fetch per (carrier, tracking_number); ties to the greater response id."""
    return latest(spark, folder)


LATEST_PAGES_SQL = """
SELECT response_id, carrier, tracking_number, fetched_at, html, error, attempts FROM (
  SELECT *, row_number() OVER (PARTITION BY carrier, tracking_number
                               ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM tracking_pages) WHERE rn = 1"""


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Readable text of every stored page (scripts, styles and comments left out)."""
    p = pages(spark, folder).select("response_id", "html")
    return page_features(p, only=("text",)).select("response_id", "text")


def fedex_status(spark: SparkSession, folder: str) -> DataFrame:
    """FedEx status of each key's latest page."""
    return S.carrier_statuses(latest(spark, folder), C.FEDEX)


def correos_status(spark: SparkSession, folder: str) -> DataFrame:
    """Correos de Chile status of each key's latest page."""
    return S.carrier_statuses(latest(spark, folder), C.CORREOS)


def starken_status(spark: SparkSession, folder: str) -> DataFrame:
    """Starken status of each key's latest page, by phrase priority plus delivery date."""
    return S.carrier_statuses(latest(spark, folder), C.STARKEN)


def timeline_events(spark: SparkSession, folder: str) -> DataFrame:
    """Dated event lines of the Cruz del Sur tracking tables."""
    return S.timeline_events(latest(spark, folder))


def latest_timeline_event(spark: SparkSession, folder: str) -> DataFrame:
    """Status override text per Cruz del Sur key from its newest event."""
    return S.latest_event(S.timeline_events(latest(spark, folder)))


def timeline_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last event time, event count and hours between, per Cruz del Sur key."""
    return S.timeline_span(S.timeline_events(latest(spark, folder)))


def failed_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose latest lookup failed, with the status text the ledger receives."""
    return S.failed_lookups(S.latest_pages(pages(spark, folder).drop("html")))


FAILED_LOOKUPS_SQL = f"""
SELECT carrier, tracking_number, error, attempts,
  CASE WHEN carrier = 'Starken' THEN 'Error Selenium: ' || error
       WHEN carrier IN ('FedEx', 'Correos de Chile') THEN 'Error: ' || error END AS status
FROM ({LATEST_PAGES_SQL}) WHERE error IS NOT NULL"""


def _refreshed(spark: SparkSession, folder: str, legacy: bool = False) -> DataFrame:
    stored = ledger(spark, folder)
    if legacy:
        return V.refresh_status(stored, pages(spark, folder))
    return S.refresh_status(stored, S.newest_statuses(pages(spark, folder)))


def refresh_ledger_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row with its refreshed status."""
    return _refreshed(spark, folder).select("row_no", "carrier", "tracking_number", "status")


def apply_cruz_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Cruz del Sur ledger rows with timeline override, stored status or manual-lookup label."""
    overrides = S.latest_event(S.timeline_events(latest(spark, folder)))
    return S.apply_overrides(ledger(spark, folder), overrides).select("row_no", "tracking_number", "status")


def legacy_status_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row refreshed under the earlier rule set."""
    return _refreshed(spark, folder, legacy=True).select("row_no", "carrier", "tracking_number", "status")


REFRESH_COLUMNS = ("row_no", "carrier", "tracking_number", "consignee", "company", "reference",
                   "status", "batch_id")


def status_refresh_run(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The refreshed ledger, written as the next version of the ledger and read back.

    With a ``state`` folder the run continues from the ledger, and from the looked-up pages, that earlier runs left there.
    """
    root = state or run_folder(spark, "status_refresh")
    refreshed = S.refresh_status(newest_ledger(spark, folder, state), S.newest_statuses(all_pages(spark, folder, state)))
    return store_ledger(spark, refreshed, root).withColumnRenamed("ledger_row_no", "row_no").select(*REFRESH_COLUMNS)


def all_pages(spark: SparkSession, folder: str, state: str | None) -> DataFrame:
    """The stored tracking pages, and those that runs with this ``state`` folder looked up."""
    stored = pages(spark, folder)
    return stored.unionByName(snapshots.read_versions(spark, f"{state}/pages", TRACKING_PAGES)) if state else stored


def status_counts_after_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refreshed rows per canonical carrier and resulting status."""
    r = _refreshed(spark, folder)
    return (r.groupBy(canonical_carrier("carrier").alias("carrier"), "status")
             .agg(F.count(F.lit(1)).alias("n")))


# Refresh rules stated over the ledger and the page-derived statuses. The page
# statuses themselves come from HTML parsing, which SQL does not express, so
# the tests feed both sides the same parsed statuses (see tests/test_status.py).
CRUZ_OVERRIDES_SQL = """
SELECT l.row_no, l.tracking_number,
  coalesce(o.status, nullif(l.status, ''), 'Requiere consulta manual') AS status
FROM shipment_ledger l LEFT JOIN overrides o ON o.tracking_number = l.tracking_number
WHERE lower(l.carrier) = 'cruz del sur'"""

REFRESH_STATUS_SQL = """
SELECT l.row_no, l.carrier, l.tracking_number,
  CASE WHEN lower(l.carrier) IN ('fedex', 'correos de chile', 'starken')
         THEN coalesce(s.status, l.status)
       WHEN lower(l.carrier) = 'cruz del sur'
         THEN coalesce(o.status, nullif(l.status, ''), 'Requiere consulta manual')
       ELSE coalesce(nullif(l.status, ''), 'Sin definir') END AS status
FROM shipment_ledger l
LEFT JOIN statuses s ON lower(s.carrier) = lower(l.carrier) AND s.tracking_number = l.tracking_number
LEFT JOIN overrides o ON o.tracking_number = l.tracking_number"""

STATUS_COUNTS_SQL = f"""
SELECT {canonical_carrier_sql('carrier')} AS carrier, status, count(*)::BIGINT AS n
FROM ({REFRESH_STATUS_SQL}) GROUP BY 1, 2"""

def status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows whose refreshed status differs from the stored one (NULL-safe): the feed to notify on.

    Columns: ``row_no, carrier, tracking_number, old_status, new_status``.
    """
    stored = ledger(spark, folder).withColumn("old_status", F.col("status"))
    refreshed = S.refresh_status(stored, S.newest_statuses(pages(spark, folder)))
    return (refreshed.where(~F.col("old_status").eqNullSafe(F.col("status")))
                     .select("row_no", "carrier", "tracking_number", "old_status",
                             F.col("status").alias("new_status")))


def status_rule_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows where the current and the earlier rule set give different statuses.

    Columns: ``row_no, carrier, tracking_number, current_status, legacy_status``.
    """
    return V.refresh_differences(ledger(spark, folder), pages(spark, folder))


def lookup_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier asked, how the newest lookup of each key went: keys, failures, attempts.

    Columns: ``carrier, n_keys, n_failed, n_ok, max_attempts, retried`` (keys whose
    newest fetch took more than one attempt).
    """
    lp = S.latest_pages(pages(spark, folder).drop("html"))
    failed = F.col("error").isNotNull()
    return (lp.groupBy("carrier")
              .agg(F.count(F.lit(1)).alias("n_keys"),
                   F.count(F.when(failed, 1)).alias("n_failed"),
                   F.count(F.when(~failed, 1)).alias("n_ok"),
                   F.max("attempts").alias("max_attempts"),
                   F.count(F.when(F.col("attempts") > 1, 1)).alias("retried")))


LOOKUP_OUTCOMES_SQL = f"""
SELECT carrier, count(*)::BIGINT AS n_keys, count(*) FILTER (WHERE error IS NOT NULL)::BIGINT AS n_failed,
       count(*) FILTER (WHERE error IS NULL)::BIGINT AS n_ok, max(attempts) AS max_attempts,
       count(*) FILTER (WHERE attempts > 1)::BIGINT AS retried
FROM ({LATEST_PAGES_SQL}) GROUP BY carrier"""

def shipment_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each shipment's status changed: its periods of equal status over all successful lookups."""
    return S.status_periods(S.lookup_statuses(pages(spark, folder).where("error is null")))


#: Age beyond which a key's newest successful page is due for another lookup.
STALE_AFTER_DAYS = 7


def stale_lookups(spark: SparkSession, folder: str, days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Keys whose newest successful page is older than ``days`` before the newest fetch of all: the refetch list.

    Keys that never had a successful page are listed by keys_needing_lookup.
    Columns: ``carrier, tracking_number, last_ok_at, age_hours``.
    """
    p = pages(spark, folder)
    clock = p.agg(F.unix_micros(F.max("fetched_at")).alias("t")).first()["t"]
    ok = (p.where(F.col("error").isNull() & F.col("html").isNotNull())
           .groupBy("carrier", "tracking_number").agg(F.max("fetched_at").alias("last_ok_at")))
    age = (F.lit(clock) - F.unix_micros("last_ok_at")) / F.lit(3_600_000_000.0)
    return (ok.withColumn("age_hours", age)
              .where(F.col("age_hours") > F.lit(days * 24.0)))


STALE_LOOKUPS_SQL = f"""
SELECT carrier, tracking_number, last_ok_at,
       (epoch_us((SELECT max(fetched_at) FROM tracking_pages)) - epoch_us(last_ok_at)) / 3600000000.0 AS age_hours
FROM (SELECT carrier, tracking_number, max(fetched_at) AS last_ok_at FROM tracking_pages
      WHERE error IS NULL AND html IS NOT NULL GROUP BY carrier, tracking_number)
WHERE (epoch_us((SELECT max(fetched_at) FROM tracking_pages)) - epoch_us(last_ok_at)) / 3600000000.0 > {STALE_AFTER_DAYS * 24.0}"""


#: Jobs this module offers on the command line.
JOBS = (
    "latest_tracking_pages",
    "page_text",
    "fedex_status",
    "correos_status",
    "starken_status",
    "timeline_events",
    "latest_timeline_event",
    "timeline_span",
    "failed_lookups",
    "refresh_ledger_status",
    "apply_cruz_overrides",
    "legacy_status_refresh",
    "status_refresh_run",
    "status_counts_after_refresh",
    "status_changes",
    "status_rule_differences",
    "lookup_outcomes",
    "stale_lookups",
    "shipment_status_history",
)
