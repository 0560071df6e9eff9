"""Whole shipment runs: intake of new manifests, lookups of missing pages, and a status refresh of every row.

With a ``state`` folder each run continues from what the last one left there: ``ledger`` holds the ledger's versions,
``pages`` the looked-up pages of each run, ``extracted``, ``rejected`` and ``file_counts`` what each intake found.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargaflow.operators import ledger as L
from cargaflow.operators import legacy as V
from cargaflow.operators import lookups as K
from cargaflow.operators import manifests as M
from cargaflow.operators import status as S
from cargaflow.operators.ordering import with_rank
from cargaflow.plans import ledger as PL
from cargaflow.plans import manifests as PM
from cargaflow.plans import status as PS
from cargaflow.schemas import MANIFEST_CELLS, TRACKING_PAGES
from cargaflow.session import run_folder
from cargaflow.sinks import snapshots
from cargaflow.sources.fetch import FETCHED
from cargaflow.sources.files import decode_manifests
from cargaflow.sources.tables import read_table

#: From keys with their URLs to one fetched page each, stamped with the given time.
Ask = Callable[[DataFrame, dt.datetime], DataFrame]


def update_ledger(spark: SparkSession, folder: str, stored: DataFrame, out_root: str,
                  rules: str = "current") -> DataFrame:
    """Append unseen shipments, refresh every status from stored pages, persist the new ledger.

    The appended ledger is written first (a run that stops after the intake
    keeps its new rows); the refreshed ledger is the next version of the same
    table, ``out_root/ledger``, and is returned.
    ``rules="legacy"`` refreshes under the earlier rule set.
    """
    appended = PL.intake(spark, PM.routed(spark, folder), PM.grid(spark, folder), stored, out_root)
    if rules == "legacy":
        refreshed = V.refresh_status(appended, PS.pages(spark, folder))
    elif rules == "current":
        refreshed = S.refresh_status(appended, S.newest_statuses(PS.pages(spark, folder)))
    else:
        raise ValueError(f"unknown rule set {rules!r}")
    return PL.store_ledger(spark, refreshed, out_root)


def ledger_update_run(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Route and extract all manifests, append unseen keys, refresh statuses, write the ledger."""
    return update_ledger(spark, folder, PL.newest_ledger(spark, folder, state), state or run_folder(spark, "ledger_update"))


def look_up_missing(spark: SparkSession, ledger: DataFrame, pages: DataFrame, ask: Ask, out_root: str,
                    now: dt.datetime | None = None) -> DataFrame:
    """Ask once for every ledger key without a successful page; returns the new pages.

    They are stored as the next version of ``out_root/pages`` before anything is derived from them, failures too.
    Each is its key's latest page: never older than a stored one, and with a greater id.
    """
    last = pages.agg(F.max("response_id").alias("id"), F.max("fetched_at").alias("at"), F.unix_micros(F.max("fetched_at")).alias("us")).first()
    now = now or dt.datetime.now(dt.timezone.utc)
    if last.us is not None:
        now = max(now, dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=last.us))
    answers = ask(K.page_urls(L.keys_needing_lookup(ledger, pages)), now)
    # Stored as they come, since numbering reads them more than once and asking again may give other answers.
    version = snapshots.write_next(answers, f"{out_root}/answers")
    stored = snapshots.read_version(spark, f"{out_root}/answers", version, FETCHED)
    numbered = with_rank(stored, ["carrier", "tracking_number"], "n")
    first = 0 if last.id is None else last.id + 1
    new = numbered.withColumn("response_id", F.col("n") + first).select(*TRACKING_PAGES.fieldNames())
    version = snapshots.write_next(new, f"{out_root}/pages")
    return snapshots.read_version(spark, f"{out_root}/pages", version, TRACKING_PAGES)


def refresh_with_lookups(spark: SparkSession, folder: str, ledger: DataFrame, ask: Ask | None, out_root: str,
                         state: str | None, now: dt.datetime | None = None) -> DataFrame:
    """Look up what is missing, then refresh every status from all pages and store the ledger's next version.

    Without ``ask`` the answers come from the folder's recorded ``site_responses``.
    """
    pages = PS.all_pages(spark, folder, state)
    ask = ask or (lambda keys, at: K.recorded_answers(keys, read_table(spark, folder, "site_responses"), at))
    new = look_up_missing(spark, ledger, pages, ask, out_root, now)
    return PL.store_ledger(spark, S.refresh_status(ledger, S.newest_statuses(pages.unionByName(new))), out_root)


def lookup_refresh_run(spark: SparkSession, folder: str, state: str | None = None, ask: Ask | None = None) -> DataFrame:
    """Look up every ledger key without a successful page, keep the answers, and refresh all statuses."""
    root = state or run_folder(spark, "lookup_refresh")
    refreshed = refresh_with_lookups(spark, folder, PL.newest_ledger(spark, folder, state), ask, root, state)
    return refreshed.withColumnRenamed("ledger_row_no", "row_no").select(*PS.REFRESH_COLUMNS)


def ledger_folder_run(spark: SparkSession, folder: str, state: str | None = None, ask: Ask | None = None) -> DataFrame:
    """The whole shipment run from raw manifests: decode, extract, append, look up, refresh, store.

    ``manifest_inbox`` holds the files. Only those that a carrier uses are decoded, once; files that can't be read and
    sheets without a header are reported in ``rejected``.
    """
    root = state or run_folder(spark, "ledger_folder")
    files = read_table(spark, folder, "manifest_inbox")
    routed = M.route_files(files)
    cells = decode_manifests(files.join(routed.select("file_id"), "file_id", "left_semi"))
    version = snapshots.write_next(cells, f"{root}/cells")
    grid = M.routed_grid(routed, snapshots.read_version(spark, f"{root}/cells", version, MANIFEST_CELLS))
    appended = PL.intake(spark, routed, grid, PL.newest_ledger(spark, folder, state), root)
    return refresh_with_lookups(spark, folder, appended, ask, root, state)


#: Jobs this module offers on the command line.
JOBS = (
    "ledger_update_run",
    "lookup_refresh_run",
    "ledger_folder_run",
)
