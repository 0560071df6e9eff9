"""Page fetching with a stand-in site, and the approximate and derived reports against exact answers.

The stand-in site and its pages are made up for the tests.
"""

from __future__ import annotations

import bisect
import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from cargaflow.plans import ledger as PL
from cargaflow.plans import status as PS
from cargaflow.plans import stock as PK
from cargaflow.schemas import SHIPMENT_LEDGER
from cargaflow.sources import fetch as SF

T0 = dt.datetime(2024, 1, 1)
FIXED = dt.datetime(2024, 5, 1, 8, 30, tzinfo=dt.timezone.utc)


def stand_in():
    tries: dict[str, int] = {}

    def fetch(url: str, timeout: float) -> str:
        tries[url] = tries.get(url, 0) + 1
        if "404" in url:
            raise RuntimeError("HTTP 404")
        if "slow" in url and tries[url] < 3:
            raise TimeoutError(f"timed out after {timeout:.0f} s")
        return f"<p>{url}</p>"

    return fetch


def test_fetch_once_per_key_with_retries_and_stored_errors(spark, scratch):
    ledger = spark.createDataFrame(
        [(i, c, k, "", "", "", None, -1, T0) for i, (c, k) in enumerate(
            [("FedEx", "1"), ("fedex", "1"), ("FEDEX ", "2"), ("Cruz del Sur", "slow"), ("Starken", "slow"),
             ("Correos de Chile", "404"), ("Cruz del sur", "404"), ("Otro", "9")])], SHIPMENT_LEDGER)
    keys = SF.lookup_keys(ledger)
    templates = {"FedEx": "f://%s", "Cruz del Sur": "c://%s", "Starken": "s://%s", "Correos de Chile": "k://%s"}
    responses = SF.fetch_responses(keys, templates, stand_in, concurrency=3, clock=lambda: FIXED)
    stored = SF.store_responses(spark, responses, os.path.join(scratch, "pages"), first_id=100)
    got = sorted((r.carrier, r.tracking_number, r.html, r.error, r.attempts) for r in stored.collect())
    assert got == [("Correos de Chile", "404", None, "HTTP 404", 1),
                   ("Cruz del Sur", "404", None, "HTTP 404", 5),
                   ("Cruz del Sur", "slow", "<p>c://slow</p>", None, 3),
                   ("FedEx", "1", "<p>f://1</p>", None, 1),
                   ("Starken", "slow", None, "timed out after 20 s", 1)]
    ids = sorted(r.response_id for r in stored.collect())
    assert ids == list(range(100, 105))
    assert {r.fetched_at for r in stored.select("fetched_at").collect()} == {FIXED.replace(tzinfo=None)}


def _con(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("shipment_ledger", "purchase_rows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_distinct_key_estimates_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.carrier: r.n_keys for r in PL.approx_distinct_keys_per_carrier(spark, folder).collect()}
    exact = dict(_con(folder).sql(PL.APPROX_DISTINCT_KEYS_SQL).fetchall())
    assert set(got) == set(exact)
    for carrier, n in exact.items():
        assert abs(got[carrier] - n) <= max(1, 0.05 * n), carrier


def test_quantity_quantiles_within_one_percent_of_rank(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.file_id: r for r in PK.approx_qty_quantiles(spark, folder).collect()}
    rows = PK.purchase_projection(spark, folder).where(F.col("qty").isNotNull()).select("file_id", "qty").collect()
    per_file: dict[int, list[float]] = {}
    for r in rows:
        per_file.setdefault(r.file_id, []).append(r.qty)
    all_files = {r.file_id for r in PK.purchase_projection(spark, folder).select("file_id").distinct().collect()}
    assert set(got) == all_files
    for fid, r in got.items():
        values = sorted(per_file.get(fid, []))
        assert r.n_qty == len(values)
        if not values:
            assert r.q50 is None and r.q90 is None
            continue
        n = len(values)
        for q, v in ((0.5, r.q50), (0.9, r.q90)):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (fid, q)


def test_timeline_span_from_events(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    events = PS.timeline_events(spark, folder).collect()
    want: dict[str, list] = {}
    for e in events:
        want.setdefault(e.tracking_number, []).append(e.event_ts)
    got = {r.tracking_number: r for r in PS.timeline_span(spark, folder).collect()}
    assert set(got) == set(want)
    for key, times in want.items():
        r = got[key]
        assert (r.first_ts, r.last_ts, r.n_events) == (min(times), max(times), len(times))
        assert abs(r.hours - (max(times) - min(times)).total_seconds() / 3600) < 1e-9
