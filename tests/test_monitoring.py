"""Late shipments and unread pages, against plain loops. Shipments and lookups of the first test are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

from cargaflow import config as C
from cargaflow.operators import monitoring as W
from cargaflow.operators import ordering
from cargaflow.operators import status as S
from cargaflow.plans import manifests as PM
from cargaflow.plans import monitoring as PW
from cargaflow.plans import status as PS
from cargaflow.sources.pages import parse_page
from cargaflow.sources.tables import read_table

START = dt.datetime(2024, 1, 1)
HOUR = dt.timedelta(hours=1)


def late(sent: dict, lookups: list, now: dt.datetime) -> dict:
    """Late shipments by key, one shipment at a time; ``sent`` has each key's consignee and time."""
    took, waiting = {}, {}
    for key, (consignee, at) in sent.items():
        seen = sorted(r[2:] for r in lookups if tuple(r[:2]) == key and r[2] >= at and r[4] is not None)
        done = [r[0] for r in seen if "entregad" in r[2].lower() and "no entregad" not in r[2].lower()]
        if done:
            took.setdefault(key[0], []).append(done[0] - at)
        else:
            waiting[key] = (consignee, at, seen[-1][2] if seen else None)
    limits = {c: min(t for t in times if 100 * sum(u <= t for u in times) >= 95 * len(times)) for c, times in took.items()}
    return {key: (*row, (now - row[1]) / HOUR, limits[key[0]] / HOUR) for key, row in waiting.items() if key[0] in limits and now - row[1] > limits[key[0]]}


def by_key(found) -> dict:
    rows = found.collect()
    assert len({tuple(r[:2]) for r in rows}) == len(rows)
    return {tuple(r[:2]): tuple(r[2:]) for r in rows}


def test_late_shipments_equal_a_loop(spark):
    """Delivery times tie, one key has half of all lookups, and Correos never delivers."""
    source = random.Random(5)
    sent = {(c, str(i)): (source.choice(["Ana", None]), START + HOUR * source.randrange(300)) for c in ("FedEx", "Starken", "Correos de Chile") for i in range(60)}
    words = {"FedEx": ["Entregado", "NO ENTREGADO", "En ruta", None], "Starken": ["Pedido entregado", "En camino", "", None], "Correos de Chile": ["No entregado"]}
    lookups = []
    for i in range(600):
        carrier = source.choice(list(words))
        key = ("FedEx", "7") if i % 2 else (carrier, str(source.randrange(70)))
        lookups.append((*key, START + HOUR * source.randrange(0, 500, 20), i, source.choice(words[key[0]][1:] if i % 2 else words[key[0]])))
    now = START + HOUR * 500
    frame = spark.createDataFrame([(*k, *v) for k, v in sent.items()], "carrier string, tracking_number string, consignee string, sent_at timestamp")
    statuses = spark.createDataFrame(lookups, "carrier string, tracking_number string, fetched_at timestamp, response_id long, status string")
    expected = late(sent, lookups, now)
    assert {k[0] for k in expected} == {"FedEx", "Starken"}
    assert by_key(W.overdue(frame, statuses, now)) == expected
    assert W.overdue(frame.limit(0), statuses.limit(0), None).count() == 0


def test_late_shipments_of_the_stored_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    at = {r.path: r.modified_at for r in read_table(spark, folder, "manifest_files").collect()}
    sent = {}
    for r in sorted(PM.all_manifest_shipments(spark, folder).collect(), key=lambda r: (at[r.path], r.path, r.page_no, r.row_no)):
        sent.setdefault((r.carrier, r.tracking_number), (r.consignee, at[r.path]))
    stored = PS.pages(spark, folder)
    lookups = [tuple(r) for r in S.lookup_statuses(stored.where("error is null")).collect() if (r.carrier, r.tracking_number) in sent]
    now = stored.agg({"fetched_at": "max"}).first()[0]
    assert by_key(PW.overdue_shipments(spark, folder)) == late(sent, lookups, now)


def test_phrases_of_unread_pages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    stored = PS.pages(spark, folder).where("error is null")
    status = {r.response_id: r.status for r in S.lookup_statuses(stored).collect()}
    unknown = {C.FEDEX: "No disponible", C.CORREOS: "En tránsito o no disponible", C.STARKEN: "No se detectó estado claro.", C.CRUZ: None}
    pages = {}
    for r in stored.collect():
        if r.carrier in unknown:
            unread = status[r.response_id] == unknown[r.carrier]
            for phrase in {re.sub("[0-9]+", "#", node.strip()) for node in parse_page(r.html)["nodes"]} - {""}:
                pages.setdefault((r.carrier, phrase), ([], []))[unread].append(r.fetched_at)
    expected = {k: (len(unread), len(read), min(unread), max(unread)) for k, (read, unread) in pages.items() if unread}
    assert expected
    assert by_key(PW.unread_page_phrases(spark, folder)) == expected


def test_phrases_of_a_page_are_made_once(spark, data_dir):
    found = W.unread_phrases(PS.pages(spark, os.path.join(data_dir, "sf0.001")))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("array_distinct(") == 1


def test_ranking_of_delivery_times_follows_the_bytes_read(spark, monkeypatch):
    used = []

    def rank(df, order, name, num_partitions=None):
        used.append(num_partitions or ordering.partitions_for(df))
        return ordering.with_rank(df, order, name, 2)

    monkeypatch.setattr(W, "with_rank", rank)
    key = "'FEDEX' carrier", "cast(id as string) tracking_number"
    sent = spark.range(50000).selectExpr(*key, "'A' consignee", "timestamp'2024-01-01 00:00:00' sent_at")
    seen = spark.range(49999).selectExpr(*key, "timestamp'2024-01-02 00:00:00' fetched_at", "id response_id", "'Entregado' status")
    found = W.overdue(sent, seen, dt.datetime(2024, 1, 5)).collect()
    assert [(r.tracking_number, r.limit_hours) for r in found] == [("49999", 24.0)]
    assert used[0] <= int(spark.conf.get("spark.sql.shuffle.partitions"))
