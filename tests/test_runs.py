"""Runs that continue from what the last one left, and how often a run reads its large tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cargaflow.operators import legacy as V
from cargaflow.operators import manifests as M
from cargaflow.operators import status as S
from cargaflow.plans import ledger as PL
from cargaflow.plans import manifests as PM
from cargaflow.plans import runs as PR
from cargaflow.plans import status as PS
from cargaflow.plans import stock as PK


@pytest.fixture()
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def state():
    return tempfile.mkdtemp(prefix="state-")


def test_second_ledger_run_adds_no_rows(spark, folder, state):
    first = PR.ledger_update_run(spark, folder, state=state)
    second = PR.ledger_update_run(spark, folder, state=state)
    assert first.count() > PL.ledger(spark, folder).count()
    assert sorted(map(str, second.collect())) == sorted(map(str, first.collect()))
    assert PL.newest_ledger(spark, folder, state).inputFiles() == second.inputFiles()


def test_second_purchase_batch_keeps_the_products_of_the_first(spark, folder, state):
    files = [r.file_id for r in PK.files(spark, folder).orderBy("created_at", "file_id").collect()]
    first = PK.purchase_batch_run(spark, folder, file_id=files[0], state=state)
    added = {r.code for r in first.where(F.col("batch_id") == files[0]).collect()}
    second = PK.purchase_batch_run(spark, folder, file_id=files[1], state=state)
    assert added and added <= {r.code for r in second.collect()}


def plan_lines(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_extraction_reads_the_cells_twice(spark, folder):
    lines = plan_lines(M.extract_shipments(PM.grid(spark, folder)))
    assert sum("FileScan" in line and "cells#" in line for line in lines) == 2


@pytest.mark.parametrize("refresh", [PS.refresh_ledger_status, PS.legacy_status_refresh])
def test_refresh_reads_and_parses_pages_once_and_shuffles_none(spark, folder, refresh):
    lines = plan_lines(refresh(spark, folder))
    assert sum("FileScan" in line and "html#" in line for line in lines) == 1
    assert sum("MapInArrow" in line for line in lines) == 1
    assert not any("Exchange" in line and "html#" in line for line in lines)


def test_statuses_parsed_at_the_scan_equal_those_of_the_newest_pages(spark, folder):
    pages, latest = PS.pages(spark, folder), PS.latest(spark, folder)
    for got, statuses, events in (
        (S.newest_statuses(pages), S.page_statuses(latest), S.timeline_events(latest)),
        (S.newest_statuses(pages, V.page_rule(), lambda t: F.split(t, "\n"), keep_html=True), V.page_statuses(latest), V.timeline_events(latest)),
    ):
        want = {(r.carrier, r.tracking_number): r.status for r in statuses.collect()}
        want |= {("Cruz del Sur", r.tracking_number): r.status for r in S.latest_event(events).collect()}
        assert {(r.carrier, r.tracking_number): r.status for r in got.where("status is not null").collect()} == want
