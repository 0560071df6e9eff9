"""Versioned snapshots and per-batch tables: replays replace only their own batch or version."""

from __future__ import annotations

import glob
import os

from cargaflow.schemas import OUTBOX
from cargaflow.sinks import snapshots, tables

SCHEMA = "k bigint, v string"


def test_snapshot_versions_and_replay(spark, scratch):
    root = os.path.join(scratch, "stock")
    snapshots.write_snapshot(spark.createDataFrame([(1, "a")], SCHEMA), root, 0)
    snapshots.write_snapshot(spark.createDataFrame([(1, "b")], SCHEMA), root, 1)
    os.makedirs(os.path.join(root, "v=2"))                       # a version whose write never finished
    assert snapshots.complete_versions(spark, root) == [0, 1]
    assert snapshots.read_latest(spark, root, spark.createDataFrame([], SCHEMA).schema).first().v == "b"
    assert snapshots.read_latest(spark, root, spark.createDataFrame([], SCHEMA).schema, below=1).first().v == "a"
    snapshots.write_snapshot(spark.createDataFrame([(1, "c")], SCHEMA), root, 1)   # replayed batch
    assert [r.v for r in spark.read.parquet(snapshots.version_path(root, 1)).collect()] == ["c"]
    assert snapshots.read_latest(spark, os.path.join(scratch, "none"), spark.createDataFrame([], SCHEMA).schema) is None


def test_recent_versions_are_found_without_listing_the_history(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "orders")
    for version in (0, 2):
        snapshots.write_snapshot(spark.createDataFrame([(version, "a")], SCHEMA), root, version)
    os.makedirs(os.path.join(root, "v=1"))                       # a version whose write never finished
    assert snapshots.latest_version(spark, root, below=2) == 0
    monkeypatch.delattr(snapshots, "_listed_versions")
    assert snapshots.complete_versions(spark, root, at_least=0, below=3) == [0, 2]
    assert snapshots.latest_version(spark, root, below=3) == 2


def test_batch_table_replay_keeps_other_batches(spark, scratch):
    path = os.path.join(scratch, "outbox")
    def row(b, n):
        return (b, f"p{b}", n, "r", "s", "body")

    tables.write_by_batch(spark.createDataFrame([row(1, 1), row(2, 2)], OUTBOX), path, "batch_id")
    tables.write_by_batch(spark.createDataFrame([row(2, 5)], OUTBOX), path, "batch_id")
    got = sorted((r.batch_id, r.n) for r in tables.read_batches(spark, path, OUTBOX).collect())
    assert got == [(1, 1), (2, 5)]
    assert tables.read_batches(spark, path, OUTBOX).columns == OUTBOX.fieldNames()


def test_each_batch_is_written_as_one_file(spark, scratch):
    path = os.path.join(scratch, "flags")
    rows = spark.range(400).selectExpr("id", "id % 3 as batch_id").repartition(8)  # every task holds rows of every batch
    tables.write_by_batch(rows, path, "batch_id")
    assert [len(glob.glob(f"{path}/batch_id={n}/*.parquet")) for n in range(3)] == [1, 1, 1]
    assert spark.read.parquet(path).count() == 400


def test_jobs_run_their_clock_in_utc_whatever_the_session_zone(spark, data_dir):
    from cargaflow.plans import stock as PK

    folder = os.path.join(data_dir, "sf0.001")
    utc = sorted(tuple(r) for r in PK.notification_outbox(spark, folder).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        other = sorted(tuple(r) for r in PK.notification_outbox(spark, folder).collect())
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
