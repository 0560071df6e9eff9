"""Physical plans of the jobs: no cartesian products or nested-loop joins, Python only where it decodes."""

from __future__ import annotations

import os

import pytest

from cargaflow.plans import ledger as PL
from cargaflow.plans import manifests as PM
from cargaflow.plans import status as PS
from cargaflow.plans import stock as PK

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_NODES = ("MapInArrow", "MapInPandas", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "FlatMapGroupsInArrow")

# Jobs whose plans hold no Python stage at all, and jobs allowed one only for parsing stored pages.
NATIVE = {
    "all_manifest_shipments": PM.all_manifest_shipments, "rejected_manifest_files": PM.rejected_manifest_files,
    "manifest_file_counts": PM.manifest_file_counts, "cruz_probe_key": PM.cruz_probe_key,
    "new_shipments": PL.new_shipments, "ledger_append": PL.ledger_append,
    "cross_carrier_collisions": PL.cross_carrier_collisions, "keys_needing_lookup": PL.keys_needing_lookup,
    "approx_distinct_keys_per_carrier": PL.approx_distinct_keys_per_carrier,
    "ledger_intake_in_arrival_order": PL.ledger_intake_in_arrival_order,
    "latest_tracking_pages": PS.latest_tracking_pages, "failed_lookups": PS.failed_lookups,
    "purchase_projection": PK.purchase_projection, "collapse_purchases": PK.collapse_purchases,
    "upsert_stock": PK.upsert_stock, "hot_purchase_codes": PK.hot_purchase_codes,
    "approx_qty_quantiles": PK.approx_qty_quantiles, "codes_not_in_stock": PK.codes_not_in_stock,
    "late_purchase_files": PK.late_purchase_files, "stock_after_all_files": PK.stock_after_all_files,
}
PAGE_PARSING = {
    "refresh_ledger_status": PS.refresh_ledger_status, "timeline_span": PS.timeline_span,
    "starken_status": PS.starken_status, "legacy_status_refresh": PS.legacy_status_refresh,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(NATIVE))
def test_native_plans(spark, data_dir, name):
    plan = _plan(NATIVE[name](spark, os.path.join(data_dir, "sf0.001")))
    for node in FORBIDDEN + PYTHON_NODES:
        assert node not in plan, node


@pytest.mark.parametrize("name", sorted(PAGE_PARSING))
def test_page_parsing_plans(spark, data_dir, name):
    plan = _plan(PAGE_PARSING[name](spark, os.path.join(data_dir, "sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, node
    assert "MapInArrow" in plan
    for node in PYTHON_NODES:
        if node != "MapInArrow":
            assert node not in plan, node


def test_ranking_partitions_follow_input_bytes(spark, data_dir):
    from cargaflow.operators import manifests as M
    from cargaflow.operators.ordering import partitions_for

    shipments = M.extract_shipments(PM.grid(spark, os.path.join(data_dir, "sf0.1")))
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partitions_for(shipments) == floor          # megabytes of input: the floor
    assert floor < partitions_for(shipments, 1 << 18) < 100
