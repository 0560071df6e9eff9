"""Whole jobs over a folder of stored tables, each ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name, for the command line."""
    from cargaflow.plans import audit, files, ledger, manifests, monitoring, runs, status, stock

    out: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (manifests, ledger, status, stock, audit, runs, files, monitoring):
        for name in getattr(module, "JOBS", ()):
            out[name] = getattr(module, name)
    return out
