"""Versioned table snapshots on any Hadoop file system.

A snapshot root holds one folder per version, ``v=<n>``, each a complete
Parquet table. A version counts only once Spark's ``_SUCCESS`` marker is in
it, so a reader never sees a half-written table: writing is atomic from the
reader's point of view. Writing version ``n`` again (a replayed batch) replaces
only that version.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cargaflow.session import require_utc

_VERSION = re.compile(r"\Av=(-?[0-9]+)\Z")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def _listed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version folders under ``root`` (finished or not), in increasing order: one listing call."""
    fs, path, _ = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            out.append(int(m.group(1)))
    return sorted(out)


def is_complete(spark: SparkSession, root: str, version: int) -> bool:
    fs, _, jvm = _fs(spark, root)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(version_path(root, version), "_SUCCESS")))


def complete_versions(spark: SparkSession, root: str, below: int | None = None,
                      at_least: int | None = None) -> list[int]:
    """Versions under ``root`` whose write finished, in increasing order, optionally within [at_least, below).

    Between two bounds each version is looked up, so that a long-running job doesn't list its whole history each time.
    """
    if below is not None and at_least is not None:
        return [v for v in range(at_least, below) if is_complete(spark, root, v)]
    listed = [v for v in _listed_versions(spark, root)
              if (below is None or v < below) and (at_least is None or v >= at_least)]
    return [v for v in listed if is_complete(spark, root, v)]


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """The newest finished version (below ``below`` when given), checking from the newest down."""
    if below is not None and is_complete(spark, root, below - 1):
        return below - 1
    for v in reversed(_listed_versions(spark, root)):
        if (below is None or v < below) and is_complete(spark, root, v):
            return v
    return None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def write_snapshot(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` of the snapshot at ``root``; returns its path."""
    target = version_path(root, version)
    df.write.mode("overwrite").parquet(target)
    return target


def next_version(spark: SparkSession, *roots: str) -> int:
    """A version number that none of ``roots`` holds yet, not even unfinished, and greater than all it holds."""
    return max((v for root in roots for v in _listed_versions(spark, root)), default=-1) + 1


def write_next(df: DataFrame, root: str) -> int:
    """Write ``df`` as the version after the newest one at ``root``; returns its number.

    An unfinished version is never written over, so ``df`` may be computed from any version there.
    """
    version = next_version(df.sparkSession, root)
    write_snapshot(df, root, version)
    return version


def read_version(spark: SparkSession, root: str, version: int, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str, schema: StructType, below: int | None = None) -> DataFrame | None:
    """Newest complete version (below ``below`` when given), or None when there is none."""
    version = latest_version(spark, root, below)
    if version is None:
        return None
    return read_version(spark, root, version, schema)


def open_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table read with a fixed schema, or an empty one when ``path`` does not exist."""
    require_utc(spark)
    fs, p, _ = _fs(spark, path)
    if fs.exists(p):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def read_versions(spark: SparkSession, root: str, schema: StructType, at_least: int | None = None,
                  below: int | None = None) -> DataFrame:
    """Rows of every complete version in ``[at_least, below)`` (all when not given), or an empty table."""
    versions = complete_versions(spark, root, below=below, at_least=at_least)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[version_path(root, v) for v in versions])


def accumulated(spark: SparkSession, root: str, compacted: str, below: int, schema: StructType,
                every: int, condition: str = "true") -> DataFrame:
    """Rows of every complete version below ``below``, reading at most ``every`` versions and one compaction.

    Only rows that meet ``condition`` are kept.

    At each multiple ``c`` of ``every`` the rows of all versions below ``c``
    are written once as ``compacted/v=c`` (the previous compaction plus the
    versions since), so a long-running job never re-reads its whole history.
    Writing a compaction again from the same versions gives the same rows.
    """
    base = (below // every) * every
    if base > 0 and not is_complete(spark, compacted, base):
        previous = latest_version(spark, compacted, below=base)
        merged = read_versions(spark, root, schema, at_least=previous or 0, below=base).where(condition)
        if previous is not None:
            merged = merged.unionByName(read_version(spark, compacted, previous, schema))
        write_snapshot(merged, compacted, base)
    recent = read_versions(spark, root, schema, at_least=base, below=below).where(condition)
    if base == 0:
        return recent
    return recent.unionByName(read_version(spark, compacted, base, schema))
