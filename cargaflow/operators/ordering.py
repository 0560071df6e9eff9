"""Distributed ranking: a dense 0-based position in a total order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the order columns and sorted inside each
partition; a row's rank is the number of rows in earlier partitions (a table
with one row per partition, broadcast by construction) plus its position
within its own partition.

Range bounds come from sampling and partition ids from the executing plan, so
the tagged rows are checkpointed (reliably, into the checkpoint folder) before
both branches read them: a recomputation after a lost executor or a different
adaptive coalescing would otherwise number rows differently in each branch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargaflow.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits

#: Bytes per range partition aimed at when sizing from the plan's estimate.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024
#: Inputs of less than this are ranked in one partition.
SMALL_BYTES = 1024 * 1024
#: Spark gives inputs of unknown size, such as a stream's batch, about the largest long.
UNKNOWN_BYTES = 1 << 60


def _leaf_bytes(df: DataFrame) -> tuple[int, bool]:
    """Total estimated bytes of the plan's inputs (its leaf relations), and whether the size of each is known."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total, known = 0, True
    for i in range(leaves.size()):
        size = leaves.apply(i).stats().sizeInBytes()
        size = int(size.toString()) if hasattr(size, "toString") else int(size)
        total += size if size < UNKNOWN_BYTES else 0
        known = known and size < UNKNOWN_BYTES
    return total, known


def partitions_for(df: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Number of range partitions for ``df``: the bytes it is computed from over ``target_bytes``.

    Range partitions cannot be split later by adaptive execution, so their
    number has to follow the data: the session's shuffle partitions, more when
    the plan's inputs would not fit ``target_bytes`` per task, and one for
    a small input, as each partition is stored as a file of its own. The
    inputs' sizes are used rather than the estimate of the result, which
    without column statistics multiplies the sizes of a join's two sides.
    """
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    try:
        size, known = _leaf_bytes(df)
    except Exception:  # an estimate is an optimisation only
        return floor
    if known and size < SMALL_BYTES:
        return 1
    return max(floor, -(-size // target_bytes))


def with_rank(df: DataFrame, order: Sequence[Column | str], name: str = "seq",
              num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: each row's 0-based rank in ``order`` (ties get distinct ranks)."""
    spark = df.sparkSession
    n = num_partitions or partitions_for(df)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    checkpoint_root(spark)
    tagged = (df.repartitionByRange(n, *cols)
                .sortWithinPartitions(*cols)
                .withColumn("_rk_mid", F.monotonically_increasing_id())
                .withColumn("_rk_part", F.shiftright("_rk_mid", _LOCAL_BITS))
                .withColumn("_rk_local", F.col("_rk_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
                .checkpoint(eager=True))
    counts = tagged.groupBy("_rk_part").agg(F.count(F.lit(1)).alias("_rk_n"))
    before = Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_rk_part",
                            F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias("_rk_off"))
    return (tagged.join(F.broadcast(offsets), "_rk_part")
                  .withColumn(name, (F.col("_rk_off") + F.col("_rk_local")).cast("bigint"))
                  .drop("_rk_mid", "_rk_part", "_rk_local", "_rk_off"))


def _range_tagged(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_rk_part", F.spark_partition_id())
              .checkpoint(eager=True))


def with_prior_max(df: DataFrame, order: Sequence[Column | str], value: str, name: str,
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows strictly before each row in ``order``.

    Range partitions keep each task's share bounded; a row's answer combines
    the running maximum inside its partition with the maxima of all earlier
    partitions (a table of one row per partition).
    """
    n = num_partitions or partitions_for(df)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = _range_tagged(df, cols, n)
    inside = Window.partitionBy("_rk_part").orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    per_part = tagged.groupBy("_rk_part").agg(F.max(value).alias("_rk_pmax"))
    earlier = Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_part.select("_rk_part", F.max("_rk_pmax").over(earlier).alias("_rk_prev"))
    return (tagged.withColumn("_rk_in", F.max(value).over(inside))
                  .join(F.broadcast(prefix), "_rk_part")
                  .withColumn(name, F.greatest("_rk_in", "_rk_prev"))
                  .drop("_rk_part", "_rk_in", "_rk_prev"))


def with_next_value(df: DataFrame, order: Sequence[Column | str], value: str, name: str,
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the first non-NULL ``value`` among rows strictly after each row in ``order``."""
    n = num_partitions or partitions_for(df)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = _range_tagged(df, cols, n)
    inside = Window.partitionBy("_rk_part").orderBy(*cols).rowsBetween(1, Window.unboundedFollowing)
    # One row per partition (every partition, also those without a value), so the scan of later
    # partitions can skip over empty ones.
    firsts = (tagged.groupBy("_rk_part")
                    .agg(F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*cols))).alias("_rk_first")))
    later = Window.orderBy("_rk_part").rowsBetween(1, Window.unboundedFollowing)
    suffix = firsts.select("_rk_part", F.first("_rk_first", ignorenulls=True).over(later).alias("_rk_next"))
    return (tagged.withColumn("_rk_in", F.first(value, ignorenulls=True).over(inside))
                  .join(F.broadcast(suffix), "_rk_part", "left")
                  .withColumn(name, F.coalesce("_rk_in", "_rk_next"))
                  .drop("_rk_part", "_rk_in", "_rk_next"))
