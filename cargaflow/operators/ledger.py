"""Ledger operators: known keys, new shipments, append, duplicate and collision reports.

Tracking numbers are compared as exact strings everywhere; the carrier is not
part of the de-duplication key. Joins are on the key alone, and a hot key on
the incoming side is split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargaflow import config as C
from cargaflow.functions import clean
from cargaflow.schemas import LEDGER_OUT_COLUMNS


def ledger_keys(ledger: DataFrame) -> DataFrame:
    """Distinct stored tracking numbers."""
    return ledger.select("tracking_number").distinct()


def new_shipments(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """Incoming rows whose tracking number is in no ledger row; repeats in the batch survive."""
    # The ledger's repeated keys stay: with a distinct() here, a hot key could not be split.
    return incoming.join(ledger.select("tracking_number"), "tracking_number", "left_anti")


def ledger_rows_out(ledger: DataFrame) -> DataFrame:
    """Stored rows in the appended-ledger layout, which rows written by an earlier run have already."""
    if "ledger_row_no" in ledger.columns:
        return ledger.select(*LEDGER_OUT_COLUMNS)
    return ledger.select("carrier", "tracking_number", "consignee", "company", "reference",
                         "status", F.col("batch_id").cast("bigint"),
                         F.col("row_no").alias("ledger_row_no"),
                         F.lit(None).cast("string").alias("source_path"),
                         F.lit(None).cast("int").alias("source_page"),
                         F.lit(None).cast("bigint").alias("source_row"))


def new_rows_out(new: DataFrame, batch_id) -> DataFrame:
    b = batch_id if not isinstance(batch_id, int) else F.lit(batch_id)
    return new.select("carrier", "tracking_number", "consignee", "company", "reference",
                      F.lit("").alias("status"), b.cast("bigint").alias("batch_id"),
                      F.lit(None).cast("bigint").alias("ledger_row_no"),
                      F.col("path").alias("source_path"), F.col("page_no").alias("source_page"),
                      F.col("row_no").alias("source_row"))


def append_ledger(ledger: DataFrame, new: DataFrame, batch_id) -> DataFrame:
    """Stored rows first (by ``ledger_row_no``), then new rows (by their ``seq``); none deleted."""
    return ledger_rows_out(ledger).unionByName(new_rows_out(new, batch_id)).select(*LEDGER_OUT_COLUMNS)


def next_batch_id(ledger: DataFrame):
    """``max(batch_id) + 1`` of the ledger (0 for an empty one), as a Python int."""
    row = ledger.agg(F.max("batch_id").alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"]) + 1


def duplicate_keys(ledger: DataFrame) -> DataFrame:
    """Tracking numbers on more than one row, with row count and distinct carriers."""
    return (ledger.groupBy("tracking_number")
                  .agg(F.count(F.lit(1)).alias("n_rows"),
                       F.countDistinct("carrier").alias("n_carriers"))
                  .where(F.col("n_rows") > 1))


def cross_carrier_collisions(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """Incoming rows dropped only because the key is stored under another carrier.

    The ledger side is reduced to one row per key holding its distinct carrier
    spellings (bounded by the carrier vocabulary, built by partial aggregation).
    """
    carriers = (ledger.select("tracking_number", "carrier").distinct()
                      .groupBy("tracking_number")
                      .agg(F.array_sort(F.collect_list("carrier")).alias("ledger_carriers"),
                           F.collect_set(F.lower(clean("carrier"))).alias("_folded")))
    joined = incoming.join(carriers, "tracking_number")
    same = F.array_contains(F.col("_folded"), F.lower(F.col("carrier")))
    return (joined.where(~same)
                  .select("path", "page_no", "row_no", "carrier", "tracking_number", "ledger_carriers"))


def status_summary(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("carrier", "status").agg(F.count(F.lit(1)).alias("n"))


def canonical_carrier(c) -> F.Column:
    """The canonical carrier name equal to ``clean(c)`` ignoring case, else ``other``."""
    folded = F.lower(clean(c))
    out = None
    for name in C.CARRIERS:
        out = (F.when(folded == name.lower(), F.lit(name)) if out is None
               else out.when(folded == name.lower(), F.lit(name)))
    return out.otherwise(F.lit("other"))


def approx_distinct_keys(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tracking numbers per canonical carrier."""
    return (ledger.groupBy(canonical_carrier("carrier").alias("carrier"))
                  .agg(F.approx_count_distinct("tracking_number", rsd).cast("bigint").alias("n_keys")))


def repaired_keys(ledger: DataFrame, incoming: DataFrame) -> DataFrame:
    """The ledger with ``old_number`` and its tracking numbers in the longest form that is known of them.

    A number that went through a workbook's number cell may have gained ``.0`` or lost leading zeros. Numbers that are
    equal but for these are one, whatever their carrier; both tables' numbers count. Others stay as they are.
    """
    def digits(c: str) -> Column:
        plain = F.regexp_replace(c, r"\.0\z", "")
        return F.when(plain.rlike(r"\A[0-9]+\z"), plain)

    value = lambda c: F.regexp_replace(digits(c), r"\A0+", "")
    numbers = ledger.select("tracking_number").unionByName(incoming.select("tracking_number"))
    longest = (numbers.select(value("tracking_number").alias("_v"), F.length(digits("tracking_number")).alias("_n"))
                      .where(F.col("_v").isNotNull()).groupBy("_v").agg(F.max("_n").alias("_n")))
    rows = ledger.withColumn("old_number", F.col("tracking_number")).withColumn("_v", value("tracking_number"))
    known = rows.where(F.col("_v").isNotNull()).join(longest, "_v")
    known = known.withColumn("tracking_number", F.concat(F.repeat(F.lit("0"), F.col("_n") - F.length("_v")), F.col("_v")))
    other = rows.where(F.col("_v").isNull())
    return known.select(*ledger.columns, "old_number").unionByName(other.select(*ledger.columns, "old_number"))


LOOKED_UP = ("fedex", "correos de chile", "starken", "cruz del sur")


def keys_needing_lookup(ledger: DataFrame, pages: DataFrame) -> DataFrame:
    """Ledger keys of looked-up carriers with no successful stored page."""
    wanted = (ledger.select(F.lower("carrier").alias("carrier"), "tracking_number")
                    .where(F.col("carrier").isin(*LOOKED_UP)).distinct())
    ok = (pages.where(F.col("error").isNull() & F.col("html").isNotNull())
               .select(F.lower("carrier").alias("carrier"), "tracking_number").distinct())
    return wanted.join(ok, ["carrier", "tracking_number"], "left_anti")


def intake_in_arrival_order(incoming: DataFrame, files_order: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger after taking manifest files one at a time in arrival order, in one keyed pass.

    ``incoming`` holds extracted shipments with ``file_id``; ``files_order``
    gives each routed file's ``pos`` in arrival order. Taking files in turn, a
    row is appended when its key is in no stored row and in no earlier file's
    appended rows. Since every earlier row of an unseen key was itself
    appended, that is: the key is unseen and this file is the first (least
    ``pos``) holding it. The per-key minimum is a partial aggregate, so a key
    that fills a third of the input still costs one row per task before the
    shuffle; the join back splits a hot key under adaptive skew handling.
    Appended rows carry their file's id as batch id.
    """
    new = new_shipments(incoming, ledger).join(files_order.select("file_id", "pos"), "file_id")
    first = new.groupBy("tracking_number").agg(F.min("pos").alias("_first"))
    kept = new.join(first, "tracking_number").where(F.col("pos") == F.col("_first"))
    return ledger_rows_out(ledger).unionByName(new_rows_out(kept, F.col("file_id")).select(*LEDGER_OUT_COLUMNS))
