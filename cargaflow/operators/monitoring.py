"""What needs someone's attention: shipments that are late, and pages whose status the rules can't read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargaflow import config as C
from cargaflow.functions import clean
from cargaflow.operators.ordering import partitions_for, with_rank
from cargaflow.operators.status import RULE_FEATURES, newest_event, page_rule
from cargaflow.session import checkpoint_root
from cargaflow.sources.pages import page_features

KEY = ("carrier", "tracking_number")


def is_delivered(status: Column) -> Column:
    folded = F.lower(status)
    return folded.contains("entregad") & ~folded.contains("no entregad")


def first_sent(shipments: DataFrame, files: DataFrame) -> DataFrame:
    """``carrier, tracking_number, consignee, sent_at`` of each shipment's first manifest row."""
    first = F.min(F.struct("modified_at", "path", "page_no", "row_no", "consignee")).alias("first")
    dated = shipments.join(files.select("file_id", "modified_at"), "file_id")
    return dated.groupBy(*KEY).agg(first).select(*KEY, "first.consignee", F.col("first.modified_at").alias("sent_at"))


def shipment_outcomes(sent: DataFrame, statuses: DataFrame) -> DataFrame:
    """Each shipment with its last ``status`` since it was sent and the microseconds it ``took`` to be delivered.

    ``statuses`` are the rows of ``lookup_statuses``. Both are NULL where there is no such lookup.
    """
    seen = statuses.where("status is not null").withColumnRenamed("fetched_at", "seen_at")
    since = sent.join(seen, list(KEY), "left").withColumn("counts", F.col("seen_at") >= F.col("sent_at"))
    last = F.max(F.when(F.col("counts"), F.struct("seen_at", "response_id", "status"))).alias("last")
    delivered = F.min(F.when(F.col("counts") & is_delivered(F.col("status")), F.col("seen_at"))).alias("delivered_at")
    found = since.groupBy(*KEY, "consignee", "sent_at").agg(last, delivered)
    took = F.unix_micros("delivered_at") - F.unix_micros("sent_at")
    return found.select(*KEY, "consignee", "sent_at", F.col("last.status").alias("status"), took.alias("took"))


def usual_limits(outcomes: DataFrame, percent: int, num_partitions: int | None = None) -> DataFrame:
    """``carrier`` and ``most``: the shortest time that ``percent`` of its delivered shipments didn't exceed.

    All delivered shipments are ranked at once, as a carrier may have too many for one task.
    """
    ranked = with_rank(outcomes.where("took is not null").select(*KEY, "took"), ["carrier", "took", "tracking_number"], "pos", num_partitions)
    ranks = ranked.groupBy("carrier").agg(F.min("pos").alias("first"), F.count("*").alias("n"))
    enough = (F.col("pos") - F.col("first") + 1) * 100 >= F.col("n") * percent
    return ranked.join(ranks, "carrier").where(enough).groupBy("carrier").agg(F.min("took").alias("most"))


def overdue(sent: DataFrame, statuses: DataFrame, now: dt.datetime | None, percent: int = 95) -> DataFrame:
    """Shipments never seen delivered that are out for longer at ``now`` than ``percent`` of the carrier's delivered ones took.

    Carriers without a delivered shipment have no usual time and give no rows.
    """
    checkpoint_root(sent.sparkSession)
    outcomes = shipment_outcomes(sent, statuses)
    # Counted from what is read: once stored, the result keeps only an estimate that multiplies the join's two sides.
    n = partitions_for(outcomes)
    outcomes = outcomes.checkpoint()  # pages are parsed once for both uses
    out = F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("sent_at")
    late = outcomes.where("took is null").withColumn("out", out).join(usual_limits(outcomes, percent, n), "carrier").where("out > most")
    return late.select(*KEY, "consignee", "sent_at", "status", (F.col("out") / 3.6e9).alias("hours"), (F.col("most") / 3.6e9).alias("limit_hours"))


def is_unread() -> Column:
    """Whether a parsed page gives only its carrier's status for unknown pages, or no dated event."""
    car = F.col("carrier")
    unknown = F.when(car == C.FEDEX, C.FEDEX_UNKNOWN).when(car == C.CORREOS, C.CORREOS_UNKNOWN).otherwise(C.STARKEN_UNKNOWN)
    return F.when(car == C.CRUZ, newest_event(F.col("tables")).isNull()).otherwise(page_rule() == unknown)


def unread_phrases(pages: DataFrame) -> DataFrame:
    """Phrases on successful pages whose status the rules can't read, each with its number of unread and of read pages.

    A phrase is a text node with its numbers replaced by ``#``, so that dates and keys don't tell pages apart.
    Phrases that are on unread pages only are the likely new wording.
    """
    asked = pages.where(F.col("error").isNull() & F.col("carrier").isin(*C.CARRIERS)).select("carrier", "fetched_at", "html")
    phrases = F.transform("nodes", lambda node: F.regexp_replace(clean(node), "[0-9]+", "#"))
    needed = {carrier: (*features, "nodes") for carrier, features in RULE_FEATURES.items()}
    read = page_features(asked, only=needed, keep_html=False, phrases=C.STARKEN_PHRASES).select(
        "carrier", "fetched_at", is_unread().alias("unread"), F.array_distinct(F.filter(phrases, lambda p: p != "")).alias("phrases"))
    unread_at = F.when(F.col("unread"), F.col("fetched_at"))
    # Spark would make the phrases of each page twice for a plain explode, to leave out pages without any.
    found = read.select("carrier", "fetched_at", "unread", F.explode_outer("phrases").alias("phrase")).where("phrase is not null")
    counts = found.groupBy("carrier", "phrase").agg(
        F.count_if("unread").alias("n_unread"), F.count_if(~F.col("unread")).alias("n_read"),
        F.min(unread_at).alias("first_seen"), F.max(unread_at).alias("last_seen"))
    return counts.where("n_unread > 0")
