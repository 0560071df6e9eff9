"""Looking up tracking pages for many keys at once, from a site's recorded answers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargaflow import config as C
from cargaflow.operators.ledger import canonical_carrier
from cargaflow.sources.fetch import ATTEMPTS, FETCHED


def page_urls(keys: DataFrame, template: str = C.TRACKING_URL) -> DataFrame:
    """``carrier`` (canonical), ``tracking_number`` and the ``url`` of the key's page."""
    site = F.replace(F.lower("carrier"), F.lit(" "), F.lit("-"))
    return keys.select(canonical_carrier("carrier").alias("carrier"), "tracking_number",
                       F.format_string(template, site, F.col("tracking_number")).alias("url"))


def recorded_answers(asked: DataFrame, recorded: DataFrame, at: dt.datetime, attempts: Mapping[str, int] = ATTEMPTS) -> DataFrame:
    """What asking for each ``url`` gives: one row per key, in the layout of fetched pages, stamped ``at``.

    ``recorded`` has a site's answer to each attempt (``url, attempt_no, http_status, body``); an attempt without one
    is answered by status 404, and no status means that no answer came in time. A carrier's keys are tried up to its
    number of ``attempts``, until the first success. A failure keeps the last attempt's error.
    """
    tries = F.lit(1)
    for carrier, n in attempts.items():
        tries = F.when(F.col("carrier") == carrier, F.lit(n)).otherwise(tries)
    answers = asked.withColumn("tries", tries).join(recorded, "url", "left")
    n, status = F.col("attempt_no"), F.col("http_status")
    answered = F.when((n >= 1) & (n <= F.col("tries")) & (status < 400), n)
    found = answers.groupBy("carrier", "tracking_number", "tries").agg(
        F.min(answered).alias("first_ok"), F.min_by("body", answered).alias("body"),
        F.max(F.when(n == F.col("tries"), F.coalesce(status, F.lit(0)))).alias("last"))
    failed = F.col("first_ok").isNull()
    last = F.coalesce("last", F.lit(404))
    error = F.when(failed, F.when(last == 0, F.lit("timeout")).otherwise(F.concat(F.lit("HTTP "), last.cast("string"))))
    return found.select("carrier", "tracking_number", F.lit(at).alias("fetched_at"),
                        F.when(~failed, F.coalesce("body", F.lit(""))).alias("html"), error.alias("error"),
                        F.coalesce("first_ok", "tries").alias("attempts")).select(*FETCHED.fieldNames())
