"""Fetch one tracking page per distinct (carrier, key) and store the responses.

The URL of each key is built natively (``format_string`` over the carrier's
template); keys are de-duplicated first, so a key on many ledger rows is
fetched once. ``repartition(concurrency)`` caps how many tasks fetch at the
same time (one fetcher, and so one connection pool, per task), and each task
walks its keys in turn, retrying a carrier's keys up to its attempt limit.
A failure is a value: the response keeps the last error message and the
number of attempts, and ``html`` is NULL.

Fetching has side effects and a retried task fetches again, so the
responses are written to storage once and every later step parses the
stored copy. The HTTP client is the caller's: ``make_fetcher()`` is called
once per task and returns ``fetch(url, timeout_seconds) -> html``, raising on
any failure (HTTP errors included).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargaflow import config as C
from cargaflow.operators.ordering import with_rank
from cargaflow.schemas import TRACKING_PAGES
from cargaflow.session import ship_package

Fetch = Callable[[str, float], str]
Clock = Callable[[], dt.datetime]

#: Request timeout in seconds, and attempts, per carrier.
TIMEOUTS = {C.FEDEX: 15.0, C.CORREOS: 20.0, C.STARKEN: 20.0, C.CRUZ: 20.0}
ATTEMPTS = {C.FEDEX: 1, C.CORREOS: 1, C.STARKEN: 1, C.CRUZ: 5}

FETCHED = T.StructType([
    T.StructField("carrier", T.StringType()), T.StructField("tracking_number", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("html", T.StringType()),
    T.StructField("error", T.StringType()), T.StructField("attempts", T.IntegerType()),
])


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def lookup_keys(ledger: DataFrame) -> DataFrame:
    """Distinct (canonical carrier, tracking number) of ledger rows whose carrier is looked up.

    The carrier is matched on its lower-cased, unstripped text, as the status refresh does.
    """
    c = F.lower("carrier")
    canon = None
    for name in C.CARRIERS:
        canon = F.when(c == name.lower(), F.lit(name)) if canon is None else canon.when(c == name.lower(), F.lit(name))
    return (ledger.select(canon.alias("carrier"), "tracking_number")
                  .where(F.col("carrier").isNotNull()).distinct())


def with_urls(keys: DataFrame, templates: Mapping[str, str]) -> DataFrame:
    """Add ``url``: the carrier's template (``%s`` for the key) filled in; carriers without one are dropped."""
    url = None
    for carrier, template in templates.items():
        fill = F.format_string(template, F.col("tracking_number"))
        url = F.when(F.col("carrier") == carrier, fill) if url is None else url.when(F.col("carrier") == carrier, fill)
    return keys.withColumn("url", url).where(F.col("url").isNotNull())


def fetch_responses(keys: DataFrame, templates: Mapping[str, str], make_fetcher: Callable[[], Fetch],
                    concurrency: int, timeouts: Mapping[str, float] = TIMEOUTS,
                    attempts: Mapping[str, int] = ATTEMPTS, clock: Clock = _utc_now) -> DataFrame:
    """One response per distinct (carrier, tracking_number): ``carrier, tracking_number, fetched_at, html, error, attempts``."""
    ship_package(keys.sparkSession)
    timeouts, attempts = dict(timeouts), dict(attempts)
    schema = pa.schema([("carrier", pa.string()), ("tracking_number", pa.string()),
                        ("fetched_at", pa.timestamp("us", tz="UTC")), ("html", pa.string()),
                        ("error", pa.string()), ("attempts", pa.int32())])

    def fetch_all(batches):
        fetch = make_fetcher()
        for batch in batches:
            out = {n: [] for n in schema.names}
            for carrier, key, url in zip(batch.column("carrier").to_pylist(),
                                         batch.column("tracking_number").to_pylist(),
                                         batch.column("url").to_pylist()):
                html, error, tried = None, None, 0
                for tried in range(1, max(1, attempts.get(carrier, 1)) + 1):
                    try:
                        html, error = fetch(url, timeouts.get(carrier, 20.0)), None
                        break
                    except Exception as e:
                        html, error = None, str(e) or type(e).__name__
                for n, v in zip(schema.names, (carrier, key, clock(), html, error, tried)):
                    out[n].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    urls = with_urls(keys.select("carrier", "tracking_number").distinct(), templates)
    return urls.repartition(concurrency).mapInArrow(fetch_all, FETCHED)


def store_responses(spark: SparkSession, responses: DataFrame, path: str, first_id: int = 0) -> DataFrame:
    """Write fetched responses once, number them, and return the stored table (``tracking_pages`` layout).

    The fetch runs exactly once per key into ``path/fetched``; response ids
    (``first_id`` onwards, in carrier and key order) are assigned over the
    stored copy, so no fetch is repeated to compute them.
    """
    responses.write.mode("overwrite").parquet(f"{path}/fetched")
    stored = spark.read.schema(FETCHED).parquet(f"{path}/fetched")
    numbered = with_rank(stored, ["carrier", "tracking_number"], "_n")
    (numbered.select((F.col("_n") + F.lit(first_id)).alias("response_id"), *FETCHED.fieldNames())
             .select(*TRACKING_PAGES.fieldNames())
             .write.mode("overwrite").parquet(f"{path}/pages"))
    return spark.read.schema(TRACKING_PAGES).parquet(f"{path}/pages")
