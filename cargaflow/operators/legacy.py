"""The earlier status rule set, kept selectable beside the current one.

Differences from the current rules: the FedEx value is the text after the last
colon of the first text node holding the label; keyword fallbacks search the
raw HTML; the Correos "no record" test needs the full accented phrase; Starken
uses six phrases (blank hits among the last five are skipped) and appends only
a ``dd-MM-yyyy HH:mm:ss`` (else ``dd/MM/yyyy HH:mm:ss``) delivery time;
timeline lines split at ``\\n`` only; a Cruz del Sur row without override keeps
its status even when blank; unknown carriers always become undefined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargaflow import config as C
from cargaflow.functions import clean
from cargaflow.operators import status as S
from cargaflow.sources.pages import page_features


def fedex_rule(nodes: Column, html: Column) -> Column:
    node = F.get(F.filter(nodes, lambda n: n.contains(C.FEDEX_LABELS[0]) | n.contains(C.FEDEX_LABELS[1])), 0)
    return (F.when(node.isNotNull(), clean(F.substring_index(node, ":", -1)))
             .when(F.upper(html).contains(C.FEDEX_DELIVERED_WORD), F.lit(C.FEDEX_DELIVERED))
             .otherwise(F.lit(C.FEDEX_UNKNOWN)))


def correos_rule(elements: Column, html: Column) -> Column:
    span = F.get(F.filter(elements, lambda e: (e["tag"] == "span")
                          & F.array_contains(e["classes"], C.CORREOS_STATUS_CLASS)), 0)
    span_text = clean(span["text"])
    up = F.upper(html)
    return (F.when(span.isNotNull() & (span_text != ""), span_text)
             .when(up.contains(C.CORREOS_DELIVERED_WORD), F.lit(C.CORREOS_DELIVERED))
             .when(up.contains(C.CORREOS_NO_RECORD_WORD_LEGACY), F.lit(C.CORREOS_NO_RECORD))
             .otherwise(F.lit(C.CORREOS_UNKNOWN)))


def starken_rule(elements: Column) -> Column:
    first, *rest = C.STARKEN_PHRASES_LEGACY
    main = S._phrase_element_text(elements, first)
    others = [F.nullif(clean(S._phrase_element_text(elements, p)), F.lit("")) for p in rest]
    found = F.coalesce(main, *others)
    date_text = F.coalesce(S._phrase_element_text(elements, C.STARKEN_DATE_LABEL), F.lit(""))
    dash = F.regexp_extract(date_text, r"([0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2})", 1)
    slash = F.regexp_extract(date_text, r"([0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2})", 1)
    when_date = F.when(dash != "", dash).otherwise(slash)
    has_main = found.isNotNull() & (found != "")
    return (F.when(has_main & (when_date != ""), F.concat(found, F.lit(" - "), when_date))
             .when(has_main, found)
             .otherwise(F.lit(C.STARKEN_UNKNOWN)))


def page_statuses(latest: DataFrame) -> DataFrame:
    looked = latest.where(F.col("carrier").isin(C.FEDEX, C.CORREOS, C.STARKEN))
    failed = (looked.where(F.col("error").isNotNull())
                    .select("carrier", "tracking_number",
                            S.error_status(F.col("carrier"), F.col("error")).alias("status")))
    feats = S.features_of(looked, ("nodes", "elements"), keep_html=True)
    return failed.unionByName(feats.select("carrier", "tracking_number", page_rule().alias("status")))


def page_rule() -> Column:
    """Status of a parsed FedEx, Correos or Starken page under these rules."""
    car, html = F.col("carrier"), F.coalesce(F.col("html"), F.lit(""))
    return (F.when(car == C.FEDEX, fedex_rule(F.col("nodes"), html))
             .when(car == C.CORREOS, correos_rule(F.col("elements"), html))
             .otherwise(starken_rule(F.col("elements"))))


def timeline_events(latest: DataFrame) -> DataFrame:
    return S.timeline_events(latest, line_split=F.split(F.col("table_text"), "\n"))


def split_at_newlines(table: Column) -> Column:
    return F.split(table, "\n")


def refresh_status(ledger: DataFrame, pages: DataFrame) -> DataFrame:
    """Legacy refresh of every ledger row from stored pages."""
    statuses = S.newest_statuses(pages, page_rule(), split_at_newlines, keep_html=True)
    return S.refresh_status(ledger, statuses, legacy=True)


def refresh_differences(ledger: DataFrame, pages: DataFrame) -> DataFrame:
    """Ledger rows to which a refresh gives another status under these rules than under the current ones.

    Each page is parsed once for both. Columns: ``row_no, carrier, tracking_number, current_status, legacy_status``.
    """
    key = ("carrier", "tracking_number")
    both = F.struct(S.fetch_status().alias("current"), S.fetch_status(page_rule(), split_at_newlines).alias("legacy"))
    # As a list of one, so that the optimizer computes it before the rows are shuffled without their pages.
    lookups = page_features(S.asked_pages(pages)).select(*key, "fetched_at", "response_id", F.explode(F.array(both)).alias("new"))
    newest = lookups.groupBy(*key).agg(F.max(F.struct("fetched_at", "response_id", "new")).alias("_p"))
    newest = newest.select(F.lower("carrier").alias("_c"), "tracking_number", F.col("_p.new").alias("_new"))
    joined = ledger.withColumn("_c", F.lower("carrier")).join(newest, ["_c", "tracking_number"], "left")
    return joined.select("row_no", *key, S.refreshed_status(F.col("_new.current")).alias("current_status"),
                         S.refreshed_status(F.col("_new.legacy"), legacy=True).alias("legacy_status")).where(
        ~F.col("current_status").eqNullSafe(F.col("legacy_status")))
