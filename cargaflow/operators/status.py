"""Delivery statuses from stored tracking pages, and the ledger refresh.

The pages are fetched once and stored; these operators only read them.
Per key the newest fetch wins, found with an aggregate (partial on the map
side) rather than a window, so a key fetched very often does not load one task.
A refresh parses every fetch where it is read and keeps only its short status,
so no page is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargaflow import config as C
from cargaflow.functions import (
    WHITESPACE_CLASS, clean, format_event_time, parse_event_time, split_lines,
)
from cargaflow.operators.ordering import with_rank
from cargaflow.session import checkpoint_root
from cargaflow.sources.pages import page_features


#: What the rules read of each carrier's pages.
RULE_FEATURES = {C.FEDEX: ("text",), C.CORREOS: ("text", "elements"), C.STARKEN: ("elements",), C.CRUZ: ("tables",)}


# ---------------------------------------------------------------- latest pages

def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per (carrier, tracking_number): greatest fetched_at, then greatest response_id.

    ``pages`` may come without ``html``, for jobs that need only a lookup's outcome.
    """
    keys = ("carrier", "tracking_number")
    newest = F.max(F.struct("fetched_at", "response_id", *(c for c in ("html", "error", "attempts") if c in pages.columns)))
    return (pages.groupBy(*keys).agg(newest.alias("_p"))
                 .select(*(F.col(c) if c in keys else F.col(f"_p.{c}").alias(c) for c in pages.columns)))


def features_of(latest: DataFrame, only: Sequence[str] = ("text", "elements"), keep_html: bool = False) -> DataFrame:
    """Parsed features of pages whose lookup succeeded (failed lookups are not parsed)."""
    return page_features(latest.where(F.col("error").isNull()), only=only, keep_html=keep_html)


def error_status(carrier: Column, error: Column) -> Column:
    """Status text a failed lookup writes; NULL for Cruz del Sur (no override)."""
    return (F.when(carrier == C.STARKEN, F.concat(F.lit(C.ERROR_PREFIX_BROWSER), error))
             .when(carrier.isin(C.FEDEX, C.CORREOS), F.concat(F.lit(C.ERROR_PREFIX), error)))


def failed_lookups(latest: DataFrame) -> DataFrame:
    return (latest.where(F.col("error").isNotNull())
                  .select("carrier", "tracking_number", "error", "attempts",
                          error_status(F.col("carrier"), F.col("error")).alias("status")))


# ---------------------------------------------------------------- page rules

_LABEL_VALUE = rf"(?d)Situaci(?:o|ó)n:{WHITESPACE_CLASS}*(.*)"


def fedex_rule(text: Column) -> Column:
    """Rest of the line after the first ``Situación:`` label, else the delivered keyword."""
    found = text.rlike(r"Situaci(?:o|ó)n:")
    return (F.when(found, clean(F.regexp_extract(text, _LABEL_VALUE, 1)))
             .when(F.upper(text).contains(C.FEDEX_DELIVERED_WORD), F.lit(C.FEDEX_DELIVERED))
             .otherwise(F.lit(C.FEDEX_UNKNOWN)))


def _first_element(elements: Column, pred) -> Column:
    return F.get(F.filter(elements, pred), 0)


def correos_rule(elements: Column, text: Column) -> Column:
    span = _first_element(elements, lambda e: (e["tag"] == "span")
                          & F.array_contains(e["classes"], C.CORREOS_STATUS_CLASS))
    span_text = clean(span["text"])
    up = F.upper(text)
    return (F.when(span.isNotNull() & (span_text != ""), span_text)
             .when(up.contains(C.CORREOS_DELIVERED_WORD), F.lit(C.CORREOS_DELIVERED))
             .when(up.contains(C.CORREOS_NO_RECORD_WORD), F.lit(C.CORREOS_NO_RECORD))
             .otherwise(F.lit(C.CORREOS_UNKNOWN)))


def _phrase_element_text(elements: Column, phrase: str) -> Column:
    hit = _first_element(elements, lambda e: F.coalesce(e["first_text"].contains(phrase), F.lit(False)))
    return hit["text"]


def starken_rule(elements: Column, phrases=C.STARKEN_PHRASES) -> Column:
    """Whole text of the first element whose first text node holds the best phrase present."""
    found = F.coalesce(*[_phrase_element_text(elements, p) for p in phrases])
    date_text = _phrase_element_text(elements, C.STARKEN_DATE_LABEL)
    with_date = F.when(date_text.isNotNull(),
                       F.concat(found, F.lit(" - "),
                                F.replace(date_text, F.lit(C.STARKEN_DATE_LABEL + " "), F.lit(""))))
    return (F.when(found.isNull() | (found == ""), F.lit(C.STARKEN_UNKNOWN))
             .otherwise(F.coalesce(with_date, found)))


def carrier_statuses(latest: DataFrame, carrier: str) -> DataFrame:
    """``response_id, tracking_number, status`` for one carrier's latest pages."""
    mine = latest.where(F.col("carrier") == carrier)
    failed = (mine.where(F.col("error").isNotNull())
                  .select("response_id", "tracking_number",
                          error_status(F.lit(carrier), F.col("error")).alias("status")))
    feats = features_of(mine)
    if carrier == C.FEDEX:
        rule = fedex_rule(F.col("text"))
    elif carrier == C.CORREOS:
        rule = correos_rule(F.col("elements"), F.col("text"))
    elif carrier == C.STARKEN:
        rule = starken_rule(F.col("elements"))
    else:
        raise ValueError(f"no page rule for {carrier}")
    return failed.unionByName(feats.select("response_id", "tracking_number", rule.alias("status")))


def page_statuses(latest: DataFrame) -> DataFrame:
    """Statuses of every looked-up carrier in one pass over the parsed pages.

    Output ``carrier, tracking_number, status`` (carrier canonical), Cruz del Sur excluded.
    """
    looked = latest.where(F.col("carrier").isin(C.FEDEX, C.CORREOS, C.STARKEN))
    failed = (looked.where(F.col("error").isNotNull())
                    .select("carrier", "tracking_number",
                            error_status(F.col("carrier"), F.col("error")).alias("status")))
    feats = features_of(looked)
    return failed.unionByName(feats.select("carrier", "tracking_number", page_rule().alias("status")))


def page_rule() -> Column:
    """Status of a parsed FedEx, Correos or Starken page."""
    car = F.col("carrier")
    return (F.when(car == C.FEDEX, fedex_rule(F.col("text")))
             .when(car == C.CORREOS, correos_rule(F.col("elements"), F.col("text")))
             .otherwise(starken_rule(F.col("elements"))))


def asked_pages(pages: DataFrame) -> DataFrame:
    """What the statuses need of every stored fetch of a known carrier."""
    return pages.where(F.col("carrier").isin(*C.CARRIERS)).select("carrier", "tracking_number", "fetched_at", "response_id", "error", "html")


def fetch_status(rule: Column | None = None, line_split: Callable[[Column], Column] = split_lines) -> Column:
    """Status of a stored fetch with its page's features."""
    car = F.col("carrier")
    return (F.when(F.col("error").isNotNull(), error_status(car, F.col("error")))
             .when(car == C.CRUZ, newest_event(F.col("tables"), line_split))
             .otherwise(page_rule() if rule is None else rule))


def lookup_statuses(pages: DataFrame, rule: Column | None = None, line_split: Callable[[Column], Column] = split_lines,
                    keep_html: bool = False) -> DataFrame:
    """``carrier, tracking_number, fetched_at, response_id, status`` of every stored fetch, all carriers in one scan and parse.

    The status is NULL for a Cruz del Sur lookup that failed or whose page has no dated event.
    """
    if rule is None:
        parsed = page_features(asked_pages(pages), only=RULE_FEATURES, keep_html=keep_html, phrases=C.STARKEN_PHRASES)
    else:
        parsed = page_features(asked_pages(pages), keep_html=keep_html)
    # As a list of one, because the optimizer would move a plain expression above a later sort, pages and all.
    status = F.explode_outer(F.array(fetch_status(rule, line_split)))
    return parsed.select("carrier", "tracking_number", "fetched_at", "response_id", status.alias("status"))


def newest_statuses(pages: DataFrame, rule: Column | None = None, line_split: Callable[[Column], Column] = split_lines,
                    keep_html: bool = False) -> DataFrame:
    """``carrier, tracking_number, status`` of each key's newest fetch; a NULL status changes nothing."""
    newest = F.max(F.struct("fetched_at", "response_id", "status"))
    return lookup_statuses(pages, rule, line_split, keep_html).groupBy("carrier", "tracking_number").agg(newest.alias("_p")).select(
        "carrier", "tracking_number", F.col("_p.status").alias("status"))


def status_periods(statuses: DataFrame) -> DataFrame:
    """Each key's periods of equal status, from the rows of ``lookup_statuses``; rows without a status are left out.

    All rows are ranked by key and time, and each is compared with the one before it. A period's last row is the one
    before the next period's first, and their ranks give its length. So no step needs the rows of one key together.
    """
    key = ("carrier", "tracking_number")
    order = [*key, "fetched_at", "response_id"]
    checkpoint_root(statuses.sparkSession)
    known = statuses.where("status is not null").checkpoint()  # ranking reads its rows twice, which would parse every page again
    ranked = with_rank(known, order, "pos")
    before = ranked.select((F.col("pos") + 1).alias("pos"), F.struct(*key, "status", "fetched_at").alias("before"))
    changed = F.coalesce(F.struct(*key, "status") != F.struct(*(F.col(f"before.{c}").alias(c) for c in (*key, "status"))), F.lit(True))
    # A last row that begins no period ends the last one.
    end = ranked.groupBy().agg(F.max_by(F.struct(*order, "status"), "pos").alias("at"), (F.max("pos") + 1).alias("pos")).where("pos is not null")
    end = end.select("pos", *(F.lit(None).cast(t).alias(c) for c, t in ranked.select(*order, "status").dtypes), F.struct(*(F.col(f"at.{c}").alias(c) for c in (*key, "status", "fetched_at"))).alias("before"))
    starts = ranked.join(before, "pos", "left").where(changed).unionByName(end)
    starts = with_rank(starts, ["pos"], "n")
    after = starts.select((F.col("n") - 1).alias("n"), F.struct("pos", *key, "fetched_at", "before").alias("after"))
    first = starts.groupBy(*key).agg(F.min("n").alias("first"))
    same = (F.col("after.carrier") == F.col("carrier")) & (F.col("after.tracking_number") == F.col("tracking_number"))
    return starts.join(after, "n").join(first, list(key)).select(
        *key, (F.col("n") - F.col("first")).alias("period_no"), "status", F.col("fetched_at").alias("first_seen"),
        F.col("after.before.fetched_at").alias("last_seen"), (F.col("after.pos") - F.col("pos")).alias("n_lookups"),
        F.when(same, F.col("after.fetched_at")).alias("next_seen"))


# ---------------------------------------------------------------- timelines

_EVENT_LINE = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}" + WHITESPACE_CLASS + r"+(?s)(.*)\z"


def event_label(status: Column, event_ts: Column) -> Column:
    return F.concat(status, F.lit(" ["), format_event_time(event_ts), F.lit("]"))


def newest_event(tables: Column, line_split: Callable[[Column], Column] = split_lines) -> Column:
    """The newest dated line of a page's tables (ties: lowest table, then line), as ``latest_event`` words it."""
    def event(line: Column, table_no: Column, line_no: Column) -> Column:
        return F.when(line.rlike(_EVENT_LINE), F.struct(
            parse_event_time(line).alias("event_ts"), (-table_no).alias("t"), (-line_no).alias("l"),
            clean(F.regexp_extract(line, _EVENT_LINE, 1)).alias("status")))

    events = F.flatten(F.transform(tables, lambda table, t: F.transform(line_split(table), lambda line, n: event(line, t, n))))
    best = F.array_max(F.filter(events, lambda e: e["event_ts"].isNotNull()))
    # As a list of one, so that the events are read once for both parts of the label.
    return F.get(F.transform(F.array(best), lambda e: event_label(e["status"], e["event_ts"])), 0)


def timeline_events(latest: DataFrame, line_split: Column | None = None) -> DataFrame:
    """Dated event lines of Cruz del Sur tables: ``tracking_number, table_no, line_no, event_ts, line, status``."""
    feats = features_of(latest.where(F.col("carrier") == C.CRUZ), ("tables",)).select("tracking_number", "tables")
    tables = feats.select("tracking_number", F.posexplode("tables").alias("table_no", "table_text"))
    splitter = split_lines(F.col("table_text")) if line_split is None else line_split
    lines = tables.select("tracking_number", "table_no",
                          F.posexplode(splitter).alias("line_no", "raw"))
    ts = parse_event_time(F.col("raw"))
    return (lines.where(F.col("raw").rlike(_EVENT_LINE))
                 .select("tracking_number", F.col("table_no").cast("int"), F.col("line_no").cast("int"),
                         ts.alias("event_ts"), clean("raw").alias("line"),
                         clean(F.regexp_extract("raw", _EVENT_LINE, 1)).alias("status"))
                 .where(F.col("event_ts").isNotNull()))


def latest_event(events: DataFrame) -> DataFrame:
    """Per key the newest event (ties: lowest table, then line) as ``status [dd/MM/yyyy HH:mm]``."""
    best = F.max_by(F.struct("status", "event_ts"),
                    F.struct("event_ts", (-F.col("table_no")).alias("t"), (-F.col("line_no")).alias("l")))
    return (events.groupBy("tracking_number").agg(best.alias("_e"))
                  .select("tracking_number", event_label(F.col("_e.status"), F.col("_e.event_ts")).alias("status")))


def timeline_span(events: DataFrame) -> DataFrame:
    first, last = F.min("event_ts"), F.max("event_ts")
    return (events.groupBy("tracking_number")
                  .agg(first.alias("first_ts"), last.alias("last_ts"),
                       F.count(F.lit(1)).alias("n_events"))
                  .withColumn("hours", (F.unix_micros(F.col("last_ts").cast("timestamp"))
                                        - F.unix_micros(F.col("first_ts").cast("timestamp"))) / 3.6e9))


# ---------------------------------------------------------------- refresh

def apply_overrides(ledger: DataFrame, overrides: DataFrame, legacy: bool = False) -> DataFrame:
    """Cruz del Sur rows: override, else stored status, else the manual-lookup label."""
    cruz = ledger.where(F.lower("carrier") == C.CRUZ.lower())
    o = overrides.select("tracking_number", F.col("status").alias("_override"))
    kept = F.col("status") if legacy else F.coalesce(F.nullif(F.col("status"), F.lit("")),
                                                     F.lit(C.CRUZ_MANUAL))
    return (cruz.join(o, "tracking_number", "left")
                .withColumn("status", F.coalesce(F.col("_override"), kept))
                .drop("_override"))


def refreshed_status(new: Column, legacy: bool = False) -> Column:
    """A ledger row's status after a refresh; ``new`` comes from its newest lookup, ``_c`` is its carrier in lower case."""
    c, st = F.col("_c"), F.col("status")
    paged = c.isin(C.FEDEX.lower(), C.CORREOS.lower(), C.STARKEN.lower())
    if legacy:
        cruz_kept, other = st, F.lit(C.UNDEFINED_STATUS)
    else:
        cruz_kept = F.coalesce(F.nullif(st, F.lit("")), F.lit(C.CRUZ_MANUAL))
        other = F.coalesce(F.nullif(st, F.lit("")), F.lit(C.UNDEFINED_STATUS))
    return (F.when(paged, F.coalesce(new, st))
             .when(c == C.CRUZ.lower(), F.coalesce(new, cruz_kept))
             .otherwise(other))


def refresh_status(ledger: DataFrame, statuses: DataFrame, overrides: DataFrame | None = None,
                   legacy: bool = False) -> DataFrame:
    """Every ledger row with its refreshed status; other columns unchanged.

    One left join on (lower(carrier), tracking_number) to a table holding at
    most one status per key: page statuses for FedEx, Correos and Starken and
    timeline overrides for Cruz del Sur, which ``statuses`` may hold already.
    """
    lookups = statuses.select(F.lower("carrier").alias("_c"), "tracking_number", F.col("status").alias("_new"))
    if overrides is not None:
        lookups = lookups.unionByName(overrides.select(F.lit(C.CRUZ.lower()).alias("_c"), "tracking_number",
                                                       F.col("status").alias("_new")))
    keyed = ledger.withColumn("_c", F.lower("carrier"))
    joined = keyed.join(lookups, ["_c", "tracking_number"], "left")
    new_status = refreshed_status(F.col("_new"), legacy)
    cols = [new_status.alias(n) if n == "status" else F.col(n) for n in ledger.columns]
    return joined.select(*cols)
