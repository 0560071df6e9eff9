"""Status rules on every stored page, against the same rules written in plain Python.

Both sides read the same parsed page features, so this checks the column
expressions (patterns, priorities, fallbacks) on real page variety.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from cargaflow.plans import status as PS
from cargaflow.sources.pages import parse_page

PHRASES = ("El envío ya fue entregado", "Entregado con fecha", "En tránsito", "En reparto", "En sucursal destino",
           "Recibido por Starken", "Solicitud de Envío Creado")
LABEL = re.compile(r"Situaci[oó]n:\s*(.*)")
BREAKS = re.compile("\r\n|[\n\x0b\x0c\r\x1c-\x1e\x85\u2028\u2029]")
EVENT = re.compile(r"([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})\s+(.*)\Z", re.S)


def fedex(page):
    m = LABEL.search(page["text"])
    if m:
        return m.group(1).strip()
    return "Entregada" if "ENTREGADA" in page["text"].upper() else "No disponible"


def correos(page):
    span = next((e for e in page["elements"] if e["tag"] == "span" and "estado" in e["classes"]), None)
    if span is not None and span["text"].strip():
        return span["text"].strip()
    up = page["text"].upper()
    if "ENTREGADO" in up:
        return "Entregado"
    return "No registra información" if "NO REGISTRA INFORMACI" in up else "En tránsito o no disponible"


def starken(page):
    def first(phrase):
        return next((e["text"] for e in page["elements"] if e["first_text"] and phrase in e["first_text"]), None)
    found = next((t for t in (first(p) for p in PHRASES) if t is not None), None)
    if not found:
        return "No se detectó estado claro."
    dated = first("Entregado con fecha")
    return found if dated is None else f"{found} - {dated.replace('Entregado con fecha ', '')}"


def events(page):
    out = []
    for table_no, table in enumerate(page["tables"]):
        for line_no, line in enumerate(BREAKS.split(table)):
            m = EVENT.match(line)
            if not m:
                continue
            d, mo, y, h, mi = (int(g) for g in m.groups()[:5])
            try:
                ts = dt.datetime(y, mo, d, h, mi)
            except ValueError:
                continue
            out.append((table_no, line_no, ts, line.strip(), m.group(6).strip()))
    return out


def test_page_rules_and_timelines_on_every_latest_page(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    latest = PS.latest_tracking_pages(spark, folder).collect()
    rules = {"FedEx": (fedex, "Error: ", PS.fedex_status), "Correos de Chile": (correos, "Error: ", PS.correos_status),
             "Starken": (starken, "Error Selenium: ", PS.starken_status)}
    for carrier, (rule, prefix, job) in rules.items():
        want = {r.tracking_number: (prefix + r.error if r.error is not None else rule(parse_page(r.html)))
                for r in latest if r.carrier == carrier}
        got = {r.tracking_number: r.status for r in job(spark, folder).collect()}
        assert got == want, carrier
    want_events = sorted((r.tracking_number, t, n, ts, line, status) for r in latest
                         if r.carrier == "Cruz del Sur" and r.error is None
                         for t, n, ts, line, status in events(parse_page(r.html)))
    got_events = sorted(tuple(r) for r in PS.timeline_events(spark, folder).collect())
    assert got_events == want_events and want_events


LEGACY_PHRASES = ("El envío ya fue entregado", "En tránsito", "En reparto", "En sucursal destino",
                  "Recibido por Starken", "Solicitud de Envío Creado")


def legacy_fedex(page, html):
    node = next((n for n in page["nodes"] if "Situacion:" in n or "Situación:" in n), None)
    if node is not None:
        return node.rsplit(":", 1)[-1].strip()
    return "Entregada" if "ENTREGADA" in html.upper() else "No disponible"


def legacy_correos(page, html):
    span = next((e for e in page["elements"] if e["tag"] == "span" and "estado" in e["classes"]), None)
    if span is not None and span["text"].strip():
        return span["text"].strip()
    up = html.upper()
    if "ENTREGADO" in up:
        return "Entregado"
    return "No registra información" if "NO REGISTRA INFORMACIÓN" in up else "En tránsito o no disponible"


def legacy_starken(page):
    def first(phrase):
        return next((e["text"] for e in page["elements"] if e["first_text"] and phrase in e["first_text"]), None)
    found = first(LEGACY_PHRASES[0])
    if found is None:
        found = next((t.strip() for t in (first(p) for p in LEGACY_PHRASES[1:]) if t is not None and t.strip()), None)
    if not found:
        return "No se detectó estado claro."
    dated = first("Entregado con fecha") or ""
    m = (re.search(r"([0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2})", dated)
         or re.search(r"([0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2})", dated))
    return f"{found} - {m.group(1)}" if m else found


def test_earlier_rule_set_on_every_latest_page(spark, data_dir):
    from cargaflow.operators import legacy as V
    from cargaflow.operators import status as S
    folder = os.path.join(data_dir, "sf0.01")
    latest = S.latest_pages(PS.pages(spark, folder))
    want = {}
    for r in latest.collect():
        if r.carrier not in ("FedEx", "Correos de Chile", "Starken"):
            continue
        if r.error is not None:
            want[(r.carrier, r.tracking_number)] = ("Error Selenium: " if r.carrier == "Starken" else "Error: ") + r.error
            continue
        page, html = parse_page(r.html), r.html or ""
        rule = {"FedEx": lambda: legacy_fedex(page, html), "Correos de Chile": lambda: legacy_correos(page, html),
                "Starken": lambda: legacy_starken(page)}[r.carrier]
        want[(r.carrier, r.tracking_number)] = rule()
    got = {(r.carrier, r.tracking_number): r.status for r in V.page_statuses(latest).collect()}
    assert got == want


def test_page_text_equals_a_pattern_based_reading(spark, data_dir):
    import html as entities

    hidden = re.compile(r"<(script|style)\b[^>]*>.*?</\1\s*>|<!--.*?-->", re.S | re.I)
    tag = re.compile(r"<[^>]*>")

    def brute(markup):
        if markup is None:
            return ""
        parts = tag.split(hidden.sub("<x>", markup))
        return " ".join(s for s in (entities.unescape(p).strip() for p in parts) if s)

    folder = os.path.join(data_dir, "sf0.01")
    want = {r.response_id: brute(r.html) for r in PS.pages(spark, folder).select("response_id", "html").collect()}
    got = {r.response_id: r.text for r in PS.page_text(spark, folder).collect()}
    assert got == want
