"""Page rules, timelines and the ledger refresh on small hand-built pages.

The pages below are made up for the tests; they imitate carrier tracking pages.
"""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa

from cargaflow.operators import legacy as V
from cargaflow.operators import status as S
from cargaflow.schemas import SHIPMENT_LEDGER, TRACKING_PAGES
from cargaflow.sources import pages as P
from cargaflow.sources.pages import parse_page

T0 = dt.datetime(2024, 2, 1, 12, 0)


def pages(spark, rows):
    data = [(i, c, f"k{i}", T0, html, err, 1) for i, (c, html, err) in enumerate(rows)]
    return spark.createDataFrame(data, TRACKING_PAGES)


CASES = [
    ("FedEx", "<p>Situación: En ruta</p><p>Ayuda</p>", None, "En ruta Ayuda", "En ruta"),
    ("FedEx", "<p>Situacion: Entregada 10:30</p>", None, "Entregada 10:30", "30"),
    ("FedEx", '<p class="entregada">Hola</p>', None, "No disponible", "Entregada"),
    ("Correos de Chile", '<span class="x estado"> En oficina </span>', None, "En oficina", "En oficina"),
    ("Correos de Chile", '<span class="estado"></span><p>No entregado</p>', None, "Entregado", "Entregado"),
    ("Correos de Chile", "<p>No registra informacion</p>", None, "No registra información",
     "En tránsito o no disponible"),
    ("Starken", "<p>En reparto</p><p>En tránsito a Talca</p>", None, "En tránsito a Talca", "En tránsito a Talca"),
    ("Starken", "<p>El envío ya fue entregado</p><p>Entregado con fecha 02-01-2024 10:00:00</p>", None,
     "El envío ya fue entregado - 02-01-2024 10:00:00", "El envío ya fue entregado - 02-01-2024 10:00:00"),
    ("Starken", "<p>Entregado con fecha 02-01-2024</p>", None, "Entregado con fecha 02-01-2024 - 02-01-2024",
     "No se detectó estado claro."),
    ("FedEx", None, "timeout", "Error: timeout", "Error: timeout"),
    ("Starken", None, "timeout", "Error Selenium: timeout", "Error Selenium: timeout"),
]


def test_page_rules_current_and_legacy(spark):
    p = pages(spark, [(c, h, e) for c, h, e, _, _ in CASES])
    latest = S.latest_pages(p)
    current = {r["tracking_number"]: r["status"] for r in S.page_statuses(latest).collect()}
    legacy = {r["tracking_number"]: r["status"] for r in V.page_statuses(latest).collect()}
    for i, (_, _, _, want_now, want_old) in enumerate(CASES):
        assert current[f"k{i}"] == want_now, (i, current[f"k{i}"])
        assert legacy[f"k{i}"] == want_old, (i, legacy[f"k{i}"])


def test_page_text_skips_scripts_styles_comments():
    html = ("<html><head><style>p{}</style><script>var x=1;</script></head><body><!-- nota -->"
            "<p> Hola\n mundo </p><p></p><div>fin <b>b</b></div></body>")
    assert parse_page(html)["text"] == "Hola\n mundo fin b"
    assert parse_page(None)["text"] == ""
    assert parse_page("<p>sin cerrar<div>otro")["text"] == "sin cerrar otro"
    assert parse_page('<p>a</p><script src="x.js"/><p>Situación: Entregada</p>')["text"] == "a Situación: Entregada"
    nested = "<table><tr><td>fuera<table><tr><td>dentro</td></tr></table></td></tr></table>"
    assert parse_page(nested)["tables"] == ["fueradentro", "dentro"]


def test_plain_markup_reads_like_the_lenient_parser(monkeypatch):
    # Made-up pages: random runs of plain and of broken markup.
    bits = ["<p>", "</p>", "<br/>", '<div class="a b">', "<span class='estado x'>", "</span>", "</div>", "<table>", "<tr>", "<td>",
            "</table>", "hola ", "&amp;", "&oacute", "é\n", "<!-- c -->", "<script>", "</script>", "<script/>", "<style>x</style>",
            "<title>", "a<b", "</title>", '<a href="?a=1&b=2">', "</a>", "<!DOCTYPE html>", "< p>", '<p CLASS="Z" class="">', "--"]
    pick = random.Random(7)
    htmls = ["".join(pick.choices(bits, k=pick.randint(0, 12))) for _ in range(3000)]
    read = [parse_page(h) for h in htmls]
    assert 500 < sum(P.plain_markup(h) is not None for h in htmls) < 2500
    monkeypatch.setattr(P, "plain_markup", lambda html: None)
    assert read == [parse_page(h) for h in htmls]


def test_pages_are_parsed_in_slices_of_bounded_size():
    batch = pa.RecordBatch.from_pydict({"html": ["<p>x</p>" * 500] * 3000})
    slices = list(P.in_slices([batch]))
    assert sum(s.num_rows for s in slices) == 3000 and max(s.num_rows for s in slices) * 4000 <= P.PARSED_TOGETHER


def test_short_pages_are_parsed_in_short_slices():
    slices = list(P.in_slices([pa.RecordBatch.from_pydict({"html": ["<p>x</p>"] * 2500})]))
    assert [s.num_rows for s in slices] == [1000, 1000, 500]


def test_only_what_a_carriers_rules_read_is_passed_on(spark):
    html = "<div>Menú</div><p>En reparto</p><span class='estado'>Listo</span>"
    stored = pages(spark, [(carrier, html, None) for carrier in ("FedEx", "Correos de Chile", "Starken", "Cruz del Sur")])
    read = P.page_features(stored, only=S.RULE_FEATURES, phrases=["En reparto"]).orderBy("response_id").collect()
    texts = [r.elements and [e.text for e in r.elements] for r in read]
    assert texts == [None, ["En reparto", "Listo"], ["En reparto", "Listo"], None]
    assert [r.text for r in read] == ["Menú En reparto Listo"] * 2 + [None] * 2
    assert [r.tables for r in read] == [None, None, None, []]


TIMELINE = ("<table><tr><th>Fecha</th><th>Estado</th></tr>"
            "<tr><td>31/01/2024 09:00</td><td>Recibido</td></tr>"
            "<tr><td>01/02/2024 10:00</td><td>En reparto</td></tr>"
            "<tr><td>01/02/2024 10:00</td><td>Entregado</td></tr>"
            "<tr><td>31/02/2024 10:00</td><td>Fecha imposible</td></tr>"
            "<tr><td>02/02/2024 10:00:30</td><td>Con segundos</td></tr>"
            "<tr><td> 03/02/2024 10:00</td><td>Con sangría</td></tr></table>")


def test_timeline_events_and_latest(spark):
    p = pages(spark, [("Cruz del Sur", TIMELINE, None), ("Cruz del Sur", "<p>sin tabla</p>", None),
                      ("Cruz del Sur", None, "captcha")])
    events = S.timeline_events(S.latest_pages(p))
    assert sorted(r["status"] for r in events.collect()) == ["En reparto", "Entregado", "Recibido"]
    over = S.latest_event(events).collect()
    assert [(r["tracking_number"], r["status"]) for r in over] == [("k0", "En reparto [01/02/2024 10:00]")]
    span = S.timeline_span(events).first()
    assert span["n_events"] == 3 and abs(span["hours"] - 25.0) < 1e-9


def test_latest_page_wins_even_when_failed(spark):
    rows = [(1, "FedEx", "k", T0, "<p>Situacion: Viejo</p>", None, 1),
            (2, "FedEx", "k", T0 + dt.timedelta(hours=1), None, "500", 1),
            (3, "FedEx", "j", T0, "<p>a</p>", None, 1), (4, "FedEx", "j", T0, "<p>b</p>", None, 1)]
    latest = {r["tracking_number"]: r["response_id"] for r in S.latest_pages(spark.createDataFrame(rows, TRACKING_PAGES)).collect()}
    assert latest == {"k": 2, "j": 4}


def test_refresh_rules(spark):
    ledger_rows = [
        (0, "FEDEX", "1", "", "", "", "Entregada"),
        (1, "Cruz del Sur", "2", "", "", "", "Viejo"),
        (2, "Cruz del Sur", "3", "", "", "", "Viejo"),
        (3, "Cruz del Sur", "4", "", "", "", ""),
        (4, "Otro", "5", "", "", "", "Viejo"),
        (5, "Otro", "6", "", "", "", ""),
        (6, "fedex ", "7", "", "", "", None),
    ]
    ledger = spark.createDataFrame([(*r, -1, T0) for r in ledger_rows], SHIPMENT_LEDGER)
    statuses = spark.createDataFrame([("FedEx", "1", "Error: timeout")], "carrier string, tracking_number string, status string")
    overrides = spark.createDataFrame([("2", "Nuevo")], "tracking_number string, status string")
    now = {r["row_no"]: r["status"] for r in S.refresh_status(ledger, statuses, overrides).collect()}
    old = {r["row_no"]: r["status"] for r in S.refresh_status(ledger, statuses, overrides, legacy=True).collect()}
    assert now == {0: "Error: timeout", 1: "Nuevo", 2: "Viejo", 3: "Requiere consulta manual", 4: "Viejo",
                   5: "Sin definir", 6: "Sin definir"}
    assert old == {0: "Error: timeout", 1: "Nuevo", 2: "Viejo", 3: "", 4: "Sin definir", 5: "Sin definir",
                   6: "Sin definir"}


def test_status_changes_and_rule_differences_from_both_refreshes(spark, data_dir):
    import os

    from cargaflow.plans import status as PS
    folder = os.path.join(data_dir, "sf0.001")
    stored = {r.row_no: r.status for r in PS.ledger(spark, folder).collect()}
    current = {r.row_no: r for r in PS.refresh_ledger_status(spark, folder).collect()}
    legacy = {r.row_no: r.status for r in PS.legacy_status_refresh(spark, folder).collect()}
    changes = {r.row_no: (r.old_status, r.new_status) for r in PS.status_changes(spark, folder).collect()}
    assert changes == {n: (stored[n], r.status) for n, r in current.items() if stored[n] != r.status}
    differences = PS.status_rule_differences(spark, folder)
    assert differences._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1  # pages are parsed once
    diffs = {r.row_no: (r.current_status, r.legacy_status) for r in differences.collect()}
    assert diffs == {n: (r.status, legacy[n]) for n, r in current.items() if r.status != legacy[n]}
    assert diffs
