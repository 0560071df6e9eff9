"""Lookups of missing pages, and the shipment run from raw manifests. Keys, pages and answers are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F

from cargaflow import config as C
from cargaflow.operators import lookups as K
from cargaflow.operators import status as S
from cargaflow.plans import ledger as PL
from cargaflow.plans import runs as PR
from cargaflow.plans import status as PS
from cargaflow.schemas import SITE_RESPONSES
from cargaflow.sources import pdf
from cargaflow.sources.tables import read_table

NOW = dt.datetime(2030, 1, 2, 3, 4, 5)


def pdf_file(pages: list[bytes], deflate: bool = True) -> bytes:
    """A file with one page for each of ``pages``, the odd ones in a group of their own."""
    objects = {1: b"<</Type/Catalog/Pages 2 0 R>>", 3: b"<</Type /Pages /Count 1 /Kids [10 0 R]>>"}
    kids = [3 if i == 0 else 10 + 3 * i for i in range(len(pages))]
    objects[2] = b"<</Type/Pages/Kids[" + b" ".join(b"%d 0 R" % k for k in kids) + b"]>>"
    for i, contents in enumerate(pages):
        data = zlib.compress(contents) if deflate else contents
        objects[10 + 3 * i] = b"<</Type/Page/Contents %d 0 R>>" % (11 + 3 * i)
        objects[11 + 3 * i] = b"<</Length %d 0 R%s>>stream\n%s\nendstream" % (12 + 3 * i, b"/Filter/FlateDecode" * deflate, data)
        objects[12 + 3 * i] = b"%d" % len(data)
    out, table = b"%PDF-1.4\n", b"xref\n"
    for number, value in sorted(objects.items()):
        table += b"%d 1\n%010d 00000 n \n" % (number, len(out))
        out += b"%d 0 obj\n%s\nendobj\n" % (number, value)
    return out + table + b"trailer\n<</Root 1 0 R>>\nstartxref\n%d\n%%%%EOF\n" % len(out)


PAGE = rb"""BT /F1 8 Tf 40 765 Td (Title above) Tj ET
40 700 100 24 re S 140 700 50 24 re S
BT 43 715 Td (M\355a \(x\)) Tj 0 -8 Td (second (line)) Tj ET
40 724 100 24 re S
BT 1 0 0 1 45 730 Tm [(He) -20 (ad)] TJ ET"""


@pytest.mark.parametrize("deflate", [True, False])
def test_ruled_tables_of_pdf_pages(deflate):
    tables = pdf.page_tables(pdf_file([PAGE, b"BT 1 1 Td (no table) Tj ET", b"", PAGE], deflate))
    table = [["Head"], ["Mía (x)\nsecond (line)", ""]]
    assert tables == [table, None, None, table]


@pytest.mark.parametrize("content", [b"", b"not a PDF file", b"%PDF-1.4\nstartxref\n5\n%%EOF", pdf_file([PAGE])[:-9]])
def test_unreadable_pdf_files(content):
    with pytest.raises(pdf.PdfError):
        pdf.page_tables(content)


def expected_answer(carrier: str, answers: dict[int, tuple]) -> tuple:
    for n in range(1, 6 if carrier == C.CRUZ else 2):
        status, body = answers.get(n, (404, None))
        if status is not None and status < 400:
            return body or "", None, n
        error = "timeout" if status is None else f"HTTP {status}"
    return None, error, n


def test_recorded_answers_equal_asking_in_turn(spark):
    cases = [{}, {1: (200, "a")}, {1: (200, None)}, {1: (None, None)}, {1: (500, None), 2: (200, "b")}, {2: (200, "c")}, {5: (200, "d")},
             {6: (200, "e")}, {n: (503 + n, None) for n in range(1, 7)}, {n: (None if n == 5 else 500, None) for n in range(1, 7)}]
    keys = [(carrier, f"{i:03}") for carrier in C.CARRIERS for i in range(len(cases))]
    asked = K.page_urls(spark.createDataFrame([(c.lower(), k) for c, k in keys], "carrier string, tracking_number string"))
    rows = [(r.url, n, status, body) for r in asked.collect() for n, (status, body) in cases[int(r.tracking_number)].items()]
    found = K.recorded_answers(asked, spark.createDataFrame(rows, SITE_RESPONSES), NOW).collect()
    assert {(r.carrier, r.tracking_number): (r.html, r.error, r.attempts) for r in found} == {(c, k): expected_answer(c, cases[int(k)]) for c, k in keys}
    assert len(found) == len(keys) and {r.fetched_at for r in found} == {NOW}
    assert "https://seguimiento.example/cruz-del-sur/003" in {r.url for r in asked.collect()}


@pytest.fixture()
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def state():
    return tempfile.mkdtemp(prefix="state-")


def test_second_folder_run_adds_no_rows_and_asks_only_for_failures(spark, folder, state):
    first = PR.ledger_folder_run(spark, folder, state=state)
    rows = sorted(map(str, first.collect()))
    stored = PL.ledger(spark, folder)
    added = first.where("ledger_row_no is null")
    assert len(rows) == stored.count() + added.count() and added.select("batch_id").distinct().count() == 1
    assert added.join(stored, "tracking_number", "left_semi").count() == 0 < added.count()
    pages = [spark.read.parquet(f"{state}/pages/v=0")]
    assert sorted(map(str, PR.ledger_folder_run(spark, folder, state=state).collect())) == rows
    pages.append(spark.read.parquet(f"{state}/pages/v=1"))
    failed, again = ({tuple(r) for r in p.select("carrier", "tracking_number").collect()} for p in (pages[0].where("error is not null"), pages[1]))
    assert failed == again
    ids = [r.response_id for p in (PS.pages(spark, folder), *pages) for r in p.select("response_id").collect()]
    assert len(set(ids)) == len(ids)


def test_lookups_set_the_statuses(spark, folder, state):
    """A run whose site answers every key with the same page: all FedEx keys asked for get its status, the others keep theirs."""
    def ask(keys, at):
        return keys.select("carrier", "tracking_number", F.lit(at).alias("fetched_at"), F.lit("<p>Situación: De prueba</p>").alias("html"),
                           F.lit(None).cast("string").alias("error"), F.lit(1).alias("attempts"))

    before = {r.row_no: r.status for r in PS.status_refresh_run(spark, folder).collect()}
    asked = {r.tracking_number for r in PL.keys_needing_lookup(spark, folder).where("carrier = 'fedex'").collect()}
    after = PR.lookup_refresh_run(spark, folder, state=state, ask=ask).where("lower(carrier) = 'fedex'").collect()
    assert asked and all(r.status == ("De prueba" if r.tracking_number in asked else before[r.row_no]) for r in after)
    # The next refresh starts from what this run left.
    assert {r.row_no: r.status for r in after}.items() <= {r.row_no: r.status for r in PS.status_refresh_run(spark, folder, state=state).collect()}.items()


def test_refresh_rules_by_carrier(spark):
    rows = [("fedex", "1", "old"), ("FedEx", "2", "old"), ("Starken ", "1", "old"), ("Starken", "1", ""), ("Cruz del Sur", "1", "old"), ("cruz del sur", "2", "old"),
            ("Cruz del Sur", "2", ""), ("Cruz del Sur", "2", None), ("Otro", "1", ""), ("Otro", "1", "kept"), (None, "1", None)]
    ledger = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "row_no long, carrier string, tracking_number string, status string")
    statuses = spark.createDataFrame([("FedEx", "1", "new"), ("Starken", "1", "Error Selenium: x"), ("Cruz del Sur", "1", "event"), ("Cruz del Sur", "2", None)],
                                     "carrier string, tracking_number string, status string")
    found = [r.status for r in S.refresh_status(ledger, statuses).orderBy("row_no").collect()]
    assert found == ["new", "old", "old", "Error Selenium: x", "event", "old", C.CRUZ_MANUAL, C.CRUZ_MANUAL, C.UNDEFINED_STATUS, "kept", C.UNDEFINED_STATUS]
    overrides = S.apply_overrides(ledger, statuses.where("carrier = 'Cruz del Sur'")).orderBy("row_no").collect()
    assert [(r.row_no, r.status) for r in overrides] == [(4, "event"), (5, "old"), (6, C.CRUZ_MANUAL), (7, C.CRUZ_MANUAL)]


def test_no_parsed_page_is_sorted(spark, folder):
    lines = PS.refresh_ledger_status(spark, folder)._jdf.queryExecution().executedPlan().toString().splitlines()
    parsed = next(i for i, line in enumerate(lines) if "MapInArrow" in line)
    above = next(i for i in range(parsed, 0, -1) if "Generate" in lines[i])
    assert not any("Sort" in line for line in lines[above:parsed])


def test_outcomes_are_read_without_pages(spark, folder):
    for job in (PS.failed_lookups, PS.lookup_outcomes):
        assert "html" not in job(spark, folder)._jdf.queryExecution().executedPlan().toString()
