"""Manifest routing and extraction on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cargaflow.operators import manifests as M
from cargaflow.schemas import MANIFEST_CELLS, MANIFEST_FILES

GRID = "file_id bigint, path string, page_no int, row_no bigint, cells array<string>, decode_error string, carrier string"


def grid(spark, carrier, pages, file_id=1, path="in/f.xlsx"):
    rows = []
    for page_no, page in enumerate(pages):
        for row_no, cells in enumerate(page):
            rows.append((file_id, path, page_no, row_no, cells, None, carrier))
    return spark.createDataFrame(rows, GRID)


def pairs(df):
    return sorted((r["tracking_number"], r["consignee"]) for r in df.collect())


def test_routing_by_name_and_folder(spark):
    t = dt.datetime(2024, 1, 1)
    names = ["Manifiesto_FEDEX.PDF", "manifiesto 7.pdf", "correos.pdf", "starken_cruz.xlsx", "Starken.xls",
             "fedex.xlsx", "starken.pdf", "notas.txt"]
    rows = [(i, f"in/{n}", n, t, 1) for i, n in enumerate(names)]
    rows.append((99, "in/anteriores/fedex.pdf", "fedex.pdf", t, 1))
    files = spark.createDataFrame(rows, MANIFEST_FILES)
    got = {r["path"].split("/")[-1]: r["carrier"] for r in M.route_files(files, "in").collect()}
    assert got == {"Manifiesto_FEDEX.PDF": "FedEx", "manifiesto 7.pdf": "Correos de Chile",
                   "correos.pdf": "Correos de Chile", "starken_cruz.xlsx": "Cruz del Sur",
                   "Starken.xls": "Starken"}


def test_starken_header_and_blank_keys(spark):
    g = grid(spark, "Starken", [[["Informe"], [" orden de transporte ", "Destinatario"], [" 901 ", " Ana "],
                                 [None, "x"], ["NaN", "x"], ["902", None], ["TOTAL", "2"]]])
    assert pairs(M.starken_shipments(g)) == [("901", "Ana"), ("902", ""), ("TOTAL", "2")]


def test_starken_leftmost_heading_wins(spark):
    g = grid(spark, "Starken", [[["NUMERO FACTURA", "ORDEN TRANSPORTE", "RUT DESTINATARIO", "DESTINATARIO"],
                                 ["77", "903", "1-9", "Luz"]]])
    assert pairs(M.starken_shipments(g)) == [("77", "1-9")]


def test_starken_set_priority_beats_position(spark):
    g = grid(spark, "Starken", [[["NUMERO DE SEGUIMIENTO", "DESTINATARIO"], ["1", "a"],
                                 ["ORDEN DE TRANSPORTE", "DESTINATARIO"], ["2", "b"]]])
    assert pairs(M.starken_shipments(g)) == [("2", "b")]


def test_cruz_needs_exact_headings_and_is_rejected_otherwise(spark):
    good = grid(spark, "Cruz del Sur", [[["DESTINATARIO", "ORDEN TRANSPORTE"], ["Sol", "C-1"]]])
    assert pairs(M.cruz_shipments(good)) == [("C-1", "Sol")]
    bad = grid(spark, "Cruz del Sur", [[["ORDEN DE TRANSPORTE", "DESTINATARIO"], ["5", "a"]]], file_id=2,
               path="in/cruz.xlsx")
    assert M.cruz_shipments(bad).count() == 0
    routed = spark.createDataFrame([(2, "in/cruz.xlsx", "Cruz del Sur")], "file_id bigint, path string, carrier string")
    rejected = M.rejected_files(routed, bad).collect()
    assert [(r["file_id"], r["reason"]) for r in rejected] == [(2, "no header")]
    counts = M.file_counts(routed, M.extract_shipments(bad)).collect()
    assert [(r["file_id"], r["n"]) for r in counts] == [(2, 0)]


def test_fedex_rows(spark):
    page = [["header"], ["00123456", "x", "Ana\nCalle 1"], ["1234567", "x", "a"], ["1234567A", "x", "a"],
            ["12345678", "x"], ["12345678", "x", ""], ["12345679", "x", " "]]
    g = grid(spark, "FedEx", [page, [["00123456", "x", "row 0 of page 2"]]], path="in/fedex.pdf")
    assert pairs(M.fedex_shipments(g)) == [("00123456", "Ana"), ("12345679", "")]


def test_correos_reference_filter_and_header_pages(spark):
    header = ["Destinatario", "Referencia", "Seguimiento"]
    page1 = [header, ["Ana", "F-11 F-3601", "42"], ["Luz", "REF-360", "43"], ["a", "F-136", "44"],
             ["a", "f-36", "45"], ["a", "F-36", "4A"], ["a", "F-36"], [None, "F-36", "46"]]
    page2 = [["Ana", "F-36", "47"], ["Ana", "F-36", "48"]]
    g = grid(spark, "Correos de Chile", [page1, page2], path="in/correos.pdf")
    got = sorted((r["tracking_number"], r["consignee"], r["reference"]) for r in M.correos_shipments(g).collect())
    assert got == [("42", "Ana", "F-11 F-3601"), ("43", "Luz", "REF-360"), ("46", "", "F-36")]


def test_undecodable_file_is_reported(spark):
    cells = spark.createDataFrame([(5, "in/starken.xls", 0, 0, None, "bad zip")], MANIFEST_CELLS)
    g = cells.withColumn("carrier", F.lit("Starken"))
    routed = spark.createDataFrame([(5, "in/starken.xls", "Starken")], "file_id bigint, path string, carrier string")
    assert [r["reason"] for r in M.rejected_files(routed, g).collect()] == ["undecodable"]


def test_probe_key_takes_last_file_first_row(spark):
    a = grid(spark, "Cruz del Sur", [[["ORDEN TRANSPORTE", "DESTINATARIO"], ["k1", "a"], ["k2", "b"]]],
             file_id=1, path="in/cruz_a.xlsx")
    b = grid(spark, "Cruz del Sur", [[["ORDEN TRANSPORTE", "DESTINATARIO"], ["k3", "a"], ["k4", "b"]]],
             file_id=2, path="in/cruz_b.xlsx")
    got = M.probe_key(M.cruz_shipments(a.unionByName(b))).collect()
    assert [(r["path"], r["tracking_number"]) for r in got] == [("in/cruz_b.xlsx", "k3")]
