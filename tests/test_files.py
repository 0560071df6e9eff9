"""Workbook reading and writing, manifest decoding, named tables and the ledger export.

The workbooks and PDF tables below are made up for the tests.
"""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from cargaflow import config as C
from cargaflow.plans import files as PF
from cargaflow.schemas import MANIFEST_CELLS, SHIPMENT_LEDGER
from cargaflow.sinks.xlsx import workbook_bytes
from cargaflow.sources import files as SF
from cargaflow.sources import xlsx

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def hand_written_workbook() -> bytes:
    """A workbook written the way spreadsheet programs do: shared strings, numbers, sparse cells."""
    parts = {
        "[Content_Types].xml": "<Types/>",
        "_rels/.rels": ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                        '<Relationship Id="r1" Type="officeDocument" Target="xl/workbook.xml"/></Relationships>'),
        "xl/workbook.xml": (f'<workbook {NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                            '<sheets><sheet name="Datos" sheetId="3" r:id="rIdB"/>'
                            '<sheet name="Otra" sheetId="1" r:id="rIdA"/></sheets></workbook>'),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rIdA" Type="worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rIdB" Type="worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            '<Relationship Id="rIdS" Type="sharedStrings" Target="sharedStrings.xml"/></Relationships>'),
        "xl/sharedStrings.xml": (f'<sst {NS}><si><t>ORDEN TRANSPORTE</t></si>'
                                 '<si><r><t>DESTI</t></r><r><t>NATARIO</t></r></si>'
                                 '<si><t xml:space="preserve"> Ana_x000A_Pérez </t></si></sst>'),
        "xl/worksheets/sheet1.xml": f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>no</t></is></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": (
            f'<worksheet {NS}><sheetData>'
            '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c></row>'
            '<row r="3"><c r="B3"><v>12345678.0</v></c><c r="D3" t="s"><v>2</v></c></row>'
            '<row r="5"><c r="A5" t="b"><v>1</v></c><c r="B5"><v>1.5</v></c><c r="C5" t="str"><v>=x</v></c></row>'
            '</sheetData></worksheet>'),
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_reads_first_sheet_of_a_hand_written_workbook():
    rows = list(xlsx.first_sheet_rows(hand_written_workbook()))
    assert rows == [(1, [None, "ORDEN TRANSPORTE", "DESTINATARIO"]),
                    (2, [None, "12345678", None, " Ana\nPérez "]),
                    (4, ["TRUE", "1.5", "=x"])]


def test_writer_and_reader_round_trip_odd_text():
    rows = [["a\x1cb", None, ""], [], ["_x0041_", "<&>", "tab\tcr\rlf\n", " lead", "trail "], [None]]
    got = [cells for _, cells in xlsx.first_sheet_rows(workbook_bytes(rows))]
    assert got == rows


def test_named_table_skips_header_totals_and_outside_cells():
    rows = [["Reporte"], [], ["Código", "Pedido"], ["A1", "3"], [], ["A2", None], ["Total", "2"], ["fuera"]]
    content = workbook_bytes(rows, table=("Compras", 2, 6, 2, 1, ["Código", "Pedido"]))
    assert list(xlsx.table_records(content, "Compras")) == [
        {"Código": "A1", "Pedido": "3"}, {"Código": None, "Pedido": None}, {"Código": "A2", "Pedido": None}]
    with pytest.raises(xlsx.WorkbookError):
        list(xlsx.table_records(content, "Ventas"))


def _files(spark, items):
    return spark.createDataFrame([(i, p, c) for i, (p, c) in enumerate(items)],
                                 "file_id bigint, path string, content binary")


def stand_in_pdf_tables(content: bytes):
    """Made-up PDF extractor for the test: the 'PDF' is text, pages split by form feeds, cells by '|'."""
    pages = content.decode("utf-8").split("\f")
    return [None if p == "-" else [row.split("|") for row in p.split("\n")] for p in pages]


def test_decode_manifests_sheets_pdfs_and_broken_files(spark):
    sheet = workbook_bytes([["Título"], ["ORDEN TRANSPORTE", "DESTINATARIO"], ["1", None]])
    pdf = "NUM|X|DEST\n123456789|x|Ana\f-\fNUM|X|DEST".encode("utf-8")
    files = _files(spark, [("in/cruz 1.XLSX", sheet), ("in/fedex.pdf", pdf), ("in/starken.xls", b"\xd0\xcf\x11\xe0"),
                           ("in/notas.txt", b"hola"), ("in/roto.xlsx", b"PK\x03\x04 broken")])
    got = sorted(tuple(r) for r in SF.decode_manifests(files, pdf_tables=stand_in_pdf_tables)
                 .select("file_id", "page_no", "row_no", "cells", F.col("decode_error").isNotNull()).collect())
    assert got == [(0, 0, 0, ["Título"], False), (0, 0, 1, ["ORDEN TRANSPORTE", "DESTINATARIO"], False),
                   (0, 0, 2, ["1", None], False),
                   (1, 0, 0, ["NUM", "X", "DEST"], False), (1, 0, 1, ["123456789", "x", "Ana"], False),
                   (1, 2, 0, ["NUM", "X", "DEST"], False),
                   (2, 0, 0, None, True), (4, 0, 0, None, True)]


def test_unreadable_pdfs_are_reported(spark):
    files = _files(spark, [("in/fedex.pdf", b"%PDF-1.4"), ("in/correos.pdf", b"")])
    assert all(r.decode_error and r.cells is None for r in SF.decode_manifests(files).collect())


def test_folder_decode_reads_one_level_only(spark, scratch):
    root = os.path.join(scratch, "inbox")
    for rel in ("manifiestos/entrada/cruz 1.xlsx", "manifiestos/entrada/anteriores/cruz 0.xlsx"):
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as f:
            f.write(workbook_bytes([["k"], [rel]]))
    listing = spark.createDataFrame([(1, "manifiestos/entrada/cruz 1.xlsx"), (2, "manifiestos/entrada/anteriores/cruz 0.xlsx")],
                                    "file_id bigint, path string")
    got = [tuple(r) for r in PF.decode_manifest_folder(spark, root, listing).select("file_id", "row_no").collect()]
    assert sorted(got) == [(1, 0), (1, 1)]


def test_ledger_export_round_trip_in_ledger_order(spark, scratch):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    rows = [(n, "FedEx" if n % 2 else "Cruz del Sur", f"{n:012d}", "Ana\nPérez", "FedEx", "", None if n % 3 else "x",
             -1, t) for n in (7, 3, 11, 5, 2, 9)]
    ledger = spark.createDataFrame(rows, SHIPMENT_LEDGER)
    books = PF.export_ledger(ledger, os.path.join(scratch, "books"), rows_per_book=4).orderBy("book").collect()
    assert [(b.book, b.first_key, b.last_key, b.n_rows) for b in books] == [(0, 2, 3, 2), (1, 5, 7, 2), (2, 9, 11, 2)]
    got = []
    for b in books:
        with open(b.path, "rb") as f:
            cells = [c for _, c in xlsx.first_sheet_rows(f.read())]
        assert cells[0] == list(C.LEDGER_HEADINGS)
        got += [tuple(c + [None] * (6 - len(c))) for c in cells[1:]]
    want = [r[1:7] for r in sorted(rows)]
    assert got == want


def test_payload_rows_unpack_json_row_lists(spark):
    # Made-up workflow payloads: a list of records, an empty list and malformed text.
    df = spark.createDataFrame([(1, '[{"Código": "A1", "Pedido": 3}, {"Código": "B", "Fecha llegada": "2024-01-02"}]'),
                                (2, "[]"), (3, "{not json")], "file_id bigint, body string")
    got = sorted((r.file_id, r.row_no, dict(r.record)) for r in SF.payload_rows(df, "body", ["file_id"]).collect())
    assert got == [(1, 0, {"Código": "A1", "Pedido": "3"}), (1, 1, {"Código": "B", "Fecha llegada": "2024-01-02"})]


def test_ledger_workbooks_import_after_export(spark, scratch):
    import datetime as dt
    rows = [(n, "Starken", f"{n:012d}", "Ana", "Starken", "", "En ruta" if n % 2 else None, 3, dt.datetime(2024, 1, 1))
            for n in range(0, 9)]
    ledger = spark.createDataFrame(rows, SHIPMENT_LEDGER)
    folder = os.path.join(scratch, "books")
    PF.export_ledger(ledger, folder, rows_per_book=4).collect()
    # A workbook whose columns stand in another order, under a title row.
    heads = list(C.LEDGER_HEADINGS)
    with open(os.path.join(folder, "ledger_zz.xlsx"), "wb") as f:
        f.write(workbook_bytes([["Planilla"], heads[::-1], ["Listo", "", "X", "Ema", "000000000099", "FedEx"]]))
    got = [tuple(r)[:7] for r in PF.import_ledger_workbooks(spark, folder).orderBy("row_no").collect()]
    want = [(i, r[1], r[2], r[3], r[4], r[5], r[6] or "") for i, r in enumerate(rows)]
    want.append((9, "FedEx", "000000000099", "Ema", "X", "", "Listo"))
    assert got == want


def test_workbooks_of_a_ledger_are_decoded_once(spark, scratch, monkeypatch):
    decoded, decode = spark.sparkContext.accumulator(0), SF.decode_manifests

    def counted(batches):
        for batch in batches:
            decoded.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(SF, "decode_manifests", lambda files: decode(files).mapInArrow(counted, MANIFEST_CELLS))
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    with open(os.path.join(folder, "ledger.xlsx"), "wb") as f:
        f.write(workbook_bytes([C.LEDGER_HEADINGS, *[["FedEx", f"{i:012d}", "Ana", "FedEx", "", ""] for i in range(50)]]))
    assert PF.import_ledger_workbooks(spark, folder).count() == 50
    assert decoded.value == 51
