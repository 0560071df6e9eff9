"""Shared pieces of the DuckDB SQL that states what each query returns.

The SQL beside each query is an independent statement of its result over the
same tables, registered as views under their table names. Tests run it in
DuckDB and compare with the Spark result. Only the building blocks live here.
"""

from __future__ import annotations

from cargaflow.functions.text import WHITESPACE_CLASS

# Unicode white space as RE2 reads it (the same class the Spark expressions use).
_WS = WHITESPACE_CLASS


def clean(expr: str) -> str:
    """SQL for NULL-as-empty plus Python-style strip of ``expr``."""
    return rf"regexp_replace(coalesce({expr}, ''), '\A{_WS}+|{_WS}+\z', '', 'g')"


# Line breaks Python's str.splitlines() recognises, and the first line of a text.
LINE_BREAKS = r"\r\n|[\n\x0B\f\r\x1C-\x1E\x{85}\x{2028}\x{2029}]"


def first_line(expr: str) -> str:
    return rf"regexp_extract({expr}, '\A[^\n\x0B\f\r\x1C-\x1E\x{{85}}\x{{2028}}\x{{2029}}]*', 0)"


def routed_files(folder: str = "manifiestos/entrada") -> str:
    """CTE body: manifest files directly in ``folder`` with their carrier."""
    n = "lower(file_name)"
    return f"""
SELECT file_id, path, carrier FROM (
  SELECT file_id, path,
    CASE WHEN suffix({n}, '.pdf') THEN
           CASE WHEN contains({n}, 'fedex') THEN 'FedEx'
                WHEN contains({n}, 'manifiesto') OR contains({n}, 'correos') THEN 'Correos de Chile' END
         WHEN suffix({n}, '.xlsx') OR suffix({n}, '.xls') THEN
           CASE WHEN contains({n}, 'cruz') THEN 'Cruz del Sur'
                WHEN contains({n}, 'starken') THEN 'Starken' END
    END AS carrier
  FROM manifest_files
  WHERE regexp_extract(path, '(?s)\\A(.*)/[^/]*\\z', 1) = '{folder}')
WHERE carrier IS NOT NULL"""


def grid() -> str:
    """CTE body: decoded rows of routed files, tagged with their carrier."""
    return f"""
SELECT c.file_id, c.path, c.page_no, c.row_no, c.cells, c.decode_error, r.carrier
FROM manifest_cells c JOIN ({routed_files()}) r ON c.file_id = r.file_id"""


def folded(cells: str) -> str:
    return f"list_transform({cells}, lambda x: upper({clean('x')}))"


def first_pos0(arr: str, pred_on_x: str) -> str:
    """0-based position of the first element of ``arr`` where the predicate on x holds, else -1."""
    return f"coalesce(list_position(list_transform({arr}, lambda x: coalesce({pred_on_x}, false)), true), 0) - 1"


def sheet_headers() -> str:
    """CTE body: the header row of each Starken or Cruz del Sur file with key and consignee positions."""
    h = "h"

    def has(name: str) -> str:
        return f"list_contains({h}, '{name}')"

    starken_set = (f"CASE WHEN {has('DESTINATARIO')} AND {has('ORDEN DE TRANSPORTE')} THEN 1 "
                   f"WHEN {has('DESTINATARIO')} AND {has('ORDEN TRANSPORTE')} THEN 2 "
                   f"WHEN {has('DESTINATARIO')} AND {has('NUMERO DE SEGUIMIENTO')} THEN 3 END")
    cruz_set = f"CASE WHEN {has('ORDEN TRANSPORTE')} AND {has('DESTINATARIO')} THEN 1 END"
    return f"""
SELECT file_id, path, carrier, page_no AS header_page, row_no AS header_row, header_set,
  CASE WHEN carrier = 'Starken' THEN {first_pos0(h, "contains(x, 'ORDEN') OR contains(x, 'NUMERO')")}
       ELSE {first_pos0(h, "x = 'ORDEN TRANSPORTE'")} END AS key_pos,
  CASE WHEN carrier = 'Starken' THEN {first_pos0(h, "contains(x, 'DESTINATARIO')")}
       ELSE {first_pos0(h, "x = 'DESTINATARIO'")} END AS consignee_pos
FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY header_set, page_no, row_no) AS rn
  FROM (
    SELECT file_id, path, carrier, page_no, row_no, h,
      CASE WHEN carrier = 'Starken' THEN {starken_set} ELSE {cruz_set} END AS header_set
    FROM (SELECT *, {folded('cells')} AS h FROM ({grid()})
          WHERE carrier IN ('Starken', 'Cruz del Sur') AND cells IS NOT NULL))
  WHERE header_set IS NOT NULL)
WHERE rn = 1"""


SHIPMENT_COLUMNS = ("carrier, tracking_number, consignee, company, reference, status, "
                    "path, page_no, row_no")


def sheet_shipments(carrier: str) -> str:
    """Rows after the header of one sheet carrier's files, keys not blank."""
    key = clean("g.cells[p.key_pos + 1]")
    cons = clean("g.cells[p.consignee_pos + 1]")
    return f"""
SELECT '{carrier}' AS carrier, tn AS tracking_number, cons AS consignee, '{carrier}' AS company,
       '' AS reference, '' AS status, path, page_no, row_no
FROM (
  SELECT g.path, g.page_no, g.row_no, {key} AS tn, {cons} AS cons
  FROM ({grid()}) g JOIN ({sheet_headers()}) p ON g.file_id = p.file_id
  WHERE g.carrier = '{carrier}'
    AND (g.page_no > p.header_page OR (g.page_no = p.header_page AND g.row_no > p.header_row)))
WHERE lower(tn) NOT IN ('', 'nan')"""


def fedex_shipments() -> str:
    key = clean("cells[1]")
    return f"""
SELECT 'FedEx' AS carrier, {key} AS tracking_number, {first_line(clean('cells[3]'))} AS consignee,
       'FedEx' AS company, '' AS reference, '' AS status, path, page_no, row_no
FROM ({grid()})
WHERE carrier = 'FedEx' AND row_no <> 0 AND len(cells) >= 3
  AND cells[1] IS NOT NULL AND cells[1] <> '' AND cells[3] IS NOT NULL AND cells[3] <> ''
  AND regexp_full_match({key}, '[0-9]+') AND length({key}) >= 8"""


def correos_shipments() -> str:
    h = folded("cells")
    key, ref, dest = (clean(f"g.cells[p.{c} + 1]") for c in ("key_pos", "ref_pos", "dest_pos"))
    return f"""
SELECT 'Correos de Chile' AS carrier, tn AS tracking_number, dest AS consignee,
       'Correos de Chile' AS company, ref AS reference, '' AS status, path, page_no, row_no
FROM (
  SELECT g.path, g.page_no, g.row_no, {key} AS tn, {ref} AS ref, {dest} AS dest
  FROM ({grid()}) g JOIN (
    SELECT file_id, page_no, {first_pos0(h, "x = 'DESTINATARIO'")} AS dest_pos,
           {first_pos0(h, "x = 'REFERENCIA'")} AS ref_pos, {first_pos0(h, "x = 'SEGUIMIENTO'")} AS key_pos
    FROM ({grid()}) WHERE carrier = 'Correos de Chile' AND row_no = 0 AND cells IS NOT NULL) p
    ON g.file_id = p.file_id AND g.page_no = p.page_no
  WHERE g.carrier = 'Correos de Chile' AND g.row_no > 0
    AND p.dest_pos >= 0 AND p.ref_pos >= 0 AND p.key_pos >= 0
    AND len(g.cells) > greatest(p.dest_pos, p.ref_pos, p.key_pos))
WHERE regexp_full_match(tn, '[0-9]+') AND contains(ref, 'F-36')"""


def all_shipments() -> str:
    """CTE body: the four carriers' shipments with their 0-based rank in (path, page_no, row_no)."""
    return f"""
SELECT *, (row_number() OVER (ORDER BY path, page_no, row_no) - 1)::BIGINT AS seq FROM (
  {sheet_shipments('Starken')}
  UNION ALL {sheet_shipments('Cruz del Sur')}
  UNION ALL {fedex_shipments()}
  UNION ALL {correos_shipments()})"""
