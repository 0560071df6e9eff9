"""Manifest intake: route files to carriers, find headers, extract shipment rows.

The input ``grid`` is one row per decoded sheet or PDF-table row:
``file_id, path, page_no, row_no, cells, decode_error``. Every rule is a native
expression over ``cells``; the only shuffles are the per-file header
aggregates and their joins back to the rows, which adaptive execution turns
into broadcast joins while the header tables stay small (one row per file or
page) and splits when a single file holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargaflow import config as C
from cargaflow.functions import (
    cell_at, clean, contains_any, first_line, first_position_where, fold_lower, folded_cells,
    has_all, is_digits, position_of,
)
from cargaflow.operators.ordering import with_rank
from cargaflow.schemas import SHIPMENT_COLUMNS


# ---------------------------------------------------------------- routing

def carrier_for_name(file_name: Column) -> Column:
    """Carrier of a manifest by its lower-cased name; NULL for files no carrier uses."""
    n = F.lower(file_name)
    is_pdf = n.endswith(".pdf")
    is_sheet = n.endswith(".xlsx") | n.endswith(".xls")
    return (F.when(is_pdf & n.contains("fedex"), F.lit(C.FEDEX))
             .when(is_pdf & (n.contains("manifiesto") | n.contains("correos")), F.lit(C.CORREOS))
             .when(is_sheet & n.contains("cruz"), F.lit(C.CRUZ))
             .when(is_sheet & n.contains("starken"), F.lit(C.STARKEN)))


def parent_folder(path: Column) -> Column:
    return F.regexp_extract(path, r"\A(.*)/[^/]*\z", 1)


def route_files(files: DataFrame, folder: str = C.MANIFEST_FOLDER) -> DataFrame:
    """``file_id, path, carrier`` for files directly in ``folder`` that a carrier uses."""
    return (files.where(parent_folder(F.col("path")) == F.lit(folder.rstrip("/")))
                 .select("file_id", "path", carrier_for_name(F.col("file_name")).alias("carrier"))
                 .where(F.col("carrier").isNotNull()))


def routed_grid(routed: DataFrame, cells: DataFrame) -> DataFrame:
    """Decoded rows of routed files, tagged with their carrier."""
    return cells.join(routed.select("file_id", "carrier"), "file_id")


# ---------------------------------------------------------------- sheet headers

def _sheet_header(h: Column) -> tuple[Column, Column, Column]:
    """Header set (NULL: none), key and consignee positions of a sheet row with the folded cells ``h``."""
    starken_set = None
    for i, names in enumerate(C.STARKEN_HEADER_SETS, start=1):
        starken_set = (F.when(has_all(h, names), F.lit(i)) if starken_set is None
                       else starken_set.when(has_all(h, names), F.lit(i)))
    cruz_set = F.when(has_all(h, (C.CRUZ_KEY_HEADING, C.CRUZ_CONSIGNEE_HEADING)), F.lit(1))
    is_starken = F.col("carrier") == C.STARKEN
    header_set = F.when(is_starken, starken_set).when(F.col("carrier") == C.CRUZ, cruz_set)
    starken_key = first_position_where(h, lambda x: contains_any(x, C.STARKEN_KEY_WORDS))
    starken_cons = first_position_where(h, lambda x: x.contains(C.STARKEN_CONSIGNEE_WORD))
    return (header_set, F.when(is_starken, starken_key).otherwise(position_of(h, C.CRUZ_KEY_HEADING)),
            F.when(is_starken, starken_cons).otherwise(position_of(h, C.CRUZ_CONSIGNEE_HEADING)))


def _sheet_header_candidates(grid: DataFrame) -> DataFrame:
    """Rows of Starken and Cruz del Sur sheets that match a header set, with positions."""
    header_set, key_pos, consignee_pos = _sheet_header(F.col("_h"))
    # Every header set needs a whole cell DESTINATARIO, so a header row's joined, upper-cased
    # text contains it: a cheap test that leaves the per-cell folding to the few candidates.
    maybe = F.upper(F.array_join("cells", "\u0001")).contains(C.STARKEN_CONSIGNEE_WORD)
    return (grid.where(F.col("carrier").isin(C.STARKEN, C.CRUZ) & F.col("cells").isNotNull() & maybe)
                .select("file_id", "path", "carrier", "page_no", "row_no",
                        folded_cells("cells").alias("_h"))
                .withColumn("header_set", header_set)
                .where(F.col("header_set").isNotNull())
                .select("file_id", "path", "carrier", "page_no", "row_no", "header_set",
                        key_pos.alias("key_pos"), consignee_pos.alias("consignee_pos")))


def sheet_headers(grid: DataFrame) -> DataFrame:
    """One header per Starken or Cruz del Sur file.

    The header set with the best priority matched by any row wins; among its
    rows the first one. Output: ``file_id, path, carrier, header_page,
    header_row, header_set, key_pos, consignee_pos``.
    """
    best = F.min(F.struct("header_set", "page_no", "row_no", "key_pos", "consignee_pos"))
    return (_sheet_header_candidates(grid)
            .groupBy("file_id", "path", "carrier")
            .agg(best.alias("_b"))
            .select("file_id", "path", "carrier",
                    F.col("_b.page_no").alias("header_page"),
                    F.col("_b.row_no").alias("header_row"),
                    F.col("_b.header_set").alias("header_set"),
                    F.col("_b.key_pos").alias("key_pos"),
                    F.col("_b.consignee_pos").alias("consignee_pos")))


def _shipment(carrier: str, key: Column, consignee: Column, reference: Column | None = None) -> list:
    return [F.lit(carrier).alias("carrier"), key.alias("tracking_number"),
            consignee.alias("consignee"), F.lit(carrier).alias("company"),
            (reference if reference is not None else F.lit("")).alias("reference"),
            F.lit("").alias("status"), "path", "page_no", "row_no", "file_id"]


def sheet_shipments(grid: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Starken and Cruz del Sur shipments: every row after the header is data."""
    headers = sheet_headers(grid) if headers is None else headers
    h = headers.select("file_id", "header_page", "header_row", "key_pos", "consignee_pos")
    rows = grid.where(F.col("carrier").isin(C.STARKEN, C.CRUZ)).join(h, "file_id")
    later = ((F.col("page_no") > F.col("header_page"))
             | ((F.col("page_no") == F.col("header_page")) & (F.col("row_no") > F.col("header_row"))))
    key = clean(cell_at("cells", F.col("key_pos")))
    cons = clean(cell_at("cells", F.col("consignee_pos")))
    out = (rows.where(later)
               .select("carrier", "path", "page_no", "row_no", "file_id",
                       key.alias("_k"), cons.alias("_c"))
               .where(~F.lower(F.col("_k")).isin(*C.BLANK_KEYS)))
    return out.select(F.col("carrier"), F.col("_k").alias("tracking_number"),
                      F.col("_c").alias("consignee"), F.col("carrier").alias("company"),
                      F.lit("").alias("reference"), F.lit("").alias("status"),
                      "path", "page_no", "row_no", "file_id")


def starken_shipments(grid: DataFrame) -> DataFrame:
    return sheet_shipments(grid.where(F.col("carrier") == C.STARKEN))


def cruz_shipments(grid: DataFrame) -> DataFrame:
    return sheet_shipments(grid.where(F.col("carrier") == C.CRUZ))


# ---------------------------------------------------------------- PDF tables

def fedex_shipments(grid: DataFrame) -> DataFrame:
    """FedEx rows: row 0 of each page dropped, digit keys of at least eight, first consignee line.

    A pure filter and projection: no shuffle.
    """
    c0, c2 = F.get(F.col("cells"), 0), F.get(F.col("cells"), 2)
    key = clean(c0)
    rows = grid.where((F.col("carrier") == C.FEDEX) & (F.col("row_no") != 0)
                      & (F.size("cells") >= 3)
                      & c0.isNotNull() & (c0 != "") & c2.isNotNull() & (c2 != ""))
    return (rows.where(is_digits(key, C.FEDEX_MIN_KEY_LENGTH))
                .select(*_shipment(C.FEDEX, key, first_line(clean(c2)))))


def has_reference(c: Column, prefix: str = C.CORREOS_REFERENCE_PREFIX) -> Column:
    """True if an ``F-<digits>`` code starts with ``prefix``; case-sensitive and unanchored."""
    if prefix.isdigit():
        return F.coalesce(c.contains("F-" + prefix), F.lit(False))
    codes = F.regexp_extract_all(c, F.lit(r"F-([0-9]+)"), 1)
    return F.exists(codes, lambda x: x.startswith(prefix))


def correos_page_headers(grid: DataFrame) -> DataFrame:
    """Pages of Correos files whose row 0 holds the three headings, with their positions."""
    h = folded_cells("cells")
    pages = (grid.where((F.col("carrier") == C.CORREOS) & (F.col("row_no") == 0)
                        & F.col("cells").isNotNull())
                 .select("file_id", "page_no",
                         position_of(h, C.CORREOS_CONSIGNEE_HEADING).alias("dest_pos"),
                         position_of(h, C.CORREOS_REFERENCE_HEADING).alias("ref_pos"),
                         position_of(h, C.CORREOS_KEY_HEADING).alias("key_pos")))
    return pages.where((F.col("dest_pos") >= 0) & (F.col("ref_pos") >= 0) & (F.col("key_pos") >= 0))


def correos_shipments(grid: DataFrame) -> DataFrame:
    """Correos rows of pages with a header: digit keys whose reference holds an F-36 code."""
    pages = correos_page_headers(grid)
    body = (grid.where((F.col("carrier") == C.CORREOS) & (F.col("row_no") > 0))
                .join(pages, ["file_id", "page_no"]))
    widest = F.greatest("dest_pos", "ref_pos", "key_pos")
    key = clean(cell_at("cells", F.col("key_pos")))
    ref = clean(cell_at("cells", F.col("ref_pos")))
    dest = clean(cell_at("cells", F.col("dest_pos")))
    return (body.where(F.size("cells") > widest)
                .where(is_digits(key) & has_reference(ref))
                .select(*_shipment(C.CORREOS, key, dest, ref)))


# ---------------------------------------------------------------- all layouts, reports

def _headed_part() -> Column:
    """What one header covers: a page of a Correos file, the whole of another file."""
    return F.when(F.col("carrier") == C.CORREOS, F.col("page_no")).otherwise(F.lit(-1))


def layout_headers(grid: DataFrame) -> DataFrame:
    """The headers of every sheet file and Correos page from one pass over the rows.

    Output: ``file_id, part, at`` with ``at`` the header's ``header_set, page_no, row_no, key_pos, consignee_pos, ref_pos``.
    """
    h, car = F.col("_h"), F.col("carrier")
    sheet = car.isin(C.STARKEN, C.CRUZ)
    # Every layout's header has a cell with this word; the cheap test spares most rows the per-cell folding.
    maybe = F.upper(F.array_join("cells", "\u0001")).contains(C.STARKEN_CONSIGNEE_WORD)
    rows = grid.where((sheet | ((car == C.CORREOS) & (F.col("row_no") == 0))) & F.col("cells").isNotNull() & maybe)
    rows = rows.select("file_id", "carrier", "page_no", "row_no", _headed_part().alias("part"), folded_cells("cells").alias("_h"))
    correos = has_all(h, (C.CORREOS_CONSIGNEE_HEADING, C.CORREOS_REFERENCE_HEADING, C.CORREOS_KEY_HEADING))
    header_set, key_pos, consignee_pos = _sheet_header(h)
    found = rows.select(
        "file_id", "part", F.when(sheet, header_set).when(correos, F.lit(1)).alias("header_set"), "page_no", "row_no",
        F.when(sheet, key_pos).otherwise(position_of(h, C.CORREOS_KEY_HEADING)).alias("key_pos"),
        F.when(sheet, consignee_pos).otherwise(position_of(h, C.CORREOS_CONSIGNEE_HEADING)).alias("consignee_pos"),
        position_of(h, C.CORREOS_REFERENCE_HEADING).alias("ref_pos"))
    first = F.min(F.struct("header_set", "page_no", "row_no", "key_pos", "consignee_pos", "ref_pos"))
    return found.where(F.col("header_set").isNotNull()).groupBy("file_id", "part").agg(first.alias("at"))


def extract_shipments(grid: DataFrame) -> DataFrame:
    """All four layouts, duplicates kept (carries ``file_id`` for joins).

    The rows are read twice: once for the headers, once for the shipments.
    """
    car, at, row = F.col("carrier"), F.col("at"), F.col("row_no")
    sheet = car.isin(C.STARKEN, C.CRUZ)
    rows = grid.withColumn("part", _headed_part()).join(layout_headers(grid), ["file_id", "part"], "left")
    key = clean(cell_at("cells", F.when(car == C.FEDEX, 0).otherwise(at["key_pos"])))
    consignee = clean(cell_at("cells", F.when(car == C.FEDEX, 2).otherwise(at["consignee_pos"])))
    reference = F.when(car == C.CORREOS, clean(cell_at("cells", at["ref_pos"]))).otherwise(F.lit(""))
    below = F.struct("page_no", "row_no") > F.struct(at["page_no"].alias("page_no"), at["row_no"].alias("row_no"))
    c0, c2 = F.get("cells", F.lit(0)), F.get("cells", F.lit(2))
    widest = F.greatest(at["key_pos"], at["consignee_pos"], at["ref_pos"])
    is_shipment = (F.when(sheet, at.isNotNull() & below & ~F.lower("_k").isin(*C.BLANK_KEYS))
                    .when(car == C.FEDEX, (row != 0) & (F.size("cells") >= 3) & (c0 != "") & (c2 != "")
                          & is_digits(F.col("_k"), C.FEDEX_MIN_KEY_LENGTH))
                    .when(car == C.CORREOS, at.isNotNull() & (row > 0) & (F.size("cells") > widest)
                          & is_digits(F.col("_k")) & has_reference(F.col("_r"))))
    found = rows.withColumns({"_k": key, "_c": consignee, "_r": reference}).where(is_shipment)
    name = F.when(car == C.FEDEX, first_line(F.col("_c"))).otherwise(F.col("_c"))
    return found.select("carrier", F.col("_k").alias("tracking_number"), name.alias("consignee"), car.alias("company"),
                        F.col("_r").alias("reference"), F.lit("").alias("status"), "path", "page_no", "row_no", "file_id")


def all_shipments(grid: DataFrame) -> DataFrame:
    """Shipments of every carrier with ``seq``: the 0-based rank in (path, page_no, row_no)."""
    ranked = with_rank(extract_shipments(grid), ["path", "page_no", "row_no"], "seq")
    return ranked.select(*SHIPMENT_COLUMNS, "seq", "file_id")


def file_counts(routed: DataFrame, shipments: DataFrame) -> DataFrame:
    """Shipments extracted per routed file, zero for files that gave none."""
    counts = shipments.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    return (routed.join(counts, "file_id", "left")
                  .select("file_id", "path", "carrier", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def rejected_files(routed: DataFrame, grid: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Routed files that could not be decoded, or sheets without a valid header."""
    headers = sheet_headers(grid) if headers is None else headers
    undecodable = (grid.where(F.col("decode_error").isNotNull())
                       .select("file_id").distinct().withColumn("_bad", F.lit(True)))
    with_header = headers.select("file_id").withColumn("_hdr", F.lit(True))
    flagged = (routed.join(undecodable, "file_id", "left").join(with_header, "file_id", "left"))
    reason = (F.when(F.col("_bad"), F.lit("undecodable"))
               .when(F.col("carrier").isin(C.STARKEN, C.CRUZ) & F.col("_hdr").isNull(),
                     F.lit("no header")))
    return (flagged.select("file_id", "path", "carrier", reason.alias("reason"))
                   .where(F.col("reason").isNotNull()))


def probe_key(cruz: DataFrame) -> DataFrame:
    """The first key of the last-listed Cruz del Sur file that has rows (zero or one row)."""
    per_file = (cruz.groupBy("path")
                    .agg(F.min(F.struct("page_no", "row_no", "tracking_number")).alias("_f")))
    return (per_file.agg(F.max(F.struct("path", F.col("_f.tracking_number").alias("tn"))).alias("_p"))
                    .where(F.col("_p").isNotNull())
                    .select(F.col("_p.path").alias("path"), F.col("_p.tn").alias("tracking_number")))


def header_rows(headers: DataFrame) -> DataFrame:
    return headers.select("path", "carrier", F.col("header_row").cast("bigint"),
                          F.col("header_set").cast("int"), F.col("key_pos").cast("int"),
                          F.col("consignee_pos").cast("int"))
