"""File sources: folder listings, decoded manifest rows and named purchase tables.

Files are read with Spark's ``binaryFile`` source, which packs whole files
into tasks by size; each file is decoded inside one task by an Arrow-batched
``mapInArrow`` pass that emits its rows in bounded batches, so a large file
never has to be held as one output batch. Decoding is the only Python step;
everything after it is native. A file that cannot be decoded gives one row
carrying ``decode_error`` instead of failing the job.

Ruled tables in PDF manifests are read by ``sources.pdf``. For other PDF files
callers pass their own extractor (``pdf_tables``), a function from the file's
bytes to its pages, each a list of rows or None when the page has no table. Binary ``.xls`` workbooks likewise need a caller's ``xls_rows``
decoder; a ``.xls`` name holding an XLSX package is read as XLSX.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargaflow.schemas import MANIFEST_CELLS
from cargaflow.session import ship_package
from cargaflow.sources import pdf, xlsx
from cargaflow.sources.pages import in_slices

#: Rows emitted per Arrow batch by the decoders.
BATCH_ROWS = 4096

PdfTables = Callable[[bytes], Iterable[Iterable[list] | None]]
XlsRows = Callable[[bytes], Iterable[list]]

TABLE_ROWS = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("record", T.MapType(T.StringType(), T.StringType())),
    T.StructField("decode_error", T.StringType()),
])


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` as the fully qualified URI prefix the file sources report in ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def scan_files(spark: SparkSession, folder: str, glob: str | None = None, recursive: bool = False) -> DataFrame:
    """Files in ``folder`` (directly in it unless ``recursive``): relative path, name, time, size, bytes.

    Columns: ``path, file_name, modified_at, size_bytes, content``. Spark's
    file listing skips names starting with ``_`` or ``.`` and empty files.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    root = qualified(spark, folder)
    df = reader.load(folder)
    rel = F.substring(F.col("path"), len(root) + 2, 1 << 30)
    return df.select(rel.alias("path"), F.substring_index(F.col("path"), "/", -1).alias("file_name"),
                     F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"),
                     "content")


def _default_pdf_tables(content: bytes):
    """Ruled tables by this package's reader; what it can't read goes to ``pdfplumber``, if that is installed."""
    try:
        return pdf.page_tables(content)
    except pdf.PdfError:
        try:
            import pdfplumber
        except ImportError:
            pdfplumber = None
        if pdfplumber is None or not content.startswith(b"%PDF-"):
            raise
    with pdfplumber.open(io.BytesIO(content)) as pages:
        return [page.extract_table() for page in pages.pages]


def _sheet_rows(content: bytes, is_xls: bool, xls_rows: XlsRows | None) -> Iterator[tuple[int, int, list]]:
    if content[:2] == b"PK" or not is_xls:
        for row_no, cells in xlsx.first_sheet_rows(content):
            yield 0, row_no, cells
        return
    if xls_rows is None:
        raise xlsx.WorkbookError("binary .xls workbook and no .xls decoder given")
    for row_no, cells in enumerate(xls_rows(content)):
        yield 0, row_no, list(cells)


def _pdf_rows(content: bytes, pdf_tables: PdfTables | None) -> Iterator[tuple[int, int, list]]:
    pages = (pdf_tables or _default_pdf_tables)(content)
    for page_no, table in enumerate(pages):
        if table is None:
            continue
        for row_no, cells in enumerate(table):
            yield page_no, row_no, [None if c is None else str(c) for c in cells]


def decoded_rows(path: str, content: bytes | None, pdf_tables: PdfTables | None = None,
                 xls_rows: XlsRows | None = None) -> Iterator[tuple[int, int, list | None, str | None]]:
    """(page_no, row_no, cells, decode_error) of one manifest file, chosen by its extension."""
    name = path.lower()
    try:
        if content is None:
            raise xlsx.WorkbookError("no content")
        if name.endswith(".pdf"):
            rows = _pdf_rows(content, pdf_tables)
        elif name.endswith(".xlsx") or name.endswith(".xls"):
            rows = _sheet_rows(content, name.endswith(".xls"), xls_rows)
        else:
            return
        # Decode fully before emitting, so a file failing halfway gives only its error row.
        buffered = list(rows)
    except Exception as e:
        yield 0, 0, None, f"{type(e).__name__}: {e}"
        return
    for page_no, row_no, cells in buffered:
        yield page_no, row_no, cells, None


def decode_manifests(files: DataFrame, pdf_tables: PdfTables | None = None,
                     xls_rows: XlsRows | None = None) -> DataFrame:
    """Manifest files (``file_id, path, content``) to ordered headerless rows.

    Output has the stored ``manifest_cells`` layout: ``file_id, path, page_no,
    row_no, cells, decode_error``. Files that are neither PDF nor workbook give no rows.
    """
    ship_package(files.sparkSession)
    names = MANIFEST_CELLS.fieldNames()
    schema = pa.schema([("file_id", pa.int64()), ("path", pa.string()), ("page_no", pa.int32()),
                        ("row_no", pa.int64()), ("cells", pa.list_(pa.string())),
                        ("decode_error", pa.string())])

    def decode(batches):
        out = {n: [] for n in names}

        def flush():
            batch = pa.RecordBatch.from_pydict(out, schema=schema)
            for v in out.values():
                v.clear()
            return batch

        for batch in in_slices(batches):
            for fid, path, content in zip(batch.column("file_id").to_pylist(), batch.column("path").to_pylist(),
                                          batch.column("content").to_pylist()):
                for page_no, row_no, cells, error in decoded_rows(path, content, pdf_tables, xls_rows):
                    for n, v in zip(names, (fid, path, page_no, row_no, cells, error)):
                        out[n].append(v)
                    if len(out["file_id"]) >= BATCH_ROWS:
                        yield flush()
        if out["file_id"]:
            yield flush()

    return files.select("file_id", "path", "content").mapInArrow(decode, MANIFEST_CELLS)


def read_named_tables(files: DataFrame, name: str) -> DataFrame:
    """Rows of the table called ``name`` in each workbook (``file_id, path, content``).

    Output: ``file_id, path, row_no`` (0-based position in the table body),
    ``record`` (heading -> cell text, header and totals rows left out) and
    ``decode_error`` (one row with NULL record when the file or table cannot be read).
    Every body row is read; there is no paging limit.
    """
    ship_package(files.sparkSession)
    schema = pa.schema([("file_id", pa.int64()), ("path", pa.string()), ("row_no", pa.int64()),
                        ("record", pa.map_(pa.string(), pa.string())), ("decode_error", pa.string())])
    names = TABLE_ROWS.fieldNames()

    def read(batches):
        out = {n: [] for n in names}

        def flush():
            batch = pa.RecordBatch.from_pydict(out, schema=schema)
            for v in out.values():
                v.clear()
            return batch

        for batch in in_slices(batches):
            for fid, path, content in zip(batch.column("file_id").to_pylist(), batch.column("path").to_pylist(),
                                          batch.column("content").to_pylist()):
                try:
                    records = list(xlsx.table_records(content, name))
                    error = None
                except Exception as e:
                    records, error = [], f"{type(e).__name__}: {e}"
                if error is not None:
                    rows = [(fid, path, 0, None, error)]
                else:
                    rows = [(fid, path, i, list(r.items()), None) for i, r in enumerate(records)]
                for row in rows:
                    for n, v in zip(names, row):
                        out[n].append(v)
                    if len(out["file_id"]) >= BATCH_ROWS:
                        yield flush()
        if out["file_id"]:
            yield flush()

    return files.select("file_id", "path", "content").mapInArrow(read, TABLE_ROWS)


def payload_rows(df: DataFrame, payload: str, keep: list[str] | None = None) -> DataFrame:
    """Unpack a column of JSON row lists into one row per record: ``keep..., row_no, record``.

    ``row_no`` is the record's 0-based position in its list; an empty or
    malformed list gives no rows.
    """
    from cargaflow.functions import payload_records

    keep = list(keep or [])
    return df.select(*keep, F.posexplode(payload_records(payload)).alias("row_no", "record")) \
             .withColumn("row_no", F.col("row_no").cast("bigint"))
