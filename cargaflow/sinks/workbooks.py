"""Export a table as XLSX workbooks under display headings, rows in table order.

A worksheet holds at most 1,048,576 rows, and one task should hold a bounded
share of the table, so rows are cut into books by ranges of their order
key: book ``k`` holds the rows with ``k * rows_per_book <= key < (k + 1) *
rows_per_book``. Each book is one group, sorted and written by one task
through ``pyarrow.fs`` (local, HDFS or object stores alike); books never
exceed ``rows_per_book`` rows because the key is unique. The job returns one
row per written book.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargaflow.session import ship_package
from cargaflow.sinks.files import open_output
from cargaflow.sinks.xlsx import workbook_bytes

#: Rows per exported workbook (well under the worksheet limit, and small enough for one task).
ROWS_PER_BOOK = 100_000

BOOKS = T.StructType([
    T.StructField("book", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("first_key", T.LongType()), T.StructField("last_key", T.LongType()),
    T.StructField("n_rows", T.LongType()), T.StructField("size_bytes", T.LongType()),
])


def export_workbooks(df: DataFrame, folder: str, key: str, fields: Sequence[str], headings: Sequence[str],
                     prefix: str = "book", rows_per_book: int = ROWS_PER_BOOK) -> DataFrame:
    """Write ``fields`` of ``df`` ordered by the unique integer ``key`` as workbooks in ``folder``.

    Each book's first row holds ``headings``; no index column is written. A
    NULL field is written as an empty cell. Returns ``book, path, first_key,
    last_key, n_rows, size_bytes`` per book.
    """
    if len(fields) != len(headings):
        raise ValueError("one heading per field")
    ship_package(df.sparkSession)
    root = folder.rstrip("/")
    cols = list(fields)
    heads = list(headings)

    def write_book(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key, kind="stable")
        book = int(pdf["_book"].iloc[0])
        values = pdf[cols].astype(object).where(pdf[cols].notna(), None).values.tolist()
        content = workbook_bytes([heads] + values)
        path = f"{root}/{prefix}_{book:06d}.xlsx"
        with open_output(path) as out:
            out.write(content)
        return pd.DataFrame({"book": [book], "path": [path], "first_key": [int(pdf[key].iloc[0])],
                             "last_key": [int(pdf[key].iloc[-1])], "n_rows": [len(pdf)],
                             "size_bytes": [len(content)]})

    books = F.floor(F.col(key) / F.lit(rows_per_book)).cast("bigint")
    return (df.select(key, *cols).withColumn("_book", books)
              .groupBy("_book").applyInPandas(write_book, BOOKS))
