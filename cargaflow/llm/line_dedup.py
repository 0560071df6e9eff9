"""Removal of long lines that many documents repeat: headers, notices, navigation, copied passages."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargaflow.session import checkpoint_root

SPACE = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def key_hash(line: Column, min_chars: int) -> Column:
    """128 bits of a line's key; null for keys that are too short to count."""
    key = line_key(line)
    return F.when(F.char_length(key) >= min_chars, F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))


def drop_common_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """Drops lines whose key occurs in ``min_docs`` documents or more, except in the largest ``doc_id`` with it.

    Lines end at ``\\n``. Keys of fewer than ``min_chars`` code points never go. The other lines stay, in their
    order, joined by ``\\n``. All columns are kept, ``text`` is the new text, and ``n_lines`` (before) and
    ``n_dropped`` are added, replacing columns of those names. A null or empty text is one empty line. Rows
    that share a ``doc_id`` count as one document; rows without a ``doc_id`` count as none and keep all their
    lines. An empty table gives an empty one.
    """
    checkpoint_root(docs.sparkSession)
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    # Rows that share a ``doc_id`` can have different texts, so places of lines belong to the text as well.
    text_id = F.xxhash64("text")
    found = docs.where(F.length("text") >= min_chars).where("doc_id is not null").select(
        "doc_id", text_id.alias("__text_id"), F.posexplode_outer(F.transform(lines, lambda line: key_hash(line, min_chars))).alias("at", "key"))
    # Stored, so that texts are split and hashed once for counting and finding.
    found = found.where("key is not null").checkpoint()
    common = found.groupBy("key").agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper")).where(F.col("n_docs") >= min_docs)
    # Stored too: a join with a finished table splits the documents of a very common line over several tasks.
    common = common.checkpoint()
    gone = found.join(common, "key").where("doc_id < keeper").groupBy("doc_id", "__text_id").agg(F.collect_set("at").alias("__gone"))

    split = docs.withColumn("__text_id", text_id).join(gone, ["doc_id", "__text_id"], "left").withColumn("__lines", lines)
    # A difference of two lists of numbers takes one pass, however many lines go.
    split = split.withColumn("__stay", F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__gone"))
    stays = F.transform("__stay", lambda at: F.get("__lines", at))
    split = split.withColumn("__kept", F.when(F.col("__gone").isNull(), F.col("__lines")).otherwise(stays))
    columns = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    at = docs.columns.index("text")
    return split.select(
        *columns[:at], F.array_join("__kept", "\n").alias("text"), *columns[at:],
        F.size("__lines").cast("long").alias("n_lines"), (F.size("__lines") - F.size("__kept")).cast("long").alias("n_dropped"),
    )


def line_report(deduplicated: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the SHA-256 of the text left, from ``drop_common_lines``."""
    return deduplicated.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
