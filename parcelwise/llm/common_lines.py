"""Removal of lines that many documents share, such as menus, notices and licence texts.

Lines are exploded, normalised and hashed; the documents of each hash are counted, and the lines of frequent hashes
are dropped by their position in the text. Only hashes and positions are shuffled for this. Each text moves once, to
meet the positions that it loses. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.session import durable

BLANKS = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without blanks around it and with A-Z in lower case; other letters stay as they are."""
    bare = F.btrim(line, F.lit(BLANKS))
    plain = F.octet_length(bare) == F.char_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, CAPITALS, CAPITALS.lower()))


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``docs`` with the lines of ``text_column`` removed whose key at least ``min_documents`` documents hold.

    Adds n_lines and n_dropped. Keys of fewer than ``min_chars`` code points are never removed. A null text counts as
    an empty one, which is one empty line; a text that loses all its lines becomes empty. Rows that are equal in id
    and text are one document and all lose the same lines; different texts with the same id, or with a null id, are
    different documents. Columns of ``docs`` named n_lines or n_dropped are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    # The text travels as its lines only.
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[c for c in kept if c != text_column]).alias("row"),
                       F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version")).alias("doc"),
                       F.split(F.coalesce(F.col(text_column), F.lit("")), "\n").alias("lines"))
    lines = rows.select("doc", F.posexplode("lines").alias("position", "line")).select("doc", "position", line_key(F.col("line")).alias("key"))
    # Two hashes with different seeds: 64 bits alone would meet by chance in a large corpus.
    hashed = lines.where(F.char_length("key") >= max(min_chars, 1)).select(
        "doc", "position", F.struct(F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b")).alias("hash"))
    common = durable(hashed.select("hash", "doc").distinct().groupBy("hash").agg(F.count("*").alias("documents")).where(
        F.col("documents") >= min_documents).select("hash"))
    lost = hashed.join(common, "hash", "left_semi").groupBy(F.col("doc").alias("lost_by")).agg(F.collect_set("position").alias("lost"))

    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("lost", F.array().cast("array<int>")))
    joined = rows.join(lost, rows["doc"].eqNullSafe(lost["lost_by"]), "left").select("row", "lines", left.alias("left"))
    text = F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n")
    return joined.select(*[text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in kept],
                         F.size("lines").cast("long").alias("n_lines"),
                         (F.size("lines") - F.size("left")).cast("long").alias("n_dropped"))
