"""Joins on one of several keys without an OR condition.

An ``a = x OR b = x`` join plans a nested loop; these helpers express it as
equi-joins that Spark can hash or sort-merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_nulls(key: str, columns: Sequence[str]) -> Column:
    """The text column ``key`` for an outer or anti join: NULL matches nothing, but all NULLs would meet in one task.

    Each such row gets a text of its own instead, made from a hash of its ``columns``, that no key equals.
    """
    return F.coalesce(F.col(key), F.concat(F.lit("\x00"), F.xxhash64(*columns).cast("string")))


def fallback_match(left: DataFrame, right: DataFrame, right_key: str,
                   attempts: Sequence[tuple[str, str]], how: str = "inner",
                   label_col: str = "matched_by", prefix: str = "m_") -> DataFrame:
    """Attach to each left row the right row found by the first key that matches.

    ``attempts`` lists ``(label, left_column)`` in priority order. ``right`` must
    be unique on ``right_key``, so no left row fans out. The winning match is
    taken as a whole row: every right column comes from the same attempt.
    Right columns are returned with ``prefix``; ``label_col`` names the attempt.
    """
    rcols = right.columns
    packed = right.select(F.col(right_key).alias("_key"), F.struct(*[F.col(c) for c in rcols]).alias("_row"))
    out = left
    found = []
    for i, (label, lcol) in enumerate(attempts):
        # the same lookup frame on every attempt, renamed after the join, so Spark reuses one exchange
        out = out.join(packed, spread_nulls(lcol, left.columns) == F.col("_key"), "left").drop("_key").withColumnRenamed("_row", f"_row{i}")
        found.append((label, f"_row{i}"))
    label = F.lit(None).cast("string")
    row = F.lit(None).cast(packed.schema["_row"].dataType)
    for lab, rc in reversed(found):
        label = F.when(F.col(rc).isNotNull(), F.lit(lab)).otherwise(label)
        row = F.when(F.col(rc).isNotNull(), F.col(rc)).otherwise(row)
    out = out.withColumn(label_col, label).withColumn("_match", row).drop(*[rc for _, rc in found])
    if how == "inner":
        out = out.where(F.col(label_col).isNotNull())
    return out.select(*left.columns, label_col, *[F.col(f"_match.{c}").alias(prefix + c) for c in rcols])


def anti_join_any(left: DataFrame, keys: DataFrame, key_col: str, left_cols: Sequence[str]) -> DataFrame:
    """Left rows none of whose ``left_cols`` equals a value of ``keys[key_col]``. NULLs never match.

    Keys are de-duplicated first (a map-side partial aggregate), so a key
    repeated in a large share of the key rows costs one row per task.
    """
    k = keys.select(F.col(key_col).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    out = left
    for c in left_cols:
        out = out.join(k, spread_nulls(c, left.columns) == F.col("_key"), "left_anti")
    return out


def semi_join_any(left: DataFrame, keys: DataFrame, key_col: str, left_cols: Sequence[str],
                  id_col: str) -> DataFrame:
    """Left rows with at least one of ``left_cols`` equal to a key; each left row at most once.

    The key columns are exploded into (id, value) pairs, semi-joined, and the
    surviving ids semi-joined back, so a row matching on both keys is kept once.
    Keys are de-duplicated first: a semi-join cannot split a skewed key side,
    and a hot key (a busy cart id) then shrinks to one row per map task.
    """
    k = keys.select(F.col(key_col).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    pairs = left.select(F.col(id_col).alias("_id"),
                        F.explode(F.array(*[F.col(c) for c in left_cols])).alias("_val")).where(F.col("_val").isNotNull())
    hit = pairs.join(k, pairs["_val"] == k["_key"], "left_semi").select("_id")
    return left.join(hit, left[id_col] == hit["_id"], "left_semi")
