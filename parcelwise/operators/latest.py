"""Newest row per key, as an aggregate rather than a window.

``max_by(struct(row), struct(order))`` runs as a partial aggregate: each map
task keeps one candidate per key before the shuffle, so a key holding a large
share of the rows (a busy cart id) costs one row per task, not one huge window
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.common import col


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column],
                   key_names: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (ties must be broken by the caller).

    ``keys`` may be expressions (for example a trimmed id); ``key_names`` then
    names the output columns that receive the key values, replacing the stored
    ones.
    """
    key_cols = [col(k) for k in keys]
    names = list(key_names) if key_names else [k if isinstance(k, str) else f"_k{i}" for i, k in enumerate(keys)]
    row = F.struct(*[F.col(c) for c in df.columns])
    picked = (df.groupBy(*[k.alias(n) for k, n in zip(key_cols, names)])
                .agg(F.max_by(row, F.struct(*[col(o) for o in order])).alias("_row")))
    cols = []
    for c in df.columns:
        cols.append(F.col(c) if c in names else F.col(f"_row.{c}").alias(c))
    extra = [n for n in names if n not in df.columns]
    return picked.select(*cols, *extra)


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column],
                  key_names: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple."""
    key_cols = [col(k) for k in keys]
    names = list(key_names) if key_names else [k if isinstance(k, str) else f"_k{i}" for i, k in enumerate(keys)]
    row = F.struct(*[F.col(c) for c in df.columns])
    picked = (df.groupBy(*[k.alias(n) for k, n in zip(key_cols, names)])
                .agg(F.min_by(row, F.struct(*[col(o) for o in order])).alias("_row")))
    cols = [F.col(c) if c in names else F.col(f"_row.{c}").alias(c) for c in df.columns]
    extra = [n for n in names if n not in df.columns]
    return picked.select(*cols, *extra)
