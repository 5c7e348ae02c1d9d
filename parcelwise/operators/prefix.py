"""Running sums and row numbers that stay parallel when one key holds a large share of the rows.

A window partitioned by the key alone sends every row of a hot key (a best-selling
product, a huge cart) to one task. Here each key's rows are cut into ordered
blocks by an expression that never decreases along the sort order. One
aggregate gives each block's total, a window over the block totals (one row per
block) adds up all earlier blocks, and a window partitioned by (key, block)
finishes the sum inside each block. The result equals the single-window form
exactly; only the block granularity bounds the work of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelwise.functions.common import col


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str | Column,
                block: Column | None, name: str, inclusive: bool = False, block_desc: bool = False) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of the same key before this one in ``order``.

    With ``inclusive`` the row itself is counted too. ``block`` must be
    monotone along ``order`` within a key: never decreasing, or never
    increasing with ``block_desc``. ``order`` must be a total order within a
    key. NULL keys form their own group; with no keys the whole frame is one
    group, and only the one-row-per-block totals share a task. ``block`` may be None where a key has few rows,
    such as one per day: they share a task then, which saves the joins with the totals.
    """
    if block is None:
        upto = Window.partitionBy(*keys).orderBy(*[col(o) for o in order]).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1)
        return df.withColumn(name, F.coalesce(F.sum(col(value)).over(upto), F.lit(0)))
    blk = df.withColumn("_blk", block).withColumn("_val", col(value))
    totals = blk.groupBy(*[F.col(k).alias(f"_t_{k}") for k in keys], F.col("_blk").alias("_t_blk")).agg(
        F.sum("_val").alias("_blk_total"))
    blk_order = F.col("_t_blk").desc() if block_desc else F.col("_t_blk")
    earlier = Window.partitionBy(*[f"_t_{k}" for k in keys]).orderBy(blk_order).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*[f"_t_{k}" for k in keys], "_t_blk",
                           F.coalesce(F.sum("_blk_total").over(earlier), F.lit(0)).alias("_before_blk"))
    cond = [blk[k].eqNullSafe(totals[f"_t_{k}"]) for k in keys] + [blk["_blk"].eqNullSafe(totals["_t_blk"])]
    joined = blk.join(totals, cond, "inner").drop(*[f"_t_{k}" for k in keys], "_t_blk")
    inside = Window.partitionBy(*keys, "_blk").orderBy(*[col(o) for o in order]).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    total = F.col("_before_blk") + F.coalesce(F.sum("_val").over(inside), F.lit(0))
    return joined.withColumn(name, total).drop("_blk", "_val", "_before_blk")


def row_number(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], block: Column | None,
               name: str, block_desc: bool = False) -> DataFrame:
    """Adds ``name``: 1, 2, ... along ``order`` within each key, computed block-wise as in ``running_sum``."""
    return running_sum(df, keys, order, F.lit(1).cast("long"), block, name, inclusive=True, block_desc=block_desc)


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column | None,
                 columns: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Adds ``prefix + c`` for each of ``columns``: its value on the previous row of the same key along
    ``order``, and ``prefix + 'exists'`` telling whether there is such a row.

    Inside a block the previous row comes from a window; the first row of a
    block takes the last row of the nearest earlier block of its key, found
    from one row per block. ``block`` may be None where a key has few rows, as in ``running_sum``.
    """
    if block is None:
        rows = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns({prefix + c: F.lag(c).over(rows) for c in columns} | {prefix + "exists": F.row_number().over(rows) > 1})
    t_keys = [f"_t_{k}" for k in keys]
    blk = df.withColumn("_blk", block)
    inside = Window.partitionBy(*keys, "_blk").orderBy(*order)
    for c in columns:
        blk = blk.withColumn(f"_in_{c}", F.lag(c).over(inside))
    blk = blk.withColumn("_first_in_blk", F.row_number().over(inside) == 1)
    last = blk.groupBy(*[F.col(k).alias(t) for k, t in zip(keys, t_keys)], F.col("_blk").alias("_t_blk")).agg(
        F.max_by(F.struct(*columns), F.struct(*order)).alias("_last"))
    blocks = Window.partitionBy(*t_keys).orderBy("_t_blk")
    last = last.select(*t_keys, "_t_blk", F.lag("_last").over(blocks).alias("_prev_blk_last"),
                       (F.row_number().over(blocks) > 1).alias("_has_prev_blk"))
    cond = [blk[k].eqNullSafe(last[t]) for k, t in zip(keys, t_keys)] + [blk["_blk"].eqNullSafe(last["_t_blk"])]
    out = blk.join(last, cond, "inner")
    first = F.col("_first_in_blk")
    for c in columns:
        out = out.withColumn(prefix + c, F.when(first, F.col(f"_prev_blk_last.{c}")).otherwise(F.col(f"_in_{c}")))
    out = out.withColumn(prefix + "exists", ~first | F.col("_has_prev_blk"))
    return out.drop(*t_keys, "_t_blk", "_blk", "_first_in_blk", "_prev_blk_last", "_has_prev_blk",
                    *[f"_in_{c}" for c in columns])
