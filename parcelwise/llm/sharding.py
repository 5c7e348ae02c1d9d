"""Balanced shards for groups that must stay together, by Karmarkar-Karp differencing.

A partial partition is a set of shards, each with its size so far. Differencing takes the two partial partitions
with the largest spread and lays them over each other in opposite order, so that large shards meet small ones.
Because the result is again a partial partition, the work splits: groups are dealt into buckets, each task
differences one bucket, and the buckets' partitions are differenced in turn, level by level.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelwise.operators.prefix import row_number
from parcelwise.session import durable

#: Groups, or partial partitions, that one task combines.
BUCKET = 20_000
SLOT_BLOCKS = 4096


def difference(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions (one row each, sizes in ascending order) into one.

    Returns the shard of each column of each row, and the sizes of the shards, ascending. Ties go to earlier rows.
    """
    n, shards = sizes.shape
    parent, order = np.arange(2 * n), np.tile(np.arange(shards), (2 * n, 1))
    heap = [(-int(row[-1] - row[0]), i, row) for i, row in enumerate(sizes)]
    heapq.heapify(heap)
    made = n
    while len(heap) > 1:
        _, a, left = heapq.heappop(heap)
        _, b, right = heapq.heappop(heap)
        total = left + right[::-1]
        rank = np.argsort(total, kind="stable")
        place = np.empty(shards, dtype=np.int64)
        place[rank] = np.arange(shards)
        parent[a] = parent[b] = made
        order[a], order[b] = place, place[::-1]
        total = total[rank]
        heapq.heappush(heap, (-int(total[-1] - total[0]), made, total))
        made += 1
    for i in range(made - 2, -1, -1):
        order[i] = order[parent[i]][order[i]]
    return order[:n], heap[0][2]


def _level(shards: int):
    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("name", ignore_index=True)
        order, total = difference(np.array(rows.sizes.tolist(), dtype=np.int64).reshape(len(rows), shards))
        bucket = int(rows.bucket.iloc[0])
        return pd.DataFrame({"name": [*rows.name, bucket], "bucket": bucket, "total": [False] * len(rows) + [True],
                             "places": [*order.tolist(), total.tolist()]})

    return combine


def shard_groups(groups: DataFrame, shards: int) -> DataFrame:
    """(group, shard) for (group, size): shards 0 to ``shards`` - 1 with sums of sizes as even as differencing gets them.

    Groups must be unique. The result depends only on the groups and their sizes.
    """
    if shards == 1:
        return groups.select("group", F.lit(0).alias("shard"))
    counted = durable(groups.select("group", "size", F.xxhash64("group").alias("hash")))
    n = counted.count()
    buckets = max(1, -(-n // BUCKET))
    # Equal hashes would share a name, so a name's groups are dealt together as one.
    level = counted.groupBy(F.col("hash").alias("name")).agg(F.sum("size").alias("size")).select(
        "name", F.pmod("name", F.lit(buckets)).alias("bucket"),
        F.concat(F.array_repeat(F.lit(0).cast("long"), shards - 1), F.array("size")).alias("sizes"))
    schema = "name long, bucket long, total boolean, places array<long>"
    placed = None
    while True:
        done = durable(level.groupBy("bucket").applyInPandas(_level(shards), schema))
        own = done.where("NOT total")
        if placed is None:
            placed = own.select("name", "bucket", (F.element_at("places", shards)).alias("place"))
        else:
            upper = own.select(F.col("name").alias("lower"), F.col("bucket").alias("upper"), "places")
            placed = placed.join(upper, placed.bucket == upper.lower).select(
                "name", F.col("upper").alias("bucket"), F.element_at("places", (F.col("place") + 1).cast("int")).alias("place"))
        if buckets == 1:
            break
        sums = done.where("total").select("name", F.col("places").alias("sizes"))
        buckets = -(-buckets // BUCKET)
        level = sums.withColumn("bucket", F.pmod("name", F.lit(buckets)))
    return counted.join(placed, counted.hash == placed.name).select("group", F.col("place").cast("int").alias("shard"))


def shard_documents(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, size, text_crc32, shard, slot.

    ``size`` is the text's length in UTF-8 bytes plus 1; the shards' sums of sizes are near equal. Equal texts go to
    one shard, null texts too. ``slot`` numbers a shard's rows from 0 without gaps, in a random but repeatable order.
    """
    return _placed(docs, shards, id_column, text_column).select(F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot")


def add_shards(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with all their columns and the shard and slot that ``shard_documents`` gives each row.

    Columns of ``docs`` named shard or slot are replaced. Repeated rows have slots one after the other.
    """
    first = _placed(docs, shards, id_column, text_column).groupBy("id", "group").agg(F.min("shard").alias("shard"), F.min("slot").alias("first"))
    place = first.select(F.struct("id", "group").alias("key"), "shard", "first")
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    key = F.struct(F.col(id_column).alias("id"), F.coalesce(F.md5(text_column), F.lit("")).alias("group"))
    rows = docs.select(F.struct(*kept).alias("row"), key.alias("key"))
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("key")))
    return rows.join(place, "key").select("row.*", "shard", (F.col("first") + F.col("copy") - 1).alias("slot"))


def _placed(docs: DataFrame, shards: int, id_column: str, text_column: str) -> DataFrame:
    """(id, group, size, text_crc32, shard, slot) per row; ``group`` names its text."""
    text = F.col(text_column)
    rows = durable(docs.select(F.col(id_column).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
                               F.crc32(text).alias("text_crc32"), F.coalesce(F.md5(text), F.lit("")).alias("group")))
    placed = shard_groups(rows.groupBy("group").agg(F.sum("size").alias("size")), shards)
    sharded = rows.join(placed, "group").withColumn("draw", F.xxhash64("id", "group"))
    block = F.floor(F.col("draw") / float(1 << 63) * SLOT_BLOCKS)
    numbered = row_number(sharded, ["shard"], ["draw", "id", "group"], block, "slot")
    return numbered.select("id", "group", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))
