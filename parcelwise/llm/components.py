"""Connected components of an edge list, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.session import durable


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) that has a neighbour.

    ``component`` is the smallest node that can be reached. Each step is a group minimum and an equi-join, so a
    hub's edges are never gathered in one task. Every round is written to the checkpoint folder, so a lost
    executor repeats one round at most. Rows with a null end and loops take no part; repeated edges count once.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        edges.a.isNotNull() & edges.b.isNotNull() & (edges.a != edges.b)).distinct()
    before = None
    while True:
        links = durable(_small_star(_large_star(links)))
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Every node ties its larger neighbours to its smallest neighbour (or itself)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low")).select(
        "hub", F.least("hub", "low").alias("low"))
    return both.join(least, F.col("a") == F.col("hub")).where("b > a").select(
        F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every node ties its smaller neighbours and itself to the smallest of them."""
    least = links.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
    moved = links.join(least, F.col("a") == F.col("hub")).where("b != low").select(
        F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select(F.col("hub").alias("a"), F.col("low").alias("b"))).distinct()
