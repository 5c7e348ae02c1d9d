"""Exact top-k search by inner product over an M-tree of vectors.

Vectors are cut to whole numbers and lifted by one coordinate, so that all have the same length. The largest inner
products are then the smallest distances, and the triangle inequality holds. The tree has two levels: pivots, and
pages of vectors near a pivot. Each page stores its covering radius, each vector its distance to the pivot.

A query first searches the page with the best bound; the k-th score found there is its limit. It then visits only
pages whose covering radius could hold a better one, and inside a page only vectors whose stored distance could.
Pages are spread over the cluster; queries travel to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelwise.session import durable

#: Most pivots; they are drawn from the vectors and sent to every task (512 bytes each at 64 dimensions).
PIVOTS = 1024
PAGE = 2048
#: Allows for rounding in distances, which are used for bounds only; scores are whole numbers.
SLACK = 1e-6


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64).reshape(len(column), -1)


def _lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    extra = np.sqrt(np.maximum(longest - (vectors * vectors).sum(axis=1), 0))
    return np.column_stack([vectors, extra])


def quantized(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, vector) with each component x as floor(256 * x); vectors with null or non-finite components are left out."""
    numbers = F.transform(vector_column, lambda x: F.floor(x.cast("double") * 256).cast("long"))
    sound = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector_column).isNotNull() & (F.size(vector_column) > 0) & F.col(id_column).isNotNull()).where(
        F.coalesce(sound, F.lit(False))).select(F.col(id_column).cast("long").alias("id"), numbers.alias("vector"))


def _top(queries: pd.DataFrame, page: pd.DataFrame, k: int, longest: float, pivot: np.ndarray) -> pd.DataFrame:
    """The k best (query, id, score) of one page for each query, by score and then id."""
    asked, held = _matrix(queries.vector), _matrix(page.vector)
    near = page.to_pivot.to_numpy()
    zero = np.column_stack([asked, np.zeros(len(asked))])
    reach = np.sqrt(((zero - pivot) ** 2).sum(axis=1))
    out = []
    for i, (query, limit) in enumerate(zip(queries["query"], queries["limit"])):
        within = np.sqrt(max((asked[i] ** 2).sum() + longest - 2 * limit, 0)) + SLACK if limit > -np.inf else np.inf
        chosen = np.flatnonzero(np.abs(near - reach[i]) <= within)
        scores = held[chosen] @ asked[i]
        # One id more than k, because the query's own vector may be among them.
        if len(scores) > k + 1:
            cut = np.partition(scores, len(scores) - k - 1)[len(scores) - k - 1]
            chosen, scores = chosen[scores >= cut], scores[scores >= cut]
        for row, score in zip(chosen, scores):
            out.extend((query, int(x), int(score)) for x in page.ids.iloc[row] if x != query)
    found = pd.DataFrame(out, columns=["query", "id", "score"])
    return found.sort_values(["query", "score", "id"], ascending=[True, False, True]).groupby("query").head(k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` vectors with the largest inner product, ranks from 1.

    Both inputs are (id, vector of whole numbers), as ``quantized`` makes them, all of one length. A query's own id
    is no candidate for it. Ties go to the smaller id; with fewer candidates than ``k``, all are returned. Rows that
    repeat an id and vector count once. Equal vectors are one entry that keeps its k + 1 smallest ids, which is all
    that any query can return of them.
    """
    spark = vectors.sparkSession
    distinct = vectors.distinct()
    first = Window.partitionBy("vector", "salt").orderBy("id")
    salted = distinct.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(64))).withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    entries = durable(salted.groupBy("vector").agg(F.slice(F.array_sort(F.collect_list("id")), 1, k + 1).alias("ids")))
    schema = "query_id long, rank int, vec_id long, score long"
    size = entries.agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: a + x * x)).alias("longest")).first()
    if not size.n:
        return spark.createDataFrame([], schema)
    longest = float(size.longest)
    wanted = max(1, min(PIVOTS, int(size.n ** 0.5) // 4))
    drawn = entries.orderBy(F.xxhash64("vector")).limit(wanted).select("vector").collect()
    pivots = _lift(np.array([r.vector for r in drawn], dtype=np.float64), longest)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lifted = _lift(_matrix(batch.vector), longest)
            distances = np.sqrt(np.maximum((lifted ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * lifted @ pivots.T, 0))
            nearest = distances.argmin(axis=1)
            exact = np.sqrt(((lifted - pivots[nearest]) ** 2).sum(axis=1))
            yield batch.assign(pivot=nearest.astype(np.int32), to_pivot=exact)

    placed = durable(entries.mapInPandas(place, "vector array<long>, ids array<long>, pivot int, to_pivot double"))
    full = F.broadcast(placed.groupBy("pivot").agg(F.ceil(F.count("*") / PAGE).alias("pages")))
    paged = placed.join(full, "pivot").withColumn("page", F.pmod(F.xxhash64("vector"), F.col("pages"))).drop("pages")
    paged = durable(paged)
    nodes = durable(paged.groupBy("pivot", "page").agg(F.max("to_pivot").alias("radius")))
    asked = durable(queries.distinct().select(F.col("id").alias("query"), "vector"))

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Distance from each query to each pivot."""
        for batch in batches:
            zero = np.column_stack([_matrix(batch.vector), np.zeros(len(batch))])
            distances = np.sqrt(np.maximum((zero ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * zero @ pivots.T, 0))
            yield pd.DataFrame({"query": batch["query"], "norm": (zero ** 2).sum(1), "reach": distances.tolist()})

    reach = durable(asked.mapInPandas(bound, "query long, norm double, reach array<double>"))

    def visit(visits: DataFrame) -> DataFrame:
        """Search (query, limit, pivot, page) visits; returns (query, id, score)."""
        def search(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            if not len(left) or not len(right):
                return pd.DataFrame({"query": [], "id": [], "score": []}).astype("int64")
            return _top(left, right, k, longest, pivots[int(key[0])])

        sent = visits.join(asked, "query")
        return sent.groupBy("pivot", "page").cogroup(paged.groupBy("pivot", "page")).applyInPandas(search, "query long, id long, score long")

    best_first = F.array_min(F.transform("reach", lambda d, i: F.struct(d.alias("d"), i.alias("pivot"))))
    home = reach.select("query", best_first["pivot"].alias("pivot")).withColumn("page", F.lit(0).cast("long")).withColumn(
        "limit", F.lit(float("-inf")))
    begun = durable(visit(home))
    limits = begun.groupBy("query").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("found"))
    known = reach.join(limits, "query", "left").withColumn("limit", F.coalesce("found", F.lit(float("-inf"))))
    by_pivot = known.select("query", "norm", "limit", F.posexplode("reach").alias("pivot", "away"))
    within = F.sqrt(F.greatest(F.col("norm") + longest - 2 * F.col("limit"), F.lit(0.0))) + SLACK
    rest = by_pivot.join(nodes, "pivot").where((F.col("limit") == float("-inf")) | (F.col("away") - F.col("radius") <= within))
    home_page = home.select("query", "pivot", "page")
    found = visit(rest.select("query", "limit", "pivot", "page").join(home_page, ["query", "pivot", "page"], "left_anti")).unionByName(begun)
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
