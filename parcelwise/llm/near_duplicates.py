"""Near-duplicate documents: a Jaccard join on word shingles through a forest of MinHash prefix tries.

1. Every text gets ``trees`` MinHash signatures. Sorted, the signatures of one tree form a prefix trie. Prefixes
   are shortened from the full depth until two texts at the threshold share a prefix in some tree with the
   target probability (``prefix_length``).
2. Texts that share a prefix are candidates. They are put into blocks of bounded size, near each other if they
   share many prefixes, and only pairs of blocks that share a prefix are compared.
3. Each pair of blocks is compared exactly, on whole shingle sets. A task returns counts and a spanning set of
   links, one row per text, never the pairs; so a group of many thousand variants stays cheap to move.
4. Links are joined to classes with ``connected_components``.

Equal texts are one node from the start, so copies cost one row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.components import connected_components
from parcelwise.llm.words import Words, mix, split_words
from parcelwise.session import durable

DEEPEST = 12
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1 << 18


def prefix_length(threshold: float, trees: int, recall: float) -> int:
    """The longest trie prefix that pairs at ``threshold`` share in some tree with probability ``recall``."""
    depth = DEEPEST
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each shingle, by row. A text of fewer words than ``size`` is one shingle."""
    at, hashes = words.windows(size)
    counts = np.diff(words.first)
    rows = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        rows = np.concatenate([rows, short])
        hashes = np.concatenate([hashes, words.row_hashes()[short]])
        order = np.argsort(rows, kind="stable")
        rows, hashes = rows[order], hashes[order]
    return rows, hashes


def _sketcher(size: int, trees: int, depth: int):
    factors = mix(np.arange(1, trees * depth + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in split_words(batch.column("text")):
                rows, hashes = _shingles(words, size)
                filled, begins, counts = np.unique(rows, return_index=True, return_counts=True)
                prefixes = np.zeros((len(filled), trees), dtype=np.uint64)
                if len(filled):
                    for tree in range(trees):
                        prefix = np.full(len(filled), tree, dtype=np.uint64)
                        for factor in factors[tree * depth:(tree + 1) * depth]:
                            prefix = mix(prefix + np.minimum.reduceat(hashes * factor, begins))
                        prefixes[:, tree] = prefix
                sizes, ends = np.zeros(last - first, dtype=np.int64), np.zeros(last - first + 1, dtype=np.int32)
                sizes[filled] = counts
                ends[1:] = np.cumsum((sizes > 0) * trees)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(prefixes.reshape(-1).view(np.int64)))
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("node"), pa.array(sizes), lists], ["id", "node", "size", "prefixes"])

    return sketch


def _shingler(size: int):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in split_words(batch.column("text")):
                rows, hashes = _shingles(words, size)
                cuts = np.searchsorted(rows, np.arange(last - first + 1))
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(first, last - first), pa.array(sets, pa.binary())], ["node", "shingles"])

    return shingle


def linked(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets of ``left`` have a Jaccard similarity of at least ``threshold`` with which of ``right``."""
    sets = left + right
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    shared = counts[column] > 1
    rank = np.cumsum(counts > 1) - 1
    owner, column = owner[shared], rank[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), dtype=np.float64)
    step = max(64, (1 << 22) // len(sets))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [low, low + step])
        holds = np.zeros((len(sets), step), dtype=np.float32)
        holds[owner[a:b], column[a:b] - low] = 1
        common += holds[:len(left)] @ holds[len(left):].T
    return common >= threshold * (sizes[:len(left), None] + sizes[None, len(left):] - common) - 1e-9


def _compare(unit: list[tuple[int, bytes, np.ndarray]], threshold: float) -> Iterator[tuple[bytes, bytes, int]]:
    """(node, smallest node linked to it directly or not, number of its links) within two blocks, or one."""
    left = [x for x in unit if x[0] == 0]
    right = [x for x in unit if x[0] == 1]
    nodes = [x[1] for x in left + right]
    links = np.zeros((len(nodes), len(nodes)), dtype=bool)
    if right:
        found = linked([x[2] for x in left], [x[2] for x in right], threshold)
        links[:len(left), len(left):] = found
        links[len(left):, :len(left)] = found.T
    else:
        links = linked([x[2] for x in left], [x[2] for x in left], threshold)
        np.fill_diagonal(links, False)
    counts = links.sum(axis=1)
    labels = np.arange(len(nodes))
    while True:
        lower = np.minimum(labels, np.where(links, labels[None, :], len(nodes)).min(axis=1))
        if (lower == labels).all():
            break
        labels = lower
    for i in np.flatnonzero(counts):
        yield nodes[i], nodes[labels[i]], int(counts[i])


def _verifier(threshold: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(unit):
            rows = list(_compare(unit, threshold)) if len(unit) > 1 else []
            columns = list(zip(*rows)) if rows else ([], [], [])
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.int64())],
                ["a", "b", "links"])

        current, unit = None, []
        for batch in batches:
            for name, side, node, shingles in zip(*(batch.column(c).to_pylist() for c in ("unit", "side", "node", "shingles"))):
                if name != current:
                    yield result(unit)
                    current, unit = name, []
                unit.append((side, node, np.frombuffer(shingles, dtype=np.uint64)))
        yield result(unit)

    return verify


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, words: int = 5, trees: int = 12,
                           recall: float = 0.9995, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, text_node, class_id, class_node, n_copies, n_links.

    Two texts are linked if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``threshold``; classes are what links and equal texts connect. ``class_id`` is the smallest id in the class,
    ``class_node`` the text that has it, the first by MD5 if several do, ``n_copies`` counts the rows with the same text, ``n_links`` the different texts linked to it. A text of fewer
    words than a shingle is one shingle. Null texts and texts without words are in no class but their own: their
    class_id is their id, n_copies 1 and n_links 0. Rows with a null id are judged like others, but never name a
    class unless all its ids are null. Pairs at the threshold itself are found with probability ``recall``,
    closer pairs more surely; what is found is checked exactly.
    """
    depth = prefix_length(threshold, trees, recall)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.unhex(F.md5(F.col(text_column))).alias("node"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketched = durable(texts.mapInArrow(
        _sketcher(words, trees, depth), f"id {id_type}, node binary, size long, prefixes array<long>"))
    worded = sketched.where("size > 0")
    nodes = worded.groupBy("node", "size", "prefixes").agg(F.min("id").alias("low_id"), F.count("*").alias("n_copies"))

    prefixes = nodes.select("node", "size", F.explode("prefixes").alias("prefix"))
    shared = prefixes.groupBy("prefix").agg(F.count("*").alias("texts"), F.min("node").alias("near")).where("texts > 1")
    met = durable(prefixes.join(shared, "prefix").select("prefix", "node", "size", "near"))
    placed = met.groupBy("node").agg(F.min("near").alias("near"), F.first("size").alias("size"))
    room = placed.groupBy(F.col("near").alias("area")).agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
    members = durable(placed.join(room, F.col("near") == F.col("area")).select(
        "node", F.xxhash64("near", F.pmod(F.xxhash64("node"), F.col("blocks"))).alias("block")))

    sides = met.join(members, "node").select("prefix", "block").distinct()
    pairs = sides.withColumnRenamed("block", "left").join(sides.withColumnRenamed("block", "right"), "prefix").where(
        "left <= right").select("left", "right").distinct()
    sent = pairs.select(F.xxhash64("left", "right").alias("unit"), F.explode(F.when(
        F.col("left") == F.col("right"), F.array(F.struct(F.lit(0).alias("side"), F.col("left").alias("block")))).otherwise(
        F.array(F.struct(F.lit(0).alias("side"), F.col("left").alias("block")),
                F.struct(F.lit(1).alias("side"), F.col("right").alias("block"))))).alias("part")).select(
        "unit", "part.side", "part.block").join(members, "block").select("unit", "side", "node")
    ids = nodes.join(members, "node", "left_semi").select(F.col("node").alias("own"), F.col("low_id").alias("first_id"))
    chosen = texts.join(ids.hint("shuffle_hash"), (F.col("node") == F.col("own")) & F.col("id").eqNullSafe(F.col("first_id"))).select(
        "node", "text")
    shingles = durable(chosen.mapInArrow(_shingler(words), "node binary, shingles binary")).dropDuplicates(["node"])
    verified = durable(sent.join(shingles, "node").repartition("unit").sortWithinPartitions("unit", "side").mapInArrow(
        _verifier(threshold), "a binary, b binary, links long"))

    component = connected_components(verified.select("a", "b"))
    counted = verified.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    grouped = nodes.select("node", "low_id", "n_copies").join(component, "node", "left").join(counted, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), "low_id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    named = grouped.groupBy("component").agg(F.min(F.struct(F.col("low_id").isNull(), "low_id", "node")).alias("least")).select(
        "component", F.col("least.low_id").alias("class_id"), F.col("least.node").alias("class_node"))
    classes = durable(grouped.join(named, "component").select(
        F.col("node").alias("own"), "class_id", "class_node", "n_copies", "n_links"))
    alone = F.col("size") == 0
    return sketched.join(classes, (F.col("node") == F.col("own")) & ~alone, "left").select(
        F.col("id").alias(id_column), F.col("node").alias("text_node"),
        F.when(alone, F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(alone, F.col("node")).otherwise(F.col("class_node")).alias("class_node"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, the one with the smallest id, and all its columns.

    Rows without words all stay. Of rows that share the smallest id, one stays, whether they repeat its text or not.
    """
    found = near_duplicate_classes(docs, id_column=id_column, text_column=text_column, **options)
    first = F.col(id_column).eqNullSafe(F.col("class_id")) & F.col("text_node").eqNullSafe(F.col("class_node"))
    gone = found.where(~first).select(
        F.col(id_column).alias("_id"), F.col("text_node").alias("_node")).distinct()
    node = F.unhex(F.md5(F.col(text_column)))
    kept = docs.join(gone, (node == F.col("_node")) & F.col(id_column).eqNullSafe(F.col("_id")), "left_anti")
    again = found.where(first & (F.col("n_copies") > 1)).groupBy(F.col(id_column).alias("_id"), F.col("text_node").alias("_node")).count().where(
        "count > 1")
    if again.isEmpty():
        return kept
    repeated = (node == F.col("_node")) & F.col(id_column).eqNullSafe(F.col("_id"))
    return kept.join(again, repeated, "left_anti").unionByName(
        kept.join(again, repeated, "left_semi").dropDuplicates([id_column, text_column]))
