"""Removal of passages that occur earlier in the corpus, found through difference-cover anchors.

A window of ``WINDOW`` words is removed if the same words start earlier. To find repeats without comparing every
window, short anchor windows are hashed only at word positions whose remainder modulo ``PERIOD`` is in ``COVER``.
The cover holds two elements of every difference, so wherever two equal windows lie, some anchor of one meets an
anchor of the other at the same offset. Only windows around repeated anchors are then extended to full length and
compared with each other, by 96 bits of a cryptographic hash of their words.

Repeats within one slice of the input are settled where they are read. A passage that millions of documents share
is thus sent on once per slice, not once per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelwise.llm.words import mix, split_words
from parcelwise.session import durable

WINDOW = 20
#: A perfect difference set: every remainder modulo 13 is the difference of two of its elements.
PERIOD, COVER = 13, (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
_LAST = (1 << 63) - 1


def _settle(hashes: np.ndarray, order: np.ndarray, checks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For windows of one slice: routing key, and 2 for a repeat, 1 for a window that is repeated later, else 0.

    Windows are equal if their ``hashes`` are, and their ``checks`` if given.

    The first of equal windows in ``order`` travels under their hash and stands for all. The others are known to be
    repeats; they travel under keys of their own, spread over all tasks.
    """
    rank = np.lexsort((order, hashes) if checks is None else (order, checks, hashes))
    ranked = hashes[rank]
    later = np.zeros(len(rank), dtype=bool)
    later[1:] = ranked[1:] == ranked[:-1]
    if checks is not None:
        later[1:] &= checks[rank][1:] == checks[rank][:-1]
    repeated = later.copy()
    repeated[:-1] |= later[1:]
    route = np.where(later, mix(ranked + np.arange(1, len(rank) + 1, dtype=np.uint64)), ranked)
    keys, first, known = np.empty_like(route), np.empty(len(rank), dtype=bool), np.empty(len(rank), dtype=bool)
    keys[rank], first[rank], known[rank] = route, ~later, repeated
    return keys, np.where(first, np.where(known, 1, 0), 2).astype(np.int8)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    covered = np.isin(np.arange(PERIOD), COVER)
    for batch in batches:
        keys = batch.column("text_key").to_numpy(zero_copy_only=False)
        for first, last, words in split_words(batch.column("text")):
            at, hashes = words.windows(ANCHOR)
            rows = np.searchsorted(words.first, at, side="right") - 1
            place = at - words.first[rows]
            fresh = np.zeros(last - first, dtype=bool)  # one of each text, as copies repeat every anchor
            fresh[np.unique(keys[first:last], return_index=True)[1]] = True
            chosen = fresh[rows] & covered[place % PERIOD] & (np.diff(words.first)[rows] >= WINDOW)
            hashes, rows, place = hashes[chosen], rows[chosen], place[chosen]
            route, seen = _settle(hashes, np.arange(len(hashes)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(route.view(np.int64)), pa.array(keys[first:last][rows]), pa.array(place.astype(np.int32)), pa.array(seen)],
                ["route", "text_key", "place", "seen"])


def _kept(data: bytes, starts: np.ndarray, ends: np.ndarray) -> str:
    return hashlib.sha256(b" ".join(data[a:b] for a, b in zip(starts.tolist(), ends.tolist()))).hexdigest()


def _window_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray, near: np.ndarray) -> np.ndarray:
    """12 bytes for each window that begins at a word in ``near``: a long hash and an int check of its words."""
    text = b" ".join(data[a:b] for a, b in zip(starts.tolist(), ends.tolist()))
    begins = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    found = b"".join(hashlib.blake2b(text[a:b], digest_size=12).digest()
                     for a, b in zip(begins[near].tolist(), (begins[near + WINDOW] - 1).tolist()))
    return np.frombuffer(found, dtype=[("hash", "<i8"), ("check", "<i4")])


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its word count and full hash, and where the full windows around its repeated anchors start."""
    for batch in batches:
        found = batch.column("places").to_pylist()
        for first, last, words in split_words(batch.column("text")):
            data = words.data.tobytes()
            counts, digests, starts = np.diff(words.first), [], []
            for row in range(last - first):
                low, high = words.first[row], words.first[row + 1]
                digests.append(_kept(data, words.starts[low:high], words.ends[low:high]))
                places = np.unique(np.array(found[first + row] or [], dtype=np.int64))
                near = np.unique((places[:, None] - np.arange(PERIOD)).ravel())
                near = near[(near >= 0) & (near <= high - low - WINDOW)]
                starts.append(near.astype(np.int32))
            part = batch.slice(first, last - first)
            has = pa.array([len(s) > 0 for s in starts])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("tie"), part.column("node"), pa.array(counts.astype(np.int64)), pa.array(digests),
                 pa.array([t if h else None for t, h in zip(part.column("text"), has.to_pylist())], pa.string()),
                 pa.array(starts, pa.list_(pa.int32()))],
                ["id", "tie", "node", "n_words", "digest", "text", "starts"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per extended window, with repeats inside the batch settled."""
    for batch in batches:
        starts, found = batch.column("starts"), []
        rows, place = np.repeat(np.arange(len(batch)), np.diff(np.array(starts.offsets))), np.array(starts.flatten())
        for first, last, words in split_words(batch.column("text")):
            data = words.data.tobytes()
            for row in range(last - first):
                own = slice(words.first[row], words.first[row + 1])
                near = starts[first + row].values.to_numpy()
                found.append(_window_hashes(data, words.starts[own], words.ends[own], near))
        hashed = np.concatenate(found) if found else _window_hashes(b"", *[np.zeros(0, dtype=np.int64)] * 3)
        values, checks = np.ascontiguousarray(hashed["hash"]).view(np.uint64), np.ascontiguousarray(hashed["check"])
        ids, ties = np.array(batch.column("id"))[rows], np.array(batch.column("tie"))[rows]
        rank = np.empty(len(rows), dtype=np.int64)
        rank[np.lexsort((place, ties, ids))] = np.arange(len(rows))
        route, seen = _settle(values, rank, checks)
        yield pa.RecordBatch.from_arrays(
            [pa.array(route.view(np.int64)), pa.array(checks), pa.array(ids), pa.array(ties), pa.array(place.astype(np.int32)), pa.array(seen)],
            ["route", "check", "id", "tie", "place", "seen"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words that repeated windows cover."""
    for batch in batches:
        found = batch.column("places").to_pylist()
        for first, last, words in split_words(batch.column("text")):
            data, removed, digests = words.data.tobytes(), [], []
            for row in range(last - first):
                low, high = words.first[row], words.first[row + 1]
                edges = np.zeros(high - low + 1, dtype=np.int64)
                places = np.array(found[first + row], dtype=np.int64)
                np.add.at(edges, places, 1)
                np.add.at(edges, places + WINDOW, -1)
                keep = np.cumsum(edges)[:-1] == 0
                removed.append(int((~keep).sum()))
                digests.append(_kept(data, words.starts[low:high][keep], words.ends[low:high][keep]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").slice(first, last - first), pa.array(removed, pa.int64()), pa.array(digests)],
                ["cut_node", "n_removed", "kept_sha256"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_removed, kept_sha256.

    A word is removed if it lies in a window of 20 words that also starts earlier: in a document with a smaller id,
    or before it in the same one. Windows are judged on the texts as given. ``kept_sha256`` is the hash of the words
    that stay, joined by blanks. Null and empty texts have no words. Ids are whole numbers; a null id comes after all
    others. Rows that repeat id and text count as one document; different texts under one id are ordered by their MD5.
    """
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST)).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"),
                        F.md5(F.coalesce(text_column, F.lit(""))).alias("node"))
    short = F.conv(F.substring("node", 1, 15), 16, 10).cast("long")
    anchors = texts.select(short.alias("text_key"), "text").mapInArrow(_anchors, "route long, text_key long, place int, seen byte")
    same = Window.partitionBy("route").orderBy("text_key", "place")

    def differs(step) -> Column:
        """Whether the row before or after is another place than this one, not this place in a copy of the text."""
        key, place = step("text_key").over(same), step("place").over(same)
        return F.coalesce((key != F.col("text_key")) | (place != F.col("place")), F.lit(False))

    repeated = anchors.select("text_key", "place", (
        (F.col("seen") > 0) | differs(F.lag) | differs(F.lead)).alias("repeated"))
    places = durable(repeated.where("repeated").groupBy("text_key").agg(F.collect_list("place").alias("places")))

    firsts = texts.groupBy("node", "id").agg(F.count("*").alias("n")).groupBy("node").agg(
        F.min("id").alias("first_id"), F.min_by("n", "id").alias("times"))
    ties = F.row_number().over(Window.partitionBy("first_id").orderBy("node")).alias("tie")
    firsts = durable(firsts.select("node", "first_id", "times", ties))
    work = firsts.withColumn("text_key", short).join(places, "text_key", "left").select(
        F.col("node").alias("own"), "first_id", "tie", "places")
    chosen = texts.join(work.hint("shuffle_hash"), (F.col("id") == F.col("first_id")) & (F.col("node") == F.col("own")))
    if not firsts.where("times > 1").isEmpty():
        chosen = chosen.dropDuplicates(["node"])
    extended = durable(chosen.select("id", "tie", "node", "text", "places").mapInArrow(
        _extend, "id long, tie int, node string, n_words long, digest string, text string, starts array<int>"))

    windows = extended.where("text IS NOT NULL").select("id", "tie", "text", "starts").mapInArrow(
        _windows, "route long, check int, id long, tie int, place int, seen byte")
    earlier = Window.partitionBy("route", "check").orderBy("id", "tie", "place")
    later = windows.select("id", "tie", "place", ((F.col("seen") == 2) | F.lag("place").over(earlier).isNotNull()).alias("later"))
    doomed = later.where("later").groupBy("id", "tie").agg(F.collect_list("place").alias("places"))
    cut = extended.where("text IS NOT NULL").select("id", "tie", "node", "text").join(doomed, ["id", "tie"]).select(
        "node", "text", "places").mapInArrow(_cut, "cut_node string, n_removed long, kept_sha256 string")

    judged = extended.select("id", "node", "n_words", "digest").join(durable(cut.dropDuplicates(["cut_node"])), F.col("node") == F.col("cut_node"), "left").select(
        F.col("node").alias("own"), F.col("id").alias("first_id"), "n_words", "digest", "n_removed", "kept_sha256").dropDuplicates(["own"])
    copy = (F.col("id") != F.col("first_id")) & (F.col("n_words") >= WINDOW)
    return docs.select(F.col(id_column), F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST)).alias("id"),
                       F.md5(F.coalesce(text_column, F.lit(""))).alias("node")).join(judged, F.col("node") == F.col("own")).select(
        id_column, "n_words", F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"))
