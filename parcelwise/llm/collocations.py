"""Phrases whose words come together more often than chance, mined by counting in burst tries.

A phrase can only be frequent if all its parts are, so the corpus is counted in three passes: words, pairs of frequent
words, and longer phrases made of frequent pairs. Each task counts phrases as sequences of word numbers in a
``PhraseTrie`` and spills whole subtrees as sorted runs, which Spark merges by the first words of the phrase.

What one pass found frequent reaches the next as a bitmap of fixed size. Phrases that meet a bit by chance are counted
too and then dropped for their low count, so a crowded bitmap costs time but never changes a result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelwise.session import durable

#: Marks the end of a piece of text; no UTF-8 text holds this byte.
BREAK = b"\xff"
#: A-Z in lower case, tabs as blanks, and a break for each character that ends a piece.
FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else 255 if 10 <= c <= 13 or chr(c) in ".,;:!?" else c for c in range(256))
SLICE_BYTES = 1 << 20
#: Bits of the bitmaps of frequent words and pairs: 8 MB each, whatever the corpus holds.
FILTER_BITS = 1 << 26
#: Languages whose word totals are sent to every executor; more are joined by a shuffle.
BROADCAST_LANGS = 10_000
_ID = 4


class PhraseTrie:
    """Counts of word-number sequences, in hash containers under a shallow trie.

    Sequences have ``width`` numbers; shorter phrases end in zeros. A container holds the remainders of all phrases with
    one prefix; once it has more than ``burst`` of them, it becomes a node with a container for each next word. When the
    trie holds ``limit`` phrases, ``spill`` empties its largest subtrees until half of them are gone.
    """

    def __init__(self, width: int, burst: int = 4096, limit: int = 1_000_000):
        self.width, self.burst, self.limit, self.size = width, burst, limit, 0
        #: For each first word: is it a node, and its containers or counts.
        self.root: dict[bytes, tuple[bool, dict]] = {}

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of different phrases: rows of big-endian numbers, in order."""
        if not len(phrases):
            return
        starts = np.flatnonzero(np.diff(phrases[:, 0].astype(np.int64), prepend=-1))
        firsts = np.ascontiguousarray(phrases[starts, :1]).view("V4").ravel().tolist()
        rests = np.ascontiguousarray(phrases[:, 1:]).view(f"V{_ID * (self.width - 1)}").ravel().tolist()
        counts, ends = counts.tolist(), [*starts[1:].tolist(), len(rests)]
        for first, start, end in zip(firsts, starts.tolist(), ends):
            self._add(self.root, first, rests[start:end], counts[start:end])

    def _add(self, parent: dict, key: bytes, rests: list[bytes], counts: list[int]) -> None:
        is_node, below = parent.setdefault(key, (False, {}))
        if is_node:
            for rest, n in zip(rests, counts):
                self._add(below, rest[:_ID], [rest[_ID:]], [n])
            return
        before = len(below)
        for rest, n in zip(rests, counts):
            below[rest] = below.get(rest, 0) + n
        self.size += len(below) - before
        if len(below) > self.burst and len(rests[0]) > _ID:
            children: dict[bytes, tuple[bool, dict]] = {}
            for rest, n in below.items():
                children.setdefault(rest[:_ID], (False, {}))[1][rest[_ID:]] = n
            parent[key] = (True, children)

    def spill(self, everything: bool = False) -> Iterator[tuple[np.ndarray, list[int]]]:
        """Take out subtrees, largest first, and give their phrases and counts in order."""
        sizes = {first: self._size(child) for first, child in self.root.items()}
        for first in sorted(sizes, key=sizes.get, reverse=True):
            if not everything and self.size <= self.limit // 2:
                break
            phrases, counts = [], []
            self._run(first, self.root.pop(first), phrases, counts)
            self.size -= sizes[first]
            yield np.frombuffer(b"".join(phrases), dtype=">u4").reshape(-1, self.width), counts

    def _size(self, child: tuple[bool, dict]) -> int:
        return sum(map(self._size, child[1].values())) if child[0] else len(child[1])

    def _run(self, prefix: bytes, child: tuple[bool, dict], phrases: list[bytes], counts: list[int]) -> None:
        is_node, below = child
        keys = sorted(below)
        if is_node:
            for key in keys:
                self._run(prefix + key, below[key], phrases, counts)
        else:
            phrases += [prefix + key for key in keys]
            counts += map(below.__getitem__, keys)


def _parts(text: bytes) -> Iterator[tuple[list[bytes], int]]:
    """The tokens (words and breaks) of a folded text, about a megabyte at a time.

    Each part repeats the last four tokens of the one before; the number tells how many, so that phrases across the cut
    count once.
    """
    at, before = 0, []
    while at < len(text):
        end = text.find(b" ", at + SLICE_BYTES) if len(text) - at > SLICE_BYTES else -1
        end = len(text) if end < 0 else end
        tokens = before + text[at:end].replace(BREAK, b" \xff ").split()
        yield tokens, len(before)
        at, before = end, tokens[-4:]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], int]]:
    """(language, tokens, tokens that were seen before), with short texts of a language put together."""
    held: dict[str, list[bytes]] = {}
    sizes: Counter = Counter()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            held.setdefault(lang, []).append(text.as_buffer().to_pybytes().translate(FOLD))
            sizes[lang] += len(held[lang][-1])
            if sizes[lang] >= SLICE_BYTES:
                yield from ((lang, *part) for part in _parts(BREAK.join(held.pop(lang))))
                del sizes[lang]
    for lang, texts in held.items():
        yield from ((lang, *part) for part in _parts(BREAK.join(texts)))


class FrequentSet:
    """Bitmap of frequent phrases; may hold others by chance, never lacks one."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, phrases: DataFrame) -> FrequentSet:
        """From the columns lang and phrase. At most FILTER_BITS / 64 numbers reach the Spark driver."""
        place = phrases.select((F.crc32(F.concat_ws(" ", "lang", "phrase").cast("binary")) % FILTER_BITS).alias("bit"))
        found = place.groupBy(F.expr("bit div 64").alias("slot")).agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))").alias("bits"))
        rows = found.toArrow()
        words = np.zeros(FILTER_BITS // 64, dtype=np.int64)
        words[rows["slot"].to_numpy()] = rows["bits"].to_numpy()
        return cls(np.frombuffer(words.tobytes(), dtype=np.uint8))

    def held(self, lang: str, phrases: list[bytes]) -> np.ndarray:
        seed = crc32(lang.encode() + b" ")
        at = np.fromiter((crc32(p, seed) for p in phrases), dtype=np.int64, count=len(phrases)) % FILTER_BITS
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


class _Run:
    """What a task has counted and not yet spilled, for one language."""

    def __init__(self, width: int, limit: int):
        self.numbers: dict[bytes, int] = {}
        self.words = [b""]
        self.trie = PhraseTrie(width, limit=limit)

    def number(self, word: bytes) -> int:
        if word not in self.numbers:
            self.numbers[word] = len(self.words)
            self.words.append(word)
        return self.numbers[word]

    def rows(self, lang: str, everything: bool) -> Iterator[pa.RecordBatch]:
        words, held, counts = pa.array(self.words, pa.binary()).cast(pa.string()), [], []
        for phrases, n in self.trie.spill(everything):
            held.append(phrases)
            counts += n
            if len(counts) >= 50_000:
                yield _phrase_rows(lang, words, np.concatenate(held), counts)
                held, counts = [], []
        if held:
            yield _phrase_rows(lang, words, np.concatenate(held), counts)
        if everything:
            self.numbers, self.words = {}, [b""]


def _phrase_rows(lang: str, words: pa.Array, phrases: np.ndarray, counts: list[int]) -> pa.RecordBatch:
    columns = [words.take(pa.array(phrases[:, k].astype(np.int64))) for k in range(phrases.shape[1])]
    join = lambda parts: pc.utf8_rtrim(pc.binary_join_element_wise(*parts, " "), " ")
    return _batch(lang, join(columns[:2]), join(columns[2:]) if columns[2:] else pa.array([""] * len(phrases)), counts)


def _batch(lang: str, prefix: pa.Array, rest: pa.Array, counts: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), prefix, rest, pa.array(counts, pa.int64())],
                                      ["lang", "prefix", "rest", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Single words. The empty phrase carries the number of all words."""
    held: dict[str, Counter] = {}
    for lang, tokens, old in _slices(batches):
        counts = held.setdefault(lang, Counter())
        counts.update(tokens[old:])
        if len(counts) > 500_000:
            yield from _word_rows(lang, held.pop(lang))
    for lang, counts in held.items():
        yield from _word_rows(lang, counts)


def _word_rows(lang: str, counts: Counter) -> Iterator[pa.RecordBatch]:
    counts.pop(BREAK, None)
    words = [*sorted(counts), b""]
    counts[b""] = counts.total()
    for at in range(0, len(words), 50_000):
        part = words[at:at + 50_000]
        yield _batch(lang, pa.array(part, pa.binary()).cast(pa.string()), pa.array([""] * len(part)), [counts[w] for w in part])


def _count_phrases(shortest: int, longest: int, frequent_words, frequent_pairs=None, limit: int = 1_000_000):
    """Phrases of ``shortest`` to ``longest`` frequent words whose pairs, if given, are frequent too."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, _Run] = {}
        words = FrequentSet(frequent_words.value)
        pairs = FrequentSet(frequent_pairs.value) if frequent_pairs else None
        for lang, tokens, old in _slices(batches):
            run = runs.setdefault(lang, _Run(longest, limit))
            _add_phrases(run, lang, tokens, old, shortest, longest, words, pairs)
            if run.trie.size >= limit or len(run.words) >= limit:
                yield from run.rows(lang, everything=len(run.words) >= limit)
        for lang, run in runs.items():
            yield from run.rows(lang, everything=True)
    return count


def _add_phrases(run: _Run, lang: str, tokens: list[bytes], old: int, shortest: int, longest: int, words: FrequentSet,
                 pairs: FrequentSet | None) -> None:
    different = list(set(tokens) - {BREAK})
    numbers = dict.fromkeys(tokens, 0)
    numbers.update((w, run.number(w)) for w, ok in zip(different, words.held(lang, different)) if ok)
    ids = np.fromiter(map(numbers.__getitem__, tokens), dtype=np.int64, count=len(tokens))
    if len(ids) < 2:
        return
    linked = (ids[:-1] > 0) & (ids[1:] > 0)
    if pairs and linked.any():
        both, where = np.unique((ids[:-1] << 32 | ids[1:])[linked], return_inverse=True)
        names = [run.words[k >> 32] + b" " + run.words[k & 0xFFFFFFFF] for k in both.tolist()]
        linked[linked] = pairs.held(lang, names)[where]
    starts = np.arange(len(ids) - 1)
    for size in range(2, longest + 1):
        starts = starts[starts <= len(ids) - size]
        starts = starts[linked[starts + size - 2]]
        if size < shortest:
            continue
        new = starts[starts + size > old]
        found = np.zeros((len(new), longest), dtype=">u4")
        for k in range(size):
            found[:, k] = ids[new + k]
        different, counts = np.unique(found.view(f"V{_ID * longest}").ravel(), return_counts=True)
        run.trie.add(different.view(">u4").reshape(-1, longest), counts)


def _merged(runs: DataFrame, min_count: int) -> DataFrame:
    """Total counts of phrases, merged by their first two words; rare ones go, but for the number of all words."""
    totals = runs.repartition("lang", "prefix").groupBy("lang", "prefix", "rest").agg(F.sum("n").alias("n"))
    phrase = F.when(F.col("rest") == "", F.col("prefix")).otherwise(F.concat_ws(" ", "prefix", "rest"))
    return totals.where((F.col("n") >= min_count) | (F.col("prefix") == "")).select("lang", phrase.alias("phrase"), "n")


def phrase_counts(docs: DataFrame, min_count: int = 100, longest: int = 5) -> DataFrame:
    """(lang, phrase, n) for each phrase of up to ``longest`` words that occurs ``min_count`` times in its language, and
    for the empty phrase the number of all words. ``docs`` has the columns lang and text, without nulls."""
    spark = docs.sparkSession
    texts = docs.select("lang", F.col("text").cast("binary"))
    schema = "lang string, prefix string, rest string, n long"
    words = durable(_merged(texts.mapInArrow(_count_words, schema), min_count))
    frequent_words = spark.sparkContext.broadcast(FrequentSet.of(words).bits)
    pairs = durable(_merged(texts.mapInArrow(_count_phrases(2, 2, frequent_words), schema), min_count))
    if longest < 3:
        return words.unionByName(pairs)
    frequent_pairs = spark.sparkContext.broadcast(FrequentSet.of(pairs).bits)
    longer = durable(_merged(texts.mapInArrow(_count_phrases(3, longest, frequent_words, frequent_pairs), schema), min_count))
    return words.unionByName(pairs).unionByName(longer)


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, absorb_percent: int = 100, top: int = 2000,
                 lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language whose parts attract each other most.

    Words are separated by blanks and tabs, phrases don't cross line ends or the marks . , ; : ! ?, and A-Z count as
    lower case. A phrase that occurs a times is cut in two where 1000 * a * n / (l * r) is lowest, with l and r the counts
    of the parts and n all words of the language; this value, rounded down, is its score. Phrases within a longer one that
    has ``absorb_percent`` of their count or more are left out.

    Returns (lang, rank, phrase, a, l, r, n, score), ranked by score, count and phrase. Null texts count as empty, a null
    language as ``und``, repeated rows as often as they occur. Texts of any length are read whole. No documents give no rows.
    """
    clean = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counts = phrase_counts(clean, min_count, longest)
    phrases = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"),
                       F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("right"))
    part = lambda phrase, n: counts.select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n))
    total = counts.where("phrase = ''").select("lang", "n")
    total = F.broadcast(total) if total.count() <= BROADCAST_LANGS else total
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(total, "lang").withColumn(
        "score", F.expr("(CAST(1000 * a AS DECIMAL(19)) * CAST(n AS DECIMAL(18))) div (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(18)))"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where(F.size("words") > 2).select("lang", "n", F.explode(F.expr(
        "array_distinct(flatten(transform(sequence(2, size(words) - 1), s -> transform(sequence(1, size(words) - s + 1), "
        "i -> array_join(slice(words, i, s), ' ')))))")).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    left = lowest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorb_percent * F.col("a")))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
