"""How differently the sources of a language use its words, from stripes of term counts.

Each task folds whole documents into stripes in memory: per language and term, the documents and occurrences of every
source. Full stripes are spilled and Spark merges them by term, so a frequent term costs one row per source and
spill, not one per document. The merged stripes give the divergences directly: sums over all terms for each pair of
sources, and the terms that set a source apart.

A source's share of a term is p = 1 + floor(10^9 * (count + 1) / (N + V)), with N occurrences of the language's V kept
terms in the source. The divergence of p from another share q is floor((p - q)^2 / q). All arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelwise.session import durable

#: Letters in lower case; every other ASCII character separates terms. Bytes above 127 belong to letters.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
SLICE_BYTES = 1 << 20
#: Entries (one per term and source) that a task holds before it spills its stripes; about 200 MB.
STRIPE_ENTRIES = 1_000_000
#: Terms whose divergences are summed at once.
BLOCK_CELLS = 1 << 20


def document_terms(text: bytes) -> Counter:
    """Occurrences of each term in a text, a megabyte at a time."""
    text = text.translate(FOLD)
    found, at = Counter(), 0
    while at < len(text):
        end = text.find(b" ", at + SLICE_BYTES) if len(text) - at > SLICE_BYTES else -1
        end = len(text) if end < 0 else end
        found.update(text[at:end].split())
        at = end
    return found


def _fold_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stripes: dict[tuple[str, str], dict[bytes, list[int]]] = {}
    entries = 0
    for batch in batches:
        for text, lang, source in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            stripe = stripes.setdefault((lang, source), {})
            before = len(stripe)
            for term, n in document_terms(text.as_buffer().to_pybytes()).items():
                seen = stripe.get(term)
                if seen is None:
                    stripe[term] = [1, n]
                else:
                    seen[0] += 1
                    seen[1] += n
            entries += len(stripe) - before
            if entries >= STRIPE_ENTRIES:
                yield from _spill(stripes)
                stripes, entries = {}, 0
    yield from _spill(stripes)


def _spill(stripes: dict[tuple[str, str], dict[bytes, list[int]]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), stripe in stripes.items():
        terms = pa.array(stripe.keys(), pa.binary()).cast(pa.string())
        counts = np.array(list(stripe.values()), dtype=np.int64).reshape(-1, 2)
        for at in range(0, len(terms), 100_000):
            part = terms[at:at + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(part), pa.string()), part, pa.array([source] * len(part), pa.string()),
                 pa.array(counts[at:at + 100_000, 0]), pa.array(counts[at:at + 100_000, 1])],
                ["lang", "term", "source", "documents", "n"])


def term_stripes(docs: DataFrame, min_documents: int = 3) -> DataFrame:
    """(lang, term, source, n) for the terms that at least ``min_documents`` documents of their language hold."""
    folded = docs.select(F.col("text").cast("binary"), "lang", "source").mapInArrow(
        _fold_stripes, "lang string, term string, source string, documents long, n long")
    merged = folded.groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
    stripes = merged.groupBy("lang", "term").agg(F.sum("documents").alias("documents"),
                                                 F.collect_list(F.struct("source", "n")).alias("stripe"))
    return stripes.where(F.col("documents") >= min_documents).select("lang", "term", "stripe")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (counts + 1) / totals) by long division, which never leaves 64 bits for totals below 9 * 10^15."""
    whole, rest = np.divmod(counts + 1, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return whole + 1


def _pair_sums(sources: dict[str, tuple[list[str], list[int]]]):
    """Sums of the divergences between all sources of a language, over the terms of one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, place = {}, {lang: {s: i for i, s in enumerate(names)} for lang, (names, _) in sources.items()}
        for batch in batches:
            langs, stripes = np.array(batch.column(0).to_pylist(), dtype=object), batch.column(1)
            for lang in set(langs):
                totals = np.array(sources[lang][1], dtype=np.int64)
                total = sums.setdefault(lang, np.zeros((len(totals), len(totals)), dtype=np.int64))
                rows = stripes.take(pa.array(np.flatnonzero(langs == lang)))
                step = max(1, BLOCK_CELLS // len(totals))
                for at in range(0, len(rows), step):
                    _add_block(total, rows[at:at + step], place[lang], totals)
        for lang, total in sums.items():
            names = sources[lang][0]
            for name, values in zip(names, total):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names), pa.string()), pa.array([name] * len(names), pa.string()),
                                                  pa.array(names, pa.string()), pa.array(values)], ["lang", "source", "item", "value"])
    return run


def _add_block(total: np.ndarray, stripes: pa.Array, place: dict[str, int], totals: np.ndarray) -> None:
    counts = np.zeros((len(stripes), len(totals)), dtype=np.int64)
    entries = stripes.flatten()
    row = np.repeat(np.arange(len(stripes)), stripes.value_lengths().to_numpy(zero_copy_only=False))
    column = np.array([place[s] for s in entries.field("source").to_pylist()], dtype=np.int64)
    counts[row, column] = entries.field("n").to_numpy(zero_copy_only=False)
    p = shares(counts, totals)
    for i in range(len(totals)):
        apart = p[:, i:i + 1] - p
        total[i] += (apart * apart // p).sum(axis=0)


def source_divergence(docs: DataFrame, min_documents: int = 3, top_terms: int = 200, text_column: str = "text",
                      lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """How far each source's use of words lies from that of its language.

    Returns (lang, source, part, item, value, rank). Part ``pair`` holds every other source of the language with the
    divergence from it, summed over all kept terms; part ``term`` the ``top_terms`` terms that the source uses more than
    the language as a whole, with their divergence. Rank 1 is the largest value; ties go by item. Null texts,
    languages and sources count as empty strings; each row is a document of its own. Sources without terms take part
    with the shares that zero counts give. An empty table gives no rows.

    The result has a row for each pair of sources of a language, so a list of the sources is small beside it and is sent to all tasks.
    """
    clean = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in
                          ((text_column, "text"), (lang_column, "lang"), (source_column, "source"))])
    stripes = durable(term_stripes(clean, min_documents))
    flat = stripes.select("lang", "term", F.inline("stripe"))
    used = flat.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    kept = stripes.groupBy("lang").agg(F.count("*").alias("kept"))
    groups = durable(clean.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(kept, "lang", "left").select(
        "lang", "source", F.coalesce("words", F.lit(0)).alias("words"), F.coalesce("kept", F.lit(0)).alias("kept")))

    names: dict[str, tuple[list[str], list[int]]] = {}
    for r in groups.orderBy("lang", "source").toLocalIterator():
        listed = names.setdefault(r.lang, ([], []))
        listed[0].append(r.source)
        listed[1].append(r.words + r.kept)
    sums = stripes.select("lang", "stripe").mapInArrow(_pair_sums(names), "lang string, source string, item string, value long").groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != item").join(
        sums, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item",
                                                         F.coalesce("value", F.lit(0)).alias("value"))

    langs = groups.groupBy("lang").agg((F.sum("words") + F.max("kept")).alias("lang_total"))
    totals = groups.select("lang", "source", (F.col("words") + F.col("kept")).alias("total")).join(langs, "lang")
    whole = F.aggregate("stripe", F.lit(0).cast("long"), lambda n, s: n + s["n"])
    own = stripes.select("lang", "term", whole.alias("lang_n"), F.inline("stripe")).join(F.broadcast(totals), ["lang", "source"])
    share = lambda n, total: f"1 + (1000000000BD * ({n} + 1)) div {total}"
    apart = own.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(share("n", "total")).alias("p"),
                       F.expr(share("lang_n", "lang_total")).alias("q")).where("p > q")
    terms = apart.select("lang", "source", "part", "item", F.expr("(p - q) * (p - q) div q").alias("value"))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(top)
