"""Benchmark decontamination: which documents hold a test item's text, found by MinHash containment search.

A long document and a short item have a tiny Jaccard similarity, so comparing their minima would miss most
matches. The search is therefore one-sided: each item keeps its ``sketch`` shingles with the smallest hashes, and
a document is a candidate for the item if it holds one of them. A document holding the share ``containment`` of
an item's shingles misses all of them with probability (1 - containment) ** sketch. Items are partitioned by size
(powers of two), and a document too short to hold any item of a partition isn't a candidate for it. Candidates are
then verified on all their shingles. Words are compared without regard to case and to punctuation around them.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.session import durable

BLANKS = " \t\n\x0b\f\r"
WORD_BREAKS = "[ \\t-\\r]+"
#: Punctuation before or after a word. Words of nothing but punctuation stay, so that formulas keep their signs. The
#: pattern first asks for a mark, so that letters, most of any text, don't reach the slower looks at their neighbours.
WORD_EDGES = (r"(?=[\p{Punct}\p{P}])(?:(?<![^ \t-\r])[\p{Punct}\p{P}]++(?=[^ \t-\r])|"
              r"(?<=[^ \t-\r\p{Punct}\p{P}])[\p{Punct}\p{P}]++(?![^ \t-\r]))")
#: Sketch rows (16 bytes each) that are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def folded(text: str) -> Column:
    """The text column in capitals, where ß meets SS as well, and without punctuation at the edges of words."""
    return F.regexp_replace(F.upper(text), WORD_EDGES, "")


def shingle_hashes(words: str, size: int) -> Column:
    """Hashes of the runs of ``size`` words in the array column ``words``; an empty array if it has fewer."""
    rest = ", ".join(f"{words}[i + {k}]" for k in range(1, size))
    return F.expr(f"transform(slice({words}, 1, greatest(size({words}) - {size - 1}, 0)), (w, i) -> xxhash64(w, {rest}))")


def _shingled(texts: DataFrame, size: int, *keep: str) -> DataFrame:
    """One row per shingle of each text: the columns ``keep``, n (shingles of the text) and hash.

    A text without shingles has one row with a null hash. The outer explode and the count that is never null keep
    Spark from deriving filters on the array below the split, which would split the text again for every word.
    """
    words = texts.select(*keep, F.split(F.btrim(folded("text"), F.lit(BLANKS)), WORD_BREAKS).alias("words"))
    hashed = words.select(*keep, shingle_hashes("words", size).alias("hashes"))
    return hashed.select(*keep, F.coalesce(F.size("hashes"), F.lit(0)).alias("n"), F.explode_outer("hashes").alias("hash"))


def contaminated(docs: DataFrame, items: DataFrame, containment: float = 0.8, words: int = 5, sketch: int = 10,
                 id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                 item_text_column: str = "text") -> DataFrame:
    """(id, item, containment) for each document that holds at least that share of an item's shingles.

    Shingles are runs of ``words`` words, compared as sets, whatever their case and the punctuation around them. Items
    of fewer words are found where all their words stand in a row. Null and empty texts and items match nothing. Rows with a null id are reported with a null id; repeated rows are reported once, and so
    are repeated items. With no items or no documents the result is empty.
    """
    found = _contaminated_texts(docs, items, containment, words, sketch, text_column, item_column, item_text_column)
    ids = docs.select(F.col(id_column), F.md5(F.col(text_column)).alias("node"))
    return ids.join(found, "node").select(id_column, F.col("item").alias(item_column), "containment").distinct()


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """``docs`` without the rows that hold an item, with all their columns. Options as in ``contaminated``."""
    settings = {"containment": 0.8, "words": 5, "sketch": 10, "item_column": "item_id", "item_text_column": "text"} | options
    found = _contaminated_texts(docs, items, text_column=text_column, **settings)
    bad = found.select(F.col("node").alias("_node")).distinct()
    return docs.join(bad, F.md5(F.col(text_column)) == F.col("_node"), "left_anti")


def _contaminated_texts(docs: DataFrame, items: DataFrame, containment: float, words: int, sketch: int,
                        text_column: str, item_column: str, item_text_column: str) -> DataFrame:
    """(node, item, containment) per different text, named by its MD5."""
    texts = docs.select(F.md5(F.col(text_column)).alias("node"), F.col(text_column).alias("text"))
    tests = items.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")).distinct()
    parts = durable(_shingled(tests.withColumn("version", F.xxhash64("text")), words, "item", "version").where("hash IS NOT NULL").groupBy(
        "item", "version").agg(F.array_sort(F.collect_set("hash")).alias("hashes")).withColumn("n_item", F.size("hashes")))

    least = F.pow(F.lit(2), F.floor(F.log2("n_item")))
    sketches = durable(parts.select(least.alias("least"), F.explode(F.slice("hashes", 1, sketch)).alias("hash")).groupBy(
        "hash").agg(F.min("least").alias("least")))
    probes = F.broadcast(sketches) if sketches.count() <= BROADCAST_ROWS else sketches
    met = _shingled(texts, words, "node").join(probes, "hash").where(F.col("n") >= containment * F.col("least"))
    candidates = durable(met.select("node").distinct())

    whole = texts.join(candidates, "node", "left_semi").dropDuplicates(["node"])
    own = parts.select("item", "version", "n_item", F.explode("hashes").alias("hash"))
    shared = _shingled(whole, words, "node").select("node", "hash").distinct().join(own, "hash").groupBy(
        "node", "item", "version", "n_item").agg(F.count("*").alias("common"))
    share = F.col("common") / F.col("n_item")
    found = shared.where(share >= containment).groupBy("node", "item").agg(F.max(share).alias("containment"))
    return durable(found.unionByName(_short_items(texts, tests, words)))


def _short_items(texts: DataFrame, tests: DataFrame, words: int) -> DataFrame:
    """Matches of items that are shorter than a shingle: their whole word sequence is one."""
    found = texts.select("node", F.lit(None).cast(tests.schema["item"].dataType).alias("item"), F.lit(1.0).alias("containment")).limit(0)
    length = F.size(F.split(F.btrim(folded("text"), F.lit(BLANKS)), WORD_BREAKS))
    short = tests.where(F.btrim("text", F.lit(BLANKS)) != "").withColumn("length", length).where(F.col("length") < words)
    for (size,) in short.select("length").distinct().collect():
        own = _shingled(short.where(F.col("length") == size), size, "item").select("item", "hash")
        met = _shingled(texts, size, "node").join(own, "hash").select("node", "item").distinct()
        found = found.unionByName(met.withColumn("containment", F.lit(1.0)))
    return found
