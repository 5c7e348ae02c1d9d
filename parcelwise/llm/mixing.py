"""Mixing sources to target weights with Efraimidis-Spirakis sampling.

Every source gets a word budget from its weight. A budget of several times the source's size first takes the whole
source that many times; what remains is a weighted sample without replacement: each document draws an exponential
key, divided by its quality weight, and the smallest keys are taken until their sizes reach the rest of the budget.
The keys come from a hash of the document, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelwise.llm.decontamination import BLANKS, WORD_BREAKS
from parcelwise.operators.prefix import running_sum
from parcelwise.session import durable

#: Ranges of the sampling key that are summed apart, so that a source of any size is spread over many tasks.
KEY_BLOCKS = 4096


def word_count(text: str) -> Column:
    """Number of words of the text column, 0 for null."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.coalesce(F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, WORD_BREAKS))), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: float = 3.0) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in order of their name by code point, null last, weigh ``weights``, repeated as often as needed. They
    share the sum of all sizes by weight. A target stops at ``most`` times its source's size, and what exceeds that
    is shared again among the others, until none is above. The steps are solved at once: sources reach their limit
    in order of limit / weight, and the first one that its share doesn't fill ends the list. Its rate is the greatest
    of those that follow, also among sources that tie. One row per source is sorted in one task.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rate = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    rows = rows.withColumn("rate", rate).withColumn("open", F.col("rate") * F.col("weight") <= F.col("limit"))
    level = F.max(F.when(F.col("open"), F.col("rate"))).over(everything)
    return rows.select("source", "source_size", F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: float = 3.0,
                quality: DataFrame | None = None, seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """One row per row of ``docs``: id, size, source_size, target, taken.

    ``size`` counts words, ``taken`` the words that the mix takes of the document, repeats counted: a multiple of
    its size for the complete epochs, and once more for documents in the sample. The last document of a sample is
    taken in part, so a source's ``taken`` adds up to its target, rounded down. ``quality`` may give (id, weight)
    pairs; a document of weight 2 comes before one of weight 1 twice as often. Documents without a weight, or with
    one that isn't positive, weigh 1. Null and empty texts have size 0 and are never taken. Null sources form one
    source. Rows with equal ids are taken one by one.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(text_column).alias("size"),
                       F.xxhash64(F.lit(seed), F.col(id_column), F.md5(F.col(text_column))).alias("draw"))
    if quality is not None:
        given = quality.toDF("_id", "quality").groupBy("_id").agg(F.max("quality").alias("quality"))
        rows = rows.join(given, rows.id == given._id, "left").drop("_id")
    else:
        rows = rows.withColumn("quality", F.lit(1.0))
    rows = durable(rows)
    targets = F.broadcast(durable(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most))
                          .withColumnRenamed("source", "_source"))
    rows = rows.join(targets, rows.source.eqNullSafe(F.col("_source"))).drop("_source")

    uniform = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    weight = F.when(F.col("quality") > 0, F.col("quality").cast("double")).otherwise(1.0)
    keyed = rows.withColumn("key", -F.log(uniform) / weight)
    block = F.floor((1 - F.exp(-F.col("key"))) * KEY_BLOCKS)
    summed = running_sum(keyed, ["source"], ["key", "draw", "id", "size"], "size", block, "earlier")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.floor(F.col("target") - epochs * F.col("source_size"))
    sampled = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("earlier")))
    return summed.select(F.col("id").alias(id_column), "size", "source_size", F.col("target").cast("double").alias("target"),
                         (epochs * F.col("size") + sampled).cast("long").alias("taken"))


def repeat_by_mix(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, rounded to whole documents.

    A document that the mix takes by less than half is left out. Rows with equal ids are repeated by their mean.
    """
    mixed = mix_sources(docs, id_column=id_column, **options).groupBy(F.col(id_column).alias("_id")).agg(
        F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("_times"))
    joined = docs.join(mixed.where("_times > 0"), docs[id_column].eqNullSafe(F.col("_id")))
    return joined.withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*[docs[c] for c in docs.columns])
