"""The corpus pipeline: from raw documents to deduplicated, clean, mixed and sharded training data.

Each stage takes (spark, docs, tables_dir), reads the other tables that it needs from ``tables_dir`` and returns a
DataFrame. ``run`` writes every stage's result as Parquet to the shared checkpoint folder and hands it on, so a lost
executor repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm import decontamination, jobs, mixing, near_duplicates, sharding, toxicity
from parcelwise.session import durable


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon scores below one half."""
    scored = toxicity.score_toxicity(docs, jobs.toxicity_lexicon(spark, tables_dir), score_column="_toxicity")
    return scored.where(F.col("_toxicity") < 0.5).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, jobs.table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_by_mix(docs, quality=jobs.label_quality(jobs.table(spark, tables_dir, "labels")))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their shard and their place in it; repeated rows get places of their own in the same shard."""
    return sharding.add_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages over the whole ``documents`` table."""
    docs = jobs.table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = durable(stage(spark, docs, tables_dir))
    return docs
