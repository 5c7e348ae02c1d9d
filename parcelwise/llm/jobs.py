"""Runnable jobs over the landed corpus tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm import (collocations, common_lines, decontamination, divergence, mixing, near_duplicates, nearest,
                            repeated_passages, secrets, sharding, toxicity, url_filter)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def documents_in_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal size; equal texts stay together."""
    placed = sharding.shard_documents(table(spark, tables_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, with its number of copies and of links to other texts."""
    found = near_duplicates.near_duplicate_classes(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "class_id", "n_copies", "n_links")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item's text, with the item and the share of it that they hold."""
    return decontamination.contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def label_quality(labels: DataFrame) -> DataFrame:
    """(doc_id, weight): documents labelled good come before others twice as often, those labelled bad half as often."""
    return labels.where("quality IS NOT NULL").select("doc_id", F.when(F.col("quality") == 1, 2.0).otherwise(0.5).alias("weight"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"), quality=label_quality(table(spark, tables_dir, "labels")))


def toxicity_lexicon(spark: SparkSession, tables_dir: str) -> toxicity.Lexicon:
    """The lexicon that the labelled documents give, without the held-out fifth."""
    return toxicity.learn_lexicon(toxicity.training_rows(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_lexicon(spark, tables_dir), score_column="score")
    return scored.select("doc_id", toxicity.held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words every document keeps once passages that occur earlier are removed, and their hash."""
    return repeated_passages.remove_repeats(table(spark, tables_dir, "documents"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds credentials, keys or passwords."""
    docs = table(spark, tables_dir, "documents")
    return secrets.scan_secrets(docs, words=secrets.corpus_words(docs))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest inner product with each fiftieth vector."""
    vectors = nearest.quantized(table(spark, tables_dir, "embeddings"))
    return nearest.top_k(vectors, vectors.where("id % 50 = 0"), k=5)


#: Sections of the web that are known to be wanted or not.
URL_RULES = [
    url_filter.Rule("allow", "org"), url_filter.Rule("block", "example.org", "/es/"), url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"), url_filter.Rule("block", "com", "/de/"),
]


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by the trees that learn from the rules."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, tables_dir, "documents"))


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's words are from those of the other sources, and the terms that set it apart."""
    return divergence.source_divergence(table(spark, tables_dir, "documents"))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document loses because ten or more documents hold them, and the hash of what is left."""
    left = common_lines.drop_common_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
