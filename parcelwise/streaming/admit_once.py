"""Admit each order once from the stream of order versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.config import LEDGER_SENTINELS
from parcelwise.functions.common import bucket_of, null_if_sentinel
from parcelwise.operators.latest import first_per_key
from parcelwise.session import durable, staged_run
from parcelwise.streaming.common import read_state, run_available

COLUMNS = ["order_id", "so_name", "channel_ref", "write_date"]
BUCKETS = 64


def ledger_refs(ledger: DataFrame) -> DataFrame:
    r = null_if_sentinel("marketplace_reference", LEDGER_SENTINELS)
    return ledger.select(r.alias("ref")).where(F.col("ref").isNotNull()).distinct()


def admit_batch(batch: DataFrame, admitted: DataFrame | None, ledger: DataFrame) -> DataFrame:
    """Orders of a batch not admitted before and unknown to the ledger, each with its earliest version."""
    first = first_per_key(batch.select(*COLUMNS), ["order_id"], ["write_date"])
    # The admitted table and the ledger grow without end; each is first cut down to the keys of this batch
    # (a semi-join whose small batch side Spark can broadcast), so no batch shuffles the whole history.
    if admitted is not None:
        seen = admitted.select("order_id").join(first.select("order_id"), "order_id", "left_semi")
        first = first.join(seen, "order_id", "left_anti")
    batch_refs = first.select(F.col("channel_ref").alias("ref")).where(F.col("ref").isNotNull())
    logged = ledger_refs(ledger).join(batch_refs, "ref", "left_semi")
    return first.join(logged, first["channel_ref"] == logged["ref"], "left_anti")


def admit_once(sales_orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Batch form over all versions at once."""
    return admit_batch(sales_orders, None, ledger)


def start_admit_once(stream: DataFrame, ledger: DataFrame, out_path: str, checkpoint: str):
    """Stream form: admitted orders are appended to ``out_path``, bucketed by order id.

    Each batch is anti-joined with the admitted table (its keys are the state
    and survive restarts) and with the ledger's references. A replayed batch
    finds its orders already admitted and appends nothing.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        admitted = read_state(spark, out_path, batch.select(*COLUMNS).schema)
        with staged_run(spark):
            new = durable(admit_batch(batch, admitted, ledger).withColumn("bucket", bucket_of("order_id", BUCKETS)))
            new.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(out_path)

    return stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)


def run_admit_once(spark: SparkSession, stream: DataFrame, ledger: DataFrame, state_dir: str) -> DataFrame:
    out = f"{state_dir}/admitted"
    run_available(start_admit_once(stream, ledger, out, f"{state_dir}/checkpoint"))
    return read_state(spark, out, stream.select(*COLUMNS).schema)
