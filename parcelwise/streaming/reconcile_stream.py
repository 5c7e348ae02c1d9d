"""The reconcile cycle driven by arriving order versions and panel snapshots, one cycle per micro-batch.

Every micro-batch adds the new versions to the current-order table and follows
them and the new snapshots to the orders that they touch. The cycle then runs
for those orders against the ledger left by the previous batch, writes the
entries that it changes and its outputs under the batch's id, and only then a
completion marker. A batch replayed after a failure rewrites its own folders; a
batch with a marker is skipped, so each batch takes effect once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.operators.changes import ChangeTable
from parcelwise.operators.latest import latest_per_key
from parcelwise.plans.runs import last_run, ledger_table, run_ledger, write_next_run
from parcelwise.session import durable, staged_run
from parcelwise.sources.tables import SALES_ORDERS, Tables
from parcelwise.streaming.common import run_available

def order_table(spark: SparkSession, path: str) -> ChangeTable:
    return ChangeTable(spark, path, SALES_ORDERS, ["order_id"], ["write_date"])


def touched_orders(versions: DataFrame, transactions: DataFrame, orders: DataFrame, ledger: DataFrame,
                   entries: DataFrame) -> DataFrame:
    """(order_id) of all orders whose outcome an arrival can change.

    These are the orders with new ``versions``; those that the panel's new snapshots (``txn_id``) name by order or cart
    id, either as the ERP has them now or as the ledger logged them; and those whose ledger ``entries`` the last cycle
    changed, since the next one may take them further (an entry that it deferred is refreshed, for example).
    """
    named = transactions.select(F.trim("txn_id").alias("_txn")).distinct()
    listed = orders.select("order_id", "channel_ref", "pack_id").unionByName(
        ledger.select("order_id", F.col("marketplace_reference").alias("channel_ref"), "pack_id"))
    keys = listed.select("order_id", F.explode(F.array("channel_ref", "pack_id")).alias("_txn")).where(F.col("_txn").isNotNull())
    return versions.select("order_id").unionByName(entries.select("order_id")).unionByName(keys.join(named, "_txn", "left_semi").select("order_id")).distinct()


def latest_ledger(spark: SparkSession, state_dir: str, initial: DataFrame) -> DataFrame:
    """The ledger written by the newest completed batch, else the landed ledger."""
    last = last_run(spark, state_dir)
    return initial if last is None else run_ledger(spark, state_dir, last)


def start_stream_reconcile(stream: DataFrame, tables: Tables, state_dir: str, as_of: datetime, since: datetime,
                           old_mark: datetime | None, snapshots: DataFrame | None = None, touched_only: bool = True):
    """``stream`` brings order versions. New rows of the stream ``snapshots`` start a cycle too; it reads them from ``tables``.

    ``since`` and ``old_mark`` hold for the first batch; each later one starts from the mark before it.
    The first batch looks at all orders, and so do later ones without ``touched_only``; that also takes up changes in
    the other tables.
    """
    spark = tables.spark
    arrivals = stream.select(F.struct(*SALES_ORDERS.names).alias("version"), F.lit(None).cast("string").alias("txn_id"))
    if snapshots is not None:
        arrivals = arrivals.unionByName(snapshots.select(F.lit(None).cast(SALES_ORDERS).alias("version"), "txn_id"))

    def step(batch: DataFrame, batch_id: int) -> None:
        last = last_run(spark, state_dir)
        if last is not None and last >= batch_id:
            return
        with staged_run(spark):
            versions = latest_per_key(batch.where(F.col("version").isNotNull()).select("version.*"), ["order_id"], ["write_date"])
            table = order_table(spark, f"{state_dir}/orders")
            table.append(versions, batch_id)
            table.compact(batch_id)
            orders, only = table.newest(), None
            if touched_only and last is not None:
                ledger = ledger_table(spark, state_dir)
                only = durable(touched_orders(versions, batch.where(F.col("txn_id").isNotNull()), orders, ledger.newest(last), ledger.changed(last)))
            write_next_run(tables, orders, state_dir, batch_id, as_of, since, old_mark, only=only)

    return arrivals.writeStream.foreachBatch(step).option("checkpointLocation", f"{state_dir}/checkpoint")


def run_stream_reconcile(tables: Tables, stream: DataFrame, state_dir: str, as_of: datetime, since: datetime,
                         old_mark: datetime | None, snapshots: DataFrame | None = None, touched_only: bool = True) -> DataFrame:
    run_available(start_stream_reconcile(stream, tables, state_dir, as_of, since, old_mark, snapshots, touched_only))
    return latest_ledger(tables.spark, state_dir, tables.ledger)
