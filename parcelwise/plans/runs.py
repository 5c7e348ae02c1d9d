"""Label runs in a row: each starts from the ledger and the mark that the last finished run left.

A folder of runs holds ``runs/batch=N`` with the tables of run N, the ledger as a table of changes, and ``done/batch=N``
once all are complete. A run that broke off has no entry in ``done``; the next one with its number replaces its tables
and its changes. After the first run, which copies the landed ledger, a run writes only the entries that it changes.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.config import LOOKBACK_DAYS
from parcelwise.functions.common import ts_lit
from parcelwise.operators.changes import ChangeTable
from parcelwise.plans.cycle import reconcile_cycle, write_cycle
from parcelwise.plans.dispatch import dispatch_stages
from parcelwise.plans.ledger import advance_checkpoint
from parcelwise.session import path_exists, staged_run
from parcelwise.sources.tables import LEDGER, Tables


def last_run(spark: SparkSession, runs_dir: str) -> int | None:
    """Number of the newest finished run, or None before the first."""
    if not path_exists(spark, f"{runs_dir}/done"):
        return None
    return spark.read.schema("batch_id long").parquet(f"{runs_dir}/done").agg(F.max("batch_id")).first()[0]


def ledger_table(spark: SparkSession, runs_dir: str) -> ChangeTable:
    return ChangeTable(spark, f"{runs_dir}/ledger", LEDGER, ["id"])


def run_ledger(spark: SparkSession, runs_dir: str, run: int) -> DataFrame:
    """The ledger as run ``run`` left it."""
    return ledger_table(spark, runs_dir).newest(run)


def run_mark(spark: SparkSession, runs_dir: str, run: int) -> datetime | None:
    """Newest change (UTC) among the orders that the runs so far matched."""
    saved = spark.read.parquet(f"{runs_dir}/runs/batch={run}/checkpoint").select(F.unix_micros("latest_date")).first()[0]
    return None if saved is None else datetime(1970, 1, 1) + timedelta(microseconds=saved)


def write_next_run(tables: Tables, orders: DataFrame, runs_dir: str, run: int, as_of: datetime, since: datetime,
                   mark: datetime | None = None, lookback_days: int = LOOKBACK_DAYS, only: DataFrame | None = None) -> None:
    """Run one label cycle as number ``run`` and write its tables.

    After a finished run, its ledger and mark are taken up and orders changed since that mark minus
    ``lookback_days`` are considered. The first run reads the landed ledger and starts at ``since``. ``only`` limits a later run
    to some orders.
    """
    spark, ledger, last = tables.spark, tables.ledger, last_run(tables.spark, runs_dir)
    if last is not None:
        ledger, mark = run_ledger(spark, runs_dir, last), run_mark(spark, runs_dir, last)
        since = since if mark is None else mark - timedelta(days=lookback_days)
    with staged_run(spark):
        out = reconcile_cycle(orders, tables.status_snapshots, ledger, tables.pickings, tables.attachments, tables.label_responses,
                              tables.shipments, tables.marketplace_orders, as_of, since, mark, only=None if last is None else only)
        table = ledger_table(spark, runs_dir)
        table.append(out["ledger_changes"], run)
        if last is None:
            table.write_base(out["ledger"], run)
        else:
            table.compact(run)
        write_cycle(out, f"{runs_dir}/runs/batch={run}", ledger=False)
    spark.range(1).select(F.lit(run).cast("long").alias("batch_id")).write.mode("overwrite").parquet(f"{runs_dir}/done/batch={run}")


# ---------------------------------------------------------------- listing runs


def run_listing(tables: Tables, runs_dir: str, run: int, as_of: datetime, first_mark: datetime,
                lookback_days: int = LOOKBACK_DAYS) -> None:
    """List the orders that run ``run`` acts on, from what was known at ``as_of``, and keep its ledger entries and mark.

    The run goes on from the mark that run ``run - 1`` left, and from the landed ledger with the entries of all earlier
    runs; run 0 starts at ``first_mark``. Entries are written before the mark, and a run with a mark is finished:
    repeating it does nothing, while one that broke off is done anew.
    """
    spark = tables.spark
    if path_exists(spark, f"{runs_dir}/marks/run={run}/_SUCCESS"):
        return
    mark, ledger = first_mark, tables.ledger
    if run > 0:
        micros = spark.read.parquet(f"{runs_dir}/marks/run={run - 1}").select(F.unix_micros("latest_date")).first()[0]
        mark = datetime(1970, 1, 1) + timedelta(microseconds=micros)
        entries = spark.read.schema(ENTRIES).parquet(f"{runs_dir}/entries").where(F.col("run") < run)
        ledger = ledger.select("order_id", "marketplace_reference").unionByName(entries.select("order_id", "marketplace_reference"))
    since = mark - timedelta(days=lookback_days)
    stages = dispatch_stages(tables.sales_orders.where(F.col("write_date") <= ts_lit(as_of)),
                             tables.status_snapshots.where(F.col("inserted_at") <= ts_lit(as_of)), ledger, as_of, since)
    stages["worklist"].select(
        ts_lit(as_of).alias("run_at"), ts_lit(since).alias("since"), "order_id", "due",
        F.coalesce("channel_ref", "pack_id").alias("marketplace_reference")).write.mode("overwrite").parquet(f"{runs_dir}/entries/run={run}")
    advance_checkpoint(mark, stages["matched"]).write.mode("overwrite").parquet(f"{runs_dir}/marks/run={run}")


ENTRIES = "run_at timestamp, since timestamp, order_id long, due boolean, marketplace_reference string, run int"


def listed_orders(spark: SparkSession, runs_dir: str) -> DataFrame:
    """Every order that the runs in ``runs_dir`` listed, with the run's time and the time it looked back to."""
    return spark.read.schema(ENTRIES).parquet(f"{runs_dir}/entries").select("run_at", "since", "order_id", "due")
