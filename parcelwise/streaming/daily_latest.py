"""Newest panel status of each transaction in each local business day, kept current as snapshots stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from parcelwise import config as C
from parcelwise.functions.clock import local_day
from parcelwise.operators.changes import ChangeTable
from parcelwise.operators.latest import latest_per_key
from parcelwise.sources.tables import STATUS_SNAPSHOTS
from parcelwise.streaming.common import run_available

_SEEN = [STATUS_SNAPSHOTS[c] for c in ("snapshot_id", "status_name", "card_name", "inserted_at")]
DAILY = StructType([STATUS_SNAPSHOTS["txn_id"], StructField("local_day", DateType()), *_SEEN])
COLUMNS = DAILY.names


def daily_rows(snapshots: DataFrame, offset_hours: int = C.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Snapshots keyed by trimmed transaction and local day."""
    return snapshots.select(F.trim("txn_id").alias("txn_id"), local_day("inserted_at", offset_hours).alias("local_day"),
                            "snapshot_id", "status_name", "card_name", "inserted_at")


def daily_latest(snapshots: DataFrame) -> DataFrame:
    """Batch form: newest snapshot (time, then id) per (transaction, local day), any status."""
    return latest_per_key(daily_rows(snapshots), ["txn_id", "local_day"], ["inserted_at", "snapshot_id"]).select(*COLUMNS)


def start_daily_latest(stream: DataFrame, out_path: str, checkpoint: str, watermark: str = "2 days",
                       offset_hours: int = C.LOCAL_OFFSET_HOURS):
    """Stream form: the newest snapshot of each transaction and day is window state, and each arrival adds those it
    changed to the table of changes in ``out_path``.

    A day's state is kept until ``watermark`` after its end, so rows up to that late count. Restart resumes from
    ``checkpoint``.
    """
    row = F.struct("snapshot_id", "status_name", "card_name", "inserted_at")
    newest = stream.withWatermark("inserted_at", watermark).groupBy(
        F.trim("txn_id").alias("txn_id"), F.window("inserted_at", "1 day", "1 day", f"{-offset_hours % 24} hours").alias("day")).agg(
        F.max_by(row, F.struct("inserted_at", "snapshot_id")).alias("newest"))
    rows = newest.select("txn_id", local_day("day.start", offset_hours).alias("local_day"), "newest.*")

    def add(batch: DataFrame, batch_id: int) -> None:
        daily_table(batch.sparkSession, out_path).append(batch, batch_id)

    return rows.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", checkpoint)


def daily_table(spark: SparkSession, path: str) -> ChangeTable:
    return ChangeTable(spark, path, DAILY, ["txn_id", "local_day"])


def run_daily_latest(spark: SparkSession, stream: DataFrame, state_dir: str) -> DataFrame:
    out = f"{state_dir}/daily_latest"
    run_available(start_daily_latest(stream, out, f"{state_dir}/checkpoint"))
    return daily_table(spark, out).newest()
