"""Orders to reconsider: newest version of each order changed since the mark minus a lookback."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwise.config import LOOKBACK_DAYS
from parcelwise.functions.common import ts_lit
from parcelwise.operators.changes import ChangeTable
from parcelwise.operators.latest import latest_per_key
from parcelwise.sources.tables import SALES_ORDERS
from parcelwise.streaming.common import run_available

COLUMNS = ["order_id", "so_name", "state", "tracking_ref", "write_date"]
VERSION = StructType([SALES_ORDERS[c] for c in COLUMNS])


def lookback_bound(mark: datetime | None, lookback_days: int = LOOKBACK_DAYS,
                   start: datetime = datetime(2024, 3, 1)) -> datetime:
    return (mark - timedelta(days=lookback_days)) if mark is not None else start


def order_table(spark: SparkSession, path: str) -> ChangeTable:
    """The newest version of each order, kept as changes."""
    return ChangeTable(spark, path, VERSION, ["order_id"], ["write_date"])


def start_incremental(stream: DataFrame, mark: datetime | None, out_path: str, checkpoint: str,
                      lookback_days: int = LOOKBACK_DAYS):
    """Stream form: each arrival adds its newest version per order (by write date) to a table of changes.

    Versions older than the bound are filtered at the source.
    """
    bound = ts_lit(lookback_bound(mark, lookback_days))
    rows = stream.select(*COLUMNS).where(F.col("write_date") >= bound)

    def add(batch: DataFrame, batch_id: int) -> None:
        table = order_table(batch.sparkSession, out_path)
        table.append(latest_per_key(batch, ["order_id"], ["write_date"]), batch_id)
        table.compact(batch_id)

    return rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)


def run_incremental(spark: SparkSession, stream: DataFrame, mark: datetime | None, state_dir: str) -> DataFrame:
    out = f"{state_dir}/orders"
    run_available(start_incremental(stream, mark, out, f"{state_dir}/checkpoint"))
    return order_table(spark, out).newest()
