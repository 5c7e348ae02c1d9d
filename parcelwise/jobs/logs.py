"""Run-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.sources import run_logs as RL
from parcelwise.sources.tables import Tables


def scan_run_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed, _ = RL.scan_run_logs(Tables(spark, tables_dir).run_logs)
    return parsed


def write_run_logs(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write parsed lines and the rejected ones beside them."""
    parsed, rejects = RL.scan_run_logs(Tables(spark, tables_dir).run_logs)
    parsed.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/parsed")
    rejects.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/rejects")


def newest_first_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed, _ = RL.scan_run_logs(Tables(spark, tables_dir).run_logs)
    return RL.newest_first_log(parsed)
