"""Run logs: pipe-delimited text lines 'time|logger|level|message'."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.clock import parse_clock

# Clock formats found in the logs: ISO-like, and day-before-month with a 12-hour clock.
LOG_CLOCKS = ("yyyy-MM-dd HH:mm:ss", "yyyy-dd-MM hh:mm:ss a")


def split_log_lines(lines: DataFrame) -> DataFrame:
    """All lines with their parts; ``parsed`` is false for lines with fewer than three pipes."""
    parts = F.split(F.col("line"), r"\|", 4)
    return lines.select("line_id", "file_name", "line", parts.alias("_p")).withColumn(
        "parsed", F.coalesce(F.size("_p") >= 4, F.lit(False)))


def scan_run_logs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns ``(parsed, rejects)``; the message keeps any further pipes, ``ok`` marks a readable clock."""
    s = split_log_lines(lines)
    parsed = s.where("parsed").select(
        "line_id", "file_name", parse_clock(F.col("_p")[0], LOG_CLOCKS).alias("ts"),
        F.trim(F.col("_p")[1]).alias("logger"), F.trim(F.col("_p")[2]).alias("level"),
        F.col("_p")[3].alias("message"))
    parsed = parsed.withColumn("ok", F.col("ts").isNotNull())
    rejects = s.where(~F.col("parsed")).select("line_id", "file_name", "line",
                                               F.lit("fewer_than_four_parts").alias("reason"))
    return parsed, rejects


# Lines of one run file are ranked in blocks of 2**16 consecutive line ids.
LINE_BLOCK_BITS = 16


def newest_first_log(parsed: DataFrame) -> DataFrame:
    """Rank lines with the latest run (file) first and each run's lines newest first.

    The rank is global, yet no task sees more than one block of one file:
    blocks of (file, line-id range) are counted, the counts of all earlier
    blocks are added up over one row per block, and each block ranks its own
    lines.
    """
    from parcelwise.operators.prefix import row_number
    ordered = parsed.select("line_id", "file_name")
    block = F.struct("file_name", F.shiftright("line_id", LINE_BLOCK_BITS))
    ranked = row_number(ordered, [], [F.desc("file_name"), F.desc("line_id")], block, "rank", block_desc=True)
    return ranked.select("line_id", "file_name", F.col("rank").cast("long").alias("rank"))
