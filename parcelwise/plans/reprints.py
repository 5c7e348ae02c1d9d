"""Labels that count as printed though no printer put them out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.sources.sales_orders import current_orders


def _number(so_name: str) -> Column:
    """An order's name as stations scan it: any case, with or without the leading 'SO'."""
    return F.regexp_replace(F.upper(F.trim(so_name)), "^SO", "")


def reprint_list(sales_orders: DataFrame, print_requests: DataFrame, label_rules: DataFrame) -> DataFrame:
    """Orders marked as printed none of whose print jobs is done, with their newest job and where to print again.

    The ERP marks a label once the print service accepts its job, which may fail afterwards. The station is that of the
    order's newest request, whether or not it led to a job, and the printer is the one that the station has now.
    """
    orders = current_orders(sales_orders, ["so_name", "label_printed"]).where("label_printed").select("order_id", "so_name")
    jobs = print_requests.where("job_id IS NOT NULL").groupBy(F.trim("title").alias("so_name")).agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if(F.col("state") == "done").alias("done"),
        F.max_by(F.struct("job_id", "state"), F.struct("created_at", "request_id")).alias("last")).where("done = 0")
    asked = print_requests.groupBy(_number("so_name").alias("number")).agg(
        F.max_by("station", F.struct("requested_at", "request_id")).alias("station"))
    printers = label_rules.where("kind = 'printer'").groupBy("station").agg(F.min_by("ref_id", "rule_id").alias("printer_id"))
    failed = orders.join(jobs, "so_name").join(asked, _number("so_name") == F.col("number"), "left")
    return failed.join(printers, "station", "left").select(
        "order_id", "so_name", "jobs", "last.job_id", F.nullif("last.state", F.lit("")).alias("state"), "station", "printer_id")
