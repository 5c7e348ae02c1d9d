"""Print side: stamped labels, print jobs, printed flags and outbound label pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise import config as C
from parcelwise.functions.labels import base64_line, stamp_label


def stamp_labels(archives: DataFrame, anchor: str = C.LABEL_ANCHOR) -> DataFrame:
    """Extracted labels with the order text stamped before each anchor, and their one-line base64."""
    lab = archives.where(F.col("label").isNotNull())
    stamped = stamp_label("label", F.col("shipping_id").cast("string"), anchor)
    return lab.select("response_id", "shipping_id", stamped.alias("stamped")).select(
        "response_id", "stamped", base64_line("stamped").alias("encoded"), "shipping_id")


def print_jobs(stamped: DataFrame, label_rules: DataFrame, station: str) -> DataFrame:
    """One raw-base64 print job per stamped label, sent to the station's printer (rules are a fixed small table)."""
    printer_id = (label_rules.where((F.col("kind") == "printer") & (F.col("station") == station))
                  .agg(F.min("ref_id")).scalar())
    return stamped.select("response_id", printer_id.alias("printer_id"),
                          F.concat(F.lit("Etiqueta "), F.col("shipping_id").cast("string")).alias("title"),
                          F.lit("raw_base64").alias("content_type"), F.col("encoded").alias("content"))


def cancellable_print_jobs(jobs: DataFrame, states: list[str] | None = None) -> DataFrame:
    """Queued jobs that may be cancelled: any non-empty state, or only ``states`` when given."""
    s = F.col("state")
    keep = s.isNotNull() & (s != "")
    if states:
        keep = keep & s.isin(*states)
    return jobs.where(keep)


# Outbound label layout: SKU i (from 0) is printed at y = first + step * i; the SKU box grows by one
# step for every SKU beyond the fifth.
SKU_FIRST_Y = 1080
SKU_STEP_Y = 35
BOX_BASE_HEIGHT = 270
BOX_FREE_SKUS = 5


def render_outbound_labels(orders: DataFrame, skus: DataFrame) -> DataFrame:
    """One ZPL page per parcel (guide) of each order, listing the order's SKUs.

    ``orders`` carries order_id, so_name, n_labels and label_date; ``skus`` has
    (order_id, position, sku). The barcode reads '<order number>-<page>/<n>'.
    """
    per = skus.where(F.col("sku").isNotNull()).groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "sku"))).alias("_s"))
    o = orders.join(per, "order_id", "left").withColumn("skus", F.coalesce(F.transform("_s", lambda x: x["sku"]),
                                                                           F.array().cast("array<string>")))
    n = F.greatest(F.col("n_labels"), F.lit(1))
    pages = o.select("*", F.explode(F.sequence(F.lit(1), n)).alias("page"))
    box = F.lit(BOX_BASE_HEIGHT) + F.lit(SKU_STEP_Y) * F.greatest(F.size("skus") - BOX_FREE_SKUS, F.lit(0))
    sku_lines = F.array_join(F.transform("skus", lambda s, i: F.format_string(
        "^FO60,%d^A0N,28,28^FD%s^FS", F.lit(SKU_FIRST_Y) + F.lit(SKU_STEP_Y) * i, s)), "")
    number = F.regexp_replace("so_name", "^SO", "")
    barcode = F.format_string("%s-%d/%d", number, F.col("page"), n)
    zpl = F.concat(F.lit("^XA"), F.format_string("^FO50,50^A0N,40,40^FD%s^FS", F.col("so_name")),
                   F.format_string("^FO50,100^A0N,30,30^FD%s^FS", F.col("label_date")),
                   F.format_string("^FO50,150^BCN,100,Y,N,N^FD%s^FS", barcode),
                   F.format_string("^FO40,1040^GB720,%d,3^FS", box), sku_lines, F.lit("^XZ"))
    return pages.select("order_id", "page", n.cast("int").alias("n_pages"), barcode.alias("barcode"),
                        F.size("skus").alias("n_skus"), box.cast("int").alias("box_height"), zpl.alias("zpl"))
