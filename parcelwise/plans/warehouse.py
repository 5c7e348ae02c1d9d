"""Warehouse side: pickings, attachments, label files and validation steps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise import config as C
from parcelwise.functions.clock import whole_days_between
from parcelwise.functions.common import bucket_of, ts_lit
from parcelwise.functions.labels import base64_line
from parcelwise.operators.latest import first_per_key

PICK_STATES = ("assigned", "confirmed", "done")


def resolve_picking(current: DataFrame, pickings: DataFrame, pattern: str = "OUT",
                    states: tuple[str, ...] = PICK_STATES) -> DataFrame:
    """Each order's first qualifying picking (smallest id) and its class.

    Qualifying: origin equal to the order name, name containing ``pattern``,
    state among ``states``. Class: missing, done, has_attachments, no_attachments.
    """
    cand = pickings.where(F.col("name").contains(pattern) & F.col("state").isin(*states)).select(
        "picking_id", "origin", F.col("state").alias("picking_state"), "attachment_count")
    first = first_per_key(cand, ["origin"], ["picking_id"])
    j = current.select("order_id", "so_name").join(first, F.col("so_name") == first["origin"], "left")
    cls = (F.when(F.col("picking_id").isNull(), "missing").when(F.col("picking_state") == "done", "done")
           .when(F.col("attachment_count") > 0, "has_attachments").otherwise("no_attachments"))
    return j.select("order_id", "so_name", "picking_id", "picking_state", "attachment_count", cls.alias("class"))


def count_attachments(order_ids: DataFrame, attachments: DataFrame, owner_type: str = "sale.order") -> DataFrame:
    """Attachments owned by each order, zero included (any name)."""
    n = (attachments.where(F.col("owner_type") == owner_type).groupBy("owner_id").agg(F.count(F.lit(1)).alias("n")))
    j = order_ids.join(n, order_ids["order_id"] == n["owner_id"], "left")
    return j.select("order_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def purge_placeholders(attachments: DataFrame, owners: DataFrame, keyword: str = "empty",
                       owner_type: str = "stock.picking") -> DataFrame:
    """Placeholder attachments of the given owners: names containing the keyword in any case; NULL names stay."""
    o = owners.select(F.col("picking_id").alias("_owner")).where(F.col("_owner").isNotNull()).distinct()
    a = attachments.where((F.col("owner_type") == owner_type)
                          & F.coalesce(F.lower("name").contains(keyword), F.lit(False)))
    return a.join(o, a["owner_id"] == o["_owner"], "left_semi").select("id", "owner_id", "name")


def build_attachments(obtained: DataFrame, resolved: DataFrame) -> DataFrame:
    """One base64 label file per obtained label, named after the order, owned by its outbound picking."""
    r = resolved.where(F.col("class") != "missing").select(F.col("order_id").alias("_oid"), "picking_id",
                                                           F.col("so_name").alias("_so"))
    j = obtained.join(r, obtained["order_id"] == r["_oid"], "inner")
    return j.select(F.col("id").alias("ledger_id"), F.lit("stock.picking").alias("owner_type"),
                    F.col("picking_id").alias("owner_id"), F.concat(F.col("_so"), F.lit(".txt")).alias("name"),
                    base64_line("zpl").alias("content"))


def expire_labels(files: DataFrame, as_of: datetime, min_age_days: int = C.LABEL_RETENTION_DAYS) -> DataFrame:
    """Age in whole days and whether a stored label is old enough to expire; nothing is deleted."""
    age = whole_days_between(ts_lit(as_of), "created_at")
    return files.select("id", age.alias("age_days"), (age >= min_age_days).alias("expired"))


def plan_pick_validation(pickings: DataFrame) -> DataFrame:
    """Validation steps still to run per origin: none, VALPICK, or PICK then VALPICK."""
    p = pickings.where(F.col("origin").isNotNull())
    kind = F.when(F.col("name").contains("/VALPICK/"), "VALPICK").when(F.col("name").contains("/PICK/"), "PICK")
    k = p.withColumn("kind", kind).where(F.col("kind").isNotNull())
    firsts = first_per_key(k.select("origin", "kind", "picking_id", "state"), ["origin", "kind"], ["picking_id"])
    per = firsts.groupBy("origin").agg(
        F.max(F.when(F.col("kind") == "PICK", F.struct("picking_id", "state"))).alias("pick"),
        F.max(F.when(F.col("kind") == "VALPICK", F.struct("picking_id", "state"))).alias("valpick"))
    todo = per.where(F.col("valpick").isNotNull() & (F.col("valpick.state") != "done"))
    pick_open = F.col("pick").isNotNull() & ~F.col("pick.state").isin("done", "cancel")
    steps = F.when(pick_open, F.array(
        F.struct(F.lit(1).alias("step"), F.lit("PICK").alias("kind"), F.col("pick.picking_id").alias("picking_id")),
        F.struct(F.lit(2).alias("step"), F.lit("VALPICK").alias("kind"), F.col("valpick.picking_id").alias("picking_id")),
    )).otherwise(F.array(
        F.struct(F.lit(1).alias("step"), F.lit("VALPICK").alias("kind"), F.col("valpick.picking_id").alias("picking_id"))))
    return todo.select("origin", F.explode(steps).alias("s")).select("origin", F.col("s.step").cast("int").alias("step"),
                                                                     "s.kind", "s.picking_id")


def write_attachments(files: DataFrame, out_dir: str, buckets: int = 64) -> None:
    """Write attachments partitioned by owner: all files of an owner lie in one of ``buckets`` folders."""
    (files.withColumn("owner_bucket", bucket_of("owner_id", buckets)).hint("rebalance", "owner_bucket")
     .write.mode("overwrite").partitionBy("owner_bucket").parquet(out_dir))
