"""Raw marketplace orders as fetched (nested items and payments) and shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.clock import iso_wall_clock
from parcelwise.functions.text import resolve_sku
from parcelwise.operators.latest import latest_per_key


def latest_fetch(marketplace_orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The most recent fetch of each marketplace order (fetches tied on time are copies).

    With ``columns`` only those (plus id and fetched_at) travel through the
    aggregate, so item and payment lists are not shuffled when they are not
    needed.
    """
    if columns:
        keep = ["id", *[c for c in columns if c not in ("id", "fetched_at")], "fetched_at"]
        marketplace_orders = marketplace_orders.select(*keep)
    return latest_per_key(marketplace_orders, ["id"], ["fetched_at"])


def order_headers(orders: DataFrame) -> DataFrame:
    """One flat row per fetched order."""
    return orders.select(
        F.col("id").alias("order_id"), "pack_id", F.col("seller.id").alias("seller_id"),
        F.col("seller.nickname").alias("seller_nickname"), F.col("status").alias("order_status"),
        F.col("shipping.id").alias("shipping_id"),
        F.coalesce(F.col("feedback.sale.fulfilled"), F.lit(False)).alias("fulfilled"),
        "date_created", iso_wall_clock("date_created").alias("created_local"), "fetched_at")


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per order item, position from 1 in list order; orders without items give no rows."""
    exploded = orders.select(F.col("id").alias("order_id"), F.posexplode("order_items").alias("pos", "it"))
    return exploded.select(
        "order_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("it.item.id").alias("listing_id"),
        resolve_sku(F.col("it.item.seller_sku"), F.col("it.item.seller_custom_field")).alias("sku"),
        F.col("it.item.title").alias("title"), F.col("it.quantity").alias("quantity"),
        F.col("it.unit_price").alias("unit_price"), F.col("it.item.logistic_type").alias("logistic_type"))


def order_payments(orders: DataFrame) -> DataFrame:
    """One row per payment, position from 1 in list order."""
    exploded = orders.select(F.col("id").alias("order_id"), F.posexplode("payments").alias("pos", "p"))
    return exploded.select("order_id", (F.col("pos") + 1).cast("int").alias("position"), "p.*")


LINE_COLUMNS = ["order_id", "position", "pack_id", "seller_id", "order_status", "shipping_id", "fulfilled",
                "created_local", "listing_id", "sku", "title", "quantity", "unit_price", "logistic_type"]


#: Columns of a fetched order that its lines carry along.
HEADER_SOURCES = ("pack_id", "seller", "status", "shipping", "feedback", "date_created")


def load_marketplace_orders(marketplace_orders: DataFrame) -> DataFrame:
    """Latest fetch of each order, flattened to one row per order line with its header fields."""
    return flatten_order_lines(latest_fetch(marketplace_orders, [*HEADER_SOURCES, "order_items"]))


def flatten_order_lines(latest: DataFrame, *extra: str) -> DataFrame:
    """One row per order line of already de-duplicated orders, with those header fields whose columns ``latest`` has, and ``extra``."""
    header = {"pack_id": F.col("pack_id"), "seller": F.col("seller.id").alias("seller_id"), "status": F.col("status").alias("order_status"),
              "shipping": F.col("shipping.id").alias("shipping_id"),
              "feedback": F.coalesce(F.col("feedback.sale.fulfilled"), F.lit(False)).alias("fulfilled"),
              "date_created": iso_wall_clock("date_created").alias("created_local")}
    carried = [c for source, c in header.items() if source in latest.columns]
    exploded = latest.select(F.struct(F.lit(0).alias("_"), *carried).alias("head"), F.col("id").alias("order_id"), *extra,
                             F.posexplode("order_items").alias("pos", "it"))
    names = [n for n in exploded.schema["head"].dataType.names if n != "_"]
    return exploded.select(
        "order_id", *extra, (F.col("pos") + 1).cast("int").alias("position"), *[F.col(f"head.{n}") for n in names],
        F.col("it.item.id").alias("listing_id"),
        resolve_sku(F.col("it.item.seller_sku"), F.col("it.item.seller_custom_field")).alias("sku"),
        F.col("it.item.title").alias("title"), F.col("it.quantity").alias("quantity"),
        F.col("it.unit_price").alias("unit_price"), F.col("it.item.logistic_type").alias("logistic_type"))


def write_marketplace_tables(marketplace_orders: DataFrame, out_dir: str) -> None:
    """Write the order, line and payment tables of the latest fetches."""
    base = out_dir.rstrip("/")
    latest = latest_fetch(marketplace_orders)
    order_headers(latest).write.mode("overwrite").parquet(f"{base}/mp_orders")
    load_marketplace_orders(marketplace_orders).write.mode("overwrite").parquet(f"{base}/mp_order_lines")
    order_payments(latest).write.mode("overwrite").parquet(f"{base}/mp_payments")


def shipment_members(shipments: DataFrame) -> DataFrame:
    """One row per shipment and distinct member order, with the shipment's member count."""
    members = shipments.select("shipping_id", F.array_compact(F.array_distinct("order_ids")).alias("ids"))
    return members.select("shipping_id", F.explode("ids").alias("order_id"),
                          F.size("ids").cast("int").alias("n_members"))
