"""Import jobs: marketplace notifications to sales orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.plans import imports as I
from parcelwise.sources import marketplace as M
from parcelwise.sources.tables import Tables


def pending_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.pending_notifications(Tables(spark, tables_dir).notifications).select(
        "notification_id", "request_id", "position", "seller_id", "cart_id", "order_id")


def consecutive_cart_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.consecutive_cart_runs(Tables(spark, tables_dir).notifications)


def _members(t: Tables) -> DataFrame:
    return I.expand_packs(t.notifications, t.marketplace_orders, t.shipments)


def expand_packs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _members(Tables(spark, tables_dir))


def group_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.group_carts(_members(Tables(spark, tables_dir)))


def chunk_carts(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    return I.chunk_carts(_members(Tables(spark, tables_dir)), size)


def _resolved(t: Tables, *header: str, facts: tuple[str, ...] = ()) -> DataFrame:
    """Catalogue-matched order lines with only those columns of the order and of the product that a job uses."""
    return I.resolve_products(M.flatten_order_lines(M.latest_fetch(t.marketplace_orders, [*header, "order_items"])), t.products, facts)


def resolve_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _resolved(Tables(spark, tables_dir), facts=("p_list_price",))
    return r.select("order_id", "position", "sku", "product_id", F.col("p_list_price").alias("list_price"), "matched")


def expand_kits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.expand_kits(_resolved(t, facts=("p_components",)), t.products).select(
        "order_id", "position", "component", "product_id", "name", "quantity", "list_price")


def union_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    r = _resolved(t, facts=("p_list_price", "p_components"))
    return I.union_order_lines(r, I.expand_kits(r, t.products))


def net_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.net_stock(Tables(spark, tables_dir).products)


def _flags(t: Tables) -> DataFrame:
    return I.line_flags(_resolved(t, "shipping", facts=("p_net_stock",)), t.shipments)


def flag_auto_confirm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flags(Tables(spark, tables_dir)).select("order_id", "position", "ok")


def rollup_line_flags(spark: SparkSession, tables_dir: str, policy: str = "all") -> DataFrame:
    return I.rollup_line_flags(_flags(Tables(spark, tables_dir)), policy)


def assign_state_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.assign_state_warehouse(I.rollup_line_flags(_flags(Tables(spark, tables_dir))))


def summarize_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.summarize_payments(M.latest_fetch(Tables(spark, tables_dir).marketplace_orders, ["pack_id", "payments"]))


def map_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.payment_methods(M.latest_fetch(Tables(spark, tables_dir).marketplace_orders, ["payments"]))


def running_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.running_reservations(M.latest_fetch(t.marketplace_orders, ["order_items", "date_created"]), t.products)


def kit_price_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    r = _resolved(t, facts=("p_components",))
    return I.kit_price_gap(r, I.expand_kits(r, t.products))


def net_price_and_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.net_price_and_gap(_resolved(Tables(spark, tables_dir), facts=("p_list_price",)))


def format_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parcelwise.functions.text import format_tracking as ft
    return Tables(spark, tables_dir).shipments.select("shipping_id", ft("tracking_method", "tracking_number").alias("tracking"))


def resolve_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = M.order_lines(Tables(spark, tables_dir).marketplace_orders)
    return lines.select("order_id", "position", "sku")


def parse_marketplace_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parcelwise.functions.clock import iso_wall_clock
    mo = Tables(spark, tables_dir).marketplace_orders
    return mo.select(F.col("id").alias("order_id"), "date_created", iso_wall_clock("date_created").alias("created_local"))


def load_marketplace_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.load_marketplace_orders(Tables(spark, tables_dir).marketplace_orders)


def shipment_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.shipment_members(Tables(spark, tables_dir).shipments)


def _upserts(t: Tables) -> DataFrame:
    return I.upsert_sales_orders(M.latest_fetch(t.marketplace_orders, ["shipping"]), t.shipments, t.sales_orders)


def upsert_sales_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upserts(Tables(spark, tables_dir)).select("mp_order_id", "order_id", "action", "new_tracking")


def propagate_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.propagate_tracking(_upserts(t), t.pickings)


def find_by_member_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.find_by_member_order(t.marketplace_orders, t.sales_orders)


def build_order_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.build_order_notes(Tables(spark, tables_dir).sales_orders)


def ack_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.ack_notifications(t.notifications, M.latest_fetch(t.marketplace_orders, ["status", "shipping"]), t.shipments)


def write_acknowledged(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the notification queue with the results of processing: status and tracking of every order found."""
    results = ack_notifications(spark, tables_dir)
    queue = Tables(spark, tables_dir).notifications.drop("status_order")
    queue.join(results, "notification_id").write.mode("overwrite").parquet(out_dir)


def enrich_marketplace_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parcelwise.plans.decisions import marketplace_facts
    from parcelwise.sources.sales_orders import current_orders
    t = Tables(spark, tables_dir)
    cur = current_orders(t.sales_orders, ["channel_ref"])
    mp = marketplace_facts(t.marketplace_orders, t.shipments)
    j = cur.join(mp, cur["channel_ref"] == mp["mp_ref"], "left")
    return j.select("order_id", "mp_status", F.coalesce("fulfilled", F.lit(False)).alias("fulfilled"), "shipping_id",
                    "shipment_status", F.coalesce("tracking_number", F.lit("")).alias("tracking"))


def _import(t: Tables):
    from parcelwise.plans.assembly import import_orders as imp
    return imp(t.notifications, t.marketplace_orders, t.shipments, t.products, t.sales_orders)


def import_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales order that the pending queue names, with what the import does: created, tracking_updated, unchanged or
    rejected with a reason."""
    return _import(Tables(spark, tables_dir))["outcomes"]


def assemble_sales_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24-field sales order with nested lines, one per cart chunk."""
    from parcelwise.plans.assembly import assemble_sales_orders as assemble
    t = Tables(spark, tables_dir)
    return assemble(t.notifications, t.marketplace_orders, t.shipments, t.products)


def write_import(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write new orders, rejects, updates of known orders, reservations, reserved stock and notes of one run.

    ``unreadable`` holds the pending notifications that name no order.
    """
    from parcelwise.session import staged_run
    with staged_run(spark):
        out = _import(Tables(spark, tables_dir))
        base = out_dir.rstrip("/")
        for name in ("orders", "rejects", "updates", "reservations", "reserves", "notes", "unreadable"):
            out[name].write.mode("overwrite").parquet(f"{base}/{name}")


def extract_line_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes in brackets at the start of the sales-order line names built by the import."""
    from parcelwise.plans.assembly import extract_line_skus as els
    return els(_import(Tables(spark, tables_dir))["lines"])


def first_match_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each marketplace reference, the first current sales order (smallest id) that carries it."""
    return I.existing_by_reference(Tables(spark, tables_dir).sales_orders).select(
        "channel_ref", "order_id", "so_name", "state")
