"""What each open marketplace order waits for next, across marketplace, ERP, warehouse and printing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise import config as C
from parcelwise.functions.clock import local_day
from parcelwise.functions.common import not_true, ts_lit
from parcelwise.plans.decisions import marketplace_facts
from parcelwise.plans.warehouse import plan_pick_validation, resolve_picking
from parcelwise.sources.sales_orders import current_orders

MARKETPLACE_TEAM = "team_mercadolibre"
LEFT_THE_WAREHOUSE = ("shipped", "delivered")


def open_marketplace_orders(sales_orders: DataFrame, as_of: datetime, team: str = MARKETPLACE_TEAM) -> DataFrame:
    """Current orders of the marketplace's team that are confirmed, not delivered and placed by ``as_of``."""
    current = current_orders(sales_orders, ["so_name", "channel_ref", "team", "state", "label_printed", "date_order", "effective_date"])
    return current.where((F.lower(F.trim("team")) == team) & ~F.col("state").isin("cancel", "draft")
                         & F.col("effective_date").isNull() & (F.col("date_order") <= ts_lit(as_of)))


def order_progress(sales_orders: DataFrame, marketplace_orders: DataFrame, shipments: DataFrame, pickings: DataFrame,
                   as_of: datetime) -> DataFrame:
    """The first open step of each order: ``stop`` it, as the marketplace cancelled it; ``closing``, as it has left;
    ``transfer``, ``label``, ``picking`` or ``printing``; else the ``carrier``. ``days`` counts local calendar days."""
    orders = open_marketplace_orders(sales_orders, as_of)
    facts = marketplace_facts(marketplace_orders, shipments).select("mp_ref", "mp_status", "shipment_status")
    transfers = resolve_picking(orders, pickings).select("order_id", F.col("class").alias("transfer"))
    unpicked = plan_pick_validation(pickings).where("step = 1").select("origin")
    known = (orders.join(facts, F.col("channel_ref") == F.col("mp_ref"), "left").join(transfers, "order_id")
             .join(unpicked, F.col("so_name") == F.col("origin"), "left"))
    waits_for = (F.when(F.col("mp_status") == "cancelled", "stop")
                 .when(F.col("shipment_status").isin(*LEFT_THE_WAREHOUSE), "closing")
                 .when(F.col("transfer") == "missing", "transfer")
                 .when(F.col("transfer") == "no_attachments", "label")
                 .when(F.col("origin").isNotNull(), "picking")
                 .when(not_true("label_printed"), "printing").otherwise("carrier"))
    return known.select("order_id", "so_name", waits_for.alias("waits_for"),
                        F.date_diff(local_day(ts_lit(as_of), C.LOCAL_OFFSET_HOURS), local_day("date_order")).alias("days"))
