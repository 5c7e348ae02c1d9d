"""Reports for the people who run dispatch: panel history, missed shipments and the purchase list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelwise import config as C
from parcelwise.functions.clock import local_day_bounds
from parcelwise.functions.common import null_if_sentinel, trim_space
from parcelwise.operators import prefix
from parcelwise.plans import imports as I
from parcelwise.sources.marketplace import flatten_order_lines, latest_fetch
from parcelwise.sources.sales_orders import current_orders


def status_periods(snapshots: DataFrame) -> DataFrame:
    """One row per unbroken run of snapshots in which a transaction shows the same status.

    Of several snapshots at one instant the greatest id counts. A period ends where the transaction's next one
    starts. Runs are found day by day, so a transaction with a large share of all snapshots is not one task; what one
    day hands on to the next goes through one row per day.
    """
    trimmed = snapshots.select(trim_space("txn_id").alias("txn_id"), "inserted_at", "snapshot_id",
                               trim_space("status_name").alias("status_name"))
    # keys without nulls, so that all steps within a day find the rows where the first shuffle puts them
    keys = ["txn", "no_txn"]
    by_day = trimmed.withColumns({
        "txn": F.coalesce("txn_id", F.lit("")), "no_txn": F.isnull("txn_id"),
        "day": F.coalesce(F.unix_date(F.to_date("inserted_at")), F.lit(-2**31))}).repartition(*keys, "day")
    counted = by_day.groupBy(*keys, "day", "inserted_at").agg(F.max_by("status_name", "snapshot_id").alias("status_name"))
    in_day = Window.partitionBy(*keys, "day").orderBy("inserted_at")
    numbered = counted.withColumns({"n": F.row_number().over(in_day), "before": F.lag("status_name").over(in_day)})
    changed = (F.col("n") > 1) & ~F.col("before").eqNullSafe(F.col("status_name"))

    days = numbered.groupBy(*keys, "day").agg(
        F.min_by("status_name", "n").alias("first_status"), F.max_by("status_name", "n").alias("last_status"),
        F.count_if(changed).alias("changes"), F.count(F.lit(1)).alias("seen"))
    days = prefix.previous_row(days, keys, ["day"], None, ["last_status"])
    goes_on = F.col("prev_exists") & F.col("prev_last_status").eqNullSafe(F.col("first_status"))
    days = days.withColumn("opens", (~goes_on).cast("long")).withColumn("starts", F.col("changes") + F.col("opens"))
    days = prefix.running_sum(days, keys, ["day"], "starts", None, "earlier")

    runs = numbered.where((F.col("n") == 1) | changed).withColumns({
        "k": F.row_number().over(in_day), "next_at": F.lead("inserted_at").over(in_day), "next_n": F.lead("n").over(in_day)})
    runs = runs.join(days.select(*keys, "day", "seen", "opens", "earlier"), [*keys, "day"]).select(
        *keys, "status_name", "inserted_at", "next_at", (F.coalesce("next_n", F.col("seen") + 1) - F.col("n")).alias("snapshots"),
        (F.col("earlier") + F.col("opens") + F.col("k") - 1).alias("run"), ((F.col("k") == 1) & (F.col("opens") == 1)).alias("closes"))
    # the first start of a day also ends the last period of an earlier day, so it goes to both periods' groups
    shown = runs.withColumn("period", F.explode(F.when(F.col("closes"), F.array(F.col("run") - 1, "run")).otherwise(F.array("run"))))
    own = F.col("run") == F.col("period")
    parts = shown.where(F.col("period") > 0).select(
        *keys, "period", F.when(own, F.col("status_name")).alias("status_name"), F.when(own, F.col("inserted_at")).alias("started_at"),
        F.when(own, F.col("next_at")).otherwise(F.col("inserted_at")).alias("ended_at"), F.when(own, F.col("snapshots")).alias("snapshots"))
    periods = parts.repartition(*keys, "period").groupBy(*keys, "period").agg(
        F.min("status_name").alias("status_name"), F.min("started_at").alias("started_at"), F.min("ended_at").alias("ended_at"),
        F.sum("snapshots").alias("snapshots"))
    return periods.select(F.when(~F.col("no_txn"), F.col("txn")).alias("txn_id"), "period", "status_name", "started_at",
                          "ended_at", "snapshots")


SETTLED_STATUSES = (C.GUIDE_OBTAINED, C.PICKED_UP, C.SHIPPED, C.DELIVERED, C.CANCELLED)


def missed_shipments(snapshots: DataFrame, sales_orders: DataFrame, ledger: DataFrame,
                     settled: Sequence[str] = SETTLED_STATUSES) -> DataFrame:
    """Open orders that the panel listed as shipping on some day and that have no label yet.

    A transaction is due on a local day when its newest snapshot of that day says so. Its due days are gathered
    before the join (at most one per calendar day), so a cart shared by many orders doesn't multiply rows.
    """
    s = snapshots.select(F.trim("txn_id").alias("txn_id"), local_day_bounds("inserted_at")["local_day"].alias("day"),
                         "status_name", "inserted_at", "snapshot_id")
    newest = s.groupBy("txn_id", "day").agg(F.max_by("status_name", F.struct("inserted_at", "snapshot_id")).alias("status"))
    due = (newest.where(F.trim("status") == C.SHIP_TODAY).groupBy(F.col("txn_id").alias("key"))
           .agg(F.collect_set("day").alias("days")))

    orders = current_orders(sales_orders, ["so_name", "channel_ref", "pack_id", "state", "effective_date"]).where(
        ~F.coalesce(F.col("state") == "cancel", F.lit(False)) & F.col("effective_date").isNull())
    keys = F.array_distinct(F.array(null_if_sentinel("channel_ref"), null_if_sentinel("pack_id")))
    listed = (orders.select("order_id", "so_name", F.explode(keys).alias("key")).where(F.col("key").isNotNull())
              .join(due, "key").groupBy("order_id", "so_name")
              .agg(F.array_distinct(F.flatten(F.collect_list("days"))).alias("days")))

    done = F.trim("status").isin(list(settled)) | F.col("already_printed")
    tried = ledger.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.bool_or(F.coalesce(done, F.lit(False))).alias("_settled"),
        F.max_by("failure_reason", F.struct("updated_at", "id")).alias("last_reason"))
    open_orders = listed.join(tried, "order_id", "left").where(~F.coalesce("_settled", F.lit(False)))
    return open_orders.select(
        "order_id", "so_name", F.array_min("days").alias("first_day"), F.array_max("days").alias("last_day"),
        F.size("days").cast("long").alias("days"), F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_reason")


CLOSED_FOR_STOCK = ("cancelled", "shipped", "delivered")


def open_order_lines(marketplace_orders: DataFrame, products: DataFrame,
                     closed: Sequence[str] = CLOSED_FOR_STOCK) -> DataFrame:
    """Catalogue-matched lines of open orders that ship from our own stock."""
    latest = latest_fetch(marketplace_orders, ["pack_id", "seller", "status", "shipping", "feedback", "date_created", "order_items"])
    lines = flatten_order_lines(latest.where(~F.coalesce(F.col("status").isin(list(closed)), F.lit(False))), "date_created")
    own = lines.where(~F.coalesce(F.col("logistic_type") == C.FULFILMENT, F.lit(False)))
    return I.resolve_products(own, products)


def lines_without_product(resolved: DataFrame) -> DataFrame:
    """Lines whose SKU the catalogue doesn't have; their demand is in no product's total."""
    return resolved.where(~F.col("matched")).select("order_id", "position", "sku", "title", "quantity")


def stock_shortages(resolved: DataFrame, products: DataFrame) -> DataFrame:
    """Products of which open orders, kit parts included, need more than the sellable stock."""
    needed = I.union_order_lines(resolved, I.expand_kits(resolved, products))
    # summed per order first, so a best-selling product reaches the last step as one row per task
    per_order = needed.groupBy("product_id", "order_id").agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("units"))
    demand = per_order.groupBy("product_id").agg(F.sum("units").alias("demand"), F.count(F.lit(1)).alias("orders"))
    stock = I.net_stock(products).select("product_id", F.coalesce("net_stock", F.lit(0)).cast("long").alias("available"))
    return demand.join(stock, "product_id").where(F.col("demand") > F.col("available")).select(
        "product_id", "demand", "available", (F.col("demand") - F.col("available")).alias("shortage"), "orders")
