"""Import marketplace orders as their notifications arrive.

Each arrival writes its own folders (``batch=N``) under the state folder, and an order that an earlier arrival imported
is left alone. A rejected order gets another look when it is notified again, or with the next arrival after its answer
has landed; its newest outcome counts. A replayed arrival replaces its folders by equal ones, so nothing is imported twice across restarts.

- ``outcomes``: one row per order brought in, with what to do about it and why it was rejected
- ``lines``: priced lines of the sales orders to create
- ``reserved``: units reserved per product for them
- ``rejected_notifications``: notifications that name no order
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.config import CART_CHUNK
from parcelwise.functions.common import has_text, trim_space
from parcelwise.functions.text import format_tracking
from parcelwise.operators import prefix
from parcelwise.operators.latest import latest_per_key
from parcelwise.plans import imports as I
from parcelwise.plans.assembly import sales_order_lines
from parcelwise.session import durable, staged_run
from parcelwise.sources.marketplace import flatten_order_lines
from parcelwise.streaming.common import read_state, run_available

OUTCOMES = "mp_order_id long, action string, tracking string, reference string, amount decimal(18,2), reason string, batch int"


def named_order(c: str = "order_id"):
    """The order id of a notification, NULL unless its trimmed text is all digits."""
    text = trim_space(c)
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("long"))


def orders_brought_in(notifications: DataFrame, orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Distinct orders named by notifications, and for orders of a cart all that their shipment carries."""
    named = notifications.select(named_order().alias("mp_order_id")).where("mp_order_id IS NOT NULL").distinct()
    carts = orders.where(F.col("pack_id").isNotNull()).select(F.col("id").alias("mp_order_id"), F.col("shipping.id").alias("shipping_id"))
    shipped = named.join(carts, "mp_order_id").select("shipping_id").distinct().join(shipments, "shipping_id")
    others = shipped.select(F.explode("order_ids").alias("mp_order_id")).where("mp_order_id IS NOT NULL")
    return named.unionByName(others).distinct()


def order_references(created: DataFrame, size: int = CART_CHUNK) -> DataFrame:
    """(mp_order_id, reference): orders of one cart, ascending, share sales orders of ``size``; others are alone."""
    carts = created.where(F.col("pack_id").isNotNull())
    ranked = prefix.row_number(carts.select("pack_id", "mp_order_id"), ["pack_id"], ["mp_order_id"],
                               F.shiftright("mp_order_id", I.MEMBER_BLOCK_BITS), "_rn")
    chunks = ranked.groupBy("pack_id", F.floor((F.col("_rn") - 1) / size).alias("_chunk")).agg(
        F.array_sort(F.collect_list("mp_order_id")).alias("ids"))
    many = F.concat(F.lit("pack:"), F.array_join(F.col("ids").cast("array<string>"), ","))
    shared = chunks.select(F.explode("ids").alias("mp_order_id"),
                           F.when(F.size("ids") > 1, many).otherwise(F.col("ids")[0].cast("string")).alias("reference"))
    return shared.unionByName(created.where(F.col("pack_id").isNull()).select("mp_order_id", F.col("mp_order_id").cast("string").alias("reference")))


def import_arrival(brought: DataFrame, orders: DataFrame, shipments: DataFrame, sales_orders: DataFrame,
                   products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What to do about each order brought in, and the catalogue-matched lines of those orders."""
    fetched = durable(orders.join(brought.select(F.col("mp_order_id").alias("id")), "id", "left_semi"))
    resolved = durable(I.resolve_products(flatten_order_lines(fetched), products))
    per_order = resolved.groupBy(F.col("order_id").alias("mp_order_id")).agg(
        F.bool_and("matched").alias("_matched"),
        F.sum(F.col("quantity") * F.col("unit_price").cast("decimal(18,2)")).cast("decimal(18,2)").alias("_amount"))
    known = I.order_members(sales_orders).select(F.col("member").alias("mp_order_id"), F.lit(True).alias("_known")).distinct()
    facts = fetched.select(F.col("id").alias("mp_order_id"), "pack_id", "status", F.col("shipping.id").alias("shipping_id"), F.lit(True).alias("_found"))
    parts = shipments.select("shipping_id", "tracking_method", "tracking_number")
    j = (brought.join(facts, "mp_order_id", "left").join(per_order, "mp_order_id", "left")
         .join(known, "mp_order_id", "left").join(parts, "shipping_id", "left"))
    reason = (F.when(F.col("_found").isNull(), "order_not_found")
              .when(~F.coalesce("_matched", F.lit(True)), "unknown_sku"))
    tracked = has_text("tracking_method") & has_text("tracking_number") & ~F.coalesce(F.col("status") == "cancelled", F.lit(False))
    action = (F.when(reason.isNotNull(), "rejected").when(F.col("_known").isNull(), "create")
              .when(tracked, "update_tracking").otherwise("none"))
    decided = durable(j.select("mp_order_id", "pack_id", action.alias("action"), reason.alias("reason"),
                               F.when(action == "update_tracking", format_tracking("tracking_method", "tracking_number")).alias("tracking"),
                               F.when(action != "rejected", F.col("_amount")).alias("amount")))
    references = order_references(decided.where(F.col("action") == "create"))
    return decided.join(references, "mp_order_id", "left").select(
        "mp_order_id", "action", "tracking", "reference", "amount", "reason"), resolved


def start_import(stream: DataFrame, orders: DataFrame, shipments: DataFrame, sales_orders: DataFrame, products: DataFrame,
                 state_dir: str):
    """Stream form over arriving notifications; ``orders`` and ``shipments`` are the answers about them."""
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def write(df: DataFrame, name: str) -> None:
            df.write.mode("overwrite").parquet(f"{state_dir}/{name}/batch={batch_id}")

        with staged_run(spark):
            earlier = imported(spark, state_dir, before=batch_id)
            answered = earlier.where("reason = 'order_not_found'").join(orders.select(F.col("id").alias("mp_order_id")), "mp_order_id", "left_semi")
            named = orders_brought_in(batch, orders, shipments).unionByName(answered.select("mp_order_id")).distinct()
            brought = durable(named.join(earlier.where("action != 'rejected'"), "mp_order_id", "left_anti"))
            outcomes, resolved = import_arrival(brought, orders, shipments, sales_orders, products)
            outcomes = durable(outcomes)
            created = outcomes.where(F.col("action") == "create").select(F.col("mp_order_id").alias("order_id"), "reference")
            kits = I.expand_kits(resolved, products)
            lines = durable(sales_order_lines(resolved, kits).join(created, "order_id"))
            write(lines, "lines")
            write(lines.groupBy("product_id").agg(F.sum("quantity").alias("quantity")), "reserved")
            write(batch.where(named_order().isNull()).withColumn("reason", F.lit("no_order_id")), "rejected_notifications")
            write(outcomes, "outcomes")

    return stream.writeStream.foreachBatch(step).option("checkpointLocation", f"{state_dir}/checkpoint")


def imported(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame:
    """The newest outcome of every order so far, or ``before`` an arrival, with the number of the arrival that gave it."""
    outcomes = read_state(spark, f"{state_dir}/outcomes", OUTCOMES)
    return latest_per_key(outcomes if before is None else outcomes.where(F.col("batch") < before), ["mp_order_id"], ["batch"])


def run_import(spark: SparkSession, stream: DataFrame, orders: DataFrame, shipments: DataFrame, sales_orders: DataFrame,
               products: DataFrame, state_dir: str) -> DataFrame:
    run_available(start_import(stream, orders, shipments, sales_orders, products, state_dir))
    return imported(spark, state_dir).select("mp_order_id", "action", "tracking", "reference", "amount")
