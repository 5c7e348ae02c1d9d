"""Stock as each order finds it: what is left of a product once all earlier orders have taken theirs.

Every order reserves all that it needs, whether the stock covers it or not, so what it finds is the sellable stock
minus a running sum over earlier orders. Kits need their parts. The sums are made per minute of arrival first, so a
best-selling product is not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelwise.operators import prefix
from parcelwise.plans import imports as I


def units_needed(resolved: DataFrame, products: DataFrame) -> DataFrame:
    """(order_id, date_created, product_id, needed, stock) for the catalogue-matched lines ``resolved``.

    Lines and kit parts of one product are added up. What the catalogue doesn't have is one row per order with a NULL
    product and stock. ``stock`` is what can be sold of the product, 0 when unknown.
    """
    units = F.coalesce(F.col("quantity"), F.lit(0)).cast("long")
    parts = F.transform("p_components", lambda c: F.struct(c["product_id"].alias("product_id"),
                                                           (units * F.coalesce(c["quantity"], F.lit(0))).alias("units")))
    whole = F.array(F.struct("product_id", units.alias("units")))
    lines = resolved.select("order_id", "date_created", F.explode(
        F.when(F.col("matched") & I.is_kit_sku(F.col("sku")), parts).otherwise(whole)).alias("need"))
    per_order = lines.groupBy("order_id", "date_created", F.col("need.product_id").alias("product_id")).agg(F.sum("need.units").alias("needed"))
    stock = I.net_stock(products).select("product_id", F.coalesce("net_stock", F.lit(0)).cast("long").alias("stock"))
    found = per_order.join(stock, "product_id", "left")
    return found.select("order_id", "date_created", F.when(F.col("stock").isNotNull(), F.col("product_id")).alias("product_id"), "needed", "stock")


def allocate_stock(needs: DataFrame) -> DataFrame:
    """(order_id, product_id, needed, left_before, covered, complete) for ``units_needed`` of some orders.

    Orders take their turn by ``date_created`` as text, then id. ``left_before`` is what earlier ones left; it may be
    negative. An order is ``complete`` if everything it needs is covered and in the catalogue.
    """
    known = prefix.running_sum(needs.where("product_id IS NOT NULL"), ["product_id"], ["date_created", "order_id"], "needed",
                               F.substring("date_created", 1, 16), "_earlier")
    left = known.select("order_id", "product_id", "needed", (F.col("stock") - F.col("_earlier")).alias("left_before"))
    missing = needs.where("product_id IS NULL").select("order_id", "product_id", "needed", F.lit(None).cast("long").alias("left_before"))
    rows = left.unionByName(missing).withColumn("covered", F.coalesce(F.col("needed") <= F.col("left_before"), F.lit(False)))
    return rows.withColumn("complete", F.min("covered").over(Window.partitionBy("order_id")))


def reserved_after(needs: DataFrame, products: DataFrame) -> DataFrame:
    """(product_id, stock_reserved) of every product once the orders behind ``needs`` have reserved theirs."""
    added = needs.where("product_id IS NOT NULL").groupBy("product_id").agg(F.sum("needed").alias("_added"))
    return products.select("product_id", "stock_reserved").join(added, "product_id", "left").select(
        "product_id", (F.coalesce("stock_reserved", F.lit(0)) + F.coalesce("_added", F.lit(0))).alias("stock_reserved"))
