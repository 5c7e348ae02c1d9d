"""What sold lines say about the catalogue: products for unknown SKUs, and products that would make a kit."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.plans.imports import is_kit_sku, resolve_products
from parcelwise.session import durable
from parcelwise.sources.marketplace import flatten_order_lines, latest_fetch


# Carts that one task searches for common sets; it holds them in memory as a tree.
CARTS_PER_TASK = 5000


def suggest_products(marketplace_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each listing and SKU that the catalogue lacks, with the product that the listing was sold as most often.

    Lines are counted per listing, SKU, product and order first, so a best-selling listing reaches the later steps as
    few rows. Listings without any known line get no suggestion.
    """
    lines = resolve_products(flatten_order_lines(latest_fetch(marketplace_orders, ["order_items"])), products, facts=())
    sold = lines.groupBy("listing_id", "sku", "product_id", "order_id").agg(F.count(F.lit(1)).alias("lines"))
    unknown = sold.where("product_id IS NULL").groupBy("listing_id", "sku").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"))
    known = sold.where("product_id IS NOT NULL AND listing_id IS NOT NULL").groupBy("listing_id", "product_id").agg(
        F.sum("lines").alias("support"))
    best = known.groupBy("listing_id").agg(
        F.max_by(F.struct("product_id", "support"), F.struct("support", -F.col("product_id"))).alias("best"), F.sum("support").alias("matched"))
    return unknown.join(best, "listing_id", "left").select(
        "listing_id", "sku", "lines", "orders", "best.product_id", F.coalesce("best.support", F.lit(0)).cast("long").alias("support"),
        F.coalesce("matched", F.lit(0)).cast("long").alias("matched"))


def carts(marketplace_orders: DataFrame, products: DataFrame) -> DataFrame:
    """(items): the distinct products, kits left out, of each cart that holds two or more and isn't cancelled.

    An order outside a cart is a cart of its own.
    """
    orders = latest_fetch(marketplace_orders, ["pack_id", "status", "order_items"]).where("status IS NULL OR status != 'cancelled'")
    lines = resolve_products(flatten_order_lines(orders), products, facts=()).where("matched")
    cart = F.struct("pack_id", F.when(F.col("pack_id").isNull(), F.col("order_id")).alias("order_id"))
    return (lines.where(~is_kit_sku(F.col("sku"))).groupBy(cart.alias("cart")).agg(F.collect_set("product_id").alias("items"))
            .where(F.size("items") > 1).select("items"))


def kit_ideas(marketplace_orders: DataFrame, products: DataFrame, min_carts: int = 3) -> DataFrame:
    """Every set of two or more products that at least ``min_carts`` carts hold, and whether some kit has them all.

    More carts are searched by more tasks, each with a part of the carts and then of the products, so a task's memory
    doesn't grow with the history.
    """
    bought = durable(carts(marketplace_orders, products))
    n = bought.count()
    bought = bought.repartition(n // CARTS_PER_TASK + 1)
    # the share lies half a cart below the wanted count, so that rounding can't move it
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (min_carts - 0.5) / max(n, 1))).fit(bought)
    sets = model.freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= min_carts)).select(
        F.array_sort("items").alias("items"), F.col("freq").alias("carts"))
    parts = F.transform("kit_components", lambda c: c["product_id"])
    kits = products.where("kit_components IS NOT NULL").select(parts.alias("parts")).distinct().select(
        "parts", F.explode(F.array_distinct("parts")).alias("part"))
    # a kit with the whole set is found under the set's first product
    held = (F.col("part") == F.get("items", F.lit(0))) & (F.size(F.array_except("items", "parts")) == 0)
    return sets.join(kits, held, "left").groupBy("items", "carts").agg(F.count("part").alias("kits")).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("products"), F.size("items").alias("size"), "carts",
        (F.col("kits") > 0).alias("sold_as_kit"))
