"""Landed API answers (status code and JSON text) as orders and shipments, newest readable answer each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelwise.operators.latest import latest_per_key
from parcelwise.sources.tables import MARKETPLACE_ORDERS

ORDER = T.StructType([f for f in MARKETPLACE_ORDERS.fields if f.name != "fetched_at"])
SEARCH = T.StructType([T.StructField("results", T.ArrayType(ORDER))])
MULTIGET = T.ArrayType(T.ArrayType(T.StructType([T.StructField("code", T.IntegerType()), T.StructField("body", ORDER)])))
SHIPMENT = "id long, tracking_number string, tracking_method string, shipping_items array<struct<order_id: long>>"


def _readable(answers: DataFrame, kind: str) -> DataFrame:
    """Successful answers of one kind whose body is whole JSON; one cut off in the middle must not count in part."""
    return answers.where((F.col("kind") == kind) & (F.col("http_status") == 200) & F.try_parse_json("body").isNotNull())


def answered_orders(answers: DataFrame) -> DataFrame:
    """The newest answer about each order, in the shape of fetched marketplace orders."""
    def orders_in(kind: str, orders: Column) -> DataFrame:
        return _readable(answers, kind).select("received_at", "answer_id", F.explode(orders).alias("o"))

    found = orders_in("search", F.from_json("body", SEARCH)["results"]).unionByName(orders_in(
        "multiget", F.transform(F.flatten(F.from_json("body", MULTIGET)), lambda x: x["body"])))
    rows = found.where(F.col("o.id").isNotNull()).select("o.*", F.col("received_at").alias("fetched_at"), "answer_id")
    return latest_per_key(rows, ["id"], ["fetched_at", "answer_id"]).drop("answer_id")


def answered_shipments(answers: DataFrame) -> DataFrame:
    """The newest answer about each shipment: its tracking and the orders it carries."""
    rows = _readable(answers, "shipment").select("received_at", "answer_id", F.from_json("body", SHIPMENT).alias("s")).where("s.id IS NOT NULL")
    newest = latest_per_key(rows.select(F.col("s.id").alias("shipping_id"), "s.tracking_number", "s.tracking_method",
                                        F.col("s.shipping_items.order_id").alias("order_ids"), "received_at", "answer_id"),
                            ["shipping_id"], ["received_at", "answer_id"])
    return newest.select("shipping_id", "tracking_number", "tracking_method", "order_ids")
