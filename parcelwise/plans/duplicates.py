"""Teams, users, warehouses and customers that the ERP holds more than once, and the orders to relink.

Records come as the ERP's API gives them: one JSON object per row, a missing value as ``false`` and a link to another
record as ``[id, name]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.common import trim_space

#: The order field that links to each kind of record.
LINKS = {"team": "team_id", "user": "user_id", "warehouse": "warehouse_id", "customer": "partner_id"}
#: Name lookups give a new order the newest customer of a name, but the oldest record of every other kind.
KEEP_NEWEST = ("customer",)


def _text(json: str, field: str) -> Column:
    """A text field; NULL when it is missing or holds anything but text, such as ``false``."""
    value = F.try_variant_get(F.col(json), f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(F.col(json), f"$.{field}", "string"))


def readable(records: DataFrame) -> DataFrame:
    """Records with their parsed ``json`` and ``id``, without those whose JSON is broken or names no id."""
    parsed = records.select("record_id", "kind", F.try_parse_json("body").alias("json"))
    return parsed.withColumn("id", F.try_variant_get("json", "$.id", "long")).where(F.col("id").isNotNull())


def unreadable(records: DataFrame) -> DataFrame:
    """The records that ``readable`` leaves out, as they came."""
    return records.where(F.try_variant_get(F.try_parse_json("body"), "$.id", "long").isNull())


def orders_in_state(records: DataFrame, state: str) -> DataFrame:
    """Every exported order version in ``state``, with the id and name of the team and the warehouse it links to."""
    orders = readable(records.where("kind = 'order'")).where(_text("json", "state") == state)
    links = [c for kind in ("team", "warehouse") for c in (
        F.try_variant_get("json", f"$.{LINKS[kind]}[0]", "long").alias(f"{kind}_id"),
        F.try_variant_get("json", f"$.{LINKS[kind]}[1]", "string").alias(f"{kind}_name"))]
    return orders.select("record_id", "id", _text("json", "name").alias("name"), _text("json", "carrier_tracking_ref").alias("tracking_ref"),
                         _text("json", "write_date").try_cast("timestamp").alias("write_date"), *links)


def linked_records(records: DataFrame) -> DataFrame:
    """(kind, id, name) of the newest record of each team, user, warehouse and customer."""
    linked = readable(records.where(F.col("kind").isin(*LINKS))).select("kind", "id", "record_id", _text("json", "name").alias("name"))
    return linked.groupBy("kind", "id").agg(F.max_by("name", "record_id").alias("name"))


def order_links(records: DataFrame) -> DataFrame:
    """(order_id, kind, id): what the newest version of each order links to."""
    ids = F.struct(*[F.try_variant_get("json", f"$.{field}[0]", "long").alias(kind) for kind, field in LINKS.items()])
    versions = readable(records.where("kind = 'order'")).select(
        F.col("id").alias("order_id"), "record_id", ids.alias("links"), _text("json", "write_date").try_cast("timestamp").alias("write_date"))
    newest = versions.groupBy("order_id").agg(F.max_by("links", F.struct("write_date", "record_id")).alias("links"))
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"links.{kind}").alias("id")) for kind in LINKS])
    return newest.select("order_id", F.explode(pairs).alias("link")).select("order_id", "link.*").where(F.col("id").isNotNull())


def duplicate_records(records: DataFrame) -> DataFrame:
    """(kind, id, keep_id) of records that share their kind and their name, apart from case and surrounding blanks."""
    named = linked_records(records).select("kind", "id", F.lower(trim_space("name")).alias("name")).where("name != ''")
    keep = F.when(F.col("kind").isin(*KEEP_NEWEST), F.max("id")).otherwise(F.min("id"))
    shared = named.groupBy("kind", "name").agg(keep.alias("keep_id"), F.count(F.lit(1)).alias("records")).where("records > 1")
    return named.join(shared, ["kind", "name"]).select("kind", "id", "keep_id")


def merge_duplicates(records: DataFrame) -> DataFrame:
    """Each duplicate with the record to keep and the number of orders that link to it."""
    linked = order_links(records).groupBy("kind", "id").agg(F.count(F.lit(1)).alias("orders"))
    return duplicate_records(records).join(linked, ["kind", "id"], "left").select(
        "id", "kind", "keep_id", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))


def new_links(records: DataFrame) -> DataFrame:
    """The links to change: each order, the kind of link, the duplicate it names and the record to name instead."""
    moved = duplicate_records(records).where("id != keep_id")
    return order_links(records).join(moved, ["kind", "id"]).select("order_id", "kind", "id", "keep_id")
