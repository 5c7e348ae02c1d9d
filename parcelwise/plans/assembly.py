"""Import assembly: cart chunks become complete sales orders with nested lines.

One sales order per chunk of at most ten marketplace orders of a cart. Its
lines are the chunk's matched plain lines (net of VAT) and kit components; a
line whose SKU is unknown rejects the whole sales order, and so does a member
that the marketplace never returned. Members that the ERP already has are set
apart first: their sales order gets its tracking updated or stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise import config as C
from parcelwise.functions.common import has_text
from parcelwise.functions.text import format_tracking
from parcelwise.plans import imports as I
from parcelwise.plans.stock import allocate_stock, reserved_after, units_needed
from parcelwise.session import durable
from parcelwise.sources.marketplace import flatten_order_lines, latest_fetch

SALES_ORDER_FIELDS = [
    "seller_id", "cart", "chunk", "reference", "cart_type", "members", "buyer", "seller_account",
    "date_order", "warehouse", "state", "comment", "label_link", "logistic_type", "auto_confirm", "is_kit",
    "kit_detail", "payment_type", "tax_code", "method_id", "shipping_cost", "total_paid", "fee", "tracking",
    "lines",
]


def display_name(sku, name):
    """The ERP's product display name: '[code] name' when the product has a code."""
    return F.when(sku.isNotNull(), F.concat(F.lit("["), sku, F.lit("] "), name)).otherwise(name)


def sales_order_lines(resolved: DataFrame, kit_lines: DataFrame, vat: float = C.VAT_RATE) -> DataFrame:
    """Lines of the sales orders: plain lines at net price, kit components at their list price."""
    plain = resolved.where(F.col("matched") & ~I.is_kit_sku(F.col("sku"))).select(
        "order_id", "position", F.lit(0).alias("component"), "product_id",
        display_name(F.col("sku"), F.col("p_name")).alias("name"), "quantity",
        (F.col("unit_price") / F.lit(1 + vat)).alias("price_unit"))
    comp_names = kit_lines.select("order_id", "position", "component", "product_id", "name", "quantity",
                                  F.col("list_price").alias("price_unit"))
    return plain.unionByName(comp_names)


def extract_line_skus(lines: DataFrame) -> DataFrame:
    """SKU in brackets at the start of each line's product name; lines without one are dropped."""
    pattern = r"^\[([^\]]+)\]"
    return (lines.where(F.col("name").rlike(pattern))
            .select("order_id", "position", "component", "name", F.regexp_extract("name", pattern, 1).alias("sku")))


def kit_details(resolved: DataFrame) -> DataFrame:
    """'sku|title|qty|$price' per kit line."""
    kits = resolved.where(F.col("matched") & I.is_kit_sku(F.col("sku")))
    return kits.select("order_id", "position", F.format_string("%s|%s|%d|$%.2f", F.col("sku"), F.col("title"),
                                                               F.col("quantity"), F.col("unit_price")).alias("detail"))


def queued_orders(notifications: DataFrame, marketplace_orders: DataFrame, shipments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cart members behind pending notifications, each order in one cart, and the latest fetch of those orders.

    Only orders in the queue are read: first the notified ones (to find their carts), then every member of those
    carts. The work grows with the queue, not with the order history.
    """
    pend = I.pending_notifications(notifications).select("order_id").where(F.col("order_id").isNotNull()).distinct()
    notified = marketplace_orders.join(pend, marketplace_orders["id"].cast("string") == pend["order_id"], "left_semi")
    listed = I.cart_members(notifications, latest_fetch(notified, ["shipping"]), shipments)
    # An order notified alone and with its cart belongs to the cart, so that it is imported once.
    cart = F.struct((~I.is_cart(F.col("cart"))).alias("alone"), "seller_id", "cart")
    members = durable(listed.groupBy("member_order").agg(F.min(cart).alias("_cart")).select("_cart.seller_id", "_cart.cart", "member_order"))
    wanted = members.select(F.col("member_order").alias("_id"))
    # Members and fetches are materialised: they are the only steps that scan the whole order table.
    latest = durable(latest_fetch(marketplace_orders.join(wanted, marketplace_orders["id"] == wanted["_id"], "left_semi")))
    return members, latest


def sales_orders_of(chunks: DataFrame, resolved: DataFrame, latest: DataFrame, shipments: DataFrame, products: DataFrame,
                    needs: DataFrame) -> DataFrame:
    """One sales order with its nested lines for each (``group``, seller_id, cart, chunk) of member orders in ``chunks``.

    ``needs`` holds what the orders that reserve stock need. An order may be confirmed automatically if its shipment can
    be printed and earlier orders left enough stock for all of it, or if the marketplace ships it.
    """
    served = allocate_stock(needs).groupBy(F.col("order_id").alias("_served")).agg(F.min("complete").alias("_complete"))
    tracked = shipments.select(F.col("shipping_id").alias("_sid"), F.col("tracking_number").isNotNull().alias("_tracked"))
    lines = resolved.join(served, resolved["order_id"] == served["_served"], "left").join(
        tracked, resolved["shipping_id"] == tracked["_sid"], "left")
    full = F.coalesce(F.col("logistic_type") == C.FULFILMENT, F.lit(False))
    own = F.col("matched") & F.coalesce("_tracked", F.lit(False)) & F.coalesce("_complete", F.lit(True))
    flags = I.rollup_line_flags(lines.withColumn("ok", full | own))

    head = latest.select(F.col("id").alias("member_order"), F.col("buyer.nickname").alias("buyer"),
                         F.col("seller.id").alias("seller_account"), "date_created", F.col("shipping.id").alias("_sid"))
    ship = shipments.select(F.col("shipping_id").alias("_sid"), format_tracking("tracking_method", "tracking_number").alias("tracking"))
    details = kit_details(resolved).groupBy("order_id").agg(F.array_join(F.array_sort(F.collect_list("detail")), " ").alias("_kits"))
    m = chunks.join(head, "member_order", "left").join(ship, "_sid", "left")
    for facts in (flags, I.summarize_payments(latest), I.payment_methods(latest).select("order_id", "tax_code", "method_id"), details):
        m = m.join(facts.withColumnRenamed("order_id", "member_order"), "member_order", "left")

    last = F.struct("member_order")
    per_chunk = m.groupBy("group").agg(
        *[F.first(c).alias(c) for c in ("seller_id", "cart", "chunk")],
        F.array_sort(F.collect_list("member_order")).alias("members"),
        F.max_by("buyer", last).alias("buyer"), F.max_by("seller_account", last).alias("seller_account"),
        F.min("date_created").alias("date_order"),
        F.bool_and(F.coalesce("auto_confirm", F.lit(False))).alias("auto_confirm"),
        F.bool_or(F.coalesce("is_kit", F.lit(False))).alias("is_kit"),
        F.max_by("logistic_type", last).alias("logistic_type"),
        F.concat_ws(" ", F.array_sort(F.collect_list("_kits"))).alias("kit_detail"),
        F.max_by("payment_type", last).alias("payment_type"), F.max_by("tax_code", last).alias("tax_code"),
        F.max_by("method_id", last).alias("method_id"),
        F.sum("shipping_cost").alias("shipping_cost"), F.sum("total_paid").alias("total_paid"),
        F.sum("fee").alias("fee"), F.max_by("tracking", last).alias("tracking"))
    states = I.assign_state_warehouse(per_chunk.select(F.col("group").alias("order_id"), "auto_confirm", "logistic_type", "is_kit"))
    nested = sales_order_lines(resolved, I.expand_kits(resolved, products)).join(
        chunks.select("group", F.col("member_order").alias("order_id")), "order_id").groupBy("group").agg(F.array_sort(F.collect_list(F.struct(
            F.col("order_id").alias("member_order"), "position", "component", "product_id", "name", "quantity", "price_unit"))).alias("lines"))
    pack = I.is_cart(F.col("cart")) & (F.size("members") > 1)
    orders = per_chunk.join(states.withColumnRenamed("order_id", "group"), "group").join(nested, "group", "left")
    return orders.withColumns({
        "reference": F.when(pack, F.concat(F.lit("pack:"), F.array_join("members", ","))).otherwise(F.get("members", F.lit(0)).cast("string")),
        "cart_type": F.when(pack, "CARRITO").otherwise("NORMAL"),
        "fee": F.when(pack, F.lit(0)).otherwise(F.col("fee")).cast("decimal(18,2)"),
        "lines": F.coalesce("lines", F.array())}).select("group", *SALES_ORDER_FIELDS)


def _own_lines(resolved: DataFrame) -> DataFrame:
    """Lines that ship from our own stock."""
    return resolved.where(~F.coalesce(F.col("logistic_type") == C.FULFILMENT, F.lit(False)))


def assemble_sales_orders(notifications: DataFrame, marketplace_orders: DataFrame, shipments: DataFrame,
                          products: DataFrame) -> DataFrame:
    """The sales order that each cart chunk in the queue makes, whether the ERP has it already or not."""
    members, latest = queued_orders(notifications, marketplace_orders, shipments)
    resolved = I.resolve_products(flatten_order_lines(latest, "date_created", "status"), products)
    needs = durable(units_needed(_own_lines(resolved).where(F.col("status") != "cancelled"), products))
    chunks = I.chunk_carts(members).withColumn("group", F.struct("seller_id", "cart", "chunk"))
    return sales_orders_of(chunks, resolved, latest, shipments, products, needs).drop("group")


def import_orders(notifications: DataFrame, marketplace_orders: DataFrame, shipments: DataFrame,
                  products: DataFrame, sales_orders: DataFrame) -> dict[str, DataFrame]:
    """What the queue does to the ERP. ``outcomes`` has a row for each sales order with its action:

    - ``created``: none of its members was known. New members of a cart that the ERP knows in part get sales orders of
      their own.
    - ``tracking_updated``: the ERP has the order, neither side cancelled it, and its shipment has both tracking parts.
    - ``unchanged``: the ERP has the order and nothing is to be updated.
    - ``rejected``: the marketplace never returned a member, or a line has an unknown SKU; see ``reason``.

    Only created orders that the marketplace hasn't cancelled reserve stock. Each sees what all earlier ones left, so no
    confirmed order needs more than there was. Reservations of earlier runs are in the catalogue's reserved stock.
    """
    members, latest = queued_orders(notifications, marketplace_orders, shipments)
    resolved = durable(I.resolve_products(flatten_order_lines(latest, "date_created", "status"), products))

    refs = I.order_members(sales_orders).join(members.select(F.col("member_order").alias("member")), "member", "left_semi")
    known = refs.groupBy(F.col("member").alias("member_order")).agg(F.min(F.struct("order_id", "so_name", "state")).alias("known"))
    unmatched = resolved.where(~F.col("matched")).select(F.col("order_id").alias("member_order"), F.lit(True).alias("_unmatched")).distinct()
    parts = shipments.select(F.col("shipping_id").alias("_sid"), "tracking_method", "tracking_number")
    fetched = latest.select(F.col("id").alias("member_order"), F.col("status").alias("_status"), F.col("shipping.id").alias("_sid"))
    split = members.join(known, "member_order", "left")
    new = I.chunk_carts(split.where("known IS NULL")).withColumn("known", F.lit(None).cast(split.schema["known"].dataType))
    old = split.where("known IS NOT NULL").withColumn("chunk", F.lit(None).cast("int"))
    chunks = new.unionByName(old).withColumn("group", F.struct("seller_id", "cart", F.col("known.order_id").alias("order_id"), "chunk"))
    facts = durable(chunks.join(fetched, "member_order", "left").join(parts, "_sid", "left").join(unmatched, "member_order", "left"))

    can_track = has_text("tracking_method") & has_text("tracking_number") & (F.col("_status") != "cancelled")
    decided = facts.groupBy("group").agg(
        F.first("known").alias("known"),
        F.when(F.bool_or(F.col("_status").isNull()), "order_not_found").when(F.bool_or("_unmatched"), "unknown_sku").alias("reason"),
        F.max_by(F.when(can_track, format_tracking("tracking_method", "tracking_number")),
                 F.when(can_track, F.col("member_order"))).alias("new_tracking"))
    update = F.col("new_tracking").isNotNull() & ~F.coalesce(F.col("known.state") == "cancel", F.lit(False))
    action = (F.when(F.col("known").isNull(), F.when(F.col("reason").isNull(), "created").otherwise("rejected"))
              .when(update, "tracking_updated").otherwise("unchanged"))
    decided = durable(decided.select(
        "group", "known.order_id", "known.so_name", action.alias("action"), F.when(action == "rejected", F.col("reason")).alias("reason"),
        F.when(action == "tracking_updated", F.col("new_tracking")).alias("new_tracking")))

    created = facts.join(decided.where("action = 'created'"), "group", "left_semi").where("_status != 'cancelled'").select(
        F.col("member_order").alias("order_id"))
    needs = durable(units_needed(_own_lines(resolved).join(created, "order_id", "left_semi"), products))
    orders = sales_orders_of(facts.select("group", "seller_id", "cart", "chunk", "member_order"), resolved, latest, shipments, products, needs)
    outcomes = durable(orders.join(decided, "group").drop("group"))
    good = outcomes.where("action = 'created'")
    notes = good.select("reference", "state", F.explode("members").alias("member")).select(
        "member", F.concat(F.col("reference"), F.when(F.col("state") == "sale", F.lit(" " + C.AUTO_CONFIRM_COMMENT)).otherwise(F.lit(""))).alias("note"))
    place = ["seller_id", "cart", "chunk", "members", "reference"]
    return {"outcomes": outcomes, "orders": good.select(*SALES_ORDER_FIELDS),
            "rejects": outcomes.where("action = 'rejected'").select(*place, "reason"),
            "updates": outcomes.where("order_id IS NOT NULL").select(*place, "order_id", "so_name", "action", "new_tracking"),
            "reservations": allocate_stock(needs).where("product_id IS NOT NULL"), "reserves": reserved_after(needs, products), "notes": notes,
            "lines": sales_order_lines(resolved, I.expand_kits(resolved, products)),
            "unreadable": I.pending_notifications(notifications).where(F.col("order_id").try_cast("long").isNull())}


def resolve_dimensions(df: DataFrame, dims: DataFrame, columns: dict[str, str], default_user: int = 1) -> DataFrame:
    """Map name columns to ERP ids: first match (smallest id) for team, user and warehouse, last for customer.

    ``dims`` holds (kind, name, id); ``columns`` maps each kind to the column of
    ``df`` carrying its name. An unknown user falls back to ``default_user``.
    """
    out = df
    for kind, c in columns.items():
        pick = F.max("id") if kind == "customer" else F.min("id")
        d = dims.where(F.col("kind") == kind).groupBy(F.col("name").alias(f"_{kind}_name")).agg(pick.alias(f"{kind}_id"))
        out = out.join(d, out[c] == d[f"_{kind}_name"], "left").drop(f"_{kind}_name")
        if kind == "user":
            out = out.withColumn("user_id", F.coalesce(F.col("user_id"), F.lit(default_user).cast("long")))
    return out
