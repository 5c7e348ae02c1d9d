"""Import: queued marketplace notifications become priced, stock-checked sales orders.

Notifications are grouped into carts (orders shipped together), carts are split
into chunks of at most ten orders, order lines are matched to the catalogue,
kits are expanded into components, payments summarised, stock reserved in
order, and each incoming order is created or has its tracking updated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise import config as C
from parcelwise.functions.common import col
from parcelwise.functions.payments import map_payment_method
from parcelwise.functions.text import format_tracking, member_ids
from parcelwise.operators import prefix
from parcelwise.operators.latest import first_per_key
from parcelwise.operators.matching import spread_nulls
from parcelwise.sources.marketplace import latest_fetch
from parcelwise.sources.sales_orders import current_orders

# ---------------------------------------------------------------- notifications


def pending_notifications(notifications: DataFrame) -> DataFrame:
    """Queue rows not processed yet: status NULL or '' (a blank of spaces is a status)."""
    s = F.col("status_order")
    return notifications.where(s.isNull() | (s == ""))


# Positions of one request are handled in blocks of 2**12, so a very large request spreads over many tasks.
POSITION_BLOCK_BITS = 12


def consecutive_cart_runs(notifications: DataFrame) -> DataFrame:
    """Number runs of consecutive rows sharing (seller, cart) within each request (NULL equals NULL)."""
    order = ["position", "notification_id"]
    block = F.shiftright("position", POSITION_BLOCK_BITS)
    rows = notifications.select("notification_id", "request_id", "position", "seller_id", "cart_id")
    prev = prefix.previous_row(rows, ["request_id"], order, block, ["seller_id", "cart_id"])
    same = F.col("prev_seller_id").eqNullSafe(F.col("seller_id")) & F.col("prev_cart_id").eqNullSafe(F.col("cart_id"))
    flagged = prev.withColumn("_start", (~F.col("prev_exists") | ~same).cast("long"))
    runs = prefix.running_sum(flagged, ["request_id"], order, "_start", block, "run", inclusive=True)
    return runs.select("notification_id", "request_id", "position", F.col("run").cast("int").alias("run"))


def is_cart(cart_id: Column) -> Column:
    """A cart id is a non-NULL id longer than ten characters; shorter ids name single orders."""
    return F.coalesce(F.length(cart_id) > 10, F.lit(False))


def expand_packs(notifications: DataFrame, marketplace_orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Distinct (seller_id, cart, member_order) for pending notifications.

    A cart notification expands to every order of the shipment of its order
    (latest fetch); without a shipment, or outside a cart, the order is alone.
    """
    return cart_members(notifications, latest_fetch(marketplace_orders, ["shipping"]), shipments)


def cart_members(notifications: DataFrame, latest: DataFrame, shipments: DataFrame) -> DataFrame:
    """``expand_packs`` over orders already reduced to their latest fetch."""
    pend = pending_notifications(notifications).select("seller_id", "cart_id", "order_id")
    latest = latest.select(F.col("id").cast("string").alias("_mp"), F.col("shipping.id").alias("_ship"))
    ships = shipments.select(F.col("shipping_id").alias("_ship"), F.col("order_ids").alias("_members"))
    carts = pend.where(is_cart(F.col("cart_id")))
    with_members = (carts.join(latest, carts["order_id"] == latest["_mp"], "left")
                    .join(ships, "_ship", "left"))
    from_carts = with_members.select(
        "seller_id", F.col("cart_id").alias("cart"),
        F.explode(F.coalesce(F.col("_members"), F.array(F.col("order_id").try_cast("long")))).alias("member_order"))
    singles = pend.where(~is_cart(F.col("cart_id"))).select(
        "seller_id", F.col("order_id").alias("cart"), F.col("order_id").try_cast("long").alias("member_order"))
    return from_carts.unionByName(singles).where(F.col("member_order").isNotNull()).distinct()


def group_carts(members: DataFrame) -> DataFrame:
    """One row per (seller, cart): sorted members, count, composite reference and cart type."""
    g = members.groupBy("seller_id", "cart").agg(F.array_sort(F.collect_set("member_order")).alias("members"))
    n = F.size("members")
    pack = is_cart(F.col("cart")) & (n > 1)
    ref = F.when(pack, F.concat(F.lit("pack:"), F.array_join(F.col("members"), ","))).otherwise(
        F.get(F.col("members"), 0).cast("string"))
    return g.select("seller_id", "cart", "members", n.cast("int").alias("n"), ref.alias("reference"),
                    F.when(pack, "CARRITO").otherwise("NORMAL").alias("cart_type"))


# Member ids of a cart are numbered in blocks of 2**16 consecutive ids, so a huge cart spreads over many tasks.
MEMBER_BLOCK_BITS = 16


def chunk_carts(members: DataFrame, size: int = C.CART_CHUNK) -> DataFrame:
    """Member i (from 0, ascending) of a cart goes to chunk floor(i / size); chunks are disjoint."""
    ranked = prefix.row_number(members.select("seller_id", "cart", "member_order"), ["seller_id", "cart"],
                               ["member_order"], F.shiftright("member_order", MEMBER_BLOCK_BITS), "_rn")
    return ranked.select("seller_id", "cart", "member_order",
                         F.floor((F.col("_rn") - 1) / size).cast("int").alias("chunk"))


# ---------------------------------------------------------------- catalogue


def net_stock_expr(sku: Column, category: Column, real: Column, reserved: Column, supplier: Column) -> Column:
    """Sellable stock: kit real - reserved; supplier brands add supplier stock; others keep one back."""
    kit = F.coalesce(sku.contains(C.KIT_MARKER), F.lit(False))
    cat = F.lower(category)
    brand = F.lit(False)
    for b in C.SUPPLIER_BRANDS:
        brand = brand | F.coalesce(cat.contains(b), F.lit(False))
    return (F.when(kit, real - reserved)
            .when(brand, real + supplier - reserved)
            .otherwise(real - reserved - 1))


def net_stock(products: DataFrame) -> DataFrame:
    return products.select("product_id", net_stock_expr(F.col("sku"), F.col("category"), F.col("stock_real"),
                                                        F.col("stock_reserved"), F.col("stock_supplier")).alias("net_stock"))


def catalogue_by_sku(products: DataFrame) -> DataFrame:
    """One product per SKU: the smallest product id when a SKU is shared."""
    return first_per_key(products.where(F.col("sku").isNotNull()), ["sku"], ["product_id"])


#: What an order line can take over from its product.
PRODUCT_FACTS = {"p_list_price": ("list_price",), "p_name": ("name",), "p_components": ("kit_components",),
                 "p_net_stock": ("category", "stock_real", "stock_reserved", "stock_supplier")}


def resolve_products(lines: DataFrame, products: DataFrame, facts: Sequence[str] = tuple(PRODUCT_FACTS)) -> DataFrame:
    """Lines with their catalogue product by exact SKU (``matched`` false and NULL product otherwise) and its ``facts``."""
    sources = [c for f in facts for c in PRODUCT_FACTS[f]]
    cat = catalogue_by_sku(products.select("sku", "product_id", *sources))
    value = {f: F.col(PRODUCT_FACTS[f][0]) for f in facts}
    if "p_net_stock" in value:
        value["p_net_stock"] = net_stock_expr(F.col("sku"), F.col("category"), F.col("stock_real"), F.col("stock_reserved"), F.col("stock_supplier"))
    cat = cat.select(F.col("sku").alias("_sku"), "product_id", *[v.alias(f) for f, v in value.items()])
    j = lines.join(cat, spread_nulls("sku", lines.columns) == F.col("_sku"), "left").drop("_sku")
    return j.withColumn("matched", F.col("product_id").isNotNull())


def is_kit_sku(sku: Column) -> Column:
    return F.coalesce(sku.contains(C.KIT_MARKER), F.lit(False))


def expand_kits(resolved: DataFrame, products: DataFrame, scale: bool = True) -> DataFrame:
    """Kit lines replaced by their components (one level), at component name and list price.

    With ``scale`` the component quantity is multiplied by the quantity sold.
    """
    kits = resolved.where(F.col("matched") & is_kit_sku(F.col("sku")))
    comps = kits.select("order_id", "position", F.col("quantity").alias("_qty"),
                        F.posexplode("p_components").alias("_pos", "_c"))
    prod = products.select(F.col("product_id").alias("_pid"), F.col("name").alias("name"),
                           F.col("list_price").alias("list_price"), F.col("gross_price").alias("gross_price"))
    j = comps.join(prod, comps["_c.product_id"] == prod["_pid"], "left")
    qty = (F.col("_qty") * F.col("_c.quantity")) if scale else F.col("_c.quantity")
    return j.select("order_id", "position", (F.col("_pos") + 1).cast("int").alias("component"),
                    F.col("_c.product_id").alias("product_id"), "name", qty.cast("int").alias("quantity"),
                    "list_price", "gross_price", F.col("_c.quantity").alias("component_quantity"),
                    F.col("_pid").isNotNull().alias("component_found"))


def union_order_lines(resolved: DataFrame, kit_lines: DataFrame) -> DataFrame:
    """Bag union of matched plain lines (component 0) and kit component lines; repeats are kept."""
    plain = resolved.where(F.col("matched") & ~is_kit_sku(F.col("sku"))).select(
        "order_id", "position", F.lit(0).alias("component"), "product_id", "quantity",
        F.col("p_list_price").alias("list_price"))
    kits = kit_lines.select("order_id", "position", "component", "product_id", "quantity", "list_price")
    return plain.unionByName(kits)


def kit_price_gap(resolved: DataFrame, kit_lines: DataFrame) -> DataFrame:
    """Per kit line: Σ component gross × component quantity, and its gap to the rounded price sold."""
    per_line = kit_lines.groupBy("order_id", "position").agg(
        F.sum(F.col("gross_price") * F.col("component_quantity")).alias("component_gross"),
        F.bool_and("component_found").alias("_all_found"))
    sold = resolved.select("order_id", "position", "unit_price")
    j = per_line.join(sold, ["order_id", "position"], "inner")
    gross = F.when(F.col("_all_found"), F.col("component_gross"))
    gap = F.round(gross - F.round(F.col("unit_price"), 0), 2)
    return j.select("order_id", "position", gross.alias("component_gross"), gap.alias("gap"))


def net_price_and_gap(resolved: DataFrame, vat: float = C.VAT_RATE) -> DataFrame:
    """Matched plain lines: price without VAT (unrounded) and its gap to the catalogue price with VAT."""
    plain = resolved.where(F.col("matched") & ~is_kit_sku(F.col("sku")))
    net = F.col("unit_price") / F.lit(1 + vat)
    return plain.select("order_id", "position", net.alias("net_price"),
                        F.round(F.col("p_list_price") * F.lit(1 + vat) - net, 2).alias("gap"))


# ---------------------------------------------------------------- shipments and flags


def line_flags(resolved: DataFrame, shipments: DataFrame) -> DataFrame:
    """Adds ``ok``: enough stock and a printable shipment, or fulfilled by the marketplace."""
    ships = shipments.select(F.col("shipping_id").alias("_sid"), F.col("tracking_number").alias("_tracking"))
    j = resolved.join(ships, resolved["shipping_id"] == ships["_sid"], "left")
    stock_ok = F.coalesce((F.col("quantity") <= F.col("p_net_stock")) & F.col("_tracking").isNotNull(), F.lit(False))
    full = F.coalesce(F.col("logistic_type") == C.FULFILMENT, F.lit(False))
    return j.withColumn("ok", stock_ok | full).drop("_sid", "_tracking")


def rollup_line_flags(flags: DataFrame, policy: str = "all") -> DataFrame:
    """Order-level auto-confirm ('all' lines or the 'last' line), last line's logistic type, kit flag."""
    last = F.struct("position")
    auto = F.bool_and("ok") if policy == "all" else F.max_by("ok", last)
    return flags.groupBy("order_id").agg(
        auto.alias("auto_confirm"), F.max_by("logistic_type", last).alias("logistic_type"),
        F.bool_or(is_kit_sku(F.col("sku"))).alias("is_kit"), F.count(F.lit(1)).cast("int").alias("n_lines"))


def assign_state_warehouse(rolled: DataFrame) -> DataFrame:
    """Warehouse, state, label link and comment; later overrides win (kit, then auto-confirm)."""
    full = F.coalesce(F.col("logistic_type") == C.FULFILMENT, F.lit(False))
    auto = F.coalesce(F.col("auto_confirm"), F.lit(False))
    state = F.when(auto, "sale").when(F.col("is_kit"), "draft").when(full, "sale").otherwise("draft")
    return rolled.select("order_id", F.when(full, "FULL").otherwise("WH").alias("warehouse"), state.alias("state"),
                         (~full).alias("label_link"),
                         F.when(auto, F.lit(C.AUTO_CONFIRM_COMMENT)).otherwise(F.lit(None).cast("string")).alias("comment"))


# ---------------------------------------------------------------- payments


def summarize_payments(latest: DataFrame, single_fee: float = C.SINGLE_ORDER_FEE,
                       cart_fee: float = C.CART_FEE) -> DataFrame:
    """Per order: carts sum all payments (fee 0); single orders keep the last payment (fee 17.5).

    Computed on the payment array of each row, so no explode or shuffle is needed.
    """
    pays = F.col("payments")
    cart = F.col("pack_id").isNotNull()
    last = F.try_element_at(pays, F.lit(-1))

    def total(field: str) -> Column:
        s = F.aggregate(pays, F.lit(0.0).cast("double"), lambda acc, p: acc + F.coalesce(p.getField(field), F.lit(0.0)))
        one = F.coalesce(last.getField(field), F.lit(0.0))
        return F.when(cart, s).otherwise(one).cast("decimal(18,2)")

    return latest.select(
        F.col("id").alias("order_id"), total("shipping_cost").alias("shipping_cost"),
        total("total_paid_amount").alias("total_paid"), total("transaction_amount").alias("transaction_amount"),
        F.when(cart, F.lit(cart_fee)).otherwise(F.lit(single_fee)).cast("decimal(18,2)").alias("fee"),
        last.getField("payment_type").alias("payment_type"), last.getField("status_detail").alias("status_detail"))


def payment_methods(latest: DataFrame) -> DataFrame:
    t = F.try_element_at(F.col("payments"), F.lit(-1)).getField("payment_type")
    m = map_payment_method(t)
    return latest.select(F.col("id").alias("order_id"), t.alias("payment_type"),
                         m.getField("tax_code").alias("tax_code"), m.getField("method_id").cast("int").alias("method_id"))


# ---------------------------------------------------------------- reservations


def qualifying_reservations(latest: DataFrame, products: DataFrame) -> DataFrame:
    """Single-line, non-fulfilment orders matched to a plain (non-kit) product."""
    one = latest.where(F.size("order_items") == 1)
    lines = one.select(F.col("id").alias("order_id"), "date_created",
                       F.col("order_items")[0].alias("it"))
    lines = lines.select("order_id", "date_created",
                         F.coalesce(F.col("it.item.seller_sku"), F.col("it.item.seller_custom_field")).alias("sku"),
                         F.col("it.quantity").alias("quantity"), F.col("it.item.logistic_type").alias("logistic_type"))
    lines = lines.where(~F.coalesce(F.col("logistic_type") == C.FULFILMENT, F.lit(False)))
    stock = ["category", "stock_real", "stock_reserved", "stock_supplier"]
    prod = catalogue_by_sku(products.select("sku", "product_id", *stock)).where(~is_kit_sku(F.col("sku")))
    return lines.join(prod, "sku")


def running_reservations(latest: DataFrame, products: DataFrame) -> DataFrame:
    """Stock each qualifying order sees after earlier orders of the same product reserved theirs.

    Orders of a product are ordered by creation text then id; every one
    reserves its quantity, confirmed or not, so the reserve is a prefix sum.
    """
    q = qualifying_reservations(latest, products)
    # orders of one product are summed per minute of creation first, so a best-selling product is not one task
    minute = F.substring("date_created", 1, 16)
    r = prefix.running_sum(q, ["product_id"], ["date_created", "order_id"], "quantity", minute, "_earlier")
    r = r.withColumn("reserved_before", (F.col("stock_reserved") + F.col("_earlier")).cast("long"))
    avail = net_stock_expr(F.col("sku"), F.col("category"), F.col("stock_real"), F.col("reserved_before"),
                           F.col("stock_supplier"))
    return r.select("order_id", "product_id", "quantity", "reserved_before", avail.cast("long").alias("available"))


def closing_reserves(latest: DataFrame, products: DataFrame) -> DataFrame:
    """Reserved stock per product after all qualifying orders (products without orders unchanged)."""
    q = qualifying_reservations(latest, products).groupBy("product_id").agg(F.sum("quantity").alias("_added"))
    return products.join(q, "product_id", "left").select(
        "product_id", (F.col("stock_reserved") + F.coalesce(F.col("_added"), F.lit(0))).alias("stock_reserved"))


# ---------------------------------------------------------------- ERP upsert


def existing_by_reference(sales_orders: DataFrame) -> DataFrame:
    cur = current_orders(sales_orders, ["so_name", "channel_ref", "state"])
    return first_per_key(cur.select("order_id", "so_name", "channel_ref", "state").where(F.col("channel_ref").isNotNull()),
                         ["channel_ref"], ["order_id"])


def upsert_sales_orders(latest: DataFrame, shipments: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Per incoming order: create when absent; leave a cancelled one; update tracking when both parts exist."""
    inc = latest.select(F.col("id").alias("mp_order_id"), F.col("shipping.id").alias("_sid"))
    ex = existing_by_reference(sales_orders)
    ships = shipments.select(F.col("shipping_id").alias("_sid"), "tracking_method", "tracking_number")
    j = (inc.join(ex, inc["mp_order_id"].cast("string") == ex["channel_ref"], "left")
         .join(ships, "_sid", "left"))
    both = F.col("tracking_method").isNotNull() & F.col("tracking_number").isNotNull()
    action = (F.when(F.col("order_id").isNull(), "create")
              .when(F.col("state") == "cancel", "none")
              .when(both, "update_tracking").otherwise("none"))
    return j.select("mp_order_id", "order_id", action.alias("action"),
                    F.when(action == "update_tracking", format_tracking("tracking_method", "tracking_number"))
                    .alias("new_tracking"), "so_name")


def propagate_tracking(upserts: DataFrame, pickings: DataFrame) -> DataFrame:
    """Each picking of an order whose tracking is updated gets the new tracking text."""
    upd = upserts.where(F.col("action") == "update_tracking").select("order_id", "so_name", "new_tracking")
    j = pickings.select("picking_id", "origin").join(upd, pickings["origin"] == upd["so_name"], "inner")
    return j.select("picking_id", "order_id", F.col("new_tracking").alias("tracking_ref"))


def order_members(sales_orders: DataFrame) -> DataFrame:
    """(order_id, so_name, state, member): marketplace order ids named by each current order's reference."""
    cur = current_orders(sales_orders, ["so_name", "state", "channel_ref"])
    return (cur.select("order_id", "so_name", "state", F.explode(member_ids("channel_ref")).alias("_m"))
            .select("order_id", "so_name", "state", F.col("_m").try_cast("long").alias("member"))
            .where(F.col("member").isNotNull()).distinct())


def find_by_member_order(marketplace_orders: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """For each marketplace order id, the sales order (smallest id) whose reference lists it, as whole ids."""
    ids = marketplace_orders.select(F.col("id").alias("mp_order_id")).distinct()
    members = order_members(sales_orders)
    j = ids.join(members, ids["mp_order_id"] == members["member"], "inner")
    best = j.groupBy("mp_order_id").agg(F.min_by(F.struct("order_id", "so_name"), F.col("order_id")).alias("_s"))
    return best.select("mp_order_id", "_s.order_id", "_s.so_name")


def build_order_notes(sales_orders: DataFrame) -> DataFrame:
    """One note per (order, member): the order name, marked when the order was confirmed."""
    m = order_members(sales_orders)
    note = F.concat(F.col("so_name"), F.when(F.col("state") == "sale", F.lit(" " + C.AUTO_CONFIRM_COMMENT))
                    .otherwise(F.lit("")))
    return m.select("order_id", "member", note.alias("note"))


# ---------------------------------------------------------------- notification results


def ack_notifications(notifications: DataFrame, latest: DataFrame, shipments: DataFrame) -> DataFrame:
    """Every notification once; pending ones with a found order get its status and tracking."""
    res = (latest.select(F.col("id").cast("string").alias("_oid"), F.col("status").alias("_status"),
                         F.col("shipping.id").alias("_sid"))
           .join(shipments.select(F.col("shipping_id").alias("_sid"), F.col("tracking_number").alias("_tracking")),
                 "_sid", "left"))
    pend = F.col("status_order").isNull() | (F.col("status_order") == "")
    j = notifications.join(res, notifications["order_id"] == res["_oid"], "left")
    hit = pend & F.col("_oid").isNotNull()
    return j.select("notification_id", F.when(hit, F.col("_status")).otherwise(F.col("status_order")).alias("status_order"),
                    F.when(hit, F.col("_tracking")).alias("tracking"))
