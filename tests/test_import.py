"""The import run: cases with made-up orders, and properties over whole tables.

Every order in the queue belongs to exactly one sales order, stock is what earlier orders left, and only orders that the
ERP lacks are created.
"""

import os
import re
from collections import Counter
from datetime import datetime

import pytest

from parcelwise.jobs import imports, reports
from parcelwise.plans.assembly import SALES_ORDER_FIELDS, import_orders
from parcelwise.plans.imports import order_members
from parcelwise.sources import tables as T
from parcelwise.sources.tables import Tables

FOLDERS = ["sf_dir", "odd_dir"]
AT = datetime(2024, 5, 1)
#: Shipments of the made-up orders: a cart whose tracking is complete, single ones with and without.
TRACKED, HALF_TRACKED, CART_SHIPMENT = 900, 901, 902
CART = "200000000001"


def run(spark, tables):
    return imports._import(Tables(spark, tables))


def order(order_id, items, minute=0, status="paid", shipping=TRACKED, pack=None, logistic="drop_off"):
    """A made-up marketplace order of (sku, quantity) lines."""
    items = [((f"L{i}", "title", sku, None, logistic), quantity, 116.0) for i, (sku, quantity) in enumerate(items)]
    created = f"2024-05-01T10:{minute:02d}:00.000-06:00"
    return (order_id, pack, status, created, created, (shipping,), (1, "shop"), ("buyer",), ((False,),), items,
            [("credit_card", "visa", "accredited", 0.0, 116.0, 116.0)], AT)


def made_up_import(spark, orders, known=(), queue=None):
    """Import ``orders``; ``known`` gives (order_id, reference, state) of orders the ERP has."""
    products = [(1, "A", "hammer", "tools", 100.0, 116.0, 11, 0, 0, None), (2, "B", "saw", "tools", 50.0, 58.0, 6, 0, 0, None),
                (3, "COMBO-AB", "set", "kits", 150.0, 174.0, 99, 0, 0, [(1, 2), (2, 1)]), (4, "COMBO-X", "set", "kits", 1.0, 1.0, 99, 0, 0, [(77, 1)])]
    shipments = [(TRACKED, "ready_to_ship", None, "T1", "DHL", None, [1]), (HALF_TRACKED, "pending", None, None, "", None, [1]),
                 (CART_SHIPMENT, "ready_to_ship", None, "T2", "DHL", None, [o[0] for o in orders if o[1]])]
    queue = queue or [(o[0], CART if o[1] else None) for o in orders]
    notifications = [(i, 1, i, "1", cart, str(o), None, AT) for i, (o, cart) in enumerate(queue)]
    erp = [(i, f"SO{i}", ref, state, AT) for i, ref, state in known]
    sales = spark.createDataFrame(erp, "order_id long, so_name string, channel_ref string, state string, write_date timestamp")
    return import_orders(spark.createDataFrame(notifications, T.NOTIFICATIONS), spark.createDataFrame(orders, T.MARKETPLACE_ORDERS),
                         spark.createDataFrame(shipments, T.SHIPMENTS), spark.createDataFrame(products, T.PRODUCTS), sales)


def test_no_confirmed_order_exceeds_the_stock_it_saw(spark):
    # 10 of A and 5 of B can be sold; one of each is held back.
    orders = [order(5, [("A", 4)], 1), order(4, [("COMBO-AB", 2)], 2), order(3, [("A", 3)], 3), order(2, [("A", 2), ("B", 3)], 4),
              order(1, [("B", 3)], 5), order(6, [("A", 50)], 0, logistic="fulfillment"), order(7, [("A", 9)], 0, status="cancelled"),
              order(8, [("B", 1)], 6, shipping=HALF_TRACKED), order(9, [("COMBO-X", 1)], 7)]
    out = made_up_import(spark, orders)
    confirmed = {o.members[0]: o.auto_confirm for o in out["outcomes"].collect()}
    left, expected = {"A": 10, "B": 5}, {}
    for o in sorted(orders, key=lambda o: (o[3], o[0])):
        needs = Counter()
        for (_, _, sku, _, logistic), quantity, _ in o[9]:
            if logistic != "fulfillment" and o[2] != "cancelled":
                needs.update({"A": 2 * quantity, "B": quantity} if sku == "COMBO-AB" else {sku: quantity})
        fits = all(n <= left.get(sku, 0) for sku, n in needs.items())
        expected[o[0]] = o[9][0][0][4] == "fulfillment" or (fits and o[5][0] == TRACKED)
        for sku, n in needs.items():
            left[sku] = left.get(sku, 0) - n
    del expected[7], confirmed[7]
    assert confirmed == expected and sorted(confirmed.values()) == [False] * 5 + [True] * 3
    assert {r.product_id: r.stock_reserved for r in out["reserves"].collect()} == {1: 10 - left["A"], 2: 5 - left["B"], 3: 0, 4: 0}


def test_new_members_of_a_known_cart_are_created(spark):
    orders = [order(i, [("A", 1)], pack=2000, shipping=CART_SHIPMENT) for i in (11, 12, 13)]
    out = made_up_import(spark, orders, known=[(1, "pack:11", "done")], queue=[(11, CART), (12, None)])
    got = {tuple(o.members): (o.action, o.reference, o.new_tracking, o.so_name) for o in out["outcomes"].collect()}
    assert got == {(11,): ("tracking_updated", "11", "DHL/T2", "SO1"), (12, 13): ("created", "pack:12,13", None, None)}
    assert {r.order_id for r in out["reservations"].collect()} == {12, 13}


def test_known_orders_reserve_nothing_and_keep_whole_tracking(spark):
    orders = [order(1, [("A", 1)]), order(2, [("A", 1)], shipping=HALF_TRACKED), order(3, [("A", 1)], status="cancelled"), order(4, [("A", 1)]),
              order(5, [("nothing", 1)]), order(6, [("A", 1), ("B", 2)])]
    known = [(10, "1", "done"), (20, "2", "done"), (30, "3", "done"), (40, "4", "cancel")]
    out = made_up_import(spark, orders, known, queue=[(i, None) for i in range(1, 8)])
    got = {o.members[0]: (o.action, o.reason, o.new_tracking) for o in out["outcomes"].collect()}
    assert got == {1: ("tracking_updated", None, "DHL/T1"), 2: ("unchanged", None, None), 3: ("unchanged", None, None), 4: ("unchanged", None, None),
                   5: ("rejected", "unknown_sku", None), 6: ("created", None, None), 7: ("rejected", "order_not_found", None)}
    assert {(r.order_id, r.product_id) for r in out["reservations"].collect()} == {(6, 1), (6, 2)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_each_queued_order_is_in_one_sales_order(spark, request, folder):
    tables = request.getfixturevalue(folder)
    outcomes = run(spark, tables)["outcomes"].collect()
    queued = {r.member_order for r in imports.expand_packs(spark, tables).collect()}
    assert Counter(m for o in outcomes for m in o.members) == Counter(queued)
    known = {r.member for r in order_members(Tables(spark, tables).sales_orders).collect()}
    for o in outcomes:
        assert (o.order_id is not None) == bool(known & set(o.members))
        assert (o.reason is not None) == (o.action == "rejected")
        assert o.new_tracking is None or not (o.new_tracking.startswith("/") or o.new_tracking.endswith("/"))
    assert outcomes


@pytest.mark.parametrize("folder", FOLDERS)
def test_each_cart_chunk_has_its_sales_order(spark, request, folder):
    tables = request.getfixturevalue(folder)
    orders = imports.assemble_sales_orders(spark, tables)
    assert orders.columns == SALES_ORDER_FIELDS
    orders = orders.collect()
    queued = {r.member_order for r in imports.chunk_carts(spark, tables).collect()}
    assert Counter(m for o in orders for m in o.members) == Counter(queued) and orders
    for o in orders:
        assert 1 <= len(o.members) <= 10
        if o.cart_type == "CARRITO":
            assert o.reference == "pack:" + ",".join(str(m) for m in o.members)
        else:
            assert len(o.members) == 1 and o.reference == str(o.members[0])
        assert {ln.member_order for ln in o.lines} <= set(o.members)
        assert o.state in ("sale", "draft")
        if o.comment == "AUTOCONFIRMADO":
            assert o.state == "sale" and o.auto_confirm


@pytest.mark.parametrize("folder", FOLDERS)
def test_notes_name_each_member_once(spark, request, folder):
    tables = request.getfixturevalue(folder)
    out = run(spark, tables)
    members = Counter(m for o in out["orders"].collect() for m in o.members)
    notes = Counter(n.member for n in out["notes"].collect())
    assert notes == members


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_line_skus_matches_python(spark, request, folder):
    tables = request.getfixturevalue(folder)
    lines = run(spark, tables)["lines"].collect()
    want = Counter()
    for ln in lines:
        m = re.match(r"\[([^\]]+)\]", ln.name or "")
        if m:
            want[(ln.order_id, ln.position, ln.component, m.group(1))] += 1
    got = Counter((r.order_id, r.position, r.component, r.sku) for r in imports.extract_line_skus(spark, tables).collect())
    assert got == want
    assert sum(want.values()) > 0


def test_allocation_writes_closing_reserves(spark, small_dir, scratch):
    reports.write_allocation(spark, small_dir, f"{scratch}/stock")
    needed = Counter()
    for r in reports.allocate_stock(spark, small_dir).collect():
        needed[r.product_id] += r.needed
    before = {r.product_id: r.stock_reserved for r in Tables(spark, small_dir).products.collect()}
    after = {r.product_id: r.stock_reserved for r in spark.read.parquet(f"{scratch}/stock/reserves").collect()}
    assert after == {p: n + needed[p] for p, n in before.items()} and after != before


def test_import_round_trip(spark, sf_dir, scratch):
    out_dir = os.path.join(scratch, "import")
    imports.write_import(spark, sf_dir, out_dir)
    want = run(spark, sf_dir)
    for name in ("orders", "rejects", "updates", "reserves", "notes"):
        back = spark.read.parquet(os.path.join(out_dir, name))
        assert back.count() == want[name].count(), name


def test_acknowledged_queue_keeps_every_notification(spark, small_dir, scratch):
    imports.write_acknowledged(spark, small_dir, f"{scratch}/queue")
    queue, before = spark.read.parquet(f"{scratch}/queue"), Tables(spark, small_dir).notifications
    assert queue.count() == before.count() and set(queue.columns) == {*before.columns, "tracking"}
    assert queue.where("status_order IS NOT NULL").count() > before.where("status_order IS NOT NULL").count()
