"""Hand-built cases for every row of the new-order, retry and label-route decision tables.

Each case is one made-up order whose facts (seller account, marketplace order,
shipment, newest label-service answer, outbound picking) trigger exactly one
row of the table; the first matching row must win.
"""

import io
import json
import zipfile
from datetime import datetime

from pyspark.sql import functions as F

from parcelwise.plans import decisions as DC
from parcelwise.sources.tables import LABEL_RESPONSES, LEDGER, MARKETPLACE_ORDERS, SHIPMENTS

T0 = datetime(2024, 5, 15, 12, 0, 0)
SELLER = 111


def label_zip(text="^XA^FDlabel^FS^XZ", member="Etiqueta de envio.txt"):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(member, text)
    return buf.getvalue()


def failure(message):
    return json.dumps({"failed_shipments": [{"message": message}]}).encode()


def market_order(oid, status="paid", seller=SELLER, shipping=None):
    return (oid, None, status, "2024-05-14T10:00:00.000-06:00", "2024-05-14T10:00:00.000-06:00",
            (shipping if shipping is not None else oid * 10,), (seller, "shop"), ("buyer",), (None,), [], [], T0)


# one made-up order per decision row: (order id, seller, marketplace status or None, due, pick class, label body)
NEW_CASES = {
    1: (999, "paid", True, "lacks_attachments", label_zip()),          # unknown seller
    2: (SELLER, None, True, "lacks_attachments", label_zip()),         # order not found
    3: (SELLER, "cancelled", True, "lacks_attachments", label_zip()),  # closed
    4: (SELLER, "paid", False, "lacks_attachments", label_zip()),      # not due
    5: (SELLER, "paid", True, "missing", label_zip()),                 # no picking
    6: (SELLER, "paid", True, "done", label_zip()),                    # picking done
    7: (SELLER, "paid", True, "has_attachments", label_zip()),         # already attached
    8: (SELLER, "paid", True, "lacks_attachments", label_zip()),       # label obtained
    9: (SELLER, "paid", True, "lacks_attachments", failure("Order status is picked_up")),
    10: (SELLER, "paid", True, "lacks_attachments", failure("The shipment is pending: status is pending")),
    11: (SELLER, "paid", True, "lacks_attachments", b"PK\x03\x04broken"),
    12: (SELLER, "paid", True, "lacks_attachments", label_zip(member="other.txt")),
}

NEW_EXPECTED = {
    1: ("reject", "unknown_seller", None, False, False),
    2: ("reject", "order_not_found", None, False, False),
    3: ("reject", "order_closed", None, False, False),
    4: ("defer", None, "not_for_today", False, False),
    5: ("skip", None, None, False, False),
    6: ("skip", None, None, False, False),
    7: ("mark", None, None, False, False),
    8: ("obtained", None, "guide_obtained", True, False),
    9: ("failed", None, "picked_up", False, True),
    10: ("failed", None, "pending", False, False),
    11: ("failed", None, None, False, False),
    12: ("failed", None, None, False, False),
}


def facts(spark, cases):
    known = spark.createDataFrame([market_order(900, seller=SELLER)], MARKETPLACE_ORDERS)
    # known sellers are those of the marketplace orders; the ERP side carries the unknown one
    mp = [market_order(oid, status=c[1], seller=SELLER) for oid, c in cases.items() if c[1] is not None]
    marketplace = known.unionByName(spark.createDataFrame(mp, MARKETPLACE_ORDERS))
    shipments = spark.createDataFrame([(oid * 10, "ready_to_ship", None, None, None, None, [oid]) for oid in cases],
                                      SHIPMENTS)
    bodies = [(oid, oid * 10, T0, 200, c[-1]) for oid, c in cases.items()]
    # an older answer for the same shipment must lose to the newest one
    bodies += [(1000 + oid, oid * 10, datetime(2024, 5, 1), 200, label_zip()) for oid in cases]
    responses = spark.createDataFrame(bodies, LABEL_RESPONSES)
    return marketplace, shipments, responses


def test_new_order_decision_table(spark):
    marketplace, shipments, responses = facts(spark, NEW_CASES)
    worklist = spark.createDataFrame(
        [(oid, f"SO{oid}", str(oid), None, str(c[0]), c[2], "Colecta") for oid, c in NEW_CASES.items()],
        "order_id long, so_name string, channel_ref string, pack_id string, seller_id string, due boolean, "
        "tracking_ref string")
    picks = spark.createDataFrame([(oid, oid * 100, c[3]) for oid, c in NEW_CASES.items() if c[3] != "missing"],
                                  "order_id long, picking_id long, class string")
    out = DC.decide_new_orders(worklist, marketplace, shipments, responses, picks)
    got = {r.order_id: (r.decision, r.reason, r.new_status, r.processed, r.already_printed)
           for r in out.collect()}
    assert got == NEW_EXPECTED
    rows = {r.order_id: r for r in out.collect()}
    assert rows[8].zpl == "^XA^FDlabel^FS^XZ" and rows[8].message.endswith("éxito")
    assert rows[9].message == "Advertencia: Order status is picked_up"
    assert rows[11].message == "Error: bad_archive"
    assert rows[12].message == "Error: missing_label"
    assert rows[5].picking_id is None and rows[6].picking_id == 600


# retry queue cases: (seller, marketplace status or None, panel status today or None, card, label body)
RETRY_CASES = {
    21: (999, "paid", "Envíos de hoy", "Colecta | Hoy", label_zip()),
    22: (SELLER, None, "Envíos de hoy", "Colecta | Hoy", label_zip()),
    23: (SELLER, "cancelled", "Envíos de hoy", "Colecta | Hoy", label_zip()),
    24: (SELLER, "delivered", "Envíos de hoy", "Colecta | Hoy", label_zip()),
    25: (SELLER, "paid", "Próximos días", "Colecta | Lunes", label_zip()),
    26: (SELLER, "paid", "Próximos días", "Colecta | Mañana", label_zip()),
    27: (SELLER, "paid", "Envíos de hoy", "Colecta | Hoy", label_zip()),
    28: (SELLER, "paid", "Envíos de hoy", "Colecta | Hoy", failure("status is shipped")),
    29: (SELLER, "paid", None, None, failure("anything")),
}


def retry_expected(cutoff_passed):
    tomorrow = ("obtained", "guide_obtained", True, False) if cutoff_passed else ("defer", "not_for_today", False, False)
    return {
        21: ("reject", None, False, False),
        22: ("reject", None, False, False),
        23: ("closed", "cancelled", False, False),
        24: ("closed", "delivered", False, False),
        25: ("defer", "not_for_today", False, False),
        26: tomorrow,
        27: ("obtained", "guide_obtained", True, False),
        28: ("failed", "shipped", False, True),
        # no panel status today: the entry's own stored status decides (here ships today)
        29: ("failed", None, False, False),
    }


def retry_queue(spark, cases):
    cols = [f.name for f in LEDGER.fields]
    rows = []
    for oid, c in cases.items():
        r = dict.fromkeys(cols)
        r.update(id=oid + 5000, order_id=oid, so_name=f"SO{oid}", marketplace_reference=str(oid), seller_id=str(c[0]),
                 ml_status="Envíos de hoy", card_name="Colecta | Hoy", tracking_ref="Colecta", status="pending",
                 processed=False, ordered_at=T0, erp_updated_at=T0, updated_at=T0)
        rows.append(tuple(r[k] for k in cols))
    return spark.createDataFrame(rows, LEDGER)


def test_retry_decision_table(spark):
    marketplace, shipments, responses = facts(spark, RETRY_CASES)
    queue = retry_queue(spark, RETRY_CASES)
    today = spark.createDataFrame([(str(oid), c[2], c[3]) for oid, c in RETRY_CASES.items() if c[2] is not None],
                                  "txn_id string, status_name string, card_name string")
    for cutoff_passed in (False, True):
        out = DC.decide_retries(queue, marketplace, shipments, responses, today, cutoff_passed)
        got = {r.order_id: (r.decision, r.new_status, r.new_processed, r.new_printed) for r in out.collect()}
        assert got == retry_expected(cutoff_passed), cutoff_passed


def test_retry_updates_leave_rejects_alone(spark):
    marketplace, shipments, responses = facts(spark, RETRY_CASES)
    queue = retry_queue(spark, RETRY_CASES)
    today = spark.createDataFrame([(str(oid), c[2], c[3]) for oid, c in RETRY_CASES.items() if c[2] is not None],
                                  "txn_id string, status_name string, card_name string")
    decided = DC.decide_retries(queue, marketplace, shipments, responses, today, False)
    upd = {r.id: r for r in DC.retry_updates(decided).collect()}
    assert 5021 not in upd and 5022 not in upd
    assert upd[5027].status == "guide_obtained" and upd[5027].processed and upd[5027].zpl
    assert upd[5028].failure_reason == "Advertencia: status is shipped"
    assert upd[5025].failure_reason is None


def test_new_order_rows_cover_insert_decisions_only(spark):
    marketplace, shipments, responses = facts(spark, NEW_CASES)
    worklist = spark.createDataFrame(
        [(oid, f"SO{oid}", str(oid), None, str(c[0]), c[2], "Colecta", None, None, T0, T0, "Envíos de hoy", "card")
         for oid, c in NEW_CASES.items()],
        "order_id long, so_name string, channel_ref string, pack_id string, seller_id string, due boolean, "
        "tracking_ref string, carrier string, x string, date_order timestamp, write_date timestamp, "
        "status_name string, card_name string")
    picks = spark.createDataFrame([(oid, oid * 100, c[3]) for oid, c in NEW_CASES.items() if c[3] != "missing"],
                                  "order_id long, picking_id long, class string")
    decided = DC.decide_new_orders(worklist, marketplace, shipments, responses, picks)
    rows = DC.new_order_rows(decided, T0)
    assert sorted(r.order_id for r in rows.collect()) == [4, 8, 9, 10, 11, 12]
    assert rows.where(F.col("updated_at") != F.lit(T0)).count() == 0


# label route cases, one or two per row of the ordered route rules:
# (team, stored guide, carrier, label type, label case) -> route
ROUTE_CASES = [
    (("Team_Amazon", None, None, None, None), "no_guide"),
    (("Team_Amazon", "dhl::123", "dhl", "DHL", 5), "carrier"),
    (("Team_Amazon", None, "dhl", None, None), "incomplete"),
    (("team_mercadolibre", "Colecta / SO1", None, None, None), "carrier"),
    (("team_mercadolibre", "estafeta", None, "PaquetExpress", None), "marketplace"),
    (("Team_Walmart", "walmart::fedex 123", "fedex", None, 7), "carrier"),
    (("Team_Coppel", "coppel::x", "dhl", None, 13), "carrier"),
    (("TEAM_MERCADOLIBRE", "Colecta", None, None, None), "marketplace"),
    (("team_mercadolibre", None, None, None, None), "marketplace"),
    (("Team_Amazon", "amazon::123", "colecta", None, 4), "unroutable"),
]


def test_label_route_table(spark):
    from parcelwise.plans.routing import route_expr
    rows = [(i, *case) for i, (case, _) in enumerate(ROUTE_CASES)]
    df = spark.createDataFrame(rows, "i int, team string, guide string, carrier string, label_type string, "
                                     "label_case int")
    r = route_expr(F.col("team"), F.col("guide"), F.col("carrier"), F.col("label_type"), F.col("label_case"))
    got = {row.i: row.route for row in df.select("i", r.alias("route")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(ROUTE_CASES)}


def test_print_gate_reasons(spark):
    from parcelwise.plans.gating import gate_printing
    from parcelwise.sources.tables import ATTACHMENTS, PICKINGS
    # made-up print requests: (order id, route, seller, marketplace reference) -> expected reason
    cases = {
        31: ("carrier", SELLER, None, "no_picking"),
        32: ("carrier", SELLER, None, "no_attachment"),
        33: ("carrier", SELLER, None, "already_printed"),
        34: ("carrier", SELLER, None, None),
        41: ("marketplace", 999, "41", "unknown_seller"),
        42: ("marketplace", SELLER, "4242", "order_not_found"),
        43: ("marketplace", SELLER, "43", "order_closed"),
        44: ("marketplace", SELLER, "44", "no_shipment"),
        45: ("marketplace", SELLER, "45", "shipment_gone"),
        46: ("marketplace", SELLER, "46", "shipment_gone"),
        47: ("marketplace", SELLER, "47", None),
        51: ("no_guide", SELLER, None, "no_guide"),
    }
    routed = spark.createDataFrame([(oid, f"SO{oid}", str(c[1]), c[2], c[0]) for oid, c in cases.items()],
                                   "order_id long, so_name string, seller_id string, channel_ref string, route string")
    pickings = spark.createDataFrame([
        (320, "SO32", "WH/OUT/320", "assigned", 0, False, None, None, None),
        (330, "SO33", "WH/OUT/330", "assigned", 1, True, None, None, None),
        (340, "SO34", "WH/OUT/340", "confirmed", 0, None, None, None, None),
        (341, "SO34", "WH/PICK/341", "assigned", 5, False, None, None, None),
    ], PICKINGS)
    attachments = spark.createDataFrame([(1, "stock.picking", 340, "SO34.txt", b"x", T0)], ATTACHMENTS)
    orders = [market_order(43, status="cancelled"), market_order(45), market_order(46), market_order(47),
              market_order(41)]
    no_ship = list(market_order(44))
    no_ship[5] = (None,)
    marketplace = spark.createDataFrame([*orders, tuple(no_ship)], MARKETPLACE_ORDERS)
    shipments = spark.createDataFrame([
        (450, "delivered", None, "T45", "m", None, [45]),
        (460, "ready_to_ship", "picked_up", "T46", "m", None, [46]),
        (470, "ready_to_ship", "ready_to_print", "T47", "m", None, [47]),
        (410, "ready_to_ship", None, "T41", "m", None, [41]),
    ], SHIPMENTS)
    out = gate_printing(routed, pickings, attachments, marketplace, shipments).collect()
    assert {r.order_id: r.reason for r in out} == {oid: c[3] for oid, c in cases.items()}
    assert all(r.printable == (r.reason is None) for r in out)
