"""Label runs with their own rules, decided on rows made up for the tests."""

import io
import zipfile
from datetime import datetime

import pytest

from parcelwise.plans import profiles as P
from parcelwise.plans.runs import listed_orders, run_listing
from parcelwise.sources import tables as T

AS_OF, SINCE, DAY = datetime(2024, 5, 15, 21), datetime(2024, 5, 1), datetime(2024, 5, 15, 15)


def rows(spark, schema, *records):
    names = schema.names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schema)


def order(number, **other):
    return {"order_id": number, "so_name": f"SO{number}", "channel_ref": str(1000 + number), "seller_id": "7",
            "team": "Team_MercadoLibre", "tracking_ref": "Flex", "state": "sale", "locked": True, "write_date": DAY, **other}


def label_zip():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("Etiqueta de envio.txt", "^XA^FS^XZ")
    return out.getvalue()


def panel(spark, numbers, **other):
    return rows(spark, T.STATUS_SNAPSHOTS, *[{"snapshot_id": n, "txn_id": str(1000 + n), "status_name": "Envíos de hoy",
                                             "sub_status_name": "Etiquetas por imprimir", "card_name": "Colecta | Mañana",
                                             "inserted_at": DAY, **other} for n in numbers])


def marketplace(spark, numbers, closed=()):
    return rows(spark, T.MARKETPLACE_ORDERS, *[{"id": 1000 + n, "status": "cancelled" if n in closed else "paid", "shipping": (n,),
                                               "seller": (7, "tienda"), "fetched_at": DAY} for n in numbers])


def answers(spark, labelled, failed):
    return rows(spark, T.LABEL_RESPONSES, *[{"response_id": n, "shipping_id": n, "requested_at": DAY, "http_status": 200,
                                            "body": label_zip() if n in labelled else b"no label"} for n in (*labelled, *failed)])


def test_locked_orders_carry_their_labels(spark, scratch):
    orders = rows(spark, T.SALES_ORDERS, order(1), order(2, tracking_ref="Colecta"), order(3), order(4), order(5), order(6),
                  order(7, locked=False), order(8, state="done"), order(9, tracking_ref="Flex/1"))
    snaps = panel(spark, range(1, 10))
    files = rows(spark, T.ATTACHMENTS, {"id": 1, "owner_type": "sale.order", "owner_id": 3},
                 {"id": 2, "owner_type": "stock.picking", "owner_id": 1})
    ledger = rows(spark, T.LEDGER)
    got = P.label_locked_orders(orders, snaps, ledger, marketplace(spark, (1, 2, 3, 4, 5), closed=(5,)), files,
                                answers(spark, (1, 2, 3), (4,)), AS_OF, SINCE)
    assert {r.order_id: (r.outcome, r.response_id, r.new_tracking, r.new_carrier) for r in got.collect()} == {
        1: ("obtained", 1, "Flex / SO1", "Logistica interna"), 2: ("obtained", 2, "Colecta / SO2", None),
        3: ("has_label", None, "Flex / SO3", None), 4: ("failed", 4, None, None), 5: ("rejected", None, None, None),
        6: ("rejected", None, None, None)}
    P.write_label_run(got, ledger, AS_OF, scratch)
    logged = spark.read.parquet(f"{scratch}/ledger").collect()
    assert {r.order_id: r.status for r in logged} == {1: "guide_obtained", 2: "guide_obtained", 4: "pending"}
    owners = spark.read.parquet(f"{scratch}/attachments").collect()
    assert {(r.owner_type, r.owner_id) for r in owners} == {("sale.order", 1), ("sale.order", 2)}


def test_early_run_reads_chosen_cards_only(spark):
    orders = rows(spark, T.SALES_ORDERS, *[order(n, state="done") for n in range(1, 7)])
    later = panel(spark, (1,), snapshot_id=99, card_name="Colecta | Hoy", inserted_at=datetime(2024, 5, 15, 16))
    snaps = panel(spark, range(1, 6)).union(panel(spark, (6,), sub_status_name="Otro")).union(later)
    transfers = rows(spark, T.PICKINGS, *[{"picking_id": n, "origin": f"SO{n}", "name": "WH/OUT/1", "state": "done" if n == 2 else "assigned",
                                          "attachment_count": int(n == 3)} for n in (1, 2, 3, 5)])
    got = P.label_tomorrow_early(orders, snaps, rows(spark, T.LEDGER), marketplace(spark, range(1, 7), closed=(5,)), transfers,
                                 answers(spark, (1, 2, 3), ()), AS_OF, SINCE, ["Colecta | Mañana"])
    assert {r.order_id: r.outcome for r in got.collect()} == {
        1: "obtained", 2: "no_transfer", 3: "has_label", 4: "no_transfer", 5: "rejected"}


@pytest.fixture()
def tables(spark):
    class Given:
        pass

    t = Given()
    t.spark = spark
    t.sales_orders = rows(spark, T.SALES_ORDERS, order(1, state="done", write_date=datetime(2024, 5, 12)),
                          order(2, state="done", write_date=datetime(2024, 5, 14)),
                          order(3, state="done", write_date=datetime(2024, 4, 21), channel_ref=None, pack_id="1003"))
    days = [datetime(2024, 5, d, 15) for d in (13, 14)]
    t.status_snapshots = panel(spark, (1, 3), inserted_at=days[0]).union(panel(spark, (1, 2, 3), inserted_at=days[1]))
    t.ledger = rows(spark, T.LEDGER)
    return t


def test_runs_go_on_from_mark_and_ledger(spark, scratch, tables):
    first, second, mark = datetime(2024, 5, 13, 21), datetime(2024, 5, 14, 21), datetime(2024, 5, 10)
    for _ in range(2):
        run_listing(tables, scratch, 0, first, mark)
        run_listing(tables, scratch, 1, second, mark)
        got = listed_orders(spark, scratch).selectExpr("date_format(run_at, 'dd')", "date_format(since, 'MM-dd')", "order_id").collect()
        assert sorted(map(tuple, got)) == [("13", "04-20", 1), ("13", "04-20", 3), ("14", "04-22", 2)]
