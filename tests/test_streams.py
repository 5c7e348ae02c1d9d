"""Streams restarted between arrivals must equal their batch forms over all the data.

Each test lands a table in two parts: the first part is streamed to the end, the
query stops, the second part lands, and the query restarts from the same
checkpoint. Splitting snapshots by id keeps late rows (older times behind
newer ids) in the second part.
"""

import os
from datetime import datetime

from pyspark.sql import functions as F

from parcelwise.plans.cycle import reconcile_cycle
from parcelwise.sources.tables import SCHEMAS, Tables
from parcelwise.streaming import admit_once as AO
from parcelwise.streaming import daily_latest as DL
from parcelwise.streaming import lifecycle as LC
from parcelwise.streaming import reconcile_stream as RS
from parcelwise.streaming.common import rocksdb_state, run_available

from tests.test_cycle import AS_OF, MARK, SINCE


def land(spark, df, folder, part):
    df.write.mode("overwrite").parquet(os.path.join(folder, f"part={part}"))


def stream_of(spark, name, folder):
    return spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true").parquet(folder)


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_daily_latest_survives_restart_with_late_rows(spark, sf_dir, scratch):
    snaps = Tables(spark, sf_dir).status_snapshots
    cut = snaps.approxQuantile("snapshot_id", [0.6], 0.0)[0]
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    land(spark, snaps.where(F.col("snapshot_id") <= cut), landing, 1)
    DL.run_daily_latest(spark, stream_of(spark, "status_snapshots", landing), state)
    land(spark, snaps.where(F.col("snapshot_id") > cut), landing, 2)
    got = DL.run_daily_latest(spark, stream_of(spark, "status_snapshots", landing), state)
    want = rows(DL.daily_latest(snaps), DL.COLUMNS)
    assert rows(got, DL.COLUMNS) == want
    # each arrival wrote only what it changed, and a restart with nothing new changes nothing
    written = spark.read.parquet(f"{state}/daily_latest/changes").groupBy("version").count().orderBy("version").collect()
    assert len(written) >= 2 and all(0 < r["count"] < len(want) for r in written)
    assert rows(DL.run_daily_latest(spark, stream_of(spark, "status_snapshots", landing), state), DL.COLUMNS) == want


def test_admitted_keys_survive_restart(spark, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    versions = t.sales_orders
    cut = F.lit(datetime(2024, 4, 15))
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    out, ck = f"{state}/admitted", f"{state}/checkpoint"
    first = versions.where(F.col("write_date") < cut)
    second = versions.where(F.col("write_date") >= cut)
    land(spark, first, landing, 1)
    run_available(AO.start_admit_once(stream_of(spark, "sales_orders", landing), t.ledger, out, ck))
    # the second arrival repeats every version of the first: nothing may be admitted twice
    land(spark, second.unionByName(first), landing, 2)
    run_available(AO.start_admit_once(stream_of(spark, "sales_orders", landing), t.ledger, out, ck))
    got = spark.read.parquet(out).select(*AO.COLUMNS)
    want = AO.admit_once(versions, t.ledger)
    assert got.count() == got.select("order_id").distinct().count()
    assert rows(got, AO.COLUMNS) == rows(want, AO.COLUMNS)


def test_lifecycle_follows_orders_across_restarts(spark, scratch):
    """Made-up snapshots: released at the cut-off without a new one, expired after 60 days, ended by the ledger."""
    keys = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", 5)], "key string, order_id long")

    def arrive(snapshots, entries=()):
        for name, rows_ in (("status_snapshots", snapshots), ("ledger", entries)):
            schema = SCHEMAS[name]
            spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows_], schema).write.mode("append").parquet(f"{scratch}/{name}")
        streams = [spark.readStream.schema(SCHEMAS[n]).parquet(f"{scratch}/{n}") for n in ("status_snapshots", "ledger")]
        got = LC.run_lifecycle(spark, *streams, keys, f"{scratch}/state").selectExpr("order_id", "phase", "date_format(at, 'MM-dd HH')")
        return sorted(tuple(r) for r in got.collect())

    def panel(txn, at, status, card=None):
        return {"txn_id": txn, "inserted_at": at, "status_name": status, "card_name": card}

    soon, today = "Próximos días", "Envíos de hoy"
    first = [panel("a", datetime(2024, 3, 1, 15), soon, "Colecta | Mañana"), panel("b", datetime(2024, 3, 1, 15), soon),
             panel("c ", datetime(2024, 3, 1, 15), soon), panel("c", datetime(2024, 3, 1, 16), today)]
    began = [(1, "deferred", "03-01 15"), (2, "deferred", "03-01 15"), (3, "deferred", "03-01 15"), (3, "pending", "03-01 16")]
    assert arrive(first) == began
    done = [{"order_id": 3, "updated_at": datetime(2024, 3, 2), "status": "guide_obtained"}]
    later = [(1, "pending", "03-01 20"), (2, "expired", "04-30 15"), (3, "terminal", "03-02 00"), (4, "pending", "05-20 15")]
    assert arrive([panel("d", datetime(2024, 5, 20, 15), today)], done) == sorted(began + later)
    # months late: the only event of order 5 still counts, and that of order 4 is noted but doesn't move it
    late = arrive([panel("e", datetime(2024, 3, 10, 15), soon), panel("d", datetime(2024, 4, 1, 15), soon)])
    assert late == sorted(began + later + [(5, "deferred", "03-10 15"), (5, "expired", "05-09 15"), (4, "deferred", "04-01 15")])
    noted = spark.read.parquet(f"{scratch}/state/phase_changes").where("late").collect()
    assert [(r.order_id, r.phase) for r in noted] == [(4, "deferred")]


def test_lifecycle_keeps_state_by_block_of_orders(spark, scratch):
    """A made-up cart of 3,000 orders, in two blocks: each block is one state, each order still changes on its own."""
    ids = range(4096 * 5 - 1000, 4096 * 5 + 2000)
    keys = spark.createDataFrame([("cart", i) for i in ids] + [("single", 7)], "key string, order_id long")
    at = [datetime(2024, 3, 1, 15), datetime(2024, 3, 2, 15), datetime(2024, 3, 3, 15)]
    snapshots = [(1, "cart", "Próximos días", None, None, at[0]), (2, "cart", "Envíos de hoy", None, None, at[1]), (3, "single", "Envíos de hoy", None, None, at[1])]
    done = {"order_id": ids[0], "updated_at": at[2], "status": "guide_obtained"}
    for name, rows_ in (("status_snapshots", snapshots), ("ledger", [tuple(done.get(n) for n in SCHEMAS["ledger"].names)])):
        spark.createDataFrame(rows_, SCHEMAS[name]).write.parquet(f"{scratch}/{name}")
    streams = [spark.readStream.schema(SCHEMAS[n]).parquet(f"{scratch}/{n}") for n in ("status_snapshots", "ledger")]
    got = rows(LC.run_lifecycle(spark, *streams, keys, f"{scratch}/state"), ["order_id", "phase", "at"])
    assert got == sorted([(i, p, t) for i in ids for p, t in (("deferred", at[0]), ("pending", at[1]))]
                         + [(7, "pending", at[1]), (ids[0], "terminal", at[2])])
    with rocksdb_state(spark):
        states = spark.read.format("statestore").option("stateVarName", "block").load(f"{scratch}/state/checkpoint")
        assert states.count() == 3


def test_stream_reconcile_restart_applies_each_batch_once(spark, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    versions = t.sales_orders
    cut = versions.approxQuantile("order_id", [0.5], 0.0)[0]
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    land(spark, versions.where(F.col("order_id") <= cut), landing, 1)
    RS.run_stream_reconcile(t, stream_of(spark, "sales_orders", landing), state, AS_OF, SINCE, MARK)
    land(spark, versions.where(F.col("order_id") > cut), landing, 2)
    after_two = RS.run_stream_reconcile(t, stream_of(spark, "sales_orders", landing), state, AS_OF, SINCE, MARK)
    ids = [r.id for r in after_two.select("id").collect()]
    assert len(ids) == len(set(ids))
    assert {r.id for r in t.ledger.select("id").collect()} <= set(ids)
    again = RS.run_stream_reconcile(t, stream_of(spark, "sales_orders", landing), state, AS_OF, SINCE, MARK)
    assert sorted(r.id for r in again.select("id").collect()) == sorted(ids)


def test_new_snapshots_start_a_cycle(spark, small_dir, scratch):
    from parcelwise.plans.runs import last_run
    t = Tables(spark, small_dir)
    land(spark, t.sales_orders, f"{scratch}/orders", 1)
    for run in (0, 1):
        land(spark, t.status_snapshots.where(F.col("snapshot_id") % 2 == run), f"{scratch}/snapshots", run)
        orders, snapshots = stream_of(spark, "sales_orders", f"{scratch}/orders"), stream_of(spark, "status_snapshots", f"{scratch}/snapshots")
        ledger = RS.run_stream_reconcile(t, orders, f"{scratch}/state", AS_OF, SINCE, MARK, snapshots)
        assert last_run(spark, f"{scratch}/state") == run and ledger.count() >= t.ledger.count()


def test_touched_orders_give_the_ledger_of_a_full_cycle(spark, small_dir, scratch):
    """Few orders and snapshots arrive late; following them must change the ledger as a cycle over everything does."""
    t, got = Tables(spark, small_dir), {}
    for part, late in ((0, F.col("order_id") % 10 > 0), (1, F.col("order_id") % 10 == 0)):
        land(spark, t.sales_orders.where(late), f"{scratch}/orders", part)
        land(spark, t.status_snapshots.where((F.col("snapshot_id") % 20 == 0) == bool(part)), f"{scratch}/snapshots", part)
        for touched_only in (True, False):
            orders, snapshots = stream_of(spark, "sales_orders", f"{scratch}/orders"), stream_of(spark, "status_snapshots", f"{scratch}/snapshots")
            seen = Tables(spark, small_dir)
            seen.__dict__["status_snapshots"] = spark.read.schema(SCHEMAS["status_snapshots"]).option(
                "recursiveFileLookup", "true").parquet(f"{scratch}/snapshots")
            got[touched_only] = RS.run_stream_reconcile(seen, orders, f"{scratch}/{touched_only}", AS_OF, SINCE, MARK, snapshots, touched_only)
    columns = [c for c in t.ledger.columns if c != "updated_at"]
    assert rows(got[True], columns) == rows(got[False], columns)
    changed = spark.read.parquet(f"{scratch}/True/ledger/changes").where("version > 0").count()
    assert 0 < changed < t.ledger.count() / 10


def test_lookback_stream_survives_restart(spark, sf_dir, scratch):
    from parcelwise.plans.ledger import changed_since_mark
    from parcelwise.streaming import incremental as INC
    versions = Tables(spark, sf_dir).sales_orders
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    cut = F.lit(datetime(2024, 5, 1))
    land(spark, versions.where(F.col("write_date") < cut), landing, 1)
    INC.run_incremental(spark, stream_of(spark, "sales_orders", landing), MARK, state)
    # the later arrival carries newer versions of orders already stored, and repeats old ones
    land(spark, versions, landing, 2)
    got = INC.run_incremental(spark, stream_of(spark, "sales_orders", landing), MARK, state)
    want = changed_since_mark(versions, MARK).select(*INC.COLUMNS)
    assert rows(got, INC.COLUMNS) == rows(want, INC.COLUMNS)


def test_streams_go_on_after_an_arrival_that_left_nothing(spark, scratch):
    from parcelwise.sources.tables import LEDGER
    from parcelwise.streaming import incremental as INC
    versions = spark.createDataFrame(
        [{"order_id": 1, "so_name": "S1", "channel_ref": "a", "write_date": datetime(2024, 1, 1)},
         {"order_id": 2, "so_name": "S2", "channel_ref": "b", "write_date": datetime(2024, 5, 9)}], SCHEMAS["sales_orders"])
    ledger = spark.createDataFrame([{"id": 1, "marketplace_reference": "a"}], LEDGER)
    landing = os.path.join(scratch, "landing")
    for part, want in ((1, []), (2, [2])):
        land(spark, versions.where(F.col("order_id") == part), landing, part)
        orders = stream_of(spark, "sales_orders", landing)
        admitted = AO.run_admit_once(spark, orders, ledger, f"{scratch}/admit")
        recent = INC.run_incremental(spark, orders, MARK, f"{scratch}/recent")
        assert [r.order_id for r in admitted.collect()] == want == [r.order_id for r in recent.collect()]


def test_import_takes_each_order_once_across_restarts(spark, scratch):
    """Made-up notifications: a cart told by one order, an order told twice, one without an answer, and no order id."""
    from parcelwise.sources import tables as T
    from parcelwise.streaming.import_stream import run_import

    def rows(schema, *records):
        return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in records], schema)

    item = lambda sku: [((None, "x", sku, None, None), 2, 1.25)]
    orders = rows(T.MARKETPLACE_ORDERS, {"id": 1, "pack_id": 9, "status": "paid", "shipping": (5,), "order_items": item("A")},
                  {"id": 2, "pack_id": 9, "status": "paid", "shipping": (5,), "order_items": item("A")},
                  {"id": 3, "status": "paid", "shipping": (6,), "order_items": item("A")},
                  {"id": 4, "status": "paid", "shipping": (7,), "order_items": item("B")})
    ships = spark.createDataFrame([(5, "n", "m", [1, 2]), (6, "n", "m", [3])],
                                  "shipping_id long, tracking_number string, tracking_method string, order_ids array<long>")
    known = rows(T.SALES_ORDERS, {"order_id": 1, "so_name": "SO1", "channel_ref": "pack:3,33", "write_date": datetime(2024, 5, 1)})
    products = rows(T.PRODUCTS, {"product_id": 1, "sku": "A", "name": "a", "list_price": 1.0, "gross_price": 1.0})

    def arrive(*ids):
        rows(T.INCOMING_NOTIFICATIONS, *[{"notification_id": i, "order_id": o} for i, o in enumerate(ids)]).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(T.INCOMING_NOTIFICATIONS).parquet(f"{scratch}/in")
        out = run_import(spark, stream, orders, ships, known, products, f"{scratch}/state").collect()
        return {r.mp_order_id: (r.action, r.tracking, r.reference, None if r.amount is None else float(r.amount)) for r in out}, len(out)

    cart = {1: ("create", None, "pack:1,2", 2.5), 2: ("create", None, "pack:1,2", 2.5)}
    assert arrive("1 ", "1", "claim-3", None) == (cart, 2)
    rest = {3: ("update_tracking", "m/n", None, 2.5), 4: ("rejected", None, None, None), 8: ("rejected", None, None, None)}
    assert arrive("2", "3", "4", "8") == (cart | rest, 5)
    # the answer about order 8 lands after its notification, which nobody repeats
    orders = orders.unionByName(rows(T.MARKETPLACE_ORDERS, {"id": 8, "status": "paid", "shipping": (8,), "order_items": []}))
    assert arrive("1") == (cart | rest | {8: ("create", None, "8", None)}, 5)
    reserved = spark.read.parquet(f"{scratch}/state/reserved").groupBy("product_id").sum("quantity").collect()
    assert [tuple(r) for r in reserved] == [(1, 4)]
