"""Properties of the ledger run: appends are deterministic and idempotent, the mark never falls,
and a second run over its own output adds no ledger rows."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelwise.jobs import reconcile
from parcelwise.plans.cycle import reconcile_cycle, write_cycle
from parcelwise.plans.ledger import advance_checkpoint
from parcelwise.sources.tables import LEDGER, Tables

AS_OF = datetime(2024, 5, 15, 21, 0, 0)
SINCE = datetime(2024, 5, 1)
MARK = datetime(2024, 5, 10)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_append_ledger_contract(spark, request, folder):
    tables = request.getfixturevalue(folder)
    old = pq.read_table(os.path.join(tables, "ledger.parquet")).to_pylist()
    old_ids = {r["id"] for r in old}
    worklist = {r.order_id: r for r in reconcile.dispatch_worklist(spark, tables).collect() if not r.due}
    first = reconcile.append_ledger(spark, tables).collect()
    second = reconcile.append_ledger(spark, tables).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second)), "ids and rows are the same on every run"
    kept = {r.id: r for r in first if r.id in old_ids}
    assert len(kept) == len(old)
    for o in old:
        k = kept[o["id"]]
        assert (k.order_id, k.status, k.marketplace_reference) == (o["order_id"], o["status"], o["marketplace_reference"])
    new = [r for r in first if r.id not in old_ids]
    assert len({r.id for r in new}) == len(new)
    assert all(r.id > max(old_ids) for r in new)
    assert sorted(r.order_id for r in new) == sorted(worklist)
    for r in new:
        w = worklist[r.order_id]
        assert (r.so_name, r.marketplace_reference, r.pack_id, r.ml_status, r.card_name) == (
            w.so_name, w.channel_ref, w.pack_id, w.status_name, w.card_name)
        assert (r.status, r.processed, r.already_printed) == ("not_for_today", False, False)


def test_advance_checkpoint_never_falls(spark):
    rows = spark.createDataFrame([(datetime(2024, 5, 12),), (datetime(2024, 5, 14),)], "write_date timestamp")
    empty = rows.limit(0)
    assert advance_checkpoint(MARK, rows).first()[0] == datetime(2024, 5, 14)
    assert advance_checkpoint(datetime(2024, 6, 1), rows).first()[0] == datetime(2024, 6, 1)
    assert advance_checkpoint(MARK, empty).first()[0] == MARK
    assert advance_checkpoint(None, rows).first()[0] == datetime(2024, 5, 14)


def run_cycle(spark, tables, ledger):
    t = Tables(spark, tables)
    return reconcile_cycle(t.sales_orders, t.status_snapshots, ledger, t.pickings, t.attachments, t.label_responses,
                           t.shipments, t.marketplace_orders, AS_OF, SINCE, MARK)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_second_run_adds_no_ledger_rows(spark, request, folder, scratch):
    tables = request.getfixturevalue(folder)
    t = Tables(spark, tables)
    first = run_cycle(spark, tables, t.ledger)
    out1 = os.path.join(scratch, "run1")
    write_cycle(first, out1)
    ledger1 = spark.read.schema(LEDGER).parquet(f"{out1}/ledger")
    ids1 = {r.id for r in ledger1.select("id").collect()}
    old_ids = {r.id for r in t.ledger.select("id").collect()}
    assert old_ids <= ids1
    assert len(ids1) == ledger1.count(), "ledger ids stay unique"
    second = run_cycle(spark, tables, ledger1)
    ids2 = {r.id for r in second["ledger"].select("id").collect()}
    assert ids2 == ids1
    assert second["ledger"].count() == len(ids1)


def test_cycle_outputs_are_consistent(spark, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    out = run_cycle(spark, sf_dir, t.ledger)
    base = os.path.join(scratch, "run")
    write_cycle(out, base)
    ledger = spark.read.parquet(f"{base}/ledger")
    obtained = {r.order_id for r in out["new_decisions"].where(F.col("decision") == "obtained").collect()}
    obtained |= {r.order_id for r in out["retry_decisions"].where(F.col("decision") == "obtained").collect()}
    # each obtained label is one guide_obtained ledger row with a label, one audit message
    got = ledger.where((F.col("status") == "guide_obtained") & F.col("order_id").isin(list(obtained) or [-1]))
    assert {r.order_id for r in got.collect()} == obtained
    messages = spark.read.parquet(f"{base}/messages")
    assert {r.order_id for r in messages.collect()} == obtained
    files = spark.read.parquet(f"{base}/attachments")
    assert files.where(F.col("content").isNull() | (F.col("content") == "")).count() == 0
    assert {r.order_id for r in files.collect()} <= obtained
    mark = spark.read.parquet(f"{base}/checkpoint").first()[0]
    assert mark >= MARK
    rejects = spark.read.parquet(f"{base}/rejects")
    assert rejects.where(F.col("reason").isNull()).count() == 0


def stage_folders(spark):
    from parcelwise.session import checkpoint_dir_of
    root = os.path.join(checkpoint_dir_of(spark).replace("file:", ""), "parcelwise-stages")
    return set(os.listdir(root)) if os.path.isdir(root) else set()


def test_cycle_run_removes_only_its_own_stages(spark, sf_dir, scratch):
    before = stage_folders(spark)
    out = os.path.join(scratch, "run")
    reconcile.run_reconcile_cycle(spark, sf_dir, out)
    assert stage_folders(spark) == before
    ledger = spark.read.parquet(f"{out}/ledger")
    assert ledger.count() >= Tables(spark, sf_dir).ledger.count()


def test_next_run_goes_on_from_the_last(spark, sf_dir, scratch):
    from parcelwise.plans.runs import last_run, run_ledger, run_mark
    assert last_run(spark, scratch) is None
    assert [reconcile.run_next_cycle(spark, sf_dir, scratch, AS_OF) for _ in range(2)] == [0, 1]
    first, second = (run_ledger(spark, scratch, n) for n in range(2))
    assert run_mark(spark, scratch, 1) >= run_mark(spark, scratch, 0) > SINCE
    assert first.join(second, "id", "left_anti").isEmpty()
    since_first = second.join(first, "id", "left_anti").select("order_id")
    assert since_first.join(first, "order_id", "left_semi").where("order_id IS NOT NULL").isEmpty(), "no order is logged again"


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_written_worklist_counts_its_stages(spark, request, folder, scratch):
    tables = request.getfixturevalue(folder)
    reconcile.write_worklist(spark, tables, scratch)
    summary = reconcile.run_summary(spark, tables)
    assert spark.read.parquet(f"{scratch}/summary").select(*summary.columns).collect() == summary.collect()
    want = reconcile.dispatch_worklist(spark, tables)
    written = spark.read.parquet(f"{scratch}/worklist")
    assert written.exceptAll(want).isEmpty() and written.count() == want.count()
