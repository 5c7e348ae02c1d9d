"""Properties of the print run: gating, the manifest, printed flags, outbound pages and carrier repair.

These jobs have no fixed expected table, so the tests pin down what must hold
on any data: one decision per order, nothing printed twice in a batch, every
job backed by a printable order, and pages that match the guide count.
"""

import base64
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelwise.jobs import labels

FOLDERS = ["sf_dir", "odd_dir"]


def current_order_ids(spark, tables):
    # count_labels yields exactly one row per current order (checked against SQL elsewhere)
    return {r.order_id: r.n_labels for r in labels.count_labels(spark, tables).collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_gate_printing_one_decision_per_order(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = labels.gate_printing(spark, tables).collect()
    ids = [r.order_id for r in rows]
    assert Counter(ids) == Counter(current_order_ids(spark, tables).keys())
    for r in rows:
        assert r.printable == (r.reason is None)
        if r.route not in ("carrier", "marketplace"):
            assert not r.printable and r.reason == r.route
        if r.printable and r.route == "carrier":
            assert r.picking_id is not None
        if r.printable and r.route == "marketplace":
            assert r.shipping_id is not None


@pytest.mark.parametrize("folder", FOLDERS)
def test_label_manifest_prints_each_picking_once(spark, request, folder):
    from parcelwise.jobs.labels import _manifest
    tables = request.getfixturevalue(folder)
    out = _manifest(spark, tables, "estacion1", labels.datetime(2024, 5, 15, 21))
    manifest = out["manifest"].collect()
    assert Counter(r.order_id for r in manifest) == Counter(current_order_ids(spark, tables).keys())
    printable_picks = Counter(r.picking_id for r in manifest if r.printable and r.picking_id is not None
                              and r.route == "carrier")
    assert all(n == 1 for n in printable_picks.values())
    printable = {r.order_id for r in manifest if r.printable}
    jobs = out["jobs"].collect()
    assert {j.order_id for j in jobs} <= printable
    assert all(j.content and "\n" not in j.content for j in jobs)
    market = [j for j in jobs if j.route == "marketplace"]
    assert len({j.source_id for j in market}) == len(market), "orders that share a shipment print its label once"
    assert all(f" - {j.title.removeprefix('Etiqueta ')}" in base64.b64decode(j.content).decode() for j in market)
    flagged = {(r.model, r.record_id) for r in out["printed"].collect()}
    assert {("sale.order", j.order_id) for j in jobs} <= flagged
    assert len(flagged) == out["printed"].count()


def test_mark_printed_flags_each_record_once(spark, sf_dir):
    rows = labels.mark_printed(spark, sf_dir).collect()
    keys = [(r.model, r.record_id) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(r.label_printed for r in rows)
    assert {m for m, _ in keys} <= {"sale.order", "stock.picking"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_render_outbound_labels_pages_follow_guides(spark, request, folder):
    tables = request.getfixturevalue(folder)
    n_labels = current_order_ids(spark, tables)
    names = {r.order_id: r.so_name for r in
             labels.format_label_date(spark, tables).join(
                 labels._current(labels.Tables(spark, tables), "so_name").select("order_id", "so_name"), "order_id").collect()}
    pages = labels.render_outbound_labels(spark, tables).collect()
    per_order = Counter(p.order_id for p in pages)
    assert per_order == Counter({o: max(n, 1) for o, n in n_labels.items()})
    for p in pages:
        number = re.sub("^SO", "", names[p.order_id])
        assert p.barcode == f"{number}-{p.page}/{p.n_pages}"
        assert p.box_height == 270 + 35 * max(0, p.n_skus - 5)
        assert p.zpl.startswith("^XA") and p.zpl.endswith("^XZ")
        assert p.zpl.count("^FO60,") == p.n_skus


def test_repair_by_names_only_touches_mismatches(spark, sf_dir):
    rows = labels.repair_by_names(spark, sf_dir).collect()
    assert rows, "the tables hold orders whose ledger carrier disagrees with their tracking"
    # every ledger row of a named order is rewritten; each named order has at least one row that differs
    by_name = {}
    for r in rows:
        by_name.setdefault(r.so_name, []).append(r.old_carrier != r.new_carrier)
    assert all(any(diffs) for diffs in by_name.values())
    assert len({r.ledger_id for r in rows}) == len(rows)


def test_cancellable_states_are_non_empty(spark, sf_dir):
    from parcelwise.plans.printing import cancellable_print_jobs
    # made-up print queue for the test
    jobs = spark.createDataFrame([(1, "queued"), (2, ""), (3, None), (4, "sent_to_client"), (5, "new")],
                                 "job_id long, state string")
    assert sorted(r.job_id for r in cancellable_print_jobs(jobs).collect()) == [1, 4, 5]
    assert [r.job_id for r in cancellable_print_jobs(jobs, ["sent_to_client"]).collect()] == [4]
    assert cancellable_print_jobs(jobs).where(F.col("state") == "").count() == 0


def test_write_label_manifest_round_trip(spark, sf_dir, scratch):
    import os
    from parcelwise.jobs.labels import _manifest
    out_dir = os.path.join(scratch, "print")
    labels.write_label_manifest(spark, sf_dir, out_dir)
    want = _manifest(spark, sf_dir, "estacion1", labels.datetime(2024, 5, 15, 21))
    for name, folder, read in (("manifest", "manifest", spark.read.parquet), ("printed", "printed", spark.read.parquet)):
        back = read(os.path.join(out_dir, folder)).select(*want[name].columns)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, want[name].collect())), name
    jobs = spark.read.schema(want["jobs"].schema).json(os.path.join(out_dir, "print_jobs"))
    assert sorted(map(repr, jobs.collect())) == sorted(map(repr, want["jobs"].collect()))
