"""Plan checks over every batch job: the physical plans a cluster would run.

No job may plan a nested-loop or cartesian join, run Python row by row, or
gather all rows of a table into one task. Python runs only to open label
archives (``mapInPandas`` on ZIP bodies). A single-partition exchange is
allowed only where its input is bounded: a top-k report after its limit, or
one row per block of the block-wise rank.
"""

import inspect
import re

import pytest

from parcelwise.jobs import imports, labels, logs, reconcile, reports

MODULES = (reconcile, imports, labels, logs, reports)
# jobs whose plans open label archives in Python
ARCHIVE_READERS = {"extract_label_archives", "stamp_and_encode_labels", "build_print_jobs", "decide_new_orders",
                   "decide_retries", "reconcile_cycle", "label_manifest", "label_locked_orders", "label_tomorrow_early"}
# jobs whose single-partition step sees bounded input
BOUNDED_SINGLE_PARTITION = {"oldest_pending", "newest_first_log"}


def batch_jobs():
    out = []
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith(("_", "write_", "run_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out.append((name, fn))
    return sorted(out)


JOBS = batch_jobs()


def single_partition_lines(plan):
    return [i for i, line in enumerate(plan.splitlines()) if "Exchange SinglePartition" in line]


def feeds_global_aggregate(plan, i):
    """A global aggregate sends one partial row per task into its single partition."""
    child = plan.splitlines()[i + 1]
    return "HashAggregate(keys=[]" in child and "partial_" in child


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_shape(spark, small_dir, name, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if "MapInPandas" in plan:
        assert name in ARCHIVE_READERS
    if any(not feeds_global_aggregate(plan, i) for i in single_partition_lines(plan)):
        assert name in BOUNDED_SINGLE_PARTITION


STOCK = "category product_id sku stock_real stock_reserved stock_supplier"
#: Columns that each scan of a job may read.
READS = {
    "semi_match_either_key": ["channel_ref order_id pack_id write_date", "txn_id"],
    "orders_in_range": ["date_order order_id so_name state write_date"],
    "mark_tracking": ["order_id so_name tracking_ref write_date", "order_id status"],
    "resolve_sellers": ["order_id seller_id write_date", "seller"],
    "incremental_with_lookback": ["order_id so_name state tracking_ref write_date", "order_id write_date"],
    "resolve_products": ["fetched_at id order_items", "list_price product_id sku"],
    "expand_kits": ["fetched_at id order_items", "kit_components product_id sku", "list_price name product_id"],
    "union_order_lines": ["fetched_at id order_items", "kit_components list_price product_id sku", "list_price product_id"],
    "kit_price_gap": ["fetched_at id order_items", "gross_price product_id", "kit_components product_id sku"],
    "net_price_and_gap": ["fetched_at id order_items", "list_price product_id sku"],
    "flag_auto_confirm": [STOCK, "fetched_at id order_items shipping", "shipping_id tracking_number"],
    "rollup_line_flags": [STOCK, "fetched_at id order_items shipping", "shipping_id tracking_number"],
    "assign_state_warehouse": [STOCK, "fetched_at id order_items shipping", "shipping_id tracking_number"],
    "running_reservations": [STOCK, "date_created fetched_at id order_items"],
}


@pytest.mark.parametrize("name", READS)
def test_scans_read_only_used_columns(spark, small_dir, name):
    plan = dict(JOBS)[name](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = {" ".join(sorted(re.findall(r"(\w+)#", columns))) for columns in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)}
    assert scans == set(READS[name])


def test_every_job_is_checked():
    assert len(JOBS) > 80
