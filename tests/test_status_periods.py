"""Periods of one panel status against a plain-Python loop, and the shuffles that they take."""

import random
from datetime import datetime, timedelta
from itertools import groupby

from parcelwise.plans.reports import status_periods

SCHEMA = "snapshot_id long, txn_id string, status_name string, inserted_at timestamp"


def made_up_snapshots(n=600, seed=3):
    """One busy transaction, null and blank ids, null statuses and times, several snapshots at one instant."""
    rnd = random.Random(seed)
    start = datetime(2024, 5, 1)
    return [(i, rnd.choice(["busy"] * 5 + [" a ", "a", "", None]), rnd.choice(["x", " x", "y", None]),
             None if rnd.random() < 0.02 else start + timedelta(hours=rnd.randint(0, 300))) for i in range(n)]


def periods_by_loop(rows):
    trimmed = lambda text: None if text is None else text.strip()
    newest = {}
    for number, txn, status, at in sorted(rows):
        newest[trimmed(txn), at] = trimmed(status)
    out = set()
    for txn in {key for key, _ in newest}:
        times = sorted((at for key, at in newest if key == txn), key=lambda at: (at is not None, at))
        runs = [[*run] for _, run in groupby(times, key=lambda at: newest[txn, at])]
        starts = [min((at for at in run if at), default=None) for run in runs] + [None]
        out |= {(txn, n, newest[txn, run[0]], starts[n - 1], starts[n], len(run)) for n, run in enumerate(runs, 1)}
    return out


def test_periods_match_loop(spark):
    rows = made_up_snapshots()
    got = status_periods(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {tuple(r) for r in got} == periods_by_loop(rows)
    assert len(got) == len(periods_by_loop(rows))


def test_repeated_and_no_snapshots(spark):
    rows = made_up_snapshots(100)
    assert {tuple(r) for r in status_periods(spark.createDataFrame(rows * 2, SCHEMA)).collect()} == periods_by_loop(rows)
    assert status_periods(spark.createDataFrame([], SCHEMA)).count() == 0


def test_snapshots_are_shuffled_once_before_the_periods(spark):
    """Joins with the totals of a day leave the snapshots where they are."""
    plan = status_periods(spark.createDataFrame(made_up_snapshots(50), SCHEMA))._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not [line for line in joins if "isnull" in line or "coalesce" in line]
