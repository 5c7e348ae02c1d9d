"""Block-wise running sums, row numbers and previous rows against a plain-Python loop.

Blocks are made tiny (a few rows) so that almost every step crosses a block
boundary; keys include NULL and one hot key holding most rows.
"""

import random

from pyspark.sql import functions as F

from parcelwise.operators import prefix


def made_up_rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["hot"] * 6 + ["a", "b", None])
        rows.append((i, key, rnd.randint(0, 60), rnd.randint(-3, 9), rnd.choice(["x", "y", None])))
    return rows


SCHEMA = "id long, k string, t int, v int, tag string"


def python_expected(rows):
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        by_key.setdefault(r[1], []).append(r)
    out = {}
    for group in by_key.values():
        total, prev = 0, None
        for n, r in enumerate(group, start=1):
            out[r[0]] = (total, total + r[3], n, prev is not None, prev[4] if prev else None)
            total += r[3]
            prev = r
    return out


def test_block_wise_matches_loop(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    block = F.shiftright("t", 2)
    before = prefix.running_sum(df, ["k"], ["t", "id"], "v", block, "before")
    upto = prefix.running_sum(before, ["k"], ["t", "id"], "v", block, "upto", inclusive=True)
    ranked = prefix.row_number(upto, ["k"], ["t", "id"], block, "rn")
    prev = prefix.previous_row(ranked, ["k"], ["t", "id"], block, ["tag"])
    got = {r.id: (r.before, r.upto, r.rn, r.prev_exists, r.prev_tag) for r in prev.collect()}
    assert got == python_expected(rows)
    assert set(prev.columns) == {"id", "k", "t", "v", "tag", "before", "upto", "rn", "prev_tag", "prev_exists"}


def test_global_descending_rank(spark):
    rows = made_up_rows(300, seed=11)
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    block = F.struct(F.coalesce("tag", F.lit("")), F.shiftright("id", 3))
    ranked = prefix.row_number(df, [], [F.desc(F.coalesce("tag", F.lit(""))), F.desc("id")], block, "rank",
                               block_desc=True)
    want = sorted(rows, key=lambda r: (r[4] or "", r[0]), reverse=True)
    got = {r.id: r.rank for r in ranked.collect()}
    assert got == {r[0]: i for i, r in enumerate(want, start=1)}


def test_without_blocks(spark):
    rows = made_up_rows(120, seed=5)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    before = prefix.running_sum(df, ["k"], ["t", "id"], "v", None, "before")
    upto = prefix.running_sum(before, ["k"], ["t", "id"], "v", None, "upto", inclusive=True)
    ranked = prefix.row_number(upto, ["k"], ["t", "id"], None, "rn")
    prev = prefix.previous_row(ranked, ["k"], ["t", "id"], None, ["tag"])
    assert {r.id: (r.before, r.upto, r.rn, r.prev_exists, r.prev_tag) for r in prev.collect()} == python_expected(rows)
