"""Kit ideas against a count of every set in plain Python, and the files written about duplicate ERP records."""

from collections import Counter
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from parcelwise.jobs import reports
from parcelwise.plans import catalogue as CAT
from parcelwise.plans import duplicates as D
from parcelwise.sources.tables import ERP_RECORDS, MARKETPLACE_ORDERS, PRODUCTS, Tables


def counted_sets(carts, kits, min_carts):
    """Sets are grown from frequent ones, as every part of a frequent set is frequent."""
    found, size = {}, 2
    while True:
        n = Counter(s for c in carts for s in combinations(sorted(c), size)
                    if size == 2 or all(p in found for p in combinations(s, size - 1)))
        frequent = {s: k for s, k in n.items() if k >= min_carts}
        if not frequent:
            return sorted((",".join(map(str, s)), len(s), k, any(set(s) <= kit for kit in kits)) for s, k in found.items())
        found |= frequent
        size += 1


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_kit_ideas_equal_counted_sets(spark, request, folder):
    tables = request.getfixturevalue(folder)
    t = Tables(spark, tables)
    carts = [r["items"] for r in CAT.carts(t.marketplace_orders, t.products).collect()]
    kits = [{c["product_id"] for c in r.kit_components} for r in t.products.where("kit_components IS NOT NULL").collect()]
    got = sorted(tuple(r) for r in reports.kit_ideas(spark, tables).collect())
    assert got == counted_sets(carts, kits, 3)


def order(i, pack, skus, status="paid"):
    """A made-up marketplace order."""
    items = [((f"L{s}", s, s, None, None), 1, 1.0) for s in skus]
    return (i, pack, status, "2024-05-01T10:00:00", None, None, None, None, None, items, [], datetime(2024, 5, 1))


def test_kit_ideas_of_few_made_up_carts(spark):
    products = spark.createDataFrame([(i, s, s, None, 1.0, 1.0, 1, 0, 0, parts) for i, s, parts in [
        (2, "A", None), (10, "B", None), (3, "C", None), (4, "COMBO-1", [(2, 1), (10, 1), (3, 2)])]], PRODUCTS)
    orders = [order(1, 7, "AB"), order(2, 7, "C"), order(3, None, "ABC"), order(4, None, ["A", "B", "B", "C", "COMBO-1"]),
              order(5, None, "AB", "cancelled"), order(6, None, "A")]
    ideas = CAT.kit_ideas(spark.createDataFrame(orders, MARKETPLACE_ORDERS), products)
    assert sorted(tuple(r) for r in ideas.collect()) == [("2,10", 2, 3, True), ("2,3", 2, 3, True), ("2,3,10", 3, 3, True), ("3,10", 2, 3, True)]
    for few in (orders[:3], []):
        assert CAT.kit_ideas(spark.createDataFrame(few, MARKETPLACE_ORDERS), products).count() == 0


def test_more_carts_are_searched_by_more_tasks(spark, monkeypatch):
    """12,000 made-up carts of two products."""
    products = spark.createDataFrame([(i, s, s, None, 1.0, 1.0, 1, 0, 0, None) for i, s in enumerate("ABCD")], PRODUCTS)
    orders = spark.createDataFrame([order(i, None, ("AB", "AC", "CD")[i % 3]) for i in range(12_000)], MARKETPLACE_ORDERS)
    shares = []

    class Search(CAT.FPGrowth):
        def fit(self, carts):
            shares.extend(r["count"] for r in carts.groupBy(F.spark_partition_id()).count().collect())
            return super().fit(carts)

    monkeypatch.setattr(CAT, "FPGrowth", Search)
    ideas = sorted(tuple(r) for r in CAT.kit_ideas(orders, products).collect())
    assert ideas == [("0,1", 2, 4000, False), ("0,2", 2, 4000, False), ("2,3", 2, 4000, False)]
    assert sum(shares) == 12_000 and max(shares) <= 5000


def test_duplicates_relink_orders_and_keep_unreadable_records(spark):
    # made-up ERP records, some cut off or without an id
    bodies = [("team", '{"id": 1, "name": "Norte"}'), ("team", '{"id": 2, "name": " norte "}'), ("team", '{"id": 3, "name": false}'),
              ("team", '{"id": 4, "name": false}'), ("customer", '{"id": 5, "name": "Ana"}'), ("customer", '{"id": 6, "name": "ANA"}'),
              ("order", '{"id": 9, "team_id": [1, "Norte"], "write_date": "2024-05-02 00:00:00"}'),
              ("order", '{"id": 9, "team_id": [2, "x"], "partner_id": [5, "Ana"], "user_id": false, "write_date": "2024-05-03 00:00:00"}'),
              ("order", '{"id": 9, "team_id": [1, "No'), ("team", '{"name": "Norte"}'), ("team", None)]
    records = spark.createDataFrame([(i, k, b) for i, (k, b) in enumerate(bodies)], ERP_RECORDS)
    assert sorted(tuple(r) for r in D.merge_duplicates(records).collect()) == [
        (1, "team", 1, 0), (2, "team", 1, 1), (5, "customer", 6, 1), (6, "customer", 6, 0)]
    assert sorted(tuple(r) for r in D.new_links(records).collect()) == [(9, "customer", 5, 6), (9, "team", 2, 1)]
    assert sorted(r.record_id for r in D.unreadable(records).collect()) == [8, 9, 10]


def test_written_duplicates_hold_every_record_that_cannot_be_read(spark, odd_dir, scratch):
    reports.write_erp_duplicates(spark, odd_dir, scratch)
    records = Tables(spark, odd_dir).erp_records
    assert spark.read.parquet(f"{scratch}/unreadable").count() == records.count() - D.readable(records).count()
    moved = spark.read.parquet(f"{scratch}/new_links")
    assert moved.where("id = keep_id").count() == 0
    assert moved.count() == spark.read.parquet(f"{scratch}/duplicates").where("id != keep_id").selectExpr("coalesce(sum(orders), 0)").first()[0]
