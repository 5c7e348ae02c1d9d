"""The first failing rule wins, NULL tests pass, and renamed exports land in one shape."""

from pyspark.sql import functions as F

from parcelwise.operators.quarantine import split_by_rules
from parcelwise.sources.sales_orders import normalize_records


def test_first_failing_rule_wins(spark):
    # made-up rows for the test
    df = spark.createDataFrame([(1, None, "x"), (2, "a", None), (3, None, None), (4, "a", "b")],
                               "id long, ref string, seller string")
    rules = [("missing_ref", F.col("ref").isNull()), ("missing_seller", F.col("seller").isNull()),
             ("never", F.lit(None).cast("boolean"))]
    good, rejects = split_by_rules(df, rules)
    assert [r.id for r in good.collect()] == [4]
    assert {r.id: r.reason for r in rejects.collect()} == {1: "missing_ref", 2: "missing_seller", 3: "missing_ref"}


def test_normalize_records_renames_then_nulls_sentinels(spark):
    # made-up export of another ERP version, with its own field names
    df = spark.createDataFrame([(1, "SO1", "None", " NULL "), (2, "SO2", "123", "")],
                               "id long, name string, x_channel_ref string, x_pack string")
    out = normalize_records(df, {"id": "order_id", "name": "so_name", "x_channel_ref": "channel_ref",
                                 "x_pack": "pack_id"})
    assert out.columns == ["order_id", "so_name", "channel_ref", "pack_id"]
    assert [tuple(r) for r in out.orderBy("order_id").collect()] == [(1, "SO1", None, None), (2, "SO2", "123", None)]
