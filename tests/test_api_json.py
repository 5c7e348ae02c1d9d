"""Exact round trips: landed tables written as raw API answers and rule files, then read back."""

import os

import pytest
from pyspark.sql import functions as F

from parcelwise.sources import api_json
from parcelwise.sources.tables import LABEL_RULES, MARKETPLACE_ORDERS, SHIPMENTS, Tables

FOLDERS = ["sf_dir", "odd_dir"]
# write timestamps with all six fraction digits, as the answers carry them
MICROS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_orders_round_trip_through_both_envelopes(spark, request, folder, scratch):
    tables = request.getfixturevalue(folder)
    orders = Tables(spark, tables).marketplace_orders
    order = F.struct(*[F.col(f.name) for f in MARKETPLACE_ORDERS.fields])
    # single orders land as search answers per seller, cart orders as one multiget array per cart
    in_cart = F.col("pack_id").isNotNull()
    search = (orders.where(~in_cart).groupBy(F.col("seller.id"))
              .agg(F.to_json(F.struct(F.collect_list(order).alias("results")), MICROS).alias("value")))
    multiget = (orders.where(in_cart).groupBy("pack_id")
                .agg(F.to_json(F.collect_list(F.struct(F.lit(200).alias("code"), order.alias("body"))), MICROS).alias("value")))
    path = os.path.join(scratch, "orders_json")
    search.select("value").unionByName(multiget.select("value")).write.text(path)
    back = api_json.read_order_envelopes(spark, path)
    assert back.columns == orders.columns
    assert rows(back) == rows(orders)


@pytest.mark.parametrize("folder", FOLDERS)
def test_shipments_round_trip(spark, request, folder, scratch):
    tables = request.getfixturevalue(folder)
    ships = Tables(spark, tables).shipments
    answer = F.struct(F.col("shipping_id").alias("id"), "status", "substatus", "tracking_number", "tracking_method",
                      F.struct("date_delivered").alias("status_history"), "order_ids")
    path = os.path.join(scratch, "shipments_json")
    ships.select(F.to_json(answer, MICROS).alias("value")).write.text(path)
    back = api_json.read_shipments_json(spark, path)
    assert back.schema == SHIPMENTS
    assert rows(back) == rows(ships)


def test_rule_files_round_trip(spark, sf_dir, scratch):
    rules = Tables(spark, sf_dir).label_rules
    cases = rules.where(F.col("kind") == "case")
    case_doc = cases.groupBy("marketplace").agg(F.map_from_entries(F.collect_list(F.struct("carrier", "label_case"))).alias("m"))
    case_doc = case_doc.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("marketplace", "m")))).alias("value"))
    types = rules.where(F.col("kind") == "type")
    type_doc = types.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("carrier", "label_type")))).alias("value"))
    carriers = rules.where(F.col("kind") == "carrier")
    carrier_doc = carriers.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("carrier", "ref_id")))).alias("value"))
    printers = rules.where(F.col("kind") == "printer")
    printer_doc = printers.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct(
        "station", F.create_map(F.lit("ID"), F.col("ref_id").cast("string"), F.lit("NOMBRE"), F.lit("printer")))))).alias("value"))
    paths = {}
    for name, doc in (("cases", case_doc), ("types", type_doc), ("printers", printer_doc), ("carriers", carrier_doc)):
        paths[name] = os.path.join(scratch, f"{name}.json")
        doc.coalesce(1).write.text(paths[name])
    back = api_json.read_rule_files(spark, **paths)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in LABEL_RULES]
    cols = ["kind", "marketplace", "carrier", "label_case", "label_type", "station", "ref_id"]
    want = rules.select(*cols)
    assert rows(back.select(*cols)) == rows(want)
    assert back.select("rule_id").distinct().count() == back.count()
