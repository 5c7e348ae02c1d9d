"""Whether a routed order may be printed now, and the label manifest of a print run.

Carrier labels need the outbound picking's attachment and a picking not yet
printed; marketplace labels need a known seller, an open marketplace order and
a shipment that has not left. Within one run only the first request of a
picking or shipment prints, so a label is never printed twice by the same batch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise import config as C
from parcelwise.functions.common import not_true, ts_lit
from parcelwise.functions.labels import base64_line, stamp_label
from parcelwise.functions.text import count_labels
from parcelwise.plans.decisions import marketplace_facts, resolve_sellers
from parcelwise.plans.routing import route_labels
from parcelwise.plans.warehouse import resolve_picking
from parcelwise.session import durable
from parcelwise.sources.archives import extract_label_archives

SHIPMENT_GONE = ("delivered", "picked_up")


def gate_printing(routed: DataFrame, pickings: DataFrame, attachments: DataFrame, marketplace_orders: DataFrame,
                  shipments: DataFrame) -> DataFrame:
    """Adds picking_id, shipping_id, ``printable`` and a ``reason`` code when it is not."""
    pk = resolve_picking(routed.select("order_id", "so_name"), pickings).select(
        F.col("order_id").alias("_oid"), "picking_id", "attachment_count", F.col("class").alias("pick_class"))
    printed = pickings.select(F.col("picking_id").alias("_pid"), F.col("label_printed").alias("_printed"))
    files = (attachments.where(F.col("owner_type") == "stock.picking").groupBy("owner_id")
             .agg(F.count(F.lit(1)).alias("_files")))
    sellers = resolve_sellers(routed.select("order_id", "seller_id"), marketplace_orders).select(
        F.col("order_id").alias("_soid"), "rejected")
    mp = marketplace_facts(marketplace_orders, shipments).select(
        "mp_ref", "mp_status", "shipping_id", "shipment_status", F.col("tracking_number").alias("_tn"))
    sub = F.col("_substatus")
    subs = shipments.select(F.col("shipping_id").alias("_sid"), F.col("substatus").alias("_substatus"))
    j = (routed.join(pk, routed["order_id"] == pk["_oid"], "left")
         .join(printed, F.col("picking_id") == printed["_pid"], "left")
         .join(files, F.col("picking_id") == files["owner_id"], "left")
         .join(sellers, routed["order_id"] == sellers["_soid"], "left")
         .join(mp, routed["channel_ref"] == mp["mp_ref"], "left")
         .join(subs, F.col("shipping_id") == subs["_sid"], "left"))
    has_file = F.coalesce(F.col("_files") > 0, F.lit(False)) | F.coalesce(F.col("attachment_count") > 0, F.lit(False))
    gone = (F.coalesce(F.col("shipment_status").isin(*SHIPMENT_GONE), F.lit(False))
            | F.coalesce(sub.isin(*SHIPMENT_GONE), F.lit(False)))
    carrier_reason = (F.when(F.col("picking_id").isNull(), "no_picking")
                      .when(~has_file, "no_attachment")
                      .when(~not_true("_printed"), "already_printed"))
    market_reason = (F.when(F.coalesce(F.col("rejected"), F.lit(True)), "unknown_seller")
                     .when(F.col("mp_ref").isNull(), "order_not_found")
                     .when(F.col("mp_status").isin(*C.CLOSED_ORDER_STATES), "order_closed")
                     .when(F.col("shipping_id").isNull(), "no_shipment")
                     .when(gone, "shipment_gone"))
    reason = (F.when(F.col("route") == "carrier", carrier_reason)
              .when(F.col("route") == "marketplace", market_reason)
              .otherwise(F.col("route")))
    out = j.select(*routed.columns, "picking_id", "shipping_id", reason.alias("reason"))
    return out.withColumn("printable", F.col("reason").isNull())


def first_request_per(key: str, gated: DataFrame, routes: tuple[str, ...] = ("carrier", "marketplace")) -> DataFrame:
    """Of the printable requests on ``routes`` with an equal ``key``, only the first (smallest order id) prints."""
    asks = F.col("printable") & F.col("route").isin(*routes)
    firsts = gated.where(asks & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min("order_id").alias("_first"))
    j = gated.join(firsts, F.col(key) == F.col("_key"), "left")
    dup = asks & F.col("_first").isNotNull() & (F.col("order_id") != F.col("_first"))
    return j.select(*gated.columns[:-2], F.when(dup, F.lit("printed_in_batch")).otherwise(F.col("reason")).alias("reason"),
                    (F.col("printable") & ~dup).alias("printable")).select(*gated.columns)


def label_manifest(current: DataFrame, label_rules: DataFrame, pickings: DataFrame, attachments: DataFrame,
                   marketplace_orders: DataFrame, shipments: DataFrame, label_responses: DataFrame,
                   station: str, as_of: datetime, materialize: bool = False) -> dict[str, DataFrame]:
    """Print requests (current orders) to route, outcome, print jobs and printed flags.

    With ``materialize`` the final requests, which all three outputs read, are
    written once to the checkpoint folder too instead of being recomputed per output.
    """
    routed = route_labels(current, label_rules)
    # each search for first requests reads the gated rows twice, so they are written once instead of gated four times
    gated = durable(gate_printing(routed, pickings, attachments, marketplace_orders, shipments))
    gated = first_request_per("picking_id", gated)
    gated = first_request_per("shipping_id", gated, ("marketplace",))
    if materialize:
        gated = durable(gated)
    printer_id = (label_rules.where((F.col("kind") == "printer") & (F.col("station") == station))
                  .agg(F.min("ref_id")).scalar())
    ok = gated.where("printable")
    market = ok.where(F.col("route") == "marketplace").select("order_id", "so_name", "route", "shipping_id")
    # only archives of shipments that print now are opened
    labels = extract_label_archives(label_responses.join(market.select("shipping_id"), "shipping_id", "left_semi"))
    newest = labels.where(F.col("label").isNotNull()).groupBy("shipping_id").agg(
        F.max("response_id").alias("source_id"), F.max_by("label", "response_id").alias("label"))
    market_jobs = market.join(newest, "shipping_id").select(
        "order_id", "so_name", "route", "source_id", base64_line(stamp_label("label", F.coalesce("so_name", F.lit("")), C.LABEL_ANCHOR)).alias("content"))
    carrier_files = attachments.where(F.col("owner_type") == "stock.picking").select(
        F.col("owner_id").alias("picking_id"), F.col("id").alias("source_id"), F.base64("content").alias("_b64"),
        "name")
    # placeholder files and files without content never become print jobs
    carrier_files = carrier_files.where(~F.coalesce(F.lower("name").contains("empty"), F.lit(False))
                                        & F.col("_b64").isNotNull())
    carrier_jobs = (ok.where(F.col("route") == "carrier").join(carrier_files, "picking_id", "inner")
                    .select("order_id", "so_name", "route", "source_id",
                            F.regexp_replace("_b64", r"[\r\n]", "").alias("content")))
    jobs = market_jobs.unionByName(carrier_jobs).select(
        "order_id", "route", "source_id", printer_id.alias("printer_id"),
        F.concat(F.lit("Etiqueta "), F.col("so_name")).alias("title"), F.lit("raw_base64").alias("content_type"),
        "content")
    manifest = gated.select("order_id", "so_name", "route", "display", "printable", "reason", "picking_id",
                            "shipping_id", count_labels("tracking_ref").alias("n_labels"))
    printed = jobs.select("order_id").distinct().join(gated.select("order_id", "picking_id"), "order_id")
    flags = mark_printed(printed, as_of)
    return {"manifest": manifest, "jobs": jobs, "printed": flags}


def mark_printed(accepted: DataFrame, as_of: datetime) -> DataFrame:
    """Printed flags for accepted jobs: one update for the order and one for its picking, each once."""
    orders = accepted.select(F.lit("sale.order").alias("model"), F.col("order_id").alias("record_id"))
    picks = accepted.where(F.col("picking_id").isNotNull()).select(
        F.lit("stock.picking").alias("model"), F.col("picking_id").alias("record_id"))
    return (orders.unionByName(picks).distinct()
            .select("model", "record_id", F.lit(True).alias("label_printed"), ts_lit(as_of).alias("printed_at")))
