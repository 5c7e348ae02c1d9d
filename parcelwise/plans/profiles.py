"""Label runs with other rules than the daily one: locked orders, and tomorrow's labels ahead of time.

Both list orders as the daily run does, with their own filters, and decide each order once: it is either stopped by a
rule of the profile, or its newest label answer decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise import config as C
from parcelwise.functions.common import ts_lit
from parcelwise.functions.labels import base64_line
from parcelwise.functions.text import flex_carrier
from parcelwise.plans import decisions as DC
from parcelwise.plans import dispatch as D
from parcelwise.plans import warehouse as WH
from parcelwise.plans.ledger import append_ledger
from parcelwise.session import durable

STILL_TO_PRINT = "Etiquetas por imprimir"


def _decide(orders: DataFrame, stopped: Column, label_responses: DataFrame) -> DataFrame:
    """Adds outcome, response_id, zpl, new_tracking and new_carrier to ``orders``.

    ``stopped`` is the outcome of orders that need no label answer, NULL for the others. Only the answers about those
    others are read.
    """
    facts = durable(orders.withColumn("_stopped", stopped))
    answers = DC.label_outcomes(label_responses, facts.where(F.col("_stopped").isNull())).select(
        "shipping_id", F.col("response_id").alias("_answer"), F.col("label_zpl").alias("_zpl"), F.col("message").alias("_message"))
    j = facts.join(answers, "shipping_id", "left")
    outcome = F.coalesce("_stopped", F.when(F.col("_zpl").isNotNull(), "obtained").otherwise("failed"))
    handled = outcome.isin("obtained", "has_label")
    return j.select(
        *[c for c in orders.columns], outcome.alias("outcome"), F.when(F.col("_stopped").isNull(), F.col("_answer")).alias("response_id"),
        F.when(outcome == "obtained", F.col("_zpl")).alias("zpl"), F.when(outcome == "failed", F.col("_message")).alias("failure_reason"),
        F.when(handled, F.concat("tracking_ref", F.lit(C.HANDLED_MARKER), "so_name")).alias("new_tracking"),
        F.when(outcome == "obtained", flex_carrier("tracking_ref")).alias("new_carrier"))


def label_locked_orders(sales_orders: DataFrame, snapshots: DataFrame, ledger: DataFrame, marketplace_orders: DataFrame,
                        attachments: DataFrame, label_responses: DataFrame, as_of: datetime, since: datetime) -> DataFrame:
    """Label run for ERP versions that lock orders and keep labels on the order itself."""
    worklist = D.dispatch_stages(sales_orders, snapshots, ledger, as_of, since, state="sale", locked=True, marker="/")["worklist"]
    mp = DC.marketplace_facts(marketplace_orders).select("mp_ref", "mp_status", "shipping_id")
    labelled = attachments.where(F.col("owner_type") == "sale.order").select(F.col("owner_id").alias("_owner")).distinct()
    orders = (worklist.join(mp, F.col("channel_ref") == F.col("mp_ref"), "left")
              .join(labelled, F.col("order_id") == F.col("_owner"), "left")
              .withColumn("owner_type", F.lit("sale.order")).withColumn("owner_id", F.col("order_id")))
    stopped = (F.when(F.col("mp_ref").isNull() | F.col("mp_status").isin(*C.CLOSED_ORDER_STATES), "rejected")
               .when(~F.col("due"), "not_for_today").when(F.col("_owner").isNotNull(), "has_label"))
    return _decide(orders, stopped, label_responses)


def label_tomorrow_early(sales_orders: DataFrame, snapshots: DataFrame, ledger: DataFrame, marketplace_orders: DataFrame,
                         pickings: DataFrame, label_responses: DataFrame, as_of: datetime, since: datetime,
                         cards: Sequence[str], sub_status: str = STILL_TO_PRINT) -> DataFrame:
    """Label run for orders on chosen panel cards whose labels are still to be printed.

    Other snapshots are left out before the newest is taken, so a later one on another card hides nothing.
    """
    chosen = snapshots.where(F.col("card_name").isin(list(cards)) & (F.col("sub_status_name") == sub_status))
    worklist = D.dispatch_stages(sales_orders, chosen, ledger, as_of, since)["worklist"]
    transfers = WH.resolve_picking(worklist, pickings).select(F.col("order_id").alias("_oid"), "picking_id", F.col("class").alias("_class"))
    orders = (DC.reject_reasons(worklist, marketplace_orders).join(transfers, F.col("order_id") == F.col("_oid"), "left")
              .withColumn("owner_type", F.lit("stock.picking")).withColumn("owner_id", F.col("picking_id")))
    stopped = (F.when(F.col("reason").isNotNull(), "rejected").when(~F.col("due"), "not_for_today")
               .when(F.col("_class").isin("missing", "done"), "no_transfer").when(F.col("_class") == "has_attachments", "has_label"))
    return _decide(orders, stopped, label_responses)


def write_label_run(decided: DataFrame, ledger: DataFrame, as_of: datetime, out_dir: str) -> None:
    """Write a profile's effects: label files, the ledger with its new entries, and the orders' new tracking and carrier."""
    files = decided.where(F.col("outcome") == "obtained").select(
        "order_id", "owner_type", "owner_id", F.concat("so_name", F.lit(".txt")).alias("name"), base64_line("zpl").alias("content"))
    WH.write_attachments(files, f"{out_dir}/attachments")
    status = F.create_map(F.lit("not_for_today"), F.lit(C.NOT_FOR_TODAY), F.lit("obtained"), F.lit(C.GUIDE_OBTAINED),
                          F.lit("failed"), F.lit(C.PENDING))
    entries = decided.where(F.col("outcome").isin("not_for_today", "obtained", "failed")).select(
        "order_id", "so_name", F.col("channel_ref").alias("marketplace_reference"), "pack_id", "seller_id",
        F.col("status_name").alias("ml_status"), "card_name", "tracking_ref", F.col("carrier").alias("carrier_selection"),
        F.col("date_order").alias("ordered_at"), F.col("write_date").alias("erp_updated_at"),
        (F.col("outcome") == "obtained").alias("processed"), F.when(F.col("owner_type") == "stock.picking", F.col("owner_id")).alias("pick_id"),
        "zpl", "failure_reason", status[F.col("outcome")].alias("status"), F.lit(False).alias("already_printed"), ts_lit(as_of).alias("updated_at"))
    append_ledger(ledger, entries).write.mode("overwrite").parquet(f"{out_dir}/ledger")
    decided.where(F.col("new_tracking").isNotNull()).select("order_id", "new_tracking", "new_carrier").write.mode(
        "overwrite").parquet(f"{out_dir}/order_updates")
