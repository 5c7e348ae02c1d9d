"""Decision tables of the label run, as ordered ``when`` chains over joined facts.

New orders (worklist) and retries (ledger queue) are joined once to the facts
they need — seller accounts, the marketplace order, its shipment, the newest
label-service answer, the outbound picking — and the first matching rule
decides. No remote call happens here: answers are landed tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise import config as C
from parcelwise.functions.common import null_if_sentinel, ts_lit
from parcelwise.functions.labels import classify_message, failure_reason
from parcelwise.operators.latest import latest_per_key
from parcelwise.session import durable
from parcelwise.sources.archives import label_answers
from parcelwise.sources.marketplace import latest_fetch


def seller_accounts(marketplace_orders: DataFrame) -> DataFrame:
    """Known seller accounts: distinct seller id with its (smallest) nickname."""
    return (marketplace_orders.where(F.col("seller.id").isNotNull())
            .groupBy(F.col("seller.id").alias("account")).agg(F.min("seller.nickname").alias("nickname")))


def resolve_sellers(orders: DataFrame, marketplace_orders: DataFrame, default_account: int | None = None) -> DataFrame:
    """Seller text to account; unknown sellers are rejected, or take ``default_account`` when given."""
    acc = seller_accounts(marketplace_orders).select(F.col("account").cast("string").alias("_acc_text"),
                                                    "account", "nickname")
    j = orders.join(acc, F.trim(orders["seller_id"]) == acc["_acc_text"], "left").drop("_acc_text")
    if default_account is None:
        return j.withColumn("rejected", F.col("account").isNull())
    return (j.withColumn("rejected", F.lit(False))
            .withColumn("account", F.coalesce(F.col("account"), F.lit(default_account).cast("long"))))


def marketplace_facts(marketplace_orders: DataFrame, shipments: DataFrame | None = None) -> DataFrame:
    """Latest fetch of each marketplace order keyed by its id as text, with its shipment when given."""
    lf = latest_fetch(marketplace_orders, ["status", "shipping", "feedback"]).select(
        F.col("id").cast("string").alias("mp_ref"), F.col("status").alias("mp_status"),
        F.col("shipping.id").alias("shipping_id"),
        F.coalesce(F.col("feedback.sale.fulfilled"), F.lit(False)).alias("fulfilled"))
    if shipments is None:
        return lf
    s = shipments.select("shipping_id", F.col("status").alias("shipment_status"), "tracking_number", "tracking_method")
    return lf.join(s, "shipping_id", "left")


def reject_reasons(orders: DataFrame, marketplace_orders: DataFrame, ref_col: str = "channel_ref",
                   default_account: int | None = None) -> DataFrame:
    """Adds ``reason``: unknown_seller, order_not_found or order_closed (first that applies), else NULL."""
    s = resolve_sellers(orders, marketplace_orders, default_account)
    mp = marketplace_facts(marketplace_orders).select("mp_ref", "mp_status", "shipping_id")
    j = s.join(mp, s[ref_col] == mp["mp_ref"], "left")
    reason = (F.when(F.col("rejected"), "unknown_seller")
              .when(F.col("mp_ref").isNull(), "order_not_found")
              .when(F.col("mp_status").isin(*C.CLOSED_ORDER_STATES), "order_closed"))
    return j.withColumn("reason", reason)


def label_outcomes(label_responses: DataFrame, orders: DataFrame) -> DataFrame:
    """Newest answer per shipment of ``orders`` turned into (message, zpl, status, success).

    Answers about other shipments are dropped before the newest is taken and opened.
    """
    wanted = orders.select("shipping_id").where(F.col("shipping_id").isNotNull()).distinct()
    answers = label_responses.select("response_id", "shipping_id", "requested_at", "body").join(wanted, "shipping_id", "left_semi")
    newest = latest_per_key(answers, ["shipping_id"], ["requested_at", "response_id"])
    j = label_answers(newest).withColumnRenamed("failures", "_f")
    message = (F.when(F.col("label").isNotNull(), F.lit("Guía obtenida con éxito"))
               .when(F.col("_f").isNotNull(), F.concat(F.lit(C.WARNING_PREFIX + ": "), failure_reason(F.col("_f"))))
               .otherwise(F.concat(F.lit("Error: "), F.col("error"))))
    c = classify_message(message)
    return j.select("shipping_id", "response_id", message.alias("message"), F.col("label").alias("label_zpl"),
                    c.getField("status").alias("label_status"),
                    (F.col("label").isNotNull() & c.getField("success")).alias("obtained"))


TERMINAL_FAILURES = (C.PICKED_UP, C.SHIPPED, C.DELIVERED)


def decide_new_orders(worklist: DataFrame, marketplace_orders: DataFrame, shipments: DataFrame,
                      label_responses: DataFrame, resolved_pickings: DataFrame) -> DataFrame:
    """Decision per worklist order: reject, defer, skip, mark, obtained or a failure status.

    Columns added: decision, reason, new_status, processed, already_printed,
    message, zpl, picking_id. ``new_status`` NULL with decision 'failed'
    records an unclassified failure, as the ledger does.
    """
    r = durable(reject_reasons(worklist, marketplace_orders))
    pk = resolved_pickings.select(F.col("order_id").alias("_pk_oid"), "picking_id", F.col("class").alias("pick_class"))
    lo = label_outcomes(label_responses, r.where(F.col("reason").isNull() & F.col("due")))
    j = (r.join(pk, r["order_id"] == pk["_pk_oid"], "left").drop("_pk_oid")
         .join(lo, "shipping_id", "left"))
    pick = F.coalesce(F.col("pick_class"), F.lit("missing"))
    obtained = F.coalesce(F.col("obtained"), F.lit(False))
    lstatus = F.col("label_status")
    decision = (F.when(F.col("reason").isNotNull(), "reject")
                .when(~F.col("due"), "defer")
                .when(pick.isin("missing", "done"), "skip")
                .when(pick == "has_attachments", "mark")
                .when(obtained, "obtained")
                .otherwise("failed"))
    new_status = (F.when(decision == "defer", F.lit(C.NOT_FOR_TODAY))
                  .when(decision == "obtained", F.lit(C.GUIDE_OBTAINED))
                  .when(decision == "failed", F.when(lstatus.isin(*TERMINAL_FAILURES), lstatus)
                        .when(lstatus == C.PENDING, F.lit(C.PENDING))))
    printed = (decision == "failed") & F.coalesce(lstatus.isin(*TERMINAL_FAILURES), F.lit(False))
    msg = F.when(decision == "failed", F.coalesce(F.col("message"), F.lit("Error: no_response"))).when(
        decision == "obtained", F.col("message"))
    return j.select(*worklist.columns, "reason", decision.alias("decision"), new_status.alias("new_status"),
                    (decision == "obtained").alias("processed"), printed.alias("already_printed"),
                    msg.alias("message"), F.when(decision == "obtained", F.col("label_zpl")).alias("zpl"), "picking_id")


def decide_retries(queue: DataFrame, marketplace_orders: DataFrame, shipments: DataFrame,
                   label_responses: DataFrame, today_status: DataFrame, cutoff_passed: bool,
                   keywords=C.DUE_KEYWORDS) -> DataFrame:
    """Decision per queued ledger entry: reject, closed (cancelled/delivered), defer, obtained or failed.

    Due-ness uses today's latest panel status of the entry (by reference, else
    cart id); without one the entry's own panel status and card are used.
    """
    from parcelwise.operators.matching import fallback_match
    from parcelwise.plans.dispatch import due_flag
    q = queue.withColumn("pack_id", null_if_sentinel("pack_id"))
    m = fallback_match(q, today_status.select("txn_id", "status_name", "card_name"), "txn_id",
                       [("order", "marketplace_reference"), ("pack", "pack_id")], how="left", prefix="t_")
    status = F.coalesce(F.col("t_status_name"), F.col("ml_status"))
    card = F.when(F.col("matched_by").isNotNull(), F.col("t_card_name")).otherwise(F.col("card_name"))
    due, _ = due_flag(status, card, cutoff_passed, keywords)
    m = m.withColumn("due", due).withColumn("panel_status", status).withColumn("panel_card", card)
    r = durable(reject_reasons(m, marketplace_orders, ref_col="marketplace_reference"))
    lo = label_outcomes(label_responses, r.where(F.col("reason").isNull() & F.col("due")))
    j = r.join(lo, "shipping_id", "left")
    obtained = F.coalesce(F.col("obtained"), F.lit(False))
    lstatus = F.col("label_status")
    decision = (F.when(F.col("reason").isin("unknown_seller", "order_not_found"), "reject")
                .when(F.col("reason") == "order_closed", "closed")
                .when(~F.col("due"), "defer")
                .when(obtained, "obtained")
                .otherwise("failed"))
    closed_status = F.when(F.col("mp_status") == "cancelled", F.lit(C.CANCELLED)).otherwise(F.lit(C.DELIVERED))
    new_status = (F.when(decision == "closed", closed_status)
                  .when(decision == "defer", F.lit(C.NOT_FOR_TODAY))
                  .when(decision == "obtained", F.lit(C.GUIDE_OBTAINED))
                  .when(decision == "failed", F.when(lstatus.isin(*TERMINAL_FAILURES), lstatus)
                        .when(lstatus == C.PENDING, F.lit(C.PENDING))))
    printed = (decision == "failed") & F.coalesce(lstatus.isin(*TERMINAL_FAILURES), F.lit(False))
    msg = F.when(decision == "failed", F.coalesce(F.col("message"), F.lit("Error: no_response"))).when(
        decision == "obtained", F.col("message"))
    return j.select(*queue.columns, "reason", "due", "panel_status", "panel_card", decision.alias("decision"),
                    new_status.alias("new_status"), (decision == "obtained").alias("new_processed"),
                    printed.alias("new_printed"), msg.alias("message"),
                    F.when(decision == "obtained", F.col("label_zpl")).alias("new_zpl"))


def retry_updates(decided: DataFrame) -> DataFrame:
    """Ledger updates (all mutable columns) from retry decisions; rejects leave their row unchanged."""
    d = decided.where(F.col("decision") != "reject")
    return d.select("id", F.col("panel_status").alias("ml_status"), F.col("panel_card").alias("card_name"),
                    F.col("new_status").alias("status"), F.col("new_processed").alias("processed"),
                    F.when(F.col("decision") == "failed", F.col("message")).alias("failure_reason"),
                    F.col("new_zpl").alias("zpl"), F.col("new_printed").alias("already_printed"))


def new_order_rows(decided: DataFrame, as_of: datetime) -> DataFrame:
    """Ledger rows inserted for new orders: deferred, obtained and failed attempts."""
    d = decided.where(F.col("decision").isin("defer", "obtained", "failed"))
    return d.select(
        "order_id", "so_name", F.col("channel_ref").alias("marketplace_reference"), "pack_id", "seller_id",
        F.col("status_name").alias("ml_status"), "card_name", "tracking_ref",
        F.col("carrier").alias("carrier_selection"), F.col("date_order").alias("ordered_at"),
        F.col("write_date").alias("erp_updated_at"), "processed", F.col("picking_id").alias("pick_id"), "zpl",
        F.when(F.col("decision") == "failed", F.col("message")).alias("failure_reason"),
        F.col("new_status").alias("status"), "already_printed", ts_lit(as_of).alias("updated_at"))
