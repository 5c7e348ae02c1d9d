"""Ledger maintenance: retry queue, deferred entries and their refresh, merges, appends and the mark.

The ledger is the source of truth for what the label run already did. Updates
are keyed merges that produce a new ledger version (never in-place writes), so
a re-run with the same inputs yields the same version.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelwise import config as C
from parcelwise.functions.common import has_text, not_true, null_if_sentinel, ts_lit
from parcelwise.operators.latest import latest_per_key
from parcelwise.operators.matching import fallback_match


def status_word(c: str = "status") -> Column:
    return F.trim(F.col(c))


def open_order_groups(ledger: DataFrame, blocking: Sequence[str] = C.BLOCKING_STATUSES) -> DataFrame:
    """(order_id, so_name) groups none of whose rows carries a blocking status; NULL status does not block."""
    blocked = F.coalesce(status_word().isin(list(blocking)), F.lit(False))
    return (ledger.groupBy("order_id", "so_name")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(blocked).alias("_blocked"))
            .where(F.col("_blocked") == 0).drop("_blocked"))


def retry_queue(ledger: DataFrame, blocking: Sequence[str] = C.BLOCKING_STATUSES) -> DataFrame:
    """Pending, unprocessed entries with reference, seller and tracking, in a still-open order group."""
    cand = ledger.where((status_word() == C.PENDING) & not_true("processed")
                        & has_text("marketplace_reference") & has_text("seller_id") & has_text("tracking_ref"))
    groups = open_order_groups(ledger, blocking).select("order_id", "so_name")
    return cand.join(groups, ["order_id", "so_name"], "left_semi")


def oldest_pending(ledger: DataFrame, k: int = C.RETRY_BATCH) -> DataFrame:
    """The first ``k`` queue entries by id, with their rank (a top-k report: one bounded sort)."""
    top = retry_queue(ledger).select("id", "order_id").orderBy("id").limit(k)
    return top.select("id", "order_id", F.row_number().over(Window.orderBy("id")).cast("int").alias("rank"))


def deferred_entries(ledger: DataFrame, as_of: datetime, horizon_days: int = C.REFRESH_HORIZON_DAYS) -> DataFrame:
    """Entries deferred to coming days whose ERP order changed within the refresh horizon."""
    return ledger.where((status_word() == C.NOT_FOR_TODAY) & (F.trim("ml_status") == C.COMING_DAYS)
                        & (F.col("erp_updated_at") >= ts_lit(as_of - timedelta(days=horizon_days))))


def unresolved_entries(ledger: DataFrame, since: datetime) -> DataFrame:
    """Audit: updated after ``since``, listed as shipping today, neither processed nor printed."""
    return ledger.where((F.col("updated_at") > ts_lit(since)) & (F.trim("ml_status") == C.SHIP_TODAY)
                        & not_true("processed") & not_true("already_printed"))


def latest_snapshot_per_txn(snapshots: DataFrame) -> DataFrame:
    """Newest snapshot over all history per trimmed transaction id (any status)."""
    s = snapshots.select("snapshot_id", "txn_id", "status_name", "card_name", "inserted_at")
    return latest_per_key(s, [F.trim("txn_id")], ["inserted_at", "snapshot_id"], key_names=["txn_id"])


def latest_status_for_keys(snapshots: DataFrame, keys: DataFrame, key_col: str = "ref") -> DataFrame:
    """Newest snapshot of all history for each key; keys are semi-joined first so only they are ranked."""
    k = keys.select(F.col(key_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    pruned = snapshots.join(k, F.trim(snapshots["txn_id"]) == k["_k"], "left_semi")
    return latest_snapshot_per_txn(pruned).select("txn_id", "snapshot_id", "status_name", "card_name", "inserted_at")


def deferred_keys(ledger: DataFrame) -> DataFrame:
    return (ledger.where(status_word() == C.NOT_FOR_TODAY)
            .select(F.col("marketplace_reference").alias("ref")).where(F.col("ref").isNotNull()).distinct())


def refresh_deferred(deferred: DataFrame, snapshots: DataFrame,
                     keywords: Sequence[str] = C.DUE_KEYWORDS) -> DataFrame:
    """New panel status, card and ledger status for deferred entries, from the newest snapshot of all history.

    Matched by reference, else by cart id; no snapshot gives ``unknown``. An
    entry becomes pending when it now ships today or its card names a keyword
    (no cut-off test here).
    """
    d = deferred.select("id", "marketplace_reference", null_if_sentinel("pack_id").alias("pack_id"))
    keys = (d.select(F.col("marketplace_reference").alias("ref"))
            .unionByName(d.select(F.col("pack_id").alias("ref"))).where(F.col("ref").isNotNull()).distinct())
    latest = latest_status_for_keys(snapshots, keys)
    m = fallback_match(d, latest, "txn_id", [("order", "marketplace_reference"), ("pack", "pack_id")],
                       how="left", prefix="s_")
    found = F.col("matched_by").isNotNull()
    ml_status = F.when(found, F.col("s_status_name")).otherwise(F.lit(C.UNKNOWN_PANEL_STATUS))
    card = F.when(found, F.col("s_card_name"))
    kw = F.lit(False)
    for w in keywords:
        kw = kw | F.coalesce(card.contains(w), F.lit(False))
    pending = F.coalesce(F.trim(ml_status) == C.SHIP_TODAY, F.lit(False)) | kw
    return m.select("id", ml_status.alias("ml_status"), card.alias("card_name"),
                    F.when(pending, C.PENDING).otherwise(C.NOT_FOR_TODAY).alias("status"))


MUTABLE = ("ml_status", "card_name", "status", "processed", "failure_reason", "zpl", "already_printed")


def merge_ledger(ledger: DataFrame, updates: DataFrame, as_of: datetime) -> DataFrame:
    """Apply updates by id, overwriting all mutable columns and stamping ``updated_at``.

    A column the update does not carry becomes NULL, never the old value
    (``processed`` defaults to false). Rows without an update are unchanged.
    """
    upd_cols = set(updates.columns)
    u = updates.select(F.col("id").alias("_uid"),
                       *[F.col(c).alias(f"_u_{c}") for c in MUTABLE if c in upd_cols])
    j = ledger.join(u, ledger["id"] == u["_uid"], "left")
    hit = F.col("_uid").isNotNull()
    out = []
    for f in ledger.schema.fields:
        c = f.name
        if c in MUTABLE:
            if c in upd_cols:
                new = F.col(f"_u_{c}")
            elif c == "processed":
                new = F.lit(False)
            else:
                new = F.lit(None).cast(f.dataType)
            out.append(F.when(hit, new).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(hit, ts_lit(as_of)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def changed_entries(ledger: DataFrame, updates: Sequence[DataFrame], as_of: datetime) -> DataFrame:
    """Only those entries that ``updates``, merged one after the other, change."""
    ids = updates[0].select("id")
    for u in updates[1:]:
        ids = ids.unionByName(u.select("id"))
    old = ledger.join(ids.distinct(), "id", "left_semi").select(*ledger.columns)
    new = old
    for u in updates:
        new = merge_ledger(new, u, as_of)
    row = F.struct(*ledger.columns)
    return new.join(old.select("id", row.alias("_old")), "id").where(~row.eqNullSafe(F.col("_old"))).select(*ledger.columns)


def append_ledger(ledger: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Old rows unchanged plus new attempt rows under fresh ids, as ``fresh_entries`` gives them."""
    return ledger.unionByName(fresh_entries(ledger, new_rows))


def fresh_entries(ledger: DataFrame, new_rows: DataFrame) -> DataFrame:
    """New attempt rows in the ledger's shape, under fresh ids.

    A new row whose (order_id, marketplace_reference) is already logged is
    skipped (a missing reference equals a missing one), so a repeated run appends nothing twice. New ids are
    ``max(old id) + 1 + order_id``: distinct (one new row per order), larger
    than every old id for the non-negative ERP order ids, and the same on every
    run. The maximum is a scalar subquery, so no row order or single-partition
    window is involved.
    """
    logged = ledger.select(F.col("order_id").alias("_oid"), F.col("marketplace_reference").alias("_ref"))
    fresh = new_rows.join(logged, (F.col("order_id") == F.col("_oid")) & F.col("marketplace_reference").eqNullSafe(F.col("_ref")), "left_anti")
    base = ledger.agg(F.coalesce(F.max("id"), F.lit(-1)).alias("m")).scalar()
    fresh = fresh.withColumn("id", base + F.lit(1) + F.col("order_id"))
    for f in ledger.schema.fields:
        if f.name not in fresh.columns:
            fresh = fresh.withColumn(f.name, F.lit(None).cast(f.dataType))
    return fresh.select(*[F.col(f.name).cast(f.dataType) for f in ledger.schema.fields])


def deferred_rows(worklist: DataFrame, as_of: datetime) -> DataFrame:
    """Ledger rows for worklist orders that are not due today: deferred attempts."""
    nd = worklist.where(~F.col("due"))
    return nd.select(
        "order_id", "so_name", F.col("channel_ref").alias("marketplace_reference"), "pack_id", "seller_id",
        F.col("status_name").alias("ml_status"), "card_name", "tracking_ref",
        F.col("write_date").alias("erp_updated_at"), F.col("date_order").alias("ordered_at"),
        F.lit(C.NOT_FOR_TODAY).alias("status"), F.lit(False).alias("processed"),
        F.lit(False).alias("already_printed"), ts_lit(as_of).alias("updated_at"))


def advance_checkpoint(old_mark: datetime | None, matched: DataFrame) -> DataFrame:
    """One row: the greater of the old mark and the newest write date among matched orders, never backwards."""
    old = ts_lit(old_mark) if old_mark is not None else F.lit(None).cast("timestamp")
    return matched.agg(F.greatest(old, F.max("write_date")).alias("latest_date"))


def distinct_snapshots(snapshots: DataFrame, lo: datetime, hi: datetime, status: str = C.SHIP_TODAY) -> DataFrame:
    """Distinct (txn, status, card, time) of a status strictly inside (lo, hi), values as stored."""
    return (snapshots.where((F.col("inserted_at") > ts_lit(lo)) & (F.col("inserted_at") < ts_lit(hi))
                            & (F.col("status_name") == status))
            .select("txn_id", "status_name", "card_name", "inserted_at").distinct())


def changed_since_mark(sales_orders: DataFrame, mark: datetime | None, lookback_days: int = C.LOOKBACK_DAYS,
                       start: datetime = datetime(2024, 3, 1), columns: list[str] | None = None) -> DataFrame:
    """Current versions changed since ``mark - lookback`` (or since ``start`` without a mark), with ``columns`` or all."""
    from parcelwise.sources.sales_orders import changed_since, current_orders
    bound = (mark - timedelta(days=lookback_days)) if mark is not None else start
    return current_orders(changed_since(sales_orders, ts_lit(bound)), columns).where(F.col("write_date") >= ts_lit(bound))


def orders_in_range(sales_orders: DataFrame, start: datetime, end: datetime, columns: list[str] | None = None) -> DataFrame:
    """Current versions whose order date is in ``[start, end)``, with ``columns`` (date_order among them) or all."""
    from parcelwise.sources.sales_orders import current_orders
    return current_orders(sales_orders, columns).where((F.col("date_order") >= ts_lit(start)) & (F.col("date_order") < ts_lit(end)))


AUDIT_TEXT = ". Se insertó la guía de MercadoLibre para la orden "


def audit_messages(ledger: DataFrame, offset_hours: int = C.LOCAL_OFFSET_HOURS) -> DataFrame:
    """One message with the local time for each ledger entry that obtained a label."""
    from parcelwise.functions.clock import local_wall_clock_text
    ok = ledger.where(status_word() == C.GUIDE_OBTAINED)
    body = F.concat(local_wall_clock_text("updated_at", offset_hours), F.lit(AUDIT_TEXT), F.col("so_name"), F.lit("."))
    return ok.select(F.col("id").alias("ledger_id"), "order_id", body.alias("body"))


def obtained_tracking(sales_orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """New tracking text with the handled marker for current orders whose label was obtained."""
    from parcelwise.functions.text import mark_tracking
    from parcelwise.sources.sales_orders import current_orders
    got = ledger.where(status_word() == C.GUIDE_OBTAINED).select("order_id")
    cur = current_orders(sales_orders, ["so_name", "tracking_ref"]).join(got, "order_id", "left_semi")
    return cur.select("order_id", mark_tracking("tracking_ref", "so_name").alias("new_tracking"))
