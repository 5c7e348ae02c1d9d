"""Which open marketplace orders are due to ship today and not yet handled.

The daily label run scans the ERP for marketplace pickup orders changed since a
mark, attaches the seller panel's latest status of the local day (by order id,
else by cart id), drops orders the ledger already knows, and flags each one as
due today or not.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from parcelwise import config as C
from parcelwise.functions.clock import python_local_bounds
from parcelwise.functions.common import contains_any, first_contained, null_if_sentinel, ts_lit
from parcelwise.operators.latest import latest_per_key
from parcelwise.operators.matching import anti_join_any, fallback_match, semi_join_any
from parcelwise.session import durable
from parcelwise.sources.sales_orders import changed_since, current_orders


def eligible_filter(since: datetime, team: str = C.MARKETPLACE_TEAM, modes: Sequence[str] = C.PICKUP_MODES,
                    marker: str = C.HANDLED_MARKER, state: str = "done", locked: bool = False) -> Column:
    """The ERP search domain of the label run as one predicate (NULL team or tracking fails).

    ``locked`` keeps only locked orders, as ERP versions need that lock orders instead of marking them done.
    """
    tracking = F.lower(F.col("tracking_ref"))
    return (
        (F.lower(F.trim(F.col("team"))) == team)
        & contains_any(tracking, modes)
        & ~F.coalesce(F.col("tracking_ref").contains(marker), F.lit(True))
        & (F.col("write_date") >= ts_lit(since))
        & (F.col("state") == state)
        & (F.col("locked") if locked else F.lit(True))
        & F.col("effective_date").isNull()
    )


# Order columns the label run reads; the rest of the export never enters the newest-version aggregate.
RUN_COLUMNS = ["order_id", "so_name", "channel_ref", "pack_id", "seller_id", "team", "tracking_ref", "carrier",
               "state", "date_order", "write_date", "effective_date"]


def eligible_as_stored(sales_orders: DataFrame, since: datetime, **rules) -> DataFrame:
    """Current versions of the orders the label run may act on, every column as the export has it.

    The newest version is taken first, then filtered, so an order whose latest
    version left the domain is not revived by an older one.
    """
    columns = [*RUN_COLUMNS, "locked"] if rules.get("locked") else RUN_COLUMNS
    cur = current_orders(changed_since(sales_orders.select(*columns), ts_lit(since)))
    return cur.where(eligible_filter(since, **rules))


def eligible_orders(sales_orders: DataFrame, since: datetime, **rules) -> DataFrame:
    """Eligible orders for matching: a cart id that stands for a missing value is NULL."""
    return eligible_as_stored(sales_orders, since, **rules).withColumn("pack_id", null_if_sentinel("pack_id"))


def statuses_in_range(snapshots: DataFrame, start: datetime, end: datetime,
                      statuses: Sequence[str] = C.DAY_STATUSES) -> DataFrame:
    """Snapshots in ``[start, end)`` whose trimmed status is one of ``statuses`` (exact, accents kept)."""
    return snapshots.where((F.col("inserted_at") >= ts_lit(start)) & (F.col("inserted_at") < ts_lit(end))
                           & F.trim(F.col("status_name")).isin(list(statuses)))


def latest_status_in_day(snapshots: DataFrame, as_of: datetime,
                         statuses: Sequence[str] = C.DAY_STATUSES,
                         offset_hours: int = C.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Newest snapshot per trimmed transaction id within the local day of ``as_of``.

    The status filter applies first, so a later snapshot in another status
    hides nothing. Ties on time go to the greater snapshot id.
    """
    start, end, _ = python_local_bounds(as_of, offset_hours)
    day = statuses_in_range(snapshots.select("snapshot_id", "txn_id", "status_name", "sub_status_name",
                                             "card_name", "inserted_at"), start, end, statuses)
    latest = latest_per_key(day, [F.trim(F.col("txn_id"))], ["inserted_at", "snapshot_id"], key_names=["txn_id"])
    return latest.select("txn_id", "snapshot_id", "status_name", "sub_status_name", "card_name", "inserted_at")


def due_flag(status: Column, card: Column, cutoff_passed: bool,
             keywords: Sequence[str] = C.DUE_KEYWORDS) -> tuple[Column, Column]:
    """(due, keyword): ships-today status, or after the cut-off a card naming a keyword."""
    if cutoff_passed:
        keyword = first_contained(card, keywords)
    else:
        keyword = F.lit(None).cast("string")
    due = (F.coalesce(F.trim(status) == C.SHIP_TODAY, F.lit(False))) | keyword.isNotNull()
    return due, keyword


def flag_due(latest: DataFrame, as_of: datetime, cutoff_hour: int = C.CUTOFF_HOUR,
             keywords: Sequence[str] = C.DUE_KEYWORDS, offset_hours: int = C.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Add ``due`` and ``keyword`` to latest statuses, for a run at ``as_of``."""
    _, _, hour = python_local_bounds(as_of, offset_hours)
    due, keyword = due_flag(F.col("status_name"), F.col("card_name"), hour >= cutoff_hour, keywords)
    return latest.withColumn("due", due).withColumn("keyword", keyword)


def match_by_order_or_pack(orders: DataFrame, latest: DataFrame) -> DataFrame:
    """Attach the latest status by order reference, else by cart id; unmatched orders drop out.

    Output keeps the order columns and adds ``matched_by`` plus the status
    columns (txn_id, snapshot_id, status_name, sub_status_name, card_name,
    inserted_at) of the winning match.
    """
    m = fallback_match(orders, latest, "txn_id", [("order", "channel_ref"), ("pack", "pack_id")], prefix="m_")
    renamed = [F.col(f"m_{c}").alias(c) for c in latest.columns]
    return m.select(*[c for c in orders.columns if c not in latest.columns], "matched_by", *renamed)


def ledger_references(ledger: DataFrame) -> DataFrame:
    """Distinct usable ledger references (sentinel and empty text match nothing)."""
    ref = null_if_sentinel("marketplace_reference", C.LEDGER_SENTINELS)
    return ledger.select(ref.alias("ref")).where(F.col("ref").isNotNull()).distinct()


def exclude_logged(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Orders whose reference and cart id are both unknown to the ledger, whatever its status."""
    return anti_join_any(orders, ledger_references(ledger), "ref", ["channel_ref", "pack_id"])


def candidate_keys(orders: DataFrame) -> DataFrame:
    """Distinct keys under which eligible orders may appear on the panel, tagged order or pack."""
    refs = orders.select(F.col("channel_ref").alias("ref"), F.lit(0).alias("rank"))
    packs = orders.select(null_if_sentinel("pack_id").alias("ref"), F.lit(1).alias("rank"))
    both = refs.unionByName(packs).where(F.col("ref").isNotNull() & ~F.trim("ref").isin(list(C.SENTINELS)))
    return (both.groupBy("ref").agg(F.min("rank").alias("rank"))
            .select("ref", F.when(F.col("rank") == 0, "order").otherwise("pack").alias("kind")))


def semi_match_either_key(sales_orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Current orders with any snapshot, over all history, under their reference or cart id."""
    cur = current_orders(sales_orders, ["channel_ref", "pack_id"]).select("order_id", "channel_ref", null_if_sentinel("pack_id").alias("pack_id"))
    keys = snapshots.select(F.trim("txn_id").alias("txn"))
    return semi_join_any(cur, keys, "txn", ["channel_ref", "pack_id"], "order_id")


WORKLIST_COLUMNS = ["order_id", "so_name", "channel_ref", "pack_id", "matched_by", "txn_id", "status_name",
                    "card_name", "inserted_at", "due"]


def dispatch_stages(sales_orders: DataFrame, snapshots: DataFrame, ledger: DataFrame, as_of: datetime,
                    since: datetime, cutoff_hour: int = C.CUTOFF_HOUR,
                    keywords: Sequence[str] = C.DUE_KEYWORDS, **rules) -> dict[str, DataFrame]:
    """Every intermediate of the dispatch run, for reports and later stages; ``rules`` go to ``eligible_filter``."""
    eligible = eligible_orders(sales_orders, since, **rules)
    latest = latest_status_in_day(snapshots, as_of)
    matched = match_by_order_or_pack(eligible, latest)
    remaining = exclude_logged(matched, ledger)
    worklist = flag_due(remaining, as_of, cutoff_hour, keywords)
    return {"eligible": eligible, "latest": latest, "matched": matched, "worklist": worklist}


def dispatch_worklist(sales_orders: DataFrame, snapshots: DataFrame, ledger: DataFrame, as_of: datetime,
                      since: datetime, full: bool = False, **kw) -> DataFrame:
    """Eligible orders matched to today's latest panel status, minus logged ones, flagged due or not.

    With ``full`` the order's other columns (seller, tracking, write date, ...)
    are kept for the decision stages.
    """
    wl = dispatch_stages(sales_orders, snapshots, ledger, as_of, since, **kw)["worklist"]
    return wl if full else wl.select(*WORKLIST_COLUMNS)


def run_summary(sales_orders: DataFrame, snapshots: DataFrame, ledger: DataFrame, as_of: datetime,
                since: datetime) -> DataFrame:
    """One row of counts describing a dispatch run."""
    st = dispatch_stages(sales_orders, snapshots, ledger, as_of, since)

    def tag(df: DataFrame, stage: str, with_flags: bool = False) -> DataFrame:
        return df.select(F.lit(stage).alias("stage"),
                         (F.col("matched_by") if with_flags else F.lit(None).cast("string")).alias("matched_by"),
                         (F.col("due") if with_flags else F.lit(None).cast("boolean")).alias("due"))

    rows = (tag(st["eligible"], "eligible").unionByName(tag(st["latest"], "latest"))
            .unionByName(tag(st["matched"], "matched")).unionByName(tag(st["worklist"], "worklist", True)))
    is_wl = F.col("stage") == "worklist"
    return rows.agg(
        F.count_if(F.col("stage") == "eligible").alias("eligible"),
        F.count_if(F.col("stage") == "latest").alias("latest"),
        F.count_if(F.col("stage") == "matched").alias("matched"),
        F.count_if(is_wl).alias("worklist"),
        F.count_if(is_wl & (F.col("matched_by") == "pack")).alias("by_pack"),
        F.count_if(is_wl & F.coalesce(F.col("due"), F.lit(False))).alias("due"),
    )


def write_worklist(sales_orders: DataFrame, snapshots: DataFrame, ledger: DataFrame, as_of: datetime, since: datetime,
                   out_dir: str) -> None:
    """Write the worklist and, beside it, the counts of ``run_summary``, taken while the stages are written.

    Stages that several joins read are written once first, so each row is counted once and no table is read again.
    """
    count = F.count(F.lit(1))
    seen = {name: Observation() for name in ("eligible", "latest", "matched", "worklist")}
    eligible = durable(eligible_orders(sales_orders, since).observe(seen["eligible"], count.alias("eligible")))
    latest = durable(latest_status_in_day(snapshots, as_of).observe(seen["latest"], count.alias("latest")))
    matched = durable(match_by_order_or_pack(eligible, latest).observe(seen["matched"], count.alias("matched")))
    worklist = flag_due(exclude_logged(matched, ledger), as_of).select(*WORKLIST_COLUMNS)
    worklist.observe(seen["worklist"], count.alias("worklist"), F.count_if(F.col("matched_by") == "pack").alias("by_pack"),
                     F.count_if("due").alias("due")).write.mode("overwrite").parquet(f"{out_dir}/worklist")
    counts = {k: v for o in seen.values() for k, v in o.get.items()}
    sales_orders.sparkSession.createDataFrame([tuple(counts.values())], ", ".join(f"{c} long" for c in counts)).write.mode(
        "overwrite").parquet(f"{out_dir}/summary")
