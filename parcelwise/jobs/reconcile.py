"""Reconcile jobs: the daily label run over ERP orders, panel snapshots and the ledger."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.config import CUTOFF_HOUR
from parcelwise.functions.clock import local_day_bounds as _bounds
from parcelwise.plans import dispatch as D
from parcelwise.plans import profiles as P
from parcelwise.session import durable, shared_dir, staged_run
from parcelwise.sources.tables import Tables

AS_OF = datetime(2024, 5, 15, 21, 0, 0)
SINCE = datetime(2024, 5, 1)


def dispatch_worklist(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF,
                      since: datetime = SINCE) -> DataFrame:
    """Orders to label today: eligible, matched to today's panel status, not yet in the ledger."""
    t = Tables(spark, tables_dir)
    return D.dispatch_worklist(t.sales_orders, t.status_snapshots, t.ledger, as_of, since)


def eligible_orders(spark: SparkSession, tables_dir: str, since: datetime = SINCE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.eligible_as_stored(t.sales_orders, since).select(
        "order_id", "so_name", "channel_ref", "pack_id", "seller_id", "tracking_ref", "write_date")


def latest_status_in_day(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return D.latest_status_in_day(Tables(spark, tables_dir).status_snapshots, as_of)


def match_by_order_or_pack(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF,
                           since: datetime = SINCE) -> DataFrame:
    t = Tables(spark, tables_dir)
    m = D.match_by_order_or_pack(D.eligible_orders(t.sales_orders, since), D.latest_status_in_day(t.status_snapshots, as_of))
    return m.select("order_id", "matched_by", "txn_id", "status_name", "card_name", "inserted_at")


def exclude_logged(spark: SparkSession, tables_dir: str, since: datetime = SINCE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.exclude_logged(D.eligible_orders(t.sales_orders, since), t.ledger).select("order_id", "channel_ref", "pack_id")


def flag_due(spark: SparkSession, tables_dir: str, as_of: datetime = datetime(2024, 5, 15, 20, 0, 0)) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.flag_due(D.latest_status_in_day(t.status_snapshots, as_of), as_of).select(
        "txn_id", "status_name", "card_name", "due", "keyword")


def local_day_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Tables(spark, tables_dir).status_snapshots
    return s.select("snapshot_id", "inserted_at", _bounds("inserted_at").alias("b")).select(
        "snapshot_id", "inserted_at", "b.local_day", "b.day_start", "b.day_end")


def candidate_keys(spark: SparkSession, tables_dir: str, since: datetime = SINCE) -> DataFrame:
    return D.candidate_keys(D.eligible_orders(Tables(spark, tables_dir).sales_orders, since))


def semi_match_either_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.semi_match_either_key(t.sales_orders, t.status_snapshots)


def run_summary(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF, since: datetime = SINCE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.run_summary(t.sales_orders, t.status_snapshots, t.ledger, as_of, since)


def write_worklist(spark: SparkSession, tables_dir: str, out_dir: str, as_of: datetime = AS_OF, since: datetime = SINCE) -> None:
    """Write today's worklist with the counts that summarise the run."""
    t = Tables(spark, tables_dir)
    with staged_run(spark):
        D.write_worklist(t.sales_orders, t.status_snapshots, t.ledger, as_of, since, out_dir)


def reject_worklist_orders(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF,
                           since: datetime = SINCE) -> DataFrame:
    """Worklist orders the run must skip, with the first failing reason."""
    from parcelwise.plans.decisions import reject_reasons
    t = Tables(spark, tables_dir)
    wl = D.dispatch_worklist(t.sales_orders, t.status_snapshots, t.ledger, as_of, since, full=True)
    r = reject_reasons(wl, t.marketplace_orders)
    return r.where(F.col("reason").isNotNull()).select("order_id", "reason")


def load_sales_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current order table: newest clean version per order, with its version count."""
    from parcelwise.sources.sales_orders import load_sales_orders as load
    current, _ = load(Tables(spark, tables_dir).sales_orders)
    return current.select("order_id", "so_name", "channel_ref", "pack_id", "seller_id", "team", "tracking_ref",
                          "carrier", "state", "write_date", "effective_date", "versions")


def load_status_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parcelwise.sources.snapshots import load_status_snapshots as load
    return load(Tables(spark, tables_dir).status_snapshots)


def normalize_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parcelwise.sources.ledger import normalize_ledger as norm
    return norm(Tables(spark, tables_dir).ledger).select(
        "id", "order_id", "marketplace_reference", "seller_id", "ml_status", "card_name", "tracking_ref", "status", "zpl")


def open_order_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parcelwise.plans.ledger import open_order_groups as og
    return og(Tables(spark, tables_dir).ledger)


def retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parcelwise.plans.ledger import retry_queue as rq
    return rq(Tables(spark, tables_dir).ledger).select(
        "id", "order_id", "so_name", "marketplace_reference", "seller_id", "tracking_ref")


def oldest_pending(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    from parcelwise.plans.ledger import oldest_pending as op
    return op(Tables(spark, tables_dir).ledger, k)


def deferred_entries(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    from parcelwise.plans.ledger import deferred_entries as de
    return de(Tables(spark, tables_dir).ledger, as_of).select(
        "id", "order_id", "marketplace_reference", "pack_id", "erp_updated_at")


def unresolved_entries(spark: SparkSession, tables_dir: str, since: datetime = datetime(2024, 5, 10)) -> DataFrame:
    from parcelwise.plans.ledger import unresolved_entries as ue
    return ue(Tables(spark, tables_dir).ledger, since).select("id", "order_id", "so_name", "status", "updated_at")


def refresh_deferred(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    from parcelwise.plans import ledger as LG
    t = Tables(spark, tables_dir)
    return LG.refresh_deferred(LG.deferred_entries(t.ledger, as_of), t.status_snapshots)


def latest_status_for_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parcelwise.plans import ledger as LG
    t = Tables(spark, tables_dir)
    return LG.latest_status_for_keys(t.status_snapshots, LG.deferred_keys(t.ledger))


def merge_ledger(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    from parcelwise.plans import ledger as LG
    t = Tables(spark, tables_dir)
    upd = LG.refresh_deferred(LG.deferred_entries(t.ledger, as_of), t.status_snapshots)
    return LG.merge_ledger(t.ledger, upd, as_of).select(
        "id", "order_id", "ml_status", "card_name", "status", "processed", "failure_reason", "zpl",
        "already_printed", "updated_at")


def append_ledger(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF, since: datetime = SINCE) -> DataFrame:
    from parcelwise.plans import ledger as LG
    t = Tables(spark, tables_dir)
    wl = D.dispatch_worklist(t.sales_orders, t.status_snapshots, t.ledger, as_of, since, full=True)
    out = LG.append_ledger(t.ledger, LG.deferred_rows(wl, as_of))
    return out.select("id", "order_id", "so_name", "marketplace_reference", "pack_id", "ml_status", "card_name",
                      "status", "processed", "already_printed")


def advance_checkpoint(spark: SparkSession, tables_dir: str, old_mark: datetime = datetime(2024, 5, 10),
                       as_of: datetime = AS_OF, since: datetime = SINCE) -> DataFrame:
    from parcelwise.plans.ledger import advance_checkpoint as adv
    t = Tables(spark, tables_dir)
    matched = D.match_by_order_or_pack(D.eligible_orders(t.sales_orders, since),
                                       D.latest_status_in_day(t.status_snapshots, as_of))
    return adv(old_mark, matched)


def distinct_snapshots(spark: SparkSession, tables_dir: str, lo: datetime = datetime(2024, 5, 15, 6),
                       hi: datetime = datetime(2024, 5, 16, 6)) -> DataFrame:
    from parcelwise.plans.ledger import distinct_snapshots as ds
    return ds(Tables(spark, tables_dir).status_snapshots, lo, hi)


def incremental_with_lookback(spark: SparkSession, tables_dir: str, mark: datetime | None = datetime(2024, 5, 10),
                              lookback_days: int = 20) -> DataFrame:
    from parcelwise.plans.ledger import changed_since_mark
    return changed_since_mark(Tables(spark, tables_dir).sales_orders, mark, lookback_days, columns=["so_name", "state", "tracking_ref"]).select(
        "order_id", "so_name", "state", "tracking_ref", "write_date")


def orders_in_range(spark: SparkSession, tables_dir: str, start: datetime = datetime(2024, 4, 1),
                    end: datetime = datetime(2024, 4, 8)) -> DataFrame:
    from parcelwise.plans.ledger import orders_in_range as oir
    columns = ["so_name", "date_order", "state"]
    return oir(Tables(spark, tables_dir).sales_orders, start, end, columns).select("order_id", *columns)


def classify_label_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parcelwise.functions.labels import classify_message
    led = Tables(spark, tables_dir).ledger
    c = classify_message("failure_reason")
    return led.select("id", c.getField("status").alias("status"), c.getField("success").alias("success"))


def tracking_from_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parcelwise.functions.text import tracking_from_card as tfc
    return Tables(spark, tables_dir).ledger.select("id", tfc("tracking_ref", "card_name").alias("tracking"))


def explode_order_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parcelwise.functions.text import member_ids
    led = Tables(spark, tables_dir).ledger.where(F.col("marketplace_reference").isNotNull())
    return led.select("id", F.posexplode(member_ids("marketplace_reference")).alias("p", "ref")).select(
        "id", (F.col("p") + 1).cast("int").alias("position"), "ref")


def build_audit_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parcelwise.plans.ledger import audit_messages
    return audit_messages(Tables(spark, tables_dir).ledger)


def mark_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parcelwise.plans.ledger import obtained_tracking
    t = Tables(spark, tables_dir)
    return obtained_tracking(t.sales_orders, t.ledger)


def resolve_sellers(spark: SparkSession, tables_dir: str, default_account: int | None = None) -> DataFrame:
    from parcelwise.plans.decisions import resolve_sellers as rs
    from parcelwise.sources.sales_orders import current_orders
    t = Tables(spark, tables_dir)
    cur = current_orders(t.sales_orders, ["seller_id"]).select("order_id", "seller_id")
    return rs(cur, t.marketplace_orders, default_account).select("order_id", "seller_id", "account", "nickname", "rejected")


def _cycle(spark: SparkSession, tables_dir: str, as_of: datetime, since: datetime, old_mark: datetime | None):
    from parcelwise.plans.cycle import reconcile_cycle as rc
    t = Tables(spark, tables_dir)
    return rc(t.sales_orders, t.status_snapshots, t.ledger, t.pickings, t.attachments, t.label_responses,
              t.shipments, t.marketplace_orders, as_of, since, old_mark)


def reconcile_cycle(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF, since: datetime = SINCE,
                    old_mark: datetime | None = datetime(2024, 5, 10)) -> DataFrame:
    """The ledger after one full run (refresh, retries, new orders)."""
    return _cycle(spark, tables_dir, as_of, since, old_mark)["ledger"]


def run_reconcile_cycle(spark: SparkSession, tables_dir: str, out_dir: str, as_of: datetime = AS_OF,
                        since: datetime = SINCE, old_mark: datetime | None = datetime(2024, 5, 10)) -> None:
    """Run one cycle and write its tables (ledger, attachments, purge list, updates, messages, rejects, mark)."""
    from parcelwise.plans.cycle import write_cycle
    with staged_run(spark):
        write_cycle(_cycle(spark, tables_dir, as_of, since, old_mark), out_dir)


def run_next_cycle(spark: SparkSession, tables_dir: str, runs_dir: str, as_of: datetime, since: datetime = SINCE) -> int:
    """Run the cycle that follows the last finished one in ``runs_dir`` and return its number; ``since`` is for the first."""
    from parcelwise.plans.runs import last_run, write_next_run
    t, last = Tables(spark, tables_dir), last_run(spark, runs_dir)
    run = 0 if last is None else last + 1
    write_next_run(t, t.sales_orders, runs_dir, run, as_of, since)
    return run


RUN_TIMES = (datetime(2024, 5, 13, 21), datetime(2024, 5, 14, 21), datetime(2024, 5, 15, 21))


def continued_label_runs(spark: SparkSession, tables_dir: str, run_times: tuple[datetime, ...] = RUN_TIMES,
                         first_mark: datetime = datetime(2024, 5, 10), runs_dir: str | None = None) -> DataFrame:
    """Orders listed by label runs in a row, each going on from the mark and the ledger of the one before.

    ``runs_dir`` keeps both; a call with the folder of an earlier one doesn't repeat its finished runs.
    """
    from parcelwise.plans.runs import listed_orders, run_listing
    folder = runs_dir or f"{shared_dir(spark)}/label-runs/{uuid.uuid4().hex}"
    for run, as_of in enumerate(run_times):
        run_listing(Tables(spark, tables_dir), folder, run, as_of, first_mark)
    return listed_orders(spark, folder)


def _locked(t: Tables, as_of: datetime, since: datetime) -> DataFrame:
    return P.label_locked_orders(t.sales_orders, t.status_snapshots, t.ledger, t.marketplace_orders, t.attachments,
                                 t.label_responses, as_of, since)


def label_locked_orders(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF, since: datetime = SINCE) -> DataFrame:
    """Outcome of the label run over locked orders, which carry their labels themselves."""
    return _locked(Tables(spark, tables_dir), as_of, since).select("order_id", "outcome", "response_id", "new_tracking", "new_carrier")


EARLY_CARDS = ("Colecta | Mañana",)


def _early(t: Tables, as_of: datetime, since: datetime, cards: tuple[str, ...]) -> DataFrame:
    return P.label_tomorrow_early(t.sales_orders, t.status_snapshots, t.ledger, t.marketplace_orders, t.pickings,
                                  t.label_responses, as_of, since, cards)


def label_tomorrow_early(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF, since: datetime = SINCE,
                         cards: tuple[str, ...] = EARLY_CARDS) -> DataFrame:
    """Outcome of the manual run that gets tomorrow's labels for chosen panel cards."""
    return _early(Tables(spark, tables_dir), as_of, since, cards).select(
        "order_id", "card_name", "outcome", "new_tracking", "new_carrier")


def run_locked_orders(spark: SparkSession, tables_dir: str, out_dir: str, as_of: datetime = AS_OF, since: datetime = SINCE) -> None:
    """Run the label run over locked orders and write its files, ledger and order updates."""
    t = Tables(spark, tables_dir)
    with staged_run(spark):
        P.write_label_run(durable(_locked(t, as_of, since)), t.ledger, as_of, out_dir)


def run_tomorrow_early(spark: SparkSession, tables_dir: str, out_dir: str, as_of: datetime = AS_OF, since: datetime = SINCE,
                       cards: tuple[str, ...] = EARLY_CARDS) -> None:
    """Run the manual label run and write its files, ledger and order updates."""
    t = Tables(spark, tables_dir)
    with staged_run(spark):
        P.write_label_run(durable(_early(t, as_of, since, cards)), t.ledger, as_of, out_dir)


def decide_new_orders(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF, since: datetime = SINCE) -> DataFrame:
    """The new-order decision of each worklist order (reject, defer, skip, mark, obtained or failed)."""
    from parcelwise.plans.cycle import new_order_decisions
    t = Tables(spark, tables_dir)
    _, out = new_order_decisions(t.sales_orders, t.status_snapshots, t.ledger, t.pickings, t.marketplace_orders,
                                 t.shipments, t.label_responses, as_of, since)
    return out.select("order_id", "so_name", "matched_by", "due", "decision", "reason", "new_status", "processed",
                      "already_printed", "message", "picking_id")


def decide_retries(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    from parcelwise.plans import decisions as DC
    from parcelwise.plans import ledger as LG
    t = Tables(spark, tables_dir)
    from parcelwise.functions.clock import python_local_bounds
    _, _, hour = python_local_bounds(as_of)
    today = D.latest_status_in_day(t.status_snapshots, as_of)
    out = DC.decide_retries(LG.retry_queue(t.ledger), t.marketplace_orders, t.shipments, t.label_responses,
                            today, hour >= CUTOFF_HOUR)
    return out.select("id", "order_id", "due", "decision", "reason", "new_status", "new_processed", "new_printed",
                      "message")


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows a run cannot act on, each with the first rule it fails; the rest of the batch goes on."""
    from parcelwise.sources.ledger import quarantine_ledger
    _, rejects = quarantine_ledger(Tables(spark, tables_dir).ledger)
    return rejects.select("id", "order_id", "reason")


def normalize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported order version with sentinel text ('', 'False', 'NULL', 'None') as NULL."""
    from parcelwise.sources.sales_orders import normalize_records as norm
    out = norm(Tables(spark, tables_dir).sales_orders)
    return out.select("order_id", "so_name", "channel_ref", "pack_id", "seller_id", "team", "tracking_ref", "carrier",
                      "channel", "warehouse", "state", "write_date")
