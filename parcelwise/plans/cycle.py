"""One full label run: refresh, retry, act on new orders, and emit every output table.

Stages run in the order the back office needs: the retry queue reads the
ledger version the refresh just produced, and new rows are appended to the
ledger after retries. Refresh and retries only rewrite mutable columns of
existing rows, never their references, so the check that drops orders already
in the ledger reads the ledger as it was and the new-order branch does not wait
for the retry stages.

The small outputs that several stages read (refreshed entries, retry decisions,
new-order decisions) are materialised in the session's checkpoint folder, so a
lost executor re-reads them instead of replaying the snapshot and label-answer
scans. The full ledger is never copied between stages: each version is the
landed ledger merged with those small deltas.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise import config as C
from parcelwise.functions.clock import python_local_bounds
from parcelwise.plans import decisions as DC
from parcelwise.plans import dispatch as D
from parcelwise.plans import ledger as LG
from parcelwise.plans import warehouse as WH
from parcelwise.session import durable
from parcelwise.sources.sales_orders import current_orders


def new_order_decisions(sales_orders: DataFrame, snapshots: DataFrame, ledger: DataFrame, pickings: DataFrame,
                        marketplace_orders: DataFrame, shipments: DataFrame, label_responses: DataFrame,
                        as_of: datetime, since: datetime, cutoff_hour: int = C.CUTOFF_HOUR):
    """The dispatch stages of a run and the (materialised) decision for each worklist order."""
    stages = D.dispatch_stages(sales_orders, snapshots, ledger, as_of, since, cutoff_hour)
    worklist = stages["worklist"]
    picks = WH.resolve_picking(worklist.select("order_id", "so_name"), pickings)
    decided = durable(DC.decide_new_orders(worklist, marketplace_orders, shipments, label_responses, picks))
    return stages, decided


def reconcile_cycle(sales_orders: DataFrame, snapshots: DataFrame, ledger: DataFrame, pickings: DataFrame,
                    attachments: DataFrame, label_responses: DataFrame, shipments: DataFrame,
                    marketplace_orders: DataFrame, as_of: datetime, since: datetime,
                    old_mark: datetime | None, cutoff_hour: int = C.CUTOFF_HOUR, only: DataFrame | None = None) -> dict[str, DataFrame]:
    """Returns the new ledger and the run's side outputs as DataFrames (nothing is written here).

    ``ledger_changes`` holds the new and changed entries alone. With ``only`` (order_id) the run looks at those orders and
    their entries; all others stay as they are.
    """
    chosen = (lambda df: df) if only is None else (lambda df: df.join(only, "order_id", "left_semi").select(*df.columns))
    sales_orders = chosen(sales_orders)
    _, _, hour = python_local_bounds(as_of)
    cutoff_passed = hour >= cutoff_hour

    refreshed = durable(LG.refresh_deferred(chosen(LG.deferred_entries(ledger, as_of)), snapshots))
    ledger1 = LG.merge_ledger(ledger, refreshed, as_of)

    today = D.latest_status_in_day(snapshots, as_of)
    queue = chosen(LG.retry_queue(ledger1))
    retried = durable(DC.decide_retries(queue, marketplace_orders, shipments, label_responses, today, cutoff_passed))
    retry_updates = DC.retry_updates(retried)
    ledger2 = LG.merge_ledger(ledger1, retry_updates, as_of)

    stages, decided = new_order_decisions(sales_orders, snapshots, ledger, pickings, marketplace_orders, shipments,
                                          label_responses, as_of, since, cutoff_hour)
    worklist = stages["worklist"]
    current = current_orders(sales_orders, ["so_name", "tracking_ref"])
    # Merges change neither ids nor references, so new entries follow from the ledger as it was.
    fresh = LG.fresh_entries(ledger, DC.new_order_rows(decided, as_of))
    ledger3 = ledger2.unionByName(fresh)
    changes = LG.changed_entries(ledger, [refreshed, retry_updates], as_of).unionByName(fresh)

    obtained_new = decided.where(F.col("decision") == "obtained").select(
        F.col("order_id"), F.col("so_name"), F.col("zpl"), F.col("picking_id"))
    obtained_retry = retried.where(F.col("decision") == "obtained").select("id", "order_id", "so_name", F.col("new_zpl").alias("zpl"))

    retry_orders = current.join(obtained_retry.select("order_id"), "order_id", "left_semi")
    retry_picks = WH.resolve_picking(retry_orders, pickings)
    purge = WH.purge_placeholders(attachments, retry_picks)

    files = (obtained_new.where(F.col("picking_id").isNotNull())
             .select(F.lit("stock.picking").alias("owner_type"), F.col("picking_id").alias("owner_id"),
                     F.concat("so_name", F.lit(".txt")).alias("name"), "zpl", "order_id")
             .unionByName(obtained_retry.join(retry_picks.where(F.col("class") != "missing")
                                              .select("order_id", "picking_id"), "order_id")
                          .select(F.lit("stock.picking").alias("owner_type"), F.col("picking_id").alias("owner_id"),
                                  F.concat("so_name", F.lit(".txt")).alias("name"), "zpl", "order_id")))
    from parcelwise.functions.labels import base64_line
    new_attachments = files.select("order_id", "owner_type", "owner_id", "name", base64_line("zpl").alias("content"))

    fields = ["order_id", "so_name", "tracking_ref", "_obtained"]
    marked = (decided.where(F.col("decision").isin("mark", "obtained")).withColumn("_obtained", F.col("decision") == "obtained").select(*fields)
              .unionByName(retry_orders.withColumn("_obtained", F.lit(True)).select(*fields)).dropDuplicates(["order_id"]))
    from parcelwise.functions.text import flex_carrier, mark_tracking
    order_updates = marked.select("order_id", mark_tracking("tracking_ref", "so_name").alias("tracking_ref"),
                                  F.when(F.col("_obtained"), flex_carrier("tracking_ref")).alias("carrier"))

    messages = LG.audit_messages(ledger3.join(
        obtained_new.select("order_id").unionByName(obtained_retry.select("order_id")), "order_id", "left_semi"))

    rejects = (decided.where(F.col("decision") == "reject").select("order_id", "reason", F.lit("new").alias("stage"))
               .unionByName(retried.where(F.col("decision") == "reject")
                            .select("order_id", "reason", F.lit("retry").alias("stage"))))
    mark = LG.advance_checkpoint(old_mark, stages["matched"])
    return {"ledger": ledger3, "ledger_changes": changes, "attachments": new_attachments, "purge": purge, "order_updates": order_updates,
            "messages": messages, "rejects": rejects, "checkpoint": mark, "worklist": worklist,
            "new_decisions": decided, "retry_decisions": retried}


def write_cycle(outputs: dict[str, DataFrame], out_dir: str, ledger: bool = True) -> None:
    """Write one run's outputs: the ledger first (if wanted), the mark last (a replay is then safe)."""
    base = out_dir.rstrip("/")
    order = [*(["ledger"] if ledger else []), "attachments", "purge", "order_updates", "messages", "rejects", "checkpoint"]
    for name in order:
        df = outputs[name]
        if name == "attachments":
            WH.write_attachments(df, f"{base}/{name}")
        else:
            df.write.mode("overwrite").parquet(f"{base}/{name}")
