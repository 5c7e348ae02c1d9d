"""Label jobs: routing, warehouse pickings and attachments, archives and print jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.plans import routing as RT
from parcelwise.plans import warehouse as WH
from parcelwise.sources.archives import extract_label_archives as _extract
from parcelwise.sources.archives import label_failure_messages, read_answer_files
from parcelwise.sources.sales_orders import current_orders
from parcelwise.sources.tables import Tables


#: What routing and carrier rules read of an order.
ROUTING_COLUMNS = ("team", "carrier", "tracking_ref")
#: What print requests need as well.
PRINT_COLUMNS = (*ROUTING_COLUMNS, "so_name", "seller_id", "channel_ref")


def _current(t: Tables, *columns: str) -> DataFrame:
    return current_orders(t.sales_orders, columns)


def marketplace_from_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parcelwise.functions.text import marketplace_from_team as mft
    return _current(Tables(spark, tables_dir), "team").select("order_id", mft("team").alias("marketplace"))


def infer_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RT.with_inferred_carrier(_current(Tables(spark, tables_dir), *ROUTING_COLUMNS)).select(
        "order_id", "carrier", "marketplace", "guide", "cleared")


def count_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parcelwise.functions.text import count_labels as cl
    return _current(Tables(spark, tables_dir), "tracking_ref").select("order_id", cl("tracking_ref").alias("n_labels"))


def parse_tracking_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parcelwise.functions.text import parse_tracking_carrier as ptc
    cur = _current(Tables(spark, tables_dir), "tracking_ref").where(F.col("tracking_ref").isNotNull())
    p = ptc("tracking_ref")
    return cur.select("order_id", p.getField("tracking").alias("tracking"), p.getField("carrier_code").alias("carrier_code"))


def lookup_label_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    inf = RT.with_inferred_carrier(_current(t, *ROUTING_COLUMNS)).where(~F.col("cleared"))
    return RT.lookup_label_case(inf, t.label_rules).select(
        "order_id", "marketplace", "carrier", "label_case", "label_type", "display")


def route_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return RT.route_labels(_current(t, *ROUTING_COLUMNS), t.label_rules).select("order_id", "route")


def assign_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return RT.assign_carrier(_current(t, *ROUTING_COLUMNS), t.label_rules)


def resolve_picking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return WH.resolve_picking(_current(t, "so_name"), t.pickings)


def count_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return WH.count_attachments(t.sales_orders.select("order_id").distinct(), t.attachments)


def purge_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parcelwise.plans.ledger import retry_queue
    t = Tables(spark, tables_dir)
    orders = _current(t, "so_name").join(retry_queue(t.ledger).select("order_id"), "order_id", "left_semi")
    return WH.purge_placeholders(t.attachments, WH.resolve_picking(orders, t.pickings))


def build_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    led = t.ledger.where((F.trim("status") == "guide_obtained") & F.col("zpl").isNotNull())
    orders = _current(t, "so_name").join(led.select("order_id"), "order_id", "left_semi")
    return WH.build_attachments(led, WH.resolve_picking(orders, t.pickings))


def write_attachments(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write label attachments partitioned by owner."""
    WH.write_attachments(build_attachments(spark, tables_dir), out_dir)


def expire_labels(spark: SparkSession, tables_dir: str, as_of: datetime = datetime(2024, 6, 1)) -> DataFrame:
    return WH.expire_labels(Tables(spark, tables_dir).attachments, as_of)


def plan_pick_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WH.plan_pick_validation(Tables(spark, tables_dir).pickings)


def extract_label_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _extract(Tables(spark, tables_dir).label_responses)


def write_labels_of_files(spark: SparkSession, answers_dir: str, out_dir: str) -> None:
    """Write the label or the error of every answer that the label service left as a file in ``answers_dir``."""
    _extract(read_answer_files(spark, answers_dir)).write.mode("overwrite").parquet(out_dir)


def label_failure_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_failure_messages(Tables(spark, tables_dir).label_responses)


def stamp_and_encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parcelwise.plans.printing import stamp_labels
    return stamp_labels(_extract(Tables(spark, tables_dir).label_responses)).select("response_id", "stamped", "encoded")


def build_print_jobs(spark: SparkSession, tables_dir: str, station: str = "estacion1") -> DataFrame:
    from parcelwise.plans.printing import print_jobs, stamp_labels
    t = Tables(spark, tables_dir)
    return print_jobs(stamp_labels(_extract(t.label_responses)), t.label_rules, station)


def write_print_jobs(spark: SparkSession, tables_dir: str, out_dir: str, station: str = "estacion1") -> None:
    """Write print jobs as JSON documents, one per line."""
    build_print_jobs(spark, tables_dir, station).write.mode("overwrite").json(out_dir)


def cancellable_print_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs of the print service that may still be cancelled."""
    from parcelwise.plans.printing import cancellable_print_jobs as cancellable
    jobs = Tables(spark, tables_dir).print_requests.where("job_id IS NOT NULL")
    return cancellable(jobs.select("job_id", "printer_id", "title", "state", "created_at"))


def format_label_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parcelwise.functions.clock import label_date
    return _current(Tables(spark, tables_dir), "create_date").select("order_id", label_date("create_date").alias("label_date"))


def gate_printing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each current order may be printed now, with a reason code when not."""
    from parcelwise.plans.gating import gate_printing as gate
    t = Tables(spark, tables_dir)
    routed = RT.route_labels(_current(t, *PRINT_COLUMNS), t.label_rules)
    return gate(routed, t.pickings, t.attachments, t.marketplace_orders, t.shipments).select(
        "order_id", "route", "printable", "reason", "picking_id", "shipping_id")


def _manifest(spark: SparkSession, tables_dir: str, station: str, as_of: datetime, materialize: bool = False):
    from parcelwise.plans.gating import label_manifest as lm
    t = Tables(spark, tables_dir)
    return lm(_current(t, *PRINT_COLUMNS), t.label_rules, t.pickings, t.attachments, t.marketplace_orders, t.shipments,
              t.label_responses, station, as_of, materialize)


def label_manifest(spark: SparkSession, tables_dir: str, station: str = "estacion1",
                   as_of: datetime = datetime(2024, 5, 15, 21)) -> DataFrame:
    """Route, print decision and label count for every current order."""
    return _manifest(spark, tables_dir, station, as_of)["manifest"]


def write_label_manifest(spark: SparkSession, tables_dir: str, out_dir: str, station: str = "estacion1",
                         as_of: datetime = datetime(2024, 5, 15, 21)) -> None:
    """Write the manifest, the print jobs (JSON) and the printed flags."""
    from parcelwise.session import staged_run
    with staged_run(spark):
        out = _manifest(spark, tables_dir, station, as_of, materialize=True)
        base = out_dir.rstrip("/")
        out["manifest"].write.mode("overwrite").parquet(f"{base}/manifest")
        out["jobs"].write.mode("overwrite").json(f"{base}/print_jobs")
        out["printed"].write.mode("overwrite").parquet(f"{base}/printed")


def mark_printed(spark: SparkSession, tables_dir: str, as_of: datetime = datetime(2024, 5, 15, 21)) -> DataFrame:
    """Printed flags for orders whose outbound marketplace label the print service confirmed."""
    from parcelwise.plans.gating import mark_printed as mp
    t = Tables(spark, tables_dir)
    confirmed = t.pickings.where(F.col("name").contains("OUT") & F.coalesce("marketplace_label_printed", F.lit(False)))
    cur = _current(t, "so_name")
    accepted = confirmed.join(cur, confirmed["origin"] == cur["so_name"]).select("order_id", "picking_id")
    return mp(accepted, as_of)


def render_outbound_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbound label pages for current orders, one per guide, listing the SKUs of their marketplace order."""
    from parcelwise.functions.clock import label_date
    from parcelwise.functions.text import count_labels as cl
    from parcelwise.plans.printing import render_outbound_labels as render
    from parcelwise.sources.marketplace import latest_fetch, order_lines
    t = Tables(spark, tables_dir)
    cur = _current(t, "so_name", "channel_ref", "tracking_ref", "create_date")
    orders = cur.select("order_id", "so_name", cl("tracking_ref").alias("n_labels"), label_date("create_date").alias("label_date"))
    lines = order_lines(latest_fetch(t.marketplace_orders, ["order_items"])).select(F.col("order_id").cast("string").alias("_ref"), "position", "sku")
    skus = cur.select("order_id", "channel_ref").join(lines, F.col("channel_ref") == F.col("_ref")).select("order_id", "position", "sku")
    return render(orders, skus)


def repair_by_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier updates for orders whose ledger carrier disagrees with their tracking."""
    from parcelwise.plans.repair import carrier_mismatches, repair_by_names as repair
    t = Tables(spark, tables_dir)
    cur = _current(t, *ROUTING_COLUMNS, "so_name")
    return repair(t.ledger, cur, carrier_mismatches(t.ledger, cur, t.label_rules), t.label_rules)
