"""Report jobs: panel history, missed shipments, open orders, stock, the catalogue and duplicate ERP records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from parcelwise.plans import catalogue as CAT
from parcelwise.plans import duplicates as D
from parcelwise.plans import progress as P
from parcelwise.plans import reports as R
from parcelwise.plans import reprints as RP
from parcelwise.plans import stock as S
from parcelwise.session import durable, staged_run
from parcelwise.sources.tables import Tables


def status_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.status_periods(Tables(spark, tables_dir).status_snapshots)


def missed_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.missed_shipments(t.status_snapshots, t.sales_orders, t.ledger)


def stock_shortages(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.stock_shortages(R.open_order_lines(t.marketplace_orders, t.products), t.products)


def write_purchase_list(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the shortages and, beside them, the order lines that no product matches."""
    t = Tables(spark, tables_dir)
    with staged_run(spark):
        lines = durable(R.open_order_lines(t.marketplace_orders, t.products))
        R.stock_shortages(lines, t.products).write.mode("overwrite").parquet(f"{out_dir}/shortages")
        R.lines_without_product(lines).write.mode("overwrite").parquet(f"{out_dir}/lines_without_product")


def allocate_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which open orders the stock can serve, each order after all earlier ones."""
    t = Tables(spark, tables_dir)
    needs = S.units_needed(R.open_order_lines(t.marketplace_orders, t.products), t.products)
    return S.allocate_stock(needs).where("product_id IS NOT NULL")


def write_allocation(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write what each open order finds of its products and, beside it, the reserved stock that every product ends with."""
    t = Tables(spark, tables_dir)
    with staged_run(spark):
        needs = durable(S.units_needed(R.open_order_lines(t.marketplace_orders, t.products), t.products))
        S.allocate_stock(needs).where("product_id IS NOT NULL").write.mode("overwrite").parquet(f"{out_dir}/allocation")
        S.reserved_after(needs, t.products).write.mode("overwrite").parquet(f"{out_dir}/reserves")


def order_progress(spark: SparkSession, tables_dir: str, as_of: datetime = datetime(2024, 5, 15, 21)) -> DataFrame:
    """What each open marketplace order waits for next, and how many days it has been open."""
    t = Tables(spark, tables_dir)
    return P.order_progress(t.sales_orders, t.marketplace_orders, t.shipments, t.pickings, as_of)


def reprint_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose label counts as printed though no printer put it out."""
    t = Tables(spark, tables_dir)
    return RP.reprint_list(t.sales_orders, t.print_requests, t.label_rules)


def suggest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose SKU the catalogue lacks, each with the product it most likely sells."""
    t = Tables(spark, tables_dir)
    return CAT.suggest_products(t.marketplace_orders, t.products)


def kit_ideas(spark: SparkSession, tables_dir: str, min_carts: int = 3) -> DataFrame:
    """Sets of products that customers often buy together."""
    t = Tables(spark, tables_dir)
    return CAT.kit_ideas(t.marketplace_orders, t.products, min_carts)


def scan_erp_records(spark: SparkSession, tables_dir: str, state: str = "done") -> DataFrame:
    """Exported order versions in one state, with the team and warehouse they link to."""
    return D.orders_in_state(Tables(spark, tables_dir).erp_records, state)


def merge_erp_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams, users, warehouses and customers that the ERP holds more than once, each with the record to keep."""
    return D.merge_duplicates(Tables(spark, tables_dir).erp_records)


def write_erp_duplicates(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the duplicates, the links that orders get instead, and the records that can't be read."""
    records = Tables(spark, tables_dir).erp_records
    D.merge_duplicates(records).write.mode("overwrite").parquet(f"{out_dir}/duplicates")
    D.new_links(records).write.mode("overwrite").parquet(f"{out_dir}/new_links")
    D.unreadable(records).write.mode("overwrite").parquet(f"{out_dir}/unreadable")
