"""Declared schemas of the landed tables and a reader that never infers.

Each table is one Parquet dataset under a tables folder, named after the table.
Reading with a declared schema keeps types stable when a file is empty or a
column is all NULL, and lets the scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, B, D = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DoubleType()
TS, BIN = T.TimestampType(), T.BinaryType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SALES_ORDERS = _schema(
    ("order_id", L), ("so_name", S), ("channel_ref", S), ("pack_id", S), ("seller_id", S), ("team", S),
    ("tracking_ref", S), ("carrier", S), ("channel", S), ("warehouse", S), ("state", S), ("locked", B),
    ("label_printed", B), ("create_date", TS), ("date_order", TS), ("write_date", TS), ("effective_date", TS),
)

STATUS_SNAPSHOTS = _schema(
    ("snapshot_id", L), ("txn_id", S), ("status_name", S), ("sub_status_name", S), ("card_name", S),
    ("inserted_at", TS),
)

LEDGER = _schema(
    ("id", L), ("order_id", L), ("so_name", S), ("marketplace_reference", S), ("pack_id", S), ("seller_id", S),
    ("ml_status", S), ("card_name", S), ("tracking_ref", S), ("carrier_selection", S), ("ordered_at", TS),
    ("erp_updated_at", TS), ("processed", B), ("pick_id", L), ("zpl", S), ("failure_reason", S), ("status", S),
    ("already_printed", B), ("updated_at", TS),
)

PICKINGS = _schema(
    ("picking_id", L), ("origin", S), ("name", S), ("state", S), ("attachment_count", I), ("label_printed", B),
    ("printed_at", TS), ("marketplace_label_printed", B), ("tracking_ref", S),
)

ATTACHMENTS = _schema(
    ("id", L), ("owner_type", S), ("owner_id", L), ("name", S), ("content", BIN), ("created_at", TS),
)

ORDER_ITEM = T.StructType([
    T.StructField("item", _schema(("id", S), ("title", S), ("seller_sku", S), ("seller_custom_field", S),
                                  ("logistic_type", S))),
    T.StructField("quantity", I),
    T.StructField("unit_price", D),
])

PAYMENT = _schema(
    ("payment_type", S), ("payment_method_id", S), ("status_detail", S), ("shipping_cost", D),
    ("total_paid_amount", D), ("transaction_amount", D),
)

MARKETPLACE_ORDERS = _schema(
    ("id", L), ("pack_id", L), ("status", S), ("date_created", S), ("last_updated", S),
    ("shipping", _schema(("id", L))),
    ("seller", _schema(("id", L), ("nickname", S))),
    ("buyer", _schema(("nickname", S))),
    ("feedback", _schema(("sale", _schema(("fulfilled", B))))),
    ("order_items", T.ArrayType(ORDER_ITEM)),
    ("payments", T.ArrayType(PAYMENT)),
    ("fetched_at", TS),
)

SHIPMENTS = _schema(
    ("shipping_id", L), ("status", S), ("substatus", S), ("tracking_number", S), ("tracking_method", S),
    ("date_delivered", TS), ("order_ids", T.ArrayType(L)),
)

LABEL_RESPONSES = _schema(
    ("response_id", L), ("shipping_id", L), ("requested_at", TS), ("http_status", I), ("body", BIN),
)

NOTIFICATIONS = _schema(
    ("notification_id", L), ("request_id", L), ("position", I), ("seller_id", S), ("cart_id", S), ("order_id", S),
    ("status_order", S), ("received_at", TS),
)

RUN_LOGS = _schema(("line_id", L), ("file_name", S), ("line", S))

PRODUCTS = _schema(
    ("product_id", L), ("sku", S), ("name", S), ("category", S), ("list_price", D), ("gross_price", D),
    ("stock_real", L), ("stock_reserved", L), ("stock_supplier", L),
    ("kit_components", T.ArrayType(_schema(("product_id", L), ("quantity", I)))),
)

LABEL_RULES = _schema(
    ("rule_id", L), ("kind", S), ("marketplace", S), ("carrier", S), ("label_case", I), ("label_type", S),
    ("station", S), ("ref_id", L),
)

INCOMING_NOTIFICATIONS = _schema(("notification_id", L), ("seller_id", S), ("order_id", S), ("received_at", TS))

MARKETPLACE_ANSWERS = _schema(("answer_id", L), ("kind", S), ("received_at", TS), ("http_status", I), ("body", S))

ERP_RECORDS = _schema(("record_id", L), ("kind", S), ("body", S))

PRINT_REQUESTS = _schema(
    ("request_id", L), ("station", S), ("so_name", S), ("requested_at", TS), ("job_id", L), ("printer_id", L),
    ("title", S), ("state", S), ("created_at", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "sales_orders": SALES_ORDERS,
    "status_snapshots": STATUS_SNAPSHOTS,
    "ledger": LEDGER,
    "pickings": PICKINGS,
    "attachments": ATTACHMENTS,
    "marketplace_orders": MARKETPLACE_ORDERS,
    "shipments": SHIPMENTS,
    "label_responses": LABEL_RESPONSES,
    "notifications": NOTIFICATIONS,
    "run_logs": RUN_LOGS,
    "products": PRODUCTS,
    "label_rules": LABEL_RULES,
    "incoming_notifications": INCOMING_NOTIFICATIONS,
    "marketplace_answers": MARKETPLACE_ANSWERS,
    "erp_records": ERP_RECORDS,
    "print_requests": PRINT_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).ledger``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
