"""ERP order export: change capture with one row per exported version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelwise.config import SENTINELS
from parcelwise.functions.common import null_if_sentinel
from parcelwise.operators.latest import latest_per_key


def current_orders(sales_orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The newest ``write_date`` version of each order (versions tied on it are exact copies).

    ``columns`` names the columns needed besides ``order_id`` and ``write_date``. Spark can't prune columns inside the
    aggregate, so only those named are read and shuffled.
    """
    if columns is not None:
        sales_orders = sales_orders.select("order_id", "write_date", *columns)
    return latest_per_key(sales_orders, ["order_id"], ["write_date"])


def changed_since(sales_orders: DataFrame, since: Column) -> DataFrame:
    """All versions of the orders having some version written at or after ``since``.

    The newest version of an order is at or after ``since`` exactly when some
    version is, so taking the newest version of these orders and filtering
    gives the same result as doing it over the whole export, while the time
    filter reaches the scan and only recent orders are aggregated.
    """
    recent = sales_orders.where(F.col("write_date") >= since).select("order_id").distinct()
    return sales_orders.join(recent, "order_id", "left_semi")


def normalize_text(df: DataFrame, sentinels=SENTINELS, skip: tuple[str, ...] = ()) -> DataFrame:
    """Every text column: trimmed sentinel text becomes NULL, other text is kept as stored."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and f.name not in skip:
            cols.append(null_if_sentinel(f.name, sentinels).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def normalize_records(df: DataFrame, names: dict[str, str] | None = None, sentinels=SENTINELS,
                      keep_text: tuple[str, ...] = ()) -> DataFrame:
    """Rename an export's own field names to ours, then turn sentinel text into NULL in every text column.

    ``names`` maps export names to ours (fields absent from it keep their
    names), so exports of different ERP versions land in one shape.
    ``keep_text`` lists text columns stored as they are (for example label markup).
    """
    if names:
        df = df.select(*[F.col(c).alias(names.get(c, c)) for c in df.columns])
    return normalize_text(df, sentinels, skip=keep_text)


def load_sales_orders(sales_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ingest the export: returns ``(current, quarantine)``.

    ``current`` has one row per order: its newest version after sentinel
    normalisation, plus ``versions`` (distinct write dates seen). A row whose
    ``so_name`` is missing is quarantined with a reason; when that row is the
    newest version, the order is left out of ``current``.
    """
    norm = normalize_text(sales_orders)
    reason = F.when(F.col("so_name").isNull(), F.lit("missing_so_name"))
    tagged = norm.withColumn("reject_reason", reason)
    row = F.struct(*[F.col(c) for c in tagged.columns])
    per_order = (tagged.groupBy("order_id")
                 .agg(F.max_by(row, F.col("write_date")).alias("_row"),
                      F.count_distinct("write_date").cast("int").alias("versions")))
    current = (per_order.where(F.col("_row.reject_reason").isNull())
               .select(*[F.col(f"_row.{c}").alias(c) for c in norm.columns if c != "order_id"],
                       "order_id", "versions")
               .select("order_id", *[c for c in norm.columns if c != "order_id"], "versions"))
    quarantine = tagged.where(F.col("reject_reason").isNotNull()).dropDuplicates()
    return current, quarantine


def write_current_orders(current: DataFrame, quarantine: DataFrame, out_dir: str) -> None:
    """Write the current order table and the quarantine beside it (overwriting this job's own outputs)."""
    base = out_dir.rstrip("/")
    current.write.mode("overwrite").parquet(f"{base}/current_orders")
    quarantine.write.mode("overwrite").parquet(f"{base}/sales_orders_quarantine")
