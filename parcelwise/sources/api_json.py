"""Raw marketplace API answers and routing-rule files, landed as JSON, read into the table shapes.

Order searches land as one JSON object per line with a ``results`` list; order
multigets land as one JSON array per line whose elements carry the order in
``body``. Spark's JSON reader turns a top-level array into one row per element,
so both envelopes are read by one declared schema and flattened with
``explode``. Nothing is inferred: the declared schema keeps column pruning and
types stable across files.

Routing rules are small JSON dictionaries (marketplace → carrier → label case,
carrier → label type, printer key → printer record). Each file is read whole
and flattened with ``from_json`` into map types and ``explode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelwise.sources.tables import LABEL_RULES, MARKETPLACE_ORDERS, SHIPMENTS

ORDER = MARKETPLACE_ORDERS
ENVELOPE = T.StructType([
    T.StructField("results", T.ArrayType(ORDER)),
    T.StructField("code", T.IntegerType()),
    T.StructField("body", ORDER),
])

SHIPMENT_JSON = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("substatus", T.StringType()),
    T.StructField("tracking_number", T.StringType()),
    T.StructField("tracking_method", T.StringType()),
    T.StructField("status_history", T.StructType([T.StructField("date_delivered", T.TimestampType())])),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_ids", T.ArrayType(T.LongType())),
])


def read_order_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Marketplace orders from search (``results``) and multiget (``body``) answers, in the landed-table shape.

    ``fetched_at`` is taken from the order when present, else from the file's
    modification time (when the answer was landed). Multiget elements with an
    error code other than 200 carry no order and are skipped.
    """
    raw = spark.read.schema(ENVELOPE).json(path).select("*", F.col("_metadata.file_modification_time").alias("_landed"))
    from_search = raw.select(F.explode("results").alias("o"), "_landed")
    from_multiget = raw.where(F.col("body").isNotNull() & F.coalesce(F.col("code") == 200, F.lit(True))).select(
        F.col("body").alias("o"), "_landed")
    orders = from_search.unionByName(from_multiget)
    cols = [F.col(f"o.{f.name}").alias(f.name) for f in ORDER.fields if f.name != "fetched_at"]
    return orders.select(*cols, F.coalesce(F.col("o.fetched_at"), F.col("_landed")).alias("fetched_at"))


def read_shipments_json(spark: SparkSession, path: str) -> DataFrame:
    """Shipment answers (one JSON object per line) in the landed-table shape.

    The delivery date comes from the nested status history; the member orders
    from ``order_ids`` when the answer lists them, else the single ``order_id``.
    """
    s = spark.read.schema(SHIPMENT_JSON).json(path)
    members = F.coalesce(F.col("order_ids"), F.when(F.col("order_id").isNotNull(), F.array("order_id")))
    out = s.select(F.col("id").alias("shipping_id"), "status", "substatus", "tracking_number", "tracking_method",
                   F.col("status_history.date_delivered").alias("date_delivered"), members.alias("order_ids"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SHIPMENTS.fields])


def _whole_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("wholetext", "true").text(path)


def _rule_rows(rows: DataFrame) -> DataFrame:
    """Fill the missing rule columns and give each rule a stable id from its content."""
    for f in LABEL_RULES.fields:
        if f.name not in rows.columns and f.name != "rule_id":
            rows = rows.withColumn(f.name, F.lit(None).cast(f.dataType))
    rid = F.xxhash64("kind", "marketplace", "carrier", "station")
    return rows.select(rid.alias("rule_id"), *[F.col(f.name).cast(f.dataType) for f in LABEL_RULES.fields[1:]])


def read_rule_files(spark: SparkSession, cases: str | None = None, types: str | None = None,
                    printers: str | None = None, carriers: str | None = None) -> DataFrame:
    """Routing rules from JSON dictionaries, as rows shaped like the ``label_rules`` table.

    ``cases``: {marketplace: {carrier: label case}} gives kind 'case';
    ``types``: {carrier: label type} gives kind 'type';
    ``printers``: {station: {"ID": printer id, ...}} gives kind 'printer';
    ``carriers``: {carrier code: carrier id in the ERP} gives kind 'carrier'.
    """
    parts = []
    if cases:
        m = F.from_json("value", T.MapType(T.StringType(), T.MapType(T.StringType(), T.IntegerType())))
        c = _whole_files(spark, cases).select(F.explode(m).alias("marketplace", "_carriers"))
        c = c.select("marketplace", F.explode("_carriers").alias("carrier", "label_case"))
        parts.append(_rule_rows(c.withColumn("kind", F.lit("case"))))
    if types:
        m = F.from_json("value", T.MapType(T.StringType(), T.StringType()))
        t = _whole_files(spark, types).select(F.explode(m).alias("carrier", "label_type"))
        parts.append(_rule_rows(t.withColumn("kind", F.lit("type"))))
    if printers:
        m = F.from_json("value", T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType())))
        p = _whole_files(spark, printers).select(F.explode(m).alias("station", "_rec"))
        p = p.select("station", F.col("_rec")["ID"].try_cast("long").alias("ref_id"))
        parts.append(_rule_rows(p.withColumn("kind", F.lit("printer"))))
    if carriers:
        m = F.from_json("value", T.MapType(T.StringType(), T.LongType()))
        c = _whole_files(spark, carriers).select(F.explode(m).alias("carrier", "ref_id"))
        parts.append(_rule_rows(c.withColumn("kind", F.lit("carrier"))))
    if not parts:
        return spark.createDataFrame([], LABEL_RULES)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_erp_records(spark: SparkSession, path: str, fields: T.StructType, pairs: tuple[str, ...] = (),
                     where: F.Column | None = None) -> DataFrame:
    """ERP export records (one JSON object per line), filtered and projected, with link fields unpacked.

    ``fields`` declares the plain fields to read; each name in ``pairs`` is a
    link field stored as ``[id, "name"]`` (or ``false`` when empty) and becomes
    ``<field>`` (the id) and ``<field>_name``. ``where`` filters on the output
    columns. Only the declared fields are parsed.
    """
    schema = T.StructType(list(fields.fields) + [T.StructField(p, T.StringType()) for p in pairs])
    raw = spark.read.schema(schema).json(path)
    cols = [F.col(f.name) for f in fields.fields]
    for p in pairs:
        cols.append(F.get_json_object(p, "$[0]").try_cast("long").alias(p))
        cols.append(F.get_json_object(p, "$[1]").alias(f"{p}_name"))
    out = raw.select(*cols)
    return out.where(where) if where is not None else out
