"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["sales_orders", "status_snapshots", "ledger", "pickings", "attachments", "marketplace_orders",
          "shipments", "label_responses", "notifications", "run_logs", "products", "label_rules", "incoming_notifications",
          "marketplace_answers", "erp_records", "print_requests"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=repr)


def assert_same(df, sql: str, tables_dir: str, limit_diff: int = 5) -> int:
    """Spark rows equal DuckDB rows as multisets; returns the row count."""
    spark_rows = rows_of(df.collect())
    res = duck(tables_dir).execute(sql)
    duck_rows = rows_of(res.fetchall())
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in res.description], (df.columns, res.description)
    if spark_rows != duck_rows:
        a, b = set(spark_rows), set(duck_rows)
        raise AssertionError(f"{len(spark_rows)} spark vs {len(duck_rows)} duckdb rows; "
                             f"only spark {list(a - b)[:limit_diff]}; only duckdb {list(b - a)[:limit_diff]}")
    return len(spark_rows)
