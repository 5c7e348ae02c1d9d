"""Shared streaming plumbing: file sources and state folders."""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelwise.session import file_system, path_exists, shared_dir
from parcelwise.sources.tables import SCHEMAS, table_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def new_state_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one streaming run (its checkpoint and output tables)."""
    return f"{shared_dir(spark)}/streams/{job}/{uuid.uuid4().hex}"


def read_state(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table that a stream keeps; empty before the first arrival and after arrivals that left no rows.

    The schema is declared because such a table has no files to take it from.
    """
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return empty
    return spark.read.schema(schema).parquet(path).select(*empty.columns)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table read as a file stream with its declared schema.

    A folder of files is streamed as such; a single landed file is matched by
    a one-file glob, since the file source lists folders.
    """
    path = table_path(tables_dir, name)
    if not is_dir(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


@contextlib.contextmanager
def rocksdb_state(spark: SparkSession):
    """Queries started in the block keep their state in RocksDB, which state with timers needs."""
    kept = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, kept)


def run_available(query_builder) -> None:
    """Start a query with the available-now trigger and wait for it to finish, re-raising its failure."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
