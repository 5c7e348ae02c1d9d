"""Token counts of the documents in flat token files.

A flat file holds the tokens of many documents one after the other, each a little-endian whole number of fixed
width, with a separator token after each document and no index. Files are cut into blocks that are scanned in
parallel for separators. A prefix scan over the blocks' summaries (how many separators, where the last one is) then
stitches documents that run across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelwise.session import durable

BLOCK_TOKENS = 4 << 20


def list_files(spark, folder: str) -> DataFrame:
    """(path, bytes) of the files in ``folder``."""
    return spark.read.format("binaryFile").load(folder).select("path", F.col("length").alias("bytes"))


def count_tokens(files: DataFrame, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of ``files`` (path, bytes): path, position (from 0), tokens (without the separator).

    Documents without tokens count. Tokens after a file's last separator are a document too; an empty rest is none.
    Bytes after the last whole token are ignored. Empty files have no documents, and a path given twice is read once.
    Files are opened by their address with Arrow's file systems, so local, HDFS and object stores all work.
    """
    kind = f"<u{width}"

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, block, total in zip(batch.path, batch.block, batch.total):
                low, high = block * block_tokens, min((block + 1) * block_tokens, total)
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    tokens = np.frombuffer(file.read_at((high - low) * width, low * width), dtype=kind)
                ends = np.flatnonzero(tokens == separator) + low
                if high == total and tokens[-1] != separator:
                    ends = np.append(ends, total)
                yield pd.DataFrame({"path": [path], "block": [block], "ends": [ends]})

    sized = files.distinct().withColumn("total", F.floor(F.col("bytes") / width)).where("total > 0")
    blocks = sized.select("path", "total", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("total") - 1) / block_tokens))).alias("block"))
    scanned = durable(blocks.repartition("path", "block").mapInPandas(scan, "path string, block long, ends array<long>"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = scanned.select("path", "block", F.size("ends").alias("n"), F.element_at("ends", F.when(F.size("ends") > 0, -1)).alias("last"))
    stitched = summary.select(F.col("path").alias("_path"), F.col("block").alias("_block"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
                              F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"))
    found = scanned.where(F.size("ends") > 0).join(stitched, (F.col("path") == F.col("_path")) & (F.col("block") == F.col("_block")))
    starts = F.concat(F.array("previous"), F.slice("ends", 1, F.size("ends") - 1))
    counts = F.zip_with("ends", starts, lambda end, start: end - start - 1)
    return found.select("path", "earlier", F.posexplode(counts).alias("place", "tokens")).select(
        "path", (F.col("earlier") + F.col("place")).alias("position"), "tokens")
