"""Label-service answers: ZIP archives holding the label text, or JSON failure lists.

Only bodies that start like a ZIP reach Python (``mapInPandas`` with
``zipfile``); everything else is classified by JVM expressions.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise import config as C
from parcelwise.functions.labels import failure_list, failure_reason

ZIP_MAGIC = b"PK"
OUT_SCHEMA = "response_id long, shipping_id long, label string, error string"


def read_answer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Answers landed as files named ``<response_id>-<shipping_id>.<ending>``, in the shape of the answer table.

    Files with other names are left out. So are empty files, which Spark doesn't list: an answer without a body gives no row.
    """
    files = spark.read.format("binaryFile").load(folder)
    name = F.regexp_extract("path", r"(\d+)-\d+\.\w+$", 1), F.regexp_extract("path", r"\d+-(\d+)\.\w+$", 1)
    answers = files.select(name[0].try_cast("long").alias("response_id"), name[1].try_cast("long").alias("shipping_id"),
                           F.col("modificationTime").alias("requested_at"), F.lit(None).cast("int").alias("http_status"),
                           F.col("content").alias("body"))
    return answers.where("response_id IS NOT NULL")


def _open_label(body: bytes | None, member: str) -> tuple[str | None, str | None]:
    try:
        with zipfile.ZipFile(io.BytesIO(body)) as z:
            if member not in z.namelist():
                return None, "missing_label"
            return z.read(member).decode("utf-8"), None
    except (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, UnicodeDecodeError, OSError, EOFError, ValueError,
            RuntimeError, KeyError):
        return None, "bad_archive"


def _extract(member: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [_open_label(b, member) for b in pdf["body"]]
            yield pd.DataFrame({
                "response_id": pdf["response_id"], "shipping_id": pdf["shipping_id"],
                "label": [f[0] for f in found], "error": [f[1] for f in found]})
    return run


def label_answers(responses: DataFrame, member: str = C.LABEL_MEMBER) -> DataFrame:
    """One row per response: label text or error class, plus the JSON failure list of non-archive bodies.

    Columns: response_id, shipping_id, label, error, failures. Archives go to
    Python; every other body is classified, and its failure list parsed, by
    JVM expressions in the same pass.
    """
    r = responses.select("response_id", "shipping_id", "body")
    looks_zip = F.coalesce(F.substring("body", 1, 2) == F.lit(ZIP_MAGIC), F.lit(False))
    zips = r.where(looks_zip).mapInPandas(_extract(member), OUT_SCHEMA).withColumn(
        "failures", F.lit(None).cast("array<struct<message: string>>"))
    others = r.where(~looks_zip).select(
        "response_id", "shipping_id", F.lit(None).cast("string").alias("label"),
        F.when(F.col("body").isNull(), "no_body").otherwise("not_archive").alias("error"),
        failure_list("body").alias("failures"))
    return zips.unionByName(others)


def extract_label_archives(responses: DataFrame, member: str = C.LABEL_MEMBER) -> DataFrame:
    """One row per response: the label text, or an error class (missing_label, bad_archive, not_archive, no_body)."""
    return label_answers(responses, member).drop("failures")


def label_failure_messages(responses: DataFrame) -> DataFrame:
    """Readable reason for answers whose body is a JSON object with a failure list."""
    f = responses.select("response_id", "shipping_id", failure_list("body").alias("_f")).where(F.col("_f").isNotNull())
    reason = failure_reason(F.col("_f"))
    return f.select("response_id", "shipping_id", reason.alias("reason"),
                    F.concat(F.lit(C.WARNING_PREFIX + ": "), reason).alias("warning"))
