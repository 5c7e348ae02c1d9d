"""Session helpers: a local session for tests and scripts, and durable staging.

Jobs never create their own session; they take the caller's. Lineage is cut by
writing to the shared checkpoint folder the session names in
``spark.checkpoint.dir`` (reliable checkpoints survive lost executors).
"""

from __future__ import annotations

import contextlib
import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_runs = threading.local()
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(app: str = "parcelwise", cores: str = "*", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_dir_of(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_dir_of(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The folder that stages and stream state are written to.

    It is the one named by ``spark.checkpoint.dir``. A local session without one gets a new temporary folder,
    because all its tasks share the machine; on a cluster such a folder would be out of the executors' reach, so
    a missing setting is an error there.
    """
    folder = checkpoint_dir_of(spark)
    if not folder:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        folder = tempfile.mkdtemp(prefix="parcelwise-shared-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The file system of ``path``, with ``path`` in its own terms."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def durable(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and return it read back.

    Used where one intermediate result feeds several later stages: the read-back
    frame has no lineage behind it, so a lost executor re-reads the files
    instead of recomputing the upstream plan, and the optimizer sees the real
    file size when it plans later joins. One job computes and writes the data
    (an RDD checkpoint would compute it twice). The shuffle files behind the
    result are removed once it is written, as nothing reads them again.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/parcelwise-stages/{uuid.uuid4().hex}"
    kept = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, kept)
    for made in getattr(_runs, "open", []):
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def staged_run(spark: SparkSession):
    """Remove, when the block ends, the stage folders ``durable`` wrote inside it.

    Wrap code that writes its final outputs inside the block; frames read from
    those stages are not usable afterwards. Only folders made inside the block
    are removed.
    """
    made: list[str] = []
    stack = getattr(_runs, "open", [])
    _runs.open = [*stack, made]
    try:
        yield
    finally:
        _runs.open = stack
        for path in made:
            fs, p = file_system(spark, path)
            fs.delete(p, True)
