"""Session settings, shared working storage and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Results depend on these, so they are applied to every session that opens a table or a folder.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no row-group statistics, so time filters cannot skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON objects with duplicate keys are still valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed wallet or token partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Performance-only settings, applied to sessions started by `build_session`.
TUNING_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Up to this row count, a single task is faster than distributing the work.
ONE_TASK_SETTING = "spark.tokentrail.oneTaskRows"
ONE_TASK_ROWS = 100_000

# Unlike the default Parquet codec, zstd compresses hashes and wallet addresses to half their size.
PARQUET_CODEC = "zstd"


def build_session(
    name: str = "tokentrail", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session; the master and resources come from `settings` or spark-submit."""
    merged_settings = TUNING_SETTINGS | REQUIRED_SETTINGS | (settings or {})
    return SparkSession.builder.appName(name).config(map=merged_settings).getOrCreate()


def apply_required_settings(spark: SparkSession) -> SparkSession:
    """Apply `REQUIRED_SETTINGS` to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def fits_one_task(df: DataFrame, row_count: int) -> bool:
    """Return whether `row_count` is within the single-task threshold. Affects performance only."""
    return row_count <= int(
        df.sparkSession.conf.get(ONE_TASK_SETTING, str(ONE_TASK_ROWS))
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    A session on one machine falls back to a temporary folder; a cluster must name one.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tokentrail-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in shared storage."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, so it is computed once and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as a Parquet table, for iterative jobs and selective reads.

    A checkpoint keeps its plan's size estimate, which compounds with every iteration. A table has
    an accurate size, so Spark broadcasts it only when it is small, and it supports data skipping.
    """
    spark = apply_required_settings(df.sparkSession)
    path = work_folder(spark, "stage")
    df.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently; a failure is raised only after all finish."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
