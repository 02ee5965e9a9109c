"""Nightly pipeline: run the serving load, then load the warehouse from the files it landed."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tokentrail.functions.times import as_utc, format_batch_name
from tokentrail.operators.joins import union_all
from tokentrail.plans.serving import (
    CLEANED_FOLDER,
    RAW_FOLDER,
    SERVING_QUARANTINE,
    cleaned_batch_name,
    load_serving,
)
from tokentrail.plans.warehouse import FACT_TABLE, WAREHOUSE_QUARANTINE, load_warehouse
from tokentrail.sources.folders import Folder
from tokentrail.sources.raw_csv import LandingFolder, parse_batch_timestamp
from tokentrail.sources.tables import Store, Table

log = logging.getLogger(__name__)

# Holds a marker for each run that has started but whose warehouse load has not succeeded.
UNFINISHED_RUNS = "unfinished-nights"


def retry_once(load: Callable[[], bool]) -> bool:
    """Run a load and retry once on failure. Loads are idempotent, so retrying is safe."""
    try:
        return load()
    except Exception:
        log.warning("The load failed and is tried once more", exc_info=True)
        return load()


def nightly_run(
    pages: DataFrame,
    serving: Store,
    star: Store,
    output_dir: str,
    run_at: datetime,
    index_history: bool = False,
) -> DataFrame:
    """Run both loads and return (`stage`, `row_count`), computed from their written output.

    Any run that failed after landing its batch is resumed first, regardless of its timestamp.
    """
    spark = serving.spark
    raw_dir = f"{output_dir}/{RAW_FOLDER}"
    landing = LandingFolder(spark, raw_dir)
    unfinished_runs = Folder(spark, f"{output_dir}/{UNFINISHED_RUNS}")
    batch_name = format_batch_name(run_at)
    sales_before = serving.read("serving_trades").count()
    facts_before = star.read(FACT_TABLE).count()

    def run_loads(batch_time: datetime) -> None:
        day = as_utc(batch_time).date()
        if retry_once(lambda: load_serving(pages, serving, output_dir, batch_time)):
            retry_once(
                lambda: load_warehouse(
                    raw_dir, star, output_dir, day, day, index_history
                )
            )

    unfinished_runs.create(batch_name)
    for pending_batch in unfinished_runs.names():
        if pending_batch == batch_name or landing.has(pending_batch):
            run_loads(parse_batch_timestamp(pending_batch))
        unfinished_runs.set_aside([pending_batch])

    def read_batch_or_empty(folder: LandingFolder, name: str) -> DataFrame:
        return folder.read_batches([name]) if folder.has(name) else spark.range(0)

    def read_quarantined_rows(folder: str) -> DataFrame:
        quarantined = Table(spark, f"{output_dir}/{folder}", "file_name string").read()
        return quarantined.filter(col("file_name") == batch_name)

    def count_stage_rows(
        stage: str, df: DataFrame, initial_count: int = 0
    ) -> DataFrame:
        return df.agg(
            lit(stage).alias("stage"), (count("*") - initial_count).alias("row_count")
        )

    archive = LandingFolder(spark, f"{output_dir}/{CLEANED_FOLDER}")
    return union_all(
        [
            count_stage_rows("landed", read_batch_or_empty(landing, batch_name)),
            count_stage_rows(
                "cleaned", read_batch_or_empty(archive, cleaned_batch_name(run_at))
            ),
            count_stage_rows(
                "serving_set_aside", read_quarantined_rows(SERVING_QUARANTINE)
            ),
            count_stage_rows(
                "serving_appended", serving.read("serving_trades"), sales_before
            ),
            count_stage_rows(
                "warehouse_set_aside", read_quarantined_rows(WAREHOUSE_QUARANTINE)
            ),
            count_stage_rows("facts_appended", star.read(FACT_TABLE), facts_before),
        ]
    )
