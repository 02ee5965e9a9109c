"""Trying jobs on a folder of tables without changing it, in copies under `spark.checkpoint.dir`."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tokentrail.operators.joins import union_all
from tokentrail.plans.drills import table_changes
from tokentrail.plans.members import last_id
from tokentrail.plans.serving import RAW_FOLDER, backfill_serving, flat_trades
from tokentrail.plans.warehouse import FACT_TABLE, append_facts, infer_sellers
from tokentrail.schemas import DIMENSION_TABLES, FACT_ID_KEY, SERVING_TABLES
from tokentrail.session import run_concurrently, work_folder
from tokentrail.sources.raw_csv import LandingFolder, parse_batch_timestamp
from tokentrail.sources.tables import ParquetStore, Store, import_tables, read_table


def create_store(spark: SparkSession) -> ParquetStore:
    """Create an empty store in a new work folder."""
    return ParquetStore(spark, work_folder(spark, "store"), writer=True)


def create_working_copy(
    spark: SparkSession, data_dir: str, tables: list[str]
) -> ParquetStore:
    """Create a store in a new work folder, seeded with the given tables from `data_dir`."""
    store = create_store(spark)
    import_tables(store, data_dir, tables)
    return store


def copy_loaded_star(spark: SparkSession, data_dir: str) -> ParquetStore:
    """Create a working copy of the dimension tables and the previously loaded facts."""
    star = create_working_copy(spark, data_dir, DIMENSION_TABLES)
    star.append(FACT_TABLE, read_table(spark, data_dir, "stored_facts"))
    return star


def land_history(spark: SparkSession, data_dir: str, output_dir: str) -> LandingFolder:
    """Write the raw rows from `data_dir` to the landing folder in `output_dir` and return the folder."""
    landing = LandingFolder(spark, f"{output_dir}/{RAW_FOLDER}")
    landing.land(read_table(spark, data_dir, "raw_trades"), regroup=False)
    return landing


def landing_times(landing: LandingFolder) -> list[datetime]:
    """Return the batch timestamps, oldest first, or just the current time if there are no batches."""
    return [parse_batch_timestamp(batch) for batch in landing.batches()] or [
        datetime.now(UTC)
    ]


def build_star(raw: DataFrame, star: ParquetStore | None = None) -> ParquetStore:
    """Load facts from `raw` into `star`, which defaults to a new store in a work folder."""
    star = star or create_store(raw.sparkSession)
    append_facts(infer_sellers(raw), star, star.folder)
    return star


def load_serving_and_star(raw: DataFrame, store: Store, output_dir: str) -> None:
    """Load raw rows into a store's serving tables and star schema concurrently."""
    run_concurrently(
        store.spark,
        [
            lambda: backfill_serving(raw, store, output_dir),
            lambda: append_facts(infer_sellers(raw), store, output_dir),
        ],
    )


def capture_appended_sales(
    spark: SparkSession, data_dir: str, load: Callable[[ParquetStore], object]
) -> DataFrame:
    """Run `load` on a copy of the serving store and return the sales it appended."""
    store = create_working_copy(spark, data_dir, SERVING_TABLES)
    max_existing_id = last_id(store, "serving_trades")
    load(store)
    return flat_trades(store.read).filter(col("transaction_id") > max_existing_id)


def diff_tables(store: Store, tables: list[str], data_dir: str) -> DataFrame:
    """Compare each table in `store` with its baseline in `data_dir`; facts use an empty baseline."""

    def diff_table(table: str) -> DataFrame:
        after = store.read(table)
        if table == FACT_TABLE:
            return table_changes(table, after.limit(0), after, FACT_ID_KEY)
        before = read_table(store.spark, data_dir, table)
        return table_changes(table, before, after, before.columns[:1])

    return union_all(map(diff_table, tables))
