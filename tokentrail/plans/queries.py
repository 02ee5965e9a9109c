"""Entry points that run the load and maintenance jobs against a directory of tables.

The input directory is never modified. Each job works on a copy in a new directory under
`spark.checkpoint.dir` and returns the output it wrote there.
"""

from __future__ import annotations

from datetime import UTC, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tokentrail.defaults import FIRST_METADATA_BUILD, FIRST_STAR_BUILD
from tokentrail.functions.times import as_utc, format_batch_name
from tokentrail.operators.cleaning import SERVING, clean
from tokentrail.operators.dimensions import DIMENSIONS, LOOKUPS, Dimension
from tokentrail.operators.joins import union_all
from tokentrail.plans import derived, maintenance, nightly, serving, warehouse
from tokentrail.plans.members import extend
from tokentrail.plans.sandbox import (
    build_star,
    diff_tables,
    land_history,
    landing_times,
    load_serving_and_star,
    copy_loaded_star,
    create_store,
    capture_appended_sales,
    create_working_copy,
)
from tokentrail.plans.warehouse import FACT_VALUES, FACT_TABLE
from tokentrail.schemas import (
    DIMENSION_TABLES,
    FACT_ID_KEY,
    FACT_KEY,
    SERVING_TABLES,
    STAR_TABLES,
)
from tokentrail.session import work_folder
from tokentrail.sources.jdbc import JdbcStore, get_jdbc_url
from tokentrail.sources.metadata import read_payloads
from tokentrail.sources.tables import import_tables, read_table

NIGHTLY_START = time(1, tzinfo=UTC)


def load_serving(
    spark: SparkSession, data_dir: str, run_at: datetime | None = None
) -> DataFrame:
    """Run the daily serving load from listing pages and return the appended sales."""
    pages = read_table(spark, data_dir, "listing_pages")
    run_at = run_at or datetime.now(UTC)
    return capture_appended_sales(
        spark,
        data_dir,
        lambda store: serving.load_serving(pages, store, store.folder, run_at),
    )


def backfill_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the serving store from all landed rows, including late arrivals; return the new sales."""
    raw = read_table(spark, data_dir, "raw_trades")
    return capture_appended_sales(
        spark,
        data_dir,
        lambda store: serving.backfill_serving(raw, store, store.folder),
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily warehouse load for the latest day with files; return the facts with their ids."""
    star = create_working_copy(spark, data_dir, DIMENSION_TABLES)
    landing = land_history(spark, data_dir, star.folder)
    day = landing_times(landing)[-1].date()
    warehouse.load_warehouse(landing.folder.path, star, star.folder, day)
    return warehouse.read_decoded_facts(star.read)


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and verify the star schema from all raw rows, and return the decoded facts."""
    star = create_store(spark)
    warehouse.rebuild_warehouse(
        read_table(spark, data_dir, "raw_trades"), star, star.folder
    )
    return warehouse.read_decoded_facts(star.read).select(*FACT_VALUES)


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both loads for the night after the latest landed file and return row counts per stage."""
    store = create_working_copy(spark, data_dir, SERVING_TABLES + DIMENSION_TABLES)
    last_landed_at = landing_times(land_history(spark, data_dir, store.folder))[-1]
    run_at = datetime.combine(last_landed_at.date() + timedelta(days=1), NIGHTLY_START)
    pages = read_table(spark, data_dir, "listing_pages")
    return nightly.nightly_run(pages, store, store, store.folder, run_at)


def infer_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales, inferring each seller from the token's previous buyer in the raw history."""
    sales = warehouse.infer_sellers(read_table(spark, data_dir, "raw_trades"))
    return sales.select("file_name", *FACT_VALUES)


def repair_sellers(
    spark: SparkSession, data_dir: str, built_at: datetime = FIRST_STAR_BUILD
) -> DataFrame:
    """Build a star schema from files before `built_at`; return the sellers corrected by later files."""
    raw = read_table(spark, data_dir, "raw_trades")
    is_before_build = col("file_name") < format_batch_name(built_at)
    star = build_star(raw.filter(is_before_build))
    corrected = warehouse.repair_sellers(
        star, arrived=raw.filter(~is_before_build), history=raw
    )
    return (
        warehouse.read_decoded_facts(star.read)
        .join(corrected, FACT_ID_KEY)
        .select(*FACT_KEY, "old_seller", col("seller").alias("new_seller"))
    )


def repair_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a loaded warehouse's keys; return each fact with its row count before deduplication."""
    star = copy_loaded_star(spark, data_dir)
    copy_counts = maintenance.repair_keys(star, star.folder)
    facts = star.read(FACT_TABLE)
    return facts.join(copy_counts, FACT_ID_KEY).select(*facts.columns, "copy_count")


def sync_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the serving store sales missing from a loaded warehouse and return them."""
    star = copy_loaded_star(spark, data_dir)
    appended_keys = maintenance.sync_from_serving(
        partial(read_table, spark, data_dir), star, star.folder
    )
    return warehouse.read_decoded_facts(star.read, appended_keys).select(*FACT_VALUES)


def upsert_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new names from the raw rows into the three serving lookups and return all members."""
    store = create_working_copy(spark, data_dir, [lookup.table for lookup in LOOKUPS])
    sales = clean(read_table(spark, data_dir, "raw_trades"), SERVING)
    extend(store, LOOKUPS, sales)

    def read_members(lookup: Dimension) -> DataFrame:
        original = read_table(spark, data_dir, lookup.table).toDF("stored_id", "member")
        updated = store.read(lookup.table).toDF("member_id", "member")
        return updated.join(original, "member", "left").select(
            lit(lookup.label).alias("lookup"), "member", "stored_id", "member_id"
        )

    return union_all(map(read_members, LOOKUPS))


def upsert_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new members from the raw rows into the warehouse dimensions and return those members."""
    star = create_working_copy(spark, data_dir, DIMENSION_TABLES)
    sales = infer_sellers(spark, data_dir)
    extend(star, DIMENSIONS, sales)

    def read_new_members(dimension: Dimension) -> DataFrame:
        original = read_table(spark, data_dir, dimension.table).toDF(
            "member_id", "member"
        )
        updated = star.read(dimension.table).toDF("member_id", "member")
        return updated.join(original, "member_id", "left_anti").select(
            lit(dimension.label).alias("dimension"),
            col("member").cast("string"),
            "member_id",
        )

    return union_all(map(read_new_members, DIMENSIONS))


def upsert_token_metadata(
    spark: SparkSession, data_dir: str, built_at: datetime = FIRST_METADATA_BUILD
) -> DataFrame:
    """Build the token table from payloads fetched before `built_at`, upsert the rest and return it."""
    payloads = read_payloads(spark, data_dir)
    path = work_folder(spark, "tokens")
    is_before_build = col("fetched_at") < as_utc(built_at)
    derived.upsert_token_metadata(payloads.filter(is_before_build), path)
    return derived.upsert_token_metadata(payloads.filter(~is_before_build), path)


def merge_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily market totals, backfill the store, merge in the new sales and return the totals."""
    store = create_working_copy(spark, data_dir, SERVING_TABLES)
    path = f"{store.folder}/daily_totals"
    derived.merge_daily_totals(store.read, path)
    serving.backfill_serving(
        read_table(spark, data_dir, "raw_trades"), store, store.folder
    )
    return derived.merge_daily_totals(store.read, path)


def export_flat_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the serving store as a denormalized sales table partitioned by month and read it back."""
    read = partial(read_table, spark, data_dir)
    return derived.export_flat_trades(read, work_folder(spark, "flat-trades"))


def compact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the serving store, compact its sales by month and return the decoded sales."""
    store = create_working_copy(spark, data_dir, SERVING_TABLES)
    serving.backfill_serving(
        read_table(spark, data_dir, "raw_trades"), store, store.folder
    )
    store.compact(serving.TRADES_TABLE)
    return serving.flat_trades(store.read)


def load_external_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill and warehouse load against a SQL database; summarize changes to its nine tables.

    Empty tables are first seeded from `data_dir`. See `get_jdbc_url` for which
    database is used.
    """
    database = JdbcStore(spark, get_jdbc_url(spark))
    database.create(SERVING_TABLES + STAR_TABLES)
    import_tables(database, data_dir, SERVING_TABLES + DIMENSION_TABLES)
    raw = read_table(spark, data_dir, "raw_trades")
    load_serving_and_star(raw, database, work_folder(spark, "database-load"))
    return diff_tables(database, SERVING_TABLES + STAR_TABLES, data_dir)
