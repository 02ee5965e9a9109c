"""Entry points that run cleaning and data quality audits on a directory of tables."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tokentrail.operators.cleaning import SERVING, WAREHOUSE, clean
from tokentrail.operators.constraints import audit_dimension, audit_serving
from tokentrail.operators.dimensions import DIMENSIONS
from tokentrail.operators.joins import union_all
from tokentrail.plans.sandbox import load_serving_and_star, create_working_copy
from tokentrail.plans.serving import CLEANED_FOLDER, cleaned_batch_name
from tokentrail.quality import arrivals, rows, stores
from tokentrail.schemas import DIMENSION_TABLES, SERVING_TABLES
from tokentrail.session import materialize, work_folder
from tokentrail.sources.metadata import read_payloads
from tokentrail.sources.raw_csv import LandingFolder
from tokentrail.sources.tables import read_table, read_tables, repartition_if_small


def clean_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw rows with the serving rules and archive the result as CSV, sorted by time."""
    sales = materialize(clean(read_table(spark, data_dir, "raw_trades"), SERVING))
    archive = LandingFolder(spark, f"{work_folder(spark, 'cleaning')}/{CLEANED_FOLDER}")
    archive.archive_cleaned(sales, cleaned_batch_name(datetime.now(UTC)))
    return sales


def clean_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw rows with the stricter warehouse rules; the result contains no nulls."""
    return clean(read_table(spark, data_dir, "raw_trades"), WAREHOUSE)


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaning outcomes per file for both profiles and quarantine the rejected rows."""
    raw = read_table(spark, data_dir, "raw_trades")
    return rows.reject_reasons(raw, work_folder(spark, "quarantine"))


def reconcile_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily serving and warehouse totals computed from the same raw rows."""
    return rows.reconcile_profiles(read_table(spark, data_dir, "raw_trades"))


def recover_round_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sales rejected by the overly broad zero-price filter."""
    return rows.recover_round_prices(read_table(spark, data_dir, "raw_trades"))


def dedupe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate scraped sales, counting the occurrences, files and distinct prices of each."""
    return rows.dedupe_sales(read_table(spark, data_dir, "raw_trades"))


def check_batch_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned rows that would violate each constraint of the target tables."""
    return rows.check_batch_constraints(
        clean(read_table(spark, data_dir, "raw_trades"), SERVING)
    )


def check_store_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key and check constraint violations in the serving tables and warehouse dimensions."""
    reader = partial(read_table, spark, data_dir)
    dimension_audits = (audit_dimension(dimension, reader) for dimension in DIMENSIONS)
    return union_all([audit_serving(reader), *dimension_audits])


def crawl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed fetches, missing pages and duplicate rows per crawl."""
    return arrivals.crawl_audit(read_table(spark, data_dir, "listing_pages"))


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each inbox file before it is loaded."""
    return arrivals.validate_csv_files(
        repartition_if_small(read_table(spark, data_dir, "inbox_files"))
    )


def batch_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed files and rows per day, including days with no data."""
    return arrivals.batch_calendar(read_table(spark, data_dir, "raw_trades"))


def late_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per file, the sales that an incremental load using a high watermark would miss."""
    return arrivals.late_sales_audit(
        *read_tables(spark, data_dir, "raw_trades", "serving_trades")
    )


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rows into copies of both stores and report a row-level reconciliation per day."""
    store = create_working_copy(spark, data_dir, SERVING_TABLES + DIMENSION_TABLES)
    load_serving_and_star(
        read_table(spark, data_dir, "raw_trades"), store, store.folder
    )
    return stores.reconcile_stores(store.read, store.read)


def stale_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sold tokens whose metadata is missing or older than their latest sale."""
    trades = read_table(spark, data_dir, "serving_trades")
    return stores.stale_metadata(trades, read_payloads(spark, data_dir))
