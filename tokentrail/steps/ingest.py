"""Ingestion steps, from listing pages to cleaned sales."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tokentrail.functions import prices, text, times
from tokentrail.operators.cleaning import PROFILES, SERVING, CleaningProfile, clean
from tokentrail.operators.joins import union_all
from tokentrail.operators.ownership import ownership_events
from tokentrail.plans import serving
from tokentrail.plans.sandbox import land_history, landing_times
from tokentrail.schemas import RAW_FIELDS
from tokentrail.session import materialize, work_folder
from tokentrail.sources import listings, raw_csv
from tokentrail.sources.raw_csv import LandingFolder
from tokentrail.sources.tables import ParquetStore, read_table


def _read_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_trades")


def _land_raw_trades(spark: SparkSession, data_dir: str) -> LandingFolder:
    return land_history(spark, data_dir, work_folder(spark, "landing"))


def _select_raw_and_parsed(
    raw: DataFrame, field: str, name: str, read: Callable[[Column], Column]
) -> DataFrame:
    """Select `file_name`, the raw `field`, and its value parsed by `read` as column `name`."""
    return raw.select("file_name", field, read(col(field)).alias(name))


def _filter_per_profile(
    raw: DataFrame, predicate: Callable[[CleaningProfile], Column]
) -> DataFrame:
    return union_all(
        raw.filter(predicate(profile)).select(lit(profile.name).alias("profile"), "*")
        for profile in PROFILES
    )


def drop_buyerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing rows that have a buyer."""
    rows = listings.extract_table_rows(read_table(spark, data_dir, "listing_pages"))
    return listings.drop_rows_without_buyer(rows).select("page_id", "row_no", "buyer")


def token_from_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing row's item label and the token text extracted from it."""
    rows = listings.extract_table_rows(read_table(spark, data_dir, "listing_pages"))
    token_text = text.token_from_label(col("label")).alias("token_text")
    return rows.select("page_id", "row_no", "label", token_text)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the latest stored sale."""
    return serving.get_high_water_mark(ParquetStore(spark, data_dir))


def newer_than_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed sales after the high-water mark, which the daily load would land."""
    listed_sales = listings.extract_sales(read_table(spark, data_dir, "listing_pages"))
    return serving.filter_after_high_water_mark(
        listed_sales, high_water_mark(spark, data_dir)
    ).select(*RAW_FIELDS)


def raw_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the newly listed sales as one timestamped batch and read it back."""
    batch_name = times.format_batch_name(datetime.now(UTC))
    landing = LandingFolder(
        spark, f"{work_folder(spark, 'landing')}/{serving.RAW_FOLDER}"
    )
    landing.land(
        newer_than_mark(spark, data_dir).withColumn("file_name", lit(batch_name))
    )
    return landing.read_batches([batch_name]).select(*RAW_FIELDS)


def project_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the seven raw fields and the batch name from the landed files."""
    return _land_raw_trades(spark, data_dir).read()


def daily_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest day's landed files, selected by file name."""
    landing = _land_raw_trades(spark, data_dir)
    latest_date = landing_times(landing)[-1].date()
    return landing.read_days(latest_date, latest_date)


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncleaned ownership events from all landed files."""
    return ownership_events(_land_raw_trades(spark, data_dir).read())


def batch_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch with its row count and the timestamp parsed from its name."""
    batches = (
        _read_raw_trades(spark, data_dir)
        .groupBy("file_name")
        .agg(count("*").alias("row_count"))
    )
    return batches.select(
        "file_name", times.batch_time("file_name").alias("batch_at"), "row_count"
    )


def parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw time string and its parsed timestamp."""
    return _select_raw_and_parsed(
        _read_raw_trades(spark, data_dir), "time_text", "sold_at", times.parse_time
    )


def usd_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price string and its USD amount, parsed with the lenient serving rules."""
    return _select_raw_and_parsed(
        _read_raw_trades(spark, data_dir), "price_text", "amount", prices.usd_lenient
    )


def usd_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price string and its USD amount, parsed with the strict warehouse rules."""
    return _select_raw_and_parsed(
        _read_raw_trades(spark, data_dir), "price_text", "amount", prices.usd_strict
    )


def money_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each serving amount and its stored price at cent precision."""
    return _select_raw_and_parsed(
        usd_lenient(spark, data_dir), "amount", "price", prices.to_cents
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have all required fields, per cleaning profile."""
    return _filter_per_profile(
        _read_raw_trades(spark, data_dir), lambda profile: ~profile.is_incomplete()
    )


def drop_excluded_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a price string, excluding free transfers and unsupported coins."""
    return _read_raw_trades(spark, data_dir).filter(~SERVING.is_excluded())


def drop_unpriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a parseable USD amount, per cleaning profile."""
    return _filter_per_profile(
        _read_raw_trades(spark, data_dir),
        lambda profile: profile.read_price(col("price_text")).isNotNull(),
    )


def chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales in the order used for archiving and ID assignment."""
    return raw_csv.chronological(clean(_read_raw_trades(spark, data_dir), SERVING))


def cleaned_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the cleaned sales with the raw CSV headers and read them back as strings."""
    archive = LandingFolder(
        spark, f"{work_folder(spark, 'cleaning')}/{serving.CLEANED_FOLDER}"
    )
    sales = materialize(clean(_read_raw_trades(spark, data_dir), SERVING))
    archive.archive_cleaned(sales, serving.cleaned_batch_name(datetime.now(UTC)))
    return archive.read().select(*RAW_FIELDS)
