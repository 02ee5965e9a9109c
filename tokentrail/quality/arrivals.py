"""Ingestion audits for crawls, inbox files, landed batches and late-arriving sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tokentrail.functions.times import batch_time, parse_time
from tokentrail.operators.calendar import fill_gaps
from tokentrail.operators.cleaning import KEPT, SERVING, WAREHOUSE, classify_rows, clean
from tokentrail.schemas import RAW_FIELDS, VOLUME
from tokentrail.session import materialize, stage
from tokentrail.sources.inbox import split_into_lines, split_records, with_raw_fields
from tokentrail.sources.listings import extract_sales, is_successful_fetch
from tokentrail.sources.tables import filter_to_batch_range


def crawl_audit(pages: DataFrame) -> DataFrame:
    """Count failed fetches, missing pages and duplicate rows per crawl."""
    fetched_page = when(is_successful_fetch() & (col("page_no") >= 1), col("page_no"))
    expected_pages = greatest(F.max("page_no"), lit(0))
    fetch_stats = pages.groupBy("crawl_id").agg(
        count("*").alias("fetch_count"),
        count_if(~is_successful_fetch()).alias("failed_fetches"),
        (expected_pages - count_distinct(fetched_page)).alias("missing_pages"),
    )
    sold_at = parse_time(col("time_text"))
    row_stats = (
        extract_sales(pages)
        .groupBy("crawl_id", *RAW_FIELDS)
        .count()
        .groupBy("crawl_id")
        .agg(
            F.sum("count").alias("listed_rows"),
            F.sum(col("count") - 1).alias("repeated_rows"),
            F.min(sold_at).alias("oldest_sale"),
            F.max(sold_at).alias("newest_sale"),
        )
    )
    return fetch_stats.join(row_stats, "crawl_id", "left").fillna(
        0, ["listed_rows", "repeated_rows"]
    )


def validate_csv_files(files: DataFrame) -> DataFrame:
    """Return each file's status and its valid, malformed and warehouse-loadable record counts."""
    parse_error = col("fault")
    return (
        classify_rows(
            with_raw_fields(split_records(split_into_lines(files))), WAREHOUSE
        )
        .groupBy("file_name")
        .agg(
            coalesce(F.max(parse_error), lit("ok")).alias("verdict"),
            count_if(parse_error.isNull()).alias("good_rows"),
            count_if(parse_error == "malformed").alias("bad_rows"),
            count_if(col("outcome") == KEPT).alias("loadable_rows"),
        )
        .replace("malformed", "damaged", "verdict")
    )


def batch_calendar(raw: DataFrame) -> DataFrame:
    """Count files and rows per day, filling date gaps, to reveal missed or duplicate runs."""
    file_stats = (
        classify_rows(raw, WAREHOUSE)
        .groupBy("file_name")
        .agg(count("*").alias("rows"), count_if(col("outcome") == KEPT).alias("kept"))
        .withColumn("stamp", batch_time("file_name"))
    )
    daily_stats = file_stats.groupBy(to_date("stamp").alias("batch_day")).agg(
        count("*").alias("file_count"),
        F.sum("rows").alias("row_count"),
        F.sum("kept").alias("clean_rows"),
        F.min("stamp").alias("first_stamp"),
        F.max("stamp").alias("last_stamp"),
    )
    return fill_gaps(daily_stats, "batch_day").fillna(0)


def late_sales_audit(raw: DataFrame, trades: DataFrame) -> DataFrame:
    """Report, per file, the sales that an incremental load using a high watermark would miss.

    A row at or before the watermark is lost unless the store or an earlier file has the same sale.
    """
    # Use a struct so that the key fields are compared null-safely.
    sale_key = struct("transaction_hash", "token_id", "sold_at").alias("sale")
    sales = materialize(
        clean(raw, SERVING)
        .groupBy("file_name", "transaction_hash", "token_id", "sold_at")
        .agg(count("*").alias("copies"), F.sum("price").alias("volume"))
    )

    # This window is unpartitioned, but only processes one row per file.
    earlier_files_window = Window.orderBy("file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_watermark = greatest(
        F.max("latest").over(earlier_files_window), col("stored_mark")
    )
    file_watermarks = stage(
        sales.groupBy("file_name")
        .agg(F.max("sold_at").alias("latest"))
        .withColumn("stored_mark", trades.agg(F.max("sold_at")).scalar())
        .select("file_name", running_watermark.alias("mark_at"))
    )

    # Give existing trades an empty file name so that they sort before every file.
    existing_sales = filter_to_batch_range(trades, sales, "sold_at").select(
        sale_key, lit("").alias("file_name")
    )
    first_seen = (
        existing_sales.unionByName(sales.select(sale_key, "file_name"))
        .groupBy("sale")
        .agg(F.min("file_name").alias("first_file"))
    )

    sold_at = col("sold_at")
    watermark = col("mark_at")
    is_lost = (sold_at <= watermark) & (col("first_file") == col("file_name"))
    count_conditions = {
        "fresh_rows": watermark.isNull() | (sold_at > watermark),
        "same_second_rows": sold_at == watermark,
        "late_rows": sold_at < watermark,
        "lost_rows": is_lost,
    }
    count_exprs = (
        F.sum(when(condition, col("copies")).otherwise(0)).alias(name)
        for name, condition in count_conditions.items()
    )
    lost_volume = zeroifnull(F.sum(when(is_lost, col("volume")))).cast(VOLUME)
    return (
        sales.select("file_name", "sold_at", "copies", "volume", sale_key)
        .join(file_watermarks, "file_name")
        .join(first_seen, "sale")
        .groupBy("file_name", "mark_at")
        .agg(*count_exprs, lost_volume.alias("lost_volume"))
    )
