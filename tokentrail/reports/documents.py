"""Reports precomputed as nested JSON documents, so serving them only requires a file lookup."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get_json_object,
    isnotnull,
    json_array_length,
    lit,
    min_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from tokentrail.functions.display import format_day, dollars_and_cents
from tokentrail.operators.dimensions import TableReader
from tokentrail.operators.intervals import ALL_TIME, IntervalCodes, Intervals
from tokentrail.operators.joins import union_all
from tokentrail.operators.ownership import with_sellers_and_ties
from tokentrail.reports import history, markets, resales, summary, traders
from tokentrail.schemas import PRICE
from tokentrail.session import run_concurrently, stage
from tokentrail.sources.folders import Folder

# Each report's array fields, mapped to the `side` value they filter on, if any.
REPORT_LISTS = {
    "period_summary": {"data": None},
    "top_buyers_sellers": {"top_buyers": "buyer", "top_sellers": "seller"},
    "marketplace_comparison": {"data": None},
    "top_resales": {"data": None},
}
# Columns that group, order or label records and are excluded from the record fields.
RANKING_COLUMNS = ("interval_code", "side", "place", "label")

TOKEN_PAGES = "token_pages"
RECORDS_PER_PAGE = 1000
PAGE_SCHEMA = (
    "token_id string, `interval` int, page bigint, data array<struct<sold_date: timestamp, "
    f"price: {PRICE}, transaction_hash: string, buyer_address: string>>"
)


def cast_decimals_to_double(report: DataFrame) -> DataFrame:
    """Cast a final report's decimal columns to double, the type that clients receive."""
    decimal_cols = (
        field.name for field in report.schema if isinstance(field.dataType, DecimalType)
    )
    return report.withColumns({name: col(name).cast("double") for name in decimal_cols})


def _collect_ranked_records(fields: list[str], condition: Column) -> Column:
    """Aggregate `fields` of rows matching `condition` into a struct array sorted by `place`."""
    ranked_record = when(condition, struct("place", struct(*fields).alias("record")))
    return sort_array(collect_list(ranked_record))["record"]


def nest_by_interval(
    report: DataFrame, side_by_field: dict[str, str | None], intervals: Intervals
) -> DataFrame:
    """Build one document per interval, with its code and possibly empty arrays of report rows."""
    fields = [name for name in report.columns if name not in RANKING_COLUMNS]
    if "place" not in report.columns:
        report = report.withColumn("place", lit(1))

    def collect_records(side: str | None) -> Column:
        return _collect_ranked_records(
            fields, col("side") == side if side else isnotnull("place")
        )

    return (
        intervals.table(report.sparkSession)
        .join(cast_decimals_to_double(report), "interval_code", "left")
        .groupBy(col("interval_code").alias("interval"))
        .agg(
            *(collect_records(side).alias(name) for name, side in side_by_field.items())
        )
    )


def publish_reports(read: TableReader, intervals: Intervals, folder: str) -> None:
    """Write the four collection-wide reports, one subfolder each, overwriting previous output."""
    trades = read("serving_trades")
    addresses = read("serving_addresses")
    # Deriving the ownership chain is the expensive step, so stage it once for both rankings.
    chain = intervals.restrict(with_sellers_and_ties(trades))
    sale_cols = ("transaction_id", "sold_at", "token_id", "buyer_id", "price")
    chain = stage(chain.select(*sale_cols, "seller_id", "profit", "tie_size"))
    report_builders = {
        "period_summary": partial(summary.period_summary, trades),
        "top_buyers_sellers": partial(traders.leaders_of_chain, chain, addresses),
        "marketplace_comparison": partial(
            markets.marketplace_comparison, trades, read("serving_markets")
        ),
        "top_resales": partial(resales.best_of_chain, chain, addresses),
    }
    with Folder(trades.sparkSession, folder).publishing() as staging_dir:

        def write_report(name: str) -> None:
            documents = nest_by_interval(
                report_builders[name](intervals), REPORT_LISTS[name], intervals
            )
            documents.write.json(f"{staging_dir}/{name}")

        run_concurrently(
            trades.sparkSession,
            [partial(write_report, name) for name in report_builders],
        )


def read_published_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return (`report`, `interval_code`, `record_count`, `body`) per published report document."""

    def read_documents(name: str) -> DataFrame:
        json_arrays = (
            get_json_object("body", f"$.{key}") for key in REPORT_LISTS[name]
        )
        return (
            spark.read.text(f"{folder}/{name}")
            .toDF("body")
            .select(
                lit(name).alias("report"),
                get_json_object("body", "$.interval")
                .cast("int")
                .alias("interval_code"),
                sum(map(json_array_length, json_arrays))
                .cast("bigint")
                .alias("record_count"),
                "body",
            )
        )

    return union_all(map(read_documents, REPORT_LISTS))


def paginate(records: DataFrame, page_size: int = RECORDS_PER_PAGE) -> DataFrame:
    """Group records into {token_id, interval, page, data} documents of at most `page_size` sales.

    A row with a null `place` is a placeholder: it guarantees a first page but is omitted from `data`.
    """
    return records.groupBy(
        col("token_id").cast("string").alias("token_id"),
        col("interval_code").alias("interval"),
        ceil(coalesce("place", lit(1)) / page_size).alias("page"),
    ).agg(
        _collect_ranked_records(history.RECORD_FIELDS, isnotnull("place")).alias("data")
    )


def publish_token_pages(
    read: TableReader, folder: str, page_size: int = RECORDS_PER_PAGE
) -> None:
    """Write every token's full history, newest first, overwriting the previous pages."""
    records = history.rank_token_sales(
        read("serving_trades"), read("serving_addresses")
    )
    pages = paginate(records.withColumn("interval_code", lit(ALL_TIME)), page_size)
    with Folder(records.sparkSession, folder).publishing() as staging_dir:
        pages.write.json(f"{staging_dir}/{TOKEN_PAGES}")


def _recent_pages_folder(code: int) -> str:
    return f"{TOKEN_PAGES}_{code}"


def publish_recent_pages(
    read: TableReader,
    intervals: Intervals,
    folder: str,
    page_size: int = RECORDS_PER_PAGE,
) -> None:
    """Write every token's history to one subfolder per interval, alongside the all-time pages.

    A token with no sales in an interval gets one page with an empty array.
    """
    trades = read("serving_trades")
    records = history.rank_token_sales(
        intervals.restrict(trades), read("serving_addresses")
    )
    codes = explode(lit(list(intervals.codes))).alias("interval_code")
    placeholders = trades.select("token_id").distinct().select("token_id", codes)
    page_rows = intervals.expand(records).unionByName(
        placeholders, allowMissingColumns=True
    )
    pages = stage(paginate(page_rows, page_size))
    with Folder(trades.sparkSession, folder).publishing() as staging_dir:
        for code in intervals.codes:
            pages.filter(col("interval") == code).write.json(
                f"{staging_dir}/{_recent_pages_folder(code)}"
            )


def read_recent_page_records(
    spark: SparkSession, folder: str, codes: IntervalCodes
) -> DataFrame:
    """Flatten the intervals' published pages to records; an empty page yields a row with place 0."""
    paths = [f"{folder}/{_recent_pages_folder(code)}" for code in codes]
    pages = spark.read.schema(PAGE_SCHEMA).json(paths, mode="FAILFAST")
    rank = (col("page") - 1) * RECORDS_PER_PAGE + col("index") + 1
    return pages.select("*", posexplode_outer("data").alias("index", "record")).select(
        col("token_id").cast("bigint"),
        col("interval").alias("interval_code"),
        zeroifnull(rank).alias("place"),
        "record.*",
    )


def read_token_page_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per published token with its sale count, date range and latest sale."""
    pages = spark.read.schema(PAGE_SCHEMA).json(
        f"{folder}/{TOKEN_PAGES}", mode="FAILFAST"
    )
    return (
        pages.groupBy(col("token_id").cast("bigint").alias("token_id"))
        .agg(
            F.sum(size("data")).alias("sale_count"),
            F.min(array_min("data.sold_date")).alias("oldest_date"),
            min_by(col("data")[0], "page").alias("newest"),
        )
        .select(
            "token_id",
            "sale_count",
            format_day(col("oldest_date")).alias("first_day"),
            format_day(col("newest.sold_date")).alias("last_day"),
            col("newest.buyer_address").alias("last_buyer"),
            dollars_and_cents(col("newest.price")).alias("last_price_text"),
        )
    )
