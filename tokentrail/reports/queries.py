"""Entry points that run the reports on a directory of tables.

`as_of` is the reference time for the lookback intervals. `codes` selects the intervals: 0, 1 and 2
are the last 7, 30 and 365 days, and 3 is all time.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tokentrail.defaults import FEATURED_TOKEN, RAW_AS_OF, STORE_AS_OF
from tokentrail.operators.intervals import (
    ALL_CODES,
    RECENT_CODES,
    IntervalCodes,
    Intervals,
)
from tokentrail.plans.sandbox import build_star, create_working_copy
from tokentrail.reports import (
    dashboard,
    documents,
    history,
    markets,
    resales,
    summary,
    traders,
)
from tokentrail.reports.documents import cast_decimals_to_double
from tokentrail.schemas import DIMENSION_TABLES
from tokentrail.session import work_folder
from tokentrail.sources.metadata import (
    enrich_top_k_report,
    current_metadata,
    read_payloads,
    with_token_metadata,
)
from tokentrail.sources.tables import read_table, read_tables


def period_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = STORE_AS_OF,
    codes: IntervalCodes = ALL_CODES,
) -> DataFrame:
    """Return the volume, average price, sale count and highest sale for each interval."""
    trades = read_table(spark, data_dir, "serving_trades")
    return cast_decimals_to_double(
        summary.period_summary(trades, Intervals(as_of, codes))
    )


def summary_cards(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = STORE_AS_OF,
    codes: IntervalCodes = ALL_CODES,
) -> DataFrame:
    """Format the period summary for display, with the highest-priced token's image and rarity."""
    trades = read_table(spark, data_dir, "serving_trades")
    cards = summary.format_for_display(
        summary.period_summary(trades, Intervals(as_of, codes))
    )
    return enrich_top_k_report(cards, read_payloads(spark, data_dir))


def rolling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day period summaries for the trailing 7, 30 and 365 days."""
    return cast_decimals_to_double(
        summary.rolling_summary(read_table(spark, data_dir, "serving_trades"))
    )


def top_buyers_sellers(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = STORE_AS_OF,
    codes: IntervalCodes = ALL_CODES,
) -> DataFrame:
    """Return the top five buyers and top five sellers by volume in each interval."""
    tables = read_tables(spark, data_dir, "serving_trades", "serving_addresses")
    return cast_decimals_to_double(
        traders.top_buyers_sellers(*tables, Intervals(as_of, codes))
    )


def wallet_volumes(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = STORE_AS_OF,
    codes: IntervalCodes = ALL_CODES,
) -> DataFrame:
    """Return each wallet's buy and sell volume per interval."""
    tables = read_tables(spark, data_dir, "serving_trades", "serving_addresses")
    return traders.wallet_volumes(*tables, Intervals(as_of, codes))


def marketplace_comparison(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = STORE_AS_OF,
    codes: IntervalCodes = ALL_CODES,
) -> DataFrame:
    """Return each marketplace's volume, average price and sale count per interval."""
    tables = read_tables(spark, data_dir, "serving_trades", "serving_markets")
    return cast_decimals_to_double(
        markets.marketplace_comparison(*tables, Intervals(as_of, codes))
    )


def marketplace_share(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = STORE_AS_OF,
    codes: IntervalCodes = ALL_CODES,
) -> DataFrame:
    """Return each marketplace's percentage of volume and sale count per interval."""
    tables = read_tables(spark, data_dir, "serving_trades", "serving_markets")
    comparison = markets.marketplace_comparison(*tables, Intervals(as_of, codes))
    return markets.marketplace_share(comparison)


def monthly_market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each marketplace's monthly volume, share, rank and month-over-month growth."""
    tables = read_tables(spark, data_dir, "serving_trades", "serving_markets")
    return markets.monthly_market_trend(*tables)


def marketplace_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate resale counts and profit by purchase marketplace and resale marketplace."""
    tables = read_tables(spark, data_dir, "serving_trades", "serving_markets")
    return markets.marketplace_flows(*tables)


def top_resales(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = STORE_AS_OF,
    codes: IntervalCodes = ALL_CODES,
) -> DataFrame:
    """Return the five most profitable resales in each interval, with their sellers."""
    tables = read_tables(spark, data_dir, "serving_trades", "serving_addresses")
    return cast_decimals_to_double(
        resales.top_resales(*tables, Intervals(as_of, codes))
    )


def resale_cards(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = STORE_AS_OF,
    codes: IntervalCodes = ALL_CODES,
) -> DataFrame:
    """Return the top resales enriched with each token's image and rarity."""
    return enrich_top_k_report(
        top_resales(spark, data_dir, as_of, codes), read_payloads(spark, data_dir)
    )


def raw_top_resales(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RAW_AS_OF,
    codes: IntervalCodes = ALL_CODES,
) -> DataFrame:
    """Compute the five most profitable resales in each interval directly from raw trades."""
    raw_trades = read_table(spark, data_dir, "raw_trades")
    return cast_decimals_to_double(
        resales.raw_top_resales(raw_trades, Intervals(as_of, codes))
    )


def token_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = STORE_AS_OF,
    codes: IntervalCodes = ALL_CODES,
    token_id: int | str = FEATURED_TOKEN,
) -> DataFrame:
    """Return one token's sales in each interval, ranked newest first."""
    tables = read_tables(spark, data_dir, "serving_trades", "serving_addresses")
    return cast_decimals_to_double(
        history.token_history(*tables, token_id, Intervals(as_of, codes))
    )


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = STORE_AS_OF,
    codes: IntervalCodes = ALL_CODES,
) -> DataFrame:
    """Write the four collection-wide reports as JSON documents and read them back."""
    folder = work_folder(spark, "reports")
    documents.publish_reports(
        partial(read_table, spark, data_dir), Intervals(as_of, codes), folder
    )
    return documents.read_published_reports(spark, folder)


def publish_token_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every token's history as JSON pages and return their index, with image and rarity."""
    folder = work_folder(spark, "pages")
    documents.publish_token_pages(partial(read_table, spark, data_dir), folder)
    token_metadata = current_metadata(read_payloads(spark, data_dir))
    return with_token_metadata(
        documents.read_token_page_index(spark, folder), token_metadata
    )


def publish_recent_histories(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Write every token's 7-, 30- and 365-day history as JSON pages and return their records."""
    folder = work_folder(spark, "pages")
    read = partial(read_table, spark, data_dir)
    documents.publish_recent_pages(read, Intervals(as_of, RECENT_CODES), folder)
    return cast_decimals_to_double(
        documents.read_recent_page_records(spark, folder, RECENT_CODES)
    )


def star_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and aggregate by month, market and action, with all subtotals."""
    warehouse = build_star(read_table(spark, data_dir, "raw_trades"))
    return dashboard.star_totals(warehouse.read)


def bi_dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, refresh the dashboard extracts from it and return their manifest."""
    warehouse = create_working_copy(spark, data_dir, DIMENSION_TABLES)
    build_star(read_table(spark, data_dir, "raw_trades"), warehouse)
    return dashboard.refresh_extracts(warehouse.read, f"{warehouse.folder}/extracts")
