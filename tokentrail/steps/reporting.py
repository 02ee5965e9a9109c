"""Pipeline steps that build report rows from stored tables."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, to_json, unix_seconds

from tokentrail.defaults import FEATURED_TOKEN, STORE_AS_OF
from tokentrail.functions import display
from tokentrail.operators.intervals import Intervals
from tokentrail.operators.ownership import resales, with_sellers, with_sellers_and_ties
from tokentrail.plans.serving import flat_trades
from tokentrail.reports import history, queries, traders
from tokentrail.reports.documents import cast_decimals_to_double, paginate
from tokentrail.sources.metadata import (
    current_metadata,
    parse_valid_fetches,
    read_payloads,
    with_token_metadata,
)
from tokentrail.sources.tables import read_table, read_tables


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "serving_trades")


def _read_trades_and_addresses(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "serving_trades", "serving_addresses")


def trailing_interval(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Expand each stored sale to one row per reporting interval that contains it."""
    sales = Intervals(as_of).expand(_read_trades(spark, data_dir))
    return sales.select("interval_code", "transaction_id", "sold_at")


def token_filter(
    spark: SparkSession, data_dir: str, token_id: int = FEATURED_TOKEN
) -> DataFrame:
    """Return the stored sales for one token."""
    return history.filter_by_token(_read_trades(spark, data_dir), token_id)


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the stored sales, replacing lookup IDs with names."""
    return flat_trades(partial(read_table, spark, data_dir))


def previous_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored sale with its seller, which is null for a token's first sale."""
    sales = with_sellers(_read_trades(spark, data_dir))
    return sales.select(
        "transaction_id", "token_id", "sold_at", "buyer_id", "seller_id"
    )


def resale_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored sale with the token's previous price and the resale profit."""
    sales = with_sellers(_read_trades(spark, data_dir))
    return sales.select(
        "transaction_id", "token_id", "price", "previous_price", "profit"
    )


def resales_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored sales, excluding each token's first sale."""
    trades = _read_trades(spark, data_dir)
    return resales(trades).select(*trades.columns)


def seller_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resale with its seller ranking weight: the count of sales tied on that second."""
    weighted = with_sellers_and_ties(_read_trades(spark, data_dir)).filter(
        isnotnull("seller_id")
    )
    return weighted.select("transaction_id", "seller_id", "price", "tie_size")


def buyer_volume(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Return purchase volume per wallet and interval."""
    tables = _read_trades_and_addresses(spark, data_dir)
    return cast_decimals_to_double(traders.buyer_volume(*tables, Intervals(as_of)))


def seller_volume(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Return sales volume per wallet and interval, weighted as in the seller ranking."""
    tables = _read_trades_and_addresses(spark, data_dir)
    return cast_decimals_to_double(traders.seller_volume(*tables, Intervals(as_of)))


def top_buyers(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Return the top five buyers by volume in each interval."""
    tables = _read_trades_and_addresses(spark, data_dir)
    return cast_decimals_to_double(
        traders.select_top_wallets(traders.buyer_volume(*tables, Intervals(as_of)))
    )


def top_sellers(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Return the top five sellers by volume in each interval."""
    tables = _read_trades_and_addresses(spark, data_dir)
    return cast_decimals_to_double(
        traders.select_top_wallets(traders.seller_volume(*tables, Intervals(as_of)))
    )


def highest_sale(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Return the token and price of the highest sale in each interval."""
    summary = queries.period_summary(spark, data_dir, as_of)
    return summary.select("interval_code", "highest_price_token_id", "highest_price")


def empty_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period summary 366 days after the last sale, when trailing intervals are empty."""
    last_sale_epoch = (
        _read_trades(spark, data_dir).agg(F.max(unix_seconds("sold_at"))).first()[0]
    )
    as_of = datetime.fromtimestamp(last_sale_epoch or 0, UTC) + timedelta(days=366)
    return queries.period_summary(spark, data_dir, as_of)


def ipfs_to_https(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original image URI and its browser-loadable URL for each valid metadata fetch."""
    fetches = parse_valid_fetches(read_payloads(spark, data_dir))
    return fetches.select("fetch_id", "stated_image", "image_url")


def enrich_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored sale with its token's current image and rarity."""
    tokens = current_metadata(read_payloads(spark, data_dir))
    return with_token_metadata(
        _read_trades(spark, data_dir).select("transaction_id", "token_id"), tokens
    )


def short_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored wallet address with its abbreviated chart label."""
    addresses = read_table(spark, data_dir, "serving_addresses")
    return addresses.withColumn("label", display.short_address(col("address")))


def display_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored sale's date and price for the dashboard."""
    return _read_trades(spark, data_dir).select(
        "transaction_id",
        display.format_day(col("sold_at")).alias("day_text"),
        display.whole_dollars(col("price")).alias("dollars_text"),
        display.dollars_and_cents(col("price")).alias("price_text"),
    )


def report_json(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Build paginated JSON sale history documents for each token and interval."""
    records = history.rank_token_sales(*_read_trades_and_addresses(spark, data_dir))
    pages = paginate(Intervals(as_of).expand(records))
    return pages.select(
        "token_id",
        col("interval").alias("interval_code"),
        "page",
        to_json(struct(*pages.columns)).alias("body"),
    )
