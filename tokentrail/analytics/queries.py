"""Analytics query entry points that read their input tables from a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tokentrail.analytics import (
    network,
    prices,
    sketches,
    tokens,
    wallets,
    wash_trading,
)
from tokentrail.defaults import STORE_AS_OF
from tokentrail.operators.intervals import ALL_CODES, IntervalCodes, Intervals
from tokentrail.session import work_folder
from tokentrail.sources.metadata import current_metadata, current_traits, read_payloads
from tokentrail.sources.tables import Table, read_table, read_tables


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "serving_trades")


def _materialize(rows: DataFrame, label: str) -> DataFrame:
    table = Table(rows.sparkSession, work_folder(rows.sparkSession, label), rows.schema)
    table.replace(rows)
    return table.read()


def daily_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, buyer count, and floor, median, highest and closing prices."""
    return prices.daily_price_series(_read_trades(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced above five times or below one fifth of the daily median."""
    return prices.price_outliers(_read_trades(spark, data_dir))


def rarity_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly price statistics by rarity band."""
    metadata = current_metadata(read_payloads(spark, data_dir))
    return prices.rarity_price_bands(_read_trades(spark, data_dir), metadata)


def trait_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trait's price premium relative to the market price."""
    traits = current_traits(read_payloads(spark, data_dir))
    return prices.trait_premiums(_read_trades(spark, data_dir), traits)


def implied_eth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly ETH/USD rate implied by the raw price strings."""
    return prices.implied_eth_rate(read_table(spark, data_dir, "raw_trades"))


def price_unquoted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute USD prices for ETH sales without a USD quote, which cleaning would drop."""
    return prices.price_unquoted_sales(read_table(spark, data_dir, "raw_trades"))


def resale_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every resale with its seller, previous price, profit and holding period."""
    return tokens.resale_ledger(_read_trades(spark, data_dir))


def ownership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each token's ownership periods to a table and read it back."""
    return _materialize(
        tokens.ownership_spells(_read_trades(spark, data_dir)), "ownership"
    )


def token_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime price statistics for each token."""
    return tokens.token_performance(_read_trades(spark, data_dir))


def holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resale profit by month and holding period band."""
    return tokens.holding_periods(_read_trades(spark, data_dir))


def token_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's traits and their frequencies."""
    return tokens.trait_frequencies(current_traits(read_payloads(spark, data_dir)))


def metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each token's image and rarity with its validity period."""
    return tokens.metadata_history(read_payloads(spark, data_dir))


def wallet_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's spending, proceeds, realised profit and current holdings."""
    tables = read_tables(spark, data_dir, "serving_trades", "serving_addresses")
    return wallets.wallet_profit(*tables)


def holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of ownership concentration."""
    return wallets.holder_concentration(_read_trades(spark, data_dir))


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly buyer retention by first-purchase cohort."""
    return wallets.buyer_cohorts(_read_trades(spark, data_dir))


def bundle_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases of multiple tokens by one buyer under one transaction hash."""
    return wallets.bundle_purchases(_read_trades(spark, data_dir))


def wallet_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade counts in each direction and total volume per wallet pair."""
    return network.wallet_pairs(_read_trades(spark, data_dir))


def trading_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wallets into rings, the connected components of the mutual-trade graph."""
    return network.trading_rings(_read_trades(spark, data_dir))


def wallet_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank wallets by how much of the network's purchasing flows to them."""
    return network.wallet_influence(_read_trades(spark, data_dir))


def top_buyer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's hop distance from the top five buyers in the trade graph."""
    return network.top_buyer_reach(_read_trades(spark, data_dir))


def round_trip_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales in which a wallet buys back a token within 30 days of selling it."""
    return wash_trading.round_trip_sales(_read_trades(spark, data_dir))


def wash_trade_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sale for wash trading using price, timing and network signals."""
    return wash_trading.wash_trade_scores(_read_trades(spark, data_dir))


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one buyer sketch per day and estimate daily to yearly active buyers from them."""
    daily_sketches = sketches.daily_buyer_sketches(_read_trades(spark, data_dir))
    return sketches.active_buyers(_materialize(daily_sketches, "buyer-sketches"))


def approx_price_quantiles(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = STORE_AS_OF,
    codes: IntervalCodes = ALL_CODES,
) -> DataFrame:
    """Estimate price quantiles per marketplace and reporting interval."""
    tables = read_tables(spark, data_dir, "serving_trades", "serving_markets")
    return sketches.price_quantiles(*tables, Intervals(as_of, codes))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent tokens and buyers in the raw trades."""
    return sketches.hot_keys(read_table(spark, data_dir, "raw_trades"))


def approx_market_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of marketplaces."""
    tables = read_tables(spark, data_dir, "serving_trades", "serving_markets")
    return sketches.market_overlap(*tables)
