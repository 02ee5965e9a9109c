"""Price analytics by day, rarity and trait, and implied ETH/USD exchange rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    date_trunc,
    exp,
    log,
    max_by,
    rtrim,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tokentrail.functions.prices import parse_ether_quote, parse_unquoted_ether
from tokentrail.functions.text import empty_to_null, parse_token
from tokentrail.functions.times import truncate_to_month, parse_time
from tokentrail.operators.calendar import forward_fill, fill_gaps
from tokentrail.operators.cleaning import with_parsed
from tokentrail.operators.joins import join_aggregate
from tokentrail.operators.medians import exact_median
from tokentrail.operators.ownership import SALE_ORDER
from tokentrail.session import materialize

OUTLIER_FACTOR = 5
RANKS_PER_BAND = 1000


def _positive_price() -> Column:
    return when(col("price") > 0, col("price"))


def _with_day(trades: DataFrame) -> DataFrame:
    return trades.withColumn("sale_day", to_date("sold_at"))


def _compute_daily_medians(trades: DataFrame) -> DataFrame:
    priced_sales = _with_day(trades).filter(col("price") > 0)
    return exact_median(priced_sales, ["sale_day"], "price", "day_median")


def with_day_median(sales: DataFrame, trades: DataFrame) -> DataFrame:
    """Add `day_median`: the exact median of that day's positive prices in `trades`, or null."""
    # Safe to broadcast: one row per calendar day, regardless of the number of sales.
    return _with_day(sales).join(
        broadcast(_compute_daily_medians(trades)), "sale_day", "left"
    )


def daily_price_series(trades: DataFrame) -> DataFrame:
    """Return gap-filled daily volume, buyer count, and floor, median, highest and closing prices."""
    positive_price = _positive_price()
    daily_stats = (
        _with_day(trades)
        .groupBy("sale_day")
        .agg(
            count("*").alias("sale_count"),
            F.sum("price").alias("total_volume"),
            count_distinct("buyer_id").alias("buyer_count"),
            F.min(positive_price).alias("floor_price"),
            F.max(positive_price).alias("highest_price"),
            max_by("price", when(col("price") > 0, struct(*SALE_ORDER))).alias("close"),
        )
        .join(_compute_daily_medians(trades), "sale_day", "left")
    )
    zero_fill_cols = ("sale_count", "total_volume", "buyer_count")
    return fill_gaps(daily_stats, "sale_day").select(
        "sale_day",
        *(zeroifnull(name).alias(name) for name in zero_fill_cols),
        "floor_price",
        col("day_median").cast("double").alias("median_price"),
        "highest_price",
        forward_fill("close", "sale_day").alias("close_price"),
    )


def price_outliers(trades: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return sales priced more than `factor` times above or below their day's median."""
    price = col("price")
    median = col("day_median")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        with_day_median(trades, trades)
        .select(
            "transaction_id",
            "token_id",
            "sold_at",
            "price",
            median.cast("double"),
            direction.alias("direction"),
        )
        .filter(col("direction").isNotNull())
    )


def rarity_price_bands(trades: DataFrame, tokens: DataFrame) -> DataFrame:
    """Aggregate sales and median price by month and band of 1,000 rarity ranks (0 is unranked)."""
    rank = col("rarity_rank")
    bands = tokens.filter(rank > 0).select(
        "token_id", ceil(rank / RANKS_PER_BAND).cast("int").alias("rarity_band")
    )
    sales = trades.select(
        truncate_to_month("sold_at").alias("sale_month"), "token_id", "price"
    )
    banded_sales = materialize(
        join_aggregate(sales, bands, ["token_id"], "left").fillna({"rarity_band": 0})
    )
    group_cols = ["sale_month", "rarity_band"]
    return (
        banded_sales.groupBy(*group_cols)
        .agg(
            count("*").alias("sale_count"),
            count_distinct("token_id").alias("token_count"),
            F.sum("price").alias("total_volume"),
        )
        .join(
            exact_median(banded_sales, group_cols, "price", "median_price"), group_cols
        )
        .withColumn("median_price", col("median_price").cast("double"))
    )


def trait_premiums(trades: DataFrame, traits: DataFrame) -> DataFrame:
    """Compute each trait's ratio of sale price to monthly mean price, using geometric means."""
    log_prices = trades.filter(col("price") > 0).select(
        "token_id",
        truncate_to_month("sold_at").alias("sale_month"),
        log("price").alias("log_price"),
    )
    # Safe to broadcast: one row per calendar month.
    monthly_baselines = broadcast(
        log_prices.groupBy("sale_month").agg(avg("log_price").alias("level"))
    )
    token_stats = (
        log_prices.join(monthly_baselines, "sale_month")
        .groupBy("token_id")
        .agg(
            count("*").alias("sales"),
            F.sum(col("log_price") - col("level")).alias("log_ratios"),
        )
    )
    return (
        token_stats.join(traits, "token_id")
        .groupBy("trait_type", "trait_value")
        .agg(
            F.sum("sales").alias("sale_count"),
            count("*").alias("token_count"),
            exp(F.sum("log_ratios") / F.sum("sales")).alias("premium"),
        )
    )


def implied_eth_rate(raw: DataFrame) -> DataFrame:
    """Derive the hourly ETH/USD rate from price strings that contain both amounts."""
    ether, usd = parse_ether_quote(col("price_text"))
    return (
        with_parsed(raw, sold_at=parse_time(col("time_text")), ether=ether, usd=usd)
        .filter(col("sold_at").isNotNull() & (col("ether") > 0) & (col("usd") > 0))
        .groupBy(date_trunc("hour", "sold_at").alias("hour_start"))
        .agg(
            count("*").alias("quote_count"),
            F.sum("ether").alias("eth_volume"),
            F.sum("usd").alias("usd_volume"),
        )
        .withColumn("usd_per_eth", col("usd_volume") / col("eth_volume"))
    )


def price_unquoted_sales(raw: DataFrame) -> DataFrame:
    """Price ETH sales that have no USD quote using the latest rate as of the hour of the sale."""
    sales = materialize(
        with_parsed(
            raw.filter(rtrim("price_text").endswith("ETH")),
            sold_at=parse_time(col("time_text")),
            eth_amount=parse_unquoted_ether(col("price_text")),
        )
        .filter(col("sold_at").isNotNull() & (col("eth_amount") > 0))
        .select(
            empty_to_null(col("transaction_hash")).alias("transaction_hash"),
            parse_token(col("token_text")).alias("token_id"),
            "sold_at",
            "eth_amount",
            date_trunc("hour", "sold_at").alias("hour_start"),
        )
    )
    # Forward-fill rates at hourly grain so the as-of join becomes an equi-join.
    quoted_rates = implied_eth_rate(raw).select(
        "hour_start", struct("hour_start", "usd_per_eth").alias("rate")
    )
    filled_rates = (
        sales.select("hour_start")
        .distinct()
        .join(quoted_rates, "hour_start", "full")
        .withColumn("rate", forward_fill("rate", "hour_start"))
    )
    return join_aggregate(sales, filled_rates, ["hour_start"]).select(
        "transaction_hash",
        "token_id",
        "sold_at",
        "eth_amount",
        col("rate.hour_start").alias("rate_hour"),
        (col("eth_amount") * col("rate.usd_per_eth")).alias("usd_price"),
    )
