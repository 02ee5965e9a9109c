"""Marketplace comparison reports. Sales are aggregated by market id before names are joined."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    desc,
    lag,
    try_divide,
    when,
)

from tokentrail.functions.prices import mean_price
from tokentrail.functions.times import truncate_to_month
from tokentrail.operators.intervals import Intervals
from tokentrail.operators.ownership import resales
from tokentrail.operators.ranking import ranked
from tokentrail.operators.sequence import previous


def with_marketplace_name(totals: DataFrame, markets: DataFrame) -> DataFrame:
    """Add `marketplace` by joining on `market_id`, dropping rows with an unknown market."""
    return totals.join(markets.toDF("market_id", "marketplace"), "market_id")


def _share(value_col: str, partition_col: str) -> Column:
    partition_total = F.sum(value_col).over(Window.partitionBy(partition_col))
    return try_divide(col(value_col).cast("double"), partition_total.cast("double"))


def _rank_by_volume(totals: DataFrame, partition_col: str) -> DataFrame:
    return ranked(totals, [partition_col], [desc("total_volume"), "marketplace"])


def marketplace_comparison(
    trades: DataFrame, markets: DataFrame, intervals: Intervals
) -> DataFrame:
    """Return volume, average price and sale count per market and interval, ranked by volume."""
    totals = (
        intervals.expand(trades)
        .groupBy("interval_code", "market_id")
        .agg(
            F.sum("price").alias("total_volume"), count("*").alias("transaction_count")
        )
    )
    return _rank_by_volume(
        with_marketplace_name(totals, markets), "interval_code"
    ).select(
        "interval_code",
        "marketplace",
        "place",
        "total_volume",
        mean_price(col("total_volume"), col("transaction_count")).alias(
            "average_price"
        ),
        "transaction_count",
    )


def marketplace_share(comparison: DataFrame) -> DataFrame:
    """Convert `marketplace_comparison` rows to percentages of their interval's totals."""
    return comparison.select(
        "interval_code",
        "marketplace",
        (100 * _share("total_volume", "interval_code")).alias("volume_percent"),
        (100 * _share("transaction_count", "interval_code")).alias("trade_percent"),
    )


def monthly_market_trend(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Return each market's monthly volume, share, rank and month-over-month growth."""
    totals = trades.groupBy(
        truncate_to_month("sold_at").alias("sale_month"), "market_id"
    ).agg(count("*").alias("sale_count"), F.sum("price").alias("total_volume"))
    window = Window.partitionBy("market_id").orderBy("sale_month")
    previous_volume = lag("total_volume").over(window)
    is_consecutive = lag("sale_month").over(window) == add_months("sale_month", -1)
    growth_rate = (col("total_volume") - previous_volume).cast(
        "double"
    ) / previous_volume.cast("double")
    trend = totals.withColumn(
        "growth", when(is_consecutive & (previous_volume > 0), growth_rate)
    )
    return _rank_by_volume(with_marketplace_name(trend, markets), "sale_month").select(
        "sale_month",
        "marketplace",
        "sale_count",
        "total_volume",
        _share("total_volume", "sale_month").alias("volume_share"),
        "place",
        "growth",
    )


def marketplace_flows(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Aggregate resale counts and profit by purchase market and resale market."""
    return (
        resales(trades, from_id=previous("market_id"))
        .groupBy("from_id", "market_id")
        .agg(
            count("*").alias("resale_count"),
            count_if(col("profit") > 0).alias("gain_count"),
            F.sum("profit").alias("total_profit"),
        )
        .join(markets.toDF("from_id", "from_market"), "from_id")
        .join(markets.toDF("market_id", "to_market"), "market_id")
        .select(
            "from_market", "to_market", "resale_count", "gain_count", "total_profit"
        )
        .withColumn("flow_share", _share("resale_count", "from_market"))
    )
