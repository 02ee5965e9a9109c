"""Forecast daily sales per market as a current level times a weekday factor.

Both parts are closed-form Poisson estimates, so all markets are fitted at once by aggregation.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
    to_date,
    weekday,
    when,
    zeroifnull,
)

from tokentrail.reports.markets import with_marketplace_name
from tokentrail.session import materialize

HORIZON_DAYS = 14
BASELINE_WEEKS = 4
# Half-life, in days, of the exponentially decaying weights used to estimate the level.
LEVEL_HALF_LIFE = 10
# Pseudo-count added to every weekday to keep a low-volume market's factors near 1.
PRIOR_SALES = 5


def _fit(history: DataFrame, first_day: date) -> DataFrame:
    """Return `forecast_count` and `baseline_count` (the four-week mean) per market and weekday."""
    age_days = datediff(lit(first_day), "sale_day")
    weight = F.pow(lit(0.5), age_days / LEVEL_HALF_LIFE)
    sale_count = zeroifnull("sales")
    # Include days with no sales, going back in whole weeks to cover each market's first sale.
    num_weeks = ceil(F.max(age_days) / 7).cast("int")
    date_range = sequence(
        date_sub(lit(first_day), 7 * num_weeks), date_sub(lit(first_day), 1)
    )
    weekday_stats = (
        history.groupBy("market_id")
        .agg(date_range.alias("days"))
        .select("market_id", explode("days").alias("sale_day"))
        .join(history, ["market_id", "sale_day"], "left")
        .groupBy("market_id", weekday("sale_day").alias("weekday"))
        .agg(
            (F.sum(sale_count) + PRIOR_SALES).alias("factor"),
            F.sum(weight).alias("weight"),
            F.sum(weight * sale_count).alias("weighted_sales"),
            F.sum(when(age_days <= 7 * BASELINE_WEEKS, sale_count)).alias(
                "recent_sales"
            ),
        )
    )

    def sum_over_weekdays(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy("market_id"))

    exposure = sum_over_weekdays(col("weight") * col("factor"))
    level = sum_over_weekdays(col("weighted_sales")) / exposure
    return weekday_stats.select(
        "market_id",
        "weekday",
        (col("recent_sales") / BASELINE_WEEKS).alias("baseline_count"),
        (level * col("factor")).alias("forecast_count"),
    )


def market_activity_forecast(
    trades: DataFrame,
    markets: DataFrame,
    first_day: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast `horizon_days` days from `first_day` using earlier sales, and include actuals."""
    last_day = first_day + timedelta(days=horizon_days - 1)
    daily_counts = materialize(
        trades.groupBy("market_id", to_date("sold_at").alias("sale_day")).agg(
            count("*").alias("sales")
        )
    )
    weekday_forecasts = _fit(
        daily_counts.filter(col("sale_day") < first_day), first_day
    )
    return (
        with_marketplace_name(weekday_forecasts, markets)
        .withColumn("sale_day", explode(sequence(lit(first_day), lit(last_day))))
        .filter(weekday("sale_day") == col("weekday"))
        .join(daily_counts, ["market_id", "sale_day"], "left")
        .select(
            "marketplace",
            "sale_day",
            zeroifnull("sales").alias("actual_count"),
            "baseline_count",
            "forecast_count",
        )
    )
