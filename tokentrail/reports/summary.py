"""Period summary reports: volume, average price, sale count and highest sale."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tokentrail.functions.display import NOT_AVAILABLE, format_thousands, whole_dollars
from tokentrail.functions.prices import mean_price
from tokentrail.operators.calendar import trailing_windows
from tokentrail.operators.intervals import Intervals

ROLLING_DAYS = (7, 30, 365)


def _summary_aggregates(condition: Column) -> list[Column]:
    # Bitwise NOT reverses the id's sort order, so price ties resolve to the earlier sale.
    sale = struct("price", bitwise_not("transaction_id").alias("seniority"), "token_id")
    return [
        F.sum(when(condition, col("price"))).alias("total_volume"),
        count_if(condition).alias("transaction_count"),
        F.max(when(condition, sale)).alias("highest"),
    ]


def _summary_metrics() -> list[Column]:
    """Derive the five metrics from `_summary_aggregates`; empty periods yield zeros and "N/A"."""
    volume = col("total_volume")
    count = col("transaction_count")
    token_id = coalesce(col("highest.token_id").cast("string"), lit(NOT_AVAILABLE))
    return [
        zeroifnull(volume).alias("total_volume"),
        zeroifnull(mean_price(volume, count)).alias("average_price"),
        zeroifnull(count).alias("transaction_count"),
        token_id.alias("highest_price_token_id"),
        zeroifnull("highest.price").alias("highest_price"),
    ]


def period_summary(trades: DataFrame, intervals: Intervals) -> DataFrame:
    """Aggregate sales to one row per interval, including empty intervals, in a single pass."""
    totals = (
        struct(
            lit(code).alias("interval_code"),
            *_summary_aggregates(intervals.contains(code))
        )
        for code in intervals.codes
    )
    return (
        intervals.restrict(trades)
        .agg(array(*totals).alias("totals"))
        .select(inline("totals"))
        .select("interval_code", *_summary_metrics())
    )


def rolling_summary(
    trades: DataFrame, window_days: Sequence[int] = ROLLING_DAYS
) -> DataFrame:
    """Return the summary as of the end of each day, over trailing windows of whole days."""
    daily_totals = trades.groupBy(to_date("sold_at").alias("sale_day")).agg(
        *_summary_aggregates(lit(True))
    )
    rolling_totals = trailing_windows(
        daily_totals,
        "sale_day",
        window_days,
        total_volume=F.sum,
        transaction_count=F.sum,
        highest=F.max,
    )
    return rolling_totals.select("end_day", "window_days", *_summary_metrics())


def format_for_display(summary: DataFrame) -> DataFrame:
    """Format `period_summary` rows as display strings for the summary cards."""
    return summary.select(
        "interval_code",
        whole_dollars(col("total_volume")).alias("volume_text"),
        whole_dollars(col("average_price")).alias("average_text"),
        format_thousands(col("transaction_count")).alias("count_text"),
        whole_dollars(col("highest_price")).alias("highest_text"),
        col("highest_price_token_id").alias("token_id"),
    )
