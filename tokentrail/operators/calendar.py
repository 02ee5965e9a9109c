"""Gap-free calendars and trailing windows.

Inputs are already aggregated to one row per hour, day or month, so their size scales with the time
span covered, not the number of sales.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    date_add,
    desc,
    explode,
    expr,
    floor,
    last,
    lit,
    pmod,
    row_number,
    sequence,
    when,
)

from tokentrail.session import materialize


def build_calendar(periods: DataFrame, column: str, step: str = "1 day") -> DataFrame:
    """Generate one row per `step` from the minimum to the maximum of `column`."""
    period_range = sequence(F.min(column), F.max(column), expr(f"interval {step}"))
    return periods.agg(period_range.alias("span")).select(explode("span").alias(column))


def fill_gaps(periods: DataFrame, column: str, step: str = "1 day") -> DataFrame:
    """Add a row of nulls for each missing period between the first and last of `periods`."""
    periods = materialize(periods)
    return build_calendar(periods, column, step).join(periods, column, "left")


def forward_fill(value: Column | str, period_column: str) -> Column:
    """Return the latest non-null `value` at or before each period."""
    running_window = Window.orderBy(period_column).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return last(value, ignorenulls=True).over(running_window)


def trailing_windows(
    daily_df: DataFrame,
    day_column: str,
    window_lengths: Sequence[int],
    **aggregations: Callable[[str], Column],
) -> DataFrame:
    """Return one (`end_day`, `window_days`) row per window length and day in the input date range.

    Each column named in `aggregations` is aggregated over the window with the given function.

    The calendar is split into window-sized blocks, so a window is one block's suffix plus the next
    block's prefix. Both are running aggregates, so the cost is independent of the window length.
    """
    window_length = col("window_days")
    day_index = col("_day_no")
    calendar_df = (
        fill_gaps(daily_df, day_column)
        .withColumn("window_days", explode(lit(list(window_lengths))))
        .withColumn(
            "_day_no",
            row_number().over(Window.partitionBy(window_length).orderBy(day_column))
            - 1,
        )
    )
    block_window = Window.partitionBy(window_length, floor(day_index / window_length))

    def compute_running_aggregates(order: Column, end_day: Column) -> DataFrame:
        running_window = block_window.orderBy(order)
        running_exprs = {
            name: when(
                count(name).over(running_window) > 0,
                agg_func(name).over(running_window),
            )
            for name, agg_func in aggregations.items()
        }
        return calendar_df.withColumns(running_exprs | {"end_day": end_day})

    prefixes = compute_running_aggregates(asc(day_column), col(day_column))
    suffixes = compute_running_aggregates(
        desc(day_column), date_add(day_column, window_length - 1)
    ).filter(pmod(day_index, window_length) > 0)
    agg_exprs = (agg_func(name).alias(name) for name, agg_func in aggregations.items())
    return (
        prefixes.unionByName(suffixes)
        .groupBy("end_day", "window_days")
        .agg(F.max(day_column).alias("_reach"), *agg_exprs)
        .filter(col("_reach") == col("end_day"))
        .drop("_reach")
    )
