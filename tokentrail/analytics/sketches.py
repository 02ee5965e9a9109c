"""Approximate aggregations using mergeable sketches, which need one scan and minimal shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    lower,
    percentile_approx,
    posexplode,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    to_date,
)

from tokentrail.functions.text import empty_to_null, parse_token
from tokentrail.operators.calendar import trailing_windows
from tokentrail.operators.intervals import Intervals
from tokentrail.reports.markets import with_marketplace_name
from tokentrail.schemas import PRICE
from tokentrail.session import materialize

# 2^14 buckets or entries give a standard error of about 0.8%.
SKETCH_LG_K = 14
ACTIVE_WINDOW_DAYS = (1, 7, 30, 365)

PERCENTILES = (5, 25, 50, 75, 95)
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1000
# Doubles preserve cent precision below this amount.
EXACT_DOUBLE_LIMIT = 10**13

MERGE_TASKS = 512
# Tracking this many items keeps the count error well within the margin around the threshold.
MAX_TRACKED_ITEMS = 10_000
HOT_KEY_MIN_SHARE = 0.0075


def daily_buyer_sketches(trades: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of buyers per day, each at most 16 KB."""
    return trades.groupBy(to_date("sold_at").alias("sale_day")).agg(
        hll_sketch_agg("buyer_id", SKETCH_LG_K).alias("buyers")
    )


def active_buyers(
    sketches: DataFrame, window_days: Sequence[int] = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct buyers in each day's trailing windows by merging the daily sketches."""
    windows = trailing_windows(sketches, "sale_day", window_days, buyers=hll_union_agg)
    # Union each sketch with itself: its estimate depends on input order until it has been merged.
    estimate = hll_sketch_estimate(hll_union("buyers", "buyers"))
    return windows.select("end_day", "window_days", estimate.alias("buyer_estimate"))


def price_quantiles(
    trades: DataFrame, markets: DataFrame, intervals: Intervals
) -> DataFrame:
    """Estimate price quantiles per interval and market; each value is an observed sale price."""
    group_keys = ["interval_code", "market_id"]
    price_as_double = col("price").cast("double")
    probabilities = [percent / 100 for percent in PERCENTILES]
    quantiles = percentile_approx(price_as_double, probabilities, QUANTILE_ACCURACY)
    estimates = (
        intervals.expand(trades)
        .groupBy(*group_keys)
        .agg(count("*").alias("sale_count"), quantiles.alias("quantiles"))
        .select(
            *group_keys, "sale_count", posexplode("quantiles").alias("index", "rough")
        )
    )
    # The sketch uses doubles, so look up the exact value of prices large enough to lose precision.
    # File statistics let this second scan skip nearly all the data.
    large_trades = trades.filter(
        ~col("price").between(-EXACT_DOUBLE_LIMIT, EXACT_DOUBLE_LIMIT)
    )
    exact_prices = (
        intervals.expand(large_trades)
        .groupBy(*group_keys, price_as_double.alias("rough"))
        .agg(F.min("price").alias("price"))
    )
    return with_marketplace_name(
        estimates.join(exact_prices, [*group_keys, "rough"], "left"), markets
    ).select(
        "interval_code",
        "marketplace",
        get(lit(list(PERCENTILES)), "index").alias("percent"),
        "sale_count",
        coalesce("price", col("rough").try_cast(PRICE)).alias("price"),
    )


def hot_keys(raw_trades: DataFrame) -> DataFrame:
    """Find tokens and buyers in about 1% or more of the raw rows using frequent-items sketches."""
    key_exprs = {
        "token": parse_token(col("token_text")).cast("string"),
        "buyer": lower(empty_to_null(col("buyer"))),
    }
    # Upper bound on the number of values that can reach the minimum share.
    top_k = lit(int(1 / HOT_KEY_MIN_SHARE) + 1)
    sketch = call_function(
        "approx_top_k_accumulate", col("member"), lit(MAX_TRACKED_ITEMS)
    )
    merged = call_function(
        "approx_top_k_combine", col("sketch"), lit(MAX_TRACKED_ITEMS)
    )
    frequent_items = call_function("approx_top_k_estimate", merged, top_k)
    # Merge the sketches in two stages: partial merges in parallel, then one final merge per kind.
    return (
        raw_trades.withColumns(
            key_exprs | {"share": spark_partition_id() % MERGE_TASKS}
        )
        .unpivot("share", list(key_exprs), "kind", "member")
        .dropna()
        .groupBy("kind", "share")
        .agg(sketch.alias("sketch"), count("*").alias("values"))
        .groupBy("kind")
        .agg(frequent_items.alias("frequent"), F.sum("values").alias("total_count"))
        .select(
            "kind", inline("frequent").alias("member", "count_estimate"), "total_count"
        )
        .filter(col("count_estimate") >= HOT_KEY_MIN_SHARE * col("total_count"))
    )


def market_overlap(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Estimate buyer union and intersection sizes for each market pair using theta sketches."""
    per_market = trades.groupBy("market_id").agg(
        theta_sketch_agg("buyer_id", SKETCH_LG_K).alias("buyers")
    )
    # Only one row per market remains. Each market is joined to those that sort before it.
    row_number = F.row_number().over(Window.orderBy("marketplace"))
    sketches = materialize(
        with_marketplace_name(per_market, markets).select(
            row_number, "marketplace", "buyers"
        )
    )
    sketches_a = sketches.toDF("number_a", "market_a", "buyers_a")
    sketches_b = sketches.toDF("number_b", "market_b", "buyers_b").filter(
        col("number_b") > 1
    )
    union_size = theta_sketch_estimate(theta_union("buyers_a", "buyers_b", SKETCH_LG_K))
    intersection_size = theta_sketch_estimate(
        theta_intersection("buyers_a", "buyers_b")
    )
    return (
        sketches_b.withColumn(
            "number_a", explode(sequence(lit(1), col("number_b") - 1))
        )
        .join(sketches_a, "number_a")
        .select(
            "market_a",
            "market_b",
            union_size.alias("either_estimate"),
            least(intersection_size, union_size).alias("shared_estimate"),
        )
    )
