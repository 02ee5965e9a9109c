"""Token-level analytics: resales, ownership history, price performance and traits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tokentrail.functions.times import DAY_SECONDS, HOUR_SECONDS, truncate_to_month
from tokentrail.operators.joins import join_aggregate
from tokentrail.operators.medians import exact_median
from tokentrail.operators.ownership import (
    SALE_ORDER,
    with_token_measures,
    ownership_transfers,
    resales,
    with_sellers,
)
from tokentrail.operators.sequence import (
    along,
    preceding_max,
    following,
    position,
    previous,
)
from tokentrail.session import materialize
from tokentrail.sources.metadata import FETCH_ORDER, parse_valid_fetches

# Exclusive upper bound of each holding period band in seconds; anything else is "longer".
HOLDING_PERIOD_BANDS = {
    "hour": HOUR_SECONDS,
    "day": DAY_SECONDS,
    "week": 7 * DAY_SECONDS,
    "month": 30 * DAY_SECONDS,
    "year": 365 * DAY_SECONDS,
}


def resale_ledger(trades: DataFrame) -> DataFrame:
    """Return sales after a token's first, with seller, previous price, profit and time held."""
    return resales(trades).select(
        "transaction_id",
        "token_id",
        "sold_at",
        "seller_id",
        "buyer_id",
        "price",
        "previous_price",
        "profit",
        "held_seconds",
    )


def ownership_spells(trades: DataFrame) -> DataFrame:
    """Return each token's ownership periods, merging consecutive sales to the same wallet."""
    sales = with_token_measures(
        trades, seller_id=previous("buyer_id"), remaining=position(from_end=True)
    )
    period_starts = sales.filter(~col("seller_id").eqNullSafe(col("buyer_id"))).select(
        "token_id", *SALE_ORDER, "buyer_id", "price", "remaining"
    )
    periods = with_token_measures(
        materialize(period_starts),
        spell_no=position(),
        valid_to=following("sold_at"),
        remaining_after=following("remaining"),
    )
    return periods.select(
        "token_id",
        "spell_no",
        col("buyer_id").alias("owner_id"),
        col("sold_at").alias("valid_from"),
        "valid_to",
        col("price").alias("cost"),
        (col("remaining") - zeroifnull("remaining_after")).alias("sale_count"),
    )


def token_performance(trades: DataFrame) -> DataFrame:
    """Return each token's owner count, first and last price, best profit and maximum drawdown."""
    drawdown = greatest(col("peak") - col("price"), lit(0))
    return (
        with_sellers(trades, peak=preceding_max("price"))
        .groupBy("token_id")
        .agg(
            count("*").alias("sale_count"),
            count_distinct("buyer_id").alias("owner_count"),
            min_by("price", struct(*SALE_ORDER)).alias("first_price"),
            max_by("price", struct(*SALE_ORDER)).alias("last_price"),
            F.max("profit").alias("best_profit"),
            F.max(drawdown).alias("deepest_fall"),
        )
    )


def holding_periods(trades: DataFrame) -> DataFrame:
    """Aggregate profit by resale month and holding period band."""
    held_seconds = col("held_seconds")
    band = coalesce(
        *(
            when(held_seconds < bound, name)
            for name, bound in HOLDING_PERIOD_BANDS.items()
        ),
        lit("longer")
    )
    group_keys = ["sale_month", "hold_band"]
    profits = materialize(
        ownership_transfers(trades)
        .select(truncate_to_month("sold_at"), band, "profit")
        .toDF(*group_keys, "profit")
    )
    return (
        profits.groupBy(*group_keys)
        .agg(
            count("*").alias("resale_count"),
            count_if(col("profit") > 0).alias("gain_count"),
            F.sum("profit").alias("total_profit"),
        )
        .join(exact_median(profits, group_keys, "profit", "median_profit"), group_keys)
        .withColumn("median_profit", col("median_profit").cast("double"))
    )


def trait_frequencies(traits: DataFrame) -> DataFrame:
    """Return each token's traits with the count and share of tokens that have each trait."""
    traits = materialize(traits)
    trait_keys = ["trait_type", "trait_value"]
    total_tokens = traits.agg(count_distinct("token_id")).scalar()
    frequencies = (
        traits.groupBy(*trait_keys)
        .agg(count("*").alias("token_count"))
        .withColumn("trait_share", col("token_count") / total_tokens)
    )
    return join_aggregate(traits, frequencies, trait_keys)


def metadata_history(payloads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each token's image and rarity rank.

    Each version is valid from its first fetch until the next change. Ranks drift between fetches,
    so the history shows which rank buyers saw at the time of a sale.
    """
    tracked_fields = struct("image_url", "rarity_rank").alias("shown")
    fetches = materialize(
        parse_valid_fetches(payloads).select("token_id", *FETCH_ORDER, tracked_fields)
    )
    with_previous = along(fetches, ["token_id"], FETCH_ORDER, before=previous("shown"))
    is_change = ~col("shown").eqNullSafe(col("before"))
    changes = materialize(with_previous.filter(is_change).drop("before"))
    versions = along(
        changes,
        ["token_id"],
        FETCH_ORDER,
        version_no=position(),
        valid_to=following("fetched_at"),
    )
    return versions.select(
        "token_id",
        "version_no",
        col("fetched_at").alias("valid_from"),
        "valid_to",
        "shown.*",
    )
