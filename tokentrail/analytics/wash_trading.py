"""Detect signals of wash trading: sales staged to inflate token prices or market volume."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from tokentrail.analytics.network import (
    PAIR_COLUMNS,
    find_mutual_trades,
    with_wallet_pair,
)
from tokentrail.analytics.prices import with_day_median
from tokentrail.functions.times import DAY_SECONDS, HOUR_SECONDS, seconds_between
from tokentrail.operators.joins import join_aggregate
from tokentrail.operators.ownership import ownership_transfers, with_sellers
from tokentrail.operators.sequence import along, position, previous
from tokentrail.session import materialize

ROUND_TRIP_WINDOW_SECONDS = 30 * DAY_SECONDS
INFLATED_PRICE_FACTOR = 3
# The score each signal produces on its own. Set manually, as there is no labelled data to fit.
SIGNAL_WEIGHTS = {
    "self_trade": 0.6,
    "mutual_pair": 0.5,
    "round_trip": 0.4,
    "inflated_price": 0.3,
    "quick_resale": 0.15,
}
SALE_COLUMNS = [
    "transaction_id",
    "token_id",
    "sold_at",
    "seller_id",
    "buyer_id",
    "price",
    "place",
]


def _find_round_trips(transfers: DataFrame, within_seconds: int) -> DataFrame:
    """Return transfers whose buyer sold the same token at most `within_seconds` earlier."""
    # A wallet alternates between buying and selling a token, so within a (token, wallet) partition
    # the row before a purchase is that wallet's most recent sale of the token.
    parties = transfers.withColumn("wallet_id", explode(array("seller_id", "buyer_id")))
    with_previous = along(
        parties,
        ["token_id", "wallet_id"],
        ["place"],
        given_up_id=previous("transaction_id"),
        given_up_at=previous("sold_at"),
        given_up_place=previous("place"),
    )
    elapsed_seconds = seconds_between("given_up_at", "sold_at")
    is_purchase = col("wallet_id") == col("buyer_id")
    return with_previous.filter(
        is_purchase & (elapsed_seconds <= within_seconds)
    ).select(
        "transaction_id",
        "token_id",
        "buyer_id",
        "price",
        "given_up_id",
        elapsed_seconds.alias("away_seconds"),
        (col("place") - col("given_up_place") - 1).alias("sales_between"),
    )


def round_trip_sales(
    trades: DataFrame, within_seconds: int = ROUND_TRIP_WINDOW_SECONDS
) -> DataFrame:
    """Return sales in which a wallet buys back a token at most `within_seconds` after selling."""
    transfers = ownership_transfers(trades, place=position()).select(*SALE_COLUMNS)
    return _find_round_trips(materialize(transfers), within_seconds)


def wash_trade_scores(trades: DataFrame) -> DataFrame:
    """Return every sale with five wash trading signals and a combined `score` from 0 to 1.

    - `self_trade`: the buyer already owned the token, and the row is not a duplicate of that sale.
    - `mutual_pair`: the two wallets have sold this token to each other in both directions.
    - `round_trip`: the sale is either leg of a round trip completed within 30 days.
    - `inflated_price`: the price is over three times the daily median.
    - `quick_resale`: the seller held the token for less than an hour.

    The signals are treated as independent (noisy-OR). The score ranks sales for review; it is not
    a calibrated probability.
    """
    trades_with_sellers = with_sellers(trades, place=position())
    sales = materialize(trades_with_sellers.select(*SALE_COLUMNS, "held_seconds"))
    is_transfer = col("seller_id") != col("buyer_id")
    transfers = sales.filter(is_transfer)

    mutual_trades = find_mutual_trades(transfers).withColumn("mutual_pair", lit(True))
    round_trip_legs = (
        _find_round_trips(transfers, ROUND_TRIP_WINDOW_SECONDS)
        .select(explode(array("transaction_id", "given_up_id")).alias("transaction_id"))
        .distinct()
        .withColumn("round_trip", lit(True))
    )
    score_complement = reduce(
        operator.mul,
        (
            when(col(name), 1 - weight).otherwise(1.0)
            for name, weight in SIGNAL_WEIGHTS.items()
        ),
    )
    enriched_sales = with_wallet_pair(with_day_median(sales, trades))
    return (
        join_aggregate(
            enriched_sales, mutual_trades, [*PAIR_COLUMNS, "token_id"], "left"
        )
        .join(round_trip_legs, "transaction_id", "left")
        .withColumns(
            {
                "self_trade": ~is_transfer & (col("held_seconds") > 0),
                "inflated_price": col("price")
                > INFLATED_PRICE_FACTOR * col("day_median"),
                "quick_resale": is_transfer & (col("held_seconds") < HOUR_SECONDS),
            }
        )
        .fillna(False, list(SIGNAL_WEIGHTS))
        .select(*SALE_COLUMNS, *SIGNAL_WEIGHTS, (1 - score_complement).alias("score"))
        .drop("place")
    )
