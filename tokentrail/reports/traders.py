"""Top buyers and sellers by trading volume.

Sellers are inferred over the full history before filtering by interval, because the purchase that
made a wallet the owner may long predate the interval.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from tokentrail.functions.display import short_address
from tokentrail.operators.intervals import Intervals
from tokentrail.operators.ownership import with_sellers, with_sellers_and_ties
from tokentrail.operators.ranking import top
from tokentrail.schemas import VOLUME

TOP_WALLET_COUNT = 5


def _aggregate_volumes(
    parties: DataFrame, addresses: DataFrame, intervals: Intervals
) -> DataFrame:
    """Sum volume and transaction count per interval, `side` and wallet, weighted by `weight`."""
    return (
        intervals.expand(parties)
        .groupBy("interval_code", "side", "address_id")
        .agg(
            F.sum(col("price") * col("weight")).alias("total_volume"),
            F.sum("weight").alias("transaction_count"),
        )
        .join(addresses, "address_id")
        .select("interval_code", "side", "address", "total_volume", "transaction_count")
    )


def _party_struct(side: str, weight: Column) -> Column:
    fields = {
        "side": lit(side),
        "address_id": col(f"{side}_id"),
        "weight": weight.cast("long"),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _with_weighted_sellers(trades: DataFrame, count_ties_once: bool) -> DataFrame:
    if count_ties_once:
        return with_sellers(trades).withColumn("tie_size", lit(1))
    return with_sellers_and_ties(trades)


def _explode_parties(sales: DataFrame, sides: list[str]) -> DataFrame:
    """Explode each sale into one row per side, so all `sides` are aggregated in a single pass."""
    weights = {"buyer": lit(1), "seller": col("tie_size")}
    parties = array(*(_party_struct(side, weights[side]) for side in sides))
    return sales.select("sold_at", "price", inline(parties))


def buyer_volume(
    trades: DataFrame, addresses: DataFrame, intervals: Intervals
) -> DataFrame:
    """Return purchase volume and transaction count per wallet and interval."""
    return _aggregate_volumes(
        _explode_parties(trades, ["buyer"]), addresses, intervals
    ).drop("side")


def seller_volume(
    trades: DataFrame,
    addresses: DataFrame,
    intervals: Intervals,
    count_ties_once: bool = False,
) -> DataFrame:
    """Return sales volume and transaction count per wallet and interval.

    When n sales share the same token and second, the published ranking counts each one n times.
    Set `count_ties_once` to avoid this overcounting.
    """
    sellers = _explode_parties(
        _with_weighted_sellers(trades, count_ties_once), ["seller"]
    )
    return _aggregate_volumes(sellers, addresses, intervals).drop("side")


def select_top_wallets(volumes: DataFrame, count: int = TOP_WALLET_COUNT) -> DataFrame:
    """Return top wallets by volume per interval (and `side`, if present), with a short `label`."""
    group_columns = [
        name for name in ("interval_code", "side") if name in volumes.columns
    ]
    return top(volumes, group_columns, [desc("total_volume"), "address"], count).select(
        *group_columns,
        "place",
        "address",
        short_address(col("address")).alias("label"),
        "total_volume",
        "transaction_count",
    )


def leaders_of_chain(
    chain: DataFrame,
    addresses: DataFrame,
    intervals: Intervals,
    count: int = TOP_WALLET_COUNT,
) -> DataFrame:
    """Compute `top_buyers_sellers` from the output of `with_sellers_and_ties`."""
    return select_top_wallets(
        _aggregate_volumes(
            _explode_parties(chain, ["buyer", "seller"]), addresses, intervals
        ),
        count,
    )


def top_buyers_sellers(
    trades: DataFrame,
    addresses: DataFrame,
    intervals: Intervals,
    count: int = TOP_WALLET_COUNT,
    count_ties_once: bool = False,
) -> DataFrame:
    """Return the top wallets per interval and `side` ("buyer" or "seller")."""
    return leaders_of_chain(
        _with_weighted_sellers(trades, count_ties_once), addresses, intervals, count
    )


def wallet_volumes(
    trades: DataFrame, addresses: DataFrame, intervals: Intervals
) -> DataFrame:
    """Return bought and sold volume per wallet and interval, counting each sale once per side."""
    parties = posexplode(array("buyer_id", "seller_id")).alias("side", "address_id")
    metrics = {}
    for side, name in enumerate(("bought", "sold")):
        price = when(col("side") == side, col("price"))
        metrics[f"{name}_volume"] = zeroifnull(F.sum(price)).cast(VOLUME)
        metrics[f"{name}_count"] = F.count(price)
    return (
        intervals.expand(with_sellers(trades))
        .select("interval_code", "price", parties)
        .groupBy("interval_code", "address_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(addresses, "address_id")
        .select("interval_code", "address", *metrics)
    )
