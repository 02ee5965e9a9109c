"""Wallet-level analytics: spending, profit, holdings and retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    months_between,
    posexplode,
    sequence,
    sort_array,
    stack,
    struct,
    when,
    zeroifnull,
)

from tokentrail.functions.times import truncate_to_month
from tokentrail.operators.ownership import SALE_ORDER, with_sellers
from tokentrail.operators.ranking import first_per_key
from tokentrail.schemas import VOLUME

TOP_HOLDER_COUNT = 10


def wallet_profit(trades: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each wallet's spending, proceeds, realised profit and current holdings."""
    parties = posexplode(array("buyer_id", "seller_id")).alias("side", "wallet_id")
    is_buyer = col("side") == 0
    is_seller = col("side") == 1

    def sum_if(condition: Column, column: str) -> Column:
        return zeroifnull(F.sum(when(condition, col(column))))

    # A purchase is either resold once or still held, so holdings are purchases minus resales.
    held_cost = sum_if(is_buyer, "price") - sum_if(is_seller, "previous_price")
    totals = (
        with_sellers(trades)
        .select("price", "previous_price", "profit", parties)
        .filter(col("wallet_id").isNotNull())
        .groupBy("wallet_id")
        .agg(
            sum_if(is_buyer, "price").alias("spent"),
            sum_if(is_seller, "price").alias("proceeds"),
            sum_if(is_seller, "profit").alias("realised_profit"),
            count_if(is_seller).alias("resale_count"),
            (count_if(is_buyer) - count_if(is_seller)).alias("tokens_held"),
            held_cost.cast(VOLUME).alias("held_cost"),
        )
    )
    return totals.join(
        addresses.toDF("wallet_id", "address"), "wallet_id", "left"
    ).select("wallet_id", "address", *totals.columns[1:])


def _count_by_state(
    changes: DataFrame, key_col: str, state_col: str, count_col: str
) -> DataFrame:
    """Compute a running count of keys per state from each key's monthly state changes.

    The output also contains only changes: each (`state_col`, `sale_month`, `count_col`) row is
    valid until that state's next row. Both windows have at most one row per month per partition.
    """
    previous_state = lag(state_col).over(
        Window.partitionBy(key_col).orderBy("sale_month")
    )
    deltas = stack(lit(2), col(state_col), lit(1), col("before"), lit(-1))
    running_window = Window.partitionBy(state_col).orderBy("sale_month")
    return (
        changes.withColumn("before", previous_state)
        .select("sale_month", deltas.alias(state_col, "move"))
        .filter(col(state_col).isNotNull())
        .groupBy(state_col, "sale_month")
        .agg(F.sum("move").alias("move"))
        .select(
            state_col, "sale_month", F.sum("move").over(running_window).alias(count_col)
        )
    )


def holder_concentration(trades: DataFrame) -> DataFrame:
    """Return month-end snapshots of holder counts and ownership concentration.

    Only changes are tracked: owners per token, then holdings per owner, then owners per holding
    size. Only the final histogram, which is small, is forward-filled across all months.
    """
    month = truncate_to_month("sold_at")
    owners = trades.groupBy("token_id", month.alias("sale_month")).agg(
        max_by("buyer_id", struct(*SALE_ORDER)).alias("owner_id")
    )
    holdings = _count_by_state(owners, "token_id", "owner_id", "holding")
    histogram = _count_by_state(holdings, "owner_id", "holding", "holders")

    holding = col("holding")
    holders = col("holders")
    next_change = lead("sale_month").over(
        Window.partitionBy("holding").orderBy("sale_month")
    )
    last_month = trades.agg(truncate_to_month(F.max("sold_at"))).scalar()
    valid_through = coalesce(add_months("next_change", -1), last_month)
    larger_holders = (
        F.sum(holders).over(Window.partitionBy("sale_month").orderBy(holding.desc()))
        - holders
    )
    total_tokens = F.sum(holding * holders)
    return (
        histogram.withColumn("next_change", next_change)
        .filter((holding > 0) & (holders > 0))
        .withColumn(
            "months", sequence("sale_month", valid_through, expr("interval 1 month"))
        )
        .withColumn("sale_month", explode("months"))
        .withColumn(
            "leading",
            least(holders, greatest(TOP_HOLDER_COUNT - larger_holders, lit(0))),
        )
        .groupBy("sale_month")
        .agg(
            total_tokens.alias("token_count"),
            F.sum(holders).alias("holder_count"),
            F.sum(when(holding == 1, holders).otherwise(0)).alias("single_holders"),
            F.max(holding).alias("largest_holding"),
            (F.sum(holding * col("leading")) / total_tokens).alias("top_ten_share"),
        )
    )


def buyer_cohorts(trades: DataFrame) -> DataFrame:
    """Return monthly buyer retention by first-purchase cohort."""
    # Both windows have at most one row per month per partition.
    first_month = F.min("sale_month").over(Window.partitionBy("buyer_id"))
    cohort_size = F.max("buyer_count").over(Window.partitionBy("cohort_month"))
    months_later = months_between("sale_month", "cohort_month").cast("int")
    return (
        trades.groupBy("buyer_id", truncate_to_month("sold_at").alias("sale_month"))
        .agg(F.sum("price").alias("volume"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_later.alias("months_later"))
        .agg(
            count("*").alias("buyer_count"),
            F.sum("volume").cast(VOLUME).alias("total_volume"),
        )
        .withColumn("retention", col("buyer_count") / cohort_size)
    )


def bundle_purchases(trades: DataFrame) -> DataFrame:
    """Return purchases of multiple tokens by one buyer under one transaction hash."""
    bundle_keys = ["transaction_hash", "buyer_id"]
    purchases = trades.drop("market_id", "action_id")
    return (
        first_per_key(purchases, [*bundle_keys, "token_id"], ["transaction_id"])
        .groupBy(*bundle_keys)
        .agg(
            F.min("sold_at").alias("sold_at"),
            count("*").alias("token_count"),
            sort_array(collect_list("token_id")).alias("token_ids"),
            F.sum("price").alias("total_price"),
        )
        .filter(col("token_count") > 1)
    )
