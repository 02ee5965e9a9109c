"""Streaming aggregations with idempotent sinks: a replayed micro-batch is not counted twice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_trunc, desc, lit, lower, window

from tokentrail.functions.times import truncate_to_month
from tokentrail.operators.batches import stage_batch
from tokentrail.operators.cleaning import SERVING, clean
from tokentrail.operators.ranking import last_per_key, top
from tokentrail.reports.traders import TOP_WALLET_COUNT
from tokentrail.schemas import SALE_FIELDS, VOLUME
from tokentrail.sources.change_log import ChangeLog
from tokentrail.sources.tables import Table, filter_to_batch_range
from tokentrail.streaming.feed import (
    Feed,
    deduplicate_across_batches,
    build_update_sink,
    route_late_sales,
)

HOURLY_SCHEMA = (
    "hour_start timestamp, market_name string, sale_count bigint, total_volume double, "
    "highest_price double, changed_by string, sale_month date"
)
WALLET_SCHEMA = f"address string, total_volume {VOLUME}, transaction_count bigint"


def upsert_hourly_totals(table: Table, sales: DataFrame, batch_label: str) -> None:
    """Upsert sales into the hourly totals unless their partitions already have this batch label."""
    increments = sales.select(
        date_trunc("hour", "sold_at").alias("hour_start"),
        "market_name",
        lit(1).alias("sale_count"),
        col("price").alias("total_volume"),
        col("price").alias("highest_price"),
        truncate_to_month("sold_at").alias("sale_month"),
    )
    existing_totals = filter_to_batch_range(table.read(), increments, "sale_month")
    if existing_totals.filter(col("changed_by") == batch_label).isEmpty():
        table.replace(
            increments.unionByName(existing_totals.drop("changed_by"))
            .groupBy("sale_month", "hour_start", "market_name")
            .agg(
                *(F.sum(name).alias(name) for name in ("sale_count", "total_volume")),
                F.max("highest_price").alias("highest_price"),
                lit(batch_label).alias("changed_by"),
            )
        )


def hourly_markets(feed: Feed, output_dir: str) -> DataFrame:
    """Maintain hourly totals of deduplicated sales per market, routing late sales to a side table.

    No watermark is used, so a batch that arrives out of order is still counted in full.
    """
    spark = feed.landing.spark
    table = Table(
        spark, f"{output_dir}/hourly_markets", HOURLY_SCHEMA, "sale_month"
    ).recovered()

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        sales = route_late_sales(
            batch_df, f"{output_dir}/untimely", batch_label
        ).select(*SALE_FIELDS)
        counted_sales = Table(spark, f"{output_dir}/counted_sales", sales.schema)
        upsert_hourly_totals(
            table,
            deduplicate_across_batches(sales, counted_sales, batch_label),
            batch_label,
        )

    feed.run(**feed.in_name_order("hourly_markets", process_batch))
    return table.read().drop("changed_by", "sale_month")


def trailing_week(feed: Feed, output_dir: str) -> DataFrame:
    """Aggregate sales over seven-day sliding windows starting each midnight, including late sales."""
    average_price = col("total_volume").cast("double") / col("transaction_count")
    # Without a watermark the state grows by one window a day.
    totals = (
        clean(feed.rows(), SERVING)
        .groupBy(window("sold_at", "7 days", "1 day"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("price").alias("total_volume"),
            F.max("price").alias("highest_price"),
        )
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "transaction_count",
            "total_volume",
            average_price.alias("average_price"),
            "highest_price",
        )
    )
    table = Table(
        totals.sparkSession, f"{output_dir}/trailing_week", totals.schema
    ).recovered()
    feed.run(
        trailing_week=build_update_sink(
            totals, lambda batch_df: table.upsert(batch_df, ["window_start"])
        )
    )
    return table.read()


def top_buyers(
    feed: Feed,
    output_dir: str,
    trades: DataFrame,
    addresses: DataFrame,
    count: int = TOP_WALLET_COUNT,
) -> DataFrame:
    """Maintain the top buyers by volume from a first-run snapshot of trades plus streamed purchases.

    Each micro-batch re-ranks only the current top buyers and the wallets it updated. All wallets
    are re-ranked only if negative prices have lowered a top buyer's total.
    """
    spark = feed.landing.spark
    baseline_table = Table(spark, f"{output_dir}/opening_totals", WALLET_SCHEMA)
    key_and_order_cols = ["address"], ["transaction_count"]
    change_log = ChangeLog(
        spark, f"{output_dir}/wallet_totals", WALLET_SCHEMA, *key_and_order_cols
    )
    table = Table(
        spark, f"{output_dir}/top_buyers", f"place int, {WALLET_SCHEMA}"
    ).recovered()

    def sum_by_address(wallets: DataFrame) -> DataFrame:
        return wallets.groupBy(lower("address").alias("address")).agg(
            F.sum("total_volume").cast(VOLUME).alias("total_volume"),
            F.sum("transaction_count").alias("transaction_count"),
        )

    def write_top_buyers(previous_totals: DataFrame, updated_totals: DataFrame) -> None:
        wallets = last_per_key(
            previous_totals.unionByName(updated_totals), *key_and_order_cols
        )
        table.replace(top(wallets, [], [desc("total_volume"), "address"], count))

    def process_batch(batch_df: DataFrame) -> None:
        baseline_totals = baseline_table.read().join(batch_df, "address", "left_semi")
        totals = stage_batch(sum_by_address(batch_df.unionByName(baseline_totals))).rows
        change_log.merge(totals)
        top_wallets = table.read().drop("place")
        decreased_totals = top_wallets.join(totals, "address").filter(
            totals.total_volume < top_wallets.total_volume
        )
        if decreased_totals.isEmpty():
            write_top_buyers(top_wallets, totals)
        else:
            write_top_buyers(baseline_table.read(), change_log.read())

    agg_exprs = [
        F.sum("price").alias("total_volume"),
        F.count("*").alias("transaction_count"),
    ]
    if table.is_unwritten():
        buyer_totals = trades.groupBy(col("buyer_id").alias("address_id")).agg(
            *agg_exprs
        )
        baseline_table.append(
            sum_by_address(buyer_totals.join(addresses, "address_id")), "stored"
        )
        write_top_buyers(baseline_table.read(), change_log.read())
    streaming_totals = (
        clean(feed.rows(), SERVING)
        .groupBy(lower("buyer").alias("address"))
        .agg(*agg_exprs)
    )
    feed.run(top_buyers=build_update_sink(streaming_totals, process_batch))
    return table.read()
