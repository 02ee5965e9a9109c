"""Maintain the tables derived from the serving store and the metadata responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, to_date

from tokentrail.functions.times import truncate_to_month
from tokentrail.operators.dimensions import TableReader
from tokentrail.plans.serving import flat_trades
from tokentrail.schemas import VOLUME
from tokentrail.sources.metadata import FETCH_ORDER, TOKEN_COLUMNS, parse_valid_fetches
from tokentrail.sources.tables import Table


def merge_daily_totals(read_table: TableReader, path: str) -> DataFrame:
    """Incrementally update the totals per day and market at `path`, and return them.

    Loads assign increasing ids, so the table tracks the highest id counted as a high-water mark
    and adds only the sales above it, regardless of sale date. The merge is idempotent.
    """
    sales = read_table("serving_trades").join(
        read_table("serving_markets"), "market_id", "left"
    )
    increments = sales.select(
        to_date("sold_at").alias("sale_day"),
        "market_name",
        lit(1).cast("bigint").alias("sale_count"),
        col("price").cast(VOLUME).alias("total_volume"),
        col("price").alias("highest_price"),
        col("transaction_id").alias("counted_through"),
    )
    table = Table(sales.sparkSession, path, increments.schema).recovered()
    high_water_mark = table.read().agg(F.max("counted_through")).first()[0]
    if high_water_mark is not None:
        increments = increments.filter(col("counted_through") > high_water_mark)
    table.replace(
        increments.unionByName(table.read())
        .groupBy("sale_day", "market_name")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.sum("total_volume").cast(VOLUME).alias("total_volume"),
            F.max("highest_price").alias("highest_price"),
            F.max("counted_through").alias("counted_through"),
        )
    )
    return table.read().filter(col("market_name").isNotNull()).drop("counted_through")


def export_flat_trades(
    read_table: TableReader, path: str, month: date | None = None
) -> DataFrame:
    """Write the denormalized sales partitioned by month, and return the written table.

    If `month` is given, only that date's month is exported and overwritten, even if it is empty.
    """
    trades = flat_trades(read_table).withColumn(
        "sale_month", truncate_to_month("sold_at")
    )
    months = [] if month is None else [month.replace(day=1)]
    for start in map(lit, months):
        trades = trades.filter(
            (col("sold_at") >= start) & (col("sold_at") < add_months(start, 1))
        )
    table = Table(trades.sparkSession, path, trades.schema, partition_by="sale_month")
    table.replace(trades, months)
    return table.read()


def upsert_token_metadata(payloads: DataFrame, path: str) -> DataFrame:
    """Upsert each token's latest image and rarity from fetched responses, and return the table.

    The latest successful fetch is kept, so the upsert is idempotent and order-independent.
    """
    fetches = parse_valid_fetches(payloads).select(*TOKEN_COLUMNS)
    table = Table(payloads.sparkSession, path, fetches.schema)
    table.keep_latest(fetches, ["token_id"], FETCH_ORDER)
    return table.read()
