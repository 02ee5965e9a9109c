"""Aggregates and extracts for BI dashboards, built from the warehouse star schema."""

from functools import partial
from itertools import compress, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
    posexplode,
    row_number,
    to_date,
    when,
    zeroifnull,
)

from tokentrail.functions.times import truncate_to_month
from tokentrail.operators.dimensions import (
    STAR_ACTIONS,
    STAR_MARKETS,
    STAR_TIMES,
    TableReader,
    decode,
)
from tokentrail.operators.joins import union_all
from tokentrail.session import PARQUET_CODEC, run_concurrently, stage
from tokentrail.sources.folders import Folder

CUBE_DIMENSIONS = ("sale_month", "market_name", "action_name")


def _read_enriched_facts(read: TableReader) -> DataFrame:
    """Join facts to the time, market and action dimensions. Wallets remain ids, one per address."""
    # Join the small dimensions last to keep their names out of the shuffle on the time key.
    facts = decode(
        read("transactions_fact"), (STAR_TIMES, STAR_MARKETS, STAR_ACTIONS), read
    )
    return facts.select(
        to_date("sold_at").alias("sale_day"),
        truncate_to_month("sold_at").alias("sale_month"),
        "market_name",
        "action_name",
        "buyer_id",
        "seller_id",
        "token_id",
        "price",
    )


def _fact_aggregates() -> list[Column]:
    return [count("*").alias("fact_count"), F.sum("price").alias("total_volume")]


def star_totals(read: TableReader) -> DataFrame:
    """Aggregate facts by month, market and action with all subtotals; null means "all".

    A cube with three distinct counts would expand each fact into 32 rows. Instead, each buyer,
    seller and token is pre-aggregated to one row per month, market and action. Only its first row
    in each subtotal is counted, which makes the distinct counts additive, so the cube only sums.
    """
    roles = ["buyer", "seller", "token"]
    role_ids = posexplode(array(*(f"{role}_id" for role in roles))).alias("role", "id")
    # Grouping sets are generated in `grouping_id` order.
    grouping_sets = (
        compress(CUBE_DIMENSIONS, mask)
        for mask in product((True, False), repeat=len(CUBE_DIMENSIONS))
    )
    windows = (
        Window.partitionBy("role", "id", *cols).orderBy(*CUBE_DIMENSIONS)
        for cols in grouping_sets
    )
    first_row_flags = {
        f"first_{i}": row_number().over(window) == 1 for i, window in enumerate(windows)
    }
    sums = [F.sum(name).alias(name) for name in ("fact_count", "total_volume")]

    def sum_for_role(role: str, col_name: str) -> Column:
        return F.sum(when(col("role") == roles.index(role), col(col_name)))

    def count_distinct_ids(role: str) -> Column:
        counts = array(*(sum_for_role(role, name) for name in first_row_flags))
        return zeroifnull(get(counts, grouping_id().cast("int"))).alias(f"{role}_count")

    # Every fact has exactly one buyer, so summing the buyer rows gives the totals.
    fact_count = sum_for_role("buyer", "fact_count")
    volume = sum_for_role("buyer", "total_volume")
    return (
        _read_enriched_facts(read)
        .select(*CUBE_DIMENSIONS, "price", role_ids)
        .filter(col("id").isNotNull())
        .groupBy(*CUBE_DIMENSIONS, "role", "id")
        .agg(*_fact_aggregates())
        .repartition("role", "id")
        .withColumns(first_row_flags)
        .groupBy(*CUBE_DIMENSIONS, "role")
        .agg(*sums, *(count_if(name).alias(name) for name in first_row_flags))
        .cube(*CUBE_DIMENSIONS)
        .agg(
            fact_count.alias("fact_count"),
            volume.alias("total_volume"),
            (volume / fact_count).alias("average_price"),
            *map(count_distinct_ids, roles),
        )
    )


def refresh_extracts(read: TableReader, folder: str) -> DataFrame:
    """Replace the three Parquet extracts in `folder` together, and return their manifest.

    Each extract covers every fact exactly once, so the manifest's `fact_count` and `total_volume`
    match across its rows.
    """
    facts = stage(_read_enriched_facts(read).drop("seller_id"))
    price_range = [
        F.min("price").alias("floor_price"),
        F.max("price").alias("highest_price"),
    ]
    buyer_count = count_distinct("buyer_id").alias("buyer_count")
    extracts = {
        "market_days": facts.groupBy("sale_day", "market_name", "action_name").agg(
            *_fact_aggregates(), *price_range, buyer_count
        ),
        "token_months": facts.groupBy("sale_month", "token_id").agg(
            *_fact_aggregates(), *price_range
        ),
        "buyer_months": facts.groupBy("sale_month", "buyer_id")
        .agg(*_fact_aggregates())
        .join(read("addresses_dim").toDF("buyer_id", "buyer"), "buyer_id")
        .drop("buyer_id"),
    }
    spark = facts.sparkSession
    with Folder(spark, folder).publishing() as staging_dir:
        write_tasks = (
            partial(
                df.write.parquet, f"{staging_dir}/{name}", compression=PARQUET_CODEC
            )
            for name, df in extracts.items()
        )
        run_concurrently(spark, write_tasks)
    return union_all(
        spark.read.schema(df.schema)
        .parquet(f"{folder}/{name}")
        .agg(
            lit(name).alias("extract"),
            count("*").alias("row_count"),
            zeroifnull(F.sum("fact_count")).alias("fact_count"),
            zeroifnull(F.sum("total_volume")).alias("total_volume"),
        )
        for name, df in extracts.items()
    )
