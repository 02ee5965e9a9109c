"""Data quality checks on stored data: store reconciliation and stale token metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    isnotnull,
    isnull,
    lower,
    to_date,
    when,
)

from tokentrail.functions.compact import pack_hex
from tokentrail.operators.dimensions import TableReader
from tokentrail.plans.serving import flat_trades
from tokentrail.plans.warehouse import read_decoded_facts
from tokentrail.sources.metadata import parse_valid_fetches

# Serving prices are rounded to cents and warehouse prices are not, so ignore smaller differences.
PRICE_TOLERANCE = 0.006


def reconcile_stores(
    read_serving: TableReader, read_warehouse: TableReader
) -> DataFrame:
    """Return daily counts of sales in both stores, sales in only one, and price mismatches.

    Sales are matched on transaction hash, token, timestamp and lowercased buyer. Duplicates within
    a store are resolved by keeping the lowest price.
    """
    hex_cols = {"transaction_hash": F.col("transaction_hash"), "buyer": lower("buyer")}
    key_cols = [
        "token_id",
        "sold_at",
        *(pack_hex(col).alias(name) for name, col in hex_cols.items()),
    ]
    serving_sales = flat_trades(read_serving).select(
        *key_cols, F.col("price").cast("double").alias("served")
    )
    facts = read_decoded_facts(read_warehouse, sellers=False)
    warehouse_sales = facts.select(*key_cols, F.col("price").alias("warehoused"))
    price_diff = F.abs(F.col("served") - F.col("warehoused"))
    # Unlike a full join, a union followed by an aggregation deduplicates before the shuffle.
    return (
        serving_sales.unionByName(warehouse_sales, allowMissingColumns=True)
        .groupBy("transaction_hash", "token_id", "sold_at", "buyer")
        .agg(F.min("served").alias("served"), F.min("warehoused").alias("warehoused"))
        .groupBy(to_date("sold_at").alias("sale_day"))
        .agg(
            count(price_diff).alias("in_both"),
            count_if(isnull("warehoused")).alias("serving_only"),
            count_if(isnull("served")).alias("warehouse_only"),
            count_if(price_diff > PRICE_TOLERANCE).alias("price_differs"),
        )
    )


def stale_metadata(trades: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return sold tokens whose metadata is missing or stale, with a `reason` column.

    The reason is "never_requested", "never_found" if every fetch failed, or "sold_since" if the
    token was sold after its latest successful fetch, leaving an outdated rarity on its page.
    """
    token_sales = trades.groupBy("token_id").agg(
        count("*").alias("sale_count"), F.max("sold_at").alias("last_sold_at")
    )
    latest_attempts = payloads.groupBy(F.col("requested_token").alias("token_id")).agg(
        F.max("fetched_at").alias("last_tried_at")
    )
    valid_fetches = parse_valid_fetches(payloads).groupBy("token_id")
    reason = (
        when(isnull("last_tried_at"), "never_requested")
        .when(isnull("last_found_at"), "never_found")
        .when(F.col("last_found_at") < F.col("last_sold_at"), "sold_since")
    )
    return (
        token_sales.join(latest_attempts, "token_id", "left")
        .join(
            valid_fetches.agg(F.max("fetched_at").alias("last_found_at")),
            "token_id",
            "left",
        )
        .withColumn("reason", reason)
        .filter(isnotnull("reason"))
    )
