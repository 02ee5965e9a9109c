"""Streaming jobs that detect buying sprees and large price changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lower,
    max_by,
    struct,
    unix_seconds,
    when,
)

from tokentrail.functions.times import seconds_between
from tokentrail.operators.cleaning import SERVING, clean
from tokentrail.operators.ownership import EVENT_FIELDS, EVENT_SCHEMA, SALE_ORDER
from tokentrail.session import materialize, stage
from tokentrail.sources.tables import Table
from tokentrail.streaming.feed import (
    MAX_LATENESS_SECONDS,
    OUT_OF_ORDER,
    Feed,
    deduplicate_across_batches,
    route_late_sales,
)

SPREE_GAP_SECONDS = 1800
MIN_SPREE_PURCHASES = 3
SESSION_SCHEMA = (
    "buyer string, first_at timestamp, last_at timestamp, purchase_count bigint"
)
PRICE_ALERT_RATIO = 2


def merge_purchase_sessions(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Merge new purchases into each buyer's sessions, splitting on gaps over `SPREE_GAP_SECONDS`."""
    # Purchases in the same gap-sized time bucket always share a session. Pre-aggregating them limits
    # the window's input to 48 buckets per buyer per day, regardless of the number of purchases.
    time_buckets = (
        purchases.groupBy("buyer", floor(unix_seconds("sold_at") / SPREE_GAP_SECONDS))
        .agg(
            F.min("sold_at").alias("first_at"),
            F.max("sold_at").alias("last_at"),
            count("*").alias("purchase_count"),
        )
        .select(*sessions.columns)
    )
    buyer_window = Window.partitionBy("buyer").orderBy("first_at")
    previous_end = F.max("last_at").over(
        buyer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.unionByName(time_buckets)
        .withColumn(
            "opens", seconds_between(previous_end, "first_at") > SPREE_GAP_SECONDS
        )
        .withColumn("run", count_if("opens").over(buyer_window))
        .groupBy("buyer", "run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("purchase_count").alias("purchase_count"),
        )
        .drop("run")
    )


def buying_sprees(feed: Feed, output_dir: str) -> DataFrame:
    """Maintain a table of buying sprees per wallet, including sessions that are still open.

    A session window would not emit a spree until the watermark passed it, a week later. Instead,
    sessions that a late purchase could still update stay in the table's open part, which each
    micro-batch rewrites; finalized sprees move to immutable parts.
    """
    spark = feed.landing.spark
    session_table = Table(spark, f"{output_dir}/sprees", SESSION_SCHEMA).recovered()
    dedup_state = Table(spark, f"{output_dir}/purchases", EVENT_SCHEMA)
    is_spree = col("purchase_count") >= MIN_SPREE_PURCHASES

    def process_batch(raw: DataFrame, batch_label: str) -> None:
        finalized_part = f"settled-{batch_label}"
        if session_table.has_part(finalized_part):
            return
        sales = route_late_sales(raw, f"{output_dir}/untimely_purchases", batch_label)
        purchases = sales.withColumn("buyer", lower("buyer")).select(*EVENT_FIELDS)
        sessions = materialize(
            merge_purchase_sessions(
                session_table.read_part("open"),
                deduplicate_across_batches(purchases, dedup_state, batch_label),
            )
        )
        idle_seconds = seconds_between(
            "last_at", sessions.agg(F.max("last_at")).scalar()
        )
        is_finalized = idle_seconds > MAX_LATENESS_SECONDS + SPREE_GAP_SECONDS
        session_table.write_parts(
            {
                "open": sessions.filter(~is_finalized),
                finalized_part: sessions.filter(is_finalized & is_spree),
            }
        )

    feed.run(
        **feed.in_name_order("sprees", process_batch, f"{output_dir}/{OUT_OF_ORDER}")
    )
    return session_table.read().filter(is_spree)


def price_alerts(
    feed: Feed, output_dir: str, trades: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Append an alert when a sale is at least double or at most half its token's last stored price.

    `tokens` supplies each token's image and rarity.
    """
    latest_prices = stage(
        trades.filter(col("price") > 0)
        .groupBy("token_id")
        .agg(max_by("price", struct(*SALE_ORDER)).alias("stored_price"))
        .join(tokens.select("token_id", "image_url", "rarity_rank"), "token_id", "left")
    )
    price = col("price")
    stored_price = col("stored_price")
    direction = when(price >= stored_price * PRICE_ALERT_RATIO, "up").when(
        price * PRICE_ALERT_RATIO <= stored_price, "down"
    )
    alerts = (
        clean(feed.rows(), SERVING)
        .join(latest_prices, "token_id")
        .select(
            "file_name",
            "transaction_hash",
            "token_id",
            "sold_at",
            "price",
            "stored_price",
            direction.alias("direction"),
            "image_url",
            "rarity_rank",
        )
        .filter(col("direction").isNotNull())
    )
    path = f"{output_dir}/price_alerts"
    feed.run(price_alerts=alerts.writeStream.option("path", path))
    return alerts.sparkSession.read.schema(alerts.schema).parquet(path)
