"""Streaming jobs that track token ownership.

Ownership state is stored in a table rather than in Spark's per-key state to avoid skew. A stateful
function would process all new sales for a hot token in one task; a table lets them be distributed
across tasks like any other batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tokentrail.operators.batches import stage_batch
from tokentrail.operators.cleaning import WAREHOUSE, clean
from tokentrail.operators.ownership import (
    EVENT_FIELDS,
    EVENT_ORDER,
    EVENT_SCHEMA,
    ownership_events,
)
from tokentrail.operators.sequence import along, preceding_max
from tokentrail.sources.change_log import ChangeLog
from tokentrail.sources.tables import Table
from tokentrail.streaming.feed import OUT_OF_ORDER, Feed

OWNER_SCHEMA = "token_id bigint, owner string, sold_at timestamp"
SELLER_SCHEMA = f"file_name string, {EVENT_SCHEMA}, seller string, is_late boolean"


def get_owner_table(spark: SparkSession, output_dir: str) -> ChangeLog:
    """Return the owner table maintained by `current_owners`."""
    path = f"{output_dir}/owners"
    return ChangeLog(spark, path, OWNER_SCHEMA, ["token_id"], ["sold_at", "owner"])


def current_owners(feed: Feed, output_dir: str) -> DataFrame:
    """Upsert each token's current owner; a late-arriving row never overwrites a newer one."""
    owners = get_owner_table(feed.landing.spark, output_dir)
    events = ownership_events(feed.rows()).dropna().withColumnRenamed("buyer", "owner")
    feed.run(
        owners=events.writeStream.foreachBatch(lambda batch, _: owners.merge(batch))
    )
    return owners.read()


def derive_sellers_from_state(events: DataFrame, owner_state: DataFrame) -> DataFrame:
    """Derive sellers by comparing each file's distinct events with the token's latest known event.

    Events are compared by `EVENT_ORDER`. A newer event takes the known event's buyer as `seller`,
    an equal one is dropped as a duplicate, and an older one is flagged `is_late`.
    """
    # Give state rows an empty file name so that they sort before all incoming events.
    state_events = owner_state.withColumn("file_name", lit(""))
    staged = stage_batch(
        events.unionByName(state_events).withColumn("event", struct(*EVENT_ORDER))
    )
    order_by = ["file_name", *EVENT_ORDER]
    event = col("event")
    latest_known = col("known")
    return (
        along(
            staged.rows,
            ["token_id"],
            order_by,
            staged.size,
            known=preceding_max("event"),
        )
        .filter((col("file_name") != "") & ~event.eqNullSafe(latest_known))
        .select(
            *events.columns,
            when(event > latest_known, latest_known.buyer).alias("seller"),
            (latest_known.isNotNull() & (event < latest_known)).alias("is_late"),
        )
    )


def previous_owners(feed: Feed, output_dir: str) -> DataFrame:
    """Append each incoming sale with its seller to a table, without rescanning history."""
    spark = feed.landing.spark
    owner_state = ChangeLog(
        spark, f"{output_dir}/last_buyers", EVENT_SCHEMA, ["token_id"], EVENT_ORDER
    )
    sellers = Table(spark, f"{output_dir}/sellers", SELLER_SCHEMA)

    def process_batch(raw: DataFrame, batch_label: str) -> None:
        sales = clean(raw, WAREHOUSE)
        events = stage_batch(sales.select("file_name", *EVENT_FIELDS).distinct()).rows
        # Append before merging so that replays are idempotent: each label is appended only once,
        # and the merge keeps the maximum event per token.
        sellers.append(
            derive_sellers_from_state(events, owner_state.read(events)), batch_label
        )
        owner_state.merge(events.drop("file_name"))

    feed.run(
        **feed.in_name_order("sellers", process_batch, f"{output_dir}/{OUT_OF_ORDER}")
    )
    return sellers.read()
