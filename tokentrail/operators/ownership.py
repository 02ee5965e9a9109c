"""Ownership chains. Sources omit the seller, so it is inferred as the token's previous buyer."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from tokentrail.functions.compact import shuffle_with_packed_hashes
from tokentrail.functions.text import empty_to_null, parse_token
from tokentrail.functions.times import parse_time, seconds_between
from tokentrail.operators.batches import Batch, stage_batch
from tokentrail.operators.cleaning import with_parsed
from tokentrail.operators.sequence import (
    WindowMeasure,
    along,
    with_previous_distinct,
    previous,
)
from tokentrail.session import fits_one_task, stage

SALE_ORDER = ["sold_at", "transaction_id"]
EVENT_ORDER = ["sold_at", "buyer"]
EVENT_FIELDS = ["token_id", *EVENT_ORDER]
EVENT_SCHEMA = "token_id bigint, sold_at timestamp, buyer string"


def with_token_measures(
    trades: DataFrame, row_count: int | None = None, **measures: WindowMeasure
) -> DataFrame:
    """Add window measures to stored sales, computed over each token's history."""
    return along(trades, ["token_id"], SALE_ORDER, row_count, **measures)


def with_sellers(
    trades: DataFrame, row_count: int | None = None, **measures: WindowMeasure
) -> DataFrame:
    """Enrich stored sales with columns derived from the token's previous sale.

    Adds `seller_id`, `previous_price`, `previous_at`, `profit` and `held_seconds`, which are null
    for a token's first sale, plus any additional `measures`.
    """
    enriched = with_token_measures(
        trades,
        row_count,
        seller_id=previous("buyer_id"),
        previous_price=previous("price"),
        previous_at=previous("sold_at"),
        **measures,
    )
    return enriched.withColumns(
        {
            "profit": col("price") - col("previous_price"),
            "held_seconds": seconds_between("previous_at", "sold_at"),
        }
    )


def resales(trades: DataFrame, **measures: WindowMeasure) -> DataFrame:
    """Apply `with_sellers` and exclude each token's first sale."""
    return with_sellers(trades, **measures).filter(col("seller_id").isNotNull())


def ownership_transfers(trades: DataFrame, **measures: WindowMeasure) -> DataFrame:
    """Return the resales whose buyer and seller are different wallets."""
    return with_sellers(trades, **measures).filter(col("seller_id") != col("buyer_id"))


def with_sellers_and_ties(trades: DataFrame) -> DataFrame:
    """Apply `with_sellers` and add `tie_size`, the sale count for the same token and second."""
    tie_keys = ["token_id", "sold_at"]
    observation = Observation()
    tie_sizes = trades.groupBy(*tie_keys).agg(count("*").alias("tie_size"))
    tie_sizes = tie_sizes.observe(
        observation, zeroifnull(F.sum("tie_size")).alias("sales")
    )
    ties = stage(tie_sizes.filter(col("tie_size") > 1))
    enriched = with_sellers(trades, observation.get["sales"])
    return enriched.join(ties, tie_keys, "left").fillna({"tie_size": 1})


def ownership_events(raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract ownership events from uncleaned rows, since free transfers also change the owner.

    A missing buyer is treated as a transfer to an unknown (null) owner. The `passthrough_cols`
    of `raw` are preserved.
    """
    parsed = with_parsed(
        raw,
        token_id=parse_token(col("token_text")),
        sold_at=parse_time(col("time_text")),
    )
    return parsed.select(
        "token_id",
        "sold_at",
        empty_to_null(col("buyer")).alias("buyer"),
        *passthrough_cols,
    ).dropna(subset=["token_id", "sold_at"])


def token_time_ranges(sales: DataFrame) -> DataFrame:
    """Return (`token_id`, `first_at`, `last_at`) for `sales`, staged so the planner knows its size.

    A small result can be broadcast to filter the full history without a shuffle.
    """
    bounds = F.min("sold_at").alias("first_at"), F.max("sold_at").alias("last_at")
    return stage(sales.groupBy("token_id").agg(*bounds))


def get_token_history(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Filter events to the tokens present in `sales`."""
    return events.join(token_time_ranges(sales), "token_id", "left_semi")


def union_with_history(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Project `sales` to the event columns and union them with `history`."""
    return sales.select(*EVENT_FIELDS).unionByName(history)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events so that a sale scraped twice is not its own predecessor."""
    return events.select(*EVENT_FIELDS).distinct()


def get_relevant_events(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Return the deduplicated events from `history` needed to infer the sellers of `sales`.

    Only the latest event before a token's first sale in `sales` matters. Earlier history is
    reduced to that row map-side, so only the time range covered by the sales is shuffled.
    """
    event = struct(*EVENT_ORDER)
    return (
        history.join(token_time_ranges(sales), "token_id")
        .filter(col("sold_at") <= col("last_at"))
        .groupBy("token_id", when(col("sold_at") >= col("first_at"), event))
        .agg(F.max(event).alias("event"))
        .select("token_id", "event.*")
    )


def ownership_chain(events: DataFrame, row_count: int) -> DataFrame:
    """Add `seller` to staged events; duplicates of an event get the same seller.

    Events within the same second are ordered by buyer.
    """
    if fits_one_task(events, row_count):
        events = events.coalesce(1)
    return with_previous_distinct(
        events, ["token_id"], EVENT_ORDER, row_count, "seller", "buyer"
    )


def attach_sellers(sales: Batch, events: DataFrame) -> DataFrame:
    """Add `seller` to each cleaned sale without duplicating rows.

    The sales are unioned into the ownership chain, so they are shuffled only once. `events` only
    needs to contain the other events for their tokens.
    """
    event_batch = stage_batch(events)
    flagged_sales = sales.rows.withColumn("_sold", lit(True))
    all_events = flagged_sales.unionByName(event_batch.rows, allowMissingColumns=True)
    chain = shuffle_with_packed_hashes(
        all_events,
        lambda packed: ownership_chain(packed, sales.size + event_batch.size),
    )
    return chain.filter("_sold").drop("_sold")
