"""Sales history per token, newest first."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tokentrail.functions.text import validate_token_id
from tokentrail.operators.batches import stage_batch
from tokentrail.operators.intervals import Intervals
from tokentrail.operators.ownership import with_token_measures
from tokentrail.operators.sequence import position
from tokentrail.session import fits_one_task, materialize

RECORD_FIELDS = ["sold_date", "price", "transaction_hash", "buyer_address"]


def filter_by_token(trades: DataFrame, token_id: int | str) -> DataFrame:
    """Return one token's sales, raising `ValueError` if the id is not in the collection."""
    return trades.filter(col("token_id") == validate_token_id(token_id))


def rank_token_sales(
    trades: DataFrame, addresses: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Rank each token's sales with a known buyer, newest first, in a `place` column."""
    row_count = trades.count() if row_count is None else row_count
    buyers = addresses.toDF("buyer_id", "buyer_address")
    matched_sales = trades.join(buyers, "buyer_id").drop(
        "buyer_id", "market_id", "action_id"
    )
    matched_sales = (
        matched_sales
        if fits_one_task(matched_sales, row_count)
        else materialize(matched_sales)
    )
    ranked_sales = with_token_measures(
        matched_sales, row_count, place=position(from_end=True)
    )
    return ranked_sales.withColumn("sold_date", col("sold_at"))


def token_history(
    trades: DataFrame, addresses: DataFrame, token_id: int | str, intervals: Intervals
) -> DataFrame:
    """Return one token's sales in each interval, with no row limit."""
    # Staging gives accurate size statistics, so a small batch can join addresses without a shuffle.
    batch = stage_batch(intervals.restrict(filter_by_token(trades, token_id)))
    # Intervals have no upper bound, so a sale has the same rank in every interval containing it.
    records = rank_token_sales(batch.rows, addresses, batch.size)
    return intervals.expand(records).select("interval_code", "place", *RECORD_FIELDS)
