"""Entry points that run the streaming jobs against a directory of tables.

Each writes the raw rows as CSV batches to a new work folder and streams them from there. The job
stops after the older half of the batches and resumes from its checkpoint to simulate scheduled runs.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tokentrail.plans.sandbox import (
    diff_tables,
    land_history,
    capture_appended_sales,
    create_working_copy,
)
from tokentrail.plans.warehouse import FACT_VALUES, read_decoded_facts
from tokentrail.schemas import DIMENSION_TABLES, SERVING_TABLES, STAR_TABLES
from tokentrail.session import materialize, work_folder
from tokentrail.sources.metadata import current_metadata, read_payloads
from tokentrail.sources.tables import ParquetStore, read_table, read_tables
from tokentrail.streaming import loads, owners, signals, totals
from tokentrail.streaming.feed import Feed


def _run_streaming_job[T](
    spark: SparkSession, data_dir: str, job: Callable[..., T], *inputs: object
) -> T:
    output_dir = work_folder(spark, "stream")
    feed = Feed(land_history(spark, data_dir, output_dir), f"{output_dir}/checkpoints")
    if batches := feed.landing.batches():
        job(
            replace(feed, through=batches[(len(batches) - 1) // 2]), output_dir, *inputs
        )
    return job(feed, output_dir, *inputs)


def stream_load_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landing file into the serving store exactly once and return the appended sales."""

    def load(store: ParquetStore) -> None:
        _run_streaming_job(spark, data_dir, loads.load_serving, store)

    return capture_appended_sales(spark, data_dir, load)


def stream_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing files into the warehouse and return the decoded facts."""
    star = create_working_copy(spark, data_dir, DIMENSION_TABLES)
    _run_streaming_job(spark, data_dir, loads.load_warehouse, star)
    return read_decoded_facts(star.read).select(*FACT_VALUES)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both loads from one landing folder instead of scheduling them; summarize the tables."""
    store = create_working_copy(spark, data_dir, SERVING_TABLES + DIMENSION_TABLES)
    _run_streaming_job(spark, data_dir, loads.load_both, store, store)
    return diff_tables(store, SERVING_TABLES + STAR_TABLES, data_dir)


def stream_previous_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming sale with its seller, derived from the token's last known owner."""
    return _run_streaming_job(spark, data_dir, owners.previous_owners)


def stream_current_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's current owner."""
    return _run_streaming_job(spark, data_dir, owners.current_owners)


def stream_hourly_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume per marketplace, excluding duplicates and sales over a week late."""
    return _run_streaming_job(spark, data_dir, totals.hourly_markets)


def stream_trailing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rolling seven-day summary for each day, including late-arriving sales."""
    return _run_streaming_job(spark, data_dir, totals.trailing_week)


def stream_top_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top five buyers across stored and incoming sales."""
    serving_tables = read_tables(spark, data_dir, "serving_trades", "serving_addresses")
    return _run_streaming_job(spark, data_dir, totals.top_buyers, *serving_tables)


def stream_buying_sprees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-wallet sessions of three or more purchases, with gaps of at most 30 minutes."""
    return _run_streaming_job(spark, data_dir, signals.buying_sprees)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming sales priced far from their token's last stored price, with image and rarity."""
    trades = read_table(spark, data_dir, "serving_trades")
    tokens = materialize(current_metadata(read_payloads(spark, data_dir)))
    return _run_streaming_job(spark, data_dir, signals.price_alerts, trades, tokens)
