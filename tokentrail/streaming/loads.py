"""Streaming serving and warehouse loads that process every file exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tokentrail.plans.history import indexed_history
from tokentrail.plans.serving import backfill_serving
from tokentrail.plans.warehouse import append_facts, infer_sellers
from tokentrail.sources.tables import Store
from tokentrail.streaming.feed import Feed


def _build_serving_sink(
    feed: Feed, output_dir: str, store: Store
) -> dict[str, DataStreamWriter]:
    return feed.in_name_order(
        "serving", lambda raw, _: backfill_serving(raw, store, output_dir)
    )


def _build_warehouse_sink(
    feed: Feed, output_dir: str, star: Store
) -> dict[str, DataStreamWriter]:
    def process_batch(raw: DataFrame, _batch_label: str) -> None:
        history = indexed_history(feed.landing, output_dir)
        append_facts(infer_sellers(raw, history), star, output_dir)

    return feed.in_name_order("warehouse", process_batch)


def load_serving(feed: Feed, output_dir: str, store: Store) -> None:
    """Merge each incoming batch into the serving store, including late-arriving sales."""
    feed.run(**_build_serving_sink(feed, output_dir, store))


def load_warehouse(feed: Feed, output_dir: str, star: Store) -> None:
    """Append each incoming batch's facts, using all landing files as ownership history."""
    feed.run(**_build_warehouse_sink(feed, output_dir, star))


def load_both(feed: Feed, output_dir: str, store: Store, star: Store) -> None:
    """Run the serving and warehouse loads concurrently, each with its own checkpoint."""
    feed.run(
        **_build_serving_sink(feed, output_dir, store),
        **_build_warehouse_sink(feed, output_dir, star)
    )
