"""Check that streaming jobs match batch results regardless of file batching or job failures."""

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from pathlib import Path
from queue import Queue
from threading import current_thread, main_thread

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.builders import at, make_batch_name, make_df, raw_row
from tests.comparing import assert_matches_sql, collect_rows
from tokentrail.plans import sql as plans_sql
from tokentrail.plans.sandbox import capture_appended_sales, create_working_copy
from tokentrail.plans.warehouse import FACT_VALUES, read_decoded_facts
from tokentrail.schemas import DIMENSION_TABLES
from tokentrail.sources.metadata import current_metadata
from tokentrail.sources.raw_csv import LandingFolder
from tokentrail.sources.tables import read_table, read_tables
from tokentrail.streaming import loads, owners, signals, sql, totals
from tokentrail.streaming.feed import Feed


@dataclass
class ReplayHarness:
    """Run a job until the injected failure, then restart it to replay the second micro-batch."""

    feed: Feed
    folder: Path

    def __call__(self, job, *inputs):
        with pytest.raises(StreamingQueryException, match="died before the commit"):
            job(self.feed, str(self.folder), *inputs)
        return job(self.feed, str(self.folder), *inputs)


@pytest.fixture(scope="module")
def landing(spark, awkward_dir, tmp_path_factory):
    """Land the edge-case raw rows as multi-file batches with modification times out of name order."""
    folder = LandingFolder(spark, tmp_path_factory.mktemp("landing"), rows_per_file=120)
    folder.land(read_table(spark, awkward_dir, "raw_trades"))
    for mtime, name in zip([3, 5, 2, 1, 8, 4, 6, 7], folder.batches(), strict=True):
        for file in Path(folder.folder.path).glob(name.replace(".", "*.")):
            os.utime(file, (mtime, mtime))
    return folder


@pytest.fixture
def trial(landing, tmp_path, monkeypatch):
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batch_ids = []

    def patched_foreach_batch(writer, handler):
        def process_and_fail_once(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise OSError("died before the commit")

        is_test_thread = current_thread() is main_thread()
        return original_foreach_batch(
            writer, process_and_fail_once if is_test_thread else handler
        )

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
    return ReplayHarness(
        Feed(landing, f"{tmp_path}/checkpoints", files_per_batch=3), tmp_path
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (owners.previous_owners, sql.STREAM_PREVIOUS_OWNER),
        (owners.current_owners, sql.STREAM_CURRENT_OWNERS),
        (totals.hourly_markets, sql.STREAM_HOURLY_MARKETS),
        (totals.trailing_week, sql.STREAM_TRAILING_WEEK),
        (signals.buying_sprees, sql.STREAM_BUYING_SPREES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_raw_streams_match_batch_sql(trial, awkward_dir, job, statement):
    assert_matches_sql(trial(job), statement, awkward_dir)


def test_top_buyers(spark, trial, awkward_dir):
    serving_tables = read_tables(
        spark, awkward_dir, "serving_trades", "serving_addresses"
    )
    assert_matches_sql(
        trial(totals.top_buyers, *serving_tables), sql.STREAM_TOP_BUYERS, awkward_dir
    )


def test_price_alerts(spark, trial, awkward_dir):
    trades, payloads = read_tables(
        spark, awkward_dir, "serving_trades", "token_payloads"
    )
    inputs = str(trial.folder), trades, current_metadata(payloads)
    signals.price_alerts(
        replace(trial.feed, through=trial.feed.landing.batches()[0]), *inputs
    )
    alerts = signals.price_alerts(trial.feed, *inputs)
    assert_matches_sql(alerts, sql.STREAM_PRICE_ALERTS, awkward_dir)


def test_serving_stream_matches_backfill(spark, trial, awkward_dir):
    sales = capture_appended_sales(
        spark, awkward_dir, lambda store: trial(loads.load_serving, store)
    )
    statement = f"SELECT * EXCLUDE (transaction_id) FROM ({plans_sql.BACKFILL_SERVING})"
    assert_matches_sql(sales.drop("transaction_id"), statement, awkward_dir)
    assert sales.select("transaction_id").distinct().count() == sales.count()


def test_warehouse_stream_matches_rebuild(spark, trial, awkward_dir):
    star = create_working_copy(spark, awkward_dir, DIMENSION_TABLES)
    trial(loads.load_warehouse, star)
    facts = read_decoded_facts(star.read).select(*FACT_VALUES)
    assert_matches_sql(facts, plans_sql.REBUILD_WAREHOUSE, awkward_dir)


def test_late_purchase_merges_two_sessions_into_a_spree(spark, tmp_path):
    source = Feed(LandingFolder(spark, tmp_path / "raw"), f"{tmp_path}/checkpoints")

    def ingest_and_get_sprees(*rows) -> list[tuple]:
        source.landing.land(make_df(spark, rows, "raw_trades"))
        return collect_rows(signals.buying_sprees(source, str(tmp_path)))

    assert (
        ingest_and_get_sprees(
            raw_row("2025-01-01 10:00:00"), raw_row("2025-01-01 11:00:00", "ANN")
        )
        == []
    )
    spree = ("ann", at("2025-01-01 10:00"), at("2025-01-01 11:00"), 3)
    assert ingest_and_get_sprees(
        raw_row("2025-01-01 10:30:00", file=make_batch_name(8))
    ) == [spree]
    too_late = raw_row("2025-01-01 11:01:00", file=make_batch_name(20))
    assert ingest_and_get_sprees(
        too_late, raw_row("2025-01-19 00:00:00", file=make_batch_name(20))
    ) == [spree]


def test_late_and_future_dated_sales_are_quarantined(spark, tmp_path):
    source = Feed(LandingFolder(spark, tmp_path / "raw"), f"{tmp_path}/checkpoints")
    accepted_times = ["2025-01-09 01:00:00", "2025-01-02 01:00:01"]
    rejected_times = ["2025-01-02 01:00:00", "2025-01-09 01:00:01"]
    rows = [
        raw_row(time, file=make_batch_name(9))
        for time in accepted_times + rejected_times
    ]
    source.landing.land(make_df(spark, rows, "raw_trades"))
    assert totals.hourly_markets(source, str(tmp_path)).count() == 2
    quarantined = spark.read.parquet(f"{tmp_path}/untimely").select("sold_at")
    assert sorted(collect_rows(quarantined)) == [(at(time),) for time in rejected_times]


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_files_are_processed_in_name_order_when_mtimes_are_reversed(
    spark, tmp_path, files_per_batch
):
    source = Feed(
        LandingFolder(spark, tmp_path / "raw"),
        f"{tmp_path}/checkpoints",
        files_per_batch,
    )
    buyer_by_day = {1: "ann", 15: "bob", 30: "cy"}
    rows = [
        raw_row(
            f"2025-01-{day:02} 00:00:00", buyer_by_day[day], file=make_batch_name(day)
        )
        for day in buyer_by_day
    ]
    source.landing.land(make_df(spark, rows, "raw_trades"))
    for day in buyer_by_day:
        os.utime(tmp_path / "raw" / make_batch_name(day), (100 - day, 100 - day))
    sellers = owners.previous_owners(source, str(tmp_path)).filter("NOT is_late")
    assert dict(collect_rows(sellers["buyer", "seller"])) == {
        "ann": None,
        "bob": "ann",
        "cy": "bob",
    }
    assert totals.hourly_markets(source, str(tmp_path)).count() == 3


def test_out_of_order_batch_is_aggregated_or_quarantined(spark, tmp_path):
    source = Feed(LandingFolder(spark, tmp_path / "raw"), f"{tmp_path}/checkpoints")
    for day, buyer in ((30, "bob"), (1, "ann")):
        row = raw_row(f"2025-01-{day:02} 00:00:00", buyer, file=make_batch_name(day))
        source.landing.land(make_df(spark, [row], "raw_trades"))
        hourly_totals = totals.hourly_markets(source, str(tmp_path))
        sellers = owners.previous_owners(source, str(tmp_path))
    quarantined = spark.read.parquet(f"{tmp_path}/out_of_order")
    assert (hourly_totals.count(), sellers.count()) == (2, 1)
    assert collect_rows(quarantined.select("buyer")) == [("ann",)]


def test_state_update_is_incremental_when_top_buyer_changes(spark, tmp_path):
    source = Feed(LandingFolder(spark, tmp_path / "raw"), f"{tmp_path}/checkpoints")
    serving_tables = [
        make_df(spark, [], name) for name in ("serving_trades", "serving_addresses")
    ]

    def ingest_and_get_top_buyers(*rows) -> list[str]:
        source.landing.land(make_df(spark, rows, "raw_trades"))
        owners.current_owners(source, str(tmp_path))
        owners.previous_owners(source, str(tmp_path))
        top_buyers = totals.top_buyers(source, str(tmp_path), *serving_tables, count=2)
        return [row.address for row in sorted(top_buyers.collect())]

    def list_state_files() -> set[str]:
        tables = (
            tmp_path / name for name in ("owners", "last_buyers", "wallet_totals")
        )
        return {str(file) for table in tables for file in table.rglob("*.parquet")}

    initial_rows = (
        raw_row(buyer=f"w{n}", token=str(n), price=f"{n}.5 USDC") for n in range(50)
    )
    assert ingest_and_get_top_buyers(*initial_rows) == ["w49", "w48"]
    files_before = list_state_files()
    refund = raw_row(
        "2025-01-02 00:00:00", "w49", price="1 ETH ($-40.00)", file=make_batch_name(3)
    )
    assert ingest_and_get_top_buyers(refund) == ["w48", "w47"]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_state_files() - files_before
        )
        == 2
    )


def test_polling_job_processes_batches_as_they_arrive(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path / "raw", rows_per_file=1)
    source = Feed(landing, f"{tmp_path}/checkpoints", poll_every="200 milliseconds")
    processed = Queue()
    landing.folder.create()
    sink = source.in_name_order(
        "counts", lambda raw, label: processed.put((label, raw.count()))
    )
    with ThreadPoolExecutor() as pool:
        job = pool.submit(source.run, **sink)
        try:
            for day in (1, 2):
                landing.land(
                    make_df(
                        spark, [raw_row(file=make_batch_name(day))] * 3, "raw_trades"
                    )
                )
                assert processed.get(timeout=120) == (make_batch_name(day), 3)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    job.result()
