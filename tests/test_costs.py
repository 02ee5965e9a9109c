"""Check runtime metrics against budgets for Spark job count, rows read and rows shuffled."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tests.builders import at, make_df, raw_row, make_trade
from tests.comparing import collect_rows
from tokentrail.analytics.network import top_buyer_reach
from tokentrail.catalog import QUERIES
from tokentrail.operators.intervals import Intervals
from tokentrail.plans import serving, warehouse
from tokentrail.plans.sandbox import create_working_copy
from tokentrail.reports import history, summary
from tokentrail.schemas import DIMENSION_TABLES, SERVING_TABLES
from tokentrail.session import ONE_TASK_ROWS, ONE_TASK_SETTING
from tokentrail.sources.tables import ParquetStore, conform_to_schema, read_table


@contextmanager
def measured(spark) -> Iterator[Counter]:
    """Yield a Counter that is populated with the block's Spark metrics on exit."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty(120_000)
    job_ids = list(jvm_sc.statusTracker().getJobIdsForTag(job_tag))
    metrics["jobs"] = len(job_ids)
    stage_ids_per_job = (
        sc.statusTracker().getJobInfo(job_id).stageIds for job_id in job_ids
    )
    for stage_id in set().union(*stage_ids_per_job):
        if sc.statusTracker().getStageInfo(stage_id):
            stage_data = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage_data.inputRecords(),
                shuffled=stage_data.shuffleWriteRecords(),
            )
            metrics.update(
                shuffled_bytes=stage_data.shuffleWriteBytes(),
                written=stage_data.outputBytes(),
            )


@pytest.mark.parametrize(
    ("name", "most_jobs"), [("load_serving", 45), ("load_warehouse", 39)]
)
def test_daily_load_stays_within_job_budget(
    spark, settings, sample_dir, name, most_jobs
):
    settings({ONE_TASK_SETTING: str(ONE_TASK_ROWS)})
    with measured(spark) as metrics:
        QUERIES[name](spark, sample_dir).collect()
    assert 20 < metrics["jobs"] <= most_jobs


def test_small_batch_does_not_shuffle_large_tables(spark, settings, sample_dir):
    store = create_working_copy(spark, sample_dir, SERVING_TABLES + DIMENSION_TABLES)
    wallet = store.read("serving_addresses").first().address.upper()
    raw_df = make_df(
        spark, [raw_row(buyer=wallet), raw_row("2023-02-01 00:00:00")], "raw_trades"
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    with measured(spark) as metrics:
        serving.backfill_serving(raw_df, store, store.folder)
        warehouse.append_facts(warehouse.infer_sellers(raw_df), store, store.folder)
    assert metrics["read"] > 1000 and metrics["shuffled"] < 100


def test_token_lookups_and_weekly_reports_avoid_full_scans(spark, tmp_path):
    sales_df = spark.range(1_200_000).selectExpr(
        *(
            "id AS transaction_id",
            "'h' AS transaction_hash",
            "id % 5000 AS token_id",
            "1 AS price",
        ),
        *(f"1 AS {name}_id" for name in ("action", "buyer", "market")),
        "timestamp_seconds(1704067200 + id * 10) AS sold_at",
    )
    store = ParquetStore(spark, tmp_path, writer=True)
    store.append("serving_trades", conform_to_schema(sales_df, "serving_trades"))
    trades_df = store.read("serving_trades")
    with measured(spark) as lookup_metrics:
        assert len(history.filter_by_token(trades_df, 42).collect()) == 240
    with measured(spark) as report_metrics:
        summary.period_summary(trades_df, Intervals(at("2024-05-19"), (0,))).collect()
    assert 0 < lookup_metrics["read"] < 150_000 and 0 < report_metrics["read"] < 200_000


def test_top_buyer_reach_traverses_multiple_hops_per_job(spark):
    sales = [make_trade(i, "2024-01-01", 1, i, 100 - i) for i in range(45)]
    with measured(spark) as metrics:
        actual = collect_rows(
            top_buyer_reach(make_df(spark, sales, "serving_trades"), sources=1)
        )
    assert sorted(actual) == [(i, i, 0) for i in range(45)]
    assert metrics["jobs"] < 75


def test_top_buyers_sellers_scans_trades_three_times(spark, sample_dir):
    with measured(spark) as metrics:
        QUERIES["top_buyers_sellers"](spark, sample_dir).collect()
    assert (
        metrics["read"] // read_table(spark, sample_dir, "serving_trades").count() == 3
    )
