"""Tests for the physical plan properties that the jobs need to scale to large tables."""

import re

import pytest

from tests.builders import at
from tests.comparing import get_executed_plan
from tokentrail.analytics.tokens import resale_ledger
from tokentrail.operators.cleaning import PROFILES, WAREHOUSE, clean
from tokentrail.operators.intervals import Intervals
from tokentrail.operators.ownership import get_relevant_events, ownership_events
from tokentrail.reports import history, summary, traders
from tokentrail.session import materialize
from tokentrail.sources.tables import read_table

LAST_WEEK = Intervals(at("2024-12-21"), (0,))


@pytest.fixture
def trades(spark, sample_dir):
    return read_table(spark, sample_dir, "serving_trades")


@pytest.fixture
def raw(spark, sample_dir):
    return read_table(spark, sample_dir, "raw_trades")


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"[ -]Exchange ", plan))


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.mark.parametrize("profile", PROFILES, ids=lambda profile: profile.name)
def test_cleaning_runs_in_one_stage_and_parses_each_field_once(raw, profile):
    plan = get_executed_plan(clean(raw, profile))
    assert count_shuffles(plan) == 0 and "Python" not in plan
    assert plan.count("as timestamp") == 1


def test_weekly_summary_prunes_scan_and_avoids_sort(trades):
    plan = get_executed_plan(summary.period_summary(trades, LAST_WEEK))
    assert "GreaterThanOrEqual(sold_at," in plan
    assert get_scanned_columns(plan) == {
        "transaction_id",
        "sold_at",
        "token_id",
        "price",
    }
    assert count_shuffles(plan) == 1 and "Sort [" not in plan


def test_token_lookup_uses_predicate_pushdown(trades):
    assert "EqualTo(token_id,7)" in get_executed_plan(
        history.filter_by_token(trades, 7)
    )


def test_seller_resolution_uses_one_scan_and_one_shuffle_despite_skew(trades):
    plan = get_executed_plan(resale_ledger(trades))
    assert re.search(r"Exchange hashpartitioning\(token_id#\w+, _slice#", plan)
    assert count_shuffles(plan) == 1 and plan.count("FileScan") == 1
    assert "transaction_hash" not in get_scanned_columns(plan)


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, trades):
    addresses_df = read_table(spark, sample_dir, "serving_addresses")
    plan = get_executed_plan(
        traders.select_top_wallets(
            traders.buyer_volume(trades, addresses_df, LAST_WEEK)
        )
    )
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_history_filter_uses_broadcast_join_only_for_small_batches(raw, settings):
    sales_df = materialize(clean(raw, WAREHOUSE))
    plan = get_executed_plan(get_relevant_events(sales_df, ownership_events(raw)))
    assert count_shuffles(plan) == 1 and "BroadcastHashJoin" in plan

    settings({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "Broadcast" not in get_executed_plan(
        get_relevant_events(sales_df, ownership_events(raw))
    )
