"""Tests for row numbering, medians, ranking, calendars, intervals and constraint checks."""

import random
from collections import defaultdict
from datetime import date
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df
from tests.comparing import get_executed_plan, collect_rows
from tokentrail.operators.calendar import fill_gaps, trailing_windows
from tokentrail.operators.constraints import audit_star, require_no_violations
from tokentrail.operators.intervals import Intervals
from tokentrail.operators.joins import join_aggregate
from tokentrail.operators.medians import exact_median
from tokentrail.operators.numbering import number_rows
from tokentrail.operators.ranking import first_per_key, last_per_key


@pytest.mark.parametrize("coalesced", ["true", "false"])
@pytest.mark.parametrize("count", [0, 3, 1000])
def test_ids_are_consecutive_in_sort_order(spark, settings, count, coalesced):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": coalesced})
    values = random.Random(0).sample(range(10_000), count)
    df = make_df(spark, [(value,) for value in values], "value int").repartition(5)
    numbered_df = number_rows(df, ["value"], "id", after=2**31 - 2)
    assert numbered_df.dtypes == [("id", "bigint"), ("value", "int")]
    assert sorted(collect_rows(numbered_df)) == list(
        enumerate(sorted(values), 2**31 - 1)
    )


def test_medians_are_exact(spark):
    rng = random.Random(0)
    cents = {
        "one": [5],
        "two": [1, 2],
        "large and even": [rng.randrange(-(10**9), 10**9) for _ in range(60_000)],
        "large and odd": [rng.randrange(10**4) for _ in range(30_001)],
        "two piles": [0] * 20_000 + [1001] * 20_000,
        "beyond doubles": [10**19 + offset for offset in range(100)],
    }
    amounts = {
        group: [Decimal(value).scaleb(-2) for value in cents[group]] for group in cents
    }
    rows = [(group, amount) for group in amounts for amount in [*amounts[group], None]]
    df = make_df(spark, rows, "name string, amount decimal(20,2)").repartition(6)
    medians = dict(collect_rows(exact_median(df, ["name"], "amount", "median")))
    assert medians == {group: median(amounts[group]) for group in amounts}


def test_first_and_last_per_key_return_intact_rows(spark):
    rows = [("z", 1, 1), ("a", 1, 2), (None, 1, 3), ("n", None, None), ("m", None, 0)]
    df = make_df(spark, rows, "payload string, key int, rank int")
    assert set(collect_rows(first_per_key(df, ["key"], ["rank"]))) == {rows[0], rows[3]}
    assert set(collect_rows(last_per_key(df, ["key"], ["rank"]))) == {rows[2], rows[4]}


def test_join_aggregate_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 9 = 0, id, -1) AS key", "hash(id) AS v"
    )
    joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined_df)


def test_trailing_windows_include_missing_dates(spark):
    daily_df = make_df(
        spark, [(date(2024, 2, 28), 1), (date(2024, 3, 2), 10)], "day date, sales int"
    )
    assert [sales for _, sales in sorted(collect_rows(fill_gaps(daily_df, "day")))] == [
        1,
        None,
        None,
        10,
    ]
    totals = defaultdict(list)
    for _, length, total in sorted(
        collect_rows(trailing_windows(daily_df, "day", [1, 2, 4], sales=F.sum))
    ):
        totals[length].append(total)
    assert totals == {1: [1, None, None, 10], 2: [1, 1, None, 10], 4: [1, 1, 1, 11]}


def test_trailing_windows_support_arbitrary_lengths(spark):
    sales = [2**offset for offset in range(25)]
    rows = [(date(2024, 1, offset + 1), count) for offset, count in enumerate(sales)]
    daily_df = make_df(spark, rows, "day date, sales int")
    lengths = range(1, 31)
    assert sorted(
        collect_rows(trailing_windows(daily_df, "day", lengths, sales=F.sum))
    ) == [
        (day, length, sum(sales[: day.day][-length:]))
        for day, _ in rows
        for length in lengths
    ]


def test_intervals_have_inclusive_start_and_no_upper_bound(spark):
    codes_by_ts = {
        "2030-01-01": [0, 1, 2, 3],
        "2024-12-14": [0, 1, 2, 3],
        "2024-12-13 23:59:59": [1, 2, 3],
        "2023-12-22": [2, 3],
        "2023-12-21 23:59:59": [3],
    }
    sales_df = make_df(spark, [(at(ts),) for ts in codes_by_ts], "sold_at timestamp")
    expected = [(at(ts), code) for ts in codes_by_ts for code in codes_by_ts[ts]]
    assert collect_rows(Intervals(at("2024-12-21")).expand(sales_df)) == expected
    subset_df = Intervals(at("2024-12-21"), (2, 0)).expand(sales_df)
    assert collect_rows(subset_df) == [row for row in expected if row[1] in (0, 2)]


@pytest.mark.parametrize("codes", [(), (4,), (-1,), (0, "1"), (True,), (1.0,)])
def test_unknown_interval_codes_are_rejected(codes):
    with pytest.raises(ValueError, match="Interval codes"):
        Intervals(at("2024-12-21"), codes)


def test_audit_detects_star_schema_constraint_violations(spark):
    fact = (1, 1, None, 7, 1, 1, 2.5, "h")
    tables = {
        "time_dim": [(1, at("2025-01-01")), (2, at("2025-01-01"))],
        "addresses_dim": [(1, "ann"), (1, "bob")],
        "marketplaces_dim": [(1, "x" * 26)],
        "actions_dim": [(1, None)],
        "transactions_fact": [fact, fact, (9, 1, 9, 7, 1, 1, None, "h")],
    }
    audit_df = audit_star(lambda name: make_df(spark, tables[name], name))
    assert set(collect_rows(audit_df.filter("violations > 0"))) == {
        ("time_dim", "member_repeated", 1),
        ("addresses_dim", "id_repeated", 1),
        ("marketplaces_dim", "too_long", 1),
        ("actions_dim", "null_value", 1),
        ("transactions_fact", "key_repeated", 1),
        ("transactions_fact", "null_value", 1),
        ("transactions_fact", "time_missing", 1),
        ("transactions_fact", "seller_missing", 1),
    }
    with pytest.raises(ValueError, match="transactions_fact.key_repeated: 1"):
        require_no_violations(audit_df)
