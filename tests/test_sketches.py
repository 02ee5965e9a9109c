"""Check sketch estimates against exact results, within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests.builders import make_df
from tests.comparing import connect_duckdb, collect_rows
from tokentrail.analytics import queries, sketches
from tokentrail.operators.sql import PARSED_ROWS, TRADES
from tokentrail.reports.sql import SALES_BY_INTERVAL


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_grouped_values(data_dir: str, query: str) -> dict[object, list]:
    """Run a two-column query and group the second column's values by the first."""
    groups = defaultdict(list)
    for key, value in connect_duckdb(data_dir).sql(query).fetchall():
        groups[key].append(value)
    return dict(groups)


def is_close(estimate: int, exact: int, scale: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * scale)


def assert_hot_keys(actual_rows: list[tuple], keys_by_type: dict[str, list]) -> None:
    assert {row[0] for row in actual_rows} <= keys_by_type.keys()
    for key_type, keys in keys_by_type.items():
        exact_counts, total = Counter(keys), len(keys)
        estimates = {row[1]: row[2:] for row in actual_rows if row[0] == key_type}
        assert {
            key for key in exact_counts if exact_counts[key] >= 0.01 * total
        } <= estimates.keys()
        for key, (estimate, total_count) in estimates.items():
            assert total_count == total
            assert (
                abs(estimate - exact_counts[key]) <= 0.005 * total <= exact_counts[key]
            )


def test_active_buyers(spark, data_dir):
    buyers = query_grouped_values(
        data_dir, f"SELECT sold_at::DATE, buyer_id FROM {TRADES}"
    )
    estimates = collect_rows(queries.approx_active_buyers(spark, data_dir))
    num_days = (max(buyers) - min(buyers)).days + 1 if buyers else 0
    assert len({row[:2] for row in estimates}) == len(estimates) == 4 * num_days
    for end_day, window_days, estimate in estimates:
        window = (
            buyers.get(end_day - timedelta(offset), []) for offset in range(window_days)
        )
        exact = len(set().union(*window))
        assert is_close(estimate, exact, exact) if exact else estimate == 0


def test_price_quantiles(spark, data_dir):
    prices = query_grouped_values(
        data_dir,
        f"""SELECT (interval_code, market_name), price
            FROM {SALES_BY_INTERVAL} JOIN serving_markets USING (market_id) ORDER BY price""",
    )
    estimates = sorted(collect_rows(queries.approx_price_quantiles(spark, data_dir)))
    expected_keys = [
        (*group, percentile)
        for group in sorted(prices)
        for percentile in sketches.PERCENTILES
    ]
    assert [row[:3] for row in estimates] == expected_keys
    assert estimates == sorted(estimates, key=lambda row: (*row[:2], row[4]))
    for interval_code, market, percentile, count, price in estimates:
        group_prices = prices[interval_code, market]
        min_rank = bisect_left(group_prices, price) + 1
        max_rank = bisect_right(group_prices, price)
        tolerance = 0.005 * count + 1
        assert count == len(group_prices) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_hot_keys(spark, data_dir):
    keys_by_type = query_grouped_values(
        data_dir,
        f"""UNPIVOT (SELECT token_id::VARCHAR AS token, lower(buyer) AS buyer FROM {PARSED_ROWS})
            ON token, buyer""",
    )
    assert_hot_keys(
        collect_rows(queries.approx_hot_keys(spark, data_dir)), keys_by_type
    )


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    raw = spark.range(0, 300_000, 1, 4).selectExpr(
        "string(CASE WHEN id % 100 = 0 THEN 0 WHEN id % 210 = 1 THEN 1 ELSE id END) AS token_text",
        "if(id % 3 = 0, 'whale', string(id)) AS buyer",
    )
    tokens, buyers = zip(*collect_rows(raw), strict=True)
    assert_hot_keys(
        collect_rows(sketches.hot_keys(raw)), {"token": tokens, "buyer": buyers}
    )


def test_market_overlap(spark, data_dir):
    query = (
        "SELECT market_name, buyer_id FROM serving_trades NATURAL JOIN serving_markets"
    )
    buyers = {
        market: set(ids)
        for market, ids in query_grouped_values(data_dir, query).items()
    }
    estimates = sorted(collect_rows(queries.approx_market_overlap(spark, data_dir)))
    assert [row[:2] for row in estimates] == list(combinations(sorted(buyers), 2))
    for market_a, market_b, union_count, intersection_count in estimates:
        exact = len(buyers[market_a] | buyers[market_b])
        assert (
            is_close(union_count, exact, exact)
            and 0 <= intersection_count <= union_count
        )
        assert is_close(
            intersection_count, len(buyers[market_a] & buyers[market_b]), exact
        )


def test_distinct_estimates_are_within_bounds_for_a_million_buyers(spark):
    trades = spark.range(1_200_000).selectExpr(
        "id % 1000000 AS buyer_id",
        "id div 600000 AS market_id",
        "timestamp_seconds(86400 * market_id) AS sold_at",
    )
    markets = make_df(spark, [(0, "a"), (1, "b")], "serving_markets")
    ((_, _, union_count, intersection_count),) = collect_rows(
        sketches.market_overlap(trades, markets)
    )
    assert is_close(union_count, 10**6, 10**6) and is_close(
        intersection_count, 200_000, 10**6
    )

    weekly_estimates = sorted(
        collect_rows(sketches.active_buyers(sketches.daily_buyer_sketches(trades), [7]))
    )
    assert [row[2] for row in weekly_estimates] == pytest.approx(
        [600_000, 10**6], rel=0.05
    )


def test_estimates_ignore_duplicates_and_row_order(spark):
    trades = spark.range(0, 60_000, 1, 1).selectExpr(
        "id % 40000 AS buyer_id",
        "id div 30000 AS market_id",
        "timestamp_seconds(86400 * market_id) AS sold_at",
    )
    markets = make_df(spark, [(0, "a"), (1, "b")], "serving_markets")

    def collect_estimates(sales) -> list[tuple]:
        active = sketches.active_buyers(sketches.daily_buyer_sketches(sales))
        return sorted(collect_rows(active)) + collect_rows(
            sketches.market_overlap(sales, markets)
        )

    assert collect_estimates(trades.union(trades).repartition(5)) == collect_estimates(
        trades
    )
