"""Model tests: holdout accuracy, data leakage and edge cases."""

import math
import shutil
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_df, make_trade
from tests.comparing import connect_duckdb, collect_rows
from tokentrail.models import fair_price, price_index, queries, segments
from tokentrail.operators.sql import TRADES, month

LABELLED_SQL = f"""(
    SELECT *, coalesce(lead(sold_at) OVER (PARTITION BY token_id ORDER BY sold_at, transaction_id)
                       <= sold_at + INTERVAL 7 DAY, false) AS flipped
    FROM {TRADES}
)"""
WITH_BOTH_DATASETS = pytest.mark.parametrize(
    "data_dir", ["sample_dir", "awkward_dir"], indirect=True
)


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def run(query, spark, data_dir: str, *key: str) -> pd.DataFrame:
    return (
        query(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values(list(key), ignore_index=True)
    )


def copy_tables_with_trades(data_dir: str, output_dir, trades_sql: str) -> str:
    """Copy the model input tables, replacing `serving_trades` with the result of `trades_sql`."""
    for name in ("token_payloads", "serving_markets"):
        shutil.copy(f"{data_dir}/{name}.parquet", output_dir)
    connect_duckdb(data_dir).sql(trades_sql).write_parquet(
        f"{output_dir}/serving_trades.parquet"
    )
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.repeat_sales_index,
        queries.price_model,
        queries.flip_model,
        queries.wallet_segments,
        queries.market_activity_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@WITH_BOTH_DATASETS
def test_price_index_matches_least_squares_fit(spark, data_dir):
    sql = f"""
        SELECT lag({month("sold_at")}) OVER history AS earlier, {month("sold_at")} AS later,
               ln(price / lag(price) OVER history) AS growth
        FROM {TRADES} WHERE price > 0
        WINDOW history AS (PARTITION BY token_id ORDER BY sold_at, transaction_id)
        QUALIFY earlier <> later
    """
    pairs = connect_duckdb(data_dir).sql(sql).fetchall()
    months = sorted({m for pair in pairs for m in pair[:2]})
    design_matrix = np.array(
        [[(m == end) - (m == start) for m in months] for start, end, _ in pairs]
    )
    log_levels = np.linalg.lstsq(
        design_matrix[:, 1:], [pair[2] for pair in pairs], rcond=None
    )[0]

    index = run(queries.repeat_sales_index, spark, data_dir, "sale_month")
    assert list(index.sale_month) == months
    assert list(index.pair_count) == list(np.abs(design_matrix).sum(axis=0))
    assert list(index.index_value) == pytest.approx(
        [100, *100 * np.exp(log_levels)], rel=1e-9
    )


def test_price_index_is_null_for_months_disconnected_from_base_month(spark):
    sales = [
        make_trade(1, "2024-01-05", 1, 1, 10),
        make_trade(2, "2024-02-05", 1, 1, 0),
    ]
    sales += [make_trade(3, "2024-03-05", 1, 1, 25)]
    sales += [
        make_trade(4, "2024-02-05", 2, 1, 10),
        make_trade(5, "2024-04-05", 2, 1, 20),
    ]
    assert collect_rows(
        price_index.repeat_sales_index(make_df(spark, sales, "serving_trades"))
    ) == [
        (date(2024, 1, 1), 1, 100),
        (date(2024, 2, 1), 1, None),
        (date(2024, 3, 1), 1, pytest.approx(250)),
        (date(2024, 4, 1), 1, None),
    ]


def test_price_model_beats_median_baseline_without_target_leakage(
    spark, sample_dir, tmp_path
):
    predictions = run(queries.price_model, spark, sample_dir, "transaction_id")
    sql = f"""
        SELECT median(price)::DOUBLE FROM {TRADES}
        WHERE price > 0 AND sold_at >= '2024-10-22' AND sold_at < '2024-11-21'
    """
    [(recent_median,)] = connect_duckdb(sample_dir).sql(sql).fetchall()

    def median_abs_log_error(predicted) -> float:
        return np.median(np.abs(np.log(predicted / predictions.price.astype(float))))

    assert median_abs_log_error(
        predictions.predicted_price
    ) <= 0.8 * median_abs_log_error(recent_median)

    repriced_sql = "SELECT * REPLACE (if(sold_at >= '2024-11-21' AND price > 0, 7, price) AS price)"
    repriced_dir = copy_tables_with_trades(
        sample_dir, tmp_path, f"{repriced_sql} FROM serving_trades"
    )
    rerun = run(queries.price_model, spark, repriced_dir, "transaction_id")
    assert list(rerun.predicted_price) == pytest.approx(
        list(predictions.predicted_price), rel=1e-9
    )


def test_price_model_fits_expensive_token_and_is_robust_to_outliers(spark, tmp_path):
    def get_price(token: int, day: int) -> int:
        is_outlier = token in (1, 2, 3) and day == token
        return 5000 if token == 0 else 10**12 if is_outlier else 100

    token_days = [(token, day) for token in range(20) for day in range(1, 11)]
    rows = [
        make_trade(tx_id, f"2024-01-{day:02}", token, 1, get_price(token, day))
        for tx_id, (token, day) in enumerate(token_days)
    ]
    sales_df = make_df(spark, rows, "serving_trades")
    model_path = str(tmp_path)
    assert fair_price.train(sales_df, make_df(spark, [], "token_payloads"), model_path)
    predictions = dict(
        collect_rows(
            fair_price.predict(sales_df, model_path)["token_id", "predicted_price"]
        )
    )
    assert predictions == pytest.approx(
        dict.fromkeys(range(20), 100) | {0: 5000}, rel=0.05
    )


def test_price_model_predicts_finite_price_for_every_holdout_sale(spark, awkward_dir):
    predictions = run(queries.price_model, spark, awkward_dir, "transaction_id")
    sql = f"SELECT transaction_id FROM {TRADES} WHERE price > 0 AND sold_at >= '2024-11-21'"
    holdout_ids = sorted(
        row[0] for row in connect_duckdb(awkward_dir).sql(sql).fetchall()
    )
    assert list(predictions.transaction_id) == holdout_ids
    assert all(0 < price < math.inf for price in predictions.predicted_price)


@WITH_BOTH_DATASETS
def test_flip_labels_and_probabilities(spark, data_dir):
    predictions = run(queries.flip_model, spark, data_dir, "transaction_id")
    sql = f"""
        SELECT transaction_id, flipped FROM {LABELLED_SQL}
        WHERE sold_at BETWEEN '2024-09-01' AND (SELECT max(sold_at) FROM {TRADES}) - INTERVAL 7 DAY
        ORDER BY transaction_id
    """
    labels = list(zip(predictions.transaction_id, predictions.flipped, strict=True))
    assert labels == connect_duckdb(data_dir).sql(sql).fetchall()
    assert predictions.flip_probability.between(0, 1).all()


def test_flip_model_meets_auc_threshold_without_lookahead(spark, sample_dir, tmp_path):
    predictions = run(queries.flip_model, spark, sample_dir, "transaction_id")
    probs = predictions.flip_probability.to_numpy()
    margins = np.subtract.outer(probs[predictions.flipped], probs[~predictions.flipped])
    roc_auc = (np.sign(margins).mean() + 1) / 2
    assert roc_auc >= 0.70
    assert abs(probs.mean() - predictions.flipped.mean()) <= 0.15

    truncated_sql = "FROM serving_trades WHERE sold_at < '2024-10-15'"
    truncated_dir = copy_tables_with_trades(sample_dir, tmp_path, truncated_sql)
    merged = run(queries.flip_model, spark, truncated_dir, "transaction_id").merge(
        predictions, on="transaction_id"
    )
    assert len(merged) > 100
    assert list(merged.flip_probability_x) == pytest.approx(
        list(merged.flip_probability_y), rel=1e-9
    )


@WITH_BOTH_DATASETS
def test_segments_are_compact_clusters_of_wallet_features(spark, data_dir):
    wallets = run(queries.wallet_segments, spark, data_dir, "wallet_id")
    sql = f"""
        SELECT buyer_id, count(*), avg(greatest(price, 0)), avg(flipped::INT)
        FROM {LABELLED_SQL} GROUP BY ALL ORDER BY ALL
    """
    features = np.array(connect_duckdb(data_dir).sql(sql).fetchall())
    assert wallets.drop(columns="segment").to_numpy() == pytest.approx(
        features, rel=1e-9
    )

    points = np.column_stack([np.log1p(features[:, 1:3]), features[:, 3]])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[wallets.segment == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), wallets.segment]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= (points**2).sum() / 2


def test_wallets_with_identical_features_share_one_segment(spark):
    sales = [make_trade(i, "2024-01-05", i, i, 10) for i in range(3)]
    wallets_df = segments.wallet_segments(make_df(spark, sales, "serving_trades"))
    assert [row.segment for row in wallets_df.collect()] == [0, 0, 0]


@WITH_BOTH_DATASETS
def test_forecast_includes_actual_and_baseline_counts(spark, data_dir):
    sql = f"""
        SELECT (market_name, sold_at::DATE), count(*)
        FROM {TRADES} JOIN serving_markets USING (market_id) GROUP BY ALL
    """
    counts = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    forecast_start = date(2024, 12, 7)
    markets = sorted({market for market, day in counts if day < forecast_start})
    days = [forecast_start + timedelta(offset) for offset in range(14)]

    forecasts = sorted(collect_rows(queries.market_activity_forecast(spark, data_dir)))
    assert [row[:2] for row in forecasts] == [
        (market, day) for market in markets for day in days
    ]
    for market, day, actual, baseline, forecast in forecasts:
        lookback_dates = (forecast_start - timedelta(lag) for lag in range(1, 29))
        same_weekday_dates = [d for d in lookback_dates if d.weekday() == day.weekday()]
        assert (
            baseline == sum(counts.get((market, d), 0) for d in same_weekday_dates) / 4
        )
        assert actual == counts.get((market, day), 0)
        assert 0 <= forecast < math.inf


def test_forecast_error_is_comparable_to_baseline_without_lookahead(
    spark, sample_dir, tmp_path
):
    forecasts = run(
        queries.market_activity_forecast, spark, sample_dir, "marketplace", "sale_day"
    )
    forecast_error, baseline_error = (
        (predicted - forecasts.actual_count).abs().sum()
        for predicted in (forecasts.forecast_count, forecasts.baseline_count)
    )
    assert forecast_error <= 1.25 * baseline_error

    truncated_sql = "FROM serving_trades WHERE sold_at < '2024-12-07'"
    truncated_dir = copy_tables_with_trades(sample_dir, tmp_path, truncated_sql)
    rerun = run(
        queries.market_activity_forecast,
        spark,
        truncated_dir,
        "marketplace",
        "sale_day",
    )
    assert list(rerun.forecast_count) == pytest.approx(
        list(forecasts.forecast_count), rel=1e-9
    )
