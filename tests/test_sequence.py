"""Tests for window functions over skewed keys, checked against a pure Python reference."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_rows
from tokentrail.operators.sequence import (
    along,
    preceding_max,
    preceding_sum,
    following,
    position,
    previous,
)
from tokentrail.session import ONE_TASK_SETTING

SCHEMA = "key int, moment int, id int, value int"
# Name -> (measure factory, reference implementation over the values before and after a row).
MEASURES = {
    "previous": (
        lambda: previous("value"),
        lambda before, after: before[-1] if before else None,
    ),
    "following": (
        lambda: following("value"),
        lambda before, after: after[0] if after else None,
    ),
    "position": (position, lambda before, after: len(before) + 1),
    "from_end": (lambda: position(from_end=True), lambda before, after: len(after) + 1),
    "sum": (
        lambda: preceding_sum(col("value")),
        lambda before, after: sum(filter(None, before)),
    ),
    "max": (
        lambda: preceding_max("value"),
        lambda before, after: max(filter(None, before), default=None),
    ),
}


def generate_skewed_rows(count: int) -> list[tuple]:
    """Generate rows with two hot keys, one dominant `moment` and nulls in all columns but `id`."""
    rng = random.Random(count)
    return [
        (
            rng.choice(
                [1, 1, 1, 2, None, rng.randrange(3, 400), rng.randrange(3, 400)]
            ),
            rng.choice([5, 5, 5, None, rng.randrange(10)]),
            row_id,
            rng.choice([None, rng.randrange(1, 10_000)]),
        )
        for row_id in rng.sample(range(count), count)
    ]


def reference_measures(rows: list[tuple], names: list[str]) -> list[tuple]:
    sorted_rows = sorted(
        rows, key=lambda row: [-1 if field is None else field for field in row[:3]]
    )
    expected = []
    for _, group in groupby(sorted_rows, lambda row: row[0]):
        partition_rows = list(group)
        values = [row[3] for row in partition_rows]
        for index, row in enumerate(partition_rows):
            frames = values[:index], values[index + 1 :]
            expected.append((*row, *(MEASURES[name][1](*frames) for name in names)))
    return expected


def compute_measures(df, names):
    return along(
        df, ["key"], ["moment", "id"], **{name: MEASURES[name][0]() for name in names}
    )


@pytest.mark.parametrize("count", [0, 1, 90, 500, 6000])
@pytest.mark.parametrize(
    "names", [["previous"], list(MEASURES)], ids=["one row back", "all"]
)
def test_results_are_independent_of_slice_boundaries(spark, names, count):
    rows = generate_skewed_rows(count)
    assert_same_rows(
        collect_rows(compute_measures(make_df(spark, rows, SCHEMA), names)),
        reference_measures(rows, names),
    )


def test_slicing_preserves_column_types(spark, settings):
    df = make_df(spark, generate_skewed_rows(500), SCHEMA)
    sliced_dtypes = compute_measures(df, MEASURES).dtypes
    settings({ONE_TASK_SETTING: "500"})
    assert compute_measures(df, MEASURES).dtypes == sliced_dtypes


def test_hot_key_with_tied_timestamps_is_distributed_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(80_000).selectExpr("1 AS key", "0 AS moment", "id", "id AS value")
    partition_counts_df = (
        compute_measures(df, ["previous"])
        .groupBy(spark_partition_id())
        .agg(count_if(col("previous") == col("id") - 1))
    )
    correct_lag_counts = [count for _, count in partition_counts_df.collect()]
    assert sum(correct_lag_counts) == 79_999
    assert max(correct_lag_counts) < 20_000
