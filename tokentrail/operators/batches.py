"""Stage rows and collect their metrics in one pass, so later steps need no extra Spark actions."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, lit, year

from tokentrail.session import fits_one_task, stage

# Maximum number of month ranges in a filter; beyond that, the closest ranges are merged.
MAX_RANGES = 16
# Column holding a unique numeric id for each staged row.
ROW_ID = "_row"


@dataclass(frozen=True)
class Batch:
    rows: DataFrame
    size: int
    measures: dict


def stage_batch(rows: DataFrame, **measures: Column) -> Batch:
    """Stage `rows`, observing the row count and the aggregates in `measures` during the write.

    Small batches are coalesced to one partition, which Spark groups and sorts without a shuffle.
    """
    observation = Observation()
    metric_exprs = (measure.alias(name) for name, measure in measures.items())
    staged_df = stage(
        rows.observe(observation, count("*").alias("size"), *metric_exprs)
    )
    metrics = observation.get
    row_count = metrics.pop("size")
    return Batch(
        staged_df.coalesce(1) if fits_one_task(rows, row_count) else staged_df,
        row_count,
        metrics,
    )


def collect_months(timestamp: Column | str) -> Column:
    """Aggregate the distinct months of `timestamp`, encoded as months since year 0."""
    return collect_set(year(timestamp) * 12 + F.month(timestamp) - 1)


def in_months(timestamp: Column, months: list[int]) -> Column:
    """Build a filter covering the `collect_months` result, as literal ranges for data skipping."""

    def to_month_start(month: int) -> Column:
        return lit(f"{month // 12:04}-{month % 12 + 1:02}-01").cast("timestamp")

    months = sorted(months)
    gaps = sorted((months[i - 1] - months[i], i) for i in range(1, len(months)))
    split_indices = sorted(i for gap, i in gaps[: MAX_RANGES - 1] if gap < -1)
    index_ranges = (
        zip([0, *split_indices], [*split_indices, len(months)], strict=True)
        if months
        else []
    )
    microsecond = expr("INTERVAL 1 MICROSECOND")
    predicates = (
        timestamp.between(
            to_month_start(months[lo]), to_month_start(months[hi - 1] + 1) - microsecond
        )
        for lo, hi in index_ranges
    )
    return reduce(operator.or_, predicates, lit(False))
