"""Window functions over skewed keys that may be too large for one task.

`Window.partitionBy("token_id")` sends a token's entire history to one task, and a single token can
account for a third of all sales. `along` produces the same results with evenly distributed work:

1. A fixed-size sample selects the boundaries at which large keys are split into slices. It only
   affects partitioning, never the result.
2. Each slice gets a synthetic context row that represents the rest of its key. For a one-row lag,
   this is the boundary row. Other measures need one extra scan to aggregate each slice.
3. A regular window runs within each (key, slice). This is the only shuffle of the full rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tokentrail.session import fits_one_task

SLICES_PER_PARTITION = 8
MIN_SLICES = 64
# Limits the number of boundary rows, which are collected and broadcast.
MAX_SLICES = 100_000
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over the preceding rows, or the following rows if `backward` is set.

    Applies `aggregate` to their `value`, or takes the adjacent row's `value` if there is no
    aggregate. If `start` is set, it is added to the result and an empty frame counts as zero.
    """

    value: Column
    aggregate: Callable[[Column], Column] | None = None
    start: int | None = None
    backward: bool = False

    def summary(self, value: Column, sort_key: Column) -> Column:
        """Reduce a range of consecutive rows to a single summary value."""
        if self.aggregate is not None:
            return self.aggregate(value)
        return (min_by if self.backward else max_by)(value, sort_key)

    def beyond(self, value: Column, keys: list[str], order: list[str]) -> Column:
        """Compute the `summary` of the rows before each row, or after it if `backward` is set."""
        window = Window.partitionBy(*keys)
        if self.aggregate is None:
            return (lead if self.backward else lag)(value).over(window.orderBy(*order))
        # Unbounded following frames take quadratic time in Spark, so reverse the sort instead.
        window = window.orderBy(*map(desc if self.backward else asc, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def result(self, value: Column, keys: list[str], order: list[str]) -> Column:
        window_value = self.beyond(value, keys, order)
        return (
            window_value
            if self.start is None
            else zeroifnull(window_value) + self.start
        )


def previous(column: str) -> WindowMeasure:
    """Return a measure for `column` in the previous row; null for a key's first row."""
    return WindowMeasure(col(column))


def following(column: str) -> WindowMeasure:
    """Return a measure for `column` in the next row; null for a key's last row."""
    return WindowMeasure(col(column), backward=True)


def position(from_end: bool = False) -> WindowMeasure:
    """Return a measure for the 1-based row number within each key."""
    return WindowMeasure(lit(1), F.sum, start=1, backward=from_end)


def preceding_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum of `value` over preceding rows; 0 for a key's first row."""
    return WindowMeasure(value, F.sum, start=0)


def preceding_max(column: str) -> WindowMeasure:
    """Return a measure for the max of `column` over preceding rows; null for a key's first row."""
    return WindowMeasure(col(column), F.max)


def along(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    row_count: int | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over each key's rows in ascending `order`, nulls first.

    `order` must be unique within each key. `rows` is scanned several times, so materialize it
    first unless it is a plain table scan. Passing `row_count` saves one scan.
    """
    input_df = rows.withColumns(
        {name: measure.value for name, measure in measures.items()}
    )
    row_count = rows.count() if row_count is None else row_count
    boundaries = _choose_slice_boundaries(
        input_df, row_count, keys, order, list(measures)
    )
    if boundaries is None:
        return _apply_measures(input_df, keys, order, measures)

    sliced = boundaries.slice(input_df, keys, order)
    if any(measure.aggregate or measure.backward for measure in measures.values()):
        context_rows = _build_slice_summary_rows(sliced, keys, order, measures)
    else:
        context_rows = boundaries.as_stand_ins(keys)
    # `_side` sorts a slice's context rows before (-1) or after (1) its data rows.
    combined = sliced.withColumn("_side", lit(0)).unionByName(
        context_rows, allowMissingColumns=True
    )
    return (
        _apply_measures(combined, [*keys, "_slice"], ["_side", *order], measures)
        .filter(col("_side") == 0)
        .select(*input_df.columns)
    )


def with_previous_distinct(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    row_count: int,
    output_col: str,
    source_col: str,
) -> DataFrame:
    """Add `output_col`, the `source_col` value of the key's nearest row that sorts strictly lower.

    `source_col` must be in `order`. Unlike in `along`, ties are allowed and get the same result.
    Rows tied with a boundary form their own slice, which needs no ordering and so is spread across
    many tasks.
    """
    sort_key, partition_cols = struct(*order), keys
    boundaries = _choose_slice_boundaries(rows, row_count, keys, order, [source_col])
    if boundaries is None:
        seeded = rows.withColumn(
            output_col, lit(None).cast(rows.schema[source_col].dataType)
        )
    else:
        at_boundary = get("_cuts", col("_slice")).eqNullSafe(sort_key)
        sliced = boundaries.slice(rows, keys, order).withColumns(
            {
                "_share": when(at_boundary, spark_partition_id()),
                "_slice": 2 * col("_slice") + at_boundary.cast("int"),
            }
        )
        lag_measure = previous(source_col)
        slice_keys = [*keys, "_slice"]
        slice_seeds = (
            sliced.filter(isnotnull("_cuts"))
            .groupBy(*slice_keys)
            .agg(lag_measure.summary(lag_measure.value, sort_key).alias(output_col))
            .withColumn(
                output_col, lag_measure.beyond(col(output_col), keys, ["_slice"])
            )
        )
        seeded = sliced.join(broadcast(slice_seeds), slice_keys, "left")
        partition_cols = [*slice_keys, "_share"]

    window = Window.partitionBy(*partition_cols).orderBy(*order)
    lagged = seeded.withColumn("_before", lag(sort_key).over(window))
    # Forward-fill from the first row of each tie; the struct keeps null results from being skipped.
    previous_value = when(isnull("_before"), struct(output_col)).when(
        col("_before") != sort_key, struct(col("_before")[source_col].alias(output_col))
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = lagged.withColumn(
        output_col,
        last(previous_value, ignorenulls=True).over(running_window)[output_col],
    )
    return filled.select(*rows.columns, output_col)


def _apply_measures(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Replace each measure's input column with its window result."""
    return rows.withColumns(
        {
            name: measure.result(col(name), keys, order)
            for name, measure in measures.items()
        }
    )


def _build_slice_summary_rows(
    sliced: DataFrame,
    keys: list[str],
    order: list[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Build two context rows per slice of a split key, summarizing the key's other slices."""
    sort_key = struct(*order)
    summaries = (
        sliced.filter(col("_cuts").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(
            *(
                measure.summary(col(name), sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    context_cols = {
        name: measure.beyond(col(name), keys, ["_slice"])
        for name, measure in measures.items()
    }
    return summaries.withColumns(context_cols).withColumn(
        "_side", explode(lit([-1, 1]))
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """One row per large key; `_cuts` lists each slice's last sort key (`place`) and `values`."""

    per_key: DataFrame
    most_per_key: int

    def slice(self, rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
        """Add `_slice`, the number of the key's boundaries that sort before the row."""
        boundaries = self.per_key.withColumn("_cuts", col("_cuts.place"))
        sliced = rows.join(broadcast(boundaries), keys, "left").withColumn(
            "_slice", lit(0)
        )
        sort_key = struct(*order)
        current_slice = col("_slice")
        # Unroll the binary search so it runs in generated code, which avoids copying the array.
        for bit in reversed(range(self.most_per_key.bit_length())):
            candidate = current_slice + (1 << bit)
            past_boundary = get("_cuts", candidate - 1) < sort_key
            sliced = sliced.withColumn(
                "_slice", when(past_boundary, candidate).otherwise(current_slice)
            )
        return sliced

    def as_stand_ins(self, keys: list[str]) -> DataFrame:
        """Return each boundary row as the leading context row of the next slice."""
        boundary_rows = self.per_key.select(
            *keys, posexplode("_cuts.values").alias("_ended", "_row")
        )
        next_slice = (col("_ended") + 1).alias("_slice")
        return boundary_rows.select(*keys, next_slice, lit(-1).alias("_side"), "_row.*")


def _choose_slice_boundaries(
    rows: DataFrame,
    row_count: int,
    keys: list[str],
    order: list[str],
    value_cols: list[str],
) -> _SliceBoundaries | None:
    """Sample boundaries for keys larger than one slice, or return None if no split is needed."""
    spark = rows.sparkSession
    if fits_one_task(rows, row_count):
        return None
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(max(num_partitions * SLICES_PER_PARTITION, MIN_SLICES), MAX_SLICES)
    boundary = struct(
        struct(*order).alias("place"), struct(*value_cols).alias("values")
    )
    per_key = (
        rows.sample(min(1.0, num_slices * SAMPLES_PER_SLICE / row_count), seed=0)
        .withColumn(
            "_rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(col("_rank") % SAMPLES_PER_SLICE == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list(boundary)).alias("_cuts"))
    )
    # Collect to the driver so that all tasks, including retries, use the same boundaries.
    collected = per_key.toArrow()
    if not collected.num_rows:
        return None
    return _SliceBoundaries(
        spark.createDataFrame(collected, per_key.schema),
        max(map(len, collected["_cuts"])),
    )
