"""Assign consecutive ids without a single-partition window."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, shiftright

from tokentrail.session import fits_one_task, materialize

# Number of low bits `monotonically_increasing_id` uses for the row index within a partition.
INDEX_BITS = 33


def number_rows(
    df: DataFrame,
    order: list[str],
    id_column: str,
    after: int = 0,
    most_rows: int | None = None,
) -> DataFrame:
    """Prepend `id_column` with values `after + 1`, `after + 2`, ... in ascending `order`.

    Rows are range-sorted and materialized so that ids stay stable if an executor is lost. Each
    partition's ids continue from the previous partition; only the partition sizes are collected.
    If the row count upper bound `most_rows` fits one task, ids are assigned in the consuming task.
    """
    if most_rows is not None and fits_one_task(df, most_rows):
        row_id = (monotonically_increasing_id() + after + 1).alias(id_column)
        return df.coalesce(1).sortWithinPartitions(*order).select(row_id, *df.columns)
    return number_by_position(
        materialize(with_row_positions(df.orderBy(*order))), id_column, after
    )


def with_row_positions(sorted_df: DataFrame) -> DataFrame:
    """Record each row's partition and index, to assign ids in this order once materialized."""
    return sorted_df.withColumn("_slot", monotonically_increasing_id())


def number_by_position(
    positioned_df: DataFrame, id_column: str, after: int = 0
) -> DataFrame:
    """Like `number_rows`, for materialized `with_row_positions` output; rows are not shuffled."""
    partition_id = shiftright("_slot", INDEX_BITS).cast("int")
    row_index = col("_slot").bitwiseAND((1 << INDEX_BITS) - 1)

    sizes = dict(positioned_df.groupBy(partition_id).count().collect())
    preceding_partitions = range(max(sizes, default=0))
    first_ids = list(
        accumulate((sizes.get(i, 0) for i in preceding_partitions), initial=after + 1)
    )
    row_id = get(lit(first_ids), partition_id) + row_index
    return positioned_df.select(
        row_id.alias(id_column), *positioned_df.drop("_slot").columns
    )
