"""Order, identify and replicate rows without sending a skewed group to a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    concat_ws,
    explode,
    from_json,
    get,
    lit,
    percentile_approx,
    pmod,
    sequence,
    to_json,
    when,
    xxhash64,
)

from tokentrail.llm.runtime import pack_other_columns, shuffle_partitions


def compute_id_boundaries(docs: DataFrame) -> list[int]:
    """Return sorted `doc_id` lower bounds for the shuffle partitions, starting at the minimum."""
    num_partitions = shuffle_partitions(docs)
    quantiles = [idx / num_partitions for idx in range(num_partitions)]
    min_id, boundaries = docs.agg(
        F.min("doc_id"),
        percentile_approx("doc_id", quantiles, max(1000, 4 * num_partitions)),
    ).first()
    return sorted({min_id, *boundaries}) if boundaries else []


def range_partition_index(value: Column, boundaries: list[int]) -> Column:
    """Binary search for the index of the last boundary <= `value`; null gives `len(boundaries)`."""
    boundary_array = from_json(lit(str(boundaries)), "array<long>")
    steps = lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def advance(idx: Column, step: Column) -> Column:
        return when(get(boundary_array, idx + step) <= value, idx + step).otherwise(idx)

    return when(value.isNull(), len(boundaries)).otherwise(
        aggregate(steps, lit(0), advance)
    )


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_col: str,
    bucket_col: str,
    order_cols: list[str],
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `amount` within each group.

    Rows are ordered by `bucket_col`, then `order_cols`. A task processes one bucket of a group or
    one total per bucket, never the whole group at once.
    """

    def sum_preceding(value: Column, window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    totals_df = df.groupBy(group_col, bucket_col).agg(F.sum(amount).alias("total"))
    group_window = Window.partitionBy(group_col).orderBy(bucket_col)
    offsets_df = totals_df.select(
        group_col,
        bucket_col,
        sum_preceding(col("total"), group_window).alias(output_col),
    )
    local_sum = sum_preceding(
        amount, Window.partitionBy(group_col, bucket_col).orderBy(*order_cols)
    )
    return df.join(offsets_df, [group_col, bucket_col]).withColumn(
        output_col, col(output_col) + local_sum
    )


def lane(df: DataFrame, *columns: str | Column) -> Column:
    """Return a salt that distributes a group across all shuffle partitions.

    To join a group aggregate back, collect the salts in use and replicate it once per salt.
    """
    return pmod(xxhash64(*columns), shuffle_partitions(df)).cast("int")


def with_group_totals(
    df: DataFrame, group_col: str, salt_col: str, **totals: Column
) -> DataFrame:
    """Add aggregates for each non-null `group_col` value, using a join salted by `salt_col`."""
    salted_df = df.withColumn("lane", lane(df, salt_col))
    agg_exprs = (total.alias(name) for name, total in totals.items())
    totals_df = salted_df.groupBy(group_col).agg(
        collect_set("lane").alias("lane"), *agg_exprs
    )
    return salted_df.join(
        totals_df.withColumn("lane", explode("lane")), [group_col, "lane"]
    ).drop("lane")


def row_key(docs: DataFrame) -> Column:
    """Build a key that distinguishes rows despite null or repeated ids. Identical rows share it."""
    content_hash = xxhash64("text", to_json(pack_other_columns(docs, "text")))
    # A struct key would change type after a Parquet round trip, making the join shuffle twice.
    return concat_ws(":", "doc_id", content_hash).alias("row_key")


def repeat_rows(docs: DataFrame, decisions_df: DataFrame, copies: Column) -> DataFrame:
    """Replicate each distinct row by the sum of `copies` for its `row_key` in `decisions_df`."""
    counts_df = decisions_df.groupBy("row_key").agg(
        F.sum(copies.cast("long")).alias("copies")
    )
    distinct_df = docs.select(
        row_key(docs), pack_other_columns(docs).alias("row")
    ).dropDuplicates(["row_key"])
    selected_df = distinct_df.join(counts_df.filter(col("copies") > 0), "row_key")
    return selected_df.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
