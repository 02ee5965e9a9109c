"""Union and join helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `aggregate_df` (one row per key) while allowing skew join optimization.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    An aggregate is already partitioned by its keys and would not be reshuffled, leaving a hot key
    in a single task. Joining on a struct of the keys hides that partitioning. Null keys match.
    """
    join_key = struct(*keys)
    keyed_aggregate = aggregate_df.withColumn("_key", join_key).drop(*keys)
    return (
        df.withColumn("_key", join_key).join(keyed_aggregate, "_key", how).drop("_key")
    )
