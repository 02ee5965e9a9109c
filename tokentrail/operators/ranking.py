"""Ranking, top-N selection and deduplication within groups."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def ranked(
    df: DataFrame, group_cols: list[str], order: list[Column | str]
) -> DataFrame:
    """Add `place`, the 1-based rank per group. Intended for aggregates; `top` handles any input."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("place", row_number().over(window))


def top(
    df: DataFrame, group_cols: list[str], order: list[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows of each group, with their rank in `place`.

    Spark applies the limit in each map task before the shuffle, so large groups are safe.
    """
    return ranked(df, group_cols, order).filter(col("place") <= count)


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Return the first row per key by `order`, using an aggregate to deduplicate map-side."""
    return _one_per_key(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Return the last row per key by `order`."""
    return _one_per_key(df, keys, order, F.max)


def _one_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order, *other_cols)).alias("_chosen")
    )
    return deduplicated.select(
        *(name if name in keys else f"_chosen.{name}" for name in df.columns)
    )
