"""Exact medians for groups of any size.

Spark's built-in `median` holds a group's values in one task's memory. This module first uses a
mergeable quantile sketch to bound each group's median. A second pass counts the values below the
lower bound and sorts only the distinct values within the bounds.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, when

from tokentrail.session import stage

# The sketch's rank error is at most 1 / ACCURACY, so the margin always encloses the median.
ACCURACY = 20_000
MARGIN = 3 / ACCURACY


def exact_median(
    df: DataFrame, group_cols: list[str], amount_col: str, output_col: str
) -> DataFrame:
    """Return the median of the monetary column `amount_col` per group, as an exact decimal.

    For an even count, the two middle values are averaged. Null amounts and group keys are excluded.
    """
    values = df.select(*group_cols, col(amount_col).alias("_value")).dropna()
    approx_value = col("_value").cast("double")
    bounds = stage(
        values.groupBy(*group_cols).agg(
            count("*").alias("_size"),
            percentile_approx(
                approx_value, [0.5 - MARGIN, 0.5 + MARGIN], ACCURACY
            ).alias("_bracket"),
        )
    )
    # Values below the lower bound are grouped under null, which sorts first.
    candidate = when(approx_value >= col("_bracket")[0], col("_value")).alias("_value")
    value_counts = (
        values.join(bounds, group_cols)
        .filter(approx_value <= col("_bracket")[1])
        .groupBy(*group_cols, "_size", candidate)
        .count()
        .withColumn(
            "_rank",
            F.sum("count").over(Window.partitionBy(*group_cols).orderBy("_value")),
        )
    )
    midpoint_offset = 2 * col("_rank") - col("_size")
    lower = F.min(when(midpoint_offset >= 0, col("_value")))
    upper = F.min(when(midpoint_offset > 0, col("_value")))
    return value_counts.groupBy(*group_cols).agg(
        ((lower + upper) / 2).alias(output_col)
    )
