"""A repeat-sales price index (Bailey, Muth and Nourse, 1963).

Comparing only sales of the same token controls for changes in the mix of rare and common tokens.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log

from tokentrail.functions.times import truncate_to_month
from tokentrail.operators.ownership import resales

BASE_VALUE = 100


def repeat_sales_index(trades: DataFrame) -> DataFrame:
    """Estimate the monthly index by least squares; the earliest month with a sale pair is 100.

    The index is null for months that no chain of resales connects to that base month.
    """
    # Aggregate in Spark and collect only the sufficient statistics for least squares. The driver
    # receives one row per pair of calendar months, regardless of the number of sales.
    month_pairs = (
        resales(trades.filter(col("price") > 0))
        .groupBy(
            truncate_to_month("previous_at").alias("earlier"),
            truncate_to_month("sold_at").alias("later"),
        )
        .agg(
            count("*").alias("pairs"),
            F.sum(log("price") - log("previous_price")).alias("growth"),
        )
        .filter(col("earlier") != col("later"))
        .toArrow()
    )
    return trades.sparkSession.createDataFrame(_solve_normal_equations(month_pairs))


def _solve_normal_equations(month_pairs: pa.Table) -> pa.Table:
    """Solve the normal equations, whose matrix is the Laplacian of the graph of months."""
    months, month_indices = np.unique(
        [month_pairs["earlier"], month_pairs["later"]], return_inverse=True
    )
    earlier_idx, later_idx = month_indices.reshape(2, -1)
    pair_counts, log_growth = np.zeros((2, len(months), len(months)))
    pair_counts[earlier_idx, later_idx] = pair_counts[later_idx, earlier_idx] = (
        month_pairs["pairs"]
    )
    log_growth[earlier_idx, later_idx] = month_pairs["growth"]

    connected = np.arange(len(months)) == 0
    while (frontier := pair_counts[connected].any(axis=0) & ~connected).any():
        connected |= frontier

    free_idx = np.flatnonzero(connected)[1:]
    laplacian = np.diag(pair_counts.sum(axis=0)) - pair_counts
    net_growth = log_growth.sum(axis=0) - log_growth.sum(axis=1)
    log_levels = np.zeros(len(months))
    log_levels[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], net_growth[free_idx]
    )
    return pa.table(
        {
            "sale_month": pa.array(months, pa.date32()),
            "pair_count": pair_counts.sum(axis=0).astype("int64"),
            "index_value": pa.array(BASE_VALUE * np.exp(log_levels), mask=~connected),
        }
    )
