"""Validate sales and quarantine those that violate table constraints, as the first step of every load."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    when,
)

from tokentrail.operators.batches import ROW_ID, Batch, collect_months, stage_batch
from tokentrail.operators.constraints import first_violation
from tokentrail.sources.tables import quarantine


def validate_sales(sales: DataFrame, rules: dict[str, Column]) -> Batch:
    """Stage the sales, adding a `ROW_ID` and each row's first violated rule as `reason`.

    The batch measures are `unfit` (the invalid row count) and `months` (the months with valid sales).
    """
    is_valid = isnull("reason")
    return stage_batch(
        sales.withColumns(
            {"reason": first_violation(rules), ROW_ID: monotonically_increasing_id()}
        ),
        unfit=count("reason"),
        months=collect_months(when(is_valid, col("sold_at"))),
    )


def filter_valid_sales(validated: Batch) -> Batch:
    valid_sales = validated.rows.filter(isnull("reason")).drop("reason")
    return replace(
        validated, rows=valid_sales, size=validated.size - validated.measures["unfit"]
    )


def quarantine_invalid_rows(validated: Batch, path: str) -> None:
    quarantine(validated.rows.filter(isnotnull("reason")).drop(ROW_ID), path)
