"""Validate the key and check constraints that a database would enforce but Parquet does not."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)

from tokentrail.functions.compact import pack_hashes
from tokentrail.operators.dimensions import DIMENSIONS, LOOKUPS, Dimension, TableReader
from tokentrail.operators.joins import union_all
from tokentrail.schemas import FACT_ID_KEY, MAX_IDENTIFIER_LENGTH, MAX_NAME_LENGTH

STORED_SALE_KEY = ["transaction_hash", "token_id", "sold_at", "buyer_id"]


def _length_rules() -> dict[str, Column]:
    return {
        "market_too_long": length("market_name") > MAX_NAME_LENGTH,
        "action_too_long": length("action_name") > MAX_NAME_LENGTH,
        "hash_too_long": length("transaction_hash") > MAX_IDENTIFIER_LENGTH,
        "buyer_too_long": length("buyer") > MAX_IDENTIFIER_LENGTH,
    }


def serving_rules() -> dict[str, Column]:
    """Return the serving store's violation conditions for cleaned sales, keyed by rule name."""
    return {
        "hash_null": isnull("transaction_hash"),
        "action_null": isnull("action_name"),
        "market_null": isnull("market_name"),
        "token_null": isnull("token_id"),
        "price_negative": col("price") < 0,
    } | _length_rules()


def warehouse_rules() -> dict[str, Column]:
    """Return the warehouse's violation conditions for cleaned sales with a `seller` column."""
    return _length_rules() | {
        "seller_too_long": length("seller") > MAX_IDENTIFIER_LENGTH
    }


def first_violation(rules: dict[str, Column]) -> Column:
    """Return the name of the first rule that a row violates, or null."""
    return coalesce(*(when(is_violated, name) for name, is_violated in rules.items()))


def any_null(columns: Iterable[str]) -> Column:
    return reduce(operator.or_, map(isnull, columns))


def count_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Return (`rule`, `violations`) for row-level rules, evaluated in a single pass."""
    counts = df.agg(
        *(count_if(is_violated).alias(name) for name, is_violated in rules.items())
    )
    return counts.unpivot([], list(rules), "rule", "violations")


def count_duplicates(
    df: DataFrame, key_columns: list[Column | str], rule: str
) -> DataFrame:
    """Return (`rule`, `violations`), counting total rows minus distinct keys."""
    return _sum_violations(df.groupBy(*key_columns).count(), col("count") - 1, rule)


def count_orphans(df: DataFrame, id_column: str, dimension_df: DataFrame) -> DataFrame:
    """Return (`rule`, `violations`) for rows with a non-null `id_column` not in `dimension_df`."""
    id_counts = df.filter(col(id_column).isNotNull()).groupBy(id_column).count()
    orphans = id_counts.join(
        dimension_df.toDF(id_column, "member"), id_column, "left_anti"
    )
    return _sum_violations(
        orphans, col("count"), f"{id_column.removesuffix('_id')}_missing"
    )


def _sum_violations(df: DataFrame, violations: Column, rule: str) -> DataFrame:
    return df.agg(
        lit(rule).alias("rule"), zeroifnull(F.sum(violations)).alias("violations")
    )


def _combine_findings(table_name: str, counts: Iterable[DataFrame]) -> DataFrame:
    return union_all(counts).select(
        lit(table_name).alias("table_name"), "rule", "violations"
    )


def _check_foreign_keys(
    df: DataFrame, dimensions: Iterable[Dimension], read_table: TableReader
) -> list[DataFrame]:
    return [
        count_orphans(df, role.id_column, read_table(dimension.table))
        for dimension in dimensions
        for role in dimension.roles
    ]


def audit_dimension(dimension: Dimension, read_table: TableReader) -> DataFrame:
    """Return (`table_name`, `rule`, `violations`) for a lookup or dimension table."""
    dimension_df = read_table(dimension.table).toDF("member_id", "member")
    rules = {"null_value": any_null(dimension_df.columns)}
    if dimension.limit is not None:
        rules["too_long"] = ~dimension.fits(col("member"))
    counts = [
        count_violations(dimension_df, rules),
        count_duplicates(dimension_df, ["member_id"], "id_repeated"),
        count_duplicates(
            dimension_df, [dimension.key(col("member"))], "member_repeated"
        ),
    ]
    return _combine_findings(dimension.table, counts)


def audit_serving(read_table: TableReader) -> DataFrame:
    """Return (`table_name`, `rule`, `violations`) for the four serving tables."""
    trades = read_table("serving_trades")
    rules = {
        "null_value": any_null(trades.columns),
        "too_long": length("transaction_hash") > MAX_IDENTIFIER_LENGTH,
        "price_negative": col("price") < 0,
    }
    counts = [
        count_violations(trades, rules),
        count_duplicates(trades, ["transaction_id"], "id_repeated"),
        count_duplicates(pack_hashes(trades), STORED_SALE_KEY, "sale_repeated"),
        *_check_foreign_keys(trades, LOOKUPS, read_table),
    ]
    lookup_findings = (audit_dimension(lookup, read_table) for lookup in LOOKUPS)
    return union_all([_combine_findings("serving_trades", counts), *lookup_findings])


def audit_star(read_table: TableReader) -> DataFrame:
    """Return (`table_name`, `rule`, `violations`) for the fact table and its four dimensions."""
    facts = read_table("transactions_fact")
    counts = [
        count_violations(
            facts, {"null_value": any_null(facts.drop("seller_id").columns)}
        ),
        count_duplicates(facts, FACT_ID_KEY, "key_repeated"),
        *_check_foreign_keys(facts, DIMENSIONS, read_table),
    ]
    dimension_findings = (
        audit_dimension(dimension, read_table) for dimension in DIMENSIONS
    )
    return union_all(
        [_combine_findings("transactions_fact", counts), *dimension_findings]
    )


def require_no_violations(findings: DataFrame) -> None:
    """Raise ValueError if an audit found any violation."""
    if failed_checks := findings.filter(col("violations") > 0).collect():
        details = ", ".join(
            f"{row.table_name}.{row.rule}: {row.violations}" for row in failed_checks
        )
        raise ValueError(f"Constraints are violated: {details}")
