"""Parse raw sales into typed rows with a USD price.

The serving store and the warehouse clean the same files with different rules, each defined by a
`CleaningProfile`. Cleaning never shuffles or deduplicates rows.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnull, struct, when

from tokentrail.functions.prices import is_excluded, to_cents, usd_lenient, usd_strict
from tokentrail.functions.text import empty_to_null, parse_token
from tokentrail.functions.times import parse_time
from tokentrail.schemas import RAW_FIELDS, SALE_FIELDS

KEPT = "kept"
TEXT_FIELDS = ["transaction_hash", "action_name", "market_name", "buyer"]


@dataclass(frozen=True)
class CleaningProfile:
    """A set of cleaning rules: the required raw fields and the price parser."""

    name: str
    required: tuple[str, ...]
    read_price: Callable[[Column], Column]
    exact_zero: bool = False

    def with_exact_zero(self) -> CleaningProfile:
        """Return a copy of this profile that does not mistake prices such as "10 ETH" for zero."""
        return replace(self, exact_zero=True)

    def is_incomplete(self) -> Column:
        return reduce(
            operator.or_, (empty_to_null(col(name)).isNull() for name in self.required)
        )

    def is_excluded(self) -> Column:
        return is_excluded(col("price_text"), self.exact_zero)

    def outcome(self, price_column: str) -> Column:
        """Return the first rejection reason for a row from `parse_fields`, or "kept" if valid."""
        return (
            when(self.is_incomplete(), "missing_field")
            .when(self.is_excluded(), "excluded_price")
            .when(isnull("sold_at"), "bad_time")
            .when(isnull("token_id") & ("token_text" in self.required), "bad_token")
            .when(isnull(price_column), "no_amount")
            .otherwise(KEPT)
        )


SERVING = CleaningProfile(
    "serving", ("price_text", "buyer"), lambda text: to_cents(usd_lenient(text))
)
WAREHOUSE = CleaningProfile("warehouse", tuple(RAW_FIELDS), usd_strict)
PROFILES = (SERVING, WAREHOUSE)


def with_parsed(rows: DataFrame, **parsed_columns: Column) -> DataFrame:
    """Add columns that are expensive to compute and will be filtered on.

    Catalyst inlines a projected expression into every filter that uses it. A generator's output is
    not inlined, so each string is parsed only once.
    """
    parsed_struct = struct(
        *(value.alias(name) for name, value in parsed_columns.items())
    )
    return rows.drop(*parsed_columns).select("*", inline(array(parsed_struct)))


def parse_fields(raw: DataFrame, **price_profiles: CleaningProfile) -> DataFrame:
    """Add `sold_at`, `token_id` and one price column per keyword, parsed with the given profile."""
    return with_parsed(
        raw,
        sold_at=parse_time(col("time_text")),
        token_id=parse_token(col("token_text")),
        **{
            name: profile.read_price(col("price_text"))
            for name, profile in price_profiles.items()
        },
    )


def classify_rows(raw: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Add `sold_at`, `token_id`, `price` and `outcome` to every row, preserving the raw columns."""
    return parse_fields(raw, price=profile).withColumn(
        "outcome", profile.outcome("price")
    )


def rejected(raw: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Return the raw rows that `profile` rejects, unchanged."""
    return (
        classify_rows(raw, profile).filter(col("outcome") != KEPT).select(*raw.columns)
    )


def clean(raw: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Return `file_name` and the seven typed fields of valid rows, with empty strings as null."""
    return (
        classify_rows(raw, profile)
        .filter(col("outcome") == KEPT)
        .withColumns({name: empty_to_null(col(name)) for name in TEXT_FIELDS})
        .select("file_name", *SALE_FIELDS)
    )
