"""Display formatting for dashboard values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    floor,
    format_number,
    left,
    lit,
    right,
    when,
)

NOT_AVAILABLE = "N/A"


def short_address(address: Column) -> Column:
    """Abbreviate a wallet address, e.g. "0x79Df...1C84"."""
    return concat(left(address, lit(6)), lit("..."), right(address, lit(4)))


def format_thousands(number: Column) -> Column:
    """Format a number as an integer with comma thousands separators."""
    return format_number(number, 0)


def whole_dollars(amount: Column) -> Column:
    """Format an amount rounded down to whole dollars, e.g. "1,234 USD"."""
    return concat(format_thousands(floor(amount.cast("decimal(38,6)"))), lit(" USD"))


def dollars_and_cents(price: Column) -> Column:
    """Format a price with exactly two decimal places, e.g. "1234.50 USD"."""
    return concat(price.cast("decimal(38,2)").cast("string"), lit(" USD"))


def format_day(timestamp: Column) -> Column:
    return date_format(timestamp, "yyyy-MM-dd")


def rarity_label(rank: Column) -> Column:
    """Format the rank as a string, or "N/A" for an unranked token (null or zero rank)."""
    return when(rank != 0, rank.cast("string")).otherwise(NOT_AVAILABLE)
