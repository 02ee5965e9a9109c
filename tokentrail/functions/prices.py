"""Amounts in scraped price text such as "12.5 ETH ($41,234.56)", and arithmetic on money."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    try_divide,
    when,
)

from tokentrail.schemas import PRICE

# Price text containing one of these indicates a free transfer or an unsupported currency.
EXCLUDED_PRICES = ("0 ETH", "0 WETH", "EDC")
# Corrected rule: match an ether amount only if it is exactly zero, so "10 ETH" is not excluded.
STRICT_EXCLUSION_PATTERN = r"\A *[0,.]+ W?ETH|EDC"

SIGNED_NUMBER_PATTERN = r"\A-?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)\z"
FRACTIONAL_NUMBER_PATTERN = r"(?<![0-9,])[0-9,]++\.[0-9]++"
GROUPED_NUMBER_PATTERN = r"[0-9][0-9,]*+(?:\.[0-9]++)?"
QUOTED_ETHER_PATTERN = (
    rf"\A *({GROUPED_NUMBER_PATTERN}) W?ETH \(\$({GROUPED_NUMBER_PATTERN})\) *\z"
)
UNQUOTED_ETHER_PATTERN = rf"\A *({GROUPED_NUMBER_PATTERN}) W?ETH *\z"


def is_excluded(price_text: Column, exact_zero: bool = False) -> Column:
    """Return whether the price indicates that the row is not a sale.

    By default this is a substring match, which also excludes valid prices such as "10 ETH". The
    stored totals were built that way; `exact_zero` applies the corrected rule instead.
    """
    if exact_zero:
        return price_text.rlike(STRICT_EXCLUSION_PATTERN)
    has_zero_eth, has_zero_weth, is_unsupported = (
        price_text.contains(text) for text in EXCLUDED_PRICES
    )
    return has_zero_eth | has_zero_weth | is_unsupported


def _extract_number_text(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract `group` from the first match of `pattern` and strip thousands separators."""
    return replace(regexp_extract(text, pattern, group), lit(","))


def usd_lenient(price_text: Column) -> Column:
    """Extract the USD amount as a numeric string using the serving rules, or return null.

    A dollar quote in parentheses takes precedence; otherwise USD stablecoins count at face value.
    """
    has_usd_quote = price_text.contains("(") & price_text.contains("$")
    amount = when(
        has_usd_quote, _extract_number_text(price_text, r"\(\$([^)]*+)\)")
    ).when(price_text.contains("USD"), regexp_replace(price_text, r"[^0-9.]+", ""))
    return regexp_substr(amount, lit(SIGNED_NUMBER_PATTERN))


def usd_strict(price_text: Column) -> Column:
    """Parse the USD amount as a double using the warehouse rules (fractional part required)."""
    amount = when(
        price_text.contains("($"),
        _extract_number_text(price_text, rf"\(\$({FRACTIONAL_NUMBER_PATTERN})\)"),
    ).when(
        price_text.contains("USD"),
        _extract_number_text(price_text, FRACTIONAL_NUMBER_PATTERN, 0),
    )
    return amount.try_cast("double")


def to_cents(amount: Column) -> Column:
    """Round `amount` to cents, half away from zero; return null on overflow."""
    return amount.try_cast(PRICE)


def parse_ether_quote(price_text: Column) -> tuple[Column, Column]:
    """Parse (ether, USD) from exactly "A ETH ($U)" or "A WETH ($U)"; otherwise return nulls."""
    ether, usd = (
        _extract_number_text(price_text, QUOTED_ETHER_PATTERN, group)
        for group in (1, 2)
    )
    return ether.try_cast("double"), usd.try_cast("double")


def parse_unquoted_ether(price_text: Column) -> Column:
    """Parse the ether amount from exactly "A ETH" or "A WETH"; otherwise return null."""
    return _extract_number_text(price_text, UNQUOTED_ETHER_PATTERN).try_cast("double")


def mean_price(total: Column, count: Column) -> Column:
    """Return `total / count` rounded half up to six decimals, or null if `count` is zero."""
    # At full precision Spark divides straight to six decimals, so the result is rounded only once.
    return F.round(try_divide(total.cast("decimal(38,2)"), count), 6)
