"""Test column expressions. All input strings, including the malformed ones, are synthetic."""

from decimal import Decimal

from pyspark.sql.functions import col

from tests.builders import at, make_df, raw_row, parse_utc
from tests.comparing import collect_rows
from tokentrail.functions import display, prices, text, times
from tokentrail.functions.documents import (
    get_variant_field,
    get_integer_digits,
    parse_json_document,
    get_string_value,
)
from tokentrail.operators.cleaning import SERVING, WAREHOUSE, classify_rows, clean

# Expected (serving, warehouse) amounts for each raw price string; None means the row is dropped.
PRICES = {
    "12.5 ETH ($41,234.56)": ("41234.56", 41234.56),
    "0 ETH ($0.00)": (None, None),
    "0 WETH ($0.00)": (None, None),
    "5 EDC ($1.25)": (None, None),
    "10 ETH ($33,000.00)": (None, None),
    "12.50 ETH ($41,000.00)": (None, None),
    "0.00 USDC": ("0.00", 0.0),
    "1,500.25 USDC": ("1500.25", 1500.25),
    "2.5 USDT": ("2.50", 2.5),
    "1,500.25 USDC ($1,499.80)": ("1499.80", 1499.8),
    "5,000 USDC": ("5000.00", None),
    "12 ETH ($40,000)": ("40000.00", None),
    "3 GEM ($4.20)": ("4.20", 4.2),
    "3 GEM": (None, None),
    "1 ETH ($4.005)": ("4.01", 4.005),
    "1 ETH ($-4.005)": ("-4.01", None),
    "1 ETH ($x) ($2.50)": (None, 2.5),
    "1 ETH ($1e3)": (None, None),
    "1 ETH ($2.50": (None, None),
    "1.2.3 USDC": (None, 1.2),
    "1 ETH ($1000000000000000000.0)": (None, 1e18),
    "": (None, None),
    None: (None, None),
}


def assert_column_results(
    spark, column_fn, expected: dict, input_type: str = "string"
) -> None:
    input_df = make_df(spark, [(value,) for value in expected], f"value {input_type}")
    assert (
        dict(collect_rows(input_df.select("value", column_fn(col("value")))))
        == expected
    )


def get_retained_prices(spark, profile) -> dict:
    raw_df = make_df(
        spark,
        [raw_row(price=price, hash=repr(price)) for price in PRICES],
        "raw_trades",
    )
    prices_by_hash = dict(
        collect_rows(clean(raw_df, profile).select("transaction_hash", "price"))
    )
    return {
        price: prices_by_hash[repr(price)]
        for price in PRICES
        if repr(price) in prices_by_hash
    }


def test_serving_prices(spark):
    expected = {
        price: Decimal(usd) for price, (usd, _) in PRICES.items() if usd is not None
    }
    assert get_retained_prices(spark, SERVING) == expected


def test_warehouse_prices(spark):
    expected = {price: usd for price, (_, usd) in PRICES.items() if usd is not None}
    assert get_retained_prices(spark, WAREHOUSE) == expected


def test_exact_zero_rule_recovers_only_nonzero_amounts_ending_in_zero(spark):
    recovered = get_retained_prices(
        spark, SERVING.with_exact_zero()
    ).keys() - get_retained_prices(spark, SERVING)
    assert recovered == {"10 ETH ($33,000.00)", "12.50 ETH ($41,000.00)"}


def test_first_rejection_reason_takes_precedence(spark):
    cases = [
        (raw_row("never", "", "x", "0 ETH"), "missing_field", "missing_field"),
        (raw_row("never", "ann", "x", "0 ETH"), "excluded_price", "excluded_price"),
        (raw_row("never", "ann", "x", "1 GEM"), "bad_time", "bad_time"),
        (raw_row(token="x", price="1 GEM"), "no_amount", "bad_token"),
        (raw_row(market=None), "kept", "missing_field"),
    ]
    rows, expected_serving, expected_warehouse = zip(*cases, strict=True)
    raw_df = make_df(spark, rows, "raw_trades")
    assert (
        tuple(row.outcome for row in classify_rows(raw_df, SERVING).collect())
        == expected_serving
    )
    assert (
        tuple(row.outcome for row in classify_rows(raw_df, WAREHOUSE).collect())
        == expected_warehouse
    )


def test_parse_time_accepts_only_valid_timestamps_in_expected_format(spark):
    valid = ["2024-02-29 09:05:07", " 2024-02-29 9:05:07  ", "2024-02-29T09:05:07"]
    invalid = [
        "2023-02-29 09:05:07",
        "2024-02-29 24:00:00",
        "2024-02-29",
        "2024-2-29 09:05:07",
    ]
    invalid += ["2024-02-29 09:05:07Z", "2024-02-29 09:05:07\n", "now", "", None]
    expected = dict.fromkeys(valid, at("2024-02-29 09:05:07")) | dict.fromkeys(invalid)
    assert_column_results(spark, times.parse_time, expected)


def test_batch_name_encodes_utc_timestamp(spark):
    name = times.format_batch_name(at("2025-01-01 01:30:00+02:00"))
    assert name == "transactions_20241231_233000.csv"
    assert times.as_utc(at("2025-01-01")) == parse_utc("2025-01-01")
    assert_column_results(
        spark, times.batch_time, {name: at("2024-12-31 23:30"), "notes.csv": None}
    )


def test_token_id_parsing(spark):
    invalid = ["9" * 19, "-1", "+1", "1.0", "4 2", "42\n", "９", "", None]
    expected = {"007": 7, " 42 ": 42, "9" * 18: 10**18 - 1} | dict.fromkeys(invalid)
    assert_column_results(spark, text.parse_token, expected)
    assert_column_results(
        spark,
        text.token_from_label,
        {"Golem #42": "42", "a#1#2": "1", "a#": None, "a": None},
    )


def test_only_urls_starting_with_ipfs_scheme_are_rewritten(spark):
    gateway = "https://ipfs.io/ipfs/"
    unchanged = {url: url for url in ("IPFS://a", "https://x/ipfs://a", "", None)}
    assert_column_results(
        spark,
        text.ipfs_to_https,
        {"ipfs://a/ipfs://b": f"{gateway}a/{gateway}b"} | unchanged,
    )


def test_json_extraction_does_not_coerce_types(spark):
    def extract_field(document):
        return get_variant_field(parse_json_document(document), "$.a")

    null_cases = dict.fromkeys(
        ['{"a": "1"', '{"a": "1"} x', '[{"a": "1"}]', '{"a": null}', "", None]
    )
    string_cases = {'{"a": "1"}': "1", '{"a": 1}': None, '{"a": "x", "a": "y"}': "y"}
    integer_cases = {
        '{"a": "1"}': None,
        '{"a": -7}': "-7",
        '{"a": 7.0}': None,
        '{"a": 7e0}': None,
    }
    assert_column_results(
        spark,
        lambda document: get_string_value(extract_field(document)),
        null_cases | string_cases,
    )
    assert_column_results(
        spark,
        lambda document: get_integer_digits(extract_field(document)),
        null_cases | integer_cases,
    )


def test_mean_price_rounds_half_up_once(spark):
    cases = [
        (Decimal("0.01"), 20_000, Decimal("0.000001")),
        (Decimal("0.01"), 20_001, Decimal("0")),
        (Decimal("-0.01"), 20_000, Decimal("-0.000001")),
        (Decimal("3250"), 6, Decimal("541.666667")),
        (Decimal("0"), 0, None),
    ]
    totals_df = make_df(
        spark, [case[:2] for case in cases], "total decimal(30,2), sales bigint"
    )
    assert (
        collect_rows(
            totals_df.select("*", prices.mean_price(col("total"), col("sales")))
        )
        == cases
    )


def test_display_formatting(spark):
    dollar_cases = {
        Decimal("1234.99"): "1,234 USD",
        Decimal("-0.01"): "-1 USD",
        Decimal(0): "0 USD",
    }
    assert_column_results(spark, display.whole_dollars, dollar_cases, "decimal(20,2)")
    assert_column_results(
        spark,
        display.dollars_and_cents,
        {Decimal("1234.5"): "1234.50 USD"},
        "decimal(20,2)",
    )
    assert_column_results(
        spark, display.rarity_label, {1200: "1200", 0: "N/A", None: "N/A"}, "int"
    )
    assert_column_results(
        spark,
        display.short_address,
        {"0x123456789abc": "0x1234...9abc", "abc": "abc...abc"},
    )
