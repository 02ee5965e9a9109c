"""Test reports, audits and analyses against hand-computed results for three synthetic datasets."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tests.awkward import write_tables
from tests.builders import (
    at,
    make_batch_name,
    make_listing_page,
    make_listing_row,
    make_page_row,
    raw_row,
    make_trade,
)
from tests.comparing import collect_rows
from tokentrail.catalog import QUERIES
from tokentrail.quality.rows import reject_reasons
from tokentrail.sources.tables import read_table

ANN, BOB, CY, STRANGER = 1, 2, 3, 9
LOOKUPS = {
    "serving_addresses": [(ANN, "ann"), (BOB, "bob"), (CY, "cy")],
    "serving_markets": [(1, "A"), (2, "B")],
    "serving_actions": [(1, "Bought")],
}
JAN, FEB, OCT, NOV, DEC = (date(2024, month, 1) for month in (1, 2, 10, 11, 12))
LAST_WEEK = {"codes": (0,)}

# The last week starts at T3. Sales 3 and 6 occur 3,600 and 3,599 seconds after the token's previous
# sale, and sales 5 and 6 are priced at exactly five times and one fifth of the daily median.
T1 = at("2024-10-31 23:59:59")
T2 = at("2024-12-13 23:00")
T3 = at("2024-12-14")
T6 = at("2024-12-14 00:59:59")
T7 = at("2024-12-14 12:00")
T8 = at("2024-12-16")
LEDGER = [
    make_trade(1, str(T1), 1, ANN, 100),
    make_trade(2, str(T2), 1, BOB, 160, market=2),
    make_trade(4, str(T3), 1, ANN, 40),
    make_trade(3, str(T3), 1, ANN, 40),
    make_trade(5, str(T3), 2, CY, 200, market=2),
    make_trade(6, str(T6), 2, STRANGER, 8, market=7),
    make_trade(7, str(T7), 3, BOB, 0),
    make_trade(8, str(T8), 3, CY, -5),
]
DECEMBER_LEVEL = (160 * 40 * 40 * 200 * 8) ** (1 / 5)

# Each market has a volume of 10 in January, and their February volumes sum to zero. Ann buys back
# token 1 after exactly 30 days, and token 2 one second later.
TIES = [
    (1, "x", at("2024-01-01"), 1, ANN, 1, Decimal(10), 1),
    (2, "x", at("2024-01-01"), 1, ANN, 2, Decimal(10), 2),
    (3, "x", at("2024-01-01"), 1, ANN, 2, Decimal(0), 1),
    make_trade(4, "2024-01-02", 1, BOB, 0),
    make_trade(5, "2024-01-02", 2, BOB, 0),
    make_trade(6, "2024-02-01", 1, ANN, 5),
    make_trade(7, "2024-02-01 00:00:01", 2, ANN, -5, market=2),
]

TEN = at("2025-01-01 10:00")
THIRD = at("2025-01-03")
RAW = [
    raw_row(str(TEN), "ann", "1", "1.5 ETH ($3,000.00)", hash="a"),
    raw_row(str(TEN), "ANN", "1", "2,000 USDC", hash="a"),
    raw_row("2025-01-01 10:59:59", "bob", "2", "10 ETH ($31,500.00)", hash="b"),
    raw_row("2025-01-01 09:59:59", "bob", "2", "2 ETH", hash="c"),
    raw_row(
        str(TEN), "ann", "1", "1.5 ETH ($3,000.00)", hash="a", file=make_batch_name(4)
    ),
    raw_row(
        str(THIRD),
        "bob",
        "1",
        "3,500.5 USDC",
        hash="d",
        market="Mall",
        file=make_batch_name(4),
    ),
    raw_row(
        "2024-12-31 00:00:00", "cy", "x", "7.5 USDC", hash="e", file=make_batch_name(4)
    ),
    raw_row(str(THIRD), "cy", "3", " 2 WETH ", hash=None, file=make_batch_name(4, 2)),
    raw_row("yesterday", "cy", "3", file=make_batch_name(4, 2)),
]


def reply(
    fetch_id: int,
    token_id: int,
    fetch_date: str,
    rarity_rank: int,
    *traits: tuple,
    status: int = 200,
) -> tuple:
    attributes = [
        {"trait_type": trait_type, "value": value} for trait_type, value in traits
    ]
    metadata = json.dumps({"image": f"{token_id}.png", "attributes": attributes})
    payload = json.dumps(
        {"token_id": str(token_id), "rarity_rank": rarity_rank, "metadata": metadata}
    )
    return fetch_id, token_id, at(fetch_date), status, payload


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    responses = [
        reply(1, 1, "2024-12-14", 1000, ("Fur", "Red"), ("Eyes", 2), ("Hat", "")),
        reply(2, 2, "2024-12-01", 1001, ("Fur", "Red"), ("Fur", "Red")),
        reply(3, 2, "2024-11-01", 5, ("Hat", "Old")),
        reply(4, 2, "2024-11-15", 5),
        reply(5, 3, "2024-12-20", 7, status=404),
    ]
    listing_html = make_listing_page(
        [make_listing_row(*RAW[i][1:]) for i in (0, 0, 5, 8)]
    )
    pages = [
        make_page_row(1, listing_html),
        make_page_row(2, listing_html, 503),
        make_page_row(3, None, number=3),
        make_page_row(4, None, None, crawl=2),
    ]
    datasets = {
        "ledger": LOOKUPS | {"serving_trades": LEDGER, "token_payloads": responses},
        "ties": LOOKUPS | {"serving_trades": TIES},
        "raw": {"raw_trades": RAW, "listing_pages": pages},
    }
    return {
        name: write_tables(tmp_path_factory.mktemp(name), **datasets[name])
        for name in datasets
    }


def make_case(
    name: str, folder: str, expected: list[tuple], where: str = "true", **options
):
    return pytest.param(name, folder, options, where, expected, id=f"{name}-{folder}")


CASES = [
    make_case(
        "rolling_summary",
        "ledger",
        [
            (date(2024, 11, 6), 7, 100, 100, 1, "1", 100),
            (date(2024, 11, 7), 7, 0, 0, 0, "N/A", 0),
            (date(2024, 12, 16), 7, 443, 63.285714, 7, "2", 200),
        ],
        "window_days = 7 AND end_day IN ('2024-11-06', '2024-11-07', '2024-12-16')",
    ),
    make_case(
        "rolling_summary",
        "ties",
        [(JAN, days, 20, 6.666667, 3, "1", 10) for days in (7, 30, 365)],
        "end_day = '2024-01-01'",
    ),
    make_case(
        "wallet_volumes",
        "ledger",
        [(0, "ann", 80, 2, 40, 1), (0, "bob", 0, 1, 35, 2), (0, "cy", 195, 2, 8, 1)],
        **LAST_WEEK,
    ),
    make_case(
        "marketplace_share",
        "ledger",
        [(0, "A", 7500 / 275, 80), (0, "B", 20_000 / 275, 20)],
        **LAST_WEEK,
    ),
    make_case(
        "marketplace_share",
        "ties",
        [(0, "A", None, 50), (0, "B", None, 50)],
        as_of=at("2024-02-02"),
        **LAST_WEEK,
    ),
    make_case(
        "monthly_market_trend",
        "ledger",
        [
            (OCT, "A", 1, 100, 1, 1, None),
            (DEC, "B", 2, 360, 360 / 435, 1, None),
            (DEC, "A", 4, 75, 75 / 435, 2, None),
        ],
    ),
    make_case(
        "monthly_market_trend",
        "ties",
        [
            (JAN, "A", 4, 10, 0.5, 1, None),
            (JAN, "B", 1, 10, 0.5, 2, None),
            (FEB, "A", 1, 5, None, 1, -0.5),
            (FEB, "B", 1, -5, None, 2, -1.5),
        ],
    ),
    make_case(
        "marketplace_flows",
        "ledger",
        [
            ("A", "B", 1, 1, 60, 1 / 3),
            ("A", "A", 2, 0, -5, 2 / 3),
            ("B", "A", 1, 0, -120, 1),
        ],
    ),
    make_case(
        "resale_cards",
        "ledger",
        [
            (0, 1, "1", 0, "ann", "1.png", "1000"),
            (0, 2, "3", -5, "bob", None, "N/A"),
            (0, 3, "1", -120, "bob", "1.png", "1000"),
            (0, 4, "2", -192, "cy", "2.png", "1001"),
        ],
        **LAST_WEEK,
    ),
    make_case(
        "wallet_pairs",
        "ledger",
        [
            (ANN, BOB, 1, 1, 200, 1, T3),
            (BOB, CY, 1, 0, -5, 1, T8),
            (CY, STRANGER, 1, 0, 8, 1, T6),
        ],
    ),
    make_case(
        "daily_price_series",
        "ledger",
        [
            (date(2024, 12, 14), 5, 288, 4, 8, 40, 200, 8),
            (date(2024, 12, 15), 0, 0, 0, None, None, None, 8),
            (date(2024, 12, 16), 1, -5, 1, None, None, None, 8),
        ],
        "sale_day >= '2024-12-14'",
    ),
    make_case("price_outliers", "ledger", [(7, 3, T7, 0, 40, "low")]),
    make_case(
        "rarity_price_bands",
        "ledger",
        [
            (OCT, 1, 1, 1, 100, 100),
            (DEC, 0, 2, 1, -5, -2.5),
            (DEC, 1, 3, 1, 240, 40),
            (DEC, 2, 2, 1, 208, 104),
        ],
    ),
    make_case(
        "trait_premiums",
        "ledger",
        [
            ("Fur", "Red", 6, 2, 1),
            ("Eyes", "2", 4, 1, (160 * 40 * 40 / DECEMBER_LEVEL**3) ** 0.25),
        ],
    ),
    make_case(
        "token_traits",
        "ledger",
        [(1, "Eyes", "2", 1, 0.5), (1, "Fur", "Red", 2, 1), (2, "Fur", "Red", 2, 1)],
    ),
    make_case(
        "token_details",
        "ledger",
        [("2", 2, "2.png", 1001, [{"trait_type": "Fur", "trait_value": "Red"}])],
        token_id=2,
    ),
    make_case("token_details", "ledger", [], token_id="3"),
    make_case("token_metadata", "ledger", [(1, "1", "1.png", 1000)], token_id=1),
    make_case(
        "metadata_history",
        "ledger",
        [
            (2, 1, at("2024-11-01"), at("2024-12-01"), "2.png", 5),
            (2, 2, at("2024-12-01"), None, "2.png", 1001),
        ],
        "token_id = 2",
    ),
    make_case(
        "stale_metadata",
        "ledger",
        [
            (2, 2, T6, at("2024-12-01"), at("2024-12-01"), "sold_since"),
            (3, 2, T8, at("2024-12-20"), None, "never_found"),
        ],
    ),
    make_case(
        "resale_ledger",
        "ledger",
        [
            (2, 1, T2, ANN, BOB, 160, 100, 60, 3_711_601),
            (3, 1, T3, BOB, ANN, 40, 160, -120, 3600),
            (4, 1, T3, ANN, ANN, 40, 40, 0, 0),
            (6, 2, T6, CY, STRANGER, 8, 200, -192, 3599),
            (8, 3, T8, BOB, CY, -5, 0, -5, 129_600),
        ],
    ),
    make_case(
        "ownership_spells",
        "ledger",
        [
            (1, 1, ANN, T1, T2, 100, 1),
            (1, 2, BOB, T2, T3, 160, 1),
            (1, 3, ANN, T3, None, 40, 2),
        ],
        "token_id = 1",
    ),
    make_case(
        "token_performance",
        "ledger",
        [
            (1, 4, 2, 100, 40, 60, 120),
            (2, 2, 2, 200, 8, -192, 192),
            (3, 2, 2, 0, -5, -5, 5),
        ],
    ),
    make_case(
        "holding_periods",
        "ledger",
        [
            (DEC, "hour", 1, 0, -192, -192),
            (DEC, "day", 1, 0, -120, -120),
            (DEC, "week", 1, 0, -5, -5),
            (DEC, "year", 1, 1, 60, 60),
        ],
    ),
    make_case(
        "wallet_profit",
        "ledger",
        [
            (ANN, "ann", 180, 200, 60, 2, 1, 40),
            (BOB, "bob", 160, 35, -125, 2, 0, 0),
            (CY, "cy", 195, 8, -192, 1, 1, -5),
            (STRANGER, None, 8, 0, 0, 0, 1, 8),
        ],
    ),
    make_case(
        "holder_concentration",
        "ledger",
        [(OCT, 1, 1, 1, 1, 1), (NOV, 1, 1, 1, 1, 1), (DEC, 3, 3, 3, 1, 1)],
    ),
    make_case(
        "buyer_cohorts",
        "ledger",
        [(OCT, 0, 1, 100, 1), (OCT, 2, 1, 80, 1), (DEC, 0, 3, 363, 1)],
    ),
    make_case(
        "bundle_purchases", "ties", [("x", ANN, at("2024-01-01"), 2, [1, 2], 20)]
    ),
    make_case("round_trip_sales", "ledger", [(3, 1, ANN, 40, 2, 3600, 0)]),
    make_case("round_trip_sales", "ties", [(6, 1, ANN, 5, 4, 2_592_000, 0)]),
    make_case(
        "reject_reasons",
        "raw",
        [
            ("serving", make_batch_name(4), "kept", 3),
            ("serving", make_batch_name(4, 2), "no_amount", 1),
            ("serving", make_batch_name(4, 2), "bad_time", 1),
            ("warehouse", make_batch_name(4), "kept", 2),
            ("warehouse", make_batch_name(4), "bad_token", 1),
            ("warehouse", make_batch_name(4, 2), "missing_field", 1),
            ("warehouse", make_batch_name(4, 2), "bad_time", 1),
        ],
        f"file_name >= '{make_batch_name(4)}'",
    ),
    make_case(
        "reconcile_profiles",
        "raw",
        [
            (date(2024, 12, 31), 0, 1, 0, 7.5, 0),
            (date(2025, 1, 1), 2, 1, 0, 8000, 6000),
            (date(2025, 1, 3), 1, 0, 0, 3500.5, 3500.5),
        ],
    ),
    make_case(
        "dedupe_sales",
        "raw",
        [
            ("a", 1, TEN, "ann", make_batch_name(2), 2000, 3, 2, 2),
            ("d", 1, THIRD, "bob", make_batch_name(4), 3500.5, 1, 1, 1),
        ],
    ),
    make_case(
        "check_batch_constraints",
        "raw",
        [("token_null", 1, 5), ("fact_key_repeated", 1, 5)],
        "violations > 0",
    ),
    make_case(
        "crawl_audit",
        "raw",
        [(1, 3, 2, 2, 4, 1, TEN, THIRD), (2, 1, 1, 1, 0, 0, None, None)],
    ),
    make_case(
        "batch_calendar",
        "raw",
        [
            (date(2025, 1, 2), 1, 4, 1, at("2025-01-02 01:00"), at("2025-01-02 01:00")),
            (date(2025, 1, 3), 0, 0, 0, None, None),
            (date(2025, 1, 4), 2, 5, 2, at("2025-01-04 01:00"), at("2025-01-04 02:00")),
        ],
    ),
    make_case(
        "late_sales_audit",
        "raw",
        [
            (make_batch_name(2), None, 2, 0, 0, 0, 0),
            (make_batch_name(4), TEN, 1, 1, 1, 1, 7.5),
        ],
    ),
    make_case("implied_eth_rate", "raw", [(TEN, 3, 13, 37_500, 37_500 / 13)]),
    make_case(
        "price_unquoted_sales",
        "raw",
        [
            ("c", 2, at("2025-01-01 09:59:59"), 2, None, None),
            (None, 3, THIRD, 2, TEN, 75_000 / 13),
        ],
    ),
    make_case(
        "raw_top_resales",
        "raw",
        [(3, 1, "1", 1000, "ANN"), (3, 2, "1", 500.5, "ann"), (3, 3, "1", 0, "ann")],
        codes=(3,),
    ),
    make_case(
        "bi_dashboard_extracts",
        "raw",
        [
            ("market_days", 2, 2, 6500.5),
            ("token_months", 1, 2, 6500.5),
            ("buyer_months", 2, 2, 6500.5),
        ],
    ),
    make_case(
        "star_totals",
        "raw",
        [
            (None, "Bazaar", None, 1, 3000, 3000, 1, 1, 1),
            (None, "Mall", None, 1, 3500.5, 3500.5, 1, 1, 1),
            (None, None, None, 2, 6500.5, 3250.25, 2, 2, 1),
        ],
        "sale_month IS NULL AND action_name IS NULL",
    ),
]


def normalize_rows(rows: list[tuple]) -> list[tuple]:
    def normalize_value(value):
        return (
            round(float(value), 8) + 0.0
            if isinstance(value, int | float | Decimal)
            else value
        )

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)


@pytest.mark.parametrize(("name", "folder", "options", "where", "expected"), CASES)
def test_query_returns_expected_rows(
    spark, folders, name, folder, options, where, expected
):
    result_df = QUERIES[name](spark, folders[folder], **options).filter(where)
    assert normalize_rows(collect_rows(result_df)) == normalize_rows(expected)


def test_wash_trade_signals_flag_expected_sales(spark, folders):
    scored_rows = (
        QUERIES["wash_trade_scores"](spark, folders["ledger"]).toArrow().to_pylist()
    )
    signals = {
        row["transaction_id"]: {name for name in row if row[name] is True}
        for row in scored_rows
    }
    buyback_signals = {"mutual_pair", "round_trip"}
    expected_signals = {
        2: buyback_signals,
        3: buyback_signals,
        5: {"inflated_price"},
        6: {"quick_resale"},
    }
    assert signals == dict.fromkeys(range(1, 9), set()) | expected_signals
    assert {row["transaction_id"] for row in scored_rows if row["score"]} == set(
        expected_signals
    )


def test_rejected_rows_are_quarantined_unchanged(spark, folders, tmp_path):
    reject_reasons(read_table(spark, folders["raw"], "raw_trades"), str(tmp_path))
    shared_reasons = {2: "excluded_price", 3: "no_amount", 8: "bad_time"}
    reasons = {
        "serving": shared_reasons | {7: "no_amount"},
        "warehouse": shared_reasons
        | {1: "no_amount", 6: "bad_token", 7: "missing_field"},
    }
    expected = [
        (*RAW[i], profile, reason)
        for profile in reasons
        for i, reason in reasons[profile].items()
    ]
    actual = collect_rows(spark.read.parquet(str(tmp_path)).drop("part"))
    assert normalize_rows(actual) == normalize_rows(expected)


def test_chronological_returns_sorted_rows(spark, awkward_dir):
    rows = QUERIES["chronological"](spark, awkward_dir).toArrow().to_pylist()
    sort_columns = ("sold_at", "transaction_hash", "token_id", "buyer")
    sort_keys = [
        [(row[name] is not None, row[name]) for name in sort_columns] for row in rows
    ]
    assert len(sort_keys) > 1000 and sort_keys == sorted(sort_keys)


def test_rejects_json_with_injected_delimiters(spark, tmp_path):
    malformed_payloads = [
        '{"token_id":"2"},"x":1',
        '{"token_id":"3"}}] junk',
        '{"token_id":"4"},"document":{"token_id":"99"}',
        '{"token_id":"5"},"seal"] junk',
        '{"token_id":"6"},{}',
    ]
    malformed_metadata = (
        '{"image":"bad.png","attributes":[{"trait_type":"Fur","value":"Red"}]}] junk'
    )
    valid_payload = {
        "token_id": "1",
        "metadata": malformed_metadata,
        "normalized_metadata": {"image": "fallback.png"},
    }
    payloads = [
        (n, n, T1, 200, text)
        for n, text in enumerate([json.dumps(valid_payload), *malformed_payloads], 1)
    ]
    folder = write_tables(tmp_path, token_payloads=payloads)
    assert collect_rows(QUERIES["token_metadata"](spark, folder)) == [
        (1, "1", "fallback.png", None)
    ]
    assert QUERIES["token_traits"](spark, folder).isEmpty()
