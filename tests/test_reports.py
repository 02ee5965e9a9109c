"""Report tests on a ledger of seven synthetic sales, with hand-calculated expected results."""

import json
from decimal import Decimal
from functools import partial
from unittest.mock import Mock

import pytest

from tests.awkward import write_tables
from tests.builders import at, make_trade
from tests.comparing import collect_rows
from tokentrail.operators import ownership
from tokentrail.operators.intervals import Intervals
from tokentrail.reports import documents, queries, resales, traders
from tokentrail.sources.tables import read_table
from tokentrail.steps.reporting import report_json

A, B, C, D = 1, 2, 3, 4
LEDGER = [
    make_trade(1, "2023-06-01", token=1, buyer=A, price=100),
    make_trade(2, "2024-03-01", token=1, buyer=B, price=250),
    make_trade(3, "2024-11-25", token=2, buyer=A, price=400, market=2),
    # Exactly on the seven-day boundary; the token's previous sale is outside the interval.
    make_trade(4, "2024-12-14", token=1, buyer=C, price=900, market=2),
    # A resale at a loss, then another sale of the same token with the same timestamp.
    make_trade(5, "2024-12-18", token=2, buyer=B, price=300),
    make_trade(6, "2024-12-18", token=2, buyer=D, price=500, market=3),
    # After `as_of`, and tied with sale 4 on price.
    make_trade(7, "2024-12-22", token=3, buyer=D, price=900, market=2),
]
ALL_TIME = Intervals(at("2024-12-21"), (3,))


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    payload = {
        "token_id": "1",
        "metadata": '{"image": "ipfs://one"}',
        "rarity_rank": 1200,
    }
    return write_tables(
        tmp_path_factory.mktemp("ledger"),
        serving_trades=LEDGER,
        serving_addresses=[(A, "A"), (B, "B"), (C, "C"), (D, "D")],
        serving_markets=[(1, "Bazaar"), (2, "Docks"), (3, "Fair")],
        token_payloads=[(1, 1, at("2024-06-01"), 200, json.dumps(payload))],
    )


@pytest.fixture
def read(spark, ledger):
    return partial(read_table, spark, ledger)


def test_period_summary(spark, ledger):
    assert sorted(collect_rows(queries.period_summary(spark, ledger))) == [
        (0, 2600, 650, 4, "1", 900),
        (1, 3000, 600, 5, "1", 900),
        (2, 3250, 541.666667, 6, "1", 900),
        (3, 3350, 478.571429, 7, "1", 900),
    ]


def test_summary_cards_include_empty_intervals(spark, ledger):
    assert sorted(
        collect_rows(queries.summary_cards(spark, ledger, at("2030-01-01"), (0, 3)))
    ) == [
        (0, "0 USD", "0 USD", "0", "0 USD", "N/A", None, "N/A"),
        (
            3,
            "3,350 USD",
            "478 USD",
            "7",
            "900 USD",
            "1",
            "https://ipfs.io/ipfs/one",
            "1200",
        ),
    ]


@pytest.mark.parametrize(
    ("count_ties_once", "sellers"),
    [(False, [("B", 1900, 3), ("A", 850, 3)]), (True, [("B", 1400, 2), ("A", 550, 2)])],
)
def test_top_buyers_and_sellers(read, count_ties_once, sellers):
    tables = read("serving_trades"), read("serving_addresses")
    top_traders_df = traders.top_buyers_sellers(*tables, ALL_TIME, 3, count_ties_once)
    result_df = top_traders_df.orderBy("side", "place").select(
        "address", "total_volume", "transaction_count"
    )
    assert collect_rows(result_df) == [
        ("D", 1400, 2),
        ("C", 900, 1),
        ("B", 550, 2),
        *sellers,
    ]


def test_marketplace_comparison(spark, ledger):
    assert collect_rows(
        queries.marketplace_comparison(spark, ledger, codes=(3,)).orderBy("place")
    ) == [
        (3, "Docks", 1, 2200, 733.333333, 3),
        (3, "Bazaar", 2, 650, 216.666667, 3),
        (3, "Fair", 3, 500, 500, 1),
    ]


def test_resales_use_full_history_before_interval_filter(spark, ledger):
    assert sorted(collect_rows(queries.top_resales(spark, ledger, codes=(0,)))) == [
        (0, 1, "1", 650, "B"),
        (0, 2, "2", 200, "B"),
        (0, 3, "2", -100, "A"),
    ]


def test_resales_with_unknown_seller_are_excluded_before_ranking(read):
    addresses_without_b_df = read("serving_addresses").filter("address <> 'B'")
    top_resales_df = resales.top_resales(
        read("serving_trades"), addresses_without_b_df, ALL_TIME, count=1
    )
    assert collect_rows(top_resales_df) == [(3, 1, "1", Decimal(150), "A")]


def test_token_history(spark, ledger):
    assert sorted(
        collect_rows(queries.token_history(spark, ledger, codes=(2,), token_id="1"))
    ) == [
        (2, 1, at("2024-12-14"), 900, "h4", "C"),
        (2, 2, at("2024-03-01"), 250, "h2", "B"),
    ]
    assert queries.token_history(spark, ledger, token_id=9999).isEmpty()


@pytest.mark.parametrize("token_id", [-1, 10_000, "x", "", 1.5, True, None])
def test_invalid_token_id_is_rejected(spark, ledger, token_id):
    with pytest.raises(ValueError, match="token id"):
        queries.token_history(spark, ledger, token_id=token_id)


@pytest.mark.parametrize("tables", ["ledger", "awkward_dir", "empty_dir"])
def test_published_documents_match_report_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {}
    for name, list_keys in documents.REPORT_LISTS.items():
        for code in range(4):
            expected[name, code] = {"interval": code} | {key: [] for key in list_keys}
        records = [
            row.asDict() for row in getattr(queries, name)(spark, data_dir).collect()
        ]
        for record in sorted(records, key=lambda record: record.pop("place", 1)):
            record.pop("label", None)
            key = f"top_{record.pop('side')}s" if "side" in record else "data"
            expected[name, record.pop("interval_code")][key].append(record)

    published = collect_rows(queries.publish_reports(spark, data_dir))
    assert len(published) == 16
    for name, code, record_count, body in published:
        assert json.loads(body) == expected[name, code]
        list_keys = documents.REPORT_LISTS[name]
        assert record_count == sum(len(expected[name, code][key]) for key in list_keys)


def test_republishing_overwrites_documents(spark, read, tmp_path):
    documents.publish_reports(read, ALL_TIME, str(tmp_path))
    documents.publish_reports(read, Intervals(at("2030-01-01"), (0,)), str(tmp_path))
    published_df = documents.read_published_reports(spark, str(tmp_path))
    assert collect_rows(published_df.filter("report = 'top_resales'")) == [
        ("top_resales", 0, 0, '{"interval":0,"data":[]}')
    ]


def test_publishing_computes_ownership_history_once(read, tmp_path, monkeypatch):
    along_spy = Mock(wraps=ownership.along)
    monkeypatch.setattr(ownership, "along", along_spy)
    documents.publish_reports(read, ALL_TIME, str(tmp_path))
    along_spy.assert_called_once()


def test_long_token_history_is_paginated(spark, read, tmp_path):
    documents.publish_token_pages(read, str(tmp_path), page_size=2)
    files = tmp_path.glob("token_pages/*.json")
    pages = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    hashes_by_page = {
        (page["token_id"], page["page"]): [
            sale["transaction_hash"] for sale in page["data"]
        ]
        for page in pages
    }
    assert hashes_by_page == {
        ("1", 1): ["h4", "h2"],
        ("1", 2): ["h1"],
        ("2", 1): ["h6", "h5"],
        ("2", 2): ["h3"],
        ("3", 1): ["h7"],
    }
    index = collect_rows(documents.read_token_page_index(spark, str(tmp_path)))
    assert (2, 3, "2024-11-25", "2024-12-18", "D", "500.00 USD") in index


def test_lookup_documents_per_token_and_interval(spark, ledger):
    bodies = {
        row[:2]: json.loads(row[3]) for row in collect_rows(report_json(spark, ledger))
    }
    assert len(bodies) == 12
    assert [len(bodies["1", code]["data"]) for code in range(4)] == [1, 1, 2, 3]
    assert bodies["1", 0] == {
        "token_id": "1",
        "interval": 0,
        "page": 1,
        "data": [
            {
                "sold_date": "2024-12-14T00:00:00.000Z",
                "price": 900,
                "transaction_hash": "h4",
                "buyer_address": "C",
            }
        ],
    }
