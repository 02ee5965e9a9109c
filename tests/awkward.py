"""Generate a small edge-case dataset that is far dirtier than real data.

All data is synthetic, including the deliberately malformed CSV, JSON and price strings. It covers
key skew (one token has a third of all sales), heavy duplication, timestamp ties, values at every
length and time boundary, orphaned foreign keys and prices at the limits of their data type.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    make_arrow_table,
    at,
    make_listing_page,
    make_listing_row,
    make_page_row,
)
from tokentrail.schemas import RAW_HEADERS, TABLE_SCHEMAS

BATCH_TIMESTAMPS = [
    "20241223_010000",
    "20241223_150000",
    "20241226_010000",
    "20250105_010000",
]
BATCH_TIMESTAMPS += [
    "20250131_235959",
    "20250201_000000",
    "20250219_010000",
    "20250219_020000",
]
MARKETS = [
    "Bazaar",
    "bazaar",
    "Bazaar ",
    "Café",
    "CAFE",
    "Nüe",
    "nue",
    'a,"b"',
    "市場",
    "😀" * 25,
]
ACTIONS = ["Bought", "BOUGHT", "Bid Won", "Lent", "lent", "x" * 25]
WALLETS = [f"0x{letter * 3}{number}" for letter in "aAbB" for number in range(6)]
WALLETS += ["é", "E", "ｗ", "😀", "z" * 255]
EDGE_CASE_PRICES = [
    *(
        "0 ETH ($0.00)",
        " 0.0 WETH ($0.00)",
        "10 ETH ($33,000.00)",
        "12.50 WETH ($7.10)",
    ),
    *(
        "5 EDC ($1.25)",
        "0.00 USDC",
        "5,000 USDC",
        "1.2.3 USDC",
        ". USDC",
        "7. USDT",
        ".5 USD",
    ),
    *(
        "3 ETH",
        " 1,200.5 WETH ",
        "00 ETH",
        "3 ETH\n",
        "3 APE",
        "3 usdc",
        "1 ETH ($)",
        "1 ETH ($5",
    ),
    *(
        "1 ETH ($-4.005)",
        "1 ETH ($4.995)",
        "1 ETH ($-0.001)",
        "1 ETH ($40,000)",
        "(x) $ 5.5 USD",
    ),
    *(
        "1 ETH ($x) ($2.50)",
        "1\xa0ETH ($2.50)",
        "1 ETH\n($2.50)",
        "1 ETH ($,.5)",
        "٣.٥ USD",
    ),
    *("1 ETH ($999,999,999,999,999,999.995)", "9" * 45 + " USDC", "1 ETH ($2.50\n)"),
]
EDGE_CASE_TIMES = [
    *(
        "2025-02-30 10:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "2025-01-01",
    ),
    *(
        "2025-1-1 10:00:00",
        "2025-01-01 10:00:00Z",
        "2025-01-01 10:00:00\n",
        "3 hrs ago",
    ),
    *(
        " 2024-12-22 1:02:03 ",
        "2024-12-22T01:02:03",
        "0000-01-01 00:00:00",
        "1969-12-31 23:59:59",
    ),
]
EDGE_CASE_TOKENS = [
    "007",
    " 42 ",
    "4 2",
    "-1",
    "+1",
    "1.0",
    "42\n",
    "９",
    "9" * 18,
    "9" * 19,
]
DELAY_SECONDS = [-1, 0, 1, 1799, 1800, 1801, 3600, 3601, 5400, 7200]
DELAY_SECONDS += [604_799, 604_800, 2_000_000, 5_000_000]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        if name != "transactions_fact":
            pq.write_table(
                make_arrow_table(tables.get(name, []), schema),
                data_dir / f"{name}.parquet",
            )
    return str(data_dir)


def _generate_raw_fields(rng: random.Random, batch_time: datetime) -> tuple:
    def maybe_corrupt(value: str, *edge_cases: str) -> str | None:
        return value if rng.random() < 0.92 else rng.choice([None, "", *edge_cases])

    price = f"{rng.randint(1, 9)}.5 ETH (${rng.randint(1, 3000):,}.{rng.randint(0, 99):02d})"
    return (
        maybe_corrupt(f"0x{rng.randrange(40)}", "h" * 255, "h" * 256),
        maybe_corrupt(
            str(batch_time - timedelta(seconds=rng.choice(DELAY_SECONDS))),
            *EDGE_CASE_TIMES,
        ),
        maybe_corrupt(rng.choice(ACTIONS), "x" * 26),
        maybe_corrupt(price if rng.random() < 0.8 else rng.choice(EDGE_CASE_PRICES)),
        maybe_corrupt(rng.choice(MARKETS), "😀" * 26),
        maybe_corrupt(rng.choice(WALLETS), "z" * 256),
        maybe_corrupt(str(rng.choice([42, 42, 42, 42, *range(8)])), *EDGE_CASE_TOKENS),
    )


def _generate_raw_trades(
    rng: random.Random, trades: list[tuple], wallets: dict[int, str]
) -> list[tuple]:
    rows = []
    for timestamp in BATCH_TIMESTAMPS:
        batch_time = datetime.strptime(timestamp, "%Y%m%d_%H%M%S")
        records = [_generate_raw_fields(rng, batch_time) for _ in range(150)]
        records += [row[1:] for row in rng.sample(rows, min(len(rows), 15))]
        for tx_hash, time, action, _, _, buyer, token in rng.sample(records, 15):
            buyer = buyer and buyer.swapcase()
            records.append(
                (tx_hash, time, action, "2.75 USDC", rng.choice(MARKETS), buyer, token)
            )
        for _, tx_hash, time, _, buyer, token, _, _ in rng.sample(trades, 5):
            wallet = wallets.get(buyer, "unknown").upper()
            records.append(
                (tx_hash, str(time), "Bought", "9.5 USDC", "Bazaar", wallet, str(token))
            )
        rows += [(f"transactions_{timestamp}.csv", *row) for row in records]
    duplicate_record = (
        "pile",
        "2025-02-18 00:00:00",
        "Bought",
        "3.5 USDC",
        "Bazaar",
        "0xaaa1",
        "42",
    )
    return rows + [(rows[-1][0], *duplicate_record)] * 600


def _generate_serving_trades(rng: random.Random, wallet_ids: list[int]) -> list[tuple]:
    as_of = at("2024-12-21")
    day_offsets = [0, 7, 30, 365, 500, *rng.sample(range(200), 40)]
    rows = []
    for trade_id in rng.sample(range(-20, 5000), 700):
        time = as_of - timedelta(
            days=rng.choice(day_offsets), seconds=rng.choice([-3600, -1, 0, 0, 1])
        )
        cents = rng.choice([0, -150, 500, 500, 10**7] + [rng.randint(1, 10**5)] * 20)
        buyer = rng.choice(wallet_ids + [wallet_ids[0]] * 5 + [-7])
        token = rng.choice([42] * 6 + [*range(10), 123_456_789_012, -1])
        action = rng.choice([1, 4] * 9 + [2])
        market = rng.choice([1, 3, 9] * 6 + [2])
        tx_hash = rng.choice([f"0x{rng.randrange(60)}"] * 50 + ["h" * 256])
        rows.append(
            (
                trade_id,
                tx_hash,
                time,
                action,
                buyer,
                token,
                Decimal(cents) / 100,
                market,
            )
        )
    max_price = Decimal("999999999999999999.99")
    return rows + [(5001, "top", at("2023-02-03"), 1, wallet_ids[1], 77, max_price, 12)]


def _generate_payload(rng: random.Random, token: int) -> str | None:
    values = ["Red", "red", "", None, 7, -0, 1.5, True, ["x"], "Blasé"]
    attributes = [
        {"trait_type": rng.choice(["Fur", "Hat", "", 3]), "value": rng.choice(values)}
    ]
    attributes += [{"trait_type": "Fur", "value": "Red"}] * rng.randint(0, 2) + [
        "x",
        None,
        {},
    ]
    images = [
        "ipfs://a/ipfs://b",
        "IPFS://a",
        "https://x/ipfs://a",
        "",
        None,
        5,
        {"url": "a"},
    ]
    metadata = {
        "image": rng.choice(images),
        "attributes": rng.choice([attributes] * 6 + [{}, "x", None]),
    }
    metadata_json = json.dumps(metadata)
    payload = {
        "token_id": rng.choice([str(token)] * 8 + ["", None, token, "other"]),
        "metadata": rng.choice(
            [metadata_json] * 8
            + [metadata_json[:-1], metadata_json + "x", "[]", "", None, metadata]
        ),
        "normalized_metadata": rng.choice(
            [{"image": rng.choice(images)}] * 4 + [None, "x", []]
        ),
        "rarity_rank": rng.choice(
            [1, 1000, 1001, 9999, 0, -5, None, "3", 3.0, 2**31 - 1, 2**31]
        ),
    }
    text = json.dumps(payload)
    return rng.choice(
        [text] * 12 + [f" {text}\n", text[:-1], text + "}", f"[{text}]", "", None]
    )


def _generate_csv_text(rng: random.Random, variant_index: int) -> str | None:
    header = list(RAW_HEADERS.values())
    records = [_generate_raw_fields(rng, at("2025-03-01")) for _ in range(12)]
    records += [records[0][:6], (*records[0], "more"), ()] if variant_index % 2 else []
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(
        [header, *records]
    )
    csv_text = buffer.getvalue()
    variants = [
        None,
        "",
        "\n\n",
        ",".join(header),
        csv_text.replace("Action", "action", 1),
    ]
    variants += [
        "﻿" + csv_text,
        csv_text + 'a,b,c,d,e,f,"cut',
        csv_text.rstrip(),
        "\n" + csv_text,
    ]
    return (variants + [csv_text] * 3)[variant_index]


def _generate_stored_facts(rng: random.Random, trades: list[tuple]) -> list[tuple]:
    """Generate facts that overlap `trades`, with few dimension keys, some orphaned or duplicated."""
    as_of_trades = [row for row in trades if row[2] == at("2024-12-21")]
    return [
        (
            *map(
                rng.choice,
                ([4, 9, 6, 5, 5, 5, 5, 70], [2, 8, 5, 3, 3, 80], [None, 2, 8, 5, 90]),
            ),
            token,
            *map(
                rng.choice,
                ([3, 4, 5] * 5 + [1], [2] * 15 + [30], [1.5, 2.125, 0.0, 9.0, -1.0]),
            ),
            tx_hash,
        )
        for _, tx_hash, _, _, _, token, _, _ in rng.choices(as_of_trades, k=300)
    ]


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    stored_wallets = WALLETS[3:9] + WALLETS[12:15]
    wallets = {3 * i + 1: wallet for i, wallet in enumerate(stored_wallets)}
    statuses = [200] * 8 + [404, None]
    trades = _generate_serving_trades(rng, list(wallets))
    pages = []
    for page_id in range(14):
        sales = [
            make_listing_row(*_generate_raw_fields(rng, at("2024-12-21 02:00")))
            for _ in range(20)
        ]
        html = rng.choice(
            [make_listing_page(sales + sales[:2])] * 6 + [None, "<p>Busy"]
        )
        status = rng.choice([200] * 6 + [503, None])
        pages.append(
            make_page_row(page_id, html, status, page_id // 4, rng.randint(-1, 6))
        )
    fetch_times = [
        at("2024-12-21") + timedelta(days=offset) for offset in (-9, -1, 0, 5)
    ]
    tokens = rng.choices([42] * 5 + [*range(8), 77, 500], k=90)
    duplicate_time = at("2025-02-19 01:00")
    return write_tables(
        data_dir,
        raw_trades=_generate_raw_trades(rng, trades, wallets),
        inbox_files=[
            (f"transactions_202503{i + 1:02d}_010000.csv", _generate_csv_text(rng, i))
            for i in range(12)
        ],
        listing_pages=pages,
        token_payloads=[
            (
                i,
                token,
                rng.choice(fetch_times),
                rng.choice(statuses),
                _generate_payload(rng, token),
            )
            for i, token in enumerate(tokens)
        ],
        serving_trades=trades,
        serving_addresses=list(wallets.items()),
        serving_markets=[
            (1, "BAZAAR"),
            (3, "Cafè"),
            (9, "市場"),
            (11, "Unused"),
            (12, "Rare"),
        ],
        serving_actions=[(1, "Bought"), (4, "Bid Won")],
        time_dim=[
            (9, duplicate_time),
            (4, duplicate_time),
            (6, at("2020-01-01")),
            (5, at("2024-12-21")),
        ],
        addresses_dim=[
            (8, "0xaaa1"),
            (2, "0xaaa1"),
            (5, "0xAAA1"),
            (3, "0xAAA3"),
            (7, "unused"),
        ],
        marketplaces_dim=[(5, "Bazaar"), (3, "Bazaar"), (4, "Cafe")],
        actions_dim=[(2, "Bought")],
        stored_facts=_generate_stored_facts(rng, trades),
    )
