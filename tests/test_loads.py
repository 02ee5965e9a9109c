"""Load tests on synthetic sales: reruns, task failures, late-arriving rows and name variants."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark import TaskContext

from tests.builders import (
    at,
    make_batch_name,
    make_df,
    make_listing_page,
    make_listing_row,
    make_page_row,
    raw_row,
    parse_utc,
)
from tests.comparing import collect_rows
from tokentrail.operators.cleaning import WAREHOUSE, clean
from tokentrail.operators.constraints import audit_star, require_no_violations
from tokentrail.operators.ownership import get_relevant_events, ownership_events
from tokentrail.plans import derived, serving, warehouse
from tokentrail.plans.history import HISTORY_FOLDER, indexed_history
from tokentrail.plans.nightly import nightly_run
from tokentrail.schemas import SERVING_TABLES, STAR_TABLES
from tokentrail.sources.raw_csv import LandingFolder
from tokentrail.sources.tables import ParquetStore

RUN_AT = parse_utc("2025-01-09 01:00")


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, tmp_path, writer=True)


def raw(store, *rows):
    return make_df(store.spark, rows, "raw_trades")


def pages(store, *rows):
    html = make_listing_page([make_listing_row(*row[1:]) for row in rows])
    return make_df(store.spark, [make_page_row(1, html)], "listing_pages")


def snapshot(store, tables) -> dict[str, set]:
    return {name: set(collect_rows(store.read(name))) for name in tables}


def sales(store, *columns) -> list[tuple]:
    return collect_rows(
        serving.flat_trades(store.read).orderBy("transaction_id").select(*columns)
    )


def sellers(store) -> dict[str, str | None]:
    return dict(
        collect_rows(warehouse.read_decoded_facts(store.read).select("buyer", "seller"))
    )


def get_quarantine_reasons(store, folder: str) -> list[str]:
    quarantine_df = store.spark.read.parquet(f"{store.folder}/{folder}")
    return sorted(row.reason for row in quarantine_df.collect())


def test_daily_load_ingests_only_sales_after_high_water_mark(store, tmp_path):
    serving.backfill_serving(
        raw(store, raw_row("2025-01-05 00:00:00")), store, store.folder
    )
    pages_df = pages(
        store,
        raw_row("2025-01-07 00:00:00", "newest"),
        raw_row("2025-01-05 00:00:01", "newer"),
        raw_row("2025-01-05 00:00:00", "same second"),
        raw_row("2025-01-04 00:00:00", "late"),
    )
    assert serving.load_serving(pages_df, store, store.folder, RUN_AT)
    assert not serving.load_serving(
        pages_df, store, store.folder, parse_utc("2025-01-10")
    )
    assert sales(store, "transaction_id", "buyer") == [
        (1, "ann"),
        (2, "newer"),
        (3, "newest"),
    ]
    assert sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*.csv")
    ) == [
        "cleaned-data/transactions_cleaned_20250109_010000.csv",
        "raw-data/transactions_20250109_010000.csv",
    ]


def test_lookups_ignore_case_and_accents_and_use_retained_duplicate(store):
    initial_df = raw(
        store,
        raw_row(buyer="Zoë", market="café", price="1.0 USDC"),
        # Higher-priced duplicate: its spellings (which sort first) and action must not be stored.
        raw_row(buyer="ZOE", market="CAFE", price="2.0 USDC", action="Lent"),
        raw_row(buyer="ZOE", market="Cafe", hash="later", file=make_batch_name(3)),
    )
    serving.backfill_serving(initial_df, store, store.folder)
    before = snapshot(store, SERVING_TABLES)
    incoming_df = raw(
        store, raw_row(buyer="zoe"), raw_row(buyer="zoe", market="cafe ", hash="third")
    )
    serving.backfill_serving(initial_df.union(incoming_df), store, store.folder)

    after = snapshot(store, SERVING_TABLES)
    assert all(before[name] <= after[name] for name in SERVING_TABLES)
    assert after["serving_addresses"] == {(1, "Zoë")}
    # ID 2 was allocated to the market of a dropped duplicate and remains unused.
    assert after["serving_markets"] == {(1, "café"), (3, "cafe ")}
    assert after["serving_actions"] == {(1, "Bought")}
    assert sales(store, "transaction_hash") == [("h",), ("later",), ("third",)]


def test_invalid_sales_are_quarantined_with_reason(store):
    raw_df = raw(
        store,
        raw_row(price="1 ETH ($-1.00)", token="2"),
        raw_row(market="m" * 26, token="3"),
        raw_row(buyer="b" * 256),
        raw_row("2025-01-01 00:00:01", "bob"),
    )
    serving.backfill_serving(raw_df, store, store.folder)
    warehouse.rebuild_warehouse(raw_df, store, store.folder)
    common_reasons = ["buyer_too_long", "market_too_long"]
    assert get_quarantine_reasons(store, serving.SERVING_QUARANTINE) == [
        *common_reasons,
        "price_negative",
    ]
    assert get_quarantine_reasons(store, warehouse.WAREHOUSE_QUARANTINE) == [
        *common_reasons,
        "seller_too_long",
    ]
    assert (sales(store, "buyer"), sellers(store)) == ([("bob",)], {})


def test_task_retries_do_not_change_results(store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    raw_df = raw(
        store, *(raw_row(f"2025-01-01 00:00:0{n}", f"wallet {n}") for n in range(3))
    )
    flaky_df = raw_df.mapInArrow(fail_first_attempt, raw_df.schema)
    serving.backfill_serving(flaky_df, store, store.folder)
    warehouse.rebuild_warehouse(flaky_df, store, store.folder)
    assert sales(store, "transaction_id") == [(1,), (2,), (3,)]
    assert sellers(store) == {
        "wallet 0": None,
        "wallet 1": "wallet 0",
        "wallet 2": "wallet 1",
    }


def test_incremental_load_resolves_sellers_from_raw_history(store, tmp_path):
    landing = LandingFolder(store.spark, tmp_path / "raw")
    landing.land(
        raw(
            store,
            raw_row("2024-12-01 00:00:00", "ann", file=make_batch_name(1)),
            raw_row(
                "2024-12-02 00:00:00",
                "gifted",
                price="0 ETH ($0.00)",
                file=make_batch_name(1),
            ),
            raw_row("2024-12-03 00:00:00", "cy", file=make_batch_name(3)),
            raw_row("2024-12-03 00:00:00", "bob", file=make_batch_name(3)),
            raw_row("2024-12-04 00:00:00", None, file=make_batch_name(3)),
            raw_row("2024-12-05 00:00:00", "dee", file=make_batch_name(3, 2)),
            raw_row(
                "2024-12-01 00:00:00", "ann", price="1.0 USDC", file=make_batch_name(3)
            ),
        )
    )

    def load_day(day: int) -> bool:
        raw_dir = landing.folder.path
        return warehouse.load_warehouse(
            raw_dir, store, store.folder, date(2025, 1, day)
        )

    assert not load_day(2)
    assert [path.name for path in tmp_path.iterdir()] == ["raw"]
    assert load_day(1) and load_day(3)
    assert sellers(store) == {"ann": None, "bob": "gifted", "cy": "bob", "dee": None}
    assert (
        collect_rows(store.read("transactions_fact").select("price")) == [(100.0,)] * 4
    )

    partitions = set(tmp_path.glob("*.parquet/part=*"))
    assert load_day(3)
    assert set(tmp_path.glob("*.parquet/part=*")) == partitions
    require_no_violations(audit_star(store.read))


def test_prior_history_is_pruned_to_latest_event(store):
    history = [
        raw_row(f"2024-12-{day:02d} 00:00:00", f"owner {day}") for day in range(1, 21)
    ]
    sales_df = clean(raw(store, history[14], history[16], history[16]), WAREHOUSE)
    events_df = get_relevant_events(
        sales_df, ownership_events(raw(store, *history, raw_row(token="2")))
    )
    assert sorted(row.buyer for row in events_df.collect()) == [
        f"owner {n}" for n in range(14, 18)
    ]


def test_indexed_history_parses_only_new_and_overwritten_batches(store, tmp_path):
    landing = LandingFolder(store.spark, tmp_path / "raw")

    def land_and_get_buyers(*rows) -> list[str]:
        landing.land(raw(store, *rows))
        return sorted(
            row.buyer for row in indexed_history(landing, store.folder).collect()
        )

    assert land_and_get_buyers() == []
    assert land_and_get_buyers(
        raw_row(file=make_batch_name(1)), raw_row(buyer="bob")
    ) == ["ann", "bob"]
    (first_file,) = tmp_path.glob(
        f"{HISTORY_FOLDER}/file_name={make_batch_name(1)}/*.parquet"
    )
    new_rows = raw_row(buyer="cy"), raw_row(buyer="dee", file=make_batch_name(3))
    assert land_and_get_buyers(*new_rows) == ["ann", "cy", "dee"]
    assert first_file.exists()


def test_seller_repair_for_late_arriving_sale_is_idempotent(store):
    initial_df = raw(
        store, raw_row("2024-12-01 00:00:00"), raw_row("2024-12-03 00:00:00", "bob")
    )
    late_df = raw(
        store, raw_row("2024-12-02 00:00:00", "between", file=make_batch_name(5))
    )
    warehouse.rebuild_warehouse(initial_df, store, store.folder)
    assert (
        warehouse.repair_sellers(store, late_df, initial_df.union(late_df))
        .first()
        .old_seller
        == "ann"
    )
    assert sellers(store) == {"ann": None, "bob": "between"}

    repaired = snapshot(store, STAR_TABLES)
    assert warehouse.repair_sellers(store, late_df, initial_df.union(late_df)).isEmpty()
    assert snapshot(store, STAR_TABLES) == repaired


def test_exporting_empty_month_clears_its_partition(store, tmp_path):
    timestamps = ["2024-11-30 23:59:59", "2024-12-01 00:00:00"]
    serving.backfill_serving(raw(store, *map(raw_row, timestamps)), store, store.folder)
    derived.export_flat_trades(store.read, f"{tmp_path}/flat")
    exported_df = derived.export_flat_trades(
        lambda name: store.read(name).limit(0),
        f"{tmp_path}/flat",
        month=date(2024, 12, 9),
    )
    assert collect_rows(exported_df.select("sale_month")) == [(date(2024, 11, 1),)]


def test_derived_tables_count_late_arriving_sales_once(store, tmp_path):
    totals_path = str(tmp_path / "totals")
    flat_path = str(tmp_path / "flat")
    timestamps = ["2024-11-30 23:59:59", "2024-12-01 00:00:00"]
    serving.backfill_serving(raw(store, *map(raw_row, timestamps)), store, store.folder)
    derived.merge_daily_totals(store.read, totals_path)
    derived.export_flat_trades(store.read, flat_path)

    late_rows = (raw_row(ts, "bob", price="0.25 USDC") for ts in timestamps)
    serving.backfill_serving(raw(store, *late_rows), store, store.folder)
    for _ in range(2):
        assert sorted(
            collect_rows(derived.merge_daily_totals(store.read, totals_path))
        ) == [
            (at(ts).date(), "Bazaar", 2, Decimal("100.25"), Decimal(100))
            for ts in timestamps
        ]
    exported_df = derived.export_flat_trades(
        store.read, flat_path, month=date(2024, 12, 9)
    )
    counts_by_month = dict(collect_rows(exported_df.groupBy("sale_month").count()))
    assert counts_by_month == {date(2024, 11, 1): 1, date(2024, 12, 1): 2}


def test_metadata_upsert_keeps_latest_valid_response_regardless_of_order(
    spark, tmp_path
):
    responses = [
        (9, 1, at("2024-01-01"), 200, '{"token_id": "1", "rarity_rank": 5}'),
        (2, 1, at("2024-01-02"), 200, '{"token_id": "1"}'),
        (3, 1, at("2024-01-03"), 200, '{"message": "not found"}'),
    ]
    for response in [*reversed(responses), responses[0]]:
        payloads_df = make_df(spark, [response], "token_payloads")
        tokens_df = derived.upsert_token_metadata(payloads_df, str(tmp_path))
    assert collect_rows(tokens_df) == [(1, 2, at("2024-01-02"), None, None)]
