"""Check the bytes shuffled and written per sale when no table is small enough to broadcast.

All hashes, wallets and names are synthetic test data.
"""

import random
from collections import Counter
from collections.abc import Callable
from datetime import timedelta

import pytest

from tests.builders import at, make_batch_name, make_df, raw_row
from tests.comparing import collect_rows
from tests.test_costs import measured
from tokentrail.operators.batches import stage_batch
from tokentrail.operators.constraints import audit_serving
from tokentrail.operators.dimensions import STAR_ADDRESSES
from tokentrail.operators.time_ranges import suits_time_ranges
from tokentrail.plans import maintenance, serving, warehouse
from tokentrail.plans.history import indexed_history
from tokentrail.plans.members import extend
from tokentrail.plans.sandbox import build_star, load_serving_and_star, create_store
from tokentrail.quality.stores import reconcile_stores
from tokentrail.reports import dashboard
from tokentrail.schemas import SERVING_TABLES, STAR_TABLES
from tokentrail.session import ONE_TASK_SETTING
from tokentrail.sources.raw_csv import LandingFolder
from tokentrail.sources.tables import import_tables, conform_to_schema

SALE_COUNT = 4000


@pytest.fixture(scope="module")
def raw(spark):
    rng = random.Random(0)
    wallets = [
        "0x" + "".join(rng.choices("0123456789abcdefABCDEF", k=40)) for _ in range(1500)
    ]
    rows = [
        raw_row(
            str(at("2024-12-01") + timedelta(seconds=rng.randrange(10**6))),
            rng.choice(wallets),
            str(rng.randrange(300)),
            hash=f"0x{rng.randbytes(32).hex()}",
            market=rng.choice("AB"),
            file=make_batch_name(2 + i % 2),
        )
        for i in range(SALE_COUNT)
    ]
    return make_df(spark, rows, "raw_trades").coalesce(1)


@pytest.fixture(scope="module")
def loaded(spark, raw):
    store = create_store(spark)
    load_serving_and_star(raw, store, store.folder)
    return store


@pytest.fixture
def bytes_per_sale(spark, settings):
    def measure(job: Callable[[], object]) -> float:
        settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
        with measured(spark) as metrics:
            job()
        return (metrics["shuffled_bytes"] + metrics["written"]) / SALE_COUNT

    return measure


def test_duplicate_sales_get_same_seller_across_partitions(spark):
    rng = random.Random(1)
    times = [f"2025-01-01 00:00:{second:02}" for second in range(60)]
    events = [(rng.choice(times), rng.choice(["", "ann", "bob"])) for _ in range(300)]
    events += [(times[0], "ann")] * 300 + [(times[30], "cy")] * 600
    distinct_events = sorted(set(events))
    sellers = dict(
        zip(
            distinct_events,
            [None, *(buyer or None for _, buyer in distinct_events)],
            strict=False,
        )
    )
    sales = warehouse.infer_sellers(
        make_df(spark, [raw_row(*event) for event in events], "raw_trades")
    )
    expected = Counter(
        (at(time), buyer, sellers[time, buyer]) for time, buyer in events if buyer
    )
    assert Counter(collect_rows(sales["sold_at", "buyer", "seller"])) == expected


def test_warehouse_load_io_budget(raw, bytes_per_sale):
    assert bytes_per_sale(lambda: build_star(raw)) < 1100


def test_store_reconciliation_io_budget(loaded, bytes_per_sale):
    assert (
        bytes_per_sale(lambda: reconcile_stores(loaded.read, loaded.read).collect())
        < 500
    )


def test_serving_load_io_budget(spark, raw, bytes_per_sale):
    store = create_store(spark)
    serving.backfill_serving(
        raw.filter(raw.file_name == make_batch_name(2)), store, store.folder
    )
    assert (
        bytes_per_sale(lambda: serving.backfill_serving(raw, store, store.folder)) < 800
    )


def test_sync_from_serving_io_budget(spark, loaded, bytes_per_sale):
    star = create_store(spark)
    io_per_sale = bytes_per_sale(
        lambda: maintenance.sync_from_serving(loaded.read, star, star.folder)
    )
    assert star.read(warehouse.FACT_TABLE).count() == SALE_COUNT and io_per_sale < 1600


def test_batch_already_in_history_is_not_shuffled_twice(
    spark, raw, bytes_per_sale, tmp_path
):
    landing = LandingFolder(spark, tmp_path / "raw")
    landing.land(raw)
    history = indexed_history(landing, tmp_path)
    assert bytes_per_sale(lambda: warehouse.infer_sellers(raw, history).collect()) < 230


def test_fact_decoding_io_budget(loaded, bytes_per_sale):
    assert (
        bytes_per_sale(lambda: warehouse.read_decoded_facts(loaded.read).collect())
        < 300
    )


def test_subtotals_do_not_shuffle_each_wallet_per_grouping_set(spark, loaded):
    with measured(spark) as metrics:
        assert len(dashboard.star_totals(loaded.read).collect()) == 12
    assert metrics["shuffled"] < 4 * SALE_COUNT


def test_sales_compaction_io_budget(spark, loaded, bytes_per_sale):
    store = create_store(spark)
    store.append(serving.TRADES_TABLE, loaded.read(serving.TRADES_TABLE))
    assert bytes_per_sale(lambda: store.compact(serving.TRADES_TABLE)) < 140
    assert set(collect_rows(store.read(serving.TRADES_TABLE))) == set(
        collect_rows(loaded.read(serving.TRADES_TABLE))
    )


def test_full_fact_rows_are_not_shuffled_per_dimension(raw, bytes_per_sale):
    assert bytes_per_sale(lambda: build_star(raw)) < 760


def test_time_range_partitioned_load_matches_single_task_load(spark, settings):
    rng = random.Random(2)
    rows = [
        raw_row(
            f"2025-01-01 00:00:{rng.randrange(40):02}",
            rng.choice(["", "ann", "Ann", "bob", "w" * 256]),
            rng.choice("12"),
            f"1.5 ETH (${rng.randrange(1, 4)}.00)",
            hash=rng.choice(["0xab", "0xAB", "0xabc", "h"]),
            market=rng.choice("Aa"),
            file=make_batch_name(2 + i % 2),
        )
        for i in range(900)
    ]
    raw = make_df(spark, rows, "raw_trades")
    stores = [create_store(spark), create_store(spark)]
    for store, limit in zip(stores, ("100", "1000"), strict=True):
        settings({ONE_TASK_SETTING: limit})
        for batch in (raw.filter(raw.file_name == make_batch_name(3)), raw):
            load_serving_and_star(batch, store, store.folder)
    for name in SERVING_TABLES + STAR_TABLES:
        partitioned_rows, single_task_rows = (
            Counter(collect_rows(store.read(name))) for store in stores
        )
        assert partitioned_rows and partitioned_rows == single_task_rows


def test_skewed_timestamps_disable_range_partitioning(spark):
    time_exprs = (
        f"timestamp_seconds(greatest(id, {skew_size})) AS sold_at"
        for skew_size in (0, 1500)
    )
    batches = (
        stage_batch(spark.range(SALE_COUNT).selectExpr(expr)) for expr in time_exprs
    )
    assert [*map(suits_time_ranges, batches)] == [True, False]


def test_backfill_deduplicates_assigns_ids_and_writes_in_one_shuffle(
    spark, raw, bytes_per_sale
):
    store = create_store(spark)
    assert (
        bytes_per_sale(lambda: serving.backfill_serving(raw, store, store.folder)) < 600
    )


def test_history_is_indexed_without_a_shuffle(spark, raw, tmp_path):
    landing = LandingFolder(spark, tmp_path / "raw")
    landing.land(raw)
    with measured(spark) as metrics:
        history = indexed_history(landing, tmp_path)
    assert (history.count(), metrics["shuffled"]) == (SALE_COUNT, 0)


@pytest.mark.parametrize(("month", "moved"), [("id DIV 400", False), ("id % 10", True)])
def test_import_shuffles_only_when_sales_are_not_clustered_by_month(
    spark, tmp_path, month, moved
):
    sales = spark.range(SALE_COUNT, numPartitions=8).selectExpr(
        *("id AS transaction_id", "'h' AS transaction_hash", "1 AS price"),
        *(f"1 AS {name}_id" for name in ("action", "buyer", "market", "token")),
        f"make_timestamp(2024, 1 + {month}, 1, 0, 0, 0) AS sold_at",
    )
    conform_to_schema(sales, serving.TRADES_TABLE).write.parquet(
        f"{tmp_path}/{serving.TRADES_TABLE}.parquet"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "8")
    store = create_store(session)
    with measured(spark) as metrics:
        import_tables(store, tmp_path, [serving.TRADES_TABLE])
    imported = store.read(serving.TRADES_TABLE)
    assert imported.count() == SALE_COUNT and len(imported.inputFiles()) < 20
    assert (metrics["shuffled"] >= SALE_COUNT) == moved


def test_extract_refresh_io_budget(spark, loaded, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    with measured(spark) as metrics:
        manifest = dashboard.refresh_extracts(loaded.read, tmp_path).collect()
    assert [row.fact_count for row in manifest] == [SALE_COUNT] * 3
    bytes_written = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert (metrics["shuffled_bytes"] + bytes_written) / SALE_COUNT < 80


def test_serving_audit_io_budget(loaded, bytes_per_sale):
    assert bytes_per_sale(lambda: audit_serving(loaded.read).collect()) < 100


def test_new_dimension_members_without_case_variants_are_not_regrouped(spark):
    sales = spark.range(SALE_COUNT).selectExpr(
        "string(id) AS buyer", "string(id) AS seller"
    )
    star = create_store(spark)
    with measured(spark) as metrics:
        extend(star, [STAR_ADDRESSES], sales)
    inserted_rows = sorted(collect_rows(star.read(STAR_ADDRESSES.table)))
    assert inserted_rows == [*enumerate(sorted(map(str, range(SALE_COUNT))), 1)]
    assert metrics["shuffled"] < 3.5 * SALE_COUNT
