"""Tests for key repair and serving-to-warehouse sync on a small synthetic warehouse."""

from decimal import Decimal

import pytest

from tests.builders import at, make_df
from tests.comparing import collect_rows
from tokentrail.operators.constraints import audit_star
from tokentrail.plans import maintenance
from tokentrail.plans.warehouse import FACT_TABLE, read_decoded_facts
from tokentrail.sources.tables import ParquetStore, Table

NOON = at("2025-01-01 12:00")
TABLES = {
    "time_dim": [(1, NOON), (2, NOON)],
    "addresses_dim": [(1, "ann"), (2, "ann"), (3, "ANN"), (4, "unused")],
    "marketplaces_dim": [(1, "A")],
    "actions_dim": [(1, "Bought")],
    FACT_TABLE: [
        (1, 1, None, 7, 1, 1, 5.0, "a"),
        (2, 2, 3, 7, 1, 1, 5.0, "a"),
        (2, 1, 2, 7, 1, 1, 1.0, "b"),
        (1, 3, 2, 7, 1, 1, 0.0, "c"),
        (1, 1, None, 8, 1, 1, -1.0, "negative"),
        (1, 1, 50, 9, 1, 1, 1.0, "stray"),
    ],
}


def make_populated_store(spark, folder, tables: dict) -> ParquetStore:
    store = ParquetStore(spark, folder, writer=True)
    for name, rows in tables.items():
        store.append(name, make_df(spark, rows, name))
    return store


@pytest.fixture
def star(spark, tmp_path):
    return make_populated_store(spark, tmp_path, TABLES)


def get_quarantine_reasons(store, folder: str) -> list[tuple]:
    quarantine_df = store.spark.read.parquet(f"{store.folder}/{folder}")
    return sorted(collect_rows(quarantine_df.select("transaction_hash", "reason")))


def test_key_repair_is_idempotent(star, tmp_path):
    duplicate_counts_df = maintenance.repair_keys(star, star.folder)
    assert sorted(
        collect_rows(duplicate_counts_df.select("buyer_id", "copy_count"))
    ) == [(1, 3), (3, 1)]
    assert sorted(collect_rows(star.read(FACT_TABLE))) == [
        (1, 1, 3, 7, 1, 1, 5.0, "a"),
        (1, 3, 1, 7, 1, 1, 0.0, "c"),
    ]
    assert sorted(collect_rows(star.read("addresses_dim"))) == [
        (1, "ann"),
        (3, "ANN"),
        (4, "unused"),
    ]

    files = set(tmp_path.glob("*.parquet/**/*"))
    maintenance.repair_keys(star, star.folder)
    assert set(tmp_path.glob("*.parquet/**/*")) == files
    expected_reasons = [("negative", "price_negative"), ("stray", "seller_missing")]
    assert (
        get_quarantine_reasons(star, maintenance.FACTS_QUARANTINE_FOLDER)
        == expected_reasons
    )


def test_interrupted_repair_preserves_referential_integrity(star, monkeypatch):
    original_rewrite = Table.rewrite

    def fail_on_addresses_dim(table, rows):
        if table.folder.path == f"{star.folder}/addresses_dim.parquet":
            raise OSError("gone")
        original_rewrite(table, rows)

    monkeypatch.setattr(Table, "rewrite", fail_on_addresses_dim)
    with pytest.raises(OSError, match="gone"):
        maintenance.repair_keys(star, star.folder)
    violations = collect_rows(audit_star(star.read).filter("violations > 0"))
    assert (star.read(FACT_TABLE).count(), violations) == (
        2,
        [("addresses_dim", "member_repeated", 1)],
    )


def test_sync_inserts_only_sales_missing_from_warehouse(spark, star, tmp_path):
    def make_sale(
        tx_id: int, tx_hash: str, hour: int, buyer_id: int, price: int = 9
    ) -> tuple:
        return (
            tx_id,
            tx_hash,
            NOON.replace(hour=hour),
            1,
            buyer_id,
            7,
            Decimal(price),
            1,
        )

    sales = [
        make_sale(1, "a", 12, 1),
        make_sale(2, "new", 13, 2),
        make_sale(3, "new", 13, 2, price=1),
        make_sale(4, "nameless", 14, 99),
        make_sale(5, "last", 15, 1),
        make_sale(6, "same fact", 15, 1),
    ]
    lookups = {"serving_markets": [(1, "A")], "serving_actions": [(1, "Bought")]}
    tables = lookups | {
        "serving_addresses": [(1, "Ann"), (2, "bob")],
        "serving_trades": sales,
    }
    serving = make_populated_store(spark, tmp_path, tables)
    counts = [
        maintenance.sync_from_serving(serving.read, star, star.folder).count()
        for _ in "12"
    ]

    inserted_df = read_decoded_facts(star.read).filter("time_id > 2")
    assert counts == [2, 0]
    assert sorted(
        collect_rows(
            inserted_df["transaction_hash", "buyer", "buyer_id", "seller", "price"]
        )
    ) == [
        ("last", "Ann", 51, None, 9.0),
        ("new", "bob", 52, "Ann", 9.0),
    ]
    assert get_quarantine_reasons(star, maintenance.SYNC_QUARANTINE_FOLDER) == [
        ("nameless", "buyer_null")
    ]
