"""Check that Parquet and JDBC table writes are atomic and never delete data."""

from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, isnull

from tests.builders import at, make_df
from tests.comparing import get_executed_plan, collect_rows
from tokentrail.session import materialize, run_concurrently, shared_folder, stage
from tokentrail.sources.change_log import MAX_PARTS, ChangeLog
from tokentrail.sources.folders import READY, Folder
from tokentrail.sources.jdbc import JdbcStore, get_jdbc_url
from tokentrail.sources.tables import Table, quarantine, filter_to_batch_range

SCHEMA = "id int, value string, month int"
MOCK_CLUSTER_SESSION = SimpleNamespace(
    conf={}, sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
)


def content(table: Table) -> list[tuple]:
    return sorted(collect_rows(table.read()))


def inject_task_failures(df):
    """Return `df` followed by extra partitions that fail when evaluated."""
    return df.union(df.filter(isnull(assert_true(isnull(df.columns[0])))))


def test_labelled_append_is_idempotent(spark, tmp_path):
    table = Table(spark, tmp_path / "table", SCHEMA)
    assert table.is_unwritten() and content(table) == []
    for label in ("first", "first", None, None):
        table.append(make_df(spark, [(1, str(label), 1)], SCHEMA), label)
    assert [value for _, value, _ in content(table)] == ["None", "None", "first"]


def test_append_rejects_plain_parquet_folder(spark, tmp_path):
    df = make_df(spark, [(1, "old", 1)], SCHEMA)
    df.write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="plain Parquet table"):
        Table(spark, tmp_path / "plain", SCHEMA).append(df)


def test_highest_returns_max_across_all_parts(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA)
    max_ids = [table.highest("id").first()[0]]
    for ids in ([5], [9, 1], [2], []):
        table.append(make_df(spark, [(row_id, "", 1) for row_id in ids], SCHEMA))
        max_ids.append(table.highest("id").first()[0])
    assert max_ids == [None, 5, 9, 9, 9]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = Table(spark, tmp_path, SCHEMA)
    table.replace(make_df(spark, [(1, "old", 1)], SCHEMA))
    with pytest.raises(PySparkException):
        write(
            table, inject_task_failures(stage(make_df(spark, [(2, "new", 1)], SCHEMA)))
        )
    assert content(table) == [(1, "old", 1)]


def test_recovery_completes_commit_interrupted_between_renames(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, tmp_path, SCHEMA, partition_by="month")
    table.replace(make_df(spark, [(1, "old", 1), (2, "old", 2), (3, "old", 3)], SCHEMA))
    original_rename = Folder.rename

    def failing_rename(folder, name, new_name):
        if name == f"{READY}/month=2":
            raise OSError("gone")
        original_rename(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="gone"):
        patch.setattr(Folder, "rename", failing_rename)
        table.replace(make_df(spark, [(1, "new", 1), (2, "new", 2)], SCHEMA))
    reopened = Table(spark, tmp_path, SCHEMA, partition_by="month").recovered()
    assert content(reopened) == [(1, "new", 1), (2, "new", 2), (3, "old", 3)]
    assert {path.name for path in tmp_path.glob("_replaced/*/*")} == {
        "month=1",
        "month=2",
    }


def test_reader_waits_for_commit_without_modifying_files(spark, tmp_path):
    writer = Table(spark, tmp_path, SCHEMA)
    writer.replace(make_df(spark, [(1, "old", 1)], SCHEMA))
    make_df(spark, [(1, "new", 1)], SCHEMA).write.parquet(
        f"{tmp_path}/{READY}/part=current"
    )
    files_before = set(tmp_path.rglob("*"))
    with ThreadPoolExecutor() as pool:
        reader = pool.submit(lambda: content(Table(spark, tmp_path, SCHEMA)))
        assert (
            wait([reader], timeout=1).not_done
            and set(tmp_path.rglob("*")) == files_before
        )
        writer.folder.finish_publishing()
    assert reader.result() == [(1, "new", 1)]


def test_update_rewrites_only_affected_partitions(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA, span="id div 10")
    table.append(
        make_df(spark, [(1, "old", 1), (2, "old", 1), (11, "old", 1)], SCHEMA), "a"
    )
    table.append(make_df(spark, [(3, "old", 1)], SCHEMA), "b")
    files_before = set(tmp_path.glob("part=*/span=*/*.parquet"))
    table.update(make_df(spark, [(2, "new", 1), (4, "absent", 1)], SCHEMA), ["id"])
    assert content(table) == [
        (1, "old", 1),
        (2, "new", 1),
        (3, "old", 1),
        (11, "old", 1),
    ]
    replaced_files = files_before - set(tmp_path.glob("part=*/span=*/*.parquet"))
    assert {file.parent for file in replaced_files} == {tmp_path / "part=a" / "span=0"}


def test_change_log_periodically_compacts_to_latest_row_per_key(spark, tmp_path):
    log = ChangeLog(spark, tmp_path, SCHEMA, ["id"], ["month"])
    log.merge(
        spark.range(50_000).selectExpr("int(id) AS id", "'old' AS value", "5 AS month")
    )
    (base_part,) = tmp_path.glob("part=*")
    for month in range(MAX_PARTS + 1, 0, -1):
        log.merge(make_df(spark, [(month % 2 * month, "new", month)], SCHEMA))
        assert base_part.exists() == (month > 2)
    assert len(list(tmp_path.glob("part=*"))) == 2
    assert (log.table.read().count(), log.read().count()) == (50_001, 50_000)
    assert sorted(
        collect_rows(log.read().filter("value = 'new'").select("id", "month"))
    ) == [
        (0, 12),
        *((month, month) for month in (7, 9, 11, 13)),
    ]


def test_compaction_preserves_rows_and_labels(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA)
    rows = [(3, "c", 1), (1, "a", 1), (2, "b", 1)]
    for row in rows:
        table.append(make_df(spark, [row], SCHEMA), label=row[1])
    table.compact(["id"])
    table.append(make_df(spark, rows[:1], SCHEMA), label="c")
    assert len(table.read().inputFiles()) == 1
    assert collect_rows(table.read()) == sorted(rows)


def test_rerun_does_not_duplicate_quarantined_rows(spark, tmp_path):
    schema = "file_name string, reason string"
    initial_rows = [("a", None), ("a", None), ("b", "bad")]
    quarantine(make_df(spark, initial_rows, schema), tmp_path)
    quarantine(make_df(spark, [*initial_rows, ("c", None)], schema), tmp_path)
    assert content(Table(spark, tmp_path, "file_name string")) == [
        ("a",),
        ("a",),
        ("b",),
        ("c",),
    ]


def test_jdbc_append_is_atomic_and_deduplicates_retried_rows(spark):
    database = JdbcStore(spark, get_jdbc_url(spark))
    database.create(["serving_markets"])
    markets = [(1, "Café"), (2, "😀" * 255), (900, 'it\'s "x" ')]
    df = stage(make_df(spark, markets, "serving_markets"))
    with pytest.raises(PySparkException):
        database.append("serving_markets", inject_task_failures(df))
    assert database.read("serving_markets").isEmpty()
    database.append("serving_markets", df.union(df))
    assert sorted(collect_rows(database.read("serving_markets"))) == markets
    assert collect_rows(database.highest("serving_markets", "market_id")) == [(900,)]


def test_jdbc_pushes_down_max_and_time_range_filters(spark):
    database = JdbcStore(spark, get_jdbc_url(spark))
    database.create(["time_dim"])
    times = [(day, at(f"2025-01-0{day}")) for day in range(1, 6)]
    database.append("time_dim", make_df(spark, times, "time_dim"))
    assert 'MAX("sold_at")' in get_executed_plan(
        database.highest("time_dim", "sold_at")
    )

    batch = make_df(spark, [times[1], times[3]], "time_dim")
    filtered = filter_to_batch_range(database.read("time_dim"), batch, "sold_at")
    assert "GreaterThanOrEqual(sold_at," in get_executed_plan(filtered)
    assert sorted(collect_rows(filtered)) == times[1:4]


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    materialized = materialize(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - checkpoints_before
    assert all(str(shared_dir) in file for file in stage(materialized).inputFiles())


def test_cluster_requires_checkpoint_dir_and_jdbc_url():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(MOCK_CLUSTER_SESSION)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        get_jdbc_url(MOCK_CLUSTER_SESSION)


def test_all_concurrent_actions_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


def test_file_listing_is_retried_after_concurrent_commit(spark, tmp_path, monkeypatch):
    writer, reader = (Table(spark, str(tmp_path), "id bigint") for _ in range(2))
    writer.replace(spark.range(5))
    list_files = reader._listed
    archive_parts = writer.folder.set_aside
    listings = []

    def list_between_renames(names):
        archive_parts(names)
        listings.append(list_files(""))

    def list_with_concurrent_commit(subfolder):
        if listings:
            return list_files(subfolder)
        writer.replace(spark.range(7))
        return listings[0]

    monkeypatch.setattr(writer.folder, "set_aside", list_between_renames)
    monkeypatch.setattr(reader, "_listed", list_with_concurrent_commit)
    assert (reader.read().count(), listings[0].count()) == (7, 0)
