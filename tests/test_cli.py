"""End-to-end CLI tests, from ingesting external files to publishing reports."""

import pytest
from pyspark.errors import AnalysisException

from tests.awkward import write_tables
from tests.builders import (
    make_batch_name,
    make_listing_page,
    make_listing_row,
    make_page_row,
    raw_row,
)
from tests.comparing import collect_rows
from tokentrail import cli
from tokentrail.catalog import QUERIES
from tokentrail.plans.warehouse import read_decoded_facts
from tokentrail.reports.documents import read_published_reports
from tokentrail.schemas import RAW_HEADERS
from tokentrail.sources.tables import ParquetStore


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@name` to a directory under `tmp_path`."""
    return lambda command: cli.main(command.replace("@", f"{tmp_path}/").split())


def test_two_day_pipeline_end_to_end(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    records = [RAW_HEADERS.values(), raw_row()[1:], ["cut short"]]
    (tmp_path / "inbox" / make_batch_name(2)).write_text(
        "\n".join(map(",".join, records))
    )
    resale = raw_row("2025-01-02 12:00:00", "bob", price="175.0 USDC")
    (tmp_path / "crawl").mkdir()
    page = make_page_row(1, make_listing_page([make_listing_row(*resale[1:])]))
    write_tables(
        tmp_path / "crawl", listing_pages=[page], serving_addresses=[(7, "ANN")]
    )

    store_args = "--store @store --warehouse @star"
    run(f"import-tables --input @crawl {store_args}")
    run("admit --inbox @inbox --raw @out/raw-data --output @out")
    run("backfill-serving --raw @out/raw-data --store @store --output @out")
    run(
        "load-warehouse --raw @out/raw-data --warehouse @star --output @out --day 2025-01-02"
    )
    run(
        f"nightly-run --input @crawl {store_args} --output @out --run-at 2025-01-03 --index-history"
    )
    run(f"compact {store_args}")
    run(f"audit {store_args}")
    run(f"reconcile-stores {store_args} --save-to @gaps")
    run("publish --store @store --output @site --as-of 2025-01-03 --codes 0 --recent")
    run("query top_resales --input @store --codes 3 --save-to @best")

    facts_df = read_decoded_facts(ParquetStore(spark, tmp_path / "star").read)
    assert dict(collect_rows(facts_df.select("buyer", "seller"))) == {
        "ann": None,
        "bob": "ann",
    }
    assert collect_rows(spark.read.parquet(f"{tmp_path}/best")) == [
        (3, 1, "1", 75.0, "ANN")
    ]
    reconciliation_df = spark.read.parquet(f"{tmp_path}/gaps").drop("sale_day")
    assert collect_rows(reconciliation_df) == [(1, 0, 0, 0)] * 2
    assert (
        read_published_reports(spark, f"{tmp_path}/site")
        .filter("record_count > 0")
        .count()
        == 4
    )
    page_dirs = {path.name for path in tmp_path.glob("site/token_pages*")}
    assert page_dirs == {
        "token_pages",
        "token_pages_0",
        "token_pages_1",
        "token_pages_2",
    }


def test_list_prints_every_query_with_description(run, capsys):
    run("list")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(QUERIES)


@pytest.mark.parametrize(
    ("command", "error"),
    [
        ("query period_summary --input @missing", AnalysisException),
        ("load-warehouse --raw @raw", SystemExit),
        ("query no_such_query --input @tables", SystemExit),
        ("query wallet_pairs --input @tables --codes 1", SystemExit),
        ("publish --store @store --output @site --codes 4", ValueError),
    ],
)
def test_invalid_arguments_raise(run, command, error):
    with pytest.raises(error):
        run(command)


@pytest.mark.parametrize(
    "command",
    [
        "publish --store @typo --output @site",
        "audit --store @typo --warehouse @typo",
        "compact --store @typo --warehouse @typo",
        "export-flat-trades --store @site --output @site",
        "load-warehouse --raw @typo --warehouse @site --output @site",
        "backfill-serving --raw @typo --store @site --output @site",
        "sync-warehouse --store @typo --warehouse @site --output @site",
        "stream-current-owners --raw @typo --output @site",
    ],
)
def test_missing_input_raises_and_leaves_output_unchanged(run, tmp_path, command):
    report_path = tmp_path / "site" / "period_summary" / "part-0.json"
    report_path.parent.mkdir(parents=True)
    report_path.write_text("{}")
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(FileNotFoundError):
        run(command)
    assert set(tmp_path.rglob("*")) == paths_before
