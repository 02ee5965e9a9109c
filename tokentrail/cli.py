"""Command-line interface. Exits with a non-zero status on any error."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tokentrail.catalog import QUERIES
from tokentrail.operators.constraints import (
    audit_serving,
    audit_star,
    require_no_violations,
)
from tokentrail.operators.dimensions import TableReader
from tokentrail.operators.intervals import ALL_CODES, RECENT_CODES, Intervals
from tokentrail.operators.joins import union_all
from tokentrail.plans import derived, maintenance, nightly, serving, warehouse
from tokentrail.quality import stores
from tokentrail.reports import dashboard, documents
from tokentrail.schemas import SERVING_TABLES, STAR_TABLES
from tokentrail.session import build_session
from tokentrail.sources import tables
from tokentrail.sources.folders import Folder
from tokentrail.sources.inbox import scan_inbox
from tokentrail.sources.jdbc import JdbcStore
from tokentrail.sources.metadata import current_metadata
from tokentrail.sources.raw_csv import LandingFolder
from tokentrail.sources.tables import ParquetStore, Store, read_table
from tokentrail.streaming import loads, owners, signals, totals
from tokentrail.streaming.feed import Feed

REQUIRED = {"required": True}
ENABLED_BY_DEFAULT = {"action": BooleanOptionalAction, "default": True}
TIME = {"type": datetime.fromisoformat, "metavar": "TIME"}
DAY = {"type": date.fromisoformat, "metavar": "DAY"}
OPTIONS = {
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "--input": REQUIRED | {"help": "folder of tables, each named <table>.parquet"},
    "--inbox": REQUIRED | {"help": "folder of CSV files from outside"},
    "--raw": REQUIRED | {"help": "landing folder of raw CSV batches"},
    "--store": REQUIRED | {"help": "serving store: a folder or a JDBC URL"},
    "--warehouse": REQUIRED | {"help": "warehouse star: a folder or a JDBC URL"},
    "--output": REQUIRED
    | {"help": "folder for the job's files, quarantine and checkpoints"},
    "--save-to": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
    "--run-at": TIME
    | {"help": "UTC stamp of the run (default: now); reuse it to resume a run"},
    "--as-of": TIME | {"help": "the UTC time that reporting intervals look back from"},
    "--day": DAY | {"help": "first UTC day of the files to take (default: today)"},
    "--last-day": DAY | {"help": "last UTC day of the files to take (default: --day)"},
    "--month": DAY
    | {"help": "any day of the one month to export (default: all months)"},
    "--codes": {
        "type": int,
        "nargs": "+",
        "help": "0, 1, 2: last 7, 30, 365 days; 3: all time",
    },
    "--index-history": ENABLED_BY_DEFAULT
    | {"help": "keep ownership history as a table (default)"},
    "--recent": {
        "action": "store_true",
        "help": "also each token's last 7, 30 and 365 days",
    },
    "--token-id": {"help": "a token id from 0 to 9999"},
    "--files-per-batch": {
        "type": int,
        "help": "largest number of files in a micro-batch",
    },
    "--poll-every": {
        "help": 'keep running and look for files this often, such as "1 minute"'
    },
}
STREAM_OPTIONS = "--raw --output --files-per-batch --poll-every"


def _open_store(
    spark: SparkSession, location: str, table_names: list[str], writer: bool
) -> Store:
    if not location.startswith("jdbc:"):
        return ParquetStore(spark, location, writer)
    jdbc_store = JdbcStore(spark, location)
    if writer:
        jdbc_store.create(table_names)
    return jdbc_store


def _open_serving_store(spark: SparkSession, args: Namespace) -> Store:
    """Open the serving store for writing. It does not need to exist yet."""
    return _open_store(spark, args.store, SERVING_TABLES, writer=True)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Store:
    return _open_store(spark, args.warehouse, STAR_TABLES, writer=True)


def _get_serving_reader(spark: SparkSession, args: Namespace) -> TableReader:
    """Return a reader for the serving store. Its tables must already exist."""
    return _open_store(spark, args.store, SERVING_TABLES, writer=False).read


def _get_warehouse_reader(spark: SparkSession, args: Namespace) -> TableReader:
    return _open_store(spark, args.warehouse, STAR_TABLES, writer=False).read


def _open_maintenance_store(spark: SparkSession, path: str) -> ParquetStore:
    Folder(spark, path).require()
    return ParquetStore(spark, path, writer=True)


def _get_date_range(args: Namespace) -> tuple[date, date]:
    start_date = args.day or datetime.now(UTC).date()
    return start_date, args.last_day or start_date


def _build_feed(spark: SparkSession, args: Namespace) -> tuple[Feed, str]:
    landing = LandingFolder(spark, args.raw)
    checkpoint_dir = f"{args.output}/checkpoints"
    return (
        Feed(landing, checkpoint_dir, args.files_per_batch, args.poll_every),
        args.output,
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save_to:
        df.write.parquet(args.save_to)
    else:
        df.show(truncate=False)


def import_tables(spark: SparkSession, args: Namespace) -> None:
    """Initialize both stores from the tables in the input folder."""
    file_names = Folder(spark, args.input).names()
    for store, table_names in (
        (_open_serving_store(spark, args), SERVING_TABLES),
        (_open_warehouse(spark, args), STAR_TABLES),
    ):
        available_tables = [
            name for name in table_names if f"{name}.parquet" in file_names
        ]
        tables.import_tables(store, args.input, available_tables)


def admit(spark: SparkSession, args: Namespace) -> None:
    """Ingest valid records from external CSV files into the landing folder; quarantine the rest."""
    records = scan_inbox(spark, args.inbox, f"{args.output}/quarantine/inbox")
    LandingFolder(spark, args.raw).land(records)


def load_serving(spark: SparkSession, args: Namespace) -> None:
    """Land, clean and load the listed sales that are newer than those in the serving store."""
    pages_df = read_table(spark, args.input, "listing_pages")
    serving.load_serving(
        pages_df,
        _open_serving_store(spark, args),
        args.output,
        args.run_at or datetime.now(UTC),
    )


def backfill_serving(spark: SparkSession, args: Namespace) -> None:
    """Merge all landed files into the serving store, including late-arriving sales."""
    raw_df = LandingFolder(spark, args.raw).read()
    serving.backfill_serving(raw_df, _open_serving_store(spark, args), args.output)


def load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load the landed files for a date or date range into the warehouse."""
    warehouse_store = _open_warehouse(spark, args)
    warehouse.load_warehouse(
        args.raw,
        warehouse_store,
        args.output,
        *_get_date_range(args),
        args.index_history,
    )


def rebuild_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load all landed files into a new warehouse and validate its keys."""
    raw_df = LandingFolder(spark, args.raw).read()
    warehouse.rebuild_warehouse(raw_df, _open_warehouse(spark, args), args.output)


def repair_sellers(spark: SparkSession, args: Namespace) -> None:
    """Correct sellers in a Parquet warehouse affected by the date range's late-arriving rows."""
    landing = LandingFolder(spark, args.raw)
    warehouse_store = _open_maintenance_store(spark, args.warehouse)
    warehouse.repair_sellers(
        warehouse_store, landing.read_days(*_get_date_range(args)), landing.read()
    )


def repair_star_keys(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate a Parquet warehouse's dimensions and facts, and quarantine invalid facts."""
    maintenance.repair_keys(_open_maintenance_store(spark, args.warehouse), args.output)


def sync_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Copy sales that are missing from the warehouse over from the serving store."""
    maintenance.sync_from_serving(
        _get_serving_reader(spark, args), _open_warehouse(spark, args), args.output
    )


def nightly_run(spark: SparkSession, args: Namespace) -> None:
    """Run the serving load and then the warehouse load, and show a count per stage."""
    pages_df = read_table(spark, args.input, "listing_pages")
    serving_store = _open_serving_store(spark, args)
    warehouse_store = _open_warehouse(spark, args)
    run_at = args.run_at or datetime.now(UTC)
    nightly.nightly_run(
        pages_df,
        serving_store,
        warehouse_store,
        args.output,
        run_at,
        args.index_history,
    ).show()


def audit(spark: SparkSession, args: Namespace) -> None:
    """Validate the key and check constraints of both stores, and fail on any violation."""
    audit_results = audit_serving(_get_serving_reader(spark, args)), audit_star(
        _get_warehouse_reader(spark, args)
    )
    require_no_violations(union_all(audit_results))


def reconcile_stores(spark: SparkSession, args: Namespace) -> None:
    """Reconcile sales between the serving store and the warehouse, and count mismatches per day."""
    _write_or_show(
        stores.reconcile_stores(
            _get_serving_reader(spark, args), _get_warehouse_reader(spark, args)
        ),
        args,
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in both Parquet stores. Unsafe with concurrent readers or writers."""
    for path, table_names in (
        (args.store, SERVING_TABLES),
        (args.warehouse, STAR_TABLES),
    ):
        for name in table_names:
            _open_maintenance_store(spark, path).compact(name)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Write the reports and every token's history as JSON documents."""
    reader = _get_serving_reader(spark, args)
    intervals = Intervals(args.as_of or datetime.now(UTC), args.codes or ALL_CODES)
    documents.publish_reports(reader, intervals, args.output)
    documents.publish_token_pages(reader, args.output)
    if args.recent:
        documents.publish_recent_pages(
            reader, Intervals(intervals.as_of, RECENT_CODES), args.output
        )


def refresh_extracts(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the dashboard extracts with current warehouse data."""
    dashboard.refresh_extracts(_get_warehouse_reader(spark, args), args.output).show()


def export_flat_trades(spark: SparkSession, args: Namespace) -> None:
    """Export the serving store as a denormalized table partitioned by month."""
    derived.export_flat_trades(
        _get_serving_reader(spark, args), args.output, args.month
    )


def merge_daily_totals(spark: SparkSession, args: Namespace) -> None:
    """Update the daily market totals table from the serving store."""
    derived.merge_daily_totals(_get_serving_reader(spark, args), args.output)


def upsert_token_metadata(spark: SparkSession, args: Namespace) -> None:
    """Upsert fetched metadata responses into the table of current images and rarities."""
    derived.upsert_token_metadata(
        read_table(spark, args.input, "token_payloads"), args.output
    )


def stream_loads(spark: SparkSession, args: Namespace) -> None:
    """Load each landed file into the serving store and the warehouse exactly once."""
    loads.load_both(
        *_build_feed(spark, args),
        _open_serving_store(spark, args),
        _open_warehouse(spark, args),
    )


def stream_previous_owner(spark: SparkSession, args: Namespace) -> None:
    """Enrich each incoming sale with its seller and append it to a table."""
    owners.previous_owners(*_build_feed(spark, args))


def stream_current_owners(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of each token's current owner."""
    owners.current_owners(*_build_feed(spark, args))


def stream_hourly_markets(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of hourly volume per marketplace."""
    totals.hourly_markets(*_build_feed(spark, args))


def stream_trailing_week(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of trailing seven-day summaries."""
    totals.trailing_week(*_build_feed(spark, args))


def stream_top_buyers(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the top five buyers across stored and incoming sales."""
    reader = _get_serving_reader(spark, args)
    totals.top_buyers(
        *_build_feed(spark, args), reader("serving_trades"), reader("serving_addresses")
    )


def stream_buying_sprees(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of buying sprees per wallet."""
    signals.buying_sprees(*_build_feed(spark, args))


def stream_price_alerts(spark: SparkSession, args: Namespace) -> None:
    """Append an alert for each sale that deviates sharply from its token's last stored price."""
    tokens_df = current_metadata(read_table(spark, args.input, "token_payloads"))
    reader = _get_serving_reader(spark, args)
    signals.price_alerts(*_build_feed(spark, args), reader("serving_trades"), tokens_df)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined, read-only query on a folder of tables."""
    options = {"as_of": args.as_of, "codes": args.codes, "token_id": args.token_id}
    query_kwargs = {name: value for name, value in options.items() if value is not None}
    if (
        unsupported := query_kwargs.keys()
        - inspect.signature(QUERIES[args.name]).parameters.keys()
    ):
        raise SystemExit(f"{args.name} does not take {', '.join(sorted(unsupported))}")
    _write_or_show(QUERIES[args.name](spark, args.input, **query_kwargs), args)


COMMANDS = {
    import_tables: "--input --store --warehouse",
    admit: "--inbox --raw --output",
    load_serving: "--input --store --output --run-at",
    backfill_serving: "--raw --store --output",
    load_warehouse: "--raw --warehouse --output --day --last-day --index-history",
    rebuild_warehouse: "--raw --warehouse --output",
    repair_sellers: "--raw --warehouse --day --last-day",
    repair_star_keys: "--warehouse --output",
    sync_warehouse: "--store --warehouse --output",
    nightly_run: "--input --store --warehouse --output --run-at --index-history",
    audit: "--store --warehouse",
    reconcile_stores: "--store --warehouse --save-to",
    compact: "--store --warehouse",
    publish: "--store --output --as-of --codes --recent",
    refresh_extracts: "--warehouse --output",
    export_flat_trades: "--store --output --month",
    merge_daily_totals: "--store --output",
    upsert_token_metadata: "--input --output",
    stream_loads: f"{STREAM_OPTIONS} --store --warehouse",
    stream_previous_owner: STREAM_OPTIONS,
    stream_current_owners: STREAM_OPTIONS,
    stream_hourly_markets: STREAM_OPTIONS,
    stream_trailing_week: STREAM_OPTIONS,
    stream_top_buyers: f"{STREAM_OPTIONS} --store",
    stream_buying_sprees: STREAM_OPTIONS,
    stream_price_alerts: f"{STREAM_OPTIONS} --store --input",
    query: "name --input --as-of --codes --token-id --save-to",
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tokentrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        job=None
    )
    for job, options in COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.job is None:
        for name, query_fn in QUERIES.items():
            print(f"{name:26}{inspect.getdoc(query_fn).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tokentrail").setLevel(logging.INFO)
    args.job(build_session(f"tokentrail {args.job.__name__}"), args)
