"""Map each query to its DuckDB reference SQL constant, if any, by uppercased query name."""

from importlib import import_module

from tokentrail.catalog import QUERIES

PACKAGES = ("plans", "reports", "sources", "quality", "analytics", "streaming", "steps")
# These queries reuse another query's SQL because they must return the same rows.
SQL_CONSTANT_OVERRIDES = {
    "stream_load_warehouse": "REBUILD_WAREHOUSE",
    "stream_ingest": "GROWTH_OF_BOTH_STORES",
    "load_external_database": "GROWTH_OF_BOTH_STORES",
    "raw_csv_sink": "NEWER_THAN_MARK",
    "chronological": "CLEAN_SERVING",
    "table_append": "TABLE_SCAN",
}
SQL_CONSTANTS = {
    name: value
    for package in PACKAGES
    for name, value in vars(import_module(f"tokentrail.{package}.sql")).items()
}
STATEMENTS = {
    name: SQL_CONSTANTS[constant]
    for name in QUERIES
    if (constant := SQL_CONSTANT_OVERRIDES.get(name, name.upper())) in SQL_CONSTANTS
}
