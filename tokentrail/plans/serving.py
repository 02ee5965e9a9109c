"""Load sales into the serving store, replacing markets, actions and buyers with lookup ids.

Lookups are written before the sales that reference them, and each load's sales are committed
atomically. A load can therefore be safely rerun after failing at any point.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, xxhash64

from tokentrail.functions.compact import pack_hashes, unpack_hashes
from tokentrail.functions.times import format_batch_name, parse_time
from tokentrail.operators.batches import ROW_ID, Batch, in_months, stage_batch
from tokentrail.operators.cleaning import SERVING, clean
from tokentrail.operators.constraints import STORED_SALE_KEY, serving_rules
from tokentrail.operators.dimensions import LOOKUPS, Dimension, TableReader, decode
from tokentrail.operators.numbering import (
    number_rows,
    number_by_position,
    with_row_positions,
)
from tokentrail.operators.ranking import first_per_key
from tokentrail.operators.time_ranges import (
    ARRIVING,
    encode_in_time_ranges,
    suits_time_ranges,
)
from tokentrail.plans.members import (
    IdAssignments,
    append_members,
    assign_ids,
    last_id,
    with_ids,
)
from tokentrail.plans.screening import (
    filter_valid_sales,
    quarantine_invalid_rows,
    validate_sales,
)
from tokentrail.session import run_concurrently
from tokentrail.sources.listings import extract_sales
from tokentrail.sources.raw_csv import CHRONOLOGICAL_ORDER, LandingFolder
from tokentrail.sources.tables import Store, conform_to_schema

log = logging.getLogger(__name__)

TRADES_TABLE = "serving_trades"

# Subfolders of a run's output folder.
RAW_FOLDER = "raw-data"
CLEANED_FOLDER = "cleaned-data"
SERVING_QUARANTINE = "quarantine/serving"

# Sort order that determines which duplicate of a sale is kept.
DEDUP_ORDER = ["file_name", "price", "market_name", "action_name", "buyer"]
FLAT_COLUMNS = [
    "transaction_id",
    "transaction_hash",
    "sold_at",
    "token_id",
    "buyer",
    "price",
    "market_name",
    "action_name",
]


def flat_trades(read: TableReader) -> DataFrame:
    """Return the stored sales with lookup ids resolved to names."""
    return decode(read(TRADES_TABLE), LOOKUPS, read).select(*FLAT_COLUMNS)


def get_high_water_mark(store: Store) -> DataFrame:
    """Return one row with the latest stored sale time as `mark_at`, which is null for an empty store."""
    return store.highest(TRADES_TABLE, "sold_at").toDF("mark_at")


def filter_after_high_water_mark(
    raw: DataFrame, high_water_mark: DataFrame
) -> DataFrame:
    """Return raw rows with a parseable timestamp strictly after the high-water mark, if there is one."""
    min_timestamp = lit("0000-01-01").cast("timestamp")
    lower_bound = high_water_mark.select(coalesce("mark_at", min_timestamp)).scalar()
    return raw.filter(parse_time(col("time_text")) > lower_bound)


def _read_existing_keys(valid_batch: Batch, store: Store) -> DataFrame:
    """Return the packed keys of stored sales the batch may duplicate, reading only the batch's months."""
    existing_sales = store.read(TRADES_TABLE).filter(
        in_months(col("sold_at"), valid_batch.measures["months"])
    )
    # The digest only prefilters candidate duplicates; full keys are compared later.
    digest = xxhash64("transaction_hash", "token_id", "sold_at").alias("digest")
    keys = pack_hashes(existing_sales.select(*STORED_SALE_KEY, digest))
    # Use an inner join: Spark would push down a semi join and shuffle the hashes before packing them.
    return keys.join(valid_batch.rows.select(digest).distinct(), "digest").drop(
        "digest"
    )


def _dedupe_sales_by_join(
    sales: DataFrame, members: IdAssignments, rivals: DataFrame
) -> DataFrame:
    """Add lookup ids and deduplicate sales, excluding those that match an existing key in `rivals`."""
    encoded = with_ids(pack_hashes(sales.drop(ROW_ID)), members)
    # Existing sales have a null file name, so they take precedence over incoming duplicates.
    candidates = encoded.unionByName(rivals, allowMissingColumns=True)
    deduped = first_per_key(candidates, STORED_SALE_KEY, DEDUP_ORDER)
    return unpack_hashes(deduped.filter(isnotnull("price")))


def _dedupe_sales_by_range(
    sales: DataFrame, members: IdAssignments, rivals: DataFrame
) -> DataFrame:
    """Deduplicate like `_dedupe_sales_by_join`, but in one shuffle, adding chronological row positions."""
    ids = {lookup: assignment.ids for lookup, assignment in members.items()}
    candidates = encode_in_time_ranges(sales, ids, rivals)
    deduped = first_per_key(candidates, STORED_SALE_KEY, [ARRIVING, *DEDUP_ORDER])
    return with_row_positions(
        deduped.filter(ARRIVING)
        .drop(ARRIVING)
        .sortWithinPartitions(*CHRONOLOGICAL_ORDER)
    )


def _find_new_lookup_members(
    sales: DataFrame, lookup: Dimension, max_existing_id: int
) -> DataFrame:
    """Return the new lookup ids and names in `sales`, using the spelling from the earliest file."""
    (role,) = lookup.roles
    order_by = ["file_name", role.value_column]
    candidates = sales.filter(col(role.id_column) > max_existing_id).select(
        role.id_column, *order_by
    )
    return first_per_key(candidates, [role.id_column], order_by).drop("file_name")


def _append_valid_sales(valid_batch: Batch, store: Store) -> None:
    assignments = assign_ids(store, LOOKUPS, valid_batch.rows)
    new_id_counts = {
        lookup.label: count_if(col(lookup.roles[0].id_column) > assignment.last_stored)
        for lookup, assignment in assignments.items()
    }
    use_time_ranges = suits_time_ranges(valid_batch)
    dedupe = _dedupe_sales_by_range if use_time_ranges else _dedupe_sales_by_join
    sales, max_transaction_id = run_concurrently(
        store.spark,
        [
            lambda: stage_batch(
                dedupe(
                    valid_batch.rows,
                    assignments,
                    _read_existing_keys(valid_batch, store),
                ),
                **new_id_counts,
            ),
            lambda: last_id(store, TRADES_TABLE),
        ],
    )
    if not sales.size:
        log.info("The serving store already holds every sale of this load")
        return
    new_members = {
        lookup: _find_new_lookup_members(sales.rows, lookup, assignment.last_stored)
        for lookup, assignment in assignments.items()
        if sales.measures[lookup.label]
    }
    append_members(store, new_members)
    encoded = sales.rows.drop("file_name", "market_name", "action_name")
    if use_time_ranges:
        numbered = number_by_position(encoded, "transaction_id", max_transaction_id)
        store.append(
            TRADES_TABLE, conform_to_schema(numbered, TRADES_TABLE), clustered=True
        )
    else:
        numbered = number_rows(
            encoded,
            CHRONOLOGICAL_ORDER,
            "transaction_id",
            max_transaction_id,
            sales.size,
        )
        store.append(TRADES_TABLE, conform_to_schema(numbered, TRADES_TABLE))


def append_sales(validated: Batch, store: Store, output_dir: str) -> None:
    """Deduplicate validated sales and append the new ones, assigning ids in chronological order.

    A sale is identified by its hash, token, time and buyer. Names are resolved to ids before
    deduplication, so the slow case- and accent-insensitive match runs once per spelling rather than
    once per row. Only names referenced by appended sales are stored.

    Sales that violate table constraints are quarantined with the rejection reason.
    """
    run_concurrently(
        store.spark,
        [
            lambda: quarantine_invalid_rows(
                validated, f"{output_dir}/{SERVING_QUARANTINE}"
            ),
            lambda: _append_valid_sales(filter_valid_sales(validated), store),
        ],
    )


def backfill_serving(raw: DataFrame, store: Store, output_dir: str) -> None:
    """Merge raw rows into the store, ignoring the high-water mark to include late-arriving sales."""
    append_sales(
        validate_sales(clean(raw, SERVING), serving_rules()), store, output_dir
    )


def cleaned_batch_name(run_at: datetime) -> str:
    return format_batch_name(run_at, "transactions_cleaned")


def load_serving(
    pages: DataFrame, store: Store, output_dir: str, run_at: datetime
) -> bool:
    """Run the daily incremental load: land, clean and append listed sales after the high-water mark.

    Returns False without writing anything if there are no new sales. A rerun with the same `run_at`
    resumes from the batch that already landed, which the warehouse also depends on.
    """
    landing = LandingFolder(store.spark, f"{output_dir}/{RAW_FOLDER}")
    batch_name = format_batch_name(run_at)
    if not landing.has(batch_name):
        new_sales = filter_after_high_water_mark(
            extract_sales(pages), get_high_water_mark(store)
        )
        if not landing.land(new_sales.withColumn("file_name", lit(batch_name))):
            log.info("No listed sale is newer than the serving store")
            return False

    validated = validate_sales(
        clean(landing.read_batches([batch_name]), SERVING), serving_rules()
    )
    archive = LandingFolder(store.spark, f"{output_dir}/{CLEANED_FOLDER}")
    run_concurrently(
        store.spark,
        [
            lambda: archive.archive_cleaned(validated.rows, cleaned_batch_name(run_at)),
            lambda: append_sales(validated, store, output_dir),
        ],
    )
    return True
