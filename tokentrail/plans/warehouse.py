"""Load the warehouse star schema: one fact per sale, with its inferred seller, and four dimensions.

Dimensions are written before the facts that reference them, and facts whose key already exists
are skipped. Loads are therefore idempotent and can be rerun after a failure at any step.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from tokentrail.functions.compact import shuffle_with_packed_hashes
from tokentrail.operators.batches import ROW_ID, Batch, stage_batch
from tokentrail.operators.cleaning import WAREHOUSE, clean, rejected
from tokentrail.operators.constraints import (
    audit_star,
    require_no_violations,
    warehouse_rules,
)
from tokentrail.operators.dimensions import (
    BUYER,
    DIMENSIONS,
    SELLER,
    STAR_ACTIONS,
    STAR_ADDRESSES,
    STAR_MARKETS,
    STAR_TIMES,
    TableReader,
    decode,
)
from tokentrail.operators.ownership import (
    attach_sellers,
    deduplicate_events,
    get_relevant_events,
    ownership_events,
    token_time_ranges,
)
from tokentrail.operators.ranking import first_per_key
from tokentrail.operators.time_ranges import (
    ARRIVING,
    encode_in_time_ranges,
    suits_time_ranges,
)
from tokentrail.plans.history import indexed_history
from tokentrail.plans.members import (
    IdAssignment,
    IdAssignments,
    extend,
    with_fact_ids,
    with_ids,
)
from tokentrail.plans.screening import (
    filter_valid_sales,
    quarantine_invalid_rows,
    validate_sales,
)
from tokentrail.schemas import FACT_ID_KEY, FACT_KEY
from tokentrail.session import materialize, run_concurrently
from tokentrail.sources.raw_csv import LandingFolder
from tokentrail.sources.tables import (
    ParquetStore,
    Store,
    conform_to_schema,
    filter_to_batch_range,
)

log = logging.getLogger(__name__)

FACT_TABLE = "transactions_fact"
WAREHOUSE_QUARANTINE = "quarantine/warehouse"

# Sort order for deduplication: the first row per fact key is kept.
DEDUP_ORDER = ["file_name", "transaction_hash", "price"]
FACT_VALUES = [*FACT_KEY, "seller", "price", "transaction_hash"]
FACT_IDS = ["time_id", "buyer_id", "seller_id", "market_id", "action_id"]


def read_decoded_facts(
    reader: TableReader, keys: DataFrame | None = None, sellers: bool = True
) -> DataFrame:
    """Read the stored facts with both their dimension IDs and the decoded values.

    If `keys` is given, only facts with a matching ID key are decoded. `sellers=False` skips a join.
    """
    address_dim = STAR_ADDRESSES if sellers else replace(STAR_ADDRESSES, roles=(BUYER,))

    def decode_facts(facts: DataFrame) -> DataFrame:
        filtered_facts = (
            facts if keys is None else facts.join(keys, FACT_ID_KEY, "left_semi")
        )
        # Join the small dimensions last to keep their names out of the other joins' shuffles.
        return decode(
            filtered_facts,
            (STAR_TIMES, address_dim, STAR_MARKETS, STAR_ACTIONS),
            reader,
        )

    value_columns = (
        name for name in FACT_VALUES if sellers or name != SELLER.value_column
    )
    return shuffle_with_packed_hashes(reader(FACT_TABLE), decode_facts).select(
        *value_columns, *FACT_IDS
    )


def project_fact(encoded_sales: DataFrame) -> DataFrame:
    """Select the eight fact table columns and cast them to the table's types."""
    return conform_to_schema(encoded_sales, FACT_TABLE)


def infer_sellers(raw: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Clean the sales in `raw` and add each token's previous buyer as `seller`.

    `history` holds the ownership events from all files; omit it if `raw` is the full dataset. If
    `raw` consists of complete files, include `file_name` in the events to avoid redundant work.
    """
    sales = stage_batch(clean(raw, WAREHOUSE))
    if history is None:
        return attach_sellers(sales, deduplicate_events(_get_rejected_events(raw)))
    return _attach_sellers_from_history(
        _exclude_batch_events(history, raw, sales), sales
    )


def _get_rejected_events(raw: DataFrame) -> DataFrame:
    return ownership_events(rejected(raw, WAREHOUSE))


def _exclude_batch_events(
    history: DataFrame, raw: DataFrame, sales: Batch
) -> DataFrame:
    """Remove the events for the batch's own `sales` from `history`, if it has a `file_name` column."""
    if "file_name" not in history.columns:
        return history
    batch_files = broadcast(sales.rows.select("file_name").distinct())
    other_file_events = history.join(batch_files, "file_name", "left_anti").drop(
        "file_name"
    )
    return other_file_events.unionByName(_get_rejected_events(raw))


def _attach_sellers_from_history(history: DataFrame, sales: Batch) -> DataFrame:
    return attach_sellers(sales, get_relevant_events(sales.rows, history))


def _read_existing_keys(warehouse: Store, time_assignment: IdAssignment) -> DataFrame:
    """Read the ID key and timestamp of each existing fact that an incoming sale could duplicate."""
    # A fact can only exist already if its timestamp was in the time dimension before this load.
    existing_times = time_assignment.ids.toDF("time_id", "sold_at").filter(
        col("time_id") <= time_assignment.last_stored
    )
    existing_facts = filter_to_batch_range(
        warehouse.read(FACT_TABLE), existing_times, "time_id"
    )
    return existing_facts.select(*FACT_ID_KEY).join(existing_times, "time_id")


def _dedupe_facts_by_join(
    sales: DataFrame, members: IdAssignments, rivals: DataFrame | None
) -> DataFrame:
    """Deduplicate facts and drop existing keys (`rivals`). Joins can split skewed timestamps."""
    encoded_sales = with_fact_ids(sales.drop(ROW_ID), members)
    facts = project_fact(
        first_per_key(encoded_sales, ["sold_at", *FACT_ID_KEY], DEDUP_ORDER)
    )
    if rivals is None:
        return facts
    return shuffle_with_packed_hashes(
        facts, lambda packed: packed.join(rivals, FACT_ID_KEY, "left_anti")
    )


def _dedupe_facts_by_range(
    sales: DataFrame, members: IdAssignments, rivals: DataFrame | None
) -> DataFrame:
    """Deduplicate like `_dedupe_facts_by_join`, but in one shuffle that range-partitions by time."""
    dimension_ids = {
        dimension: assignment.ids for dimension, assignment in members.items()
    }
    dedup_key = ["sold_at", *FACT_ID_KEY]
    sort_order = [ARRIVING, *DEDUP_ORDER]
    candidates = encode_in_time_ranges(sales, dimension_ids, rivals).select(
        *dedup_key, *sort_order, "seller_id"
    )
    return first_per_key(candidates, dedup_key, sort_order).filter(ARRIVING)


def append_facts(sales: DataFrame, warehouse: Store, output_dir: str) -> None:
    """Append new facts to the warehouse from cleaned sales with their sellers.

    Sales that violate table constraints are quarantined with the rejection reason.
    """
    validated_sales = validate_sales(sales, warehouse_rules())
    valid_batch = filter_valid_sales(validated_sales)
    assignments, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: extend(warehouse, DIMENSIONS, valid_batch.rows),
            lambda: quarantine_invalid_rows(
                validated_sales, f"{output_dir}/{WAREHOUSE_QUARANTINE}"
            ),
        ],
    )
    existing_keys = (
        None
        if warehouse.is_empty(FACT_TABLE)
        else _read_existing_keys(warehouse, assignments[STAR_TIMES])
    )
    use_time_ranges = suits_time_ranges(valid_batch)
    dedupe_facts = _dedupe_facts_by_range if use_time_ranges else _dedupe_facts_by_join
    facts = project_fact(dedupe_facts(valid_batch.rows, assignments, existing_keys))
    has_new_facts = valid_batch.size > 0
    if existing_keys is not None:
        new_facts = stage_batch(facts)
        facts = new_facts.rows
        has_new_facts = new_facts.size > 0
    if not has_new_facts:
        log.info("The warehouse already holds every fact of this load")
    elif use_time_ranges:
        warehouse.append(FACT_TABLE, facts, clustered=True)
    else:
        warehouse.append(FACT_TABLE, facts)


def load_warehouse(
    raw_dir: str,
    warehouse: Store,
    output_dir: str,
    first_day: date,
    last_day: date | None = None,
    index_history: bool = False,
) -> bool:
    """Run the daily load on the files for one UTC day or a date range, using all files as history.

    With `index_history`, each file is parsed once instead of every day; see `indexed_history`.
    Returns False without writing anything if those days have no sales.
    """
    landing = LandingFolder(warehouse.spark, raw_dir)
    raw = landing.read_days(first_day, last_day or first_day)
    sales = stage_batch(clean(raw, WAREHOUSE))
    if not sales.size:
        log.info("No sales from %s to %s", first_day, last_day or first_day)
        return False
    if index_history:
        history = indexed_history(landing, output_dir)
    else:
        history = ownership_events(landing.read(), "file_name")
    append_facts(
        _attach_sellers_from_history(_exclude_batch_events(history, raw, sales), sales),
        warehouse,
        output_dir,
    )
    return True


def rebuild_warehouse(raw: DataFrame, warehouse: Store, output_dir: str) -> None:
    """Load all raw rows as one batch, then audit the star schema and raise on any key violation."""
    append_facts(infer_sellers(raw), warehouse, output_dir)
    require_no_violations(audit_star(warehouse.read))


def repair_sellers(
    warehouse: ParquetStore, arrived: DataFrame, history: DataFrame
) -> DataFrame:
    """Update existing facts whose seller changes because of late-arriving rows in `arrived`.

    `history` holds the raw rows from all files. Sellers are recomputed only for facts at or after
    a late row for the same token. Returns the ID key and `old_seller` of each updated fact.
    """
    watermark = warehouse.read("time_dim").agg(F.max("sold_at")).scalar()
    late_events = ownership_events(arrived).filter(col("sold_at") <= watermark)
    affected_facts = stage_batch(
        decode(
            warehouse.read(FACT_TABLE).join(token_time_ranges(late_events), "token_id"),
            DIMENSIONS,
            warehouse.read,
        )
        .filter(col("sold_at") >= col("first_at"))
        .drop("seller_id", "first_at", "last_at")
        .withColumnRenamed("seller", "old_seller")
    )

    seller = col("seller")
    changed_facts = materialize(
        _attach_sellers_from_history(ownership_events(history), affected_facts)
        .withColumn("seller", when(STAR_ADDRESSES.fits(seller), seller))
        .filter(~seller.eqNullSafe(col("old_seller")))
    )
    if not changed_facts.isEmpty():
        seller_assignments = extend(
            warehouse, [replace(STAR_ADDRESSES, roles=(SELLER,))], changed_facts
        )
        warehouse.table(FACT_TABLE).update(
            project_fact(with_ids(changed_facts, seller_assignments)), FACT_ID_KEY
        )
    return changed_facts.select(*FACT_ID_KEY, "old_seller")
