"""Warehouse maintenance: repair keys and sync missing sales from the serving store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lower,
    struct,
    zeroifnull,
)

from tokentrail.functions.compact import pack_hashes, pack_hex, unpack_hashes
from tokentrail.operators.batches import ROW_ID, stage_batch
from tokentrail.operators.constraints import (
    audit_star,
    first_violation,
    require_no_violations,
    warehouse_rules,
)
from tokentrail.operators.dimensions import (
    DIMENSIONS,
    LOOKUPS,
    Dimension,
    TableReader,
    decode,
)
from tokentrail.operators.joins import join_aggregate
from tokentrail.operators.ownership import with_token_measures
from tokentrail.operators.ranking import first_per_key
from tokentrail.operators.sequence import previous
from tokentrail.plans.members import extend, last_ids, with_fact_ids
from tokentrail.plans.screening import filter_valid_sales, validate_sales
from tokentrail.plans.warehouse import FACT_IDS, FACT_TABLE, project_fact
from tokentrail.schemas import FACT_ID_KEY, FACT_KEY, table_columns
from tokentrail.session import run_concurrently, stage
from tokentrail.sources.tables import ParquetStore, Store, quarantine

FACTS_QUARANTINE_FOLDER = "quarantine/facts"
SYNC_QUARANTINE_FOLDER = "quarantine/sync"

# Identifies a sale across both stores; `wallet` is the lowercased buyer.
SALE_NATURAL_KEY = ["transaction_hash", "token_id", "sold_at", "wallet"]


def _with_survivor_ids(star: ParquetStore, dimension: Dimension) -> DataFrame:
    """Return the dimension's rows with each member's lowest id added as `survivor`."""
    members = star.read(dimension.table).toDF("member_id", "member")
    min_ids = members.groupBy("member").agg(F.min("member_id").alias("survivor"))
    return stage(join_aggregate(members, min_ids, ["member"]))


def repair_keys(star: ParquetStore, output_dir: str) -> DataFrame:
    """Deduplicate dimension members and facts, and quarantine invalid facts.

    A fact is invalid if it has a negative price or an orphaned foreign key. Among duplicate facts,
    the lowest hash is kept, with ties broken by lowest price, then lowest seller id (nulls last).
    Facts are remapped to the surviving ids before any member is deleted, so an interrupted run
    leaves the star schema usable. Tables that need no repair are not rewritten.

    Returns each fact's key, with its row count before deduplication as `copy_count`.
    """
    id_maps = run_concurrently(
        star.spark,
        [lambda dim=dim: _with_survivor_ids(star, dim) for dim in DIMENSIONS],
    )
    survivors = dict(zip(DIMENSIONS, id_maps, strict=True))
    facts = star.read(FACT_TABLE)
    rules = {"price_negative": col("price") < 0}
    for dimension, members in survivors.items():
        for name in (role.id_column for role in dimension.roles):
            id_map = members.select("member_id", "survivor").toDF(name, f"new_{name}")
            facts = facts.join(id_map, name, "left")
            is_orphan = isnotnull(name) & isnull(f"new_{name}")
            rules[f"{name.removesuffix('_id')}_missing"] = is_orphan

    old_ids = array(*FACT_IDS)
    new_ids = array(*(f"new_{name}" for name in FACT_IDS))
    validated = stage_batch(
        facts.withColumn("reason", first_violation(rules)),
        moved=count_if(old_ids != new_ids),
    )
    invalid_facts = validated.rows.filter(isnotnull("reason")).select(
        *table_columns(FACT_TABLE), "reason"
    )
    quarantine(invalid_facts, f"{output_dir}/{FACTS_QUARANTINE_FOLDER}", "time_id")

    dedup_order = struct(
        "transaction_hash", "price", isnull("seller_id").alias("last"), "seller_id"
    )
    repaired = stage_batch(
        validated.rows.filter(isnull("reason"))
        .withColumns({name: col(f"new_{name}") for name in FACT_IDS})
        .groupBy(*FACT_ID_KEY)
        .agg(F.min(dedup_order).alias("chosen"), count("*").alias("copy_count"))
        .select(*FACT_ID_KEY, "chosen.*", "copy_count")
    )
    if validated.measures["moved"] or repaired.size < validated.size:
        star.table(FACT_TABLE).rewrite(project_fact(repaired.rows))
    for dimension, members in survivors.items():
        is_survivor = col("member_id") == col("survivor")
        if not members.filter(~is_survivor).isEmpty():
            deduped_members = members.filter(is_survivor).select("member_id", "member")
            star.table(dimension.table).rewrite(
                deduped_members.toDF(*table_columns(dimension.table))
            )
    require_no_violations(audit_star(star.read).filter(col("rule") != "too_long"))
    return repaired.rows.select(*FACT_ID_KEY, "copy_count")


def _highest_used_ids(star: Store) -> list[int]:
    """Return each dimension's highest id across its own table and the fact table.

    Including the facts prevents a new member from reusing the id of an orphaned foreign key.
    """
    max_id_exprs = (zeroifnull(F.max(name)).alias(name) for name in FACT_IDS)
    max_fact_ids = star.read(FACT_TABLE).agg(*max_id_exprs).first()
    max_dimension_ids = last_ids(star, [dimension.table for dimension in DIMENSIONS])
    return [
        max(max_id, *(max_fact_ids[role.id_column] for role in dimension.roles))
        for dimension, max_id in zip(DIMENSIONS, max_dimension_ids, strict=True)
    ]


def sync_from_serving(
    read_serving: TableReader, star: Store, output_dir: str
) -> DataFrame:
    """Append serving store sales missing from the warehouse and return the new facts' id keys.

    Duplicates in the serving store resolve to the lowest transaction id. The seller is inferred from
    the token's previous buyer in the serving store, since the raw files may no longer exist.
    """
    wallet_column = {"wallet": pack_hex(lower("buyer"))}
    serving_sales = decode(
        pack_hashes(read_serving("serving_trades")),
        LOOKUPS,
        read_serving,
        keep_unknown=True,
    )
    deduped = first_per_key(
        serving_sales.withColumns(wallet_column), SALE_NATURAL_KEY, ["transaction_id"]
    )
    deduped_batch = stage_batch(deduped.drop("wallet"))
    sales = with_token_measures(
        deduped_batch.rows, deduped_batch.size, seller=previous("buyer")
    )

    existing_facts = decode(
        pack_hashes(star.read(FACT_TABLE)), DIMENSIONS, star.read, keep_unknown=True
    )
    existing_facts = stage(existing_facts.select(*FACT_KEY, "transaction_hash"))
    join_key = struct(*SALE_NATURAL_KEY).alias("identity")
    existing_keys = (
        existing_facts.withColumns(wallet_column).select(join_key).distinct()
    )
    # Shuffle the key columns only inside the struct, which also makes the join null-safe.
    keyed_sales = (
        sales.withColumns(wallet_column).select("*", join_key).drop(*SALE_NATURAL_KEY)
    )
    missing_sales = keyed_sales.join(existing_keys, "identity", "left_anti").select(
        "*", "identity.*"
    )[sales.columns]
    rules = {
        f"{name}_null": isnull(name) for name in ("buyer", "market_name", "action_name")
    }
    validated = validate_sales(
        missing_sales, rules | {"price_negative": col("price") < 0} | warehouse_rules()
    )
    invalid_sales = unpack_hashes(
        validated.rows.filter(isnotnull("reason")).drop(ROW_ID)
    )
    invalid_sales = invalid_sales.withColumn("wallet", lower("buyer"))
    quarantine(
        invalid_sales, f"{output_dir}/{SYNC_QUARANTINE_FOLDER}", "transaction_id"
    )

    valid_sales = first_per_key(
        filter_valid_sales(validated).rows.drop(ROW_ID), FACT_KEY, ["transaction_id"]
    )
    candidates = valid_sales.select(
        *FACT_KEY, "seller", col("price").cast("double"), "transaction_hash"
    )
    new_sales = stage_batch(
        candidates.join(
            existing_facts.select(FACT_KEY).distinct(), FACT_KEY, "left_anti"
        )
    )
    assignments = extend(star, DIMENSIONS, new_sales.rows, _highest_used_ids(star))
    facts = stage(
        project_fact(unpack_hashes(with_fact_ids(new_sales.rows, assignments)))
    )
    if new_sales.size:
        star.append(FACT_TABLE, facts)
    return facts.select(*FACT_ID_KEY)
