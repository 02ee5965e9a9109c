"""Pipeline steps that load cleaned sales into the serving and warehouse tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format

from tokentrail.defaults import STORE_AS_OF
from tokentrail.functions.times import batch_time
from tokentrail.operators.cleaning import SERVING, WAREHOUSE, clean
from tokentrail.operators.constraints import audit_serving, audit_star
from tokentrail.operators.dimensions import (
    DIMENSIONS,
    LOOKUPS,
    STAR_ADDRESSES,
    STAR_TIMES,
    Dimension,
    unmatched_members,
    encode,
    match_members,
    extract_members,
)
from tokentrail.operators.numbering import number_rows
from tokentrail.operators.ownership import (
    deduplicate_events,
    get_token_history,
    ownership_events,
    union_with_history,
)
from tokentrail.plans import warehouse
from tokentrail.plans.members import extend, last_id
from tokentrail.plans.sandbox import build_star, create_store, create_working_copy
from tokentrail.schemas import DIMENSION_TABLES
from tokentrail.session import materialize, stage
from tokentrail.sources.tables import ParquetStore, read_table


def _read_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_trades")


def _filter_latest_batch(raw: DataFrame) -> DataFrame:
    """Filter to rows from the latest batch date, matching the daily warehouse load."""
    latest_prefix = raw.agg(
        date_format(batch_time(F.max("file_name")), "'transactions_'yyyyMMdd")
    )
    return raw.filter(col("file_name") >= latest_prefix.scalar())


def _sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.infer_sellers(_read_raw_trades(spark, data_dir))


def _match_stored_members(
    sales: DataFrame, data_dir: str, dimensions: Sequence[Dimension]
) -> DataFrame:
    return match_members(
        sales, dimensions, partial(read_table, sales.sparkSession, data_dir)
    )


def _with_stored_ids(
    sales: DataFrame, data_dir: str, dimensions: Sequence[Dimension]
) -> DataFrame:
    sales = materialize(sales)
    matched = stage(_match_stored_members(sales, data_dir, dimensions))
    id_lookups = {
        dim: stage(dim.typed(matched.filter(dim.owns_row()))) for dim in dimensions
    }
    return encode(sales, id_lookups)


def history_for_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ownership events for tokens sold in the latest daily batch."""
    raw = _read_raw_trades(spark, data_dir)
    return get_token_history(
        clean(_filter_latest_batch(raw), WAREHOUSE), ownership_events(raw)
    )


def batch_plus_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the latest batch's ownership events with the history of its tokens."""
    sales = clean(_filter_latest_batch(_read_raw_trades(spark, data_dir)), WAREHOUSE)
    return union_with_history(sales, history_for_batch(spark, data_dir))


def dedupe_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated ownership events from the raw rows."""
    return deduplicate_events(ownership_events(_read_raw_trades(spark, data_dir)))


def attach_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's cleaned sales with sellers inferred from the full history."""
    raw = _read_raw_trades(spark, data_dir)
    sales = warehouse.infer_sellers(_filter_latest_batch(raw), ownership_events(raw))
    return sales.select(*warehouse.FACT_VALUES)


def all_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all storable buyer and seller addresses in the cleaned sales."""
    return (
        extract_members(_sold(spark, data_dir), [STAR_ADDRESSES])
        .select("member")
        .toDF("address")
    )


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct markets, actions, times and addresses in the cleaned sales."""
    return extract_members(_sold(spark, data_dir), DIMENSIONS)


def new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members a load would add to the warehouse dimensions, without writing them."""
    return unmatched_members(
        _match_stored_members(_sold(spark, data_dir), data_dir, DIMENSIONS)
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate surrogate keys for sale timestamps missing from the time dimension."""
    matched = _match_stored_members(
        clean(_read_raw_trades(spark, data_dir), WAREHOUSE), data_dir, [STAR_TIMES]
    )
    missing_times = unmatched_members(matched).select(
        col("member").try_cast("timestamp").alias("sold_at")
    )
    max_id = last_id(ParquetStore(spark, data_dir), STAR_TIMES.table)
    return number_rows(missing_times, ["sold_at"], "time_id", max_id)


def upsert_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw rows' buyers and sellers into a copy of the address dimension and return it."""
    star = create_working_copy(spark, data_dir, [STAR_ADDRESSES.table])
    extend(
        star,
        [STAR_ADDRESSES],
        warehouse.infer_sellers(_read_raw_trades(spark, data_dir)),
    )
    return star.read(STAR_ADDRESSES.table)


def normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cleaned sales to existing serving lookup IDs; unmatched names get a null ID."""
    sales = clean(_read_raw_trades(spark, data_dir), SERVING)
    return _with_stored_ids(sales, data_dir, LOOKUPS).select(
        "transaction_hash",
        "sold_at",
        "action_id",
        "buyer_id",
        "token_id",
        "price",
        "market_id",
    )


def resolve_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cleaned sales to existing dimension keys; unmatched members get a null key."""
    encoded = _with_stored_ids(_sold(spark, data_dir), data_dir, DIMENSIONS)
    return encoded.select(*warehouse.FACT_VALUES, *warehouse.FACT_IDS)


def project_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw rows and return the fact table's eight stored columns."""
    star = build_star(
        _read_raw_trades(spark, data_dir),
        create_working_copy(spark, data_dir, DIMENSION_TABLES),
    )
    return star.read(warehouse.FACT_TABLE)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return constraint violations in the serving tables and in a fully loaded star schema."""
    star = build_star(
        _read_raw_trades(spark, data_dir),
        create_working_copy(spark, data_dir, DIMENSION_TABLES),
    )
    return audit_serving(partial(read_table, spark, data_dir)).unionByName(
        audit_star(star.read)
    )


def table_scan(
    spark: SparkSession, data_dir: str, name: str = "serving_trades"
) -> DataFrame:
    """Read a stored table by name."""
    return read_table(spark, data_dir, name)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored sales to a new store in two appends, older then newer, and read them back."""
    trades = read_table(spark, data_dir, "serving_trades")
    store = create_store(spark)
    is_before_cutoff = col("sold_at") < STORE_AS_OF
    store.append("serving_trades", trades.filter(is_before_cutoff))
    store.append("serving_trades", trades.filter(~is_before_cutoff))
    return store.read("serving_trades")
