"""Load large batches of sales with a single full-row shuffle, range-partitioned by time.

Duplicate sales share a timestamp, and both ids and stored files are ordered by time. Sales can
therefore be compared, assigned ids and written within each partition without another shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, lit, posexplode, when

from tokentrail.functions.compact import pack_hashes, unpack_hashes
from tokentrail.operators.batches import ROW_ID, Batch
from tokentrail.operators.dimensions import BUYER, STAR_TIMES, TIME, Dimension, encode
from tokentrail.session import fits_one_task

# False for stored rows, so they sort before their incoming duplicates.
ARRIVING = "_arriving"
SAMPLES_PER_RANGE = 100


def suits_time_ranges(sales: Batch) -> bool:
    """Return whether the batch is large and no single second has too many sales for one task.

    Skew is estimated from a fixed-size sample, which only affects partitioning, never the result.
    """
    if fits_one_task(sales.rows, sales.size):
        return False
    num_partitions = int(
        sales.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fraction = min(1.0, num_partitions * SAMPLES_PER_RANGE / sales.size)
    sample_counts = (
        sales.rows.select("sold_at").sample(fraction, seed=0).groupBy("sold_at").count()
    )
    max_per_second = int((sample_counts.agg(F.max("count")).first()[0] or 0) / fraction)
    return max_per_second * num_partitions <= sales.size or fits_one_task(
        sales.rows, max_per_second
    )


def encode_in_time_ranges(
    sales: DataFrame,
    lookups: dict[Dimension, DataFrame],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Apply `encode` to staged sales that have a `ROW_ID`, and range-partition them by time.

    Wallet ids are looked up separately and merged back into the sales within each partition. The
    `existing` rows must have packed hashes and are passed through with `ARRIVING` set to false.
    """
    wallet_dim = next(dim for dim in lookups if BUYER in dim.roles)
    other_lookups = {
        dim: members
        for dim, members in lookups.items()
        if dim not in (wallet_dim, STAR_TIMES)
    }
    wallet_refs = posexplode(array(*(role.value_column for role in wallet_dim.roles)))
    wallet_ids = sales.select(
        "sold_at", ROW_ID, wallet_refs.alias("role", "member")
    ).join(lookups[wallet_dim], "member")
    role_id_cols = (
        when(col("role") == index, col("member_id")).alias(role.id_column)
        for index, role in enumerate(wallet_dim.roles)
    )
    union_inputs = [wallet_ids.select("sold_at", ROW_ID, *role_id_cols)]
    windows = {
        role.id_column: Window.partitionBy("sold_at", ROW_ID)
        for role in wallet_dim.roles
    }
    if STAR_TIMES in lookups:
        union_inputs.append(
            lookups[STAR_TIMES]["member_id", "member"].toDF(TIME.id_column, "sold_at")
        )
        windows[TIME.id_column] = Window.partitionBy("sold_at")
    if existing is not None:
        union_inputs.append(existing.withColumn(ARRIVING, lit(False)))

    combined = encode(pack_hashes(sales), other_lookups).withColumn(ARRIVING, lit(True))
    for df in union_inputs:
        combined = combined.unionByName(df, allowMissingColumns=True)
    resolved_ids = {
        name: when(col(ARRIVING), F.max(name).over(window)).otherwise(col(name))
        for name, window in windows.items()
    }
    encoded = combined.repartitionByRange("sold_at").withColumns(resolved_ids)
    return unpack_hashes(encoded.filter(isnotnull(ARRIVING)).drop(ROW_ID))
