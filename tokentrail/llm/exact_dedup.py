"""Exact deduplication using distributed most-significant-digit (MSD) radix partitioning.

A text's key is its length followed by its bytes. Each pass splits every unresolved group by the
next radix digit, a prefix of the remaining bytes, and resolves groups with one row or no bytes
left. Texts are equal when they end in the same group, so no digest is needed. Most rows are resolved
by the first, short prefix; the rest carry only their remaining bytes into passes with longer ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    nvl2,
    struct,
    substr,
    substring,
    when,
)

from tokentrail.llm.rows import lane, repeat_rows, row_key
from tokentrail.llm.runtime import pack_other_columns, store

PREFIX_GROWTH_FACTOR = 64
MAX_PREFIX_BYTES = 1 << 20


def _split_by_prefix(df: DataFrame, prefix_bytes: int) -> DataFrame:
    """Run one radix partitioning pass. Resolved rows have a null, rather than empty, `unread`."""
    remaining = col("unread")
    df = df.withColumns(
        {
            "digit": substring(remaining, 1, prefix_bytes),
            "unread": substr(remaining, lit(prefix_bytes + 1)),
            "lane": lane(df, "carried.doc_id", "row"),
        }
    )
    prefix_groups = df.groupBy("group", "digit").agg(
        count("*").alias("size"),
        F.max(struct("carried.doc_id", "row")).alias("keeper"),
        collect_set("lane").alias("lanes"),
    )
    prefix_groups = store(
        prefix_groups.filter(col("size") > 1).withColumn(
            "subgroup", monotonically_increasing_id()
        )
    )
    # Avoid a broadcast join: the stored size understates long prefixes replicated across salts.
    salted_groups = prefix_groups.withColumn("lane", explode("lanes")).hint("merge")
    joined = df.join(salted_groups, ["group", "digit", "lane"], "left")
    is_unique = col("subgroup").isNull()
    # Identical rows can only be distinguished after a pass has materialized them with row IDs.
    is_exhausted = (length(remaining) == 0) & col("row").isNotNull()
    return store(
        joined.select(
            "carried",
            monotonically_increasing_id().alias("row"),
            col("subgroup").alias("group"),
            when(~is_unique & ~is_exhausted, remaining).alias("unread"),
            nvl2("subgroup", "keeper.doc_id", "carried.doc_id").alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (is_unique | (col("row") == col("keeper.row"))).alias("kept"),
        )
    )


def find_exact_duplicates(docs: DataFrame, initial_prefix_bytes: int = 64) -> DataFrame:
    """Return every row without `text`, adding or replacing `keep_id`, `group_size` and `kept`.

    Texts of any length are compared byte for byte, with null treated as empty. Exactly one row per
    group is marked `kept`, even among identical rows: one with the largest `doc_id` (nulls lowest).
    Empty input returns no rows. `initial_prefix_bytes` is the prefix length for the first pass.
    """
    result_columns = ["keep_id", "group_size", "kept"]
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    pending = docs.select(
        pack_other_columns(docs, "text", *result_columns).alias("carried"),
        lit(None).cast("long").alias("row"),
        length(text_bytes).cast("long").alias("group"),
        text_bytes.alias("unread"),
    )
    resolved = None
    prefix_bytes = initial_prefix_bytes
    while resolved is None or not pending.isEmpty():
        regrouped = _split_by_prefix(pending, prefix_bytes)
        newly_resolved = regrouped.filter(col("unread").isNull()).select(
            "carried.*", *result_columns
        )
        resolved = (
            newly_resolved if resolved is None else resolved.union(newly_resolved)
        )
        pending = regrouped.filter(col("unread").isNotNull()).select(*pending.columns)
        prefix_bytes = min(prefix_bytes * PREFIX_GROWTH_FACTOR, MAX_PREFIX_BYTES)
    return resolved


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all columns unchanged."""
    dedup_results = find_exact_duplicates(docs.select("doc_id", "text", row_key(docs)))
    return repeat_rows(docs, dedup_results, col("kept"))
