"""Append new members to lookup and dimension tables. Existing rows and ids never change.

All tables in a store are processed together in a few passes, and only the existing members that a
batch references are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from tokentrail.operators.batches import stage_batch
from tokentrail.operators.dimensions import (
    Dimension,
    unmatched_members,
    encode,
    encode_facts,
    match_members,
    fill_missing_ids,
)
from tokentrail.operators.joins import union_all
from tokentrail.operators.numbering import number_rows
from tokentrail.schemas import id_column, table_columns
from tokentrail.session import (
    PARQUET_CODEC,
    fits_one_task,
    run_concurrently,
    work_folder,
)
from tokentrail.sources.tables import Store, Table


@dataclass(frozen=True)
class IdAssignment:
    """Surrogate keys for the members of one table that a batch references.

    `ids` has (`member_id`, `member`) for every spelling in the batch. Sales join to it on exact text,
    which avoids a collated join to the full table, and Spark broadcasts it when it is small enough.
    The `new_count` ids above `last_stored` are newly assigned.
    """

    ids: DataFrame
    last_stored: int
    new_count: int

    def added(self, loose: bool) -> DataFrame:
        """Return (`member_id`, `member`) per new id; if `loose`, use the spelling that sorts first."""
        new_members = self.ids.filter(col("member_id") > self.last_stored)
        if fits_one_task(new_members, self.new_count):
            new_members = new_members.coalesce(1)
        return (
            new_members.groupBy("member_id").agg(F.min("member").alias("member"))
            if loose
            else new_members
        )


IdAssignments = dict[Dimension, IdAssignment]


def last_ids(store: Store, tables: Sequence[str]) -> list[int]:
    """Return the highest id in each table, or 0 for an empty table."""
    max_ids = (store.highest(table, id_column(table)).toDF("id") for table in tables)
    indexed = (
        df.select(lit(index).alias("at"), "id") for index, df in enumerate(max_ids)
    )
    return [max_id or 0 for _, max_id in sorted(union_all(indexed).collect())]


def last_id(store: Store, table: str) -> int:
    return last_ids(store, [table])[0]


def assign_ids(
    store: Store,
    dimensions: Sequence[Dimension],
    sales: DataFrame,
    id_offsets: Sequence[int] | None = None,
) -> IdAssignments:
    """Look up or generate an id for each member in `sales`, without modifying the store.

    New ids start after the dimension's entry in `id_offsets`, by default its highest stored id.
    """
    spark = store.spark
    is_new = isnull("member_id") & col("smallest")
    count_exprs = {dim.label: count_if(dim.owns_row() & is_new) for dim in dimensions}
    matched, id_offsets = run_concurrently(
        spark,
        [
            lambda: stage_batch(
                match_members(sales, dimensions, store.read), **count_exprs
            ),
            lambda: id_offsets or last_ids(store, [dim.table for dim in dimensions]),
        ],
    )
    max_ids = {
        dim.label: max_id for dim, max_id in zip(dimensions, id_offsets, strict=True)
    }
    new_counts = dict(sorted(matched.measures.items()))

    ids = matched.rows.drop("smallest")
    if any(new_counts.values()):
        # Number all new members in one sequence ordered by table, then shift into each table's id range.
        row_offsets = zip(
            new_counts, accumulate(new_counts.values(), initial=0), strict=False
        )
        shift_exprs = (
            when(col("dimension") == label, max_ids[label] - n)
            for label, n in row_offsets
        )
        unmatched = unmatched_members(matched.rows)
        numbered = number_rows(
            unmatched, unmatched.columns, "member_id", most_rows=matched.size
        )
        new_members = numbered.withColumn(
            "member_id", col("member_id") + coalesce(*shift_exprs)
        )
        ids = fill_missing_ids(ids, new_members, dimensions)

    # Partition by dimension so Spark has accurate per-table size statistics for join planning.
    staging_table = Table(
        spark, work_folder(spark, "ids"), "member_id bigint, member string"
    )
    ids.write.partitionBy("dimension").parquet(
        staging_table.folder.path, compression=PARQUET_CODEC
    )
    return {
        dim: IdAssignment(
            dim.typed(staging_table.read(f"dimension={dim.label}")),
            max_ids[dim.label],
            new_counts[dim.label],
        )
        for dim in dimensions
    }


def append_members(store: Store, members: dict[Dimension, DataFrame]) -> None:
    """Append (`member_id`, `member`) rows to each dimension's table."""
    append_tasks = (
        partial(store.append, dimension.table, df.toDF(*table_columns(dimension.table)))
        for dimension, df in members.items()
    )
    run_concurrently(store.spark, append_tasks)


def extend(
    store: Store,
    dimensions: Sequence[Dimension],
    sales: DataFrame,
    id_offsets: Sequence[int] | None = None,
) -> IdAssignments:
    """Run `assign_ids` and append the new members to their tables."""
    assignments = assign_ids(store, dimensions, sales, id_offsets)
    new_members = {
        dim: assignment.added(dim.loose)
        for dim, assignment in assignments.items()
        if assignment.new_count
    }
    append_members(store, new_members)
    return assignments


def with_fact_ids(sales: DataFrame, assignments: IdAssignments) -> DataFrame:
    """Replace wallets and names with their assigned ids for every dimension in the star schema."""
    return encode_facts(
        sales, {dim: assignment.ids for dim, assignment in assignments.items()}
    )


def with_ids(sales: DataFrame, assignments: IdAssignments) -> DataFrame:
    """Add the assigned id for each member that `sales` references."""
    return encode(
        sales, {dim: assignment.ids for dim, assignment in assignments.items()}
    )
