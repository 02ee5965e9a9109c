"""Table storage backed by Parquet folders or a SQL database."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache, partial
from itertools import groupby
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    regexp_extract,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tokentrail.functions.compact import shuffle_with_packed_hashes
from tokentrail.operators.joins import join_aggregate
from tokentrail.operators.ranking import last_per_key
from tokentrail.schemas import (
    FILE_SORT_COLUMNS,
    PARTITION_EXPRESSIONS,
    TABLE_SCHEMAS,
    id_column,
)
from tokentrail.session import (
    PARQUET_CODEC,
    materialize,
    apply_required_settings,
    run_concurrently,
    stage,
)
from tokentrail.sources.folders import NESTED_PREFIX, Folder, unique_name

# Folder levels for tables without a partition column: one part per write, subpartitioned by span.
PART, SPAN = "part", "span"


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def read_parquet(
    spark: SparkSession,
    schema: str | StructType,
    *paths: str,
    partitioned: bool = False,
) -> DataFrame:
    """Read the columns of `schema`, using partition discovery only if `partitioned` is set."""
    schema = _parse_schema(schema) if isinstance(schema, str) else schema
    reader = apply_required_settings(spark).read.schema(schema)
    return reader.parquet(*paths, recursiveFileLookup=not partitioned).select(
        *schema.names
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or folder `<folder>/<name>.parquet` with its schema from `TABLE_SCHEMAS`."""
    path = f"{folder}/{name}.parquet"
    list_files = partial(read_parquet, spark, TABLE_SCHEMAS[name], path)
    return Folder(spark, path).between_publications(list_files)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def conform_to_schema(rows: DataFrame, name: str) -> DataFrame:
    """Select, reorder and cast columns to match the schema of table `name`."""
    return rows.to(_parse_schema(TABLE_SCHEMAS[name]))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions so that expensive parsing uses all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def filter_to_batch_range(
    existing_df: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Filter existing rows to the batch's min/max range of `column` to enable data skipping."""
    # Only literals are pushed down to a database. Strings avoid Python time zone/calendar issues.
    bounds = batch_df.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    lower, upper = (
        lit(bound).cast(existing_df.schema[column].dataType) for bound in bounds
    )
    return existing_df.filter((col(column) >= lower) & (col(column) <= upper))


class Table:
    """A Parquet table with atomic writes.

    The layout is standard partitioned Parquet: one subfolder per value of `partition_by`, or else
    one per write (a part). If the SQL expression `span` is given, each part is subpartitioned by
    its value and sorted by `order`. Opening and reading a table never modifies it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str | None = None,
        span: str | None = None,
        order: Sequence[str] = (),
    ) -> None:
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = partition_by
        self.span = span
        self.order = order

    def recovered(self) -> Table:
        """Finish any interrupted commit and return the table. For use by its single writer only."""
        self.folder.finish_publishing()
        return self

    def read(self, subfolder: str = "") -> DataFrame:
        """Read the table or one subfolder, returning no rows if it was never written."""
        return self.folder.between_publications(partial(self._listed, subfolder))

    def _listed(self, subfolder: str) -> DataFrame:
        paths = (
            [f"{self.folder.path}/{subfolder}"] if self.folder.exists(subfolder) else []
        )
        partitioned = self.partition_by is not None
        return read_parquet(
            self.folder.spark, self.schema, *paths, partitioned=partitioned
        )

    def read_part(self, label: str) -> DataFrame:
        return self.read(f"{PART}={label}")

    def highest(self, column: str) -> DataFrame:
        """Return one row with the maximum of a column that generally increases across appends.

        The latest part's maximum is pushed down as a lower bound so the scan can skip older data.
        """

        def compute_max(rows: DataFrame) -> DataFrame:
            max_df = rows.select(column).orderBy(desc(column)).limit(1)
            return max_df.agg(F.max(column).alias(column))

        rows, parts = self.read(), self.folder.names()
        if len(parts) > 1:
            # Collect as a string to avoid Python time zone and calendar conversions.
            bound = (
                compute_max(self.read(parts[-1]))
                .select(col(column).cast("string"))
                .collect()[0][0]
            )
            if bound is not None:
                rows = rows.filter(
                    col(column) >= lit(bound).cast(rows.schema[column].dataType)
                )
        return compute_max(rows)

    def is_unwritten(self) -> bool:
        return not self.folder.names()

    def has_part(self, label: str) -> bool:
        return self.folder.exists(f"{PART}={label}")

    def write_parts(self, parts: dict[str, DataFrame]) -> None:
        """Write or overwrite several labelled parts in one atomic commit."""
        with self.folder.publishing() as staging:
            for label, rows in parts.items():
                rows.write.parquet(
                    f"{staging}/{PART}={label}", compression=PARQUET_CODEC
                )

    def append(
        self, rows: DataFrame, label: str | None = None, clustered: bool = False
    ) -> None:
        """Append `rows`. Passing a `label` makes the append idempotent.

        Set `clustered` to skip the shuffle when each task already holds only a few spans.
        """
        self.recovered()._require_parts()
        label = label or f"load-{unique_name()}"
        if not self.has_part(label):
            staging = self.folder.new_staging()
            self._write(rows, f"{self.folder.path}/{staging}", clustered)
            self.folder.rename(staging, f"{PART}={label}")

    def _write(self, rows: DataFrame, path: str, clustered: bool = False) -> None:
        if self.span is None:
            rows.write.parquet(path, compression=PARQUET_CODEC)
            return
        output_df = rows.withColumn(SPAN, expr(self.span))
        if not clustered:
            output_df = shuffle_with_packed_hashes(
                output_df, lambda df: df.hint("rebalance", SPAN)
            )
        writer = output_df.sortWithinPartitions(SPAN, *self.order).write.partitionBy(
            SPAN
        )
        writer.mode("append").parquet(path, compression=PARQUET_CODEC)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[object] = (),
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions in `rows`, or the previous `replace` output if unpartitioned.

        The listed `partitions` are overwritten even if `rows` has no data for them. Set `clustered`
        to skip the shuffle when the rows are already clustered by partition.
        """
        if self.partition_by is None:
            self.write_parts({"current": rows})
            return
        with self.folder.publishing() as staging:
            # Rebalance to avoid small files and split large partitions across tasks.
            output_df = rows if clustered else rows.hint("rebalance", self.partition_by)
            writer = output_df.write.partitionBy(self.partition_by)
            writer.mode("append").parquet(staging, compression=PARQUET_CODEC)
            for value in partitions:
                Folder(self.folder.spark, staging).create(
                    f"{self.partition_by}={value}"
                )

    def upsert(self, rows: DataFrame, key_cols: list[str]) -> None:
        """Upsert `rows` by `key_cols`, rewriting only the affected partitions."""
        rows = materialize(rows)
        existing_df = self.recovered().read()
        if self.partition_by is not None:
            affected_partitions = rows.select(self.partition_by).distinct()
            existing_df = filter_to_batch_range(
                existing_df, rows, self.partition_by
            ).join(affected_partitions, self.partition_by, "left_semi")
        self.replace(rows.unionByName(existing_df.join(rows, key_cols, "left_anti")))

    def update(self, rows: DataFrame, key_cols: list[str]) -> None:
        """Overwrite existing rows that match on `key_cols`, rewriting only the affected spans.

        The table must be subpartitioned by span, and the key must determine the span.
        """
        rows = stage(rows)
        span_dir = regexp_extract(
            "_metadata.file_path", f"/({PART}=[^/]+/{SPAN}=[^/]+)/[^/]+$", 1
        )
        existing_df = self.recovered().read().select(*key_cols, span_dir.alias("place"))
        matched_df = filter_to_batch_range(existing_df, rows, key_cols[0]).join(
            rows, key_cols, "left_semi"
        )
        affected_dirs = sorted(
            row.place for row in matched_df.select("place").distinct().collect()
        )
        if "" in affected_dirs:
            raise ValueError(
                f"{self.folder.path} has writes without spans; compact it first"
            )
        with self.folder.publishing() as staging:
            for part, span_dirs in groupby(
                affected_dirs, lambda subdir: subdir.split("/")[0]
            ):
                paths = (f"{self.folder.path}/{subdir}" for subdir in span_dirs)
                old_df = read_parquet(self.folder.spark, self.schema, *paths)
                merged_df = rows.join(old_df, key_cols, "left_semi").unionByName(
                    old_df.join(rows, key_cols, "left_anti")
                )
                self._write(
                    merged_df.select(*old_df.columns),
                    f"{staging}/{NESTED_PREFIX}{part}",
                )

    def keep_latest(
        self, rows: DataFrame, key_cols: list[str], order: list[str]
    ) -> None:
        """Merge `rows` with the existing rows, keeping the latest row per key by `order`."""
        self.replace(
            last_per_key(self.recovered().read().unionByName(rows), key_cols, order)
        )

    def rewrite(self, rows: DataFrame) -> None:
        """Replace all appended parts with a single part containing `rows`.

        The old parts remain as empty folders so that labelled appends stay idempotent.
        """
        self._require_parts()
        with self.folder.publishing() as staging:
            self._write(rows, f"{staging}/{PART}=load-{unique_name()}")
            staging_folder = Folder(self.folder.spark, staging)
            for name in self.folder.names():
                staging_folder.create(name)

    def compact(self, order: list[str]) -> None:
        """Compact the table into one part, split by span if it has one, else sorted by `order`."""
        rows = self.recovered().read()
        self.rewrite(rows if self.span else rows.orderBy(*order))

    def _require_parts(self) -> None:
        # Spark ignores top-level data files once a partition folder exists alongside them.
        if self.folder.names(matching="*.parquet"):
            raise ValueError(
                f"{self.folder.path} is a plain Parquet table; import it into a store"
            )


def quarantine(rows: DataFrame, path: str, source_col: str = "file_name") -> None:
    """Save rejected rows for inspection, skipping those quarantined by an earlier run.

    Only existing rows within the batch's range of `source_col` are checked for duplicates.
    """
    table = Table(rows.sparkSession, path, rows.schema)
    if not table.is_unwritten():
        existing_df = filter_to_batch_range(table.read(), rows, source_col).distinct()
        rows = join_aggregate(rows, existing_df, rows.columns, "left_anti")
    table.append(rows)


class Store(Protocol):
    """Storage backend for a load job's tables."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        """Read the table's rows."""

    def is_empty(self, name: str) -> bool:
        """Return whether the table has no rows."""

    def highest(self, name: str, column: str) -> DataFrame:
        """Return one row with the column's maximum, or null, without a full table scan."""

    def append(self, name: str, rows: DataFrame, clustered: bool = False) -> None:
        """Append rows matching the table schema; `clustered` means range-partitioned by time."""


class ParquetStore:
    """Store tables as `<folder>/<name>.parquet` so reports can query a loaded store directly.

    A missing table is treated as empty if `writer` is set; otherwise it raises an error.
    """

    def __init__(self, spark: SparkSession, folder: str, writer: bool = False) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.writer = writer

    def table(self, name: str) -> Table:
        layout = {
            "span": PARTITION_EXPRESSIONS.get(name),
            "order": FILE_SORT_COLUMNS.get(name, ()),
        }
        table = Table(
            self.spark, f"{self.folder}/{name}.parquet", TABLE_SCHEMAS[name], **layout
        )
        if self.writer:
            return table.recovered()
        table.folder.require()
        return table

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def is_empty(self, name: str) -> bool:
        table = self.table(name)
        return table.is_unwritten() or table.read().isEmpty()

    def highest(self, name: str, column: str) -> DataFrame:
        return self.table(name).highest(column)

    def append(self, name: str, rows: DataFrame, clustered: bool = False) -> None:
        self.table(name).append(rows, clustered=clustered)

    def compact(self, name: str) -> None:
        """Compact the small files left by repeated loads, sorting rows to enable data skipping."""
        self.table(name).compact([id_column(name)])


def _is_clustered(df: DataFrame, span: str) -> bool:
    """Return whether writing `df` without a shuffle would produce few files per span."""
    task_count = df.rdd.getNumPartitions()
    if task_count <= 1:
        return True
    task_spans = df.select(spark_partition_id(), expr(span).alias(SPAN)).distinct()
    file_count, span_count = task_spans.agg(count("*"), count_distinct(SPAN)).first()
    return file_count <= 2 * (task_count + span_count)


def import_tables(store: Store, folder: str, names: Iterable[str]) -> None:
    """Import the named tables from `folder`, skipping those that already have rows in the store."""

    def import_table(name: str) -> None:
        if not store.is_empty(name):
            return
        rows = read_table(store.spark, folder, name)
        if name in PARTITION_EXPRESSIONS and _is_clustered(
            rows, PARTITION_EXPRESSIONS[name]
        ):
            store.append(name, rows, clustered=True)
        else:
            store.append(name, rows)

    run_concurrently(store.spark, [partial(import_table, name) for name in names])
