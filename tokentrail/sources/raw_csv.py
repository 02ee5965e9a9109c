"""Read and write the landing folder: batches of raw sales as timestamped CSV files with headers.

A batch is named `transactions_<YYYYMMDD_HHMMSS>.csv`. Large batches continue in `..._00001.csv`,
`..._00002.csv` and so on, which are written and read in parallel. The unnumbered file is published
last, so its presence marks the batch as complete.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_extract,
)
from pyspark.sql.streaming import DataStreamReader

from tokentrail.functions.times import BATCH_TIMESTAMP_PATTERN, TIME_FORMAT
from tokentrail.schemas import RAW_FIELDS, RAW_HEADERS, SALE_FIELDS
from tokentrail.session import run_concurrently
from tokentrail.sources.folders import Folder

CSV_SCHEMA = ", ".join(f"`{header}` string" for header in RAW_HEADERS.values())
LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Quotes inside a field are escaped by doubling; backslashes are literal.
QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
DIALECT = QUOTING | {"header": True, "encoding": "UTF-8"}
# Validate the header so a schema mismatch fails the job instead of loading wrong values.
READ_OPTIONS = DIALECT | {"multiLine": True, "enforceSchema": False}
WRITE_OPTIONS = DIALECT | {
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIME_FORMAT,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
# Multiline CSV files are not splittable, so keep them small.
ROWS_PER_FILE = 1_000_000

ALL_FILES_GLOB = "transactions_*.csv"
FIRST_PART_GLOB = "*_????????_??????.csv"
BATCH_STEM_PATTERN = rf"^.*?{BATCH_TIMESTAMP_PATTERN}"
CHRONOLOGICAL_ORDER = ["sold_at", "transaction_hash", "token_id", "buyer"]


def parse_batch_name(file_name: str) -> str | None:
    """Return the batch name for a landed file, or None if the file name has no timestamp."""
    stem_match = re.match(BATCH_STEM_PATTERN, file_name)
    return stem_match and f"{stem_match.group()}.csv"


def parse_batch_timestamp(batch_name: str) -> datetime:
    """Parse the UTC timestamp from a batch name."""
    timestamp_text = re.search(BATCH_TIMESTAMP_PATTERN, batch_name).group()
    return datetime.strptime(timestamp_text, "%Y%m%d_%H%M%S").replace(tzinfo=UTC)


def glob_for_batches(batch_names: Iterable[str]) -> str:
    """Build a glob matching the file name prefixes of the given batches."""
    return (
        "{"
        + ",".join(batch_name.removesuffix(".csv") for batch_name in batch_names)
        + "}"
    )


def glob_through_batch(batch_name: str) -> str:
    """Build a compact glob matching the stems of `batch_name` and all earlier batches."""
    stem = batch_name.removesuffix(".csv")
    earlier_globs = (
        f"{stem[:index]}[0-{int(char) - 1}]".ljust(len(stem) + 4, "?")
        for index, char in enumerate(stem)
        if char in "123456789"
    )
    return glob_for_batches([*earlier_globs, stem])


def _batch_name() -> Column:
    return concat(
        regexp_extract("_metadata.file_name", BATCH_STEM_PATTERN, 0), lit(".csv")
    )


def project_raw(csv_df: DataFrame, file_name: Column) -> DataFrame:
    """Select `file_name` and the seven CSV columns, renamed to their raw field names."""
    fields = (col(f"`{header}`").alias(field) for field, header in RAW_HEADERS.items())
    return csv_df.select(file_name.alias("file_name"), *fields)


def with_csv_headers(df: DataFrame, fields: list[str]) -> DataFrame:
    """Select `file_name` and the seven `fields`, renamed to their CSV headers."""
    headers = zip(fields, RAW_HEADERS.values(), strict=True)
    return df.select(
        "file_name", *(col(field).alias(header) for field, header in headers)
    )


def chronological(sales: DataFrame) -> DataFrame:
    """Sort cleaned sales by time. The input should come directly from files or a checkpoint."""
    # The last sort key avoids skew by letting the range partitioner split duplicates across tasks.
    return sales.orderBy(*CHRONOLOGICAL_ORDER, monotonically_increasing_id())


class LandingFolder:
    """A flat folder of timestamped CSV batches."""

    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.rows_per_file = rows_per_file

    def batches(self) -> list[str]:
        """Return the names of the complete batches, oldest first."""
        return self.folder.names(matching=FIRST_PART_GLOB)

    def has(self, batch_name: str) -> bool:
        return self.folder.exists(batch_name)

    def read(self, file_glob: str = ALL_FILES_GLOB) -> DataFrame:
        """Read raw rows from the matching files, with the batch name as `file_name`.

        The result is empty if no file matches, but a missing folder raises an error.
        """
        self.folder.require()
        reader = self.spark.read.schema(CSV_SCHEMA).options(
            **READ_OPTIONS, pathGlobFilter=file_glob
        )
        return project_raw(reader.csv(self.folder.path), _batch_name())

    def read_batches(self, batch_names: Iterable[str]) -> DataFrame:
        return self.read(f"{glob_for_batches(batch_names)}*.csv")

    def read_days(self, start: date, end: date) -> DataFrame:
        """Read the files whose names are dated from `start` to `end`, inclusive."""
        if end < start:
            raise ValueError(f"The last day {end} lies before the first day {start}")
        days = (
            start + timedelta(days=offset) for offset in range((end - start).days + 1)
        )
        return self.read(
            "transactions_{" + ",".join(f"{day:%Y%m%d}" for day in days) + "}_*.csv"
        )

    def read_between(self, start: str, end: str) -> DataFrame:
        """Read the batches named `start` to `end`, inclusive, without opening other files."""
        name = col("_metadata.file_name")
        return self.read().filter(
            (name >= start) & (name < f"{end.removesuffix('.csv')}~")
        )

    def listing(self, file_glob: str) -> DataFrame:
        """List each matching file's batch name as `file_name`, without opening the files."""
        reader = self.spark.read.format("binaryFile").options(pathGlobFilter=file_glob)
        return reader.load(self.folder.path).select(_batch_name().alias("file_name"))

    def _watcher(self, file_glob: str, files_per_batch: int | None) -> DataStreamReader:
        self.folder.require()
        rate_limit = (
            {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
        )
        return self.spark.readStream.options(
            pathGlobFilter=file_glob, maxFileAge="36500d", **rate_limit
        )

    def watch(
        self, file_glob: str = ALL_FILES_GLOB, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the rows of `read`: each file once, regardless of age, in no guaranteed order."""
        reader = (
            self._watcher(file_glob, files_per_batch)
            .schema(CSV_SCHEMA)
            .options(**READ_OPTIONS)
        )
        return project_raw(reader.csv(self.folder.path), _batch_name())

    def watch_listing(
        self, file_glob: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the rows of `listing`, with the same guarantees as `watch`."""
        reader = (
            self._watcher(file_glob, files_per_batch)
            .format("binaryFile")
            .schema(LISTING_SCHEMA)
        )
        return reader.load(self.folder.path).select(_batch_name().alias("file_name"))

    def land(self, raw_df: DataFrame, regroup: bool = True) -> list[str]:
        """Write one batch per `file_name` in `raw_df`, overwriting batches with the same name.

        If `regroup` is false, there is no shuffle and each task writes its own file per batch.
        Return the names of the batches written, or an empty list if `raw_df` has no rows.
        """
        staging = self.folder.new_staging()
        csv_df = with_csv_headers(raw_df, RAW_FIELDS)
        if regroup:
            # Rebalance so small batches use one task and large ones are split across tasks.
            csv_df = csv_df.hint("rebalance", "file_name")
        self._writer(csv_df).partitionBy("file_name").csv(
            f"{self.folder.path}/{staging}"
        )
        return self._publish(staging)

    def archive_cleaned(self, sales: DataFrame, batch_name: str) -> list[str]:
        """Write cleaned sales as `batch_name`, sorted chronologically across its files."""
        staging = self.folder.new_staging()
        csv_df = with_csv_headers(chronological(sales), SALE_FIELDS).drop("file_name")
        self._writer(csv_df).csv(f"{self.folder.path}/{staging}/file_name={batch_name}")
        return self._publish(staging)

    def _writer(self, csv_df: DataFrame) -> DataFrameWriter:
        return csv_df.write.options(
            **WRITE_OPTIONS, maxRecordsPerFile=self.rows_per_file
        )

    def _publish(self, staging: str) -> list[str]:
        """Move the staged part files into the landing folder, named after their batch."""
        staged = {name.partition("=")[2]: name for name in self.folder.names(staging)}
        if invalid_names := [name for name in staged if name != parse_batch_name(name)]:
            raise ValueError(
                f"Batch names must end in _<YYYYMMDD_HHMMSS>.csv: {invalid_names}"
            )
        if staged:
            self.folder.set_aside(
                self.folder.names(matching=f"{glob_for_batches(staged)}*.csv")
            )

        numbered_part_renames, first_part_renames = [], []
        for batch_name, subfolder in staged.items():
            for index, part in enumerate(self.folder.names(f"{staging}/{subfolder}")):
                name = (
                    f"{batch_name.removesuffix('.csv')}_{index:05d}.csv"
                    if index
                    else batch_name
                )
                rename = partial(
                    self.folder.rename, f"{staging}/{subfolder}/{part}", name
                )
                (numbered_part_renames if index else first_part_renames).append(rename)
        run_concurrently(self.spark, numbered_part_renames)
        # Commit batches in name order, which streaming readers rely on.
        for rename in first_part_renames:
            rename()
        return list(staged)
