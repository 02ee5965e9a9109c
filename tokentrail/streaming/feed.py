"""Streaming file source and micro-batch helpers for the landing folder."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col
from pyspark.sql.streaming import DataStreamWriter

from tokentrail.functions.times import DAY_SECONDS, batch_time, seconds_between
from tokentrail.operators.batches import stage_batch
from tokentrail.operators.cleaning import WAREHOUSE, clean
from tokentrail.sources.raw_csv import LandingFolder, glob_through_batch
from tokentrail.sources.tables import Table, quarantine, filter_to_batch_range

log = logging.getLogger(__name__)

# A sale is on time if it occurred less than this many seconds before its file's batch timestamp.
MAX_LATENESS_SECONDS = 7 * DAY_SECONDS
BATCH_FILE_GLOB = "transactions_????????_??????"
JOURNAL_SCHEMA = "file_name string, late boolean"
# Quarantine table for out-of-order batches, relative to a job's output folder.
OUT_OF_ORDER = "out_of_order"


def is_on_time() -> Column:
    delay = seconds_between("sold_at", batch_time("file_name"))
    return delay.between(0, MAX_LATENESS_SECONDS - 1)


def route_late_sales(
    raw: DataFrame, late_sales_path: str, batch_label: str
) -> DataFrame:
    """Clean and stage a micro-batch; return on-time sales and append the rest to `late_sales_path`."""
    sales = stage_batch(clean(raw, WAREHOUSE)).rows
    Table(raw.sparkSession, late_sales_path, sales.schema).append(
        sales.filter(~is_on_time()), batch_label
    )
    return sales.filter(is_on_time())


def deduplicate_across_batches(
    sales: DataFrame, state_table: Table, batch_label: str
) -> DataFrame:
    """Return the distinct `sales` not seen in any micro-batch before `batch_label`.

    New rows are appended to `state_table`, which is scanned only over the batch's time range.
    Replaying a micro-batch returns the same rows.
    """
    if not state_table.has_part(batch_label):
        duplicates = filter_to_batch_range(state_table.read(), sales, "sold_at").join(
            sales, sales.columns, "left_semi"
        )
        state_table.append(
            sales.distinct().join(duplicates, sales.columns, "left_anti"), batch_label
        )
    return state_table.read_part(batch_label)


def build_update_sink(
    aggregates: DataFrame, process_updates: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build a sink that stages each micro-batch's updated aggregates and calls `process_updates`."""

    def handle_batch(updates: DataFrame, _batch_id: int) -> None:
        if (staged := stage_batch(updates)).size:
            process_updates(staged.rows)

    return aggregates.writeStream.outputMode("update").foreachBatch(handle_batch)


@dataclass(frozen=True)
class Feed:
    """A streaming source over a landing folder, with the consuming job's checkpoint location.

    By default a job processes all available files and stops. Set `poll_every` (e.g. "1 minute")
    to keep it running. Set `through` to a batch name to read only up to and including that batch.
    """

    landing: LandingFolder
    checkpoint_dir: str
    files_per_batch: int | None = None
    poll_every: str | None = None
    through: str | None = None

    def _stems(self) -> str:
        return (
            BATCH_FILE_GLOB
            if self.through is None
            else glob_through_batch(self.through)
        )

    def rows(self) -> DataFrame:
        """Stream the raw rows, for jobs that do not depend on ordering or batch boundaries."""
        return self.landing.watch(f"{self._stems()}*.csv", self.files_per_batch)

    def in_name_order(
        self,
        job_name: str,
        process_batch: Callable[[DataFrame, str], None],
        quarantine_path: str | None = None,
    ) -> dict[str, DataStreamWriter]:
        """Build a sink for `run` that processes complete batches in file name order.

        `process_batch` receives the raw rows and a batch label.

        Spark discovers files by modification time, which changes when they are copied. Discovered
        files therefore only set a high-water mark, and all unprocessed batches up to that name are
        selected. A journal records the selection so that a replay gets the same rows and label.

        A batch is out of order if it arrives after later ones were processed. It is still passed to
        `process_batch` unless `quarantine_path` is set, in which case its rows are written there.
        """
        spark = self.landing.spark
        file_glob = f"{self._stems()}.csv"
        journal = Table(
            spark, f"{self.checkpoint_dir}/{job_name}-taken", JOURNAL_SCHEMA
        )
        file_name = col("file_name")

        def handle_batch(discovered_files: DataFrame, batch_id: int) -> None:
            journal_part = f"batch-{batch_id}"
            if not journal.has_part(journal_part):
                high_water_mark = discovered_files.agg(F.max(file_name)).first()[0]
                processed_files = journal.read()
                eligible_files = self.landing.listing(file_glob).filter(
                    file_name <= high_water_mark
                )
                is_late = (
                    file_name < processed_files.agg(F.max(file_name)).scalar()
                ).eqNullSafe(True)
                pending_files = eligible_files.join(
                    processed_files, "file_name", "left_anti"
                )
                journal.append(pending_files.withColumn("late", is_late), journal_part)
            batches = journal.read_part(journal_part)
            first_file, last_file, any_late = batches.agg(
                F.min(file_name), F.max(file_name), bool_or("late")
            ).first()
            if first_file is None:
                return
            raw = self.landing.read_between(first_file, last_file).join(
                batches, "file_name"
            )
            if any_late and quarantine_path:
                log.warning(
                    "%s landed out of order; see %s", first_file, quarantine_path
                )
                quarantine(raw.filter("late").drop("late"), quarantine_path)
                raw = raw.filter(~col("late"))
            process_batch(raw.drop("late"), first_file)

        listing_stream = self.landing.watch_listing(file_glob, self.files_per_batch)
        return {job_name: listing_stream.writeStream.foreachBatch(handle_batch)}

    def run(self, **sinks: DataStreamWriter) -> None:
        """Run the named sinks concurrently until they terminate; if one fails, stop all and raise."""
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        active_queries = []
        try:
            for name, sink in sinks.items():
                checkpoint = f"{self.checkpoint_dir}/{name}"
                active_queries.append(
                    sink.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()
