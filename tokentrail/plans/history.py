"""Persist ownership history as a table so that loads do not reparse every landed file."""

from pyspark.sql import DataFrame

from tokentrail.operators.ownership import EVENT_SCHEMA, ownership_events
from tokentrail.sources.raw_csv import FIRST_PART_GLOB, LandingFolder
from tokentrail.sources.tables import Table

HISTORY_FOLDER = "ownership_events"


def indexed_history(landing: LandingFolder, output_dir: str) -> DataFrame:
    """Refresh and return the `ownership_events` table for all landed batches, partitioned by batch.

    A batch is parsed only if its partition is missing or was written before the batch landed.
    The `file_name` column identifies each event's batch.
    """
    path = f"{output_dir}/{HISTORY_FOLDER}"
    table = Table(
        landing.spark, path, f"{EVENT_SCHEMA}, file_name string", "file_name"
    ).recovered()
    written_at = table.folder.modified_times()
    landed_at = landing.folder.modified_times(FIRST_PART_GLOB)
    if pending_batches := [
        name
        for name in landed_at
        if landed_at[name] > written_at.get(f"file_name={name}", -1)
    ]:
        # Each task reads whole files, so the output file count never exceeds the input file count.
        table.replace(
            ownership_events(landing.read_batches(pending_batches), "file_name"),
            clustered=True,
        )
    return table.read()
