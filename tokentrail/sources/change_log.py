"""Incrementally updated state with one current row per key."""

from pyspark.sql import DataFrame, SparkSession

from tokentrail.operators.ranking import last_per_key
from tokentrail.sources.tables import Table, read_parquet

# Compact the table into a single part once the part count exceeds this.
MAX_PARTS = 12


class ChangeLog:
    """A table of appended changes, where each key's current row is the last one by `order`.

    Upserts are therefore idempotent, and their cost is proportional to the size of the change.
    The table is periodically compacted to keep only the latest row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: list[str],
        order: list[str],
    ) -> None:
        self.table = Table(spark, path, schema)
        self.key = key
        self.order = order

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered by `keys_df`, which should be staged."""
        df = self.table.read()
        if keys_df is not None:
            df = df.join(keys_df, self.key, "left_semi").select(*df.columns)
        return last_per_key(df, self.key, self.order)

    def merge(self, df: DataFrame) -> None:
        self._append(df)
        if len(part_names := self.table.folder.names()) > MAX_PARTS:
            self._fold(part_names)

    def _append(self, df: DataFrame) -> None:
        self.table.append(last_per_key(df, self.key, self.order))

    def _fold(self, part_names: list[str]) -> None:
        folder = self.table.folder
        paths = (f"{folder.path}/{name}" for name in part_names)
        # Write the compacted part before archiving its source parts, so no row is ever missing.
        self._append(read_parquet(folder.spark, self.table.schema, *paths))
        folder.set_aside(part_names)
