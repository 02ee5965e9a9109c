"""Folder operations and atomic publishing on any file system Spark can write to.

Spark writes to a hidden staging folder and the result is renamed into place, so readers never see
partial output from a failed job. Nothing is ever deleted: replaced entries are archived under
`_replaced/<time>-<id>` and can be restored from there. Each folder has a single writer at a time,
and only that writer performs renames.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tokentrail.session import apply_required_settings

STAGING = "_staging"
READY = "_ready"
REPLACED = "_replaced"
NESTED_PREFIX = "inside-"

# How long a reader waits for a writer's renames before assuming the writer has failed.
WAIT_TIMEOUT_SECONDS = 30.0
# Maximum attempts to list a folder when concurrent publishes keep invalidating the listing.
MAX_LISTING_ATTEMPTS = 5


def unique_name() -> str:
    """Generate a unique name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Folder:
    """A folder on the Hadoop file system that `path` belongs to; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = apply_required_settings(spark)
        self.path = str(path).rstrip("/")
        self._path_class = self._hadoop_class("Path")
        self._files = self._entry().getFileSystem(spark._jsc.hadoopConfiguration())

    def _hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def _entry(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._entry(name))

    def require(self) -> None:
        """Raise if the folder is missing, so a mistyped path is not treated as empty input."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")

    def create(self, name: str = "") -> None:
        if not self._files.mkdirs(self._entry(name)):
            raise OSError(f"Could not create {self.path}/{name}")

    def _listed(self, subfolder: str, matching: str) -> dict:
        if not self.exists(subfolder):
            return {}
        glob_filter = self._hadoop_class("GlobFilter")(matching)
        entries = self._files.listStatus(self._entry(subfolder), glob_filter)
        named_entries = ((entry.getPath().getName(), entry) for entry in entries)
        return {
            name: entry
            for name, entry in named_entries
            if not name.startswith(("_", "."))
        }

    def names(self, subfolder: str = "", matching: str = "*") -> list[str]:
        """Return sorted non-hidden entry names matching a glob; empty if the folder is missing."""
        return sorted(self._listed(subfolder, matching))

    def modified_times(self, matching: str = "*") -> dict[str, int]:
        """Return the modification time of each entry listed by `names`, in epoch milliseconds."""
        entries = self._listed("", matching)
        return {name: entry.getModificationTime() for name, entry in entries.items()}

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def new_staging(self) -> str:
        """Return a unique relative path for a hidden staging folder."""
        return f"{STAGING}/{unique_name()}"

    def set_aside(self, names: list[str]) -> None:
        """Archive entries under `_replaced` so that new versions can replace them."""
        archive = f"{REPLACED}/{unique_name()}"
        for name in names:
            self.create(f"{archive}/{name}".rpartition("/")[0])
            self.rename(name, f"{archive}/{name}")

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a staging path; each subfolder written there replaces the one of the same name.

        Subfolders of `inside-<name>` replace matching subfolders of `<name>`, leaving the rest.
        """
        self.finish_publishing()
        staging = self.new_staging()
        self.create(staging)
        yield f"{self.path}/{staging}"
        # Commit point: after this rename, the publish is rolled forward even if a later step fails.
        self.rename(staging, READY)
        self.finish_publishing()

    def await_publication(self) -> None:
        """Wait for any in-progress publish to finish, without modifying the folder."""
        deadline = time.monotonic() + WAIT_TIMEOUT_SECONDS
        while self.exists(READY):
            if time.monotonic() > deadline:
                raise TimeoutError(
                    f"{self.path} is half published; rerun the job that writes it"
                )
            time.sleep(0.05)

    def _replacements(self) -> int:
        return (
            len(self._files.listStatus(self._entry(REPLACED)))
            if self.exists(REPLACED)
            else 0
        )

    def between_publications[T](self, list_files: Callable[[], T]) -> T:
        """Return a consistent listing from `list_files`, taken while no entry was being replaced.

        An entry is missing between its two renames, so a listing that overlaps them is retried.
        """
        for _ in range(MAX_LISTING_ATTEMPTS):
            replacements_before = self._replacements()
            self.await_publication()
            listing = list_files()
            if not self.exists(READY) and self._replacements() == replacements_before:
                return listing
        raise TimeoutError(f"{self.path} is replaced faster than it can be listed")

    def finish_publishing(self) -> None:
        """Move committed output into place, including any left behind by a failed job."""
        if not self.exists(READY):
            return
        moves = {}
        for name in self.names(READY):
            children = (
                self.names(f"{READY}/{name}")
                if name.startswith(NESTED_PREFIX)
                else None
            )
            for staged in (
                [name]
                if children is None
                else [f"{name}/{child}" for child in children]
            ):
                moves[f"{READY}/{staged}"] = staged.removeprefix(NESTED_PREFIX)
        self.set_aside([name for name in moves.values() if self.exists(name)])
        for staged, name in moves.items():
            self.rename(staged, name)
        self.rename(READY, self.new_staging())
