"""Atomic, versioned writes.

Every write goes to a new numbered subfolder and is committed by its ``_SUCCESS`` marker. Readers
never see a partial write, a failed job leaves the previous output in place, and existing
DataFrames keep reading the same snapshot. Nothing is ever deleted. Each folder supports only one
writer at a time.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

from pricetide.sources import filesystem

# A base is a full snapshot. An overlay holds changes to the preceding base.
BASE, OVERLAY = "base", "overlay"
_SUCCESS_MARKER = "_SUCCESS"


class Version(NamedTuple):
    number: int
    label: str
    folder: str

    @property
    def buckets(self) -> int:
        """The number of hash buckets in this version, or 0 if it is not bucketed."""
        _, _, _, *bucket_suffix = self.folder.rpartition("/")[2].split(".")
        return int(bucket_suffix[0]) if bucket_suffix else 0


class VersionedFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        names = filesystem.list_subfolders_with_marker(
            self.spark, self.path, _SUCCESS_MARKER
        )
        return [
            Version(int(n.split(".")[0]), n.split(".")[1], f"{self.path}/{n}")
            for n in names
        ]

    def exists(self) -> bool:
        return bool(self.versions())

    def next_number(self) -> int:
        return max((version.number for version in self.versions()), default=0) + 1

    def latest_folder(self) -> str:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return versions[-1].folder

    def superseded(self) -> list[str]:
        """Return the folders that new readers no longer need, for a retention job to remove."""
        versions = self.versions()
        return [version.folder for version in versions[: self._first_needed(versions)]]

    def _current(self) -> list[Version]:
        """Return the latest base and all subsequent versions."""
        versions = self.versions()
        return versions[self._first_needed(versions) :]

    @staticmethod
    def _first_needed(versions: list[Version]) -> int:
        return max(
            (i for i, version in enumerate(versions) if version.label == BASE),
            default=0,
        )

    def _next_folder(self, label: str = BASE, num_buckets: int = 0) -> str:
        # The random suffix stops a retry from colliding with a failed attempt's partial output.
        folder = f"{self.path}/{self.next_number():010d}.{label}.{uuid.uuid4().hex[:8]}"
        return f"{folder}.{num_buckets}" if num_buckets else folder

    def _complete(self, folder: str) -> None:
        """Write the success marker for a version that was not written by a DataFrame writer."""
        filesystem.write_text(self.spark, f"{folder}/{_SUCCESS_MARKER}", "")
