"""Replace an output atomically, without modifying earlier versions.

Each write goes to a new numbered folder and is committed by creating an empty marker of the same
name in ``_complete``. Readers therefore never see partial output, an interrupted job can simply be
rerun, and nothing is renamed or deleted, which also makes it safe on object stores. Concurrent
writers to the same folder are not supported.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rankgauge.sources.filesystem import SharedPath

_COMMIT_MARKER_DIR = "_complete"
# Later markers are sharded into numbered subfolders, so finding the latest takes two small listings.
_MARKERS_PER_FOLDER = 1000
_VERSION_NAME_PATTERN = re.compile(r"v(?P<number>\d+)-[0-9a-f]{8}(?:-(?P<label>.+))?")


@dataclass(frozen=True, order=True)
class Version:
    """One version of an output. ``label`` lets a job detect work that it has already committed."""

    number: int
    label: str
    path: str


class VersionedOutput:
    """The version history of one output. The latest committed version is the current one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def complete(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        names = self._markers()
        sharded_markers = (
            marker
            for name in names
            if name.isdecimal()
            for marker in self._markers(name)
        )
        return self._parse([*names, *sharded_markers])

    def current(self) -> Version | None:
        names = self._markers()
        subfolders = sorted(filter(str.isdecimal, names), key=int, reverse=True)
        latest_markers = next(filter(None, map(self._markers, subfolders)), names)
        return max(self._parse(latest_markers), default=None)

    def _markers(self, subfolder: str = "") -> list[str]:
        return SharedPath(
            self.spark, f"{self.folder}/{_COMMIT_MARKER_DIR}/{subfolder}"
        ).names()

    def _parse(self, markers: list[str]) -> list[Version]:
        return sorted(
            Version(
                int(match["number"]), match["label"] or "", f"{self.folder}/{match[0]}"
            )
            for match in map(_VERSION_NAME_PATTERN.fullmatch, markers)
            if match
        )

    @contextmanager
    def add(self, label: str = "") -> Iterator[Version]:
        """Yield the next version to write, and commit it if the ``with`` block succeeds."""
        previous = self.current()
        number = previous.number + 1 if previous else 1
        name = f"v{number:06d}-{uuid.uuid4().hex[:8]}" + (f"-{label}" if label else "")
        yield Version(number, label, f"{self.folder}/{name}")
        if self.current() != previous:
            raise RuntimeError(f"Another job wrote to {self.folder} in the meantime")
        subfolder = number // _MARKERS_PER_FOLDER or ""
        SharedPath(
            self.spark, f"{self.folder}/{_COMMIT_MARKER_DIR}/{subfolder}/{name}"
        ).touch()


def resolve_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the current version, or ``folder`` itself if it is unversioned."""
    current = VersionedOutput(spark, folder).current()
    if current:
        return current.path
    if any(map(_VERSION_NAME_PATTERN.fullmatch, SharedPath(spark, folder).names())):
        raise FileNotFoundError(f"No version of {folder} was ever completed")
    return folder
