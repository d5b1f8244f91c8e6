"""Utilities for any Spark-accessible file system. Handles only paths and small metadata files, never table data."""

import json
import re
import uuid
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, in the form accepted by Spark readers and writers."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self.path.rpartition("/")[0])

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> "Location":
        """Return the fully qualified location, with a scheme and with `..` segments resolved."""
        return Location(
            self.spark, self._file_system.makeQualified(self._hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def glob(self, pattern: str) -> list["Location"]:
        """Return the locations under this directory that match `pattern`, sorted by path."""
        escaped_root = Location(
            self.spark, re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        )
        statuses = (
            self._file_system.globStatus((escaped_root / pattern)._hadoop_path) or []
        )
        return [
            Location(self.spark, path)
            for path in sorted(status.getPath().toString() for status in statuses)
        ]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not already exist."""
        target.parent.make_folder()
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a small file atomically. Raises FileExistsError if it already exists."""
        temp_file = self.parent / f".draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)


class CommitLog:
    """A directory of numbered JSON entries. The latest is the current state, and adding one commits a job."""

    def __init__(self, log_dir: Location):
        self.folder = log_dir

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the version number and content of the latest entry, or `(0, {})` if the log is empty."""
        if not self._note(1).exists():
            return 0, {}
        # Version numbers are contiguous, so binary search finds the latest without listing the directory.
        low, high = 1, 2
        while self._note(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._note(mid).exists() else (low, mid)
        return low, json.loads(self._note(low).read_text())

    def add(self, previous_version: int, content: dict[str, Any]) -> None:
        """Write the entry after `previous_version`. Raises FileExistsError if another writer already committed it."""
        self._note(previous_version + 1).create(json.dumps(content))

    def _note(self, version: int) -> Location:
        return self.folder / f"{version:010d}.json"
