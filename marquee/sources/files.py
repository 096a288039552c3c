"""Helpers for directories and small marker files on any file system that Spark supports."""

from __future__ import annotations

import math
import time
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from itertools import count
from uuid import uuid4

from pyspark.sql import SparkSession

# Seconds to retain an unreferenced directory so that in-flight readers can finish.
RETENTION_SETTING = "spark.marquee.retentionSeconds"
DEFAULT_RETENTION_SECONDS = 3600


class Location:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def is_same(self, other: Location) -> bool:
        return self._files.makeQualified(self._path).equals(
            other._files.makeQualified(other._path)
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        """Create this directory if it does not exist."""
        self._files.mkdirs(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        matches = self._files.globStatus((self / pattern)._path) or []
        return [match.getPath().toString() for match in matches]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a text file in this directory."""
        temp_file = self / f"_draft-{uuid4().hex}"
        target_file = self / name
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename_to(target_file)

    def rename_to(self, target: Location) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not create {target.path}")

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        folder = self / f"{prefix}-{uuid4().hex}"
        folder.create()
        try:
            yield folder
        finally:
            self._files.delete(folder._path, True)

    def folder_until_exit(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid4().hex}"
        folder.create()
        self._files.deleteOnExit(folder._path)
        return folder


class NumberedFolderAllocator:
    """Allocates subdirectories with increasing version numbers and deletes expired ones.

    Only directories allocated by this instance are ever deleted. This bounds the storage used by
    a long-running stream; directories from earlier runs are left in place.
    """

    def __init__(self, parent: Location, prefix: str):
        self._parent, self._prefix = parent, prefix
        self._unused_since: dict[str, float | None] = {}
        self._claimed_at = -math.inf

    def claim(self, after: int) -> tuple[int, str]:
        """Allocate the next unused version above ``after``; return it with its directory name."""
        version = next(
            candidate for candidate in count(after + 1) if not self._exists(candidate)
        )
        name = f"{self._prefix}-{version}"
        self._unused_since[name], self._claimed_at = None, time.monotonic()
        return version, name

    def has_moved_on(self, version: int) -> bool:
        """Return whether another writer may have allocated a directory after ``version``.

        This saves the writer a full directory listing: if its own allocation is still within the
        retention period, the next version cannot have been deleted yet.
        """
        within_retention = time.monotonic() - self._claimed_at < self._retention()
        return not within_retention or self._exists(version + 1)

    def retire(self, in_use: Collection[str]) -> None:
        """Mark directories not in ``in_use`` as unused; delete those past the retention period."""
        now = time.monotonic()
        retention = self._retention()
        for name in [name for name in self._unused_since if name not in in_use]:
            unused_since = self._unused_since[name] = self._unused_since[name] or now
            if now - unused_since >= retention:
                self._parent._files.delete((self._parent / name)._path, True)
                del self._unused_since[name]

    def _retention(self) -> float:
        return float(
            self._parent.spark.conf.get(
                RETENTION_SETTING, str(DEFAULT_RETENTION_SECONDS)
            )
        )

    def _exists(self, version: int) -> bool:
        return (self._parent / f"{self._prefix}-{version}").exists()
