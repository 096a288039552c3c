"""Versioned Parquet tables with atomic commits and idempotent retries.

A published table is a directory of plain Parquet directories. Each write goes to a new directory
and finishes by adding a small commit file that lists the table's current directories and each
writer's offset. The latest commit defines the table, so a partial write has no effect and files
never change while being read. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators.joins import RowFilter, lookup_join
from marquee.runtime import releasing_shuffles
from marquee.schemas import TableSpec
from marquee.sources.files import Location, NumberedFolderAllocator

# Small updates are compacted once a table has this many data directories.
MAX_FOLDERS = 16


class WriterOffset(NamedTuple):
    """A writer's progress through its input: a batch ID or the last request ID."""

    writer: str
    offset: int


class _Commit(NamedTuple):
    version: int
    folders: list[str]
    offsets: dict[str, int]

    def covers(self, position: WriterOffset | None) -> bool:
        if position is None or position.writer not in self.offsets:
            return False
        return self.offsets[position.writer] >= position.offset


class Table:
    """A versioned Parquet table. Writes whose ``position`` is already committed are skipped."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self._spark = spark
        self._location = Location(spark, path)
        self._columns = spec.columns
        self._key = list(spec.key)
        self._folders = NumberedFolderAllocator(self._location, "data")
        self._latest: list[_Commit] = []

    def exists(self) -> bool:
        return self._commits()[0].version > 0

    def offset(self, writer: str) -> int | None:
        """Return the last offset committed by ``writer``, if any."""
        return self._commits()[0].offsets.get(writer)

    def read(
        self, before: WriterOffset | None = None, only: RowFilter = lambda df: df
    ) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written.

        ``before`` excludes the write committed at that offset, so a retried batch sees the same
        snapshot as its first attempt. ``only`` is a key filter that is pushed down to the scans.
        """
        for commit in self._commits():
            if not commit.covers(before):
                return self._current_rows(commit.folders, only)
        raise RuntimeError(
            f"{self._location.path} is ahead of {before}; was a checkpoint lost?"
        )

    def overwrite(self, df: DataFrame, position: WriterOffset | None = None) -> None:
        """Overwrite the entire table."""
        if not self._commits()[0].covers(position):
            self._publish([self._conform(df)], [], position)

    def overwrite_in_parts(self, parts: Iterable[DataFrame]) -> None:
        """Overwrite the table atomically, with only one part's shuffle files on disk at a time."""
        self._publish([self._conform(df) for df in parts], [], None)

    def append(self, df: DataFrame, position: WriterOffset | None = None) -> None:
        """Append rows to a table that has no key."""
        if self._key:
            raise ValueError(f"{self._location.path} has a key; use replace")
        self._add(self._conform(df), position)

    def replace(
        self,
        df: DataFrame,
        position: WriterOffset | None = None,
        keys: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by key and delete keys found only in ``keys``, writing just the delta."""
        if not self._key:
            raise ValueError(f"{self._location.path} has no key; use append")
        delta = self._conform(df)
        if keys is not None:
            tombstones = keys.select(*self._key, F.lit(True).alias("_cleared"))
            delta = delta.unionByName(tombstones, allowMissingColumns=True)
        self._add(delta, position)

    def _add(self, delta: DataFrame, position: WriterOffset | None) -> None:
        latest = self._commits()[0]
        if not latest.covers(position):
            needs_compaction = len(latest.folders) >= MAX_FOLDERS
            folders = (
                self._combine(latest.folders) if needs_compaction else latest.folders
            )
            self._publish([delta], folders, position)

    def _combine(self, folders: list[str]) -> list[str]:
        """Compact the newest directories into one.

        An older directory is included only if it is at most twice the total size of the newer ones.
        """
        sizes = [(self._location / folder).size() for folder in folders]
        start = len(folders) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        df = self._changes(folders[start:]) if start else self._current_rows(folders)
        sort_cols = self._key or df.columns[:2]
        clustered = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        return self._publish([clustered], folders[:start], None)

    def _publish(
        self,
        parts: list[DataFrame],
        retained_folders: list[str],
        position: WriterOffset | None,
    ) -> list[str]:
        previous = self._commits()[0]
        version, folder = self._folders.claim(after=previous.version)
        offsets = previous.offsets | dict([position] if position else [])
        commit = _Commit(version, [*retained_folders, folder], offsets)
        for index, df in enumerate(parts):
            if retained_folders and self._key:
                df = df.withColumn("_version", F.lit(version).cast("bigint"))
            writer = df.write.mode("append" if index else "error")
            with releasing_shuffles(df.sparkSession):
                writer.parquet(f"{self._location.path}/{folder}")
        (self._location / folder).write_text(
            f"_commit-{version}", json.dumps(commit._asdict())
        )
        self._latest = [commit, previous]
        self._folders.retire(in_use={*commit.folders, *previous.folders})
        return commit.folders

    def _commits(self) -> list[_Commit]:
        """Return the last two commits, newest first. Every table starts at an empty version 0."""
        if not self._latest or self._folders.has_moved_on(self._latest[0].version):
            paths = self._location.glob("data-*/_commit-*")
            paths.sort(key=lambda path: int(path.rsplit("-", 1)[1]), reverse=True)
            texts = (Location(self._spark, path).read_text() for path in paths[:2])
            self._latest = [
                *(_Commit(**json.loads(t)) for t in texts),
                _Commit(0, [], {}),
            ][:2]
        return self._latest

    def _conform(self, df: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(self._columns)
        return df.selectExpr(
            *(
                f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}"
                for f in schema
            )
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self._columns}, _version bigint, _cleared boolean"
        )
        return reader.parquet(
            *(f"{self._location.path}/{folder}" for folder in folders)
        )

    def _changes(self, folders: list[str], only=lambda df: df) -> DataFrame:
        """Merge the deltas in ``folders``, keeping the rows of each key's latest version."""
        deltas = only(self._scan(folders))
        if not self._key or len(folders) == 1:
            return deltas
        latest_versions = deltas.groupBy(self._key).agg(
            F.max("_version").alias("_version")
        )
        return lookup_join(
            deltas, latest_versions, [*self._key, "_version"], "left_semi"
        )

    def _current_rows(self, folders: list[str], only=lambda df: df) -> DataFrame:
        if not folders:
            null_exprs = (
                f"null as {name}" for name in StructType.fromDDL(self._columns).names
            )
            return self._conform(self._spark.range(1).selectExpr(*null_exprs).limit(0))
        if not self._key:
            return self._conform(only(self._scan(folders)))
        df = only(self._scan(folders[:1]))
        if folders[1:]:
            changed_keys = only(self._scan(folders[1:])).select(self._key).distinct()
            unchanged = lookup_join(df, changed_keys, self._key, "left_anti")
            df = unchanged.unionByName(self._changes(folders[1:], only))
        return self._conform(df.where("_cleared is null"))
