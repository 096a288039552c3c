"""Runtime utilities for shared scratch storage, materialization and concurrent Spark actions."""

import tempfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from pathlib import Path
from threading import Lock
from typing import TypeVar
from urllib.parse import unquote
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from marquee.sources.files import Location

T = TypeVar("T")

# An input below this many bytes per core is cheap to shuffle and may leave cores idle.
_REPARTITION_THRESHOLD_BYTES = 16 << 20
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_previous_cleanup_settings: dict[SparkSession, str] = {}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path in the folder that ``spark.checkpoint.dir`` names.

    It lasts until the application exits, or to the end of the enclosing ``scratch_scope``. Only a
    local session may leave the setting out.
    """
    return (
        f"{_scope.get() or _get_application_scratch_dir(spark)}/{prefix}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's scratch tables on exit, so long-running jobs do not accumulate them."""
    with ExitStack() as owner, _owned_scratch_scope(spark, owner):
        yield


@contextmanager
def _owned_scratch_scope(spark: SparkSession, owner: ExitStack) -> Iterator[None]:
    """Write a block's scratch tables to a new directory that is deleted when ``owner`` closes."""
    temp_dir = Location(spark, _get_application_scratch_dir(spark)).temporary_folder(
        "scope"
    )
    token = _scope.set(owner.enter_context(temp_dir).path)
    try:
        yield
    finally:
        _scope.reset(token)


@contextmanager
def temporary(spark: SparkSession, make: Callable[[], T]) -> Iterator[T]:
    """Yield the result of ``make`` and delete the scratch tables it created on exit.

    Scratch tables created in the body of the ``with`` block are kept.
    """
    with ExitStack() as owner:
        with _owned_scratch_scope(spark, owner):
            result = make()
        yield result


def apply_materialized_steps(
    rows: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply steps that each materialize their output, keeping at most two results on disk."""
    with ExitStack() as previous_scope:
        for step in steps[:-1]:
            with ExitStack() as current_scope, _owned_scratch_scope(
                rows.sparkSession, current_scope
            ):
                rows = step(rows)
                previous_scope.close()
                previous_scope.push(current_scope.pop_all())
        return steps[-1](rows)


def _get_application_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = Path(tempfile.gettempdir()).as_uri()
    return _create_scratch_dir(spark, shared_dir)


@cache
def _create_scratch_dir(spark: SparkSession, shared: str) -> str:
    return Location(spark, shared).folder_until_exit("marquee").path


def materialize(rows: DataFrame, folders_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    The result survives executor loss and truncates lineage, so upstream shuffle files are released
    immediately. Spark can also use its actual size to decide whether to broadcast it. The table is
    partitioned by ``folders_by``, so filters on those columns benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    with releasing_shuffles(spark):
        rows.write.partitionBy(*folders_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each query ends instead of waiting for garbage collection.

    The session setting is shared across threads, so it is reference-counted and restored by the
    last thread to exit.
    """
    with _cleanup_lock:
        if not _cleanup_ref_counts[spark]:
            _previous_cleanup_settings[spark] = spark.conf.get(_SHUFFLE_CLEANUP)
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                spark.conf.set(_SHUFFLE_CLEANUP, _previous_cleanup_settings.pop(spark))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    with temporary(spark, compute) as df:
        return materialize(df)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores; return other inputs unchanged."""
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    # Keep the file list in the JVM, since it can be very long for a large table.
    files = rows._jdf.inputFiles()
    if not 0 < len(files) < n_cores:
        return rows
    total_bytes = sum(Location(spark, unquote(file)).size() for file in files)
    return (
        rows.repartition(n_cores)
        if total_bytes < n_cores * _REPARTITION_THRESHOLD_BYTES
        else rows
    )


def get_task_count(spark: SparkSession, per_core: int = 1) -> int:
    """Return the partition count for a compute-heavy stage whose input must not be coalesced."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, per_core * spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
