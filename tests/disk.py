"""Helpers for inspecting a Spark session's shuffle files on disk."""

import os
import time
from contextlib import suppress
from pathlib import Path

# count() shuffles one number per task, which produces files smaller than this.
_MAX_COUNT_SHUFFLE_BYTES = 100


def list_shuffle_files(spark) -> set[Path]:
    """Return the shuffle data files, ignoring those small enough to come from a count()."""
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    shuffle_files = set()
    for local_dir in block_manager.localDirsString():
        for dirpath, _, filenames in os.walk(local_dir):
            for path in (Path(dirpath, filename) for filename in filenames):
                with suppress(FileNotFoundError):
                    if (
                        path.match("shuffle_*.data")
                        and path.stat().st_size > _MAX_COUNT_SHUFFLE_BYTES
                    ):
                        shuffle_files.add(path)
    return shuffle_files


def assert_shuffles_released(spark, baseline_files: set[Path]) -> None:
    """Assert that no new shuffle files remain, polling because Spark deletes them asynchronously."""
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - baseline_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - baseline_files
