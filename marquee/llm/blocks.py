"""Shared utilities for processing Arrow batches of text in bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

BLOCK_BYTES = 2 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_RELEASE_AFTER_BYTES = 4 * BLOCK_BYTES


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[bounds[i] : bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each entry of ``codes`` belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def map_wide_rows(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``mapInArrow`` with ``BLOCK_BYTES`` batches, unless the session sets its own limit.

    Several copies of a batch are held in JVM off-heap memory and in the Python worker. At Spark's
    default of 64 MB, that can reach 200 MB per task. The config is read at execution time, so it
    is left set on the session.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF, None) is None:
        conf.set(BATCH_BYTES_CONF, str(BLOCK_BYTES))
    return df.mapInArrow(func, schema)


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks in which ``column`` holds at most ``max_bytes`` plus one row."""
    bytes_since_release = 0
    for batch in batches:
        bytes_since_release += batch.nbytes
        if bytes_since_release >= _RELEASE_AFTER_BYTES:
            release_memory()
            bytes_since_release = 0
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Return unused memory to the OS. Reused workers otherwise retain each allocator's peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from a partition sorted by the integer columns ``keys``."""
    current_key, pending = None, []
    for batch in batches:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(key_values)]):
            key = tuple(key_values[start])
            if pending and key != current_key:
                yield pa.concat_batches(pending)
                pending = []
            current_key = key
            pending.append(batch.slice(start, end - start))
    if pending:
        yield pa.concat_batches(pending)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int = 8192
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until they reach ``min_rows`` to amortize per-batch overhead."""
    pending, n_rows = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            yield pa.concat_batches(pending)
            pending, n_rows = [], 0
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of a flat array between ``offsets`` as binary values, without copying."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, ascii_only: bool = False) -> TokenizedTexts:
    """Lowercase texts and split them on whitespace, using Unicode rules unless ``ascii_only``."""
    texts = texts.fill_null("")
    if ascii_only:
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    else:
        word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(words).to_numpy() > 0
    if not non_empty.all():
        words = words.filter(non_empty)
        offsets = lengths_to_offsets(non_empty)[offsets]
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter for tasks that lazily builds ``factory(*args)`` once per Python worker.

    The arguments are broadcast. Caches inside the resulting object stay warm across tasks.
    """
    # Use cloudpickle, as Spark does for tasks, to ship the code to executors without the package.
    pickled_factory = cloudpickle.dumps(partial(factory, *args))
    broadcast = spark.sparkContext.broadcast({"recipe": pickled_factory})

    def get_or_create() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state.pop("recipe"))()
        return state["built"]

    return get_or_create
