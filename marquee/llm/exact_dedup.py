"""Exact text deduplication using an index that supports incremental inserts and deletes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.cuckoo import CuckooFilter
from marquee.llm.rows import filter_by_row_keys
from marquee.operators.joins import lookup_join
from marquee.runtime import materialize, get_task_count
from marquee.sources.files import Location

KEYS_PER_BUCKET = 500_000
_PROBE_BATCH_SIZE = 8192
# One row per bucket: its cuckoo filter, the keys in it, and the keys that had a hit on insert.
_BUCKET_SCHEMA = "bucket int, filter binary, keys array<bigint>, hits array<bigint>"
_CONTENT_SCHEMA = "doc_id bigint, text string, digest string, key bigint, bucket int"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of the UTF-8 encoded text as lower-case hex."""
    return F.sha2(text, 256)


@dataclass(frozen=True)
class DigestIndex:
    """An index of live documents, hash-partitioned by digest, with one cuckoo filter per bucket.

    A filter miss guarantees that a document is new. Only texts with a hit are compared, and they
    are compared in full, so neither a false positive nor a hash collision can merge different
    texts. Null text is treated as empty. Every row counts as a document, including duplicate rows
    and rows with a null id.

    Updates return a new index. Each bucket's keys are loaded by a single task, so size a growing
    index up front with one bucket per ``KEYS_PER_BUCKET`` expected texts.
    """

    content: DataFrame
    # ``content`` without the text column, materialised so that reads do not rehash the texts.
    entries: DataFrame
    buckets: DataFrame
    n_buckets: int

    @classmethod
    def build(cls, docs: DataFrame, n_buckets: int | None = None) -> DigestIndex:
        """Build an index from ``docs`` (``doc_id``, ``text``)."""
        spark = docs.sparkSession
        if n_buckets is None:
            n_buckets = max(
                4 * get_task_count(spark), math.ceil(docs.count() / KEYS_PER_BUCKET)
            )
        empty_content = _to_content_rows(docs, n_buckets).limit(0)
        empty_buckets = spark.createDataFrame([], _BUCKET_SCHEMA).limit(0)
        return cls(
            empty_content, empty_content.drop("text"), empty_buckets, n_buckets
        ).insert(docs)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load an index that ``save`` wrote to ``path``."""
        content = spark.read.schema(_CONTENT_SCHEMA).parquet(f"{path}/content")
        buckets = spark.read.schema(_BUCKET_SCHEMA).parquet(f"{path}/buckets")
        n_buckets = int((Location(spark, path) / "n_buckets").read_text())
        return cls(content, content.drop("text"), buckets, n_buckets)

    def save(self, path: str) -> None:
        """Write the index to a new directory, with the content clustered by bucket and key."""
        sort_keys = ["bucket", "key", "doc_id"]
        clustered = self.content.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        clustered.write.parquet(f"{path}/content")
        self.buckets.write.parquet(f"{path}/buckets")
        Location(self.buckets.sparkSession, path).write_text(
            "n_buckets", str(self.n_buckets)
        )

    def insert(self, docs: DataFrame) -> DigestIndex:
        """Add documents. A full filter is rebuilt from its bucket's keys with more capacity."""
        content = _to_content_rows(docs, self.n_buckets)
        entries = materialize(content.drop("text"))
        buckets = materialize(
            _apply_per_bucket(self.buckets, entries, _insert_keys, _BUCKET_SCHEMA)
        )
        content = self.content.union(content)
        entries = self.entries.union(entries)
        return DigestIndex(content, entries, buckets, self.n_buckets)

    def delete(self, ids: DataFrame) -> DigestIndex:
        """Delete documents by ``doc_id``. A key stays in its filter while any document uses it."""
        ids = ids.select("doc_id")
        content, live_entries = (
            filter_by_row_keys(df, df["doc_id"], ids, keep=False)
            for df in (self.content, self.entries)
        )
        deleted_entries = materialize(
            filter_by_row_keys(self.entries, self.entries["doc_id"], ids)
        )
        referenced_keys = filter_by_row_keys(
            live_entries, live_entries["key"], deleted_entries.select("key")
        ).select("key")
        unreferenced = filter_by_row_keys(
            deleted_entries, deleted_entries["key"], referenced_keys, keep=False
        )
        buckets = materialize(
            _apply_per_bucket(self.buckets, unreferenced, _delete_keys, _BUCKET_SCHEMA)
        )
        return DigestIndex(content, live_entries, buckets, self.n_buckets)

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, keep_id, group_size`` for the ``docs`` whose text is in the index."""
        queries = _to_content_rows(docs, self.n_buckets)
        filters = self.buckets.select("bucket", "filter")
        hits = materialize(
            _apply_per_bucket(filters, queries, _probe_keys, "key bigint")
        )
        text_groups = _group_identical_texts(
            filter_by_row_keys(self.content, self.content["key"], hits)
        )
        matches = lookup_join(
            filter_by_row_keys(queries, queries["key"], hits),
            text_groups,
            ["key", "text"],
        )
        return matches.select("doc_id", "keep_id", "group_size")

    def duplicates(self) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, digest`` for every live document.

        In each group of identical texts, all rows with the largest id are marked as kept.
        """
        hits = self.buckets.select(F.explode("hits"))
        unique = filter_by_row_keys(
            self.entries, self.entries["key"], hits, keep=False
        ).withColumns(
            {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("bigint")}
        )
        candidates = materialize(
            filter_by_row_keys(self.content, self.content["key"], hits)
        )
        verified = lookup_join(
            candidates, _group_identical_texts(candidates), ["key", "text"]
        )
        return unique.unionByName(verified.drop("text")).selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id <=> keep_id as kept", "digest"
        )


def _to_content_rows(docs: DataFrame, n_buckets: int) -> DataFrame:
    return (
        docs.selectExpr("bigint(doc_id) as doc_id", "coalesce(text, '') as text")
        .withColumn("digest", text_digest(F.col("text")))
        .withColumn("key", F.xxhash64("digest"))
        .withColumn("bucket", F.pmod("key", F.lit(n_buckets)).cast("int"))
    )


def _group_identical_texts(content: DataFrame) -> DataFrame:
    return content.groupBy("key", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )


def _apply_per_bucket(
    buckets: DataFrame, entries: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Cogroup the keys of ``entries`` with their buckets and apply ``func`` to each bucket.

    Keys are deduplicated before the shuffle, so a hot key sends only one row per batch.
    """

    def deduplicate_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices, counts = np.unique(
                batch["key"], return_index=True, return_counts=True
            )
            yield batch.take(first_indices).append_column(
                "repeated", pa.array(counts > 1)
            )

    keys = entries.select("bucket", "key")
    incoming_keys = keys.mapInArrow(
        deduplicate_keys, "bucket int, key bigint, repeated boolean"
    )
    cogrouped = buckets.groupBy("bucket").cogroup(incoming_keys.groupBy("bucket"))
    return cogrouped.applyInArrow(func, schema)


class _BucketState:
    """Mutable in-memory state for one row of the bucket table."""

    def __init__(self, stored: pa.Table):
        self.filter = _load_filter(stored)
        self.keys = stored["keys"].combine_chunks().flatten().to_numpy()
        self.hits = stored["hits"].combine_chunks().flatten().to_numpy()

    def add(self, keys: np.ndarray) -> None:
        self.keys = np.concatenate([self.keys, keys])
        if not self.filter.insert(keys):
            self.filter = CuckooFilter.holding(self.keys, 2 * self.filter.capacity)

    def as_row(self, bucket_id: pa.Scalar) -> pa.Table:
        return pa.table(
            {
                "bucket": [bucket_id],
                "filter": [self.filter.to_bytes()],
                "keys": [self.keys],
                "hits": [self.hits],
            }
        )


def _load_filter(stored: pa.Table) -> CuckooFilter:
    return (
        CuckooFilter.from_bytes(stored["filter"][0].as_py())
        if len(stored)
        else CuckooFilter()
    )


def _insert_keys(
    group: tuple[pa.Scalar, ...], stored: pa.Table, arrivals: pa.Table
) -> pa.Table:
    bucket = _BucketState(stored)
    keys = arrivals["key"].to_numpy()
    hit_arrays = [bucket.hits, keys[arrivals["repeated"].to_numpy()]]
    for start in range(0, len(keys), _PROBE_BATCH_SIZE):
        batch_keys, counts = np.unique(
            keys[start : start + _PROBE_BATCH_SIZE], return_counts=True
        )
        is_hit = bucket.filter.contains(batch_keys)
        bucket.add(batch_keys[~is_hit])
        # A key repeated within the batch is also a hit: it matches its own new fingerprint.
        hit_arrays.append(batch_keys[is_hit | (counts > 1)])
    bucket.hits = np.unique(np.concatenate(hit_arrays))
    # A false positive needs its own fingerprint, or deleting the colliding key would remove it too.
    bucket.add(np.setdiff1d(bucket.hits, bucket.keys, assume_unique=True))
    return bucket.as_row(group[0])


def _delete_keys(
    group: tuple[pa.Scalar, ...], stored: pa.Table, dead: pa.Table
) -> pa.Table:
    bucket = _BucketState(stored)
    is_deleted = np.isin(bucket.keys, dead["key"].to_numpy())
    bucket.filter.delete(bucket.keys[is_deleted])
    bucket.keys, bucket.hits = bucket.keys[~is_deleted], np.setdiff1d(
        bucket.hits, bucket.keys[is_deleted]
    )
    return bucket.as_row(group[0])


def _probe_keys(stored: pa.Table, asked: pa.Table) -> pa.Table:
    return asked.select(["key"]).filter(
        _load_filter(stored).contains(asked["key"].to_numpy())
    )
