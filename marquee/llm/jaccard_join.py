"""Near-duplicate detection by Jaccard similarity of word n-grams, using MinHash LSH.

Documents with identical shingle sets collapse into one node. Nodes that share a band of their
MinHash signature are candidates. Each LSH bucket is assigned to its smallest node, the leader, so a
node's shingles are shuffled once per leader rather than once per band or pair. A leader's nodes are
compared in tiles of bounded size, where candidate pairs are pruned by posterior probability and the
rest are verified exactly. Tiles emit link counts and spanning links rather than all pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from marquee.llm import minhash
from marquee.llm.blocks import (
    to_binary_array,
    iter_blocks,
    lengths_to_offsets,
    flatten_bytes,
    iter_groups,
    map_wide_rows,
    coalesce_batches,
)
from marquee.llm.components import (
    LINK_SUMMARY_SCHEMA,
    summarize_links,
    assign_components,
)
from marquee.llm.minhash import JaccardSettings
from marquee.llm.rows import ROW_KEY_TYPE, row_key, filter_by_row_keys
from marquee.operators.joins import lookup_join
from marquee.runtime import materialize, repartition_if_small, get_task_count

# Approximate size limits for a slice. Each tile compares two slices of a leader's nodes.
MAX_NODES_PER_SLICE = 512
MAX_SHINGLES_PER_SLICE = 1_000_000
_TILE_KEYS = ("leader", "low", "high")


def find_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``doc_id, class_id, n_links, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    ``n_links`` counts the other rows whose Jaccard similarity to this one meets the threshold.
    ``class_id`` is the smallest id in the row's connected component, and ``kept`` is true if that
    is the row's own id. Case and whitespace are ignored. Texts shorter than one shingle are linked
    only if their words are identical, and null text is treated as empty. Duplicate rows and rows
    with a null id are treated like any other document.
    """
    return _cluster_documents(docs, settings).select(
        "key.doc_id", "class_id", "n_links", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row per cluster: one with the smallest id."""
    linked = materialize(_cluster_documents(docs, settings).where("n_links > 0"))
    representatives = (
        linked.where("kept")
        .groupBy("root")
        .agg(F.min("key").alias("key"))
        .select("key")
    )
    # Only representatives with exact duplicates need their text shuffled for deduplication.
    kept_keys = (
        lookup_join(linked, representatives, "key", "left_semi").groupBy("key").count()
    )
    kept_keys = materialize(kept_keys.selectExpr("key", "count = 1 as is_single"))
    keys_to_drop = lookup_join(
        linked, kept_keys.where("is_single"), "key", "left_anti"
    ).select("key")
    deduplicated = (
        filter_by_row_keys(
            docs, _key(docs), kept_keys.where("not is_single").select("key")
        )
        .select(F.struct("*").alias("row"), _key(docs).alias("key"))
        .dropDuplicates(["key"])
        .select("row.*")
    )
    return filter_by_row_keys(docs, _key(docs), keys_to_drop, keep=False).union(
        deduplicated
    )


def _key(docs: DataFrame) -> Column:
    return row_key(docs["doc_id"], docs["text"])


def _cluster_documents(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    texts = docs.select(_key(docs).alias("key"), docs["text"])
    sketches = materialize(
        map_wide_rows(
            repartition_if_small(texts),
            partial(_compute_sketches, settings=settings),
            f"key {ROW_KEY_TYPE}, set_id binary, size int, bands array<bigint>",
        )
    )
    nodes = materialize(
        sketches.groupBy("set_id", "size", "bands")
        .agg(
            *map(
                F.expr,
                ["count(*) as copies", "min(key.doc_id) as first", "min(key) as key"],
            )
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    link_summaries = map_wide_rows(
        _build_candidate_tiles(texts, nodes, settings),
        partial(
            _compare_tiles,
            settings=settings,
            needed=minhash.min_matches_by_step(settings),
        ),
        LINK_SUMMARY_SCHEMA,
    )
    components = assign_components(
        nodes.select("set_id", "node", "copies", "first"), link_summaries
    )
    return (
        lookup_join(sketches.select("key", "set_id"), components, "set_id", "left")
        .withColumn("class_id", F.coalesce("first", "key.doc_id"))
        .selectExpr(
            "key",
            "root",
            "class_id",
            "coalesce(n_links, 0) as n_links",
            "key.doc_id <=> class_id as kept",
        )
    )


def _build_candidate_tiles(
    texts: DataFrame, nodes: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return one row per candidate node and tile, partitioned and sorted by tile."""
    node_bands = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared_buckets = materialize(
        node_bands.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    band_leaders_expr = (
        f"transform(sequence(0, {settings.n_bands - 1}), i -> coalesce(leaders[i], -1))"
    )
    candidates = materialize(
        lookup_join(node_bands, shared_buckets.hint("shuffle_hash"), "bucket")
        .groupBy("node")
        .agg(F.expr("map_from_entries(collect_list(struct(band, leader))) as leaders"))
        .join(nodes, "node")
        .selectExpr("node", "key", "size", "copies", f"{band_leaders_expr} as leaders")
    )
    explode_leaders_expr = (
        "explode(array_remove(array_distinct(leaders), -1)) as leader"
    )
    n_slices_expr = f"ceil(greatest(count(*) / {MAX_NODES_PER_SLICE}, sum(size) / {MAX_SHINGLES_PER_SLICE}))"
    skewed_leaders = materialize(
        candidates.selectExpr("size", explode_leaders_expr)
        .groupBy("leader")
        .agg(F.expr(n_slices_expr).alias("n_slices"))
        .where("n_slices > 1")
    )
    candidate_shingles = (
        map_wide_rows(
            filter_by_row_keys(texts, texts["key"], candidates.select("key")),
            partial(_compute_shingles, settings=settings),
            f"key {ROW_KEY_TYPE}, shingles binary, minima binary",
        )
        .dropDuplicates(["key"])
        .join(candidates, "key")
        .selectExpr(
            "node", "copies", "leaders", "shingles", "minima", explode_leaders_expr
        )
    )
    return (
        lookup_join(candidate_shingles, skewed_leaders, "leader", "left")
        .fillna({"n_slices": 1})
        .selectExpr("*", "pmod(xxhash64(node), n_slices) as slice")
        .selectExpr("*", "explode(sequence(0, n_slices - 1)) as other")
        .selectExpr("*", "least(slice, other) as low", "greatest(slice, other) as high")
        .drop("n_slices", "other")
        .repartition(get_task_count(texts.sparkSession, per_core=2), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], settings: JaccardSettings
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        shingle_sets = minhash.shingle_sets(block["text"], settings.shingle_words)
        bands = minhash.band_keys(
            minhash.compute_signatures(shingle_sets, settings.n_hashes), settings
        )
        yield pa.record_batch(
            {
                "key": block["key"],
                "set_id": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                "size": pa.array(map(len, shingle_sets), pa.int32()),
                "bands": list(bands),
            }
        )


def _compute_shingles(
    batches: Iterable[pa.RecordBatch], settings: JaccardSettings
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        shingle_sets = minhash.shingle_sets(block["text"], settings.shingle_words)
        # 16 bits per MinHash value are enough for comparison. Drop the lowest, which is always set.
        signatures = (
            minhash.compute_signatures(shingle_sets, settings.n_hashes) >> 1
        ).astype(np.uint16)
        yield pa.record_batch(
            {
                "key": block["key"],
                "shingles": to_binary_array(
                    np.concatenate(shingle_sets),
                    lengths_to_offsets(list(map(len, shingle_sets))),
                ),
                "minima": [signature.tobytes() for signature in signatures],
            }
        )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], settings: JaccardSettings, needed: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    def compare_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        signatures = (
            flatten_bytes(tile["minima"])[0].view(np.uint16).reshape(len(tile), -1)
        )
        pairs = minhash.prune_candidate_pairs(
            signatures, _get_tile_candidate_pairs(tile), needed
        )
        data, offsets = flatten_bytes(tile["shingles"])
        shingle_sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)
        links = pairs[
            minhash.jaccard_similarity(shingle_sets, pairs) >= settings.threshold
        ]
        return summarize_links(
            tile["node"].to_numpy(), tile["copies"].to_numpy(), *links.T
        )

    return coalesce_batches(map(compare_tile, iter_groups(batches, _TILE_KEYS)))


def _get_tile_candidate_pairs(tile: pa.RecordBatch) -> np.ndarray:
    """Return the pairs whose first shared bucket belongs to the tile's leader.

    This assigns each candidate pair to exactly one tile.
    """
    leader, low, high = (tile[name][0].as_py() for name in _TILE_KEYS)
    leaders = tile["leaders"].flatten().to_numpy().reshape(len(tile), -1)
    slices = tile["slice"].to_numpy()
    rows = np.flatnonzero(slices == low)
    columns = np.flatnonzero(slices == high)
    # A leader of -1 marks a band where the node is alone in its bucket, so it must never match.
    same_leader = (
        leaders[rows, None] == np.where(leaders < 0, -2, leaders)[None, columns]
    )
    in_tile = same_leader.any(axis=2) & (
        leaders[rows[:, None], same_leader.argmax(axis=2)] == leader
    )
    left, right = np.nonzero(np.triu(in_tile, 1) if low == high else in_tile)
    return np.column_stack([rows[left], columns[right]])
