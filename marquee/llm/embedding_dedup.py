"""Near-duplicate detection for embeddings, using cosine similarity and an IVF-PQ index."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import flatten_bytes, cache_per_worker, positions_in_segments
from marquee.llm.components import (
    LINK_SUMMARY_SCHEMA,
    summarize_links,
    assign_components,
)
from marquee.llm.quantiser import SUBSPACE_WIDTH, Quantiser, l2_normalize_rows
from marquee.operators.joins import (
    TILE_COLUMNS,
    JoinSide,
    repartition_by_tile,
    lookup_join,
    salt_join_sides,
)
from marquee.runtime import materialize

# Approximate number of queries, and of inverted list vectors, that a task compares at a time.
SLICE_VECTORS = 1024
_ENCODE_BATCH_SIZE = 1024
_VALID_VECTOR_CONDITION = """scope is not null
    and forall(vector, x -> x is not null and abs(x) < double('inf'))
    and exists(vector, x -> x != 0)"""


class IndexSettings(NamedTuple):
    """Training settings for the index. Every vector is indexed, regardless of ``sample_size``.

    The training sample is collected to the driver and capped at ``sample_size`` vectors and
    ``sample_values`` elements. ``n_lists`` defaults to the square root of the largest scope's size.
    Queries probe enough lists to reach ``recall`` for neighbours exactly at the threshold.
    """

    recall: float = 0.999
    n_lists: int | None = None
    sample_size: int = 65_536
    sample_values: int = 1 << 23
    seed: int = 0


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    scope: str | None = None,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Cluster the rows of ``vectors`` (``vec_id``, ``embedding``) by cosine similarity.

    Returns ``vec_id, n_links, component_id, kept`` for every row. ``component_id`` is the smallest
    id in the row's connected component, and ``kept`` is true if that is the row's own id.

    Two rows are linked if the index returns them as a candidate pair and their exact cosine
    similarity, in double precision, is at least ``threshold``. They must have the same dimension
    and, if a ``scope`` column is given, the same value in it. Rows with a null scope, and vectors
    that are null, empty, zero or contain null or non-finite values, are never linked. Duplicate
    rows are linked to each other.

    Identical vectors are indexed once, large inverted lists are compared in tiles, and each tile
    emits link counts and spanning links rather than all pairs.
    """
    flagged_df = vectors.select(
        vectors["vec_id"],
        (vectors[scope] if scope else F.lit(0)).alias("scope"),
        vectors["embedding"].alias("vector"),
    ).withColumn("usable", F.expr(f"coalesce({_VALID_VECTOR_CONDITION}, false)"))
    valid_df = flagged_df.where("usable")
    nodes = materialize(
        valid_df.groupBy("scope", "vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
        .selectExpr(
            "*", "size(vector) as length", "monotonically_increasing_id() as node"
        )
    )
    components = assign_components(
        nodes, _build_link_summaries(nodes, threshold, settings)
    )
    return (
        lookup_join(valid_df, components, ["scope", "vector"], "left")
        .unionByName(flagged_df.where("not usable"), allowMissingColumns=True)
        .withColumn("component_id", F.coalesce("first", "vec_id"))
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) as n_links",
            "component_id",
            "vec_id <=> component_id as kept",
        )
    )


def _build_link_summaries(
    nodes: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    spark = nodes.sparkSession
    scope_counts = nodes.groupBy("scope", "length").count()
    n_nodes, max_scope_size, max_dim = scope_counts.agg(
        F.sum("count"), F.max("count"), F.max("length")
    ).first()
    if not n_nodes:
        return spark.createDataFrame([], LINK_SUMMARY_SCHEMA)
    width = math.ceil(max_dim / SUBSPACE_WIDTH) * SUBSPACE_WIDTH
    sample = _sample_vectors(nodes, n_nodes, width, settings)
    fitted = Quantiser.fit(
        sample, settings.n_lists or math.isqrt(max_scope_size), settings.seed
    )
    n_probes = fitted.probes_needed(sample, threshold, settings.recall, settings.seed)
    quantiser = cache_per_worker(spark, Quantiser, *fitted)

    node_vectors = nodes.drop("first")
    indexed = materialize(
        node_vectors.mapInArrow(
            partial(_encode_vectors, quantiser=quantiser, n_probes=n_probes),
            f"{node_vectors.schema.toDDL()}, probes array<bigint>, code binary, error float",
        )
    )
    common_columns = [*node_vectors.columns, "probes[0] as home"]
    # Search each pair in one direction only: from the lower list id, or the lower node id within a list.
    queries = indexed.selectExpr(*common_columns, "explode(probes) as list").where(
        "list >= home"
    )
    postings = indexed.selectExpr(*common_columns, "probes[0] as list", "code", "error")
    join_keys = ["scope", "length", "list"]
    sides = salt_join_sides(
        JoinSide(queries, "node", SLICE_VECTORS),
        JoinSide(postings, "node", SLICE_VECTORS),
        join_keys,
    )
    # Both sides derive from one DataFrame, so re-alias the columns to avoid self-join ambiguity.
    tiled_sides = (
        repartition_by_tile(side.toDF(*side.columns), join_keys) for side in sides
    )
    left, right = (side.groupBy(*join_keys, *TILE_COLUMNS) for side in tiled_sides)

    def search_tile(tile_queries: pa.Table, tile_postings: pa.Table) -> pa.Table:
        return pa.table(
            _search_inverted_list(tile_queries, tile_postings, quantiser(), threshold)
        )

    return left.cogroup(right).applyInArrow(search_tile, LINK_SUMMARY_SCHEMA)


def _sample_vectors(
    nodes: DataFrame, n_nodes: int, width: int, settings: IndexSettings
) -> np.ndarray:
    sample_size = max(min(settings.sample_size, settings.sample_values // width), 1)
    sample_key = F.pmod(F.xxhash64("vector", F.lit(settings.seed)), F.lit(n_nodes))
    # Pre-filter so that each task does not send a full sample to the global limit.
    sample_df = (
        nodes.where(sample_key < 2 * sample_size + 64)
        .orderBy(sample_key, "vector")
        .limit(sample_size)
    )
    return _to_normalised_matrix(sample_df.select("vector").toArrow()["vector"], width)


def _to_normalised_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width))
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    matrix[row_indices, positions_in_segments(lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return l2_normalize_rows(matrix)


def _encode_vectors(
    batches: Iterable[pa.RecordBatch], quantiser: Callable[[], Quantiser], n_probes: int
) -> Iterator[pa.RecordBatch]:
    index = quantiser()
    for batch in batches:
        for start in range(0, len(batch), _ENCODE_BATCH_SIZE):
            chunk = batch.slice(start, _ENCODE_BATCH_SIZE)
            unit_vectors = _to_normalised_matrix(
                chunk["vector"], index.centres.shape[1]
            )
            probes = index.closest_lists(unit_vectors, n_probes)
            codes, errors = index.encode(unit_vectors, probes[:, 0])
            new_columns = {
                "probes": list(probes),
                "code": list(map(bytes, codes)),
                "error": errors,
            }
            yield pa.record_batch(
                dict(zip(chunk.schema.names, chunk.columns)) | new_columns
            )


def _search_inverted_list(
    queries: pa.Table, postings: pa.Table, index: Quantiser, threshold: float
) -> pa.RecordBatch:
    """Summarise the links between a slice of queries and a slice of one inverted list."""
    nodes, copies = (
        np.concatenate([queries[name].to_numpy(), postings[name].to_numpy()])
        for name in ("node", "copies")
    )
    if not len(queries) or not len(postings):
        return summarize_links(nodes, copies, nodes[:0], nodes[:0])
    list_id = postings["list"][0].as_py()
    width = index.centres.shape[1]
    query_vectors = _to_normalised_matrix(queries["vector"], width)
    codes = flatten_bytes(postings["code"].combine_chunks())[0].reshape(
        len(postings), -1
    )
    # Widen the radius by each code's quantisation error, so the table lookups miss no link.
    radii = math.sqrt(2 - 2 * threshold) + postings["error"].to_numpy()
    is_candidate = index.within_reach(query_vectors, list_id, codes, radii)
    is_candidate &= (queries["home"].to_numpy() < list_id) | (
        queries["node"].to_numpy() < postings["node"].to_numpy()[:, None]
    )
    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    cosines = (
        _to_normalised_matrix(postings["vector"].take(rows), width)
        @ query_vectors[columns].T
    )
    posting_idx, query_idx = np.nonzero(
        is_candidate[np.ix_(rows, columns)] & (cosines >= threshold)
    )
    return summarize_links(
        nodes, copies, columns[query_idx], len(queries) + rows[posting_idx]
    )
