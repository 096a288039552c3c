"""Tests for product-quantised embedding deduplication against exact cosine similarity."""

import math

import numpy as np

from marquee.llm import embedding_dedup
from marquee.llm.embedding_dedup import find_embedding_duplicates
from marquee.llm.quantiser import Quantiser, l2_normalize_rows
from tests.compare import assert_rows
from tests.llm.corpora import brute_force_connected_components
from tests.sites import make_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def make_vectors_at_cosines(
    vectors: np.ndarray, cosines: np.ndarray, rng
) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = l2_normalize_rows(rng.standard_normal((1500, 64)))
    cosines = rng.choice([0.925, 0.9299, 0.9301, 0.94], 1500)
    vectors = np.vstack(
        [originals, 3 * make_vectors_at_cosines(originals, cosines, rng)]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    duplicates = (
        find_embedding_duplicates(make_df(spark, rows, EMBEDDING_SCHEMA))
        .where("not kept")
        .collect()
    )
    expected = {(int(i), int(i) + 1500, 1) for i in np.flatnonzero(cosines > 0.93)}
    actual = {(row.component_id, row.vec_id, row.n_links) for row in duplicates}
    assert actual <= expected and len(actual) >= 0.98 * len(expected)


def test_quantiser_prunes_most_inverted_lists_and_candidates():
    vectors = l2_normalize_rows(np.random.default_rng(1).standard_normal((4000, 64)))
    index = Quantiser.fit(vectors, 63)
    assert index.probes_needed(vectors, 0.93, 0.999) < 63 / 3
    list_ids = index.closest_lists(vectors, 1)[:, 0]
    codes, errors = index.encode(vectors[list_ids == 0], list_ids[list_ids == 0])
    is_candidate = index.within_reach(
        vectors, 0, codes, math.sqrt(2 - 2 * 0.93) + errors
    )
    assert (
        codes.shape[1] == 16
        and is_candidate[:, list_ids == 0].diagonal().all()
        and is_candidate.mean() < 0.001
    )


def test_skewed_inverted_list_is_tiled_without_double_counting_edges(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(embedding_dedup, "SLICE_VECTORS", 30)
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal(6) + rng.normal(0, 0.5, (200, 6))).astype(np.float32)
    vectors[::3] = vectors[0]
    labels = rng.integers(0, 2, 200).tolist()
    unit_vectors = l2_normalize_rows(vectors.astype(float))
    expected = brute_force_connected_components(
        list(range(200)),
        lambda a, b: labels[a] == labels[b]
        and unit_vectors[a] @ unit_vectors[b] >= 0.93,
    )
    embeddings = make_df(
        spark, list(zip(range(200), vectors.tolist(), labels)), EMBEDDING_SCHEMA
    )
    result = find_embedding_duplicates(embeddings, scope="label")
    assert_rows(result.select("vec_id", "component_id", "n_links"), expected)


def test_invalid_vectors_are_never_matched(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    unmatched_rows = [
        (10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0, 0.0], 1),
    ]
    matched_rows = [
        *[(2, [1.0, 2.0], 1)] * 2,
        (None, [1e38, 2e38], 1),
        (3, [1e-38, 2e-38], 1),
    ]
    embeddings = make_df(
        spark, unmatched_rows + matched_rows, EMBEDDING_SCHEMA
    ).selectExpr("*", "0 as node", "0 as vector")
    expected = [(row[0], 0, row[0], True) for row in unmatched_rows]
    expected += [(row[0], 3, 2, row[0] == 2) for row in matched_rows]
    assert_rows(find_embedding_duplicates(embeddings, scope="label"), expected)
