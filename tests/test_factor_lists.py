"""Tests for dense vector search, checked against brute-force scoring of all pairs."""

import os
from pathlib import Path

import numpy as np
import pytest
from marquee.operators.als import fit_als
from marquee.plans import collaborative
from marquee.sources.warehouse import Warehouse
from tests import brute_force
from tests.brute_force import rows_to_vectors
from tests.compare import assert_rows
from tests.sites import MAX_ID, MIN_ID, read_rows


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def any_site(request) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


def make_clustered_vectors(n: int, seed: int) -> list[tuple]:
    """Generate clustered vectors, a third of them identical, including a zero vector and extreme IDs."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(6, 5))
    vectors = (centroids[rng.integers(0, 6, n)] + rng.normal(0, 0.4, (n, 5))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    vectors[1] = 0
    return list(zip([MAX_ID, 0, MIN_ID, *range(1, n - 2)], vectors.tolist()))


def assert_high_recall(result_df, queries: list, items: list, threshold: float) -> None:
    """Assert recall@20 >= 0.9 by dot product, or by cosine without self-matches if ``threshold`` is nonzero."""
    query_ids, query_matrix = map(np.array, zip(*sorted(queries)))
    item_ids, item_matrix = map(np.array, zip(*sorted(items)))
    scores = query_matrix @ item_matrix.T
    if threshold:
        norms = np.maximum(np.linalg.norm(query_matrix, axis=1), 1e-30)
        scores = scores / np.outer(norms, norms) - 2 * np.eye(len(query_matrix))
    top_scores = np.sort(scores, axis=1)[:, -20:].round(6)
    query_id, item_id, score, rank = (
        column.to_numpy() for column in result_df.toArrow()
    )
    query_idx = np.searchsorted(query_ids, query_id)
    item_idx = np.searchsorted(item_ids, item_id)
    assert len(set(zip(query_idx, item_idx))) == len(query_idx) and rank.max() <= 20
    assert np.allclose(score, scores[query_idx, item_idx]) and score.min() > threshold
    assert (score.round(6) >= top_scores[query_idx, 0]).sum() >= 0.9 * (
        top_scores > threshold
    ).sum()
    assert set(query_idx) == set(np.flatnonzero(top_scores[:, -1] > threshold))


def read_catalogue_vectors(site: str) -> list[tuple]:
    catalogue_mids = {row[0] for row in read_rows(site, "movies")}
    return [row for row in read_rows(site, "movie_vectors") if row[0] in catalogue_mids]


def test_approximate_neighbours_reach_90_percent_recall(spark, any_site):
    vectors = read_rows(any_site, "movie_vectors")
    result_df = collaborative.approximate_vector_neighbours(spark, any_site)
    assert_high_recall(result_df, vectors, vectors, 0.8)


def test_approximate_top_movies_reach_90_percent_recall_and_cover_all_users(
    spark, any_site
):
    result_df = collaborative.approximate_top_movies(spark, any_site)
    assert_high_recall(
        result_df,
        read_rows(any_site, "user_vectors"),
        read_catalogue_vectors(any_site),
        0,
    )


def test_offline_job_publishes_exact_top_k_recommendations(spark, sample_site, output):
    warehouse = Warehouse(spark, sample_site, output)
    user_vectors, movie_vectors = (
        rows_to_vectors(factors_df.collect())
        for factors_df in fit_als(warehouse.read("ratings"))
    )
    catalogue_vectors = {
        mid: movie_vectors[mid]
        for mid, *_ in read_rows(sample_site, "movies")
        if mid in movie_vectors
    }
    top_k_by_kind = {
        "user": brute_force.top_k_dot_products(user_vectors, catalogue_vectors, 20, 0),
        "movie": brute_force.top_k_cosine_neighbours(movie_vectors, 20, 0.8),
    }
    expected = [
        (kind, query_id, rank, mid, round(score, 6))
        for kind, rows in top_k_by_kind.items()
        for query_id, mid, score, rank in rows
    ]
    assert all(top_k_by_kind.values())
    assert_rows(
        collaborative.offline_recommender_job(spark, sample_site, output), expected
    )
    assert warehouse.read("user_lists").count() == len(
        {row[0] for row in top_k_by_kind["user"]}
    )
    assert warehouse.read("similar_movies").count() == len(
        {row[0] for row in top_k_by_kind["movie"]}
    )
