"""Tests for ALS training: parity with a linear algebra reference and accuracy on held-out ratings."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from marquee.operators import als
from marquee.operators.als import TrainingSet, fit_als, fold_in_users
from marquee.plans import collaborative
from marquee.sources.warehouse import Warehouse
from tests import brute_force
from tests.brute_force import rows_to_vectors, filter_finite_ratings
from tests.compare import assert_rows
from tests.sites import make_df, read_rows


def expected_rows(vectors, ids, *prefix):
    counts = Counter(ids)
    return [
        (*prefix, key, counts[key], vector.tolist()) for key, vector in vectors.items()
    ]


def load_ratings_and_initial_vectors(site):
    initial_vectors = rows_to_vectors(read_rows(site, "movie_vectors"))
    return [
        row
        for row in filter_finite_ratings(read_rows(site, "ratings"))
        if row[1] in initial_vectors
    ], initial_vectors


@pytest.mark.parametrize("site", ["sample_site", "odd_site"])
def test_warm_start_matches_reference_als(spark, request, site):
    site = request.getfixturevalue(site)
    ratings, initial_vectors = load_ratings_and_initial_vectors(site)
    user_vectors, movie_vectors = brute_force.run_als_iterations(
        ratings, initial_vectors, 0.1, 5
    )
    expected = expected_rows(user_vectors, [row[0] for row in ratings], "user")
    expected += expected_rows(movie_vectors, [row[1] for row in ratings], "movie")
    assert_rows(collaborative.als_warm_start(spark, site), expected)


@pytest.mark.parametrize("site", ["sample_site", "odd_site"])
def test_new_user_vectors_match_ridge_solution(spark, request, site):
    site = request.getfixturevalue(site)
    ratings, movie_vectors = load_ratings_and_initial_vectors(site)
    existing_user_vectors = rows_to_vectors(read_rows(site, "user_vectors"))
    new_user_ratings = [row for row in ratings if row[0] not in existing_user_vectors]
    expected = expected_rows(
        brute_force.solve_ridge(new_user_ratings, movie_vectors, 0.1),
        [row[0] for row in new_user_ratings],
    )
    assert expected
    assert_rows(collaborative.new_user_vectors(spark, site), expected)


def test_splitting_hot_keys_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(als, "_COPIES_PER_TASK", 3)
    rng = np.random.default_rng(1)
    ratings = [(uid, 0, float(rng.integers(1, 6))) for uid in range(100)]
    ratings += [(-(2**40), mid, float(rng.integers(1, 6))) for mid in range(100)]
    ratings += [
        (int(uid), int(mid), 2.5) for uid, mid in rng.integers(0, 100, (100, 2))
    ]
    initial_vectors = {mid: rng.normal(size=3) for mid in range(100)}
    ratings_df = make_df(spark, ratings, "uid long, mid long, score double")
    training_set = TrainingSet(ratings_df, block_pairs=40)
    rows = [(mid, vector.tolist()) for mid, vector in initial_vectors.items()]
    vectors_df = make_df(spark, rows, "mid long, features array<double>")
    model = training_set.refine(vectors_df, iterations=2)
    user_vectors, movie_vectors = brute_force.run_als_iterations(
        ratings, initial_vectors, 0.1, 2
    )
    assert_rows(model.users, expected_rows(user_vectors, [row[0] for row in ratings]))
    assert_rows(model.movies, expected_rows(movie_vectors, [row[1] for row in ratings]))
    assert training_set.largest_block() < 70


def test_fold_in_users_matches_spark_ml_als(spark):
    rng = np.random.default_rng(2)
    ratings = [
        (int(uid), int(mid), float(score))
        for uid, mid, score in rng.integers(1, 9, (120, 3))
    ]
    ratings_df = make_df(spark, ratings, "uid int, mid int, score float")
    column_params = {"userCol": "uid", "itemCol": "mid", "ratingCol": "score"}
    estimator = ALS(rank=6, maxIter=2, regParam=0.1, **column_params)
    reference_model = estimator.setNumBlocks(1).fit(ratings_df)
    movie_factors_df = reference_model.itemFactors.selectExpr("id as mid", "features")
    user_factors_df = fold_in_users(ratings_df, movie_factors_df).select(
        "uid", "features"
    )
    assert_rows(user_factors_df, reference_model.userFactors.collect(), tolerance=1e-4)


def test_fit_is_independent_of_block_size_and_partitioning(spark, odd_site):
    ratings_df = Warehouse(spark, odd_site).read("ratings")
    expected = fit_als(ratings_df, n_factors=4, iterations=1).movies.collect()
    actual_df = (
        TrainingSet(ratings_df.repartition(5), block_pairs=30)
        .fit(4, iterations=1)
        .movies
    )
    assert_rows(actual_df, expected, tolerance=1e-5)


@pytest.mark.parametrize("site", ["sample_site", "larger_site"])
def test_factors_fit_training_ratings(spark, request, site):
    site = request.getfixturevalue(site)
    rows = collaborative.als_factors(spark, site).collect()
    user_vectors = rows_to_vectors(row[1:] for row in rows if row.side == "user")
    movie_vectors = rows_to_vectors(row[1:] for row in rows if row.side == "movie")
    ratings = filter_finite_ratings(read_rows(site, "ratings"))
    counts = Counter(
        key for uid, mid, _ in ratings for key in (("user", uid), ("movie", mid))
    )
    assert {(row.side, row.id): row.n_ratings for row in rows} == counts
    assert all(
        len(row.features) == 200 and np.isfinite(row.features).all() for row in rows
    )
    assert brute_force.rmse(ratings, user_vectors, movie_vectors) < 0.7 * np.std(
        [row[2] for row in ratings]
    )


@pytest.mark.parametrize("site", ["sample_site", "larger_site"])
def test_holdout_predictions_beat_mean_baseline(spark, request, site):
    site = request.getfixturevalue(site)
    ratings = filter_finite_ratings(read_rows(site, "ratings"))
    uids, mids, scores = zip(*(row for row in ratings if row[0] % 5 != row[1] % 5))
    train_uids = set(uids)
    train_mids = set(mids)
    holdout_scores = defaultdict(list)
    for uid, mid, score in ratings:
        if uid % 5 == mid % 5 and uid in train_uids and mid in train_mids:
            holdout_scores[uid, mid].append(score)
    rows = collaborative.als_holdout_predictions(spark, site).collect()
    assert_rows(
        [row[:3] for row in rows],
        [(*key, float(np.mean(values))) for key, values in holdout_scores.items()],
    )
    actual, predicted = np.array([row[2:] for row in rows]).T
    assert np.mean((actual - predicted) ** 2) < np.mean((actual - np.mean(scores)) ** 2)


def test_grid_search_evaluates_all_combinations_on_same_split(
    spark, sample_site, output
):
    rows = collaborative.als_tuning_job(spark, sample_site, output).collect()
    scores = [
        row[2] for row in filter_finite_ratings(read_rows(sample_site, "ratings"))
    ]
    param_grid = [
        (n_factors, reg)
        for n_factors in (100, 200, 250)
        for reg in (1.0, 0.1, 0.01, 0.001)
    ]
    assert_rows([row[:2] for row in rows], param_grid)
    ((n_train, n_test, n_scored),) = {row[2:5] for row in rows}
    assert n_train + n_test == len(scores) and 0 < n_scored <= n_test
    assert [row for row in rows if row.is_best] == [min(rows, key=lambda row: row.rmse)]
    assert min(row.rmse for row in rows) < np.std(scores)


@pytest.mark.parametrize("site", ["larger_site", "odd_site"])
def test_holdout_split_preserves_rows_and_is_uniform_across_strata(
    spark, request, site
):
    site = request.getfixturevalue(site)
    rows = collaborative.holdout_split(spark, site).collect()
    assert_rows([row[:4] for row in rows], read_rows(site, "ratings"))
    median_ts = np.median([row.ts for row in rows if row.ts is not None])
    is_test_by_stratum = defaultdict(list)
    for row in rows:
        for stratum in (
            "all",
            repr(row.score),
            row.ts is not None and row.ts < median_ts,
        ):
            is_test_by_stratum[stratum].append(row.side == "test")
    assert all(
        abs(np.mean(flags) - 0.2) <= 3 / len(flags) ** 0.5
        for flags in is_test_by_stratum.values()
    )


def test_warm_start_derives_block_size_from_vector_dimension(spark, monkeypatch):
    monkeypatch.setattr(als, "_NUMBERS_PER_BLOCK", 20_000)
    monkeypatch.setattr(
        TrainingSet, "refine", lambda training_set, *_: training_set.largest_block()
    )
    ratings_df = spark.range(1000).selectExpr(
        "id div 10 as uid", "id % 50 as mid", "3d as score"
    )
    vectors_df = spark.range(50).selectExpr(
        "id as mid", "array(1f, float(id)) as features"
    )
    assert als.warm_start(ratings_df, vectors_df) == 1000
