"""Tests for the backtest's ranking metrics, checked against hand-computed values."""

from math import log2

from marquee.operators.list_quality import (
    count_likes_per_user,
    compute_ranking_metrics,
    get_new_likes,
)
from tests.compare import assert_rows
from tests.sites import NAN, make_df

LIKED_PAIRS = [(1, 10), (1, 11), (1, 12), (2, 10)]
PERSONAL = "uid bigint, mid bigint, rank int"
CHART = "mid bigint, rank int"
RANK_2_DISCOUNT = 1 / log2(3)


def compute_quality_metrics(
    spark, recommendations: list[tuple], schema: str, liked: list[tuple] = LIKED_PAIRS
):
    likes_df = make_df(spark, liked, "uid bigint, mid bigint")
    return compute_ranking_metrics(
        make_df(spark, recommendations, schema),
        likes_df,
        count_likes_per_user(likes_df),
        k=2,
    )


def test_new_likes_use_latest_finite_score_and_exclude_existing_ratings(spark):
    events = [
        *[(1, 7, 1, 5.0, 20), (2, 7, 1, 1.0, 10), (3, 7, 1, NAN, 30)],
        *[(4, 7, 2, 5.0, 10), (5, 7, 2, 3.0, 10)],
        (6, 7, 3, 5.0, 10),
    ]
    existing_ratings_df = make_df(spark, [(7, 3, None, None)], "ratings")
    assert_rows(
        get_new_likes(make_df(spark, events, "rating_events"), existing_ratings_df),
        [(7, 1)],
    )


def test_includes_users_without_recommendations_and_excludes_users_without_likes(spark):
    recommendations = [(1, 99, 1), (1, 10, 2), (1, 11, 3), (3, 98, 1)]
    ndcg = RANK_2_DISCOUNT / (1 + RANK_2_DISCOUNT) / 2
    assert_rows(
        compute_quality_metrics(spark, recommendations, PERSONAL),
        [(2, 1, 2, 1, 1 / 4, 1 / 6, ndcg)],
    )


def test_global_chart_is_evaluated_for_every_user(spark):
    ndcg = (RANK_2_DISCOUNT / (1 + RANK_2_DISCOUNT) + RANK_2_DISCOUNT) / 2
    assert_rows(
        compute_quality_metrics(spark, [(10, 2)], CHART),
        [(2, 2, 1, 2, 1 / 2, 2 / 3, ndcg)],
    )
    assert_rows(
        compute_quality_metrics(spark, [], CHART), [(2, 0, 0, 0, 0.0, 0.0, 0.0)]
    )


def test_mean_metrics_are_null_without_likes(spark):
    for recommendations, schema in (([(10, 1)], CHART), ([(1, 10, 1)], PERSONAL)):
        assert_rows(
            compute_quality_metrics(spark, recommendations, schema, liked=[]),
            [(0, 0, 0, 0, None, None, None)],
        )
