"""Backtest the site's recommenders on held-out ratings."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.als import Factors
from marquee.operators.catalogue import first_mentions
from marquee.operators.charts import most_rated, get_trending
from marquee.operators.factor_lists import LIST_LENGTH, best_movies
from marquee.operators.joins import union_all, semi_join
from marquee.operators.list_quality import (
    count_likes_per_user,
    compute_ranking_metrics,
    get_new_likes,
)
from marquee.operators.priority import SimilarityGraph, newest_ratings, priority_lists
from marquee.operators.statistics import (
    rollup_movie_stats,
    rollup_monthly_counts,
    compute_monthly_totals,
)
from marquee.plans import served
from marquee.runtime import run_concurrently, materialize, materialize_all
from marquee.sources.warehouse import Inputs, Warehouse


def recommender_backtest_job(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Evaluate four recommenders' top 20 movies against the movies users later liked.

    Recommendations are generated only for users who liked a new movie in the live rating events.
    They use the stored ratings, model and similarity graph. The published counts and
    recommendations are updated by the streaming jobs, so using them would leak test data.
    """
    warehouse = Warehouse(spark, inputs)
    ratings = warehouse.read("ratings")
    movies = warehouse.read("movies").select("mid")
    likes, monthly_totals = materialize_all(
        get_new_likes(warehouse.read("rating_events"), ratings),
        compute_monthly_totals(ratings),
    )
    users = materialize(count_likes_per_user(likes))

    def recommend_by_model() -> DataFrame:
        model = served.model(warehouse)
        user_factors = materialize(semi_join(model.users, users, "uid"))
        return best_movies(Factors(user_factors, model.movies), movies)

    def recommend_by_priority() -> DataFrame:
        # Materialize because the semi join may shuffle all ratings and several steps reuse it.
        history = materialize(semi_join(ratings, users, "uid"))
        graph = SimilarityGraph(served.get_similarity_graph(warehouse))
        return priority_lists(materialize(newest_ratings(history)), history, graph)

    def evaluate(name: str, recommend: Callable[[], DataFrame]) -> DataFrame:
        metrics = compute_ranking_metrics(
            materialize(recommend()), likes, users, LIST_LENGTH
        )
        return metrics.select(F.lit(name).alias("recommender"), "*")

    recommenders = {
        "model": recommend_by_model,
        "priority": recommend_by_priority,
        "most_rated": lambda: most_rated(rollup_movie_stats(monthly_totals)).join(
            movies, "mid"
        ),
        "trending": lambda: first_mentions(
            get_trending(rollup_monthly_counts(monthly_totals))
        ).join(movies, "mid"),
    }
    return union_all(
        run_concurrently(
            spark, [partial(evaluate, *item) for item in recommenders.items()]
        )
    )
