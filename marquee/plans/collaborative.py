"""Collaborative filtering jobs: train and evaluate ALS models and generate recommendations."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import round_score
from marquee.operators.als import Factors, fit_als, fold_in_users, warm_start
from marquee.operators.evaluation import (
    prediction_error,
    tune,
    with_prediction,
    with_side,
)
from marquee.operators.factor_lists import best_movies, nearest_movies
from marquee.operators.joins import union_all, anti_join
from marquee.operators.ranking import nest_recommendations, explode_recommendations
from marquee.operators.ratings import RATING_KEY
from marquee.operators.statistics import filter_finite_scores
from marquee.plans import served
from marquee.runtime import run_concurrently, temporary
from marquee.sources.warehouse import Inputs, Warehouse

# Fraction of each cluster's radius used by the approximate searches; 1 gives exact results.
APPROXIMATE_REACH = 0.55

_log = logging.getLogger(__name__)


def publish_factors(warehouse: Warehouse, model: Factors) -> DataFrame:
    """Publish the model for downstream jobs and read back its user and movie factors."""
    warehouse.overwrite_all(
        {"user_factors": model.users, "movie_factors": model.movies}
    )
    return union_all(
        warehouse.read(f"{entity}_factors").selectExpr(
            f"'{entity}' as side", f"{id_col} as id", "n_ratings", "features"
        )
        for entity, id_col in (("user", "uid"), ("movie", "mid"))
    )


def publish_user_recommendations(
    warehouse: Warehouse, recommendations: DataFrame
) -> DataFrame:
    """Overwrite ``user_lists`` from (uid, mid, score, rank) rows and read it back."""
    return explode_recommendations(
        warehouse.overwrite("user_lists", nest_recommendations(recommendations, "uid")),
        "uid",
    )


def publish_similar_movies(warehouse: Warehouse, neighbours: DataFrame) -> DataFrame:
    """Overwrite ``similar_movies`` from (mid, other_mid, sim, rank) rows and read it back."""
    columns = ("mid", "other_mid", "sim")
    return explode_recommendations(
        warehouse.overwrite(
            "similar_movies", nest_recommendations(neighbours, *columns)
        ),
        *columns,
    )


def train_and_publish_recommendations(warehouse: Warehouse) -> list[DataFrame]:
    """Train one ALS model, then publish and return user recommendations and similar movies.

    Scores are stored at six decimals, the precision used to compare them, because the model is
    no more precise than that.
    """
    model = fit_als(warehouse.read("ratings"))

    def publish_for_users() -> DataFrame:
        recommendations = best_movies(model, warehouse.read("movies"))
        return publish_user_recommendations(
            warehouse, recommendations.withColumn("score", round_score("score"))
        )

    def publish_for_movies() -> DataFrame:
        neighbours = nearest_movies(model.movies)
        return publish_similar_movies(
            warehouse, neighbours.withColumn("sim", round_score("sim"))
        )

    return run_concurrently(warehouse.spark, [publish_for_users, publish_for_movies])


def offline_recommender_job(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Train the model and publish each user's top 20 movies and each movie's 20 most similar."""
    user_recommendations, similar_movies = train_and_publish_recommendations(
        Warehouse(spark, inputs, output)
    )
    return user_recommendations.selectExpr(
        "'user' as kind", "uid as owner_id", "rank", "mid", "score"
    ).union(similar_movies.selectExpr("'movie'", "mid", "rank", "other_mid", "sim"))


def als_factors(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Train the model and publish its user and movie factors for downstream jobs."""
    warehouse = Warehouse(spark, inputs, output)
    with temporary(spark, lambda: fit_als(warehouse.read("ratings"))) as model:
        return publish_factors(warehouse, model)


def als_warm_start(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Retrain the serving model on the current ratings, warm-starting from its movie factors."""
    warehouse = Warehouse(spark, inputs, output)
    model = warm_start(
        warehouse.read("ratings"), served.get_vectors(warehouse, "movie")
    )
    return publish_factors(warehouse, model)


def new_user_vectors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute fold-in vectors for raters missing from the serving model, without retraining."""
    warehouse = Warehouse(spark, inputs)
    model = served.model(warehouse)
    return fold_in_users(
        anti_join(warehouse.read("ratings"), model.users, "uid"), model.movies
    )


def holdout_split(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign the ratings to a reproducible random 80/20 train/test split."""
    return with_side(Warehouse(spark, inputs).read("ratings"))


def als_holdout_predictions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Train on 80% of the (uid, mid) pairs and predict the held-out 20% for evaluation.

    The split depends only on the ids, so duplicates of a test pair cannot leak into training.
    """
    ratings = filter_finite_scores(Warehouse(spark, inputs).read("ratings"))
    is_holdout = F.expr("pmod(uid, 5) = pmod(mid, 5)")
    actuals = (
        ratings.where(is_holdout)
        .groupBy(RATING_KEY)
        .agg(F.avg("score").alias("actual"))
    )
    return with_prediction(actuals, fit_als(ratings.where(~is_holdout)))


def als_tuning_job(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Grid search twelve rank and regularisation settings and flag the best by holdout RMSE."""
    warehouse = Warehouse(spark, inputs, output)
    results = warehouse.overwrite("tuning_results", tune(warehouse.read("ratings")))
    best = results.where("is_best").first()
    _log.info(
        "Best setting: %s factors, reg %s, RMSE %s", best.n_factors, best.reg, best.rmse
    )
    return results


def predict_ratings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score each distinct (uid, mid) pair in the live rating events with the serving model."""
    warehouse = Warehouse(spark, inputs)
    pairs = warehouse.read("rating_events").select(RATING_KEY).distinct()
    return with_prediction(pairs, served.model(warehouse))


def model_rmse(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the serving model's RMSE on historical ratings and on live rating events."""
    warehouse = Warehouse(spark, inputs)
    model = served.model(warehouse)
    return union_all(
        prediction_error(warehouse.read(source), model).select(
            F.lit(source).alias("source"), "*"
        )
        for source in ("ratings", "rating_events")
    )


def top_movies_per_user(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish each user's top 20 movies from the serving model, including already rated ones."""
    warehouse = Warehouse(spark, inputs, output)
    recommendations = best_movies(served.model(warehouse), warehouse.read("movies"))
    return publish_user_recommendations(warehouse, recommendations)


def unseen_top_movies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each user's top 20 movies, excluding those in their historical or live ratings."""
    warehouse = Warehouse(spark, inputs)
    rated = union_all(
        warehouse.read(table).select(RATING_KEY)
        for table in ("ratings", "rating_events")
    )
    return best_movies(served.model(warehouse), warehouse.read("movies"), rated=rated)


def approximate_top_movies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Approximate each user's top 20 movies by searching only the most promising clusters."""
    warehouse = Warehouse(spark, inputs)
    return best_movies(
        served.model(warehouse), warehouse.read("movies"), reach=APPROXIMATE_REACH
    )


def vector_neighbours(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish each movie's 20 nearest neighbours by cosine similarity of the serving factors."""
    warehouse = Warehouse(spark, inputs, output)
    return publish_similar_movies(
        warehouse, nearest_movies(served.get_vectors(warehouse, "movie"))
    )


def approximate_vector_neighbours(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Approximate each movie's 20 nearest neighbours by searching only nearby clusters."""
    vectors = served.get_vectors(Warehouse(spark, inputs), "movie")
    return nearest_movies(vectors, reach=APPROXIMATE_REACH)
