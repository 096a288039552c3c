"""Rating counts and averages. Every aggregate is partially aggregated before its shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import to_epoch_seconds, to_year_month
from marquee.functions.numbers import finite_or_null, half_star_bucket, is_finite
from marquee.operators.joins import lookup_join

HALF_STAR_BUCKETS = range(1, 11)


def filter_finite_scores(ratings: DataFrame) -> DataFrame:
    """Keep ratings with a finite score, for training and averaging. Out-of-range scores are kept."""
    return ratings.where(is_finite("score"))


def compute_movie_stats(ratings: DataFrame) -> DataFrame:
    """Return (mid, n_ratings, avg_score), counting all rows but averaging only finite scores."""
    return ratings.groupBy("mid").agg(
        F.count("*").alias("n_ratings"),
        F.avg(finite_or_null("score")).alias("avg_score"),
    )


def compute_mean_scores(ratings: DataFrame) -> DataFrame:
    """Return (mid, n_scores, avg_score) for movies with at least one finite score."""
    return (
        filter_finite_scores(ratings)
        .groupBy("mid")
        .agg(F.count("*").alias("n_scores"), F.avg("score").alias("avg_score"))
    )


def compute_monthly_totals(ratings: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Compute the row count and the count and sum of finite scores per movie and month.

    Invalid timestamps get a null month. All published statistics roll up from this result, so
    they share a single scan of the ratings.
    """
    month = to_year_month(to_epoch_seconds("ts"), time_zone).alias("yearmonth")
    return ratings.groupBy(month, "mid").agg(
        F.count("*").alias("n_ratings"),
        F.count(finite_or_null("score")).alias("n_scores"),
        F.sum(finite_or_null("score")).alias("score_sum"),
    )


def rollup_monthly_counts(monthly_totals: DataFrame) -> DataFrame:
    """Return (yearmonth, mid, n_ratings) from ``compute_monthly_totals``, dropping null months."""
    return monthly_totals.where("yearmonth is not null").select(
        "yearmonth", "mid", "n_ratings"
    )


def rollup_movie_stats(monthly_totals: DataFrame) -> DataFrame:
    """Roll up ``compute_monthly_totals`` to the same result as ``compute_movie_stats``."""
    return monthly_totals.groupBy("mid").agg(
        F.expr("sum(n_ratings) as n_ratings"),
        F.expr("try_divide(sum(score_sum), sum(n_scores)) as avg_score"),
    )


def with_score_counts(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``counts``, a histogram of each user's ratings over half-star buckets 1 to 10."""
    count_exprs = ", ".join(
        f"count_if(bucket = {bucket})" for bucket in HALF_STAR_BUCKETS
    )
    histograms = (
        ratings.select("uid", half_star_bucket("score").alias("bucket"))
        .groupBy("uid")
        .agg(F.expr(f"array({count_exprs}) as counts"))
    )
    counts_or_zeros = F.expr(
        f"coalesce(counts, array_repeat(0L, {len(HALF_STAR_BUCKETS)}))"
    )
    return lookup_join(users, histograms, "uid", "left").withColumn(
        "counts", counts_or_zeros
    )


def compute_user_activity(ratings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count ratings, movies and profiles per rater, and add their oldest profile's username."""
    activity = ratings.groupBy("uid").agg(
        F.count("*").alias("n_ratings"), F.count_distinct("mid").alias("n_movies")
    )
    usernames = profiles.groupBy("uid").agg(
        F.count("*").alias("n_profiles"),
        F.expr("min(struct(created_ms, username)).username as username"),
    )
    return activity.join(usernames, "uid", "left").fillna({"n_profiles": 0})


def compute_control_totals(
    ratings: DataFrame, key_col: str, distinct_col: str
) -> DataFrame:
    """Compute control totals per ``key_col`` to reconcile a copy of the ratings with its source."""
    return ratings.groupBy(F.col(key_col).alias("key_id")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(distinct_col).alias("n_others"),
        F.coalesce(F.sum(finite_or_null("score")), F.lit(0.0)).alias("score_sum"),
    )
