"""Non-personalised movie charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import parse_long_date
from marquee.operators.ranking import top_n

CHART_LENGTH = 100


def most_rated(counts: DataFrame, n: int = CHART_LENGTH) -> DataFrame:
    """Return the ``n`` movies with the highest ``n_ratings``."""
    return top_n(counts, [F.desc("n_ratings"), "mid"], n)


def get_trending(monthly_counts: DataFrame, n: int = CHART_LENGTH) -> DataFrame:
    """Return the top ``n`` monthly counts, newest month first. Movies can appear once per month."""
    return top_n(monthly_counts, [F.desc("yearmonth"), F.desc("n_ratings"), "mid"], n)


def get_latest_releases(
    movies: DataFrame, n: int = CHART_LENGTH, as_text: bool = False
) -> DataFrame:
    """Return the ``n`` latest movies by ``release_date``, or by raw ``issue`` if ``as_text``."""
    with_dates = movies.withColumn("release_date", parse_long_date("issue"))
    return top_n(
        with_dates,
        [F.desc_nulls_last("issue" if as_text else "release_date"), "mid"],
        n,
    )
