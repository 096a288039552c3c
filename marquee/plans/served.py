"""Serving-layer reads for pages and searches.

Each function reads a table published by a batch or streaming job. If the table does not exist, it
falls back to computing the required rows from the base tables, so page jobs can run standalone.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.als import Factors
from marquee.operators.blending import stored_neighbours
from marquee.operators.factor_lists import best_movies
from marquee.operators.genres import genre_charts
from marquee.operators.joins import build_key_filter, union_all, semi_join
from marquee.operators.priority import SimilarityGraph, lists_after_events
from marquee.operators.ranking import explode_recommendations
from marquee.operators.statistics import (
    compute_mean_scores,
    rollup_monthly_counts,
    compute_monthly_totals,
    compute_movie_stats,
)
from marquee.operators.text_index import (
    DOCUMENT_FIELDS,
    TextIndex,
    build_index,
    catalogue_postings,
    document_postings,
)
from marquee.plans.tag_field import updated_tag_field
from marquee.runtime import materialize
from marquee.sources.layouts import RATING_COPIES
from marquee.sources.warehouse import Warehouse


def lookup_ratings(warehouse: Warehouse, keys: DataFrame) -> DataFrame:
    """Return the ratings matching ``keys``, preferring the copy sorted by the first key column."""
    sorted_copy = warehouse.find(RATING_COPIES[keys.columns[0]])
    return build_key_filter(keys)(
        warehouse.read("ratings") if sorted_copy is None else sorted_copy
    )


def get_mean_scores(warehouse: Warehouse, movies: DataFrame | None = None) -> DataFrame:
    """Return (mid, avg_score) for scored movies. Movies not in ``movies``, if given, may be omitted."""
    if (published := warehouse.find("mean_scores")) is not None:
        return published
    if movies is not None and warehouse.find(RATING_COPIES["mid"]) is not None:
        return compute_mean_scores(lookup_ratings(warehouse, movies.select("mid")))
    return compute_mean_scores(warehouse.read("ratings"))


def get_movie_stats(warehouse: Warehouse) -> DataFrame:
    """Return all-time (mid, n_ratings, avg_score) for every rated movie."""
    if (published := warehouse.find("rating_counts")) is None:
        return compute_movie_stats(warehouse.read("ratings"))
    return published.join(
        get_mean_scores(warehouse).select("mid", "avg_score"), "mid", "left"
    )


def get_monthly_counts(warehouse: Warehouse) -> DataFrame:
    """Return monthly rating counts as (yearmonth, mid, n_ratings)."""
    if (published := warehouse.find("monthly_counts")) is not None:
        return published
    return rollup_monthly_counts(compute_monthly_totals(warehouse.read("ratings")))


def model(warehouse: Warehouse) -> Factors:
    """Return the latest trained factors, falling back to the input vectors."""
    return _load_trained_factors(warehouse) or Factors(
        *map(warehouse.read, ("user_vectors", "movie_vectors"))
    )


def get_vectors(warehouse: Warehouse, side: str) -> DataFrame:
    """Return the 'user' or 'movie' factors of ``model``, for jobs that need only one side."""
    return warehouse.read(
        f"{side}_factors" if _load_trained_factors(warehouse) else f"{side}_vectors"
    )


def _load_trained_factors(warehouse: Warehouse) -> Factors | None:
    user_factors, movie_factors = map(warehouse.find, ("user_factors", "movie_factors"))
    return (
        None
        if user_factors is None or movie_factors is None
        else Factors(user_factors, movie_factors)
    )


def get_similarity_graph(warehouse: Warehouse) -> DataFrame:
    """Return the published (mid, other_mid, sim) edges, falling back to the input graph."""
    if (published := warehouse.find("similar_movies")) is not None:
        return explode_recommendations(published, "mid", "other_mid", "sim").drop(
            "rank"
        )
    return warehouse.read("movie_neighbours")


def get_neighbours(warehouse: Warehouse, seeds: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest neighbours of each seed movie as (seed_mid, mid, score, rank)."""
    if (published := warehouse.find("similar_movies")) is not None:
        neighbour_lists = semi_join(
            published.withColumnRenamed("mid", "seed_mid"), seeds, "seed_mid"
        )
        return materialize(
            explode_recommendations(neighbour_lists, "seed_mid").where(f"rank <= {k}")
        )
    return stored_neighbours(seeds, warehouse.read("movie_neighbours"), k)


def get_genre_charts(warehouse: Warehouse, mean_scores: DataFrame) -> DataFrame:
    """Return the genre charts as (genre, mid, avg_score, rank)."""
    if (published := warehouse.find("genre_charts")) is not None:
        return explode_recommendations(published, "genre", score="avg_score")
    movies = warehouse.read("movies").select("mid", "genres")
    return materialize(
        genre_charts(movies, mean_scores, warehouse.read("genre_labels"))
    )


def get_model_recommendations(
    warehouse: Warehouse, users: DataFrame, k: int
) -> DataFrame:
    """Return the model's top ``k`` movies for each of ``users`` as (uid, mid, score, rank)."""
    if (published := warehouse.find("user_lists")) is not None:
        return explode_recommendations(semi_join(published, users, "uid"), "uid").where(
            f"rank <= {k}"
        )
    factors = model(warehouse)
    user_factors = materialize(semi_join(factors.users, users, "uid"))
    return best_movies(
        Factors(user_factors, factors.movies), warehouse.read("movies"), k
    )


def get_live_recommendations(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Return the live recommendations for ``users`` as (uid, mid, score, rank)."""
    if (published := warehouse.find("live_lists")) is not None:
        return explode_recommendations(semi_join(published, users, "uid"), "uid")
    events = semi_join(warehouse.read("rating_events"), users, "uid")
    return lists_after_events(
        events,
        warehouse.read("ratings"),
        SimilarityGraph(get_similarity_graph(warehouse)),
    )


def get_text_index(
    warehouse: Warehouse, fields: Sequence[str] = DOCUMENT_FIELDS
) -> TextIndex:
    """Return the inverted index for the given search document fields."""
    if "tags" in fields and (tag_index := updated_tag_field(warehouse)):
        other_fields = [field for field in fields if field != "tags"]
        indexes = (
            [get_text_index(warehouse, other_fields), tag_index]
            if other_fields
            else [tag_index]
        )
        return TextIndex(*map(union_all, zip(*indexes)))
    field_filter = F.col("field").isin(*fields)
    if warehouse.find("field_statistics") is not None:
        tables = ("postings", "term_statistics", "field_statistics")
        return TextIndex(
            *(warehouse.read(table).where(field_filter) for table in tables)
        )
    movies = warehouse.read("movies")
    if "tags" not in fields:
        return build_index(catalogue_postings(movies, fields))
    return build_index(
        document_postings(movies, warehouse.read("movie_tags")).where(field_filter)
    )
