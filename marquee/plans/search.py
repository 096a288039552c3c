"""Jobs that build the catalogue search index and serve search requests."""

import math

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.catalogue import with_details
from marquee.operators.joins import lookup_join
from marquee.operators.ranking import cluster_by_keys
from marquee.operators.requests import filter_by_route
from marquee.operators.search import search_fuzzy, search_like, search_words
from marquee.operators.tags import with_tags
from marquee.operators.text_index import TERM, document_postings, with_statistics
from marquee.plans import served
from marquee.plans.tag_field import restart_tag_field
from marquee.sources.journals import Journal
from marquee.sources.warehouse import Inputs, Warehouse

SEARCH_FIELDS = ("name", "descri")
# Sorting postings needs about ten times their stored size on disk, so larger catalogues are indexed
# one segment at a time. The segment count is capped because each lookup reads every segment.
MOVIES_PER_SEGMENT = 1 << 16
_MAX_SEGMENTS = 4


def ensure_index(warehouse: Warehouse) -> None:
    """Build and publish the index of the input movies and tags if it does not already exist."""
    if warehouse.find("field_statistics") is None:
        movies = warehouse.read("movies")
        tags = warehouse.starting_rows("movie_tags")
        postings = warehouse.table("postings")
        if not postings.exists():
            postings.overwrite_in_parts(_build_segments(movies, tags))
        index = with_statistics(postings.read())
        warehouse.overwrite("term_statistics", index.terms)
        warehouse.overwrite("field_statistics", index.fields)


def _build_segments(movies: DataFrame, tags: DataFrame) -> list[DataFrame]:
    """Hash-partition the movies by ID and return the sorted postings of each segment."""
    n_segments = min(
        max(math.ceil(movies.count() / MOVIES_PER_SEGMENT), 1), _MAX_SEGMENTS
    )
    return [
        cluster_by_keys(
            document_postings(movies.where(predicate), tags.where(predicate)),
            *TERM,
            "mid",
        )
        for predicate in (
            f"pmod(xxhash64(mid), {n_segments}) = {i}" for i in range(n_segments)
        )
    ]


def search_documents(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish one search document per movie, containing its metadata and distinct tags."""
    warehouse = Warehouse(spark, inputs, output)
    documents = with_tags(warehouse.read("movies"), warehouse.read("movie_tags"))
    Journal(warehouse, "tag_journal").forget()
    return warehouse.overwrite("search_documents", documents)


def search_index_job(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Rebuild the search documents and index, and return the postings with scoring statistics."""
    warehouse = Warehouse(spark, inputs, output)
    movies = warehouse.read("movies")
    tags = warehouse.read("movie_tags")
    Journal(warehouse, "tag_journal").forget()
    warehouse.overwrite_all(
        {
            "search_documents": with_tags(movies, tags),
            "postings": cluster_by_keys(document_postings(movies, tags), *TERM, "mid"),
        }
    )
    index = with_statistics(warehouse.read("postings"))
    warehouse.overwrite_all(
        {"term_statistics": index.terms, "field_statistics": index.fields}
    )
    restart_tag_field(warehouse, index.postings)
    with_term_stats = lookup_join(
        index.postings, warehouse.read("term_statistics"), TERM
    )
    return lookup_join(with_term_stats, warehouse.read("field_statistics"), "field")


def full_text_search(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the top 100 movies for each 'search' request, matching on name or description."""
    warehouse = Warehouse(spark, inputs)
    index = served.get_text_index(warehouse, SEARCH_FIELDS)
    hits = search_words(
        filter_by_route(warehouse.read("service_requests"), "search"), index
    )
    return with_details(
        hits, warehouse.read("movies"), served.get_mean_scores(warehouse)
    )


def fuzzy_genre_search(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the top 100 movies for each 'genres' request, using fuzzy matching to allow typos."""
    warehouse = Warehouse(spark, inputs)
    index = served.get_text_index(warehouse, ["genres"])
    return search_fuzzy(
        filter_by_route(warehouse.read("service_requests"), "genres"), index
    )


def more_like_this(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the 100 most similar movies by text, cast and tags for each 'same' request's movie."""
    warehouse = Warehouse(spark, inputs)
    seeds = filter_by_route(warehouse.read("service_requests"), "same").selectExpr(
        "mid as seed_mid"
    )
    return search_like(seeds, served.get_text_index(warehouse))
