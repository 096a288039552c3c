"""Transformations for user tags and the ``tags`` field of search documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import millis_to_seconds
from marquee.functions.text import LIST_SEPARATOR
from marquee.operators.joins import lookup_join
from marquee.operators.requests import REQUEST_ORDER


def deduplicate_tags(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Return distinct (mid, tag) pairs for catalogue movies. Case and whitespace are significant."""
    distinct_tags = tags.where("tag is not null").select("mid", "tag").distinct()
    return lookup_join(distinct_tags, movies.select("mid"), "mid", "left_semi")


def with_tags(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Build search documents by adding each movie's sorted, distinct tags as a delimited string.

    Untagged movies get null. Tags are deduplicated before aggregation, so each movie's group is
    no larger than its output string.
    """
    tag_string = F.array_join(F.sort_array(F.collect_list("tag")), LIST_SEPARATOR)
    tags_by_movie = (
        deduplicate_tags(tags, movies).groupBy("mid").agg(tag_string.alias("tags"))
    )
    return movies.join(tags_by_movie, "mid", "left")


def requests_to_tags(submissions: DataFrame) -> DataFrame:
    """Convert accepted 'newtag' requests to the tag table schema, leaving the text unchanged."""
    return submissions.select(
        "uid", "mid", F.col("text").alias("tag"), millis_to_seconds("ts_ms").alias("ts")
    )


def append_document_tags(documents: DataFrame, submissions: DataFrame) -> DataFrame:
    """Append tags in request order, keeping duplicates, and return only the updated documents."""
    ordered_tags = F.sort_array(F.collect_list(F.struct(*REQUEST_ORDER, "text")))[
        "text"
    ]
    new_tags = submissions.groupBy("mid").agg(ordered_tags.alias("added"))
    return (
        documents.join(new_tags, "mid")
        .withColumn("tags", F.concat_ws(LIST_SEPARATOR, "tags", "added"))
        .drop("added")
    )
