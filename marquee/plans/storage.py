"""Jobs that write alternative table layouts and run data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import union_all
from marquee.operators.ranking import nest_edges, explode_recommendations
from marquee.operators.statistics import compute_control_totals
from marquee.operators.validation import check_ratings, check_tags
from marquee.plans import served
from marquee.schemas import TABLES
from marquee.sources.documents import read_documents, write_documents
from marquee.sources.layouts import RATING_COPIES, range_partition_by_key
from marquee.sources.warehouse import Inputs, Warehouse

PROFILE_DOCUMENTS = "profile_documents"


def ratings_clustered_write(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write ratings clustered by user and by movie, and return each copy's control totals per key.

    Sorted files enable data skipping in place of database indexes: a lookup reads only the files
    containing its key. Jobs that modify ratings keep both copies in sync.
    """
    warehouse = Warehouse(spark, inputs, output)
    ratings = warehouse.read("ratings")
    warehouse.overwrite_all(
        {
            table: range_partition_by_key(ratings, table)
            for table in RATING_COPIES.values()
        }
    )
    return union_all(
        compute_control_totals(warehouse.read(table), *TABLES[table].key).select(
            F.lit(key).alias("layout"), "*"
        )
        for key, table in RATING_COPIES.items()
    )


def profile_documents_round_trip(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Export profiles as JSON, read them back and register the ``profile_documents`` temp view."""
    warehouse = Warehouse(spark, inputs, output)
    path = f"{warehouse.output.path}/{PROFILE_DOCUMENTS}"
    write_documents(warehouse.read("user_profiles"), path)
    profiles = read_documents(spark, path, "user_profiles")
    profiles.createOrReplaceTempView(PROFILE_DOCUMENTS)
    return profiles


def neighbour_lists_round_trip(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write the similarity graph as sorted adjacency lists, then explode them into ranked edges."""
    warehouse = Warehouse(spark, inputs, output)
    neighbour_lists = warehouse.overwrite(
        "neighbour_lists", nest_edges(served.get_similarity_graph(warehouse))
    )
    warehouse.table("neighbour_edges").overwrite(
        explode_recommendations(neighbour_lists, "mid", "other_mid", "sim")
    )
    return neighbour_lists.selectExpr("mid", "size(recs) as n_recs", "recs")


def ratings_validation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count orphaned rows, bad timestamps, invalid values and duplicates in ratings and tags."""
    warehouse = Warehouse(spark, inputs)
    movies = warehouse.read("movies")
    profiles = warehouse.read("user_profiles")
    return union_all(
        check(warehouse.read(table), movies, profiles).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, check in (("ratings", check_ratings), ("movie_tags", check_tags))
    )
