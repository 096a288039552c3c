"""Tests that serving from published job outputs gives the same results as querying the base tables."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from marquee.plans import collaborative, search, served
from marquee.sources.warehouse import Warehouse
from marquee.streaming.ratings import monthly_counts_stream
from marquee.streaming.requests import tag_index_stream

REPLACED_TABLES = (
    "ratings",
    "movie_tags",
    "genre_labels",
    "user_vectors",
    "movie_vectors",
)


def test_warm_start_reduces_rmse_of_served_model(spark, sample_site, output):
    def compute_rmse() -> float:
        return collaborative.model_rmse(spark, [output, sample_site]).first().rmse

    baseline_rmse = compute_rmse()
    collaborative.als_warm_start(spark, sample_site, output)
    assert compute_rmse() < 0.9 * baseline_rmse


def test_postings_files_are_range_partitioned_and_sorted(
    spark, sample_site, output, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    search.search_index_job(spark, sample_site, output)
    files = sorted(Warehouse(spark, output).read("postings").inputFiles())
    tables = [
        pq.read_table(urlparse(file).path, columns=["field", "term"]) for file in files
    ]
    keys = [
        (row["field"], row["term"]) for table in tables for row in table.to_pylist()
    ]
    assert len(files) > 1 and keys == sorted(keys)
