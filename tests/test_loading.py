"""Tests for text file ingestion and exports. The malformed lines are synthetic."""

import pytest
from marquee.plans.storage import (
    neighbour_lists_round_trip,
    profile_documents_round_trip,
)
from marquee.sources.warehouse import Warehouse
from tests.compare import assert_rows
from tests.sites import EDGE_CASE_SITE


def test_profile_export_is_idempotent(spark, odd_site, output):
    for _ in range(2):
        profile_documents_round_trip(spark, odd_site, output)
    assert_rows(
        spark.sql("select * from profile_documents"), EDGE_CASE_SITE["user_profiles"]
    )


def test_nested_neighbour_lists_flatten_to_original_edges(spark, odd_site, output):
    neighbour_lists_round_trip(spark, odd_site, output)
    edges_df = (
        Warehouse(spark, output)
        .read("neighbour_edges")
        .orderBy("mid", "rank")
        .drop("rank")
    )
    expected = sorted(
        EDGE_CASE_SITE["movie_neighbours"],
        key=lambda edge: (edge[0], -edge[2], edge[1]),
    )
    assert edges_df.collect() == expected
