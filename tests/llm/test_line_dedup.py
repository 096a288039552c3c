"""Tests for removing boilerplate lines based on the fraction of a host's pages that contain them."""

from pyspark.sql import functions as F

from marquee.llm import jobs
from marquee.llm.jobs_sql import WITHOUT_BOILERPLATE
from marquee.llm.line_dedup import drop_boilerplate
from tests.compare import assert_rows
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    query_duckdb,
    read_documents,
    write_documents,
)
from tests.sites import make_df

PAGES = [
    (1, "menu\none\n\n menu\r\nhalf", "a"),
    (2, "two\ntwo\ntwo\nmenu\n\nhalf", "a"),
    (3, "menu\n", "a"),
    (4, None, "a"),
    (5, "menu\nalone", "b"),
    (None, "x\nfooter", None),
    (None, "footer\ny", None),
]


def test_drops_only_lines_above_per_host_frequency_threshold(spark, as_if_large):
    pages = make_df(spark, PAGES, "doc_id bigint, text string, source string")
    colliding_columns = dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit(7))
    cleaned = drop_boilerplate(
        pages.withColumns(colliding_columns), max_share=0.5, min_pages=2
    )
    expected_texts = [
        "one\n\nhalf",
        "two\ntwo\ntwo\n\nhalf",
        "",
        None,
        "menu\nalone",
        "x",
        "y",
    ]
    expected = [
        (doc_id, text, source, *[7] * len(COLLIDING_COLUMN_NAMES), n_dropped)
        for (doc_id, _, source), text, n_dropped in zip(
            PAGES, expected_texts, [2, 1, 1, 0, 0, 1, 1]
        )
    ]
    assert_rows(cleaned, expected)


def test_boilerplate_only_pages_can_be_preserved(spark):
    pages = make_df(spark, PAGES, "doc_id bigint, text string, host string")
    cleaned = drop_boilerplate(pages, "host", 0.5, 2, spare_whole_pages=True)
    assert_rows(
        cleaned.where("doc_id in (1, 3)"), [(1, "one\n\nhalf", "a", 2), (*PAGES[2], 0)]
    )


def test_cleaned_texts_match_sql(spark, larger_site, tmp_path):
    data_dir = write_documents(
        tmp_path, read_documents(larger_site) + EDGE_CASE_DOCUMENTS * 3
    )
    expected = query_duckdb(WITHOUT_BOILERPLATE, data_dir)
    assert sum(row[-1] for row in expected) > 50
    assert_rows(jobs.without_boilerplate(spark, data_dir), expected)
