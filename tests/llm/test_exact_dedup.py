"""Tests for the cuckoo filter and the exact-deduplication index built on it."""

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import exact_dedup, jobs
from marquee.llm.cuckoo import CuckooFilter
from marquee.llm.exact_dedup import DigestIndex
from marquee.llm.jobs_sql import EXACT_DUPLICATES
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    TEXT_SCHEMA,
    query_duckdb,
    read_documents,
    write_documents,
)
from tests.sites import make_df


def test_filter_has_no_false_negatives_even_after_deletes():
    keys = np.arange(-20_000, 20_000)
    cuckoo = CuckooFilter.from_bytes(CuckooFilter.holding(keys).to_bytes())
    assert cuckoo.contains(keys).all()
    assert cuckoo.contains(keys + 10**6).mean() < 0.001
    cuckoo.delete(keys[::2])
    assert cuckoo.contains(keys[1::2]).all()
    cuckoo.delete(keys[1::2])
    assert not any(cuckoo.to_bytes())


def test_filter_reaches_high_load_factor_and_reports_overflow():
    assert CuckooFilter(256).insert(np.arange(920))
    assert not CuckooFilter(256).insert(np.arange(1025))


def test_duplicate_groups_match_sql(spark, sample_site, tmp_path):
    data_dir = write_documents(
        tmp_path, read_documents(sample_site) + EDGE_CASE_DOCUMENTS
    )
    assert_rows(
        jobs.exact_duplicates(spark, data_dir), query_duckdb(EXACT_DUPLICATES, data_dir)
    )


def test_digest_collisions_are_resolved_by_content(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(
        exact_dedup, "text_digest", lambda text: F.length(text).cast("string")
    )
    rows = [(1, "ab"), (2, "AB"), (3, "ab"), (4, "ab ")]
    docs = make_df(spark, rows, TEXT_SCHEMA).selectExpr("*", "0 as key", "0 as digest")
    expected = [(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True), (4, 4, 1, True)]
    assert_rows(DigestIndex.build(docs).duplicates().drop("digest"), expected)


def test_filter_resize_retains_all_keys_with_false_positives_and_hot_key(spark):
    docs = spark.range(90_000).selectExpr(
        "id as doc_id", "string(if(id % 3 = 0, 0, id)) as text"
    )
    initial_index = DigestIndex.build(docs.where("doc_id < 10"), n_buckets=1)
    index = initial_index.insert(docs.where("doc_id >= 10"))
    bucket = index.buckets.first()
    assert (
        len(bucket["keys"])
        == np.count_nonzero(np.frombuffer(bucket["filter"], "u2"))
        == 60_001
    )
    assert 1 < len(bucket["hits"]) < 60
    group_sizes = index.duplicates().where("kept").groupBy("group_size").count()
    assert_rows(group_sizes, [(1, 60_000), (30_000, 1)])


def test_text_stays_indexed_until_last_document_is_deleted(spark, tmp_path):
    docs = make_df(spark, [(1, "a"), (2, "a"), (3, "b"), (4, None)], TEXT_SCHEMA)
    DigestIndex.build(docs, n_buckets=2).save(str(tmp_path / "index"))
    index = DigestIndex.load(spark, str(tmp_path / "index"))
    index = index.delete(make_df(spark, [(2,), (3,), (99,), (None,)], "doc_id bigint"))
    fingerprints = [
        np.frombuffer(row["filter"], "u2") for row in index.buckets.collect()
    ]
    assert np.count_nonzero(np.concatenate(fingerprints)) == 2
    new_docs = make_df(spark, [(10, "a"), (11, "b"), (12, ""), (13, "c")], TEXT_SCHEMA)
    assert_rows(index.lookup(new_docs), [(10, 1, 1), (12, 4, 1)])
    after_insert = index.insert(new_docs).duplicates().select("doc_id", "keep_id")
    assert_rows(
        after_insert, [(1, 10), (10, 10), (11, 11), (4, 12), (12, 12), (13, 13)]
    )
