"""Tests for balanced label propagation: even shard sizes, contiguous slots and a small edge cut."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marquee.llm import jobs
from marquee.llm.sharding import assign_shards, build_group_links, write_shards
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, read_documents, write_documents
from tests.sites import make_df

SIZES = "doc_id bigint, size bigint"
LINKS = "a bigint, b bigint"


def check_and_sum_shard_sizes(rows: list, n_shards: int) -> list[int]:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [
        sum(row.size or 0 for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]


def test_shards_are_balanced_and_duplicate_texts_are_colocated(
    spark, larger_site, tmp_path
):
    docs = read_documents(larger_site)
    edge_case_docs = [
        (doc_id and doc_id // 2 + 10**6, *rest) for doc_id, *rest in EDGE_CASE_DOCUMENTS
    ]
    rows = jobs.document_shards(
        spark, write_documents(tmp_path, docs + edge_case_docs)
    ).collect()
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in docs + edge_case_docs
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in encoded_docs
    ]
    assert_rows([row[:4] for row in rows], expected)
    shard_sizes = check_and_sum_shard_sizes(rows, 8)
    assert max(shard_sizes) < 1.02 * min(shard_sizes)
    shard_by_doc_id = {row.doc_id: row.shard for row in rows}
    assert len({(doc[1], shard_by_doc_id[doc[0]]) for doc in docs}) == len(
        {doc[1] for doc in docs}
    )


def test_oversized_group_fills_shard_without_exceeding_capacity(spark, as_if_large):
    docs_df = spark.range(900).selectExpr(
        "id as doc_id", "10 as size", "if(id < 300, 0, id) as text"
    )
    rows = assign_shards(
        docs_df, build_group_links(docs_df, "text"), 6, slack=0.02
    ).collect()
    assert max(check_and_sum_shard_sizes(rows, 6)) == 1530
    assert (
        Counter(row.shard for row in rows if row.text == 0).most_common(1)[0][1] == 153
    )


def test_swaps_colocate_communities_when_all_shards_are_full(spark):
    rng = random.Random(4)
    links = [
        (a, a // 10 * 10 + rng.randrange(10)) for a in range(400) for _ in range(5)
    ]
    docs_df = make_df(spark, [(doc_id, 1) for doc_id in range(400)], SIZES)
    rows = assign_shards(
        docs_df, make_df(spark, links, LINKS), 4, slack=0, max_rounds=3
    ).collect()
    assert check_and_sum_shard_sizes(rows, 4) == [100] * 4
    shard_by_doc_id = {row.doc_id: row.shard for row in rows}
    assert sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in links) < 0.35 * len(
        links
    )


def test_assigns_all_rows_despite_nulls_duplicates_and_invalid_links(spark):
    sizes = [(1, 5), (1, 5), (None, 5), (None, 5), (2, None), (3, 0)]
    colliding_columns = dict.fromkeys(
        ["row", "node", "lot", "n", "before", "shard"], F.lit(9)
    )
    links_df = make_df(
        spark, [(1, 2), (2, 3), (3, 2), (3, 3), (None, 2), (2, 404)], LINKS
    )
    rows = assign_shards(
        make_df(spark, sizes, SIZES).withColumns(colliding_columns), links_df, 2
    ).collect()
    assert_rows([row[:7] for row in rows], [(*row, 9, 9, 9, 9, 9) for row in sizes])
    assert check_and_sum_shard_sizes(rows, 2) == [10, 10]
    assert len({row.shard for row in rows if row.doc_id in (2, 3)}) == 1


def test_shards_are_written_in_slot_order(spark, tmp_path, as_if_large):
    assignments_df = spark.range(200).selectExpr(
        "id % 2 as shard", "99 - id div 2 as slot"
    )
    write_shards(assignments_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(100))
