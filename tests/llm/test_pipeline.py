"""End-to-end tests for the five-stage pipeline, and for all corpus jobs on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marquee.llm import jobs
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    make_document,
    generate_text,
    write_documents,
)
from tests.llm.test_packing import assert_well_packed
from tests.sites import make_arrow_table

FOOTER = generate_text(6, "footer")
PASSAGE = generate_text(64, "passage")
CLEAN_DOCS = [
    make_document(n, generate_text(90, n, lang), lang)
    for n, lang in enumerate(["en", "de", "fr"] * 10)
]
DOCS_WITH_FOOTER = [
    make_document(100 + n, f"{generate_text(90, 100 + n)}\n{FOOTER}") for n in range(8)
]
DUPLICATE_DOCS = [
    make_document(200 + n, generate_text(90, "copied")) for n in range(20)
]
NEAR_DUPLICATE_DOC = make_document(300, CLEAN_DOCS[0][1] + " Theran.")
DOCS_WITH_SHARED_PASSAGE = [
    make_document(400 + n, f"{generate_text(200, 400 + n)} {PASSAGE}") for n in range(2)
]
UNKNOWN_LANGUAGE_DOC = make_document(500, "12 34 56")


def test_pipeline_applies_all_stages_and_resumes_after_failure(spark, tmp_path, output):
    dirty_docs = [
        *DOCS_WITH_FOOTER,
        *DUPLICATE_DOCS,
        NEAR_DUPLICATE_DOC,
        *DOCS_WITH_SHARED_PASSAGE,
        UNKNOWN_LANGUAGE_DOC,
    ]
    input_dir = write_documents(
        tmp_path,
        CLEAN_DOCS + dirty_docs + EDGE_CASE_DOCUMENTS,
        extra=COLLIDING_COLUMN_NAMES,
    )

    def failing_stage(spark, docs, sf_dir):
        return docs.selectExpr("string(raise_error('stopped for the test'))")

    stages = corpus_pipeline.STAGES
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline, "STAGES", [stages[0], (stages[1][0], failing_stage)]
        )
        with pytest.raises(Exception, match="stopped for the test"):
            corpus_pipeline.run(spark, input_dir, output)
        patch.setattr(
            corpus_pipeline, "STAGES", [(stages[0][0], failing_stage), *stages[1:]]
        )
        pieces = corpus_pipeline.run(spark, input_dir, output).collect()

    deduplicated_df = spark.read.parquet(f"{output}/substring_dedup-0")
    assert (
        deduplicated_df.dtypes
        == jobs.read_table(spark, input_dir, "documents")
        .drop(*COLLIDING_COLUMN_NAMES)
        .dtypes
    )
    expected = [
        *CLEAN_DOCS,
        *(make_document(100 + n, generate_text(90, 100 + n)) for n in range(8)),
        DUPLICATE_DOCS[0],
        DOCS_WITH_SHARED_PASSAGE[0],
        make_document(401, f"{generate_text(200, 401)} "),
    ]
    assert (
        sorted(map(tuple, deduplicated_df.where("doc_id between 0 and 899").collect()))
        == expected
    )
    doc_ids = [row.doc_id for row in deduplicated_df.select("doc_id").collect()]
    assert list(map(doc_ids.count, (950, 951, None))) == [1, 2, 2]
    assert sum(row.piece == 0 for row in pieces) == deduplicated_df.count()
    assert_well_packed(pieces, 1024)


def test_jobs_return_empty_results_for_empty_tables(spark, tmp_path):
    input_dir = write_documents(tmp_path, [])
    other_schemas = {
        "embeddings": "vec_id bigint, embedding array<float>, label int",
        "pages": "page_id bigint, url string, html string",
    }
    for table_name, schema in other_schemas.items():
        pq.write_table(make_arrow_table([], schema), tmp_path / f"{table_name}.parquet")
    all_jobs = [corpus_pipeline.run, *jobs.JOBS]
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(pool.map(lambda job: job(spark, input_dir).collect(), all_jobs))
            == [[]] * 11
        )
