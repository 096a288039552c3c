"""Tests for language identification: held-out accuracy and the contribution of each signal."""

import pytest
from pyspark.sql import functions as F

from marquee.llm import jobs
from marquee.llm.language_id import (
    extract_document_evidence,
    drop_unidentified,
    identify_languages,
    extract_page_evidence,
)
from marquee.llm.text_likelihood import fit_text_model
from tests.compare import assert_rows
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    make_document,
    generate_text,
)
from tests.sites import make_df

LANGUAGE_SIGNALS_SCHEMA = "doc_id bigint, text string, address string, declared string"
# Equally frequent in every language, so the text alone cannot determine the prediction.
NEUTRAL_TEXT = "kkvv"


@pytest.fixture(scope="module")
def model(spark):
    texts = {
        lang: generate_text(4000, 0, lang).encode()[:20_000]
        for lang in ("de", "en", "fr")
    }
    rows = [
        make_document(1, text.decode(errors="ignore") + f" {NEUTRAL_TEXT}" * 30, lang)
        for lang, text in texts.items()
    ]
    invalid_rows = [make_document(2, None), make_document(3, "x", None)]
    return fit_text_model(make_df(spark, rows + invalid_rows, DOCUMENT_SCHEMA))


def predict_languages(spark, model, rows: list[tuple]) -> list[str]:
    signals = make_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        LANGUAGE_SIGNALS_SCHEMA,
    )
    return [
        row.language for row in sorted(identify_languages(signals, model).collect())
    ]


def test_held_out_documents_are_identified_and_accepted(spark, larger_site):
    docs = jobs.read_table(spark, larger_site, "documents")
    trained_model = fit_text_model(docs.where("doc_id % 2 = 0"), max_examples=40)
    held_out = extract_document_evidence(docs.where("doc_id % 2 = 1"), "lang")
    predictions = identify_languages(held_out, trained_model, ["lang"])
    assert (
        predictions.selectExpr("avg(int(accepted and lang = language))").first()[0]
        > 0.98
    )


def test_declared_language_and_tld_only_decide_ambiguous_text(spark, model):
    rows = [
        (NEUTRAL_TEXT, "one.example", "fr"),
        (NEUTRAL_TEXT, "HTTPS://user@www.made-up.DE:8080/a.fr?b", None),
        (NEUTRAL_TEXT, "http://made-up.at", "en"),
        (generate_text(60, 1, "en"), "http://made-up.fr/", "fr"),
    ]
    assert predict_languages(spark, model, rows) == ["fr", "de", "en", "en"]


def test_ambiguous_text_falls_back_to_host_then_domain_then_corpus_prior(spark, model):
    hosts = [
        ("de", "a.one.test", 60),
        ("fr", "b.one.test", 20),
        ("en", "other.example", 400),
    ]
    unambiguous_rows = [
        (generate_text(30, n, lang), host, None)
        for lang, host, n_docs in hosts
        for n in range(n_docs)
    ]
    ambiguous_rows = [
        (NEUTRAL_TEXT, address, None)
        for address in ("b.one.test", "new.one.test", None)
    ]
    assert predict_languages(spark, model, ambiguous_rows + unambiguous_rows)[:3] == [
        "fr",
        "de",
        "en",
    ]


def test_drops_texts_without_letters_or_in_unknown_language(spark, model, as_if_large):
    unknown_language_doc = make_document(
        1, "Этот выдуманный текст написан на другом языке и другими буквами."
    )
    colliding_columns = dict.fromkeys(
        [*COLLIDING_COLUMN_NAMES, "address", "language"], F.lit(7)
    )
    junk_docs = [
        make_document(2, text) for text in (None, "", " \n", "12345 !!! 🙂", "x" * 5000)
    ]
    valid_docs = EDGE_CASE_DOCUMENTS[len(EDGE_CASE_TEXTS) :]
    docs = make_df(
        spark, [unknown_language_doc, *junk_docs, *valid_docs], DOCUMENT_SCHEMA
    ).withColumns(colliding_columns)
    result = drop_unidentified(docs, model)
    assert result.columns == docs.columns
    assert_rows(result.drop(*colliding_columns), valid_docs)


def test_extracts_visible_text_and_declared_language_from_html(spark):
    html_samples = [
        "<HTML class=x LANG='de-AT'><script>a='</p>'</script><!-- b --><p>eins&amp;zwei</p>",
        '<meta http-equiv="Content-Language" content="fr"><style>p{}',
        '<html lang="">1 < 2',
        None,
    ]
    rows = [(1, None, html) for html in html_samples]
    evidence = extract_page_evidence(
        make_df(spark, rows, "page_id int, url string, html string")
    )
    actual = [
        (row.text and row.text.split(), row.declared) for row in evidence.collect()
    ]
    assert actual == [
        (["eins", "zwei"], "de"),
        ([], "fr"),
        (["1", "<", "2"], None),
        (None, None),
    ]


def test_job_classifies_every_document_and_page(spark, sample_site):
    predictions = jobs.languages(spark, sample_site)
    pages = extract_page_evidence(jobs.read_table(spark, sample_site, "pages"))
    metrics = predictions.join(pages, "page_id", "left").selectExpr(
        "count(doc_id)", "count(page_id)", "avg(int(language = declared)) > 0.9"
    )
    assert_rows(metrics, [(200, pages.count(), True)])
