"""Tests for sentence span deduplication, checked against a sequential reference implementation."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.llm.span_dedup import SpanSettings, drop_repeated_spans, split_sentences
from tests.compare import assert_rows
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    TEXT_SCHEMA,
    generate_text,
    read_documents,
    generate_words,
)
from tests.sites import make_df


def deduplicate_spans_sequentially(rows: list[tuple]) -> list[tuple]:
    seen_spans, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        sentences, duplicate_indices = list(split_sentences(text or "", 20)), set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(
                    tuple(sentence.split()) for sentence in sentences[start:end]
                )
                if sum(map(len, span)) >= (15 if len(span) >= 3 else 30):
                    duplicate_indices.update(
                        range(start, end) if span in seen_spans else ()
                    )
                    seen_spans.add(span)
                    break
        remaining_text = "".join(
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and remaining_text,
            len(duplicate_indices),
        )
    return [results[row] for row in rows]


@given(st.text(" \n\t.!?\"')。ab \x1c", max_size=60) | st.text())
def test_sentence_splitting_is_lossless(text):
    sentences = list(split_sentences(text, 3))
    assert "".join(sentences) == text
    assert all(sentence and len(sentence.split()) <= 3 for sentence in sentences)


def test_detects_sentence_boundaries():
    sentences = [
        "Pi is 3.14. ",
        '"Really?!" ',
        "a line\n\n",
        "好。",
        "one ",
        "two three four",
    ]
    assert list(split_sentences("".join(sentences), 3)) == sentences


def test_span_dedup_matches_sequential_reference(spark, larger_site):
    rows = [row[:2] for row in read_documents(larger_site) + EDGE_CASE_DOCUMENTS]
    expected = deduplicate_spans_sequentially(rows)
    assert 50 < sum(row[2] > 0 for row in expected) < 500
    assert_rows(drop_repeated_spans(make_df(spark, rows, TEXT_SCHEMA)), expected)


def test_keeps_only_first_occurrence_of_span(spark, as_if_large):
    texts = ["A. B. C. D. A. B. C.", "X. A.  B.\nC. Y.", "A. B. Z. C.", "B. C. D."]
    rows = list(enumerate(texts, 1))[::-1]
    docs_df = make_df(spark, rows, TEXT_SCHEMA).withColumns(
        dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit(7))
    )
    result_df = drop_repeated_spans(docs_df, SpanSettings(min_words=1))
    assert result_df.columns == [*docs_df.columns, "removed_sentences"]
    expected = [
        (1, "A. B. C. D. ", 3),
        (2, "X. Y.", 3),
        (3, "A. B. Z. C.", 0),
        (4, "", 3),
    ]
    assert_rows(result_df.drop(*COLLIDING_COLUMN_NAMES), expected)


def test_detects_fifty_word_duplicate_regardless_of_punctuation_and_offset(spark):
    rows = [
        (
            n * 100 + offset,
            " ".join(
                [
                    *generate_words(offset, (n, offset)),
                    generate_text(50, n, "de", sentence=n),
                ]
            ),
        )
        for n in (1, 7, 19, 33, 49, 50)
        for offset in (0, 1, 9, 19, 20, 45)
    ]
    unchanged_df = drop_repeated_spans(make_df(spark, rows, TEXT_SCHEMA)).where(
        "removed_sentences = 0"
    )
    assert_rows(unchanged_df.drop("removed_sentences"), rows[::6])
