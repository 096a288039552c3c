"""Tests for the attention model: correct gradients, normalized probabilities and use of context."""

import math
import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.llm import jobs, lm_scoring, word_baseline
from marquee.llm.attention import AttentionNetwork, NetworkConfig, iter_window_batches
from marquee.llm.blocks import lengths_to_offsets
from marquee.llm.lm_scoring import TokenizedTexts, score_texts, train_language_model
from marquee.llm.word_baseline import compute_unigram_scores
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    TEXT_SCHEMA,
    make_document,
    read_documents,
    write_documents,
)
from tests.sites import make_df

SMALL_MODEL_SHAPE = NetworkConfig(
    n_symbols=7, n_classes=4, width=8, context=6, stride=4
)


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0


def compute_expected_unigram_scores(
    rows: list[tuple], held_out_predicate
) -> list[tuple]:
    tokenized_docs = [
        [*(text or "").encode().lower().split(), None] for _, text, *_ in rows
    ]
    counts = {}
    for row, tokens in zip(rows, tokenized_docs):
        for token in [] if held_out_predicate(row[0]) else tokens:
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return [
        (
            row[0],
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            math.fsum(
                math.log10((counts.get(token, 0) + 0.1) / smoothed_total)
                for token in tokens
            ),
        )
        for row, tokens in zip(rows, tokenized_docs)
    ]


@pytest.fixture
def network():
    return AttentionNetwork(
        SMALL_MODEL_SHAPE,
        np.random.default_rng(0).normal(
            0, 0.5, len(AttentionNetwork(SMALL_MODEL_SHAPE).weights)
        ),
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    symbols, targets, loss_mask = (rng.integers(0, n, (3, 6)) for n in (7, 4, 2))

    def loss(weights: np.ndarray) -> float:
        return (
            -AttentionNetwork(SMALL_MODEL_SHAPE, weights)
            .log_probabilities(symbols, targets)[loss_mask > 0]
            .mean()
        )

    perturbations = 1e-6 * np.eye(len(network.weights))
    numerical_gradient = [
        (loss(network.weights + dx) - loss(network.weights - dx)) / 2e-6
        for dx in perturbations
    ]
    assert network.gradient(symbols, targets, loss_mask > 0) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_predictions_depend_only_on_earlier_tokens(network):
    symbols = np.array([[1, 2, 3, 4, 5, 6], [1, 2, 3, 0, 5, 6]])
    first, second = network.log_probabilities(symbols, np.zeros_like(symbols))
    assert list(np.isclose(first, second, rtol=1e-12)) == [True] * 3 + [False] * 3
    assert network.log_probabilities(symbols, np.zeros((2, 4), int))[
        1
    ] == pytest.approx(second[2:])


@given(st.lists(st.integers(1, 40), min_size=1), st.integers(1, 8))
def test_sliding_windows_score_each_token_once_with_context(lengths, stride):
    offsets = lengths_to_offsets(lengths)
    scored_positions = []
    for batch in iter_window_batches(offsets, 8, stride, at_once=5):
        text_indices = np.searchsorted(offsets, batch.places, "right")
        assert (text_indices == text_indices[:, :1]).all()
        assert (
            np.isin(batch.places[:, 0], offsets).all()
            or batch.counted.shape[1] == stride
        )
        scored_positions += batch.scored[batch.counted].tolist()
    assert sorted(scored_positions) == list(range(offsets[-1]))


def test_attention_learns_dependencies_beyond_bigrams(spark):
    """Each synthetic text repeats three random tokens, so prediction must look three tokens back."""
    rng = random.Random(5)
    rows = [
        ({"n": n}, bytes([*rng.choices(range(8), k=3) * 60, 8])) for n in range(12_000)
    ]
    texts = TokenizedTexts(
        make_df(spark, rows, "row struct<n: int>, ids binary").repartition(2), 9
    )
    model = train_language_model(texts.where("row.n >= 100"))
    scored = score_texts(texts.where("row.n < 100"), model)
    assert scored.selectExpr("pow(10, -sum(score) / sum(n_subwords))").first()[0] < 2.5

    # For a fixed prefix, the next-token probabilities must sum to one.
    prefix = [8, 3, 1, 4, 3, 1]
    ids = np.array([[*prefix, token] for token in range(9)]).ravel()
    offsets = np.sort(np.concatenate([np.arange(0, 64, 7), np.arange(1, 63, 7)]))
    sequence_log_probs = lm_scoring._log_probabilities(model, ids, offsets)[1::2]
    prefix_log_prob = lm_scoring._log_probabilities(
        model, np.array(prefix), np.array([0, 1, 6])
    )[1]
    assert np.exp(sequence_log_probs - prefix_log_prob).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_job_scores_full_documents(spark, larger_site, tmp_path):
    docs = read_documents(larger_site)
    unused_ids = (doc_id for doc_id in range(5000, 9000) if is_held_out(doc_id))
    # Add synthetic negative examples: held-out texts with their characters reversed.
    reversed_ids = {
        doc[0]: next(unused_ids) for doc in docs[:900] if is_held_out(doc[0])
    }
    docs += [
        make_document(new_id, docs[old_id][1][::-1])
        for old_id, new_id in reversed_ids.items()
    ] + EDGE_CASE_DOCUMENTS
    data_dir = write_documents(tmp_path, docs, extra=["key", "held_out", "score"])
    rows = jobs.language_model_scores(spark, data_dir).collect()
    assert_rows(
        [(row[0], *row[2:6]) for row in rows],
        compute_expected_unigram_scores(docs, is_held_out),
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(-math.inf < row.score < 0 for row in rows)
    scores = {row.doc_id: row.score for row in rows}
    assert (
        np.mean(
            [scores[old_id] > scores[new_id] for old_id, new_id in reversed_ids.items()]
        )
        > 0.97
    )


@pytest.mark.parametrize("first_held_out", [0, 150])
def test_unigram_scores_are_unchanged_when_vocabulary_exceeds_broadcast_limit(
    spark, sample_site, monkeypatch, as_if_large, first_held_out
):
    monkeypatch.setattr(word_baseline, "MAX_BROADCAST_WORDS", 50)
    rows = [row[:2] for row in read_documents(sample_site)]
    docs = make_df(spark, rows, TEXT_SCHEMA).selectExpr("*", "1 as id", "1 as rare")
    scores = compute_unigram_scores(docs, F.col("doc_id") < first_held_out).drop(
        "id", "rare"
    )
    assert_rows(
        scores,
        compute_expected_unigram_scores(rows, lambda doc_id: doc_id >= first_held_out),
    )
