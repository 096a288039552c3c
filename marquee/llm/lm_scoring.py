"""Text scoring with a causal self-attention language model trained on the corpus.

A softmax over the full subword vocabulary would dominate the cost, so token probabilities are
factorised. The network predicts the token's frequency class from the preceding context window.
Within that class, bigram counts give the token's probability given the previous one. Rare tokens
share a single symbol and are distinguished by their unigram counts. Every factor sums to one.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.attention import (
    Adam,
    AttentionNetwork,
    NetworkConfig,
    iter_window_batches,
)
from marquee.llm.blocks import (
    to_binary_array,
    iter_blocks,
    flatten_bytes,
    cache_per_worker,
)
from marquee.llm.rows import unpack_row, schema_with_row
from marquee.llm.subwords import load_encoder, vocabulary_size
from marquee.runtime import materialize, repartition_if_small

# Learning rate per training round. Each round uses twice as many documents as the previous one, so
# replicas are averaged early, before they train independently for long.
LEARNING_RATES = (0.03, 0.015, 0.008, 0.004)
# Number of context windows per training step and per scoring batch.
_TRAIN_BATCH_SIZE = 256
_SCORE_BATCH_SIZE = 4096


class TokenizedTexts(NamedTuple):
    """A materialised table of ``row`` (passthrough columns) and ``ids`` (EOS-terminated tokens)."""

    table: DataFrame
    n_ids: int

    def where(self, condition: str) -> "TokenizedTexts":
        return self._replace(table=self.table.where(condition))


class LanguageModel(NamedTuple):
    """A trained model whose size depends only on its ``shape`` and the vocabulary.

    ``symbols`` and ``log_within_symbol`` are indexed by token id, ``classes`` by symbol, and
    ``log_within_class`` by (previous symbol, current symbol).
    """

    shape: NetworkConfig
    weights: np.ndarray
    symbols: np.ndarray
    classes: np.ndarray
    log_within_class: np.ndarray
    log_within_symbol: np.ndarray


def tokenize(
    docs: DataFrame, tokenizer: str, prepare=lambda texts: texts
) -> TokenizedTexts:
    """Tokenize each row's full ``text`` once, for both training and scoring.

    Null text is treated as empty. ``prepare`` can normalise each Arrow array of texts before
    encoding. All other columns are passed through.
    """
    spark = docs.sparkSession
    encoder = load_encoder(spark, tokenizer)
    end_id = vocabulary_size(spark, tokenizer)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            ids, offsets = encoder()(prepare(block["text"])).ended_by(end_id)
            packed = to_binary_array(ids.astype(np.min_scalar_type(end_id)), offsets)
            yield pa.record_batch({"row": block["row"], "ids": packed})

    rows = docs.select(F.struct("*").dropFields("text").alias("row"), docs["text"])
    schema = schema_with_row(rows, "ids binary")
    return TokenizedTexts(
        materialize(repartition_if_small(rows).mapInArrow(encode, schema)), end_id + 1
    )


def train_language_model(
    texts: TokenizedTexts,
    shape: NetworkConfig = NetworkConfig(),
    n_epochs: int = 1,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on every token of ``texts``. Empty input yields a uniform model.

    In each round, every task trains a replica of the network on its partition, and the replicas are
    averaged, weighted by token count. The weights therefore depend on how the input is partitioned.
    """
    id_counts = (
        _sum_across_tasks(
            texts.table, partial(_count_ids, n_ids=texts.n_ids), texts.n_ids
        )
        + 0.1
    )
    ranks = np.argsort(np.argsort(-id_counts, kind="stable"))
    symbols = np.minimum(ranks, shape.n_symbols - 1).astype(np.int32)
    priors = np.bincount(symbols, id_counts) / id_counts.sum()
    classes = _assign_frequency_classes(priors, shape.n_classes)
    shape = shape._replace(n_symbols=len(priors), n_classes=int(classes[-1]) + 1)

    bigrams = _sum_across_tasks(
        texts.table, partial(_count_bigrams, symbols=symbols), len(priors) ** 2
    )
    bigrams = bigrams.reshape(len(priors), -1) + shape.n_classes * priors
    bigrams /= (bigrams @ np.eye(shape.n_classes)[classes])[:, classes]

    weights = AttentionNetwork.untrained(
        shape, np.bincount(classes, priors), seed
    ).weights
    bucket = (
        F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(2 ** len(LEARNING_RATES) - 1)) + 1
    )
    for round_idx, rate in list(enumerate(LEARNING_RATES)) * n_epochs:
        round_df = texts.table.where(
            bucket.between(2**round_idx, 2 ** (round_idx + 1) - 1)
        )
        train = partial(
            _train_replica, AttentionNetwork(shape, weights), symbols, classes, rate
        )
        totals = _sum_across_tasks(round_df, train, len(weights) + 1)
        weights = weights + (totals[:-1] / max(totals[-1], 1)).astype(np.float32)
    within_symbol = id_counts / id_counts.sum() / priors[symbols]
    log_tables = (np.log(table, dtype=np.float32) for table in (bigrams, within_symbol))
    return LanguageModel(shape, weights, symbols, classes, *log_tables)


def score_texts(texts: TokenizedTexts, model: LanguageModel) -> DataFrame:
    """Return each row's passthrough columns, ``n_subwords`` and log10 probability ``score``.

    The EOS token counts as a subword, so empty texts also get a score. Overlapping windows score
    each token exactly once, regardless of text length.
    """
    get_model = cache_per_worker(texts.table.sparkSession, LanguageModel, *model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "ids"):
            ids, offsets = _unpack_ids(block, len(get_model().symbols))
            scores = _log_probabilities(get_model(), ids, offsets) / math.log(10)
            yield pa.record_batch(
                {"row": block["row"], "n_subwords": np.diff(offsets), "score": scores}
            )

    schema = schema_with_row(texts.table, "n_subwords bigint, score double")
    scored = texts.table.mapInArrow(score, schema)
    return unpack_row(scored, {name: F.col(name) for name in ("n_subwords", "score")})


def _log_probabilities(
    model: LanguageModel, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    network = AttentionNetwork(model.shape, model.weights)
    shape = model.shape
    previous, current = _symbol_bigrams(model.symbols, ids)
    targets = model.classes[current]
    log_probs = model.log_within_class.take(previous * shape.n_symbols + current)
    log_probs += model.log_within_symbol[ids]
    for batch in iter_window_batches(
        offsets, shape.context, shape.stride, _SCORE_BATCH_SIZE
    ):
        class_log_probs = network.log_probabilities(
            previous[batch.places], targets[batch.scored]
        )
        log_probs[batch.scored[batch.counted]] += class_log_probs[batch.counted]
    return np.add.reduceat(log_probs, offsets[:-1], dtype=np.float64)


def _unpack_ids(block: pa.RecordBatch, n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    id_type = np.min_scalar_type(n_ids - 1)
    data, byte_offsets = flatten_bytes(block["ids"])
    return data.view(id_type), byte_offsets // id_type.itemsize


def _symbol_bigrams(
    symbols: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's previous and current symbol. A text's first token follows an EOS."""
    current = symbols[ids]
    return np.roll(current, 1), current


def _assign_frequency_classes(priors: np.ndarray, n_classes: int) -> np.ndarray:
    """Bin symbols, most frequent first, into at most ``n_classes`` of similar probability mass."""
    return np.unique(
        (np.cumsum(priors) - priors) // (1 / n_classes), return_inverse=True
    )[1]


def _sum_across_tasks(
    df: DataFrame, task_fn: Callable[[Iterable[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Run ``task_fn`` per partition and sum the resulting length-``size`` arrays element-wise."""

    def compute_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = task_fn(iter_blocks(batches, "ids"))
        nonzero = np.flatnonzero(values)
        yield pa.record_batch(
            {"cell": nonzero, "value": values[nonzero].astype(np.float64)}
        )

    partials = df.select("ids").mapInArrow(
        compute_partials, "cell bigint, value double"
    )
    totals = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(totals["cell"], totals["value"], size).astype(np.float64)


def _count_ids(id_blocks: Iterable[pa.RecordBatch], n_ids: int) -> np.ndarray:
    counts = np.zeros(n_ids, np.int64)
    for block in id_blocks:
        counts += np.bincount(_unpack_ids(block, n_ids)[0], minlength=n_ids)
    return counts


def _count_bigrams(
    id_blocks: Iterable[pa.RecordBatch], symbols: np.ndarray
) -> np.ndarray:
    n_symbols = symbols.max() + 1
    counts = np.zeros(n_symbols**2, np.int64)
    for block in id_blocks:
        previous, current = _symbol_bigrams(
            symbols, _unpack_ids(block, len(symbols))[0]
        )
        np.add.at(counts, previous * n_symbols + current, 1)
    return counts


def _train_replica(
    start: AttentionNetwork,
    symbols: np.ndarray,
    classes: np.ndarray,
    rate: float,
    id_blocks: Iterable[pa.RecordBatch],
) -> np.ndarray:
    """Train a copy of ``start``; return the weight delta times the token count, then that count."""
    network = AttentionNetwork(start.shape, start.weights.copy())
    context = start.shape.context
    optimiser = Adam(network.weights, rate)
    n_tokens = 0
    for block in id_blocks:
        ids, offsets = _unpack_ids(block, len(symbols))
        previous, current = _symbol_bigrams(symbols, ids)
        targets = classes[current]
        for positions, mask in iter_window_batches(
            offsets, context, context, _TRAIN_BATCH_SIZE
        ):
            optimiser.step(
                network.gradient(previous[positions], targets[positions], mask)
            )
        n_tokens += len(ids)
    return np.append(
        (network.weights - start.weights).astype(np.float64) * n_tokens, n_tokens
    )
