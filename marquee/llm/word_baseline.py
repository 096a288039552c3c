"""Text scoring with a smoothed word unigram model, used as a baseline for trained models."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import (
    iter_blocks,
    cache_per_worker,
    coalesce_batches,
    split_words,
)
from marquee.llm.rows import unpack_row, schema_with_row
from marquee.operators.joins import lookup_join
from marquee.runtime import materialize, repartition_if_small

# Broadcast counts for up to this many frequent, short words. The rest are looked up with a join.
MAX_BROADCAST_WORDS = 500_000
_MAX_BROADCAST_WORD_BYTES = 32
_WORD_COUNT_BATCH_SIZE = 1 << 20


def compute_unigram_scores(
    docs: DataFrame, is_training: Column, smoothing: float = 0.1
) -> DataFrame:
    """Return ``docs`` without ``text``, adding ``n_tokens, n_known, train_tokens, base_score``.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended;
    a null text has only that token. Token counts come from the rows where ``is_training`` is true.
    ``base_score`` is the sum of the tokens' log10 probabilities, with ``smoothing`` added to each
    count and one extra vocabulary entry shared by all unknown tokens.
    """
    counts = materialize(
        repartition_if_small(docs.where(is_training).select("text"))
        .mapInArrow(_count_words, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    n_end_tokens = docs.where(is_training).count()
    n_words, n_distinct = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    train_tokens = n_words + n_end_tokens
    vocab_size = n_distinct + (n_end_tokens > 0)

    frequent_words = _get_most_frequent_words(counts).toArrow()
    get_frequent_counts = cache_per_worker(
        docs.sparkSession, _counts_to_dict, frequent_words
    )
    rows = docs.select(F.struct("*").dropFields("text").alias("row"), docs["text"])
    frequent_scores = materialize(
        repartition_if_small(rows)
        .mapInArrow(
            partial(
                _score_frequent_words, known=get_frequent_counts, smoothing=smoothing
            ),
            schema_with_row(rows, "n_words bigint, logs double, rare array<string>"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )
    rare_scores = (
        lookup_join(
            frequent_scores.select("id", F.explode("rare").alias("word")),
            counts,
            "word",
            "left",
        )
        .groupBy("id")
        .agg(
            F.expr("count_if(n is null) as n_unknown"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + smoothing)).alias("rare_logs"),
        )
    )
    n_tokens = F.col("n_words") + 1
    log_count_sum = (
        F.col("logs")
        + F.coalesce("rare_logs", F.lit(0))
        + math.log10(n_end_tokens + smoothing)
    )
    return unpack_row(
        frequent_scores.join(rare_scores, "id", "left"),
        {
            "n_tokens": n_tokens,
            "n_known": F.col("n_words")
            - F.coalesce("n_unknown", F.lit(0))
            + int(n_end_tokens > 0),
            "train_tokens": F.lit(train_tokens).cast("bigint"),
            "base_score": log_count_sum
            - n_tokens * math.log10(train_tokens + smoothing * (vocab_size + 1)),
        },
    )


def _get_most_frequent_words(counts: DataFrame) -> DataFrame:
    """Return the short words in the top frequency buckets that fit within ``MAX_BROADCAST_WORDS``."""
    short_words = counts.where(F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES)
    bucket_col = F.floor(4 * F.log2("n"))
    total_words = 0
    for bucket, n_words in sorted(
        short_words.groupBy(bucket_col).count().collect(), reverse=True
    ):
        total_words += n_words
        if total_words > MAX_BROADCAST_WORDS:
            return short_words.where(bucket_col > bucket)
    return short_words


def _counts_to_dict(counts: pa.Table) -> dict[str, int]:
    return dict(zip(counts["word"].to_numpy(), counts["n"].to_numpy().tolist()))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_block_words(block: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(block["text"], ascii_only=True)
        return pa.record_batch({"word": words.distinct, "n": np.bincount(words.codes)})

    for counts in coalesce_batches(
        map(count_block_words, iter_blocks(batches)), _WORD_COUNT_BATCH_SIZE
    ):
        words = pc.dictionary_encode(counts["word"])
        totals = np.bincount(words.indices, counts["n"]).astype(np.int64)
        yield pa.record_batch({"word": words.dictionary, "n": totals})


def _score_frequent_words(
    batches: Iterable[pa.RecordBatch],
    known: Callable[[], dict[str, int]],
    smoothing: float,
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        words = split_words(block["text"], ascii_only=True)
        counts = np.fromiter(
            map(known().get, words.distinct.to_numpy(False), repeat(0)), np.int64
        )
        log_counts = np.where(counts > 0, np.log10(counts + smoothing), 0)
        rare_indices = np.flatnonzero((counts == 0)[words.codes])
        yield pa.record_batch(
            {
                "row": block["row"],
                "n_words": np.diff(words.bounds),
                "logs": np.bincount(
                    words.owners, log_counts[words.codes], len(block)
                ).astype(float),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_indices, words.bounds),
                    words.distinct.take(words.codes[rare_indices]),
                ),
            }
        )
