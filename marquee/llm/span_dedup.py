"""Corpus-wide passage deduplication using sliding windows (spans) of sentences."""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from marquee.llm.blocks import (
    iter_blocks,
    lengths_to_offsets,
    map_wide_rows,
    splitmix64,
)
from marquee.llm.rows import ROW_KEY_TYPE, row_key, unpack_row, join_edits
from marquee.operators.joins import lookup_join
from marquee.runtime import materialize, repartition_if_small

# Matches a sentence and its trailing whitespace, so concatenating the matches restores the text.
_SENTENCE_PATTERN = re.compile(
    r"""(?=.) \s*+
    (?: [^.!?。！？\n]++ | [.!?]++ (?! ["'”’)\]]*+ \s ) )*+
    [.!?。！？]*+ ["'”’)\]]*+ \s*+""",
    re.VERBOSE | re.DOTALL,
)
_WORD_PATTERN = re.compile(r"\s*+\S++\s*+")


class SpanSettings(NamedTuple):
    """Settings that control the length of the span starting at each sentence.

    A span normally covers ``sentences`` sentences. It is extended until it has ``min_words`` words,
    because a few very short sentences can match by chance, and ends early once it has
    ``enough_words``. Long sentences are split into chunks of ``sentence_words`` words, aligned to
    the sentence end, and each chunk counts as a sentence. The defaults therefore detect every
    duplicate 50-word passage that ends at a sentence boundary, regardless of its position.
    """

    sentences: int = 3
    min_words: int = 15
    enough_words: int = 30
    sentence_words: int = 20


def split_sentences(text: str, max_words: int) -> Iterator[str]:
    """Split at newlines, after ``.!?`` followed by whitespace, and after their full-width forms."""
    for sentence in _SENTENCE_PATTERN.findall(text):
        if len(sentence.split(maxsplit=max_words)) <= max_words:
            yield sentence
            continue
        words = _WORD_PATTERN.findall(sentence)
        for end in reversed(range(len(words), 0, -max_words)):
            yield "".join(words[max(end - max_words, 0) : end])


def drop_repeated_spans(
    docs: DataFrame, shape: SpanSettings = SpanSettings()
) -> DataFrame:
    """Remove every sentence covered by a span that already occurs earlier in the corpus.

    Spans are compared by their words, ignoring whitespace differences. Occurrences are ordered by
    ``doc_id`` (nulls first), then by position within the text. Rows with the same ID and text are
    treated as one document and get the same result.

    Returns every row of ``docs`` (``doc_id``, ``text`` and any other columns) with the deduplicated
    ``text`` and a ``removed_sentences`` count. Null texts and texts too short for a span are
    unchanged, and a later duplicate of an entire text becomes empty.

    Spans are shuffled as 96-bit hashes. The first occurrence is found with a ``min`` aggregation,
    so even a very frequent passage contributes only one row per task.
    """
    key = row_key(docs["doc_id"], docs["text"])
    span_hashes = materialize(
        map_wide_rows(
            repartition_if_small(docs.select(key.alias("key"), docs["text"])),
            partial(_hash_spans, shape=shape),
            f"key {ROW_KEY_TYPE}, start int, length int, span bigint, check int",
        )
    )
    duplicate_hashes = (
        span_hashes.groupBy("span").count().where("count > 1").select("span")
    )
    candidates = materialize(
        lookup_join(
            span_hashes, duplicate_hashes.hint("shuffle_hash"), "span", "left_semi"
        )
    )
    position = F.struct("key", "start")
    first_occurrences = candidates.groupBy("span", "check").agg(
        F.min(position).alias("first")
    )
    indices_expr = (
        "transform(spans, span -> sequence(span.start, span.start + span.length - 1))"
    )
    removals = materialize(
        lookup_join(candidates, first_occurrences, ["span", "check"])
        .where(position != F.col("first"))
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"))
        .selectExpr("key", f"array_distinct(flatten({indices_expr})) as cut")
    )
    return unpack_row(
        join_edits(docs, key, removals),
        {
            "text": _remove_sentences(F.col("row.text"), F.col("cut"), shape),
            "removed_sentences": F.coalesce(F.array_size("cut"), F.lit(0)),
        },
    )


def _hash_spans(
    batches: Iterable[pa.RecordBatch], shape: SpanSettings
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        digests, word_counts, sentence_counts = [], [], []
        for text in block["text"].to_pylist():
            sentences = list(
                map(str.split, split_sentences(text or "", shape.sentence_words))
            )
            digests += [
                xxh3_128_digest(" ".join(words).encode()) for words in sentences
            ]
            word_counts += map(len, sentences)
            sentence_counts.append(len(sentences))
        doc_offsets = lengths_to_offsets(sentence_counts)
        doc_indices = np.repeat(np.arange(len(block)), sentence_counts)
        ends = _span_ends(lengths_to_offsets(word_counts), shape)
        starts = np.flatnonzero(ends <= doc_offsets[doc_indices + 1])
        lengths = ends[starts] - starts
        sentence_hashes = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
        span_hashes = _combine_sentence_hashes(sentence_hashes, starts, lengths)
        yield pa.record_batch(
            {
                "key": block["key"].take(doc_indices[starts]),
                "start": (starts - doc_offsets[doc_indices[starts]]).astype(np.int32),
                "length": lengths.astype(np.int32),
                "span": span_hashes[:, 0].astype(np.int64),
                "check": span_hashes[:, 1].astype(np.int32),
            }
        )


def _span_ends(word_offsets: np.ndarray, shape: SpanSettings) -> np.ndarray:
    """Return the exclusive end index of each sentence's span, ignoring document boundaries."""

    def find_ends(n_words: int) -> np.ndarray:
        return np.searchsorted(word_offsets, word_offsets[:-1] + max(n_words, 1))

    default_ends = np.arange(len(word_offsets) - 1) + shape.sentences
    return np.maximum(
        np.minimum(default_ends, find_ends(shape.enough_words)),
        find_ends(shape.min_words),
    )


def _combine_sentence_hashes(
    sentence_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    span_hashes = np.zeros((len(starts), 2), np.uint64)
    for offset in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > offset)
        span_hashes[active] = splitmix64(
            span_hashes[active] + sentence_hashes[starts[active] + offset]
        )
    return span_hashes


def _remove_sentences(
    text: Column, drop_indices: Column, shape: SpanSettings
) -> Column:
    """Remove the sentences at ``drop_indices``. Unchanged texts are not sent to the Python worker."""

    def filter_sentences(doc_text: str, indices: set[int]) -> str:
        sentences = enumerate(split_sentences(doc_text, shape.sentence_words))
        return "".join(sentence for i, sentence in sentences if i not in indices)

    @F.arrow_udf("string")
    def remove_sentences(texts: pa.Array, index_lists: pa.Array) -> pa.Array:
        edited_texts = (
            (
                filter_sentences(doc_text.as_py(), set(indices.as_py()))
                if doc_text.is_valid
                else None
            )
            for doc_text, indices in zip(texts, index_lists)
        )
        return pa.array(edited_texts, pa.string())

    # Mark as nondeterministic so Spark does not inline the UDF into a later filter and run it twice.
    remove_udf = remove_sentences.asNondeterministic()
    return F.coalesce(
        remove_udf(F.when(drop_indices.isNotNull(), text), drop_indices), text
    )
