"""Per-language text likelihoods from a naive Bayes model over the byte n-grams of words."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import iter_blocks, flatten_bytes, map_wide_rows, split_words
from marquee.runtime import materialize, get_task_count

UNDETERMINED = "und"
# Each language adds 1 MB to the broadcast model.
MAX_LANGUAGES = 256
_HASH_BITS = 18
_N_FEATURES = 1 << _HASH_BITS
_NGRAM_ORDERS = (2, 3, 4)


class TextModel(NamedTuple):
    """Log-likelihood ratios against random text for each language and hashed n-gram.

    The last language, ``UNDETERMINED``, represents random text. It scores highest when no known
    language fits.
    """

    languages: list[str]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Score full texts, returning a text-by-language matrix and a mask of texts with letters."""
        words = split_words(texts)
        features, word_indices = _hash_ngrams(words.distinct)
        text_indices = words.owners
        n_words = len(words.distinct)

        def sum_per_text(feature_values: np.ndarray | None) -> np.ndarray:
            word_sums = np.bincount(word_indices, feature_values, n_words)
            return np.bincount(text_indices, word_sums[words.codes], len(texts))

        scores = [sum_per_text(ratios[features]) for ratios in self.log_ratios]
        # Each byte appears in several n-grams, so normalize to avoid overcounting its evidence.
        return (
            np.column_stack([*scores, np.zeros(len(texts))]) / sum(_NGRAM_ORDERS),
            sum_per_text(None) > 0,
        )


def fit_text_model(
    docs: DataFrame, label_col: str = "lang", max_examples: int = 5000
) -> TextModel:
    """Fit the model on a hash-based sample of about ``max_examples`` full texts per language.

    Rows without a label or text are ignored. With no training examples, every text is classified
    as undetermined.
    """
    labelled = docs.select(docs[label_col].alias("language"), docs["text"]).where(
        F.col("language") != UNDETERMINED
    )
    language_counts = materialize(labelled.groupBy("language").count())
    if language_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    examples = (
        labelled.join(F.broadcast(language_counts), "language")
        .where(f"pmod(xxhash64(text), count) < {max_examples}")
        .dropDuplicates(["language", "text"])
        .repartition(get_task_count(docs.sparkSession))
    )
    ngram_counts = (
        map_wide_rows(
            examples, _count_ngrams, "language string, feature bigint, n double"
        )
        .groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(ngram_counts["language"].unique().to_pylist())
    log_ratios = np.zeros((len(languages), _N_FEATURES), np.float32)
    for ratios, language in zip(log_ratios, languages):
        observed = ngram_counts.filter(pc.field("language") == language)
        counts = np.bincount(observed["feature"], observed["n"], _N_FEATURES)
        # Witten-Bell smoothing: the total pseudocount is the number of distinct observed n-grams.
        ratios[:] = np.log(
            (counts * _N_FEATURES + len(observed)) / (counts.sum() + len(observed))
        )
    return TextModel([*languages, UNDETERMINED], log_ratios)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        for language in block["language"].unique():
            words = split_words(
                block["text"].filter(pc.equal(block["language"], language))
            )
            features, word_indices = _hash_ngrams(words.distinct)
            counts = np.bincount(
                features, np.bincount(words.codes)[word_indices]
            ).astype(np.float64)
            observed = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(observed)),
                    "feature": observed,
                    "n": counts[observed],
                }
            )


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed byte n-grams of the letters in ``words`` and each n-gram's word index."""
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(padded, r"[^\pL\pM]+", " ")
    )
    byte_to_word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
    features = []
    word_indices = []
    packed = data.astype(np.uint32)
    for order in _NGRAM_ORDERS:
        packed = (packed[:-1] << 8) | data[order - 1 :]
        within_word = byte_to_word[: len(packed)] == byte_to_word[order - 1 :]
        features.append(
            (packed[within_word] * np.uint32(0x9E3779B1)) >> (32 - _HASH_BITS)
        )
        word_indices.append(byte_to_word[order - 1 :][within_word])
    return np.concatenate(features, dtype=np.intp), np.concatenate(
        word_indices, dtype=np.intp
    )
