"""Batch subword tokenization that encodes each distinct word only once."""

import os
import struct
from codecs import charmap_decode
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marquee.llm.blocks import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    cache_per_worker,
)
from marquee.sources.files import Location

ID_DTYPE = np.dtype("<u4")
# Per-worker memory budget for the cache of token IDs by word.
_CACHE_BYTES = 16 << 20


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# Second UTF-8 bytes of U+00C0 to U+00FF, excluding the multiplication and division signs.
_ENDS_LATIN_LETTER = _byte_mask(set(range(0x80, 0xC0)) - {0x97, 0xB7})
_IS_VISIBLE = _byte_mask(range(0x21, 0x7F))
# No character from U+00C0 to U+07FF is whitespace.
_IS_VISIBLE_LEAD_BYTE = _byte_mask(range(0xC3, 0xE0))
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


class TokenIds(NamedTuple):
    """Flattened token IDs for a batch of texts. Text ``i`` is ``ids[bounds[i] : bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    def ended_by(self, end_id: int) -> "TokenIds":
        """Return a copy with ``end_id`` appended to each text."""
        ids = np.insert(self.ids, self.bounds[1:], end_id)
        return TokenIds(ids, self.bounds + np.arange(len(self.bounds)))


Encoder = Callable[[pa.Array], TokenIds]


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def is_one_word(text: str) -> bool:
    """Return whether ``text`` is a run of letters, which the byte-level split pattern keeps intact."""
    return text.removeprefix(" ").isalpha()


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a vocabulary file from a local path or a URI on any Spark-supported file system."""
    return (
        Location(spark, path).read_text()
        if "://" in path
        else Path(path).read_text("utf-8")
    )


class WordCache:
    """An ``Encoder`` that splits texts into words and calls ``encode_words`` only for cache misses.

    Texts are split after a run of letters, before whitespace that follows a visible character, and
    after a single newline. The byte-level split pattern always ends a match at these boundaries and
    never looks past them, so the token IDs are the same as when encoding the full text.
    ``encode_words`` maps UTF-8 words to their packed token IDs.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], list[bytes]]):
        self._encode_words = encode_words
        self._known = self._encoded(pa.array([], pa.binary()))

    def __call__(self, texts: pa.Array) -> TokenIds:
        data, text_offsets = flatten_bytes(texts)
        word_boundaries = _find_word_boundaries(data, text_offsets)
        words = to_binary_array(data, word_boundaries).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        token_offsets = (
            word_offsets[np.searchsorted(word_boundaries, text_offsets)]
            // ID_DTYPE.itemsize
        )
        return TokenIds(ids.view(ID_DTYPE), token_offsets)

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token IDs, moving it to the front of the cache and evicting LRU entries."""
        indices = pc.index_in(self._known["word"], distinct_words)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        recent = [
            self._known.filter(indices.is_valid()),
            self._encoded(distinct_words.take(miss_indices)),
        ]
        entries = pa.concat_batches([*recent, self._known.filter(indices.is_null())])
        self._known = entries.slice(
            0, len(entries) * _CACHE_BYTES // max(entries.nbytes, 1)
        )
        return entries["ids"].take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _encoded(self, words: pa.Array) -> pa.RecordBatch:
        ids = self._encode_words(words.to_numpy(zero_copy_only=False).tolist())
        return pa.record_batch({"word": words, "ids": pa.array(ids, pa.large_binary())})


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_letter = (data | 0x20) - ord("a") < 26
    candidates = np.flatnonzero((data[2:-1] < 0x80) & ~is_letter[2:-1]) + 2
    prev_byte = data[candidates - 1]
    curr_byte = data[candidates]
    next_byte = data[candidates + 1]
    after_latin = (data[candidates - 2] == 0xC3) & _ENDS_LATIN_LETTER[prev_byte]
    after_visible = _IS_VISIBLE[prev_byte] | _IS_VISIBLE_LEAD_BYTE[data[candidates - 2]]
    is_space, is_newline = (after_visible & (curr_byte == ord(char)) for char in " \n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (
        is_letter[candidates - 1] | after_latin | is_space | is_newline
    )
    is_boundary[
        candidates[is_newline & (_IS_VISIBLE | _IS_VISIBLE_LEAD_BYTE)[next_byte]] + 1
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def load_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Return a callable that tasks use to get the cached encoder for a ``tokenizers`` JSON file.

    The encoder adds no special tokens and treats special-token strings in the input as ordinary
    text. Nulls are encoded as empty strings.
    """
    return cache_per_worker(spark, build_encoder, read_vocabulary(spark, path))


def vocabulary_size(spark: SparkSession, path: str) -> int:
    """Return the largest token ID in a ``tokenizers`` JSON file plus one."""
    return (
        max(Tokenizer.from_str(read_vocabulary(spark, path)).get_vocab().values()) + 1
    )


def build_encoder(definition: str) -> Encoder:
    """Build an encoder from tokenizer JSON, using a ``WordCache`` for plain byte-level tokenizers."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    uses_split_pattern = (
        isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        uses_split_pattern
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
    ):
        return WordCache(partial(_encode_words, tokenizer))
    return partial(_encode_whole_texts, tokenizer)


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    tokenize = tokenizer.model.tokenize
    ids = []
    offsets = [0]
    for word in words:
        text = word.decode()
        # Applying the merges directly is several times faster than the full tokenizer pipeline.
        if is_one_word(text):
            ids += [
                token.id
                for token in tokenize(charmap_decode(word, None, _BYTE_TO_UNICODE)[0])
            ]
        else:
            ids += tokenizer.encode(text, add_special_tokens=False).ids
        offsets.append(len(ids))
    return (
        to_binary_array(np.array(ids, ID_DTYPE), np.array(offsets))
        .to_numpy(False)
        .tolist()
    )


def _encode_whole_texts(tokenizer: Tokenizer, texts: pa.Array) -> TokenIds:
    id_lists = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts.tolist()
    ]
    return TokenIds(
        np.fromiter(chain(*id_lists), ID_DTYPE),
        lengths_to_offsets([len(ids) for ids in id_lists]),
    )
