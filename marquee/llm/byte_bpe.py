"""Byte-level BPE encoding and decoding as column functions. Neither needs a shuffle."""

import base64
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from marquee.llm.blocks import (
    iter_blocks,
    lengths_to_offsets,
    flatten_bytes,
    cache_per_worker,
)
from marquee.llm.subwords import (
    ID_DTYPE,
    Encoder,
    TokenIds,
    WordCache,
    is_one_word,
    read_vocabulary,
)
from marquee.llm.transducers import MergeTransducer, StreamDecoder

# Pre-tokenization pattern of the public byte-level vocabularies. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_DECODE_CHUNK_SIZE = 4096


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a vocabulary from a rank file with one Base64-encoded token and its rank per line."""
    entries = (
        line.split()
        for line in read_vocabulary(spark, path).splitlines()
        if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class ByteBpe:
    """Byte-level BPE tokenizer whose merge ranks are broadcast once and compiled in each worker."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        self._encoder = cache_per_worker(
            spark, build_rank_encoder, dict(ranks), pattern
        )
        self._decoder = cache_per_worker(spark, StreamDecoder, dict(ranks))

    def encode(self, text: Column | str) -> Column:
        """Encode text as ``array<int>`` token ids, without special tokens. Null yields ``[]``."""

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for block in iter_blocks(
                pa.record_batch({"text": texts}) for texts in batches
            ):
                yield self.encode_block(block["text"])

        return bpe_encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. A null array yields ''; null and unknown ids become U+FFFD."""

        @F.arrow_udf("string")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return self.decode_block(id_lists)

        return bpe_decode(ids)

    def encode_block(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array like ``encode``, from code already running in a Python worker."""
        ids, offsets = self._encoder()(texts)
        return pa.ListArray.from_arrays(offsets, ids.view(np.int32))

    def decode_block(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode an Arrow array like ``decode``, from code already running in a Python worker."""
        return pa.array(_decode_lists(self._decoder(), id_lists), pa.string())


def build_rank_encoder(
    ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Encoder:
    """Build an encoder that applies the merge transducer for ``ranks`` to each pattern match."""
    transducer = MergeTransducer(ranks)
    # This regex engine matches the same Unicode letters as tiktoken; the regex package has newer ones.
    pre_tokenize = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
    is_default_pattern = pattern == SPLIT_PATTERN

    def encode_text(data: bytes) -> bytes:
        text = data.decode()
        if is_default_pattern and is_one_word(text):
            return transducer.encode(data)
        return b"".join(
            [transducer.encode(match.encode()) for match, _ in pre_tokenize(text)]
        )

    def encode_batch(texts: list[bytes]) -> list[bytes]:
        return list(map(encode_text, texts))

    def encode_uncached(texts: pa.Array) -> TokenIds:
        encoded = encode_batch(texts.cast(pa.binary()).fill_null(b"").to_pylist())
        id_bytes, byte_offsets = flatten_bytes(pa.array(encoded, pa.large_binary()))
        return TokenIds(id_bytes.view(ID_DTYPE), byte_offsets // ID_DTYPE.itemsize)

    return WordCache(encode_batch) if is_default_pattern else encode_uncached


def _decode_lists(decoder: StreamDecoder, id_lists: pa.Array) -> Iterator[str]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    for start, end in pairwise(
        lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ):
        chunks = (
            ids[i : min(i + _DECODE_CHUNK_SIZE, end)]
            for i in range(start, end, _DECODE_CHUNK_SIZE)
        )
        yield "".join(map(decoder.feed, chunks)) + decoder.finish()
