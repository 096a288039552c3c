"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.blocks import to_binary_array, iter_blocks
from marquee.llm.byte_bpe import ByteBpe, read_ranks
from marquee.llm.embedding_dedup import find_embedding_duplicates
from marquee.llm.exact_dedup import DigestIndex
from marquee.llm.jaccard_join import find_near_duplicates
from marquee.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from marquee.llm.line_dedup import drop_boilerplate
from marquee.llm.lm_scoring import score_texts, tokenize, train_language_model
from marquee.llm.packing import chunk_documents, pack_sequences
from marquee.llm.rows import row_key
from marquee.llm.sharding import assign_shards, build_group_links
from marquee.llm.span_dedup import drop_repeated_spans
from marquee.llm.subwords import ID_DTYPE, resolve_tokenizer_path
from marquee.llm.text_likelihood import fit_text_model
from marquee.llm.word_baseline import compute_unigram_scores
from marquee.operators.joins import lookup_join, union_all
from marquee.runtime import materialize, repartition_if_small

SUBWORD_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2
N_SHARDS = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the embeddings within each label at a cosine similarity of 0.93 or more."""
    return find_embedding_duplicates(
        read_table(spark, folder, "embeddings"), 0.93, scope="label"
    )


def language_model_scores(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score all documents with an attention model and a unigram baseline trained on a 90% split."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False)
    )
    docs = read_table(spark, folder, "documents").select(
        row_key(F.col("doc_id"), F.col("text")).alias("key"),
        is_held_out.alias("held_out"),
        "text",
    )
    baseline = materialize(compute_unigram_scores(docs, ~F.col("held_out")))
    tokenized = tokenize(
        docs, resolve_tokenizer_path(SUBWORD_TOKENIZER, tokenizer_dir), pc.ascii_lower
    )
    model = train_language_model(tokenized.where("not row.held_out"))
    scores = score_texts(tokenized, model).drop("held_out").dropDuplicates(["key"])
    return lookup_join(baseline, scores, "key").select("key.doc_id", "*").drop("key")


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Return all documents with each source's boilerplate lines removed."""
    return drop_boilerplate(read_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    index = DigestIndex.build(read_table(spark, folder, "documents"))
    return index.duplicates().withColumnRenamed("digest", "text_sha256")


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    bpe = ByteBpe(
        spark,
        read_ranks(spark, resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)),
    )

    def encode_and_decode(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            token_ids = bpe.encode_block(block["text"])
            packed_ids = to_binary_array(
                token_ids.values.to_numpy().astype(ID_DTYPE),
                token_ids.offsets.to_numpy(),
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": token_ids.value_lengths().cast(pa.int64()),
                    "ids_sha256": _sha256(packed_ids),
                    "decoded_sha256": _sha256(bpe.decode_block(token_ids)),
                }
            )

    docs = read_table(spark, folder, "documents").selectExpr(
        "bigint(doc_id) as doc_id", "text"
    )
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return repartition_if_small(docs).mapInArrow(encode_and_decode, schema)


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in a packed sequence of 1,024 tokens."""
    return build_packing_plan(read_table(spark, folder, "documents"), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed position of every chunk of ``docs``, with a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(SUBWORD_TOKENIZER, tokenizer_dir)
    chunks = chunk_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH)
    return pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document and web page, training on labelled documents."""
    docs, pages = (read_table(spark, folder, name) for name in ("documents", "pages"))
    evidence = union_all(
        [extract_document_evidence(docs, "doc_id"), extract_page_evidence(pages)]
    )
    return identify_languages(evidence, fit_text_model(docs), ["doc_id", "page_id"])


def without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all documents, removing spans that already occur earlier in the corpus."""
    return drop_repeated_spans(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    text = F.coalesce("text", F.lit(""))
    docs = materialize(
        read_table(spark, folder, "documents").select(
            "doc_id",
            (F.octet_length(text).cast("bigint") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        )
    )
    byte_weighted_docs = docs.drop("digest").withColumn("law", F.lit("bytes"))
    sharded = assign_shards(
        byte_weighted_docs, build_group_links(docs, "digest"), N_SHARDS
    )
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def _sha256(values: pa.Array) -> list[str]:
    return [hashlib.sha256(value.as_buffer()).hexdigest() for value in values]


JOBS = (
    languages,
    without_boilerplate,
    exact_duplicates,
    near_duplicate_classes,
    without_repeated_spans,
    similar_embeddings,
    language_model_scores,
    token_round_trip,
    packed_sequences,
    document_shards,
)
