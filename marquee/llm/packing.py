"""Pack documents into few training sequences with bulk-synchronous best-fit bin packing.

Each round range-partitions and sorts the pending chunks and the gaps (free space in sequences) by
size, then sweeps over them in descending order. Each chunk is assigned to the smallest gap that
fits it and has not been taken by a larger chunk. Ties between equal-sized chunks are broken by
rank. The remaining free space carries over to the next round.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.blocks import (
    to_binary_array,
    iter_blocks,
    lengths_to_offsets,
    map_wide_rows,
    positions_in_segments,
)
from marquee.llm.rows import unpack_row
from marquee.llm.subwords import load_encoder
from marquee.operators.joins import union_all
from marquee.runtime import materialize, repartition_if_small

# Histogram of chunk or gap sizes (size -> count), the only statistics needed to plan a round.
SizeCounts = dict[int, int]


def chunk_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into chunks of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian 32-bit
    integers. Only documents longer than ``capacity`` are split, and only their first chunk can be
    shorter than that. A null or empty text yields just ``end_id``. Every row of ``docs`` is treated
    as a separate document, even if its id is null or duplicated.
    """
    encoder = load_encoder(docs.sparkSession, tokenizer)

    def split_into_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            ids, doc_offsets = encoder()(block["text"]).ended_by(end_id)
            n_full, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
            doc_idx = np.repeat(np.arange(len(block)), n_full + 1)
            chunk_idx = positions_in_segments(n_full + 1)
            offsets = lengths_to_offsets(
                np.where(chunk_idx == 0, remainder[doc_idx] + 1, capacity)
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": offsets[:-1] - doc_offsets[doc_idx],
                    "length": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets),
                }
            )

    texts = repartition_if_small(docs.selectExpr("bigint(doc_id) as doc_id", "text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_wide_rows(texts, split_into_chunks, schema)


def pack_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of ``chunks`` a ``sequence_id`` and an ``offset`` based on its ``length``.

    Chunks are laid out contiguously from offset 0. A length that is null or outside the range 1 to
    ``capacity`` raises an error.
    """
    indexed = materialize(
        chunks.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")
        )
    )
    size = F.when(
        F.col("row.length").between(1, capacity), F.col("row.length").cast("bigint")
    )
    validated_size = size.otherwise(
        F.raise_error(f"Pieces must have 1 to {capacity} tokens.")
    )
    assigned = _best_fit(indexed.select("id", validated_size.alias("size")), capacity)
    sequence_window = Window.partitionBy("sequence").orderBy(F.desc("size"), "id")
    positions = assigned.select(
        "id",
        F.first("id").over(sequence_window).alias("sequence_id"),
        (F.sum("size").over(sequence_window) - F.col("size")).alias("offset"),
    )
    result_columns = {name: F.col(name) for name in ("sequence_id", "offset")}
    return unpack_row(indexed.join(positions, "id"), result_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its chunk start ``offsets``."""
    sorted_chunks = F.expr("sort_array(collect_list(struct(offset, ids))) as pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "reduce(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) as ids",
            "pieces.offset as offsets",
        )
    )


def _best_fit(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign chunks to sequences and return ``id, size, sequence``.

    A sequence with a chunk larger than half the capacity takes that chunk's id. All other sequences
    get decreasing negative ids.
    """
    spark = chunks.sparkSession
    is_large = f"2 * size > {capacity}"
    assigned = [chunks.where(is_large).selectExpr("id", "size", "id as sequence")]
    entries = chunks.selectExpr(
        "id",
        f"if({is_large}, {capacity} - size, size) as size",
        f"{is_large} as is_gap",
    )
    n_opened = 0
    while True:
        pending, gaps = _count_sizes(entries)
        if not pending:
            return union_all(assigned)
        max_slots = _slots_per_gap(pending, gaps, capacity)
        n_slots = (
            f"if(is_gap, least(greatest(size div {max(pending)}, 1), {max_slots}), 1)"
        )
        inputs = [
            entries.where(f"size >= {min(pending)}").selectExpr(
                "*", f"{n_slots} as n_slots"
            )
        ]
        for per_sequence, n_new in _plan_new_sequences(pending, gaps, capacity):
            new_sequences = spark.range(-n_opened - n_new, -n_opened)
            inputs.append(
                new_sequences.selectExpr(
                    "id",
                    f"{capacity} as size",
                    "true as is_gap",
                    f"{per_sequence} as n_slots",
                )
            )
            n_opened += n_new
        swept = materialize(_sweep(_split_into_slots(union_all(inputs))))
        assigned.append(
            swept.where("sequence is not null").select("id", "size", "sequence")
        )
        free_space = (
            swept.where("is_gap")
            .groupBy("id", "is_gap")
            .agg(F.sum("free").alias("size"))
        )
        unassigned = swept.where("not is_gap and sequence is null")
        entries = free_space.unionByName(unassigned.select(free_space.columns))


def _count_sizes(entries: DataFrame) -> tuple[SizeCounts, SizeCounts]:
    """Return the chunk and gap size histograms. Collects at most two rows per token of capacity."""
    chunks, gaps = {}, {}
    for is_gap, size, count in entries.groupBy("is_gap", "size").count().collect():
        (gaps if is_gap else chunks)[size] = count
    return chunks, gaps


def _slots_per_gap(pending: SizeCounts, gaps: SizeCounts, capacity: int) -> int:
    """Return the smallest limit on chunks per gap that leaves a slot for every pending chunk."""
    max_size = max(pending)

    def count_slots(limit: int) -> int:
        return sum(min(gap // max_size, limit) * n for gap, n in gaps.items())

    return bisect_left(range(capacity), sum(pending.values()), lo=1, key=count_slots)


def _plan_new_sequences(
    pending: SizeCounts, gaps: SizeCounts, capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield (chunks per sequence, new sequence count) for the largest chunks that fit in no gap.

    Smaller chunks are deferred so that they can fill the gaps these leave. This matters less as the
    largest chunks get smaller, so more sizes are then handled in a single round.
    """
    min_per_sequence = capacity // max(pending)
    demand = 0
    largest_first = sorted(pending, reverse=True)
    for per_sequence, sizes in groupby(largest_first, lambda size: capacity // size):
        if per_sequence > min_per_sequence + min_per_sequence**2 // 16:
            return
        overflow = 0
        for size in sizes:
            demand += pending[size]
            overflow = max(
                overflow, demand - sum(gap // size * n for gap, n in gaps.items())
            )
        n_new = (math.ceil if per_sequence == min_per_sequence else math.floor)(
            overflow / per_sequence
        )
        if n_new:
            demand -= n_new * per_sequence
            yield per_sequence, n_new


def _split_into_slots(entries: DataFrame) -> DataFrame:
    """Split each entry evenly into ``n_slots``, since a sweep assigns at most one chunk per gap."""
    return entries.selectExpr(
        "*", "explode(sequence(0, n_slots - 1)) as slot"
    ).selectExpr("id", "(size + slot) div n_slots as size", "is_gap")


def _sweep(entries: DataFrame) -> DataFrame:
    """Set each chunk's ``sequence`` to its best-fit gap, if any, and each gap's ``free`` space.

    In descending size order, gaps are pushed onto a stack and each chunk pops the top one. The
    stack height is a running sum, which each range partition derives from the totals of the earlier
    partitions. A chunk and its gap are then adjacent among the entries with the same height, of
    which there are at most two per size.
    """
    order = [F.desc("size"), F.desc("is_gap")]
    sorted_entries = materialize(
        entries.repartitionByRange(*order, "id")
        .sortWithinPartitions(*order, "id")
        .selectExpr(
            "*", "spark_partition_id() as run", "monotonically_increasing_id() as place"
        )
    )
    running_total = F.sum("change").over(Window.orderBy("first_place"))
    # Small enough to broadcast: one row per (size, is_gap), plus one per range partition.
    runs = (
        sorted_entries.groupBy("run", "size", "is_gap")
        .agg(
            F.expr("sum(if(is_gap, 1, -1)) as change"),
            F.min("place").alias("first_place"),
        )
        .withColumn("height_before", running_total - F.col("change"))
    )
    rank = "(place - first_place)"
    height = F.expr(f"height_before + if(is_gap, {rank} + 1, -{rank})")
    height_window = Window.partitionBy(height).orderBy(*order)
    previous_gap_id = F.lag(F.when(F.col("is_gap"), F.col("id"))).over(height_window)
    return sorted_entries.join(F.broadcast(runs), ["run", "size", "is_gap"]).select(
        "id",
        "size",
        "is_gap",
        previous_gap_id.alias("sequence"),
        (F.col("size") - F.lead("size", default=0).over(height_window)).alias("free"),
    )
