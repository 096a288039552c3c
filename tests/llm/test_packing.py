"""Tests that best-fit packing yields valid sequences and is as compact as the sequential algorithm."""

import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from itertools import pairwise

import pytest
from tokenizers import Tokenizer

from marquee.llm import jobs, packing
from marquee.llm.packing import assemble_sequences, pack_sequences
from marquee.llm.subwords import pack_ids, resolve_tokenizer_path
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    read_documents,
    write_documents,
)
from tests.sites import make_df


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    gaps = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(gaps, length)
        insort(gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length)
    return len(gaps)


def assert_well_packed(rows: list, capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert len(sequence_lengths) <= 1.005 * best_fit_decreasing(
        [row.length for row in rows], capacity
    )


def test_pieces_match_tokenizer_ids_and_are_well_packed(spark, larger_site, tmp_path):
    boundary_docs = [
        make_document(5000 + n, " a" * n) for n in (1022, 1023, 1024, 2047)
    ]
    docs = read_documents(larger_site) + EDGE_CASE_DOCUMENTS + boundary_docs
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.SUBWORD_TOKENIZER))
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text, *_ in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(token_ids), 0, -1024))])
        ):
            checksum = zlib.crc32(pack_ids(token_ids[start:end]))
            expected.append((doc_id, piece, start, end - start, checksum))
    rows = jobs.packed_sequences(spark, write_documents(tmp_path, docs)).collect()
    assert_rows([row[:5] for row in rows], expected)
    assert_well_packed(rows, 1024)


def test_sweep_assigns_best_fit_gaps_in_decreasing_size_order(spark, as_if_large):
    rng = random.Random(3)
    entries = [
        (entry_id, rng.randint(1, 30), rng.random() < 0.45) for entry_id in range(600)
    ]
    entries_df = make_df(spark, entries, "id bigint, size bigint, is_gap boolean")
    rows = packing._sweep(entries_df).collect()
    gaps = sorted(size for _, size, is_gap in entries if is_gap)
    expected = []
    for size in sorted(
        (size for _, size, is_gap in entries if not is_gap), reverse=True
    ):
        if (index := bisect_left(gaps, size)) < len(gaps):
            expected.append((size, gaps.pop(index)))
    piece_size_by_gap = {
        row.sequence: row.size for row in rows if row.sequence is not None
    }
    assert_rows(
        [(size, entries[gap_id][1]) for gap_id, size in piece_size_by_gap.items()],
        expected,
    )
    assert all(
        row.free == row.size - piece_size_by_gap.get(row.id, 0)
        for row in rows
        if row.is_gap
    )


def test_many_small_pieces_are_packed_in_at_most_two_sweeps(spark, monkeypatch):
    lengths = [600] * 20 + [2] * 9000
    sweep_calls = []
    original_sweep = packing._sweep
    monkeypatch.setattr(
        packing,
        "_sweep",
        lambda entries: sweep_calls.append(1) or original_sweep(entries),
    )
    assert_well_packed(
        pack_sequences(
            make_df(spark, list(zip(lengths)), "length int"), 1024
        ).collect(),
        1024,
    )
    assert len(sweep_calls) <= 2


def test_assembles_sequences_from_packed_pieces(spark):
    rows = [(3, b"aaa", 0, 0), (1, b"b", 0, 0), (2, b"cc", 0, 0), (2, b"cc", 0, 0)]
    packed_df = pack_sequences(
        make_df(spark, rows, "length int, ids binary, id int, offset int"), 4
    )
    assert packed_df.columns == ["length", "ids", "id", "offset", "sequence_id"]
    assert_rows(
        assemble_sequences(packed_df).drop("sequence_id"),
        [(b"aaab", [0, 3]), (b"cccc", [0, 2])],
    )


@pytest.mark.parametrize("length", [None, 0, 5])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="1 to 4 tokens"):
        pack_sequences(make_df(spark, [(length,)], "length int"), 4)
