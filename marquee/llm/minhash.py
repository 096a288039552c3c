"""Shingling, MinHash signatures and similarity comparisons that run within a single task."""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from marquee.llm.blocks import splitmix64, split_words

_SHINGLE_BATCH_SIZE = 1024
_HASHES_PER_STEP = 32
_PAIR_BATCH_SIZE = 1 << 16
# At this many pairs or more, one matrix product is cheaper than intersecting each pair of sets.
_DENSE_PAIRS_THRESHOLD = 48
_COLUMN_BATCH_SIZE = 4096


class JaccardSettings(NamedTuple):
    """The similarity threshold for near-duplicates and the LSH parameters that control recall.

    With the defaults, a pair exactly at the threshold shares no band with probability 3e-6, and
    more similar pairs are missed far less often. A candidate pair is pruned once its probability of
    reaching the threshold falls below ``tolerance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 5
    tolerance: float = 1e-6

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_size


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct lower-case ``n_words``-word shingles.

    A text with fewer words, including an empty or null one, is padded to a single shingle.
    """
    words = split_words(texts)
    vocab = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        words.codes
    ]
    padding = np.maximum(n_words - np.diff(words.bounds), 0)
    hashes = np.insert(hashes, np.repeat(words.bounds[1:], padding), 0)
    offsets = words.bounds + np.concatenate([[0], np.cumsum(padding)])
    shingles = np.zeros(max(len(hashes) - n_words + 1, 0), np.uint64)
    for shift in range(n_words):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + hashes[shift : shift + len(shingles)]
        )
    shingles = splitmix64(shingles)
    return [
        _sorted_unique(shingles[start : end - n_words + 1])
        for start, end in pairwise(offsets)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def compute_signatures(sets: list[np.ndarray], n_hashes: int) -> np.ndarray:
    """Return one MinHash signature row per set, using ``n_hashes`` fixed 32-bit permutations."""
    multipliers = (splitmix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | 1).astype(
        np.uint32
    )
    signatures = np.full((len(sets), n_hashes), np.iinfo(np.uint32).max, np.uint32)
    for signature, shingles in zip(signatures, sets):
        odd_hashes = shingles.astype(np.uint32) | 1
        for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                odd_hashes[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
            )
            np.minimum(signature, permuted.min(axis=0), out=signature)
    return signatures


def band_keys(signatures: np.ndarray, settings: JaccardSettings) -> np.ndarray:
    """Return one LSH bucket key per signature and band, salted so that bands have distinct keys."""
    bands = signatures.reshape(len(signatures), settings.n_bands, settings.band_size)
    keys = np.arange(settings.n_bands, dtype=np.uint64) << 32
    for position in range(settings.band_size):
        keys = splitmix64(keys + bands[:, :, position])
    return keys.astype(np.int64)


def probability_above_threshold(
    threshold: float, n_matches: int, n_compared: int
) -> float:
    """Return the posterior probability that the similarity is at least ``threshold``.

    With a uniform prior, the posterior is Beta(n_matches + 1, n_compared - n_matches + 1), whose
    tail is a binomial sum.
    """
    n = n_compared + 1
    return sum(
        math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
        for k in range(n_matches + 1)
    )


def min_matches_by_step(settings: JaccardSettings) -> dict[int, int]:
    """Map the number of hashes compared to the minimum matches a pair needs to avoid pruning."""

    def min_matches(n_compared: int) -> int:
        passing_counts = (
            n_matches
            for n_matches in range(n_compared)
            if probability_above_threshold(settings.threshold, n_matches, n_compared)
            >= settings.tolerance
        )
        return next(passing_counts, n_compared)

    steps = [
        *range(_HASHES_PER_STEP, settings.n_hashes, _HASHES_PER_STEP),
        settings.n_hashes,
    ]
    return {n_compared: min_matches(n_compared) for n_compared in steps}


def prune_candidate_pairs(
    signatures: np.ndarray, pairs: np.ndarray, needed: dict[int, int]
) -> np.ndarray:
    """Compare signatures incrementally, keeping ``pairs`` with the ``needed`` matches at each step.

    This is BayesLSH pruning (Satuluri and Parthasarathy, 2012).
    """
    retained = [pairs[:0]]
    for batch_start in range(0, len(pairs), _PAIR_BATCH_SIZE):
        active = pairs[batch_start : batch_start + _PAIR_BATCH_SIZE]
        matches = np.zeros(len(active), np.int64)
        for start, end in pairwise([0, *needed]):
            hashes = signatures[:, start:end]
            matches += np.count_nonzero(
                hashes[active[:, 0]] == hashes[active[:, 1]], axis=1
            )
            active = active[matches >= needed[end]]
            matches = matches[matches >= needed[end]]
        retained.append(active)
    return np.concatenate(retained)


def jaccard_similarity(sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Return the exact Jaccard similarity for each pair of set indices in ``pairs``."""
    if len(pairs) < _DENSE_PAIRS_THRESHOLD:
        n_common = np.array(
            [len(np.intersect1d(sets[a], sets[b], True)) for a, b in pairs]
        )
    else:
        set_ids, inverse = np.unique(pairs, return_inverse=True)
        n_common = _pairwise_intersection_sizes([sets[i] for i in set_ids])[
            inverse[:, 0], inverse[:, 1]
        ]
    sizes = np.array([len(shingles) for shingles in sets])
    return n_common / (sizes[pairs].sum(axis=1) - n_common)


def _pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return all intersection sizes by multiplying the incidence matrix by its transpose.

    Only off-diagonal entries are valid, because shingles unique to one set are skipped.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )[order]
    is_new = np.concatenate([[True], np.diff(shingles[order]) != 0, [True]])
    is_shared = ~(is_new[:-1] & is_new[1:])
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_new[:-1][is_shared]) - 1
    overlaps = np.zeros((len(sets), len(sets)))
    batch_starts = np.flatnonzero(np.diff(columns // _COLUMN_BATCH_SIZE, prepend=-1))
    for start, end in pairwise([*batch_starts, len(columns)]):
        batch_columns = columns[start:end] - columns[start]
        incidence = np.zeros((len(sets), batch_columns[-1] + 1), np.float32)
        incidence[set_ids[start:end], batch_columns] = 1
        overlaps += incidence @ incidence.T
    return overlaps
