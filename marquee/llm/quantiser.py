"""Inverted file with product-quantised residuals (IVF-PQ; Jégou et al., 2011) for unit vectors."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

N_CODEWORDS = 256
SUBSPACE_WIDTH = 4
_KMEANS_ITERATIONS = 8
_VECTORS_PER_CENTROID = 32
_ROW_BATCH_SIZE = 2048
_N_TRIALS = 8192
# Allows for float32 rounding error in distances.
_TOLERANCE = 1e-4


class Quantiser(NamedTuple):
    """The inverted list centroids (``centres``) and one residual codebook per subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int, seed: int = 0) -> Quantiser:
        """Fit to an already shuffled sample. A small sample yields fewer than ``n_lists`` lists."""
        rng = np.random.default_rng(seed)
        sample = sample.astype(np.float32)
        n_lists = min(n_lists, math.ceil(len(sample) / _VECTORS_PER_CENTROID))
        centroids = _kmeans(sample, n_lists, rng)
        subsample = sample[: N_CODEWORDS * _VECTORS_PER_CENTROID]
        residuals = _split_subspaces(
            subsample - centroids[_nearest_centroids(subsample, centroids)]
        )
        return cls(
            centroids,
            np.stack(
                [_kmeans(subvectors, N_CODEWORDS, rng) for subvectors in residuals]
            ),
        )

    def closest_lists(self, vectors: np.ndarray, n_lists: int) -> np.ndarray:
        """Return the ``n_lists`` nearest lists for each vector, starting with its assigned list."""
        distances = _centroid_distances(vectors, self.centres.astype(np.float64))
        return np.argsort(distances, axis=1, kind="stable")[:, :n_lists]

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code (one byte per subspace) and its reconstruction error."""
        residuals = _split_subspaces(
            (vectors - self.centres[list_ids]).astype(np.float32)
        )
        codes = np.stack(
            [_nearest_centroids(*pair) for pair in zip(residuals, self.codebooks)]
        )
        decoded = np.take_along_axis(self.codebooks, codes[:, :, None], axis=1)
        return codes.T.astype(np.uint8), np.sqrt(
            ((residuals - decoded) ** 2).sum(axis=(0, 2))
        )

    def within_reach(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (encoded vector, query) pairs within that vector's search radius.

        Uses asymmetric distance computation: queries are not quantised. Their distances to all
        codewords are precomputed, so the distance to an encoded vector is one lookup per subspace.
        """
        residuals = _split_subspaces(
            (queries - self.centres[list_id]).astype(np.float32)
        )
        sq_distances = np.tile((residuals**2).sum(axis=(0, 2)), (len(codes), 1))
        for subvectors, codebook, subcodes in zip(residuals, self.codebooks, codes.T):
            sq_distances += np.ascontiguousarray(
                _centroid_distances(subvectors, codebook).T
            )[subcodes]
        return sq_distances <= radii[:, None] ** 2 + _TOLERANCE

    def probes_needed(
        self, sample: np.ndarray, cosine: float, recall: float, seed: int = 0
    ) -> int:
        """Estimate how many lists a query must probe to reach ``recall`` at similarity ``cosine``.

        Synthetic neighbours are drawn around the sample at exactly that cosine similarity, which is
        the worst case for a matching pair.
        """
        rng = np.random.default_rng(seed)
        queries = sample[rng.integers(len(sample), size=_N_TRIALS)]
        noise = rng.standard_normal(queries.shape)
        noise = l2_normalize_rows(
            noise - queries * (noise * queries).sum(axis=1, keepdims=True)
        )
        list_ids = _nearest_centroids(
            cosine * queries + math.sqrt(1 - cosine**2) * noise, self.centres
        )
        distances = _centroid_distances(queries.astype(np.float32), self.centres)
        n_probes = (distances <= distances[np.arange(_N_TRIALS), list_ids, None]).sum(
            axis=1
        )
        return int(np.quantile(n_probes, recall, method="higher"))


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding intermediate overflow and underflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).swapaxes(0, 1)
    )


def _centroid_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each vector's own squared norm."""
    return (centroids**2).sum(axis=1) + vectors @ (-2 * centroids.T)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(vectors, range(_ROW_BATCH_SIZE, len(vectors), _ROW_BATCH_SIZE))
    return np.concatenate(
        [_centroid_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _kmeans(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = vectors[rng.choice(len(vectors), k, replace=len(vectors) < k)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(vectors, centroids)
        sizes = np.bincount(labels, minlength=k)
        sums = np.column_stack([np.bincount(labels, column, k) for column in vectors.T])
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
