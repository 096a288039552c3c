"""A small causal self-attention network in NumPy, with backpropagation and window batching."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

from marquee.llm.blocks import positions_in_segments

# Logits are clipped to this magnitude before exponentiation, which is cheaper than centering them.
_MAX_LOGIT = 30.0
# Each pass processes this many windows at a time so that its arrays fit in the CPU cache.
_WINDOWS_PER_CHUNK = 64


class NetworkConfig(NamedTuple):
    """Network dimensions. ``width`` must be even; ``context``-token windows slide by ``stride``."""

    n_symbols: int = 2048
    n_classes: int = 32
    width: int = 16
    context: int = 16
    stride: int = 12


class WindowBatch(NamedTuple):
    """Token positions per window (``places``) and a loss mask for the last ones (``counted``)."""

    places: np.ndarray
    counted: np.ndarray

    @property
    def scored(self) -> np.ndarray:
        return self.places[:, -self.counted.shape[1] :]


def iter_window_batches(
    offsets: np.ndarray, context: int, stride: int, at_once: int
) -> Iterator[WindowBatch]:
    """Yield sliding-window batches over the texts at ``offsets``, scoring each token exactly once.

    Tokens that overlap the previous window serve only as context. A window that extends past the
    end of its text is padded by repeating the last position.
    """
    overlap = context - stride
    n_windows = np.maximum(-(-(np.diff(offsets) - overlap) // stride), 1)
    window_idx = positions_in_segments(n_windows)
    starts = np.repeat(offsets[:-1], n_windows) + window_idx * stride
    ends = np.repeat(offsets[1:], n_windows)
    overlaps = overlap * (window_idx > 0)
    for n_overlap in np.unique(overlaps):
        group = np.flatnonzero(overlaps == n_overlap)
        n_batches = -(-len(group) // at_once)
        for batch_idx in range(n_batches):
            # Interleave windows across batches so that each training step sees many texts.
            selected = group[batch_idx::n_batches, None]
            positions = starts[selected] + np.arange(context)
            yield WindowBatch(
                np.minimum(positions, ends[selected] - 1),
                positions[:, n_overlap:] < ends[selected],
            )


class _ForwardCache(NamedTuple):
    """Activations saved for the backward pass, indexed by window, position and feature."""

    inputs: np.ndarray
    queries: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


class AttentionNetwork:
    """One attention layer with a residual connection that predicts the class of the next token.

    With a single head, the query and key projections appear only as a product, so they are fused
    into one matrix, and the value projection can be applied after attention. All parameters are
    views of the flat ``weights`` array. A batch is a matrix of symbols with one window per row.
    """

    def __init__(self, shape: NetworkConfig, weights: np.ndarray | None = None):
        param_shapes = [
            (shape.n_symbols, shape.width),
            (shape.context, shape.width),
            (shape.width, shape.width),
            (shape.width, shape.width),
            (shape.n_classes, shape.width),
            (shape.n_classes,),
        ]
        ends = np.cumsum([math.prod(dims) for dims in param_shapes])
        self.shape = shape
        self.weights = np.zeros(ends[-1], np.float32) if weights is None else weights
        (
            self.embeddings,
            self.positions,
            self.query_key,
            self.value,
            self.output,
            self.bias,
        ) = (
            param.reshape(dims)
            for param, dims in zip(np.split(self.weights, ends[:-1]), param_shapes)
        )
        self._causal_mask = np.tri(shape.context, dtype=self.weights.dtype)
        # Multiplying by this matrix broadcasts each row's sum across the row, much faster than sum().
        self._row_sums = np.ones_like(self._causal_mask)

    @cached_property
    def _embedding_cells(self) -> np.ndarray:
        return np.arange(self.embeddings.size // 2).reshape(self.shape.n_symbols, -1)

    @classmethod
    def untrained(
        cls, shape: NetworkConfig, class_priors: np.ndarray, seed: int
    ) -> AttentionNetwork:
        """Initialize a network that predicts ``class_priors`` for any input."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        for param in (
            network.embeddings,
            network.positions,
            network.query_key,
            network.value,
        ):
            param[:] = rng.normal(0, shape.width**-0.5, param.shape)
        network.bias[:] = np.log(class_priors)
        return network

    def log_probabilities(self, symbols: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return natural log probabilities of the targets at each window's last positions."""
        exp_bias, ratios = np.exp(self.bias), []
        for chunk in _chunk_slices(len(symbols)):
            exp_logits = self._forward(symbols[chunk], targets.shape[1]).odds
            ratios.append(
                exp_logits.take(_flat_target_indices(targets[chunk]))
                / (exp_bias @ exp_logits)
            )
        return np.log(np.concatenate(ratios)).reshape(targets.shape) + self.bias.take(
            targets
        )

    def gradient(
        self, symbols: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy over the positions in ``loss_mask``."""
        grads = AttentionNetwork(self.shape, np.zeros_like(self.weights))
        loss_weights = loss_mask.astype(self.weights.dtype) / int(loss_mask.sum())
        d_inputs = np.empty((*symbols.shape, self.shape.width), self.weights.dtype)
        for chunk in _chunk_slices(len(symbols)):
            cache = self._forward(symbols[chunk], self.shape.context)
            d_inputs[chunk] = self._backward(
                cache, targets[chunk], loss_weights[chunk].ravel(), grads
            )
        grads.positions[:] = d_inputs.sum(axis=0)
        scatter_indices = self._embedding_cells.take(symbols, axis=0).ravel()
        np.add.at(
            _as_complex_view(grads.embeddings),
            scatter_indices,
            _as_complex_view(d_inputs),
        )
        return grads.weights

    def _forward(self, symbols: np.ndarray, n_queries: int) -> _ForwardCache:
        inputs = self.embeddings.take(symbols, axis=0)
        inputs += self.positions
        query_inputs = np.ascontiguousarray(inputs[:, -n_queries:])
        queries = _matmul_windows(query_inputs, self.query_key)
        keys = inputs.swapaxes(1, 2).copy()
        attention = _clipped_exp(queries @ keys)
        attention *= self._causal_mask[-n_queries:]
        attention /= _matmul_windows(attention, self._row_sums)
        attended = attention @ inputs
        hidden = _matmul_windows(attended, self.value)
        hidden += query_inputs
        # Shape (classes, tokens). The exp(bias) factor is applied later.
        exp_logits = _clipped_exp(self.output @ _flatten_windows(hidden).T)
        return _ForwardCache(
            inputs, queries, keys, attention, attended, hidden, exp_logits
        )

    def _backward(
        self,
        cache: _ForwardCache,
        targets: np.ndarray,
        loss_weights: np.ndarray,
        grads: AttentionNetwork,
    ) -> np.ndarray:
        """Accumulate parameter gradients into ``grads`` and return the gradient of the inputs."""
        d_logits = cache.odds
        d_logits *= np.exp(self.bias)[:, None]
        d_logits *= loss_weights / d_logits.sum(axis=0)
        d_logits.ravel()[_flat_target_indices(targets)] -= loss_weights
        grads.output += d_logits @ _flatten_windows(cache.hidden)
        grads.bias += d_logits @ np.ones_like(loss_weights)

        d_hidden = (d_logits.T @ self.output).reshape(cache.hidden.shape)
        grads.value += _flatten_windows(cache.attended).T @ _flatten_windows(d_hidden)
        d_attended = _matmul_windows(d_hidden, self.value.T.copy())
        d_scores = d_attended @ cache.keys
        d_scores -= _matmul_windows(d_scores * cache.attention, self._row_sums)
        d_scores *= cache.attention
        d_queries = d_scores @ cache.inputs
        grads.query_key += _flatten_windows(cache.inputs).T @ _flatten_windows(
            d_queries
        )

        d_hidden += cache.attention.swapaxes(1, 2) @ d_attended
        d_hidden += d_scores.swapaxes(1, 2) @ cache.queries
        d_hidden += _matmul_windows(d_queries, self.query_key.T.copy())
        return d_hidden


def _chunk_slices(n_windows: int) -> Iterator[slice]:
    return (
        slice(i, i + _WINDOWS_PER_CHUNK)
        for i in range(0, n_windows, _WINDOWS_PER_CHUNK)
    )


def _flatten_windows(windows: np.ndarray) -> np.ndarray:
    return windows.reshape(-1, windows.shape[-1])


def _as_complex_view(values: np.ndarray) -> np.ndarray:
    """View pairs of floats as a flat complex array, which halves the number of scatter-adds."""
    return values.ravel().view(np.promote_types(values.dtype, np.complex64))


def _matmul_windows(windows: np.ndarray, square_matrix: np.ndarray) -> np.ndarray:
    return (_flatten_windows(windows) @ square_matrix).reshape(windows.shape)


def _flat_target_indices(targets: np.ndarray) -> np.ndarray:
    """Return the flat indices of the targets in a (classes, tokens) matrix."""
    return targets.ravel() * targets.size + np.arange(targets.size)


def _clipped_exp(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # The offset keeps the moments of unused weights from decaying into slow subnormal numbers.
        gradient = gradient + 1e-12
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self._weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)
