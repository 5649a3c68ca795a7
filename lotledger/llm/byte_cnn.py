"""A byte-level CNN classifier (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).

The network consists of a byte embedding, convolutional filters of several widths, global max pooling,
and a softmax layer that outputs class probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Token used to pad a window that extends past the end of its text.
PADDING = 256
EMBEDDING_SIZE = 8
WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
BATCH_WINDOWS = 64


class ByteCnn(NamedTuple):
    """CNN weights. Filters are zero-padded columns of one matrix, so a single matmul applies them all."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def train(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        n_classes: int,
        steps: int,
        seed: int = 0,
    ) -> ByteCnn:
        """Minimise cross entropy with Adam. Some windows are randomly truncated to mimic the last window of a text."""
        rng = np.random.default_rng(seed)
        mask = _filter_mask()
        weights = (
            rng.normal(0, 0.5, (PADDING + 1, EMBEDDING_SIZE)),
            rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
            np.zeros(mask.shape[1]),
            rng.normal(0, 0.1, (mask.shape[1], n_classes)),
            np.zeros(n_classes),
        )
        network = cls(*(param.astype(np.float32) for param in weights))
        first_moments, second_moments = (
            [np.zeros_like(param) for param in network] for _ in range(2)
        )
        width = windows.shape[1]
        for step in range(1, steps + 1):
            batch = rng.integers(len(windows), size=BATCH_WINDOWS)
            lengths = rng.integers(width // 8, 3 * width, size=(BATCH_WINDOWS, 1))
            gradients = network.gradients(
                np.where(np.arange(width) < lengths, windows[batch], PADDING),
                labels[batch],
            )
            learning_rate = 0.02 * (1 - (step - 1) / steps)
            for param, gradient, m, v in zip(
                network, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                param -= (
                    learning_rate
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
                )
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), BATCH_WINDOWS):
            _, feature_maps = self._convolve(windows[start : start + BATCH_WINDOWS])
            feature_maps.max(axis=0, out=pooled[start : start + BATCH_WINDOWS])
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteCnn:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        inputs, feature_maps = self._convolve(windows)
        max_indices = feature_maps.argmax(axis=0)[None]
        hidden, grad_logits = self._classify(
            np.take_along_axis(feature_maps, max_indices, 0)[0]
        )
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)

        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)
        grad_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(grad_feature_maps, max_indices, grad_pooled[None], 0)
        grad_feature_maps = grad_feature_maps.reshape(len(inputs), -1)
        grad_inputs = (grad_feature_maps @ self.filters.T).reshape(-1, EMBEDDING_SIZE)
        tokens = _receptive_fields(windows).ravel()
        return ByteCnn(
            np.column_stack(
                [np.bincount(tokens, column, PADDING + 1) for column in grad_inputs.T]
            ),
            inputs.T @ grad_feature_maps * _filter_mask(),
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded inputs (one row per position and window) and feature maps (position, window, filter)."""
        inputs = self.embedding.take(_receptive_fields(windows), axis=0).reshape(
            windows.size, -1
        )
        return inputs, (inputs @ self.filters).reshape(*windows.T.shape, -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _receptive_fields(windows: np.ndarray) -> np.ndarray:
    """Return the tokens covered by the widest filter, indexed by position and window."""
    padded = np.full((windows.shape[1] + max(WIDTHS) - 1, len(windows)), PADDING)
    padded[: windows.shape[1]] = windows.T
    return sliding_window_view(padded, max(WIDTHS), axis=0)


def _filter_mask() -> np.ndarray:
    return np.arange(max(WIDTHS)).repeat(EMBEDDING_SIZE)[:, None] < np.repeat(
        WIDTHS, FILTERS_PER_WIDTH
    )
