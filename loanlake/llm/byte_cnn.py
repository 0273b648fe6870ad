"""A small convolutional network over fixed-length windows of bytes.

Bytes are embedded, passed through filters of several widths and max-pooled over the window; a
softmax layer then predicts the class. Filters are stored as zero-padded rows of one matrix, so all
widths are computed in a single matrix multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Pads a window past the end of its text. This byte never occurs in valid UTF-8.
PAD_BYTE = 0xFF

_WINDOWS_PER_CHUNK = 32
_MIN_EXAMPLE_BYTES = 8


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters. Use more filters and steps for many classes."""

    window: int = 128
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    embedding_size: int = 8
    steps: int = 800
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0

    @property
    def stride(self) -> int:
        """The step between windows that applies every filter to every position exactly once."""
        return self.window - max(self.widths) + 1


class Network(NamedTuple):
    """The network's weights, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def _convolve(network: Network, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patches indexed by (window, position) and feature maps by (filter, window, position)."""
    embedded = network.embedding.take(windows, axis=0).reshape(len(windows), -1)
    patch_size = network.filters.shape[1]
    step = network.embedding.shape[1]
    patches = np.ascontiguousarray(
        sliding_window_view(embedded, patch_size, axis=1)[:, ::step]
    )
    feature_maps = network.filters @ patches.reshape(-1, patch_size).T
    return patches, feature_maps.reshape(-1, *patches.shape[:2])


def _classify(network: Network, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features = np.maximum(pooled + network.filter_bias, 0)
    logits = features @ network.output + network.output_bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return the class probabilities for each row of ``windows``."""
    pooled = np.empty((len(windows), len(network.filters)), network.filters.dtype)
    for start in range(0, len(windows), _WINDOWS_PER_CHUNK):
        chunk = slice(start, start + _WINDOWS_PER_CHUNK)
        pooled[chunk] = _convolve(network, windows[chunk])[1].max(axis=2).T
    return _classify(network, pooled)[1]


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Backpropagate the mean cross-entropy. Gradients flow only through each filter's argmax."""
    patches, feature_maps = _convolve(network, windows)
    max_positions = feature_maps.argmax(axis=2).T
    rows = np.arange(len(windows))[:, None]
    features, logit_grads = _classify(network, feature_maps.max(axis=2).T)
    logit_grads[rows[:, 0], labels] -= 1
    logit_grads /= len(windows)
    pooled_grads = (logit_grads @ network.output.T) * (features > 0)

    embedding_size = network.embedding.shape[1]
    offsets = np.arange(network.filters.shape[1] // embedding_size)
    patch_bytes = windows[rows[:, :, None], max_positions[:, :, None] + offsets].ravel()
    patch_grads = (pooled_grads[:, :, None] * network.filters).reshape(
        -1, embedding_size
    )
    return Network(
        embedding=np.stack(
            [np.bincount(patch_bytes, grad, 256) for grad in patch_grads.T], axis=1
        ),
        filters=np.einsum("wf,wfp->fp", pooled_grads, patches[rows, max_positions]),
        filter_bias=pooled_grads.sum(axis=0),
        output=features.T @ logit_grads,
        output_bias=logit_grads.sum(axis=0),
    )


def train(
    windows: np.ndarray, labels: np.ndarray, n_classes: int, settings: NetworkSettings
) -> Network:
    """Train a network with Adam, truncating about half of each batch so it learns short texts."""
    rng = np.random.default_rng(settings.seed)
    embedding_size = settings.embedding_size
    fan_in = (
        np.repeat(settings.widths, settings.filters_per_width)[:, None] * embedding_size
    )
    filter_mask = np.arange(fan_in.max()) < fan_in
    initial_weights = (
        rng.normal(0, 0.3, (256, embedding_size)),
        rng.normal(0, 1, filter_mask.shape) * filter_mask / np.sqrt(fan_in),
        np.zeros(len(fan_in)),
        rng.normal(0, 0.1, (len(fan_in), n_classes)),
        np.zeros(n_classes),
    )
    network = Network(*(weights.astype(np.float32) for weights in initial_weights))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )

    for step in range(1, settings.steps + 1):
        batch = rng.integers(len(windows), size=settings.batch_size)
        lengths = rng.integers(_MIN_EXAMPLE_BYTES, 2 * settings.window, (len(batch), 1))
        examples = np.where(
            np.arange(settings.window) < lengths, windows[batch], PAD_BYTE
        )
        step_size = settings.learning_rate * (1 - (step - 1) / settings.steps)
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        gradients = compute_gradients(network, examples, labels[batch])
        for weights, grad, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
        network.filters[~filter_mask] = 0
    return network
