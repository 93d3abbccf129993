"""A small character-level CNN that scores a candidate secret and its context.

Characters have separate embeddings inside and outside the candidate. A convolution with max and mean pooling feeds a
hidden layer and a single output. A candidate that is too long for one window is split into chunks, each with the same
context, and receives the maximum of their logits.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderflow.llm.kernels.logistic import sigmoid

BEFORE, AFTER = 24, 8
CHUNK_LENGTH = 48

_INPUT_WIDTH = BEFORE + CHUNK_LENGTH + AFTER
# 128 ASCII codes each for the context and the candidate. The first code is padding; the last covers all non-ASCII.
_VOCAB_SIZE = 256
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 24
_BATCH_SIZE = 64
_LEARNING_RATE = 0.01

ValueWithContext = tuple[str, str, str]


@dataclass(frozen=True)
class CharNetwork:
    """CNN whose parameters are the embedding, then weights and biases for the convolution, hidden and output layers."""

    parameters: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        examples: Sequence[ValueWithContext],
        labels: np.ndarray,
        steps: int = 600,
        seed: int = 0,
    ) -> "CharNetwork":
        """Train with Adam on class-balanced batches. Each example is a (before, value, after) tuple."""
        rng = np.random.default_rng(seed)
        parameters = [rng.normal(0, 0.5, (_VOCAB_SIZE, _EMBEDDING))]
        for fan_in, fan_out in (
            (_KERNEL * _EMBEDDING, _FILTERS),
            (2 * _FILTERS, _HIDDEN),
            (_HIDDEN, 1),
        ):
            parameters += [
                rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, fan_out)),
                np.zeros(fan_out),
            ]
        network = cls([param.astype(np.float32) for param in parameters])
        windows, bounds = encode(examples)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in network.parameters
        ]
        for step in range(1, steps + 1):
            batch_indices = np.concatenate(
                [rng.choice(indices, _BATCH_SIZE // 2) for indices in class_indices]
            )
            grads = network.gradients(
                windows[rng.integers(bounds[batch_indices], bounds[batch_indices + 1])],
                labels[batch_indices],
            )
            learning_rate = (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, (first_moment, second_moment), grad in zip(
                network.parameters, moments, grads
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad * grad - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def logits(self, examples: Sequence[ValueWithContext]) -> np.ndarray:
        """Return one logit per example; higher means more likely to be a secret."""
        windows, bounds = encode(examples)
        outputs = [
            self.forward(windows[start : start + _BATCH_SIZE])[-1]
            for start in range(0, len(windows), _BATCH_SIZE)
        ]
        return np.maximum.reduceat(np.concatenate([np.zeros(0), *outputs]), bounds[:-1])

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return each layer's activations, with the logits last."""
        (
            embedding,
            filters,
            filter_bias,
            hidden_weights,
            hidden_bias,
            output_weights,
            output_bias,
        ) = self.parameters
        # Use one small matmul per window: a single large one would start threads that compete with Spark tasks.
        patches = embedding[sliding_window_view(windows, _KERNEL, axis=1)].reshape(
            len(windows), -1, len(filters)
        )
        feature_maps = np.maximum(patches @ filters + filter_bias, 0)
        pooled = np.concatenate(
            (feature_maps.max(axis=1), feature_maps.mean(axis=1)), axis=1
        )
        hidden = np.maximum(pooled @ hidden_weights + hidden_bias, 0)
        return (
            patches,
            feature_maps,
            pooled,
            hidden,
            (hidden @ output_weights + output_bias)[:, 0],
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter."""
        _, filters, _, hidden_weights, _, output_weights, _ = self.parameters
        patches, feature_maps, pooled, hidden, outputs = self.forward(windows)
        grad_output = ((sigmoid(outputs) - labels) / len(labels)).astype(outputs.dtype)[
            :, None
        ]
        grad_hidden = grad_output @ output_weights.T * (hidden > 0)
        grad_max, grad_mean = np.split(
            (grad_hidden @ hidden_weights.T)[:, None], 2, axis=2
        )
        is_maximum = (
            np.arange(feature_maps.shape[1])[:, None]
            == feature_maps.argmax(axis=1)[:, None]
        )
        grad_maps = (grad_max * is_maximum + grad_mean / feature_maps.shape[1]) * (
            feature_maps > 0
        )
        char_ids = (
            sliding_window_view(windows, _KERNEL, axis=1).ravel().astype(np.int64)
        )
        grad_embedded = (grad_maps @ filters.T).reshape(-1, _EMBEDDING)
        grads = [
            np.column_stack(
                [
                    np.bincount(char_ids, column, _VOCAB_SIZE)
                    for column in grad_embedded.T
                ]
            )
        ]
        grads += [(patches.mT @ grad_maps).sum(axis=0), grad_maps.sum(axis=(0, 1))]
        for inputs, grad_layer in ((pooled, grad_hidden), (hidden, grad_output)):
            grads += [inputs.T @ grad_layer, grad_layer.sum(axis=0)]
        return grads


def encode(examples: Sequence[ValueWithContext]) -> tuple[np.ndarray, np.ndarray]:
    """Return rows of character IDs and each example's row offsets. A long value's last two chunks may overlap."""
    rows, lengths, bounds = [], [], [0]
    for before, value, after in examples:
        for start in [
            *range(0, len(value) - CHUNK_LENGTH, CHUNK_LENGTH),
            max(0, len(value) - CHUNK_LENGTH),
        ]:
            chunk = value[start : start + CHUNK_LENGTH]
            rows.append(
                (before[-BEFORE:].rjust(BEFORE, "\0") + chunk + after[:AFTER]).ljust(
                    _INPUT_WIDTH, "\0"
                )
            )
            lengths.append(len(chunk))
        bounds.append(len(rows))
    char_ids = np.minimum(
        np.frombuffer("".join(rows).encode("utf-32-le"), np.uint32), 127
    ).reshape(-1, _INPUT_WIDTH)
    offsets = np.arange(_INPUT_WIDTH) - BEFORE
    in_candidate = (offsets >= 0) & (offsets < np.array(lengths)[:, None])
    return (char_ids + 128 * in_candidate).astype(np.uint8), np.array(bounds)
