"""A small convolutional network that classifies fixed-length windows of bytes.

Filters of several widths are applied to one-hot bytes, so a convolution is a sum of table lookups.
The feature maps pass through global max pooling and ReLU into a softmax layer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from lossledger.llm.words import offsets, concat_ranges

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 24

# Windows overlap so that every filter-width byte n-gram is fully contained in at least one window.
STRIDE = WINDOW_BYTES - (max(FILTER_WIDTHS) - 1)

# Small enough for a batch's feature maps to fit in the CPU cache.
BATCH_WINDOWS = 32

TRAINING_STEPS = 1200
LEARNING_RATE = 0.02
_SPACE = ord(" ")


@dataclass(frozen=True)
class Windows:
    """Byte windows. Row ``i`` of ``data`` contributes ``lengths[i]`` bytes of text ``owners[i]``."""

    data: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Windows:
        """Split each text into windows, padding the last with spaces. Empty texts produce none."""
        sizes = np.array([len(text) for text in texts], np.int64)
        counts = -(-sizes // STRIDE)
        text_ids = np.repeat(np.arange(len(texts)), counts)
        positions = STRIDE * concat_ranges(0, counts)
        buffer = np.frombuffer((b" " * WINDOW_BYTES).join([*texts, b"", b""]), np.uint8)
        starts = offsets(sizes + WINDOW_BYTES)[text_ids] + positions
        data = np.lib.stride_tricks.sliding_window_view(buffer, WINDOW_BYTES)[starts]
        return cls(data, text_ids, np.minimum(sizes[text_ids] - positions, STRIDE))


@dataclass(frozen=True)
class ByteCNN:
    """Byte-level CNN. ``filters`` holds one kernel per width, indexed by (offset, byte, filter)."""

    filters: tuple[np.ndarray, ...]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def train(cls, windows: np.ndarray, labels: np.ndarray, seed: int = 0) -> ByteCNN:
        """Train with Adam on windows labelled 0, 1, ... Deterministic for a given input and seed."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(labels.max() + 1, rng)
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in model.parameters
        ]
        for step in range(1, TRAINING_STEPS + 1):
            batch = rng.integers(len(windows), size=BATCH_WINDOWS)
            gradients = model.gradients(
                _randomly_truncate(windows[batch], rng), labels[batch]
            )
            bias_correction = (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            step_size = LEARNING_RATE * bias_correction * (1 - step / TRAINING_STEPS)
            for param, gradient, (exp_avg, exp_avg_sq) in zip(
                model.parameters, gradients, moments
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
                param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
        return model

    @classmethod
    def untrained(cls, n_classes: int, rng: np.random.Generator) -> ByteCNN:
        def init_param(*shape: int) -> np.ndarray:
            return 0.1 * rng.standard_normal(shape, np.float32)

        filters = tuple(
            init_param(width, 256, FILTERS_PER_WIDTH) for width in FILTER_WIDTHS
        )
        return cls(
            filters,
            init_param(len(filters) * FILTERS_PER_WIDTH, n_classes),
            init_param(n_classes),
        )

    @property
    def parameters(self) -> tuple[np.ndarray, ...]:
        return (*self.filters, self.weights, self.biases)

    def classify(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's length-weighted mean of window probabilities, or zeros if empty."""
        windows = Windows.of(texts)
        sums = np.zeros((len(texts), len(self.biases)))
        for start in range(0, len(windows.data), BATCH_WINDOWS):
            batch = slice(start, start + BATCH_WINDOWS)
            pooled = [fmap.max(axis=0) for fmap in self._convolve(windows.data[batch])]
            probabilities = self._softmax(np.maximum(np.hstack(pooled), 0))
            np.add.at(
                sums,
                windows.owners[batch],
                probabilities * windows.lengths[batch, None],
            )
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss with respect to ``parameters``."""
        feature_maps = list(self._convolve(windows))
        features = np.maximum(np.hstack([fmap.max(axis=0) for fmap in feature_maps]), 0)
        logit_grads = self._softmax(features)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(
            (logit_grads @ self.weights.T) * (features > 0), len(feature_maps)
        )

        # Max pooling backpropagates only to the bytes covered by each filter's argmax position.
        kernel_grads = [np.zeros_like(kernel) for kernel in self.filters]
        for kernel_grad, fmap, pooled_grad in zip(
            kernel_grads, feature_maps, pooled_grads
        ):
            max_positions = fmap.argmax(axis=0)
            for offset, offset_grad in enumerate(kernel_grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    offset_grad,
                    (input_bytes, np.arange(FILTERS_PER_WIDTH)),
                    pooled_grad,
                )
        return [*kernel_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def _convolve(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one feature map per filter width, indexed by (position, window, filter)."""
        columns = np.ascontiguousarray(windows.T, np.intp)
        for kernel in self.filters:
            n_positions = WINDOW_BYTES - len(kernel) + 1
            fmap = kernel[0].take(columns[:n_positions], axis=0)
            for offset in range(1, len(kernel)):
                fmap += kernel[offset].take(
                    columns[offset : offset + n_positions], axis=0
                )
            yield fmap

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _randomly_truncate(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Mask the end of about half the windows with spaces so the model also learns short texts."""
    lengths = rng.integers(8, 2 * WINDOW_BYTES, size=(len(windows), 1))
    return np.where(np.arange(WINDOW_BYTES) < lengths, windows, np.uint8(_SPACE))
