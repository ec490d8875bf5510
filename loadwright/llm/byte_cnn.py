"""A small byte-level convolutional text classifier and its training loop, in NumPy.

Each text is split into overlapping chunks, so every window of `FILTER_WIDTH` bytes falls within a
chunk. Bytes are embedded, each filter is max-pooled over a chunk, and a hidden layer encodes the
chunk. The chunk encodings are averaged over the text to produce a single probability.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from loadwright.llm.arrays import lengths_to_offsets, from_binary, concat_ranges

CHUNK = 96
OVERLAP = 8
FILTER_WIDTH = 4
EMBEDDING_DIM = 8
NUM_FILTERS = 32
HIDDEN_DIM = 16
# An id outside the byte range, used to pad texts shorter than a chunk.
_PADDING_ID = 256
_CHUNKS_PER_STEP = 64

TRAINING_STEPS = 900
_TEXTS_PER_CLASS = 16
_CHUNKS_PER_TEXT = 4
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05
_AUGMENTATION_RATE = 0.5
# Decay rates for Adam's first and second moment estimates.
_BETAS = (0.9, 0.99)


def chunk_texts(
    texts: pa.Array, max_chunks: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return evenly spaced chunks spanning each text, and the number of chunks per text."""
    data, offsets = from_binary(texts)
    lengths = np.diff(offsets)
    max_starts = np.maximum(lengths - CHUNK, 0)
    counts = (-(-max_starts // (CHUNK - OVERLAP)) + 1).clip(max=max_chunks)
    text_ids = np.repeat(np.arange(len(counts)), counts)
    chunk_indices = concat_ranges(np.zeros_like(counts), counts)
    starts = (
        offsets[text_ids]
        + chunk_indices * max_starts[text_ids] // np.maximum(counts - 1, 1)[text_ids]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK)), CHUNK)[starts].astype(
        np.uint16
    )
    short_rows = np.flatnonzero(lengths[text_ids] < CHUNK)
    is_padding = np.arange(CHUNK) >= lengths[text_ids[short_rows], None]
    chunks[short_rows] = np.where(is_padding, _PADDING_ID, chunks[short_rows])
    return chunks, counts


class ByteCNN(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, log_odds: float = 0.0) -> Self:
        """Initialize randomly, with zero output weights so that every text scores `log_odds`."""
        window_dim = FILTER_WIDTH * EMBEDDING_DIM
        weights = (
            rng.normal(0, 1, (_PADDING_ID + 1, EMBEDDING_DIM)),
            rng.normal(0, window_dim**-0.5, (window_dim, NUM_FILTERS)),
            rng.normal(0, 1 / NUM_FILTERS, (NUM_FILTERS, HIDDEN_DIM)),
            np.zeros(HIDDEN_DIM),
            np.zeros(HIDDEN_DIM),
            np.array([log_odds]),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, counts = chunk_texts(texts)
        logits = np.empty(len(chunks))
        for start in range(0, len(chunks), _CHUNKS_PER_STEP):
            batch_slice = slice(start, start + _CHUNKS_PER_STEP)
            pooled = self._convolve(chunks[batch_slice])[1].max(axis=0)
            logits[batch_slice] = self._describe(pooled) @ self.output
        mean_logits = np.add.reduceat(logits, lengths_to_offsets(counts)[:-1]) / counts
        return _sigmoid(mean_logits + self.output_bias)

    def loss_and_gradient(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Self]:
        """Return the mean cross-entropy loss and its gradient.

        Every text must have the same number of consecutive chunks.
        """
        chunks_per_text = len(chunks) // len(labels)
        windows, feature_maps = self._convolve(chunks)
        max_positions = feature_maps.argmax(axis=0)
        rows = np.arange(len(chunks))[:, None]
        pooled = feature_maps[max_positions, rows, np.arange(NUM_FILTERS)]
        activations = self._describe(pooled)
        logits = (activations @ self.output).reshape(-1, chunks_per_text).mean(
            axis=1
        ) + self.output_bias
        loss = np.mean(np.logaddexp(0, logits) - labels * logits)

        d_chunk = np.repeat(_sigmoid(logits) - labels, chunks_per_text) / len(chunks)
        d_hidden = np.outer(d_chunk, self.output) * (1 - activations**2)
        d_pooled = d_hidden @ self.hidden.T
        # Max pooling propagates the gradient only to each filter's argmax window.
        d_windows = (d_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_DIM)
        byte_ids = sliding_window_view(chunks, FILTER_WIDTH, axis=1)[
            rows, max_positions
        ].ravel()
        d_embedding = [
            np.bincount(byte_ids, grad, _PADDING_ID + 1) for grad in d_windows.T
        ]
        return loss, ByteCNN(
            np.stack(d_embedding, axis=1),
            np.einsum("cfw,cf->wf", windows[max_positions, rows], d_pooled),
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_chunk @ activations,
            d_chunk.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and feature maps, indexed by position and then by chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_DIM
        ]
        windows = np.ascontiguousarray(windows.swapaxes(0, 1))
        return windows, windows @ self.filters

    def _describe(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


def fit(
    chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray, n_steps: int, seed: int
) -> ByteCNN:
    """Train with AdamW and learning rate decay. Both classes must be present.

    Each step samples a class-balanced batch of texts and a few random chunks from each. Some texts
    are augmented with a random letter permutation, so that the model learns structure from a small
    training set instead of memorizing its words.
    """
    rng = np.random.default_rng(seed)
    model = ByteCNN.untrained(rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in _BETAS
    )
    ids_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    offsets = lengths_to_offsets(counts)
    for step in range(1, n_steps + 1):
        text_ids = np.concatenate(
            [rng.choice(ids, _TEXTS_PER_CLASS) for ids in ids_by_class]
        )
        chunk_text_ids = np.repeat(text_ids, _CHUNKS_PER_TEXT)
        batch = chunks[offsets[chunk_text_ids] + rng.integers(counts[chunk_text_ids])]
        augment_mask = np.repeat(
            rng.random(len(text_ids)) < _AUGMENTATION_RATE, _CHUNKS_PER_TEXT
        )
        batch[augment_mask] = _random_letter_permutation(rng)[batch[augment_mask]]
        _, grads = model.loss_and_gradient(batch, labels[text_ids].astype(np.float32))
        lr = _LEARNING_RATE * min(1, 2 * (1 - step / n_steps))
        bias_correction = np.sqrt(1 - _BETAS[1] ** step) / (1 - _BETAS[0] ** step)
        for param, grad, m, v in zip(
            model, grads, first_moments, second_moments, strict=True
        ):
            m += (1 - _BETAS[0]) * (grad - m)
            v += (1 - _BETAS[1]) * (grad**2 - v)
            param -= lr * (
                bias_correction * m / (np.sqrt(v) + 1e-8) + _WEIGHT_DECAY * param
            )
    return model


def _random_letter_permutation(rng: np.random.Generator) -> np.ndarray:
    """Return a lookup table that randomly permutes the ASCII letters, preserving case."""
    table = np.arange(_PADDING_ID + 1)
    permutation = rng.permutation(26)
    for base in b"aA":
        table[base : base + len(permutation)] = base + permutation
    return table


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
