"""Score text quality with a small byte-level convolutional network.

Each text is split into chunks that overlap by the filter width minus one, so every convolution
window fits within a chunk. Filter activations are max-pooled per chunk and passed through a hidden
layer. The mean of the resulting chunk embeddings gives one probability per text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from feedwell.llm.learning import Adam, count_labels, sample_features, sigmoid
from feedwell.llm.tasks import Columns, annotate, share
from feedwell.llm.texts import (
    sizes_to_offsets,
    split_at_offsets,
    concat_ranges,
    to_utf8_buffer,
)

CHUNK_BYTES = 128
FILTER_BYTES = 4

_FILTERS, _HIDDEN = 32, 16
_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
# UTF-8 never uses this byte.
_PADDING_BYTE = 0xFF
_CHUNKS_PER_BLOCK = 32
_BATCH_TEXTS = 32
_BATCH_CHUNKS = 8
_LEARNING_RATE = 0.02


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per chunk, and each text's chunk count (at least one)."""
    data, offsets = to_utf8_buffer(texts)
    counts = np.maximum(-(-(np.diff(offsets) - FILTER_BYTES + 1) // _STRIDE), 1)
    starts = np.repeat(offsets[:-1], counts) + _STRIDE * concat_ranges(
        np.zeros_like(counts), counts
    )
    padded = np.frombuffer(data + bytes(CHUNK_BYTES), np.uint8)
    chunks = sliding_window_view(padded, CHUNK_BYTES)[starts]
    chunks[
        np.arange(CHUNK_BYTES) >= (np.repeat(offsets[1:], counts) - starts)[:, None]
    ] = _PADDING_BYTE
    return chunks, counts


def _sample_chunks_evenly(texts: pa.Array, most: int) -> Columns:
    """Sample up to ``most`` evenly spaced chunks across each text."""
    chunks, counts = split_into_chunks(texts)
    n_sampled = np.minimum(counts, most)
    positions = (concat_ranges(np.zeros_like(n_sampled), n_sampled) + 0.5) * np.repeat(
        counts / n_sampled, n_sampled
    )
    rows = np.repeat(sizes_to_offsets(counts)[:-1], n_sampled) + positions.astype(
        np.int64
    )
    return [
        split_at_offsets(
            chunks[rows].ravel(), CHUNK_BYTES * sizes_to_offsets(n_sampled)
        )
    ]


@dataclass(frozen=True)
class QualityClassifier:
    """A byte-level CNN text classifier, with weights keyed by name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> QualityClassifier:
        """Create a model with random filters and a zero output layer, so every text scores 0.5."""
        weights = {
            "filters": rng.normal(0, 0.2, (FILTER_BYTES, 256, _FILTERS)),
            "hidden": rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
            "hidden_bias": np.zeros(_HIDDEN),
            "output": np.zeros(_HIDDEN),
            "output_bias": np.zeros(1),
        }
        weights["hidden"] -= weights["hidden"].mean(axis=0)
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_examples: int = 6000,
        max_chunks: int = 24,
        steps: int = 600,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on ``text`` and a ``label`` of 0 or 1, ignoring unlabelled rows.

        Training samples at most ``max_examples`` texts and up to ``max_chunks`` evenly spaced
        chunks from each. With no examples, every score is 0.5.
        """
        sample_chunks = partial(_sample_chunks_evenly, most=max_chunks)
        label_counts = count_labels(examples)
        sample = sample_features(
            examples, label_counts, max_examples, sample_chunks, "chunks binary"
        )
        rng = np.random.default_rng(seed)
        model = cls.untrained(rng)
        if len(sample):
            model._train(sample, steps, rng)
        return model

    def _train(self, sample: pa.Table, steps: int, rng: np.random.Generator) -> None:
        chunks = np.frombuffer(
            to_utf8_buffer(sample["chunks"].combine_chunks())[0], np.uint8
        )
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        counts = pc.binary_length(sample["chunks"]).to_numpy() // CHUNK_BYTES
        offsets = sizes_to_offsets(counts)
        labels = sample["label"].to_numpy()
        sampling_weights = 1 / np.bincount(labels)[labels]
        optimiser = Adam(self.weights)
        for step in range(steps):
            batch = rng.choice(
                len(labels), _BATCH_TEXTS, p=sampling_weights / sampling_weights.sum()
            )
            n_sampled = np.minimum(counts[batch], _BATCH_CHUNKS)
            positions = concat_ranges(np.zeros_like(n_sampled), n_sampled) + rng.random(
                n_sampled.sum()
            )
            positions = (
                positions * np.repeat(counts[batch] / n_sampled, n_sampled)
            ).astype(np.int64)
            batch_chunks = chunks[np.repeat(offsets[batch], n_sampled) + positions]
            learning_rate = _LEARNING_RATE * (1 - step / steps)
            optimiser.step(
                self.gradients(batch_chunks, n_sampled, labels[batch]), learning_rate
            )
        # Batches were class-balanced, so adjust the bias to restore the true class prior.
        negative_weight, positive_weight = (
            np.bincount(labels, sample["weight"].to_numpy(), 2) + 1
        )
        self.weights["output_bias"] += np.log(positive_weight / negative_weight)

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return filter activations by position and chunk. One-hot input makes this a lookup."""
        columns = chunks.T.astype(np.intp, order="C")
        first_table, *other_tables = self.weights["filters"]
        activations = first_table.take(columns[:_STRIDE], axis=0)
        for shift, table in enumerate(other_tables, 1):
            activations += table.take(columns[shift : shift + _STRIDE], axis=0)
        return activations

    def _combine(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the chunk embeddings, their mean per text, and each text's probability."""
        hidden = np.tanh(pooled @ self.weights["hidden"] + self.weights["hidden_bias"])
        means = (
            np.add.reduceat(hidden, sizes_to_offsets(counts)[:-1], dtype=float)
            / counts[:, None]
        )
        return (
            hidden,
            means,
            sigmoid(means @ self.weights["output"] + self.weights["output_bias"]),
        )

    def probabilities(self, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each text's probability of label 1, given the output of ``split_into_chunks``."""
        blocks = np.split(
            chunks, range(_CHUNKS_PER_BLOCK, len(chunks), _CHUNKS_PER_BLOCK)
        )
        pooled = np.concatenate(
            [self._responses(block).max(axis=0) for block in blocks]
        )
        return self._combine(pooled, counts)[-1]

    def gradients(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return mean cross-entropy gradients. Max pooling backpropagates only to the argmax."""
        activations = self._responses(chunks)
        pooled = activations.max(axis=0)
        hidden, means, probabilities = self._combine(pooled, counts)

        grad_logits = (probabilities - labels) / len(labels)
        grad_hidden = (
            np.repeat(grad_logits / counts, counts)[:, None] * self.weights["output"]
        )
        grad_hidden *= 1 - hidden**2
        grad_pooled = (grad_hidden @ self.weights["hidden"].T).ravel()
        positions = (activations == pooled).argmax(axis=0)
        rows = np.arange(len(chunks))[:, None]
        weight_indices = (
            chunks[rows, positions + shift].astype(np.intp) * _FILTERS
            + np.arange(_FILTERS)
            for shift in range(FILTER_BYTES)
        )
        grad_filters = [
            np.bincount(idx.ravel(), grad_pooled, 256 * _FILTERS)
            for idx in weight_indices
        ]
        return {
            "filters": np.reshape(grad_filters, self.weights["filters"].shape),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ means,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of good quality. An empty text is one chunk of padding."""
        model_bc = share(docs, self)
        return annotate(
            docs,
            lambda t: [model_bc.value.probabilities(*split_into_chunks(t))],
            "score double",
        )
