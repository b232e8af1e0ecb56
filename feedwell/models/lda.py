"""Latent Dirichlet allocation using batch variational Bayes, optimized for many short documents.

Spark's solver runs inference one document at a time, so overhead dominates on short documents.
Here each task vectorizes inference over thousands, and a shuffle aggregates the expected counts.

Each document is a row with ``slots`` (the vocabulary indices of its words) and ``weights``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With sparse priors, short documents would get stuck on their initial topic.
DOCUMENT_PRIOR = 1.0
TOPIC_PRIOR = 0.5

# Convergence threshold on the mean absolute change in a document's topic weights per iteration.
_TOLERANCE = 1e-3
# Target size (words x topics) of an inference block, chosen to fit in the CPU cache.
_BLOCK_CELLS = 1 << 18
# Up to this document length, float32 rounding error is well below the tolerance.
_SHORT_DOCUMENT_WORDS = 128


@dataclass(frozen=True)
class TopicModel:
    """LDA model holding the topic-word ``counts`` matrix, including the prior."""

    counts: np.ndarray

    def refitted(self, documents: DataFrame) -> TopicModel:
        """Return the model after one full-batch EM iteration over all words of all documents."""
        likelihoods = self._likelihoods()
        likelihoods_bc = documents.sparkSession.sparkContext.broadcast(likelihoods)
        topic_cols = [f"topic_{number}" for number in range(len(likelihoods))]

        def compute_partition_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(likelihoods_bc.value.shape)
            for batch in batches:
                for _, word_ids, weights in _batch_by_length(
                    *batch.columns, len(totals)
                ):
                    _accumulate_expected_counts(
                        totals, likelihoods_bc.value, word_ids, weights
                    )
            active_ids = np.flatnonzero(totals.any(axis=0))
            yield pa.record_batch(
                [active_ids, *totals[:, active_ids]], ["slot", *topic_cols]
            )

        schema = ", ".join(["slot bigint", *(f"{name} double" for name in topic_cols)])
        partition_stats = documents.select("slots", "weights").mapInArrow(
            compute_partition_stats, schema
        )
        active_ids, *topic_sums = (
            partition_stats.groupBy("slot").sum(*topic_cols).toArrow().columns
        )
        likelihoods_bc.destroy()
        sufficient_stats = np.zeros(likelihoods.shape)
        sufficient_stats[:, active_ids.to_numpy()] = [
            column.to_numpy() for column in topic_sums
        ]
        return TopicModel(TOPIC_PRIOR + likelihoods * sufficient_stats)

    def mix(self, documents: DataFrame) -> Column:
        """Return each document's topic distribution, or all zeros for an empty document."""
        likelihoods_bc = documents.sparkSession.sparkContext.broadcast(
            self._likelihoods()
        )
        num_topics = len(self.counts)

        def infer_topic_distributions(
            word_id_lists: pa.Array, weight_lists: pa.Array
        ) -> pa.Array:
            distributions = np.zeros((len(word_id_lists), num_topics))
            for row_indices, word_ids, weights in _batch_by_length(
                word_id_lists, weight_lists, num_topics
            ):
                posterior = _infer_posterior(
                    likelihoods_bc.value.take(word_ids, axis=1), weights
                ).astype(float)
                distributions[row_indices] = (posterior / posterior.sum(axis=0)).T
            offsets = np.arange(0, distributions.size + 1, num_topics, dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, distributions.ravel())

        return arrow_udf(infer_topic_distributions, "array<double>")("slots", "weights")

    def _likelihoods(self) -> np.ndarray:
        """Return exp(E[log beta]), the geometric mean of each word's probability in each topic."""
        topic_totals = self.counts.sum(axis=1, keepdims=True)
        return np.ascontiguousarray(
            _exp_digamma(self.counts) / _exp_digamma(topic_totals), np.float32
        )


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) via the asymptotic series at x + 2, within 2e-5 for x >= 0.5."""
    result = values + 1.5
    inverse = 1 / result
    inverse_sq = inverse * inverse
    result += inverse * (
        1 / 24 + inverse_sq * (inverse_sq * (10313 / 2903040) - 37 / 5760)
    )
    result *= np.exp((-1 - 2 * values) / (values * (values + 1)))
    return result


def _batch_by_length(
    word_id_lists: pa.Array, weight_lists: pa.Array, num_topics: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, word IDs, weights) for blocks of documents with similar lengths.

    Word IDs and weights have one column per document. Shorter documents are padded with
    zero-weight words.
    """
    lengths = word_id_lists.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    word_ids = word_id_lists.flatten().to_numpy()
    weights = weight_lists.flatten().to_numpy()
    nonempty_rows = np.flatnonzero(lengths)
    length_buckets = np.ceil(2 * np.log2(lengths[nonempty_rows]))
    for bucket in np.unique(length_buckets):
        bucket_rows = nonempty_rows[length_buckets == bucket]
        bucket_rows = bucket_rows[np.argsort(lengths[bucket_rows])]
        block_size = max(
            _BLOCK_CELLS // (num_topics * int(lengths[bucket_rows[-1]])), 1
        )
        for row_indices in np.split(
            bucket_rows, range(block_size, len(bucket_rows), block_size)
        ):
            positions = np.arange(lengths[row_indices[-1]])[:, None]
            is_word = positions < lengths[row_indices]
            flat_indices = starts[row_indices] + positions * is_word
            dtype = (
                np.float32 if len(positions) <= _SHORT_DOCUMENT_WORDS else np.float64
            )
            yield row_indices, word_ids[flat_indices].astype(np.intp), weights[
                flat_indices
            ].astype(dtype) * is_word


def _infer_posterior(likelihoods: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Infer each document's Dirichlet posterior over topics.

    ``likelihoods`` has shape (topics, words, documents). Each posterior is recorded at the
    iteration where it converges, so it is independent of the other documents in the block.
    """
    gamma = np.ones((len(likelihoods), weights.shape[1]), weights.dtype)
    posterior = np.empty_like(gamma)
    doc_indices, is_active = np.arange(weights.shape[1]), np.ones(
        weights.shape[1], bool
    )
    while len(doc_indices):
        topic_weights = _exp_digamma(gamma)
        prev_gamma = gamma
        scaled = weights / np.einsum("twd,td->wd", likelihoods, topic_weights)
        gamma = DOCUMENT_PRIOR + topic_weights * np.einsum(
            "twd,wd->td", likelihoods, scaled
        )
        exceeds_tolerance = np.abs(gamma - prev_gamma).sum(axis=0) > _TOLERANCE * len(
            gamma
        )
        converged = np.flatnonzero(is_active & ~exceeds_tolerance)
        posterior[:, doc_indices[converged]] = gamma[:, converged]
        is_active &= exceeds_tolerance
        if 2 * np.count_nonzero(is_active) <= len(doc_indices):
            likelihoods, weights, gamma, doc_indices, is_active = [
                array.compress(is_active, axis=-1)
                for array in (likelihoods, weights, gamma, doc_indices, is_active)
            ]
    return posterior


def _accumulate_expected_counts(
    totals: np.ndarray,
    likelihoods: np.ndarray,
    word_ids: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Add a block's expected topic-word counts, each divided by its likelihood, to ``totals``."""
    block_likelihoods = likelihoods.take(word_ids, axis=1)
    topic_weights = _exp_digamma(_infer_posterior(block_likelihoods, weights))
    scaled = weights / np.einsum("twd,td->wd", block_likelihoods, topic_weights)
    for total, topic_weight in zip(totals, topic_weights, strict=True):
        total += np.bincount(
            word_ids.ravel(), (scaled * topic_weight).ravel(), len(total)
        )
