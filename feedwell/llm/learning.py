"""Shared training utilities: label joins, bounded stratified sampling and an optimiser."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, xxhash64

from feedwell.llm.tasks import Columns, annotate, join_findings
from feedwell.session import run_with_row_count, spill


def join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return the ``text`` and binary ``label`` of each document labelled in ``label_col``.

    Null labels are ignored. If a ``doc_id`` has several labels, the maximum is used.
    """
    doc_labels = labels.select(
        "doc_id", (col(label_col).cast("int") > 0).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    doc_labels, row_count = run_with_row_count(spill, doc_labels)
    examples = join_findings(
        docs.select("doc_id", "text"), col("doc_id"), doc_labels, row_count, "inner"
    )
    return examples.drop("doc_id")


def count_labels(examples: DataFrame) -> np.ndarray:
    """Return the number of examples with label 0 and with label 1."""
    return np.array(
        examples.agg(*(count_if(col("label") == n) for n in (0, 1))).first()
    )


def sample_features(
    examples: DataFrame,
    label_counts: np.ndarray,
    max_examples: int,
    extract_features: Callable[[pa.Array], Columns],
    schema: str,
) -> pa.Table:
    """Collect features for a stratified sample of up to ``max_examples`` distinct examples.

    Each label gets half of the limit. Examples are sampled and ordered by text hash, so the result
    does not depend on partitioning. Each row has its ``label`` and a ``weight`` that restores the
    class distribution in ``label_counts``.
    """
    max_per_label = max(max_examples // 2, 1)
    fractions = (max_per_label / np.maximum(label_counts, 1)).tolist()
    sampled = examples.where(col("label").isin(0, 1)).select(
        "text", col("label").cast("int"), xxhash64("text").alias("ticket")
    )
    # The first predicate does not use the label, so it can be pushed down below any label join.
    unit_hash = col("ticket") / 2.0**64 + 0.5
    sampled = sampled.where(
        (unit_hash <= max(fractions)) & (unit_hash <= lit(fractions)[col("label")])
    )
    features = annotate(sampled, extract_features, schema).drop("text")
    features = spill(features.dropDuplicates(["label", "ticket"]))
    by_label = (features.where(col("label") == label) for label in (0, 1))
    samples = [df.orderBy("ticket").limit(max_per_label).toArrow() for df in by_label]
    sizes = np.array([len(sample) for sample in samples])
    weights = (
        label_counts / np.maximum(sizes, 1) * sizes.sum() / max(label_counts.sum(), 1)
    )
    return pa.concat_tables(samples).append_column(
        "weight", pa.array(np.repeat(weights, sizes))
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser that updates weights in place (Kingma and Ba, ICLR 2015)."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        """Apply one update, changing each weight by roughly ``learning_rate``."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            # Without this epsilon, zero gradients let the moments decay into slow subnormal floats.
            gradient = gradient + 1e-15
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-7)
            )
