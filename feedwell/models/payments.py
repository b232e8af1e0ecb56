"""Predict payment failures with logistic regression on method, amount, quantity and time of day."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    lit,
    log,
    log2,
    lower,
    rint,
    trim,
    when,
)

from feedwell.feeds import TRANSACTIONS
from feedwell.functions.times import SECONDS_PER_HOUR, period_number
from feedwell.models.linear import LinearCoefficients
from feedwell.operators.dedup import keep_first
from feedwell.operators.skew import lookup_join
from feedwell.operators.validation import filter_with_event_time, is_completed
from feedwell.session import checkpoint, run_with_row_count, run_with_metrics

# Pseudo-count of payments used to smooth each method's failure rate toward the overall rate.
_PRIOR_PAYMENTS = 30
_PARTS_OF_DAY = 8


def get_settled_payments(transactions: DataFrame) -> DataFrame:
    """Return the first completed or failed row with an event time for each cleaned transaction."""
    is_failed = col("transaction_status") == "Failed"
    settled = filter_with_event_time(
        transactions.where(is_completed() | is_failed), TRANSACTIONS
    ).select(
        "transaction_id",
        "_id",
        is_failed.alias("failed"),
        "event_time",
        "payment_method",
        "total_amount",
        "quantity",
    )
    return keep_first(settled, ["transaction_id"], ["_id"])


def _bucketed_features() -> dict[str, Column]:
    """Return features bucketed into a few thousand combinations, regardless of payment volume."""
    part_of_day = (
        period_number(col("event_time"), 24 * SECONDS_PER_HOUR // _PARTS_OF_DAY)
        % _PARTS_OF_DAY
    )
    return {
        "method": lower(trim("payment_method")),
        "part_of_day": part_of_day,
        "log_amount": rint(log("total_amount") * 10) / 10,
        "log_quantity": rint(log2("quantity")),
    }


def _build_features() -> list[Column]:
    return [
        coalesce("method_risk", lit(0.0)),
        *[col("part_of_day") == bucket for bucket in range(_PARTS_OF_DAY)],
        col("log_amount"),
        col("log_quantity"),
    ]


def _compute_method_risks(bucket_counts: DataFrame, overall_rate: float) -> DataFrame:
    """Compute each method's smoothed log odds ratio of failure relative to all payments."""
    failures = (
        F.sum(col("failed").cast("int") * col("count")) + _PRIOR_PAYMENTS * overall_rate
    )
    odds = failures / (F.sum("count") + _PRIOR_PAYMENTS - failures)
    return bucket_counts.groupBy("method").agg(
        log(odds * (1 - overall_rate) / overall_rate).alias("method_risk")
    )


@dataclass(frozen=True)
class FailureModel:
    """Model of the log odds of payment failure; intercept-only if trained on a single class.

    Payment methods are free text, so their risks are kept in a DataFrame with one row per method.
    """

    methods: DataFrame
    method_count: int
    log_odds: LinearCoefficients

    @classmethod
    def fit(cls, payments: DataFrame) -> FailureModel:
        """Fit on settled payments in one pass; the solver iterates over count-weighted buckets."""
        bucket_counts, metrics = run_with_metrics(
            checkpoint,
            payments.withColumns(_bucketed_features())
            .groupBy("failed", *_bucketed_features())
            .count(),
            failures=F.sum(when(col("failed"), col("count"))),
            successes=F.sum(when(~col("failed"), col("count"))),
        )
        failures = metrics["failures"] or 0
        successes = metrics["successes"] or 0
        overall_rate = (failures + 1) / (failures + successes + 2)
        method_risks, method_count = run_with_row_count(
            checkpoint, _compute_method_risks(bucket_counts, overall_rate)
        )
        if not (failures and successes):
            return cls(
                method_risks,
                method_count,
                LinearCoefficients(math.log(overall_rate / (1 - overall_rate))),
            )

        # Regularization acts as a fixed prior on each weight, so it weakens as the data grows.
        solver = LogisticRegression(
            weightCol="count",
            regParam=4 / (failures + successes),
            standardization=False,
            tol=1e-5,
        )
        examples = lookup_join(bucket_counts, method_risks, method_count, ["method"])
        label = col("failed")
        coefficients = LinearCoefficients.fit(
            solver, examples, _build_features(), label.cast("double")
        )
        return cls(method_risks, method_count, coefficients)

    def score(self, payments: DataFrame) -> DataFrame:
        """Add each payment's ``probability`` of failure."""
        probability = 1 / (1 + exp(-self.log_odds(_build_features())))
        with_features = payments.withColumns(_bucketed_features())
        with_risks = lookup_join(
            with_features, self.methods, self.method_count, ["method"], "left"
        )
        return with_risks.select(*payments.columns, probability.alias("probability"))
