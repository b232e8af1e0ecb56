"""Detect crawlers and abusive clients as outliers from the site's baseline traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    percentile_approx,
    struct,
    when,
)

from feedwell.functions.times import SECONDS_PER_HOUR, period_number
from feedwell.operators.access_log import is_client_error
from feedwell.session import checkpoint

# Z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816
# Minimum standard deviation (log scale), so near-constant features do not flag small differences.
_MIN_DEVIATION = 0.5

_FEATURE_COLUMNS = (
    "hits",
    "active_hours",
    "peak_hourly_hits",
    "client_errors",
    "unreferred_hits",
)


def _build_visitor_profiles(hits: DataFrame) -> DataFrame:
    hourly_counts = hits.groupBy(
        "ip", "agent", period_number(col("event_time"), SECONDS_PER_HOUR)
    ).agg(
        count("*").alias("hits"),
        count_if(is_client_error()).alias("client_errors"),
        count_if(col("referrer").isin("-", "")).alias("unreferred_hits"),
    )
    return hourly_counts.groupBy("ip", "agent").agg(
        F.sum("hits").alias("hits"),
        count("*").alias("active_hours"),
        F.max("hits").alias("peak_hourly_hits"),
        F.sum("client_errors").alias("client_errors"),
        F.sum("unreferred_hits").alias("unreferred_hits"),
    )


def score_visitor_anomalies(hits: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return the features, anomaly ``score`` and ``is_abnormal`` flag per IP and user agent.

    The score is the visitor's highest robust z-score across the log-scaled features; ``reason``
    names that feature for flagged visitors. The median and standard deviation are estimated from
    percentiles over visitors, so even a client with a third of all hits has no more weight in the
    baseline than any other.
    """
    visitors = checkpoint(_build_visitor_profiles(hits))
    percentiles = [
        percentile_approx(log1p(name), [0.5, 0.9]).alias(name)
        for name in _FEATURE_COLUMNS
    ]
    baseline = visitors.agg(*percentiles).first()

    def score_feature(name: str) -> Column:
        median, p90 = baseline[name] or (0.0, 0.0)
        stddev = max((p90 - median) / _P90_Z_SCORE, _MIN_DEVIATION)
        score = (log1p(name) - median) / stddev
        return struct(score.alias("score"), lit(name).alias("trait"))

    top_feature = greatest(*map(score_feature, _FEATURE_COLUMNS))
    score = top_feature["score"]
    is_abnormal = top_feature["score"] > threshold
    return visitors.withColumns(
        {
            "score": score,
            "is_abnormal": is_abnormal,
            "reason": when(is_abnormal, top_feature["trait"]),
        }
    )
