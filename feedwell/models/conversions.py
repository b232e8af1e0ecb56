"""Predict the number of conversions per ad.

Each campaign's conversion rate is estimated from its historical ads. A log-scale linear regression
combines that rate with the ad's own reach and spend. For campaigns with no history, predictions
use reach and spend alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from feedwell.feeds import ADS, AD_COUNTER_COLUMNS
from feedwell.functions.numbers import is_finite, safe_ratio
from feedwell.models.linear import LinearCoefficients
from feedwell.operators.skew import skew_join
from feedwell.operators.validation import filter_with_event_time
from feedwell.session import checkpoint, run_with_metrics

# Ads vary within a campaign, so each extra click on one ad adds less information about the
# campaign's rate. At this click count, the average weight per click is 0.5.
_HALF_WEIGHT_CLICKS = 300
# Pseudo-count of clicks used to smooth each campaign's rate toward the overall rate.
_PRIOR_CLICKS = 30
# Cap on the log prediction so that exponentiating it does not overflow.
_MAX_LOG_PREDICTION = 709.0


def filter_valid_ads(ads: DataFrame) -> DataFrame:
    """Keep cleaned ads with an event time, finite spend, and no negative counters or spend."""
    return filter_with_event_time(
        ads.where(is_finite(col("spend")) & (least(*AD_COUNTER_COLUMNS, "spend") >= 0)),
        ADS,
    )


def _rate_contributions() -> tuple[Column, Column]:
    """Return the weighted clicks and conversions that an ad contributes to its campaign's rate.

    Ads with more conversions than clicks contribute nothing.
    """
    is_valid = col("conversions") <= col("clicks")
    weighted_clicks = col("clicks") / (1 + col("clicks") / _HALF_WEIGHT_CLICKS)
    clicks = when(is_valid, weighted_clicks).otherwise(0)
    return clicks, clicks * safe_ratio(col("conversions"), col("clicks"))


def _build_features(
    campaign_clicks: Column, campaign_conversions: Column, overall_rate: float
) -> list[Column]:
    smoothed_rate = (campaign_conversions + _PRIOR_CLICKS * overall_rate) / (
        campaign_clicks + _PRIOR_CLICKS
    )
    prior_weight = _PRIOR_CLICKS / (campaign_clicks + _PRIOR_CLICKS)
    log_expected = log1p(col("clicks") * greatest(smoothed_rate, lit(0.0)))
    log_clicks, log_spend, log_impressions = (
        log1p(name) for name in ("clicks", "spend", "impressions")
    )
    base_features = [
        log_expected,
        log_clicks,
        log_spend,
        log_spend * log_spend,
        log_impressions,
    ]
    return [
        *base_features,
        prior_weight,
        *[prior_weight * feature for feature in base_features],
    ]


@dataclass(frozen=True)
class ConversionModel:
    """Conversion regression model, with per-campaign history kept in a distributed DataFrame."""

    campaigns: DataFrame
    overall_rate: float
    log_conversions: LinearCoefficients

    @classmethod
    def fit(cls, ads: DataFrame) -> ConversionModel:
        """Fit on valid ads, using a leave-one-out campaign rate for each ad."""
        clicks, conversions = _rate_contributions()
        campaign_totals = ads.groupBy("campaign_id").agg(
            F.sum(clicks).alias("clicks_seen"),
            F.sum(conversions).alias("conversions_seen"),
        )
        campaigns, metrics = run_with_metrics(
            checkpoint,
            campaign_totals,
            campaigns=count("*"),
            rate=safe_ratio(F.sum("conversions_seen"), F.sum("clicks_seen")),
        )
        if not metrics["campaigns"]:
            return cls(campaigns, 0.0, LinearCoefficients(0.0))
        features = _build_features(
            col("clicks_seen") - clicks,
            col("conversions_seen") - conversions,
            metrics["rate"],
        )
        examples = checkpoint(skew_join(ads, campaigns, ["campaign_id"]))
        solver = LinearRegression(solver="normal", regParam=1e-3)
        coefficients = LinearCoefficients.fit(
            solver, examples, features, log1p("conversions")
        )
        return cls(campaigns, metrics["rate"], coefficients)

    def predict(self, ads: DataFrame) -> DataFrame:
        """Add a finite, non-negative ``predicted`` column. Does not use ``conversions``."""
        history_cols = [
            coalesce(name, lit(0)) for name in ("clicks_seen", "conversions_seen")
        ]
        log_prediction = self.log_conversions(
            _build_features(*history_cols, self.overall_rate)
        )
        clipped = least(greatest(log_prediction, lit(0.0)), lit(_MAX_LOG_PREDICTION))
        with_history = skew_join(ads, self.campaigns, ["campaign_id"], "left")
        return with_history.select(*ads.columns, expm1(clipped).alias("predicted"))
