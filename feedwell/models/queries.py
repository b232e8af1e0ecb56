"""Named queries that train a model on a data directory and apply it.

Predictive models are trained on events before ``training_end`` and applied to the rest (the
holdout set).
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedwell.feeds import ADS, AD_COUNTER_COLUMNS, POSTS, TRANSACTIONS
from feedwell.functions.times import day_start
from feedwell.models import (
    conversions,
    payments,
    posts,
    recommendations,
    segments,
    visitors,
)
from feedwell.operators.validation import filter_with_event_time
from feedwell.session import checkpoint
from feedwell.shop import TRAINING_END
from feedwell.sources.dataset import Dataset


def _split(rows: DataFrame, training_end: date) -> tuple[DataFrame, DataFrame]:
    checkpointed = checkpoint(rows)
    is_training = col("event_time") < day_start(training_end)
    return checkpointed.where(is_training), checkpointed.where(~is_training)


def predict_payment_failure(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Return the failure probability and actual outcome of each holdout payment."""
    settled = payments.get_settled_payments(
        Dataset(spark, data_dir).clean(TRANSACTIONS)
    )
    train, holdout = _split(settled, training_end)
    scored = payments.FailureModel.fit(train).score(holdout)
    return scored.select("transaction_id", "_id", "failed", "probability")


def predict_ad_conversions(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Return the predicted and reported conversions of each holdout ad."""
    ads = Dataset(spark, data_dir).clean(
        ADS, *ADS.dedup_key, "timestamp", *AD_COUNTER_COLUMNS, "spend"
    )
    train, holdout = _split(conversions.filter_valid_ads(ads), training_end)
    predicted = conversions.ConversionModel.fit(train).predict(holdout)
    return predicted.select("ad_id", "campaign_id", "conversions", "predicted")


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(Dataset(spark, data_dir).purchases())


def recommend_products(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Recommend ten products per customer that they had not bought before ``training_end``."""
    train = (
        Dataset(spark, data_dir)
        .purchases()
        .where(col("event_time") < day_start(training_end))
    )
    return recommendations.recommend(train)


def suggest_hashtags(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Suggest three hashtags for each holdout post, based only on its text."""
    clean_posts = Dataset(spark, data_dir).clean(
        POSTS, "post_id", "timestamp", "text", "hashtags"
    )
    return posts.suggest_hashtags(
        *_split(filter_with_event_time(clean_posts, POSTS), training_end)
    )


def discover_post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean post's dominant topic and that topic's top terms."""
    return posts.discover_topics(
        Dataset(spark, data_dir).clean(POSTS, "post_id", "text")
    )


def detect_abnormal_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's browsing features, flagging crawlers and abusive clients."""
    return visitors.score_visitor_anomalies(Dataset(spark, data_dir).hits())
