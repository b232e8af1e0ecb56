"""Holdout evaluation metrics for the models, computed with pandas and DuckDB."""

import numpy as np
import pandas as pd

from feedwell.shop import TRAINING_END
from feedwell.sql_checks import SqlChecks
from tests.support.compare import run_sql


def table(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(SqlChecks.load().statement(name), data_dir).to_pandas()


def _split(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    cutoff = pd.Timestamp(TRAINING_END)
    return df[df.event_time < cutoff], df[df.event_time >= cutoff]


def _rank_by_frequency(values: pd.Series) -> list[str]:
    counts = values.value_counts().sort_index()
    return list(counts.sort_values(ascending=False, kind="stable").index)


def compute_roc_auc(predictions: pd.DataFrame) -> float:
    positives = predictions.failed.sum()
    rank_sum = predictions.probability.rank()[predictions.failed].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(predictions) - positives)
    )


def compute_error_ratio_to_baseline(predictions: pd.DataFrame, data_dir: str) -> float:
    """Return the RMSLE of predicted conversions divided by that of a global-rate baseline."""
    ads = table("read_ads", data_dir).query("violations == ''")
    metrics = ads[
        ["impression_count", "click_count", "conversion_count", "spend_value"]
    ]
    train, _ = _split(ads[((metrics >= 0) & np.isfinite(metrics)).all(axis=1)])
    baseline_rate = train.conversion_count.sum() / train.click_count.sum()
    join_keys = ["ad_id", "campaign_id"]
    holdout = predictions.merge(ads[[*join_keys, "click_count"]], on=join_keys)

    def compute_rmsle(predicted: pd.Series) -> float:
        return np.sqrt(
            np.mean((np.log1p(predicted) - np.log1p(holdout.conversions)) ** 2)
        )

    return compute_rmsle(holdout.predicted) / compute_rmsle(
        holdout.click_count * baseline_rate
    )


def compute_cluster_fit(customers: pd.DataFrame) -> tuple[float, float]:
    """Return the share of customers nearest their own centroid and the unexplained variance ratio."""
    features = np.column_stack(
        [customers.idle_days, np.log(customers[["purchases", "revenue"]])]
    )
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = customers.segment.to_numpy() - 1
    centroids = np.array(
        [scaled[labels == segment].mean(axis=0) for segment in range(labels.max() + 1)]
    )
    sq_distances = ((scaled[:, None, :] - centroids) ** 2).sum(axis=2)
    unexplained_ratio = (
        sq_distances[np.arange(len(labels)), labels].sum() / (scaled**2).sum()
    )
    return np.mean(sq_distances.argmin(axis=1) == labels), unexplained_ratio


def compute_lift_over_best_sellers(
    recommendations: pd.DataFrame, data_dir: str
) -> float:
    """Return the customer hit rate relative to recommending the top 10 unpurchased best sellers."""
    train, holdout = _split(table("purchases", data_dir))
    best_sellers = _rank_by_frequency(
        train.drop_duplicates(["customer_id", "product_id"]).product_id
    )
    train_items, holdout_items, recommended_items = (
        df.groupby("customer_id").product_id.agg(set)
        for df in (train, holdout, recommendations)
    )
    model_hits = baseline_hits = 0
    for customer in train_items.index.intersection(holdout_items.index):
        purchased = train_items[customer]
        candidates = [
            product
            for product in best_sellers[: len(purchased) + 10]
            if product not in purchased
        ]
        baseline_hits += not holdout_items[customer].isdisjoint(candidates[:10])
        model_hits += not holdout_items[customer].isdisjoint(
            recommended_items.get(customer, ())
        )
    return model_hits / baseline_hits


def compute_lift_over_common_tags(suggestions: pd.DataFrame, data_dir: str) -> float:
    """Return the post hit rate relative to suggesting the three most frequent tags."""
    posts = table("read_posts", data_dir)[["_id", "post_id"]]
    train, holdout = _split(table("post_tags", data_dir).merge(posts))
    baseline_hits = holdout[
        holdout.tag.isin(_rank_by_frequency(train.tag)[:3])
    ].post_id.nunique()
    return holdout.merge(suggestions).post_id.nunique() / baseline_hits


def compute_topic_tag_agreement(topics: pd.DataFrame, data_dir: str) -> float:
    """Return the lower of topic purity and inverse purity over the 12 most frequent tags."""
    posts = table("read_posts", data_dir)[["_id", "post_id"]]
    tagged_posts = table("post_tags", data_dir).merge(posts).merge(topics)
    top_tag_posts = tagged_posts[
        tagged_posts.tag.isin(_rank_by_frequency(tagged_posts.tag)[:12])
    ]
    counts = pd.crosstab(top_tag_posts.tag, top_tag_posts.topic)
    # Measure purity in both directions to penalize assigning every post to one topic.
    return min(counts.max(axis=0).sum(), counts.max(axis=1).sum()) / len(top_tag_posts)
