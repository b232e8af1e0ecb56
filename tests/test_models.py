"""Tests for model accuracy on held-out data and correctness on very small datasets."""

import random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from feedwell.models import lda, queries
from feedwell.models.posts import discover_topics
from tests.support import scores
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    make_ad,
    make_hit,
    make_post,
    make_transaction,
    write_dataset,
)

LATER_OFFSET_SECONDS = 30 * 86_400


def test_payment_failure_model_meets_auc_threshold(spark, sample_data):
    scored = queries.predict_payment_failure(spark, sample_data).toPandas()
    assert scored.transaction_id.is_unique and scored.probability.between(0, 1).all()
    assert scores.compute_roc_auc(scored) >= 0.70


def test_each_holdout_transaction_is_scored_once_by_its_first_settled_row(
    spark, tmp_path
):
    rows = [
        make_transaction(1),
        make_transaction(2, transaction_status="Failed"),
        make_transaction(3, LATER_OFFSET_SECONDS, transaction_id="t2"),
        make_transaction(
            4, LATER_OFFSET_SECONDS, transaction_id="x", transaction_status="Pending"
        ),
        make_transaction(
            5,
            LATER_OFFSET_SECONDS,
            transaction_id="x",
            transaction_status="Failed",
            payment_method="New",
        ),
        make_transaction(6, LATER_OFFSET_SECONDS, transaction_id="x"),
    ]
    data = write_dataset(tmp_path, transactions_raw=rows)
    [scored] = queries.predict_payment_failure(spark, data).collect()
    assert scored[:3] == ("x", "5", True) and 0 < scored.probability < 1


def test_conversion_model_beats_flat_rate_baseline(spark, sample_data):
    predictions = queries.predict_ad_conversions(spark, sample_data).toPandas()
    assert (
        np.isfinite(predictions.predicted).all() and (predictions.predicted >= 0).all()
    )
    assert scores.compute_error_ratio_to_baseline(predictions, sample_data) <= 0.85


def test_holdout_conversions_do_not_leak_into_predictions(spark, tmp_path):
    def predict(conversions: str):
        rows = [make_ad(n, clicks=str(10 * n), conversions=str(n)) for n in range(9)]
        rows += [
            make_ad(10, LATER_OFFSET_SECONDS, conversions=conversions),
            make_ad(11, LATER_OFFSET_SECONDS, campaign_id="new", spend="1e300"),
        ]
        data = write_dataset(tmp_path / conversions, ad_campaign_raw=rows)
        return (
            queries.predict_ad_conversions(spark, data)
            .select("ad_id", "predicted")
            .collect()
        )

    baseline = predict("0")
    assert len(baseline) == 2 and all(
        0 <= row.predicted < float("inf") for row in baseline
    )
    assert_same_rows(predict("50"), baseline)


def test_segments_are_compact_and_numbered_by_revenue(spark, sample_data):
    customers = queries.segment_customers(spark, sample_data).toPandas()
    nearest_centroid_rate, unexplained_variance = scores.compute_cluster_fit(customers)
    assert set(customers.segment) == {1, 2, 3, 4, 5}
    assert nearest_centroid_rate >= 0.95 and unexplained_variance <= 0.38
    assert (
        np.log(customers.revenue)
        .groupby(customers.segment)
        .mean()
        .is_monotonic_decreasing
    )


def test_fewer_customers_than_segments(spark, tmp_path):
    rows = [
        make_transaction(1),
        make_transaction(2),
        make_transaction(3, 43_200, customer_id="c2"),
    ]
    segments_df = queries.segment_customers(
        spark, write_dataset(tmp_path, transactions_raw=rows)
    )
    assert_same_rows(segments_df, [("c1", 1, 2, 21.0, 1), ("c2", 0, 1, 10.5, 2)])


def test_recommendations_beat_best_seller_baseline(spark, sample_data):
    recommendations = queries.recommend_products(spark, sample_data).toPandas()
    assert scores.compute_lift_over_best_sellers(recommendations, sample_data) >= 1.2


def test_recommends_up_to_ten_unpurchased_products_per_customer(
    spark, awkward_data, hot_keys
):
    history = scores.table("purchases", awkward_data).query("event_time < '2025-04-14'")
    recommendations = queries.recommend_products(spark, awkward_data).toPandas()
    assert set(recommendations.customer_id) <= set(history.customer_id)
    for customer_id, purchased in history.groupby("customer_id").product_id:
        customer_recs = recommendations[recommendations.customer_id == customer_id]
        candidates = set(history.product_id) - set(purchased)
        assert (
            customer_recs.product_id.is_unique
            and set(customer_recs.product_id) <= candidates
        )
        assert sorted(customer_recs.position) == list(
            range(1, min(10, len(candidates)) + 1)
        )


def test_hashtag_suggestions_beat_popularity_baseline(spark, sample_data):
    suggestions = queries.suggest_hashtags(spark, sample_data).toPandas()
    assert (suggestions.groupby("post_id").tag.nunique() == 3).all()
    assert scores.compute_lift_over_common_tags(suggestions, sample_data) >= 2


def test_hashtag_suggestions_use_only_non_hashtag_words_as_features(spark, tmp_path):
    rows = [
        make_post(1, text="green leaves", hashtags=["Tea"]),
        make_post(2, text="dark beans", hashtags=["coffee"]),
        make_post(3, text="beans", hashtags=["coffee", None, ""]),
        make_post(4, LATER_OFFSET_SECONDS, text="Leaves!", hashtags=["coffee"]),
        make_post(
            5, LATER_OFFSET_SECONDS, text="#leaves #green", hashtags=["tea", "unseen"]
        ),
        make_post(6, LATER_OFFSET_SECONDS, text=""),
    ]
    suggestions_df = queries.suggest_hashtags(
        spark, write_dataset(tmp_path, social_data_raw=rows)
    )
    tags_by_post = {
        "p4": ["tea", "coffee"],
        "p5": ["coffee", "tea"],
        "p6": ["coffee", "tea"],
    }
    expected = [
        (post_id, *entry)
        for post_id, tags in tags_by_post.items()
        for entry in enumerate(tags, 1)
    ]
    assert_same_rows(suggestions_df, expected)


def test_topics_agree_with_held_out_hashtags(spark, sample_data):
    topics = queries.discover_post_topics(spark, sample_data).toPandas()
    assert sorted(topics.post_id) == sorted(
        scores.table("clean_social_posts", sample_data).post_id
    )
    assert scores.compute_topic_tag_agreement(topics, sample_data) >= 0.6
    posts = scores.table("clean_social_posts", sample_data)
    assert topics.merge(posts[posts.text.str.match("[A-Za-z]")]).topic.notna().all()


def test_topics_separate_a_dominant_theme_from_small_themes(spark, tmp_path):
    rng = random.Random(5)
    themes = ["big"] * 300 + [f"small{n % 10}" for n in range(700)]
    rows = []
    for n, theme in enumerate(themes):
        theme_words = " ".join(f"{theme}x{word}" for word in rng.sample(range(12), 6))
        rows.append(
            make_post(n, post_id=f"{theme}-{n}", text=f"the once{n} {theme_words}")
        )
    data = write_dataset(tmp_path, social_data_raw=rows)
    topics = queries.discover_post_topics(spark, data).toPandas()
    is_dominant = topics.post_id.str.startswith("big")
    assert topics.topic.notna().all()
    assert (topics.topic_words.str.startswith("big") == is_dominant).mean() >= 0.95


def test_topics_do_not_depend_on_how_posts_are_partitioned(spark):
    rng = random.Random(2)
    texts = [
        " ".join(f"t{n % 3}w{w}" for w in rng.sample(range(9), n % 7))
        for n in range(90)
    ]
    posts_df = spark.createDataFrame(enumerate(texts), "post_id bigint, text string")
    single_partition, multi_partition = (
        discover_topics(posts_df.repartition(count), topics=3, passes=3)
        .orderBy("post_id")
        .toPandas()
        for count in (1, 3)
    )
    assert list(single_partition.topic.notna()) == [bool(text) for text in texts]
    assert single_partition.drop(columns="confidence").equals(
        multi_partition.drop(columns="confidence")
    )
    np.testing.assert_allclose(
        single_partition.confidence, multi_partition.confidence, atol=1e-5
    )


@pytest.fixture
def weighted_documents(spark):
    rng, rows = random.Random(3), []
    for length in [*range(40), *[3000] * 30]:
        indices = sorted(rng.sample(range(4000), length))
        weights = [rng.random() for _ in indices]
        rows.append((indices, weights, Vectors.sparse(4000, indices, weights)))
    return spark.createDataFrame(rows, ["slots", "weights", "features"]).coalesce(1)


def test_lda_iteration_counts_every_word_once(weighted_documents):
    initial_model = lda.TopicModel(np.random.default_rng(0).uniform(0.5, 5, (4, 4000)))
    counts = initial_model.refitted(weighted_documents).counts - lda.TOPIC_PRIOR
    expected = sum(row.features.toArray() for row in weighted_documents.collect())
    np.testing.assert_allclose(counts.sum(axis=0), expected, rtol=1e-5)


def test_topic_distributions_match_mllib(weighted_documents):
    priors = {
        "docConcentration": [lda.DOCUMENT_PRIOR],
        "optimizeDocConcentration": False,
    }
    mllib_model = LDA(k=4, seed=0, maxIter=0, **priors).fit(weighted_documents)
    scored_df = mllib_model.transform(weighted_documents)
    distribution_col = lda.TopicModel(mllib_model.topicsMatrix().toArray().T).mix(
        scored_df
    )
    for actual, expected in scored_df.select(
        distribution_col, "topicDistribution"
    ).collect():
        np.testing.assert_allclose(actual, expected.toArray(), atol=2e-3)


def test_flags_crawler_and_scanner_as_abnormal_visitors(spark, tmp_path):
    rng = random.Random(0)
    shopper_hits = [
        make_hit(
            f"{n}-{step}",
            60 * step,
            ip=f"198.51.100.{n}",
            referrer="https://shop.example/home",
        )
        for n in range(150)
        for step in range(rng.randint(1, 12))
    ]
    crawler_hits = [make_hit(f"c{n}", 600 * n, ip="192.0.2.8") for n in range(1000)]
    scanner_hits = [
        make_hit(f"p{n}", n, ip="192.0.2.9", status=404, referrer="x")
        for n in range(60)
    ]
    data = write_dataset(tmp_path, logs_raw=shopper_hits + crawler_hits + scanner_hits)
    flagged_df = queries.detect_abnormal_visitors(spark, data).where("is_abnormal")
    expected = [("192.0.2.8", "unreferred_hits"), ("192.0.2.9", "client_errors")]
    assert_same_rows(flagged_df.select("ip", "reason"), expected)
