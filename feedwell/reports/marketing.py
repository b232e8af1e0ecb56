"""Advertising and social media reports: campaign performance, attribution and hashtag metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    struct,
    try_divide,
    unix_date,
)

from feedwell.feeds import AD_COUNTER_COLUMNS, REACTION_FIELDS
from feedwell.functions.numbers import finite_or_zero
from feedwell.functions.text import distinct_tags
from feedwell.functions.times import SECONDS_PER_WEEK, iso_time, utc_date
from feedwell.functions.urls import extract_query_param
from feedwell.operators.access_log import is_signed_in
from feedwell.operators.frames import (
    with_columns_computed_once,
    alias_columns,
    sum_by_key,
)
from feedwell.operators.ranking import top_k_per_group
from feedwell.operators.temporal import attribute_to_latest
from feedwell.session import checkpoint
from feedwell.shop import CAMPAIGN_PARAMETER


def campaign_performance(ads: DataFrame) -> DataFrame:
    """Aggregate clean ad metrics by campaign and currency, including the ad with most conversions."""
    currency = coalesce("currency", lit("unknown")).alias("currency")
    spend = F.sum(finite_or_zero(col("spend")))
    impressions, clicks, conversions = (F.sum(name) for name in AD_COUNTER_COLUMNS)
    return ads.groupBy("campaign_id", currency).agg(
        count("*").alias("ads"),
        impressions.alias("impressions"),
        clicks.alias("clicks"),
        conversions.alias("conversions"),
        spend.alias("spend"),
        try_divide(clicks, impressions).alias("click_rate"),
        try_divide(conversions, clicks).alias("conversion_rate"),
        try_divide(spend, clicks).alias("cost_per_click"),
        F.min(struct(-col("conversions"), "ad_id"))["ad_id"].alias("best_ad_id"),
    )


def campaign_attribution(
    hits: DataFrame,
    purchases: DataFrame,
    ads: DataFrame,
    lookback_seconds: int = SECONDS_PER_WEEK,
) -> DataFrame:
    """Attribute purchases to campaigns using last-touch attribution.

    Includes the conversions reported by each campaign's clean ads for comparison.
    """
    signed_in_hits = with_columns_computed_once(
        hits.where(is_signed_in()),
        campaign_id=extract_query_param(col("url"), CAMPAIGN_PARAMETER),
    )
    touches = signed_in_hits.where(col("campaign_id") != "")
    touches = checkpoint(
        touches.select("customer_id", "event_time", "_id", "campaign_id")
    )
    measures = {"purchases": lit(1), "revenue": col("total_amount")}
    sales = purchases.select("customer_id", "event_time", *alias_columns(measures))
    attributed_sales = attribute_to_latest(
        sales, touches, "customer_id", lookback_seconds
    )
    totals = sum_by_key(
        "campaign_id",
        touches.select("campaign_id", lit(1).alias("touches")),
        attributed_sales.select("cause.campaign_id", "purchases", "revenue"),
        ads.select("campaign_id", col("conversions").alias("reported_conversions")),
    )
    return totals.where(col("touches") > 0)


def hashtag_engagement(posts: DataFrame) -> DataFrame:
    """Count clean posts, distinct authors and reactions per hashtag."""
    post_tags = posts.withColumn("tag", explode(distinct_tags(col("hashtags"))))
    reactions = {
        name: F.sum(finite_or_zero(col("reactions")[name])) for name in REACTION_FIELDS
    }
    return post_tags.groupBy("tag").agg(
        count("*").alias("posts"),
        count_distinct("user_id").alias("users"),
        *alias_columns(reactions),
        (sum(reactions.values()) / count("*")).alias("engagement"),
    )


def trending_hashtags(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top hashtags by increase in clean posts over the prior seven-day average."""
    dated_posts = with_columns_computed_once(
        posts, day=utc_date(iso_time(col("timestamp")))
    )
    post_tags = dated_posts.where(isnotnull("day")).select(
        "day", explode(distinct_tags(col("hashtags"))).alias("tag")
    )
    daily_counts = post_tags.groupBy("day", "tag").agg(count("*").alias("posts"))
    prior_week_window = (
        Window.partitionBy("tag").orderBy(unix_date("day")).rangeBetween(-7, -1)
    )
    prior_posts = coalesce(F.sum("posts").over(prior_week_window), lit(0))
    with_baseline = daily_counts.withColumn("prior_posts", prior_posts)
    scored = with_baseline.withColumn("rise", 7 * col("posts") - col("prior_posts"))
    top_tags = top_k_per_group(
        scored.where(col("rise") > 0), ["day"], [desc("rise"), "tag"], limit
    )
    return top_tags.select("day", "position", "tag", "posts", "prior_posts", "rise")
