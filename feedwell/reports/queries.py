"""Named queries that run reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from feedwell import shop
from feedwell.feeds import ADS, AD_COUNTER_COLUMNS, POSTS, TRANSACTIONS, Feed
from feedwell.plans import governance
from feedwell.plans.curation import Curation
from feedwell.reports import (
    dashboard,
    marketing,
    monitoring,
    navigation,
    quality,
    sales,
    traffic,
)
from feedwell.sources.dataset import Dataset


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean and invalid rows per feed."""
    return quality.quality_counts(Dataset(spark, data_dir).raw_feeds())


def reliability_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reliability KPIs a curation run would publish, without writing any tables."""
    return quality_counts(spark, data_dir).select(
        governance.kpi_name(col("feed")).alias("kpi_name"),
        governance.reliability_ratio().alias("kpi_value"),
    )


def kpi_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's reliability KPI name and raw row count."""
    raw_feeds = Dataset(spark, data_dir).raw_feeds()
    row_counts = quality.report_per_feed(
        raw_feeds, lambda df, _: df.agg(count("*").alias("raw_rows"))
    )
    return row_counts.withColumn("kpi_name", governance.kpi_name(col("feed")))


def invalid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's invalid row count and up to 20 full invalid records."""
    return quality.invalid_report(Dataset(spark, data_dir).raw_feeds())


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feed and rule, the rows that fail the rule and those that fail only that rule."""
    return quality.rule_failures(Dataset(spark, data_dir).raw_feeds())


def daily_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's reliability by arrival date to help identify bad deliveries."""
    return quality.daily_reliability(Dataset(spark, data_dir).raw_feeds())


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ad and post keys and report whether their payloads conflict."""

    def find_duplicates(df: DataFrame, feed: Feed) -> DataFrame:
        return quality.find_duplicate_keys(df, feed).withColumnRenamed(
            feed.dedup_key[0], "record_key"
        )

    raw_feeds = {feed: Dataset(spark, data_dir).raw(feed) for feed in (ADS, POSTS)}
    return quality.report_per_feed(raw_feeds, find_duplicates).fillna(
        {"campaign_id": ""}
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw string fields: null, empty and numeric counts, cardinality and max length."""
    return quality.field_profile(Dataset(spark, data_dir).raw_feeds())


def feed_arrival_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's daily volume and late arrivals to help identify outages and backlogs."""
    return quality.arrival_health(Dataset(spark, data_dir).raw_feeds())


def sample_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of each feed's clean and invalid rows for manual review."""
    return quality.audit_sample(Dataset(spark, data_dir).raw_feeds())


def invalid_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid values by pattern to help prioritize cleansing rules."""
    return monitoring.invalid_value_patterns(Dataset(spark, data_dir).raw_feeds())


def daily_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each raw field's distribution drift by arrival date."""
    return monitoring.field_drift(Dataset(spark, data_dir).raw_feeds())


def detect_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end of each feed outage longer than six hours."""
    return monitoring.detect_outages(Dataset(spark, data_dir).raw_feeds())


def site_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unreadable files, rejected records and invalid records per landing directory."""
    return monitoring.site_quality(Dataset(spark, data_dir).notices())


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed revenue by day and payment method, with subtotals and a grand total."""
    return sales.revenue_rollup(Dataset(spark, data_dir).purchases())


def top_products_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's ten best-selling products."""
    return sales.weekly_best_sellers(Dataset(spark, data_dir).purchases())


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer by recency, frequency and monetary value (RFM)."""
    return sales.customer_value(Dataset(spark, data_dir).purchases())


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by first purchase week."""
    return sales.cohort_retention(Dataset(spark, data_dir).purchases())


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are frequently bought together, with their lift."""
    return sales.bought_together(Dataset(spark, data_dir).purchases())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per payment method to help set outlier thresholds."""
    return sales.amount_quantiles(Dataset(spark, data_dir).clean(TRANSACTIONS))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's impressions, click and conversion rates, cost and top ad."""
    ads = Dataset(spark, data_dir).clean(
        ADS, *ADS.dedup_key, *AD_COUNTER_COLUMNS, "spend", "currency"
    )
    return marketing.campaign_performance(ads)


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's last-touch attributed purchases with its reported conversions."""
    dataset = Dataset(spark, data_dir)
    return marketing.campaign_attribution(
        dataset.hits(containing=f"{shop.CAMPAIGN_PARAMETER}="),
        dataset.purchases(),
        dataset.clean(ADS, "campaign_id", "conversions"),
    )


def hashtag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, distinct authors and reactions per hashtag."""
    posts = Dataset(spark, data_dir).clean(POSTS, "user_id", "hashtags", "reactions")
    return marketing.hashtag_engagement(posts)


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten hashtags by increase over the prior seven-day average."""
    posts = Dataset(spark, data_dir).clean(POSTS, "timestamp", "hashtags")
    return marketing.trending_hashtags(posts)


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, visitors, errors and bytes by hour and site section."""
    return traffic.hourly_traffic(Dataset(spark, data_dir).hits())


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the access log, including each session's entry and exit pages."""
    return traffic.visitor_sessions(Dataset(spark, data_dir).hits())


def shop_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visitors at each funnel stage: product view, add to cart and checkout."""
    return traffic.shop_funnel(Dataset(spark, data_dir).hits())


def top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent search terms."""
    searches = Dataset(spark, data_dir).hits(containing=f" {shop.SEARCH_PATH}?")
    return traffic.top_search_terms(searches)


def product_views_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and purchases per product."""
    dataset = Dataset(spark, data_dir)
    views = dataset.hits(containing=f"GET {shop.PRODUCT_PREFIX}")
    return traffic.views_and_purchases(views, dataset.purchases())


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IPs per day, per week and overall from stored daily HLL sketches."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    traffic.store_visitor_sketches(dataset.hits(), lake, load="all")
    return traffic.distinct_visitors(traffic.visitor_sketches(lake).read())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IPs and paths that each account for roughly 1% or more of traffic."""
    return traffic.heavy_hitters(Dataset(spark, data_dir).hits())


def link_visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts that are linked by shared IP addresses."""
    return navigation.linked_customers(Dataset(spark, data_dir).hits())


def rank_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank from the visitor navigation graph."""
    return navigation.page_ranks(Dataset(spark, data_dir).hits())


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from the home page using observed page transitions."""
    return navigation.click_depths(Dataset(spark, data_dir).hits())


def daily_feed_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, advertising, social activity and traffic by day."""
    dataset = Dataset(spark, data_dir)
    return dashboard.daily_overview(
        dataset.purchases(),
        dataset.clean(ADS, "timestamp", "clicks", "conversions"),
        dataset.clean(POSTS, "timestamp"),
        dataset.hits(),
    )


def hosted_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the curation job, refresh the dashboard and return its chart data."""
    lake = Dataset(spark, data_dir).new_lake()
    Curation(lake, shop.RUN_DATE).run()
    dashboard.refresh(lake)
    return dashboard.chart_table(lake).read()
