"""Named queries that stream all available data in a data directory and return the result.

Each query writes to its own lake in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from feedwell.feeds import LOGS, POSTS, TRANSACTIONS
from feedwell.operators.messages import POSITION_COLUMNS
from feedwell.plans.governance import read_published_kpis
from feedwell.shop import RUN_DATE
from feedwell.sources.dataset import Dataset
from feedwell.streaming import ingest, quality, sales, traffic


def stream_curate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions staged directly from the topic. Invalid ones are quarantined."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    quality.curate_topic(
        dataset.topic().stream(), lake, TRANSACTIONS, RUN_DATE
    ).catch_up()
    staged_df = lake.staging(TRANSACTIONS).read()
    return staged_df.select(*POSITION_COLUMNS, *TRANSACTIONS.fields.names, "version")


def stream_dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged posts, deduplicated to the earliest received record of each."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    quality.dedup_posts(dataset.raw_stream(POSTS), lake).catch_up()
    staged_df = quality.get_first_posts_table(lake).read()
    return staged_df.select(
        "post_id", "_id", "user_id", "text", "reactions.*", "received_at"
    )


def stream_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's reliability KPI, computed incrementally from the topic."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    quality.track_reliability(dataset.topic().stream(), lake).catch_up()
    kpis = read_published_kpis(lake, quality.get_live_row_counts(lake))
    return kpis.select("feed", "clean_rows", "invalid_rows", "kpi_value")


def stream_upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's current state after all status updates."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    sales.upsert_transactions(dataset.raw_stream(TRANSACTIONS), lake).catch_up()
    return sales.get_current_transactions_table(lake).read()


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per event-time hour and payment method, including late transactions."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    sales.track_revenue(dataset.raw_stream(TRANSACTIONS), lake).catch_up()
    return sales.get_hourly_revenue_table(lake).read()


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows with a high server error rate."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    traffic.raise_error_alerts(dataset.raw_stream(LOGS), lake).catch_up()
    return traffic.get_error_alerts_table(lake).read()


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed-in customers' sessions, with abandoned carts flagged."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    traffic.follow_sessions(dataset.raw_stream(LOGS), lake).catch_up()
    return (
        traffic.get_customer_sessions_table(lake)
        .read()
        .drop("first_period", "carted", "checked_out")
    )


def stream_match_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged checkouts joined to subsequent transactions, including unmatched checkouts."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    traffic.match_checkouts(
        dataset.raw_stream(LOGS), dataset.raw_stream(TRANSACTIONS), lake
    ).catch_up()
    return traffic.get_checkout_matches_table(lake).read()
