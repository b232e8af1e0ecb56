"""Streaming tables derived from the raw transactions.

The aggregations deliberately have no watermark: rows can arrive days late and must still count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from feedwell.feeds import TRANSACTIONS
from feedwell.functions.times import SECONDS_PER_HOUR, is_late, period_start
from feedwell.operators import validation
from feedwell.sources.keyed import KeyedTable
from feedwell.sources.lake import Lake
from feedwell.streaming.job import StreamJob, create_upsert_job

_CURRENT_TRANSACTIONS_SCHEMA = (
    "transaction_id string, _id string, customer_id string, transaction_status string,"
    " total_amount double, received_at timestamp, updates bigint"
)
_HOURLY_REVENUE_SCHEMA = (
    "hour_start timestamp, payment_method string, purchases bigint, revenue double,"
    " late_purchases bigint"
)


def get_current_transactions_table(lake: Lake) -> KeyedTable:
    """Return the table of each transaction's latest clean row and its ``updates`` count."""
    key_columns = ("transaction_id",)
    return lake.derived(
        "transactions_current", _CURRENT_TRANSACTIONS_SCHEMA, key_columns
    )


def upsert_transactions(transactions: DataFrame, lake: Lake) -> StreamJob:
    """Upsert the latest received row of each transaction, breaking ties by highest ``_id``."""
    state_columns = (
        "received_at",
        "_id",
        "customer_id",
        "transaction_status",
        "total_amount",
    )
    clean_df = validation.clean_rows(
        transactions, TRANSACTIONS, "transaction_id", *state_columns
    )
    latest_df = clean_df.groupBy("transaction_id").agg(
        F.max(struct(*state_columns)).alias("latest"), count("*").alias("updates")
    )
    current_df = latest_df.select("transaction_id", "latest.*", "updates")
    return create_upsert_job(
        "upsert_transactions", lake, current_df, get_current_transactions_table(lake)
    )


def get_hourly_revenue_table(lake: Lake) -> KeyedTable:
    """Return the table of purchases and revenue per UTC hour and payment method."""
    key_columns = ("hour_start", "payment_method")
    return lake.derived("hourly_revenue", _HOURLY_REVENUE_SCHEMA, key_columns)


def track_revenue(
    transactions: DataFrame, lake: Lake, state_partitions: int | None = None
) -> StreamJob:
    """Aggregate hourly revenue incrementally, updating past hours as late purchases arrive.

    State uses the default shuffle partition count. Set ``state_partitions`` to write fewer files.
    """
    hour_start = period_start(col("event_time"), SECONDS_PER_HOUR).alias("hour_start")
    grouped_purchases = validation.purchases(transactions).groupBy(
        hour_start, "payment_method"
    )
    totals = grouped_purchases.agg(
        count("*").alias("purchases"),
        F.sum("total_amount").alias("revenue"),
        count_if(is_late(col("event_time"), col("received_at"))).alias(
            "late_purchases"
        ),
    )
    return create_upsert_job(
        "track_revenue", lake, totals, get_hourly_revenue_table(lake), state_partitions
    )
