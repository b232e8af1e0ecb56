"""Daily summary of all four feeds and the tables behind the dashboard charts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from feedwell.feeds import ADS, LOGS, POSTS, TRANSACTIONS
from feedwell.functions.times import utc_date
from feedwell.operators import access_log
from feedwell.operators.frames import alias_columns, sum_by_key, union_all
from feedwell.operators.ranking import top_k
from feedwell.operators.validation import filter_with_event_time, is_completed
from feedwell.reports.marketing import hashtag_engagement
from feedwell.sources.lake import AnyTable, Lake

_CHART_SCHEMA = "chart string, label string, series string, value double"
_MAX_BARS = 10


def daily_overview(
    purchases: DataFrame, ads: DataFrame, posts: DataFrame, hits: DataFrame
) -> DataFrame:
    """Aggregate sales, clean ads, clean posts and traffic by UTC event date."""
    day = utc_date(col("event_time")).alias("day")

    def select_measures(df: DataFrame, **measures: Column) -> DataFrame:
        return df.select(day, *alias_columns(measures))

    return sum_by_key(
        "day",
        select_measures(purchases, purchases=lit(1), revenue=col("total_amount")),
        select_measures(
            filter_with_event_time(ads, ADS),
            ad_clicks=col("clicks"),
            ad_conversions=col("conversions"),
        ),
        select_measures(filter_with_event_time(posts, POSTS), posts=lit(1)),
        select_measures(
            hits, hits=lit(1), server_errors=access_log.is_server_error().cast("int")
        ),
    )


def chart_table(lake: Lake) -> AnyTable:
    """Return the chart table: one row per point, with axis ``label``, ``series`` and ``value``."""
    return lake.governance_zone.table("dashboard", _CHART_SCHEMA)


def refresh(lake: Lake) -> None:
    """Rebuild the chart table from a curated lake's staging and governance tables.

    The table stays small regardless of lake size, so any dashboard tool can load it in full.
    """
    transactions, ads, posts, logs = (
        lake.staging(feed).read() for feed in (TRANSACTIONS, ADS, POSTS, LOGS)
    )
    purchases = filter_with_event_time(transactions.where(is_completed()), TRANSACTIONS)
    revenue = F.sum("total_amount").alias("revenue")
    clicks, conversions = (
        F.sum(name).alias(name) for name in ("clicks", "conversions")
    )
    charts = {
        "reliability": lake.governance().read().toDF("kpi", "reliability"),
        "daily_activity": daily_overview(purchases, ads, posts, access_log.hits(logs)),
        "top_payment_methods": _top_labels(
            purchases.groupBy("payment_method").agg(revenue)
        ),
        "top_products": _top_labels(purchases.groupBy("product_id").agg(revenue)),
        "top_campaigns": _top_labels(
            ads.groupBy("campaign_id").agg(clicks, conversions)
        ),
        "top_hashtags": _top_labels(
            hashtag_engagement(posts).select("tag", "posts", "likes")
        ),
    }
    chart_table(lake).overwrite(
        union_all(_to_chart_points(name, df) for name, df in charts.items())
    )


def _top_labels(df: DataFrame) -> DataFrame:
    """Return the top ``_MAX_BARS`` rows, ranked by the first series."""
    label_col, series_col, *_ = df.columns
    return top_k(df, [desc(series_col), label_col], _MAX_BARS).drop("position")


def _to_chart_points(chart_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to chart points, using the first column as the label and the rest as series."""
    label_col, *series_cols = df.columns
    wide_df = df.select(
        lit(chart_name).alias("chart"),
        col(label_col).cast("string").alias("label"),
        *[col(name).cast("double") for name in series_cols],
    )
    return wide_df.unpivot(["chart", "label"], series_cols, "series", "value")
