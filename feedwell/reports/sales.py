"""Revenue, product and customer reports on purchases (clean, completed, dated transactions)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    grouping_id,
    inline,
    lit,
    percentile_approx,
    unix_seconds,
)

from feedwell.functions.times import week_start, utc_date
from feedwell.operators.baskets import find_frequent_pairs
from feedwell.operators.ranking import with_quantile_scores, top_k_per_group
from feedwell.session import checkpoint


def _week() -> Column:
    return week_start(utc_date(col("event_time"))).alias("week")


def revenue_rollup(purchases: DataFrame) -> DataFrame:
    """Aggregate revenue by day and payment method, with subtotals for each and a grand total.

    Purchases are pre-aggregated per customer because the cube expands each input row into four.
    """
    day = utc_date(col("event_time")).alias("day")
    per_customer = purchases.groupBy(day, "payment_method", "customer_id").agg(
        count("*").alias("purchases"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )
    level = lit(["day_method", "day", "method", "total"])[grouping_id().cast("int")]
    totals = per_customer.cube("day", "payment_method").agg(
        level.alias("level"),
        F.sum("purchases").alias("purchases"),
        count_distinct("customer_id").alias("customers"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    return totals.select("level", *totals.drop("level").columns)


def weekly_best_sellers(purchases: DataFrame, limit: int = 10) -> DataFrame:
    """Return each week's top products by units sold, with their share of the week's units."""
    product_sales = purchases.groupBy(_week(), "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("total_amount").alias("revenue")
    )
    product_sales = checkpoint(product_sales)
    top_products = top_k_per_group(
        product_sales, ["week"], [desc("units"), "product_id"], limit
    )
    weekly_totals = product_sales.groupBy("week").agg(
        F.sum("units").alias("week_units")
    )
    unit_share = (col("units") / col("week_units")).alias("unit_share")
    return top_products.join(weekly_totals, "week").select(
        "week", "position", "product_id", "units", "revenue", unit_share
    )


def customer_value(purchases: DataFrame) -> DataFrame:
    """Assign each customer recency, frequency and monetary (RFM) quantile scores from 1 to 5."""
    customers = purchases.groupBy("customer_id").agg(
        F.max("event_time").alias("last_purchase"),
        count("*").alias("purchases"),
        F.sum("exact_amount").alias("spent"),
    )
    measures = {
        "recency_score": unix_seconds("last_purchase"),
        "frequency_score": col("purchases"),
        "money_score": col("spent"),
    }
    return with_quantile_scores(customers, measures, levels=5)


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by first purchase week."""
    # The collected set is bounded by the number of weeks, regardless of purchase volume.
    customers = purchases.groupBy("customer_id").agg(
        collect_set(_week()).alias("weeks")
    )
    active_weeks = customers.select(
        array_min("weeks").alias("cohort_week"), "weeks"
    ).select("cohort_week", explode("weeks").alias("week"))
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active_counts = active_weeks.groupBy("cohort_week", weeks_later).agg(
        count("*").alias("active_customers")
    )
    # Every customer is active in their cohort's first week, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return active_counts.withColumns(
        {
            "cohort_customers": cohort_size,
            "retention": col("active_customers") / cohort_size,
        }
    )


def bought_together(purchases: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two baskets, with their lift.

    A basket consists of one customer's purchases with the same timestamp, to the second.
    """
    basket_id = concat_ws(" ", unix_seconds("event_time"), "customer_id").alias(
        "basket"
    )
    pairs = find_frequent_pairs(
        purchases.select(basket_id, col("product_id").alias("item"))
    )
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate clean transaction amount quantiles per payment method, within 0.05% rank error."""
    probabilities = [percentile / 100 for percentile in percentiles]
    per_method = transactions.groupBy("payment_method").agg(
        count("*").alias("transactions"),
        percentile_approx("total_amount", probabilities, accuracy=2000).alias("amount"),
    )
    quantiles = inline(arrays_zip(lit(list(percentiles)).alias("percent"), "amount"))
    exploded = per_method.select("payment_method", "transactions", quantiles)
    return exploded.select("payment_method", "percent", "transactions", "amount")
