"""Web traffic reports on hits (successfully parsed access log requests)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    spark_partition_id,
    struct,
    substr,
    trim,
    try_divide,
    when,
)

from feedwell import shop
from feedwell.functions import urls
from feedwell.functions.times import (
    SECONDS_PER_HOUR,
    week_start,
    period_start,
    utc_date,
)
from feedwell.operators.access_log import (
    is_client_error,
    is_successful,
    is_server_error,
)
from feedwell.operators.frames import (
    with_columns_computed_once,
    alias_columns,
    explode_entries,
    sum_by_key,
)
from feedwell.operators.ranking import top_k
from feedwell.operators.sessions import Sessionizer
from feedwell.sources.lake import AnyTable, Lake

VISITOR_KEY = ("ip", "agent")

# 2**15 HyperLogLog (HLL) registers give a 0.6% standard error in at most 32 KB per daily sketch.
_SKETCH_PRECISION = 15
_SKETCH_MERGE_BUCKETS = 1024
_SKETCH_SCHEMA = "day date, hits bigint, visitors binary"


def _day() -> Column:
    return utc_date(col("event_time")).alias("day")


def hourly_traffic(hits: DataFrame) -> DataFrame:
    """Aggregate requests, distinct IPs, errors and bytes by hour and site section."""
    hour = period_start(col("event_time"), SECONDS_PER_HOUR).alias("hour_start")
    return hits.groupBy(hour, urls.extract_section(col("path")).alias("section")).agg(
        count("*").alias("hits"),
        count_distinct("ip").alias("visitors"),
        count_if(is_client_error()).alias("client_errors"),
        count_if(is_server_error()).alias("server_errors"),
        coalesce(F.sum("bytes"), lit(0)).alias("bytes"),
    )


def visitor_sessions(hits: DataFrame) -> DataFrame:
    """Sessionize hits by IP and user agent, including each session's entry and exit pages."""
    page_event = struct("event_time", "_id", "path")
    events = hits.withColumns({"entry": page_event, "exit": page_event})
    return (
        Sessionizer(VISITOR_KEY, {"entry": F.min, "exit": F.max})
        .sessions(events)
        .select(
            *VISITOR_KEY,
            "session_start",
            "session_end",
            "hits",
            col("entry.path").alias("entry_path"),
            col("exit.path").alias("exit_path"),
        )
    )


def shop_funnel(hits: DataFrame) -> DataFrame:
    """Count daily visitors at each funnel stage: product view, add to cart and checkout.

    A visitor completes the funnel if any cart hit falls between their first view and their last
    checkout. Checking this requires a single aggregation and no event sorting.
    """

    def event_time_if(condition: Column) -> Column:
        return when(condition, col("event_time"))

    path = col("path")
    visitors = (
        hits.where(is_successful())
        .groupBy(_day(), *VISITOR_KEY)
        .agg(
            F.min(event_time_if(path.startswith(shop.PRODUCT_PREFIX))).alias(
                "first_view"
            ),
            # The collected set is bounded: at most one element per second of the day.
            collect_set(event_time_if(path == shop.CART_PATH)).alias("carts"),
            F.max(event_time_if(path == shop.CHECKOUT_PATH)).alias("last_checkout"),
        )
    )
    first_cart = array_min(
        F.filter("carts", lambda cart_time: cart_time >= col("first_view"))
    )
    return (
        visitors.withColumn("first_cart", first_cart)
        .groupBy("day")
        .agg(
            count("*").alias("visitors"),
            count("first_view").alias("viewed"),
            count("first_cart").alias("carted"),
            count_if(col("last_checkout") >= col("first_cart")).alias("checked_out"),
        )
    )


def top_search_terms(hits: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most frequent search terms, URL-decoded and lowercased."""
    encoded_term = urls.extract_query_param(col("url"), shop.SEARCH_PARAMETER)
    searches = with_columns_computed_once(
        hits.where(col("path") == shop.SEARCH_PATH), asked=encoded_term
    )
    terms = with_columns_computed_once(
        searches, term=trim(lower(urls.form_decode(col("asked"))))
    )
    counts = (
        terms.where(col("term") != "")
        .groupBy("term")
        .agg(count("*").alias("searches"), count_distinct("ip").alias("visitors"))
    )
    return top_k(counts, [desc("searches"), "term"], limit).select(
        "position", *counts.columns
    )


def views_and_purchases(hits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute views, purchases, revenue and purchases per view for each product."""
    path = col("path")
    views = hits.where(
        (col("method") == "GET")
        & is_successful()
        & path.startswith(shop.PRODUCT_PREFIX)
        & (path != shop.PRODUCT_PREFIX)
    )
    product_id = substr(path, lit(len(shop.PRODUCT_PREFIX) + 1)).alias("product_id")
    revenue = col("total_amount").alias("revenue")
    products = sum_by_key(
        "product_id",
        views.select(product_id, lit(1).alias("views")),
        purchases.select("product_id", lit(1).alias("purchases"), revenue),
    )
    return products.withColumn("purchases_per_view", try_divide("purchases", "views"))


def visitor_sketches(lake: Lake) -> AnyTable:
    """Return the table of hit counts and mergeable HLL sketches of IPs per day and load."""
    return lake.staging_zone.table("visitor_sketches", _SKETCH_SCHEMA)


def store_visitor_sketches(hits: DataFrame, lake: Lake, load: str) -> None:
    """Append a load's daily HLL sketches. Late-arriving hits add another sketch for their day."""
    sketches = hits.groupBy(_day()).agg(
        count("*").alias("hits"),
        hll_sketch_agg("ip", _SKETCH_PRECISION).alias("visitors"),
    )
    visitor_sketches(lake).append(sketches, load)


def distinct_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct IPs per day, per week and overall by merging daily HLL sketches."""
    period_starts = {
        "day": col("day"),
        "week": week_start(col("day")),
        "all": lit(None).cast("date"),
    }
    periods = sketches.select("*", explode_entries(period_starts, "period", "start"))
    merged = periods.groupBy("period", "start").agg(
        coalesce("start", F.min("day")).alias("period_start"),
        F.sum("hits").alias("hits"),
        hll_sketch_estimate(hll_union_agg("visitors")).alias("visitors"),
    )
    return merged.drop("start")


def heavy_hitters(hits: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find IPs and paths with at least ``min_share`` of all hits, in one pass and fixed memory.

    The frequent-items sketch overcounts by less than a tenth of ``min_share``, so there are no
    false negatives and any false positives are close to the threshold.
    """
    max_items = math.ceil(2 / min_share)
    max_items_tracked = lit(20 * max_items)
    dimensions = ("ip", "path")
    sketch_exprs = {
        name: call_function("approx_top_k_accumulate", name, max_items_tracked)
        for name in dimensions
    }
    # Merge sketches in two stages so that no single task receives one from every input partition.
    by_bucket = hits.withColumn(
        "merger", spark_partition_id() % _SKETCH_MERGE_BUCKETS
    ).groupBy("merger")
    partial_sketches = by_bucket.agg(
        count("*").alias("hits"), *alias_columns(sketch_exprs)
    )
    estimate_exprs = {
        name: expr(f"approx_top_k_estimate(approx_top_k_combine({name}), {max_items})")
        for name in dimensions
    }
    summary = partial_sketches.groupBy(lit("all")).agg(
        F.sum("hits").alias("total_hits"), *alias_columns(estimate_exprs)
    )
    dimension_items = explode_entries(
        {name: col(name) for name in estimate_exprs}, "dimension", "items"
    )
    items = summary.select("total_hits", dimension_items).select(
        "dimension", inline("items").alias("value", "estimated_hits"), "total_hits"
    )
    return items.where(col("estimated_hits") >= 0.9 * min_share * col("total_hits"))
