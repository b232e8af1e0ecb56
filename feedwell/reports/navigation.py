"""Graph reports on the access log: page navigation and accounts linked by shared IP addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    substr,
    when,
)

from feedwell.functions.urls import extract_path
from feedwell.operators import graph
from feedwell.operators.access_log import is_signed_in
from feedwell.operators.frames import sum_by_key
from feedwell.operators.skew import skew_join
from feedwell.session import checkpoint, run_with_row_count, spill
from feedwell.shop import HOME_PATH, SITE

_CUSTOMER, _ADDRESS = "c", "a"


def page_links(hits: DataFrame, site: str = SITE) -> DataFrame:
    """Build internal page-to-page edges weighted by transition count, excluding self-loops."""
    internal_hits = hits.where(col("referrer").startswith(f"{site}/"))
    referrer_path = extract_path(substr("referrer", lit(len(site) + 1)))
    transitions = internal_hits.groupBy(
        referrer_path.alias("src"), col("path").alias("dst")
    )
    return spill(
        transitions.agg(count("*").alias("weight")).where(col("src") != col("dst"))
    )


def page_ranks(hits: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each page's PageRank and inbound transition count from the navigation graph."""
    edges = page_links(hits)
    return sum_by_key(
        "path",
        edges.select("dst", "weight").toDF("path", "moves_in"),
        graph.page_rank(edges, iterations).toDF("path", "score"),
    )


def click_depths(hits: DataFrame, start_path: str = HOME_PATH) -> DataFrame:
    """Return each page's minimum clicks from ``start_path`` and predecessor; null if unreachable."""
    edges = page_links(hits)
    pages = graph.distinct_nodes(edges).join(
        graph.breadth_first_search(edges, start_path), "node", "left"
    )
    return pages.select("node", "depth", "previous").toDF(
        "path", "depth", "previous_path"
    )


def linked_customers(hits: DataFrame) -> DataFrame:
    """Group accounts transitively by shared IP, using the lowest customer ID as the group ID."""
    edges = hits.where(is_signed_in()).select(
        concat(lit(_CUSTOMER), "customer_id").alias("src"),
        concat(lit(_ADDRESS), "ip").alias("dst"),
    )
    customer_id = when(col("node").startswith(_CUSTOMER), substr("node", lit(2)))
    components = graph.connected_components(edges.distinct())
    nodes, node_count = run_with_row_count(
        checkpoint, components.select("component", customer_id.alias("customer_id"))
    )
    groups = nodes.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("customer_id").alias("group_customers"),
        count_if(isnull("customer_id")).alias("group_addresses"),
    )
    customers = nodes.where(isnotnull("customer_id"))
    return skew_join(customers, groups, ["component"], row_count=node_count).drop(
        "component"
    )
