"""Product recommendations based on clusters of customers with similar tastes.

Each best-selling product seeds a cluster. Labels propagate from its buyers to the other products
they bought, and from there to all customers. A customer is recommended the best sellers in their
cluster, falling back to the global best sellers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from feedwell.models import affinity
from feedwell.operators.frames import broadcast_if_small
from feedwell.operators.ordered import OrderedGroups
from feedwell.operators.ranking import top_k, top_k_per_group
from feedwell.operators.skew import lookup_join, skew_join
from feedwell.session import checkpoint, run_with_row_count

_GLOBAL_CLUSTER = 0
_RANKS_PER_BLOCK = 1000


def _assign_taste_clusters(interactions: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each ``owner`` a 1-based cluster ``label``, if any of their products links to a seed."""
    seeds = top_k(
        interactions.groupBy("item").count(), [desc("count"), "item"], num_clusters
    )
    seed_buyers = lookup_join(interactions, seeds, num_clusters, ["item"]).groupBy(
        "owner"
    )
    labels = seed_buyers.agg(F.min("position").alias("label"))
    return affinity.infer_owner_labels(
        interactions, affinity.infer_item_labels(interactions, labels)
    )


def _rank_products_by_cluster(
    interactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rank products by buyer count, both within each cluster and globally."""
    cluster_labels = explode(array_compact(array("label", lit(_GLOBAL_CLUSTER))))
    sales = skew_join(interactions, customers, ["owner"]).withColumn(
        "label", cluster_labels
    )
    counts = sales.groupBy("label", "item").agg((-count("*")).alias("fewer_buyers"))
    counts, row_count = run_with_row_count(checkpoint, counts)
    ordered = OrderedGroups.of(
        counts, ["label"], ["fewer_buyers", "item"], row_count=row_count
    )
    return ordered.numbered("rank").rows.drop("fewer_buyers")


def _candidate_ranks(
    customers: DataFrame, rankings: DataFrame, num_clusters: int
) -> DataFrame:
    """Generate the top ``depth`` cluster ranks per customer, plus global ranks if too few exist."""
    ranking_sizes = broadcast_if_small(
        rankings.groupBy("label").count(), num_clusters + 1
    )
    needs_fallback = coalesce("count", lit(0)) < col("depth")
    labels = array_compact(array("label", when(needs_fallback, _GLOBAL_CLUSTER)))
    customer_labels = customers.join(ranking_sizes, "label", "left").withColumn(
        "label", explode(labels)
    )
    # Generate ranks in blocks to bound array size: a guest account may have bought nearly everything.
    block_starts = sequence(lit(1), "depth", lit(_RANKS_PER_BLOCK))
    block_end = least("depth", col("start") + (_RANKS_PER_BLOCK - 1))
    blocks = customer_labels.withColumn("start", explode(block_starts))
    return blocks.select(
        "owner", "label", explode(sequence("start", block_end)).alias("rank")
    )


def recommend(
    purchases: DataFrame, top_n: int = 10, num_clusters: int = 16
) -> DataFrame:
    """Recommend ``top_n`` products that each customer has not bought, ranked best first.

    Scanning a ranking to a depth of ``top_n`` plus the customer's product count guarantees enough
    new products, so the cost is linear in the number of purchases. Increase ``num_clusters`` for a
    more varied product catalogue.
    """
    pairs = (
        purchases.select("customer_id", "product_id").toDF("owner", "item").distinct()
    )
    interactions = checkpoint(pairs)

    depths = interactions.groupBy("owner").agg((count("*") + top_n).alias("depth"))
    customers = checkpoint(
        depths.join(_assign_taste_clusters(interactions, num_clusters), "owner", "left")
    )
    rankings = _rank_products_by_cluster(interactions, customers)

    ranked_items = skew_join(
        _candidate_ranks(customers, rankings, num_clusters), rankings, ["label", "rank"]
    )
    sort_key = F.min(struct(col("label") == _GLOBAL_CLUSTER, "rank")).alias("merit")
    candidates = ranked_items.groupBy("owner", "item").agg(sort_key)
    unpurchased = candidates.join(interactions, ["owner", "item"], "left_anti")
    top_items = top_k_per_group(unpurchased, ["owner"], ["merit"], top_n)
    return top_items.select("owner", "position", "item").toDF(
        "customer_id", "position", "product_id"
    )
