"""Label propagation over a bipartite graph, such as customers and products or posts and words.

Each ``item`` is assigned one label, and each ``owner`` is labeled by a weighted vote of its items.
Both steps are linear in the number of edges; neither builds owner-owner or item-item pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, struct

from feedwell.operators.skew import skew_join

# Added to each item's vote count to down-weight rare items.
_VOTE_SMOOTHING = 3


def _weighted_vote(votes: DataFrame, key_col: str) -> DataFrame:
    label_weights = votes.groupBy(key_col, "label").agg(F.sum("weight").alias("weight"))
    top_label = F.min(struct(-col("weight"), "label"))["label"]
    return label_weights.groupBy(key_col).agg(
        top_label.alias("label"),
        F.max("weight").alias("won"),
        F.sum("weight").alias("cast"),
    )


def infer_item_labels(edges: DataFrame, owner_labels: DataFrame) -> DataFrame:
    """Return each item's most common ``label`` among its owners, with a confidence ``weight``.

    Weights are integers so that sums and ties are deterministic across runs.
    """
    votes = skew_join(edges, owner_labels, ["owner"]).withColumn("weight", lit(1))
    confidence = col("won") / (col("cast") + _VOTE_SMOOTHING)
    weight = ceil(1_000_000 * confidence * confidence).alias("weight")
    return _weighted_vote(votes, "item").select("item", "label", weight)


def infer_owner_labels(edges: DataFrame, item_labels: DataFrame) -> DataFrame:
    """Return each owner's ``label`` by weighted vote of its items, omitting owners with no votes."""
    return _weighted_vote(skew_join(edges, item_labels, ["item"]), "owner").select(
        "owner", "label"
    )
