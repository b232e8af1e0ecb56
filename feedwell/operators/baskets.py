"""Exact co-occurrence counts for item pairs that share at least two baskets.

Enumerating all pairs is quadratic in the size of the largest basket, so this uses prefix filtering
(Chaudhuri, Ganti and Kaushik, ICDE 2006) instead. With baskets ordered by size, an item's prefix
is all of its baskets except the last. Two items that share two baskets still co-occur in the
earlier one, so no pair is missed, while the largest basket and items bought only once generate no
candidates. The excluded basket is then checked for each candidate pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from feedwell.operators.skew import skew_join
from feedwell.session import checkpoint, run_with_row_count

# Each basket's self-join is salted so that a join key has about this many left-side items.
_BLOCK_ITEMS = 200


def _count_pairs_in_earlier_baskets(basket_items: DataFrame) -> DataFrame:
    """Count the baskets shared by each pair (``a``, ``b``), excluding either item's last basket."""
    prefixes = checkpoint(basket_items.where(col("basket") != col("last.basket")))
    item_struct = struct("item", "item_baskets", "last")
    num_blocks = ceil(col("size") / _BLOCK_ITEMS)
    left = prefixes.select(
        "basket",
        pmod(xxhash64("item"), num_blocks).alias("block"),
        item_struct.alias("a"),
    )
    right = prefixes.select(
        "basket",
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        item_struct.alias("b"),
    )
    pairs = left.join(right, ["basket", "block"]).where(col("a.item") < col("b.item"))
    return pairs.groupBy("a", "b").agg(count("*").alias("baskets"))


def find_frequent_pairs(items: DataFrame) -> DataFrame:
    """Find the item pairs that share at least two baskets, given ``basket`` and ``item`` rows.

    Returns ``item_a`` < ``item_b``, the number of ``baskets`` they share and their ``lift``.
    """
    items, item_count = run_with_row_count(
        checkpoint, items.select("basket", "item").distinct()
    )
    basket_sizes = items.groupBy("basket").agg(count("*").alias("size"))
    items_with_size = checkpoint(
        skew_join(items, basket_sizes, ["basket"], row_count=item_count)
    )
    item_stats = items_with_size.groupBy("item").agg(
        count("*").alias("item_baskets"), F.max(struct("size", "basket")).alias("last")
    )
    multi_item_baskets = items_with_size.where(col("size") > 1)
    basket_items = skew_join(
        multi_item_baskets, item_stats, ["item"], row_count=item_count
    )

    # Of the two items' last baskets, only the earlier one can contain both items.
    a_ends_first = col("a.last") <= col("b.last")
    candidates = _count_pairs_in_earlier_baskets(basket_items).withColumns(
        {
            "basket": least("a.last", "b.last")["basket"],
            "item": when(a_ends_first, col("b.item")).otherwise(col("a.item")),
        }
    )
    candidates, pair_count = run_with_row_count(checkpoint, candidates)
    joined = skew_join(
        candidates, multi_item_baskets, ["basket", "item"], "left", pair_count
    )
    support_count = col("baskets") + isnotnull("size").cast("int")
    frequency_product = col("a.item_baskets").cast("double") * col("b.item_baskets")
    total_baskets = basket_sizes.agg(count("*").cast("double")).scalar()
    return joined.where(support_count >= 2).select(
        col("a.item").alias("item_a"),
        col("b.item").alias("item_b"),
        support_count.alias("baskets"),
        (support_count * total_baskets / frequency_product).alias("lift"),
    )
