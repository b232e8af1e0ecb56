"""Iterative graph algorithms on a table of edges from ``src`` to ``dst``.

Each iteration is materialised in the shared directory, which truncates lineage and limits
recomputation after an executor loss to one iteration. Edges of high-degree nodes are salted.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from feedwell.operators.frames import (
    broadcast_if_small,
    single_row,
    sum_by_key,
    union_all,
)
from feedwell.operators.skew import SALT, HotKeys, skew_join
from feedwell.session import (
    cached,
    checkpoint,
    run_with_row_count,
    run_with_metrics,
    spill,
)

_MIN_EDGES_PER_TASK = 50_000
_STEPS_PER_STRIDE = 8
# BFS uses path doubling only if the join yields at most max(this budget, edge count) rows.
_EXTRA_HOP_BUDGET = 2_000_000


def distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct edge endpoint as ``node``."""
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative (``leader``): itself or a neighbour, by lowest hash."""
    hashes = [xxhash64(lit(seed), endpoint) for endpoint in ("src", "dst")]
    candidates = edges.select(
        explode(array("src", "dst")).alias("node"),
        when(hashes[0] <= hashes[1], col("src")).otherwise(col("dst")).alias("leader"),
        least(*hashes).alias("ticket"),
    )
    return candidates.groupBy("node").agg(
        F.min(struct("ticket", "leader"))["leader"].alias("leader")
    )


def _contract_edges(
    edges: DataFrame, edge_count: int, representatives: DataFrame
) -> DataFrame:
    """Replace each node with its representative, then drop self-loops and duplicate edges."""
    relabelled = edges
    for endpoint in ("src", "dst"):
        hot_keys = HotKeys.find(edges, [endpoint], edge_count)
        relabelled = hot_keys.join(
            relabelled, representatives.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
        )
    endpoints = ("src_leader", "dst_leader")
    contracted = relabelled.select(
        least(*endpoints).alias("src"), greatest(*endpoints).alias("dst")
    )
    return contracted.where(col("src") != col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a member node. Ignores direction.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): the graph shrinks by a
    constant factor per iteration, so even a long chain takes a logarithmic number of iterations,
    and none produces more rows than the input.
    """
    edges, edge_count = run_with_row_count(spill, edges)
    steps: list[tuple[DataFrame, int]] = []
    while edge_count or not steps:
        representatives, node_count = run_with_row_count(
            checkpoint, _select_representatives(edges, seed=len(steps))
        )
        steps.append((representatives, node_count))
        contracted = _contract_edges(
            edges, edge_count, broadcast_if_small(representatives, node_count)
        )
        # A checkpoint would propagate the join's size estimate, which is cubed on every iteration.
        edges, edge_count = run_with_row_count(spill, contracted)

    components = steps.pop()[0].toDF("node", "component")
    for representatives, node_count in reversed(steps):
        component_lookup = broadcast_if_small(
            components.toDF("leader", "component"), node_count
        )
        joined = skew_join(
            representatives, component_lookup, ["leader"], "left", node_count
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from distinct edges with a ``weight``.

    Dangling nodes distribute their score uniformly, so the scores always sum to 1. The uniform
    share is derived from the mass not propagated along edges, so each iteration needs only one
    join and one aggregate. ``edges`` is read several times.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = skew_join(edges, out_weights, ["src"]).select(
        "src", "dst", (damping * col("weight") / col("total")).alias("share")
    )
    nodes, node_count = run_with_row_count(checkpoint, distinct_nodes(edges))
    scores = nodes.withColumn("score", lit(1 / max(node_count, 1)))
    if not node_count:
        return scores

    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    links, link_count = run_with_row_count(
        checkpoint, transitions.union(nodes.select("node", "node", lit(0.0)))
    )
    hot_keys = HotKeys.find(links, ["src"], link_count)

    # Partition and sort the links once, so each iteration shuffles only scores and partial sums.
    join_keys = ["src", SALT]
    num_partitions = min(hot_keys.ways, math.ceil(link_count / _MIN_EDGES_PER_TASK))
    sorted_links = (
        hot_keys.salt(links, ["src"])
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    )
    inflow_sum = F.sum(col("score") * col("share")).alias("inflow")
    with cached(sorted_links):
        for _ in range(iterations):
            sources = hot_keys.replicate(scores.toDF("src", "score"), ["src"])
            contributions = sorted_links.join(
                broadcast_if_small(sources, node_count + hot_keys.copies), join_keys
            )
            aggregated = contributions.groupBy(col("dst").alias("node")).agg(inflow_sum)
            inflows, metrics = run_with_metrics(
                checkpoint, aggregated, carried=F.sum("inflow")
            )
            uniform_share = (1 - metrics["carried"]) / node_count
            scores = inflows.select(
                "node", (col("inflow") + uniform_share).alias("score")
            )
    return scores


def _select_shortest_paths(paths: DataFrame, *keys: str) -> DataFrame:
    """Select the path with the minimum ``length`` per key, breaking ties by lowest ``previous``."""
    shortest = paths.groupBy(*keys).agg(
        F.min(struct("length", "previous")).alias("best")
    )
    return shortest.select(*keys, "best.*")


def _can_double_paths(paths: DataFrame, max_rows: int) -> bool:
    degrees = sum_by_key(
        "node",
        paths.select(col("src").alias("node"), lit(1.0).alias("leaving")),
        paths.select(col("dst").alias("node"), lit(1.0).alias("entering")),
    )
    return (
        degrees.agg(F.sum(col("leaving") * col("entering"))).first()[0] or 0
    ) <= max_rows


def _double_paths(paths: DataFrame) -> DataFrame:
    prefixes = paths.select(
        "src", col("dst").alias("via"), col("length").alias("so_far")
    )
    joined = skew_join(prefixes, paths.withColumnRenamed("src", "via"), ["via"])
    extended = joined.withColumn("length", col("so_far") + col("length"))
    return _select_shortest_paths(union_all([paths, extended]), "src", "dst")


def breadth_first_search(edges: DataFrame, start: str) -> DataFrame:
    """Return each ``node`` reachable from ``start``, its lowest ``previous`` node and its ``depth``.

    Expands only the frontier, until no new nodes are found. Most of a graph is visited within a
    few levels, after which edges into visited nodes are pruned. The remainder tends to be long
    chains, so path doubling is applied, while it is cheap, to cover twice as many levels per
    iteration. ``edges`` is read several times.
    """
    paths = edges.select(
        "src", "dst", lit(1).alias("length"), col("src").alias("previous")
    )
    edge_count = edges.count()
    hot_keys = HotKeys.find(edges, ["src"], edge_count)
    no_predecessor = lit(None).cast("string")
    frontier = single_row(
        edges.sparkSession, node=start, previous=no_predecessor, depth=0
    )
    spilled_levels, recent_levels = [], [frontier]
    frontier_size, depth, stride = 1, 0, 1
    while frontier_size:
        if len(recent_levels) > _STEPS_PER_STRIDE:
            spilled_levels.append(spill(union_all(recent_levels)))
            recent_levels = []
            visited = spilled_levels[-1].select(col("node").alias("dst"))
            paths = spill(skew_join(paths, visited, ["dst"], "left_anti"))
            if _can_double_paths(paths, max(edge_count, _EXTRA_HOP_BUDGET)):
                paths = spill(_double_paths(paths))
                stride = 2 * stride

        sources = broadcast_if_small(frontier.select("node").toDF("src"), frontier_size)
        reached = _select_shortest_paths(
            hot_keys.join(paths, sources, ["src"], "left_semi"), "dst"
        ).select(
            col("dst").alias("node"), "previous", (depth + col("length")).alias("depth")
        )
        if recent_levels:
            reached = reached.join(union_all(recent_levels), "node", "left_anti")
        depth += stride
        level, metrics = run_with_metrics(
            checkpoint, reached, deepest=count_if(col("depth") == depth)
        )
        recent_levels.append(level)
        frontier = level.where(col("depth") == depth)
        frontier_size = metrics["deepest"]
    return union_all([*spilled_levels, *recent_levels])
