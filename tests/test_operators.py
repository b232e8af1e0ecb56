"""Tests that compare the skew-resistant operators with naive reference implementations."""

import random
from collections import Counter, defaultdict, deque
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lag, lead, lit

from feedwell.operators import baskets, graph, search
from feedwell.operators.frames import ensure_parallelism
from feedwell.operators.ordered import OrderedGroups
from feedwell.operators.ranking import with_quantile_scores
from feedwell.operators.skew import SALT, HotKeys, skew_join
from feedwell.reports.queries import rank_pages
from feedwell.session import overriding
from feedwell.sql_checks import SqlChecks
from tests.support.compare import assert_same_rows, to_sorted_rows, run_sql

pytestmark = pytest.mark.usefixtures("hot_keys")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 'hot', a third are null, and some values are null."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(40)}"]),
            n,
            rng.choice([None, 1, 2]),
        )
        for n in rng.sample(range(900), 900)
    ]
    return spark.createDataFrame(rows, "key string, n int, value int")


def test_hot_key_is_distributed_across_salts(skewed):
    detected_keys = HotKeys.find(skewed, ["key"])
    groups = detected_keys.salt(skewed, ["key"]).groupBy("key", SALT).count().collect()
    assert len(detected_keys.salts) == 2
    assert max(group["count"] for group in groups) < 900 / 8


def test_salt_count_is_proportional_to_key_frequency(spark):
    df = spark.range(1000).selectExpr("if(id < 400, -1, if(id < 415, -2, id)) key")
    with overriding(spark, {"spark.sql.shuffle.partitions": 100}):
        assert sorted(HotKeys.find(df, ["key"]).salts.values()) == [4, 100]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)], "key string, x int"
    )
    assert_same_rows(
        skew_join(skewed, right_df, ["key"], how), skewed.join(right_df, "key", how)
    )


def test_rejects_mismatched_join_key_types(spark, skewed):
    with pytest.raises(TypeError, match="types differ"):
        skew_join(skewed, spark.range(3).toDF("n"), ["n"])


def test_sliced_windows_match_native_windows_when_a_filter_empties_slices(skewed):
    predicate = ~col("n").between(100, 700)
    groups = OrderedGroups.of(skewed, ["key"], ["n"])
    sliced = (
        groups.previous("before", "value").where(predicate).following("after", "value")
    )
    window = Window.partitionBy("key").orderBy("n")
    expected_df = skewed.withColumn("before", lag("value").over(window)).where(
        predicate
    )
    expected_df = expected_df.withColumns(
        {"after": lead("value").over(window), "sum": F.sum("n").over(window)}
    )
    assert groups.sliced
    assert_same_rows(sliced.running_total("sum", col("n")).rows, expected_df)


@pytest.mark.parametrize(
    "values", [[7], [3, 3, 3], [1, 2], [1] * 9 + [2], [n // 3 for n in range(53)]]
)
def test_quantile_scores_count_strictly_lower_values(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "value int")
    expected = [
        (v, 1 + 5 * sum(other < v for other in values) // len(values)) for v in values
    ]
    assert_same_rows(
        with_quantile_scores(df, {"score": col("value")}, levels=5), expected
    )


def test_threshold_queries_match_brute_force(spark):
    rng = random.Random(0)
    boundaries = [-(2**31), -1, 0, 1, 255, 256, 2**31 - 1]
    values = boundaries + [
        rng.choice([*boundaries, rng.randint(-999, 999)]) for _ in range(300)
    ]
    df = spark.createDataFrame(list(enumerate(values)), "_id int, value bigint")
    thresholds_df = spark.createDataFrame(
        [(value,) for value in set(values)], "threshold int"
    )
    ids_above = {
        t: [_id for _id, value in enumerate(values) if value > t] for t in values
    }

    expected_counts = [
        (threshold, len(ids)) for threshold, ids in ids_above.items() if ids
    ]
    assert_same_rows(search.count_above(df, "value", thresholds_df), expected_counts)
    expected_matches = [
        (t, *entry) for t, ids in ids_above.items() for entry in enumerate(ids[:4], 1)
    ]
    matches_df = search.first_above(df, "value", thresholds_df, limit=4)
    assert_same_rows(
        matches_df.select("threshold", "position", "_id"), expected_matches
    )


def test_frequent_pairs_match_brute_force(spark):
    rng = random.Random(0)
    sizes = [450, 430, 1, 1, *(rng.randint(1, 6) for _ in range(200))]
    itemsets = [set(rng.sample(range(600 if size > 6 else 30), size)) for size in sizes]
    rows = [
        (str(basket), item) for basket, items in enumerate(itemsets) for item in items
    ]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for items in itemsets for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, n, n * len(itemsets) / (item_counts[a] * item_counts[b]))
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    items_df = spark.createDataFrame(rows + rows[:50], "basket string, item int")
    assert_same_rows(baskets.find_frequent_pairs(items_df), expected)


def test_oversized_basket_is_not_expanded_into_pairs(spark):
    """Expanding a basket of 200,000 items, each also in a two-item basket, would yield 20 billion pairs."""
    items_df = spark.range(200_000).select(
        explode(array(lit(-1), floor(col("id") / 2))).alias("basket"),
        col("id").alias("item"),
    )
    assert baskets.find_frequent_pairs(items_df).count() == 100_000


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1600)),
        (-1, -1),
    ]
    nodes_by_component = defaultdict(list)
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "src int, dst int")
    )
    for node, component in sorted(components_df.collect()):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        [-1],
        list(range(1000)),
        list(range(1000, 1600)),
    ]


def find_shortest_paths(edges, start):
    visited = {start: (None, 0)}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        depth = visited[node][1] + 1
        for target in (dst for src, dst in edges if src == node):
            if target not in visited:
                queue.append(target)
                visited[target] = (node, depth)
            elif visited[target][1] == depth:
                visited[target] = min(visited[target], (node, depth))
    return [(node, *parent_and_depth) for node, parent_and_depth in visited.items()]


def test_breadth_first_search_has_no_depth_limit(spark):
    rng = random.Random(0)
    edges = [(f"n{n}", f"n{n + 1}") for n in range(400)]
    edges += [
        (f"n{n}", f"n{n + rng.choice([-9, -1, 3])}") for n in rng.sample(range(400), 60)
    ]
    edges += [
        edge
        for n in range(0, 400, 7)
        for edge in [(f"n{n}", f"b{n}"), (f"b{n}", f"n{n + 2}")]
    ]
    edges += [("n400", "n0"), ("x", "n9"), ("y", "z"), ("z", "y")]
    paths_df = graph.breadth_first_search(
        spark.createDataFrame(edges, "src string, dst string"), "n0"
    )
    assert_same_rows(paths_df, find_shortest_paths(edges, "n0"))


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_page_rank_matches_power_iteration(spark, request, data):
    data_dir = request.getfixturevalue(data)
    links = to_sorted_rows(run_sql(SqlChecks.load().statement("page_links"), data_dir))
    out_weights, in_weights = Counter(), Counter()
    for src, dst, weight in links:
        out_weights[src] += weight
        in_weights[dst] += weight
    pages = out_weights.keys() | in_weights.keys()
    scores = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(20):
        dangling_mass = sum(scores[page] for page in pages - out_weights.keys())
        contribs = dict.fromkeys(pages, dangling_mass / len(pages))
        for src, dst, weight in links:
            contribs[dst] += scores[src] * weight / out_weights[src]
        scores = {
            page: 0.15 / len(pages) + 0.85 * contrib
            for page, contrib in contribs.items()
        }
    expected = [(page, in_weights[page], score) for page, score in scores.items()]
    assert_same_rows(rank_pages(spark, data_dir), expected)


def test_repartitions_only_scans_with_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    single_partition_df, parallel_df = (
        spark.range(100, numPartitions=splits) for splits in (1, cores)
    )
    assert ensure_parallelism(parallel_df) is parallel_df
    assert 2 * ensure_parallelism(single_partition_df).rdd.getNumPartitions() >= cores
    assert_same_rows(
        ensure_parallelism(single_partition_df), [(n,) for n in range(100)]
    )
