"""Check that skew-aware operators match their reference implementations and split hot keys."""

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_dataframes_equal
from tradetape.operators import graph, ordered
from tradetape.operators.ordered import (
    LAST,
    MAX,
    MIN,
    SUM,
    OrderedGroups,
    with_row_number,
)
from tradetape.operators.pairs import (
    band_join,
    overlapping_pairs,
    tiled_inequality_join,
    tiled_join,
)
from tradetape.operators.ridge import fit_two_way_effects
from tradetape.operators.skew import HotKeys


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ['"quoted"\n'] * 4 + [None] * 4 + ["a", "z"]
    times = [None, 1, 1, 1, 2]
    rows = [
        (rng.choice(keys), rng.choice(times), n, rng.choice([None, None, n % 7 - 3]))
        for n in range(500)
    ]
    return spark.createDataFrame(rows, "key string, time int, id int, value int")


@pytest.fixture(params=["broadcast", "salted"])
def both_plans(request):
    """Run a test with both the broadcast (small graph) and salted (large graph) plans."""
    if request.param == "salted":
        request.getfixturevalue("everything_is_hot")


def test_scans_match_window_functions(skewed, everything_is_hot):
    groups = OrderedGroups.of(skewed, ["key"], ["time", "id"])
    scans = {
        f"{scan_fn.__name__}_{index}": scan_fn(aggregate, F.col("value"))
        for index, aggregate in enumerate((SUM, MIN, MAX, LAST))
        for scan_fn in (ordered.before, ordered.so_far, ordered.overall)
    }
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_cols = {
        name: aggregate.over_window(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for name, (aggregate, value, frame_end) in scans.items()
    }
    assert groups.rows.filter(groups.is_split).select("key").distinct().count() >= 3
    assert_dataframes_equal(
        groups.scan(**scans).rows, skewed.withColumns(expected_cols)
    )


def test_hash_collisions_do_not_merge_groups(spark, everything_is_hot):
    df = spark.range(300).selectExpr(
        "IF(id % 2 = 0, 1, NULL) a", "IF(a = 1, NULL, 1) b", "id"
    )
    assert df.select(F.xxhash64("a", "b")).distinct().count() == 1
    row_number = (
        F.row_number().over(Window.partitionBy("a", "b").orderBy("id")).cast("long")
    )
    result_df = with_row_number(df, "place", [F.col("id")], ["a", "b"])
    assert_dataframes_equal(result_df, df.withColumn("place", row_number))


def test_hot_key_with_identical_timestamps_is_split(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 999) AS key", "0 AS time", "id"
    )
    sliced_df = OrderedGroups.of(df, ["key"], ["time", "id"]).sliced
    sizes_df = sliced_df.drop("id").groupBy(sliced_df.drop("id").columns).count()
    assert sizes_df.agg(F.max("count")).first()[0] < 70_000


def test_global_row_number_orders_nulls_first(skewed, everything_is_hot):
    row_number = (
        F.row_number()
        .over(Window.orderBy(F.desc_nulls_first("value"), "id"))
        .cast("long")
    )
    result_df = with_row_number(skewed, "place", [-F.col("value"), F.col("id")])
    assert_dataframes_equal(result_df, skewed.withColumn("place", row_number))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, everything_is_hot, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("unused", 3)], "key string, found int"
    )
    hot_keys = HotKeys.of(skewed, "key")
    assert hot_keys.salts.filter("key = 'hot'").count() == 1
    assert_dataframes_equal(
        hot_keys.join(skewed, lookup_df, how), skewed.join(lookup_df, "key", how)
    )


def test_hot_keys_are_detected_from_precomputed_sizes(spark, everything_is_hot):
    sizes_df = spark.createDataFrame(
        [("hot", 500), ("hot", 400), ("a", 1)], "key string, size int"
    )
    hot_keys = HotKeys.of_sizes(sizes_df, "key", F.col("size"), total=901)
    assert [row.key for row in hot_keys.salts.collect()] == ["hot"]


def test_tiled_join_matches_standard_join(skewed, everything_is_hot):
    left = skewed.select("key", "id").limit(80)
    right = skewed.select("key", "value")
    assert_dataframes_equal(tiled_join(left, right, ["key"]), left.join(right, "key"))


def test_inequality_and_band_joins_match_filtered_joins(skewed, both_plans):
    left = skewed.selectExpr("key", "id % 23 - 9 AS low", "id").limit(90)
    right = skewed.selectExpr("key", "id % 17 - 9 AS high").limit(150)
    joined_df = left.join(right, "key")
    assert_dataframes_equal(
        tiled_inequality_join(left, right, ["key"], "low", "high"),
        joined_df.filter("low < high"),
    )
    within_band_df = joined_df.filter("high - low BETWEEN 1 AND 5")
    assert_dataframes_equal(
        band_join(left, right, ["key"], "low", "high", 5), within_band_df
    )


def test_inequality_join_avoids_cross_product_of_tied_rows(spark):
    # A full cross product would take 40 billion comparisons.
    left = spark.range(200_000).selectExpr(
        "0 AS key", "id AS a", "IF(id = 0, 4, 5) AS low"
    )
    right = spark.range(200_000).selectExpr(
        "0 AS key", "id AS b", "IF(id = 0, 6, 5) AS high"
    )
    assert tiled_inequality_join(left, right, ["key"], "low", "high").count() == 399_999


def test_unordered_pairs_match_brute_force_when_both_sides_prune_groups(
    spark, everything_is_hot
):
    rng = random.Random(5)
    item_groups = {
        item: {g for g in range(30) if rng.random() < 1 / (1 + g / 2)}
        for item in range(30)
    }
    memberships = [
        (item, group) for item, groups in item_groups.items() for group in groups
    ]
    memberships_df = spark.createDataFrame(memberships, "item int, group int")
    actual = [
        (*sorted(pair), n)
        for *pair, n in overlapping_pairs(memberships_df, needed=F.lit(3)).collect()
    ]
    overlap_counts = [
        (a, b, len(item_groups[a] & item_groups[b]))
        for a, b in combinations(item_groups, 2)
    ]
    assert sorted(actual) == [pair for pair in overlap_counts if pair[2] >= 3]


@pytest.mark.parametrize("needed", [1, 2, 4])
def test_overlapping_pairs_match_brute_force(spark, everything_is_hot, needed):
    rng = random.Random(needed)
    item_groups = {
        item: {g for g in range(12) if rng.random() < 1 / (1 + g / 2)}
        for item in range(30)
    }
    memberships = [
        (item, group) for item, groups in item_groups.items() for group in groups
    ]
    pairs_df = overlapping_pairs(
        spark.createDataFrame(memberships, "item int, group int"),
        matches=F.col("a.item") != F.col("b.item"),
        needed=F.lit(needed),
        sums={"total": F.col("a.group")},
    )
    overlaps = {
        (a, b): item_groups[a] & item_groups[b] for a, b in permutations(item_groups, 2)
    }
    assert sorted(pairs_df.collect()) == [
        (*pair, len(overlap), sum(overlap))
        for pair, overlap in overlaps.items()
        if len(overlap) >= needed
    ]


def test_overlapping_pairs_avoid_self_join_of_group_containing_all_items(spark):
    # Self-joining the group's 200,000 items would produce 20 billion rows.
    items_df = spark.range(200_000).toDF("item")
    memberships_df = items_df.withColumn(
        "group", F.expr("explode(array(-1, item div 2))")
    )
    pairs_df = overlapping_pairs(
        memberships_df, matches=F.expr("a.item < b.item"), needed=F.lit(2)
    )
    assert pairs_df.count() == 100_000


def test_connected_components_of_long_chain_star_and_pair(spark, both_plans):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(n, 1000) for n in range(1001, 1050)]
        + [(-1, -2)]
    )
    labels_df = graph.connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    component = dict(labels_df.collect())
    assert all(component[source] == component[target] for source, target in edges)
    assert sorted(Counter(component.values()).values()) == [2, 50, 301]


def test_components_are_labeled_by_min_node_id(spark):
    edges = [(n, n + 1) for n in range(20)] + [(n, 100) for n in range(50, 60)]
    labels_df = graph.min_reachable_node(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert dict(labels_df.collect()) == {
        n: 0 if n <= 20 else 50 for edge in edges for n in edge
    }


def random_edges(seed: int, num_nodes: int, num_edges: int) -> list[tuple[int, int]]:
    return random.Random(seed).sample(
        list(permutations(range(num_nodes), 2)), num_edges
    )


def test_page_rank_matches_power_iteration(spark, both_plans):
    edges = [
        (source, target, 1 + source % 3) for source, target in random_edges(2, 15, 30)
    ]
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes.index(source), nodes.index(target)] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(7):
        scores = 0.15 / len(nodes) + 0.85 * scores @ transitions

    ranks_df = graph.page_rank(
        spark.createDataFrame(edges, "source int, target int, weight int"), 7
    )
    rows = sorted(ranks_df.collect())
    assert [row.score for row in rows] == pytest.approx(scores, abs=1e-12)
    assert [row.incoming for row in rows] == [
        sum(e[1] == node for e in edges) for node in nodes
    ]
    assert [row.outgoing for row in rows] == [
        sum(e[0] == node for e in edges) for node in nodes
    ]


def test_nearest_sinks_match_breadth_first_search(spark):
    long_chain = [(n + 1, n) for n in range(39, 400)]
    closed_cycle = [(500, 501), (501, 502), (502, 500), (503, 500), (200, 503)]
    edges = (
        random_edges(3, 40, 55) + long_chain + closed_cycle + [(300, 150), (39, 600)]
    )
    nodes = {node for edge in edges for node in edge}
    nearest = {node: (0, node) for node in nodes - {source for source, _ in edges}}
    for _ in nodes:
        for source, target in edges:
            if target in nearest:
                candidate = (nearest[target][0] + 1, nearest[target][1])
                nearest[source] = min(nearest.get(source, candidate), candidate)

    actual = graph.nearest_sinks(
        spark.createDataFrame(edges, "source int, target int")
    ).collect()
    expected = {node: nearest.get(node, (None, None)) for node in nodes}
    assert {row.node: (row.hops, row.sink) for row in actual} == expected


def test_two_way_effects_match_normal_equations(spark, both_plans):
    rng = np.random.default_rng(4)
    cells = [
        (r, c) for r in range(25) for c in range(20) if r == 0 or rng.random() < 0.2
    ]
    y = rng.normal(size=len(cells))
    design = np.zeros((len(cells), 45))
    for index, (row, column) in enumerate(cells):
        design[index, [row, 25 + column]] = 1
    expected = np.linalg.solve(
        design.T @ design + 5 * np.eye(45), design.T @ (y - y.mean())
    )

    observations = [(*cell, float(value)) for cell, value in zip(cells, y, strict=True)]
    fitted_df = fit_two_way_effects(
        spark.createDataFrame(observations, ["row", "column", "y"]), 5.0
    )
    effects = dict(fitted_df.select("row", "effect").collect())
    assert effects == pytest.approx({row: expected[row] for row, _ in cells}, abs=1e-8)
