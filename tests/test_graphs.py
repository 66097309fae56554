"""Tests comparing the graph and set similarity operators with brute-force reference implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from moodlake.operators import set_similarity
from moodlake.operators.graphs import connected_components, find_nearest_seeds, pagerank
from moodlake.operators.set_similarity import SimilarityThreshold, find_similar_sets
from moodlake.sources.scratch import ScratchSpace
from tests.building import make_df
from tests.comparing import collect_sorted_rows

EDGE_SCHEMA = "source int, target int"
MEMBERSHIP_SCHEMA = "set int, member string"


def generate_random_edges(nodes, count, seed=0):
    rng = random.Random(seed)
    return {(rng.choice(nodes), rng.choice(nodes)) for _ in range(count)}


def path(nodes):
    return set(zip(nodes, nodes[1:]))


@pytest.fixture
def scratch_tables(monkeypatch):
    """Record the row count of each materialized intermediate table."""
    row_counts = []
    original_materialize = ScratchSpace.materialize

    def materialize_spy(scratch, df):
        materialized_df = original_materialize(scratch, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(ScratchSpace, "materialize", materialize_spy)
    return row_counts


@pytest.mark.parametrize("iterations", [1, 6])
def test_pagerank_matches_reference_power_iteration(spark, iterations):
    edges = generate_random_edges(range(30), 40) | {(node, 0) for node in range(20)}
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(ranks[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for source, target in edges:
            contributions[target] += ranks[source] / out_degree[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}

    result_df = pagerank(make_df(spark, edges, EDGE_SCHEMA), iterations)
    assert dict(collect_sorted_rows(result_df.select("node", "rank"))) == pytest.approx(
        ranks, rel=1e-10
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    star_edges = {(1000, leaf) for leaf in range(900, 1000)}
    edges = (
        path(range(100, 250))
        | star_edges
        | generate_random_edges(range(80), 45)
        | {(2000, 2000)}
    )
    component_by_node = {}
    for source, target in edges:
        if source != target:
            merged = component_by_node.get(source, {source}) | component_by_node.get(
                target, {target}
            )
            component_by_node.update(dict.fromkeys(merged, merged))

    result_df = connected_components(make_df(spark, edges, EDGE_SCHEMA))
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )


def assert_equals_breadth_first_search(spark, edges, seeds):
    visited, frontier, depth = {}, seeds, 0
    while frontier:
        origin_by_node = dict(sorted(frontier, reverse=True))
        visited.update(
            {node: (depth, origin) for node, origin in origin_by_node.items()}
        )
        frontier = [
            (target, origin_by_node[source])
            for source, target in edges
            if source in origin_by_node and target not in visited
        ]
        depth += 1

    result_df = find_nearest_seeds(
        make_df(spark, edges, EDGE_SCHEMA),
        make_df(spark, seeds, "node int, origin int"),
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, *depth_and_origin) for node, depth_and_origin in visited.items()
    )


def test_nearest_seeds_match_breadth_first_search(spark):
    unreachable_cycle = path([500, 501, 502, 500]) | {(502, 503)}
    edges = (
        generate_random_edges(range(40), 55)
        | path([0, *range(100, 130), 7])
        | unreachable_cycle
    )
    assert_equals_breadth_first_search(
        spark, edges, [(0, 9), (0, 8), (1, 3), (2, 5), (115, 1), (900, 2)]
    )


def test_reconverging_paths_need_few_materializations(spark, scratch_tables):
    edges = path(range(0, 601, 2)) | path(range(601))
    assert_equals_breadth_first_search(spark, edges, [(0, 0)])
    assert len(scratch_tables) <= 16


def test_deep_ladder_graph_does_not_rematerialize_disjoint_paths(spark, scratch_tables):
    ladder_edges = {
        (2 * level + i, 2 * level + 2 + j)
        for level in range(20)
        for i in (0, 1)
        for j in (0, 1)
    }
    path_starts = range(100, 4100, 2)
    edges = ladder_edges | {(start, start + 1) for start in path_starts}
    assert_equals_breadth_first_search(
        spark, edges, [(0, 1), (1, 0), *zip(path_starts, path_starts)]
    )
    assert sum(scratch_tables) < 3 * 2 * len(path_starts)


def test_long_path_needs_few_materializations(spark, scratch_tables):
    edges_df = make_df(spark, path(range(1000)), EDGE_SCHEMA)
    result_df = find_nearest_seeds(
        edges_df, make_df(spark, [(0, 0)], "node int, origin int")
    )
    assert collect_sorted_rows(result_df) == [(node, node, 0) for node in range(1000)]
    assert len(scratch_tables) <= 12


@pytest.mark.parametrize(
    "min_shared, min_jaccard",
    [(5, Fraction(1, 20)), (2, Fraction(1, 3)), (1, Fraction(1))],
)
def test_find_similar_sets_returns_all_pairs_meeting_threshold(
    spark, min_shared, min_jaccard
):
    rng = random.Random(1)
    sets = {
        set_id: {int(rng.paretovariate(0.4)) for _ in range(rng.randrange(1, 60))}
        for set_id in range(80)
    }
    sets[80] = sets[3]
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b])
        >= max(min_shared, min_jaccard * len(sets[a] | sets[b]))
    ]

    memberships = [
        (set_id, str(member)) for set_id, members in sets.items() for member in members
    ] * 2
    result_df = find_similar_sets(
        make_df(spark, memberships, MEMBERSHIP_SCHEMA),
        SimilarityThreshold(min_shared, min_jaccard),
    )
    assert (
        expected
        and sorted(
            (*sorted(row[:2]), row[-1]) for row in collect_sorted_rows(result_df)
        )
        == expected
    )


def test_member_shared_by_all_sets_does_not_explode_candidate_pairs(
    spark, scratch_tables
):
    memberships = [
        (set_id, member)
        for set_id in range(500)
        for member in ("everywhere", *(f"{set_id}{c}" for c in "abcde"))
    ]
    memberships += [(set_id, f"shared {i}") for set_id in (1, 2) for i in range(4)]
    result_df = find_similar_sets(
        make_df(spark, memberships, MEMBERSHIP_SCHEMA),
        SimilarityThreshold(5, Fraction(1, 20)),
    )
    assert collect_sorted_rows(result_df) == [(1, 2, 10, 10, 5)]
    assert max(scratch_tables) <= len(memberships)


def test_all_pairs_similarity_join_avoids_skew_at_default_broadcast_threshold(
    spark, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 16)
    partition_sizes = []
    original_join = set_similarity.many_to_many_join

    def join_spy(*args):
        joined_df = original_join(*args)
        partition_sizes.append(
            [
                size
                for _, size in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
        )
        return joined_df

    monkeypatch.setattr(set_similarity, "many_to_many_join", join_spy)
    memberships_df = make_df(
        spark, [(set_id, "everywhere") for set_id in range(1000)], MEMBERSHIP_SCHEMA
    )
    assert (
        find_similar_sets(memberships_df, SimilarityThreshold(1, Fraction(1))).count()
        == 1000 * 999 // 2
    )
    assert (
        sum(partition_sizes[0]) == 1000 * 1000
        and max(partition_sizes[0]) < 1000 * 1000 / 4
    )
