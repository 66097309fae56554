"""Graph algorithms implemented as iterative joins. Edge tables have non-null `source` and `target` columns.

Every pass is materialized to the shared directory, so losing an executor means recomputing at most one pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.operators.counting import ObservedCounts, observe_counts
from moodlake.operators.joins import HotKeys, lookup_join
from moodlake.operators.sizes import fits_broadcast
from moodlake.session import get_shuffle_partitions
from moodlake.sources.scratch import ScratchSpace, materialize

_HOPS_PER_PASS = 4
_MAX_OPEN_FRONTIERS = 4


def _materialize_with_counts(
    scratch: ScratchSpace, df: DataFrame, **metrics: Column
) -> tuple[DataFrame, ObservedCounts]:
    observed, counts = observe_counts(df, **metrics)
    return scratch.materialize(observed), counts


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over distinct edges, returning each `node` with its `in_degree`, `out_degree` and `rank`.

    Each iteration propagates rank along the edges, then adds a uniform teleport term that restores the total
    to 1, accounting for both random jumps and dangling nodes. Because the update is linear, it is enough to
    propagate one unit from every node for k hops, for each k, and weight the results by the teleport terms
    afterwards. This avoids blocking on a global aggregation in every iteration.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.materialize(edges)
        nodes = scratch.materialize(_compute_degrees(edges))
        out_weights = nodes.select(
            F.col("node").alias("source"),
            F.try_divide(F.lit(damping), "out_degree").alias("split"),
        )
        weighted_edges = scratch.materialize(
            lookup_join(edges, out_weights, ["source"], ["target"], "inner")
        )

        flows = [nodes.select("node", F.lit(1.0).alias("flow"), F.lit(0).alias("hops"))]
        with _flow_propagator(weighted_edges) as propagate:
            for completed_hops in range(0, iterations, _HOPS_PER_PASS):
                pass_flows = [flows[-1].filter(F.col("hops") == completed_hops)]
                for hops in range(
                    completed_hops + 1,
                    min(completed_hops + _HOPS_PER_PASS, iterations) + 1,
                ):
                    pass_flows.append(
                        propagate(pass_flows[-1]).withColumn("hops", F.lit(hops))
                    )
                flows.append(
                    scratch.materialize(reduce(DataFrame.unionByName, pass_flows[1:]))
                )

        all_flows = reduce(DataFrame.unionByName, flows)
        weights = _hop_weights(
            dict(all_flows.groupBy("hops").sum("flow").collect()), iterations
        )
        ranks = all_flows.groupBy("node").agg(
            F.sum(F.col("flow") * F.lit(weights)[F.col("hops")]).alias("rank")
        )
        return materialize(nodes.join(ranks, "node"))


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("end", "node")
    )
    return endpoints.groupBy("node").agg(
        F.count_if(F.col("end") == 1).alias("in_degree"),
        F.count_if(F.col("end") == 0).alias("out_degree"),
    )


@contextmanager
def _flow_propagator(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that propagates each node's `flow` one hop. Large edge tables are salted and shuffled once."""
    edges = edges.filter(F.col("source").isNotNull() & F.col("target").isNotNull())
    hot_keys = None if fits_broadcast(edges) else HotKeys.of(edges, ["source"])
    join_key = ["source", hot_keys.salt] if hot_keys else ["source"]
    if hot_keys:
        num_partitions = get_shuffle_partitions(edges.sparkSession)
        edges = (
            hot_keys.spread(edges, ["target"])
            .repartition(num_partitions, *join_key)
            .sortWithinPartitions(join_key)
            .persist()
        )

    def propagate(flows: DataFrame) -> DataFrame:
        outgoing = flows.select(F.col("node").alias("source"), "flow")
        incoming = edges.join(
            hot_keys.replicate(outgoing) if hot_keys else outgoing, join_key
        )
        return incoming.groupBy(F.col("target").alias("node")).agg(
            F.sum(F.col("flow") * F.col("split")).alias("flow")
        )

    try:
        yield propagate
    finally:
        edges.unpersist()


def _hop_weights(flow_by_hops: dict[int, float], iterations: int) -> list[float]:
    """Return the weight of each k-hop flow in the final rank: the teleport term added k iterations before the end."""
    teleport_terms: list[float] = []
    for iteration in range(iterations + 1):
        propagated_mass = sum(
            term * flow_by_hops.get(iteration - i, 0.0)
            for i, term in enumerate(teleport_terms)
        )
        teleport_terms.append((1.0 - propagated_mass) / flow_by_hops.get(0, 1.0))
    return teleport_terms[::-1]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by its smallest node, and `component_size`.

    Uses randomized contraction: in each pass, every node picks as its leader the node with the lowest hash among
    itself and its neighbours. Reseeding the hash shrinks any graph, even a long path, by a constant factor per
    pass (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges, counts = _materialize_with_counts(scratch, _to_undirected(edges))
        contractions = []
        while counts["rows"] or not contractions:
            contractions.append(
                scratch.materialize(_elect_leaders(edges, seed=len(contractions)))
            )
            edges, counts = _materialize_with_counts(
                scratch, _to_undirected(_relabel_edges(edges, contractions[-1]))
            )

        members = contractions.pop()
        for contraction in reversed(contractions):
            final_leaders = members.select(
                F.col("node").alias("leader"), F.col("leader").alias("final")
            )
            resolved = lookup_join(contraction, final_leaders, ["leader"], ["node"])
            members = scratch.materialize(
                resolved.select("node", F.coalesce("final", "leader").alias("leader"))
            )

        components = members.groupBy("leader").agg(
            F.min("node").alias("component"), F.count("*").alias("component_size")
        )
        return materialize(
            lookup_join(members, components, ["leader"], ["node"], "inner").drop(
                "leader"
            )
        )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    ]
    return edges.filter(F.col("source") != F.col("target")).select(endpoints).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_priority(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("holder"),
        )

    min_priority = F.least(build_priority("source"), build_priority("target"))
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        min_priority.alias("ticket"),
    )
    return candidates.groupBy("node").agg(F.min("ticket")["holder"].alias("leader"))


def _relabel_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges,
            leaders.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            ["source", "target"],
            "inner",
        )
    return edges.select(
        F.col("source_leader").alias("source"), F.col("target_leader").alias("target")
    )


def find_nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each `node` reachable from a seed, with the distance in `steps` and the `origin` of its nearest seed.

    `seeds` has the columns `node` and `origin`. Ties are broken by the smallest `origin`.

    A node with a single predecessor belongs to a chain rooted at an anchor, which is either a seed or a junction
    (a node with multiple predecessors). Chains are compressed by pointer doubling, in a number of passes
    logarithmic in their length. The anchors then form a smaller graph, with parallel chains collapsed into one
    edge. This contraction is applied recursively as long as it halves the number of junctions, so only the
    remaining graph needs a hop-by-hop search.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        routes = _find_shortest_routes(
            edges.withColumn("steps", F.lit(1).cast("long")), seeds, scratch
        )
        return materialize(routes.select("node", "route.*"))


def _find_shortest_routes(
    edges: DataFrame,
    seeds: DataFrame,
    scratch: ScratchSpace,
    prev_junction_count: float = math.inf,
) -> DataFrame:
    """Return the shortest `route` to each `node`, a struct of `steps` and `origin`, over edges weighted by `steps`."""
    edges = edges.filter(F.col("source") != F.col("target"))
    nodes, counts = _materialize_with_counts(
        scratch, _classify_nodes(edges, seeds), junctions=F.count_if("is_junction")
    )
    chains = _compress_chains(nodes, scratch)

    initial_route = F.struct(F.lit(0).cast("long").alias("steps"), "origin")
    routes = nodes.filter(F.col("origin").isNotNull()).select(
        "node", initial_route.alias("route")
    )
    if counts["junctions"]:
        shortcuts = scratch.materialize(_build_shortcut_edges(edges, nodes, chains))
        seed_routes = routes.join(
            shortcuts.select(F.col("source").alias("node")).distinct(),
            "node",
            "left_semi",
        )
        if 2 * counts["junctions"] <= prev_junction_count:
            anchor_routes = _find_shortest_routes(
                shortcuts,
                seed_routes.select("node", "route.origin"),
                scratch,
                counts["junctions"],
            )
        else:
            anchor_routes = _relax_routes(shortcuts, seed_routes, scratch)
        routes = routes.union(
            scratch.materialize(anchor_routes.filter(F.col("route.steps") > 0))
        )
    reachable = lookup_join(
        chains, routes.toDF("anchor", "route"), ["anchor"], ["node"], "inner"
    )
    return reachable.select("node", _extend_route())


def _extend_route() -> Column:
    return F.struct(
        (F.col("route.steps") + F.col("steps")).alias("steps"), "route.origin"
    ).alias("route")


def _classify_nodes(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the seeds and all nodes with an incoming edge, flagging junctions.

    `origin` is set only for seeds. For other non-junction nodes, `steps` is the distance from `parent`.
    """
    targets_and_seeds = edges.withColumnRenamed("target", "node").unionByName(
        seeds, allowMissingColumns=True
    )
    return targets_and_seeds.groupBy("node").agg(
        F.min("source").alias("parent"),
        F.min("steps").alias("steps"),
        F.min("origin").alias("origin"),
        (F.min("origin").isNull() & (F.min("source") != F.max("source"))).alias(
            "is_junction"
        ),
    )


def _compress_chains(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Resolve each `node` to its `anchor` and distance in `steps` by pointer doubling, dropping nodes with no anchor."""
    is_chain_node = F.col("origin").isNull() & ~F.col("is_junction")
    pointers = nodes.select(
        "node",
        F.when(is_chain_node, F.col("parent")).otherwise(F.col("node")).alias("anchor"),
        F.when(is_chain_node, F.col("steps")).otherwise(0).alias("steps"),
        is_chain_node.alias("climbing"),
    )
    unresolved_count = None
    while unresolved_count != 0:
        ancestors = pointers.toDF(
            "anchor", "next_anchor", "further_steps", "still_climbing"
        )
        advanced = lookup_join(
            pointers.filter("climbing"), ancestors, ["anchor"], ["node"], "inner"
        ).select(
            "node",
            "next_anchor",
            F.col("steps") + F.col("further_steps"),
            "still_climbing",
        )
        resolved = pointers.filter(~F.col("climbing"))
        pointers, counts = _materialize_with_counts(
            scratch, resolved.union(advanced), climbers=F.count_if("climbing")
        )
        # Each pass resolves at least one node per unfinished chain. No progress means the rest lead into cycles.
        if counts["climbers"] == unresolved_count:
            break
        unresolved_count = counts["climbers"]
    return pointers.filter(~F.col("climbing")).drop("climbing")


def _build_shortcut_edges(
    edges: DataFrame, nodes: DataFrame, chains: DataFrame
) -> DataFrame:
    """Build an edge from each anchor to each junction that its chains lead to, weighted by the minimum `steps`."""
    junctions = nodes.filter("is_junction").select(F.col("node").alias("target"))
    incoming = lookup_join(
        edges.distinct(), junctions, ["target"], ["source"], "left_semi"
    )
    anchored = lookup_join(
        incoming,
        chains.toDF("source", "anchor", "climbed"),
        ["source"],
        ["target"],
        "inner",
    )
    min_steps = F.min(F.col("climbed") + F.col("steps")).alias("steps")
    return (
        anchored.groupBy("anchor", "target")
        .agg(min_steps)
        .withColumnRenamed("anchor", "source")
    )


def _relax_routes(
    edges: DataFrame, frontier: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Relax edges from the frontier until the shortest `route` to each `node` converges.

    Each pass writes only the routes it improved. These tables are compacted in size tiers, merging two whenever they
    cover the same number of passes. Few tables are open at once, and each route is rewritten O(log passes) times.
    """

    def select_shortest(*tables: DataFrame) -> DataFrame:
        return (
            reduce(DataFrame.union, tables)
            .groupBy("node")
            .agg(F.min("route").alias("route"))
        )

    tiers: dict[int, DataFrame] = {}
    while True:
        merged, num_passes = frontier, 1
        while num_passes in tiers:
            merged = merged.union(tiers.pop(num_passes))
            num_passes = 2 * num_passes
        tiers[num_passes] = (
            scratch.materialize(select_shortest(merged))
            if num_passes > _MAX_OPEN_FRONTIERS
            else merged
        )

        outgoing = lookup_join(
            edges, frontier.toDF("source", "route"), ["source"], ["target"], "inner"
        )
        candidates = select_shortest(
            outgoing.select(F.col("target").alias("node"), _extend_route())
        )
        known_routes = reduce(DataFrame.union, tiers.values()).toDF(
            "known_node", "known_route"
        )
        not_improved = (F.col("node") == F.col("known_node")) & (
            F.col("route") >= F.col("known_route")
        )
        frontier, counts = _materialize_with_counts(
            scratch, candidates.join(known_routes, not_improved, "left_anti")
        )
        if not counts["rows"]:
            return select_shortest(*tiers.values())
