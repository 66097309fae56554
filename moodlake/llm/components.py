"""Connected components over edges between integer IDs, computed by iterative graph contraction.

Each pass hashes the edges into shards of bounded size. Each shard contracts its local components into stars centred
on the node with the lowest random priority (`draw`), and each node joins its centre with the lowest `draw`. Reseeding
shrinks any graph by a constant factor per pass, even if no two edges in a shard are adjacent (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020). Adjacent edges, as around a hot node, contract far faster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.llm.workspace import Workspace
from moodlake.operators.counting import observe_counts
from moodlake.operators.joins import lookup_join
from moodlake.sources.shipping import ship_library

_EDGE_COLUMNS = ["source", "target"]


def label_components(
    edges: DataFrame, workspace: Workspace, shard_size: int = 200_000, seed: int = 0
) -> DataFrame:
    """Label each `node` with its `component`, given a materialized table of distinct (`source`, `target`) edges.

    A component's ID is one of its node IDs, determined by `seed`. No task holds much more than
    `shard_size` edges. The result is materialized in `workspace`.
    """
    star_edges = workspace.materialize(_build_star_edges(edges, shard_size, seed))
    assignments = star_edges.groupBy(F.col("source").alias("node")).agg(
        F.min_by("target", "draw").alias("component"),
        (F.min("target") != F.max("target")).alias("joins_stars"),
    )
    assignments, counts = observe_counts(assignments, joints=F.count_if("joins_stars"))
    centres = workspace.materialize(assignments.drop("joins_stars"))
    if not counts["joints"]:
        return centres

    merged = label_components(
        workspace.materialize(_contract_edges(star_edges, centres)),
        workspace,
        shard_size,
        seed + 1,
    )
    resolved = lookup_join(
        centres, merged.toDF("component", "merged"), ["component"], ["node"]
    )
    return workspace.materialize(
        resolved.select("node", F.coalesce("merged", "component").alias("component"))
    )


def _build_star_edges(edges: DataFrame, shard_size: int, seed: int) -> DataFrame:
    """Return an edge from each node to its centre within each shard, along with the centre's `draw`."""
    shard = F.pmod(
        F.xxhash64(*_EDGE_COLUMNS), F.lit(edges.count() // shard_size + 1)
    ).alias("shard")
    priorities = [
        F.xxhash64(F.lit(seed), name).alias(f"{name}_draw") for name in _EDGE_COLUMNS
    ]
    ship_library(edges.sparkSession)
    shards = edges.select(shard, *_EDGE_COLUMNS, *priorities).groupBy("shard")
    return shards.applyInArrow(_contract_shard, "source long, target long, draw long")


def _contract_shard(shard: pa.Table) -> pa.Table:
    node_ids = np.concatenate([shard[name].to_numpy() for name in _EDGE_COLUMNS])
    endpoint_priorities = np.concatenate(
        [shard[f"{name}_draw"].to_numpy() for name in _EDGE_COLUMNS]
    )
    # The hash is bijective on 64-bit integers, so a priority uniquely identifies its node.
    priorities, first_idx, endpoints = np.unique(
        endpoint_priorities, return_index=True, return_inverse=True
    )
    centres = np.arange(len(priorities))
    endpoints = endpoints.reshape(2, -1)
    while np.any(endpoints[0] != endpoints[1]):
        np.minimum.at(centres, endpoints.max(axis=0), endpoints.min(axis=0))
        while np.any(centres != centres[centres]):
            centres = centres[centres]
        endpoints = centres[endpoints]
    return pa.table(
        {
            "source": node_ids[first_idx],
            "target": node_ids[first_idx[centres]],
            "draw": priorities[centres],
        }
    )


def _contract_edges(edges: DataFrame, centres: DataFrame) -> DataFrame:
    """Replace each endpoint with its centre, then drop self-loops and duplicate edges."""
    labelled = edges
    for name in _EDGE_COLUMNS:
        labelled = lookup_join(
            labelled,
            centres.toDF(name, f"{name}_centre"),
            [name],
            _EDGE_COLUMNS,
            "inner",
            edges,
        )
    cols = [F.col(f"{name}_centre") for name in _EDGE_COLUMNS]
    return (
        labelled.filter(cols[0] != cols[1])
        .select(F.least(*cols), F.greatest(*cols))
        .toDF(*_EDGE_COLUMNS)
        .distinct()
    )
