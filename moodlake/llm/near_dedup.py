"""Near-duplicate detection: groups of documents connected by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are first collapsed into one item. Items then descend the trees of a
chosen-path join iteratively. Each iteration prunes single-group nodes, generates candidate pairs in the rest,
verifies them against the full sets, and merges the groups. Only large nodes that make little progress are split
further. Leaves dominated by the same group are merged across trees, and only sets with unchecked pairs are retried.
Most documents share no initial node with another and are pruned before their sets are ever stored or shuffled.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.llm.arrays import map_texts
from moodlake.llm.chosen_path import Forest, count_outside_main_group, build_sketches
from moodlake.llm.components import label_components
from moodlake.llm.documents import (
    lookup_join_with_duplicates,
    row_key,
    join_documents_by_key,
    text_or_empty,
)
from moodlake.llm.shingles import MINWISE_TOKENS, ShingleSets
from moodlake.llm.workspace import Workspace, store
from moodlake.operators.joins import lookup_join

# Initial limit on candidate pairs per item in a node, and the growth factor applied when the limit is too low.
_INITIAL_PARTNERS = 1
_MORE_PARTNERS = 32


def find_near_duplicates(
    docs: DataFrame, width: int = 5, forest: Forest = Forest()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Shingles are `width` consecutive words with ASCII letters lowercased; a shorter text is a single shingle.
    `component_id` is the smallest id in the connected component, null only if all its ids are null, and the row with
    that id is marked `kept`. If distinct rows share that id, only one is kept; exact duplicates get the same result.
    A text without words has no shingles, matches nothing and is kept.
    """
    return _verdicts(docs, width, forest).select(
        F.col("key.id.value").alias("doc_id"),
        "n_shingles",
        F.col("head.id.value").alias("component_id"),
        (F.col("key") == F.col("head")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, forest: Forest = Forest()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all columns. Exact duplicates collapse to one row."""
    representatives = _verdicts(docs, width, forest).filter(
        F.col("key") == F.col("head")
    )
    return join_documents_by_key(docs, representatives.select("key").distinct()).select(
        "row.*"
    )


def _verdicts(docs: DataFrame, width: int, forest: Forest) -> DataFrame:
    """Return each row's `key` and `n_shingles`, with the minimum key of its group as `head`."""
    schema = "digest binary, n_shingles long, tokens array<int>"
    with Workspace(docs.sparkSession) as workspace:
        signatures = workspace.materialize(
            map_texts(
                docs.select(row_key(docs), text_or_empty()),
                partial(_compute_signatures, width),
                schema,
            )
        )
        by_digest = signatures.filter(F.col("n_shingles") > 0).groupBy("digest")
        items = by_digest.agg(
            F.min("key").alias("key"), F.first("tokens").alias("tokens")
        )
        items = workspace.materialize(
            items.withColumn("item", F.monotonically_increasing_id())
        )

        groups = _find_groups(docs, items, width, forest, workspace)
        grouped_items = workspace.materialize(
            _with_groups(items.drop("tokens"), groups)
        )
        representatives = workspace.materialize(
            grouped_items.groupBy("group").agg(F.min("key").alias("head"))
        )
        representatives = workspace.materialize(
            lookup_join(
                grouped_items, representatives, ["group"], ["item"], "inner"
            ).select("digest", "head")
        )
        assignments = lookup_join_with_duplicates(
            signatures.drop("tokens"), representatives, "digest", "key"
        )
        return store(
            assignments.select(
                "key", "n_shingles", F.coalesce("head", "key").alias("head")
            )
        )


def _find_groups(
    docs: DataFrame, items: DataFrame, width: int, forest: Forest, workspace: Workspace
) -> DataFrame:
    """Return the `group` of each `item` that has at least one verified match."""
    members = _build_initial_nodes(items, forest, workspace)
    candidate_items = items.select("item", "key").join(
        members.select("item").distinct(), "item", "left_semi"
    )
    texts = join_documents_by_key(docs, candidate_items).select("item", "row.text")
    schema = "n_shingles long, tokens array<int>, sketch binary, shingles array<long>"
    shingle_sets = workspace.materialize(
        map_texts(texts, partial(_compute_set_features, width), schema)
    )

    groups = None
    for iteration in count():
        sketched = members.join(
            shingle_sets.select("item", "n_shingles", "sketch"), "item"
        )
        candidates = workspace.materialize(forest.candidates(sketched, iteration))
        edges = workspace.materialize(
            _verify_candidates(
                candidates.filter(F.col("probe").isNotNull()),
                shingle_sets,
                forest.percent,
                workspace,
            )
        )
        if not iteration or not edges.isEmpty():
            # One edge from each item to its group replaces all edges from earlier iterations.
            groups = label_components(
                edges.union(groups) if iteration else edges, workspace
            ).toDF("item", "group")

        # Never broadcast these rows: they are far larger in memory than on disk.
        unfinished = candidates.filter(F.col("probe").isNull()).hint("merge")
        retries = members.filter(forest.is_leaf()).join(
            unfinished, ["node", "item"], "left_semi"
        )
        retries = retries.withColumn("partners", F.col("partners") * _MORE_PARTNERS)
        members = _build_next_nodes(
            members.filter(~forest.is_leaf()).unionByName(retries),
            groups,
            shingle_sets,
            forest,
            workspace,
        )
        if members.isEmpty():
            return groups
        members = _merge_leaves(members, forest, workspace)


def _build_initial_nodes(
    items: DataFrame, forest: Forest, workspace: Workspace
) -> DataFrame:
    """Return the initial node members, equivalent to `_find_multi_group_nodes` with each item in its own group."""
    members = forest.plant(items).withColumns(
        {"partners": F.lit(_INITIAL_PARTNERS), "group": F.col("item")}
    )
    aggregations = [
        F.count("*").alias("size"),
        F.lit(1).alias("largest"),
        F.min("item").alias("main"),
    ]
    nodes = workspace.materialize(
        members.groupBy("node").agg(*aggregations).filter(F.col("size") > 1)
    )
    return workspace.materialize(
        lookup_join(members, nodes, ["node"], ["item"], "inner")
    )


def _build_next_nodes(
    pending: DataFrame,
    groups: DataFrame,
    shingle_sets: DataFrame,
    forest: Forest,
    workspace: Workspace,
) -> DataFrame:
    """Return the next iteration's members. Nodes are recounted first so already merged sets do not cause a split."""
    pending = pending.select(
        "node", "item", "level", "partners", count_outside_main_group().alias("before")
    )
    members = _find_multi_group_nodes(
        workspace.materialize(_with_groups(pending, groups)), workspace
    )
    should_split = forest.must_branch(F.col("before"))
    unsplit = members.filter(~should_split).drop("before")
    to_split = members.filter(should_split)
    if to_split.isEmpty():
        return unsplit

    children = forest.branch(
        to_split.join(shingle_sets.select("item", "tokens"), "item")
    )
    children = _with_groups(
        children.withColumn("partners", F.lit(_INITIAL_PARTNERS)), groups
    )
    return unsplit.unionByName(
        _find_multi_group_nodes(workspace.materialize(children), workspace)
    )


def _merge_leaves(
    members: DataFrame, forest: Forest, workspace: Workspace
) -> DataFrame:
    """Merge leaves with the same main group and `partners` when that reduces the number of comparisons.

    A group of near-duplicates and its near misses produce heavily overlapping leaves in every tree. The merged leaf
    holds each set once and covers every pair in those leaves. Leaves with little overlap, as along a chain of
    matches, stay separate.
    """
    merge_keys = ["main", "partners"]
    leaves = members.filter(forest.is_leaf())
    min_node = F.min("node").alias("node")
    in_main_group = F.col("group") == F.col("main")
    distinct_members = workspace.materialize(
        leaves.groupBy(*merge_keys, "item", "group").agg(
            min_node, F.sum(count_outside_main_group()).alias("met")
        )
    )
    aggregations = [
        F.count("*").alias("size"),
        F.count_if(in_main_group).alias("largest"),
        F.sum("met").alias("met"),
    ]
    merged_leaves = (
        distinct_members.groupBy(*merge_keys)
        .agg(min_node, *aggregations)
        .filter(F.col("size") * count_outside_main_group() < F.col("met"))
    )
    merged_leaves = workspace.materialize(
        merged_leaves.drop("met").withColumn("level", F.lit(forest.depth))
    )

    merged_members = lookup_join(
        distinct_members.drop("node", "met"),
        merged_leaves,
        merge_keys,
        ["item"],
        "inner",
    )
    unmerged_members = lookup_join(
        leaves, merged_leaves.select(*merge_keys), merge_keys, ["item"], "left_anti"
    )
    return workspace.materialize(
        members.filter(~forest.is_leaf())
        .unionByName(merged_members)
        .unionByName(unmerged_members)
    )


def _find_multi_group_nodes(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Return members of multi-group nodes, with the node's `size`, `main` group and that group's size, `largest`."""
    group_sizes = members.groupBy("node", "group").agg(F.count("*").alias("largest"))
    largest_group = F.max(F.struct("largest", F.col("group").alias("main")))
    nodes = group_sizes.groupBy("node").agg(
        F.sum("largest").alias("size"), largest_group.alias("greatest")
    )
    nodes = workspace.materialize(
        nodes.select("node", "size", "greatest.*").filter(
            F.col("size") > F.col("largest")
        )
    )
    return workspace.materialize(
        lookup_join(members, nodes, ["node"], ["item"], "inner")
    )


def _with_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    return df.join(groups, "item", "left").withColumn(
        "group", F.coalesce("group", "item")
    )


def _verify_candidates(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    threshold_pct: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold, as `source` and `target`."""
    pairs = workspace.materialize(
        candidates.select("item", "probe").toDF("source", "target").distinct()
    )
    paired_items = pairs.select(
        F.explode(F.array("source", "target")).alias("item")
    ).distinct()
    shingles = workspace.materialize(
        shingle_sets.select("item", "shingles").join(paired_items, "item", "left_semi")
    )
    with_source = pairs.join(shingles.toDF("source", "own"), "source")
    with_both = lookup_join(
        with_source,
        shingles.toDF("target", "other"),
        ["target"],
        ["source"],
        "inner",
        pairs,
    )
    intersection_size = F.size(F.array_intersect("own", "other")).cast("long")
    total_size = F.size("own").cast("long") + F.size("other")
    return with_both.filter(
        (100 + threshold_pct) * intersection_size >= threshold_pct * total_size
    ).select("source", "target")


def _compute_signatures(width: int, texts: pa.Array) -> list:
    shingle_sets = ShingleSets(texts, width)
    return [
        pa.array(shingle_sets.digests()),
        shingle_sets.sizes,
        _to_token_lists(shingle_sets.minwise_tokens()),
    ]


def _compute_set_features(width: int, texts: pa.Array) -> list:
    shingle_sets = ShingleSets(texts, width)
    tokens = shingle_sets.minwise_tokens()
    shingles = pa.ListArray.from_arrays(
        shingle_sets.bounds.astype(np.int32), shingle_sets.hashes.view(np.int64)
    )
    return [
        shingle_sets.sizes,
        _to_token_lists(tokens),
        build_sketches(shingle_sets, tokens),
        shingles,
    ]


def _to_token_lists(tokens: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(tokens) + 1, dtype=np.int32) * MINWISE_TOKENS, tokens.ravel()
    )
