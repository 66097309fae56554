"""Trees for a Chosen Path similarity join (Christiani, Pagh and Sivertsen, "Scalable and robust set similarity
join", 2018).

Each node samples MinHash tokens, 1 / similarity of them on average, and for each routes the sets with the same value
to the same child. A pair at the threshold is therefore expected to share one child at every level, while dissimilar
pairs separate quickly. Branching stops at nodes small enough for brute-force comparison. Every level also separates
some similar pairs, so depth is capped at the value used to size the forest, where all nodes are compared exhaustively.

Only the connected components (groups) are needed, so sets already in the same group are not compared. A node
therefore counts as small if few of its sets lie outside its largest group. Branching replicates a cluster of
near-duplicates without shrinking it, whereas comparing a large node with a few pivots merges that cluster in linear
time. A large node therefore samples new pivots while they make progress, and branches only when they no longer do.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.llm.arrays import (
    lengths_to_offsets,
    changes,
    from_bytes,
    concat_ranges,
    slice_by_weight,
    to_bytes,
)
from moodlake.llm.shingles import MINWISE_TOKENS, ShingleSets
from moodlake.session import get_shuffle_partitions

_LEVELS_PER_PASS = 2
_PIVOTS = 4
# Probe block size, as a multiple of `node_limit`.
_NODES_PER_BLOCK = 4
_PAIRS_PER_BATCH = 1 << 14
# Prune pairs whose token match count is over this many standard deviations below the mean at the threshold.
_TOKEN_SLACK = 5
_SLICE_KEY = ("node", "block", "slice")


@dataclass(frozen=True)
class Forest:
    """A forest that finds pairs of sets with a Jaccard similarity of at least `percent`.

    The number of trees is chosen so that a pair exactly at the threshold reaches a node at the maximum `depth` with
    probability `recall`. Recall is higher for more similar pairs and for nodes that terminate earlier, as nearly all
    do. A node is small if it has at most `node_limit` sets outside its largest group.
    """

    percent: int = 75
    recall: float = 0.999
    depth: int = 8
    node_limit: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "The similarity must be from 1 to 100 percent, and the recall between 0 and 1."
            )

    @property
    def trees(self) -> int:
        """The number of trees needed to reach `recall`. Trees share the same tokens, so their misses are correlated."""
        similarity = self.percent / 100
        counts = range(MINWISE_TOKENS + 1)
        pmf = [
            math.comb(MINWISE_TOKENS, n)
            * similarity**n
            * (1 - similarity) ** (MINWISE_TOKENS - n)
            for n in counts
        ]
        match_rate, miss_prob = np.array(counts) / MINWISE_TOKENS, np.zeros(len(counts))
        n_forks, extra_fork_prob = divmod(1 / similarity, 1)
        for _ in range(self.depth):
            fork_miss_prob = 1 - match_rate * (1 - miss_prob)
            miss_prob = fork_miss_prob**n_forks * (
                1 - extra_fork_prob + extra_fork_prob * fork_miss_prob
            )
        search_range = range(1 << 31)
        n_trees = bisect_left(
            search_range, self.recall, lo=1, key=lambda n: 1 - np.dot(pmf, miss_prob**n)
        )
        if n_trees not in search_range:
            raise ValueError(
                f"No number of trees gives a recall of {self.recall} at {self.percent} percent."
            )
        return n_trees

    def plant(self, sets: DataFrame) -> DataFrame:
        """Assign each `item` its initial `node`s and `level` in every tree, based on its MinHash `tokens`."""
        roots = F.array(
            [F.xxhash64(F.lit(self.seed), F.lit(tree)) for tree in range(self.trees)]
        )
        # Descend the remainder first, so that subsequent full passes end exactly at the maximum depth.
        levels = min(self.depth % _LEVELS_PER_PASS or _LEVELS_PER_PASS, self.depth)
        return self.branch(
            sets.withColumns({"node": F.explode(roots), "level": F.lit(0)}), levels
        )

    def branch(self, members: DataFrame, levels: int = _LEVELS_PER_PASS) -> DataFrame:
        """Route each `item` from its `node` and `level` to the descendants `levels` below, based on its `tokens`."""
        for _ in range(levels):
            n_forks = F.floor(100 / self.percent + _deterministic_uniform("node")).cast(
                "int"
            )
            token = F.col("tokens")[
                F.pmod(F.xxhash64("node", "fork"), MINWISE_TOKENS).cast("int")
            ]
            forked = members.withColumn(
                "fork", F.explode(F.sequence(F.lit(1), n_forks))
            )
            members = forked.withColumn("node", F.xxhash64("node", "fork", token))
        return members.select("node", "item", (F.col("level") + levels).alias("level"))

    def is_leaf(self) -> Column:
        """Return whether a node is small or at the maximum depth, and so is compared exhaustively."""
        return (count_outside_main_group() <= self.node_limit) | (
            F.col("level") == self.depth
        )

    def must_branch(self, prev_n_outside: Column) -> Column:
        """Return whether a node is not a leaf and its last pivots failed to halve the sets outside its main group."""
        return ~self.is_leaf() & (2 * count_outside_main_group() > prev_n_outside)

    def candidates(self, members: DataFrame, iteration: int) -> DataFrame:
        """Return candidate (`item`, `probe`) pairs from different groups of a `node` that pass the sketch filters.

        Each member has its `group`, `n_shingles` and `sketch`, plus its node's `level`, `size`, `main` group and that
        group's size, `largest`. In a leaf, every set outside the main group is a probe; other nodes use pivots as
        probes. Large probe sets are hashed into blocks, each compared with the main group and the later blocks.
        The sets compared with a block are hashed into slices, and the block's probes are replicated to every slice.

        If the main group is the majority, pivots are compared only with the sets outside it. The fewer of those there
        are, the more pivots can be used at the same cost, up to one block.

        One edge is enough to merge two groups, so each item emits only its top `partners` probes. Both endpoints of
        each remaining pair get a row with a null probe, to be compared again unless their groups are merged.
        """
        is_leaf = self.is_leaf()
        n_outside = count_outside_main_group()
        block_size = _NODES_PER_BLOCK * self.node_limit
        rand = _deterministic_uniform("item", F.lit(iteration))
        is_outside = F.col("group") != F.col("main")
        is_pivot = (rand * n_outside < _PIVOTS) & (rand * F.col("size") < block_size)
        compare_all = is_leaf | (F.col("largest") <= n_outside)
        members = members.filter(compare_all | is_outside | is_pivot)

        n_blocks = F.when(is_leaf, F.ceil(n_outside / block_size)).otherwise(1)
        has_block = F.when(is_leaf, is_outside).otherwise(is_pivot)
        probe_block = F.when(has_block, F.pmod(F.xxhash64("node", "item"), n_blocks))
        blocked = members.withColumn(
            "block",
            F.explode(F.sequence(F.lit(0), F.coalesce(probe_block, n_blocks - 1))),
        )

        is_probe = probe_block.eqNullSafe(F.col("block"))
        probes_per_block = F.when(is_leaf, n_outside / n_blocks).otherwise(0)
        n_to_compare = (
            F.when(compare_all, F.col("size")).otherwise(n_outside)
            - (F.col("block") + 1) * probes_per_block
        )
        slice_size = F.greatest(probes_per_block, F.lit(self.node_limit))
        n_slices = F.least(
            F.ceil(n_to_compare / slice_size),
            F.lit(get_shuffle_partitions(members.sparkSession)),
        )
        probe_slices = F.when(is_probe, F.sequence(F.lit(0), n_slices - 1))
        sliced = blocked.select(
            "node",
            "block",
            "item",
            "group",
            "partners",
            "n_shingles",
            "sketch",
            is_probe.alias("is_probe"),
            F.explode(
                probe_slices.otherwise(F.array(F.pmod(F.xxhash64("item"), n_slices)))
            ).alias("slice"),
        )
        partitioned = sliced.repartition(*_SLICE_KEY).sortWithinPartitions(
            *_SLICE_KEY, F.desc("is_probe"), "item"
        )
        return partitioned.mapInArrow(self._compare, "node long, item long, probe long")

    def _compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each row with the preceding probes in its slice. Only probes are buffered across batches."""
        buffered_probes = []
        for batch in batches:
            rows = pa.concat_batches([*buffered_probes, batch])
            is_slice_start = np.any(
                [changes(rows[name].to_numpy()) for name in _SLICE_KEY], axis=0
            )
            slice_starts = np.flatnonzero(is_slice_start)[np.cumsum(is_slice_start) - 1]
            probe_offsets = lengths_to_offsets(
                rows["is_probe"].to_numpy(zero_copy_only=False)
            )
            n_probes = probe_offsets[:-1] - probe_offsets[slice_starts]
            n_probes[: len(rows) - len(batch)] = 0
            max_partners = rows["partners"].to_numpy()
            needs_retry = np.zeros(len(rows), bool)
            members = rows.select(["node", "item"])
            for chunk in slice_by_weight(n_probes, _PAIRS_PER_BATCH):
                items = np.repeat(np.arange(chunk.start, chunk.stop), n_probes[chunk])
                items, probes = self._promising(
                    rows, items, concat_ranges(slice_starts[chunk], n_probes[chunk])
                )
                selected = (
                    np.arange(len(items)) - np.searchsorted(items, items)
                    < max_partners[items]
                )
                needs_retry[items[~selected]] = needs_retry[probes[~selected]] = True
                yield members.take(items[selected]).append_column(
                    "probe", rows["item"].take(probes[selected])
                )
            yield members.append_column(
                "probe", pa.nulls(len(rows), pa.int64())
            ).filter(needs_retry)
            buffered_probes = [
                rows.slice(
                    slice_starts[-1],
                    probe_offsets[-1] - probe_offsets[slice_starts[-1]],
                )
            ]

    def _promising(
        self, rows: pa.RecordBatch, items: np.ndarray, probes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cross-group row pairs that pass the sketch filters, sorted by item and then bitmap distance."""
        sketches = to_bytes(rows["sketch"])[0].reshape(len(rows), -1)
        tokens = sketches[:, :MINWISE_TOKENS]
        bitmaps = sketches[:, MINWISE_TOKENS:].view(np.uint64)
        groups = rows["group"].to_numpy()
        sizes = rows["n_shingles"].to_numpy()

        n_matches = np.bitwise_count(
            (tokens[items] == tokens[probes]).view(np.uint64)
        ).sum(axis=1)
        is_candidate = (groups[items] != groups[probes]) & (
            n_matches >= self._least_agreement()
        )
        items = items[is_candidate]
        probes = probes[is_candidate]
        hamming_dist = np.bitwise_count(bitmaps[items] ^ bitmaps[probes]).sum(
            axis=1, dtype=np.int64
        )
        within_bound = (100 + self.percent) * hamming_dist <= (100 - self.percent) * (
            sizes[items] + sizes[probes]
        )

        order = np.flatnonzero(within_bound)[
            np.lexsort([hamming_dist[within_bound], items[within_bound]])
        ]
        return items[order], probes[order]

    def _least_agreement(self) -> float:
        expected = MINWISE_TOKENS * self.percent / 100
        return expected - _TOKEN_SLACK * math.sqrt(expected * (1 - self.percent / 100))


def count_outside_main_group() -> Column:
    """Return the number of sets in a node that are outside its main group."""
    return F.col("size") - F.col("largest")


def build_sketches(sets: ShingleSets, tokens: np.ndarray) -> pa.Array:
    """Build each set's comparison sketch: one byte per MinHash token, followed by the bitmap."""
    sketches = np.hstack([tokens.astype(np.uint8), sets.bitmaps()])
    return from_bytes(
        sketches.ravel(), np.arange(len(sketches) + 1) * sketches.shape[1]
    ).cast(pa.binary())


def _deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a uniform value in [0, 1) derived from `seeds`, so that task retries produce the same result."""
    return F.pmod(F.xxhash64(*seeds), F.lit(2**52)) / 2**52
