"""Exact Jaccard set-similarity self-join with prefix filtering.

Pairing all sets that share a member is quadratic in that member's frequency. Instead, members are ordered by
ascending frequency. Two sets with an overlap of at least k must share a member outside their k - 1 most frequent
(the suffix), so only the rarer members (the prefix) generate candidate pairs. Suffix members are counted only to
verify those candidates (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.operators.joins import lookup_join, many_to_many_join
from moodlake.sources.scratch import ScratchSpace, materialize

_PAIR = ["smaller", "larger", "smaller_size", "larger_size"]


@dataclass(frozen=True)
class SimilarityThreshold:
    """Minimum overlap and Jaccard similarity required for two sets to match."""

    min_shared: int
    min_jaccard: Fraction

    def is_met(self, overlap: Column, union_size: Column) -> Column:
        meets_jaccard = (
            overlap * self.min_jaccard.denominator
            >= union_size * self.min_jaccard.numerator
        )
        return (overlap >= self.min_shared) & meets_jaccard

    def is_met_by_pair(self, overlap: Column) -> Column:
        return self.is_met(
            overlap, F.col("smaller_size") + F.col("larger_size") - overlap
        )


def find_similar_sets(
    memberships: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Find all pairs of similar sets from (`set`, `member`) rows, which may contain duplicates.

    Each pair appears once, with columns `smaller`, `larger`, `smaller_size`, `larger_size` and `shared`.
    """
    with ScratchSpace(memberships.sparkSession) as scratch:
        memberships = scratch.materialize(memberships.distinct())
        frequencies = memberships.groupBy("member").agg(
            F.count("*").alias("popularity")
        )
        with_frequency = scratch.materialize(
            lookup_join(memberships, frequencies, ["member"], ["set"], "inner")
        )
        shared_memberships = with_frequency.filter(F.col("popularity") > 1)
        entries = scratch.materialize(
            lookup_join(
                shared_memberships,
                _compute_prefixes(with_frequency, threshold),
                ["set"],
                ["member"],
                "inner",
            )
        )
        candidates = scratch.materialize(_find_candidate_pairs(entries, threshold))

        overlaps = candidates.select(*_PAIR, "shared").unionByName(
            _find_suffix_overlap(candidates, entries)
        )
        pairs = overlaps.groupBy(_PAIR).agg(F.sum("shared").alias("shared"))
        return materialize(pairs.filter(threshold.is_met_by_pair(F.col("shared"))))


def _compute_prefixes(
    memberships: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Compute each set's `size` and its prefix boundaries as the smaller and as the larger set of a pair.

    A member is in the prefix if it and all more frequent members would be enough to meet the threshold. In the
    best case, the union is the larger set itself or, for the smaller set, the union of two sets of its size. A
    boundary holds the highest frequency in the prefix (`popularity`) and the suffix length (`tail`). Each set's
    window partition has one row per distinct frequency, which is fewer than sqrt(2 * total memberships) rows.
    """
    set_window = Window.partitionBy("set")
    histogram = (
        memberships.groupBy("set", "popularity")
        .count()
        .withColumn("size", F.sum("count").over(set_window))
        .withColumn(
            "from_here", F.sum("count").over(set_window.orderBy(F.desc("popularity")))
        )
    )
    size = F.col("size")
    max_overlap = F.col("from_here")
    prefix_end = F.struct("popularity", (max_overlap - F.col("count")).alias("tail"))
    return (
        histogram.filter(size >= threshold.min_shared)
        .groupBy("set", "size")
        .agg(
            F.max(
                F.when(
                    threshold.is_met(max_overlap, 2 * size - max_overlap), prefix_end
                )
            ).alias("end_as_smaller"),
            F.max(F.when(threshold.is_met(max_overlap, size), prefix_end)).alias(
                "end_as_larger"
            ),
        )
    )


def _find_candidate_pairs(
    entries: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Find pairs whose prefixes overlap and that can still meet the threshold, with that overlap in `shared`.

    The uncounted members have a frequency above `counted_to`, in the suffix of the set whose prefix ends first.
    """

    def select_prefixes(side: str) -> DataFrame:
        prefix_end = F.col(f"end_as_{side}")
        return entries.filter(F.col("popularity") <= prefix_end["popularity"]).select(
            "member",
            F.col("set").alias(side),
            F.col("size").alias(f"{side}_size"),
            prefix_end["popularity"].alias(f"{side}_end"),
            prefix_end["tail"].alias(f"{side}_tail"),
        )

    def build_suffix_struct(side: str, other_side: str) -> Column:
        fields = {
            "counted_to": f"{side}_end",
            "uncounted": f"{side}_tail",
            "set": side,
            "other_set": other_side,
        }
        return F.struct(*[F.col(column).alias(name) for name, column in fields.items()])

    return (
        many_to_many_join(
            select_prefixes("larger"),
            select_prefixes("smaller"),
            ["member"],
            ["larger"],
            ["smaller"],
        )
        .filter(F.struct("smaller_size", "smaller") < F.struct("larger_size", "larger"))
        .filter(threshold.is_met_by_pair(F.col("smaller_size")))
        .groupBy(*_PAIR, "smaller_end", "smaller_tail", "larger_end", "larger_tail")
        .agg(F.count("*").alias("shared"))
        .withColumn(
            "rest",
            F.least(
                build_suffix_struct("smaller", "larger"),
                build_suffix_struct("larger", "smaller"),
            ),
        )
        .select(*_PAIR, "shared", "rest.*")
        .filter(threshold.is_met_by_pair(F.col("shared") + F.col("uncounted")))
    )


def _find_suffix_overlap(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per shared member of a candidate pair that was not counted in the prefix overlap."""
    frequency = F.col("popularity")
    suffixes = entries.filter(frequency > F.col("end_as_smaller.popularity")).select(
        "set", "member", frequency
    )
    with_suffixes = many_to_many_join(
        candidates, suffixes, ["set"], ["other_set"], ["member"]
    )
    uncounted = with_suffixes.filter(frequency > F.col("counted_to"))
    other_members = entries.select(F.col("set").alias("other_set"), "member")
    matched = lookup_join(
        uncounted, other_members, ["other_set", "member"], ["set"], "left_semi"
    )
    return matched.select(*_PAIR, F.lit(1).alias("shared"))
