"""Removal of cross-site boilerplate: lines that appear on many distinct sites.

Raw line frequency is a weak signal, since a site can repeat its own content any number of times. Cookie notices,
licences and syndicated filler are identified by their distinct site count. Uses only built-in DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.llm.documents import (
    lookup_join_with_duplicates,
    column,
    row_key,
    text_or_empty,
)
from moodlake.llm.workspace import Workspace, store

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
# Estimates within this many standard errors of the threshold are verified with an exact count.
_MARGIN_STD_ERRORS = 8


def remove_boilerplate_lines(
    docs: DataFrame, site_col: str = "source", min_sites: int = 5, sketch_bits: int = 12
) -> DataFrame:
    """Return `doc_id`, `text` with boilerplate removed, `n_lines` and `n_removed` for each input row.

    A line is boilerplate if it appears under at least `min_sites` distinct values of `site_col`, in which case
    every occurrence is removed. Lines are split on line feeds and trimmed for comparison. Blank lines are always
    kept, a null site counts as one site, and a null or empty text has no lines and is returned as an empty string.
    """
    split_docs = docs.select(
        row_key(docs), _site_hash(site_col), _split_lines().alias("lines")
    )
    with Workspace(docs.sparkSession) as workspace:
        lines = workspace.materialize(_hash_lines(split_docs))
        boilerplate = workspace.materialize(
            _find_boilerplate_hashes(lines, min_sites, sketch_bits, workspace)
        )
        matches = (
            lookup_join_with_duplicates(
                lines, boilerplate, "line_hash", "key", "left_semi"
            )
            .select("key", "line_no")
            .distinct()
        )
        removals = store(
            matches.groupBy("key").agg(F.collect_list("line_no").alias("removed"))
        )

    removed_indices = F.coalesce("removed", F.array().cast("array<int>"))
    retained_indices = F.array_except(
        F.transform("lines", lambda _, line_no: line_no), removed_indices
    )
    # Never broadcast the removals: they grow with the corpus and are far larger in memory than on disk.
    return split_docs.join(removals.hint("merge"), "key", "left").select(
        F.col("key.id.value").alias("doc_id"),
        F.array_join(
            F.transform(retained_indices, lambda line_no: F.col("lines")[line_no]), "\n"
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(removed_indices).cast("long").alias("n_removed"),
    )


def _site_hash(site_col: str) -> Column:
    return F.xxhash64(column(site_col).isNull(), column(site_col)).alias("site")


def _split_lines() -> Column:
    return F.when(text_or_empty() != "", F.split(text_or_empty(), "\n")).otherwise(
        F.array()
    )


def _hash_lines(split_docs: DataFrame) -> DataFrame:
    lines = split_docs.select(
        "key", "site", F.posexplode("lines").alias("line_no", "line")
    )
    trimmed = F.btrim("line", F.lit(_ASCII_WHITESPACE))
    return lines.filter(trimmed != "").select(
        "key", "site", "line_no", F.unhex(F.md5(trimmed)).alias("line_hash")
    )


def _find_boilerplate_hashes(
    lines: DataFrame, min_sites: int, sketch_bits: int, workspace: Workspace
) -> DataFrame:
    """Return the `line_hash` of every line that appears on at least `min_sites` sites.

    Each task aggregates its occurrences of a line into one HyperLogLog sketch, so even a hot key costs at most
    a few kilobytes per task. Lines near the threshold have few sites, so counting those exactly is cheap.
    """
    margin = max(1.0, min_sites * _MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    approx_counts = lines.groupBy("line_hash").agg(estimate.alias("sites"))
    approx_counts = workspace.materialize(
        approx_counts.filter(F.col("sites") >= min_sites - margin)
    )

    is_above_margin = F.col("sites") > min_sites + margin
    borderline = lookup_join_with_duplicates(
        lines, approx_counts.filter(~is_above_margin), "line_hash", "key", "left_semi"
    )
    exact_counts = borderline.groupBy("line_hash").agg(
        F.count_distinct("site").alias("sites")
    )
    return (
        approx_counts.filter(is_above_margin)
        .unionByName(exact_counts.filter(F.col("sites") >= min_sites))
        .select("line_hash")
    )
