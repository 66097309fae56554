"""OLAP cube of comments by month, weekend flag, hour and sentiment, with all subtotals for drill-down."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.instants import is_weekend, utc_date, utc_hour
from moodlake.functions.sentiment import sentiment_label

CUBE_DIMENSIONS = ["month_start", "is_weekend", "hour", "sentiment_label"]

_NON_HOUR_DIMENSIONS = [name for name in CUBE_DIMENSIONS if name != "hour"]
_HOURS_PER_DAY = 24


def build_time_cube(comments: DataFrame) -> DataFrame:
    """Aggregate comments, likes and distinct authors per cube cell. A null dimension means "all values".

    A plain cube with a distinct count would shuffle every comment sixteen times. Instead, comments and likes are
    rolled up from the few cells at the finest grain, and distinct authors are counted separately.
    """
    date = utc_date(F.col("published_at"))
    cube_input = comments.filter(F.col("published_at").isNotNull()).select(
        F.trunc(date, "month").alias("month_start"),
        is_weekend(date).alias("is_weekend"),
        utc_hour(F.col("published_at")).alias("hour"),
        sentiment_label().alias("sentiment_label"),
        F.coalesce("like_count", F.lit(0)).alias("likes"),
        "author",
    )
    additive_measures = (
        cube_input.groupBy(CUBE_DIMENSIONS)
        .agg(F.count("*").alias("comments"), F.sum("likes").alias("likes"))
        .select(_explode_grouping_sets(CUBE_DIMENSIONS), "comments", "likes")
    )
    return (
        additive_measures.unionByName(
            _count_distinct_authors(cube_input), allowMissingColumns=True
        )
        .groupBy(CUBE_DIMENSIONS)
        .agg(
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("comments", "likes", "authors")
            ]
        )
    )


def _count_distinct_authors(cube_input: DataFrame) -> DataFrame:
    """Count distinct `authors` per cube cell, omitting cells with none.

    An author's active hours are encoded as a bitmask, leaving at most six rows per author and month. After
    repartitioning by author, the per-author subtotals need no further shuffle.
    """
    hour_mask = F.col("hours")
    author_masks = (
        cube_input.filter(F.col("author").isNotNull())
        .groupBy("author", *_NON_HOUR_DIMENSIONS)
        .agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("hour"))).alias(
                "hours"
            )
        )
        .repartition("author")
        .select("author", _explode_grouping_sets(_NON_HOUR_DIMENSIONS), hour_mask)
        .groupBy("author", *_NON_HOUR_DIMENSIONS)
        .agg(F.bit_or(hour_mask).alias("hours"))
    )
    by_hour = {
        None: F.count("*"),
        **{
            hour: F.sum(F.getbit(hour_mask, F.lit(hour)))
            for hour in range(_HOURS_PER_DAY)
        },
    }
    counts = [
        F.struct(F.lit(hour).alias("hour"), count.alias("authors"))
        for hour, count in by_hour.items()
    ]
    return (
        author_masks.groupBy(_NON_HOUR_DIMENSIONS)
        .agg(F.array(counts).alias("counts"))
        .select(*_NON_HOUR_DIMENSIONS, F.inline("counts"))
        .filter(F.col("authors") > 0)
    )


def _explode_grouping_sets(dimensions: list[str]) -> Column:
    """Return a generator column that emits one row per subset of `dimensions`, with the others set to null."""
    variants = [
        [F.when(F.lit(include), F.col(name)).alias(name) for include in (True, False)]
        for name in dimensions
    ]
    return F.inline(
        F.array([F.struct(*grouping_set) for grouping_set in product(*variants)])
    )
