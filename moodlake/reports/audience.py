"""Audience reports: distinct commenters, cohort retention, overlap between videos and mention graphs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from moodlake.functions.instants import utc_date, week_start
from moodlake.functions.sentiment import (
    count_sentiments,
    net_sentiment,
    sentiment_label,
)
from moodlake.functions.text import has_author, mentions, author_or_null
from moodlake.operators.graphs import connected_components, pagerank
from moodlake.operators.joins import lookup_join
from moodlake.operators.set_similarity import SimilarityThreshold, find_similar_sets
from moodlake.schemas import DATE, LONG, TableSpec, struct_of
from moodlake.sources.scratch import ScratchSpace, materialize

DEFAULT_OVERLAP_THRESHOLD = SimilarityThreshold(
    min_shared=5, min_jaccard=Fraction(1, 20)
)

DAILY_AUDIENCE = TableSpec(
    "daily_audience",
    struct_of(comment_date=DATE, comments=LONG, authors=BinaryType()),
    key=("comment_date",),
)

# Log2 of the HyperLogLog bucket counts. The standard errors are about 1.2% and 0.6%, respectively.
_VIDEO_SKETCH_BITS = 13
_DAY_SKETCH_BITS = 15


def retention(comments: DataFrame) -> DataFrame:
    """Compute weekly retention for author cohorts defined by the week and sentiment of their first comment."""
    week = week_start(utc_date(F.col("published_at")))
    comment_struct = F.struct(
        "published_at", "comment_id", sentiment_label().alias("sentiment")
    )
    active_weeks = (
        comments.filter(has_author() & F.col("published_at").isNotNull())
        .groupBy("author", week.alias("week"))
        .agg(F.min(comment_struct)["sentiment"].alias("opening_sentiment"))
    )
    author_window = Window.partitionBy("author").orderBy("week")
    cohort_window = Window.partitionBy("cohort_week", "first_sentiment").orderBy(
        "weeks_later"
    )
    return (
        active_weeks.withColumn("cohort_week", F.first("week").over(author_window))
        .withColumn("first_sentiment", F.first("opening_sentiment").over(author_window))
        .withColumn("weeks_later", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "first_sentiment", "weeks_later")
        .agg(F.count("*").alias("active_authors"))
        .withColumn("cohort_size", F.first("active_authors").over(cohort_window))
        .withColumn("retention", F.col("active_authors") / F.col("cohort_size"))
    )


def find_overlapping_videos(
    comments: DataFrame, threshold: SimilarityThreshold = DEFAULT_OVERLAP_THRESHOLD
) -> DataFrame:
    """Find all pairs of videos with similar sets of commenters. High-volume authors are not excluded."""
    audiences = comments.filter(has_author() & F.col("video_id").isNotNull()).select(
        "video_id", "author"
    )
    pair = [
        F.struct(F.col(side).alias("id"), F.col(f"{side}_size").alias("size"))
        for side in ("smaller", "larger")
    ]
    video_a = F.least(*pair)
    video_b = F.greatest(*pair)
    shared_count = F.col("shared")
    return find_similar_sets(audiences.toDF("set", "member"), threshold).select(
        video_a["id"].alias("video_a"),
        video_b["id"].alias("video_b"),
        video_a["size"].alias("audience_a"),
        video_b["size"].alias("audience_b"),
        shared_count.alias("shared_authors"),
        (shared_count / (video_a["size"] + video_b["size"] - shared_count)).alias(
            "overlap"
        ),
    )


def find_video_communities(comments: DataFrame, min_comments: int = 3) -> DataFrame:
    """Find connected components of videos linked by regulars: authors with at least `min_comments` on both videos."""
    comment_counts = (
        comments.filter(F.col("video_id").isNotNull())
        .groupBy("video_id", "author")
        .count()
    )
    regular_author = F.when(F.col("count") >= min_comments, author_or_null())
    # A video's other authors deduplicate to one row with a null `regular`, which preserves videos without regulars.
    video_authors = materialize(
        comment_counts.select("video_id", regular_author.alias("regular")).distinct()
    )
    regulars = video_authors.filter(F.col("regular").isNotNull())

    # Linking each of an author's videos to one anchor video yields the same components as linking every pair.
    anchor_videos = regulars.groupBy("regular").agg(F.min("video_id").alias("home"))
    edges = lookup_join(
        regulars, anchor_videos, ["regular"], ["video_id"], "inner"
    ).select("video_id", "home")
    components = connected_components(edges.toDF("source", "target")).withColumnRenamed(
        "node", "video_id"
    )
    return (
        video_authors.groupBy("video_id")
        .agg(F.count("regular").alias("regulars"))
        .join(components, "video_id", "left")
        .select(
            "video_id",
            "regulars",
            F.coalesce("component", "video_id").alias("community"),
            F.coalesce("component_size", F.lit(1)).alias("community_size"),
        )
    )


def influence(raw_comments: DataFrame) -> DataFrame:
    """Compute PageRank on the graph of mentions between commenters. Expects one raw `text` per comment."""
    with ScratchSpace(raw_comments.sparkSession) as scratch:
        # Keep a row for authors who mention nobody, since they can still be mentioned.
        edges = raw_comments.filter(has_author()).select(
            "author", F.explode_outer(mentions(F.col("text")))
        )
        edges = scratch.materialize(edges.toDF("source", "target").distinct())
        authors = edges.select(F.col("source").alias("target")).distinct()
        non_self_edges = edges.filter(F.col("source") != F.col("target"))
        ranked = pagerank(
            lookup_join(non_self_edges, authors, ["target"], ["source"], "left_semi")
        )
    return ranked.withColumnsRenamed(
        {
            "node": "author",
            "in_degree": "mentioned_by",
            "out_degree": "mentions",
            "rank": "influence",
        }
    )


def detect_advertisers(
    comments: DataFrame,
    min_comments: int = 10,
    min_videos: int = 3,
    min_link_share: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Find authors who mostly post links across many videos, with their contribution to the sentiment metrics."""
    comment_count = F.col("comments")
    url_count = F.col("url_count")
    meets_link_share = (
        url_count * min_link_share.denominator
        >= comment_count * min_link_share.numerator
    )
    activity_aggs = [
        F.count_distinct("video_id").alias("videos"),
        F.count_if("has_url").alias("url_count"),
    ]
    return (
        comments.filter(has_author())
        .groupBy("author")
        .agg(*activity_aggs, *count_sentiments())
        .filter(
            (comment_count >= min_comments)
            & (F.col("videos") >= min_videos)
            & meets_link_share
        )
        .withColumn("net_sentiment", net_sentiment())
    )


def estimate_audience_sizes(comments: DataFrame) -> DataFrame:
    """Return the comment count and approximate distinct commenter count for each video."""
    sketch = F.hll_sketch_agg(author_or_null(), _VIDEO_SKETCH_BITS)
    return (
        comments.filter(F.col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(
            F.count("*").alias("comments"),
            F.hll_sketch_estimate(sketch).alias("authors_estimate"),
        )
    )


def build_daily_sketches(comments: DataFrame) -> DataFrame:
    """Build daily comment counts and HLL sketches of commenters (at most 32 KB each) in the `DAILY_AUDIENCE` schema."""
    return (
        comments.filter(has_author() & F.col("published_at").isNotNull())
        .groupBy(utc_date(F.col("published_at")).alias("comment_date"))
        .agg(
            F.count("*").alias("comments"),
            F.hll_sketch_agg("author", _DAY_SKETCH_BITS).alias("authors"),
        )
    )


def estimate_rolling_audience(
    sketches: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct commenters over rolling windows ending on each day, using only the daily sketches."""
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("authors")))
        ).alias(f"authors_{days}d")
        for days in window_days
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("comment_date", age).alias("comment_date"))
        .agg(F.sum(F.when(age == 0, F.col("comments"))).alias("comments"), *estimates)
        .filter(F.col("comments").isNotNull())
    )
