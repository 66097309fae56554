"""Video metadata from search results, and comment sentiment by channel, search phrase, video age and title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.functions.instants import DAY, parse_iso_timestamp, periods_between
from moodlake.functions.sentiment import (
    SENTIMENT_COUNTS,
    sum_sentiment_counts,
    count_sentiments,
    net_sentiment,
    sentiment_sign,
)
from moodlake.functions.text import lowercase
from moodlake.operators.joins import lookup_join
from moodlake.operators.ordered import SlicedWindow
from moodlake.operators.ranking import weighted_mode, max_row_per_group
from moodlake.plans.dimensions import VIDEO_PLACEHOLDERS
from moodlake.sources.api_pages import explode_search_hits
from moodlake.sources.scratch import ScratchSpace


def get_latest_listings(pages: DataFrame) -> DataFrame:
    """Return each video's title, channel and release time from its latest listing, with first and last seen times."""
    listings = explode_search_hits(pages).filter(
        F.col("video_id").isNotNull() & F.col("has_snippet")
    )
    latest = max_row_per_group(
        listings,
        ["video_id"],
        ["fetched_at", "search_id", "hit_no", "title", "channel", "published_at"],
        F.min("fetched_at").alias("first_seen"),
        F.count("*").alias("listings"),
    )
    return latest.select(
        "video_id",
        "title",
        "channel",
        parse_iso_timestamp(F.col("published_at")).alias("released_at"),
        "first_seen",
        F.col("fetched_at").alias("last_seen"),
        "listings",
    )


def build_title_history(pages: DataFrame) -> DataFrame:
    """Build a gap-free SCD Type 2 history of video titles. Reverting to an earlier title starts a new version."""
    window = SlicedWindow(["video_id"], ["valid_from"])
    hits = (
        explode_search_hits(pages)
        .dropna(subset=["video_id", "title"])
        .withColumnRenamed("fetched_at", "valid_from")
    )
    snapshots = max_row_per_group(
        hits, ["video_id", "valid_from"], ["search_id", "hit_no", "title"]
    )
    with ScratchSpace(pages.sparkSession) as scratch:
        snapshots = window.cut(
            snapshots.select("video_id", "valid_from", "title"), scratch
        )
        with_previous = window.lag(snapshots, "previous", F.col("title"))
        changes = window.cut(
            with_previous.filter(~F.col("title").eqNullSafe(F.col("previous"))).drop(
                "previous"
            )
        )
    versions = window.lead(
        window.row_number(changes, "version_no"), "valid_to", F.col("valid_from")
    )
    return versions.select(
        "video_id", F.col("version_no").cast("int"), "title", "valid_from", "valid_to"
    )


def aggregate_sentiment_by_title(
    comments: DataFrame, title_history: DataFrame
) -> DataFrame:
    """Aggregate sentiment by the title version in effect when each comment was posted.

    A range join per video would compare every comment with every version. Instead, this as-of join unions both
    into one timeline per video and forward-fills the latest version onto each comment.
    """
    window = SlicedWindow(["video_id"], ["at", "comment_no"])
    comment_events = comments.dropna(subset=["video_id", "published_at"]).select(
        "video_id",
        F.col("published_at").alias("at"),
        F.xxhash64("comment_id").alias("comment_no"),
        sentiment_sign().alias("sign"),
    )
    with ScratchSpace(comments.sparkSession) as scratch:
        # Title events have a null `comment_no` and nulls sort first, so they precede comments with the same timestamp.
        title_events = scratch.materialize(
            title_history.drop("valid_to").withColumnRenamed("valid_from", "at")
        )
        events = window.cut(
            title_events.unionByName(comment_events, allowMissingColumns=True)
        )
    return (
        window.last_known(events, "current", F.col("version_no"))
        .filter(F.col("current").isNotNull())
        .groupBy("video_id", F.col("current").alias("version_no"), "title")
        .agg(
            F.count("sign").alias("comments"),
            F.count_if(F.col("sign") > 0).alias("positive_count"),
            F.count_if(F.col("sign") < 0).alias("negative_count"),
        )
        .groupBy("video_id", "version_no")
        .agg(F.max("title").alias("title"), *sum_sentiment_counts())
        .withColumn("net_sentiment", net_sentiment())
    )


def aggregate_sentiment_by_channel(
    comments: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each channel's sentiment and most commented video. Videos not in `catalog` go to the unknown channel."""
    return (
        comments.groupBy("video_id")
        .agg(*count_sentiments())
        .join(catalog, "video_id", "left")
        .fillna({"channel": VIDEO_PLACEHOLDERS["channel"]})
        .groupBy("channel")
        .agg(
            F.count("video_id").alias("videos"),
            *sum_sentiment_counts(),
            weighted_mode(F.col("video_id"), F.col("comments")).alias("top_video"),
        )
        .select(
            "channel",
            "videos",
            *SENTIMENT_COUNTS,
            net_sentiment().alias("net_sentiment"),
            "top_video",
        )
    )


def aggregate_sentiment_by_search_phrase(
    comments: DataFrame, pages: DataFrame
) -> DataFrame:
    """Aggregate comment sentiment per search phrase, across all videos ever returned for that phrase."""
    phrase_videos = (
        pages.select(
            F.trim(lowercase(F.col("search_text"))).alias("phrase"),
            F.posexplode_outer("hits.id.video_id").alias("position", "video_id"),
        )
        .groupBy("phrase", "video_id")
        .agg(F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("pages_led"))
    )
    video_counts = comments.groupBy("video_id").agg(*count_sentiments())
    return (
        lookup_join(phrase_videos, video_counts, ["video_id"], ["phrase"])
        .groupBy("phrase")
        .agg(
            F.sum("pages_led").alias("searches"),
            F.count("video_id").alias("videos"),
            *sum_sentiment_counts(),
        )
        .withColumn("net_sentiment", net_sentiment())
    )


def aggregate_sentiment_by_video_age(
    comments: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate sentiment by whole days from video release to comment. The age is null if either time is unknown."""
    age_days = periods_between(F.col("released_at"), F.col("published_at"), DAY).cast(
        "int"
    )
    return (
        lookup_join(
            comments,
            catalog.select("video_id", "released_at"),
            ["video_id"],
            ["comment_id"],
        )
        .groupBy(age_days.alias("age_days"))
        .agg(F.count_distinct("video_id").alias("videos"), *count_sentiments())
        .withColumn("net_sentiment", net_sentiment())
    )
