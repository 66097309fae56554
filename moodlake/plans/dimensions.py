"""Time, video and author dimensions. A null natural key gets its own dimension row, which no fact references."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.instants import is_weekend, utc_date, utc_hour
from moodlake.operators.joins import null_safe_join, null_safe_anti_join
from moodlake.operators.keys import fill_missing_keys, with_surrogate_key
from moodlake.plans.job_report import JobReport, log_job_report
from moodlake.sources.stored import StoredTable

# Default attribute values, used until a video's metadata is available.
VIDEO_PLACEHOLDERS = {"title": "Unknown", "channel": "Unknown", "category": "General"}

# Surrogate key for 1970-01-01. The offset keeps keys positive for every four-digit year.
_EPOCH_KEY = 10**17


def time_key(timestamp: Column) -> Column:
    """Derive a timestamp's surrogate key, which needs no sort or join and is stable across loads."""
    return F.unix_micros(timestamp) + _EPOCH_KEY


def time_key_to_timestamp(key: Column) -> Column:
    """Invert `time_key`, so that facts can be grouped by hour or day before any join."""
    return F.timestamp_micros(key - _EPOCH_KEY)


def time_dimension(comments: DataFrame) -> DataFrame:
    """Build UTC calendar attributes per distinct `published_at`. Weekdays count from Sunday; weeks are ISO weeks."""
    timestamp = F.col("time_value")
    date = utc_date(timestamp)
    return (
        comments.select(F.col("published_at").alias("time_value"))
        .distinct()
        .select(
            timestamp,
            utc_hour(timestamp).alias("hour"),
            F.dayofweek(date).alias("day_of_week"),
            is_weekend(date).alias("is_weekend"),
            F.month(date).alias("month"),
            F.year(date).alias("year"),
            F.weekofyear(date).alias("week_of_year"),
            F.coalesce(time_key(timestamp), F.lit(0)).alias("time_sk"),
        )
    )


def video_dimension(comments: DataFrame) -> DataFrame:
    """Build one row per video in `comments`, with placeholder attributes and surrogate keys in `video_id` order."""
    videos = with_surrogate_key(
        comments.select("video_id").distinct(), "video_sk", "video_id"
    )
    return _with_placeholders(videos)


def build_new_video_rows(comments: DataFrame, existing: DataFrame) -> DataFrame:
    """Build dimension rows, with null surrogate keys, for videos in `comments` that are not in `existing`."""
    new_videos = null_safe_anti_join(
        comments.select("video_id").distinct(), existing, ["video_id"]
    )
    return _with_placeholders(
        new_videos.withColumn("video_sk", F.lit(None).cast("long"))
    )


def _with_placeholders(videos: DataFrame) -> DataFrame:
    return videos.withColumns(
        {name: F.lit(placeholder) for name, placeholder in VIDEO_PLACEHOLDERS.items()}
    )


def author_total_aggs() -> list[Column]:
    return [
        F.count("*").alias("total_comments"),
        F.avg("like_count").alias("avg_likes"),
        F.max("like_count").alias("max_likes"),
    ]


def build_author_dimension(comments: DataFrame) -> DataFrame:
    """Build one row per author with comment and like statistics, assigning keys by descending comment count."""
    authors = comments.groupBy(F.col("author").alias("author_name")).agg(
        *author_total_aggs()
    )
    return with_surrogate_key(
        authors, "author_sk", F.desc("total_comments"), "author_name"
    )


def deduplicate_videos(videos: DataFrame) -> DataFrame:
    """Deduplicate the video dimension by `video_id`, keeping the row with the smallest surrogate key."""
    min_key_row = F.min(F.struct("video_sk", *VIDEO_PLACEHOLDERS))
    return (
        videos.groupBy("video_id")
        .agg(min_key_row.alias("first"))
        .select("video_id", "first.*")
    )


def merge_video_details(
    comments: DataFrame, catalog: DataFrame, video_table: StoredTable
) -> JobReport:
    """Upsert the video dimension, inserting new videos from `comments` and updating titles and channels.

    `catalog` has the latest known `title` and `channel` per `video_id`. Existing surrogate keys are preserved, and
    only new or changed rows are written. The report's `changes` include an `is_new` column.
    """
    existing = video_table.read_or_empty()
    new_videos = build_new_video_rows(comments, existing).withColumn(
        "is_new", F.lit(True)
    )
    metadata = catalog.select("video_id", "title", "channel").toDF(
        "video_id", "listed_title", "listed_channel"
    )
    all_videos = (
        existing.withColumn("is_new", F.lit(False))
        .unionByName(new_videos)
        .join(metadata, "video_id", "left")
    )
    attributes = F.struct(*VIDEO_PLACEHOLDERS)
    changes = (
        all_videos.withColumn("before", attributes)
        .withColumns(
            {name: F.coalesce(f"listed_{name}", name) for name in ("title", "channel")}
        )
        .fillna(VIDEO_PLACEHOLDERS)
        .filter(F.col("is_new") | (attributes != F.col("before")))
    )
    written = video_table.merge(
        fill_missing_keys(changes, "video_sk", existing).select(
            *video_table.spec.columns, "is_new"
        )
    )
    return log_job_report(
        "video merge",
        video_table.spec.name,
        changes=written.rows,
        changed_videos=written.count,
    )


def with_previous_keys(videos: DataFrame, previous_snapshot: DataFrame) -> DataFrame:
    """Add each video's surrogate key from an earlier snapshot, to verify that a merge preserved the keys."""
    previous_keys = previous_snapshot.groupBy("video_id").agg(
        F.min("video_sk").alias("previous_sk")
    )
    joined = null_safe_join(videos, previous_keys, ["video_id"]).withColumn(
        "is_new", F.col("previous_sk").isNull()
    )
    return joined.select(
        "video_id", "video_sk", "previous_sk", *VIDEO_PLACEHOLDERS, "is_new"
    )
