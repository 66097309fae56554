"""Streaming aggregates for a live dashboard. Spark's state store holds the counts; updated rows are upserted into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlake.functions.sentiment import (
    sum_sentiment_counts,
    count_sentiments,
    net_sentiment,
)
from moodlake.operators.ranking import weighted_mode
from moodlake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, TableSpec, struct_of
from moodlake.sources.stored import StoredTable
from moodlake.streaming.running import for_each_update

_COUNT_FIELDS = {"comments": LONG, "positive_count": LONG, "negative_count": LONG}

SENTIMENT_WINDOWS = TableSpec(
    "sentiment_windows",
    struct_of(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        **_COUNT_FIELDS,
        net_sentiment=DOUBLE,
    ),
    key=("window_start",),
)

VIDEO_EMOTIONS = TableSpec(
    "video_emotions",
    struct_of(
        video_id=STRING,
        emotion_label=STRING,
        **_COUNT_FIELDS,
        latest=struct_of(published_at=TIMESTAMP, comment_id=STRING),
    ),
    key=("video_id", "emotion_label"),
)

VIDEO_METRICS = TableSpec(
    "video_figures",
    struct_of(
        video_id=STRING,
        **_COUNT_FIELDS,
        dominant_emotion=STRING,
        latest_comment_id=STRING,
    ),
    key=("video_id",),
)


class SentimentWindows:
    """Aggregates overall sentiment in sliding windows. State is never evicted; by default it grows by 96 small rows a day."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length: str = "1 hour",
        step: str = "15 minutes",
    ):
        self._windows = StoredTable(spark, root, SENTIMENT_WINDOWS)
        self._window = F.window("published_at", length, step)
        self._progress = f"{root}/progress/{SENTIMENT_WINDOWS.name}"

    def start(self, comments: DataFrame, every: str | None = None) -> StreamingQuery:
        windows = (
            comments.groupBy(self._window)
            .agg(*count_sentiments())
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
            .withColumn("net_sentiment", net_sentiment())
            .drop("window")
        )
        return for_each_update(windows, self._windows.merge, self._progress, every)

    def read(self) -> DataFrame:
        return self._windows.read_or_empty()


class VideoMetrics:
    """Maintains per-video KPIs. State is keyed by video and emotion, so any label can become the dominant one."""

    def __init__(self, spark: SparkSession, root: str):
        self._emotions = StoredTable(spark, root, VIDEO_EMOTIONS)
        self._figures = StoredTable(spark, root, VIDEO_METRICS)
        self._progress = f"{root}/progress/{VIDEO_METRICS.name}"

    def start(self, comments: DataFrame, every: str | None = None) -> StreamingQuery:
        emotion_counts = (
            comments.filter(F.col("video_id").isNotNull())
            .groupBy(*VIDEO_EMOTIONS.key)
            .agg(
                *count_sentiments(),
                F.max(F.struct("published_at", "comment_id")).alias("latest"),
            )
        )
        return for_each_update(emotion_counts, self.apply, self._progress, every)

    def apply(self, emotion_counts: DataFrame) -> None:
        """Upsert the counts and recompute the affected videos. Idempotent, as the counts are totals rather than deltas."""
        updated_counts = self._emotions.merge(emotion_counts).rows
        self._figures.merge(
            self._emotions.read_matching(updated_counts.select("video_id"))
            .groupBy("video_id")
            .agg(
                *sum_sentiment_counts(),
                weighted_mode(F.col("emotion_label"), F.col("comments")).alias(
                    "dominant_emotion"
                ),
                F.max("latest")["comment_id"].alias("latest_comment_id"),
            )
        )

    def read(self) -> DataFrame:
        return self._figures.read_or_empty()
