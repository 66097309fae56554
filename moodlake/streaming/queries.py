"""Entry points that run a streaming job over all available data in `data_dir` and return its output table.

Pass the same `root` again to resume from the checkpoint and process only new files. Without a `root`, the job
starts from scratch in a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlake.plans.silver import COMMENT_COLUMNS
from moodlake.schemas import (
    EMOTION_MODEL,
    EMOTION_SCORES,
    FETCHED_COMMENTS,
    SCORED_COMMENTS,
    TOPIC_MESSAGES,
)
from moodlake.scoring.word_weights import WordWeightScorer
from moodlake.sources.scratch import new_folder
from moodlake.sources.tables import read_table, stream_table
from moodlake.streaming.daily import DailyStatistics
from moodlake.streaming.layers import BronzeIngest, SilverUpsert
from moodlake.streaming.live_figures import SentimentWindows, VideoMetrics
from moodlake.streaming.sessions import AuthorSessions
from moodlake.streaming.verdict_join import PredictionJoin


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally ingest the message log into Bronze, writing each message exactly once."""
    job = BronzeIngest(spark, root or new_folder(spark, "stream"))
    job.start(stream_table(spark, data_dir, TOPIC_MESSAGES)).awaitTermination()
    return job.read().drop("processed_at")


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the message log into Silver. Duplicate and stale fetches are ignored; edited comments are rescored."""
    scorer = WordWeightScorer(read_table(spark, data_dir, EMOTION_MODEL))
    job = SilverUpsert(spark, root or new_folder(spark, "stream"), scorer)
    job.start(stream_table(spark, data_dir, TOPIC_MESSAGES)).awaitTermination()
    return job.read().select(COMMENT_COLUMNS)


def stream_daily_stats(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally update the daily statistics from incoming Bronze records.

    Each comment is counted once: a newer fetch retracts the previous contribution, regardless of its age.
    """
    job = DailyStatistics(spark, root or new_folder(spark, "stream"))
    job.start(stream_table(spark, data_dir, FETCHED_COMMENTS)).awaitTermination()
    return job.read()


def stream_sentiment_windows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate overall sentiment in one-hour windows that slide every 15 minutes."""
    job = SentimentWindows(spark, root or new_folder(spark, "stream"))
    job.start(stream_table(spark, data_dir, SCORED_COMMENTS)).awaitTermination()
    return job.read()


def stream_score_join(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Left join messages to the predictions made within the following hour.

    Rows without a prediction indicate that the external model is down or lagging.
    """
    job = PredictionJoin(spark, root or new_folder(spark, "stream"))
    message_log = stream_table(spark, data_dir, TOPIC_MESSAGES)
    predictions = stream_table(spark, data_dir, EMOTION_SCORES)
    job.start(message_log, predictions).awaitTermination()
    return job.read()


def stream_author_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize each author's comments with a 30-minute inactivity gap, to detect spam and bursts of negativity."""
    job = AuthorSessions(spark, root or new_folder(spark, "stream"))
    job.start(stream_table(spark, data_dir, SCORED_COMMENTS)).awaitTermination()
    return job.read()


def stream_video_kpis(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain one row of KPIs per video for a live dashboard: counts, dominant emotion and latest comment."""
    job = VideoMetrics(spark, root or new_folder(spark, "stream"))
    job.start(stream_table(spark, data_dir, SCORED_COMMENTS)).awaitTermination()
    return job.read()
