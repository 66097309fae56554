"""Metrics for the dashboard panels.

Totals are computed from partial aggregates: rows that each summarize a number of `comments`. A fact row has a count of
one, and pre-aggregated rows give the same results. `as_facts` adapts Silver comments to the fact table's columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.instants import utc_hour
from moodlake.functions.numbers import rounded_ratio, nan_to_null
from moodlake.functions.sentiment import (
    confidence_bin,
    is_high_confidence,
    is_negative,
    is_positive,
    sentiment_label,
)
from moodlake.functions.text import capitalize
from moodlake.operators.counting import total
from moodlake.operators.ranking import weighted_mode


def as_facts(comments: DataFrame) -> DataFrame:
    """Add fact columns to Silver comments so that panels can be computed without building the star schema."""
    return comments.withColumns(
        {
            "sentiment_label": sentiment_label(),
            "confidence": F.col("emotion_score"),
            "hour": utc_hour(F.col("published_at")),
        }
    )


def as_partial_aggregates(facts: DataFrame) -> DataFrame:
    """Convert each fact row to a partial aggregate. `bin_no` is null unless the confidence is in [0, 1]."""
    confidence = nan_to_null(F.col("confidence"))
    return facts.withColumns(
        {
            "bin_no": F.when(confidence.between(0, 1), confidence_bin(confidence)),
            "comments": F.lit(1),
            "rated": confidence.isNotNull().cast("int"),
            **dict.fromkeys(
                ["confidence_sum", "min_confidence", "max_confidence"], confidence
            ),
        }
    )


def rollup_aggs() -> list[Column]:
    """Return the expressions that merge a group of partial aggregates into one."""
    sums = [F.sum(name).alias(name) for name in ("comments", "rated", "confidence_sum")]
    return [
        *sums,
        F.min("min_confidence").alias("min_confidence"),
        F.max("max_confidence").alias("max_confidence"),
    ]


def compute_kpis(partial_aggs: DataFrame) -> DataFrame:
    """Return one row with total comments, positive and negative counts and percentages, and the most common emotion."""

    def count_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("comments"))))

    def percent_where(condition: Column) -> Column:
        return rounded_ratio(
            count_where(condition) * 100, count_where(F.lit(True)), 1
        ).cast("decimal(4,1)")

    dominant = capitalize(weighted_mode(F.col("emotion_label"), F.col("comments")))
    return (
        partial_aggs.groupBy("emotion_label")
        .agg(F.sum("comments").alias("comments"))
        .agg(
            count_where(F.lit(True)).alias("total_comments"),
            count_where(is_positive()).alias("positive_count"),
            percent_where(is_positive()).alias("positive_pct"),
            count_where(is_negative()).alias("negative_count"),
            percent_where(is_negative()).alias("negative_pct"),
            F.coalesce(dominant, F.lit("N/A")).alias("dominant_emotion"),
        )
    )


def _count_by(partial_aggs: DataFrame, *columns: str) -> DataFrame:
    return (
        partial_aggs.dropna(subset=columns)
        .groupBy(*columns)
        .agg(F.sum("comments").alias("comments"))
    )


def compute_emotion_shares(partial_aggs: DataFrame) -> DataFrame:
    """Count comments per emotion, with each emotion's share of the comments that have a label."""
    counts = _count_by(partial_aggs, "emotion_label")
    return counts.withColumn(
        "share", F.col("comments") / total(counts, F.sum("comments"))
    )


def count_hourly_sentiment(partial_aggs: DataFrame) -> DataFrame:
    """Count comments by `hour` of day and sentiment."""
    return _count_by(partial_aggs, "hour", "sentiment_label")


def video_emotions(partial_aggs: DataFrame) -> DataFrame:
    """Count comments by video and emotion."""
    return _count_by(partial_aggs, "video_id", "emotion_label")


def compute_confidence_histogram(partial_aggs: DataFrame) -> DataFrame:
    """Count comments by confidence bin and sentiment."""
    return _count_by(partial_aggs, "bin_no", "sentiment_label")


def compute_confidence_stats(partial_aggs: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum confidence per sentiment."""
    mean = F.try_divide("confidence_sum", "rated").alias("mean_confidence")
    by_sentiment = partial_aggs.groupBy("sentiment_label").agg(*rollup_aggs())
    return by_sentiment.select(
        "sentiment_label", mean, "min_confidence", "max_confidence"
    )


def get_most_confident(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` high-confidence predictions, ordered by descending confidence."""
    return (
        facts.filter(is_high_confidence(F.col("confidence")))
        .orderBy(F.desc("confidence"), "comment_id")
        .limit(limit)
    )
