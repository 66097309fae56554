"""Derive sentiment columns and aggregates from a model's emotion labels and confidence scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Emotion model labels and their mapping to sentiment. Any other label is neutral.
EMOTIONS = ("anger", "disgust", "fear", "joy", "neutral", "sadness", "surprise")
POSITIVE_EMOTIONS = ("joy", "surprise")
NEGATIVE_EMOTIONS = ("anger", "disgust", "fear", "sadness")
SENTIMENTS = ("positive", "negative", "neutral")

HIGH_CONFIDENCE = 0.95
CONFIDENCE_BINS = 20

SENTIMENT_COUNTS = ("comments", "positive_count", "negative_count")


def is_emotion(label_col: str = "emotion_label") -> Column:
    return F.col(label_col).isin(*EMOTIONS)


def is_positive(label_col: str = "emotion_label") -> Column:
    return F.col(label_col).isin(*POSITIVE_EMOTIONS)


def is_negative(label_col: str = "emotion_label") -> Column:
    return F.col(label_col).isin(*NEGATIVE_EMOTIONS)


def sentiment_label(label_col: str = "emotion_label") -> Column:
    return (
        F.when(is_positive(label_col), "positive")
        .when(is_negative(label_col), "negative")
        .otherwise("neutral")
    )


def sentiment_sign(label_col: str = "emotion_label") -> Column:
    return (
        F.when(is_positive(label_col), 1).when(is_negative(label_col), -1).otherwise(0)
    )


def sentiment_score(
    label_col: str = "emotion_label", score_col: str = "emotion_score"
) -> Column:
    """Return the confidence score signed by sentiment, or 0 for neutral."""
    return (
        F.when(is_positive(label_col), F.col(score_col))
        .when(is_negative(label_col), -F.col(score_col))
        .otherwise(0.0)
    )


def sentiment_columns() -> dict[str, Column]:
    """Return the `sentiment_label` and `sentiment_score` expressions for `withColumns`."""
    return {"sentiment_label": sentiment_label(), "sentiment_score": sentiment_score()}


def is_high_confidence(score: Column) -> Column:
    return (score > HIGH_CONFIDENCE) & ~F.isnan(score)


def confidence_bin(score: Column) -> Column:
    """Return the equal-width bin index for a score in [0, 1]. A score of 1 falls in the last bin."""
    return F.least(F.floor(score * CONFIDENCE_BINS), F.lit(CONFIDENCE_BINS - 1)).cast(
        "int"
    )


def count_sentiments() -> list[Column]:
    """Return aggregate expressions for `comments`, `positive_count` and `negative_count`."""
    return [
        F.count("*").alias("comments"),
        F.count_if(is_positive()).alias("positive_count"),
        F.count_if(is_negative()).alias("negative_count"),
    ]


def sum_sentiment_counts() -> list[Column]:
    """Return aggregate expressions that sum the `count_sentiments` columns, defaulting to 0."""
    return [
        F.coalesce(F.sum(col_name), F.lit(0)).alias(col_name)
        for col_name in SENTIMENT_COUNTS
    ]


def net_sentiment() -> Column:
    """Return (positive - negative) / total comments, or null if there are no comments."""
    return F.try_divide(
        F.col("positive_count") - F.col("negative_count"), F.col("comments")
    )
