"""Deduplicate and join the predictions that an external model writes to its own table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moodlake.functions.sentiment import sentiment_columns
from moodlake.operators.ranking import max_row_per_group


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per comment, breaking ties by highest score, then by greatest label."""
    return max_row_per_group(
        predictions, ["comment_id"], ["scored_at", "emotion_score", "emotion_label"]
    )


def attach_predictions(comments: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add each comment's latest prediction and its sentiment (neutral if unscored). `comment_id` must be unique."""
    return comments.join(
        get_latest_predictions(predictions), "comment_id", "left"
    ).withColumns(sentiment_columns())
