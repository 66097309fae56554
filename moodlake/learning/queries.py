"""Train and apply each model on the comments in `data_dir`.

Predictive models use a time-based split to mirror production: they are trained on comments published before
`split` and applied to the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions.sentiment import (
    EMOTIONS,
    SENTIMENTS,
    is_emotion,
    sentiment_label,
)
from moodlake.learning.like_forecast import LikeForecast, log_likes
from moodlake.learning.text_classifier import TextClassifier
from moodlake.learning.themes import describe_themes, learn_themes
from moodlake.learning.video_moods import compute_emotion_shares, cluster_by_mood
from moodlake.reports.model_quality import get_majority_labels
from moodlake.schemas import REVIEW_LABELS, SCORED_COMMENTS
from moodlake.sources.scratch import new_folder
from moodlake.sources.tables import read_table

DEFAULT_SPLIT = datetime(2026, 1, 20, tzinfo=timezone.utc)


def _split_by_time(comments: DataFrame, split: datetime) -> tuple[DataFrame, DataFrame]:
    return comments.filter(F.col("published_at") < split), comments.filter(
        F.col("published_at") >= split
    )


def _train_and_reload_classifier(
    train_df: DataFrame, label: str, labels: Sequence[str]
) -> TextClassifier:
    path = new_folder(train_df.sparkSession, "classifier")
    TextClassifier.train(train_df, F.col("text_cleaned"), F.col(label), labels).save(
        path
    )
    return TextClassifier.load(train_df.sparkSession, path)


def learn_emotion_classifier(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Train a text classifier on the external model's emotion labels and predict with the saved model.

    The distilled model can score the Silver layer at a fraction of the external model's cost.
    """
    train_df, test_df = _split_by_time(
        read_table(spark, data_dir, SCORED_COMMENTS).filter(is_emotion()), split
    )
    classifier = _train_and_reload_classifier(train_df, "emotion_label", EMOTIONS)
    predictions = classifier.predict(
        test_df, F.col("text_cleaned"), "predicted_label", "confidence"
    )
    return predictions.select(
        "comment_id", "emotion_label", "predicted_label", "confidence"
    )


def learn_review_sentiment(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Train a sentiment classifier on human-labelled comments and apply it to all comments from `split` onwards.

    The predictions provide a cross-check that is independent of the external model.
    """
    labels = get_majority_labels(read_table(spark, data_dir, REVIEW_LABELS))
    labels = labels.select(
        "comment_id", sentiment_label("human_label").alias("human_sentiment")
    )
    train_df, test_df = _split_by_time(
        read_table(spark, data_dir, SCORED_COMMENTS), split
    )
    classifier = _train_and_reload_classifier(
        train_df.join(labels, "comment_id"), "human_sentiment", SENTIMENTS
    )
    predictions = classifier.predict(
        test_df, F.col("text_cleaned"), "predicted_sentiment", "confidence"
    )
    return predictions.join(labels, "comment_id", "left").select(
        "comment_id", "human_sentiment", "predicted_sentiment"
    )


def learn_like_forecast(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Return the actual and predicted log like count for each comment from `split` onwards.

    The forecast allows new comments to be ranked before they accumulate likes.
    """
    comments = read_table(spark, data_dir, SCORED_COMMENTS).filter(
        F.col("like_count") >= 0
    )
    train_df, test_df = _split_by_time(comments, split)
    predictions = LikeForecast.train(train_df).predict(test_df)
    return predictions.select(
        "comment_id", log_likes().alias("log_likes"), "predicted_log_likes"
    )


def cluster_video_moods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group videos into five clusters by emotion distribution. A large distance indicates an outlier."""
    return cluster_by_mood(
        compute_emotion_shares(read_table(spark, data_dir, SCORED_COMMENTS))
    )


def discover_comment_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run unsupervised theme discovery and return each theme's keywords, videos and sentiment."""
    comments = read_table(spark, data_dir, SCORED_COMMENTS)
    return describe_themes(comments, learn_themes(comments))
