"""Queries that apply each scoring method to the comments in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.schemas import (
    EMOTION_LEXICON,
    EMOTION_MODEL,
    EMOTION_SCORES,
    FETCHED_COMMENTS,
    SCORED_COMMENTS,
)
from moodlake.scoring.lexicon import LexiconScorer
from moodlake.scoring.verdicts import attach_predictions
from moodlake.scoring.word_weights import WordWeightScorer
from moodlake.sources.tables import read_table


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's latest external model prediction and the sentiment derived from it.

    Intended for models that run elsewhere and output a table. Comments with no prediction are kept as neutral.
    """
    comments = (
        read_table(spark, data_dir, FETCHED_COMMENTS).select("comment_id").distinct()
    )
    scored = attach_predictions(comments, read_table(spark, data_dir, EMOTION_SCORES))
    return scored.select(
        "comment_id",
        "emotion_label",
        "emotion_score",
        "sentiment_label",
        "sentiment_score",
    )


def lexicon_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each comment's emotion with the lexicon, as a fallback when no model is available.

    The label is the emotion with the most hits, and the score is its share of all hits.
    """
    scorer = LexiconScorer(read_table(spark, data_dir, EMOTION_LEXICON))
    scored = scorer.score(
        read_table(spark, data_dir, SCORED_COMMENTS), F.col("text_cleaned")
    )
    return scored.select("comment_id", "emotion_label", "hits", "emotion_score")


def batch_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each comment's emotion and confidence with the word-weight classifier, ignoring stored predictions.

    Input is truncated to 512 tokens to match the language model that the classifier substitutes for.
    """
    scorer = WordWeightScorer(read_table(spark, data_dir, EMOTION_MODEL))
    scored = scorer.score(
        read_table(spark, data_dir, SCORED_COMMENTS), F.col("text_cleaned")
    )
    return scored.select("comment_id", "words_used", "emotion_label", "emotion_score")
