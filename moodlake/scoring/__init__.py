"""Emotion scoring for comments using word weights, a lexicon, a language model or external predictions."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame


class Scorer(Protocol):
    """Scoring interface used by the Silver jobs."""

    def score(self, comments: DataFrame, text: Column) -> DataFrame:
        """Return the comments (unique by `comment_id`) with `emotion_label` and `emotion_score` predicted from `text`.

        Null text must be near-free to process, because merges use it to skip previously scored comments.
        """
