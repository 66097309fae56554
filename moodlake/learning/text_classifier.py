"""A lightweight text classifier for labelling comments without the external model or from a few human reviews.

It uses multinomial naive Bayes, so training is a single aggregation. The model is a distributed table of word
weights that scales to any size and is never collected to a single machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions.text import words
from moodlake.scoring.word_weights import WordWeights

# Sentinel token added once to every text. It cannot occur in real text, and its weights are the class priors.
_PRIOR_TOKEN = ""


def _extract_features(text: Column) -> Column:
    return F.array_prepend(words(text), _PRIOR_TOKEN)


class TextClassifier:
    """Wraps a table of `word` and one `w_<label>` column per label. Can score Silver when trained on emotions."""

    def __init__(self, weights: DataFrame):
        self._weights = weights

    @classmethod
    def train(
        cls, train_df: DataFrame, text: Column, label: Column, labels: Sequence[str]
    ) -> TextClassifier:
        """Fit the classifier. Each training row's `label` must be one of `labels`."""
        is_prior = F.col("word") == _PRIOR_TOKEN
        count_exprs = [
            F.count_if(F.col("label") == name).alias(f"n_{name}") for name in labels
        ]
        counts = (
            train_df.select(
                label.alias("label"), F.explode(_extract_features(text)).alias("word")
            )
            .groupBy("word")
            .agg(*count_exprs)
            .withColumn("is_prior", is_prior.eqNullSafe(True))
        )
        # Laplace smoothing prevents a word never seen with a label from giving that label zero probability.
        smoothed_sums = [
            F.sum(F.col(f"n_{name}") + 1).alias(f"all_{name}") for name in labels
        ]
        totals = counts.groupBy("is_prior").agg(*smoothed_sums)

        def log_weight(name: str) -> Column:
            return F.log(
                (F.col(f"n_{name}") + 1)
                / F.when(is_prior, 1).otherwise(F.col(f"all_{name}"))
            )

        with_totals = counts.join(F.broadcast(totals), "is_prior")
        return cls(
            with_totals.select(
                "word", *[log_weight(name).alias(f"w_{name}") for name in labels]
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        self._weights.write.parquet(path)

    def predict(
        self, comments: DataFrame, text: Column, label_col: str, confidence_col: str
    ) -> DataFrame:
        """Add columns for the most probable label and its confidence. An empty model returns neutral and 0."""
        if self._weights.isEmpty():
            return comments.withColumns(
                {label_col: F.lit("neutral"), confidence_col: F.lit(0.0)}
            )
        labels = [
            name.removeprefix("w_") for name in self._weights.columns if name != "word"
        ]
        tokenized = comments.withColumn("_words", _extract_features(text))
        return (
            WordWeights(self._weights, labels)
            .classify(tokenized, "_words", label_col, confidence_col)
            .drop("_words")
        )

    def score(self, comments: DataFrame, text: Column) -> DataFrame:
        return self.predict(comments, text, "emotion_label", "emotion_score")
