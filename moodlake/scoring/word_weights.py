"""A linear bag-of-words classifier that sums word weights per label and predicts the label with the highest sum."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.numbers import is_finite
from moodlake.functions.sentiment import EMOTIONS
from moodlake.functions.text import words
from moodlake.operators.joins import lookup_join
from moodlake.sources.scratch import materialize

# Maximum input length of the emotion classifier, matching the language model it substitutes for.
MAX_WORDS = 512

# Vocabularies up to this size (about 30 MB) are broadcast to the executors.
MAX_BROADCAST_WORDS = 250_000


class WordWeights:
    """A weight table with a unique `word` key and one `w_<label>` column per label. Non-finite weights count as 0.

    Small tables are broadcast and large ones are joined. Both strategies sum the same doubles in token order,
    so their predictions are bit-for-bit identical.
    """

    def __init__(
        self,
        weights_df: DataFrame,
        labels: Sequence[str],
        broadcast_words: int = MAX_BROADCAST_WORDS,
    ):
        # Label order breaks ties: neutral first, then the rest alphabetically.
        self._labels = sorted(labels, key=lambda label: (label != "neutral", label))
        weights = [F.col(f"w_{label}") for label in self._labels]
        finite_weights = [
            F.when(is_finite(weight), weight).otherwise(0.0) for weight in weights
        ]
        self._table = weights_df.select(
            "word", F.array(finite_weights).alias("weights")
        )
        self._broadcast_words = broadcast_words

    def classify(
        self, comments: DataFrame, tokens_col: str, label_col: str, confidence_col: str
    ) -> DataFrame:
        """Add each comment's predicted label as `label_col` and its softmax probability as `confidence_col`."""
        if self._vocabulary is None:
            comments = self._with_totals_by_join(comments, tokens_col)
        else:
            comments = comments.withColumn(
                "_totals", _sum_broadcast_weights(self._vocabulary, F.col(tokens_col))
            )

        logits = F.col("_totals")
        top = F.array_max("_totals")
        exps = [
            F.when(logits[i] == top, 1.0).otherwise(F.exp(logits[i] - top))
            for i in range(len(self._labels))
        ]
        prediction = F.element_at(
            F.lit(self._labels), F.array_position(logits, top).cast("int")
        )
        return comments.withColumns(
            {label_col: prediction, confidence_col: 1.0 / reduce(add, exps)}
        ).drop("_totals")

    @cached_property
    def _vocabulary(self) -> Broadcast | None:
        """The broadcast word index and weight matrix (one row per label), or None if the vocabulary is too large."""
        table = self._table.limit(self._broadcast_words + 1).toArrow()
        if table.num_rows > self._broadcast_words:
            return None
        weights = (
            table["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(self._labels))
        )
        # Out-of-vocabulary words get index -1, which selects the zero weights appended here.
        weight_matrix = np.vstack([weights, np.zeros(len(self._labels))]).T.copy()
        index = pd.Index(table["word"].to_pylist(), dtype=object)
        return self._table.sparkSession.sparkContext.broadcast((index, weight_matrix))

    def _with_totals_by_join(self, comments: DataFrame, tokens_col: str) -> DataFrame:
        """Sum weights with a join, for any vocabulary size. Comments are materialized as they are read repeatedly."""
        comments = materialize(
            comments.withColumn("_row", F.monotonically_increasing_id())
        )
        tokens = comments.select(
            "_row", F.posexplode_outer(tokens_col).alias("place", "word")
        )
        weighted = lookup_join(tokens, self._table, ["word"], ["_row"])
        ordered = F.sort_array(
            F.collect_list(
                F.when(F.col("weights").isNotNull(), F.struct("place", "weights"))
            )
        )
        zeros = F.lit([0.0] * len(self._labels))
        logits = F.aggregate(
            ordered["weights"],
            zeros,
            lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b),
        )
        return comments.join(
            weighted.groupBy("_row").agg(logits.alias("_totals")), "_row"
        ).drop("_row")


def _sum_broadcast_weights(vocabulary: Broadcast, tokens: Column) -> Column:
    """Sum weights per label without a shuffle, using NumPy and one lookup per distinct word in each Arrow batch."""

    def compute_logits(batch: pa.Array) -> pa.Array:
        index, weight_matrix = vocabulary.value
        encoded = batch.flatten().dictionary_encode()
        token_ids = index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )[encoded.indices.to_numpy()]
        row_ids = np.repeat(np.arange(len(batch)), batch.value_lengths().to_numpy())
        logits = np.column_stack(
            [
                np.bincount(row_ids, weights[token_ids], len(batch))
                for weights in weight_matrix
            ]
        )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(weight_matrix)
        return pa.ListArray.from_arrays(offsets, logits.astype(np.float64).ravel())

    return F.arrow_udf(compute_logits, "array<double>")(tokens)


class WordWeightScorer:
    """Emotion scorer backed by a weight table with columns `word`, `w_anger`, ..., `w_surprise`."""

    def __init__(self, model: DataFrame, broadcast_words: int = MAX_BROADCAST_WORDS):
        self._weights = WordWeights(model, EMOTIONS, broadcast_words)

    def score(self, comments: DataFrame, text: Column) -> DataFrame:
        """Add `emotion_label`, `emotion_score` and `words_used`."""
        comments = comments.withColumn("_words", F.slice(words(text), 1, MAX_WORDS))
        scored = self._weights.classify(
            comments, "_words", "emotion_label", "emotion_score"
        )
        return scored.withColumn("words_used", F.size("_words")).drop("_words")
