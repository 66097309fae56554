"""Predict a comment's likes from its emotion, length, URL flag, and historical author and video statistics."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from operator import mul

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.sentiment import EMOTIONS
from moodlake.operators.joins import lookup_join
from moodlake.session import run_concurrently
from moodlake.sources.scratch import materialize

_GROUPS = ("author", "video_id")

# Smoothing pseudo-count for target encoding: shrinks authors and videos with few comments toward the global mean.
_PRIOR_COMMENTS = 10
_RIDGE = 0.001


def log_likes() -> Column:
    """Return the log-transformed target. Likes are so skewed that a few comments would dominate the raw mean."""
    return F.log1p("like_count")


@dataclass(frozen=True)
class LikeForecast:
    """Ridge regression model. Author and video statistics stay in DataFrames to scale to any cardinality."""

    mean: float
    records: dict[str, DataFrame]
    intercept: float
    coefficients: list[float]

    @classmethod
    def train(cls, comments_df: DataFrame) -> LikeForecast:
        """Fit the model. Input comments must have a non-negative `like_count`."""

        def compute_stats(group_col: str) -> DataFrame:
            agg_exprs = [
                F.sum(log_likes()).alias(f"{group_col}_sum"),
                F.count("*").alias(f"{group_col}_count"),
            ]
            return materialize(comments_df.groupBy(group_col).agg(*agg_exprs))

        global_mean, *stats_dfs = run_concurrently(
            comments_df.sparkSession,
            [
                lambda: comments_df.agg(F.avg(log_likes())).first()[0],
                *(partial(compute_stats, col) for col in _GROUPS),
            ],
        )
        group_stats = dict(zip(_GROUPS, stats_dfs))
        if global_mean is None:
            return cls(0.0, group_stats, 0.0, [])
        features = array_to_vector(
            F.array(_build_features(global_mean, leave_out_own=True))
        )
        train_df = _join_group_stats(comments_df, group_stats).select(
            features.alias("features"), log_likes().alias("label")
        )
        # Unlike LinearRegression, this avoids a second pass over the data to compute a training summary.
        model = GeneralizedLinearRegression(family="gaussian", regParam=_RIDGE).fit(
            train_df
        )
        return cls(
            global_mean,
            group_stats,
            model.intercept,
            model.coefficients.toArray().tolist(),
        )

    def predict(self, comments_df: DataFrame) -> DataFrame:
        """Add a `predicted_log_likes` column. The input's `like_count` is not used."""
        features = _build_features(self.mean, leave_out_own=False)
        prediction = sum(map(mul, features, self.coefficients), F.lit(self.intercept))
        return _join_group_stats(comments_df, self.records).withColumn(
            "predicted_log_likes", prediction
        )


def _join_group_stats(
    comments_df: DataFrame, group_stats: dict[str, DataFrame]
) -> DataFrame:
    joined_df = comments_df
    for group_col, stats_df in group_stats.items():
        joined_df = lookup_join(
            joined_df, stats_df, [group_col], ["comment_id"], keys_from=comments_df
        )
    return joined_df


def _build_features(global_mean: float, leave_out_own: bool) -> list[Column]:
    """Build the feature columns. Training uses leave-one-out target encoding to prevent target leakage."""

    def target_encode(group_col: str) -> Column:
        total = F.col(f"{group_col}_sum")
        count = F.col(f"{group_col}_count")
        if leave_out_own:
            total, count = total - log_likes(), count - 1
        return (total - count * global_mean) / (count + _PRIOR_COMMENTS)

    features = [
        *(F.col("emotion_label") == emotion for emotion in EMOTIONS),
        F.col("has_url"),
        F.log1p(F.length("text_cleaned")),
        *(target_encode(col) for col in _GROUPS),
    ]
    return [F.zeroifnull(feature.cast("double")) for feature in features]
