"""Quantiles of likes and confidence, where outliers make the mean misleading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.functions.sentiment import sentiment_label

METRICS = ["like_count", "emotion_score"]
PERCENTILES = (50, 90, 99)

# The rank error of an estimate is at most 1 / accuracy, relative to the group size.
_ACCURACY = 2000


def estimate_quantiles(comments: DataFrame) -> DataFrame:
    """Compute exact count, min and max, and approximate quantiles (always observed values) per sentiment and metric."""
    value = F.col("value")
    estimates = F.percentile_approx(
        value, [percent / 100 for percent in PERCENTILES], _ACCURACY
    )
    return (
        comments.select(sentiment_label().alias("sentiment_label"), *METRICS)
        .unpivot("sentiment_label", METRICS, "metric", "value")
        .dropna(subset=["value"])
        .groupBy("sentiment_label", "metric")
        .agg(
            F.count("*").alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *[
                estimates[index].alias(f"p{percent}")
                for index, percent in enumerate(PERCENTILES)
            ],
        )
    )
