"""Per-video reports: sentiment rankings, trends, negative sentiment surges and most-liked comments.

Windows run over daily aggregates, so partition size is bounded by the number of days regardless of comment volume.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from moodlake.functions.instants import utc_date
from moodlake.functions.numbers import wide
from moodlake.functions.sentiment import (
    SENTIMENT_COUNTS,
    count_sentiments,
    net_sentiment,
    sentiment_label,
    sentiment_sign,
)
from moodlake.operators.joins import lookup_join
from moodlake.operators.ordered import descending_ranks
from moodlake.operators.ranking import top_n_per_group
from moodlake.sources.scratch import materialize


def build_scorecard(comments: DataFrame, min_comments: int = 10) -> DataFrame:
    """Compute unweighted and like-weighted net sentiment per video, and rank videos with at least `min_comments`."""
    weight = F.greatest("like_count", F.lit(0)).cast("long") + 1
    video_stats = materialize(
        comments.filter(F.col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(
            *count_sentiments(),
            F.count_distinct("author").alias("authors"),
            (F.sum(weight * sentiment_sign()) / F.sum(weight)).alias(
                "weighted_sentiment"
            ),
        )
        .select(
            "video_id",
            *SENTIMENT_COUNTS,
            "authors",
            net_sentiment().alias("net_sentiment"),
            "weighted_sentiment",
        )
    )
    is_eligible = F.col("comments") >= min_comments
    ranks = descending_ranks(
        video_stats.filter(is_eligible), "sentiment_rank", "net_sentiment"
    )
    ranked = lookup_join(video_stats, ranks, ["net_sentiment"], ["video_id"])
    return ranked.select(
        *video_stats.columns,
        F.when(is_eligible, F.col("sentiment_rank")).alias("sentiment_rank"),
    )


def _count_daily_sentiments(comments: DataFrame) -> DataFrame:
    valid = comments.dropna(subset=["video_id", "published_at"])
    return valid.groupBy(
        "video_id", utc_date(F.col("published_at")).alias("comment_date")
    ).agg(*count_sentiments())


def _video_date_window() -> WindowSpec:
    return Window.partitionBy("video_id").orderBy(F.unix_date("comment_date"))


def compute_sentiment_trend(comments: DataFrame) -> DataFrame:
    """Compute rolling seven-day sentiment and a cumulative comment count per video and day.

    Missing dates between a video's first and last comment are filled with a daily count of zero.
    """
    date = F.col("comment_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead(date).over(_video_date_window()), 1), date
    )
    daily_counts = (
        _count_daily_sentiments(comments)
        .withColumn("through", fill_end_date)
        .select(
            "*",
            F.explode(F.sequence(F.unix_date(date), F.unix_date("through"))).alias(
                "day"
            ),
        )
        .withColumn("active", (F.col("day") == F.unix_date(date)).cast("int"))
        .select(
            "video_id",
            F.date_from_unix_date("day").alias("comment_date"),
            (F.col("comments") * F.col("active")).alias("comments"),
            (
                (F.col("positive_count") - F.col("negative_count")) * F.col("active")
            ).alias("balance"),
        )
    )
    window_7d = _video_date_window().rangeBetween(-6, 0)
    return daily_counts.select(
        "video_id",
        date,
        "comments",
        F.sum("comments").over(window_7d).alias("comments_7d"),
        F.try_divide(
            F.sum("balance").over(window_7d), F.sum("comments").over(window_7d)
        ).alias("net_sentiment_7d"),
        F.sum("comments").over(_video_date_window()).alias("comments_to_date"),
    )


def detect_negative_surges(
    comments: DataFrame,
    min_comments: int = 3,
    min_prior_comments: int = 5,
    min_increase: Fraction = Fraction(1, 4),
) -> DataFrame:
    """Return days when a video's negative share exceeds that of the prior seven days by at least `min_increase`."""
    prior_week_window = _video_date_window().rangeBetween(-7, -1)
    daily_counts = _count_daily_sentiments(comments).withColumns(
        {
            "prior_comments": F.sum("comments").over(prior_week_window),
            "prior_negative": F.sum("negative_count").over(prior_week_window),
        }
    )
    total = F.col("comments")
    negative = F.col("negative_count")
    prior_total = F.col("prior_comments")
    prior_negative = F.col("prior_negative")
    # Cross-multiply to avoid rounding errors, so an increase exactly at the threshold is included.
    adjusted_negative = (
        negative * min_increase.denominator - total * min_increase.numerator
    )
    is_surge = wide(adjusted_negative) * wide(prior_total) >= wide(
        prior_negative
    ) * wide(total * min_increase.denominator)
    return daily_counts.filter(
        (total >= min_comments) & (prior_total >= min_prior_comments) & is_surge
    ).select(
        "video_id",
        "comment_date",
        total,
        (negative / total).alias("negative_share"),
        prior_total,
        (prior_negative / prior_total).alias("prior_share"),
    )


def get_most_liked_comments(comments: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` comments by like count for each video and sentiment."""
    labelled = comments.filter(F.col("video_id").isNotNull()).withColumn(
        "sentiment_label", sentiment_label()
    )
    ranked = top_n_per_group(
        labelled,
        ["video_id", "sentiment_label"],
        [F.desc_nulls_last("like_count"), "comment_id"],
        n,
    )
    return ranked.select(
        "video_id",
        "sentiment_label",
        "place",
        "comment_id",
        "author",
        "text_cleaned",
        "like_count",
    )
