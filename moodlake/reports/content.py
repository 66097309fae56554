"""Comment content reports: hashtags, links, edits, distinctive words per emotion and frequent words per sentiment."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions.instants import parse_iso_timestamp
from moodlake.functions.numbers import fraction_sort_key
from moodlake.functions.sentiment import (
    count_sentiments,
    is_emotion,
    net_sentiment,
    sentiment_label,
)
from moodlake.functions.text import (
    clean_text,
    hashtags,
    linked_hosts,
    author_or_null,
    words,
)
from moodlake.operators.counting import total
from moodlake.operators.ranking import weighted_mode, top_n_per_group, max_row_per_group
from moodlake.scoring import Scorer
from moodlake.scoring.verdicts import get_latest_predictions


def aggregate_hashtags(raw_comments: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate reach and sentiment per hashtag from one raw `text` per comment and external model predictions."""
    comment_count, positive_count, negative_count = count_sentiments()
    return (
        raw_comments.select(
            "comment_id",
            "video_id",
            F.explode(hashtags(F.col("text"))).alias("hashtag"),
        )
        .join(get_latest_predictions(scores), "comment_id", "left")
        .groupBy("hashtag")
        .agg(
            comment_count,
            F.count_distinct("video_id").alias("videos"),
            positive_count,
            negative_count,
        )
        .withColumn("net_sentiment", net_sentiment())
    )


def aggregate_link_hosts(raw_comments: DataFrame) -> DataFrame:
    """Return each linked host's reach and its top author's share of links. A high share indicates an advertiser."""
    links = raw_comments.select(
        "video_id",
        author_or_null().alias("author"),
        F.explode(linked_hosts(F.col("text"))).alias("host"),
    )
    # Grouping sets compute both counts in one pass: one row per (host, author) and one per (host, video).
    link_counts = links.groupingSets(
        [["host", "author"], ["host", "video_id"]], "host", "author", "video_id"
    ).agg(F.count("*").alias("links"), (F.grouping("author") == 0).alias("by_author"))
    author, count = F.col("author"), F.col("links")
    comment_count = F.sum(F.when(F.col("by_author"), count))
    return link_counts.groupBy("host").agg(
        comment_count.alias("comments"),
        F.count("video_id").alias("videos"),
        F.count(author).alias("authors"),
        weighted_mode(author, count).alias("top_author"),
        (F.max(F.when(author.isNotNull(), count)) / comment_count).alias(
            "top_author_share"
        ),
    )


def count_edit_sentiment_shifts(bronze: DataFrame, scorer: Scorer) -> DataFrame:
    """Count edited comments by the sentiment of their first and latest text. Only those two versions are scored.

    A comment's rows with the same `fetched_at` are deduplicated as in Silver, so they never count as an edit.
    """
    parsed = bronze.withColumn(
        "fetched_at", parse_iso_timestamp(F.col("fetched_at"))
    ).dropna(subset=["fetched_at", "text"])
    edited = (
        max_row_per_group(parsed, ["comment_id", "fetched_at"], ["like_count", "text"])
        .groupBy("comment_id")
        .agg(
            F.min_by("text", "fetched_at").alias("before"),
            F.max_by("text", "fetched_at").alias("after"),
        )
        .filter(F.col("before") != F.col("after"))
    )
    for version in ("before", "after"):
        scored = scorer.score(edited, clean_text(F.col(version)))
        edited = scored.select(
            *edited.columns, sentiment_label().alias(f"sentiment_{version}")
        )
    return edited.groupBy("sentiment_before", "sentiment_after").agg(
        F.count("*").alias("comments")
    )


def find_distinctive_words(
    comments: DataFrame, top_n: int = 20, min_comments: int = 5
) -> DataFrame:
    """Return the `top_n` words per emotion, ranked by smoothed lift over comments with other emotions."""
    labelled = comments.filter(is_emotion())
    emotion_counts = labelled.groupBy("emotion_label").agg(
        F.count("*").alias("own_size")
    )
    class_sizes = emotion_counts.withColumn(
        "other_size", total(emotion_counts, F.sum("own_size")) - F.col("own_size")
    )
    n_class = F.col("comments")
    n_other = F.col("elsewhere")
    terms = (
        labelled.select(
            "emotion_label",
            F.explode(F.array_distinct(words(F.col("text_cleaned")))).alias("word"),
        )
        .groupBy("emotion_label", "word")
        .agg(F.count("*").alias("comments"))
        .withColumn(
            "elsewhere", F.sum(n_class).over(Window.partitionBy("word")) - n_class
        )
        .filter(n_class >= min_comments)
    )
    # Class sizes are a constant factor of the lift within an emotion, so they do not affect the ranking.
    ranked = top_n_per_group(
        terms,
        ["emotion_label"],
        [fraction_sort_key(n_class + 1, n_other + 1).desc(), n_class.desc(), "word"],
        top_n,
    )
    lift = ((n_class + 1.0) * (F.col("other_size") + 2)) / (
        (n_other + 1.0) * (F.col("own_size") + 2)
    )
    with_sizes = ranked.join(F.broadcast(class_sizes), "emotion_label")
    return with_sizes.select(
        "emotion_label", "word", "place", n_class, lift.alias("lift")
    )


def find_frequent_words(
    comments: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return the words that account for at least `min_share` of all word occurrences for a sentiment.

    Counts are exact: map-side partial aggregation before the shuffle is cheaper than using a sketch.
    """
    word_counts = (
        comments.select(sentiment_label().alias("sentiment_label"), "text_cleaned")
        .select(
            "sentiment_label", F.explode(words(F.col("text_cleaned"))).alias("word")
        )
        .groupBy("sentiment_label", "word")
        .count()
    )
    sentiment_totals = word_counts.groupBy("sentiment_label").agg(
        F.sum("count").alias("total_words")
    )
    return (
        word_counts.join(F.broadcast(sentiment_totals), "sentiment_label")
        .filter(
            F.col("count") * min_share.denominator
            >= F.col("total_words") * min_share.numerator
        )
        .select(
            "sentiment_label",
            "word",
            "total_words",
            F.col("count").alias("occurrences_estimate"),
        )
    )
