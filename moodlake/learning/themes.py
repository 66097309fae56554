"""Unsupervised theme discovery for comments.

Individual comments are too short for a topic model, and most of their words are generic. Instead, this module
selects words that are concentrated in particular videos, clusters videos by their usage of those words, and assigns
each word to the cluster that uses it most. A comment's theme is then chosen by majority vote of its words.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.sentiment import (
    SENTIMENT_COUNTS,
    sum_sentiment_counts,
    count_sentiments,
    net_sentiment,
)
from moodlake.functions.text import words
from moodlake.operators.counting import total
from moodlake.operators.joins import lookup_join
from moodlake.operators.ranking import weighted_mode, top_n_per_group
from moodlake.scoring.lexicon import WordList
from moodlake.sources.scratch import ScratchSpace, materialize

# Hash buckets per word. Keeps collisions rare regardless of vocabulary size.
_SLOTS_PER_WORD = 16


def select_topical_words(
    word_counts: DataFrame, min_comments: int = 5, min_concentration: float = 1.5
) -> DataFrame:
    """Return words concentrated in particular videos, given the `comments` count per `video_id` and `word`.

    Concentration is the word's chi-squared statistic against an even distribution, minus the value expected by
    chance, divided by its frequency. It is near 0 for a word used everywhere, and n - 1 for one confined to videos
    with 1/n of all text. The excess must also be large enough to rule out noise, which matters for rare words.
    """
    video_sizes = materialize(
        word_counts.groupBy("video_id").agg(F.sum("comments").alias("size"))
    )
    total_uses = total(video_sizes, F.sum("size"))
    n_videos = total(video_sizes, F.count("*"))
    uses = F.col("uses")
    excess_chi2 = F.col("clumping") * total_uses / uses - uses - (n_videos - 1)
    return (
        lookup_join(word_counts, video_sizes, ["video_id"], ["word"], "inner")
        .groupBy("word")
        .agg(
            F.sum("comments").alias("uses"),
            F.sum(F.col("comments") ** 2 / F.col("size")).alias("clumping"),
        )
        .filter(
            (uses >= min_comments)
            & (excess_chi2 / uses >= min_concentration)
            & (excess_chi2 >= n_videos / 2)
        )
        .select("word")
    )


def learn_themes(comments: DataFrame, themes: int = 12, seed: int = 0) -> DataFrame:
    """Return each topical `word` with its theme `label` and the number of `comments` in that theme containing it."""
    with ScratchSpace(comments.sparkSession) as scratch:
        word_counts = scratch.materialize(
            comments.filter(F.col("video_id").isNotNull())
            .select(
                "video_id",
                F.explode(F.array_distinct(words(F.col("text_cleaned")))).alias("word"),
            )
            .groupBy("video_id", "word")
            .agg(F.count("*").alias("comments"))
        )
        vocabulary = scratch.materialize(select_topical_words(word_counts))
        word_counts = scratch.materialize(
            lookup_join(word_counts, vocabulary, ["word"], ["video_id"], "left_semi")
        )
        vectors = scratch.materialize(
            _build_video_vectors(word_counts, vocabulary.count())
        )
        clusters = scratch.materialize(_cluster_videos(vectors, themes, seed))
        return materialize(
            lookup_join(word_counts, clusters, ["video_id"], ["word"], "inner")
            .groupBy("word", "label")
            .agg(F.sum("comments").alias("comments"))
            .groupBy("word")
            .agg(
                weighted_mode(F.col("label"), F.col("comments")).alias("label"),
                F.max("comments").alias("comments"),
            )
        )


def _build_video_vectors(word_counts: DataFrame, vocabulary_size: int) -> DataFrame:
    """Build a sparse, L2-normalised vector of log-scaled term frequencies for each video."""
    repeated_words = F.array_repeat(
        "word", F.ceil(F.log2(F.col("comments") + 1)).cast("int")
    )
    bag_of_words = word_counts.groupBy("video_id").agg(
        F.flatten(F.collect_list(repeated_words)).alias("bag")
    )
    n_features = 1 << (_SLOTS_PER_WORD * vocabulary_size).bit_length()
    term_freqs = HashingTF(
        inputCol="bag", outputCol="counts", numFeatures=n_features
    ).transform(bag_of_words)
    return (
        Normalizer(inputCol="counts", outputCol="features")
        .transform(term_freqs)
        .select("video_id", "features")
    )


def _cluster_videos(vectors: DataFrame, themes: int, seed: int) -> DataFrame:
    if vectors.isEmpty():
        return vectors.select("video_id", F.lit(0).alias("label"))
    model = KMeans(
        k=themes,
        seed=seed,
        solver="row",
        distanceMeasure="cosine",
        predictionCol="label",
    ).fit(vectors)
    return model.transform(vectors).select("video_id", "label")


def describe_themes(
    comments: DataFrame, themes: DataFrame, n_keywords: int = 8, n_top_videos: int = 3
) -> DataFrame:
    """Summarise each theme's keywords, videos and sentiment. Comments without a topical word get a null theme."""
    labelled = WordList(themes).label(comments, F.col("text_cleaned"))
    video_counts = materialize(
        labelled.groupBy("label", "video_id").agg(*count_sentiments())
    )

    def concat_top_values(
        df: DataFrame, value_col: str, n: int, output_col: str
    ) -> DataFrame:
        top_rows = top_n_per_group(
            df.dropna(subset=[value_col]), ["label"], [F.desc("comments"), value_col], n
        )
        return top_rows.groupBy("label").agg(
            _concat_by_rank(value_col).alias(output_col)
        )

    return (
        video_counts.groupBy("label")
        .agg(F.count("video_id").alias("videos"), *sum_sentiment_counts())
        .join(
            concat_top_values(themes, "word", n_keywords, "key_words"), "label", "left"
        )
        .join(
            concat_top_values(video_counts, "video_id", n_top_videos, "top_videos"),
            "label",
            "left",
        )
        .select(
            F.col("label").alias("theme_no"),
            "key_words",
            "videos",
            "top_videos",
            *SENTIMENT_COUNTS,
        )
        .withColumn("net_sentiment", net_sentiment())
    )


def _concat_by_rank(value_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("place", value_col)))[value_col], ", "
    )
