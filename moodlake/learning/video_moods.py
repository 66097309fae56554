"""Cluster videos by the distribution of emotions in their comments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.functions.sentiment import EMOTIONS, is_emotion
from moodlake.sources.scratch import materialize


def compute_emotion_shares(comments: DataFrame, min_comments: int = 10) -> DataFrame:
    """Return the labelled `comments` count and each emotion's share for videos with at least `min_comments`."""
    share_exprs = [
        F.avg((F.col("emotion_label") == emotion).cast("int")).alias(emotion)
        for emotion in EMOTIONS
    ]
    labelled = comments.filter(is_emotion() & F.col("video_id").isNotNull())
    emotion_shares = labelled.groupBy("video_id").agg(
        F.count("*").alias("comments"), *share_exprs
    )
    return emotion_shares.filter(F.col("comments") >= min_comments)


def cluster_by_mood(emotion_shares: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Return each video's k-means cluster and its Euclidean distance from the cluster centroid."""
    videos = materialize(emotion_shares).withColumn(
        "features", array_to_vector(F.array(*EMOTIONS))
    )
    if videos.isEmpty():
        clustered = videos.withColumn("cluster_no", F.lit(0))
    else:
        # Spark would choose the block solver here, which fails if there are fewer distinct vectors than clusters.
        clustered = (
            KMeans(k=k, seed=seed, solver="row", predictionCol="cluster_no")
            .fit(videos)
            .transform(videos)
        )
    # Recompute the centroids, because the model's centres come from the second-to-last assignment.
    centroids = clustered.groupBy("cluster_no").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in EMOTIONS]
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in EMOTIONS)
    )
    with_centroids = clustered.join(F.broadcast(centroids), "cluster_no")
    return with_centroids.select(
        "video_id", "comments", "cluster_no", distance.alias("distance")
    )
