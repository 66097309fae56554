"""Emotion model monitoring: agreement with human labels, calibration, drift, scoring backlog and review samples."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions.instants import (
    SECOND,
    parse_iso_timestamp,
    periods_between,
    utc_date,
    week_start,
)
from moodlake.functions.sentiment import (
    CONFIDENCE_BINS,
    confidence_bin,
    is_high_confidence,
    is_emotion,
    sentiment_label,
)
from moodlake.functions.text import script_kind
from moodlake.operators.quantiles import exact_percentiles
from moodlake.operators.ranking import weighted_mode, top_n_per_group, max_row_per_group
from moodlake.scoring import Scorer
from moodlake.scoring.verdicts import get_latest_predictions
from moodlake.sources.scratch import materialize

# Pre-sample in this many buckets so that no single task receives the candidates from every input file.
_SAMPLE_PARTS = 256


def get_majority_labels(reviews: DataFrame) -> DataFrame:
    """Return the most frequent review emotion for each labelled comment as `human_label`."""
    return (
        reviews.filter(is_emotion())
        .groupBy("comment_id", "emotion_label")
        .count()
        .groupBy("comment_id")
        .agg(weighted_mode(F.col("emotion_label"), F.col("count")).alias("human_label"))
    )


def _join_human_labels(comments: DataFrame, reviews: DataFrame) -> DataFrame:
    return comments.filter(is_emotion()).join(
        get_majority_labels(reviews), "comment_id"
    )


def compute_confusion_matrix(comments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count comments by human and model label. On the diagonal, the shares are recall and precision."""
    cells = (
        _join_human_labels(comments, reviews)
        .groupBy("human_label", F.col("emotion_label").alias("model_label"))
        .agg(F.count("*").alias("comments"))
    )
    shares = {
        f"share_of_{source}": F.col("comments")
        / F.sum("comments").over(Window.partitionBy(f"{source}_label"))
        for source in ("human", "model")
    }
    return cells.withColumns(shares)


def compute_calibration(comments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute accuracy per confidence bin, plus accuracy and coverage when that bin is used as the threshold."""
    score = F.col("emotion_score")
    bins = (
        _join_human_labels(comments.filter(score.between(0, 1)), reviews)
        .groupBy(confidence_bin(score).alias("own_bin"))
        .agg(
            F.count("*").alias("size"),
            F.avg(score).alias("mean"),
            F.count_if(F.col("emotion_label") == F.col("human_label")).alias("right"),
        )
    )
    # Pair each bin with every threshold: it passes the lower ones and adds to the coverage denominator of all of them.
    in_bin = F.col("own_bin") == F.col("bin_no")
    meets_threshold = F.col("own_bin") >= F.col("bin_no")
    size, correct = F.col("size"), F.col("right")
    return (
        bins.withColumn(
            "bin_no", F.explode(F.sequence(F.lit(0), F.lit(CONFIDENCE_BINS - 1)))
        )
        .groupBy("bin_no")
        .agg(
            F.max(F.when(in_bin, size)).alias("comments"),
            F.max(F.when(in_bin, F.col("mean"))).alias("mean_confidence"),
            F.max(F.when(in_bin, correct / size)).alias("accuracy"),
            (
                F.sum(F.when(meets_threshold, correct))
                / F.sum(F.when(meets_threshold, size))
            ).alias("accuracy_from_here"),
            (F.sum(F.when(meets_threshold, size)) / F.sum(size)).alias(
                "coverage_from_here"
            ),
        )
        .filter(F.col("comments").isNotNull())
    )


def compute_scorer_accuracy(
    comments: DataFrame, reviews: DataFrame, scorers: Mapping[str, Scorer]
) -> DataFrame:
    """Compute the accuracy of the 'stored' predictions and of each named scorer on the same human-labelled comments."""
    reviewed = _join_human_labels(comments, reviews).select(
        "comment_id", "text_cleaned", "emotion_label", "human_label"
    )
    predictions = {"stored": materialize(reviewed)}
    for name, scorer in scorers.items():
        predictions[name] = scorer.score(predictions["stored"], F.col("text_cleaned"))

    label_cols = ["emotion_label", "human_label"]
    scorer_dfs = [
        df.select(F.lit(name).alias("scorer"), *label_cols)
        for name, df in predictions.items()
    ]
    return (
        reduce(DataFrame.union, scorer_dfs)
        .groupBy("scorer")
        .agg(
            F.count("*").alias("comments"),
            _share(F.col("emotion_label") == F.col("human_label")).alias(
                "emotion_accuracy"
            ),
            _share(sentiment_label() == sentiment_label("human_label")).alias(
                "sentiment_accuracy"
            ),
        )
    )


def compute_accuracy_by_script(comments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count all comments by writing script, and evaluate the model on those with a valid predicted emotion.

    `neutral_share` is the fraction of `scored` comments predicted neutral. `accuracy` covers the `labelled` subset.
    """
    script = script_kind(F.col("text_cleaned")).alias("script")
    return (
        comments.select(
            "comment_id",
            F.when(is_emotion(), F.col("emotion_label")).alias("emotion_label"),
            script,
        )
        .join(get_majority_labels(reviews), "comment_id", "left")
        .groupBy("script")
        .agg(
            F.count("*").alias("comments"),
            F.count("emotion_label").alias("scored"),
            _share(F.col("emotion_label") == "neutral").alias("neutral_share"),
            F.count_if(is_emotion() & F.col("human_label").isNotNull()).alias(
                "labelled"
            ),
            _share(F.col("emotion_label") == F.col("human_label")).alias("accuracy"),
        )
    )


def _share(condition: Column) -> Column:
    return F.avg(condition.cast("int"))


def compute_weekly_drift(comments: DataFrame) -> DataFrame:
    """Compute the weekly unscored share and the week-over-week total variation distance of the emotion distribution."""
    week = F.col("week_start")
    label = F.col("emotion_label")
    count = F.col("count")
    scored_count = F.when(label.isNotNull(), count)
    weekly_shares = (
        comments.filter(F.col("published_at").isNotNull())
        .groupBy(week_start(utc_date(F.col("published_at"))).alias("week_start"), label)
        .count()
        .withColumn(
            "share", scored_count / F.sum(scored_count).over(Window.partitionBy(week))
        )
    )
    # Emit each share for its own week and the next, so that labels missing from the next week are still compared.
    is_current_week = F.col("days_on") == 0
    with_previous = (
        weekly_shares.withColumn("days_on", F.explode(F.lit([0, 7])))
        .groupBy(F.date_add(week, "days_on").alias("week_start"), label)
        .agg(
            F.sum(F.when(is_current_week, count)).alias("count"),
            F.sum(F.when(is_current_week, F.col("share"))).alias("share"),
            F.sum(F.when(~is_current_week, F.col("share"))).alias("share_before"),
        )
    )
    distance = F.sum(F.abs(F.zeroifnull("share") - F.zeroifnull("share_before"))) / 2
    is_comparable = (F.count("share") > 0) & (F.count("share_before") > 0)
    return (
        with_previous.groupBy(week)
        .agg(
            F.sum(count).alias("comments"),
            (F.zeroifnull(F.sum(F.when(label.isNull(), count))) / F.sum(count)).alias(
                "unscored_share"
            ),
            F.when(is_comparable, F.least(distance, F.lit(1.0))).alias("drift"),
        )
        .filter(F.col("comments").isNotNull())
    )


def find_rescoring_backlog(bronze: DataFrame, scores: DataFrame) -> DataFrame:
    """Find comments that are 'unscored', have an 'invalid' prediction, or were 'edited' after they were last scored."""
    text_versions = max_row_per_group(
        bronze.withColumn("fetched_at", parse_iso_timestamp(F.col("fetched_at"))),
        ["comment_id", "text"],
        ["fetched_at", "like_count", "video_id"],
        F.min("processed_at").alias("text_landed_at"),
    )
    latest = max_row_per_group(
        text_versions,
        ["comment_id"],
        ["fetched_at", "like_count", "text", "video_id", "text_landed_at"],
        F.count("*").alias("texts"),
    )
    is_valid = F.coalesce(
        is_emotion() & F.col("emotion_score").between(0, 1), F.lit(False)
    )
    reason = (
        F.when(F.col("scored_at").isNull(), "unscored")
        .when(~is_valid, "invalid")
        .when(
            (F.col("texts") > 1) & (F.col("text_landed_at") > F.col("scored_at")),
            "edited",
        )
    )
    return (
        latest.join(get_latest_predictions(scores), "comment_id", "left")
        .select("comment_id", "video_id", reason.alias("reason"), "scored_at")
        .filter(F.col("reason").isNotNull())
    )


def compute_scoring_latency(bronze: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute total and unscored (`waiting`) comment counts and scoring latency in seconds, by first ingestion date."""
    first_landed = bronze.groupBy("comment_id").agg(
        F.min("processed_at").alias("landed_at")
    )
    first_scored = scores.groupBy("comment_id").agg(
        F.min("scored_at").alias("scored_at")
    )
    delay = periods_between(F.col("landed_at"), F.col("scored_at"), SECOND)
    histogram = materialize(
        first_landed.join(first_scored, "comment_id", "left")
        .groupBy(
            utc_date(F.col("landed_at")).alias("landed_date"), delay.alias("delay")
        )
        .count()
    )
    waiting = F.when(F.col("delay").isNull(), F.col("count")).otherwise(0)
    totals = histogram.groupBy("landed_date").agg(
        F.sum("count").alias("comments"), F.sum(waiting).alias("waiting")
    )
    percentiles = {"median_delay": 50, "p95_delay": 95, "max_delay": 100}
    return totals.join(
        exact_percentiles(histogram, ["landed_date"], "delay", percentiles),
        "landed_date",
        "left",
    )


def draw_stratified_sample(
    comments: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to `per_stratum` comments for each emotion and confidence level (high or lower).

    Comments are selected by a seeded hash of their id, so the sample is deterministic regardless of row order.
    """
    strata_cols = ["emotion_label", "confident"]
    candidates = comments.filter(is_emotion()).withColumns(
        {
            "confident": F.coalesce(
                is_high_confidence(F.col("emotion_score")), F.lit(False)
            ),
            "lot": F.xxhash64(F.lit(seed), "comment_id"),
        }
    )
    stratum_sizes = candidates.groupBy(strata_cols).agg(
        F.count("*").alias("stratum_size")
    )
    bucketed = candidates.select(*strata_cols, "lot", "comment_id", "text_cleaned")
    bucketed = bucketed.withColumn("part", F.spark_partition_id() % _SAMPLE_PARTS)
    presampled = top_n_per_group(
        bucketed, [*strata_cols, "part"], ["lot", "comment_id"], per_stratum
    )
    sampled = top_n_per_group(
        presampled, strata_cols, ["lot", "comment_id"], per_stratum
    )
    with_sizes = sampled.join(F.broadcast(stratum_sizes), strata_cols)
    return with_sizes.select("comment_id", *strata_cols, "stratum_size", "text_cleaned")
