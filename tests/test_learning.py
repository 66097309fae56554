"""Tests for model accuracy on a time-based holdout set, which must never leak into training."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodlake.functions.sentiment import EMOTIONS, SENTIMENTS
from moodlake.learning import queries
from moodlake.learning.text_classifier import TextClassifier
from moodlake.learning.themes import describe_themes, learn_themes
from moodlake.learning.video_moods import compute_emotion_shares, cluster_by_mood
from moodlake.plans.silver import load_silver
from moodlake.schemas import REVIEW_LABELS, SCORED_COMMENTS
from moodlake.sources.tables import read_table
from tests.building import (
    add_input_file,
    make_bronze_df,
    make_comment,
    make_comments_df,
    fetch,
    make_df,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.odd_tables import generate_edge_case_rows

PREDICTIONS = {
    queries.learn_emotion_classifier: ["predicted_label", "confidence"],
    queries.learn_review_sentiment: ["predicted_sentiment"],
    queries.learn_like_forecast: ["predicted_log_likes"],
}


def compute_accuracy_gain_over_baseline(y_true, y_pred):
    return (y_true == y_pred).mean() - y_true.value_counts(normalize=True).max()


def test_emotion_classifier_beats_baseline_on_external_model_labels(
    spark, sample_tables
):
    holdout_pdf = queries.learn_emotion_classifier(
        spark, sample_tables("sf0.1")
    ).toPandas()
    assert (
        compute_accuracy_gain_over_baseline(
            holdout_pdf.emotion_label, holdout_pdf.predicted_label
        )
        >= 0.2
    )
    assert (
        holdout_pdf.predicted_label.isin(EMOTIONS).all()
        and holdout_pdf.confidence.between(1 / 7, 1).all()
    )


def test_sentiment_classifier_beats_baseline_on_human_labels(spark, sample_tables):
    holdout_pdf = queries.learn_review_sentiment(
        spark, sample_tables("sf0.1")
    ).toPandas()
    labelled_pdf = holdout_pdf.dropna(subset="human_sentiment")
    assert (
        compute_accuracy_gain_over_baseline(
            labelled_pdf.human_sentiment, labelled_pdf.predicted_sentiment
        )
        >= 0.25
    )
    assert (
        len(labelled_pdf) < len(holdout_pdf)
        and holdout_pdf.predicted_sentiment.isin(SENTIMENTS).all()
    )


def test_like_forecast_rmse_beats_constant_baseline(spark, sample_tables):
    holdout_pdf = queries.learn_like_forecast(spark, sample_tables("sf0.1")).toPandas()
    assert (
        np.sqrt(((holdout_pdf.log_likes - holdout_pdf.predicted_log_likes) ** 2).mean())
        <= 0.96 * holdout_pdf.log_likes.std()
    )


@pytest.mark.parametrize(
    "query, answer",
    list(zip(PREDICTIONS, ["emotion_label", "emotion_label", "like_count"])),
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd_tables, tmp_path, query, answer
):
    comments = generate_edge_case_rows()[SCORED_COMMENTS]
    reviews = generate_edge_case_rows()[REVIEW_LABELS]
    dated_comments = [row for row in comments if row["published_at"]]
    holdout_ids = {
        row["comment_id"]
        for row in dated_comments
        if row["published_at"] >= queries.DEFAULT_SPLIT
    }
    label_replacements = {
        **dict.fromkeys(EMOTIONS, "fear"),
        **dict.fromkeys(range(10), 1234),
    }
    for row in [*comments, *reviews]:
        if row["comment_id"] in holdout_ids and row.get(answer) in label_replacements:
            row[answer] = label_replacements[row[answer]]
    add_input_file(tmp_path, SCORED_COMMENTS, comments)
    add_input_file(tmp_path, REVIEW_LABELS, reviews)

    perturbed_df, original_df = (
        query(spark, path).select("comment_id", *PREDICTIONS[query])
        for path in (tmp_path, odd_tables)
    )
    assert_same_rows(perturbed_df.dropna(), original_df)


@pytest.mark.parametrize(
    "query, expected", list(zip(PREDICTIONS, [("neutral", 0.0), ("neutral",), (0.0,)]))
)
def test_empty_training_set_yields_default_predictions(
    spark, tmp_path, query, expected
):
    add_input_file(
        tmp_path,
        SCORED_COMMENTS,
        [make_comment("a", published_at=queries.DEFAULT_SPLIT)],
    )
    add_input_file(tmp_path, REVIEW_LABELS, [])
    assert collect_sorted_rows(query(spark, tmp_path).select(PREDICTIONS[query])) == [
        expected
    ]


@pytest.mark.parametrize("likes", [[9], [0, 99]])
def test_like_forecast_predicts_mean_without_informative_features(
    spark, tmp_path, likes
):
    training_comments = [
        make_comment(str(count), like_count=count, author=None, video_id=None)
        for count in likes
    ]
    add_input_file(
        tmp_path,
        SCORED_COMMENTS,
        [*training_comments, make_comment("later", published_at=queries.DEFAULT_SPLIT)],
    )
    assert queries.learn_like_forecast(
        spark, tmp_path
    ).first().predicted_log_likes == pytest.approx(np.log(10))


def test_trained_classifier_scores_silver_comments(spark, warehouse):
    training_df = make_df(
        spark,
        [("yay yay", "joy"), ("ugh ugh", "anger"), ("", "anger")],
        "text string, label string",
    )
    classifier = TextClassifier.train(
        training_df, F.col("text"), F.col("label"), ["anger", "joy"]
    )
    load_silver(
        make_bronze_df(spark, fetch("a", text="Yay!"), fetch("b", text="unseen")),
        warehouse.silver,
        classifier,
    )
    assert collect_sorted_rows(
        warehouse.silver.read().select("comment_id", "emotion_label", "emotion_score")
    ) == [
        ("a", "joy", pytest.approx((2 * 3 / 4) / (2 * 3 / 4 + 3 * 1 / 4))),
        ("b", "anger", pytest.approx(3 / 5)),
    ]


def test_mood_clusters_have_low_inertia_and_correct_centroid_distances(
    spark, sample_tables
):
    data_dir = sample_tables("sf0.01")
    clusters_pdf = queries.cluster_video_moods(spark, data_dir).toPandas()
    videos_pdf = (
        compute_emotion_shares(read_table(spark, data_dir, SCORED_COMMENTS))
        .toPandas()
        .merge(clusters_pdf, how="left")
    )
    shares_pdf = videos_pdf[list(EMOTIONS)]
    distances = np.linalg.norm(
        shares_pdf - shares_pdf.groupby(videos_pdf.cluster_no).transform("mean"), axis=1
    )
    assert set(videos_pdf.cluster_no) == set(range(5))
    assert videos_pdf.distance.tolist() == pytest.approx(distances)
    assert (distances**2).sum() <= 0.65 * (
        (shares_pdf - shares_pdf.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("moods", [["joy"], ["joy", "joy", "fear"]])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, moods):
    labels = list(enumerate(moods * 10))
    comments = [
        make_comment(str(n), video_id=str(n % len(moods)), emotion_label=label)
        for n, label in labels
    ]
    clusters_pdf = cluster_by_mood(
        compute_emotion_shares(make_comments_df(spark, *comments))
    ).toPandas()
    assert clusters_pdf.cluster_no.nunique() == len(
        set(moods)
    ) and clusters_pdf.distance.tolist() == [0] * len(moods)


@pytest.mark.parametrize("asked_for", [2, 12])
def test_recovers_synthetic_themes(spark, asked_for):
    keywords_by_label = {
        "joy": ["dough", "oven", "yeast"],
        "anger": ["brake", "chain", "pedal"],
    }
    themed_comments = [
        make_comment(
            f"{label}{n}",
            video_id=f"{label}{n % 4}",
            text_cleaned=f"the {words[n % 3]}",
            emotion_label=label,
        )
        for label, words in keywords_by_label.items()
        for n in range(120)
    ]
    noise_comments = [
        make_comment(str(n), video_id=f"other{n % 8}", text_cleaned="the")
        for n in range(1000)
    ]
    comments_df = make_comments_df(spark, *themed_comments, *noise_comments)

    themes_df = describe_themes(
        comments_df, learn_themes(comments_df, themes=asked_for)
    )

    assert collect_sorted_rows(
        themes_df.select("key_words", "videos", "comments", "net_sentiment")
    ) == [
        (None, 8, 1000, 1.0),
        ("brake, chain, pedal", 4, 120, -1.0),
        ("dough, oven, yeast", 4, 120, 1.0),
    ]
