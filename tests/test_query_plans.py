"""Tests for the query plan properties that determine performance on large tables."""

import re

import pytest

from moodlake.registry import all_queries
from tests.comparing import get_query_plan


@pytest.fixture
def plan(spark, sample_tables, configure, without_broadcast):
    configure("spark.sql.maxMetadataStringLength", 1000)
    return lambda name: get_query_plan(
        all_queries()[name](spark, sample_tables("sf0.001"))
    )


@pytest.mark.parametrize(
    "shuffles, names",
    [
        (
            0,
            "parse_timestamps html_unescape clean_text detect_urls lexicon_emotion flatten_videos high_confidence",
        ),
        (
            1,
            "dedup_comments dim_time daily_video_stats sentiment_by_hour video_catalog top_comments_per_video",
        ),
        (
            2,
            "attach_scores dim_author daily_stats_reconcile video_sentiment_trend negative_surges",
        ),
    ],
)
def test_queries_avoid_extra_shuffles_python_udfs_and_single_partitions(
    plan, shuffles, names
):
    plans = {name: plan(name) for name in names.split()}
    assert {
        name: plan_text.count("Exchange") for name, plan_text in plans.items()
    } == dict.fromkeys(plans, shuffles)
    assert not any(
        "Python" in plan_text or "SinglePartition" in plan_text
        for plan_text in plans.values()
    )


@pytest.mark.parametrize(
    "name, columns",
    [
        ("kpi_summary", ["emotion_label"]),
        ("sentiment_by_hour", ["published_at", "emotion_label"]),
        ("dim_author", ["author", "like_count"]),
        ("detect_urls", ["comment_id", "text"]),
    ],
)
def test_unused_columns_are_pruned(plan, name, columns):
    assert re.findall(r"(\w+):", plan(name).partition("ReadSchema:")[2]) == columns


def test_filters_are_pushed_down(plan):
    assert "GreaterThan(emotion_score,0.95)" in plan("high_confidence")


def test_json_parsing_and_tokenization_run_only_once(plan):
    assert plan("topic_peek").count("from_json") == 1
    assert plan("lexicon_emotion").count("regexp_extract_all") == 1
    assert plan("batch_model_scoring").count("regexp_extract_all") == 1
