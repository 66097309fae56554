"""Tests for the accuracy of approximate aggregates and the uniformity of the stratified review sample."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodlake.functions.sql import COMMENTS, IS_EMOTION
from moodlake.reports import audience, queries
from moodlake.reports.model_quality import draw_stratified_sample
from moodlake.schemas import SCORED_COMMENTS
from moodlake.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["ordinary", "odd"])
def data_dir(request, sample_tables, odd_tables):
    return odd_tables if request.param == "odd" else sample_tables("sf0.1")


def test_approx_video_audience_is_within_five_percent(spark, data_dir):
    exact_sql = "SELECT video_id, count(*), count(DISTINCT nullif(author, '')) FROM scored_comments"
    expected = collect_sorted_rows(
        run_sql(f"{exact_sql} WHERE video_id IS NOT NULL GROUP BY 1", data_dir)
    )
    assert collect_sorted_rows(queries.approx_video_audience(spark, data_dir)) == [
        (video_id, comment_count, pytest.approx(author_count, rel=0.05))
        for video_id, comment_count, author_count in expected
    ]


def test_approx_rolling_audience_is_within_three_percent(spark, data_dir):
    rolling_counts_sql = ", ".join(
        f"count(DISTINCT author) FILTER (today - comment_date < {days})"
        for days in (1, 7, 28)
    )
    exact_sql = f"""
        WITH signed AS (FROM {COMMENTS} WHERE author <> '')
        SELECT today, count(*) FILTER (today = comment_date), {rolling_counts_sql}
        FROM (SELECT DISTINCT comment_date AS today FROM signed) JOIN signed ON comment_date <= today GROUP BY 1"""
    assert collect_sorted_rows(queries.approx_rolling_audience(spark, data_dir)) == [
        (
            day,
            comment_count,
            *[pytest.approx(count, rel=0.03) for count in author_counts],
        )
        for day, comment_count, *author_counts in collect_sorted_rows(
            run_sql(exact_sql, data_dir)
        )
    ]


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    comments_df = spark.range(1_000_000).selectExpr(
        "string(id) AS author", "timestamp_seconds(0) AS published_at"
    )
    sketches_df = audience.build_daily_sketches(comments_df)
    assert sketches_df.select(F.length("authors")).first()[0] < 33_000
    assert audience.estimate_rolling_audience(
        sketches_df
    ).first().authors_7d == pytest.approx(1_000_000, rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT sentiment_label, metric, list(value ORDER BY value)
        FROM {COMMENTS} UNPIVOT (value FOR metric IN (like_count, emotion_score))
        WHERE NOT isnan(value) GROUP BY 1, 2"""
    approx_rows = collect_sorted_rows(queries.approx_like_quantiles(spark, data_dir))
    for row, (label, metric, values) in zip(
        approx_rows, collect_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert row[:5] == (label, metric, len(values), values[0], values[-1])
        rank_tolerance = len(values) / 1000 + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[5:], strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) + 1 - rank_tolerance <= quantile * len(
                values
            )
            assert (
                quantile * len(values)
                <= bisect_right(values, estimate) + rank_tolerance
            )


def test_sample_draws_up_to_fifty_per_stratum_regardless_of_row_order(spark, data_dir):
    strata_sql = f"""
        SELECT emotion_label, (emotion_score > 0.95 AND NOT isnan(emotion_score)) IS true, count(*)
        FROM scored_comments WHERE {IS_EMOTION} GROUP BY 1, 2"""
    sample_df = queries.review_sample(spark, data_dir)
    sample_counts = Counter(
        collect_sorted_rows(
            sample_df.dropDuplicates(["comment_id"]).select(
                "emotion_label", "confident", "stratum_size"
            )
        )
    )
    assert sample_counts == {
        stratum: min(stratum[-1], 50)
        for stratum in collect_sorted_rows(run_sql(strata_sql, data_dir))
    }
    assert_same_rows(
        draw_stratified_sample(
            read_table(spark, data_dir, SCORED_COMMENTS).repartition(7)
        ),
        sample_df,
    )


def test_sample_is_uniform_within_stratum(spark):
    columns = [
        "format_string('%06d', id) AS comment_id",
        "'joy' AS emotion_label",
        "0.5d AS emotion_score",
    ]
    sample_df = draw_stratified_sample(
        spark.range(100_000).selectExpr(*columns, "'' AS text_cleaned"),
        per_stratum=1000,
    )
    decile_counts = Counter(
        comment_id[:2]
        for (comment_id,) in collect_sorted_rows(sample_df.select("comment_id"))
    )
    assert len(decile_counts) == 10 and all(
        65 <= count <= 135 for count in decile_counts.values()
    )
