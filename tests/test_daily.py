from datetime import date
from decimal import Decimal

import pytest

from moodlake.plans import daily
from moodlake.schemas import DAILY_STATS
from tests.building import make_comment, make_comments_df, table, utc
from tests.comparing import collect_sorted_rows

WRITTEN = utc("2026-01-06 02:00")
NOW = utc("2026-02-01")


@pytest.fixture
def days(spark, warehouse):
    stale_stats = {
        "comment_date": date(2026, 1, 5),
        "total_comments": 9,
        "created_at": WRITTEN,
    }
    rows = [
        {"video_id": video_id, **stale_stats} for video_id in ("gone", "late", "prompt")
    ]
    warehouse.daily.replace(table(spark, DAILY_STATS, rows))
    return warehouse.daily


@pytest.fixture
def comments(spark):
    return make_comments_df(
        spark,
        make_comment("1", video_id="late", fetched_at=WRITTEN),
        make_comment("2", video_id="late", fetched_at=NOW),
        make_comment("3", video_id="prompt", fetched_at=WRITTEN),
        *[make_comment(name, video_id=name) for name in ("B", "a", "b")],
        make_comment("no video", video_id=None),
        make_comment("no time", published_at=None),
    )


def get_totals_and_timestamps(daily_table):
    return {
        video_id: values
        for video_id, *values in collect_sorted_rows(
            daily_table.read().select("video_id", "total_comments", "created_at")
        )
    }


def test_averages_ignore_nulls_and_do_not_overflow(spark):
    high_like_comments = [
        make_comment(str(i), like_count=2**31 - 1 - i, text_cleaned="🎉" * i)
        for i in range(2)
    ]
    comments_df = make_comments_df(
        spark,
        *high_like_comments,
        make_comment("bare", like_count=None, text_cleaned=None, has_url=None),
    )
    assert collect_sorted_rows(
        daily.aggregate_daily_stats(comments_df).select(daily.MEASURES)
    ) == [(3, Decimal("2147483646.50"), Decimal("0.50"), 0)]


def test_upsert_sets_created_at_only_on_written_rows(comments, days):
    for _ in range(2):
        result = daily.upsert_daily_stats(comments, days, NOW)
        assert result.counts == {
            "comments_read": 8,
            "comments_without_key": 2,
            "days_written": 5,
            "table_rows": 6,
        }
        single_comment_stats = dict.fromkeys(["B", "a", "b", "prompt"], [1, NOW])
        assert get_totals_and_timestamps(days) == {
            **single_comment_stats,
            "late": [2, NOW],
            "gone": [9, WRITTEN],
        }


def test_append_rejects_existing_and_null_keys(comments, days):
    initial_stats = get_totals_and_timestamps(days)
    result = daily.append_daily_stats(comments, days, NOW)
    assert result.counts == {
        "appended": 3,
        "refused_for_null_key": 2,
        "refused_for_existing_key": 2,
    }
    assert collect_sorted_rows(result.changes.select("sort_position", "video_id")) == [
        (1, "a"),
        (2, "B"),
        (3, "b"),
    ]

    rerun_result = daily.append_daily_stats(comments, days)
    assert rerun_result.counts == {
        "appended": 0,
        "refused_for_null_key": 2,
        "refused_for_existing_key": 5,
    }
    assert get_totals_and_timestamps(days) == {
        **initial_stats,
        **dict.fromkeys("Bab", [1, NOW]),
    }


def test_append_daily_sentiment_creates_table_and_is_idempotent(comments, warehouse):
    appended_counts = [
        daily.append_daily_sentiment(comments, warehouse.daily_sentiment).counts[
            "appended"
        ]
        for _ in range(2)
    ]
    assert appended_counts == [5, 0] and warehouse.daily_sentiment.read().count() == 5


def test_refreshes_only_days_with_late_arriving_comments(comments, days):
    assert daily.refresh_stale_daily_stats(comments, days, NOW).counts == {
        "days_refreshed": 1
    }
    assert get_totals_and_timestamps(days) == {
        "late": [2, NOW],
        "prompt": [9, WRITTEN],
        "gone": [9, WRITTEN],
    }
    assert daily.refresh_stale_daily_stats(comments, days, NOW).counts == {
        "days_refreshed": 0
    }


def test_reconciliation_after_upsert_reports_only_days_missing_from_source(
    comments, days
):
    daily.upsert_daily_stats(comments, days)
    assert collect_sorted_rows(
        daily.reconcile_daily_stats(comments, days.read()).select("video_id", "status")
    ) == [("gone", "vanished")]
