"""Tests for the Gold star schema: surrogate keys, full and incremental loads, and dashboard queries."""

import pytest
from pyspark.sql import functions as F

from moodlake.plans import dimensions, queries
from moodlake.plans.gold import load_gold_incremental, load_gold
from moodlake.plans.star import Star, check_key_integrity
from moodlake.plans.warehouse import Warehouse
from moodlake.reports import dashboard
from moodlake.reports.dashboard import unpivot_panels, build_dashboard_panels
from moodlake.schemas import DIM_VIDEO, KNOWN_VIDEOS, SCORED_COMMENTS, SEARCH_PAGES
from moodlake.sources.tables import read_table
from tests.building import (
    add_input_file,
    make_comment,
    make_comments_df,
    make_df,
    table,
)
from tests.comparing import assert_same_rows, get_query_plan, collect_sorted_rows
from tests.failing import failing_writes


@pytest.fixture
def comments(spark, odd_tables, configure):
    """Return edge-case comments, disabling partition coalescing so key assignment still spans multiple tasks."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return read_table(spark, odd_tables, SCORED_COMMENTS)


def assert_valid_star_schema(star):
    assert (
        collect_sorted_rows(
            check_key_integrity(star).select("orphan_facts", "repeated_keys")
        )
        == [(0, 0)] * 3
    )
    keys = collect_sorted_rows(star.facts.select("sentiment_sk"))
    assert len(set(keys)) == len(keys) and (None,) not in keys


@pytest.mark.parametrize(
    "build, value, key",
    [
        (dimensions.time_dimension, "time_value", "time_sk"),
        (dimensions.video_dimension, "video_id", "video_sk"),
    ],
)
def test_surrogate_keys_follow_natural_key_order_nulls_first(
    comments, build, value, key
):
    rows = collect_sorted_rows(build(comments).select(value, key))
    keys = [key for _, key in rows]
    assert rows[0][0] is None and keys[0] >= 0 and keys == sorted(set(keys))


def test_author_keys_are_ordered_by_descending_comment_count(comments):
    keys, comment_counts = zip(
        *collect_sorted_rows(
            dimensions.build_author_dimension(comments).select(
                "author_sk", "total_comments"
            )
        )
    )
    assert keys[0] >= 0 and len(set(keys)) == len(keys)
    assert list(comment_counts) == sorted(comment_counts, reverse=True)


def test_fact_foreign_keys_are_null_for_missing_natural_keys(spark, warehouse):
    result = load_gold(
        make_comments_df(spark, make_comment("a"), {"comment_id": "b"}), warehouse
    )
    assert result.counts == {"silver_rows": 2, "times": 2, "videos": 2, "authors": 2}
    complete_fact, null_key_fact = collect_sorted_rows(
        warehouse.star()
        .facts.read()
        .select("comment_id", "time_sk", "video_sk", "author_sk")
    )
    assert None not in complete_fact and null_key_fact == ("b", None, None, None)


def test_empty_or_failed_load_preserves_existing_gold_tables(spark, warehouse):
    load_gold(make_comments_df(spark, make_comment("a", author="ann")), warehouse)
    load_gold(make_comments_df(spark), warehouse)
    with failing_writes("fact_sentiment"), pytest.raises(OSError):
        load_gold(make_comments_df(spark, make_comment("b", author="bo")), warehouse)
    assert collect_sorted_rows(
        Star.read(warehouse.star()).joined().select("comment_id", "author_name")
    ) == [("a", "ann")]


def test_retried_incremental_load_matches_full_rebuild(
    comments, warehouse, without_broadcast
):
    load_gold(comments, warehouse)
    rebuilt_star = Star.read(warehouse.star())
    load_gold(comments.filter((F.xxhash64("comment_id") % 20) == 0), warehouse)
    initial_star = Star.read(warehouse.star())

    with failing_writes("fact_sentiment"), pytest.raises(OSError):
        load_gold_incremental(comments, warehouse.star())
    load_gold_incremental(comments, warehouse.star())
    assert not any(load_gold_incremental(comments, warehouse.star()).counts.values())

    updated_star = Star.read(warehouse.star())
    assert_valid_star_schema(updated_star)
    assert initial_star.facts.exceptAll(updated_star.facts).isEmpty()
    assert_same_rows(updated_star.wide_view(comments), rebuilt_star.wide_view(comments))


def test_integrity_check_detects_orphan_facts_and_duplicate_keys(spark):
    facts_df = make_df(spark, [(1,), (1,), (2,), (None,)], "video_sk long")
    star = Star(
        facts_df, {"video_sk": make_df(spark, [(2,), (2,), (3,)], "video_sk long")}
    )
    assert check_key_integrity(star).first().asDict() == {
        **{
            "key_name": "video_sk",
            "facts": 4,
            "facts_without_key": 1,
            "orphan_facts": 2,
        },
        **{"dimension_rows": 3, "unused_rows": 1, "repeated_keys": 1},
    }


def test_merge_video_details_preserves_surrogate_keys(spark, warehouse):
    video_table = warehouse.star().videos
    max_key = 2**63 - 1
    existing_rows = [
        {"video_sk": 0, "video_id": "retired"},
        {"video_sk": max_key, "video_id": "old", "channel": "Kept"},
    ]
    video_table.replace(table(spark, DIM_VIDEO, existing_rows))
    comments_df = make_comments_df(
        spark, make_comment("a", video_id="new"), make_comment("b", video_id=None)
    )
    catalog_rows = [
        ("old", "Renamed", None),
        ("new", "Fresh", "One"),
        ("uncommented", "x", "y"),
    ]
    catalog_df = make_df(
        spark, catalog_rows, "video_id string, title string, channel string"
    )

    assert dimensions.merge_video_details(
        comments_df, catalog_df, video_table
    ).counts == {"changed_videos": 4}
    assert dimensions.merge_video_details(
        comments_df, catalog_df, video_table
    ).counts == {"changed_videos": 0}

    assert collect_sorted_rows(
        video_table.read().select("video_id", "title", "channel")
    ) == [
        *((None, "Unknown", "Unknown"), ("new", "Fresh", "One")),
        *(("old", "Renamed", "Kept"), ("retired", "Unknown", "Unknown")),
    ]
    keys = dict(collect_sorted_rows(video_table.read().select("video_id", "video_sk")))
    assert (keys["retired"], keys["old"]) == (0, max_key) and len(
        set(keys.values()) - {None}
    ) == 4


def test_dashboard_builds_without_silver_table(spark, warehouse):
    comments_df = make_comments_df(
        spark,
        make_comment("sure", emotion_score=0.99),
        make_comment("unsure", emotion_score=0.95),
    )
    load_gold(comments_df, warehouse)

    def get_high_confidence_rows(panels):
        return collect_sorted_rows(
            panels["high_confidence"].select("comment_id", "author", "text_cleaned")
        )

    assert get_high_confidence_rows(build_dashboard_panels(warehouse)) == [
        ("sure", "ann", None)
    ]
    assert get_high_confidence_rows(
        build_dashboard_panels(warehouse, texts=comments_df)
    ) == [("sure", "ann", "fine")]


def test_dashboard_aggregates_facts_in_one_scan_and_pushes_down_key_filters(
    spark, warehouse, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    comments_df = make_comments_df(
        spark,
        *[
            make_comment(name, video_id=name, author=name, emotion_score=0.99)
            for name in "ab"
        ]
    )
    load_gold(comments_df, warehouse)
    assert (
        get_query_plan(
            dashboard._preaggregate_facts(warehouse.star().facts.read())
        ).count("FileScan")
        == 1
    )
    plan = get_query_plan(
        unpivot_panels(build_dashboard_panels(warehouse, comments_df))
    )
    assert "fact_sentiment" not in plan
    assert all(
        pushed_filter in plan
        for pushed_filter in ("In(video_sk", "In(author_sk", "EqualTo(time_sk")
    )


def test_merge_keeps_both_keys_of_duplicate_video_and_returns_one_row(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(Warehouse, "in_shared_folder", lambda spark: warehouse)
    existing_rows = [(3, None), (9, None), (4, "v1"), (8, "v1")]
    add_input_file(
        tmp_path,
        KNOWN_VIDEOS,
        [{"video_sk": key, "video_id": video_id} for key, video_id in existing_rows],
    )
    add_input_file(tmp_path, SCORED_COMMENTS, [make_comment("a")])
    search_hit = {"id": {"video_id": "v1"}, "snippet": {"title": "Found"}}
    add_input_file(tmp_path, SEARCH_PAGES, [{"search_id": 1, "hits": [search_hit]}])

    result_df = queries.dim_video_merge(spark, tmp_path).select(
        "video_id", "video_sk", "previous_sk"
    )

    assert collect_sorted_rows(result_df) == [(None, 3, 3), ("v1", 4, 4)]
    dim_video_df = warehouse.star().videos.read().select("video_sk", "title")
    assert collect_sorted_rows(dim_video_df) == [
        (3, "Unknown"),
        (4, "Found"),
        (8, "Found"),
        (9, "Unknown"),
    ]
