"""Tests for archiving, purging, model switching and exporting, including partial failures and reruns."""

import json
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from moodlake.plans.archive import archive_bronze, summarize_archive_by_date
from moodlake.plans.backfill import (
    switch_model,
    rollback_model_switch,
    compare_predictions,
)
from moodlake.plans.daily import upsert_daily_stats
from moodlake.plans.gold import load_gold
from moodlake.plans.retention import purge_comments, summarize_purge, get_purge_targets
from moodlake.plans.silver import import_into_silver
from moodlake.plans.star import Star
from moodlake.plans.warehouse import Warehouse
from moodlake.reports.dashboard import (
    build_dashboard_panels,
    unpivot_panels_with_details,
)
from moodlake.reports.export import export_metrics, read_export
from tests.building import make_bronze_df, make_comment, make_comments_df, fetch, utc
from tests.comparing import assert_same_rows, get_query_plan, collect_sorted_rows
from tests.failing import failing_writes


def fill(warehouse, *comments):
    import_into_silver(make_comments_df(warehouse.spark, *comments), warehouse.silver)
    load_gold(warehouse.silver.read(), warehouse)
    upsert_daily_stats(warehouse.silver.read(), warehouse.daily)


def test_archive_drops_only_duplicates_and_supports_partition_pruning(spark, warehouse):
    early, late = ({"processed_at": utc(f"2026-01-{day}")} for day in ("07", "20"))
    records = [
        fetch("a", **late),
        fetch("a", **early),
        fetch("a", like_count=None, **late),
    ]
    bronze_df = make_bronze_df(
        spark, *records, *[fetch("b", fetched_at="soon", **late)] * 3
    )
    archive_bronze(bronze_df, warehouse.archive)
    archived_df = warehouse.archive.read()
    assert collect_sorted_rows(summarize_archive_by_date(bronze_df, archived_df)) == [
        (None, 1, 1, 2, utc("2026-01-20"), utc("2026-01-20")),
        (date(2026, 1, 6), 2, 1, 1, utc("2026-01-07"), utc("2026-01-20")),
    ]
    assert "PartitionFilters: [isnotnull(fetch_date" in get_query_plan(
        archived_df.filter("fetch_date = '2026-01-06'")
    )
    archive_bronze(archived_df, warehouse.archive)
    assert_same_rows(warehouse.archive.read(), archived_df)


def archive_and_explain(bronze_df, archive):
    with patch.object(archive, "replace", wraps=archive.replace) as replace_spy:
        archive_bronze(bronze_df, archive)
    return get_query_plan(replace_spy.call_args.args[0])


@pytest.mark.parametrize("splits", [1, 4])
def test_archive_shuffles_once_and_scales_range_partitions_with_input(
    spark, warehouse, splits
):
    records = [fetch(f"c{n}", fetched_at=f"2026-01-{10 + n % 10}") for n in range(5000)]
    plan = archive_and_explain(
        make_bronze_df(spark, *records).coalesce(splits), warehouse.archive
    )
    assert plan.count("Exchange") == plan.count("Sort ") == 1
    assert f", {2 * splits}), REPARTITION_BY_NUM" in plan
    assert len(warehouse.archive.read().inputFiles()) < 10 + 2 * splits


def test_archive_splits_skewed_date_and_comment_across_files(spark, warehouse):
    bronze_df = make_bronze_df(
        spark, *[fetch("busy", like_count=n) for n in range(5000)]
    )
    archive_bronze(bronze_df.coalesce(4), warehouse.archive)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in Path(warehouse.archive.path).rglob("*.parquet")
    ]
    assert sum(row_counts) == 5000 and max(row_counts) < 5000 / 4


def test_archive_aggregates_heavily_duplicated_records_before_shuffle(spark, warehouse):
    unique_records = [fetch(f"c{n}") for n in range(4000)]
    duplicates = [
        fetch("stuck", fetched_at=None, processed_at=utc(f"2026-01-{20 - n % 10}"))
        for n in range(1000)
    ]
    edited = fetch("stuck", fetched_at=None, text="edited")
    plan = archive_and_explain(
        make_bronze_df(spark, *unique_records, *duplicates, edited), warehouse.archive
    )
    assert "partial_min" in plan.partition("Exchange rangepartitioning")[2]
    assert_same_rows(
        warehouse.archive.read().drop("fetch_date"),
        make_bronze_df(spark, *unique_records, duplicates[-1], edited),
    )


def test_archive_preserves_near_duplicates_and_keeps_earliest_non_null_processed_at(
    spark, warehouse
):
    records = [
        *[fetch("a", text=text) for text in (None, "", " ", "fine", "Fine")],
        *[
            fetch("a", fetched_at=timestamp)
            for timestamp in (None, "", "2026-01-06 10:00:00")
        ],
        # These two records collide because the hash function skips nulls.
        fetch("a", video_id="x", author=None),
        fetch("a", video_id=None, author="x"),
        dict.fromkeys(fetch("a")),
    ]
    early = utc("2026-01-07")
    late = utc("2026-01-20")
    undated_record = fetch("b")
    duplicates = [
        {**record, "processed_at": timestamp}
        for timestamp in (None, late, early, early)
        for record in records
    ]
    archive_bronze(
        make_bronze_df(spark, *duplicates, undated_record, undated_record),
        warehouse.archive,
    )
    expected_df = make_bronze_df(
        spark,
        *[{**record, "processed_at": early} for record in records],
        undated_record,
    )
    assert_same_rows(warehouse.archive.read().drop("fetch_date"), expected_df)
    assert (
        pq.read_schema(next(Path(warehouse.archive.path).rglob("*.parquet"))).names
        == expected_df.columns
    )


def test_empty_bronze_produces_empty_archive(warehouse):
    bronze_df = warehouse.bronze.read_or_empty()
    archive_bronze(bronze_df, warehouse.archive)
    assert (
        collect_sorted_rows(
            summarize_archive_by_date(bronze_df, warehouse.archive.read())
        )
        == []
    )


def test_retried_purge_matches_fresh_load_of_retained_comments(
    spark, warehouse, tmp_path
):
    cutoff = utc("2026-01-01")
    before_cutoff = utc("2025-12-31 23:59:59.999999")
    retained = [
        make_comment("at the limit", fetched_at=cutoff),
        make_comment("unknown", fetched_at=None, video_id=None),
    ]
    expired = [
        make_comment("shares all", fetched_at=before_cutoff, like_count=99),
        make_comment(
            "alone",
            fetched_at=before_cutoff,
            video_id="v2",
            author=None,
            published_at=before_cutoff,
        ),
    ]
    fill(warehouse, *retained, *expired)
    snapshots = [table.read() for table in get_purge_targets(warehouse)]
    original_facts = collect_sorted_rows(warehouse.star().facts.read())

    with failing_writes("dim_author"), pytest.raises(OSError):
        purge_comments(warehouse, cutoff)
    assert [
        purge_comments(warehouse, cutoff).counts["comments_deleted"] for _ in range(2)
    ] == [2, 0]

    assert collect_sorted_rows(
        summarize_purge(get_purge_targets(warehouse), snapshots)
    ) == [
        ("daily_video_stats", 2, 1, 1, 1, 1),
        ("dim_author", 2, 1, 1, 1, 2),
        ("dim_time", 2, 1, 1, None, None),
        ("dim_video", 3, 1, 2, None, None),
        ("fact_sentiment", 4, 2, 2, None, None),
        ("silver_comments", 4, 2, 2, None, None),
    ]
    assert set(collect_sorted_rows(warehouse.star().facts.read())) < set(original_facts)
    fresh_warehouse = Warehouse(spark, str(tmp_path / "fresh"))
    fill(fresh_warehouse, *retained)
    assert_same_rows(
        *[
            Star.read(wh.star()).wide_view(wh.silver.read())
            for wh in (warehouse, fresh_warehouse)
        ]
    )
    assert_same_rows(
        *[wh.daily.read().drop("created_at") for wh in (warehouse, fresh_warehouse)]
    )


def test_retried_model_switch_preserves_surrogate_keys_and_can_be_rolled_back(
    warehouse, scorer
):
    old_labels = {"a": None, "b": "anger", "c": "surprise", "d": "joy"}
    fill(
        warehouse,
        *[
            make_comment(comment_id, text_cleaned="great", emotion_label=label)
            for comment_id, label in old_labels.items()
        ],
    )
    original_silver_df = warehouse.silver.read()
    original_facts_df = warehouse.star().facts.read()

    with failing_writes("fact_sentiment"), pytest.raises(OSError):
        switch_model(warehouse, scorer, "new")
    switch_model(warehouse, scorer, "new")

    changes_df = compare_predictions(
        original_facts_df, warehouse.star().facts.read()
    ).filter("sentiment_sk = previous_sk")
    assert collect_sorted_rows(
        changes_df.select("comment_id", "emotion_label", "outcome")
    ) == [
        ("a", "joy", "first_label"),
        ("b", "joy", "sentiment_changed"),
        ("c", "joy", "emotion_changed"),
        ("d", "joy", "same_label"),
    ]
    rollback_model_switch(warehouse, "new")
    assert_same_rows(warehouse.silver.read(), original_silver_df)
    assert_same_rows(warehouse.star().facts.read(), original_facts_df)


def test_export_writes_in_display_order_and_replaces_previous_export(
    spark, warehouse, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    text = 'say "é🙂",\r\nthen \\n'
    export_dir = str(tmp_path / "export")
    video_ids = [f"v{i}" for i in range(300)]
    fill(
        warehouse,
        *[
            make_comment(
                video_id, video_id=video_id, published_at=utc("2026-01-05 02:00")
            )
            for video_id in video_ids
        ],
    )
    export_metrics(
        unpivot_panels_with_details(build_dashboard_panels(warehouse)), export_dir
    )
    files = sorted(Path(export_dir).glob("*/panel=emotion_by_video/*.json"))
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(files) > 1 and [
        (record["position"], record["item"]) for record in records
    ] == [*enumerate(sorted(video_ids), 1)]

    night_comment = make_comment(
        "b", emotion_score=1.0, text_cleaned="", published_at=utc("2026-01-05 02:00")
    )
    fill(
        warehouse,
        make_comment("a", emotion_score=0.99, text_cleaned=text),
        night_comment,
    )
    export_metrics(
        unpivot_panels_with_details(build_dashboard_panels(warehouse)), export_dir
    )
    (Path(export_dir) / "00000003").mkdir()
    exported_df = read_export(spark, export_dir).filter(
        "panel IN ('high_confidence', 'sentiment_by_hour')"
    )
    assert collect_sorted_rows(
        exported_df.select("position", "item", "text_cleaned")
    ) == [
        (1, "2", None),
        (1, "b", ""),
        (2, "10", None),
        (2, "a", text),
    ]
