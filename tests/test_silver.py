import pytest
from pyspark.sql import functions as F

from moodlake.plans.silver import (
    COMMENT_COLUMNS,
    get_latest_fetches,
    load_silver,
    merge_into_silver,
)
from moodlake.schemas import FETCHED_COMMENTS
from moodlake.sources import stored
from moodlake.sources.tables import read_table
from tests.building import make_bronze_df, fetch, utc
from tests.comparing import assert_same_rows, collect_sorted_rows

LATER = "2026-01-07T10:00:00Z"


class ConstantFearScorer:
    def score(self, comments, text):
        return comments.withColumns(
            {
                "emotion_label": F.when(text.isNotNull(), "fear"),
                "emotion_score": F.lit(1.0),
            }
        )


def test_get_latest_fetches_orders_by_utc_timestamp_and_keeps_entire_row(spark):
    bronze_df = make_bronze_df(
        spark,
        fetch("a", fetched_at="2026-01-06T12:00:00+05:00", like_count=9),
        fetch("a", fetched_at="2026-01-06T08:00:00Z", like_count=2, author=None),
        fetch("a", fetched_at="2026-01-06 08:00:00", like_count=None, text="tied"),
        fetch("a", fetched_at="tomorrow", like_count=99),
    )
    latest_df = get_latest_fetches(bronze_df).select(
        "fetched_at", "like_count", "author", "text"
    )
    assert collect_sorted_rows(latest_df) == [
        (utc("2026-01-06 08:00"), 2, None, "fine")
    ]


def test_load_silver_cleans_scores_timestamps_and_counts_rows(spark, warehouse, scorer):
    html_record = fetch("a", text="<b>Awful</b> https://shop.test")
    bronze_df = make_bronze_df(spark, html_record, html_record, {"comment_id": "b"})
    result = load_silver(bronze_df, warehouse.silver, scorer, utc("2026-02-01"))

    assert result.counts == {"bronze_rows": 3, "silver_rows": 2}
    silver_df = warehouse.silver.read()
    assert silver_df.columns[:16] == [*COMMENT_COLUMNS, "processed_at"]
    assert collect_sorted_rows(
        silver_df.select(
            "comment_id", "text_cleaned", "has_url", "sentiment_label", "processed_at"
        )
    ) == [
        ("a", "awful", True, "negative", utc("2026-02-01")),
        ("b", "", False, "neutral", utc("2026-02-01")),
    ]


def test_merge_scores_only_new_and_changed_text(spark, warehouse, scorer):
    initial_records = [
        fetch(comment_id, text="great")
        for comment_id in ("edited", "liked", "restyled", "stale")
    ]
    load_silver(make_bronze_df(spark, *initial_records), warehouse.silver, scorer)
    updates_df = make_bronze_df(
        spark,
        fetch("edited", text="no", fetched_at=LATER),
        fetch("liked", text="great", fetched_at=LATER, like_count=5),
        fetch("restyled", text="<i>GREAT</i>", fetched_at=LATER),
        fetch("stale", text="older", fetched_at="2026-01-01", like_count=5),
        fetch("new"),
    )

    result = merge_into_silver(updates_df, warehouse.silver, ConstantFearScorer())

    assert result.counts == {"inserted": 1, "updated": 3, "scored": 2}
    merged_df = warehouse.silver.read()
    assert collect_sorted_rows(
        merged_df.select("comment_id", "emotion_label", "like_count")
    ) == [
        *(("edited", "fear", 1), ("liked", "joy", 5), ("new", "fear", 1)),
        *(("restyled", "joy", 1), ("stale", "joy", 1)),
    ]
    assert not any(
        merge_into_silver(updates_df, warehouse.silver, scorer).counts.values()
    )
    assert_same_rows(warehouse.silver.read(), merged_df)


@pytest.mark.parametrize(
    "setting",
    [
        "shuffle.partitions",
        "adaptive.coalescePartitions.initialPartitionNum",
        "sources.bucketing.maxBuckets",
    ],
)
def test_large_silver_table_has_one_file_per_bucket(
    spark, warehouse, scorer, odd_tables, configure, monkeypatch, setting
):
    monkeypatch.setattr(stored, "MIN_BUCKET_BYTES", 0)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    configure(f"spark.sql.{setting}", 3)
    load_silver(
        read_table(spark, odd_tables, FETCHED_COMMENTS), warehouse.silver, scorer
    )
    assert ["3-buckets" in path for path in warehouse.silver.read().inputFiles()] == [
        True
    ] * 3


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_incremental_loads_in_any_order_match_full_rebuild(
    spark, warehouse, scorer, odd_tables, without_broadcast, monkeypatch, order
):
    monkeypatch.setattr(stored, "MIN_BUCKET_BYTES", 0)
    bronze_df = read_table(spark, odd_tables, FETCHED_COMMENTS)
    load_silver(bronze_df, warehouse.silver, scorer)
    rebuilt_df = warehouse.silver.read()

    initial_df, *incremental_dfs = [
        bronze_df.filter(F.pmod(F.xxhash64("*"), F.lit(3)) == part) for part in order
    ]
    load_silver(initial_df, warehouse.silver, scorer)
    for batch_df in incremental_dfs:
        merge_into_silver(batch_df, warehouse.silver, scorer)
    assert_same_rows(
        warehouse.silver.read().drop("processed_at"), rebuilt_df.drop("processed_at")
    )


def test_merge_looks_up_stored_text_only_for_tied_or_superseding_fetches(
    spark, warehouse, scorer, monkeypatch
):
    load_silver(
        make_bronze_df(spark, *map(fetch, ["loses", "ties", "wins"])),
        warehouse.silver,
        scorer,
    )
    lookups = []
    original_read = warehouse.silver.read_matching
    monkeypatch.setattr(
        warehouse.silver,
        "read_matching",
        lambda ids: lookups.append(collect_sorted_rows(ids)) or original_read(ids),
    )
    incoming = [
        fetch("loses", like_count=None),
        fetch("ties", text="great"),
        fetch("wins", like_count=2),
        fetch("new"),
    ]

    result = merge_into_silver(
        make_bronze_df(spark, *incoming), warehouse.silver, scorer
    )

    assert lookups[1:] == [[("ties",)], [("ties",), ("wins",)]]
    assert result.counts == {"inserted": 1, "updated": 2, "scored": 2}
