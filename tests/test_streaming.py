"""Tests that each stream's output matches batch SQL over the full input, regardless of arrival order or failures."""

import random
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from moodlake import schemas
from moodlake.sources import stored
from moodlake.sources.tables import stream_table
from moodlake.streaming import queries, sql
from moodlake.streaming.daily import DailyStatistics
from moodlake.streaming.layers import BronzeIngest
from moodlake.streaming.sessions import AuthorSessions
from moodlake.streaming.verdict_join import PredictionJoin
from tests.building import (
    add_input_file,
    make_bronze_df,
    make_comment,
    make_comments_df,
    fetch,
    make_df,
    utc,
)
from tests.comparing import assert_matches_sql, get_query_plan, collect_sorted_rows
from tests.failing import failing_writes
from tests.odd_tables import generate_edge_case_rows

STREAMING_SOURCES = [
    schemas.TOPIC_MESSAGES,
    schemas.FETCHED_COMMENTS,
    schemas.EMOTION_SCORES,
    schemas.SCORED_COMMENTS,
]

# Maps each streaming query to the last table it writes in a micro-batch.
LAST_WRITTEN_TABLES = {
    "stream_silver_upsert": "silver_comments",
    "stream_daily_stats": "daily_sums",
    "stream_sentiment_windows": "sentiment_windows",
    "stream_score_join": "seen_verdicts",
    "stream_author_sessions": "author_sessions",
    "stream_video_kpis": "video_figures",
}


@pytest.fixture
def arrive(tmp_path):
    """Return a function that writes a given third of the edge-case rows as input, out of event-time order."""
    tables = generate_edge_case_rows(seed=1)
    add_input_file(tmp_path, schemas.EMOTION_MODEL, tables[schemas.EMOTION_MODEL])
    for rows in tables.values():
        random.Random(0).shuffle(rows)

    def add_batch(batch_index):
        for spec in STREAMING_SOURCES:
            add_input_file(tmp_path, spec, tables[spec][batch_index::3])

    return add_batch


@pytest.mark.parametrize("name", LAST_WRITTEN_TABLES)
def test_stream_recovers_from_mid_batch_failure(
    spark, tmp_path, arrive, monkeypatch, name
):
    monkeypatch.setattr(stored, "COMPACT_AT_FOLDERS", 2)
    monkeypatch.setattr(stored, "MIN_BUCKET_BYTES", 0)

    def run_stream():
        return getattr(queries, name)(spark, tmp_path, root=str(tmp_path / "state"))

    arrive(0)
    run_stream()
    arrive(1)
    with failing_writes(LAST_WRITTEN_TABLES[name]), pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        run_stream()
    arrive(2)
    assert_matches_sql(run_stream(), getattr(sql, name.upper()), tmp_path)


def test_bronze_ingests_each_message_exactly_once_across_restarts(
    spark, tmp_path, arrive
):
    job = BronzeIngest(spark, str(tmp_path / "state"))
    arrive(0)
    arrive(1)
    query = job.start(
        stream_table(spark, tmp_path, schemas.TOPIC_MESSAGES, files_per_batch=1),
        every="1 second",
    )
    query.processAllAvailable()
    query.stop()
    arrive(2)
    for _ in range(2):
        job.start(
            stream_table(spark, tmp_path, schemas.TOPIC_MESSAGES)
        ).awaitTermination()
    assert_matches_sql(
        job.read().drop("processed_at"), sql.STREAM_BRONZE_INGEST, tmp_path
    )


def test_small_update_writes_one_file_regardless_of_state_store_count(
    spark, odd_tables
):
    assert len(queries.stream_sentiment_windows(spark, odd_tables).inputFiles()) == 1


def test_newer_fetch_retracts_stale_daily_aggregate_and_replay_is_idempotent(
    spark, tmp_path
):
    job = DailyStatistics(spark, str(tmp_path))
    job.apply(
        make_bronze_df(spark, fetch("a", video_id="wrong"), fetch("b", like_count=4)),
        "first",
    )
    for _ in range(2):
        job.apply(
            make_bronze_df(spark, fetch("a", fetched_at="2026-02-01", like_count=2)),
            "second",
        )
    assert collect_sorted_rows(
        job.read().select("video_id", "total_comments", "avg_likes")
    ) == [("v1", 2, 3)]


def test_late_comment_merges_two_sessions_and_replay_is_idempotent(spark, tmp_path):
    def make_batch_df(*times):
        return make_comments_df(
            spark,
            *[
                make_comment(
                    time, video_id=time[:2], published_at=utc(f"2026-01-05 {time}")
                )
                for time in times
            ],
        )

    job = AuthorSessions(spark, str(tmp_path))
    job.apply(make_batch_df("10:00", "11:00", "11:30:00.000001"), "first")
    assert job.read().count() == 3
    for _ in range(2):
        job.apply(make_batch_df("10:30"), "second")
    assert collect_sorted_rows(
        job.read().select("session_end", "comments", "videos")
    ) == [
        (utc("2026-01-05 11:00"), 3, 2),
        (utc("2026-01-05 11:30:00.000001"), 1, 1),
    ]


def make_messages_and_predictions(spark, offsets_and_times=(), prediction_times=()):
    """Build a DataFrame of messages and predictions for one comment at the given times on a single day."""
    messages = [
        (0, offset, "a", utc(f"2026-01-05 {time}"), None, None, None)
        for offset, time in offsets_and_times
    ]
    predictions = [
        (None, None, "a", None, "joy", 0.5, utc(f"2026-01-05 {time}"))
        for time in prediction_times
    ]
    columns = "shard long, msg_offset long, comment_id string, appended_at timestamp, emotion_label string"
    return make_df(
        spark,
        messages + predictions,
        f"{columns}, emotion_score double, scored_at timestamp",
    )


@pytest.fixture
def pushed_filters(configure, monkeypatch):
    """Capture pushed-down filters from each Parquet write's plan and return a function that joins them as a string."""
    configure("spark.sql.maxMetadataStringLength", 1000)
    filters = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        filters.extend(
            re.findall(
                r"PushedFilters: \[(.*?)\], ReadSchema", get_query_plan(writer._df)
            )
        )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return lambda: " ".join(filters)


def test_skewed_join_key_is_distributed_across_tasks(spark, configure, tmp_path):
    configure("spark.sql.shuffle.partitions", 16)
    job = PredictionJoin(spark, str(tmp_path))
    job.apply(
        make_messages_and_predictions(
            spark, enumerate(["10:00"] * 2000), ["10:30"] * 2000
        ).coalesce(1),
        "flood",
    )
    output_df = spark.read.parquet(*map(str, tmp_path.glob("matched_verdicts/*")))
    rows_per_file = [
        count for _, count in output_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 4_000_000 and max(rows_per_file) < 4_000_000 / 4


def test_late_rows_are_joined_with_time_filter_pushdown(
    spark, tmp_path, pushed_filters
):
    job = PredictionJoin(spark, str(tmp_path))
    job.apply(
        make_messages_and_predictions(
            spark, [(1, "08:00"), (2, "20:00")], ["03:00", "03:00:01"]
        ),
        "first",
    )
    job.apply(make_messages_and_predictions(spark, [(3, "02:00")], ["09:00"]), "late")
    joined_rows = collect_sorted_rows(job.read().select("msg_offset", "scored_at"))
    assert joined_rows == [
        (1, utc("2026-01-05 09:00")),
        (2, None),
        (3, utc("2026-01-05 03:00")),
    ]
    assert (
        "LessThanOrEqual(scored_at," in pushed_filters()
        and "GreaterThanOrEqual(appended_at," in pushed_filters()
    )


def test_sessions_are_extended_with_time_filter_pushdown(
    spark, tmp_path, pushed_filters
):
    job = AuthorSessions(spark, str(tmp_path))
    for batch_id, time in enumerate(["11:00", "20:00", "10:30", "11:30", "10:00"]):
        job.apply(
            make_comments_df(
                spark,
                make_comment(
                    time, video_id=time, published_at=utc(f"2026-01-05 {time}")
                ),
            ),
            f"batch{batch_id}",
        )
    assert collect_sorted_rows(job.read().select("comments", "videos")) == [
        (1, 1),
        (4, 4),
    ]
    assert (
        "GreaterThanOrEqual(session_end," in pushed_filters()
        and "GreaterThanOrEqual(slot," in pushed_filters()
    )
