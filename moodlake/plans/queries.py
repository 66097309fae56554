"""Entry points that run each warehouse job once on the tables in `data_dir` and return its output.

Input files are never modified. Jobs write to a new folder under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.plans import daily, dimensions
from moodlake.plans.archive import archive_bronze, summarize_archive_by_date
from moodlake.plans.backfill import switch_model, compare_predictions
from moodlake.plans.bronze import load_bronze, quarantine_messages
from moodlake.plans.collection import publish_comments
from moodlake.plans.gold import load_gold_incremental, load_gold
from moodlake.plans.medallion import build_daily_overview, run_steps
from moodlake.plans.retention import purge_comments, summarize_purge, get_purge_targets
from moodlake.plans.runs import RunLog
from moodlake.plans.silver import (
    COMMENT_COLUMNS,
    import_into_silver,
    get_latest_fetches,
    load_silver,
    merge_into_silver,
)
from moodlake.plans.star import Star, audit_star, compare_author_dimensions
from moodlake.plans.warehouse import Warehouse
from moodlake.reports.catalog import get_latest_listings
from moodlake.schemas import (
    DAILY_STATS,
    DAILY_VIDEO_STATS,
    EMOTION_MODEL,
    FETCHED_COMMENTS,
    KNOWN_VIDEOS,
    SCORED_COMMENTS,
    SEARCH_PAGES,
    STAR_AUTHORS,
    STAR_FACTS,
    STAR_TIMES,
    STAR_VIDEOS,
    THREAD_PAGES,
    TOPIC_MESSAGES,
)
from moodlake.scoring import Scorer
from moodlake.scoring.language_model import HubModel, LanguageModel, LanguageModelScorer
from moodlake.scoring.word_weights import WordWeightScorer
from moodlake.session import run_concurrently
from moodlake.sources.messages import (
    RECORD_FIELDS,
    decode_messages,
    read_log_folder,
    send_to_folder,
)
from moodlake.sources.scratch import new_folder
from moodlake.sources.stored import StoredTable
from moodlake.sources.tables import read_table

# Boundary between the initial and the incremental batch in the incremental jobs.
DEFAULT_CUT_OFF = datetime(2026, 1, 15, tzinfo=timezone.utc)

# Comments that were last fetched before this are purged.
DEFAULT_RETENTION_START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def collect_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the comments in saved thread responses as JSON messages, and read them back.

    This is the producer for the message log. Error and malformed responses are counted and skipped. A page that was
    saved twice is published twice, and deduplicated in Silver.
    """
    folder = new_folder(spark, "messages")
    publish_comments(
        read_table(spark, data_dir, THREAD_PAGES), partial(send_to_folder, path=folder)
    )
    return decode_messages(read_log_folder(spark, folder)).select(RECORD_FIELDS)


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Bronze from the message log: one typed record per message with a comment ID.

    Nothing is cleaned or deduplicated, so downstream layers can always be rebuilt from Bronze. A like count that is
    not a 32-bit integer becomes null and the record is kept.
    """
    bronze = Warehouse.in_shared_folder(spark).bronze
    load_bronze(read_table(spark, data_dir, TOPIC_MESSAGES), bronze)
    return bronze.read_or_empty().select(RECORD_FIELDS)


def bronze_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive Bronze records by fetch date, dropping redelivered duplicates, and summarize each date.

    Every distinct fetch is kept, so the archive can be used in place of Bronze. An unparseable fetch time gives a
    null date.
    """
    bronze = read_table(spark, data_dir, FETCHED_COMMENTS)
    archive = Warehouse.in_shared_folder(spark).archive
    archive_bronze(bronze, archive)
    return summarize_archive_by_date(bronze, archive.read())


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that Bronze drops or loads with invalid fields, so that the producer can be fixed.

    Returns one row per invalid message, with its first validation error and whether it was dropped. The stored table
    also includes the payload.
    """
    quarantine = Warehouse.in_shared_folder(spark).quarantine
    quarantine_messages(read_table(spark, data_dir, TOPIC_MESSAGES), quarantine)
    return quarantine.read().drop("payload")


def dedup_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch of each comment, with its row count before deduplication.

    Comments are refetched as their likes and text change. All values come from the same top-ranked row.
    """
    latest = get_latest_fetches(
        read_table(spark, data_dir, FETCHED_COMMENTS), F.count("*").alias("copies")
    )
    return latest.select(*RECORD_FIELDS, "copies")


def silver_load(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Build Silver from the Bronze records, by default with the word-weight classifier.

    Returns one row per comment, cleaned, typed and scored. Predictions are stored, so downstream jobs do not need
    the model.
    """
    silver = Warehouse.in_shared_folder(spark).silver
    scorer = scorer or WordWeightScorer(read_table(spark, data_dir, EMOTION_MODEL))
    load_silver(read_table(spark, data_dir, FETCHED_COMMENTS), silver, scorer)
    return silver.read().select(COMMENT_COLUMNS)


def silver_transformer_load(
    spark: SparkSession, data_dir: str, model: LanguageModel | None = None
) -> DataFrame:
    """Build Silver with a language model, by default the pretrained one. Executors must be able to load it."""
    return silver_load(spark, data_dir, LanguageModelScorer(model or HubModel()))


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Build Silver from the records ingested before `cut_off`, then upsert the rest.

    Scoring is the expensive part of a rebuild, so a merge scores only new or changed text. For each row, `action` is
    'inserted', 'updated' or 'kept', and `scored_now` indicates whether the merge scored it.
    """
    initial_batch, incremental_batch = _split_at_cut_off(
        read_table(spark, data_dir, FETCHED_COMMENTS), "processed_at", cut_off
    )
    silver = Warehouse.in_shared_folder(spark).silver
    scorer = WordWeightScorer(read_table(spark, data_dir, EMOTION_MODEL))
    load_silver(initial_batch, silver, scorer)
    annotated = silver.read_with_notes(
        merge_into_silver(incremental_batch, silver, scorer).changes,
        action="kept",
        scored_now=False,
    )
    return annotated.select(*COMMENT_COLUMNS, "action", "scored_now")


def _split_at_cut_off(
    rows: DataFrame, timestamp_col: str, cut_off: datetime
) -> tuple[DataFrame, DataFrame]:
    timestamp = F.col(timestamp_col)
    return rows.filter(timestamp < cut_off), rows.filter(
        (timestamp >= cut_off) | timestamp.isNull()
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: one row per distinct publish time, with its key and UTC calendar attributes."""
    return dimensions.time_dimension(read_table(spark, data_dir, SCORED_COMMENTS))


def dim_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the video dimension: one row per commented video, with its surrogate key and placeholder metadata."""
    return dimensions.video_dimension(read_table(spark, data_dir, SCORED_COMMENTS))


def dim_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the author dimension: comment and like aggregates per display name, keyed by descending comment count."""
    return dimensions.build_author_dimension(
        read_table(spark, data_dir, SCORED_COMMENTS)
    )


def gold_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, and return the facts joined to the time, video and author dimensions.

    The star schema serves dashboards and SQL users. A foreign key is null where the comment's source value is null.
    """
    return (
        _build_star(spark, data_dir)
        .joined()
        .select(
            *(
                "comment_id",
                "sentiment_sk",
                "time_sk",
                "video_sk",
                "author_sk",
                "time_value",
                "video_id",
            ),
            *(
                "author_name",
                "sentiment_label",
                "sentiment_score",
                "emotion_label",
                "confidence",
                "like_count",
            ),
        )
    )


def wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, and denormalize it to one row per comment for tools that cannot join.

    A comment without a time, video or author has nulls in all columns of that dimension.
    """
    return _build_star(spark, data_dir).wide_view(
        read_table(spark, data_dir, SCORED_COMMENTS)
    )


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a stored star schema for integrity violations caused by interrupted or repeated loads.

    Returns one row per surrogate key column. Orphan facts drop out of reports, duplicate keys double-count facts,
    and a natural key with two surrogate keys splits its totals.
    """
    tables = {
        spec.key[0]: read_table(spark, data_dir, spec)
        for spec in (STAR_TIMES, STAR_VIDEOS, STAR_AUTHORS)
    }
    return audit_star(Star(read_table(spark, data_dir, STAR_FACTS), tables))


def _build_star(spark: SparkSession, data_dir: str) -> Star:
    warehouse = Warehouse.in_shared_folder(spark)
    load_gold(read_table(spark, data_dir, SCORED_COMMENTS), warehouse)
    return Star.read(warehouse.star())


def gold_incremental_load(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Build the star schema from comments fetched before `cut_off`, add the rest, and return the effect on authors.

    Unlike a full rebuild, this preserves surrogate keys, so exported keys stay valid.
    """
    initial_batch, incremental_batch = _split_at_cut_off(
        read_table(spark, data_dir, SCORED_COMMENTS), "fetched_at", cut_off
    )
    warehouse = Warehouse.in_shared_folder(spark)
    load_gold(initial_batch, warehouse)
    before = Star.read(warehouse.star())
    load_gold_incremental(incremental_batch, warehouse.star())
    return compare_author_dimensions(before, Star.read(warehouse.star()))


def dim_video_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new videos and metadata from search results into a copy of the known videos.

    A title or channel from the search results overwrites the stored one. No video is deleted or rekeyed. A video
    with several surrogate keys keeps them all, and is returned with the smallest.
    """
    videos = Warehouse.in_shared_folder(spark).star().videos
    before = videos.replace(read_table(spark, data_dir, KNOWN_VIDEOS)).rows
    catalog = get_latest_listings(read_table(spark, data_dir, SEARCH_PAGES))
    dimensions.merge_video_details(
        read_table(spark, data_dir, SCORED_COMMENTS), catalog, videos
    )
    return dimensions.with_previous_keys(
        dimensions.deduplicate_videos(videos.read()), before
    )


def daily_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment count, URL count, average likes and average length per video and UTC date.

    Comments with a null video ID or publish time form their own groups, so the totals cover all comments.
    """
    return daily.aggregate_daily_stats(read_table(spark, data_dir, SCORED_COMMENTS))


def daily_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed stats into a copy of the daily table, and return it with each row's merge action.

    Rows are overwritten rather than incremented, so the job is idempotent. Existing rows that no longer have any
    comments are kept.
    """
    table = _copy_daily_table(spark, data_dir)
    report = daily.upsert_daily_stats(
        read_table(spark, data_dir, SCORED_COMMENTS), table
    )
    return table.read_with_notes(report.changes, action="kept").drop("created_at")


def daily_stats_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the missing rows to a copy of the daily table, and return them in their sort order.

    Use this for tables whose published metrics are immutable: a row whose key already exists is rejected.
    """
    report = daily.append_daily_stats(
        read_table(spark, data_dir, SCORED_COMMENTS), _copy_daily_table(spark, data_dir)
    )
    return report.changes.drop("created_at")


def daily_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the rows with late-arriving comments in a copy of the daily table, and return them.

    A comment is late if it was fetched after its daily row was written. Other rows are not rewritten.
    """
    table = _copy_daily_table(spark, data_dir)
    report = daily.refresh_stale_daily_stats(
        read_table(spark, data_dir, SCORED_COMMENTS), table
    )
    return report.changes.select(
        *daily.DAY_KEY, *daily.MEASURES, "late_comments", "old_total"
    )


def _copy_daily_table(spark: SparkSession, data_dir: str) -> StoredTable:
    table = Warehouse.in_shared_folder(spark).daily
    table.replace(read_table(spark, data_dir, DAILY_STATS))
    return table


def daily_sentiment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table that also counts positive, negative and neutral comments, with unrounded averages."""
    table = Warehouse.in_shared_folder(spark).daily_sentiment
    daily.append_daily_sentiment(read_table(spark, data_dir, SCORED_COMMENTS), table)
    return table.read()


def daily_stats_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between the stored daily table and Silver, to preview what a reload would change.

    The status is 'missing' (only in Silver), 'vanished' (only in the table) or 'different' (see `changed_columns`).
    """
    return daily.reconcile_daily_stats(
        read_table(spark, data_dir, SCORED_COMMENTS),
        read_table(spark, data_dir, DAILY_STATS),
    )


def daily_regroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored daily table by video and week, so that weekly reports do not have to scan comments.

    Averages are unweighted: each day counts equally, regardless of its comment count.
    """
    return daily.aggregate_weekly_stats(read_table(spark, data_dir, DAILY_STATS))


def daily_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent rows of the stored daily table and its row count, as a post-load sanity check."""
    return daily.get_latest_daily_stats(read_table(spark, data_dir, DAILY_STATS))


def model_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver and the star schema, rescore both with the word-weight model, and compare predictions per fact.

    The `outcome` is 'first_label', 'sentiment_changed', 'emotion_changed' or 'same_label'. The previous predictions
    are saved.
    """
    warehouse = _build_warehouse_from_scored(spark, data_dir)
    before = warehouse.star().facts.read_or_empty()
    switch_model(
        warehouse,
        WordWeightScorer(read_table(spark, data_dir, EMOTION_MODEL)),
        "word_weights",
    )
    return compare_predictions(before, warehouse.star().facts.read_or_empty())


def retention_purge(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_RETENTION_START
) -> DataFrame:
    """Load Silver, the star schema and the daily table, then purge the comments fetched before `cut_off`.

    Returns one summary row per table. Author and daily rows that lose only some of their comments count as corrected.
    """
    warehouse = _build_warehouse_from_scored(spark, data_dir)
    daily.upsert_daily_stats(warehouse.silver.read(), warehouse.daily)
    before = [table.read_or_empty() for table in get_purge_targets(warehouse)]
    purge_comments(warehouse, cut_off)
    return summarize_purge(get_purge_targets(warehouse), before)


def _build_warehouse_from_scored(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.in_shared_folder(spark)
    scored = read_table(spark, data_dir, SCORED_COMMENTS)
    run_concurrently(
        spark,
        [
            lambda: import_into_silver(scored, warehouse.silver),
            lambda: load_gold(scored, warehouse),
        ],
    )
    return warehouse


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the message log, and return the daily table with sentiment counts.

    The metrics come from the daily table and the sentiment counts from the star schema, so they agree only if the
    whole load is consistent.
    """
    return build_daily_overview(_build_warehouse_from_log(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the message log, and return the row counts from the run log.

    The counts show at which step rows were dropped, deduplicated or aggregated.
    """
    return (
        RunLog(_build_warehouse_from_log(spark, data_dir)).row_counts().drop("run_id")
    )


def _build_warehouse_from_log(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.in_shared_folder(spark)
    scorer = WordWeightScorer(read_table(spark, data_dir, EMOTION_MODEL))
    run_steps(warehouse, log=read_table(spark, data_dir, TOPIC_MESSAGES), scorer=scorer)
    return warehouse
