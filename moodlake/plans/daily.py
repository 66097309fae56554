"""Statistics per video and UTC date, with jobs to upsert, append, refresh and reconcile the daily tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.instants import run_timestamp, utc_date, week_start
from moodlake.functions.numbers import rounded_ratio
from moodlake.functions.sentiment import SENTIMENTS, sentiment_label
from moodlake.functions.text import lowercase
from moodlake.operators.counting import ObservedCounts, observe_counts, total
from moodlake.operators.joins import lookup_join
from moodlake.operators.keys import has_null_key
from moodlake.operators.ordered import number_rows
from moodlake.plans.job_report import JobReport, log_job_report
from moodlake.schemas import DAILY_VIDEO_STATS, ROUNDED_MEAN_TYPE
from moodlake.sources.scratch import ScratchSpace
from moodlake.sources.stored import StoredTable

DAY_KEY = list(DAILY_VIDEO_STATS.key)
MEASURES = ["total_comments", "avg_likes", "avg_length", "url_count"]


def rounded_average(value_sum: Column, count: Column) -> Column:
    return rounded_ratio(value_sum, count, ROUNDED_MEAN_TYPE.scale).cast(
        ROUNDED_MEAN_TYPE
    )


def sentiment_count_aggs(label: Column) -> list[Column]:
    """Return aggregates that count a group's positive, negative and neutral comments."""
    return [
        F.count_if(label == name).cast("int").alias(f"{name}_count")
        for name in SENTIMENTS
    ]


def add_date_and_text_length(comments: DataFrame) -> DataFrame:
    """Add `comment_date` and `text_length`, reusing an existing `text_length` to avoid reading the text column."""
    if "text_length" not in comments.columns:
        comments = comments.withColumn("text_length", F.length("text_cleaned"))
    return comments.withColumn("comment_date", utc_date(F.col("published_at")))


def daily_measure_aggs(rounded: bool = True) -> list[Column]:
    """Return the aggregates for `MEASURES`, to apply to the output of `add_date_and_text_length`."""

    def mean(column: str) -> Column:
        return (
            rounded_average(F.sum(column), F.count(column))
            if rounded
            else F.avg(column)
        )

    return [
        F.count("*").cast("int").alias("total_comments"),
        mean("like_count").alias("avg_likes"),
        mean("text_length").alias("avg_length"),
        F.count_if("has_url").cast("int").alias("url_count"),
    ]


def aggregate_daily_stats(comments: DataFrame) -> DataFrame:
    """Compute comment count, URL count, mean likes and mean length per video and date, including null keys."""
    return (
        add_date_and_text_length(comments).groupBy(DAY_KEY).agg(*daily_measure_aggs())
    )


def aggregate_daily_sentiment(comments: DataFrame) -> DataFrame:
    """Aggregate like `aggregate_daily_stats`, with unrounded means and a count for each sentiment."""
    return (
        add_date_and_text_length(comments)
        .groupBy(DAY_KEY)
        .agg(
            *daily_measure_aggs(rounded=False), *sentiment_count_aggs(sentiment_label())
        )
    )


def _drop_null_keys(daily_stats: DataFrame) -> tuple[DataFrame, ObservedCounts]:
    """Drop rows with a null key, observing total `comments` and the dropped `keyless_days` and `keyless_comments`."""
    is_null_key = has_null_key(DAILY_VIDEO_STATS)
    daily_stats, counts = observe_counts(
        daily_stats,
        comments=F.sum("total_comments"),
        keyless_days=F.count_if(is_null_key),
        keyless_comments=F.sum(F.when(is_null_key, F.col("total_comments"))),
    )
    return daily_stats.filter(~is_null_key), counts


def upsert_daily_stats(
    comments: DataFrame, table: StoredTable, run_time: datetime | None = None
) -> JobReport:
    """Recompute daily statistics and upsert them by key. Existing rows with no matching comments are unchanged.

    The report's `changes` include an `action` column, either 'inserted' or 'updated'.
    """
    daily_stats, counts = _drop_null_keys(aggregate_daily_stats(comments))
    existing_keys, existing_counts = observe_counts(
        table.read_or_empty().select(*DAY_KEY, F.lit("updated").alias("action"))
    )
    changes = daily_stats.join(existing_keys, DAY_KEY, "left").fillna(
        {"action": "inserted"}
    )
    changes, change_counts = observe_counts(
        changes, inserted=F.count_if(F.col("action") == "inserted")
    )
    written = table.merge(changes.withColumn("created_at", run_timestamp(run_time)))
    return log_job_report(
        "daily",
        table.spec.name,
        changes=written.rows,
        comments_read=counts["comments"],
        comments_without_key=counts["keyless_comments"],
        days_written=written.count,
        table_rows=existing_counts["rows"] + change_counts["inserted"],
    )


def append_daily_stats(
    comments: DataFrame, table: StoredTable, run_time: datetime | None = None
) -> JobReport:
    """Append daily statistics for new keys, sorted by video ID (case-insensitive) and date.

    The report's `changes` include each row's 1-based `sort_position`.
    """
    daily_stats, counts = _drop_null_keys(aggregate_daily_stats(comments))
    with ScratchSpace(table.spark) as scratch:
        new_stats = scratch.materialize(
            daily_stats.join(table.read_or_empty(), DAY_KEY, "left_anti")
        )
        with_sort_key = new_stats.withColumn("folded_id", lowercase(F.col("video_id")))
        numbered = number_rows(
            with_sort_key,
            "sort_position",
            ["folded_id", "comment_date", "video_id"],
            scratch,
        )
        written = table.append(
            numbered.drop("folded_id").withColumn("created_at", run_timestamp(run_time))
        )
    return _build_append_report(
        "daily append", table, written.rows, written.count, counts
    )


def append_daily_sentiment(comments: DataFrame, table: StoredTable) -> JobReport:
    """Append daily sentiment statistics for new keys, creating the table if it does not exist."""
    table.create()
    daily_stats, counts = _drop_null_keys(aggregate_daily_sentiment(comments))
    written = table.append(daily_stats.join(table.read(), DAY_KEY, "left_anti"))
    return _build_append_report(
        "daily sentiment", table, written.rows, written.count, counts
    )


def _build_append_report(
    job: str,
    table: StoredTable,
    appended_rows: DataFrame,
    appended_count: int,
    counts: ObservedCounts,
) -> JobReport:
    return log_job_report(
        job,
        table.spec.name,
        changes=appended_rows,
        appended=appended_count,
        refused_for_null_key=counts["keyless_days"],
        refused_for_existing_key=counts["rows"]
        - counts["keyless_days"]
        - appended_count,
    )


def refresh_stale_daily_stats(
    comments: DataFrame, table: StoredTable, run_time: datetime | None = None
) -> JobReport:
    """Recompute rows with late-arriving comments: those fetched after the row was written or at an unknown time.

    The report's `changes` include the `late_comments` count and the `old_total`.
    """
    existing = table.read().select(
        *DAY_KEY, "created_at", F.col("total_comments").alias("old_total")
    )
    is_late = F.coalesce(F.col("fetched_at") > F.col("created_at"), F.lit(True))
    refreshed_stats = (
        lookup_join(
            add_date_and_text_length(comments),
            existing,
            DAY_KEY,
            ["comment_id"],
            "inner",
        )
        .groupBy(*DAY_KEY, "old_total")
        .agg(*daily_measure_aggs(), F.count_if(is_late).alias("late_comments"))
        .filter(F.col("late_comments") > 0)
    )
    written = table.merge(
        refreshed_stats.withColumn("created_at", run_timestamp(run_time))
    )
    return log_job_report(
        "daily refresh",
        table.spec.name,
        changes=written.rows,
        days_refreshed=written.count,
    )


def reconcile_daily_stats(comments: DataFrame, existing: DataFrame) -> DataFrame:
    """Return mismatches between stored and recomputed statistics, marked 'missing', 'vanished' or 'different'."""

    def nest_measures(daily_stats: DataFrame, alias: str) -> DataFrame:
        return daily_stats.select(*DAY_KEY, F.struct(*MEASURES).alias(alias))

    recomputed = aggregate_daily_stats(comments).filter(
        ~has_null_key(DAILY_VIDEO_STATS)
    )
    expected, actual = F.col("fresh"), F.col("old")
    status = (
        F.when(actual.isNull(), "missing")
        .when(expected.isNull(), "vanished")
        .otherwise("different")
    )
    changed_columns = F.concat_ws(
        ",",
        *[F.when(~expected[name].eqNullSafe(actual[name]), name) for name in MEASURES],
    )
    return (
        nest_measures(recomputed, "fresh")
        .join(nest_measures(existing, "old"), DAY_KEY, "full")
        .filter(~expected.eqNullSafe(actual))
        .select(
            *DAY_KEY,
            status.alias("status"),
            actual["total_comments"].alias("stored_total"),
            expected["total_comments"].alias("fresh_total"),
            F.when(status == "different", changed_columns).alias("changed_columns"),
        )
    )


def aggregate_weekly_stats(daily_stats: DataFrame) -> DataFrame:
    """Roll daily rows up to weeks starting on Monday, summing counts and taking the unweighted mean of averages."""
    return daily_stats.groupBy(
        "video_id", week_start(F.col("comment_date")).alias("week_start")
    ).agg(
        F.count("*").alias("days"),
        F.sum("total_comments").alias("total_comments"),
        *[
            F.try_divide(F.sum(name).cast("double"), F.count(name)).alias(name)
            for name in ("avg_likes", "avg_length")
        ],
        F.sum("url_count").alias("url_count"),
    )


def get_latest_daily_stats(daily_stats: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most recent rows of a daily table with its total row count, as a post-load check."""
    latest = daily_stats.orderBy(F.desc("comment_date"), "video_id").limit(limit)
    return latest.select(
        *DAY_KEY, *MEASURES, total(daily_stats, F.count("*")).alias("table_rows")
    )
