"""Silver layer: one row per comment, from its latest fetch, cleaned, typed and scored."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.instants import parse_iso_timestamp, run_timestamp
from moodlake.functions.sentiment import sentiment_columns
from moodlake.functions.text import clean_text, has_url
from moodlake.operators.counting import observe_counts
from moodlake.operators.ranking import max_row_per_group
from moodlake.plans.job_report import JobReport, log_job_report
from moodlake.schemas import SILVER
from moodlake.scoring import Scorer
from moodlake.session import run_concurrently
from moodlake.sources.scratch import ScratchSpace
from moodlake.sources.stored import StoredTable

# Ranking order for the fetches of a comment. The columns after `fetched_at` break ties deterministically.
FETCH_ORDER = ("fetched_at", "like_count", "text", "video_id", "author", "published_at")

# The language that the emotion model expects. No language detection is performed.
LANGUAGE = "en"

# Silver columns, excluding load metadata.
COMMENT_COLUMNS = [
    name for name in SILVER.columns if name not in ("processed_at", "published_text")
]


def get_latest_fetches(bronze: DataFrame, *aggs: Column) -> DataFrame:
    """Return each comment's top-ranked fetch, with `fetched_at` as a timestamp and `aggs` over all its rows."""
    parsed = bronze.withColumn("fetched_at", parse_iso_timestamp(F.col("fetched_at")))
    return max_row_per_group(parsed, ["comment_id"], FETCH_ORDER, *aggs)


def get_newer_fetches(
    bronze: DataFrame, table: StoredTable, scratch: ScratchSpace
) -> DataFrame:
    """Return the latest fetches that are new or outrank the stored row, which is included as the `stored` struct."""
    existing = _read_matching_stored_rows(bronze, table, scratch).select(
        "comment_id", F.struct("*").alias("stored")
    )
    joined = get_latest_fetches(bronze).join(existing, "comment_id", "left")
    stored_names = {"published_at": "published_text"}
    stored_sort_key = F.struct(
        *[
            F.col("stored")[stored_names.get(name, name)].alias(name)
            for name in FETCH_ORDER
        ]
    )
    return joined.filter(
        F.col("stored").isNull() | (F.struct(*FETCH_ORDER) > stored_sort_key)
    )


def _read_matching_stored_rows(
    bronze: DataFrame, table: StoredTable, scratch: ScratchSpace
) -> DataFrame:
    """Read the stored rows that match the incoming comments, leaving the text columns null unless they are needed.

    Text accounts for most of the table's size, and fetch time and like count nearly always determine the ranking.
    Raw text is read only to break ties. Cleaned text, which determines whether the stored prediction is still valid,
    is read only where the incoming fetch may replace the stored row.
    """
    sort_prefix = F.struct(*FETCH_ORDER[:2])
    parsed = bronze.withColumn("fetched_at", parse_iso_timestamp(F.col("fetched_at")))
    incoming = parsed.groupBy("comment_id").agg(F.max(sort_prefix).alias("arriving"))
    text_read_conditions = {
        "text": F.col("arriving") == sort_prefix,
        "text_cleaned": F.col("arriving") >= sort_prefix,
    }
    without_text = table.read_matching(bronze.select("comment_id")).drop(
        *text_read_conditions
    )
    matched = without_text = scratch.materialize(
        without_text.join(incoming, "comment_id")
    )
    for name in (name for name in text_read_conditions if name in table.spec.columns):
        texts = table.read_matching(
            without_text.filter(text_read_conditions[name]).select("comment_id")
        ).select("comment_id", name)
        matched = matched.join(texts, "comment_id", "left")
    return matched.select(table.spec.columns)


def clean_fetches(fetches: DataFrame) -> DataFrame:
    """Add the cleaned text, its length, the URL flag and the language, and parse `published_at` as a timestamp."""
    derived_cols = {
        "text_cleaned": clean_text(F.col("text")),
        "has_url": has_url(F.col("text")),
        "language": F.lit(LANGUAGE),
        "published_text": F.col("published_at"),
        "published_at": parse_iso_timestamp(F.col("published_at")),
    }
    return fetches.withColumns(derived_cols).withColumn(
        "text_length", F.length("text_cleaned")
    )


def _finalize_silver_rows(
    scored: DataFrame, run_time: datetime | None, *extra_cols: str
) -> DataFrame:
    enriched = scored.withColumns(
        {**sentiment_columns(), "processed_at": run_timestamp(run_time)}
    )
    return enriched.select(*SILVER.columns, *extra_cols)


def load_silver(
    bronze: DataFrame,
    silver: StoredTable,
    scorer: Scorer,
    run_time: datetime | None = None,
) -> JobReport:
    """Rebuild Silver from all Bronze records, using a single shuffle and scoring each comment once."""
    rows = _finalize_silver_rows(
        scorer.score(clean_fetches(get_latest_fetches(bronze)), F.col("text_cleaned")),
        run_time,
    )
    write_result, bronze_count = run_concurrently(
        silver.spark, [lambda: silver.replace(rows, partitioned=True), bronze.count]
    )
    return log_job_report(
        "silver",
        silver.spec.name,
        bronze_rows=bronze_count,
        silver_rows=write_result.count,
    )


def import_into_silver(
    scored: DataFrame, silver: StoredTable, run_time: datetime | None = None
) -> JobReport:
    """Overwrite Silver with externally cleaned and scored comments whose raw text is no longer available."""
    derived_cols = {
        "text_length": F.length("text_cleaned"),
        "language": F.lit(LANGUAGE),
    }
    conformed = scored.withColumns(
        {
            **derived_cols,
            **dict.fromkeys(["text", "published_text"], F.lit(None).cast("string")),
        }
    )
    return log_job_report(
        "silver import",
        silver.spec.name,
        silver_rows=silver.replace(_finalize_silver_rows(conformed, run_time)).count,
    )


def merge_into_silver(
    bronze: DataFrame,
    silver: StoredTable,
    scorer: Scorer,
    run_time: datetime | None = None,
) -> JobReport:
    """Upsert newly ingested Bronze records into Silver, scoring only new comments and changed cleaned text.

    The merge is idempotent and independent of batch order: the result matches a full rebuild by `load_silver`. The
    report's changes include `action` ('inserted' or 'updated') and `scored_now`.
    """
    with ScratchSpace(silver.spark) as scratch:
        return _upsert_newer_fetches(
            get_newer_fetches(bronze, silver, scratch), silver, scorer, run_time
        )


def _upsert_newer_fetches(
    newer_fetches: DataFrame,
    silver: StoredTable,
    scorer: Scorer,
    run_time: datetime | None,
) -> JobReport:
    needs_scoring = F.col("scored_now")
    changes = clean_fetches(newer_fetches).withColumns(
        {
            "action": F.when(F.col("stored").isNull(), "inserted").otherwise("updated"),
            "scored_now": ~F.col("text_cleaned").eqNullSafe(
                F.col("stored.text_cleaned")
            ),
        }
    )
    prediction_cols = {
        name: F.when(needs_scoring, F.col(name)).otherwise(F.col("stored")[name])
        for name in ("emotion_label", "emotion_score")
    }
    scored = scorer.score(
        changes, F.when(needs_scoring, F.col("text_cleaned"))
    ).withColumns(prediction_cols)
    rows, counts = observe_counts(
        _finalize_silver_rows(scored, run_time, "action", "scored_now"),
        inserted=F.count_if(F.col("action") == "inserted"),
        scored=F.count_if(needs_scoring),
    )
    write_result = silver.merge(rows)
    return log_job_report(
        "silver merge",
        silver.spec.name,
        changes=write_result.rows,
        inserted=counts["inserted"],
        updated=write_result.count - counts["inserted"],
        scored=counts["scored"],
    )
