"""Bronze layer: every message with a comment ID, typed but otherwise unmodified."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.functions.instants import parse_iso_timestamp, run_timestamp
from moodlake.operators.counting import observe_counts
from moodlake.plans.job_report import JobReport, log_job_report
from moodlake.schemas import QUARANTINE
from moodlake.sources.messages import (
    RECORD_FIELDS,
    get_accepted_messages,
    decode_messages,
)
from moodlake.sources.stored import StoredTable


def load_bronze(
    messages: DataFrame, bronze: StoredTable, run_time: datetime | None = None
) -> JobReport:
    """Overwrite Bronze from the full message log. Skip the write if the log is empty."""
    if messages.isEmpty():
        return log_job_report(
            "bronze", bronze.spec.name, messages_read=0, records_written=0
        )
    messages, counts = observe_counts(messages)
    records = get_accepted_messages(messages).select(
        *RECORD_FIELDS, run_timestamp(run_time).alias("processed_at")
    )
    written = bronze.replace(records)
    return log_job_report(
        "bronze",
        bronze.spec.name,
        messages_read=counts["rows"],
        records_written=written.count,
    )


def faulty_messages(messages: DataFrame) -> DataFrame:
    """Return messages that Bronze drops or loads with invalid fields, with their first error and raw payload."""
    reason = (
        F.when(F.coalesce(F.length("payload"), F.lit(0)) == 0, "empty_payload")
        .when(~F.col("is_object"), "not_json_object")
        .when(F.col("comment_id").isNull(), "missing_comment_id")
        .when(F.col("video_id").isNull(), "missing_video_id")
        .when(parse_iso_timestamp(F.col("published_at")).isNull(), "bad_published_at")
        .when(F.col("likes_given") & F.col("like_count").isNull(), "bad_like_count")
    )
    classified = decode_messages(messages).withColumns(
        {"reason": reason, "dropped": F.col("comment_id").isNull()}
    )
    return classified.filter(F.col("reason").isNotNull()).select(QUARANTINE.columns)


def quarantine_messages(messages: DataFrame, quarantine: StoredTable) -> JobReport:
    """Overwrite the quarantine table so that invalid messages can be inspected and replayed."""
    invalid_messages, counts = observe_counts(
        faulty_messages(messages), dropped=F.count_if("dropped")
    )
    written = quarantine.replace(invalid_messages)
    return log_job_report(
        "quarantine",
        quarantine.spec.name,
        faulty_messages=written.count,
        dropped=counts["dropped"],
    )
