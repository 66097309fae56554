"""Publish comments from saved comment-thread API responses to the message log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.operators.counting import observe_counts
from moodlake.plans.job_report import JobReport, log_job_report
from moodlake.sources.api_pages import parse_thread_pages, extract_thread_comments


def publish_comments(pages: DataFrame, send: Callable[[DataFrame], None]) -> JobReport:
    """Publish one message per comment, skipping error responses and responses that cannot be parsed.

    `send` is `send_to_topic` or `send_to_folder` with its destination already bound.
    """
    parsed_pages, response_counts = observe_counts(
        parse_thread_pages(pages),
        errors=F.count_if(F.col("outcome") == "error"),
        unreadable=F.count_if(F.col("outcome") == "unreadable"),
    )
    comments, message_counts = observe_counts(extract_thread_comments(parsed_pages))
    send(comments)
    return log_job_report(
        "collect",
        responses_read=response_counts["rows"],
        error_responses=response_counts["errors"],
        unreadable_responses=response_counts["unreadable"],
        messages_sent=message_counts["rows"],
    )
