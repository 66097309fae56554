"""Queries that apply the text and timestamp functions to every Bronze record in `data_dir` to preview Silver values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions import text
from moodlake.functions.entities import unescape_html
from moodlake.functions.instants import parse_iso_timestamp
from moodlake.schemas import FETCHED_COMMENTS
from moodlake.sources.tables import read_table


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publish and fetch times as raw strings and parsed timestamps.

    Inputs are ISO 8601 and default to UTC without an offset. Invalid values become null instead of failing the job.
    """
    return read_table(spark, data_dir, FETCHED_COMMENTS).select(
        "comment_id",
        "published_at",
        "fetched_at",
        parse_iso_timestamp(F.col("published_at")).alias("published_time"),
        parse_iso_timestamp(F.col("fetched_at")).alias("fetched_time"),
    )


def html_unescape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode HTML character references in each comment, since the source delivers comments as display HTML."""
    bronze_df = read_table(spark, data_dir, FETCHED_COMMENTS)
    return bronze_df.select(
        "comment_id", unescape_html(F.col("text")).alias("text_decoded")
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's text cleaned for model input, along with its length.

    Decodes character references, strips tags, links, mentions and hashtags, and normalizes whitespace and case.
    """
    bronze_df = read_table(spark, data_dir, FETCHED_COMMENTS)
    cleaned_df = bronze_df.select(
        "comment_id", text.clean_text(F.col("text")).alias("text_cleaned")
    )
    return cleaned_df.withColumn("text_length", F.length("text_cleaned"))


def detect_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag comments that contain a URL. Uses the raw text because cleaning removes links."""
    bronze_df = read_table(spark, data_dir, FETCHED_COMMENTS)
    return bronze_df.select("comment_id", text.has_url(F.col("text")).alias("has_url"))
