"""Gold layer: a star schema with one sentiment fact per comment and time, video and author dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.functions.sentiment import sentiment_columns
from moodlake.operators.joins import lookup_join, null_safe_join, star_join
from moodlake.operators.keys import next_free_key, fill_missing_keys, with_surrogate_key
from moodlake.plans.dimensions import (
    build_author_dimension,
    author_total_aggs,
    build_new_video_rows,
    time_dimension,
    time_key,
    video_dimension,
)
from moodlake.plans.job_report import JobReport, log_job_report
from moodlake.plans.warehouse import StoredStar, Warehouse
from moodlake.schemas import DIM_AUTHOR, DIM_TIME, DIM_VIDEO, FACT_SENTIMENT
from moodlake.session import run_concurrently
from moodlake.sources.scratch import ScratchSpace

_TABLES = [spec.name for spec in (DIM_TIME, DIM_VIDEO, DIM_AUTHOR, FACT_SENTIMENT)]
_STAR_INPUT_COLUMNS = [
    "comment_id",
    "video_id",
    "author",
    "published_at",
    "like_count",
    "emotion_label",
    "emotion_score",
]


def build_sentiment_facts(
    comments: DataFrame, videos: DataFrame, authors: DataFrame, first_key: int = 0
) -> DataFrame:
    """Build one fact per comment. Dimensions must be read from storage, or their keys may differ from those written."""
    key_lookups = {
        "video_id": videos.select("video_id", "video_sk"),
        "author": authors.select(F.col("author_name").alias("author"), "author_sk"),
    }
    with_keys = star_join(
        comments.select(_STAR_INPUT_COLUMNS), key_lookups, ["comment_id"]
    )
    facts = with_keys.withColumns(
        {
            "time_sk": time_key(F.col("published_at")),
            "confidence": F.col("emotion_score"),
            **sentiment_columns(),
        }
    )
    return with_surrogate_key(facts, "sentiment_sk", first=first_key).select(
        FACT_SENTIMENT.columns
    )


def load_gold(comments: DataFrame, warehouse: Warehouse) -> JobReport:
    """Rebuild all four Gold tables together from Silver. Skip the load if Silver is empty."""
    if comments.select("comment_id").isEmpty():
        return log_job_report(
            "gold", *_TABLES, silver_rows=0, times=0, videos=0, authors=0
        )
    star = warehouse.next_star()
    times, videos, authors = run_concurrently(
        warehouse.spark,
        [
            lambda: star.times.replace(time_dimension(comments)),
            lambda: star.videos.replace(video_dimension(comments)),
            lambda: star.authors.replace(build_author_dimension(comments)),
        ],
    )
    facts = star.facts.replace(
        build_sentiment_facts(comments, videos.rows, authors.rows)
    )
    return log_job_report(
        "gold",
        *_TABLES,
        silver_rows=facts.count,
        times=times.count,
        videos=videos.count,
        authors=authors.count,
    )


def load_gold_incremental(comments: DataFrame, star: StoredStar) -> JobReport:
    """Load comments that are not yet in the fact table, preserving existing keys and facts.

    Facts are written last, and author totals are recomputed from facts rather than incremented, so an interrupted
    or repeated load never double-counts. The report's `changes` are the upserted author rows.
    """
    spark = comments.sparkSession
    facts = star.facts.read_or_empty()
    existing_videos = star.videos.read_or_empty()
    with ScratchSpace(spark) as scratch:
        new_comments = scratch.materialize(
            _filter_new_rows(comments.select(_STAR_INPUT_COLUMNS), facts, "comment_id")
        )
        times, videos, authors, first_key = run_concurrently(
            spark,
            [
                lambda: star.times.append(
                    _filter_new_rows(
                        time_dimension(new_comments),
                        star.times.read_or_empty(),
                        "time_sk",
                    )
                ),
                lambda: star.videos.append(
                    fill_missing_keys(
                        build_new_video_rows(new_comments, existing_videos),
                        "video_sk",
                        existing_videos,
                    )
                ),
                lambda: star.authors.merge(
                    _recompute_author_totals(
                        new_comments, star.authors.read_or_empty(), facts, scratch
                    )
                ),
                lambda: next_free_key(facts, "sentiment_sk"),
            ],
        )
        new_facts = star.facts.append(
            build_sentiment_facts(
                new_comments, star.videos.read(), authors.rows, first_key
            )
        )
    return log_job_report(
        "gold extension",
        *_TABLES,
        changes=authors.rows,
        new_facts=new_facts.count,
        new_times=times.count,
        new_videos=videos.count,
        changed_authors=authors.count,
    )


def _filter_new_rows(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is not in `existing`. Semi-joining first avoids shuffling a large table for a small load."""
    return incoming.join(
        existing.join(incoming.select(key), key, "left_semi"), key, "left_anti"
    )


def _recompute_author_totals(
    new_comments: DataFrame,
    existing: DataFrame,
    facts: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build dimension rows for the authors in `new_comments`, aggregating those comments and their existing facts."""
    new_likes = new_comments.select(F.col("author").alias("author_name"), "like_count")
    author_names = new_likes.select("author_name").distinct()
    matched_authors = scratch.materialize(
        null_safe_join(
            existing.select("author_name", "author_sk"),
            author_names,
            ["author_name"],
            "left_semi",
        )
    )
    # Facts with a null author have a null key. Use -1, which is never a valid key, as a sentinel on both join sides.
    fact_keys = matched_authors.withColumn(
        "author_sk",
        F.when(F.col("author_name").isNull(), -1).otherwise(F.col("author_sk")),
    )
    existing_likes = lookup_join(
        facts.fillna({"author_sk": -1}),
        fact_keys,
        ["author_sk"],
        ["sentiment_sk"],
        "inner",
    )
    likes = new_likes.unionByName(existing_likes.select(new_likes.columns))

    authors = null_safe_join(
        likes.groupBy("author_name").agg(*author_total_aggs()),
        matched_authors,
        ["author_name"],
    )
    return fill_missing_keys(authors, "author_sk", existing)
