"""Ingestion quality checks: message log integrity, API pagination, late-arriving data and refetches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions.instants import (
    DAY,
    SECOND,
    parse_iso_timestamp,
    periods_between,
    utc_date,
)
from moodlake.operators.counting import total
from moodlake.operators.graphs import find_nearest_seeds
from moodlake.operators.joins import lookup_join
from moodlake.operators.ordered import SlicedWindow
from moodlake.operators.quantiles import exact_percentiles
from moodlake.operators.ranking import max_row_per_group
from moodlake.sources.api_pages import (
    parse_thread_pages,
    extract_page_tokens,
    explode_search_hits,
)
from moodlake.sources.messages import decode_messages
from moodlake.sources.scratch import ScratchSpace, materialize

PREVIEW_LENGTH = 60

# Offsets are aggregated in nested blocks. They are unique, so each block holds at most 2^16 rows from the level below.
_OFFSET_BLOCK_BITS = (16, 32, 48)


def preview_messages(log: DataFrame, limit: int = 3) -> DataFrame:
    """Preview the first `limit` messages, with the log's total message count on each row."""
    return decode_messages(log.orderBy("shard", "msg_offset").limit(limit)).select(
        "shard",
        "msg_offset",
        "author",
        F.left("text", F.lit(PREVIEW_LENGTH)).alias("text_start"),
        total(log, F.count("*")).alias("total_messages"),
    )


def audit_shards(log: DataFrame) -> DataFrame:
    """Report offset gaps and duplicate payload counts per shard."""
    return _find_offset_gaps(log).join(_count_duplicate_payloads(log), "shard")


def _find_offset_gaps(log: DataFrame) -> DataFrame:
    """Find offset gaps within each block and then between blocks, since a shard is too large for one task."""
    offset = F.col("msg_offset")
    ranges = log.select(
        "shard",
        F.lit(1).alias("messages"),
        offset.alias("first_offset"),
        offset.alias("last_offset"),
        F.lit(0).alias("gaps"),
        F.lit(0).alias("largest_gap"),
    )
    for bits in _OFFSET_BLOCK_BITS:
        ranges = _merge_offset_ranges(
            ranges.withColumn("block", F.shiftright("first_offset", bits)), "block"
        )
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")
    return _merge_offset_ranges(ranges).select(
        "shard",
        "messages",
        "first_offset",
        "last_offset",
        "gaps",
        missing.alias("missing_offsets"),
        "largest_gap",
    )


def _merge_offset_ranges(ranges: DataFrame, *group_cols: str) -> DataFrame:
    previous_end = F.lag("last_offset").over(
        Window.partitionBy("shard", *group_cols).orderBy("first_offset")
    )
    return (
        ranges.withColumn("gap", F.col("first_offset") - previous_end - 1)
        .groupBy("shard", *group_cols)
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gaps") + F.count_if(F.col("gap") > 0)).alias("gaps"),
            F.greatest(F.max("largest_gap"), F.max("gap")).alias("largest_gap"),
        )
    )


def _digest(column: str) -> Column:
    """Hash a column with SHA-256 so that long values can be compared without shuffling them."""
    return F.unhex(F.sha2(column, 256))


def _count_duplicate_payloads(log: DataFrame) -> DataFrame:
    payload_counts = log.groupBy(_digest("payload").alias("digest"), "shard").agg(
        F.count("*").alias("copies"), F.min("appended_at").alias("first_at")
    )
    has_original = (
        F.row_number().over(Window.partitionBy("digest").orderBy("first_at", "shard"))
        == 1
    )
    resent = F.when(F.col("digest").isNull(), 0).otherwise(
        F.col("copies") - has_original.cast("int")
    )
    return (
        payload_counts.withColumn("resent", resent)
        .groupBy("shard")
        .agg(F.sum("resent").alias("resent"))
    )


def compute_collection_coverage(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Return request counts, item counts and a collection `status` for each listed or requested video."""
    listings = (
        explode_search_hits(searches)
        .filter(F.col("video_id").isNotNull())
        .select("video_id")
    )
    responses = parse_thread_pages(pages).select(
        "video_id", "outcome", F.array_size("items").alias("items")
    )
    outcome = F.col("outcome")
    requests = F.col("requests")
    failed = F.col("failed_requests")
    status = (
        F.when(requests == 0, "not_requested")
        .when(failed == requests, "failed")
        .when(failed > 0, "partly_failed")
        .otherwise("collected")
    )
    return (
        listings.unionByName(responses, allowMissingColumns=True)
        .groupBy("video_id")
        .agg(
            F.count_if(outcome.isNull()).alias("listings"),
            F.count(outcome).alias("requests"),
            F.count_if(outcome != "ok").alias("failed_requests"),
            F.zeroifnull(F.sum(F.when(outcome == "ok", F.col("items")))).alias("items"),
        )
        .withColumn("status", status)
    )


def resolve_page_order(pages: DataFrame) -> DataFrame:
    """Resolve each response's page number and first page (null if unreachable), and flag missing next pages.

    Graph nodes are page tokens rather than responses, so a page retried many times produces one edge instead
    of one for every pair of duplicates.
    """

    def token_node(token_col: str) -> Column:
        return F.when(
            F.col(token_col).isNotNull(),
            F.struct("video_id", F.col(token_col).alias("token")),
        )

    edges = materialize(
        extract_page_tokens(pages).select(
            "response_id",
            "video_id",
            token_node("page_token").alias("source"),
            token_node("next_token").alias("target"),
        )
    )
    is_first = F.col("source").isNull()
    has_next = F.col("target").isNotNull()
    second_pages = (
        edges.filter(is_first & has_next)
        .select("target", "response_id")
        .toDF("node", "origin")
    )
    reachable = find_nearest_seeds(
        edges.select("source", "target").dropna(), second_pages
    )
    requested = edges.select(
        F.col("source").alias("target"), F.lit(True).alias("requested")
    ).distinct()

    with_origin = lookup_join(
        edges,
        reachable.withColumnRenamed("node", "source"),
        ["source"],
        ["response_id"],
    )
    return lookup_join(
        with_origin, requested, ["target"], ["response_id"], keys_from=edges
    ).select(
        "response_id",
        "video_id",
        F.when(is_first, 1).otherwise(F.col("steps") + 2).cast("int").alias("page_no"),
        F.when(is_first, F.col("response_id"))
        .otherwise(F.col("origin"))
        .alias("first_response_id"),
        (has_next & F.col("requested").isNull()).alias("next_missing"),
    )


def compute_fetch_lag(comments: DataFrame) -> DataFrame:
    """Compute fetch lag percentiles in seconds per publish date, and count negative lags and lags over one day."""
    lag, count = F.col("lag"), F.col("count")
    histogram = (
        comments.dropna(subset=["published_at", "fetched_at"])
        .groupBy(
            utc_date(F.col("published_at")).alias("comment_date"),
            periods_between(F.col("published_at"), F.col("fetched_at"), SECOND).alias(
                "lag"
            ),
        )
        .count()
    )
    return exact_percentiles(
        histogram,
        ["comment_date"],
        "lag",
        percents={"median_lag": 50, "p95_lag": 95, "max_lag": 100},
        sums={
            "comments": count,
            "skewed_count": F.when(lag < 0, count).otherwise(0),
            "late_count": F.when(lag > DAY // SECOND, count).otherwise(0),
        },
    )


def summarize_refetch_changes(bronze: DataFrame) -> DataFrame:
    """Summarize like count changes and edits for comments with more than one distinct fetch timestamp."""
    fetched_at = F.col("fetched_at")
    likes = F.col("like_count").cast("long")
    likes_ts = F.when(likes.isNotNull(), fetched_at)
    parsed = bronze.withColumn("fetched_at", parse_iso_timestamp(fetched_at)).filter(
        fetched_at.isNotNull()
    )
    deduped = max_row_per_group(
        parsed, ["comment_id", "fetched_at"], ["like_count", "text"]
    )
    # A digest is never empty, so empty bytes are a safe sentinel for null text.
    snapshots = materialize(
        deduped.withColumn("text", F.coalesce(_digest("text"), F.lit(b"")))
    )
    return (
        snapshots.groupBy("comment_id")
        .agg(
            F.count("*").alias("snapshots"),
            F.min(fetched_at).alias("first_fetch"),
            F.max(fetched_at).alias("last_fetch"),
            F.when(
                F.count(likes) > 1,
                F.max_by(likes, likes_ts) - F.min_by(likes, likes_ts),
            ).alias("like_gain"),
        )
        .filter(F.col("snapshots") > 1)
        .join(_count_edits(snapshots.drop("like_count")), "comment_id", "left")
        .fillna({"edits": 0})
    )


def _count_edits(snapshots: DataFrame) -> DataFrame:
    """Count text changes per comment. Only the few comments with multiple distinct texts need to be sorted."""
    window = SlicedWindow(["comment_id"], ["fetched_at"])
    text = F.col("text")
    with ScratchSpace(snapshots.sparkSession) as scratch:
        edited_ids = (
            snapshots.groupBy("comment_id")
            .agg((F.min(text) != F.max(text)).alias("varies"))
            .filter("varies")
        )
        edited = lookup_join(
            snapshots,
            scratch.materialize(edited_ids),
            ["comment_id"],
            ["fetched_at"],
            "left_semi",
        )
        with_previous = window.lag(window.cut(edited), "previous", text)
    return with_previous.groupBy("comment_id").agg(
        F.count_if(text != F.col("previous")).alias("edits")
    )
