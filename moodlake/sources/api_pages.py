"""Parse and flatten saved comment thread and video search responses from the video site's API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from moodlake.functions.instants import format_iso_timestamp
from moodlake.functions.json_values import as_int32, as_string
from moodlake.operators.json_objects import parse_json_objects
from moodlake.schemas import STRING, struct_of

# Items are parsed individually so that one malformed item does not invalidate the whole page.
THREAD_BODY_SCHEMA = struct_of(items=ArrayType(STRING), error=STRING)
THREAD_ITEM_SCHEMA = struct_of(
    id=STRING,
    snippet=struct_of(
        topLevelComment=struct_of(
            snippet=struct_of(
                authorDisplayName=STRING,
                textDisplay=STRING,
                publishedAt=STRING,
                likeCount=VariantType(),
            )
        )
    ),
)
THREAD_PAGING_SCHEMA = struct_of(nextPageToken=VariantType())


def parse_thread_pages(pages: DataFrame) -> DataFrame:
    """Parse each response into its `items` and an `outcome` of 'ok', 'error' or 'unreadable'."""
    outcome = (
        F.when(~F.col("is_object"), "unreadable")
        .when(F.col("error").isNotNull(), "error")
        .otherwise("ok")
    )
    parsed = parse_json_objects(pages, F.col("body"), THREAD_BODY_SCHEMA)
    return parsed.select("video_id", "fetched_at", "items", outcome.alias("outcome"))


def extract_thread_comments(parsed_pages: DataFrame) -> DataFrame:
    """Return one comment record per item in the successful responses. A missing like count defaults to 0."""
    items = (
        parsed_pages.filter(F.col("outcome") == "ok")
        .withColumn("fetched_at", format_iso_timestamp(F.col("fetched_at")))
        .select("video_id", "fetched_at", F.explode("items").alias("item"))
    )
    comment = F.col("snippet.topLevelComment.snippet")
    return parse_json_objects(
        items.filter(F.col("item").startswith("{")), F.col("item"), THREAD_ITEM_SCHEMA
    ).select(
        F.col("id").alias("comment_id"),
        "video_id",
        comment["authorDisplayName"].alias("author"),
        comment["textDisplay"].alias("text"),
        comment["publishedAt"].alias("published_at"),
        F.when(comment["likeCount"].isNull(), 0)
        .otherwise(as_int32(comment["likeCount"]))
        .alias("like_count"),
        "fetched_at",
    )


def extract_page_tokens(pages: DataFrame) -> DataFrame:
    """Return each response's pagination tokens: the request's `page_token` and the returned `next_token`."""
    return parse_json_objects(pages, F.col("body"), THREAD_PAGING_SCHEMA).select(
        "response_id",
        "video_id",
        "page_token",
        as_string(F.col("nextPageToken")).alias("next_token"),
    )


def explode_search_hits(pages: DataFrame) -> DataFrame:
    """Return one row per video hit with its page's ID and fetch time. `hit_no` is 1-based and counts null elements."""
    return (
        pages.select(
            "search_id", "fetched_at", F.posexplode("hits").alias("position", "hit")
        )
        .filter(F.col("hit").isNotNull())
        .select(
            "search_id",
            "fetched_at",
            (F.col("position") + 1).alias("hit_no"),
            F.col("hit.id.video_id").alias("video_id"),
            F.col("hit.snippet.title").alias("title"),
            F.col("hit.snippet.channel_title").alias("channel"),
            F.col("hit.snippet.published_at").alias("published_at"),
            F.col("hit.snippet").isNotNull().alias("has_snippet"),
        )
    )
