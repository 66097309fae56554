"""Schemas, keys and column length limits for every table the jobs read or write."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from moodlake.functions.sentiment import EMOTIONS

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
ROUNDED_MEAN_TYPE = DecimalType(12, 2)

# Maximum lengths of the warehouse's text columns, in code points. Unlisted columns are unbounded.
COLUMN_WIDTHS = {
    "comment_id": 255,
    "video_id": 255,
    "author": 255,
    "author_name": 255,
    "title": 255,
    "channel": 255,
    "category": 255,
    "language": 10,
    "sentiment_label": 20,
    "emotion_label": 20,
}


def struct_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, warehouse primary key and storage layout.

    `bucketed` buckets the table by its key, which must be non-null, so that a merge shuffles only the new rows.
    `partitioned_by` writes one directory per value. It must name the last column and is for overwrite-only tables.
    `sorted_by` names a column to sort each file by on overwrite or merge, so that filters on it can skip pages.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    bucketed: bool = False
    partitioned_by: str | None = None
    sorted_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def widths(self) -> dict[str, int]:
        return {
            name: COLUMN_WIDTHS[name] for name in self.columns if name in COLUMN_WIDTHS
        }


# Input tables. Keys reflect the warehouse's constraints, which the source data may violate.

TOPIC_MESSAGES = TableSpec(
    "topic_messages",
    struct_of(msg_offset=LONG, shard=LONG, appended_at=TIMESTAMP, payload=BinaryType()),
    key=("shard", "msg_offset"),
)

THREAD_PAGES = TableSpec(
    "thread_pages",
    struct_of(
        response_id=LONG,
        video_id=STRING,
        page_token=STRING,
        fetched_at=TIMESTAMP,
        body=STRING,
    ),
    key=("response_id",),
)

SEARCH_HIT_SCHEMA = struct_of(
    id=struct_of(video_id=STRING),
    snippet=struct_of(title=STRING, channel_title=STRING, published_at=STRING),
)

SEARCH_PAGES = TableSpec(
    "search_pages",
    struct_of(
        search_id=LONG,
        search_text=STRING,
        fetched_at=TIMESTAMP,
        hits=ArrayType(SEARCH_HIT_SCHEMA),
    ),
    key=("search_id",),
)

COMMENT_RECORD_SCHEMA = struct_of(
    comment_id=STRING,
    video_id=STRING,
    author=STRING,
    text=STRING,
    published_at=STRING,
    like_count=INT,
    fetched_at=STRING,
)

FETCHED_COMMENTS = TableSpec(
    "fetched_comments",
    StructType([*COMMENT_RECORD_SCHEMA.fields, StructField("processed_at", TIMESTAMP)]),
    key=("comment_id",),
)

EMOTION_SCORES = TableSpec(
    "emotion_scores",
    struct_of(
        comment_id=STRING,
        emotion_label=STRING,
        emotion_score=DOUBLE,
        scored_at=TIMESTAMP,
    ),
    key=("comment_id",),
)

SCORED_COMMENTS = TableSpec(
    "scored_comments",
    struct_of(
        comment_id=STRING,
        video_id=STRING,
        author=STRING,
        text_cleaned=STRING,
        published_at=TIMESTAMP,
        like_count=INT,
        has_url=BOOLEAN,
        emotion_label=STRING,
        emotion_score=DOUBLE,
        fetched_at=TIMESTAMP,
    ),
    key=("comment_id",),
)

REVIEW_LABELS = TableSpec(
    "review_labels",
    struct_of(
        review_id=LONG, comment_id=STRING, emotion_label=STRING, reviewed_at=TIMESTAMP
    ),
    key=("review_id",),
)

DAILY_STATS = TableSpec(
    "daily_stats",
    struct_of(
        video_id=STRING,
        comment_date=DATE,
        total_comments=INT,
        avg_likes=ROUNDED_MEAN_TYPE,
        avg_length=ROUNDED_MEAN_TYPE,
        url_count=INT,
        created_at=TIMESTAMP,
    ),
    key=("video_id", "comment_date"),
)

KNOWN_VIDEOS = TableSpec(
    "known_videos",
    struct_of(
        video_sk=LONG, video_id=STRING, title=STRING, channel=STRING, category=STRING
    ),
    key=("video_sk",),
)

STAR_FACTS = TableSpec(
    "star_facts",
    struct_of(
        sentiment_sk=LONG,
        comment_id=STRING,
        time_sk=LONG,
        video_sk=LONG,
        author_sk=LONG,
    ),
    key=("sentiment_sk",),
)

STAR_TIMES = TableSpec(
    "star_times", struct_of(time_sk=LONG, time_value=TIMESTAMP), key=("time_sk",)
)

STAR_VIDEOS = TableSpec(
    "star_videos", struct_of(video_sk=LONG, video_id=STRING), key=("video_sk",)
)

STAR_AUTHORS = TableSpec(
    "star_authors", struct_of(author_sk=LONG, author_name=STRING), key=("author_sk",)
)

EMOTION_LEXICON = TableSpec(
    "emotion_lexicon", struct_of(word=STRING, emotion_label=STRING)
)

EMOTION_MODEL = TableSpec(
    "emotion_model",
    struct_of(word=STRING, **{f"w_{emotion}": DOUBLE for emotion in EMOTIONS}),
    key=("word",),
)

INPUT_TABLES = (
    TOPIC_MESSAGES,
    THREAD_PAGES,
    SEARCH_PAGES,
    FETCHED_COMMENTS,
    EMOTION_SCORES,
    SCORED_COMMENTS,
    REVIEW_LABELS,
    DAILY_STATS,
    KNOWN_VIDEOS,
    STAR_FACTS,
    STAR_TIMES,
    STAR_VIDEOS,
    STAR_AUTHORS,
    EMOTION_LEXICON,
    EMOTION_MODEL,
)

# Output tables.

BRONZE = TableSpec("bronze_comments", FETCHED_COMMENTS.schema)

BRONZE_ARCHIVE = TableSpec(
    "bronze_archive",
    StructType([*BRONZE.schema, StructField("fetch_date", DATE)]),
    partitioned_by="fetch_date",
)

QUARANTINE = TableSpec(
    "quarantined_messages",
    struct_of(
        shard=LONG,
        msg_offset=LONG,
        reason=STRING,
        dropped=BOOLEAN,
        payload=BinaryType(),
    ),
    key=("shard", "msg_offset"),
)

# `published_text` is the raw `published_at` string. It is the final tie-breaker when deduplicating fetches of a
# comment, so a merge needs it to compare an incoming record with the existing one.
SILVER = TableSpec(
    "silver_comments",
    struct_of(
        comment_id=STRING,
        video_id=STRING,
        author=STRING,
        text=STRING,
        text_cleaned=STRING,
        published_at=TIMESTAMP,
        like_count=INT,
        text_length=INT,
        has_url=BOOLEAN,
        language=STRING,
        sentiment_label=STRING,
        sentiment_score=DOUBLE,
        emotion_label=STRING,
        emotion_score=DOUBLE,
        fetched_at=TIMESTAMP,
        processed_at=TIMESTAMP,
        published_text=STRING,
    ),
    key=("comment_id",),
    bucketed=True,
)

# Silver as published to a database, without the merge-only `published_text` column.
PUBLISHED_SILVER = TableSpec(SILVER.name, SILVER.schema[:-1], key=SILVER.key)

# Snapshot of Silver's predictions before switching to another model.
PREVIOUS_VERDICTS = TableSpec(
    "previous_verdicts", EMOTION_SCORES.schema[:-1], key=SILVER.key
)

DIM_TIME = TableSpec(
    "dim_time",
    struct_of(
        time_sk=LONG,
        time_value=TIMESTAMP,
        hour=INT,
        day_of_week=INT,
        is_weekend=BOOLEAN,
        month=INT,
        year=INT,
        week_of_year=INT,
    ),
    key=("time_sk",),
)

DIM_VIDEO = TableSpec("dim_video", KNOWN_VIDEOS.schema, key=("video_sk",))

DIM_AUTHOR = TableSpec(
    "dim_author",
    struct_of(
        author_sk=LONG,
        author_name=STRING,
        total_comments=LONG,
        avg_likes=DOUBLE,
        max_likes=INT,
    ),
    key=("author_sk",),
)

FACT_SENTIMENT = TableSpec(
    "fact_sentiment",
    struct_of(
        sentiment_sk=LONG,
        comment_id=STRING,
        time_sk=LONG,
        video_sk=LONG,
        author_sk=LONG,
        sentiment_label=STRING,
        sentiment_score=DOUBLE,
        emotion_label=STRING,
        confidence=DOUBLE,
        like_count=INT,
    ),
    key=("sentiment_sk",),
)

DAILY_VIDEO_STATS = TableSpec(
    "daily_video_stats",
    DAILY_STATS.schema,
    key=DAILY_STATS.key,
    sorted_by="comment_date",
)

DAILY_SENTIMENT_STATS = TableSpec(
    "daily_sentiment_stats",
    struct_of(
        video_id=STRING,
        comment_date=DATE,
        total_comments=INT,
        avg_likes=DOUBLE,
        avg_length=DOUBLE,
        url_count=INT,
        positive_count=INT,
        negative_count=INT,
        neutral_count=INT,
    ),
    key=DAILY_STATS.key,
)
