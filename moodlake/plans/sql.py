"""DuckDB SQL reference implementations of this package's queries, used as an independent check of the Spark code.

Statements whose names end in `_WITHOUT_KEYS` omit the surrogate keys, which have no fixed values.
"""

from __future__ import annotations

from moodlake.functions.sql import (
    COMMENTS,
    SENTIMENT,
    SENTIMENT_SCORE,
    instant,
    lowercase,
    rounded_mean,
    with_cleaned_text,
)
from moodlake.scoring.sql import model_predictions_sql


def json_object(expr: str) -> str:
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr} END"


MESSAGES = f"""(
    SELECT *, body ->> 'comment_id' AS comment_id, body ->> 'video_id' AS video_id, body ->> 'author' AS author,
           body ->> 'text' AS text, body ->> 'published_at' AS published_at, body ->> 'fetched_at' AS fetched_at,
           json_type(body, '$.like_count') AS likes_type,
           CASE WHEN likes_type LIKE '%BIGINT' THEN try_cast(body ->> 'like_count' AS INTEGER) END AS like_count
    FROM (SELECT *, {json_object("decode(payload)")} AS body FROM topic_messages))"""

LISTINGS = """(
    SELECT search_id, fetched_at, hit_no::INTEGER AS hit_no, hit, hit.id.video_id AS video_id,
           hit.snippet.title AS title, hit.snippet.channel_title AS channel, hit.snippet.published_at AS published_at
    FROM (SELECT *, unnest(hits) AS hit, generate_subscripts(hits, 1) AS hit_no FROM search_pages)
    WHERE hit IS NOT NULL)"""

CATALOG = f"""(
    SELECT video_id, title, channel, {instant("published_at")} AS released_at, min(fetched_at) OVER video AS first_seen,
           fetched_at AS last_seen, count(*) OVER video AS listings
    FROM {LISTINGS} WHERE video_id IS NOT NULL AND hit.snippet IS NOT NULL
    WINDOW video AS (PARTITION BY video_id)
    QUALIFY row_number() OVER (video ORDER BY fetched_at DESC, search_id DESC, hit_no DESC) = 1)"""

RECORD_COLUMNS = (
    "comment_id, video_id, author, text, published_at, like_count, fetched_at"
)

DAILY_MEASURES = f"""count(*)::INTEGER AS total_comments, {rounded_mean("like_count")} AS avg_likes,
    {rounded_mean("length(text_cleaned)")} AS avg_length, (count(*) FILTER (has_url))::INTEGER AS url_count"""

DAILY_SENTIMENTS = ", ".join(
    f"(count(*) FILTER ({SENTIMENT} = '{name}'))::INTEGER AS {name}_count"
    for name in ("positive", "negative", "neutral")
)


def latest_fetches_sql(bronze: str) -> str:
    return f"""(
    SELECT {RECORD_COLUMNS}, count(*) OVER (PARTITION BY comment_id) AS copies
    FROM (SELECT * REPLACE ({instant("fetched_at")} AS fetched_at) FROM {bronze})
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC NULLS LAST, like_count DESC NULLS LAST,
        text DESC NULLS LAST, video_id DESC NULLS LAST, author DESC NULLS LAST, published_at DESC NULLS LAST) = 1)"""


def silver(bronze: str) -> str:
    return f"""(
    WITH cleaned AS MATERIALIZED {with_cleaned_text(latest_fetches_sql(bronze))}
    SELECT comment_id, video_id, author, text, text_cleaned, {instant("published_at")} AS published_at, like_count,
           length(text_cleaned)::INTEGER AS text_length, has_url, 'en' AS language, {SENTIMENT} AS sentiment_label,
           {SENTIMENT_SCORE} AS sentiment_score, emotion_label, emotion_score, fetched_at
    FROM cleaned JOIN {model_predictions_sql("cleaned")} USING (comment_id))"""


def daily_stats_sql(comments: str, measures: str = DAILY_MEASURES) -> str:
    return f"""(
    SELECT video_id, timezone('UTC', published_at)::DATE AS comment_date, {measures}
    FROM {comments} WHERE video_id IS NOT NULL AND published_at IS NOT NULL GROUP BY 1, 2)"""


COLLECT_COMMENTS = f"""
WITH pages AS (SELECT * REPLACE ({json_object("body")} AS body) FROM thread_pages),
items AS (SELECT video_id, fetched_at, unnest(json_extract(body, '$.items[*]')) AS item FROM pages
          WHERE (body ->> 'error') IS NULL),
comments AS (SELECT *, json_extract(item, '$.snippet.topLevelComment.snippet') AS comment FROM items
             WHERE json_type(item) = 'OBJECT')
SELECT item ->> 'id' AS comment_id, video_id, comment ->> 'authorDisplayName' AS author,
       comment ->> 'textDisplay' AS text, comment ->> 'publishedAt' AS published_at,
       if(json_type(comment, '$.likeCount') IS NULL, 0, try_cast(comment ->> 'likeCount' AS INTEGER)) AS like_count,
       replace(strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '') AS fetched_at
FROM comments"""

BRONZE_LOAD = f"SELECT {RECORD_COLUMNS} FROM {MESSAGES} WHERE comment_id IS NOT NULL"

MESSAGE_QUARANTINE = f"""
SELECT shard, msg_offset,
       CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty_payload'
            WHEN body IS NULL THEN 'not_json_object'
            WHEN comment_id IS NULL THEN 'missing_comment_id'
            WHEN video_id IS NULL THEN 'missing_video_id'
            WHEN {instant("published_at")} IS NULL THEN 'bad_published_at'
            WHEN likes_type <> 'NULL' AND like_count IS NULL THEN 'bad_like_count' END AS reason,
       reason IN ('empty_payload', 'not_json_object', 'missing_comment_id') AS dropped
FROM {MESSAGES} WHERE reason IS NOT NULL"""

DEDUP_COMMENTS = f"FROM {latest_fetches_sql('fetched_comments')}"

SILVER_LOAD = f"FROM {silver('fetched_comments')}"

_CUT_OFF = "TIMESTAMPTZ '2026-01-15 00:00:00+00'"
_FIRST_LOAD = latest_fetches_sql(
    f"(FROM fetched_comments WHERE processed_at < {_CUT_OFF})"
)
_FETCH_ORDER = "(fetched_at, like_count, text, video_id, author, published_at)"

SILVER_INCREMENTAL_MERGE = f"""
WITH first_fetch AS (SELECT comment_id, text, {_FETCH_ORDER} AS fields FROM {_FIRST_LOAD}),
final_fetch AS (SELECT comment_id, {_FETCH_ORDER} AS fields FROM {latest_fetches_sql("fetched_comments")})
SELECT silver.*,
       CASE WHEN earlier.comment_id IS NULL THEN 'inserted'
            WHEN earlier.fields IS DISTINCT FROM final_fetch.fields THEN 'updated' ELSE 'kept' END AS action,
       earlier.text_cleaned IS DISTINCT FROM silver.text_cleaned AS scored_now
FROM ({SILVER_LOAD}) silver
JOIN final_fetch ON final_fetch.comment_id = silver.comment_id
LEFT JOIN {with_cleaned_text("first_fetch")} earlier ON earlier.comment_id = silver.comment_id"""

DIM_TIME = f"""
SELECT DISTINCT published_at AS time_value, hour(posted)::INTEGER AS hour,
       (dayofweek(posted) + 1)::INTEGER AS day_of_week, coalesce(isodow(posted) >= 6, false) AS is_weekend,
       month(posted)::INTEGER AS month, year(posted)::INTEGER AS year,
       weekofyear(posted)::INTEGER AS week_of_year, coalesce(epoch_us(posted) + 100000000000000000, 0) AS time_sk
FROM {COMMENTS}"""

DIM_VIDEO_WITHOUT_KEYS = """
SELECT DISTINCT video_id, 'Unknown' AS title, 'Unknown' AS channel, 'General' AS category FROM scored_comments"""

DIM_AUTHOR_WITHOUT_KEYS = """
SELECT author AS author_name, count(*) AS total_comments, avg(like_count) AS avg_likes, max(like_count) AS max_likes
FROM scored_comments GROUP BY author"""

_FACT_COLUMNS = f"sentiment_label, {SENTIMENT_SCORE} AS sentiment_score, emotion_label, emotion_score AS confidence, like_count"

GOLD_STAR_LOAD_WITHOUT_KEYS = f"""
SELECT comment_id, published_at AS time_value, video_id, author AS author_name, {_FACT_COLUMNS} FROM {COMMENTS}"""

GOLD_INCREMENTAL_LOAD_WITHOUT_KEYS = f"""
SELECT author AS author_name, count(*) AS total_comments, avg(like_count) AS avg_likes, max(like_count) AS max_likes,
       CASE count(*) FILTER (fetched_at < {_CUT_OFF})
            WHEN 0 THEN 'inserted' WHEN count(*) THEN 'kept' ELSE 'updated' END AS action,
       count(author) AS facts
FROM scored_comments GROUP BY author"""

WIDE_VIEW = f"""
SELECT comment_id, {_FACT_COLUMNS}, times.* EXCLUDE (time_sk), videos.*,
       author, total_comments, avg_likes, max_likes, text_cleaned
FROM {COMMENTS} comments
LEFT JOIN ({DIM_TIME}) times ON time_value = published_at
LEFT JOIN ({DIM_VIDEO_WITHOUT_KEYS}) videos ON videos.video_id = comments.video_id
LEFT JOIN ({DIM_AUTHOR_WITHOUT_KEYS}) ON author_name = author"""

DIM_VIDEO_MERGE_WITHOUT_KEYS = f"""
WITH stored AS (FROM known_videos QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY video_sk) = 1),
videos AS (SELECT video_id FROM known_videos UNION SELECT video_id FROM scored_comments)
SELECT videos.video_id, video_sk AS previous_sk, coalesce(listed.title, stored.title, 'Unknown') AS title,
       coalesce(listed.channel, stored.channel, 'Unknown') AS channel, coalesce(category, 'General') AS category,
       video_sk IS NULL AS is_new
FROM videos
LEFT JOIN stored ON stored.video_id IS NOT DISTINCT FROM videos.video_id
LEFT JOIN {CATALOG} listed ON listed.video_id = videos.video_id"""

DAILY_VIDEO_STATS = (
    f"SELECT video_id, comment_date, {DAILY_MEASURES} FROM {COMMENTS} GROUP BY 1, 2"
)

DAILY_STATS_UPSERT = f"""
WITH fresh AS {daily_stats_sql("scored_comments")}
SELECT fresh.*, 'updated' AS action FROM fresh SEMI JOIN daily_stats USING (video_id, comment_date)
UNION ALL SELECT fresh.*, 'inserted' FROM fresh ANTI JOIN daily_stats USING (video_id, comment_date)
UNION ALL SELECT * EXCLUDE (created_at), 'kept' FROM daily_stats ANTI JOIN fresh USING (video_id, comment_date)"""

DAILY_STATS_APPEND = f"""
SELECT *, row_number() OVER (ORDER BY {lowercase("video_id")}, comment_date, video_id) AS sort_position
FROM {daily_stats_sql("scored_comments")} ANTI JOIN daily_stats USING (video_id, comment_date)"""

DAILY_LATE_REFRESH = f"""
SELECT video_id, comment_date, {DAILY_MEASURES},
       count(*) FILTER ((fetched_at > created_at) IS NOT false) AS late_comments,
       min(stored.total_comments) AS old_total
FROM {COMMENTS} JOIN daily_stats stored USING (video_id, comment_date)
GROUP BY 1, 2 HAVING late_comments > 0"""

_UNROUNDED_MEASURES = f"""count(*)::INTEGER AS total_comments, avg(like_count) AS avg_likes,
    avg(length(text_cleaned)) AS avg_length, (count(*) FILTER (has_url))::INTEGER AS url_count, {DAILY_SENTIMENTS}"""

DAILY_SENTIMENT_LOAD = f"FROM {daily_stats_sql('scored_comments', _UNROUNDED_MEASURES)}"

_CHANGED_MEASURES = ", ".join(
    f"CASE WHEN fresh.{name} IS DISTINCT FROM stored.{name} THEN '{name}' END"
    for name in ("total_comments", "avg_likes", "avg_length", "url_count")
)

DAILY_STATS_RECONCILE = f"""
SELECT video_id, comment_date,
       CASE WHEN stored.video_id IS NULL THEN 'missing' WHEN fresh.video_id IS NULL THEN 'vanished'
            ELSE 'different' END AS status,
       stored.total_comments AS stored_total, fresh.total_comments AS fresh_total,
       CASE WHEN status = 'different' THEN concat_ws(',', {_CHANGED_MEASURES}) END AS changed_columns
FROM {daily_stats_sql("scored_comments")} fresh FULL JOIN daily_stats stored USING (video_id, comment_date)
WHERE changed_columns IS DISTINCT FROM ''"""

DAILY_REGROUP = """
SELECT video_id, date_trunc('week', comment_date)::DATE AS week_start, count(*) AS days,
       sum(total_comments)::BIGINT AS total_comments, avg(avg_likes) AS avg_likes, avg(avg_length) AS avg_length,
       sum(url_count)::BIGINT AS url_count
FROM daily_stats GROUP BY 1, 2"""

DAILY_LATEST = """
SELECT * EXCLUDE (created_at), count(*) OVER () AS table_rows
FROM daily_stats ORDER BY comment_date DESC, video_id LIMIT 5"""

BRONZE_ARCHIVE = f"""
WITH records AS (SELECT * EXCLUDE (processed_at), min(processed_at) AS landed, count(*) - 1 AS copies
                 FROM fetched_comments GROUP BY ALL)
SELECT timezone('UTC', {instant("fetched_at")})::DATE AS fetch_date, count(*) AS records,
       count(DISTINCT comment_id) AS comments, sum(copies)::BIGINT AS copies_removed,
       min(landed) AS first_landed, max(landed) AS last_landed
FROM records GROUP BY 1"""

MODEL_BACKFILL_WITHOUT_KEYS = f"""
WITH earlier AS (SELECT comment_id, emotion_label AS previous_emotion, {SENTIMENT} AS previous_sentiment
                 FROM scored_comments)
SELECT earlier.*, emotion_label, emotion_score AS confidence, {SENTIMENT} AS sentiment_label,
       {SENTIMENT_SCORE} AS sentiment_score,
       CASE WHEN previous_emotion IS NULL THEN 'first_label'
            WHEN previous_sentiment <> sentiment_label THEN 'sentiment_changed'
            WHEN previous_emotion <> emotion_label THEN 'emotion_changed' ELSE 'same_label' END AS outcome
FROM earlier JOIN {model_predictions_sql("scored_comments")} USING (comment_id)"""


def _purge_summary_sql(
    table: str, key: str, has_totals: bool = False, predicate: str = "true"
) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER (staying = 0) AS rows_deleted,
       count(*) FILTER (staying > 0) AS rows_after,
       CASE WHEN {has_totals} THEN count(*) FILTER (staying > 0 AND staying < held) END AS rows_corrected,
       CASE WHEN {has_totals} THEN coalesce(sum(staying), 0)::BIGINT END AS comments_after
FROM (SELECT count(*) AS held, count(*) FILTER ((fetched_at < '2026-01-01 00:00:00+00') IS NOT true) AS staying
      FROM {COMMENTS} WHERE {predicate} GROUP BY {key})"""


RETENTION_PURGE = " UNION ALL ".join(
    [
        _purge_summary_sql("silver_comments", "comment_id"),
        _purge_summary_sql("fact_sentiment", "comment_id"),
        _purge_summary_sql("dim_time", "published_at"),
        _purge_summary_sql("dim_video", "video_id"),
        _purge_summary_sql("dim_author", "author", True),
        _purge_summary_sql(
            "daily_video_stats",
            "video_id, comment_date",
            True,
            "video_id NOT NULL AND comment_date NOT NULL",
        ),
    ]
)

WAREHOUSE_SETUP = "SELECT * EXCLUDE (created_at), true AS stamped FROM daily_stats WHERE length(video_id) <= 255"

WAREHOUSE_PUBLISH = """
FROM scored_comments
WHERE (greatest(length(comment_id), length(video_id), length(author)) > 255 OR length(emotion_label) > 20
       OR NOT isfinite(emotion_score)) IS NOT true"""

MEDALLION_RUN = f"""
WITH bronze AS ({BRONZE_LOAD})
FROM {daily_stats_sql(silver("bronze"), f"{DAILY_MEASURES}, {DAILY_SENTIMENTS}")}"""

_STAGE_METRICS = [
    ("setup", "tables_created", "range(7)"),
    ("bronze", "messages_read", "topic_messages"),
    ("bronze", "records_written", "bronze"),
    ("silver", "bronze_rows", "bronze"),
    ("silver", "silver_rows", "silver"),
    ("gold", "silver_rows", "silver"),
    ("gold", "times", "(SELECT DISTINCT published_at FROM silver)"),
    ("gold", "videos", "(SELECT DISTINCT video_id FROM silver)"),
    ("gold", "authors", "(SELECT DISTINCT author FROM silver)"),
    ("daily", "comments_read", "silver"),
    (
        "daily",
        "comments_without_key",
        "silver WHERE video_id IS NULL OR published_at IS NULL",
    ),
    ("daily", "days_written", "days"),
    ("daily", "table_rows", "days"),
]

STAGE_COUNTS = f"""
WITH bronze AS ({BRONZE_LOAD}), silver AS {silver("bronze")}, days AS {daily_stats_sql("silver")}
""" + " UNION ALL ".join(
    f"SELECT '{step}' AS step, '{metric}' AS figure, count(*) AS amount FROM {source}"
    for step, metric, source in _STAGE_METRICS
)

STAR_INTEGRITY = " UNION ALL ".join(
    f"""(WITH pairs AS (SELECT DISTINCT {key}, {natural_key} FROM {table})
        SELECT '{key}' AS key_name,
               (SELECT count(*) FROM star_facts) AS facts,
               (SELECT count(*) FROM star_facts WHERE {key} IS NULL) AS facts_without_key,
               (SELECT count({key}) FROM star_facts ANTI JOIN {table} keyed USING ({key})) AS orphan_facts,
               (SELECT count(*) FROM {table}) AS dimension_rows,
               (SELECT count(*) FROM {table} keyed ANTI JOIN star_facts USING ({key})) AS unused_rows,
               (SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys,
               (SELECT count(*) FROM {table}) - (SELECT count(*) FROM pairs) AS repeated_rows,
               (SELECT count(*) FROM (SELECT 1 FROM pairs GROUP BY {key} HAVING count(*) > 1)) AS ambiguous_keys,
               (SELECT count(*) FROM (SELECT 1 FROM pairs GROUP BY {natural_key} HAVING count(*) > 1)) AS split_values
        WHERE EXISTS (FROM star_facts) OR EXISTS (FROM pairs))"""
    for table, key, natural_key in [
        ("star_facts", "sentiment_sk", "comment_id"),
        ("star_times", "time_sk", "time_value"),
        ("star_videos", "video_sk", "video_id"),
        ("star_authors", "author_sk", "author_name"),
    ]
)
