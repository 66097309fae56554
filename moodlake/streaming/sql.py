"""DuckDB reference queries that compute each streaming job's final table in one batch, as an independent check."""

from __future__ import annotations

from moodlake.functions.sql import (
    COMMENTS,
    NET_SENTIMENT,
    SENTIMENT_COUNTS,
    instant,
    with_cleaned_text,
)
from moodlake.plans.sql import (
    BRONZE_LOAD,
    MESSAGES,
    RECORD_COLUMNS,
    daily_stats_sql,
    latest_fetches_sql,
    silver,
)

STREAM_BRONZE_INGEST = f"SELECT shard, msg_offset, {RECORD_COLUMNS} FROM {MESSAGES} WHERE comment_id IS NOT NULL"

STREAM_SILVER_UPSERT = f"WITH bronze AS ({BRONZE_LOAD}) FROM {silver('bronze')}"

STREAM_DAILY_STATS = f"""
WITH comments AS (SELECT * REPLACE ({instant("published_at")} AS published_at)
                  FROM {with_cleaned_text(latest_fetches_sql("fetched_comments"))})
FROM {daily_stats_sql("comments")}"""

STREAM_SENTIMENT_WINDOWS = f"""
WITH placed AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, posted) - to_minutes(earlier) AS opens
                FROM {COMMENTS}, unnest([0, 15, 30, 45]) steps(earlier) WHERE posted IS NOT NULL)
SELECT timezone('UTC', opens) AS window_start, timezone('UTC', opens + INTERVAL 1 HOUR) AS window_end,
       {SENTIMENT_COUNTS}, {NET_SENTIMENT}
FROM placed GROUP BY opens"""

STREAM_SCORE_JOIN = f"""
SELECT shard, msg_offset, messages.comment_id, emotion_label, emotion_score, scored_at
FROM {MESSAGES} messages
LEFT JOIN emotion_scores verdicts
    ON verdicts.comment_id = messages.comment_id AND scored_at BETWEEN appended_at AND appended_at + INTERVAL 1 HOUR
WHERE messages.comment_id IS NOT NULL"""

STREAM_AUTHOR_SESSIONS = f"""
WITH paused AS (SELECT *, posted - lag(posted) OVER (PARTITION BY author ORDER BY posted) > INTERVAL 30 MINUTE AS pause
                FROM {COMMENTS} WHERE author <> '' AND posted IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY author ORDER BY posted) AS session_no FROM paused)
SELECT author, min(published_at) AS session_start, max(published_at) AS session_end, count(*) AS comments,
       count(*) FILTER (sentiment_label = 'negative') AS negative_count, count(DISTINCT video_id) AS videos
FROM numbered GROUP BY author, session_no"""

STREAM_VIDEO_KPIS = f"""
WITH counted AS (SELECT *, count(emotion_label) OVER (PARTITION BY video_id, emotion_label) AS alike
                 FROM {COMMENTS} WHERE video_id IS NOT NULL)
SELECT video_id, {SENTIMENT_COUNTS}, first(emotion_label ORDER BY alike DESC, emotion_label) AS dominant_emotion,
       first(comment_id ORDER BY published_at DESC NULLS LAST, comment_id DESC) AS latest_comment_id
FROM counted GROUP BY video_id"""
