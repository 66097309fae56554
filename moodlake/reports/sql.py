"""DuckDB SQL reference implementations of this package's queries, used to verify the Spark code independently.

They favor simplicity over efficiency (e.g. all-pairs comparisons) and are intended for small tables only.
"""

from __future__ import annotations

from moodlake.functions.sql import (
    COMMENTS,
    IS_EMOTION,
    NET_SENTIMENT,
    SENTIMENT,
    SENTIMENT_COUNTS,
    instant,
    lowercase,
    periods_between,
    with_cleaned_text,
    words,
)
from moodlake.plans.sql import (
    CATALOG,
    LISTINGS,
    MESSAGES,
    json_object,
    latest_fetches_sql,
)
from moodlake.scoring.sql import (
    BATCH_MODEL_SCORING,
    LATEST_PREDICTIONS,
    LEXICON_EMOTION,
    model_predictions_sql,
)

_LATEST_FETCHES = latest_fetches_sql("fetched_comments")
_CONFIDENCE_BIN = "least(floor(emotion_score * 20), 19)::INTEGER"

# Dashboard

KPI_SUMMARY = f"""
WITH totals AS (SELECT {SENTIMENT_COUNTS} FROM {COMMENTS}),
dominant AS (SELECT emotion_label AS label FROM scored_comments WHERE label IS NOT NULL
             GROUP BY label ORDER BY count(*) DESC, label LIMIT 1)
SELECT comments AS total_comments, positive_count,
       ((positive_count * 2000 + comments) // nullif(2 * comments, 0) * 0.1)::DECIMAL(4, 1) AS positive_pct,
       negative_count,
       ((negative_count * 2000 + comments) // nullif(2 * comments, 0) * 0.1)::DECIMAL(4, 1) AS negative_pct,
       coalesce((SELECT upper(label[1]) || {lowercase("label[2:]")} FROM dominant), 'N/A') AS dominant_emotion
FROM totals"""

EMOTION_DISTRIBUTION = """
SELECT emotion_label, count(*) AS comments, count(*) / sum(count(*)) OVER () AS share
FROM scored_comments WHERE emotion_label IS NOT NULL GROUP BY 1"""

SENTIMENT_BY_HOUR = f"""
SELECT hour(posted)::INTEGER AS hour, sentiment_label, count(*) AS comments
FROM {COMMENTS} WHERE posted IS NOT NULL GROUP BY 1, 2"""

EMOTION_BY_VIDEO = """
SELECT video_id, emotion_label, count(*) AS comments
FROM scored_comments WHERE video_id IS NOT NULL AND emotion_label IS NOT NULL GROUP BY 1, 2"""

CONFIDENCE_HISTOGRAM = f"""
SELECT {_CONFIDENCE_BIN} AS bin_no, sentiment_label, count(*) AS comments
FROM {COMMENTS} WHERE emotion_score BETWEEN 0 AND 1 GROUP BY 1, 2"""

CONFIDENCE_STATS = f"""
SELECT sentiment_label, avg(score) AS mean_confidence, min(score) AS min_confidence, max(score) AS max_confidence
FROM (SELECT sentiment_label, if(isnan(emotion_score), NULL, emotion_score) AS score FROM {COMMENTS}) GROUP BY 1"""

HIGH_CONFIDENCE = f"""
SELECT comment_id, text_cleaned, sentiment_label, emotion_score AS confidence, like_count
FROM {COMMENTS} WHERE emotion_score > 0.95 AND NOT isnan(emotion_score)
ORDER BY emotion_score DESC, comment_id LIMIT 10"""

DASHBOARD_REFRESH = f"""
WITH headline AS ({KPI_SUMMARY})
SELECT 'kpi_summary' AS panel, 'dominant_emotion' AS item, dominant_emotion AS series, NULL::DOUBLE AS amount
    FROM headline
UNION ALL SELECT 'kpi_summary',
    unnest(['total_comments', 'positive_count', 'positive_pct', 'negative_count', 'negative_pct']), '',
    unnest([total_comments, positive_count, positive_pct, negative_count, negative_pct]) FROM headline
UNION ALL SELECT 'emotion_distribution', emotion_label, '', comments FROM ({EMOTION_DISTRIBUTION})
UNION ALL SELECT 'sentiment_by_hour', hour::VARCHAR, sentiment_label, comments FROM ({SENTIMENT_BY_HOUR})
UNION ALL SELECT 'emotion_by_video', video_id, emotion_label, comments FROM ({EMOTION_BY_VIDEO})
UNION ALL SELECT 'confidence_histogram', bin_no::VARCHAR, sentiment_label, comments FROM ({CONFIDENCE_HISTOGRAM})
UNION ALL SELECT 'confidence_stats', sentiment_label, unnest(['mean', 'min', 'max']),
    unnest([mean_confidence, min_confidence, max_confidence]) FROM ({CONFIDENCE_STATS})
UNION ALL SELECT 'high_confidence', comment_id, sentiment_label, confidence FROM ({HIGH_CONFIDENCE})"""

DASHBOARD_EXPORT = f"""
WITH ranked AS (
    SELECT *, CASE WHEN panel IN ('emotion_distribution', 'high_confidence') THEN -amount
                   WHEN panel IN ('sentiment_by_hour', 'confidence_histogram') THEN item::DOUBLE
                   WHEN panel = 'kpi_summary' THEN list_position(['total_comments', 'positive_count', 'positive_pct',
                       'dominant_emotion', 'negative_count', 'negative_pct'], item) END AS precedence
    FROM ({DASHBOARD_REFRESH}))
SELECT panel, row_number() OVER (PARTITION BY panel
                                 ORDER BY precedence, item, (panel, series) = ('confidence_stats', 'max'), series)
           AS "position",
       item, series, amount, text_cleaned, like_count
FROM ranked LEFT JOIN scored_comments ON comment_id = CASE WHEN panel = 'high_confidence' THEN item END"""

SENTIMENT_TIME_CUBE = f"""
WITH cells AS (SELECT *, date_trunc('month', posted)::DATE AS month_start, isodow(posted) >= 6 AS is_weekend,
                      hour(posted)::INTEGER AS hour FROM {COMMENTS} WHERE posted IS NOT NULL)
SELECT month_start, is_weekend, hour, sentiment_label, count(*) AS comments,
       coalesce(sum(like_count), 0)::BIGINT AS likes, count(DISTINCT author) AS authors
FROM cells GROUP BY CUBE (month_start, is_weekend, hour, sentiment_label) HAVING comments > 0"""

# Searches and the video catalog

FLATTEN_VIDEOS = (
    f"SELECT search_id, hit_no, video_id, title, channel, published_at FROM {LISTINGS}"
)

VIDEO_CATALOG = f"FROM {CATALOG}"

VIDEO_TITLE_HISTORY = f"""
WITH observed AS (FROM {LISTINGS} WHERE video_id IS NOT NULL AND title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, fetched_at ORDER BY search_id DESC, hit_no DESC) = 1),
changes AS (FROM observed QUALIFY title IS DISTINCT FROM lag(title) OVER (PARTITION BY video_id ORDER BY fetched_at))
SELECT video_id, (row_number() OVER timeline)::INTEGER AS version_no, title, fetched_at AS valid_from,
       lead(fetched_at) OVER timeline AS valid_to
FROM changes WINDOW timeline AS (PARTITION BY video_id ORDER BY fetched_at)"""

SENTIMENT_BY_TITLE = f"""
SELECT versions.video_id, version_no, title, {SENTIMENT_COUNTS}, {NET_SENTIMENT}
FROM ({VIDEO_TITLE_HISTORY}) versions
LEFT JOIN {COMMENTS} posts
    ON posts.video_id = versions.video_id AND published_at >= valid_from AND (published_at < valid_to) IS NOT false
GROUP BY 1, 2, 3"""

CHANNEL_SENTIMENT = f"""
WITH placed AS (SELECT *, count(video_id) OVER (PARTITION BY video_id) AS on_video
                FROM {COMMENTS} LEFT JOIN {CATALOG} USING (video_id))
SELECT coalesce(channel, 'Unknown') AS channel, count(DISTINCT video_id) AS videos, {SENTIMENT_COUNTS}, {NET_SENTIMENT},
       first(video_id ORDER BY on_video DESC, video_id) AS top_video
FROM placed GROUP BY 1"""

SEARCH_SENTIMENT = f"""
WITH pages AS (SELECT search_id, trim({lowercase("search_text")}, ' ') AS phrase FROM search_pages),
found AS (SELECT DISTINCT phrase, video_id FROM pages JOIN {LISTINGS} USING (search_id))
SELECT phrase, searches, count(DISTINCT video_id) AS videos, {SENTIMENT_COUNTS}, {NET_SENTIMENT}
FROM (SELECT phrase, count(*) AS searches FROM pages GROUP BY 1)
LEFT JOIN found USING (phrase) LEFT JOIN {COMMENTS} USING (video_id)
GROUP BY 1, 2"""

SENTIMENT_BY_VIDEO_AGE = f"""
SELECT {periods_between("released_at", "published_at", 86400)}::INTEGER AS age_days,
       count(DISTINCT video_id) AS videos, {SENTIMENT_COUNTS}, {NET_SENTIMENT}
FROM {COMMENTS} LEFT JOIN {CATALOG} USING (video_id) GROUP BY 1"""

# Videos

VIDEO_SCORECARD = f"""
WITH weighted AS (SELECT *, 1 + greatest(like_count, 0)::BIGINT AS weight,
                         CASE sentiment_label WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS direction
                  FROM {COMMENTS} WHERE video_id IS NOT NULL),
videos AS (SELECT video_id, {SENTIMENT_COUNTS}, count(DISTINCT author) AS authors, {NET_SENTIMENT},
                  sum(weight * direction) / sum(weight) AS weighted_sentiment FROM weighted GROUP BY 1)
SELECT *,
       if(comments >= 10, rank() OVER (PARTITION BY comments >= 10 ORDER BY net_sentiment DESC), NULL) AS sentiment_rank
FROM videos"""

_VIDEO_DAYS = f"""(SELECT video_id, comment_date, {SENTIMENT_COUNTS} FROM {COMMENTS}
    WHERE video_id IS NOT NULL AND comment_date IS NOT NULL GROUP BY 1, 2)"""

VIDEO_SENTIMENT_TREND = f"""
WITH days AS {_VIDEO_DAYS},
calendar AS (SELECT video_id,
                    unnest(generate_series(min(comment_date), max(comment_date), INTERVAL 1 DAY))::DATE AS date
             FROM days GROUP BY 1)
SELECT calendar.video_id, date AS comment_date, coalesce(days.comments, 0) AS comments,
       coalesce(sum(days.comments) OVER week, 0)::BIGINT AS comments_7d,
       sum(positive_count - negative_count) OVER week / sum(days.comments) OVER week AS net_sentiment_7d,
       (sum(days.comments) OVER (PARTITION BY calendar.video_id ORDER BY date))::BIGINT AS comments_to_date
FROM calendar LEFT JOIN days ON days.video_id = calendar.video_id AND days.comment_date = date
WINDOW week AS (PARTITION BY calendar.video_id ORDER BY date ROWS 6 PRECEDING)"""

NEGATIVE_SURGES = f"""
WITH days AS {_VIDEO_DAYS}
SELECT today.video_id, today.comment_date, today.comments, today.negative_count / today.comments AS negative_share,
       sum(earlier.comments)::BIGINT AS prior_comments, sum(earlier.negative_count) / prior_comments AS prior_share
FROM days today JOIN days earlier
    ON earlier.video_id = today.video_id AND today.comment_date - earlier.comment_date BETWEEN 1 AND 7
GROUP BY today.video_id, today.comment_date, today.comments, today.negative_count
HAVING today.comments >= 3 AND prior_comments >= 5
   AND 4 * (today.negative_count * prior_comments - sum(earlier.negative_count) * today.comments)
       >= today.comments * prior_comments"""

TOP_COMMENTS_PER_VIDEO = f"""
SELECT video_id, sentiment_label, (row_number() OVER best_first)::INTEGER AS place,
       comment_id, author, text_cleaned, like_count
FROM {COMMENTS} WHERE video_id IS NOT NULL
WINDOW best_first AS (PARTITION BY video_id, sentiment_label ORDER BY like_count DESC NULLS LAST, comment_id)
QUALIFY place <= 3"""

# Audience

AUTHOR_RETENTION = f"""
WITH weekly AS (SELECT *, date_trunc('week', posted)::DATE AS week
                FROM {COMMENTS} WHERE author <> '' AND posted IS NOT NULL),
cohorts AS (SELECT author, week, first(week) OVER history AS cohort_week,
                   first(sentiment_label) OVER history AS first_sentiment
            FROM weekly WINDOW history AS (PARTITION BY author ORDER BY posted, comment_id)),
sizes AS (SELECT cohort_week, first_sentiment, count(DISTINCT author) AS cohort_size FROM cohorts GROUP BY 1, 2)
SELECT cohort_week, first_sentiment, ((week - cohort_week) // 7)::INTEGER AS weeks_later,
       count(DISTINCT author) AS active_authors, cohort_size, active_authors / cohort_size AS retention
FROM cohorts JOIN sizes USING (cohort_week, first_sentiment) GROUP BY 1, 2, 3, cohort_size"""

AUDIENCE_OVERLAP = """
WITH audiences AS (SELECT *, count(*) OVER (PARTITION BY video_id) AS size
                   FROM (SELECT DISTINCT video_id, author FROM scored_comments WHERE author <> ''))
SELECT a.video_id AS video_a, b.video_id AS video_b, a.size AS audience_a, b.size AS audience_b,
       count(*) AS shared_authors, count(*) / (a.size + b.size - count(*)) AS overlap
FROM audiences a JOIN audiences b ON a.author = b.author AND a.video_id < b.video_id
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5 AND 20 * count(*) >= a.size + b.size - count(*)"""

AUDIENCE_COMMUNITIES = """
WITH RECURSIVE regular AS (SELECT video_id, author FROM scored_comments WHERE video_id IS NOT NULL AND author <> ''
                           GROUP BY 1, 2 HAVING count(*) >= 3),
links AS (SELECT DISTINCT a.video_id AS here, b.video_id AS there FROM regular a JOIN regular b USING (author)),
reach(video_id, reached) AS (
    SELECT DISTINCT video_id, video_id FROM scored_comments WHERE video_id IS NOT NULL
    UNION SELECT video_id, there FROM reach JOIN links ON here = reached)
SELECT video_id, (SELECT count(*) FROM regular WHERE regular.video_id = reach.video_id) AS regulars,
       min(reached) AS community, count(*) AS community_size
FROM reach GROUP BY video_id"""

MENTION_INFLUENCE = rf"""
WITH RECURSIVE signed AS (FROM {_LATEST_FETCHES} WHERE author <> ''),
edges AS (SELECT DISTINCT author AS source, target
          FROM signed, unnest(regexp_extract_all(text, '@([\p{{L}}\p{{N}}_]+)', 1)) named(target)
          WHERE target <> author AND target IN (SELECT author FROM signed)),
nodes AS (SELECT author, (SELECT count(*) FROM edges WHERE target = author) AS mentioned_by,
                 (SELECT count(*) FROM edges WHERE source = author) AS mentions, count(*) OVER () AS n
          FROM (SELECT source AS author FROM edges UNION SELECT target FROM edges)),
ranks(iteration, name, outgoing, value) AS (
    SELECT 0, author, mentions, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, author, mentions, 0.15::DOUBLE / n + 0.85 * (coalesce(inflow, 0) + unclaimed / n)
    FROM nodes
    JOIN (SELECT iteration, sum(if(outgoing = 0, value, 0)) AS unclaimed FROM ranks GROUP BY 1) ON iteration < 20
    LEFT JOIN (SELECT target, sum(value / outgoing) AS inflow FROM edges JOIN ranks ON name = source GROUP BY 1)
        ON target = author)
SELECT author, mentioned_by, mentions, value AS influence FROM nodes JOIN ranks ON name = author AND iteration = 20"""

ADVERTISER_ACCOUNTS = f"""
SELECT author, count(DISTINCT video_id) AS videos, count(*) FILTER (has_url) AS url_count,
       {SENTIMENT_COUNTS}, {NET_SENTIMENT}
FROM {COMMENTS} WHERE author <> '' GROUP BY author
HAVING comments >= 10 AND videos >= 3 AND 2 * url_count >= comments"""

# Content

HASHTAG_SENTIMENT = rf"""
WITH uses AS (SELECT DISTINCT comment_id, video_id, {lowercase("tag")} AS hashtag
              FROM {with_cleaned_text(_LATEST_FETCHES)},
                   unnest(regexp_extract_all(visible, '#([\p{{L}}\p{{N}}_]+)', 1)) tags(tag)),
judged AS (SELECT *, {SENTIMENT} AS sentiment_label FROM uses LEFT JOIN {LATEST_PREDICTIONS} USING (comment_id)),
totals AS (SELECT hashtag, count(DISTINCT video_id) AS videos, {SENTIMENT_COUNTS} FROM judged GROUP BY 1)
SELECT hashtag, comments, videos, positive_count, negative_count, {NET_SENTIMENT} FROM totals"""

LINK_HOSTS = rf"""
WITH links AS (SELECT DISTINCT comment_id, video_id, nullif(author, '') AS name,
                      regexp_replace(rtrim(lower(found), '.'), '^www\.', '') AS host
               FROM {_LATEST_FETCHES},
                    unnest(regexp_extract_all(text, '[hH][tT][tT][pP][sS]?://([A-Za-z0-9.-]+)', 1)) hosts(found)),
counted AS (SELECT *, count(name) OVER (PARTITION BY host, name) AS by_author FROM links WHERE host <> '')
SELECT host, count(*) AS comments, count(DISTINCT video_id) AS videos, count(DISTINCT name) AS authors,
       first(name ORDER BY by_author DESC, name) AS top_author, nullif(max(by_author), 0) / count(*) AS top_author_share
FROM counted GROUP BY host"""

EDIT_SENTIMENT_SHIFTS = f"""
WITH timed AS (SELECT *, {instant("fetched_at")} AS fetched FROM fetched_comments
               WHERE fetched IS NOT NULL AND text IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY comment_id, fetched
                                          ORDER BY like_count DESC NULLS LAST, text DESC) = 1),
edited AS (SELECT comment_id AS id, list(text ORDER BY fetched) AS history
           FROM timed GROUP BY 1 HAVING history[1] <> history[-1]),
versions AS (SELECT DISTINCT text AS comment_id, text FROM edited, unnest(history) held(text)),
judged AS (SELECT comment_id AS text, {SENTIMENT} AS sentiment FROM {model_predictions_sql(with_cleaned_text("versions"))})
SELECT earlier.sentiment AS sentiment_before, later.sentiment AS sentiment_after, count(*) AS comments
FROM edited JOIN judged earlier ON earlier.text = history[1] JOIN judged later ON later.text = history[-1]
GROUP BY 1, 2"""

EMOTION_TERMS = f"""
WITH labelled AS (SELECT *, count(*) OVER (PARTITION BY emotion_label) AS own_size,
                         count(*) OVER () - own_size AS other_size
                  FROM scored_comments WHERE {IS_EMOTION}),
terms AS (SELECT emotion_label, word, own_size, other_size, count(*) AS a,
                 sum(count(*)) OVER (PARTITION BY word) - count(*) AS b
          FROM labelled, unnest(list_distinct({words("text_cleaned")})) held(word) GROUP BY 1, 2, 3, 4),
lifts AS (SELECT *, ((a + 1) * (other_size + 2)) / ((b + 1) * (own_size + 2)) AS lift FROM terms WHERE a >= 5)
SELECT emotion_label, word,
       (row_number() OVER (PARTITION BY emotion_label ORDER BY lift DESC, a DESC, word))::INTEGER AS place,
       a AS comments, lift
FROM lifts QUALIFY place <= 20"""

APPROX_FREQUENT_TERMS = f"""
SELECT sentiment_label, word, (sum(count(*)) OVER (PARTITION BY sentiment_label))::BIGINT AS total_words,
       count(*) AS occurrences_estimate
FROM {COMMENTS}, unnest({words("text_cleaned")}) held(word)
GROUP BY 1, 2 QUALIFY occurrences_estimate * 1000 >= total_words"""

# Model quality

HUMAN_LABELS = f"""(
    SELECT comment_id, emotion_label AS human_label FROM review_labels WHERE {IS_EMOTION} GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY count(*) DESC, emotion_label) = 1)"""

MODEL_REVIEW_AGREEMENT = f"""
SELECT human_label, emotion_label AS model_label, count(*) AS comments,
       count(*) / sum(count(*)) OVER (PARTITION BY human_label) AS share_of_human,
       count(*) / sum(count(*)) OVER (PARTITION BY emotion_label) AS share_of_model
FROM scored_comments JOIN {HUMAN_LABELS} USING (comment_id) WHERE {IS_EMOTION} GROUP BY 1, 2"""

CONFIDENCE_CALIBRATION = f"""
WITH bins AS (SELECT {_CONFIDENCE_BIN} AS bin_no, count(*) AS comments, avg(emotion_score) AS mean_confidence,
                     count(*) FILTER (emotion_label = human_label) AS agreed
              FROM scored_comments JOIN {HUMAN_LABELS} USING (comment_id)
              WHERE {IS_EMOTION} AND emotion_score BETWEEN 0 AND 1 GROUP BY 1)
SELECT bin_no, comments, mean_confidence, agreed / comments AS accuracy,
       sum(agreed) OVER upwards / sum(comments) OVER upwards AS accuracy_from_here,
       sum(comments) OVER upwards / sum(comments) OVER () AS coverage_from_here
FROM bins WINDOW upwards AS (ORDER BY bin_no DESC)"""

SCORER_COMPARISON = f"""
WITH verdicts AS (SELECT 'stored' AS scorer, comment_id, emotion_label FROM scored_comments
                  UNION ALL SELECT 'lexicon', comment_id, emotion_label FROM ({LEXICON_EMOTION})
                  UNION ALL SELECT 'word_weights', comment_id, emotion_label FROM ({BATCH_MODEL_SCORING}))
SELECT scorer, count(*) AS comments, avg((emotion_label = human_label)::INTEGER) AS emotion_accuracy,
       avg(({SENTIMENT} = {SENTIMENT.replace("emotion_label", "human_label")})::INTEGER) AS sentiment_accuracy
FROM verdicts JOIN {HUMAN_LABELS} USING (comment_id)
WHERE comment_id IN (SELECT comment_id FROM scored_comments WHERE {IS_EMOTION}) GROUP BY scorer"""

ACCURACY_BY_SCRIPT = rf"""
WITH spelt AS (SELECT *, regexp_replace(coalesce(text_cleaned, ''), '\P{{L}}', '', 'g') AS letters,
                      regexp_replace(letters, '\p{{Latin}}', '', 'g') AS others,
                      CASE WHEN {IS_EMOTION} THEN emotion_label END AS verdict
               FROM scored_comments)
SELECT CASE WHEN letters = '' THEN 'no_letters' WHEN others = '' THEN 'latin' WHEN others = letters THEN 'other'
            ELSE 'mixed' END AS script,
       count(*) AS comments, count(verdict) AS scored, avg((verdict = 'neutral')::INTEGER) AS neutral_share,
       count(verdict = human_label) AS labelled, avg((verdict = human_label)::INTEGER) AS accuracy
FROM spelt LEFT JOIN {HUMAN_LABELS} USING (comment_id) GROUP BY 1"""

EMOTION_DRIFT = f"""
WITH weekly AS (SELECT date_trunc('week', posted)::DATE AS week_start, emotion_label
                FROM {COMMENTS} WHERE posted IS NOT NULL),
mixes AS (SELECT week_start, emotion_label, count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share
          FROM weekly WHERE emotion_label IS NOT NULL GROUP BY 1, 2),
drifts AS (SELECT later.week_start,
                  1 - sum(if(later.emotion_label = earlier.emotion_label, least(later.share, earlier.share), 0))
                      AS drift
           FROM mixes later JOIN mixes earlier ON earlier.week_start = later.week_start - 7 GROUP BY 1)
SELECT week_start, count(*) AS comments, avg((emotion_label IS NULL)::INTEGER) AS unscored_share, min(drift) AS drift
FROM weekly LEFT JOIN drifts USING (week_start) GROUP BY 1"""

RESCORING_BACKLOG = f"""
WITH kept AS (
    SELECT latest.comment_id, latest.video_id, bool_or(other.text IS DISTINCT FROM latest.text) AS was_edited,
           min(processed_at) FILTER (other.text IS NOT DISTINCT FROM latest.text) AS landed_at
    FROM {_LATEST_FETCHES} latest JOIN fetched_comments other USING (comment_id) GROUP BY 1, 2)
SELECT comment_id, video_id,
       CASE WHEN scored_at IS NULL THEN 'unscored'
            WHEN ({IS_EMOTION} AND emotion_score BETWEEN 0 AND 1) IS NOT true THEN 'invalid'
            WHEN was_edited AND landed_at > scored_at THEN 'edited' END AS reason, scored_at
FROM kept LEFT JOIN {LATEST_PREDICTIONS} USING (comment_id) WHERE reason IS NOT NULL"""

VERDICT_DELAY = f"""
WITH delays AS (SELECT timezone('UTC', min(processed_at))::DATE AS landed_date,
                       {periods_between("min(processed_at)", "min(scored_at)", 1)} AS seconds
                FROM fetched_comments LEFT JOIN emotion_scores USING (comment_id) GROUP BY comment_id)
SELECT landed_date, count(*) AS comments, count(*) - count(seconds) AS waiting,
       list(seconds ORDER BY seconds)[(count(seconds) + 1) // 2] AS median_delay,
       list(seconds ORDER BY seconds)[(95 * count(seconds) + 99) // 100] AS p95_delay, max(seconds) AS max_delay
FROM delays GROUP BY 1"""

# Ingestion

TOPIC_PEEK = f"""
SELECT shard, msg_offset, author, text[:60] AS text_start, count(*) OVER () AS total_messages
FROM {MESSAGES} ORDER BY shard, msg_offset LIMIT 3"""

TOPIC_OFFSET_AUDIT = """
WITH marked AS (
    SELECT *,
           coalesce(msg_offset - lag(msg_offset) OVER (PARTITION BY shard ORDER BY msg_offset) - 1, 0) AS gap,
           row_number() OVER (PARTITION BY payload ORDER BY appended_at, shard, msg_offset) AS sending
    FROM topic_messages)
SELECT shard, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets, max(gap) AS largest_gap,
       count(payload) FILTER (sending > 1) AS resent
FROM marked GROUP BY shard"""

COLLECTION_COVERAGE = f"""
WITH pages AS (SELECT video_id, {json_object("body")} AS parsed,
                      parsed IS NULL OR (parsed ->> 'error') IS NOT NULL AS failed FROM thread_pages),
asked AS (SELECT video_id, count(*) AS sent, count(*) FILTER (failed) AS lost,
                 sum(json_array_length(parsed, '$.items')) FILTER (NOT failed) AS received FROM pages GROUP BY 1),
listed AS (SELECT video_id, count(*) AS hits FROM {LISTINGS} WHERE video_id IS NOT NULL GROUP BY 1)
SELECT video_id, coalesce(hits, 0) AS listings, coalesce(sent, 0) AS requests, coalesce(lost, 0) AS failed_requests,
       coalesce(received, 0)::BIGINT AS items,
       CASE WHEN sent IS NULL THEN 'not_requested' WHEN lost = 0 THEN 'collected' WHEN lost = sent THEN 'failed'
            ELSE 'partly_failed' END AS status
FROM listed FULL JOIN asked USING (video_id)"""

THREAD_PAGE_CHAINS = f"""
WITH RECURSIVE pages AS (
    SELECT response_id, video_id, page_token, count(*) OVER (PARTITION BY video_id) AS longest,
           CASE WHEN json_type(parsed, '$.nextPageToken') = 'VARCHAR' THEN parsed ->> 'nextPageToken' END AS next_token
    FROM (SELECT *, {json_object("body")} AS parsed FROM thread_pages)),
follows AS (SELECT a.response_id AS here, b.response_id AS there, a.longest
            FROM pages a JOIN pages b ON b.video_id = a.video_id AND b.page_token = a.next_token),
walks(response_id, page_no, first_response_id) AS (
    SELECT response_id, 1, response_id FROM pages WHERE page_token IS NULL
    UNION SELECT there, page_no + 1, first_response_id
          FROM walks JOIN follows ON here = response_id AND page_no < longest),
shortest AS (FROM walks QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY page_no, first_response_id) = 1)
SELECT response_id, video_id, page_no, first_response_id,
       next_token IS NOT NULL AND response_id NOT IN (SELECT here FROM follows) AS next_missing
FROM pages LEFT JOIN shortest USING (response_id)"""

FETCH_LAG = f"""
WITH lags AS (SELECT comment_date, {periods_between("published_at", "fetched_at", 1)} AS seconds
              FROM {COMMENTS} WHERE seconds IS NOT NULL)
SELECT comment_date, count(*) AS comments, count(*) FILTER (seconds < 0) AS skewed_count,
       count(*) FILTER (seconds > 86400) AS late_count,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_lag,
       list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS p95_lag, max(seconds) AS max_lag
FROM lags GROUP BY 1"""

COMMENT_REFETCH_CHANGES = f"""
WITH timed AS (SELECT *, {instant("fetched_at")} AS fetched FROM fetched_comments WHERE fetched IS NOT NULL),
shots AS (FROM timed QUALIFY row_number() OVER (PARTITION BY comment_id, fetched
                                                ORDER BY like_count DESC NULLS LAST, text DESC NULLS LAST) = 1),
compared AS (SELECT *, row_number() OVER history > 1 AND text IS DISTINCT FROM lag(text) OVER history AS edited
             FROM shots WINDOW history AS (PARTITION BY comment_id ORDER BY fetched))
SELECT comment_id, count(*) AS snapshots, min(fetched) AS first_fetch, max(fetched) AS last_fetch,
       if(count(like_count) > 1, arg_max(like_count, fetched)::BIGINT - arg_min(like_count, fetched), NULL)
           AS like_gain,
       count(*) FILTER (edited) AS edits
FROM compared GROUP BY comment_id HAVING snapshots > 1"""


def _violations_sql(
    table: str, key: str, text_columns: str, label_column: str = "NULL"
) -> str:
    lengths = ", ".join(f"length({name})" for name in text_columns.split(", "))
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key.split(", "))
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) FILTER (NOT keyed) AS null_key_rows,
           count(*) FILTER (keyed AND nth = 2) AS repeated_keys, count(*) FILTER (keyed AND nth > 1) AS surplus_rows,
           count(*) FILTER (greatest({lengths}) > 255 OR length({label_column}::VARCHAR) > 20) AS too_long_rows
    FROM (SELECT *, {key_not_null} AS keyed, row_number() OVER (PARTITION BY {key}) AS nth FROM {table})"""


KEY_VIOLATIONS = " UNION ALL ".join(
    [
        _violations_sql(
            "fetched_comments", "comment_id", "comment_id, video_id, author"
        ),
        _violations_sql("emotion_scores", "comment_id", "comment_id", "emotion_label"),
        _violations_sql(
            "scored_comments",
            "comment_id",
            "comment_id, video_id, author",
            "emotion_label",
        ),
        _violations_sql("daily_stats", "video_id, comment_date", "video_id"),
        _violations_sql(
            "known_videos", "video_sk", "video_id, title, channel, category"
        ),
    ]
)
