"""DuckDB SQL reference implementations of this package's queries, used to verify the Spark code independently."""

from __future__ import annotations

from moodlake.functions.sentiment import EMOTIONS
from moodlake.functions.sql import SENTIMENT, SENTIMENT_SCORE, lowercase, words

LATEST_PREDICTIONS = """(
    FROM emotion_scores
    QUALIFY row_number() OVER (PARTITION BY comment_id
        ORDER BY scored_at DESC, emotion_score DESC NULLS LAST, emotion_label DESC NULLS LAST) = 1)"""


def model_predictions_sql(comments: str) -> str:
    weight_sums = ", ".join(
        f"coalesce(sum(w_{name}) FILTER (isfinite(w_{name})), 0) AS {name}"
        for name in EMOTIONS
    )
    return f"""(
    WITH used AS (SELECT comment_id, {words("text_cleaned")}[:512] AS list FROM {comments}),
    occurrences AS (SELECT comment_id, len(list)::INTEGER AS words_used, unnest(list || [NULL]) AS word FROM used),
    wide AS (SELECT comment_id, words_used, {weight_sums}
             FROM occurrences LEFT JOIN emotion_model USING (word) GROUP BY 1, 2),
    totals AS (SELECT *, max(total) OVER (PARTITION BY comment_id) AS best
               FROM wide UNPIVOT (total FOR emotion IN ({", ".join(EMOTIONS)})))
    SELECT comment_id, words_used, first(emotion ORDER BY total DESC, emotion <> 'neutral', emotion) AS emotion_label,
           1 / sum(exp(total - best)) AS emotion_score
    FROM totals GROUP BY 1, 2)"""


ATTACH_SCORES = f"""
SELECT comment_id, emotion_label, emotion_score, {SENTIMENT} AS sentiment_label, {SENTIMENT_SCORE} AS sentiment_score
FROM (SELECT DISTINCT comment_id FROM fetched_comments) LEFT JOIN {LATEST_PREDICTIONS} USING (comment_id)"""

LEXICON_EMOTION = f"""
WITH entries AS (SELECT DISTINCT {lowercase("word")} AS word, emotion_label FROM emotion_lexicon),
occurrences AS (SELECT comment_id, unnest({words("text_cleaned")}) AS word FROM scored_comments),
counts AS (SELECT comment_id, emotion_label AS label, count(*) AS n
           FROM occurrences JOIN entries USING (word) GROUP BY 1, 2)
SELECT comment_id, coalesce(first(label ORDER BY n DESC, label), 'neutral') AS emotion_label,
       coalesce(sum(n), 0)::BIGINT AS hits, coalesce(max(n) / sum(n), 0) AS emotion_score
FROM scored_comments LEFT JOIN counts USING (comment_id) GROUP BY comment_id"""

BATCH_MODEL_SCORING = f"FROM {model_predictions_sql('scored_comments')}"
