"""DuckDB SQL reference implementations of this package's queries, used to independently verify the Spark code.

The functions return SQL fragments that other packages also use. All statements require the input tables to be
registered as views and the connection time zone to be UTC.
"""

from __future__ import annotations

from html.entities import html5

WHITESPACE_CHARS = r"\s\x0b\x1c-\x1f\x85\p{Z}"

SENTIMENT = """CASE WHEN emotion_label IN ('joy', 'surprise') THEN 'positive'
    WHEN emotion_label IN ('anger', 'disgust', 'fear', 'sadness') THEN 'negative' ELSE 'neutral' END"""

SENTIMENT_SCORE = f"""CASE {SENTIMENT} WHEN 'positive' THEN emotion_score
    WHEN 'negative' THEN -emotion_score ELSE 0::DOUBLE END"""

IS_EMOTION = "emotion_label IN ('anger', 'disgust', 'fear', 'joy', 'neutral', 'sadness', 'surprise')"

SENTIMENT_COUNTS = """count(sentiment_label) AS comments,
    count(*) FILTER (sentiment_label = 'positive') AS positive_count,
    count(*) FILTER (sentiment_label = 'negative') AS negative_count"""

NET_SENTIMENT = (
    "(positive_count - negative_count) / nullif(comments, 0) AS net_sentiment"
)

# Scored comments with the derived columns that most queries need.
COMMENTS = f"""(SELECT *, {SENTIMENT} AS sentiment_label, timezone('UTC', published_at) AS posted,
    timezone('UTC', published_at)::DATE AS comment_date FROM scored_comments)"""


def instant(text: str) -> str:
    date = r"\d{4}-\d\d-\d\d"
    time = r"[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({text}, ' *{date}({time})? *') THEN timezone('UTC', try_cast(trim({text}) AS TIMESTAMP))
        WHEN regexp_full_match({text}, ' *{date}{time}(Z|[+-]\d\d:\d\d) *') THEN try_cast(trim({text}) AS TIMESTAMPTZ)
        END"""


def periods_between(start: str, end: str, period_seconds: int) -> str:
    """Count elapsed periods with integer floor division, since doubles lose microsecond precision over centuries."""
    elapsed_us = f"(epoch_us({end}) - epoch_us({start}))"
    period_us = period_seconds * 1_000_000
    return f"({elapsed_us} // {period_us} - ({elapsed_us} % {period_us} < 0)::INTEGER)"


def lowercase(text: str) -> str:
    """Lowercase text, handling dotted capital I and final sigma first because DuckDB lowercases per character."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    ignorable = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:\x{b7}\x{2019}"
    final_sigma = (
        f"([{cased}][{ignorable}]*)Σ([{ignorable}]*(?:$|[^{cased}{ignorable}]))"
    )
    return rf"lower(replace(regexp_replace({text}, '{final_sigma}', '\1ς\2', 'g'), 'İ', 'i' || chr(775)))"


def words(text: str) -> str:
    return rf"coalesce(regexp_extract_all({lowercase(text)}, '[\p{{L}}\p{{N}}]+'), [])"


def rounded_mean(value: str) -> str:
    total, count = f"sum({value})", f"count({value})"
    return f"(sign({total}) * ((abs({total}) * 200 + {count}) // (2 * {count})) * 0.01)::DECIMAL(12, 2)"


_HTML_ENTITIES = " ".join(
    f"{name}={value.encode().hex()}" for name, value in html5.items()
)


def with_decoded_text(relation: str) -> str:
    """Return a subquery that adds `text_decoded`, resolving named entities by longest prefix match."""
    return f"""(
    WITH source AS (FROM {relation}),
    names AS (SELECT split_part(entry, '=', 1) AS name, decode(unhex(split_part(entry, '=', 2))) AS value
              FROM unnest(string_split('{_HTML_ENTITIES}', ' ')) entries(entry)),
    pieces AS (SELECT text, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
               FROM (SELECT DISTINCT text, string_split(text, '&') AS parts FROM source WHERE contains(text, '&'))),
    named AS (SELECT piece, arg_max(value || substr(piece, length(name) + 1), length(name)) AS decoded
              FROM (SELECT DISTINCT piece FROM pieces) JOIN names ON piece[:2] = name[:2] AND starts_with(piece, name)
              GROUP BY piece),
    numbers AS (SELECT DISTINCT piece, regexp_extract(piece, '^#([0-9]+|[xX][0-9a-fA-F]+)', 1) AS digits,
                       coalesce(try_cast('0' || lower(digits) AS INTEGER), 1114112) AS n
                FROM pieces WHERE digits <> ''),
    numbered AS (SELECT piece, CASE
                     WHEN n = 0 OR n BETWEEN 55296 AND 57343 OR n > 1114111 THEN chr(65533)
                     WHEN n BETWEEN 1 AND 8 OR n IN (11, 127) OR n BETWEEN 14 AND 31 THEN ''
                     WHEN n BETWEEN 64976 AND 65007 OR n % 65536 >= 65534 THEN ''
                     WHEN n BETWEEN 128 AND 159 THEN replace('€?‚ƒ„…†‡ˆ‰Š‹Œ?Ž??‘’“”•–—˜™š›œ?žŸ'[n - 127], '?', chr(n))
                     ELSE chr(n) END || regexp_replace(substr(piece, length(digits) + 2), '^;', '') AS decoded
                 FROM numbers),
    texts AS (SELECT text, string_agg(if(place = 1, piece, coalesce(decoded, '&' || piece)), '' ORDER BY place) AS whole
              FROM pieces LEFT JOIN (FROM named UNION ALL FROM numbered) USING (piece) GROUP BY text)
    SELECT source.*, coalesce(whole, source.text) AS text_decoded
    FROM source LEFT JOIN texts ON texts.text = source.text)"""


def with_cleaned_text(relation: str) -> str:
    """Return a subquery that adds the `visible`, `text_cleaned` and `has_url` columns."""
    return rf"""(
    SELECT *, regexp_replace(coalesce(text_decoded, ''), '<[^>]+>', ' ', 'g') AS visible,
           regexp_replace(visible, '(http|www[^\n])[^{WHITESPACE_CHARS}]+', '', 'gi') AS unlinked,
           regexp_replace(unlinked, '[@#][\p{{L}}\p{{N}}_]+', '', 'g') AS untagged,
           trim(regexp_replace(untagged, '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ') AS tidy,
           {lowercase("tidy")} AS text_cleaned,
           {HAS_URL} AS has_url
    FROM {with_decoded_text(relation)})"""


HAS_URL = "coalesce(regexp_matches(text, 'https?://[!a-z$-_]'), false)"

PARSE_TIMESTAMPS = f"""
SELECT comment_id, published_at, fetched_at,
       {instant("published_at")} AS published_time, {instant("fetched_at")} AS fetched_time
FROM fetched_comments"""

HTML_UNESCAPE = (
    f"SELECT comment_id, text_decoded FROM {with_decoded_text('fetched_comments')}"
)

CLEAN_TEXT = f"""
SELECT comment_id, text_cleaned, length(text_cleaned)::INTEGER AS text_length
FROM {with_cleaned_text("fetched_comments")}"""

DETECT_URLS = f"SELECT comment_id, {HAS_URL} AS has_url FROM fetched_comments"
