"""What the corpus queries return, stated plainly as DuckDB SQL over the table `documents`. Tests compare the two."""

_WORDS_SQL = r"""regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY content)
"""

REPEATED_SPANS = f"""
WITH split AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT row_no, place AS first, string_agg(word, ' ') OVER ahead AS content FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
),
repeated AS (SELECT row_no, first FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1),
removed AS (SELECT DISTINCT row_no, unnest(range(first, first + 35)) AS place FROM repeated),
staying AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM placed ANTI JOIN removed USING (row_no, place) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(content, '')) AS kept_sha256
FROM split LEFT JOIN staying USING (row_no)
"""

BOILERPLATE_FREE_TEXTS = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source,
           CASE WHEN text <> '' THEN string_split(text, chr(10)) ELSE [] END AS lines
    FROM documents
),
placed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (SELECT row_no, source, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split)
),
boilerplate AS (SELECT content FROM placed WHERE content <> '' GROUP BY content HAVING count(DISTINCT [source]) >= 5),
staying AS (
    SELECT row_no, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY place) AS text
    FROM placed ANTI JOIN boilerplate USING (content) GROUP BY row_no
)
SELECT doc_id, coalesce(text, '') AS text, len(lines) AS n_lines, len(lines) - coalesce(n_kept, 0) AS n_removed
FROM split LEFT JOIN staying USING (row_no)
"""
