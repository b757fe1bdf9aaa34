"""Reference SQL (DuckDB) for the ingest jobs."""

from threadweave.plans.batch_sql import CLEAN_COMMENTS_CTE
from threadweave.plans.realtime_sql import STREAM_COMMENTS_CTE

POST_POOL_SQL = """
SELECT row_number() OVER (ORDER BY url, title NULLS FIRST) - 1 AS pool_idx, url, title
FROM (SELECT DISTINCT url, title FROM submissions WHERE url IS NOT NULL)"""

ASSIGN_POSTS_BY_DRAW_SQL = POST_POOL_SQL.replace("SELECT row_number", "SELECT row_number", 1)
ASSIGN_POSTS_BY_DRAW_SQL = """
WITH pool AS (""" + POST_POOL_SQL + """),
n AS (SELECT least(3001, count(*)) AS n FROM pool)
SELECT c.id, c.author, p.pool_idx, p.url, p.title
FROM comments c, n
JOIN pool p ON p.pool_idx = CAST(('0x' || substr(md5('42:' || c.id), 1, 8)) AS BIGINT) % n.n
WHERE c.author IS NOT NULL AND c.author <> '[deleted]'"""

_ELEMENTS = """
el AS (
  SELECT t.line_no, u.pos - 1 AS pos, u.e
  FROM tick_lines t,
       LATERAL (SELECT unnest(json_extract(t.line, '$[*]')) AS e,
                       generate_subscripts(json_extract(t.line, '$[*]'), 1) AS pos) u
  WHERE json_valid(t.line) AND json_type(t.line) = 'ARRAY'
),
obj AS (
  SELECT line_no, pos, json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.author') AS author,
         json_extract_string(e, '$.created_utc') AS created_utc, json_extract_string(e, '$.subreddit') AS subreddit,
         json_extract_string(e, '$.url') AS url, json_extract_string(e, '$.title') AS title
  FROM el WHERE json_type(e) = 'OBJECT'
)"""

TICK_COMMENTS_SQL = "WITH " + _ELEMENTS + """
SELECT line_no, pos, id, author, created_utc, subreddit, url, title FROM obj"""

CAPPED_TICKS_SQL = TICK_COMMENTS_SQL + " WHERE pos < 1000"

TICK_REPLAY_PUBLISH_SQL = "WITH " + _ELEMENTS + """
SELECT line_no, pos, id, author, created_utc, url, title FROM obj WHERE pos < 1000"""

COMMENT_JSON_SCAN_SQL = """
WITH l AS (
  SELECT path, line, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
  FROM archive_lines WHERE trim(line) <> ''
)
SELECT path, j IS NULL AS corrupt, json_extract_string(j, '$.id') AS id,
       json_extract_string(j, '$.author') AS author, json_extract_string(j, '$.created_utc') AS created_text,
       json_extract_string(j, '$.subreddit') AS subreddit, json_extract_string(j, '$.link_id') AS link_id
FROM l"""

ARCHIVE_MONTH_LOAD_SQL = """
WITH l AS (
  SELECT path, line, regexp_extract(path, 'RC_([0-9]{4})-([0-9]{2})$', 1) AS y,
         regexp_extract(path, 'RC_([0-9]{4})-([0-9]{2})$', 2) AS m
  FROM archive_lines WHERE regexp_matches(path, '(^|/)RC_[0-9]{4}-[0-9]{2}$')
),
j AS (SELECT path, y || '_' || m AS year_month, line AS j FROM l
      WHERE json_valid(line) AND json_type(line) = 'OBJECT')
SELECT path, year_month, json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.author') AS author,
       CASE WHEN regexp_full_match(trim(json_extract_string(j, '$.created_utc')), '[0-9]{1,10}')
            THEN TRY_CAST(trim(json_extract_string(j, '$.created_utc')) AS BIGINT) END AS created_utc,
       json_extract_string(j, '$.subreddit') AS subreddit, json_extract_string(j, '$.link_id') AS link_id,
       json_extract_string(j, '$.body') AS body
FROM j WHERE json_extract_string(j, '$.id') IS NOT NULL"""

QUARANTINE_REPORT_SQL = "WITH " + STREAM_COMMENTS_CTE + """,
c AS (
  SELECT CASE WHEN c.author IS NULL THEN 'no_author' WHEN c.author = '[deleted]' THEN 'deleted'
              WHEN NOT coalesce(regexp_full_match(trim(c.created_utc), '[0-9]{1,10}'), false) THEN 'bad_time'
              WHEN s.name IS NULL THEN 'no_post' END AS reason
  FROM comments c LEFT JOIN (SELECT DISTINCT name FROM submissions WHERE url IS NOT NULL) s
    ON c.link_id = s.name
),
st AS (
  SELECT CASE WHEN NOT is_obj THEN 'bad_json' WHEN author IS NULL THEN 'no_author'
              WHEN author = '[deleted]' THEN 'deleted'
              WHEN NOT coalesce(regexp_full_match(trim(created_text), '[0-9]{1,10}'), false) THEN 'bad_time'
              WHEN url IS NULL THEN 'no_post' END AS reason
  FROM sc_raw
),
al AS (
  SELECT CASE WHEN j IS NULL THEN 'bad_json'
              WHEN json_extract_string(j, '$.author') IS NULL THEN 'no_author'
              WHEN json_extract_string(j, '$.author') = '[deleted]' THEN 'deleted'
              WHEN NOT coalesce(regexp_full_match(trim(json_extract_string(j, '$.created_utc')), '[0-9]{1,10}'), false)
                THEN 'bad_time' END AS reason
  FROM (SELECT CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
        FROM archive_lines WHERE regexp_matches(path, '(^|/)RC_[0-9]{4}-[0-9]{2}$'))
)
SELECT source, reason, count(*) AS n_rows FROM (
  SELECT 'comments' AS source, reason FROM c UNION ALL SELECT 'stream', reason FROM st
  UNION ALL SELECT 'archive', reason FROM al)
WHERE reason IS NOT NULL GROUP BY 1, 2"""

COMMENTS_SINCE_MONTH_SQL = "WITH " + CLEAN_COMMENTS_CTE + """
SELECT id, author, created_utc, year_month, url FROM clean_m WHERE year_month >= '2024_01'"""

TRAILING_MONTH_COMMENTS_SQL = "WITH " + CLEAN_COMMENTS_CTE + """
SELECT id, author, created_utc, url FROM clean
WHERE created_utc > epoch(TIMESTAMP '2024-02-29 23:59:59' - INTERVAL 1 MONTH) AND created_utc <= 1709251199"""

SUBREDDIT_COMMENTS_SQL = """
SELECT subreddit_id, created_utc, body, link_id, name, parent_id FROM comments WHERE subreddit_id = 't5_1satc'"""
