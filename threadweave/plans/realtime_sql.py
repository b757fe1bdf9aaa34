"""Reference SQL (DuckDB) for the realtime-layer views."""

from threadweave.plans.batch_sql import CLEAN_COMMENTS_CTE

# Stream comments: one per (topic, partition, offset), a JSON object with a
# known author, a url and 1-10 digit seconds.
STREAM_COMMENTS_CTE = """
sm AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS v FROM stream_messages),
sj AS (SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j FROM sm),
sc_raw AS (
  SELECT topic, "partition", "offset", "timestamp", j IS NOT NULL AS is_obj,
         json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.author') AS author,
         json_extract_string(j, '$.created_utc') AS created_text,
         json_extract_string(j, '$.subreddit') AS subreddit, json_extract_string(j, '$.url') AS url,
         json_extract_string(j, '$.title') AS title, json_extract_string(j, '$.body') AS body
  FROM sj
),
sc AS (
  SELECT topic, "partition", "offset", "timestamp", id, author,
         TRY_CAST(trim(created_text) AS BIGINT) AS created_utc, subreddit, url, title, body
  FROM sc_raw
  WHERE is_obj AND author IS NOT NULL AND author <> '[deleted]'
    AND regexp_full_match(trim(created_text), '[0-9]{1,10}') AND url IS NOT NULL
)"""

_LAST = 'ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC'
_FIRST = 'ORDER BY "timestamp", "partition", "offset"'

PARSE_STREAM_MESSAGES_SQL = "WITH " + STREAM_COMMENTS_CTE + """
SELECT "partition", "offset", "timestamp", id, author, created_utc, subreddit, url, title, body FROM sc"""

STREAM_TITLE_CACHE_SQL = "WITH " + STREAM_COMMENTS_CTE + f"""
SELECT url, title FROM (
  SELECT url, title, row_number() OVER (PARTITION BY url {_LAST}) AS rn FROM sc WHERE title IS NOT NULL)
WHERE rn = 1"""

TITLED_STREAM_POSTS_SQL = "WITH " + STREAM_COMMENTS_CTE + f""",
cache AS (
  SELECT url, title FROM (
    SELECT url, title, row_number() OVER (PARTITION BY url {_LAST}) AS rn FROM sc WHERE title IS NOT NULL)
  WHERE rn = 1
)
SELECT s."partition", s."offset", s.author, s.url, c.title FROM sc s LEFT JOIN cache c USING (url)"""

REALTIME_INDEXES_SQL = "WITH " + STREAM_COMMENTS_CTE + f"""
SELECT author, list(url {_FIRST}) AS urls, count(*) AS n_urls FROM sc GROUP BY 1"""

REALTIME_POST_USERS_SQL = "WITH " + STREAM_COMMENTS_CTE + f"""
SELECT url, author, created_utc, subreddit, title, body FROM (
  SELECT *, row_number() OVER (PARTITION BY url, author {_LAST}) AS rn FROM sc) WHERE rn = 1"""

REALTIME_COMMENT_TABLES_SQL = "WITH " + STREAM_COMMENTS_CTE + f"""
SELECT author, created_utc, created_utc * 1000 AS created_ms, url, subreddit, title, body FROM (
  SELECT *, row_number() OVER (PARTITION BY author, created_utc {_LAST}) AS rn FROM sc) WHERE rn = 1"""

FIRST_REALTIME_POSTS_SQL = "WITH " + STREAM_COMMENTS_CTE + f"""
SELECT author, "rank", url, title, created_utc FROM (
  SELECT *, row_number() OVER (PARTITION BY author {_FIRST}) AS "rank" FROM sc) WHERE "rank" <= 5"""

MERGED_USER_POSTS_SQL = "WITH " + CLEAN_COMMENTS_CTE + "," + STREAM_COMMENTS_CTE + """
SELECT DISTINCT author, url, title FROM (
  SELECT author, url, title FROM clean UNION ALL SELECT author, url, title FROM sc)"""

STREAM_POST_COMMENTERS_SQL = "WITH " + CLEAN_COMMENTS_CTE + "," + STREAM_COMMENTS_CTE + """
SELECT url, author, max(created_utc) AS created_utc FROM clean WHERE url IN (SELECT url FROM sc) GROUP BY 1, 2"""

STREAM_HOT_POSTS_SQL = "WITH " + STREAM_COMMENTS_CTE + """
SELECT hour_start, url, n_users, row_number() OVER (PARTITION BY hour_start ORDER BY n_users DESC, url) AS hot_rank
FROM (SELECT date_trunc('hour', "timestamp") AS hour_start, url, count(DISTINCT author) AS n_users FROM sc GROUP BY 1, 2)"""
