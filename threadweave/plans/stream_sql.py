"""Reference SQL (DuckDB) for the streaming jobs' final tables."""

from threadweave.plans.batch_sql import CLEAN_COMMENTS_CTE
from threadweave.plans.ingest_sql import TICK_REPLAY_PUBLISH_SQL
from threadweave.plans.realtime_sql import (
    REALTIME_INDEXES_SQL, STREAM_COMMENTS_CTE, STREAM_HOT_POSTS_SQL, STREAM_TITLE_CACHE_SQL,
)

PACED_TICK_REPLAY_SQL = TICK_REPLAY_PUBLISH_SQL

_MEMBER_EDGES = """
hist AS (SELECT DISTINCT url, author FROM clean),
allm AS (SELECT DISTINCT url, author FROM (SELECT url, author FROM clean UNION ALL SELECT url, author FROM sc)),
e_all AS (SELECT a.author AS user1, b.author AS user2, count(*) AS w
          FROM allm a JOIN allm b ON a.url = b.url AND a.author < b.author GROUP BY 1, 2),
e_hist AS (SELECT a.author AS user1, b.author AS user2, count(*) AS w
           FROM hist a JOIN hist b ON a.url = b.url AND a.author < b.author GROUP BY 1, 2),
rt AS (SELECT a.user1, a.user2, a.w - coalesce(h.w, 0) AS rt_weight
       FROM e_all a LEFT JOIN e_hist h USING (user1, user2))"""

RT_EDGES_CTE = CLEAN_COMMENTS_CTE + "," + STREAM_COMMENTS_CTE + "," + _MEMBER_EDGES

STREAM_GRAPH_UPDATE_SQL = "WITH " + RT_EDGES_CTE + """
SELECT user1, user2, rt_weight FROM rt WHERE rt_weight > 0"""

REFRESH_THEN_STREAM_SQL = "WITH " + RT_EDGES_CTE + """,
absorbed AS (SELECT url, author FROM clean
             UNION SELECT url, author FROM sc WHERE "timestamp" < TIMESTAMP '2024-03-01 03:00:00'),
e_batch AS (SELECT a.author AS user1, b.author AS user2, count(*) AS w
            FROM absorbed a JOIN absorbed b ON a.url = b.url AND a.author < b.author GROUP BY 1, 2)
SELECT user1, user2, coalesce(b.w, 0) AS batch_weight, a.w - coalesce(b.w, 0) AS rt_weight
FROM e_all a LEFT JOIN e_batch b USING (user1, user2)"""

STREAM_DISTINCT_USERS_SQL = "WITH " + STREAM_COMMENTS_CTE + """
SELECT count(DISTINCT author) AS n_users FROM sc"""

STREAM_MONTHLY_DISTINCT_USERS_SQL = "WITH " + STREAM_COMMENTS_CTE + """
SELECT strftime(make_timestamp(created_utc * 1000000), '%Y_%m') AS year_month,
       count(DISTINCT author) AS n_users
FROM sc GROUP BY 1"""

# The messages are the tick files' elements instead of the topic's rows.
TICK_GRAPH_REPLAY_SQL = "WITH " + CLEAN_COMMENTS_CTE + """,
el AS (SELECT unnest(json_extract(line, '$[*]')) AS e FROM tick_lines
       WHERE json_valid(line) AND json_type(line) = 'ARRAY'),
sc AS (SELECT json_extract_string(e, '$.author') AS author, json_extract_string(e, '$.url') AS url FROM el
       WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.author') = 'VARCHAR'
         AND json_extract_string(e, '$.author') <> '[deleted]' AND json_extract_string(e, '$.url') IS NOT NULL
         AND regexp_full_match(trim(json_extract_string(e, '$.created_utc')), '[0-9]{1,10}')),""" + _MEMBER_EDGES + """
SELECT user1, user2, rt_weight FROM rt WHERE rt_weight > 0"""

__all__ = ["STREAM_HOT_POSTS_SQL", "TICK_GRAPH_REPLAY_SQL", "REALTIME_INDEXES_SQL", "STREAM_TITLE_CACHE_SQL", "STREAM_GRAPH_UPDATE_SQL",
           "STREAM_DISTINCT_USERS_SQL", "STREAM_MONTHLY_DISTINCT_USERS_SQL", "RT_EDGES_CTE"]
