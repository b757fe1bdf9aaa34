"""Reference SQL (DuckDB dialect) for the batch-layer jobs, over the stored
tables registered as views under their own names. Tests compare each job with
its statement."""

# Clean archive comments: known author, 1-10 digit seconds, a linked post with a url.
CLEAN_COMMENTS_CTE = """
clean AS (
  SELECT c.id, c.author, TRY_CAST(trim(c.created_utc) AS BIGINT) AS created_utc,
         c.subreddit, c.subreddit_id, c.link_id, c.name, c.parent_id, c.body,
         c.score, c.ups, c.controversiality, s.url, s.title
  FROM comments c JOIN submissions s ON c.link_id = s.name
  WHERE c.author IS NOT NULL AND c.author <> '[deleted]'
    AND regexp_full_match(trim(c.created_utc), '[0-9]{1,10}')
    AND s.url IS NOT NULL
),
clean_m AS (
  SELECT *, created_utc * 1000 AS created_ms,
         strftime(make_timestamp(created_utc * 1000000), '%Y_%m') AS year_month
  FROM clean
)"""

# The graph: distinct common posts per unordered pair.
GRAPH_CTE = CLEAN_COMMENTS_CTE + """,
members AS (SELECT DISTINCT url, author FROM clean),
edges AS (
  SELECT a.author AS user1, b.author AS user2, count(*) AS weight
  FROM members a JOIN members b ON a.url = b.url AND a.author < b.author
  GROUP BY 1, 2
),
sym AS (
  SELECT user1, user2, weight FROM edges
  UNION ALL SELECT user2, user1, weight FROM edges
)"""

CO_COMMENT_PAIRS_SQL = "WITH " + CLEAN_COMMENTS_CTE + """
SELECT DISTINCT a.url, a.author AS user1, b.author AS user2
FROM clean a JOIN clean b ON a.url = b.url AND a.author < b.author"""

CO_COMMENT_EDGES_SQL = "WITH " + GRAPH_CTE + "\nSELECT user1, user2, weight FROM edges"

SYMMETRIC_EDGE_TABLE_SQL = "WITH " + GRAPH_CTE + "\nSELECT user1, user2, weight FROM sym"

BATCH_VIEW_BUILD_SQL = SYMMETRIC_EDGE_TABLE_SQL

MONTHLY_EDGES_SQL = "WITH " + CLEAN_COMMENTS_CTE + """,
mm AS (SELECT DISTINCT year_month, url, author FROM clean_m)
SELECT a.year_month, a.author AS user1, b.author AS user2, count(*) AS weight
FROM mm a JOIN mm b ON a.year_month = b.year_month AND a.url = b.url AND a.author < b.author
GROUP BY 1, 2, 3"""

# Every window is built anew, and each is compared with the one before.
MONTH_WINDOW_GRAPH_SQL = "WITH " + CLEAN_COMMENTS_CTE + """,
days AS (SELECT CAST(d AS DATE) AS day, epoch(d + INTERVAL 86399 SECOND) AS until,
                epoch(d + INTERVAL 86399 SECOND - INTERVAL 1 MONTH) AS since
         FROM generate_series(TIMESTAMP '2024-01-31', TIMESTAMP '2024-02-29', INTERVAL 1 DAY) t(d)),
wm AS (SELECT DISTINCT day, url, author FROM clean JOIN days ON created_utc > since AND created_utc <= until),
we AS (SELECT a.day, a.author AS user1, b.author AS user2, count(*) AS w
       FROM wm a JOIN wm b ON a.day = b.day AND a.url = b.url AND a.author < b.author GROUP BY 1, 2, 3),
moves AS (SELECT day, user1, user2, w, 0 AS old FROM we
          UNION ALL SELECT CAST(day + INTERVAL 1 DAY AS DATE), user1, user2, 0, w FROM we)
SELECT day, user1, user2, CAST(sum(w) AS BIGINT) AS weight, CAST(sum(w) - sum(old) AS BIGINT) AS change
FROM moves WHERE day BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
GROUP BY 1, 2, 3 HAVING sum(w) <> sum(old)"""

STRONGEST_FELLOW_SQL = "WITH " + GRAPH_CTE + """,
ranked AS (
  SELECT user1, user2, weight,
         row_number() OVER (PARTITION BY user1 ORDER BY weight DESC, user2) AS rn
  FROM sym
)
SELECT user1 AS "user", user2 AS fellow, weight, CAST(weight AS VARCHAR) || ' ' || user2 AS label
FROM ranked WHERE rn = 1"""

TOP_NEIGHBORS_SQL = "WITH " + GRAPH_CTE + """,
ranked AS (
  SELECT user1, user2, weight,
         row_number() OVER (PARTITION BY user1 ORDER BY weight DESC, user2) AS rn
  FROM sym
)
SELECT user1 AS "user", rn AS "rank", user2 AS fellow, weight FROM ranked WHERE rn <= 6"""

COLD_START_USERS_SQL = "WITH " + GRAPH_CTE + """
SELECT DISTINCT user_name FROM view_requests
WHERE user_name IS NOT NULL AND user_name NOT IN (SELECT user1 FROM sym)"""

GRAPH_COMPONENTS_SQL = "WITH RECURSIVE " + GRAPH_CTE.replace("sym AS (", "sym AS MATERIALIZED (") + """,
reach(start_node, node) AS (
  SELECT DISTINCT user1, user1 FROM sym
  UNION
  SELECT r.start_node, s.user2 FROM reach r JOIN sym s ON r.node = s.user1
),
comp AS (SELECT start_node AS "user", min(node) AS component FROM reach GROUP BY 1)
SELECT "user", component, count(*) OVER (PARTITION BY component) AS size FROM comp"""

POST_AUTHOR_PAIRS_SQL = "WITH " + CLEAN_COMMENTS_CTE + "\nSELECT url, author FROM clean"

HISTORY_MEMBERSHIPS_SQL = "WITH " + CLEAN_COMMENTS_CTE + """
SELECT url, author, min(created_utc) AS first_utc, count(*) AS n_comments
FROM clean GROUP BY 1, 2"""

LIVE_COMMENTS_SQL = "WITH " + CLEAN_COMMENTS_CTE + """
SELECT author, year_month, created_utc, created_ms, subreddit, id, body,
       score, ups, controversiality, title, url
FROM clean_m"""

USER_POSTS_TABLE_SQL = "WITH " + CLEAN_COMMENTS_CTE + """
SELECT author, created_utc, created_ms, url, subreddit, title, year_month, body
FROM (SELECT *, row_number() OVER (PARTITION BY author, created_utc ORDER BY id DESC, body DESC NULLS LAST,
                   url DESC NULLS LAST, subreddit DESC NULLS LAST, title DESC NULLS LAST) AS rn
      FROM clean_m) WHERE rn = 1"""

POST_USERS_TABLE_SQL = "WITH " + CLEAN_COMMENTS_CTE + """
SELECT url, author, created_utc, created_ms, subreddit, title, year_month, body
FROM (SELECT *, row_number() OVER (PARTITION BY url, author ORDER BY created_utc DESC, id DESC,
                   body DESC NULLS LAST, subreddit DESC NULLS LAST, title DESC NULLS LAST) AS rn
      FROM clean_m) WHERE rn = 1"""

POSTS_BY_USER_SQL = "WITH " + CLEAN_COMMENTS_CTE + """
SELECT author, list(url ORDER BY created_utc, id, url) AS urls, count(*) AS n_urls
FROM clean GROUP BY 1"""

USERS_BY_POST_SQL = "WITH " + CLEAN_COMMENTS_CTE + """
SELECT url, list(author ORDER BY created_utc, id, author) AS authors, count(*) AS n_authors
FROM clean GROUP BY 1"""

POST_CATALOG_SQL = "WITH " + CLEAN_COMMENTS_CTE + """,
titles AS (
  SELECT url, title FROM (
    SELECT url, title, row_number() OVER (PARTITION BY url ORDER BY created_utc DESC, id DESC) AS rn
    FROM submissions WHERE url IS NOT NULL) WHERE rn = 1
),
bodies AS (
  SELECT url, body FROM (
    SELECT url, body, row_number() OVER (PARTITION BY url ORDER BY created_utc DESC, id DESC, body DESC NULLS LAST) AS rn
    FROM clean) WHERE rn = 1
)
SELECT b.url, t.title, b.body FROM bodies b LEFT JOIN titles t USING (url)"""

FIRST_POSTS_SQL = "WITH " + CLEAN_COMMENTS_CTE + """,
up AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY author, created_utc ORDER BY id DESC, body DESC NULLS LAST,
                 url DESC NULLS LAST, subreddit DESC NULLS LAST, title DESC NULLS LAST) AS rn
                 FROM clean) WHERE rn = 1
)
SELECT author, "rank", created_utc, url, title FROM (
  SELECT *, row_number() OVER (PARTITION BY author ORDER BY created_utc) AS "rank" FROM up)
WHERE "rank" <= 5"""

REQUESTED_USER_POSTS_SQL = "WITH " + CLEAN_COMMENTS_CTE + """,
up AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY author, created_utc ORDER BY id DESC, body DESC NULLS LAST,
                 url DESC NULLS LAST, subreddit DESC NULLS LAST, title DESC NULLS LAST) AS rn
                 FROM clean) WHERE rn = 1
)
SELECT author, created_utc, url, title, body FROM up
WHERE author IN (SELECT user_name FROM view_requests WHERE user_name IS NOT NULL)"""

ARCHIVE_GRAPH_BUILD_SQL = """
WITH j AS (
  SELECT line AS j FROM archive_lines
  WHERE regexp_matches(path, '(^|/)RC_[0-9]{4}-[0-9]{2}$') AND right(path, 7) >= '2023-12'
    AND json_valid(line) AND json_type(line) = 'OBJECT'
),
members AS (
  SELECT DISTINCT s.url, json_extract_string(j, '$.author') AS author
  FROM j JOIN submissions s ON s.name = json_extract_string(j, '$.link_id') AND s.url IS NOT NULL
  WHERE json_extract_string(j, '$.id') IS NOT NULL AND json_type(j, '$.author') = 'VARCHAR'
    AND json_extract_string(j, '$.author') <> '[deleted]'
    AND regexp_full_match(trim(json_extract_string(j, '$.created_utc')), '[0-9]{1,10}')
)
SELECT a.author AS user1, b.author AS user2, count(*) AS weight
FROM members a JOIN members b ON a.url = b.url AND a.author <> b.author GROUP BY 1, 2"""
