"""Reference SQL (DuckDB) for the recommendation jobs."""

from threadweave.plans.batch_sql import CLEAN_COMMENTS_CTE
from threadweave.plans.realtime_sql import STREAM_COMMENTS_CTE

_FELLOW_PICK = """
ranked AS (
  SELECT user1 AS u, user2 AS f, row_number() OVER (PARTITION BY user1 ORDER BY weight DESC, user2) AS rk
  FROM sym WHERE user1 IN (SELECT n FROM names)
),
fellows AS (SELECT * FROM ranked WHERE rk <= 6),
cands AS (
  SELECT f.u, f.rk, f.f, p.url, p.first_utc
  FROM fellows f JOIN members p ON p.author = f.f
  WHERE NOT EXISTS (SELECT 1 FROM members s WHERE s.author = f.u AND s.url = p.url)
),
picks AS (
  SELECT u, rk, f, url FROM (
    SELECT *, row_number() OVER (PARTITION BY u, rk ORDER BY first_utc, url) AS pn FROM cands)
  WHERE pn = 1
)"""

_EDGES = """,
edges AS (
  SELECT a.author AS user1, b.author AS user2, count(*) AS weight
  FROM members a JOIN members b ON a.url = b.url AND a.author < b.author GROUP BY 1, 2
),
sym AS (SELECT user1, user2, weight FROM edges UNION ALL SELECT user2, user1, weight FROM edges),"""

_SUB_TITLES = """
sub_titles AS (
  SELECT url, title FROM (
    SELECT url, title, row_number() OVER (PARTITION BY url ORDER BY created_utc DESC, id DESC) AS rn
    FROM submissions WHERE url IS NOT NULL) WHERE rn = 1
)"""

RECOMMEND_POSTS_SQL = "WITH " + CLEAN_COMMENTS_CTE + "," + STREAM_COMMENTS_CTE + """,
names AS (SELECT DISTINCT user_name AS n FROM view_requests WHERE route = 'show' AND user_name IS NOT NULL),
members AS (
  SELECT url, author, min(created_utc) AS first_utc FROM (
    SELECT url, author, created_utc FROM clean UNION ALL SELECT url, author, created_utc FROM sc)
  GROUP BY 1, 2
)""" + _EDGES + _FELLOW_PICK + "," + _SUB_TITLES + """,
live_titles AS (
  SELECT url, title FROM (
    SELECT url, title, row_number() OVER (PARTITION BY url ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM sc WHERE title IS NOT NULL) WHERE rn = 1
)
SELECT p.u AS user_name, p.rk AS fellow_rank, p.f AS other_user, p.url,
       coalesce(l.title, s.title) AS title
FROM picks p LEFT JOIN live_titles l ON l.url = p.url LEFT JOIN sub_titles s ON s.url = p.url"""

ANSWER_REQUESTS_SQL = "WITH " + CLEAN_COMMENTS_CTE + "," + STREAM_COMMENTS_CTE + "," + _SUB_TITLES + """,
requests AS (
  SELECT DISTINCT request_id, user_name, requested_at, epoch_us(requested_at) AS moment,
         epoch_us(requested_at - INTERVAL 1 MONTH) AS month_ago
  FROM view_requests WHERE route = 'show' AND user_name IS NOT NULL AND requested_at IS NOT NULL
),
known AS (
  SELECT url, author, created_utc, -1 AS since FROM clean
  UNION ALL SELECT url, author, created_utc, epoch_us("timestamp") FROM sc
),
members AS (SELECT url, author, min(since) AS since FROM known GROUP BY 1, 2),
weights AS (
  SELECT r.request_id, r.user_name, r.moment, r.month_ago, b.author AS fellow, count(*) AS weight
  FROM requests r JOIN members a ON a.author = r.user_name AND a.since <= r.moment
  JOIN members b ON b.url = a.url AND b.author <> a.author AND b.since <= r.moment
  GROUP BY ALL
),
fellows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, user_name, moment ORDER BY weight DESC, fellow) AS rk
                 FROM weights) WHERE rk <= 6
),
offers AS (
  SELECT f.request_id, f.user_name, f.moment, f.rk, f.fellow, k.url,
         row_number() OVER (PARTITION BY f.request_id, f.user_name, f.moment, f.rk ORDER BY k.created_utc, k.url) AS n
  FROM fellows f JOIN known k ON k.author = f.fellow AND k.since <= f.moment AND k.created_utc * 1000000 > f.month_ago
  WHERE NOT EXISTS (SELECT 1 FROM members s WHERE s.author = f.user_name AND s.url = k.url AND s.since <= f.moment)
),
live_titles AS (
  SELECT o.url, o.moment, arg_max(sc.title, (sc."timestamp", sc."partition", sc."offset")) AS title
  FROM (SELECT DISTINCT url, moment FROM offers WHERE n = 1) o
  JOIN sc ON sc.url = o.url AND sc.title IS NOT NULL AND epoch_us(sc."timestamp") <= o.moment GROUP BY 1, 2
)
SELECT o.request_id, o.rk AS fellow_rank, o.user_name, o.fellow AS other_user, o.url, coalesce(l.title, s.title) AS title
FROM offers o LEFT JOIN live_titles l ON l.url = o.url AND l.moment = o.moment LEFT JOIN sub_titles s ON s.url = o.url
WHERE o.n = 1"""

ALL_USER_RECOMMENDATIONS_SQL = "WITH " + CLEAN_COMMENTS_CTE + """,
members AS (SELECT url, author, min(created_utc) AS first_utc FROM clean GROUP BY 1, 2),
names AS (SELECT DISTINCT author AS n FROM clean)""" + _EDGES + _FELLOW_PICK + "," + _SUB_TITLES + """
SELECT p.u AS author, p.rk AS fellow_rank, p.f AS other_user, p.url, s.title
FROM picks p LEFT JOIN sub_titles s ON s.url = p.url"""

UNSEEN_CANDIDATE_POSTS_SQL = "WITH " + CLEAN_COMMENTS_CTE + """,
members AS (SELECT url, author, min(created_utc) AS first_utc FROM clean GROUP BY 1, 2),
names AS (SELECT DISTINCT user_name AS n FROM view_requests WHERE route = 'show' AND user_name IS NOT NULL)""" \
    + _EDGES + _FELLOW_PICK + """
SELECT u AS user_name, rk AS fellow_rank, f AS other_user, url, first_utc FROM cands"""

RECOMMENDATION_BACKTEST_SQL = "WITH " + CLEAN_COMMENTS_CTE + """,
members AS (SELECT url, author, min(created_utc) AS first_utc FROM clean WHERE created_utc < 1706745600 GROUP BY 1, 2),
names AS (SELECT DISTINCT author AS n FROM clean)""" + _EDGES + _FELLOW_PICK + """
SELECT rk AS fellow_rank, count(*) AS n_offered, count(*) FILTER (EXISTS (
  SELECT 1 FROM clean c WHERE c.author = u AND c.url = picks.url AND c.created_utc >= 1706745600)) AS n_taken
FROM picks GROUP BY 1"""
