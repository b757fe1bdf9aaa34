"""Reference SQL (DuckDB) for the jobs combining archive and stream."""

from threadweave.plans.batch_sql import CLEAN_COMMENTS_CTE
from threadweave.plans.realtime_sql import STREAM_COMMENTS_CTE
from threadweave.plans.stream_sql import RT_EDGES_CTE

_HOURLY = """,
hist AS (SELECT DISTINCT url, author FROM clean),
firsts AS (
  SELECT url, author, min(time_bucket(INTERVAL 1 HOUR, "timestamp")) AS s FROM sc GROUP BY 1, 2
),
new_m AS (SELECT f.* FROM firsts f WHERE NOT EXISTS (
  SELECT 1 FROM hist h WHERE h.url = f.url AND h.author = f.author)),
pairs AS (
  SELECT greatest(a.s, b.s) AS s, a.author AS user1, b.author AS user2
  FROM new_m a JOIN new_m b ON a.url = b.url AND a.author < b.author
  UNION ALL
  SELECT a.s, least(a.author, h.author), greatest(a.author, h.author)
  FROM new_m a JOIN hist h ON a.url = h.url
)"""

COMMON_POST_DELTA_SQL = "WITH " + CLEAN_COMMENTS_CTE + "," + STREAM_COMMENTS_CTE + _HOURLY + """
SELECT s AS slice_start, user1, user2, count(*) AS delta FROM pairs GROUP BY 1, 2, 3"""

MERGED_EDGE_WEIGHTS_SQL = "WITH " + RT_EDGES_CTE + """
SELECT coalesce(h.user1, r.user1) AS user1, coalesce(h.user2, r.user2) AS user2,
       coalesce(h.w, 0) AS batch_weight, coalesce(r.rt_weight, 0) AS rt_weight,
       coalesce(h.w, 0) + coalesce(r.rt_weight, 0) AS weight,
       coalesce(h.user1, r.user1) || ' ' || coalesce(h.user2, r.user2) AS pair_key
FROM e_hist h FULL JOIN (SELECT * FROM rt WHERE rt_weight > 0) r USING (user1, user2)"""

TOP_FELLOWS_SQL = "WITH " + RT_EDGES_CTE + """,
sym AS (SELECT user1, user2, w FROM e_all UNION ALL SELECT user2, user1, w FROM e_all)
SELECT "user", "rank", fellow, weight FROM (
  SELECT user1 AS "user", row_number() OVER (PARTITION BY user1 ORDER BY w DESC, user2) AS "rank",
         user2 AS fellow, w AS weight FROM sym)
WHERE "rank" <= 6"""

INCREMENTAL_BATCH_REFRESH_SQL = "WITH " + RT_EDGES_CTE + """
SELECT user1, user2, w AS weight FROM e_all UNION ALL SELECT user2, user1, w FROM e_all"""

REQUESTED_USER_FELLOWS_SQL = "WITH " + RT_EDGES_CTE + """,
names AS (SELECT DISTINCT user_name FROM view_requests WHERE user_name IS NOT NULL),
layers AS (
  SELECT user1, user2, 'batch' AS layer, w AS weight FROM e_hist
  UNION ALL SELECT user2, user1, 'batch', w FROM e_hist
  UNION ALL SELECT user1, user2, 'realtime', rt_weight FROM rt WHERE rt_weight > 0
  UNION ALL SELECT user2, user1, 'realtime', rt_weight FROM rt WHERE rt_weight > 0
)
SELECT user1 AS user_name, layer, user2 AS fellow, weight FROM layers
WHERE user1 IN (SELECT user_name FROM names)"""

EXPAND_FELLOWS_SQL = "WITH " + CLEAN_COMMENTS_CTE + "," + STREAM_COMMENTS_CTE + """,
authors AS (SELECT DISTINCT author FROM sc),
h AS (SELECT url, author, count(*) AS n FROM clean GROUP BY 1, 2)
SELECT a.author, f.author AS fellow, sum(a.n * f.n) AS n_walks
FROM h a JOIN h f ON a.url = f.url
WHERE a.author IN (SELECT author FROM authors)
GROUP BY 1, 2"""
