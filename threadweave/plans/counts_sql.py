"""Reference SQL (DuckDB) for the distinct-user counts."""

DISTINCT_USER_JOB_SQL = """
SELECT count(DISTINCT author) AS n_users FROM comments
WHERE author IS NOT NULL AND author <> '[deleted]'"""

MONTHLY_DISTINCT_USERS_SQL = """
SELECT strftime(make_timestamp(TRY_CAST(trim(created_utc) AS BIGINT) * 1000000), '%Y_%m') AS year_month,
       count(DISTINCT author) AS n_users
FROM comments
WHERE author IS NOT NULL AND author <> '[deleted]'
  AND regexp_full_match(trim(created_utc), '[0-9]{1,10}')
GROUP BY 1"""

USER_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT author, strftime(make_timestamp(TRY_CAST(trim(created_utc) AS BIGINT) * 1000000), '%Y_%m') AS year_month
  FROM comments
  WHERE author IS NOT NULL AND author <> '[deleted]' AND regexp_full_match(trim(created_utc), '[0-9]{1,10}')),
firsts AS (SELECT author, min(year_month) AS first_month FROM months GROUP BY 1)
SELECT first_month, year_month, count(*) AS n_users FROM months JOIN firsts USING (author) GROUP BY 1, 2"""
