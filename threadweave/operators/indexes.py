"""The user -> post and post -> user indexes of the batch and realtime layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   columns: list[str]) -> DataFrame:
    """Primary-key upsert: one row per ``keys``, the one greatest by ``order``.

    ``max_by`` keeps one row per key and map task before the shuffle, so a hot
    key is cheap there; within a task the rows are sorted by key.
    """
    value = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*keys).agg(F.max_by(value, rank).alias("_v"))
            .select(*keys, *[F.col("_v").getField(c).alias(c) for c in columns]))


USER_POSTS_COLUMNS = ["author", "created_utc", "created_ms", "url", "subreddit", "title",
                      "year_month", "body"]
POST_USERS_COLUMNS = ["url", "author", "created_utc", "created_ms", "subreddit", "title",
                      "year_month", "body"]
EDGES_SCHEMA = "user1 string, user2 string, weight bigint"


def user_posts_table(clean: DataFrame) -> DataFrame:
    """By-user index: one row per (author, created_utc); the comment with the
    greatest id survives when several share the second. A re-scraped copy of
    one id keeps the greatest body, which is the edited text (an edit appends
    to the original); remaining ties are broken on the other columns so the
    survivor is always the same."""
    rest = [c for c in USER_POSTS_COLUMNS if c not in ("author", "created_utc")]
    return latest_per_key(clean, ["author", "created_utc"],
                          ["id", "body", "url", "subreddit", "title"], rest)


def post_users_table(clean: DataFrame) -> DataFrame:
    """By-post index: one row per (url, author); the comment with the greatest
    (created_utc, id) survives, then the greatest body (remaining ties are
    broken on the other columns so the survivor is always the same)."""
    rest = [c for c in POST_USERS_COLUMNS if c not in ("url", "author")]
    return latest_per_key(clean, ["url", "author"],
                          ["created_utc", "id", "body", "subreddit", "title"], rest)


def ordered_list(df: DataFrame, key: str, item: str, order: list[str],
                 list_name: str, count_name: str) -> DataFrame:
    """One row per ``key`` with every ``item`` in ``order`` (repeats kept)."""
    entry = F.struct(*[F.col(c) for c in order], F.col(item).alias("_item"))
    lists = df.groupBy(key).agg(F.array_sort(F.collect_list(entry)).alias("_l"))
    return lists.select(key, F.col("_l._item").alias(list_name),
                        F.size("_l").cast("bigint").alias(count_name))


def posts_by_user(clean: DataFrame) -> DataFrame:
    """Each user's post urls in comment order (created_utc, id, url)."""
    return ordered_list(clean, "author", "url", ["created_utc", "id", "url"], "urls", "n_urls")


def users_by_post(clean: DataFrame) -> DataFrame:
    """Each post's commenters in comment order (created_utc, id, author)."""
    return ordered_list(clean, "url", "author", ["created_utc", "id", "author"],
                        "authors", "n_authors")


def submission_titles(submissions: DataFrame) -> DataFrame:
    """One title per url: the latest submission's (created_utc, then id)."""
    subs = submissions.where(F.col("url").isNotNull())
    return latest_per_key(subs, ["url"], ["created_utc", "id"], ["title"])


def post_catalog(clean: DataFrame, submissions: DataFrame) -> DataFrame:
    """Title and latest comment body by post url."""
    bodies = latest_per_key(clean, ["url"], ["created_utc", "id", "body"], ["body"])
    return bodies.join(submission_titles(submissions), "url", "left").select("url", "title", "body")


def first_rows(df: DataFrame, key: str, order: list[str], n: int,
               rank: str = "rank") -> DataFrame:
    """The first ``n`` rows per ``key`` in ``order``, numbered from 1.

    Planned as a window group limit (partial top-n before the shuffle)."""
    w = Window.partitionBy(key).orderBy(*[F.col(c) for c in order])
    return (df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
            .withColumn(rank, F.col(rank).cast("bigint")))


def lookup(table: DataFrame, keys: DataFrame, table_key: str, key: str) -> DataFrame:
    """Rows of ``table`` whose ``table_key`` is one of ``keys[key]``."""
    wanted = keys.select(F.col(key).alias(table_key)).distinct()
    return table.join(wanted, table_key, "left_semi")


def write_sorted(df: DataFrame, order: list, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` range-partitioned and sorted on ``order``: files are
    globally ordered, so Parquet min/max statistics skip row groups on
    lookups by the leading column, and one key's rows may span tasks."""
    writer = df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_user_posts(user_posts: DataFrame, path: str) -> None:
    """Store the by-user index partitioned by month, sorted by (author,
    created_utc) inside each file; range partitioning keeps a prolific user's
    rows spread over several files instead of one task."""
    write_sorted(user_posts, ["year_month", "author", "created_utc"], path, partition_by="year_month")


def write_post_users(post_users: DataFrame, path: str) -> None:
    """Store the by-post index sorted by (url, author)."""
    write_sorted(post_users, ["url", "author"], path)


def write_edges(edges: DataFrame, path: str) -> None:
    """Store both directions of each edge as :func:`~threadweave.operators.graph.edges_by_user`
    gives them: clustered by user1, heaviest first. A user's fellow list is bounded by
    the number of users, so no file grows with the comment volume alone."""
    edges.write.mode("errorifexists").parquet(path)
