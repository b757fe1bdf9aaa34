"""Batch-layer jobs: the co-comment graph, its derived views and the indexes."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadweave.functions.columns import edge_label
from threadweave.operators import graph, indexes
from threadweave.operators.components import connected_components
from threadweave.operators.fellows import closest_fellows
from threadweave.operators.window_graph import window_changes
from threadweave.plans.common import clean, requested_names, write_history
from threadweave.session import materialize, new_run_dir
from threadweave.sources.archive import archive_comments
from threadweave.sources.comments import clean_comments, comment_rejections
from threadweave.sources.tables import read_table


def batch_graph(spark: SparkSession, root: str) -> DataFrame:
    """Undirected weighted graph (user1 < user2) of the archive."""
    return graph.co_comment_edges(graph.memberships(clean(spark, root)))


def co_comment_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every post with every unordered pair of its distinct commenters."""
    return graph.co_comment_pairs(graph.memberships(clean(spark, root)))


def co_comment_edges(spark: SparkSession, root: str) -> DataFrame:
    """The weighted undirected co-comment graph."""
    return batch_graph(spark, root)


def symmetric_edge_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the graph in both directions, clustered by user1 and heaviest
    first, and read the stored table back."""
    path = new_run_dir(spark, "edges")
    indexes.write_edges(graph.edges_by_user(graph.memberships(clean(spark, root))), path)
    return spark.read.schema(indexes.EDGES_SCHEMA).parquet(path)


def monthly_edges(spark: SparkSession, root: str) -> DataFrame:
    """A separate co-comment graph per UTC calendar month."""
    members = graph.memberships(clean(spark, root), keys=("year_month",))
    return graph.co_comment_edges(members, keys=("year_month",))


def month_window_graph(spark: SparkSession, root: str, first: str = "2024-02-01", last: str = "2024-02-29") -> DataFrame:
    """Day by day, the pairs whose weight in the graph of the past month changes:
    (day, user1, user2, weight, change). Stores the graph as it stands after the last day."""
    start = dt.date.fromisoformat(first)
    # Not stored: there can be far more changes than comments, and each pair's are in one task.
    changes = window_changes(clean(spark, root), start, dt.date.fromisoformat(last))
    (changes.groupBy("cell", "user1", "user2").agg(F.sum("change").alias("weight")).where("weight > 0").drop("cell")
     .write.parquet(f"{new_run_dir(spark, 'month-graph')}/edges"))
    so_far = Window.partitionBy("cell", "user1", "user2").orderBy("day")
    return (changes.withColumn("weight", F.sum("change").over(so_far)).where(F.col("day") >= F.lit(start))
            .select("day", "user1", "user2", "weight", "change"))


def strongest_fellow(spark: SparkSession, root: str) -> DataFrame:
    """Each user's single strongest fellow with its 'weight user' label."""
    top = closest_fellows(materialize(graph.memberships(clean(spark, root))), k=1)
    return top.select("user", "fellow", "weight", edge_label("weight", "fellow").alias("label"))


def top_neighbors(spark: SparkSession, root: str) -> DataFrame:
    return closest_fellows(materialize(graph.memberships(clean(spark, root))), k=6)


def cold_start_users(spark: SparkSession, root: str) -> DataFrame:
    """Requested names (any route) that have no fellow."""
    return graph.cold_start_users(requested_names(spark, root), graph.memberships(clean(spark, root)))


def graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components labelled by their smallest member, with sizes."""
    groups = connected_components(graph.component_edges(graph.memberships(clean(spark, root))), "author", "first_author")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return groups.join(sizes, "component").select(F.col("node").alias("user"), "component", "size")


def post_author_pairs(spark: SparkSession, root: str) -> DataFrame:
    return graph.post_author_pairs(clean(spark, root))


def history_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (url, author) with first comment time and row count, stored once as the
    table that a stream job reads when it starts."""
    return write_history(spark, root, new_run_dir(spark, "history")).select("url", "author", "first_utc", "n_comments")


def live_comments(spark: SparkSession, root: str) -> DataFrame:
    """The enriched comment row: month label and millisecond time added."""
    return clean(spark, root).select(
        "author", "year_month", "created_utc", "created_ms", "subreddit", "id", "body",
        "score", "ups", "controversiality", "title", "url")


def user_posts_table(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the by-user index, then read it back."""
    path = new_run_dir(spark, "user_posts")
    table = indexes.user_posts_table(clean(spark, root))
    indexes.write_user_posts(table, path)
    return spark.read.schema(table.schema).parquet(path).select(*indexes.USER_POSTS_COLUMNS)


def post_users_table(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the by-post index, then read it back."""
    path = new_run_dir(spark, "post_users")
    table = indexes.post_users_table(clean(spark, root))
    indexes.write_post_users(table, path)
    return spark.read.schema(table.schema).parquet(path).select(*indexes.POST_USERS_COLUMNS)


def posts_by_user(spark: SparkSession, root: str) -> DataFrame:
    return indexes.posts_by_user(clean(spark, root))


def users_by_post(spark: SparkSession, root: str) -> DataFrame:
    return indexes.users_by_post(clean(spark, root))


def post_catalog(spark: SparkSession, root: str) -> DataFrame:
    return indexes.post_catalog(clean(spark, root), read_table(spark, root, "submissions"))


def first_posts(spark: SparkSession, root: str) -> DataFrame:
    """Each user's five oldest by-user index rows."""
    table = indexes.user_posts_table(clean(spark, root))
    return indexes.first_rows(table, "author", ["created_utc"], 5).select(
        "author", "rank", "created_utc", "url", "title")


def requested_user_posts(spark: SparkSession, root: str) -> DataFrame:
    """By-user index rows of every requested user (exact names)."""
    table = indexes.user_posts_table(clean(spark, root))
    rows = indexes.lookup(table, requested_names(spark, root), "author", "user_name")
    return rows.select("author", "created_utc", "url", "title", "body")


def build_batch_views(spark: SparkSession, comments: DataFrame, submissions: DataFrame,
                      out: str) -> dict:
    """Full rebuild of the batch layer under ``out``.

    Writes the rejected rows with their reason, the by-user and by-post
    indexes, and the graph in both directions. The clean comments feed four
    writes, so they are persisted once (a lost executor's blocks are
    recomputed from the scan).
    """
    paths = {name: f"{out}/{name}" for name in ("rejected", "user_posts", "post_users", "edges")}
    comment_rejections(comments, submissions).write.mode("errorifexists") \
        .partitionBy("reason").parquet(paths["rejected"])
    cleaned = clean_comments(comments, submissions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        indexes.write_user_posts(indexes.user_posts_table(cleaned), paths["user_posts"])
        indexes.write_post_users(indexes.post_users_table(cleaned), paths["post_users"])
        indexes.write_edges(graph.edges_by_user(graph.memberships(cleaned)), paths["edges"])
    finally:
        cleaned.unpersist()
    return paths


def batch_view_build(spark: SparkSession, root: str) -> DataFrame:
    """Run the full batch build and return the stored graph (both directions)."""
    out = new_run_dir(spark, "batch")
    paths = build_batch_views(spark, read_table(spark, root, "comments"),
                              read_table(spark, root, "submissions"), out)
    return spark.read.schema(indexes.EDGES_SCHEMA).parquet(paths["edges"])


def archive_graph_build(spark: SparkSession, root: str, from_month: str = "2023_12") -> DataFrame:
    """The batch build straight from the raw monthly archive files, starting with
    ``from_month``; returns the stored graph (both directions)."""
    comments, rejected = archive_comments(read_table(spark, root, "archive_lines"), from_month)
    out = new_run_dir(spark, "archive-batch")
    rejected.write.parquet(f"{out}/rejected_lines")
    paths = build_batch_views(spark, comments, read_table(spark, root, "submissions"), out)
    return spark.read.schema(indexes.EDGES_SCHEMA).parquet(paths["edges"])
