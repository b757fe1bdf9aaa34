"""Clean archive comments: the input of every batch-layer job.

A comment is clean when its author is known and not '[deleted]', its
``created_utc`` is 1-10 digits of epoch seconds, and its ``link_id`` names a
submission that has a url. The submission gives the comment its post key
(``url``) and ``title``. Rows failing a rule are set aside with the first
failing reason instead of being silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadweave.functions.columns import epoch_millis, epoch_seconds, month_label

DELETED = "[deleted]"

CLEAN_COLUMNS = ["id", "author", "created_utc", "created_ms", "year_month",
                 "subreddit", "subreddit_id", "link_id", "name", "parent_id",
                 "body", "score", "ups", "controversiality", "url", "title"]


def known_author(author="author"):
    a = F.col(author)
    return a.isNotNull() & (a != F.lit(DELETED))


def drop_deleted(comments: DataFrame, author: str = "author") -> DataFrame:
    """Remove comments whose author is null or '[deleted]'."""
    return comments.where(known_author(author))


def linked_posts(submissions: DataFrame) -> DataFrame:
    """Submissions usable as posts: (name, url, title) with a url."""
    return (submissions.where(F.col("url").isNotNull())
            .select(F.col("name").alias("link_id"), "url", "title"))


def clean_comments(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Clean comments with typed time, month label, url and title.

    The join to the post table is an ordinary equi-join on ``link_id``; the
    planner broadcasts the post side only when its measured size allows and
    adaptive execution splits a hot thread's partition otherwise.
    """
    typed = (comments
             .where(known_author())
             .withColumn("created_utc", epoch_seconds("created_utc"))
             .where(F.col("created_utc").isNotNull()))
    joined = typed.join(linked_posts(submissions), "link_id")
    return (joined
            .withColumn("created_ms", epoch_millis("created_utc"))
            .withColumn("year_month", month_label("created_utc"))
            .select(*CLEAN_COLUMNS))


def comment_rejections(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Every comment row that is not clean, with the first failing reason:
    no_author, deleted, bad_time or no_post."""
    posts = linked_posts(submissions).select("link_id", F.lit(True).alias("_has_post"))
    flagged = comments.join(posts, "link_id", "left")
    reason = (F.when(F.col("author").isNull(), "no_author")
              .when(F.col("author") == DELETED, "deleted")
              .when(epoch_seconds("created_utc").isNull(), "bad_time")
              .when(F.col("_has_post").isNull(), "no_post"))
    return (flagged.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .drop("_has_post"))


def typed_comments(comments: DataFrame) -> DataFrame:
    """Comments with a known author and a valid time (no post required)."""
    return (comments.where(known_author())
            .withColumn("created_utc", epoch_seconds("created_utc"))
            .where(F.col("created_utc").isNotNull())
            .withColumn("year_month", month_label("created_utc")))
