"""Views of the realtime layer built from stream comments.

Stream comments carry their arrival position (timestamp, partition, offset);
"last written" and "arrival order" always mean that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadweave.functions.columns import epoch_millis
from threadweave.operators.indexes import first_rows, latest_per_key, ordered_list
from threadweave.sources.messages import ARRIVAL_ORDER


def title_cache(comments: DataFrame) -> DataFrame:
    """(url, title): the last non-null title written for each url."""
    titled = comments.where(F.col("title").isNotNull())
    return latest_per_key(titled, ["url"], ARRIVAL_ORDER, ["title"])


def titled_posts(comments: DataFrame, titles: DataFrame) -> DataFrame:
    """Each stream comment with the cached title of its url (null if none)."""
    return (comments.select("partition", "offset", "author", "url")
            .join(titles.select("url", "title"), "url", "left")
            .select("partition", "offset", "author", "url", "title"))


def realtime_user_posts(comments: DataFrame) -> DataFrame:
    """(author, urls, n_urls): each author's urls in arrival order."""
    return ordered_list(comments, "author", "url", ARRIVAL_ORDER, "urls", "n_urls")


def realtime_post_users(comments: DataFrame) -> DataFrame:
    """One row per (url, author): the last message by arrival."""
    return latest_per_key(comments, ["url", "author"], ARRIVAL_ORDER,
                          ["created_utc", "subreddit", "title", "body"])


def realtime_comment_table(comments: DataFrame) -> DataFrame:
    """Realtime by-user index: one row per (author, created_utc), last by arrival."""
    latest = latest_per_key(comments, ["author", "created_utc"], ARRIVAL_ORDER,
                            ["url", "subreddit", "title", "body"])
    return latest.select("author", "created_utc", epoch_millis("created_utc").alias("created_ms"),
                         "url", "subreddit", "title", "body")


def first_realtime_posts(comments: DataFrame, n: int = 5) -> DataFrame:
    """Each author's first ``n`` stream comments in arrival order."""
    return first_rows(comments, "author", ARRIVAL_ORDER, n).select(
        "author", "rank", "url", "title", "created_utc")


def merged_user_posts(clean: DataFrame, stream: DataFrame) -> DataFrame:
    """Distinct (author, url, title) over both layers, each with its own title."""
    return (clean.select("author", "url", "title")
            .unionByName(stream.select("author", "url", "title"))
            .distinct())
