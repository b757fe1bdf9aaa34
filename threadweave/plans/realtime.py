"""Realtime-layer views computed from the captured topic in one batch pass.

The streaming job in :mod:`threadweave.streaming.graph_job` maintains the
same views incrementally; these batch forms serve backfills and audits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.operators import realtime
from threadweave.plans.common import clean, stream
from threadweave.session import new_run_dir
from threadweave.sources.messages import message_rejections
from threadweave.sources.tables import read_table


def parse_stream_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stream comments of the topic; all other messages are stored with their
    partition, offset and reason in the run's folder."""
    (message_rejections(read_table(spark, root, "stream_messages"))
     .write.parquet(f"{new_run_dir(spark, 'messages')}/quarantine"))
    return stream(spark, root).select("partition", "offset", "timestamp", "id", "author",
                                      "created_utc", "subreddit", "url", "title", "body")


def stream_title_cache(spark: SparkSession, root: str) -> DataFrame:
    return realtime.title_cache(stream(spark, root))


def titled_stream_posts(spark: SparkSession, root: str) -> DataFrame:
    comments = stream(spark, root)
    return realtime.titled_posts(comments, realtime.title_cache(comments))


def realtime_indexes(spark: SparkSession, root: str) -> DataFrame:
    return realtime.realtime_user_posts(stream(spark, root))


def realtime_post_users(spark: SparkSession, root: str) -> DataFrame:
    return realtime.realtime_post_users(stream(spark, root))


def realtime_comment_tables(spark: SparkSession, root: str) -> DataFrame:
    return realtime.realtime_comment_table(stream(spark, root))


def first_realtime_posts(spark: SparkSession, root: str) -> DataFrame:
    return realtime.first_realtime_posts(stream(spark, root))


def merged_user_posts(spark: SparkSession, root: str) -> DataFrame:
    return realtime.merged_user_posts(clean(spark, root), stream(spark, root))


def stream_post_commenters(spark: SparkSession, root: str) -> DataFrame:
    """Archive commenters of every post that the stream touches, with the time of
    each one's latest comment there."""
    posts = stream(spark, root).select("url").distinct()
    return (clean(spark, root).join(posts, "url", "left_semi")
            .groupBy("url", "author").agg(F.max("created_utc").alias("created_utc")))
