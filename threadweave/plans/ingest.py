"""Ingest jobs: raw archive lines, the post pool, tick files, message
encoding, filters over the archive and the rejected-row report."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.functions.columns import normalize_month
from threadweave.operators import pool as pools
from threadweave.plans.common import clean
from threadweave.session import new_run_dir
from threadweave.sources import archive, ticks
from threadweave.sources.comments import comment_rejections, drop_deleted
from threadweave.sources.messages import encode_messages, message_rejections, write_messages
from threadweave.sources.tables import read_table


def comment_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank archive line parsed with the 21-field schema; lines
    that are not JSON objects stay visible with ``corrupt`` true, and their raw
    text is stored in the run's folder."""
    scanned = archive.scan_comment_lines(read_table(spark, root, "archive_lines"))
    (scanned.where("corrupt").select("path", "raw")
     .write.parquet(f"{new_run_dir(spark, 'archive-scan')}/corrupt_lines"))
    return scanned.select("path", "corrupt", "id", "author", "created_text", "subreddit", "link_id")


def load_archive_months(spark: SparkSession, lines: DataFrame, out: str) -> dict:
    """Load monthly files into typed comments stored by month under ``out``,
    with unparsable lines quarantined beside them."""
    paths = {"comments": f"{out}/comments", "quarantine": f"{out}/quarantine"}
    archive.archive_rejections(lines).write.mode("errorifexists").parquet(paths["quarantine"])
    archive.write_archive(archive.load_archive(lines), paths["comments"])
    return paths


def archive_month_load(spark: SparkSession, root: str) -> DataFrame:
    paths = load_archive_months(spark, read_table(spark, root, "archive_lines"),
                                new_run_dir(spark, "archive"))
    return spark.read.schema(archive.LOADED_SCHEMA).parquet(paths["comments"]).select(*archive.ARCHIVE_COLUMNS)


def post_pool(spark: SparkSession, root: str) -> DataFrame:
    return pools.post_pool(read_table(spark, root, "submissions"))


def assign_posts_by_draw(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Draw a pool post for every comment with a known author."""
    comments = drop_deleted(read_table(spark, root, "comments"))
    return pools.assign_posts(comments, post_pool(spark, root), 3001, seed)


def tick_comments(spark: SparkSession, root: str) -> DataFrame:
    return ticks.tick_comments(read_table(spark, root, "tick_lines"))


def capped_ticks(spark: SparkSession, root: str) -> DataFrame:
    return ticks.tick_comments(read_table(spark, root, "tick_lines"), max_per_line=1000)


def publish_ticks(lines: DataFrame, out: str, max_per_line: int = 1000,
                  kafka_options: dict | None = None, topic: str | None = None) -> dict:
    """Replay tick lines as key-less JSON messages, at most ``max_per_line``
    per second-line, in (line_no, pos) order; unparsable lines are set aside.
    Elements that are not objects are published too: the stream job sets them aside."""
    paths = {"messages": f"{out}/messages", "rejected": f"{out}/rejected"}
    ticks.tick_rejections(lines).write.mode("errorifexists").parquet(paths["rejected"])
    elements = ticks.tick_elements(lines).where(F.col("pos") < max_per_line)
    ordered = elements.repartitionByRange("line_no", "pos").sortWithinPartitions("line_no", "pos")
    write_messages(ordered.select(F.col("element").alias("value")), paths["messages"],
                   kafka_options, topic)
    return paths


def tick_replay_publish(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "tick_lines")
    publish_ticks(lines, new_run_dir(spark, "ticks"))
    capped = ticks.tick_comments(lines, max_per_line=1000)
    return capped.select("line_no", "pos", "id", "author", "created_utc", "url", "title")


def encode_comment_messages(spark: SparkSession, root: str) -> DataFrame:
    """Encode clean comments as messages and write them as text files."""
    encoded = encode_messages(clean(spark, root))
    path = f"{new_run_dir(spark, 'messages')}/messages"
    write_messages(encoded, path)
    return encoded


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per source and reason."""
    comments = comment_rejections(read_table(spark, root, "comments"),
                                  read_table(spark, root, "submissions"))
    stream = message_rejections(read_table(spark, root, "stream_messages"))
    lines = archive.archive_line_reasons(read_table(spark, root, "archive_lines"))
    rejected = (comments.select(F.lit("comments").alias("source"), "reason")
                .unionByName(stream.select(F.lit("stream").alias("source"), "reason"))
                .unionByName(lines.where(F.col("reason").isNotNull())
                             .select(F.lit("archive").alias("source"), "reason")))
    return rejected.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def comments_since_month(spark: SparkSession, root: str, month: str = "2024_01") -> DataFrame:
    """Clean comments from ``month`` ('YYYY_MM', unpadded months accepted) on."""
    start = normalize_month(month)
    return (clean(spark, root).where(F.col("year_month") >= F.lit(start))
            .select("id", "author", "created_utc", "year_month", "url"))


def month_before(seconds: int) -> int:
    """The same UTC wall-clock instant one calendar month earlier (the day is
    clamped to the shorter month's end)."""
    t = dt.datetime.fromtimestamp(seconds, dt.timezone.utc)
    year, month = (t.year, t.month - 1) if t.month > 1 else (t.year - 1, 12)
    day = min(t.day, calendar.monthrange(year, month)[1])
    return int(t.replace(year=year, month=month, day=day).timestamp())


def trailing_month_comments(spark: SparkSession, root: str, as_of: int = 1709251199) -> DataFrame:
    """Clean comments in (as_of minus one calendar month, as_of]."""
    lower = month_before(as_of)
    return (clean(spark, root)
            .where((F.col("created_utc") > F.lit(lower)) & (F.col("created_utc") <= F.lit(as_of)))
            .select("id", "author", "created_utc", "url"))


def subreddit_comments(spark: SparkSession, root: str, subreddit_id: str = "t5_1satc") -> DataFrame:
    """Raw comments of one community with their thread fields."""
    return (read_table(spark, root, "comments").where(F.col("subreddit_id") == F.lit(subreddit_id))
            .select("subreddit_id", "created_utc", "body", "link_id", "name", "parent_id"))
