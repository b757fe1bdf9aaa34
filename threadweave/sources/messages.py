"""Decode comment messages from the topic (a Kafka source or a table with the
same ``topic, partition, offset, timestamp, key, value`` columns).

A message is a stream comment when its value is a JSON object whose author is a
string and not '[deleted]', whose url is present, and whose ``created_utc``
(quoted or bare) is 1-10 digits of epoch seconds. Every other message is set
aside with the first failing reason, never dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadweave.functions.columns import epoch_seconds
from threadweave.schemas import MESSAGE_FIELDS
from threadweave.sources.comments import DELETED
from threadweave.sources.json_text import parse_object, string_or_null

MESSAGE_KEY = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]

STREAM_COMMENT_COLUMNS = ["topic", "partition", "offset", "timestamp", "id", "author",
                          "created_utc", "subreddit", "url", "title", "body"]


def decode_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every message, decoded, with ``reason`` null for stream comments.

    Copies of one (topic, partition, offset) are collapsed first: a message
    the producer sent again under a new offset is a new row and is kept.
    """
    if dedupe:
        messages = messages.dropDuplicates(MESSAGE_KEY)
    text = F.col("value").cast("string")
    parsed = messages.withColumn("_j", parse_object(text, MESSAGE_FIELDS, typed=("author",)))
    ok = F.col("_j").isNotNull()
    fields = [(string_or_null(F.col("_j.author")) if f == "author" else F.col("_j").getField(f)).alias(f)
              for f in MESSAGE_FIELDS]
    decoded = parsed.select("topic", "partition", "offset", "timestamp",
                            text.alias("raw"), ok.alias("_ok"), *fields)
    created = epoch_seconds("created_utc")
    reason = (F.when(~F.col("_ok"), "bad_json")
              .when(F.col("author").isNull(), "no_author")
              .when(F.col("author") == DELETED, "deleted")
              .when(created.isNull(), "bad_time")
              .when(F.col("url").isNull(), "no_post"))
    return (decoded.withColumn("created_text", F.col("created_utc"))
            .withColumn("created_utc", created)
            .withColumn("reason", reason)
            .drop("_ok"))


def stream_comments(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed stream comments, one per distinct (topic, partition, offset)."""
    return (decode_messages(messages, dedupe)
            .where(F.col("reason").isNull())
            .select(*STREAM_COMMENT_COLUMNS))


def message_rejections(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messages that are not stream comments, with partition, offset, the raw
    text and the first failing reason."""
    return (decode_messages(messages, dedupe)
            .where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "timestamp", "raw", "reason"))


def encode_messages(comments: DataFrame) -> DataFrame:
    """Encode comment rows as key-less UTF-8 JSON messages.

    ``created_utc`` is written as a quoted decimal string, as on the topic;
    null fields are written as JSON null so a consumer sees every key.
    """
    payload = F.struct(
        F.col("author"), F.col("created_utc").cast("string").alias("created_utc"),
        F.col("subreddit"), F.col("id"), F.col("body"), F.col("url"), F.col("title"))
    return comments.select("id", F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def capture_messages(encoded: DataFrame, path: str, topic: str = "comments") -> None:
    """Store encoded messages as a captured topic at ``path``: Parquet rows like
    those of a Kafka source, which the streaming jobs read without a broker. Each
    file is one topic partition."""
    rows = encoded.select(
        F.lit(topic).alias("topic"), F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    rows.write.mode("errorifexists").parquet(path)


def write_messages(encoded: DataFrame, path: str | None = None,
                   kafka_options: dict | None = None, topic: str | None = None) -> None:
    """Publish encoded messages to a Kafka topic, or to text files at ``path``
    when no broker is configured. Messages carry no key."""
    if kafka_options:
        (encoded.select(F.col("value").cast("binary").alias("value"))
         .write.format("kafka").options(**kafka_options).option("topic", topic).save())
    else:
        encoded.select("value").write.mode("errorifexists").text(path)
