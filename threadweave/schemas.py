"""Explicit schemas for every input, so no job pays for schema inference and a
type drift in the data surfaces as a rejected record rather than a silent null."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, B, I = T.StringType(), T.LongType(), T.BooleanType(), T.IntegerType()


def _fields(*pairs):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


# Column order of the comment table at rest.
COMMENTS = _fields(
    ("id", S), ("author", S), ("created_utc", S), ("subreddit", S),
    ("subreddit_id", S), ("link_id", S), ("name", S), ("parent_id", S),
    ("body", S), ("score", L), ("ups", L), ("downs", L), ("controversiality", L),
    ("gilded", L), ("retrieved_on", L), ("edited", B), ("archived", B),
    ("score_hidden", B), ("author_flair_text", S), ("author_flair_css_class", S),
    ("distinguished", S),
)

# The 21 fields of a raw archive comment. Archives write some of them in several
# types (``edited`` is false or a time), so all are read as text and cast later.
RAW_COMMENT_FIELDS = tuple(COMMENTS.names)

SUBMISSIONS = _fields(
    ("id", S), ("name", S), ("author", S), ("created_utc", L), ("subreddit", S),
    ("subreddit_id", S), ("title", S), ("url", S), ("domain", S),
    ("is_self", B), ("score", L), ("over_18", B),
)

# A comment message on the topic: the raw comment plus the post's title and
# url. Every field is read as text, so a value of an unexpected JSON type can
# never turn a well-formed object into a corrupt record.
MESSAGE_FIELDS = ("id", "author", "created_utc", "subreddit", "subreddit_id",
                  "link_id", "name", "parent_id", "body", "title", "url")

# Rows of the comment topic, the same columns a Kafka source yields.
MESSAGES = T.StructType([
    T.StructField("topic", S, True),
    T.StructField("partition", I, True),
    T.StructField("offset", L, True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

TICK_LINES = _fields(("line_no", L), ("line", S))
ARCHIVE_LINES = _fields(("path", S), ("line", S))
VIEW_REQUESTS = T.StructType([
    T.StructField("request_id", L, True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("route", S, True),
    T.StructField("user_name", S, True),
])

TABLES = {
    "comments": COMMENTS,
    "submissions": SUBMISSIONS,
    "stream_messages": MESSAGES,
    "tick_lines": TICK_LINES,
    "archive_lines": ARCHIVE_LINES,
    "view_requests": VIEW_REQUESTS,
}
