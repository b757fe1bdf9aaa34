"""Sources and sinks: round trips through files, and the time and JSON rules
on odd values."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from tests.builders import rows_of
from tests.conftest import data_root
from threadweave.functions.columns import epoch_seconds, month_from_path, month_label
from threadweave.plans.common import clean
from threadweave.sources import archive, ticks
from threadweave.sources.messages import decode_messages, encode_messages, write_messages
from threadweave.sources.tables import read_table


def test_epoch_seconds_rules(spark):
    values = ["1709251219", " 1701735885", "1701735885 ", "1.7008e+09", "1699721804000", "n/a", "",
              None, "0", "9999999999"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(epoch_seconds("t")).collect()]
    assert got == [1709251219, 1701735885, 1701735885, None, None, None, None, None, 0, 9999999999]


def test_month_label_is_utc_and_crosses_year_end(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1704067199,), (1704067200,)], "s bigint")
        assert [r[0] for r in df.select(month_label("s")).collect()] == ["2023_12", "2024_01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_month_from_path(spark):
    paths = ["s3a://raw-comment-dumps/2023/RC_2023-12", "s3a://a-b-c/2024/RC_2024-01", "x/_SUCCESS",
             "x/notes-1.txt", "x/RC_2024-01.bak"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    assert [r[0] for r in df.select(month_from_path("p")).collect()] == [
        "2023_12", "2024_01", None, None, None]


def test_encoded_messages_parse_back(spark):
    root = data_root("sf0.001")
    cleaned = clean(spark, root)
    encoded = encode_messages(cleaned)
    out = tempfile.mkdtemp(prefix="msgs-") + "/out"
    write_messages(encoded, out)
    text = spark.read.text(out)
    messages = text.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                           F.monotonically_increasing_id().alias("offset"),
                           F.current_timestamp().alias("timestamp"),
                           F.lit(None).cast("binary").alias("key"),
                           F.col("value").cast("binary").alias("value"))
    back = decode_messages(messages, dedupe=False)
    assert back.where(F.col("reason").isNotNull()).count() == 0
    cols = ["id", "author", "created_utc", "subreddit", "url", "title", "body"]
    assert rows_of(back, *cols) == rows_of(cleaned, *cols)
    sample = json.loads(encoded.first()["value"])
    assert isinstance(sample["created_utc"], str)


def test_archive_files_round_trip(spark):
    """Lines written to month files (with markers and a stray file) read back."""
    root = data_root("odd")
    lines = read_table(spark, root, "archive_lines")
    base = tempfile.mkdtemp(prefix="archive-")
    for path, group in lines.toPandas().groupby("path"):
        local = os.path.join(base, path.split("://", 1)[1])
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "w", encoding="utf-8") as fh:
            fh.write("\n".join(group["line"]) + ("\n" if len(group) else ""))
    read_back = archive.read_archive_lines(spark, base)
    assert read_back.where(~F.col("path").rlike("RC_[0-9]{4}-[0-9]{2}$")).count() == 0
    loaded = archive.load_archive(read_back)
    expected = archive.load_archive(lines)
    cols = ["year_month", "id", "author", "created_utc", "link_id"]
    assert rows_of(loaded, *cols) == rows_of(expected, *cols)
    assert archive.archive_rejections(lines).count() == archive.archive_rejections(read_back).count()


def test_tick_lines_with_bad_and_empty_lines(spark):
    # Invented lines: one good array, one empty array, one cut short, one object.
    rows = [(1, json.dumps([{"id": "a", "author": "x", "created_utc": 5, "url": "u"}, 3,
                            {"id": "b", "created_utc": "7"}])),
            (2, "[]"), (3, '[{"id": "c"'), (4, '{"id": "d"}')]
    lines = spark.createDataFrame(rows, "line_no bigint, line string")
    got = rows_of(ticks.tick_comments(lines), "line_no", "pos", "id", "created_utc")
    assert got == [(1, 0, "a", "5"), (1, 2, "b", "7")]
    assert rows_of(ticks.tick_comments(lines, max_per_line=2), "pos") == [(0,)]
    assert rows_of(ticks.tick_rejections(lines), "line_no") == [(3,), (4,)]


def test_corrupt_messages_are_set_aside(spark):
    # Invented payloads covering each rejection reason.
    payloads = ['{"author":"a","created_utc":"12","url":"u"}', '{"author":"a","created_utc":12,"url":"u"}',
                '{"author":"a","created_utc":', '[1,2]', None, '{"created_utc":"1","url":"u"}',
                '{"author":"[deleted]","created_utc":"1","url":"u"}',
                '{"author":"a","created_utc":"1.7e9","url":"u"}', '{"author":"a","created_utc":"1"}',
                '{"author":"a","created_utc":"1","url":null}']
    rows = [("t", 0, i, None, None, p.encode() if p else None) for i, p in enumerate(payloads)]
    msgs = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, "
                                       "key binary, value binary")
    got = [r.reason for r in decode_messages(msgs).orderBy("offset").collect()]
    assert got == [None, None, "bad_json", "bad_json", "bad_json", "no_author", "deleted", "bad_time",
                   "no_post", "no_post"]
