"""Strict JSON reading: what counts as an object, an element and an author."""

import json

from tests.builders import rows_of
from threadweave.plans.batch import build_batch_views
from threadweave.plans.common import clean
from threadweave.sources import archive, ticks
from threadweave.sources.messages import decode_messages
from threadweave.sources.tables import read_table

MONTH = "s3a://dumps/2024/RC_2024-01"
COMMENT = {"id": "a", "author": "ann", "created_utc": "1704100000", "link_id": "t3_x", "subreddit": "s", "body": "b"}


def lines(spark, *values):
    # Made-up archive lines.
    return spark.createDataFrame([(MONTH, v if isinstance(v, str) else json.dumps(v)) for v in values], "path string, line string")


def test_unusual_values_do_not_spoil_a_comment(spark):
    table = lines(spark, COMMENT | {"edited": 1449022432}, COMMENT | {"score": 1.5}, COMMENT | {"gilded": "n/a"},
                  json.dumps(COMMENT) + " junk", "[1]", '"text"')
    assert [r.corrupt for r in archive.scan_comment_lines(table).collect()] == [False] * 3 + [True] * 3
    assert archive.load_archive(table).count() == 3
    assert [r.reason for r in archive.archive_line_reasons(table).collect()] == [None] * 3 + ["bad_json"] * 3
    comments, rejected = archive.archive_comments(table, "2024_1")
    assert rows_of(comments, "id", "score", "gilded") == [("a", None, None)] * 3 and rejected.count() == 3
    assert archive.archive_comments(table, "2024_02")[0].count() == 0


def test_author_must_be_a_string(spark):
    values = [{"author": a, "created_utc": 12, "url": "u"} for a in ("ann", 5, True, None)]
    rows = [("t", 0, i, None, None, json.dumps(v).encode()) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")
    assert [r.reason for r in decode_messages(messages).orderBy("offset").collect()] == [None] + ["no_author"] * 3
    assert rows_of(archive.archive_line_reasons(lines(spark, COMMENT | {"author": 5})), "reason") == [("no_author",)]


def test_elements_that_hold_json_text_are_no_objects(spark):
    table = spark.createDataFrame([(1, '[{"id":"a"}, "{\\"id\\":\\"z\\"}", 3, {"id":"b","x":{"y":1}}]'), (2, '[{"id":"c"}] junk')],
                                  "line_no bigint, line string")
    assert rows_of(ticks.tick_comments(table), "line_no", "pos", "id") == [(1, 0, "a"), (1, 3, "b")]
    assert rows_of(ticks.tick_rejections(table), "line_no") == [(2,)]


def test_archive_files_give_the_graph_of_their_comments(spark, small_root, tmp_path):
    comments = read_table(spark, small_root, "comments")
    submissions = read_table(spark, small_root, "submissions")
    files = comments.selectExpr(f"'{MONTH}' AS path", "to_json(struct(*)) AS line")
    read, _ = archive.archive_comments(files, "2023_11")
    graphs = [build_batch_views(spark, c, submissions, str(tmp_path / name)) for name, c in (("a", read), ("b", comments))]
    a, b = [rows_of(spark.read.parquet(g["edges"]), "user1", "user2", "weight") for g in graphs]
    assert a == b and len(a) > 0
    assert clean(spark, small_root).count() > 0
