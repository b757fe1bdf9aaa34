"""Tick lines are published at their pace, and go on where they stopped."""

import json
import time

from pyspark.sql import functions as F

from tests.builders import rows_of
from threadweave.session import new_run_dir
from threadweave.streaming.tick_replay import start_tick_replay, store_lines


def _stored(spark, lines):
    run_dir = new_run_dir(spark, "replay-test")
    store_lines(spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string"), f"{run_dir}/lines")
    return run_dir


def _published(spark, run_dir):
    topic = spark.read.parquet(f"{run_dir}/topic")
    return rows_of(topic.withColumn("value", F.col("value").cast("string")), "offset", "value")


def test_each_run_goes_on_with_the_next_lines(spark):
    # Made-up lines: a full one, an empty one, one cut short, a null, and a long one.
    run_dir = _stored(spark, ['["a", {"id":"b"}]', "[]", '["cut', None, json.dumps(list(range(9)))])
    seen = []
    for _ in range(3):
        start_tick_replay(spark, f"{run_dir}/lines", run_dir, lines_per_batch=2, max_per_line=4,
                          available_now=True).awaitTermination()
        seen.append(_published(spark, run_dir))
    first = [(0, '"a"'), (1, '{"id":"b"}')]
    assert seen == [first, first, first + [(16 + i, str(i)) for i in range(4)]]
