"""Tables that jobs store beside their result."""

import json
from threadweave.plans.ingest import publish_ticks


def test_all_elements_of_a_tick_are_published(spark, tmp_path):
    # Made-up lines: one has elements that are no comments, one is cut short.
    lines = spark.createDataFrame([(1, '[{"id": "a"}, 5, null, "x"]'), (2, '[{"id": "b"'), (3, "[]"), (4, '[{"id": "c"}, {"id": "d"}]')],
                                  "line_no long, line string")
    paths = publish_ticks(lines, str(tmp_path / "out"), max_per_line=3)
    sent = [json.loads(r.value) for r in spark.read.text(paths["messages"]).collect()]
    assert sorted(map(str, sent)) == sorted(map(str, [{"id": "a"}, 5, None, {"id": "c"}, {"id": "d"}]))
    assert [tuple(r) for r in spark.read.parquet(paths["rejected"]).collect()] == [(2, "bad_json", '[{"id": "b"')]
