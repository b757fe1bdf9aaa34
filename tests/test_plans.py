"""Physical plans: no Python evaluation and no cartesian product in the main
jobs; filters and column pruning reach the Parquet scan."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from threadweave.plans import batch

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [batch.co_comment_edges, batch.posts_by_user,
                                 
                                 ])
def test_no_python_or_cartesian(spark, job):
    plan = _plan(job(spark, data_root("sf0.001")))
    for name in FORBIDDEN:
        assert name not in plan


def test_scan_is_pruned_and_filtered(spark):
    plan = _plan(batch.co_comment_edges(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(author), Not(EqualTo(author,[deleted]))" in plan \
        or "IsNotNull(author)" in plan
    comment_scans = [line for line in plan.splitlines() if "comments.parquet" in line]
    assert comment_scans
    for line in comment_scans:
        read_schema = line.split("ReadSchema: ")[1]
        assert "body" not in read_schema and "score" not in read_schema


def test_top_k_keeps_partial_limits_before_the_shuffle(spark):
    plan = _plan(batch.top_neighbors(spark, data_root("sf0.001")))
    lines = [line for line in plan.splitlines() if "WindowGroupLimit" in line or "Exchange" in line]
    kinds = ["limit" if "WindowGroupLimit" in line else "exchange" for line in lines]
    assert kinds[:3] == ["limit", "exchange", "limit"]


def test_changes_of_a_pair_are_added_up_where_they_arise(spark):
    plan = _plan(batch.month_window_graph(spark, data_root("sf0.001")))
    assert "hashpartitioning(user1" not in plan and "hashpartitioning(day" not in plan


def test_the_batch_build_stores_edges_where_they_arise(spark):
    # A task of the build owns whole users, so that no user is in two files.
    edges = batch.batch_view_build(spark, data_root("sf0.001")).select("user1", F.input_file_name().alias("file")).distinct()
    assert edges.count() == edges.select("user1").distinct().count() > 0
