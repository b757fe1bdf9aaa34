"""A hand-worked case: five users, six posts, two micro-batches.

History: ann p1; bob p1 twice; cat p1; ann p2; bob p2; bob p3; dan p3;
cat p4; a deleted author on p1; eve p5; dan p6; a null author on p2.
Batch 1: ann p3; eve p3 twice; a deleted author on p3.
Batch 2: cat p3; ann p1 again.
"""

import pytest

from tests.builders import comments, known, rows_of
from threadweave.operators import  graph

HISTORY = [("ann", "p1", 100), ("bob", "p1", 101), ("bob", "p1", 102), ("cat", "p1", 103),
           ("ann", "p2", 104), ("bob", "p2", 105), ("bob", "p3", 106), ("dan", "p3", 107),
           ("cat", "p4", 108), ("[deleted]", "p1", 109), ("eve", "p5", 110), ("dan", "p6", 111),
           (None, "p2", 112)]
BATCH1 = [("ann", "p3", 200), ("eve", "p3", 201), ("eve", "p3", 202), ("[deleted]", "p3", 203)]
BATCH2 = [("cat", "p3", 210), ("ann", "p1", 211)]


@pytest.fixture(scope="module")
def history(spark):
    return known(comments(spark, HISTORY))


@pytest.fixture(scope="module")
def sym(history):
    return graph.symmetrize(graph.co_comment_edges(graph.memberships(history))).cache()


def test_distinct_users(history):
    assert history.select("author").distinct().count() == 5


def test_history_graph(history):
    edges = graph.co_comment_edges(graph.memberships(history))
    assert rows_of(edges, "user1", "user2", "weight") == [
        ("ann", "bob", 2), ("ann", "cat", 1), ("bob", "cat", 1), ("bob", "dan", 1)]


def test_cold_start(spark, history):
    names = spark.createDataFrame([("ann",), ("eve",)], "user_name string")
    assert rows_of(graph.cold_start_users(names, graph.memberships(history)), "user_name") == [("eve",)]
