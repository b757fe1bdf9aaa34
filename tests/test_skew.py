"""Hot keys are split into blocks without changing any result."""

import contextlib
import io
import random
import re
from pyspark.sql import functions as F

from tests.builders import comments, rows_of
from threadweave.operators import  graph
from threadweave.operators.skew import spread_join


def _random_members(spark, n_rows=400, n_users=60, seed=7):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n_rows):
        # One post takes about a third of all rows.
        url = "hot" if rnd.random() < 0.33 else f"p{rnd.randint(0, 40)}"
        rows.append((f"u{rnd.randint(0, n_users)}", url, rnd.randint(0, 10_000)))
    return graph.memberships(comments(spark, rows))


def test_spread_join_equals_plain_join(spark):
    left = spark.createDataFrame([(k % 3, f"l{k}") for k in range(50)], "k int, a string")
    right = spark.createDataFrame([(k % 4, f"r{k}") for k in range(70)], "k int, b string")
    plain = rows_of(left.join(right, "k"), "k", "a", "b")
    for block in (1, 2, 5, 1000):
        spread = rows_of(spread_join(left, right, ["k"], ["a"], ["b"], block), "k", "a", "b")
        assert spread == plain


def test_hot_post_pairs_equal_brute_force(spark):
    members = _random_members(spark)
    by_post = {}
    for url, author in members.select("url", "author").collect():
        by_post.setdefault(url, set()).add(author)
    expected = sorted((u, a, b) for u, users in by_post.items() for a in users for b in users if a < b)
    for block in (3, 17, None):
        got = rows_of(graph.co_comment_pairs(members, block_rows=block), "url", "user1", "user2")
        assert got == expected


def test_thread_with_thousands_of_commenters(spark):
    rows = [(f"user{i:05d}", "megathread", i) for i in range(2500)] + [("user00001", "other", 1),
                                                                      ("user00002", "other", 2)]
    members = graph.memberships(comments(spark, rows))
    edges = graph.co_comment_edges(members, block_rows=256)
    assert edges.count() == 2500 * 2499 // 2
    assert edges.where(F.col("weight") == 2).count() == 1


def _shuffled_by(df, columns):
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        df.explain()
    return re.search(rf"hashpartitioning\({columns}", plan.getvalue()) is not None


def test_pairs_are_counted_without_a_shuffle(spark):
    members = _random_members(spark)
    plain = rows_of(graph.co_comment_edges(members, block_rows=None), "user1", "user2", "weight")
    for block in (5, 1024):
        edges = graph.co_comment_edges(members, block_rows=block)
        assert rows_of(edges, "user1", "user2", "weight") == plain
        assert not _shuffled_by(edges, "user1")


def test_pairs_of_each_month_are_counted_without_a_shuffle(spark):
    members = _random_members(spark).withColumn("year_month", F.when(F.length("author") == 2, "2024_01").otherwise("2024_02"))
    columns = ("year_month", "user1", "user2", "weight")
    edges = graph.co_comment_edges(members, ("year_month",))
    assert rows_of(edges, *columns) == rows_of(graph.co_comment_edges(members, ("year_month",), None), *columns)
    assert not _shuffled_by(edges, r"year_month#\d+, user1")


def test_edges_of_a_user_arise_where_they_are_stored(spark):
    members = _random_members(spark)
    both = graph.symmetrize(graph.co_comment_edges(members, block_rows=None))
    for pairs_per_task in (40, 1_000_000):
        edges = graph.edges_by_user(members, pairs_per_task)
        assert rows_of(edges, "user1", "user2", "weight") == rows_of(both, "user1", "user2", "weight")
        assert not _shuffled_by(edges, "user1")
        parts = {}
        for r in edges.withColumn("part", F.spark_partition_id()).collect():
            parts.setdefault((r.part, r.user1), []).append((-r.weight, r.user2))
        assert len(parts) == len({user for _, user in parts}) and all(rows == sorted(rows) for rows in parts.values())


def test_users_without_fellows_have_no_edges(spark):
    assert graph.edges_by_user(graph.memberships(comments(spark, [("a", "p", 1), ("b", "q", 2)]))).collect() == []


def test_fellows_of_some_users_are_counted_without_a_shuffle(spark):
    members = _random_members(spark)
    users = spark.createDataFrame([("u1",), ("u7",), ("nobody",)], "user_name string")
    plain = rows_of(graph.incident_edges(members, users, block_rows=None), "user1", "user2", "weight")
    for block in (5, 1024):
        edges = graph.incident_edges(members, users, block_rows=block)
        assert rows_of(edges, "user1", "user2", "weight") == plain
        assert not _shuffled_by(edges, "user1")
