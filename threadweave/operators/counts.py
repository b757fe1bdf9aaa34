"""Distinct-user counts, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadweave.sources.comments import known_author


def distinct_users(comments: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Exact number of distinct known authors (per ``keys``).

    Planned as a two-level aggregate (distinct keys, then count), so the
    distinct set is partitioned across tasks rather than held by one."""
    authors = comments.where(known_author()).select(*keys, "author")
    return authors.groupBy(*keys).agg(F.count_distinct("author").cast("bigint").alias("n_users"))


def approx_distinct_users(comments: DataFrame, keys: tuple[str, ...] = (),
                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct known authors, relative standard
    deviation ``rsd``; repeats never inflate it. Constant memory per key."""
    authors = comments.where(known_author()).select(*keys, "author")
    return authors.groupBy(*keys).agg(
        F.approx_count_distinct("author", rsd).cast("double").alias("n_users_approx"))
