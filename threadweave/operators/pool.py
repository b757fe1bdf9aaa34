"""The post pool and seeded post assignment for comments without a post key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadweave.functions.columns import draw_index
from threadweave.operators.numbering import dense_number


def post_pool(submissions: DataFrame) -> DataFrame:
    """(pool_idx, url, title): distinct (url, title) of submissions with a
    url, numbered from 0 by url then title (null title first)."""
    distinct = submissions.where(F.col("url").isNotNull()).select("url", "title").distinct()
    numbered = dense_number(distinct, [F.col("url"), F.col("title").asc_nulls_first()], "pool_idx")
    return numbered.select("pool_idx", "url", "title")


def assign_posts(comments: DataFrame, pool: DataFrame, n: int = 3001, seed: int = 42) -> DataFrame:
    """Give each comment the pool row at ``draw_index(id, min(n, pool size))``.

    Equal ids always draw the same post. The pool size is read once; the
    pool itself is joined by index, broadcast only when the planner measures
    it small enough."""
    size = min(n, pool.count())
    if size == 0:
        return comments.where(F.lit(False)).select(
            "id", "author", F.lit(None).cast("bigint").alias("pool_idx"),
            F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("title"))
    drawn = comments.withColumn("pool_idx", draw_index("id", size, seed))
    return drawn.join(pool.where(F.col("pool_idx") < size), "pool_idx").select(
        "id", "author", "pool_idx", "url", "title")
