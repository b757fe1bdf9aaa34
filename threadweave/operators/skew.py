"""Equi-joins that stay balanced when one key holds a large share of the rows.

A join key with ``n`` rows on one side and ``m`` on the other produces
``n * m`` output rows in a single task under a plain shuffle join. Adaptive
execution can split a partition that is large on input, but it cannot see a
key whose *output* explodes (a thread with thousands of commenters joined to
itself). :func:`spread_join` cuts every hot key into a grid of blocks of at
most ``block_rows`` rows per side: a left row goes to block ``(i, *)`` by a
hash of its own columns and is copied to every column ``j``; a right row goes
to ``(*, j)`` and is copied to every row ``i``. Each matching pair meets in
exactly one block, so the result is the plain join's, while no task handles
more than about ``block_rows ** 2`` pairs. Keys below the threshold keep a
single block and are not copied at all.

The hashes are deterministic, so a retried task rebuilds the same blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadweave.session import materialize

DEFAULT_BLOCK_ROWS = 1024

# Hot-key tables up to this many keys (a few tens of MB) are broadcast.
MAX_BROADCAST_HOT_KEYS = 200_000

# Target join output rows per task.
ROWS_PER_TASK = 2_000_000


def _blocks(count_col: str, block_rows: int) -> Column:
    return F.ceil(F.col(count_col) / F.lit(block_rows)).cast("int")


def key_sizes(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Rows per join key on each side, for keys present on both sides."""
    lc = left.groupBy(*on).agg(F.count(F.lit(1)).alias("_ln"))
    rc = right.groupBy(*on).agg(F.count(F.lit(1)).alias("_rn"))
    return lc.join(rc, on)


def join_partitions(spark, expected_rows: float, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Partitions for a join expected to emit ``expected_rows`` rows: at
    least the cluster's parallelism, and about ``rows_per_task`` each."""
    parallelism = spark.sparkContext.defaultParallelism
    return int(max(parallelism, math.ceil(expected_rows / rows_per_task)))


def spread_blocks(left: DataFrame, right: DataFrame, on: list[str],
                  left_spread: list[str], right_spread: list[str], block_rows: int = DEFAULT_BLOCK_ROWS,
                  max_broadcast_keys: int = MAX_BROADCAST_HOT_KEYS) -> tuple[DataFrame, DataFrame, int]:
    """Both sides with the block columns ``_i`` and ``_j``, and the number of
    partitions for their join. Two rows that match on ``on`` meet in one block.

    ``left_spread`` / ``right_spread`` name the columns whose hash places a row
    in its block (use columns that vary within a key, such as the user).

    Per-key row counts of both sides are computed first (one aggregate job).
    They give the exact number of output rows, which sets the number of join
    partitions: adaptive execution sizes partitions by their input bytes and
    would pack a join whose output is thousands of times its input into a
    few tasks. Keys with more than ``block_rows`` rows on a side are cut into
    blocks; up to ``max_broadcast_keys`` such keys are broadcast to tag rows
    without a shuffle, more are joined by a shuffle that adaptive execution
    splits where a key is large on input.
    """
    spark = left.sparkSession
    sizes = key_sizes(left, right, on).persist()
    stats = sizes.agg(
        F.sum(F.col("_ln").cast("double") * F.col("_rn")).alias("out"),
        F.count(F.when((F.col("_ln") > block_rows) | (F.col("_rn") > block_rows), 1)).alias("hot"),
    ).first()
    parts = join_partitions(spark, stats["out"] or 0.0)
    if not stats["hot"]:
        lhs = left.withColumn("_i", F.lit(0)).withColumn("_j", F.lit(0))
        rhs = right.withColumn("_i", F.lit(0)).withColumn("_j", F.lit(0))
    else:
        blocks = (sizes.where((F.col("_ln") > block_rows) | (F.col("_rn") > block_rows))
                  .select(*on, _blocks("_ln", block_rows).alias("_lb"),
                          _blocks("_rn", block_rows).alias("_rb")))
        blocks = materialize(blocks)
        if stats["hot"] <= max_broadcast_keys:
            blocks = F.broadcast(blocks)
        lb = F.coalesce(F.col("_lb"), F.lit(1))
        rb = F.coalesce(F.col("_rb"), F.lit(1))
        lhs = (left.join(blocks, on, "left")
               .withColumn("_i", F.pmod(F.xxhash64(*left_spread), lb).cast("int"))
               .withColumn("_j", F.explode(F.sequence(F.lit(0), rb - 1)))
               .drop("_lb", "_rb"))
        rhs = (right.join(blocks, on, "left")
               .withColumn("_j", F.pmod(F.xxhash64(*right_spread), rb).cast("int"))
               .withColumn("_i", F.explode(F.sequence(F.lit(0), lb - 1)))
               .drop("_lb", "_rb"))
    sizes.unpersist()
    return lhs, rhs, parts


def spread_join(left: DataFrame, right: DataFrame, on: list[str],
                left_spread: list[str], right_spread: list[str],
                block_rows: int | None = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on ``on`` with hot keys split as
    :func:`spread_blocks` does. Non-key column names of the two sides must differ.
    ``block_rows=None`` gives the plain join."""
    if block_rows is None:
        return left.join(right, on)
    lhs, rhs, parts = spread_blocks(left, right, on, left_spread, right_spread, block_rows)
    keys = [*on, "_i", "_j"]
    return (lhs.repartition(parts, *keys).join(rhs.repartition(parts, *keys), keys)
            .drop("_i", "_j"))


def _groups(rows: DataFrame, on: list[str], user: str, n: int, parts: int, group: str) -> DataFrame:
    """(on..., group, group + "_rows"): each key's rows in ``n`` groups by the hash of ``user``."""
    columns = [c for c in rows.columns if c not in on]
    return (rows.withColumn(group, F.pmod(F.xxhash64(user), F.lit(n)).cast("int")).repartition(parts, *on)
            .groupBy(*on, group).agg(F.collect_list(F.struct(*columns)).alias(f"{group}_rows")))


def _in_cells(met: DataFrame, cell: Column, n: int, on: list[str], others: str = "_j_rows") -> DataFrame:
    """Groups that met, brought to the task of their cell and only there paired row by row.
    ``others`` gives the rows that a row of the first group is paired with."""
    return (met.select(*on, cell.cast("int").alias("cell"), "_i_rows", "_j_rows").repartitionById(n, F.col("cell"))
            .select(*on, "cell", "_j_rows", F.inline("_i_rows")).select("*", F.inline(F.expr(others))).drop("_j_rows"))


def user_groups(rows: DataFrame, on: list[str], block_rows: int | None = DEFAULT_BLOCK_ROWS, new: str | None = None) -> int:
    """The number of groups into which :func:`pairs_in_cells` deals the users of ``rows``."""
    if block_rows is None:
        return 1
    sizes = rows.groupBy(*on).agg(F.count(F.lit(1)).cast("double").alias("n"),
                                  (F.count(F.lit(1)) - F.count(new or F.lit(1))).cast("double").alias("old"))
    pairs = sizes.agg(F.sum(F.expr("n * (n - 1) / 2" + (" - old * (old - 1) / 2" if new else "")))).first()[0]
    return math.ceil(math.sqrt(2 * join_partitions(rows.sparkSession, pairs or 0.0, 2 * block_rows ** 2)))


def pairs_in_cells(rows: DataFrame, on: list[str], user: str, keep: list[str], block_rows: int | None = DEFAULT_BLOCK_ROWS,
                   values: tuple[str, ...] = (), new: str | None = None, groups: int | None = None) -> DataFrame:
    """(keep..., cell, user1, user2): every pair of ``rows`` (on..., user) with equal keys,
    ``user1 < user2``, and the key columns ``keep``.

    Users are dealt into groups, and a cell is one task that gets all pairs of two groups.
    So whatever is grouped by ``cell`` and both users needs no shuffle of the pairs: only
    lists of users move, and each user of a post at most once for each group.

    Each of the columns ``values`` gives a pair two more, ``<value>_a`` and ``<value>_b``, one from
    either row, in no order. With ``new``, one of the values, only pairs arise in which it is not
    null on one side at least. Results with the same number of ``groups`` have the same cells,
    so they can be joined by ``cell`` and both users without a shuffle."""
    n = groups or user_groups(rows, on, block_rows, new)
    parts = join_partitions(rows.sparkSession, float(rows.count()) * n)
    left = _groups(rows.select(*on, F.col(user).alias("_a"), *[F.col(v).alias(f"{v}_a") for v in values]), on, "_a", n, parts, "_i")
    right = _groups(rows.select(*on, F.col(user).alias("_b"), *[F.col(v).alias(f"{v}_b") for v in values]), on, "_b", n, parts, "_j")
    # Two groups meet once, so their pairs come in either order; a group meets itself in both.
    met = left.join(right, on).where("_i <= _j").withColumn("_same", F.expr("_i = _j"))
    others = "_j_rows"
    if new:
        met = met.where(f"exists(_i_rows, r -> r.{new}_a IS NOT NULL) OR exists(_j_rows, r -> r.{new}_b IS NOT NULL)")
        others = f"CASE WHEN {new}_a IS NULL THEN filter(_j_rows, r -> r.{new}_b IS NOT NULL) ELSE _j_rows END"
    pairs = _in_cells(met, F.expr("_j * (_j + 1) / 2 + _i"), n * (n + 1) // 2, [*keep, "_same"], others)
    return (pairs.where((F.col("_a") < F.col("_b")) | (~F.col("_same") & (F.col("_a") > F.col("_b"))))
            .select(*keep, "cell", F.least("_a", "_b").alias("user1"), F.greatest("_a", "_b").alias("user2"),
                    *[f"{v}_{side}" for v in values for side in "ab"]))


def join_in_cells(left: DataFrame, right: DataFrame, on: list[str], left_user: str, right_user: str,
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Inner equi-join without the key columns, dealt to tasks as :func:`pairs_in_cells` does:
    what is grouped by ``cell`` and both users needs no shuffle of the joined rows."""
    stats = key_sizes(left, right, on).agg(
        F.sum("_ln").alias("left"), F.sum("_rn").alias("right"), F.sum(F.col("_ln").cast("double") * F.col("_rn")).alias("out")).first()
    n_left, n_right = stats["left"] or 1, stats["right"] or 1
    cells = join_partitions(left.sparkSession, stats["out"] or 0.0, 2 * block_rows ** 2)
    # Left rows are copied for each group of the right, and the other way round.
    n = min(cells, max(1, round(math.sqrt(cells * n_left / n_right))))
    m = math.ceil(cells / n)
    parts = join_partitions(left.sparkSession, n_left * m + n_right * n)
    met = _groups(left, on, left_user, n, parts, "_i").join(_groups(right, on, right_user, m, parts, "_j"), on)
    return _in_cells(met, F.expr(f"_i * {m} + _j"), n * m, [])
