"""Comparing rows that share a bucket, without listing all pairs.

Candidate search by hashing puts similar rows into common buckets. A bucket can
hold a large part of all rows, so buckets with more than ``block_rows`` rows are
cut into blocks and each pair of blocks is compared by itself, in any task.
Inside a task, rows are compared in whole arrays: each row with the next one of
its bucket, then with the one after, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bucket sizes are measured on one node in so many. Only the cutting depends on
# them, never which rows are compared.
MEASURED_ONE_IN = 16
BROADCAST_ROWS = 100_000


def in_blocks(rows: DataFrame, bucket: str, node: str, block_rows: int) -> DataFrame:
    """``rows`` sorted by bucket and block pair, with columns ``block`` (of the
    row), ``low`` and ``high`` (of the pair of blocks to compare)."""
    sizes = (rows.where(F.pmod(F.xxhash64(node), F.lit(MEASURED_ONE_IN)) == 0).groupBy(bucket)
             .agg(F.ceil(F.count(F.lit(1)) * MEASURED_ONE_IN / F.lit(block_rows)).cast("int").alias("blocks"))
             .where("blocks > 1").persist())
    large = sizes.count()
    if large:
        spread = rows.join(F.broadcast(sizes) if large <= BROADCAST_ROWS else sizes, bucket, "left")
        other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
        rows = (spread.withColumn("block", F.pmod(F.xxhash64(F.lit(1), node), F.coalesce("blocks", F.lit(1))).cast("int"))
                .withColumn("_other", other)
                .withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")})
                .drop("blocks", "_other"))
    else:
        sizes.unpersist()
        rows = rows.withColumns({name: F.lit(0) for name in ("block", "low", "high")})
    return (rows.repartition(bucket, "low", "high")
            .sortWithinPartitions(bucket, "low", "high", node))


def whole_buckets(batches: Iterator[pa.RecordBatch], bucket: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole buckets of the sorted input, with a number for each
    row's bucket and block pair. Rows alone in their bucket are left out."""
    rest: list[pa.RecordBatch] = []

    def numbered(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        keys = [table[name].to_numpy() for name in (bucket, "low", "high")]
        new = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        return table, np.concatenate(([0], np.cumsum(new)))

    def shared(table: pa.Table, number: np.ndarray) -> tuple[pa.Table, np.ndarray]:
        keep = np.bincount(number)[number] > 1
        return table.filter(pa.array(keep)), number[keep]

    for batch in batches:
        if not batch.num_rows:
            continue
        if rest and all(batch[name][-1] == rest[0][name][0] for name in (bucket, "low", "high")):
            rest.append(batch)  # still the same bucket
            continue
        table, number = numbered(pa.Table.from_batches([*rest, batch]))
        cut = int(np.searchsorted(number, number[-1]))
        if cut:
            yield shared(table.slice(0, cut), number[:cut])
        rest = table.slice(cut).combine_chunks().to_batches()
    if rest:
        yield shared(*numbered(pa.Table.from_batches(rest)))


def neighbours(number: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with the same number, as two arrays for each distance."""
    first = np.arange(len(number))
    step = 1
    while True:
        first = first[first + step < len(number)]
        first = first[number[first + step] == number[first]]
        if not len(first):
            return
        yield first, first + step
        step += 1


def unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of the rows ``a`` and ``b``; ``roots`` has the first row
    of each row's group."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots = roots[roots]
