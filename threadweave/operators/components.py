"""Connected components of a graph, by names or numbers.

Alternates two steps until the edges no longer change. The first links the larger
neighbours of each node to its smallest neighbour, the second its smaller ones.
Both keep the components as they are and leave stars around each smallest node in
the end. A node with very many neighbours is only ever joined with one row, its
own minimum, so Spark can split it. Each step is written to the shared checkpoint
folder; the driver sees two numbers of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadweave.session import materialize


def _linked_to_minimum(edges: DataFrame, minima: DataFrame) -> DataFrame:
    return (edges.join(minima, "node")
            .select(F.greatest("other", "low").alias("node"), F.least("other", "low").alias("other"))
            .where(F.col("node") != F.col("other")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for each node that has an edge to another one.

    ``component`` is the smallest node that can be reached. Edges have no
    direction; loops, repeated edges and edges with a null end change nothing."""
    current = materialize(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                          .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                          .distinct())
    state = _state(current)
    while True:
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        low = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        large = _linked_to_minimum(both.where(F.col("other") > F.col("node")), low)
        large = materialize(large.distinct())
        low = large.groupBy("node").agg(F.min("other").alias("low"))
        small = _linked_to_minimum(large, low).unionByName(low.withColumnRenamed("low", "other"))
        current = materialize(small.distinct())
        before, state = state, _state(current)
        if state == before:
            return current.withColumnRenamed("other", "component").unionByName(
                current.select("other", F.col("other").alias("component")).distinct()
                .withColumnRenamed("other", "node"))
