"""Near duplicates among embedding vectors, by random hyperplanes.

Each table hashes a vector to the signs of its products with a few random
directions, so vectors at a small angle mostly share a bucket in some table. All
pairs in a bucket are then compared by their exact cosine. Equal vectors are one
row with a count, and a pair is only counted in the first table that holds it, so
links are counted without ever being listed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadweave.llm.buckets import in_blocks, neighbours, unite, whole_buckets
from threadweave.llm.hot_keys import join_groups
from threadweave.operators.components import connected_components
from threadweave.session import materialize

# With 12 signs and 16 tables, a pair at cosine 0.98 is missed once in 15,000.
SIGNS = 12
TABLES = 16
_PAIRS_AT_ONCE = 1 << 16


@functools.lru_cache(maxsize=8)
def directions(dimensions: int, signs: int, tables: int) -> np.ndarray:
    """Random directions, the same in every process."""
    return np.random.default_rng(dimensions).standard_normal((dimensions, signs * tables))


def _signatures(vectors: np.ndarray, signs: int, tables: int) -> np.ndarray:
    above = (vectors @ directions(vectors.shape[1], signs, tables) >= 0).reshape(len(vectors), tables, signs)
    return above @ (1 << np.arange(signs))


def near_vectors(rows: DataFrame, min_cosine: float = 0.98, signs: int = SIGNS, tables: int = TABLES,
                 block_rows: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding",
                 group_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept), one row for each row of ``rows``.

    Vectors are linked if their groups are equal and their cosine is at least
    ``min_cosine``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id that can be reached, and ``kept`` marks
    the row that has it. Rows with a null group or vector, with a null, infinite
    or undefined component, or with a vector of zeros are linked with nothing;
    neither are vectors of different lengths. Rows may repeat, and each row is linked
    by its own vector, also where several share an id. A row without an id is linked
    like others and never kept; its component is null if no row there has an id."""
    vector = F.col(vector_col)
    good = (F.col(group_col).isNotNull() & vector.isNotNull() & F.exists(vector, lambda x: x != 0)
            & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    marked = rows.select(F.col(id_col), vector.alias("_vector"), F.col(group_col).alias("_group"),
                         F.coalesce(good, F.lit(False)).alias("_good"))
    key = [F.xxhash64("_group", "_vector").alias("_k1"), F.xxhash64(F.lit(1), "_vector", "_group").alias("_k2")]
    marked = marked.select("*", *key)
    # Equal vectors are one node. Nodes have numbers of their own, as ids may be missing or repeat.
    classes = materialize(marked.where("_good").groupBy("_k1", "_k2").agg(
        F.min(id_col).alias("first"), F.count(F.lit(1)).alias("copies"),
        F.any_value("_vector").cast("array<double>").alias("vector"), F.any_value("_group").alias("_group"))
        .withColumn("node", F.monotonically_increasing_id()))

    @F.arrow_udf("array<smallint>")
    def signatures(vectors: pa.Array) -> pa.Array:
        ends = vectors.offsets.to_numpy()
        sizes, values = np.diff(ends), vectors.values.to_numpy()
        found = np.zeros((len(sizes), tables), dtype=np.int16)
        for size in np.unique(sizes):
            here = np.flatnonzero(sizes == size)
            found[here] = _signatures(values[ends[here][:, None] + np.arange(size)], signs, tables)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * tables),
                                        pa.array(found.reshape(-1)))

    hashed = classes.withColumn("signatures", signatures("vector"))
    spread = (hashed.select("node", "copies", "vector", "signatures", "_group",
                            F.posexplode("signatures").alias("table", "signature"))
              .select("node", "copies", "vector", "signatures", F.col("table").cast("smallint").alias("table"),
                      F.xxhash64("_group", F.size("vector"), "table", "signature").alias("bucket")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows_, number in whole_buckets(batches, "bucket"):
            if not len(number):
                continue
            node, copies, table = (rows_[c].to_numpy() for c in ("node", "copies", "table"))
            block, same = rows_["block"].to_numpy(), rows_["low"].to_numpy() == rows_["high"].to_numpy()
            flat = rows_["vector"].combine_chunks()
            ends, values = flat.offsets.to_numpy(), flat.values.to_numpy()
            signature = rows_["signatures"].combine_chunks().flatten().to_numpy().reshape(-1, tables)
            norms = np.sqrt(np.add.reduceat(values[ends[0]:ends[-1]] ** 2, ends[:-1] - ends[0]))
            links, roots = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
            earlier = np.arange(tables)
            for first, second in neighbours(number):
                for i in range(0, len(first), _PAIRS_AT_ONCE):
                    a, b = first[i:i + _PAIRS_AT_ONCE], second[i:i + _PAIRS_AT_ONCE]
                    met = (signature[a] == signature[b]) & (earlier < table[a][:, None])
                    new = ~met.any(axis=1) & (same[a] | (block[a] != block[b]))
                    a, b = a[new], b[new]
                    for size in np.unique(ends[a + 1] - ends[a]):
                        of_size = ends[a + 1] - ends[a] == size
                        x, y = a[of_size], b[of_size]
                        span = np.arange(size)
                        products = np.einsum("ij,ij->i", values[ends[x][:, None] + span],
                                             values[ends[y][:, None] + span])
                        linked = products / (norms[x] * norms[y]) >= min_cosine
                        x, y = x[linked], y[linked]
                        np.add.at(links, x, copies[y])
                        np.add.at(links, y, copies[x])
                        roots = unite(roots, x, y)
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[some]), pa.array(node[roots[some]]), pa.array(links[some])], ["a", "b", "links"])

    found = materialize(in_blocks(spread, "bucket", "node", block_rows)
                        .mapInArrow(compare, "a bigint, b bigint, links bigint"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found)
    named = materialize(
        classes.select("_k1", "_k2", "node", "copies", "first").join(links, "node", "left").join(groups, "node", "left")
        .select("_k1", "_k2", "copies", "first", F.coalesce("component", "node").alias("component"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    smallest = materialize(named.groupBy("component").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("n")))
    named = materialize(join_groups(named.drop("first"), smallest, ["component"]).drop("component"))
    found = join_groups(marked.where("_good").select(id_col, "_k1", "_k2"), named, ["_k1", "_k2"], size="copies")
    alone = marked.where("NOT _good").select(id_col, F.lit(0).cast("bigint").alias("n_links"), F.col(id_col).alias("component_id"))
    return (found.select(id_col, "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))
