"""Merkle manifest: one digest of a whole dataset, and a short proof for each row.

The rows of a group, in the order of their ids, are the leaves of a binary tree; the
roots of the groups are the leaves of one more. A row's *witness* is the list of the
nodes beside its way to the root. With it, anyone who has the row and the root can tell
whether the row belongs to the dataset and is unchanged, without the other rows.

Leaves are appended one after another. The trees that are complete so far stay open;
each leaf in them has the part of its witness that is known. When a later tree of the
same height is complete, the two join, and all their witnesses grow by one node. Spark
cuts a group at multiples of ``BLOCK`` leaves and builds every block in a task of its
own. The blocks' roots are then appended in the same way, as the leaves of a tree above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadweave.llm.hot_keys import join_groups
from threadweave.operators.numbering import dense_number
from threadweave.session import materialize

#: Leaves that one task appends in a row; a power of two.
BLOCK = 4096

WITNESS = "array<struct<digest:string,is_left:boolean>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values. Each enters with its length in bytes before it, and
    null as a dash, so that no two different rows read the same."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _joined(left: str, right: str = "") -> str:
    return hashlib.sha256((left + right).encode()).hexdigest()


class GrowingTree:
    """A tree to which leaves are appended, with the witness of every leaf."""

    def __init__(self):
        self.open: list[tuple[int, str, list[list[tuple[str, bool]]]]] = []  # height, root, witnesses

    def append(self, leaf: str) -> None:
        self._add(0, leaf, [[]])

    def _add(self, height: int, root: str, witnesses: list) -> None:
        while self.open and self.open[-1][0] == height:
            _, left, earlier = self.open.pop()
            for witness in earlier:
                witness.append((root, False))
            for witness in witnesses:
                witness.append((left, True))
            height, root, witnesses = height + 1, _joined(left, root), earlier + witnesses
        self.open.append((height, root, witnesses))

    def close(self, height: int) -> tuple[str, list[list[tuple[str, bool]]]]:
        """Root and witnesses of the tree once it is ``height`` high. A last node
        without a partner is hashed alone; its witness has an empty digest there."""
        while len(self.open) > 1 or self.open[0][0] < height:
            low, root, witnesses = self.open.pop()
            for witness in witnesses:
                witness.append(("", False))
            self._add(low + 1, _joined(root), witnesses)
        return self.open[0][1:]


def _grown(table: pa.Table, block: int) -> pa.Table:
    """``table``, which holds whole blocks, with each row's witness and its block's root."""
    places, sizes = table["place"].to_numpy(), table["size"].to_numpy()
    leaves = table["digest"].to_pylist()
    starts = np.flatnonzero(places % block == 0).tolist()
    roots: list[str] = []
    witnesses: list[list[tuple[str, bool]]] = []
    for start, end in zip(starts, [*starts[1:], len(leaves)]):
        tree = GrowingTree()
        for leaf in leaves[start:end]:
            tree.append(leaf)
        root, found = tree.close((min(int(sizes[start]), block) - 1).bit_length())
        roots += [root] * (end - start)
        witnesses += found
    steps = [step for witness in witnesses for step in witness]
    pairs = pa.StructArray.from_arrays([pa.array([s[0] for s in steps], pa.string()),
                                        pa.array([s[1] for s in steps], pa.bool_())], ["digest", "is_left"])
    ends = np.cumsum([0, *map(len, witnesses)]).astype(np.int32)
    return (table.append_column("witness", pa.ListArray.from_arrays(pa.array(ends), pairs))
            .append_column("root", pa.array(roots, pa.string())))


def _witnessed(leaves: DataFrame, largest: int, block: int) -> DataFrame:
    """``leaves`` with the columns ``witness`` and ``root``.

    ``tree`` numbers the tree of a leaf, ``place`` its place there from zero, ``size``
    the tree's leaves. ``largest`` is the greatest size."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*rest, batch])
            if not len(table):
                continue
            tree, part = table["tree"].to_numpy(), table["place"].to_numpy() // block
            last = int(np.argmax((tree == tree[-1]) & (part == part[-1])))
            if last:
                yield from _grown(table.slice(0, last), block).to_batches()
            rest = table.slice(last).combine_chunks().to_batches()
        if rest:
            yield from _grown(pa.Table.from_batches(rest), block).to_batches()

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in leaves.schema)
    part = F.floor(F.col("place") / block).cast("bigint")
    found = (leaves.repartition("tree", part).sortWithinPartitions("tree", "place")
             .mapInArrow(grow, f"{schema}, witness {WITNESS}, root string"))
    if largest <= block:
        return found
    found = materialize(found)
    blocks = found.where(F.col("place") % block == 0).select(
        "tree", part.alias("place"), F.ceil(F.col("size") / block).cast("bigint").alias("size"),
        F.col("root").alias("digest"))
    above = _witnessed(blocks, -(-largest // block), block).select(
        "tree", F.col("place").alias("part"), F.col("witness").alias("more"), F.col("root").alias("top"))
    return (found.withColumn("part", part).drop("root").join(above, ["tree", "part"])
            .withColumns({"witness": F.concat("witness", "more"), "root": F.col("top")})
            .drop("part", "more", "top"))


def build_manifest(rows: DataFrame, digest: Column, group: Column, id_col: str = "doc_id",
                   claim: Column | None = None, block: int = BLOCK) -> DataFrame:
    """(id, leaf, subroot, root, witness), one row for each row of ``rows``.

    ``leaf`` is ``digest``, ``subroot`` the root of the row's group and ``root`` that of
    all. Groups are ordered as texts, null first. In a group, rows without an id come
    first; rows that share an id are ordered by their digests, so the root does not
    depend on the order of the input. An empty table has no root and gives no rows.

    ``claim``, if given, is another digest of the row, such as that of a copy elsewhere.
    It changes nothing here and is returned with the row, for :func:`fold`."""
    # A letter in front keeps null apart from the empty text, and before it.
    key = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = materialize(rows.select(key.alias("key"), F.col(id_col).alias("id"), digest.alias("digest"),
                                     (digest if claim is None else claim).alias("claim")))
    # The last column deals equal rows out to several tasks.
    placed = materialize(dense_number(leaves.withColumn("row", F.monotonically_increasing_id()),
                                      [F.col("key"), F.col("id"), F.col("digest"), F.col("row")], "place").drop("row"))
    sizes = materialize(placed.groupBy("key").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size")))
    groups = materialize(dense_number(sizes, [F.col("key")], "tree"))
    count, largest = groups.agg(F.count(F.lit(1)), F.max("size")).first()
    if not count:
        count = largest = 1
    nodes = join_groups(placed, groups.withColumn("n", F.col("size")), ["key"]).select(
        "tree", (F.col("place") - F.col("first")).alias("place"), "size", "digest", "id", "claim")
    found = materialize(_witnessed(nodes, largest, block))
    subroots = found.where("place = 0").select(
        F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(count).cast("bigint").alias("size"),
        F.col("root").alias("digest"), F.col("size").alias("n"))
    tops = materialize(_witnessed(subroots, count, block).select(
        F.col("place").alias("tree"), "n", F.col("witness").alias("more"), F.col("root").alias("top")))
    result = join_groups(found, tops, ["tree"]).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
        F.col("top").alias("root"), F.concat("witness", "more").alias("witness"), "claim")
    return result if claim is not None else result.drop("claim")


def fold(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and a witness. It equals the manifest's root
    exactly when the leaf is the one that the witness was made for."""
    def step(node: Column, beside: Column) -> Column:
        return F.sha2(F.when(beside["is_left"], F.concat(beside["digest"], node))
                      .otherwise(F.concat(node, beside["digest"])), 256)

    return F.aggregate(witness, leaf, step)


def witness_digest(witness: Column) -> Column:
    """One digest of all nodes of a witness, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: step["digest"]), ""), 256)
