"""Near duplicates by SimHash, with candidates pruned by the pigeonring principle.

A fingerprint has one bit for each bit of its shingles' hashes: set if more than
half of them have it. Two fingerprints that differ in at most ``t`` of 64 bits,
cut into ``t + 1`` segments on a ring, have a segment from which every chain of
``l`` segments differs in at most ``l * t / (t + 1)`` bits. So they agree on that
segment and differ in at most one bit of the next. Buckets are made of just that:
a segment, and its successor with one bit masked. Longer chains are checked before
the whole distance. At most a few dozen small rows per fingerprint are shuffled,
never a text, and equal fingerprints only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadweave.llm.buckets import in_blocks, neighbours, unite, whole_buckets
from threadweave.llm.hot_keys import join_groups
from threadweave.operators.components import connected_components
from threadweave.session import materialize

BITS = 64
_HASHES_AT_ONCE = 1 << 16
_LANES = np.uint64(0x0101010101010101)
# Runs up to this length are compared side by side, longer ones group by group.
_SHORT_RUN = 48


def _set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, lowest bit first."""
    counts = np.zeros((8, 8), dtype=np.int64)  # bit in byte, byte
    for start in range(0, len(hashes), 255):
        part = hashes[start:start + 255]
        for bit in range(8):
            lanes = ((part >> np.uint64(bit)) & _LANES).sum(dtype=np.uint64)
            counts[bit] += np.array([lanes], dtype="<u8").view(np.uint8)
    return counts.T.reshape(-1)


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash of a text's shingles of ``words`` words, as an unsigned number.

    Letters A-Z are lowered, words are split at ASCII white space and shingles
    count as often as they occur. A text with fewer words is one shingle, one
    without any has the fingerprint zero."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = np.concatenate(([0], ends[:-1]))[:max(1, len(parts) - words + 1)].tolist()
    ends = (ends[min(words, len(parts)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(starts), _HASHES_AT_ONCE):
        span = zip(starts[i:i + _HASHES_AT_ONCE], ends[i:i + _HASHES_AT_ONCE])
        counts += _set_bits(np.array([digest(joined[a:b], 42) for a, b in span], dtype=np.uint64))
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def simhash(text: Column, words: int = 4) -> Column:
    """The fingerprint of each text as a signed 64-bit number; null counts as empty."""
    @F.arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), words) for t in texts], dtype=np.uint64).view(np.int64))

    return compute(text)


def ring(max_bits: int) -> list[int]:
    """The masks of ``max_bits + 1`` segments of nearly equal width."""
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def bucket_masks(max_bits: int) -> list[tuple[int, int]]:
    """(first segment, mask) of every kind of bucket."""
    segments = ring(max_bits)
    following = [*segments[1:], segments[0]]
    return [(i, here | after & ~(1 << bit)) for i, (here, after) in enumerate(zip(segments, following))
            for bit in range(BITS) if after >> bit & 1]


def _close(a: np.ndarray, b: np.ndarray, first: np.ndarray, chains: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs are within ``max_bits``; a pair is dropped at the first chain
    of segments that is over its share."""
    different = a ^ b
    near = np.arange(len(a))
    for length in range(3, len(chains) + 1):
        share = length * max_bits // len(chains)
        near = near[np.bitwise_count(different[near] & chains[first[near], length - 1]) <= share]
    return near[np.bitwise_count(different[near]) <= max_bits]


def _group_run(prints: np.ndarray, first: int, chains: np.ndarray, max_bits: int) -> np.ndarray:
    """The first row of each row's group in one long run. A row that is reached
    is compared only with those that are not, so a group of near copies costs
    little more than its length."""
    roots = np.arange(len(prints))
    waiting = np.arange(1, len(prints))
    reached = [0]
    root = 0
    while len(waiting):
        if not reached:
            root, waiting = int(waiting[0]), waiting[1:]
            reached = [root]
            continue
        here = prints[reached.pop()]
        near = _close(prints[waiting], here, np.full(len(waiting), first), chains, max_bits)
        if len(near):
            roots[waiting[near]] = root
            reached += waiting[near].tolist()
            waiting = np.delete(waiting, near)
    return roots


def link_fingerprints(prints: DataFrame, max_bits: int = 4, block_rows: int = 16_384) -> DataFrame:
    """Edges (a, b) between distinct fingerprints, enough to connect all that are
    linked through steps of at most ``max_bits`` bits. ``prints`` has one column."""
    name = prints.columns[0]
    if max_bits == 0:
        return prints.select(F.col(name).alias("a"), F.col(name).alias("b")).limit(0)
    kinds = bucket_masks(max_bits)
    segments = ring(max_bits)
    count = len(segments)
    chains = np.array([[sum(segments[(i + k) % count] for k in range(length)) for length in range(1, count + 1)]
                       for i in range(count)], dtype=np.uint64)
    rows = (prints.select(F.col(name).alias("print"),
                          F.posexplode(F.array(*[F.lit(_signed(mask)) for _, mask in kinds])).alias("kind", "mask"))
            .select("print", F.col("kind").cast("smallint").alias("kind"),
                    F.xxhash64("kind", F.col("print").bitwiseAND(F.col("mask"))).alias("bucket")))
    first_of = np.array([i for i, _ in kinds])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, number in whole_buckets(batches, "bucket"):
            if not len(number):
                continue
            values = table["print"].to_numpy()
            bits, first = values.view(np.uint64), first_of[table["kind"].to_numpy()]
            lengths = np.bincount(number)[number]
            roots = np.arange(len(number))
            short = np.flatnonzero(lengths <= _SHORT_RUN)
            for a, b in neighbours(number[short]):
                a, b = short[a], short[b]
                near = _close(bits[a], bits[b], first[a], chains, max_bits)
                roots = unite(roots, a[near], b[near])
            for run in np.unique(number[lengths > _SHORT_RUN]):
                start, end = np.searchsorted(number, [run, run + 1])
                roots[start:end] = start + _group_run(bits[start:end], first[start], chains, max_bits)
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            edges = np.unique(np.stack((values[linked], values[roots[linked]])), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(edges[0]), pa.array(edges[1])], ["a", "b"])

    return in_blocks(rows, "bucket", "print", block_rows).mapInArrow(compare, "a bigint, b bigint")


def _groups(docs: DataFrame, words: int, max_bits: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of each row, as columns ``id`` and ``print``, and for each
    fingerprint its ``group``, its number ``n`` of rows and the group's ``first`` row:
    the one with the smallest id, then the smallest hash of the text."""
    marked = materialize(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"),
                                     simhash(F.col(text_col), words).alias("print")))
    smallest = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text"))
    prints = materialize(marked.groupBy("print").agg(smallest.alias("first"), F.count(F.lit(1)).alias("n")))
    linked = connected_components(link_fingerprints(prints.select("print"), max_bits))
    named = materialize(prints.join(linked, prints["print"] == linked["node"], "left")
                        .select("print", "first", "n", F.coalesce("component", "print").alias("group")))
    firsts = materialize(named.groupBy("group").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("prints")))
    return marked.select("id", "print"), join_groups(named.drop("first"), firsts, ["group"], size="prints")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id), one row for each row of ``docs``.

    ``component_id`` is the smallest id that can be reached through fingerprints
    that differ in at most ``max_bits`` bits; rows without an id keep their
    component, which is null if no row in it has one. Texts without words have
    the fingerprint zero and are linked like any others."""
    marked, groups = _groups(docs, words, max_bits, id_col, text_col)
    return (join_groups(marked, materialize(groups), ["print"])
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                    F.col("first.id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, words: int = 4, max_bits: int = 4,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row, with all its columns, of each group of near duplicates in ``docs``.

    It is the row with the smallest id; one without an id only stays where no row
    of its group has one. Ids may repeat: the text decides which row is meant."""
    _, groups = _groups(docs, words, max_bits, id_col, text_col)
    kept = groups.select("first.id", "first.text").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    return (rows.join(kept, rows["id"].eqNullSafe(kept["id"]) & (rows["text"] == kept["text"]), "left_semi")
            .dropDuplicates(["id", "text"]).select("row.*"))
