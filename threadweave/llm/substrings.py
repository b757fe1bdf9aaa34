"""Passages that repeat across documents, found by seed and extend.

Seeds are runs of ``SEED`` words picked by winnowing: of all runs inside a window, the
one with the smallest hash. Equal windows pick equal runs, so two documents that share
a window share its seed. Documents are joined on seeds, and a seed is extended both ways
over all windows that picked it:

1. Where the whole extension equals that of an earlier document, all of it repeats.
2. Where a seed has different extensions, one passage ends near it. There the windows
   are compared one by one.

Windows that touch make up one maximal repeat. Seeds and windows go through the shuffle
as numbers; texts are only read where they lie or joined once with their own places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadweave.llm.hot_keys import join_groups, mark_likely
from threadweave.session import materialize

#: Words of a seed. Longer ones are rarer, but more of them are needed.
SEED = 16

SEED_FIELDS = ["seed", "is_new", "around", "left", "right", "start", "count"]
SEED_TYPES = [pa.int64(), pa.bool_(), *[pa.int64()] * 3, *[pa.int32()] * 2]

# Long texts are cut into words in pieces of about this many bytes.
_PIECE = 1 << 20
_SPACE = b" \t\n\v\f\r"
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def split_words(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, in lists of limited size. White space is ASCII's."""
    data = (text or "").encode()
    start = 0
    while start < len(data):
        end = min(start + _PIECE, len(data))
        while end < len(data) and data[end] not in _SPACE:
            end += 1
        yield data[start:end].split()
        start = end


def word_hashes(text: str | None) -> np.ndarray:
    hashed = [np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) for words in split_words(text)]
    return np.concatenate(hashed) if hashed else np.empty(0, np.uint64)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a ^ (a >> np.uint64(29))) * _ODD[0] + (b ^ (b >> np.uint64(32))) * _ODD[1]
    return mixed ^ (mixed >> np.uint64(31))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, from hashes of shorter runs."""
    width = 1
    while width < length:
        step = min(width, length - width)
        words = _mixed(words[:-step], words[step:])
        width += step
    return words


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest (of equals the first) of every ``width`` values in a row."""
    best, seen = np.arange(len(values)), 1
    while seen < width:
        step = min(seen, width - seen)
        a, b = best[:-step], best[step:]
        best = np.where(values[b] < values[a], b, a)
        seen += step
    return best


def find_seeds(text: str | None, window: int) -> list[pa.Array]:
    """(seed, is_new, around, left, right, start, count) of the picked runs of a text.

    ``seed`` is the run's hash, and new where the text has it for the first time.
    ``around`` is a hash of all windows that picked it, ``start`` the first of these
    windows and ``count`` their number. ``left`` and ``right`` are
    hashes of the run with half of a window's other words before it and after it; they
    are null where the text has no more words there."""
    words = word_hashes(text)
    if len(words) < window:
        return [pa.array([], kind) for kind in SEED_TYPES]
    length = min(SEED, window)
    runs, windows = run_hashes(words, length), run_hashes(words, window)
    picked = smallest_within(runs, window - length + 1)
    start = np.flatnonzero(np.concatenate(([True], picked[1:] != picked[:-1])))
    count = np.diff(np.append(start, len(picked)))
    picked = picked[start]
    # The first and the last window overlap, so that together they cover all others.
    around = _mixed(windows[start], windows[start + count - 1]) + count.astype(np.uint64)
    half = (window - length + 1) // 2
    halves = run_hashes(words, length + half).view(np.int64)
    sides = [pa.array(halves[np.clip(place, 0, len(halves) - 1)], mask=(place < 0) | (place >= len(halves)))
             for place in (picked - half, picked)]
    is_new = np.zeros(len(picked), dtype=bool)
    is_new[np.unique(runs[picked], return_index=True)[1]] = True
    return [pa.array(runs[picked].view(np.int64)), pa.array(is_new), pa.array(around.view(np.int64)), *sides,
            pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))]


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["id"].eqNullSafe(b["id"]) & (a["hash"] == b["hash"])


def _repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(id, hash, start, count): windows of a document that also start in an earlier one.
    ``docs`` has the columns ``id``, ``hash`` and ``text``."""
    @F.arrow_udf("array<struct<seed:bigint,is_new:boolean,around:bigint,left:bigint,right:bigint,start:int,count:int>>")
    def seeds(texts: pa.Array) -> pa.Array:
        found = [find_seeds(text.as_py(), window) for text in texts]
        ends = np.cumsum([0, *(len(f[0]) for f in found)]).astype(np.int32)
        rows = pa.StructArray.from_arrays([pa.concat_arrays(column) for column in zip(*found)], SEED_FIELDS)
        return pa.ListArray.from_arrays(pa.array(ends), rows)

    count = F.count(F.lit(1)).alias("n")
    first = F.min("id").alias("first")
    is_later = F.col("first").isNotNull() & (F.col("id").isNull() | (F.col("first") < F.col("id")))

    found = materialize(docs.select("id", "hash", F.explode(seeds("text")).alias("found")).select("id", "hash", "found.*"))
    repeated = materialize(found.groupBy("seed").agg(count, F.count_if("is_new").alias("docs")).where("docs > 1").drop("docs"))
    likely = mark_likely(found.drop("is_new"), repeated, ["seed"]).where("likely").drop("likely")
    shared = materialize(join_groups(likely, repeated, ["seed"]))
    equal = materialize(shared.groupBy("seed", "around").agg(first, count))
    placed = materialize(join_groups(shared, equal, ["seed", "around"]))
    whole = placed.where(is_later).select("id", "hash", "start", "count")

    # Of equal extensions only the first document's is compared with the others, and only
    # if it shares half a window with one of them on either side of the seed.
    halves = materialize(placed.where(~is_later).select("id", "hash", "seed", "start", "count", F.explode(F.array("left", "right")).alias("half"))
                         .where("half IS NOT NULL"))
    common = halves.groupBy("half").agg(count, (F.min("hash") < F.max("hash")).alias("differ")).where("differ").drop("differ")
    asked = materialize(join_groups(halves, materialize(common), ["half"])
                        .groupBy("id", "hash").agg(F.collect_set(F.struct("seed", "start", "count")).alias("asked")))

    @F.arrow_udf("array<struct<seed:bigint,window:bigint,start:int>>")
    def windows(texts: pa.Array, asked: pa.Array) -> pa.Array:
        seeds, hashes, starts, ends = [], [], [], [0]
        for text, rows in zip(texts, asked):
            all_windows = run_hashes(word_hashes(text.as_py()), window)
            columns = rows.values
            start, count = columns.field("start").to_numpy(), columns.field("count").to_numpy()
            last = np.cumsum(count)
            place = np.arange(last[-1]) + np.repeat(start - last + count, count)
            seeds.append(np.repeat(columns.field("seed").to_numpy(), count))
            hashes.append(all_windows[place].view(np.int64))
            starts.append(place.astype(np.int32))
            ends.append(ends[-1] + len(place))
        rows = pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in (seeds, hashes, starts)], ["seed", "window", "start"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    with_seeds = mark_likely(docs, asked, ["id", "hash"]).where("likely")
    single = materialize(with_seeds.join(asked, _same_row(with_seeds, asked))
                         .select(with_seeds["id"], with_seeds["hash"], F.explode(windows("text", "asked")).alias("found"))
                         .select("id", "hash", "found.*"))
    earliest = materialize(single.groupBy("seed", "window").agg(first, count).where("n > 1"))
    return whole.unionByName(join_groups(single, earliest, ["seed", "window"]).where(is_later)
                             .select("id", "hash", "start", F.lit(1).alias("count")))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """(start, end) spans with those that overlap or touch made one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, before = merged.pop()
            end = max(before, end)
        merged.append((start, end))
    return merged


def cut(text: str | None, repeats: list[tuple[int, int]]) -> tuple[int, int, str]:
    """(words, removed words, text left) once the spans of words are taken out."""
    words = [word for piece in split_words(text) for word in piece]
    kept, place = [], 0
    for start, end in repeats:
        kept += words[place:start]
        place = end
    kept += words[place:]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept, repeats), one row for each row of ``docs``.

    A word goes if it is in a run of ``window`` words that also starts in a document
    with a smaller id; runs are looked for in the texts as given, not in what is left.
    ``kept`` has the other words with one space between them, ``repeats`` the removed
    passages as (start, length) in words. White space is ASCII's; words are compared
    as they are.

    Rows that share an id are one document: none of them is earlier than another. Rows
    without an id come after all others. Null and empty texts have no words."""
    # Ids may repeat, so the text's hash tells which row a place belongs to.
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
    repeated = materialize(_repeated_windows(rows, window).groupBy("id", "hash")
                           .agg(F.collect_set(F.struct("start", "count")).alias("windows")))

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string,repeats:array<struct<start:int,length:int>>>")
    def remove(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, windows in zip(texts, found):
            spans = merge_spans([(w["start"], w["start"] + w["count"] - 1 + window) for w in windows.as_py() or []])
            n_words, n_removed, kept = cut(text.as_py(), spans)
            rows.append({"n_words": n_words, "n_removed": n_removed, "kept": kept,
                         "repeats": [{"start": a, "length": b - a} for a, b in spans]})
        places = pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32()}))
        return pa.array(rows, pa.struct({"n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string(), "repeats": places}))

    marked = mark_likely(rows, repeated, ["id", "hash"])
    likely = marked.where("likely")
    likely = likely.join(repeated, _same_row(likely, repeated), "left").select(likely["id"], likely["text"], "windows")
    whole = marked.where("NOT likely").select("id", "text", F.lit(None).cast(repeated.schema["windows"].dataType).alias("windows"))
    return (likely.unionByName(whole).select(F.col("id").alias(id_col), remove("text", "windows").alias("found"))
            .select(id_col, "found.*"))
