"""Benchmark passages in a corpus, found with suffix arrays over the corpus.

Texts are cut into shards of a few megabytes. Each shard gets a suffix array over
its words. An index of the benchmark tells which of its windows begin with words
that the shard has; these are searched in the suffix array by bisection, which
gives all places where they occur verbatim. So the work for a shard hardly depends
on the size of the benchmark. Windows that follow one another in both texts join to
the longest common passage. A document is judged where it lies: nothing but the
benchmark is sent around.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 4_000_000
SHARD_WORDS = 1_000_000
# Windows are looked up by so many of their first words.
OPENING = 4

FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<string>,longest:bigint,longest_at:bigint>"

_BYTES = np.arange(256)
# Words are made of digits, letters and all characters beyond ASCII.
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_IN_WORD = ((_LOWER >= 97) & (_LOWER <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER] * _IN_WORD
_BASE = 0x9E3779B97F4A7C15
_NO_WORD = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of ``text``, and where they start."""
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.concatenate(([False], _IN_WORD[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(1 << max(12, (len(data) + 1).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * power[:len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    return (hashes ^ (hashes >> np.uint64(31))) | np.uint64(1), starts


def all_word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The same for a text of any length, a few megabytes at a time."""
    parts, at = [], 0
    while at <= len(text):
        gap = _NO_WORD.search(text, at + SHARD_BYTES)
        end = gap.start() if gap else len(text)
        hashes, starts = word_hashes(text[at:end])
        parts.append((hashes, starts + at))
        at = end + 1
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _openings(words: np.ndarray, length: int) -> np.ndarray:
    """One number for each run of ``length`` words."""
    count = len(words) - length + 1
    mixed = words[:count]
    for i in range(1, length):
        mixed = mixed * np.uint64(_BASE) + words[i:i + count]
    return mixed


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` numbers from each of ``first`` on, one range after another."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


class Windows:
    """Every window of the benchmark items, as places in one array of word hashes.

    An item with fewer words than a window is one window by itself. Zeros, which no
    word has, part the items. Windows are sorted by their first words."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.size = size
        self.names = [name for name, _ in items]
        hashes = [all_word_hashes((text or "").encode())[0] for _, text in items]
        gap = np.zeros(size, dtype=np.uint64)
        self.words = np.concatenate([gap, *(part for words in hashes for part in (words, gap))])
        n_words = np.array([len(words) for words in hashes], dtype=np.int64)
        self.item_lengths = np.minimum(n_words, size)
        count = np.where(n_words > 0, np.maximum(1, n_words - size + 1), 0)
        owner = np.repeat(np.arange(len(items), dtype=np.int32), count)
        places = _ranges(size + np.cumsum(n_words + size) - n_words - size, count)
        opening = np.minimum(self.item_lengths, OPENING)[owner]
        self.groups, found = [], []
        for length in np.unique(opening):
            these = np.flatnonzero(opening == length)
            keys = _openings(self.words, int(length))[places[these]]
            by = np.argsort(keys)
            self.groups.append((int(length), sum(map(len, found)), keys[by]))
            found.append(these[by])
        order = np.concatenate([np.zeros(0, np.int64), *found])
        self.owner, self.places = owner[order], places[order]

    def lengths(self, which: np.ndarray) -> np.ndarray:
        return self.item_lengths[self.owner[which]]

    def beginning_in(self, words: np.ndarray) -> np.ndarray:
        """Windows whose first words stand somewhere in ``words``."""
        found = [np.zeros(0, np.int64)]
        for length, first, keys in self.groups:
            there = np.unique(_openings(words, length))
            low = np.searchsorted(keys, there)
            found.append(_ranges(first + low, np.searchsorted(keys, there, "right") - low))
        return np.concatenate(found)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``words`` (ranks from zero) in the order of the next
    ``depth`` words or more, by prefix doubling."""
    rank, width = words.astype(np.int64), 1
    order = np.argsort(rank)
    while width < depth:
        after = np.zeros_like(rank)
        after[:-width] = rank[width:] + 1
        keys = rank * (len(rank) + 2) + after
        order = np.argsort(keys)
        keys = keys[order]
        rank = np.empty_like(rank)
        rank[order] = np.concatenate(([0], np.cumsum(keys[1:] != keys[:-1])))
        width *= 2
        if rank[order[-1]] == len(rank) - 1:
            break
    return order


def _bound(words: np.ndarray, order: np.ndarray, queries: np.ndarray, lengths: np.ndarray,
           after: bool) -> np.ndarray:
    """First place in the suffix array that is not below (or, with ``after``,
    that is above) each query."""
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(order), np.int64)
    columns = np.arange(queries.shape[1])
    rows = np.arange(len(queries))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        there = words[order[np.minimum(middle, len(order) - 1)][:, None] + columns]
        differs = (there != queries) & (columns < lengths[:, None])
        first = differs.argmax(axis=1)
        below = there[rows, first] < queries[rows, first]
        below = np.where(differs[rows, first], below, after)
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def occurrences(words: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """(place, window) wherever a window occurs in an array of word hashes."""
    padded = np.concatenate((words, np.zeros(windows.size, dtype=np.uint64)))
    asked = windows.beginning_in(padded)
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(asked):
        return nothing
    known, ranks = np.unique(padded, return_inverse=True)
    wanted = windows.words[windows.places[asked][:, None] + np.arange(windows.size)]
    queries = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    lengths = windows.lengths(asked)
    whole = ((known[queries] == wanted) | (np.arange(windows.size) >= lengths[:, None])).all(axis=1)
    asked, queries, lengths = asked[whole], queries[whole], lengths[whole]
    if not len(asked):
        return nothing
    order = suffix_array(ranks[:len(words)], windows.size)
    low = _bound(ranks, order, queries, lengths, after=False)
    count = _bound(ranks, order, queries, lengths, after=True) - low
    return order[_ranges(low, count)], np.repeat(asked, count)


def search_shard(texts: list[bytes], windows: Windows, shard_words: int = SHARD_WORDS) -> list[tuple]:
    """(n_words, n_hit, items, longest, longest_at) of each text.

    More than ``shard_words`` words are searched in parts that overlap by a window."""
    hashes, starts = all_word_hashes(b"\0".join(texts))
    borders = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    n_words = np.diff(borders)
    result = [(int(n), 0, [], 0, None) for n in n_words]
    # A zero ends each text, so that no match runs into the next.
    document = np.repeat(np.arange(len(texts), dtype=np.int32), n_words + 1)
    is_word = np.ones(len(document), dtype=bool)
    is_word[borders[1:] + np.arange(len(texts))] = False
    words = np.zeros(len(document), dtype=np.uint64)
    words[is_word] = hashes
    found = []
    for begin in range(0, len(words), shard_words):
        place, which = occurrences(words[begin:begin + shard_words + windows.size - 1], windows)
        own = place < shard_words
        found.append((place[own] + begin, which[own]))
    place, which = (np.concatenate(part) for part in zip(*found))
    if not len(place):
        return result

    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, place, 1)
    np.add.at(change, place + windows.lengths(which), -1)
    hit = np.cumsum(change)[:len(document)] > 0
    n_hit = np.bincount(document[hit], minlength=len(texts))

    # Windows on one diagonal that follow one another are one passage.
    diagonal = place - windows.places[which]
    by = np.lexsort((place, diagonal))
    place, diagonal, which = place[by], diagonal[by], which[by]
    new = np.concatenate(([True], (np.diff(diagonal) != 0) | (np.diff(place) != 1)))
    begin = np.flatnonzero(new)
    length = np.diff(np.append(begin, len(place))) - 1 + windows.lengths(which[begin])
    owner = document[place[begin]]
    best = begin[np.lexsort((place[begin], -length, owner))]
    size = dict(zip(begin.tolist(), length.tolist()))
    firsts: dict[int, int] = {}
    for i in best.tolist():
        firsts.setdefault(int(document[place[i]]), i)
    items: dict[int, set[str]] = {}
    for doc, item in np.unique(np.stack((document[place], windows.owner[which])), axis=1).T.tolist():
        items.setdefault(doc, set())
        if windows.names[item] is not None:
            items[doc].add(windows.names[item])
    text_start = borders[:-1] + np.arange(len(texts))
    for doc, i in firsts.items():
        result[doc] = (int(n_words[doc]), int(n_hit[doc]), sorted(items[doc]), size[i],
                       int(place[i] - text_start[doc]))
    return result


def benchmark_matches(benchmark: DataFrame, text: Column, window: int = 13, max_benchmark_mb: int = 256,
                      item_col: str = "item_id", item_text_col: str = "text") -> Column:
    """Struct of what each text shares with the benchmark.

    ``n_words``: words of the text; ``n_hit``: those inside an occurrence of a
    window; ``items``: sorted ids of the items whose windows occur; ``longest``
    and ``longest_at``: words of the longest common passage and the word at which
    it starts (the first of equals; zero and null if there is none).

    Null and empty texts have no words, null and empty items no windows; an item
    without an id counts as a hit but is not listed. The benchmark is sent to
    every task, so one of more than ``max_benchmark_mb`` is refused."""
    size = benchmark.agg(F.sum(F.octet_length(item_text_col))).first()[0] or 0
    if size > max_benchmark_mb * 1_000_000:
        raise ValueError(f"the benchmark has {size / 1e6:.0f} MB of text; split it into parts "
                         f"of at most {max_benchmark_mb} MB")
    rows = benchmark.select(F.col(item_col).cast("string"), item_text_col).collect()
    shared = benchmark.sparkSession.sparkContext.broadcast(Windows([tuple(r) for r in rows], window))

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        found: list[tuple] = []
        shard: list[bytes] = []
        size = 0
        for value in texts:
            shard.append((value.as_py() or "").encode())
            size += len(shard[-1])
            if size >= SHARD_BYTES:
                found += search_shard(shard, shared.value)
                shard, size = [], 0
        if shard:
            found += search_shard(shard, shared.value)
        kinds = {"n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string()),
                 "longest": pa.int64(), "longest_at": pa.int64()}
        return pa.StructArray.from_arrays(
            [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    return search(text)


def is_contaminated(found: Column, one_in: int = 20) -> Column:
    """Whether at least one word in ``one_in`` of a text, and at least one, is hit."""
    return (found["n_hit"] > 0) & (found["n_hit"] * one_in >= found["n_words"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_hit, items, longest, longest_at, contaminated), one row for
    each row of ``docs``; see :func:`benchmark_matches`."""
    found = docs.select(id_col, benchmark_matches(benchmark, F.col(text_col), window).alias("_found"))
    return found.select(id_col, "_found.*", is_contaminated(F.col("_found"), one_in).alias("contaminated"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20,
                        text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that are not contaminated."""
    found = benchmark_matches(benchmark, F.col(text_col), window)
    return docs.where(~is_contaminated(found, one_in))
