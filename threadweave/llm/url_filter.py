"""URL filters that hold long lists exactly in a few bits per entry.

A cascade of Bloom filters is built against every key that the corpus has. The
first filter holds the listed keys; the second those other keys that the first
lets through by mistake; the third the listed keys that the second catches, and so
on until nothing is left to mend. For keys of that corpus the answer is then
exact, and a filter small enough to be sent to every task replaces a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadweave.session import materialize

_WORD = 64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z lowered; empty without ``://`` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that could fit a URL: its host and all parent domains, each with
    the beginnings of its path that have one of ``path_lengths`` characters."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.transform(F.array(*[F.lit(n) for n in path_lengths]),
                                  lambda n: F.when(F.length(path) >= n, F.substring(path, F.lit(1), n))),
                      lambda start: start.isNotNull())
    return F.array_distinct(F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s)))))


@dataclass
class Cascade:
    """Filters in turn: a key is listed if the first filter without it is an even one."""

    levels: list[tuple[int, int, np.ndarray]] = field(default_factory=list)  # hashes, bits, words

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Which keys, given by their two hashes, are listed."""
        listed = np.zeros(len(first), dtype=bool)
        still = np.arange(len(first))
        for level, (hashes, bits, words) in enumerate(self.levels):
            at = positions(first[still], second[still], level, hashes, bits)
            inside = _all_set(words, at)
            listed[still[~inside]] = level % 2 == 1
            still = still[inside]
        listed[still] = len(self.levels) % 2 == 1
        return listed


def positions(first: np.ndarray, second: np.ndarray, level: int, hashes: int, bits: int) -> np.ndarray:
    """The bits of each key in a level's filter."""
    first, second = first.view(np.uint64), second.view(np.uint64) | np.uint64(1)
    steps = np.arange(hashes, dtype=np.uint64) + np.uint64(1 + 64 * level)
    mixed = first[:, None] + second[:, None] * steps
    return ((mixed ^ (mixed >> np.uint64(33))) % np.uint64(bits)).astype(np.int64)


def _all_set(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ((words[at // _WORD] >> (at % _WORD)) & 1).astype(bool).all(axis=1)


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def _level(keys: DataFrame, level: int, hashes: int, bits: int) -> np.ndarray:
    @F.arrow_udf("array<bigint>")
    def place(first: pa.Array, second: pa.Array) -> pa.Array:
        found = positions(first.to_numpy(), second.to_numpy(), level, hashes, bits)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * hashes),
                                        pa.array(found.reshape(-1)))

    at = keys.select(F.explode(place("h1", "h2")).alias("at"))
    rows = (at.groupBy(F.floor(F.col("at") / _WORD).alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(at % {_WORD} as int))")).alias("bits")).toArrow())
    words = np.zeros(bits // _WORD + 1, dtype=np.int64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return words


def _passes(level: int, hashes: int, bits: int, words: np.ndarray) -> Column:
    """Whether a level's filter lets a row's key through."""
    @F.arrow_udf("boolean")
    def test(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(_all_set(words, positions(first.to_numpy(), second.to_numpy(), level, hashes, bits)))

    return test("h1", "h2")


def build_cascade(universe: DataFrame, listed: DataFrame, max_filter_mb: int = 256) -> Cascade:
    """A cascade that tells which keys of ``universe`` are in ``listed``.

    Both have one column of strings. Nulls and repeats are left out, as are listed
    keys that the universe lacks. A list that needs a filter of more than
    ``max_filter_mb`` is refused, since the filter goes to every task."""
    keys, names = ([df.select(F.col(df.columns[0]).alias("key")).where("key is not null").distinct()
                    for df in (universe, listed)])
    marked = materialize(keys.join(names.withColumn("listed", F.lit(True)), "key", "left")
                         .select(*_hashes(F.col("key")), F.coalesce("listed", F.lit(False)).alias("listed")))
    inside, outside = marked.where("listed"), marked.where(~F.col("listed"))
    n_inside, n_outside = inside.count(), outside.count()
    cascade = Cascade()
    while n_inside:
        level = len(cascade.levels)
        wrong = 0.5 if level else min(0.5, 0.7 * n_inside / max(1, n_outside))
        hashes = math.ceil(-math.log2(wrong))
        bits = max(_WORD, math.ceil(1.45 * hashes * n_inside))
        if bits / 8e6 > max_filter_mb:
            raise ValueError(f"the list needs a filter of {bits / 8e6:.0f} MB; the limit is {max_filter_mb} MB")
        words = _level(inside, level, hashes, bits)
        cascade.levels.append((hashes, bits, words))
        inside, outside = materialize(outside.where(_passes(level, hashes, bits, words))), inside
        n_inside = inside.count()
    return cascade


def listed_keys(df: DataFrame, keys: Column, cascade: Cascade) -> Column:
    """Those of an array of keys that are listed."""
    shared = df.sparkSession.sparkContext.broadcast(cascade)

    @F.arrow_udf("array<boolean>")
    def contains(first: pa.Array, second: pa.Array) -> pa.Array:
        found = shared.value.contains(first.flatten().to_numpy(), second.flatten().to_numpy())
        sizes = np.diff(first.offsets.to_numpy())
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)),
                                        pa.array(found))

    found = contains(F.transform(keys, lambda k: F.xxhash64(k)), F.transform(keys, lambda k: F.xxhash64(F.lit(1), k)))
    return F.transform(F.filter(F.arrays_zip(keys.alias("key"), found.alias("found")), lambda x: x["found"]),
                       lambda x: x["key"])


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], blocked_hosts: DataFrame,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict), one row for each row of ``pages``.

    A rule such as ``example.org/news`` fits its host and all subdomains where the
    path starts with ``/news``; the longest that fits decides. Where none fits,
    ``rule`` is null and a page is blocked if its host or a parent domain is in
    ``blocked_hosts``, and allowed otherwise. Null and odd URLs have an empty host
    and path and are allowed."""
    spark = pages.sparkSession
    rules = [*allow, *block]
    lengths = sorted({0, *(len(r) - r.index("/") for r in rules)})
    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    universe = materialize(parts.select("host", F.substring("path", 1, max(lengths)).alias("path")).distinct()
                           .select(F.explode(url_keys(F.col("host"), F.col("path"), lengths)).alias("key")).distinct())
    as_rows = lambda keys: spark.createDataFrame([(k,) for k in keys], "key string")
    known = build_cascade(universe, as_rows(rules))
    blocked = build_cascade(universe, as_rows(block).union(blocked_hosts))
    keyed = parts.withColumn("_keys", url_keys(F.col("host"), F.col("path"), lengths))
    found = (keyed.withColumn("_rules", listed_keys(keyed, F.col("_keys"), known))
             .withColumn("_blocked", listed_keys(keyed, F.col("_keys"), blocked))
             .withColumn("rule", F.array_max(F.transform("_rules", lambda r: F.struct(F.length(r), r.alias("rule"))))["rule"]))
    is_blocked = F.when(F.col("rule").isNotNull(), F.array_contains("_blocked", F.col("rule"))).otherwise(F.size("_blocked") > 0)
    return found.select(id_col, "host", "path", "rule", F.when(is_blocked, "block").otherwise("allow").alias("verdict"))
