"""Language identification with a Bloom filter that answers for all languages.

Each slot of the filter is a bitmask with one bit per language. A three-letter
sequence sets the bits of the languages that use it in all its slots, and the AND
of those slots gives all languages that contain it in one lookup. A text gets the
language that contains most of its sequences, after the hits that the fill of its
slice explains by chance are taken off.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LANGUAGES = 63
UNKNOWN = "und"
_HASHES = 2
_TEXT_AT_ONCE = 2_000_000
FOUND = "struct<lang_pred:string,score:double>"


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each character its code if it is a letter, else zero."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], dtype=np.int64)


def letter_sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All sequences of three letters of the lower-cased texts as numbers, and the
    text of each. What lies between words counts as one blank, as do both ends."""
    texts = [f" {(t or '').lower()} " for t in texts]
    codes = _letters()[np.frombuffer("".join(texts).encode("utf-32-le", "replace"), dtype="<u4")]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0) | (owner[1:] != owner[:-1])
    codes, owner = codes[keep], owner[keep]
    sequences = (codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:]
    whole = (owner[:-2] == owner[2:]) & (codes[1:-1] > 0)
    return sequences[whole], owner[:-2][whole]


def _slots(sequences: np.ndarray, size: int) -> list[np.ndarray]:
    """The slots of each sequence, one array for each hash; ``size`` is a power of two."""
    mixed = sequences.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return [((mixed >> np.uint64(32 * i)) & np.uint64(size - 1)).astype(np.int64) for i in range(_HASHES)]


@dataclass
class LanguageFilter:
    """Bit-sliced Bloom filter: bit ``i`` of a slot belongs to ``languages[i]``."""

    languages: list[str]
    slots: np.ndarray

    def __post_init__(self):
        bits = np.arange(len(self.languages), dtype=np.uint64)
        fill = np.array([(self.slots >> bit & np.uint64(1)).mean() for bit in bits])
        self.chance = np.minimum(fill ** _HASHES, 0.999)

    def masks(self, sequences: np.ndarray) -> np.ndarray:
        """The languages that contain each sequence, as bitmasks."""
        return functools.reduce(np.bitwise_and, (self.slots[s] for s in _slots(sequences, len(self.slots))))

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        sequences, owner = letter_sequences(texts)
        total = np.bincount(owner, minlength=len(texts))
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        masks = self.masks(sequences)
        shares = np.empty((len(self.languages), len(texts)))
        for bit, chance in enumerate(self.chance):
            hits = np.bincount(owner, weights=(masks >> np.uint64(bit) & np.uint64(1)), minlength=len(texts))
            shares[bit] = (hits / np.maximum(total, 1) - chance) / (1 - chance)
        best = shares.argmax(axis=0)
        names = [self.languages[b] if n else UNKNOWN for b, n in zip(best, total)]
        return names, np.where(total > 0, np.clip(shares.max(axis=0), 0, 1), 0.0)


def learn_languages(docs: DataFrame, texts_per_language: int = 5000, min_share: float = 0.3,
                    slots: int = 1 << 20, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageFilter:
    """Learn a filter from labelled texts.

    About ``texts_per_language`` texts of each language are read, chosen by a hash
    of their id. A language contains a sequence if it uses it at least
    ``min_share`` times as often as the language that uses it most. Rows with a
    null label or text are left out; equally labelled rows count each. Without any
    labelled text, everything is ``und``."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().orderBy(lang_col).limit(MAX_LANGUAGES + 1).collect()}
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"a filter holds at most {MAX_LANGUAGES} languages")
    languages = list(counts)
    if not languages:
        return LanguageFilter([], np.zeros(slots, dtype=np.uint64))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, texts_per_language / n))])[F.col(lang_col)]
    draw = F.pmod(F.xxhash64(F.lit("learn"), id_col), F.lit(1 << 20)) / float(1 << 20)
    chosen = labelled.where(draw < share).select(lang_col, text_col)
    index = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = np.array([index[lang] for lang in batch[0].to_pylist()])
            for i in np.unique(language):
                sequences, _ = letter_sequences(batch[1].filter(pa.array(language == i)).to_pylist())
                values, uses = np.unique(sequences, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), i)), pa.array(values), pa.array(uses)], ["language", "sequence", "uses"])

    uses = (chosen.mapInArrow(count, "language bigint, sequence bigint, uses bigint")
            .groupBy("language", "sequence").agg(F.sum("uses").alias("uses")).persist())
    totals = {r[0]: r[1] for r in uses.groupBy("language").agg(F.sum("uses")).collect()}
    if not totals:
        uses.unpersist()
        return LanguageFilter([], np.zeros(slots, dtype=np.uint64))
    total = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])[F.col("language")]
    rate = F.struct((F.col("uses") / total).alias("rate"), "language")
    known = (uses.groupBy("sequence").agg(F.collect_list(rate).alias("rates"))
             .withColumn("used", F.filter("rates", lambda r: r["rate"] >= F.array_max("rates")["rate"] * min_share))
             .select("sequence", F.aggregate("used", F.lit(0).cast("bigint"), lambda mask, r: mask.bitwiseOR(
                 F.call_function("shiftleft", F.lit(1).cast("bigint"), r["language"].cast("int")))).alias("mask")))

    @F.arrow_udf("array<bigint>")
    def places(sequence: pa.Array) -> pa.Array:
        found = np.stack(_slots(sequence.to_numpy(), slots), axis=1)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * _HASHES),
                                        pa.array(found.reshape(-1)))

    rows = (known.select("mask", F.explode(places("sequence")).alias("slot"))
            .groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow())
    uses.unpersist()
    filled = np.zeros(slots, dtype=np.uint64)
    filled[rows["slot"].to_numpy()] = rows["mask"].to_numpy().view(np.uint64)
    return LanguageFilter(languages, filled)


def identify_language(docs: DataFrame, text: Column, languages: LanguageFilter) -> Column:
    """Struct (lang_pred, score) of each text of ``docs``.

    ``score`` is the corrected share of the text's sequences that its language
    contains, from 0 to 1. A text that is null or has no letters is ``und`` with
    score 0; of equal languages the first in alphabetical order is taken."""
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    @F.arrow_udf(FOUND)
    def identify(texts: pa.Array) -> pa.Array:
        names: list[str] = []
        scores: list[np.ndarray] = []
        part: list[str | None] = []
        size = 0

        def finish():
            found, score = shared.value.identify(part)
            names.extend(found)
            scores.append(score)

        for value in texts:
            part.append(value.as_py())
            size += len(part[-1] or "")
            if size >= _TEXT_AT_ONCE:
                finish()
                part, size = [], 0
        if part:
            finish()
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([*scores, []]))], ["lang_pred", "score"])

    return identify(text)
