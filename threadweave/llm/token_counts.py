"""Token counts at every prefix of a text, under a byte-level BPE vocabulary.

A text is cut into words as the vocabulary's tokenizer cuts it. Inside a word,
prefix dynamic programming gives the exact count of every prefix; across words
the counts add up. A word's count is kept, so a text costs one lookup for each of its
words, and only the words around a cut need their table again to tell where it is.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadweave.llm.vocabulary import Memo, WordPattern, load_vocabulary

#: How byte-level tokenizers cut a text into words.
WORDS = WordPattern(r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\p{White_Space}\p{L}\p{N}]+"
                    r"|[\p{White_Space}]+(?![^\p{White_Space}])|[\p{White_Space}]+")
SPACES = regex.compile(r"\p{White_Space}{2,}")

# Words whose counts a task remembers, in about 130 MB.
COUNTS_KEPT = 1_000_000


class PrefixCounter:
    """Exact token counts of texts and of their prefixes."""

    def __init__(self, path: str):
        self.vocabulary = load_vocabulary(path)
        special = sorted(self.vocabulary.special, key=len, reverse=True)
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._count = Memo(lambda word: self.vocabulary.prefix_counts(word)[-1], COUNTS_KEPT)

    def _prefixes_of_word(self, word: str) -> list[int]:
        """Counts after each character of a word, without the empty prefix."""
        counts = self.vocabulary.prefix_counts(word)
        if word.isascii():
            return counts[1:]
        return [counts[end] for end in accumulate(len(c.encode("utf-8", "replace")) for c in word)]

    def _parts(self, text: str) -> list[str]:
        """Ordinary text and special strings, in turn."""
        if self._special is None or not any(s in text for s in self.vocabulary.special):
            return [text]
        return self._special.split(text)

    def count(self, text: str) -> int:
        """Tokens of the whole text; each special string in it is one."""
        return sum(1 if i % 2 else sum(map(self._count.__getitem__, WORDS.findall(part)))
                   for i, part in enumerate(self._parts(text)))

    def prefix_counts(self, text: str) -> np.ndarray:
        """Tokens in every prefix of ``text``, from the empty one to the whole.

        Entry ``k`` is what encoding ``text[:k]`` would give. A special string
        is never cut: prefixes that end inside one hold the count with it."""
        counts = np.zeros(len(text) + 1, dtype=np.int64)
        start = 0
        for i, part in enumerate(self._parts(text)):
            end = start + len(part)
            if i % 2:
                counts[start + 1:end + 1] = counts[start] + 1
            else:
                self._fill(part, counts[start:end + 1])
            start = end
        return counts

    def _fill(self, text: str, counts: np.ndarray) -> None:
        for match in WORDS.finditer(text):
            a, b = match.span()
            counts[a + 1:b + 1] = counts[a] + np.array(self._prefixes_of_word(match[0]))
            if match[0] in ("'re", "'ve", "'ll"):  # cut short, a contraction is two words
                counts[b - 1] = counts[a] + 2
        ends = counts.copy()
        for match in SPACES.finditer(text):  # at the end of a prefix, a run is one word
            a, b = match.span()
            counts[a + 1:b + 1] = ends[a] + np.array(self._prefixes_of_word(match[0]))

    def count_and_cut(self, text: str, limit: int) -> tuple[int, int]:
        """Tokens of ``text``, and the length of its longest prefix of at most
        ``limit`` tokens."""
        if len(self._parts(text)) > 1:
            return self.count(text), int(np.flatnonzero(self.prefix_counts(text) <= limit)[-1])
        words = WORDS.findall(text)
        total = sum(map(self._count.__getitem__, words))
        if total <= limit:
            return total, len(text)
        # Each word has a token at least, and white space runs across two borders at most.
        words = words[:limit + 4]
        lengths, counts = list(map(len, words)), list(map(self._count.__getitem__, words))
        tokens, starts = [0, *accumulate(counts)], [0, *accumulate(lengths)]
        low = high = bisect_right(tokens, limit) - 1

        def safe(i: int) -> bool:  # white space does not run across this border
            return i in (0, len(lengths)) or not text[starts[i] - 1].isspace()

        while not safe(low):
            low -= 1
        high += 1
        while not safe(high):
            high += 1
        counts = np.zeros(starts[high] - starts[low] + 1, dtype=np.int64)
        self._fill(text[starts[low]:starts[high]], counts)
        return total, starts[low] + int(np.flatnonzero(counts + tokens[low] <= limit)[-1])


@functools.lru_cache(maxsize=4)
def load_counter(path: str) -> PrefixCounter:
    """The counter of a vocabulary file, built once in each Python process."""
    return PrefixCounter(path)


def token_counts(text: Column, tokenizer_path: str, limit: int) -> Column:
    """Struct (n_tokens, cut_at) of each text.

    ``n_tokens`` is the exact count without begin or end tokens, ``cut_at`` the
    number of characters that fit into ``limit`` tokens. A null text counts as
    empty: zero and zero."""
    kind = "struct<n_tokens:bigint,cut_at:bigint>"

    @F.arrow_udf(kind)
    def count(texts: pa.Array) -> pa.Array:
        counter = load_counter(tokenizer_path)
        found = [counter.count_and_cut(t.as_py() or "", limit) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["n_tokens", "cut_at"])

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit, cut_at), one row for each row of ``docs``.

    ``n_bytes`` is the text's length in UTF-8, ``over_limit`` tells whether it
    has more than ``limit`` tokens. Null and empty texts have zero of each.
    Other columns of ``docs`` are not read."""
    return (docs.select(F.col(id_col),
                        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("n_bytes"),
                        token_counts(F.col(text_col), tokenizer_path, limit).alias("_found"))
            .select(id_col, "n_bytes", "_found.n_tokens",
                    (F.col("_found.n_tokens") > limit).alias("over_limit"), "_found.cut_at"))
