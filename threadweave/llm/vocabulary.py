"""Byte-pair vocabularies: exact counts at every prefix, and exact encoding.

Both algorithms rest on one fact about byte-pair merges: a sequence of tokens is
the encoding of its text exactly when every two neighbours are *compatible*,
that is when merging the two tokens' text gives the same two tokens again. So a
word needs no merge loop of its own, only a table of compatible pairs:

* :meth:`Vocabulary.prefix_counts` fills a table from left to right. The
  encoding of a prefix is the encoding of a shorter prefix plus one token, and
  one token alone is compatible with what stands before it.
* :meth:`Vocabulary.encode_word` takes the longest token at each place and steps
  back when the next one is not compatible.

The pair table fills as pairs are met.
"""

from __future__ import annotations

import functools
import json
import re
from itertools import chain

import ahocorasick
import regex

# Ends a word in vocabularies that tell word ends from word middles.
WORD_END = "\0"

# The rank of a merge that does not happen.
NEVER = 1 << 60

# What the matcher gives where no token begins: at a word's end mark alone.
NO_MATCH = (0, (0, None))

# Entries of a memo, to bound a worker's memory.
MEMO_ENTRIES = 400_000
# Longer keys are computed each time.
_LONGEST_KEY = 64

# The characters below 256 of each class that word patterns name.
LATIN_CLASSES = {
    r"\p{L}": "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff",
    r"\p{N}": "0-9\xb2\xb3\xb9\xbc-\xbe",
    r"\p{White_Space}": "\t-\r \x85\xa0",
}


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in vocabulary files:
    a printable Latin-1 character is itself, the others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    kept = set(printable)
    return [chr(b if b in kept else next(rest)) for b in range(256)]


class WordPattern:
    """Cuts texts into words. Texts without characters above 255, the most common kind,
    are cut with a pattern that lists its characters, which is three times as fast."""

    def __init__(self, pattern: str):
        self._any = regex.compile(pattern)
        for name, characters in LATIN_CLASSES.items():
            pattern = pattern.replace(name, characters)
        self._latin = re.compile(pattern)

    def _fitting(self, text: str) -> re.Pattern | regex.Pattern:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self._any
        return self._latin

    def findall(self, text: str) -> list[str]:
        return self._fitting(text).findall(text)

    def finditer(self, text: str):
        return self._fitting(text).finditer(text)


class Memo(dict):
    """A dict that computes missing values. When half of ``entries`` are in use, they
    become the older half, from which only those that are asked for again come back."""

    def __init__(self, compute, entries: int = MEMO_ENTRIES):
        super().__init__()
        self.compute = compute
        self.half = entries // 2
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older[key] if key in self.older else self.compute(key)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        if len(key) <= _LONGEST_KEY:
            self[key] = value
        return value


class Vocabulary:
    """Tokens, merge ranks and special tokens of a ``tokenizers`` BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: name for name, i in chain(model["vocab"].items(), self.special.items())}
        suffix = model.get("end_of_word_suffix")
        self.end = WORD_END if suffix else ""
        alphabet = byte_alphabet()
        self._to_alphabet = {b: c for b, c in enumerate(alphabet)}

        def plain(token: str) -> str:
            return token[:-len(suffix)] + WORD_END if suffix and token.endswith(suffix) else token

        self.ids = {plain(token): i for token, i in model["vocab"].items()}
        self.ranks = {(plain(a), plain(b)): rank for rank, (a, b) in enumerate(model["merges"])}
        self._matcher = ahocorasick.Automaton()
        for token in self.ids:
            self._matcher.add_word(token, (len(token), token))
        self._matcher.make_automaton()
        self._whole = Memo(lambda token: self._merged(token) == [token])
        self._made_of = {a + b: (a, b) for a, b in reversed(self.ranks)}
        self._edges = [Memo(functools.partial(self._edge, side=side)) for side in (0, 1)]
        self._shorter = Memo(self._shorter_token)
        self._pairs: dict[tuple[str | None, str], bool] = {}

    def symbols(self, word: str) -> str:
        """The word's UTF-8 bytes in the vocabulary's alphabet, with its end mark."""
        return word.encode("utf-8", "replace").decode("latin-1").translate(self._to_alphabet) + self.end

    def _merged(self, text: str) -> list[str]:
        """Merge the lowest-ranked neighbours until none is left."""
        parts = list(text)
        if len(parts) > 1 and parts[-1] == WORD_END:
            parts[-2:] = [parts[-2] + WORD_END]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, NEVER), i)
                           for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The parts that stand at a token's left (0) or right (1) edge while it
        is being merged, each with the rank of the merge that takes it in."""
        if token not in self._made_of:
            return [(token, NEVER)]
        parts = self._made_of[token]
        inner = self._edges[side][parts[side]]
        return [*inner[:-1], (inner[-1][0], self.ranks[parts]), (token, NEVER)]

    def _compatible(self, before: str, after: str) -> bool:
        """Whether no merge ever joins the two tokens across their border.

        Follows the parts at the border in the order of their merges. Of two
        equal merges the left one comes first."""
        left, right = self._edges[1][before], self._edges[0][after]
        i = j = 0
        while True:
            (a, taken_left), (b, taken_right) = left[i], right[j]
            across = self.ranks.get((a, b), NEVER)
            if across < taken_left and across <= taken_right and across < NEVER:
                return False
            if taken_left == taken_right == NEVER:
                return True
            if taken_left <= taken_right:
                i += 1
            else:
                j += 1

    def _shorter_token(self, token: str) -> str | None:
        """The longest other token that ``token`` begins with."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), None)

    def fits(self, before: str | None, token: str) -> bool:
        """Whether ``token`` may follow ``before``, or begin a word if that is None."""
        known = self._pairs.get((before, token))
        if known is None:
            known = self._whole[token] and (before is None or self._compatible(before, token))
            if len(self._pairs) >= MEMO_ENTRIES:
                self._pairs.clear()
            self._pairs[before, token] = known
        return known

    def prefix_counts(self, word: str) -> list[int]:
        """Tokens in every prefix of ``symbols(word)``, the empty one first."""
        text = self.symbols(word)
        last: list[str | None] = [None] * (len(text) + 1)
        counts = [0] * (len(text) + 1)
        known, fits = self._pairs.get, self.fits
        for at, (length, token) in self._matcher.iter(text):
            end = at + 1
            if not counts[end]:
                start = end - length
                before = last[start]
                if before is None and start:
                    continue
                fit = known((before, token))
                if fit or fit is None and fits(before, token):
                    last[end], counts[end] = token, counts[start] + 1
        return counts

    def encode_word(self, word: str) -> list[int]:
        """The word's token ids."""
        text = self.symbols(word)
        longest, fits, size = self._matcher.iter_long, self.fits, len(text)
        path: list[str] = []
        closed: set[int] = set()  # places from which the rest cannot be encoded
        place, before = 0, None
        token = next(longest(text), NO_MATCH)[1][1]
        while True:
            if token is None:
                closed.add(place)
                if not path:
                    raise ValueError(f"the vocabulary has no tokens for {word[:50]!r}")
                token = path.pop()
                place -= len(token)
                before = path[-1] if path else None
                token = self._shorter[token]
            elif place + len(token) not in closed and fits(before, token):
                path.append(token)
                place += len(token)
                if place == size:
                    return [self.ids[t] for t in path]
                before = token
                token = next(longest(text, place), NO_MATCH)[1][1]
            else:
                token = self._shorter[token]


@functools.lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once in each Python process."""
    return Vocabulary(path)
