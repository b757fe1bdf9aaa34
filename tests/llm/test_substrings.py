"""Repeated passages against a comparison of all windows."""

import random
import re

import numpy as np
import pytest

from threadweave.llm.substrings import remove_repeats, smallest_within, split_words


def expected(rows, window):
    """(doc_id, n_words, n_removed, kept) of (doc_id, text) rows."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in split:
        for start in range(len(words) - window + 1):
            key = tuple(words[start:start + window])
            first[key] = min(first.get(key, (True, 0)), (i is None, i or 0))
    result = []
    for i, words in split:
        gone = {k for start in range(len(words) - window + 1) if first[tuple(words[start:start + window])] < (i is None, i or 0)
                for k in range(start, start + window)}
        result.append((str(i), len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(result)


def documents(seed, window):
    """Texts with copies, near copies, passages at every offset and words in loops."""
    rnd = random.Random(seed)
    word = lambda: rnd.choice(["a", "b", "É", "c,", "A"]) + str(rnd.randint(0, 60))
    passages = [[word() for _ in range(rnd.randint(max(1, window - 2), 3 * window))] for _ in range(6)]
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rnd.randint(0, 4)):
            part = rnd.choice(passages)
            a = rnd.randint(0, len(part) - 1)
            words += rnd.choice([part, part[a:], part[:a], [word() for _ in range(rnd.randint(0, window))]])
        if words and rnd.random() < 0.3:
            words[rnd.randrange(len(words))] = "edited"
        texts.append(rnd.choice([" ", "\n", "  ", "\x0b"]).join(words))
    loop = " ".join(["over", "and"] * window)
    return [*texts, *texts[:20], *[loop] * 3, loop + " end", None, "", " ", "x\x1cy\xa0z " * window, "x\x1cy\xa0z " * window]


@pytest.mark.parametrize("seed, window", [(1, 50), (2, 20), (3, 8), (4, 1)])
def test_all_repeated_windows_are_removed(spark, seed, window):
    texts = documents(seed, window)
    ids = random.Random(seed).sample(range(1000), len(texts))
    rows = [*zip(ids, texts), (None, texts[0]), (None, texts[1]), (None, texts[1]), (ids[2], texts[2]), (ids[3], texts[4]), (ids[4], texts[3])]
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], "doc_id long, text string, kept string, seed string")
    found = remove_repeats(docs, window).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in found) == expected(rows, window)
    assert all(sum(p.length for p in r.repeats) == r.n_removed for r in found)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id string, text string")).count() == 0


def test_long_texts_are_split_in_pieces():
    text = " ".join(f"w{i}" for i in range(400_000)) + " " + "x" * 3_000_000
    pieces = list(split_words(text))
    assert len(pieces) > 2 and [w.decode() for piece in pieces for w in piece] == text.split()


def test_smallest_of_neighbours():
    values = np.random.default_rng(1).integers(0, 50, 500).astype(np.uint64)
    for width in (1, 2, 3, 7, 35):
        assert smallest_within(values, width).tolist() == [i + int(values[i:i + width].argmin()) for i in range(501 - width)]
