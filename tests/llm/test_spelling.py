"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from threadweave.llm.spelling import group_spellings


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, min_length, min_count):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    forms, rows = {}, {}
    for word, n in words.items():
        near = [w for w in words if one_apart(w, word)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if near and words[best] >= 2 * n else None
        rows[word] = (n, len(near), words[best] if forms[word] else None)

    def root(word):
        return root(forms[word]) if forms[word] else word

    return sorted((w, forms[w] or "", root(w), *map(str, rows[w])) for w in words)


@pytest.mark.parametrize("seed, alphabet, min_length", [(1, "ab", 1), (2, "abÉé", 3), (3, "abcdef", 5)])
def test_forms_equal_a_comparison_of_all_pairs(spark, seed, alphabet, min_length):
    rnd = random.Random(seed)
    words = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 7))) for _ in range(400)]
    texts = [rnd.choice([" ", ", ", "1", "\n"]).join(rnd.choices(words, [1 / (i + 1) for i in range(400)], k=60)) for _ in range(120)]
    texts += [None, "", "123", texts[0], texts[0].upper(), *["x" * 3000 + "y", "x" * 3000] * 3, "x" * 3000]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n long")
    found = group_spellings(docs, min_length=min_length).collect()
    assert sorted((r.word, r.form or "", r.root, str(r.n), str(r.n_near), str(r.form_n)) for r in found) == expected(texts, min_length, 3)


def test_forms_are_followed_to_the_last(spark):
    counts = {"abcdefgh": 3, "abcdefg": 6, "abcdef": 12, "abcde": 24, "abcdx": 24, "other": 5}
    docs = spark.createDataFrame([(" ".join([w] * n),) for w, n in counts.items()], "text string")
    found = {r.word: (r.form, r.root, r.n_near) for r in group_spellings(docs).collect()}
    assert found == {"abcdefgh": ("abcdefg", "abcde", 1), "abcdefg": ("abcdef", "abcde", 2), "abcdef": ("abcde", "abcde", 2),
                     "abcde": (None, "abcde", 2), "abcdx": (None, "abcdx", 1), "other": (None, "other", 0)}
    assert group_spellings(docs.limit(0)).count() == 0
