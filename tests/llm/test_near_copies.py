"""Near duplicates against comparisons of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from threadweave.operators.components import connected_components
from threadweave.llm.embeddings import near_vectors
from threadweave.llm.simhash import fingerprint, keep_one_of_each, link_fingerprints, near_duplicates


def smallest_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rnd = random.Random(3)
    chain = list(range(100, 160))
    rnd.shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((5, n) for n in range(6, 40)), (70, 70), (5, 6), (6, 5), (None, 3), (3, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = [*range(100, 160), *range(5, 40)]
    assert found == {n: 100 if n >= 100 else 5 for n in nodes}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_follows_its_definition():
    rnd = random.Random(5)
    for _ in range(300):
        text = "".join(rnd.choice(["A", "é", " ", "\x0b", "\x1c", "b", "\n"]) for _ in range(rnd.randint(0, 40)))
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert fingerprint(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("max_bits, block_rows", [(4, 16_384), (4, 40), (1, 16_384), (6, 100)])
def test_no_link_between_fingerprints_is_lost(spark, max_bits, block_rows):
    rnd = random.Random(max_bits)
    prints = {rnd.getrandbits(64) for _ in range(200)}
    for start in list(prints)[:60]:
        for _ in range(rnd.randint(1, 10)):
            for _ in range(rnd.randint(1, max_bits + 2)):
                start ^= 1 << rnd.randrange(64)
            prints.add(start)
    center = rnd.getrandbits(64)
    prints |= {center ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) for _ in range(200)}
    bits = np.array(sorted(prints), dtype=np.uint64)
    signed = bits.view(np.int64).tolist()
    links = [(signed[i], signed[j]) for i in range(len(bits))
             for j in np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= max_bits)]
    edges = link_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), max_bits, block_rows)
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert {p: found.get(p, p) for p in signed} == smallest_reachable(signed, links)


def test_groups_of_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(7, long, 1), (3, long.upper(), 1), (9, long + " end", 2), (4, None, 1), (5, "", 1), (6, "other words here now", 1),
            (3, long, 1), (None, None, 3), (None, "alone without any id at all", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    found = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {(7, 3), (3, 3), (9, 3), (4, 4), (5, 4), (6, 6), (None, 4), (None, None)}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "4", "6", "None"]
    assert near_duplicates(docs.limit(0)).count() == keep_one_of_each(docs.limit(0)).count() == 0


def test_each_group_keeps_one_row_when_ids_are_missing_or_repeat(spark):
    texts = ["first text of its own kind", "nothing like the other one at all", "yet another line about some birds"]
    rows = [(None, texts[0], "a"), (None, texts[1], "a"), (None, texts[1], "a"), (2, texts[2], "a"), (2, "a fourth and last set of words", "a"),
            (1, "a fourth and last set of words", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [
        ("1", "a fourth and last set of words"), ("2", texts[2]), ("None", texts[0]), ("None", texts[1])]


@pytest.mark.parametrize("block_rows", [4096, 30])
def test_vectors_have_all_links(spark, block_rows):
    rng = np.random.default_rng(block_rows)
    base = rng.standard_normal((60, 16))
    near = np.repeat(base[:12], 10, axis=0) + rng.standard_normal((120, 16)) * 0.08
    vectors = [*base, *near, *([base[0]] * 50), base[1] * 3]
    rows = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None),
             (904, [None, 1.0], 0), (905, [1.0], 0), (906, [], 0), (907, [float("inf"), 1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    links = []
    for i, v, label in rows[:-8]:
        for j, w, other in rows[:i]:
            if label == other and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links.append((i, j))
    group = smallest_reachable([r[0] for r in rows], links)
    count = {r[0]: sum(r[0] in link for link in links) for r in rows}
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table, block_rows=block_rows).collect()}
    assert found == {i: (count[i], group[i], group[i] == i) for i in group}
    assert near_vectors(table.limit(0)).count() == 0


def test_vectors_without_an_id_and_with_a_shared_one(spark):
    big = (1 << 60) + 1  # not a number that floating point can hold
    rows = [(None, [1.0, 0.0], 1, "x"), (big, [1.0, 0.01], 1, "x"), (7, [0.0, 1.0], 1, "x"), (7, [1.0, 0.02], 1, "x"),
            (None, [-1.0, 0.0], 1, "x"), (None, [-1.0, 0.0], 1, "x"), (None, None, 1, "x"), (3, [0.0, 1.0], 2, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, component_id string")
    found = sorted(((str(r.vec_id), r.n_links, str(r.component_id), r.kept) for r in near_vectors(table).collect()))
    assert found == sorted([("None", 2, "7", False), (str(big), 2, "7", False), ("7", 0, "7", True), ("7", 2, "7", True),
                            ("None", 1, "None", False), ("None", 1, "None", False), ("None", 0, "None", False), ("3", 0, "3", True)])


def test_very_large_groups(spark):
    """Copies and near copies that hold most of all rows."""
    words = " ".join(f"word{i}" for i in range(300))
    rows = [(i, words if i % 2 else f"{words} end{i}") for i in range(10, 4000)] + [(i, f"other text number {i} here") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(16)
    found = near_duplicates(docs).collect()
    assert len(found) == 4000 and sum(r.component_id == 10 for r in found) == 3990
    vectors = spark.createDataFrame([(i, [1.0, (i % 1500) / 1e6], 1) for i in range(3000)], "vec_id long, embedding array<double>, label int")
    assert {(r.n_links, r.component_id) for r in near_vectors(vectors).collect()} == {(2999, 0)}
