"""The manifest against a tree that is built level by level."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from threadweave.llm.manifest import build_manifest, fold, row_digest, witness_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """Root of a list of leaves, and each leaf's siblings from below."""
    beside = [[] for _ in leaves]
    places, nodes = list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for siblings, place in zip(beside, places):
            siblings += nodes[place ^ 1:(place ^ 1) + 1]
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        places = [place // 2 for place in places]
    return nodes[0], beside


def expected(rows):
    """{row: (leaf, subroot, root, digest of siblings)} of (doc_id, text, lang) rows."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r[:2]))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {name: tree([leaf_of(*row[:2]) for row in groups[name]]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    return sorted(((*map(str, row), leaf_of(*row[:2]), trees[name][0], root, sha("".join(beside + above[i]))))
                  for i, name in enumerate(names) for row, beside in zip(groups[name], trees[name][1]))


@pytest.mark.parametrize("block", [2, 8, 4096])
def test_manifest_equals_a_tree_built_by_levels(spark, block):
    rnd = random.Random(block)
    rows = [(i * 3, rnd.choice(["é", "", None, "x" * 50]), rnd.choice(["en", "en", "en", "de"])) for i in range(150)]
    rows += [(5, "alone", ""), (6, "no language", None), (7, "also none", None), (None, "no id", "de"), (8, None, "zz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("root", F.lit("x"))
    found = build_manifest(docs, row_digest(F.col("doc_id"), F.col("text")), F.col("lang"), block=block,
                           claim=F.concat_ws("|", F.col("doc_id"), F.coalesce("text", F.lit("None")), F.coalesce("lang", F.lit("None"))))
    got = found.select("claim", "leaf", "subroot", "root", witness_digest(F.col("witness")).alias("proof"),
                       fold(F.col("leaf"), F.col("witness")).alias("folded"), fold(F.sha2(F.lit("x"), 256), F.col("witness")).alias("other")).collect()
    assert all(r.folded == r.root != r.other for r in got)
    # Rows without an id have one part less in their mark.
    marks = sorted((*(["None"] if r.claim.count("|") == 1 else []), *r.claim.split("|"), r.leaf, r.subroot, r.root, r.proof) for r in got)
    assert marks == expected(rows)


def test_small_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en")], "doc_id long, text string, lang string")
    digest = row_digest(F.col("doc_id"), F.col("text"))
    only = build_manifest(docs, digest, F.col("lang")).collect()
    assert [(r.leaf, r.subroot, r.root, r.witness) for r in only] == [(leaf_of(1, "a"),) * 3 + ([],)]
    assert build_manifest(docs.limit(0), digest, F.col("lang")).count() == 0
    twice = build_manifest(docs.union(docs).union(docs), digest, F.col("lang"), block=2).collect()
    assert {r.root for r in twice} == {tree([leaf_of(1, "a")] * 3)[0]} and len(twice) == 3
