"""Spelling variants: words one letter apart, and the common form of each rare one.

The words are put into two tries, one for their beginnings and one for their reversed
ends, and the nodes are numbered. A word with its letter at ``i`` skipped is then a pair
of numbers: the node of what stands before ``i`` and the node of what follows it. Words
that share such a pair differ in just that letter. A word whose own parts before and
after ``i`` make up the pair lacks the letter. So equal pairs give all neighbours at a
distance of one and nothing else, and no text is shuffled or compared.

A pair is shared by no more words than the alphabet has letters, and by one without the
letter. Each word learns its best neighbour from each pair; no list of all neighbours
is made.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadweave.session import materialize

#: Letters of words: ASCII (lower-cased before) and the upper half of Latin-1.
LETTERS = "a-zÀ-ÿ"

# A task sends its counts on when it holds so many different words.
WORDS_HELD = 200_000
# Numbers of one partition start at a multiple of this.
_PARTITION = 1 << 40
_ROOT = -1


def count_words(docs: DataFrame, text_col: str = "text", letters: str = LETTERS, min_length: int = 5) -> DataFrame:
    """(word, n): how often each run of at least ``min_length`` letters occurs in the
    texts. Only A to Z are lower-cased. Null texts have no words."""
    run = re.compile(f"[{letters}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def held() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                               pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch[0]:
                counts.update(run.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > WORDS_HELD:
                    yield held()
                    counts.clear()
        yield held()

    return docs.select(text_col).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Walk:
    """Numbers sorted words, and the trie nodes on the way to each.

    A node is numbered by the first word that has it: the word's number plus the node's
    depth. ``nodes`` are those that the first word shares with words before it."""

    def __init__(self, start: int, nodes: list[int]):
        self.start, self.nodes = start, nodes
        self.last: str | None = None

    def number(self, words: list[str]) -> Iterator[tuple[int, list[int]]]:
        for word in words:
            shared = len(self.nodes) if self.last is None else len(commonprefix((self.last, word)))
            self.nodes = self.nodes[:shared] + list(range(self.start + shared, self.start + len(word)))
            yield self.start, self.nodes
            self.last, self.start = word, self.start + len(word)


def trie_nodes(words: DataFrame, spelling: str) -> DataFrame:
    """``words`` with a ``number`` for each, in the order of ``spelling``, and the array
    ``nodes`` of the trie nodes for its beginnings of one letter, two letters and so on.

    ``spelling`` names a column of different, non-empty texts. Words are sorted and cut
    into ranges. What the first word of a range shares with earlier ranges follows from
    the last word of each range, and only these go through the driver."""
    ranges = materialize(words.repartitionByRange(spelling).sortWithinPartitions(spelling)
                         .withColumn("part", F.spark_partition_id()))

    def borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = None
        for batch in batches:
            if batch.num_rows:
                texts = batch[spelling].to_pylist()
                if walk is None:
                    part, first = batch["part"][0].as_py(), texts[0]
                    walk = Walk(part * _PARTITION, [])
                for _ in walk.number(texts):
                    pass
        if walk:
            yield pa.RecordBatch.from_pylist([{"part": part, "first": first, "last": walk.last, "nodes": walk.nodes}])

    found = ranges.select("part", spelling).mapInArrow(
        borders, "part bigint, first string, last string, nodes array<bigint>").collect()
    known: dict[int, list[int]] = {}
    last, nodes = "", []
    for row in sorted(found):
        known[row["part"]] = nodes[:len(commonprefix((last, row["first"])))]
        through = min(len(known[row["part"]]), len(commonprefix((row["first"], row["last"]))))
        last, nodes = row["last"], nodes[:through] + row["nodes"][through:]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = None
        for batch in batches:
            if batch.num_rows:
                part = batch["part"][0].as_py()
                walk = walk or Walk(part * _PARTITION, known[part])
                numbers, nodes = zip(*walk.number(batch[spelling].to_pylist()))
                yield (batch.drop_columns(["part"]).append_column("number", pa.array(numbers, pa.int64()))
                       .append_column("nodes", pa.array(nodes, pa.list_(pa.int64()))))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    return ranges.mapInArrow(number, f"{schema}, number bigint, nodes array<bigint>")


def _best_of_pair(table: pa.Table) -> pa.RecordBatch:
    """For each word in each pair that it shares: how many neighbours it has there, and
    the first of them. Rows are sorted by pair, then from the commonest word on."""
    before, after, kind = (table[name].to_numpy() for name in ("before", "after", "kind"))
    row, none = np.arange(len(kind)), len(kind)
    starts = np.flatnonzero(np.concatenate(([True], (np.diff(before) != 0) | (np.diff(after) != 0))))
    pair = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(kind))))

    def first(of: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(np.where(of, row, none), starts)[pair]

    def count(of: np.ndarray) -> np.ndarray:
        return np.add.reduceat(of.astype(np.int64), starts)[pair]

    skips, whole, opens = kind > 0, kind == 0, kind == 2
    other = first(skips)
    other = np.where(other == row, first(skips & (other != row)), other)
    best = np.where(whole, first(opens), np.where(opens, np.minimum(other, first(whole)), other))
    near = np.where(whole, count(opens), count(skips) - 1 + opens * count(whole))
    found = np.flatnonzero(near)
    best = pa.array(best[found])
    return pa.RecordBatch.from_arrays(
        [table["number"].combine_chunks().take(pa.array(found)), pa.array(near[found]),
         table["n"].combine_chunks().take(best), table["number"].combine_chunks().take(best)],
        ["number", "n_near", "form_n", "form"])


def _compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*rest, batch])
        before, after = table["before"].to_numpy(), table["after"].to_numpy()
        last = int(np.argmax((before == before[-1]) & (after == after[-1])))
        if last:
            yield _best_of_pair(table.slice(0, last))
        rest = table.slice(last).combine_chunks().to_batches()
    if rest:
        yield _best_of_pair(pa.Table.from_batches(rest))


def nearest_words(words: DataFrame) -> DataFrame:
    """(number, word, n, n_near, form_n, form) for each of ``words`` (word, n).

    ``n_near`` counts the words that differ by one inserted, deleted or replaced letter.
    ``form`` is the number of the one with the greatest ``n``, of equals the first in
    code-point order; it is null for words without neighbours."""
    begins = materialize(trie_nodes(words, "word"))
    ends = trie_nodes(words.select(F.reverse("word").alias("ending")), "ending").select(
        F.reverse("ending").alias("word"), F.col("nodes").alias("ends"))
    root = F.array(F.lit(_ROOT).cast("bigint"))
    size = F.size("before") - 1
    letters = F.split("word", "")
    # The same word remains whichever letter of a double one is skipped: only the first counts.
    opens = F.transform(F.slice("before", 1, size), lambda _, i: F.when(
        (i > 0) & (F.get(letters, i) == F.get(letters, i - 1)), 1).otherwise(2))
    whole = F.arrays_zip("before", "after", F.transform("before", lambda _: F.lit(0)).alias("kind"))
    skips = F.arrays_zip(F.slice("before", 1, size).alias("before"), F.slice("after", 2, size).alias("after"), opens.alias("kind"))
    pairs = (begins.join(ends, "word")
             .select("number", "n", "word", F.concat(root, "nodes").alias("before"), F.reverse(F.concat(root, "ends")).alias("after"))
             .select("number", "n", F.explode(F.concat(whole, skips)).alias("pair"))
             .select("number", "n", "pair.before", "pair.after", F.col("pair.kind").cast("tinyint").alias("kind")))
    best = F.max(F.struct("form_n", (-F.col("form")).alias("back")))
    near = (pairs.repartition("before", "after").sortWithinPartitions("before", "after", F.desc("n"), "number")
            .mapInArrow(_compare_pairs, "number bigint, n_near bigint, form_n bigint, form bigint")
            .groupBy("number").agg(F.sum("n_near").alias("n_near"), best.alias("best")))
    return (begins.select("number", "word", "n").join(near, "number", "left")
            .select("number", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                    F.col("best.form_n").alias("form_n"), (-F.col("best.back")).alias("form")))


def _last_forms(words: DataFrame) -> DataFrame:
    """(number, root) for each word that has a form: where following the forms ends.
    Every round doubles the steps, and each step at least doubles ``n``."""
    links = materialize(words.where("form IS NOT NULL").select("number", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("number").alias("root"), F.col("root").alias("next"))
        links = materialize(links.join(further, "root", "left")
                            .select("number", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def group_spellings(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3,
                    times: int = 2, letters: str = LETTERS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of at least ``min_length``
    letters that occurs at least ``min_count`` times in the texts.

    ``form`` is the commonest word that is one letter away, if it is at least ``times``
    as common as the word, else null. ``root`` is where following the forms ends: the
    word itself if it has none. ``n``, ``n_near`` and ``form_n`` are the word's count,
    the number of its neighbours and the form's count. Repeated rows count again. Null
    and empty texts have no words; without words there are no rows."""
    if min_length < 1 or times < 2:
        raise ValueError("words need at least one letter, and a form must be at least twice as common")
    words = materialize(count_words(docs, text_col, letters, min_length).where(F.col("n") >= min_count))
    found = nearest_words(words)
    has_form = F.col("form_n") >= times * F.col("n")
    found = materialize(found.withColumns({"form": F.when(has_form, F.col("form")), "form_n": F.when(has_form, F.col("form_n"))}))
    spelled = found.select("number", "word")
    forms = (found.where("form IS NOT NULL").select("number", F.col("form").alias("to"))
             .join(_last_forms(found), "number")
             .join(spelled.select(F.col("number").alias("to"), F.col("word").alias("form_word")), "to")
             .join(spelled.select(F.col("number").alias("root"), F.col("word").alias("root_word")), "root"))
    return (found.join(forms.select("number", "form_word", "root_word"), "number", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"),
                    "n", "n_near", "form_n"))
