"""Counts and encodings against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from threadweave.llm.encoding import WordCodec, decode_texts, encode_texts
from threadweave.llm.token_counts import PrefixCounter, count_tokens

PIECES = ["a", "b", "'", "'re", "'s", "'ll", " ", "  ", "\n", "\t", "é", "é", "1", "²", "Σ", "İ", "<|endoftext|>",
          "<|", "x" * 30, "-", "…", "中文", " ", "\xa0", "\x1c", "</w>", "The", "ing", "THE", "\x85", "🎉", "\0"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(n, seed):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 9))) for _ in range(n)]


def test_counts_of_all_prefixes_equal_the_library():
    counter, library = PrefixCounter(path("byte_bpe_50k.json")), Tokenizer.from_file(path("byte_bpe_50k.json"))
    for text in odd_texts(3000, 1):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)
        if "<|endoftext|>" in text:
            continue
        counts = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert counter.prefix_counts(text).tolist() == counts
        for limit in (0, 2, 5):
            cut = max(k for k, n in enumerate(counts) if n <= limit)
            assert counter.count_and_cut(text, limit) == (counts[-1], cut), text


def test_encoding_and_decoding_equal_the_library():
    codec, library = WordCodec(path("word_bpe_49k.json")), Tokenizer.from_file(path("word_bpe_49k.json"))
    for text in [*odd_texts(5000, 2), "ab" * 20_000]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == np.array(ids, dtype="<u4").tobytes(), text[:100]
        assert codec.decode(codec.encode(text)).decode() == library.decode(ids, skip_special_tokens=False)


def test_counts_of_a_table(spark):
    rows = [(1, "a b", "x"), (2, None, "x"), (3, "", None), (None, "word " * 3000, "x"), (1, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = sorted(map(tuple, count_tokens(docs, path("byte_bpe_50k.json")).collect()), key=str)
    assert found == sorted([(1, 3, 2, False, 3), (1, 3, 2, False, 3), (2, 0, 0, False, 0), (3, 0, 0, False, 0),
                            (None, 15000, 3001, True, 5119)], key=str)
    assert count_tokens(docs.limit(0), path("byte_bpe_50k.json")).count() == 0


def test_round_trip_of_a_table(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None), (3, "")], "doc_id long, text string")
    coded = encode_texts(docs, path("word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in decode_texts(coded, path("word_bpe_49k.json")).collect()}
    assert texts == {1: "one</w> two</w>", 2: "", 3: ""}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_token_begins_with_itself(name):
    counter = PrefixCounter(path(name)).vocabulary
    assert all(counter.fits(None, token) for token in list(counter.ids)[::97])
