"""Exact BPE encoding and decoding for vocabularies with word ends.

Words are encoded by longest matches that are checked against the table of
compatible pairs (:mod:`threadweave.llm.vocabulary`); an encoded word is kept,
so a text costs one lookup for each of its words. Decoding copies each token's
text out of one buffer by a table of offsets.
"""

from __future__ import annotations

import functools
import hashlib
import re
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadweave.llm.vocabulary import Memo, WordPattern, load_vocabulary

#: How the tokenizer cuts a lower-cased text into words; white space is dropped.
WORDS = WordPattern(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+")

# Words whose token ids a task remembers, in about 170 MB.
WORDS_KEPT = 1_000_000


class WordCodec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        self.vocabulary = load_vocabulary(path)
        self._special = re.compile("(" + "|".join(map(re.escape, self.vocabulary.special)) + ")")
        self._word = Memo(lambda word: np.array(self.vocabulary.encode_word(word), dtype="<u4").tobytes(),
                          WORDS_KEPT)
        names = [self.vocabulary.names.get(i, "").encode() + b" "
                 for i in range(max(self.vocabulary.names) + 1)]
        self._names = np.frombuffer(b"".join(names), dtype=np.uint8)
        self._offsets = np.cumsum([0, *map(len, names)])

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers.

        Special strings in the text become their special tokens."""
        if not any(s in text for s in self.vocabulary.special):
            return self._encode_plain(text)
        return b"".join(np.array([self.vocabulary.special[part]], dtype="<u4").tobytes() if i % 2
                        else self._encode_plain(part)
                        for i, part in enumerate(self._special.split(text)))

    def _encode_plain(self, text: str) -> bytes:
        # Letters are lowered one by one: a sigma at a word's end has no form of its own.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self._word.__getitem__, WORDS.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        """The tokens' texts in UTF-8 with a space between them."""
        tokens = np.frombuffer(ids, dtype="<u4").astype(np.int64)
        if not len(tokens):
            return b""
        starts = self._offsets[tokens]
        lengths = self._offsets[tokens + 1] - starts
        ends = np.cumsum(lengths)
        source = np.repeat(starts - (ends - lengths), lengths)
        source += np.arange(len(source))
        return self._names[source[:-1]].tobytes()


@functools.lru_cache(maxsize=4)
def load_codec(path: str) -> WordCodec:
    """The codec of a vocabulary file, built once in each Python process."""
    return WordCodec(path)


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text",
                 ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the array of each text's token ids in ``ids_col``.

    A null text is encoded as empty. A column that is named like ``ids_col`` is
    replaced."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = load_codec(tokenizer_path)
        ids = [codec.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def decode_texts(docs: DataFrame, tokenizer_path: str, ids_col: str = "token_ids",
                 text_col: str = "text") -> DataFrame:
    """``docs`` with the text of each array of token ids in ``text_col``; a null
    array has an empty text."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = load_codec(tokenizer_path)
        return pa.array([codec.decode(np.array(row.as_py() or [], dtype="<u4").tobytes()).decode()
                         for row in rows], pa.string())

    return docs.withColumn(text_col, decode(F.col(ids_col)))


def encoding_digest(text: Column, tokenizer_path: str) -> Column:
    """Struct (n_tokens, ids_sha256, decoded_sha256) of each text.

    Encodes and decodes in one pass and keeps only the digests, to compare two
    encodings of a corpus without storing either. A null text is empty."""
    fields = ["n_tokens", "ids_sha256", "decoded_sha256"]

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digest(texts: pa.Array) -> pa.Array:
        codec = load_codec(tokenizer_path)
        rows = []
        for text in texts:
            ids = codec.encode(text.as_py() or "")
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                         hashlib.sha256(codec.decode(ids)).hexdigest()))
        kinds = [pa.int64(), pa.string(), pa.string()]
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], fields)

    return digest(text)
