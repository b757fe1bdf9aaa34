"""From raw documents to token ids, in four stages.

Documents in no known language go, one document of each group of near copies
stays, documents with benchmark passages go, and the rest is encoded. Each stage
works on what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.llm.decontamination import remove_contaminated
from threadweave.llm.encoding import encode_texts
from threadweave.llm.jobs import tokenizer_file
from threadweave.llm.language_id import identify_language, learn_languages
from threadweave.llm.simhash import keep_one_of_each
from threadweave.session import new_run_dir
from threadweave.sources.tables import read_table

#: A document goes if its language contains a smaller share of its letter sequences.
MIN_LANGUAGE_SCORE = 0.2


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the languages that labelled documents have."""
    languages = learn_languages(docs)
    return docs.where(identify_language(docs, F.col("text"), languages)["score"] >= MIN_LANGUAGE_SCORE)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return keep_one_of_each(docs, words=4, max_bits=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than one word in twenty is in a benchmark passage."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, tokenizer_file("word_bpe_49k.json")).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("known language", known_language),
    ("one of near copies", one_of_near_copies),
    ("without benchmark", without_benchmark),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written to the shared
    checkpoint folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
