"""The operators of this package, run over stored tables.

Each job takes a Spark session and the folder with the tables. Vocabulary files
are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadweave.llm.chat import format_conversations
from threadweave.llm.decontamination import find_contamination
from threadweave.llm.embeddings import near_vectors
from threadweave.llm.encoding import encoding_digest
from threadweave.llm.language_id import identify_language, learn_languages
from threadweave.llm.licenses import scan_licences
from threadweave.llm.sharding import assign_shards
from threadweave.llm.simhash import near_duplicates
from threadweave.llm.substrings import remove_repeats
from threadweave.llm.token_counts import count_tokens
from threadweave.llm.url_filter import judge_urls, url_host
from threadweave.sources.tables import read_table

ALLOWED_SITES = ["org/", "com/fr/"]
BLOCKED_SITES = ["example.org/es/", "example.org/en/1", "com/de/"]
# Words in a host's name that put the host on the list of blocked hosts.
BLOCKED_WORDS = ["spam", "pills", "casino", "porn", "warez"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by site rules, else by a list of blocked hosts."""
    pages = read_table(spark, root, "pages")
    host = url_host(F.col("url"))
    blocked = pages.select(host.alias("host")).where(F.col("host").rlike("|".join(BLOCKED_WORDS))).distinct()
    return judge_urls(pages, ALLOWED_SITES, BLOCKED_SITES, blocked)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and where 1,024 tokens end."""
    return count_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors of one label that are nearly the same."""
    return near_vectors(read_table(spark, root, "embeddings"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter is held out from learning."""
    docs = read_table(spark, root, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    languages = learn_languages(docs.where(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", identify_language(docs, F.col("text"), languages).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in few bits."""
    return near_duplicates(read_table(spark, root, "documents"))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Training text of every conversation that is not a snapshot of a longer one."""
    return format_conversations(read_table(spark, root, "conversations"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """What every document shares with the benchmark."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        "longest", "longest_at")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licences(read_table(spark, root, "documents"))


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, root, "documents")
    return (docs.select("doc_id", encoding_digest(F.col("text"), tokenizer_file("word_bpe_49k.json")).alias("found"))
            .select("doc_id", "found.*"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with each document's place."""
    placed = assign_shards(read_table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 words or more that an
    earlier document has."""
    left = remove_repeats(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"),
                       F.size("repeats").alias("n_repeats"))
