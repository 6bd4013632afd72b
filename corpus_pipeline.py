"""Prepares a document corpus for language-model training.

Each stage takes the documents that the one before it kept.  Its result is
written to the shared folder and read again, so a lost executor costs at most one
stage, and no plan grows with the number of stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.common import free_name, read_table, staged, with_row_key
from marketpulse.llm.piece_tokenizer import encode_and_check, vocabulary_path
from marketpulse.llm.secret_forest import find_secrets, redact
from marketpulse.llm.simhash_groups import keep_one_of_each
from marketpulse.llm.spaced_seeds import benchmark_overlaps
from marketpulse.llm.word_language import UNKNOWN, label_languages

LEAST_LANGUAGE_SHARE = 1 / 3  # of a document's words


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without words and those in which no language has a third of the words."""
    found = free_name(docs, "language")
    labelled = label_languages(docs, "doc_id", "text", "lang", out=found)
    return labelled.where((F.col(found)["lang"] != UNKNOWN) & (F.col(found)["score"] >= LEAST_LANGUAGE_SHARE)
                          ).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints link at four bits or fewer."""
    return keep_one_of_each(docs, "doc_id", "text", shingle_words=4, max_bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that repeat a passage of a benchmark item."""
    rows, row = with_row_key(docs, "doc_id", "text")
    tainted = benchmark_overlaps(rows, row, "text", read_table(spark, root, "benchmark"), "item_id", "text")
    return rows.join(tainted.select(row).distinct(), row, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces credentials by a mark; every document stays."""
    rows, row = with_row_key(docs, "doc_id", "text")
    clean = redact(rows, row, "text", find_secrets(rows, row, "text", "source", read_table(spark, root, "dictionary")))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), F.col("n_chars"))).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    # The workers still hold what earlier stages left in memory, so they remember fewer words.
    return encode_and_check(docs, "doc_id", "text", vocabulary_path(), kept_words=300_000)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the table ``documents`` below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
