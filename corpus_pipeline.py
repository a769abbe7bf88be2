"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daymark.llm import language, near_duplicates, packing, suffix_dedup
from daymark.llm.frames import store
from daymark.llm.queries import (
    CONTEXT_TOKENS,
    END_OF_DOCUMENT,
    read_table,
    load_word_vocabulary,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    return language.filter_by_language_score(docs, language.learn_profiles(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, linked by 80 percent overlap of five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, keeping the first occurrence."""
    return suffix_dedup.remove_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences that each match the source mixture, and return their segments with token ids."""
    return packing.pack_documents(
        docs, load_word_vocabulary(), END_OF_DOCUMENT, CONTEXT_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
