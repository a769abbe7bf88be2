"""Count tokens per document without materializing each document's token ids.

A document's token count is the sum of frequency times piece count over its distinct pre-tokens. Piece counts are
computed once per distinct pre-token in the corpus, then joined to the per-document frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    length,
    lit,
    octet_length,
    sequence,
    xxhash64,
)

from daymark.llm.batches import split_batches_by_size
from daymark.llm.frames import doc_id, map_batches, salted_lookup, store, sanitized_text
from daymark.llm.tokens import TEXT_BYTES_PER_BATCH
from daymark.llm.vocabulary import Vocabulary

# The text hash distinguishes rows that share an id.
_DOCUMENT_KEY = ["doc_id", "text_hash"]

_MAX_COMMON_BYTES = 128


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, broadcast_limit: int = 100_000
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, including duplicate rows and null ids.

    Null text is treated as empty. The ``broadcast_limit`` most frequent pre-tokens are broadcast for a map-side join,
    and only the rest are shuffled. Pre-tokens that are too long to broadcast may still be frequent, so their join is
    salted to avoid hot keys. ``broadcast_limit`` affects the query plan but not the counts.
    """
    texts = docs.select(doc_id(), sanitized_text())
    texts = texts.withColumns(
        {"text_hash": xxhash64("text"), "n_bytes": octet_length("text").cast("long")}
    )
    pre_token_stats = store(piece_counts(texts, vocabulary))
    is_short = length("pre_token") <= _MAX_COMMON_BYTES
    most_frequent = (
        pre_token_stats.filter(is_short)
        .orderBy(desc("frequency"))
        .limit(broadcast_limit)
        .toArrow()
    )
    common_counts = store(_count_common(texts, vocabulary, most_frequent))

    unmatched = common_counts.select(*_DOCUMENT_KEY, inline("rare"))
    lookup = pre_token_stats.drop("frequency")
    rare = unmatched.filter(is_short).join(
        lookup.filter(is_short).hint("shuffle_hash"), "pre_token"
    )
    if not (long_lookup := lookup.filter(~is_short)).isEmpty():
        rare = rare.unionByName(
            salted_lookup(
                store(unmatched.filter(~is_short)), long_lookup, "pre_token", "doc_id"
            )
        )
    partial_counts = common_counts.drop("rare").unionByName(
        rare.select(
            *_DOCUMENT_KEY, (col("frequency") * col("n_pieces")).alias("n_tokens")
        ),
        allowMissingColumns=True,
    )
    totals = partial_counts.groupBy(*_DOCUMENT_KEY).agg(
        F.max("n_bytes").alias("n_bytes"),
        count("n_bytes").alias("copies"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    exploded = totals.withColumn("copy", explode(sequence(lit(1), "copies")))
    return exploded.select(
        "doc_id", "n_bytes", expr("n_tokens div copies").alias("n_tokens")
    )


def piece_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(pre_token, frequency, n_pieces)`` for each distinct pre-token in the corpus."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", TEXT_BYTES_PER_BATCH):
            pre_tokens = vocabulary.pre_tokenize(batch["text"])
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens.distinct,
                    "frequency": np.bincount(pre_tokens.codes),
                }
            )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "pre_token", TEXT_BYTES_PER_BATCH):
            _, offsets = vocabulary.pieces(batch["pre_token"])
            yield batch.append_column("n_pieces", pa.array(np.diff(offsets)))

    partial_counts = map_batches(
        docs.select(sanitized_text()),
        count_pre_tokens,
        "pre_token binary, frequency long",
    )
    frequencies = partial_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    return map_batches(
        frequencies, count_pieces, "pre_token binary, frequency long, n_pieces long"
    )


def _count_common(
    texts: DataFrame, vocabulary: Vocabulary, lookup: pa.Table
) -> DataFrame:
    """Count each row's tokens for the pre-tokens in ``lookup``, and list the rest with their frequencies in ``rare``."""
    lookup_keys = lookup["pre_token"].combine_chunks()
    lookup_counts = lookup["n_pieces"].combine_chunks()

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", TEXT_BYTES_PER_BATCH):
            pre_tokens = vocabulary.pre_tokenize(batch["text"])
            code, row, frequency = pre_tokens.frequencies()
            n_pieces = (
                lookup_counts.take(pc.index_in(pre_tokens.distinct, lookup_keys))
                .fill_null(0)
                .to_numpy()[code]
            )
            n_tokens = np.bincount(row, frequency * n_pieces, len(batch)).astype(
                np.int64
            )

            rare_idx = np.flatnonzero(n_pieces == 0)
            rare_idx = rare_idx[np.argsort(row[rare_idx])]
            entries = pa.StructArray.from_arrays(
                [pre_tokens.distinct.take(code[rare_idx]), frequency[rare_idx]],
                ["pre_token", "frequency"],
            )
            rare_lists = pa.ListArray.from_arrays(
                np.searchsorted(row[rare_idx], np.arange(len(batch) + 1)), entries
            )
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(n_tokens)
            ).append_column("rare", rare_lists)

    counts_schema = (
        "n_tokens long, rare array<struct<pre_token: binary, frequency: long>>"
    )
    return map_batches(
        texts,
        count_batches,
        f"doc_id long, text_hash long, n_bytes long, {counts_schema}",
    )
