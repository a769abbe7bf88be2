"""BPE encoding and decoding of whole documents. Both are narrow transformations with no shuffle.

Each document's token ids are packed into one binary value of little-endian uint32, the layout data loaders memory-map.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8

from daymark.llm.batches import to_binary_array, split_batches_by_size, to_ragged_bytes
from daymark.llm.frames import doc_id, map_batches, utf8, sanitized_text
from daymark.llm.vocabulary import Vocabulary

ID_BYTES = 4

# BPE merges run once per distinct word in a batch, so larger batches are faster but use more memory.
TEXT_BYTES_PER_BATCH = 9 << 20

# The input and batch function of each ``encode`` result, so ``decode`` can fuse both steps in one Python worker.
_origins: WeakKeyDictionary[DataFrame, tuple[DataFrame, Callable]] = WeakKeyDictionary()


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids)`` for every row, including duplicates. Null text produces no ids."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", TEXT_BYTES_PER_BATCH):
            ids, offsets = vocabulary.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
            yield pa.record_batch(columns)

    texts = docs.select(doc_id(), sanitized_text())
    encoded = map_batches(
        texts, encode_batches, "doc_id long, n_tokens long, ids binary"
    )
    _origins[encoded] = texts, encode_batches
    return encoded


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any existing column of that name.

    Null ids decode to an empty string, and truncated characters to U+FFFD. An out-of-range id raises an error.
    An uncached DataFrame returned directly by ``encode`` is encoded and decoded in the same Python worker. A second
    worker would need its own copy of the vocabulary and would wait on the first while every id passes through the JVM.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "ids", TEXT_BYTES_PER_BATCH):
            data, offsets = to_ragged_bytes(batch["ids"])
            yield batch.append_column(
                "decoded", vocabulary.decode(data.view("<u4"), offsets // ID_BYTES)
            )

    input_df = encoded.drop("decoded").withColumn("ids", utf8("ids"))
    schema = input_df.withColumn("decoded", lit(None).cast("binary")).schema
    source, upstream_fn = (
        _origins[encoded]
        if encoded in _origins and not encoded.is_cached
        else (input_df, iter)
    )
    decoded = map_batches(
        source, lambda batches: decode_batches(upstream_fn(batches)), schema
    )
    return decoded.withColumn("decoded", make_valid_utf8(col("decoded").cast("string")))
