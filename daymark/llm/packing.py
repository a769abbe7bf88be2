"""Pack documents into training sequences that each follow a target source mixture.

Each source is a queue of its documents' tokens, with documents in a seeded random order. Deficit round-robin
interleaves the queues into one stream, which is split into sequences. Only the last sequence can be partial.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from daymark.llm.batches import (
    to_binary_array,
    split_batches_by_size,
    sizes_to_offsets,
    to_ragged_bytes,
    parent_indices,
    concat_ranges,
)
from daymark.llm.frames import (
    doc_id,
    hash_range_bucket,
    map_batches,
    store,
    sanitized_text,
)
from daymark.llm.round_robin import Schedule
from daymark.llm.tokens import ID_BYTES, TEXT_BYTES_PER_BATCH
from daymark.llm.vocabulary import Vocabulary
from daymark.runtime import get_shuffle_partitions

# Memory per window is quadratic in the queue count: each queue has a turn, and each turn needs every queue's state.
_TURN_STATES_PER_BATCH = 1 << 17

_PIECES_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str, float] | None = None,
    max_queues: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Split all documents into pieces and assign them to sequences of ``window`` tokens.

    Each document is encoded as its token ids followed by ``end_id``; null text yields only ``end_id``. Input rows
    are not deduplicated. Returns one row per piece: ``doc_id, source, doc_tokens``, its ``start`` in the document,
    ``length``, ``sequence_id``, ``offset`` in the sequence, and ``ids``.

    ``weights`` are the target proportions by ``source``. Every sequence matches them to within a few tokens among
    the sources that are not yet exhausted. Null sources and those without a weight share a fallback queue. Without
    ``weights``, each sequence follows the corpus distribution, and the fallback queue holds all but the
    ``max_queues`` most frequent sources. The result does not depend on how the input is partitioned.
    """
    if window < 1 or any(
        not 0 <= weight < float("inf") for weight in (weights or {}).values()
    ):
        raise ValueError(
            "The window must be positive, and weights finite and not negative."
        )
    input_df = docs.select(doc_id(), col("source").cast("string"), sanitized_text())
    sources = (
        sorted(weights, key=weights.get, reverse=True)
        if weights
        else _largest_sources(input_df, max_queues)
    )
    encoded = store(
        _shuffle_and_encode(
            input_df.withColumn("queue", _queue_index(sources)),
            vocabulary,
            end_id,
            seed,
        )
    )

    slices = encoded.groupBy("queue", "slice").agg(F.sum("doc_tokens").alias("tokens"))
    preceding_slices = (
        Window.partitionBy("queue")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slices = store(
        slices.withColumn("carried", zeroifnull(F.sum("tokens").over(preceding_slices)))
    )
    tokens_by_queue = dict(slices.groupBy("queue").sum("tokens").collect())
    queue_sizes = [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    schedule = Schedule(
        queue_sizes, [*map(weights.get, sources), 0] if weights else queue_sizes, window
    )

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(
            batches,
            "ids",
            max(_TURN_STATES_PER_BATCH * window // len(queue_sizes) ** 2, 1) * ID_BYTES,
        ):
            yield _split_documents(batch, schedule, window)

    with_offsets = encoded.join(slices.drop("tokens"), ["queue", "slice"])
    return map_batches(
        with_offsets.withColumn("place", col("carried") + col("place")),
        split_into_pieces,
        _PIECES_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return ``(sequence_id, n_tokens, ids)`` with each sequence's pieces concatenated and padded to ``window`` ids."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(
        sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece)
    )
    ids = rpad(
        concatenated, window * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), ids.alias("ids")
    )


def _largest_sources(df: DataFrame, limit: int) -> list[str]:
    counts = df.filter(col("source").isNotNull()).groupBy("source").count()
    return [
        row.source
        for row in counts.orderBy(desc("count"), "source").limit(limit).collect()
    ]


def _queue_index(sources: Sequence[str]) -> Column:
    position = array_position(
        array(*map(lit, sources)).cast("array<string>"), col("source")
    )
    return when(position > 0, position - 1).otherwise(len(sources)).cast("int")


def _shuffle_and_encode(
    df: DataFrame, vocabulary: Vocabulary, end_id: int, seed: int
) -> DataFrame:
    """Shuffle documents into hash-range slices and tokenize them. ``place`` is the token offset per queue and slice."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_totals: Counter[tuple[int, int]] = Counter()
        for batch in split_batches_by_size(batches, "text", TEXT_BYTES_PER_BATCH):
            ids, bounds = vocabulary.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            sizes = np.diff(bounds) + 1
            queue_offsets = []
            for key, size in zip(
                zip(batch["queue"].to_pylist(), batch["slice"].to_pylist()),
                sizes.tolist(),
            ):
                queue_offsets.append(running_totals[key])
                running_totals[key] += size
            passthrough = {
                name: batch[name] for name in ("doc_id", "source", "queue", "slice")
            }
            yield pa.record_batch(
                passthrough
                | {
                    "place": queue_offsets,
                    "doc_tokens": sizes,
                    "ids": to_binary_array(ids, sizes_to_offsets(sizes)),
                }
            )

    num_partitions = get_shuffle_partitions(df.sparkSession)
    hashed = df.withColumn("draw", xxhash64(lit(seed), "doc_id", "source", "text"))
    sliced = hashed.withColumn(
        "slice", hash_range_bucket("draw", num_partitions)
    ).repartitionById(num_partitions, "slice")
    schema = "doc_id long, source string, queue int, slice int, place long, doc_tokens long, ids binary"
    return map_batches(
        sliced.sortWithinPartitions("draw", "doc_id"), encode_batches, schema
    )


def _split_documents(
    docs: pa.RecordBatch, schedule: Schedule, window: int
) -> pa.RecordBatch:
    """Split documents at round-robin turn boundaries, then at sequence boundaries."""
    queue, doc_queue_offset, doc_tokens = (
        docs[name].to_numpy() for name in ("queue", "place", "doc_tokens")
    )
    doc_idx, turn_queue_offset, turn_length, turn_start = schedule.turns(
        queue, doc_queue_offset, doc_queue_offset + doc_tokens
    )
    first_sequence = turn_start // window
    piece_counts = (turn_start + turn_length - 1) // window - first_sequence + 1
    turn_idx = parent_indices(piece_counts)
    sequence_id = concat_ranges(first_sequence, piece_counts)
    stream_offset = np.maximum(turn_start[turn_idx], sequence_id * window)
    length = (
        np.minimum((turn_start + turn_length)[turn_idx], (sequence_id + 1) * window)
        - stream_offset
    )
    start = (turn_queue_offset - doc_queue_offset[doc_idx] - turn_start)[
        turn_idx
    ] + stream_offset

    # Pieces are contiguous and already in token order, so the id buffer needs no reordering.
    ids = to_ragged_bytes(docs["ids"])[0].view("<u4")
    columns = {
        name: docs[name].take(doc_idx[turn_idx])
        for name in ("doc_id", "source", "doc_tokens")
    }
    columns |= {
        "start": start,
        "length": length,
        "sequence_id": sequence_id,
        "offset": stream_offset - sequence_id * window,
    }
    return pa.record_batch(
        columns | {"ids": to_binary_array(ids, sizes_to_offsets(length))}
    )
