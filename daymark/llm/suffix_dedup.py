"""Exact substring deduplication (Lee et al., ACL 2022) using a distributed merge sort of suffixes.

1. Select only the suffixes that start at anchors. See ``anchors`` for why this cannot miss a repeat.
2. Count prefix fingerprints and drop suffixes with a unique prefix. Hash collisions add work but do not affect results.
3. Sort the remaining suffixes within each task and shuffle them as front-coded runs, bucketed by prefix. To avoid
   skew, expand suffixes with a hot prefix into one suffix per window and bucket those by the whole window.
4. Merge each bucket with a loser tree into a sparse suffix array, whose longest common prefixes identify the repeats.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    lit,
    octet_length,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from daymark.llm.anchors import (
    WORD_BYTES,
    Anchors,
    find_anchors,
    fingerprints,
    key_bytes,
)
from daymark.llm.batches import split_batches_by_size, to_ragged_bytes, isin_sorted
from daymark.llm.frames import (
    PASSTHROUGH,
    doc_id,
    map_batches,
    pack_passthrough_columns,
    store,
    unpack_passthrough_columns,
    total,
    utf8,
)
from daymark.llm.suffix_runs import Suffixes, repeats_in_runs, encode_runs
from daymark.runtime import get_shuffle_partitions

MAX_LENGTH = 1000

# Caps the number of hot keys broadcast to every task.
MAX_HOT_KEYS = 4_000_000

_DOCUMENT_KEY = ["_doc", "_text_hash"]
_TEXT_BYTES_PER_BATCH = 1 << 17
_RUN_BYTES = 10 << 20


def mark_repeats(
    docs: DataFrame,
    length: int = 100,
    segment_bytes: int = 1 << 18,
    crowded: int = 20_000,
) -> DataFrame:
    """Mark every byte covered by a substring of ``length`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then by offset. Text is compared as UTF-8 bytes, with null
    treated as empty. Rows with the same id and text count as one document and get the same result; other rows that
    share an id are ordered by text hash. Three columns are added, replacing any existing columns of the same name:

    - ``spans``: the maximal removed ranges, as ``start`` and ``end`` byte offsets;
    - ``kept_bytes``: the remaining bytes, concatenated;
    - ``kept_text``: the remaining text, without partial characters at span boundaries.

    Long texts are processed in segments of ``segment_bytes``. Keys shared by more than ``crowded`` suffixes are
    treated as hot keys and distributed across all buckets. Neither setting affects the result.
    """
    if not WORD_BYTES <= length <= MAX_LENGTH:
        raise ValueError(f"The length must be from {WORD_BYTES} to {MAX_LENGTH}.")
    keyed_docs = docs.withColumns(
        {
            "_doc": coalesce(doc_id(), lit(2**63 - 1)),
            "_text_hash": xxhash64(utf8("text")),
        }
    )
    spans = store(
        _merge_spans(
            _repeated_spans(
                _split_into_segments(keyed_docs, length, segment_bytes), length, crowded
            )
        )
    )
    marked = (
        keyed_docs.drop("spans")
        .join(spans.hint("shuffle_hash"), _DOCUMENT_KEY, "left")
        .drop(*_DOCUMENT_KEY)
    )
    marked = marked.withColumn("spans", coalesce("spans", array()))
    return marked.withColumns(
        {
            "kept_bytes": _text_without_spans(as_text=False),
            "kept_text": _text_without_spans(as_text=True),
        }
    )


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from ``text`` and drop fully duplicated documents.

    ``n_chars`` is updated if present. Rows without repeats, including those with null or empty text, are unchanged.
    """
    has_repeats = size("spans") > 0
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    marked = mark_repeats(pack_passthrough_columns(docs), length).filter(
        ~has_repeats | (removed_bytes < octet_length("text"))
    )
    updates = {"text": when(has_repeats, col("kept_text")).otherwise(col("text"))}
    updates["n_chars"] = when(has_repeats, F.length("kept_text")).otherwise(
        col(PASSTHROUGH)["n_chars"]
    )
    return unpack_passthrough_columns(marked, docs, updates)


def _split_into_segments(
    keyed_docs: DataFrame, length: int, segment_bytes: int
) -> DataFrame:
    """Split texts into overlapping segments so that each window is fully contained in exactly one."""
    texts = keyed_docs.select(*_DOCUMENT_KEY, utf8("text").alias("data")).filter(
        F.length("data") >= length
    )
    starts = sequence(lit(0), F.length("data") - length, lit(segment_bytes))
    data = substring("data", col("start") + 1, segment_bytes + length - 1)
    # Id collisions are harmless: the colliding segments just receive each other's candidate keys too.
    segment_id = col("_doc").bitwiseXOR(shiftleft(col("start").cast("long"), 32))
    return texts.withColumn("start", explode(starts)).withColumns(
        {"data": data, "segment": segment_id}
    )


def _repeated_spans(segments: DataFrame, length: int, crowded: int) -> DataFrame:
    """Return possibly overlapping ``(document, start, end)`` spans that cover exactly the repeated windows."""
    candidates, hot_keys, estimated_suffixes = _repeated_keys(segments, length, crowded)
    run_size = _RUN_BYTES // length
    num_partitions = get_shuffle_partitions(segments.sparkSession)
    num_buckets = num_partitions * max(
        -(-estimated_suffixes // (run_size * num_partitions)), 1
    )

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes in _coalesce_suffixes(
            _candidate_suffixes(batches, length, run_size // 4), run_size
        ):
            suffixes, spans = suffixes.sort()
            is_hot = isin_sorted(suffixes.fingerprints(key_bytes(length)), hot_keys)
            yield _as_batch(
                encode_runs(suffixes[~is_hot], spans, key_bytes(length), num_buckets)
            )
            suffixes = suffixes[is_hot]
            step = run_size // length
            for start in range(0, len(suffixes), step):
                yield _as_batch(
                    encode_runs(
                        *suffixes[start : start + step].every_window().sort(),
                        length,
                        num_buckets,
                    )
                )

    def merge_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            (bucket.as_py(), run)
            for batch in batches
            for bucket, run in zip(batch["bucket"], batch["run"])
        )
        for _, bucket_runs in itertools.groupby(runs, itemgetter(0)):
            spans = repeats_in_runs([run.as_py() for _, run in bucket_runs], length)
            yield pa.record_batch(list(spans.T), [*_DOCUMENT_KEY, "start", "end"])

    with_candidates = segments.join(candidates.hint("shuffle_hash"), "segment")
    runs = map_batches(
        with_candidates, build_sorted_runs, "bucket int, run array<binary>"
    )
    shuffled_runs = runs.repartitionById(
        num_partitions, col("bucket") % num_partitions
    ).sortWithinPartitions("bucket")
    return map_batches(
        shuffled_runs, merge_buckets, "_doc long, _text_hash long, start long, end long"
    )


def _repeated_keys(
    segments: DataFrame, length: int, crowded: int
) -> tuple[DataFrame, np.ndarray, int]:
    """Return the candidate segments with their repeated ``keys``, the hot keys, and the estimated suffix count."""

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "data", _TEXT_BYTES_PER_BATCH):
            data, offsets = to_ragged_bytes(batch["data"])
            anchors = find_anchors(data, offsets, length)
            keys = fingerprints(data, anchors.place, key_bytes(length))
            yield pa.record_batch(
                {"segment": batch["segment"].take(anchors.text), "key": keys}
            )

    keys = store(
        map_batches(
            segments.select("segment", "data"), extract_keys, "segment long, key long"
        )
    )
    repeated_keys = store(keys.groupBy("key").count().filter(col("count") > 1))
    threshold = max(crowded, keys.count() // MAX_HOT_KEYS)
    hot_keys = store(repeated_keys.filter(col("count") > threshold))

    flagged = keys.join(broadcast(hot_keys), "key", "left")
    candidate_keys = flagged.filter(col("count").isNull()).join(
        repeated_keys.hint("shuffle_hash"), "key", "left_semi"
    )
    sorted_hot_keys = np.sort(hot_keys.toArrow()["key"].to_numpy())
    if len(sorted_hot_keys):
        candidate_keys = candidate_keys.unionByName(
            flagged.filter(col("count").isNotNull())
        )
    candidates = store(
        candidate_keys.select("segment", "key")
        .groupBy("segment")
        .agg(collect_set("key").alias("keys"))
    )
    suffixes_per_anchor = when(col("count") > threshold, key_bytes(length)).otherwise(1)
    return (
        candidates,
        sorted_hot_keys,
        total(repeated_keys, col("count") * suffixes_per_anchor),
    )


def _candidate_suffixes(
    batches: Iterator[pa.RecordBatch], length: int, chunk_size: int
) -> Iterator[Suffixes]:
    for batch in split_batches_by_size(batches, "data", _TEXT_BYTES_PER_BATCH):
        data, offsets = to_ragged_bytes(batch["data"])
        anchors = find_anchors(data, offsets, length)
        repeated_keys = np.sort(batch["keys"].flatten().to_numpy())
        candidate_idx = np.flatnonzero(
            isin_sorted(
                fingerprints(data, anchors.place, key_bytes(length)), repeated_keys
            )
        )
        base_position = np.column_stack(
            [
                batch["_doc"],
                batch["_text_hash"],
                batch["start"].to_numpy() - offsets[:-1],
            ]
        )
        for start in range(0, len(candidate_idx), chunk_size):
            chunk = Anchors(
                *(
                    column[candidate_idx[start : start + chunk_size]]
                    for column in anchors
                )
            )
            position = base_position[chunk.text]
            position[:, -1] += chunk.place
            yield Suffixes.at(data, chunk, position, length)


def _coalesce_suffixes(
    chunks: Iterable[Suffixes], target_size: int
) -> Iterator[Suffixes]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (count := count + len(chunk)) >= target_size:
            yield Suffixes.join(buffer)
            buffer, count = [], 0
    if buffer:
        yield Suffixes.join(buffer)


def _as_batch(runs: Iterable[tuple[int, list[bytes]]]) -> pa.RecordBatch:
    schema = pa.schema({"bucket": pa.int32(), "run": pa.list_(pa.binary())})
    return pa.RecordBatch.from_pylist(
        [{"bucket": bucket, "run": run} for bucket, run in runs], schema
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted array per document, bounded in size by its byte length."""
    window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn("opens", col("start") > coalesce(prev_max_end, lit(-1)))
    with_run_id = flagged.withColumn("run", count_if("opens").over(window))
    merged = with_run_id.groupBy(*_DOCUMENT_KEY, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _text_without_spans(as_text: bool) -> Column:
    def remove_spans(data: bytes, spans: list[dict]) -> bytes | str:
        boundaries = [
            0,
            *(offset for span in spans for offset in (span["start"], span["end"])),
            len(data),
        ]
        parts = [data[start:end] for start, end in itertools.batched(boundaries, 2)]
        return (
            "".join(part.decode(errors="ignore") for part in parts)
            if as_text
            else b"".join(parts)
        )

    @arrow_udf("string" if as_text else "binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned = (
            remove_spans(data.as_py(), doc_spans.as_py())
            for data, doc_spans in zip(texts, spans)
        )
        return pa.array(cleaned, pa.string() if as_text else pa.binary())

    return remove_spans_udf(utf8("text"), "spans")
