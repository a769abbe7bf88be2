"""Near-duplicate detection: SuperMinHash signatures, LSH banding, exact Jaccard verification, and union-find.

Documents with identical shingle sets are linked up front and reduced to one representative. Documents whose signatures
match in a band share a bucket. Buckets are split into blocks of bounded size, and each task compares a tile: one block
against itself or against another block. Pairs are prefiltered on signatures, so only texts with a candidate match are
fetched. The task then verifies pairs that are not yet connected and emits a spanning forest rather than all pairs.

Each block is first compared with itself and the bucket's leader, which connects a large cluster of near-duplicates
in linear time. Only documents outside the largest component then need to be compared with the other blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from daymark.llm.batches import (
    to_binary_array,
    split_batches_by_size,
    byte_lengths,
    to_ragged_bytes,
    parent_indices,
    chunk_slices,
    concat_ranges,
    run_starts,
    rebatch_by_key,
)
from daymark.llm.components import DisjointSets, connected_components
from daymark.llm.frames import (
    doc_id,
    map_batches,
    pack_passthrough_columns,
    store,
    unpack_passthrough_columns,
    sanitized_text,
    with_group_aggregates,
)
from daymark.llm.minhash import MAX_SLOTS, shingle_sets, super_minhash
from daymark.runtime import get_shuffle_partitions

# Only the low 16 bits of each signature slot are stored.
_SLOT_DTYPE = np.dtype("<u2")

# Skip a pair if its matching slot count is more than this many standard deviations below the mean at the threshold.
_DEVIATIONS = 6

# The text hash distinguishes rows that share an id.
_SIGNATURE_COLUMNS = ["doc_id", "text_hash", "n_shingles", "signature"]

_TEXT_BYTES_PER_BATCH = 2 << 20
_PAIRS_PER_BATCH = 1 << 14
_SHINGLES_PER_SIZE_UNIT = 2048


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    With the default ``bands`` and ``rows`` (slots per band), the false negative rate at exactly 80 percent is below
    one in a million. Lower thresholds need fewer rows.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.slots <= MAX_SLOTS
        ):
            raise ValueError(
                f"Needs at least one word, 1 to 100 percent, and 1 to {MAX_SLOTS} slots in all bands."
            )

    @property
    def slots(self) -> int:
        return self.bands * self.rows

    @property
    def fewest_equal_slots(self) -> float:
        threshold = self.percent / 100
        return self.slots * threshold - _DEVIATIONS * math.sqrt(
            self.slots * threshold * (1 - threshold)
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sorted shingle sets meet the Jaccard similarity threshold."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_size: int = 512,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    Each connected component is identified by its smallest id, and that document is kept. Texts that are null or have
    no words match nothing. Rows that share an id form a single node with the edges of all their texts. A row with
    a null id has no edges, gets a null component, and is kept. A block holds about ``block_size`` documents, or fewer
    if they are long; the block size does not affect the result.
    """
    texts = docs.select(doc_id(), sanitized_text()).withColumn(
        "text_hash", xxhash64("text")
    )
    signatures = store(_compute_signatures(texts, similarity))
    valid_signatures = signatures.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    exact_groups = with_group_aggregates(
        valid_signatures, "digest", "doc_id", [F.min("doc_id").alias("original")]
    )
    exact_groups = store(exact_groups.dropDuplicates(["digest", "doc_id"]))
    representatives = exact_groups.filter(col("doc_id") == col("original")).select(
        *_SIGNATURE_COLUMNS
    )

    members = store(_bucket_members(representatives, similarity, block_size))
    candidates = store(
        _with_texts(
            representatives.join(
                members.select("doc_id").distinct(), "doc_id", "left_semi"
            ),
            texts,
        )
    )
    candidate_signatures = candidates.drop("text")
    edges = _links_in_tiles(
        _within_block_tiles(members.join(candidate_signatures, "doc_id")),
        candidates,
        similarity,
    )
    labels = connected_components(
        edges.union(exact_groups.select("doc_id", "original"))
    )
    if not (multi_block_members := members.filter(col("blocks") > 1)).isEmpty():
        tiles = _cross_block_tiles(
            multi_block_members.join(
                _with_component(candidate_signatures, labels), "doc_id"
            ),
            block_size,
        )
        labels = connected_components(
            labels.union(_links_in_tiles(tiles, candidates, similarity))
        )

    grouped = _with_component(signatures.select("doc_id", "n_shingles"), labels)
    is_kept = col("doc_id").eqNullSafe(col("component"))
    return grouped.select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the unmodified rows ``group_near_duplicates`` keeps. Rows sharing an id are kept or dropped together."""
    duplicate_ids = store(
        group_near_duplicates(docs, similarity).filter(~col("kept")).select("doc_id")
    )
    return unpack_passthrough_columns(
        pack_passthrough_columns(docs).join(duplicate_ids, "doc_id", "left_anti"), docs
    )


def _compute_signatures(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(
            batches, "text", _TEXT_BYTES_PER_BATCH // 2, row_cost=similarity.slots
        ):
            shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
            signatures = (
                super_minhash(shingles, offsets, similarity.slots)
                .astype(_SLOT_DTYPE)
                .ravel()
            )
            columns = {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[start:stop])
                    for start, stop in pairwise(offsets)
                ],
                "signature": to_binary_array(
                    signatures, np.arange(len(offsets)) * similarity.slots
                ),
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, text_hash long, n_shingles long, digest binary, signature binary"
    )
    return map_batches(texts, minhash_batches, schema)


def _with_texts(signatures: DataFrame, texts: DataFrame) -> DataFrame:
    """Join texts to their signatures. This is the only shuffle of the full corpus; all tiles reuse the result."""
    return texts.join(signatures, ["doc_id", "text_hash"]).dropDuplicates(
        ["doc_id", "text_hash"]
    )


def _bucket_members(
    representatives: DataFrame, similarity: SimilaritySettings, block_size: int
) -> DataFrame:
    """Return the members of non-singleton LSH buckets, with the number of ``blocks`` and a pseudorandom ``leader``."""

    def deduplicate_buckets(buckets: DataFrame) -> DataFrame:
        non_singletons = buckets.filter(col("members") > 1)
        deduplicated = non_singletons.groupBy("roll", "members", "leader").agg(
            min_by(struct("*"), "first_band").alias("first")
        )
        return deduplicated.select("first.*").drop("roll", "members", "first_band")

    band_bytes = similarity.rows * _SLOT_DTYPE.itemsize
    bands = (
        substring("signature", band * band_bytes + 1, band_bytes)
        for band in range(similarity.bands)
    )
    bucket_keys = (
        xxhash64(lit(band_index), band) for band_index, band in enumerate(bands)
    )
    size_units = ceil(col("n_shingles") / _SHINGLES_PER_SIZE_UNIT).alias("places")
    banded = representatives.select(
        "doc_id", size_units, posexplode(array(*bucket_keys)).alias("band", "bucket")
    )
    aggregates = [
        count("*").alias("members"),
        bit_xor(xxhash64("doc_id")).alias("roll"),
        F.min("band").alias("first_band"),
        min_by("doc_id", xxhash64("doc_id")).alias("leader"),
        _block_count(F.sum("places"), block_size).alias("blocks"),
    ]
    return with_group_aggregates(
        banded, "bucket", "doc_id", aggregates, deduplicate_buckets
    )


def _within_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each block with itself, replicating the bucket's leader to every block."""
    all_blocks = _index_sequence("blocks")
    own_block = array(_block_id(col("blocks")))
    block_ids = when(col("doc_id") == col("leader"), all_blocks).otherwise(own_block)
    exploded = members.withColumn("block", explode(block_ids))
    tile = xxhash64("bucket", "block").alias("tile")
    return exploded.select(
        tile,
        lit(True).alias("asks"),
        "band",
        col("doc_id").alias("component"),
        *_SIGNATURE_COLUMNS,
    )


def _cross_block_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles pairing each block of members outside a bucket's largest component with every block of the bucket."""
    members = store(members.withColumn("block", _block_id(col("blocks"))))
    component_sizes = members.groupBy("bucket", "blocks", "component").agg(
        F.sum("places").alias("places")
    )
    buckets = component_sizes.groupBy("bucket", "blocks").agg(
        F.max(struct("places", "component"))["component"].alias("largest"),
        _block_count(F.sum("places") - F.max("places"), block_size).alias(
            "outer_blocks"
        ),
    )
    blocks = buckets.filter(col("outer_blocks") > 0).withColumn(
        "block", explode(_index_sequence("blocks"))
    )
    unresolved_members = members.join(blocks.drop("blocks"), ["bucket", "block"])

    def assign_tile(outer: Column, inner: Column, is_probe: bool) -> Column:
        return struct(
            xxhash64("bucket", outer, inner).alias("tile"), lit(is_probe).alias("asks")
        )

    target_tiles = transform(
        _index_sequence("outer_blocks"),
        lambda outer: assign_tile(outer, col("block"), False),
    )
    probe_tiles = transform(
        _index_sequence("blocks"),
        lambda inner: assign_tile(_block_id(col("outer_blocks")), inner, True),
    )
    tiles = when(col("component") == col("largest"), target_tiles).otherwise(
        concat(target_tiles, probe_tiles)
    )
    return unresolved_members.select(
        inline(tiles), "band", "component", *_SIGNATURE_COLUMNS
    )


def _links_in_tiles(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return enough edges ``(a, b)`` between components to connect all near-duplicates compared within a tile."""

    def prefilter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            is_candidate = np.zeros(len(batch), bool)
            for left, right in _candidate_pairs(batch, similarity):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            starts = run_starts(batch["tile"].to_numpy())
            offsets = [*starts, len(batch)]
            for chunk in chunk_slices(
                np.add.reduceat(byte_lengths(batch["text"]), starts),
                _TEXT_BYTES_PER_BATCH,
            ):
                yield _spanning_links(
                    batch[offsets[chunk.start] : offsets[chunk.stop]], similarity
                )

    prefiltered = map_batches(_repartition_by_tile(tiles), prefilter, tiles.schema)
    with_text = prefiltered.join(
        candidates.select("doc_id", "text_hash", "text"), ["doc_id", "text_hash"]
    )
    return map_batches(_repartition_by_tile(with_text), verify, "a long, b long")


def _candidate_pairs(
    tiles: pa.RecordBatch, similarity: SimilaritySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of the pairs to verify. Each probe row (``asks``) is paired with the later rows of its tile.

    A pair that matches in several bands is emitted only for the first of them.
    """
    tile, band, component, size = (
        tiles[name].to_numpy() for name in ("tile", "band", "component", "n_shingles")
    )
    signatures = (
        to_ragged_bytes(tiles["signature"])[0]
        .view(_SLOT_DTYPE)
        .reshape(len(tiles), similarity.slots)
    )
    pair_counts = np.searchsorted(tile, tile, side="right") - np.arange(len(tile)) - 1
    pair_counts *= tiles["asks"].to_numpy(zero_copy_only=False)
    for chunk in chunk_slices(pair_counts, _PAIRS_PER_BATCH):
        left = parent_indices(pair_counts[chunk]) + chunk.start
        right = left + concat_ranges(1, pair_counts[chunk])
        min_size = np.minimum(size[left], size[right])
        max_size = np.maximum(size[left], size[right])
        is_eligible = (component[left] != component[right]) & (
            100 * min_size >= similarity.percent * max_size
        )
        left = left[is_eligible]
        right = right[is_eligible]
        equal_slots = signatures[left] == signatures[right]
        equal_bands = np.logical_and.reduce(
            [equal_slots[:, row :: similarity.rows] for row in range(similarity.rows)]
        )
        is_candidate = (
            equal_slots.sum(axis=1, dtype=np.uint8) >= similarity.fewest_equal_slots
        )
        is_candidate &= equal_bands.argmax(axis=1) == band[left]
        yield left[is_candidate], right[is_candidate]


def _spanning_links(
    tiles: pa.RecordBatch, similarity: SimilaritySettings
) -> pa.RecordBatch:
    shingles, offsets = shingle_sets(tiles["text"], similarity.shingle_words)
    doc_shingles = np.split(shingles, offsets[1:-1])
    components = tiles["component"].to_pylist()
    union_find, edges = DisjointSets(), []
    for left_indices, right_indices in _candidate_pairs(tiles, similarity):
        for left, right in zip(left_indices.tolist(), right_indices.tolist()):
            roots = union_find.find(components[left]), union_find.find(
                components[right]
            )
            if roots[0] != roots[1] and similarity.holds(
                doc_shingles[left], doc_shingles[right]
            ):
                union_find.unite(*roots)
                edges.append(roots)
    return pa.record_batch(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), "tile"
    ).sortWithinPartitions("tile", desc("asks"))


def _block_count(size_units: Column, block_size: int) -> Column:
    return ceil(size_units / block_size).cast("int")


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _block_id(num_blocks: Column) -> Column:
    return pmod(F.hash("doc_id", "bucket"), num_blocks)


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = df.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return labelled.withColumn("component", coalesce("component", "doc_id"))
