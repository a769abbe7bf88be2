"""Approximate nearest neighbour search by cosine similarity, using learned partitions.

A router is fitted on a bounded sample and assigns every row to one partition. Each query probes its most likely
partitions, whose rows are ranked exactly. The probe count is calibrated by measuring recall against brute force.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    xxhash64,
)

from daymark.llm.batches import concat_ranges, run_starts
from daymark.llm.frames import map_batches, store, top_per_group
from daymark.llm.partition_model import Router
from daymark.runtime import get_shuffle_partitions

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_ROUTED_SCHEMA = "vec_id long, embedding array<double>, partition int"
_SAMPLE_ROWS_PER_PARTITION = 32
_QUERIES_PER_BATCH = 64
_PAIRS_PER_BATCH = 4096

# Well above the rounding error of a dot product of unit vectors.
_SCORE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VectorIndex:
    """All valid ``rows`` with their assigned partitions; ``recalls[p]`` is the recall measured for ``p + 1`` probes."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    recalls: np.ndarray

    def probes_for(self, recall: float) -> int:
        return min(int(np.searchsorted(self.recalls, recall)) + 1, len(self.sizes))


def build_vector_index(
    embeddings: DataFrame,
    k: int = 5,
    sample_rows: int = 16_384,
    holdout_rows: int = 512,
    seed: int = 0,
) -> VectorIndex:
    """Build an index over all valid ``(vec_id, embedding)`` rows.

    The router is fitted on at most ``sample_rows`` rows. The partition count is roughly the square root of the row
    count, limited by the sample size. Up to ``holdout_rows`` held-out rows are searched by brute force over all rows
    to measure recall at ``k`` for each number of probes.

    Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or non-finite value.
    Duplicate ids keep the lexicographically greatest vector. Shorter vectors are zero-padded.
    """
    vectors = store(_clean_embeddings(embeddings))
    num_vectors, dim = vectors.agg(
        count("*"), coalesce(F.max(size("embedding")), lit(1))
    ).first()
    sample_key = shiftrightunsigned(xxhash64(lit(seed), "vec_id"), 11) / 2**53
    sampled = vectors.filter(
        sample_key * num_vectors < 2 * (sample_rows + holdout_rows)
    )
    sampled = sampled.orderBy(sample_key).limit(sample_rows + holdout_rows).toArrow()
    holdout_size = min(holdout_rows, len(sampled) // 3)
    holdout = sampled[:holdout_size]
    train_vectors = _matrix(sampled[holdout_size:][:sample_rows], dim)
    num_partitions = max(
        min(math.sqrt(num_vectors), len(train_vectors) / _SAMPLE_ROWS_PER_PARTITION), 1
    )
    router = Router.fit(
        _l2_normalize(train_vectors), round(math.log2(num_partitions)), seed=seed
    )

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partition_ids = router.home(_l2_normalize(_matrix(batch, dim)))
            yield batch.append_column("partition", pa.array(partition_ids, pa.int32()))

    indexed = store(map_batches(vectors, assign_partitions, _ROUTED_SCHEMA))
    return VectorIndex(
        indexed,
        router,
        _sizes(indexed, len(router.bias)),
        _measure_recalls(indexed, router, holdout, k),
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.98,
    cell_rows: int = 4096,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` matches found per valid ``(vec_id, embedding)``.

    The score is the exact double-precision cosine similarity; ties go to the smaller id. A query never matches its own
    id. It probes as many partitions as the holdout set needed to reach ``recall``, and more if those hold too few rows.
    To handle skew, each partition's rows and queries are cogrouped in subpartitions of about ``cell_rows`` each.
    """
    router = index.router
    sizes = index.sizes
    num_probes = index.probes_for(recall)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk
            for input_batch in batches
            for chunk in pa.table(input_batch).to_batches(_QUERIES_PER_BATCH)
        ):
            order = router.route(
                _l2_normalize(_matrix(batch, len(router.weights)))[
                    :, : len(router.weights)
                ]
            )
            preceding_rows = np.cumsum(sizes[order], axis=1) - sizes[order]
            probe_mask = (
                (np.arange(len(sizes)) < num_probes) | (preceding_rows <= k)
            ) & (sizes[order] > 0)
            yield batch.take(np.nonzero(probe_mask)[0]).append_column(
                "partition", pa.array(order[probe_mask], pa.int32())
            )

    def rerank(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _exact_nearest(query_rows, candidate_rows, k)

    routed = store(
        map_batches(_clean_embeddings(queries), route_queries, _ROUTED_SCHEMA)
    )
    query_splits, row_splits = (
        _subpartition_count(counts, cell_rows)
        for counts in (_sizes(routed, len(sizes)), sizes)
    )
    keys = ["partition", "query_cut", "row_cut"]
    num_tasks = get_shuffle_partitions(queries.sparkSession)
    salted_queries = routed.withColumns(
        {
            "query_cut": _subpartition_id(query_splits),
            "row_cut": _explode_subpartitions(row_splits),
        }
    )
    salted_rows = index.rows.withColumns(
        {
            "query_cut": _explode_subpartitions(query_splits),
            "row_cut": _subpartition_id(row_splits),
        }
    )
    cogrouped = (
        salted_queries.repartition(num_tasks, *keys)
        .groupBy(*keys)
        .cogroup(salted_rows.repartition(num_tasks, *keys).groupBy(*keys))
    )
    return _top_matches(cogrouped.applyInArrow(rerank, _MATCHES_SCHEMA), k)


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    ).dropna()
    # Spark sorts NaN above infinity.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    valid_vectors = vectors.filter(has_no_nulls & (max_abs > 0) & (max_abs < math.inf))
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _measure_recalls(
    indexed: DataFrame, router: Router, holdout: pa.Table, k: int
) -> np.ndarray:
    """Measure recall per probe count. With no holdout rows, as for tiny inputs, every partition must be probed."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_nearest(holdout, batch, k).to_batches()

    holdout, num_partitions = holdout.take(np.arange(len(holdout))), len(router.bias)
    ground_truth = _top_matches(
        map_batches(indexed, search_brute_force, _MATCHES_SCHEMA), k
    ).join(indexed.drop("embedding"), "vec_id")
    probe_ranks = np.argsort(
        router.route(_l2_normalize(_matrix(holdout, len(router.weights)))), axis=1
    )
    ranks_by_query = dict(zip(holdout["vec_id"].to_pylist(), probe_ranks))
    hit_ranks = [
        ranks_by_query[row.query_id][row.partition] for row in ground_truth.collect()
    ] or [num_partitions - 1]
    return np.cumsum(np.bincount(hit_ranks, minlength=num_partitions)) / len(hit_ranks)


def _exact_nearest(
    query_rows: pa.Table, candidate_rows: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Find the exact top ``k``. A matrix product's rounding depends on row position, so its shortlist is rescored."""
    query_ids = query_rows["vec_id"].to_numpy()
    candidate_ids = candidate_rows["vec_id"].to_numpy()
    candidates = _matrix(candidate_rows, _matrix(query_rows, 1).shape[1])
    queries = _matrix(query_rows, candidates.shape[1])
    unit_candidates = _l2_normalize(candidates).T
    matches = [(query_ids[:0], candidate_ids[:0], np.zeros(0))]
    for start in range(0, len(queries) if len(candidates) else 0, _QUERIES_PER_BATCH):
        query_chunk = slice(start, start + _QUERIES_PER_BATCH)
        not_self = query_ids[query_chunk, None] != candidate_ids
        approx_scores = np.where(
            not_self, _l2_normalize(queries[query_chunk]) @ unit_candidates, -np.inf
        )
        kth = min(k, len(candidates))
        query_idx, row_idx = np.nonzero(
            not_self
            & (
                approx_scores
                >= np.partition(approx_scores, -kth, axis=1)[:, [-kth]]
                - _SCORE_TOLERANCE
            )
        )
        query_idx += start
        pair_chunks = (
            slice(offset, offset + _PAIRS_PER_BATCH)
            for offset in range(0, len(row_idx) + 1, _PAIRS_PER_BATCH)
        )
        scores = np.concatenate(
            [
                _cosine_similarities(
                    queries[query_idx[chunk]], candidates[row_idx[chunk]]
                )
                for chunk in pair_chunks
            ]
        )
        order = np.lexsort((candidate_ids[row_idx], -scores, query_idx))
        top_k = order[
            concat_ranges(0, np.diff(run_starts(query_idx), append=len(query_idx))) < k
        ]
        matches.append(
            (query_ids[query_idx[top_k]], candidate_ids[row_idx[top_k]], scores[top_k])
        )
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )


def _matrix(rows: pa.Table | pa.RecordBatch, min_dim: int) -> np.ndarray:
    """Stack vectors into a zero-padded matrix, scaling each by a power of two so squaring cannot over- or underflow."""
    sizes = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(sizes), max(min_dim, sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        rows["embedding"]
    ).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )


def _top_matches(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_per_group(matches, "query_id", [desc("score"), asc("vec_id")], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _sizes(df: DataFrame, num_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(num_partitions)])


def _subpartition_count(sizes: np.ndarray, cell_rows: int) -> Column:
    """Return the number of subpartitions that the row's partition is split into."""
    return lit(np.maximum(-(-sizes // cell_rows), 1).astype(np.int32))[col("partition")]


def _subpartition_id(num_splits: Column) -> Column:
    return pmod(F.hash("vec_id"), num_splits)


def _explode_subpartitions(num_splits: Column) -> Column:
    return explode(sequence(lit(0), num_splits - 1))
