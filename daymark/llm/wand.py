"""Block-max WAND (Ding and Suel, SIGIR 2011) for a batch of queries, one block of documents at a time.

Each query's threshold is its current k-th best score. For each block:

1. Skip queries whose terms' block maxima sum to less than the threshold, without reading any postings.
2. For the remaining queries, score the short posting lists and use block maxima as upper bounds for the long ones.
   Documents whose combined bound reaches the threshold are pivots.
3. Evaluate the long lists only for pivots, and use the full scores to raise the thresholds.

The bounds never underestimate a score, so the results match exhaustive scoring.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daymark.llm.batches import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from daymark.llm.postings import Postings

# Term scores are quantized to this step so sums are exact in any order: identical texts tie and bounds hold exactly.
SCORE_STEP = 2.0**-32

# Number of most frequent query terms stored in the dense term-query matrix.
_FREQUENT_TERMS = 4096

# Minimum fractions of a block's documents and query-document pairs a frequent term's list must cover to count as long.
_LONG_DOCUMENT_SHARE = 1 / 64
_LONG_PAIR_SHARE = 1 / 400


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters. A term's score is ``idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))``."""

    k1: float = 1.2
    b: float = 0.75


class TopKSearch:
    """Tracks each query's ``top`` highest-scoring documents across all scanned shards. Ties go to the smaller id."""

    def __init__(
        self,
        queries: Postings,
        idf: np.ndarray,
        mean_length: float,
        bm25: Bm25,
        top: int,
        block_size: int = 256,
    ) -> None:
        self._queries = queries
        self._idf = idf
        self._asker_bounds = sizes_to_offsets(queries.holders)
        self._mean_length = mean_length
        self._formula = bm25
        self._block_size = block_size
        self._scores = np.zeros((len(queries.ids), top))
        self._doc_ids = np.zeros((len(queries.ids), top), np.int64)
        self.work: Counter[str] = Counter()

        frequent_terms = np.argsort(-queries.holders)[:_FREQUENT_TERMS]
        self._popular_row = np.full(len(idf), -1, np.int16)
        self._popular_row[frequent_terms] = np.arange(len(frequent_terms))
        self._asks = np.zeros((len(frequent_terms), len(queries.ids)), bool)
        self._asks[self._askers(frequent_terms)] = True

    def scan(self, shard: Postings) -> None:
        query_term_idx = (
            pc.index_in(shard.terms, self._queries.terms).fill_null(-1).to_numpy()
        )
        term = np.repeat(query_term_idx, shard.holders)
        postings = np.flatnonzero(term >= 0)
        term, doc = term[postings], shard.texts[postings]
        impact = self._impacts(
            self._idf[term], shard.counts[postings], shard.lengths[doc]
        )
        block = doc // self._block_size
        by_block = np.split(
            np.argsort(block, kind="stable"), np.cumsum(np.bincount(block))
        )
        for block_start, indices in zip(
            range(0, len(shard.ids), self._block_size), by_block
        ):
            doc_ids = shard.ids[block_start : block_start + self._block_size]
            self._scan_block(
                doc_ids,
                term[indices],
                doc[indices].astype(np.int64) - block_start,
                impact[indices],
            )

    def results(self) -> pa.RecordBatch:
        query, rank = np.nonzero(self._scores)
        hits = {
            "doc_id": self._doc_ids[query, rank],
            "score": self._scores[query, rank],
        }
        return pa.record_batch({"query_id": self._queries.ids[query]} | hits)

    def _scan_block(
        self, doc_ids: np.ndarray, term: np.ndarray, doc: np.ndarray, impact: np.ndarray
    ) -> None:
        """Search one block's ``(term, doc, impact)`` postings, which must be grouped by term."""
        starts = run_starts(term)
        terms = term[starts]
        sizes = np.diff(starts, append=len(doc))
        block_max = np.maximum.reduceat(impact, starts)
        threshold = np.maximum(self._scores[:, -1], SCORE_STEP)
        doc_fraction = sizes / len(doc_ids)
        is_long = (
            (self._popular_row[terms] >= 0)
            & (sizes > 1)
            & (doc_fraction >= _LONG_DOCUMENT_SHARE)
        )
        is_long &= doc_fraction * self._queries.holders[
            terms
        ] >= _LONG_PAIR_SHARE * len(threshold)
        has_long_term = self._asks[self._popular_row[terms[is_long]]]
        long_upper_bound = np.einsum("l,lq->q", block_max[is_long], has_long_term)
        short_idx, query = self._askers(terms[~is_long])
        short_idx = np.flatnonzero(~is_long)[short_idx]
        is_active = (
            long_upper_bound + np.bincount(query, block_max[short_idx], len(threshold))
            >= threshold
        )

        active = np.flatnonzero(is_active)
        active_pairs = np.flatnonzero(is_active[query])
        short_idx = short_idx[active_pairs]
        row_offsets = (np.cumsum(is_active) - 1)[query[active_pairs]] * len(doc_ids)
        postings = concat_ranges(starts[short_idx], sizes[short_idx])
        flat_idx = np.repeat(row_offsets, sizes[short_idx]) + doc[postings]
        partial_scores = np.bincount(
            flat_idx, impact[postings], len(active) * len(doc_ids)
        ).reshape(len(active), len(doc_ids))
        is_pivot = partial_scores >= (threshold - long_upper_bound)[active, None]

        rows = np.flatnonzero(is_pivot.any(axis=1))
        columns = np.flatnonzero(is_pivot.any(axis=0))
        self.work.update(entered=is_pivot.size, scored=len(rows) * len(columns))
        if len(rows):
            long_impacts = np.zeros((len(doc_ids), len(has_long_term)))
            postings = concat_ranges(starts[is_long], sizes[is_long])
            long_impacts[doc[postings], parent_indices(sizes[is_long])] = impact[
                postings
            ]
            scores = (
                has_long_term.take(active[rows], axis=1).astype(float).T
                @ long_impacts[columns].T
            )
            scores += partial_scores[rows].take(columns, axis=1)
            self._offer(active[rows], doc_ids[columns], scores, threshold[active[rows]])

    def _offer(
        self,
        queries: np.ndarray,
        doc_ids: np.ndarray,
        scores: np.ndarray,
        threshold: np.ndarray,
    ) -> None:
        top = self._scores.shape[1]
        has_candidate = scores.max(axis=1) >= threshold
        queries = queries[has_candidate]
        scores = scores[has_candidate]
        threshold = threshold[has_candidate]
        if len(doc_ids) > top:
            threshold = np.maximum(
                threshold, np.partition(scores, -top, axis=1)[:, -top]
            )
        row, column = np.nonzero(scores >= threshold[:, None])
        query = np.concatenate([np.repeat(queries, top), queries[row]])
        score = np.concatenate([self._scores[queries].ravel(), scores[row, column]])
        doc_id = np.concatenate([self._doc_ids[queries].ravel(), doc_ids[column]])
        order = np.lexsort((doc_id, -score, query))
        top_idx = order[run_starts(query[order])[:, None] + np.arange(top)]
        self._scores[queries], self._doc_ids[queries] = score[top_idx], doc_id[top_idx]

    def _askers(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(index into terms, query index)`` arrays pairing each term with the queries that contain it."""
        sizes = self._queries.holders[terms]
        return parent_indices(sizes), self._queries.texts[
            concat_ranges(self._asker_bounds[terms], sizes)
        ].astype(np.int64)

    def _impacts(
        self, idf: np.ndarray, tf: np.ndarray, doc_length: np.ndarray
    ) -> np.ndarray:
        k1, b = self._formula.k1, self._formula.b
        score = (
            idf
            * tf
            * (k1 + 1)
            / (tf + k1 * (1 - b + b * doc_length / self._mean_length))
        )
        return np.maximum(np.rint(score / SCORE_STEP), 1) * SCORE_STEP
