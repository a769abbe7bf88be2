"""The two phases of the suffix sort: encoding front-coded runs, and merging them to find repeated windows.

Each suffix is truncated at the end of its anchor's last window and stores its lead: the left context from the start of
the first window up to the anchor. Two windows are equal if and only if their anchors are at the same offset and both
their suffixes and their leads match within the window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from daymark.llm.anchors import Anchors, fingerprints, key_bytes
from daymark.llm.batches import sizes_to_offsets, parent_indices, concat_ranges
from daymark.llm.loser_tree import (
    FrontCodedRun,
    merge_runs,
    common_prefix_lengths,
    argsort_rows,
)

# Column indices of a position, whose sort order is corpus order. A span is its start position plus an end offset.
DOC, TEXT_HASH, OFFSET, END = range(4)


@dataclass(frozen=True)
class Suffixes:
    """A batch of zero-padded ``suffix`` and reversed ``lead`` bytes, with their sizes and anchor ``position``."""

    suffix: np.ndarray
    suffix_size: np.ndarray
    lead: np.ndarray
    lead_size: np.ndarray
    position: np.ndarray

    @staticmethod
    def at(
        data: np.ndarray, anchors: Anchors, position: np.ndarray, length: int
    ) -> Suffixes:
        lead_width = _lead_width(length)
        context = sliding_window_view(
            np.pad(data, (lead_width, length)), lead_width + length
        )[anchors.place]
        suffix_size = anchors.last + length - anchors.place
        lead_size = anchors.place - anchors.first
        suffix = context[:, lead_width:] * _length_mask(suffix_size, length)
        lead = context[:, lead_width - 1 :: -1] * _length_mask(lead_size, lead_width)
        return Suffixes(suffix, suffix_size, lead, lead_size, position)

    @staticmethod
    def join(chunks: Iterable[Suffixes]) -> Suffixes:
        return Suffixes(
            *map(np.concatenate, zip(*(vars(chunk).values() for chunk in chunks)))
        )

    def __len__(self) -> int:
        return len(self.position)

    def __getitem__(self, rows: np.ndarray | slice) -> Suffixes:
        return Suffixes(*(column[rows] for column in vars(self).values()))

    @property
    def length(self) -> int:
        return self.suffix.shape[1]

    def fingerprints(self, prefix_bytes: int) -> np.ndarray:
        return fingerprints(
            self.suffix.ravel(), np.arange(len(self)) * self.length, prefix_bytes
        )

    def sort(self) -> tuple[Suffixes, np.ndarray]:
        """Sort and deduplicate by suffix and lead. Return the earliest occurrences and the spans of the duplicates."""
        sizes = (
            np.column_stack([self.suffix_size, self.lead_size])
            .astype(np.uint16)
            .view(np.uint8)
        )
        by_position = np.lexsort(self.position.T[::-1])
        keys = np.hstack([self.suffix, self.lead, sizes])[by_position]
        by_key = argsort_rows(keys)
        order = by_position[by_key]
        is_first = common_prefix_lengths(keys[by_key]) < keys.shape[1]
        earliest = order[is_first][np.cumsum(is_first) - 1]
        dup_idx = order[(self.position[order] != self.position[earliest]).any(axis=1)]
        return self[order[is_first]], _anchor_spans(
            self.position[dup_idx], self.lead_size[dup_idx], self.suffix_size[dup_idx]
        )

    def every_window(self) -> Suffixes:
        """Expand each anchor into one suffix per window, each with an empty lead."""
        counts = self.lead_size + self.suffix_size - self.length + 1
        row = parent_indices(counts)
        offset = concat_ranges(self.length - self.suffix_size, counts)
        windows = sliding_window_view(
            np.hstack([self.lead[:, ::-1], self.suffix]), self.length, axis=1
        )
        position = self.position[row]
        position[:, OFFSET] -= offset
        empty_lead = np.zeros((len(row), self.lead.shape[1]), np.uint8)
        suffix = windows[row, self.lead.shape[1] - offset]
        return Suffixes(
            suffix,
            np.full_like(row, self.length),
            empty_lead,
            np.zeros_like(row),
            position,
        )


def encode_runs(
    suffixes: Suffixes, spans: np.ndarray, prefix_bytes: int, num_buckets: int
) -> Iterator[tuple[int, list[bytes]]]:
    """Hash-partition sorted suffixes by their first ``prefix_bytes`` bytes and yield one front-coded run per bucket.

    Known duplicate ``spans`` are serialized alongside the runs.
    """
    bucket = suffixes.fingerprints(prefix_bytes) % num_buckets
    order = np.argsort(bucket, kind="stable")
    suffixes, bucket = suffixes[order], bucket[order]
    lcp = np.where(
        np.diff(bucket, prepend=-1) == 0, common_prefix_lengths(suffixes.suffix), 0
    )
    tails = suffixes.suffix[
        _length_mask(suffixes.suffix_size, suffixes.length)
        & ~_length_mask(lcp, suffixes.length)
    ]
    leads = suffixes.lead[:, ::-1][
        _length_mask(suffixes.lead_size, suffixes.lead.shape[1])[:, ::-1]
    ]
    tail_offsets = sizes_to_offsets(np.maximum(suffixes.suffix_size - lcp, 0))
    lead_offsets = sizes_to_offsets(suffixes.lead_size)
    sizes = np.array([lcp, suffixes.suffix_size, suffixes.lead_size], np.uint16)

    spans = spans[np.argsort(spans[:, DOC] % num_buckets, kind="stable")]
    span_bucket = spans[:, DOC] % num_buckets
    compressor = zstandard.ZstdCompressor(level=1)
    for bucket_id in np.union1d(bucket, span_bucket).tolist():
        start, stop = np.searchsorted(bucket, [bucket_id, bucket_id + 1])
        columns = (
            sizes[:, start:stop],
            tails[tail_offsets[start] : tail_offsets[stop]],
            leads[lead_offsets[start] : lead_offsets[stop]],
            suffixes.position[start:stop].T,
            spans[slice(*np.searchsorted(span_bucket, [bucket_id, bucket_id + 1]))].T,
        )
        yield bucket_id, [compressor.compress(column.tobytes()) for column in columns]


def repeats_in_runs(runs: Sequence[Sequence[bytes]], length: int) -> np.ndarray:
    """Merge one bucket's runs and return the spans of windows that have an earlier occurrence."""
    sizes, tails, leads, positions, known_spans = zip(
        *(map(zstandard.decompress, run) for run in runs)
    )
    sizes = [
        np.frombuffer(buffer, np.uint16).reshape(3, -1).astype(np.int32)
        for buffer in sizes
    ]
    encoded_runs = [
        FrontCodedRun(lcp, np.maximum(size - lcp, 0), tail)
        for (lcp, size, _), tail in zip(sizes, tails)
    ]
    order, lcp = merge_runs(encoded_runs, length)

    _, suffix_size, lead_size = np.hstack(sizes)
    lead = np.zeros((len(order), _lead_width(length)), np.uint8)
    lead[:, ::-1][_length_mask(lead_size, lead.shape[1])[:, ::-1]] = np.frombuffer(
        b"".join(leads), np.uint8
    )
    position = _unpack_rows(positions, OFFSET + 1)[order]
    new_spans = _repeated_windows(
        lcp, suffix_size[order], lead[order], lead_size[order], position, length
    )
    return np.vstack([_unpack_rows(known_spans, END + 1), new_spans])


def _repeated_windows(
    lcp: np.ndarray,
    suffix_size: np.ndarray,
    lead: np.ndarray,
    lead_size: np.ndarray,
    position: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return the spans of duplicate windows, given sorted suffixes and their longest common prefix (LCP) array.

    For each anchor offset, suffixes are grouped by common prefix and lead. All but a group's earliest are duplicates.
    """
    by_lead = argsort_rows(lead)
    lead_lcp = common_prefix_lengths(lead[by_lead])
    lead_rank = np.argsort(by_lead)
    by_position = np.lexsort(position.T[::-1])
    position_rank = np.zeros(len(position), np.int64)
    position_rank[by_position[1:]] = np.cumsum(
        np.diff(position[by_position], axis=0).any(axis=1)
    )

    bytes_before, bytes_after = np.zeros((2, len(position)), np.int64)
    for offset in range(lead.shape[1] + 1):
        rows = np.flatnonzero((lead_size >= offset) & (suffix_size >= length - offset))
        suffix_group = np.cumsum(lcp < length - offset)[rows]
        lead_group = np.cumsum(lead_lcp < offset)[lead_rank[rows]]
        window_group, group_keys = pd.factorize(suffix_group << 32 | lead_group)
        min_rank = np.full(len(group_keys), len(position))
        np.minimum.at(min_rank, window_group, position_rank[rows])
        dup_idx = rows[position_rank[rows] > min_rank[window_group]]
        bytes_before[dup_idx], bytes_after[dup_idx] = offset, np.maximum(
            bytes_after[dup_idx], length - offset
        )
    return _anchor_spans(
        position[bytes_after > 0],
        bytes_before[bytes_after > 0],
        bytes_after[bytes_after > 0],
    )


def _anchor_spans(
    position: np.ndarray, bytes_before: np.ndarray, bytes_after: np.ndarray
) -> np.ndarray:
    """Build a span around each anchor and merge overlaps. Assumes a span that starts later never ends earlier."""
    spans = np.column_stack(
        [
            position[:, :OFFSET],
            position[:, OFFSET] - bytes_before,
            position[:, OFFSET] + bytes_after,
        ]
    )
    spans = spans[np.lexsort(spans.T[::-1])]
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = (spans[1:, :OFFSET] != spans[:-1, :OFFSET]).any(axis=1) | (
        spans[1:, OFFSET] > spans[:-1, END]
    )
    return np.column_stack([spans[is_boundary[:-1], :END], spans[is_boundary[1:], END]])


def _lead_width(length: int) -> int:
    return max(length - key_bytes(length), 1)


def _length_mask(sizes: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=np.int16) < sizes.astype(np.int16)[:, None]


def _unpack_rows(buffers: Iterable[bytes], num_columns: int) -> np.ndarray:
    return np.hstack(
        [np.frombuffer(buffer, np.int64).reshape(num_columns, -1) for buffer in buffers]
    ).T
