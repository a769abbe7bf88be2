"""Sample a sparse set of suffixes that covers every window of a text, using minimizers (Roberts et al., 2004).

A window is any substring of ``window_size`` bytes. Its anchor is the position in its first two thirds whose next eight
bytes have the lowest hash. This depends only on the window's contents, so identical windows have anchors at the same
offset, and the suffixes at those anchors start with the same key of ``window_size / 3`` bytes. Consecutive windows
usually share an anchor, so about one in ``window_size / 3`` suffixes is sampled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from daymark.llm.batches import concat_ranges, run_starts, mix64

WORD_BYTES = 8

_POSITION_MASK = 0xFFFFFFFF


class Anchors(NamedTuple):
    """Parallel arrays with one entry per anchor.

    ``text`` is the text index, ``place`` is the anchor position, and ``first`` and ``last`` are the start positions
    of its first and last windows. Positions are offsets into the flat byte array.
    """

    text: np.ndarray
    place: np.ndarray
    first: np.ndarray
    last: np.ndarray


def key_bytes(window_size: int) -> int:
    """Return the key length: the number of bytes guaranteed to follow the anchor in every window."""
    return max(window_size // 3, WORD_BYTES)


def find_anchors(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Anchors:
    """Find the anchors of all windows in a ragged byte array that do not cross a text boundary."""
    if len(data) < window_size:
        return Anchors(*np.zeros((4, 0), np.int64))
    minimizers = _sliding_uint64_view(data) * np.uint64(0x9E3779B97F4A7C15)
    minimizers &= ~np.uint64(_POSITION_MASK)
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    span = 1
    num_candidates = window_size - key_bytes(window_size) + 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    positions = np.full(len(data), -1)
    positions[: len(minimizers)] = minimizers & _POSITION_MASK
    tail_sizes = np.minimum(np.diff(offsets), window_size - 1)
    positions[concat_ranges(offsets[1:] - tail_sizes, tail_sizes)] = -1
    starts = run_starts(positions)
    valid_runs = np.flatnonzero(positions[starts] >= 0)
    first = starts[valid_runs]
    return Anchors(
        np.searchsorted(offsets, first, side="right") - 1,
        positions[first],
        first,
        starts[valid_runs + 1] - 1,
    )


def fingerprints(data: np.ndarray, positions: np.ndarray, size: int) -> np.ndarray:
    """Return a signed 64-bit hash of the ``size`` bytes starting at each position."""
    words = _sliding_uint64_view(data)
    hashes = np.zeros(len(positions), np.uint64)
    for offset in [*range(0, size - WORD_BYTES, WORD_BYTES), size - WORD_BYTES]:
        hashes = mix64(hashes + words[positions + offset])
    return hashes.view(np.int64)


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as a uint64."""
    return np.ndarray(max(len(data) - WORD_BYTES + 1, 0), "<u8", data, strides=(1,))
