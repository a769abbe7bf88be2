"""K-way merge of front-coded sorted runs, using a loser tree that tracks longest common prefixes (LCPs).

Based on Ng and Kakehi, "Merging String Sequences by Longest Common Prefixes" (2008), and Bingmann, Sanders and Schimek,
"Communication-Efficient String Sorting" (2020). Strings are treated as zero-padded to a fixed width.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class FrontCodedRun(NamedTuple):
    """Sorted strings, each stored as its LCP length with the previous string (``shared``) and the remaining suffix."""

    shared: np.ndarray
    tail_sizes: np.ndarray
    tails: bytes


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the LCP length between each row of a byte matrix and the previous row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def argsort_rows(strings: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a byte matrix."""
    return np.argsort(
        np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel(),
        kind="stable",
    )


def merge_runs(
    runs: Sequence[FrontCodedRun], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the runs and return the sort order, as indices into the concatenated runs, and the LCP array.

    Each node stores the loser of its comparison and that loser's LCP with the winner. Once the winner is emitted,
    its successor is compared with the losers on its path, whose LCPs are all relative to the emitted string.
    The longer LCP wins without any byte comparison; on a tie, only the bytes after the prefix are compared.
    """
    num_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    offsets = np.cumsum([0, *(len(run.shared) for run in runs)]).tolist()
    iterators = [
        _decode_run(run, start, width) for run, start in zip(runs, offsets)
    ] + [iter(())] * (num_leaves - len(runs))
    sentinel = (-1, -1, b"")
    head_indices, head_lcps, heads = map(
        list, zip(*(next(iterator, sentinel) for iterator in iterators))
    )
    losers = [-1] * num_leaves
    from_bytes = int.from_bytes

    def sift_up(run: int) -> int:
        """Sift the run's head up the tree, stopping at the first empty node. If there is none, return the winner."""
        node = (num_leaves + run) >> 1
        lcp = head_lcps[run]
        while node:
            other_run = losers[node]
            if other_run < 0:
                losers[node] = run
                break
            if head_lcps[other_run] > lcp:
                losers[node], run, lcp = run, other_run, head_lcps[other_run]
            elif head_lcps[other_run] == lcp >= 0:
                suffix = from_bytes(heads[run][lcp:])
                other_suffix = from_bytes(heads[other_run][lcp:])
                if other_suffix < suffix:
                    losers[node], run = run, other_run
                head_lcps[losers[node]] = width - (
                    (suffix ^ other_suffix).bit_length() + 7 >> 3
                )
            node >>= 1
        return run

    for leaf in range(num_leaves):
        winner = sift_up(leaf)
    order, lcps = [], []
    for _ in range(offsets[-1]):
        order.append(head_indices[winner])
        lcps.append(head_lcps[winner])
        head_indices[winner], head_lcps[winner], heads[winner] = next(
            iterators[winner], sentinel
        )
        winner = sift_up(winner)
    return np.array(order, np.int64), np.array(lcps, np.int32)


def _decode_run(
    run: FrontCodedRun, start_index: int, width: int
) -> Iterator[tuple[int, int, bytes]]:
    string, offset = b"", 0
    for index, (lcp, tail_size) in enumerate(
        zip(run.shared.tolist(), run.tail_sizes.tolist()), start_index
    ):
        string = (string[:lcp] + run.tails[offset : offset + tail_size]).ljust(
            width, b"\0"
        )
        offset += tail_size
        yield index, lcp, string
