"""Deficit round-robin scheduling over token queues (Shreedhar and Varghese, SIGCOMM 1995).

In every round, each queue is credited its quantum (its share of one window) and emits as many whole tokens as
its credit covers. The remainder, its deficit, carries over to the next round. Because queues can be split at any
token, the credit after any number of rounds can be computed with one multiplication. A task can therefore resume
the schedule at any point, with exactly the deficits left by the preceding tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from daymark.llm.batches import parent_indices, concat_ranges

# Credit units per token. Fixed-point arithmetic keeps credit bit-identical across tasks.
UNIT = 1 << 16


class Schedule:
    """The order in which queues of the given ``sizes`` emit their tokens.

    When a queue is exhausted, a new phase begins in which the remaining queues share the window by ``weights``.
    Zero-weight queues wait until all others are exhausted, then share the window in proportion to their sizes.
    """

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[float], window: int
    ) -> None:
        self._sizes = np.array(sizes, np.int64)
        first_round = 0
        credit = np.zeros(len(sizes), np.int64)
        phases = []
        while (pending := credit < self._sizes * UNIT).any():
            quanta = compute_quanta(
                np.where(pending, weights, 0), np.where(pending, sizes, 0), window
            )
            phases.append((first_round, credit, quanta))
            active = quanta > 0
            num_rounds = int(
                (-((credit - self._sizes * UNIT)[active] // quanta[active])).min()
            )
            first_round = first_round + num_rounds
            credit = credit + num_rounds * quanta
        phases.append((first_round, credit, np.zeros_like(credit)))
        self._first_rounds, self._credits, self._quanta = map(np.array, zip(*phases))

    def turns(
        self, queue: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split each token range ``start:stop`` of the corresponding ``queue`` into one segment per turn.

        Returns each segment's input range index, offset in the queue, length and offset in the interleaved stream.
        """
        first_round = self._round_of(queue, start)
        round_span = self._round_of(queue, stop - 1) - first_round + 1
        # A queue with a quantum below one token skips rounds, so look up its rounds per token.
        counts = np.minimum(round_span, stop - start)
        range_idx, step = parent_indices(counts), concat_ranges(0, counts)
        rounds = first_round[range_idx] + step
        sparse_idx = np.flatnonzero((counts < round_span)[range_idx])
        rounds[sparse_idx] = self._round_of(
            queue[range_idx[sparse_idx]],
            start[range_idx[sparse_idx]] + step[sparse_idx],
        )
        is_new_turn = (step == 0) | (rounds != np.roll(rounds, 1))
        range_idx, rounds = range_idx[is_new_turn], rounds[is_new_turn]

        served_before = self._served(rounds)
        served_after = self._served(rounds + 1)
        own_queue_idx = np.arange(len(range_idx)), queue[range_idx]
        queue_offset = np.maximum(start[range_idx], served_before[own_queue_idx])
        length = np.minimum(stop[range_idx], served_after[own_queue_idx]) - queue_offset
        is_earlier_queue = np.arange(len(self._sizes)) < queue[range_idx, None]
        stream_offset = (
            np.where(is_earlier_queue, served_after, served_before).sum(axis=1)
            + queue_offset
            - served_before[own_queue_idx]
        )
        return tuple(
            column[length > 0]
            for column in (range_idx, queue_offset, length, stream_offset)
        )

    def _served(self, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before each of the given rounds."""
        phase = np.searchsorted(self._first_rounds, rounds, side="right") - 1
        credit = (
            self._credits[phase]
            + (rounds - self._first_rounds[phase])[:, None] * self._quanta[phase]
        )
        return np.minimum(credit // UNIT, self._sizes)

    def _round_of(self, queue: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
        """Return, for each token, the first round in which its queue has enough credit to emit it."""
        required_credit = (token_offsets + 1) * UNIT
        phase = (self._credits[:, queue] < required_credit).sum(axis=0) - 1
        return (
            self._first_rounds[phase]
            + (required_credit - 1 - self._credits[phase, queue])
            // self._quanta[phase, queue]
        )


def compute_quanta(weights: np.ndarray, sizes: np.ndarray, window: int) -> np.ndarray:
    """Allocate one window's credit in proportion to ``weights`` (or ``sizes`` if all weights are zero), rounding up."""
    shares = [
        Fraction(share) for share in (weights if weights.any() else sizes).tolist()
    ]
    total = sum(shares)
    return np.array(
        [math.ceil(window * UNIT * share / total) for share in shares], np.int64
    )
