"""Byte-pair encoding (BPE) merges, using a priority queue of merge ranks over a doubly linked list of symbols.

Every adjacent pair with a merge rule is queued by rank and position. The lowest entry is popped; if an earlier merge
has changed either symbol, the entry is stale and skipped. Otherwise the right symbol is unlinked and the merged
symbol's two new pairs are queued.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pandas as pd

from daymark.llm.batches import sizes_to_offsets, parent_indices, concat_ranges

_NO_SYMBOL = -1
_POSITION_BITS = 6
_MAX_VECTORIZED_LENGTH = (1 << _POSITION_BITS) - 2
_NO_ENTRY = np.uint32((1 << 32) - (1 << _POSITION_BITS))
_WORDS_PER_BATCH = 8192


class MergeRules:
    """A vocabulary's BPE merge rules as ``(left id, right id, merged id)``, in ascending rank order."""

    def __init__(self, rules: Iterable[tuple[int, int, int]]) -> None:
        left, right, merged = np.array(list(rules), np.int64).reshape(-1, 3).T
        pairs = left << 32 | right
        is_last_occurrence = ~pd.Index(pairs).duplicated(keep="last")
        self._pairs = pairs[is_last_occurrence]
        self._merged = merged[is_last_occurrence]
        self._ranks = pd.Index(self._pairs)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word in a ragged array until no rule applies."""
        symbols = symbols.astype(np.int64)
        sizes = np.diff(offsets)
        short_words = np.flatnonzero((sizes > 1) & (sizes <= _MAX_VECTORIZED_LENGTH))
        short_words = short_words[
            np.argsort(sizes[short_words].astype(np.uint8), kind="stable")
        ]
        for start in range(0, len(short_words), _WORDS_PER_BATCH):
            words = short_words[start : start + _WORDS_PER_BATCH]
            positions = concat_ranges(offsets[words], sizes[words])
            symbols[positions] = self._merge_in_step(symbols[positions], sizes[words])
        for word in np.flatnonzero(sizes > _MAX_VECTORIZED_LENGTH):
            positions = slice(offsets[word], offsets[word + 1])
            symbols[positions] = self._merge_one(symbols[positions].tolist())
        has_symbol = symbols != _NO_SYMBOL
        return symbols[has_symbol].astype("<u4"), sizes_to_offsets(has_symbol)[offsets]

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_one(self, word: list[int]) -> list[int]:
        """Merge one word of any length in O(n log n) with a binary heap. Unlinked positions hold ``_NO_SYMBOL``."""
        symbols = [_NO_SYMBOL, *word, _NO_SYMBOL]
        prev_pos = list(range(-1, len(word) + 1))
        next_pos = list(range(1, len(word) + 3))
        queue: list[tuple[int, int, int]] = []

        def push(pos: int) -> None:
            pair = symbols[pos] << 32 | symbols[next_pos[pos]]
            if pair in self._rank_of:
                heapq.heappush(queue, (self._rank_of[pair], pos, pair))

        for pos in range(1, len(word)):
            push(pos)
        while queue:
            rank, left, pair = heapq.heappop(queue)
            right = next_pos[left]
            if symbols[left] << 32 | symbols[right] != pair:
                continue
            symbols[left], symbols[right] = int(self._merged[rank]), _NO_SYMBOL
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            push(prev_pos[left])
            push(left)
        return symbols[1:-1]

    def _merge_in_step(self, flat_symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Vectorized ``_merge_one`` for a batch of short words. Each iteration pops one entry from every word's queue.

        Each word is a matrix column, padded with an empty cell at both ends. Its queue has one slot per cell, holding
        a packed ``(rank, position)``. With so few slots, a linear scan finds the minimum faster than a heap.
        """
        width, height = len(sizes), int(sizes.max()) + 2
        cells = concat_ranges(1, sizes) * width + parent_indices(sizes)
        symbols = np.full(height * width, _NO_SYMBOL)
        symbols[cells] = flat_symbols
        prev_pos = np.arange(-width, (height - 1) * width)
        next_pos = np.arange(width, (height + 1) * width)
        queue = np.full(height * width, _NO_ENTRY)

        def push(positions: np.ndarray) -> None:
            # A pair without a rule has rank -1, which wraps around to _NO_ENTRY.
            ranks = self._ranks.get_indexer(
                symbols[positions] << 32 | symbols[next_pos[positions]]
            )
            queue[positions] = (ranks << _POSITION_BITS | positions // width).astype(
                np.uint32
            )

        push(cells)
        while True:
            min_entries = queue.reshape(height, width).min(axis=0)
            active_words = np.flatnonzero(min_entries < _NO_ENTRY)
            if not len(active_words):
                return symbols[cells]
            entry = min_entries[active_words].astype(np.int64)
            rank = entry >> _POSITION_BITS
            left = (entry & (1 << _POSITION_BITS) - 1) * width + active_words
            queue[left] = _NO_ENTRY
            valid_indices = np.flatnonzero(
                symbols[left] << 32 | symbols[next_pos[left]] == self._pairs[rank]
            )
            rank = rank[valid_indices]
            left = left[valid_indices]
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged[rank], _NO_SYMBOL
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            push(np.concatenate([prev_pos[left], left]))
