"""Word shingles and their SuperMinHash signatures (Ertl, 2017)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from daymark.llm.batches import sizes_to_offsets, parent_indices, concat_ranges, mix64
from daymark.llm.words import DictionaryEncodedWords

MAX_SLOTS = 255

_EMPTY_SLOT = np.uint64(2**64 - 1)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``shingle_size``-word shingles as a ragged array of sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A shorter text yields one shingle, or none without words.
    """
    words = DictionaryEncodedWords.split(pc.ascii_lower(texts))
    vocab = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that its shingles do not extend into the next text.
    starts = words.bounds[:-1] + shingle_size * np.arange(len(word_counts))
    padded = np.zeros(len(words.codes) + shingle_size * len(word_counts), np.uint64)
    padded[concat_ranges(starts, word_counts)] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64
    )[words.codes]

    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingle_starts = concat_ranges(starts, shingle_counts)
    offsets = sizes_to_offsets(shingle_counts)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for pos in range(shingle_size):
        hashes = mix64(hashes + padded[shingle_starts + pos])
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]


def super_minhash(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute a signature per set in a ragged array. Slots match with probability equal to the Jaccard similarity.

    Each element permutes the slots with a Fisher-Yates shuffle; its candidate value for the ``j``-th slot is ``j`` plus
    a random fraction. One element is thus unlikely to be the minimum in many slots, giving lower variance than MinHash.
    A set exits early once all its slots are filled, as later values cannot be smaller. Large sets need only one step.
    """
    set_ids = parent_indices(np.diff(offsets))
    signatures = np.full((len(offsets) - 1, num_slots), _EMPTY_SLOT)
    is_active = np.diff(offsets) > 0
    for step in range(num_slots):
        random_bits = mix64(elements + np.uint64(step * _GOLDEN_RATIO % 2**64))
        swap_index = step + ((random_bits >> 32) * (num_slots - step) >> 32).astype(
            np.int64
        )
        if step:
            slot = perms[perm_starts + swap_index]
            perms[perm_starts + swap_index] = perms[perm_starts + step]
        else:
            slot = swap_index
        np.minimum.at(
            signatures.ravel(),
            set_ids * num_slots + slot,
            np.uint64(step << 56) | mix64(random_bits) >> 8,
        )

        is_active[is_active] = signatures[is_active].max(axis=1) == _EMPTY_SLOT
        active_indices = np.flatnonzero(is_active[set_ids])
        if not len(active_indices):
            break
        elements = elements[active_indices]
        set_ids = set_ids[active_indices]
        if step:
            perm_starts = perm_starts[active_indices]
        else:
            # Only elements still active after the first step need their slot permutations materialized.
            perms = np.tile(np.arange(num_slots, dtype=np.uint8), len(set_ids))
            perm_starts = np.arange(len(set_ids)) * num_slots
            perms[perm_starts + swap_index[active_indices]] = 0
    return signatures
