"""Dictionary-encode the words in a batch of texts so that per-word operations run once per distinct word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daymark.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    byte_lengths,
    to_ragged_bytes,
    parent_indices,
    count_unique,
)


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """Tokenized texts, where text ``i`` consists of the words ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(word_lists: pa.ListArray) -> DictionaryEncodedWords:
        """Encode one list of words per text, dropping empty words."""
        words = word_lists.flatten()
        offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
        is_empty = byte_lengths(words) == 0
        if is_empty.any():
            words = words.filter(~is_empty)
            offsets = offsets - np.searchsorted(np.flatnonzero(is_empty), offsets)
        encoded = words.dictionary_encode()
        return DictionaryEncodedWords(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )

    @staticmethod
    def split(texts: pa.Array) -> DictionaryEncodedWords:
        """Split texts on ASCII whitespace (space and code points 9 to 13)."""
        return DictionaryEncodedWords.of(pc.ascii_split_whitespace(texts))

    def spell(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given a ragged array with one entry per distinct word, concatenate the entries for each text's words."""
        data, word_offsets = to_ragged_bytes(
            to_binary_array(values, offsets).take(self.codes)
        )
        return data.view(values.dtype), word_offsets[self.bounds] // values.itemsize

    def refine(self, subwords: DictionaryEncodedWords) -> DictionaryEncodedWords:
        """Replace each word with its subwords; ``subwords`` has one text per distinct word."""
        return DictionaryEncodedWords(
            subwords.distinct, *self.spell(subwords.codes, subwords.bounds)
        )

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text term frequencies as ``(code, text index, count)`` arrays, sorted by code and then text."""
        keys, counts = count_unique(
            self.codes.astype(np.int64) << 32 | parent_indices(np.diff(self.bounds))
        )
        return keys >> 32, keys & 0xFFFFFFFF, counts


def lower_and_split(words: pa.Array, pattern: str, replacement: str) -> pa.ListArray:
    """Lowercase each word, replace matches of the RE2 ``pattern``, and split the result on ASCII whitespace."""
    return pc.ascii_split_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(words), pattern, replacement)
    )
