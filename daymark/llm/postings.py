"""Inverted index for a bounded batch of texts, serialized as a single row."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from daymark.llm.words import DictionaryEncodedWords, lower_and_split

_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Text indices within a row are stored as uint16.
MAX_TEXTS = 1 << 16

SCHEMA = "ids array<long>, lengths array<long>, terms array<string>, holders array<long>, texts binary, counts binary"


@dataclass(frozen=True)
class Postings:
    """Posting lists for a batch of texts.

    For each term, ``holders`` stores its document frequency, ``texts`` the local indices of the texts that
    contain it, and ``counts`` its term frequency in each of them.
    """

    ids: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    holders: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @staticmethod
    def invert(ids: pa.Array, texts: pa.Array) -> Postings:
        """Build an inverted index whose terms are lower-cased runs of letters and digits.

        Texts are ordered by their most frequent term, then by length. This clusters similar texts into the same
        blocks, which tightens the block-max score bounds.
        """
        words = DictionaryEncodedWords.split(texts)
        terms = words.refine(
            DictionaryEncodedWords.of(
                lower_and_split(words.distinct, _TERM_SEPARATOR_PATTERN, " ")
            )
        )
        term_idx, text_idx, term_freqs = terms.frequencies()
        lengths = np.diff(terms.bounds)
        top_term = np.zeros(len(texts), np.int64)
        np.maximum.at(top_term, text_idx, term_freqs << 32 | term_idx)
        order = np.lexsort((lengths, top_term & 0xFFFFFFFF))
        local_ids = np.argsort(order).astype("<u2")[text_idx]
        return Postings(
            ids.to_numpy()[order],
            lengths[order],
            terms.distinct,
            np.bincount(term_idx),
            local_ids,
            term_freqs,
        )

    @staticmethod
    def from_row(row: pa.RecordBatch) -> Postings:
        ids, lengths, doc_freqs = (
            row[name].flatten().to_numpy() for name in ("ids", "lengths", "holders")
        )
        local_ids = np.frombuffer(row["texts"][0].as_py(), "<u2")
        term_freqs = np.frombuffer(row["counts"][0].as_py(), "<u4")
        return Postings(
            ids, lengths, row["terms"].flatten(), doc_freqs, local_ids, term_freqs
        )

    def to_row(self) -> pa.RecordBatch:
        list_fields = {
            "ids": self.ids,
            "lengths": self.lengths,
            "terms": self.terms,
            "holders": self.holders,
        }
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_fields.items()
        }
        binary_columns = {
            "texts": [self.texts.tobytes()],
            "counts": [self.counts.astype("<u4").tobytes()],
        }
        return pa.record_batch(list_columns | binary_columns)
