"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent n-grams of one to three characters, sorted by descending frequency with ties broken
alphabetically. N-grams are extracted from lowercased runs of letters, padded with a space on each side. Each text is
assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    col,
    collect_list,
    desc,
    sort_array,
    struct,
)

from daymark.llm.batches import (
    split_batches_by_size,
    byte_lengths,
    chunk_slices,
    concat_ranges,
    run_starts,
    count_unique,
)
from daymark.llm.frames import (
    map_batches,
    configure_workers,
    top_per_group,
    sanitized_text,
)

UNDETERMINED = "und"

# Profiles are collected to the driver and sent to every task, so their number is capped.
MAX_LANGUAGES = 2000

Profiles = Mapping[str, Sequence[str]]

_CHUNK_CHARACTERS = 1 << 20
_CHARACTER_BITS = 21


def learn_profiles(docs: DataFrame, size: int = 400) -> Profiles:
    """Build a profile of the top ``size`` n-grams for each ``lang``, using the full text of all its documents.

    Rows with a null ``lang`` or no letters are ignored. Duplicate rows are counted each time they occur.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(
            batches, "text", 4 * _CHUNK_CHARACTERS, row_cost=2048
        ):
            languages = batch["lang"].dictionary_encode()
            language_ids, grams, gram_counts = _count_ngrams(
                batch["text"], languages.indices.to_numpy()
            )
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(language_ids),
                    "gram": grams,
                    "count": gram_counts,
                }
            )

    labelled = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitized_text()
    )
    partial_counts = map_batches(
        labelled, count_batches, "lang string, gram long, count long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ranked = top_per_group(counts, "lang", [desc("count"), asc("gram")], size)
    profiles = ranked.groupBy("lang").agg(
        sort_array(collect_list(struct("rank", "gram")))["gram"]
    )
    profile_rows = profiles.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    return {
        language: [_unpack_ngram(gram) for gram in grams]
        for language, grams in profile_rows
    }


def identify_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns based only on the text, replacing any existing columns of those names.

    The score is ``1 - distance / max_distance``. Ties are broken alphabetically by language. Rows get ``und`` and
    a score of 0 if the text is null or has no letters, or if ``profiles`` is empty.
    """
    prediction = _nearest_language(docs.sparkSession, profiles)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, profiles: Profiles, min_score: float = 0.1
) -> DataFrame:
    """Return the unmodified rows whose text contains letters and scores at least ``min_score`` for some language.

    The default threshold drops text that has almost no overlap with any profile, such as text in another script.
    """
    prediction = _nearest_language(docs.sparkSession, profiles)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _nearest_language(spark: SparkSession, profiles: Profiles) -> Column:
    configure_workers(spark)
    languages = sorted(profiles)
    profile_indexes = [
        pd.Index(
            [_pack_ngram(*map(ord, gram)) for gram in profiles[lang]], dtype=np.int64
        )
        for lang in languages
    ]
    size = max(map(len, profile_indexes), default=1)
    labels = pa.array([*languages, UNDETERMINED])

    def predict_chunk(texts: pa.Array) -> pa.Array:
        text_ids, text_ranks, codes, grams = _text_profiles(texts, size)
        max_distances = np.bincount(text_ids, minlength=len(texts)) * size
        best_labels = np.full(len(texts), len(languages))
        best_scores = np.full(len(texts), -1.0)
        for language_id, profile in enumerate(profile_indexes):
            profile_ranks = profile.get_indexer(grams)[codes]
            distances = np.bincount(
                text_ids,
                np.where(profile_ranks < 0, size, np.abs(profile_ranks - text_ranks)),
                len(texts),
            )
            scores = 1 - distances / np.maximum(max_distances, 1)
            is_better = (scores > best_scores) & (max_distances > 0)
            best_labels[is_better], best_scores[is_better] = (
                language_id,
                scores[is_better],
            )
        return pa.StructArray.from_arrays(
            [labels.take(best_labels), np.maximum(best_scores, 0)],
            ["lang_pred", "score"],
        )

    @arrow_udf("lang_pred string, score double")
    def nearest_language(texts: pa.Array) -> pa.Array:
        chunks = chunk_slices(byte_lengths(texts) + 512, _CHUNK_CHARACTERS // 2)
        return pa.concat_arrays([predict_chunk(texts[chunk]) for chunk in chunks])

    return nearest_language(sanitized_text())


def _text_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the profiles of all texts as ``(text index, rank, code)`` arrays, plus the n-grams the codes index."""
    text_ids, grams, counts = _count_ngrams(
        texts, np.arange(len(texts), dtype=np.int32)
    )
    codes, unique_grams = pd.factorize(grams, sort=True)
    max_count = int(counts.max(initial=1))
    vocab_size = max(len(unique_grams), 1)
    keys = np.sort((text_ids * max_count + max_count - counts) * vocab_size + codes)
    grams_per_text = np.bincount(text_ids, minlength=len(texts))
    profile_sizes = np.minimum(grams_per_text, size)
    keys = keys[
        concat_ranges(np.cumsum(grams_per_text) - grams_per_text, profile_sizes)
    ]
    return (
        keys // (max_count * vocab_size),
        concat_ranges(0, profile_sizes),
        keys % vocab_size,
        unique_grams,
    )


def _count_ngrams(
    texts: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the n-grams in each group's texts and return ``(group, packed n-gram, count)`` arrays.

    Only trigrams are sorted. Shorter n-grams are their prefixes, so they are counted by summing adjacent entries.
    """
    lowered = pc.utf8_lower(texts)
    code_points = np.frombuffer(
        f" {'  '.join(lowered.to_pylist())}   ".encode("utf-32-le"), np.uint32
    )
    letters = [
        cp
        for cp in np.flatnonzero(np.bincount(code_points)).tolist()
        if chr(cp).isalpha()
    ]
    alphabet = np.array([ord(" "), *letters])
    digit_lookup = np.zeros(code_points.max() + 1, np.int32)
    digit_lookup[alphabet] = np.arange(len(alphabet))
    char_groups = np.repeat(groups, pc.utf8_length(lowered).to_numpy() + 2)

    base = len(alphabet)
    keys, counts = _count_trigrams(digit_lookup[code_points], char_groups, base)
    results = []
    for length in (3, 2, 1):
        group, digits = keys, []
        for _ in range(length):
            quotient = group // base
            group, digits = quotient, [group - quotient * base, *digits]
        in_word = np.flatnonzero(digits[1] if length == 3 else sum(digits))
        results.append(
            (
                group[in_word],
                _pack_ngram(*(alphabet[digit[in_word]] for digit in digits)),
                counts[in_word],
            )
        )
        keys, counts = _sum_by_key(keys // base, counts)
    return tuple(np.concatenate(column) for column in zip(*results))


def _count_trigrams(
    digits: np.ndarray, groups: np.ndarray, base: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each group's trigrams, encoded as integers in ``base``. Works in chunks so long texts fit in memory."""
    partial_counts = []
    for start in range(0, len(groups), _CHUNK_CHARACTERS):
        keys = groups[start : start + _CHUNK_CHARACTERS].astype(np.int64)
        for offset in range(start, start + 3):
            keys *= base
            keys += digits[offset : offset + len(keys)]
        partial_counts.append(count_unique(keys))
    keys, counts = (np.concatenate(column) for column in zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    return _sum_by_key(keys[order], counts[order])


def _sum_by_key(
    sorted_keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = run_starts(sorted_keys)
    return sorted_keys[starts], np.add.reduceat(counts, starts)


def _pack_ngram(*code_points: np.ndarray | int) -> np.ndarray | int:
    """Pack up to three code points into one integer, preserving lexicographic order."""
    return sum(cp << _CHARACTER_BITS * (2 - pos) for pos, cp in enumerate(code_points))


def _unpack_ngram(gram: int) -> str:
    code_points = (
        gram >> _CHARACTER_BITS * pos & (1 << _CHARACTER_BITS) - 1 for pos in (2, 1, 0)
    )
    return "".join(chr(cp) for cp in code_points if cp)
