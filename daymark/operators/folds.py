"""Validation splits. Each adds a column, and none depends on how the rows are stored or partitioned."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    lit,
    pmod,
    shiftleft,
    shiftright,
    when,
)

from daymark.functions.keys import shuffle_key
from daymark.layout import SPLIT, TEST, TRAIN, VALID
from daymark.operators.columns import add_columns, union_all
from daymark.operators.ordering import SLICE, add_chronological_index, add_row_numbers
from daymark.runtime import get_shuffle_partitions

FOLD = "fold"
NEVER_HELD_OUT = -1
FIT_HALF, HOLDOUT_HALF = "fit", "holdout"

MAX_DAYS = 10_000

_POSITION = "_position"
_RANDOM_KEY = "_draw"


def split_by_time(
    labelled_df: DataFrame,
    day_col: str,
    valid_day: int,
    test_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``split``: ``valid`` on ``valid_day`` and ``train`` otherwise. Rows of ``test_df`` are appended as ``test``."""
    split_df = labelled_df.withColumn(
        SPLIT, when(col(day_col) == valid_day, VALID).otherwise(TRAIN)
    )
    return (
        split_df
        if test_df is None
        else union_all([split_df, test_df.withColumn(SPLIT, lit(TEST))])
    )


def is_train() -> Column:
    return col(SPLIT) == TRAIN


def is_labelled() -> Column:
    """Return a predicate matching rows in the train or valid split."""
    return col(SPLIT) != TEST


def assign_day_folds(
    df: DataFrame, day_col: str, fold_counts: Mapping[str, int]
) -> DataFrame:
    """Add balanced folds grouped by day; ``fold_counts`` maps each output column to its number of folds.

    Days are sorted by descending row count, latest first on ties, and each is assigned to the currently smallest fold.
    """
    day_counts = df.dropna(subset=[day_col]).groupBy(day_col).count().take(MAX_DAYS + 1)
    if len(day_counts) > MAX_DAYS:
        raise ValueError(
            f"{day_col} has more than {MAX_DAYS} values, so it is no day column"
        )
    days_by_size = sorted(((count, day) for day, count in day_counts), reverse=True)

    columns = {}
    for output_col, n_folds in fold_counts.items():
        map_args = (
            lit(item)
            for pair in _assign_days_greedily(days_by_size, n_folds)
            for item in pair
        )
        columns[output_col] = (
            create_map(*map_args)[col(day_col)] if day_counts else lit(None).cast("int")
        )
    return add_columns(df, columns)


def assign_stratified_folds(
    df: DataFrame,
    label_col: str,
    id_col: str,
    n_folds: int,
    seed: int,
    output_col: str = FOLD,
) -> DataFrame:
    """Add random folds whose sizes differ by at most one, overall and within each class of the 0/1 label.

    Rows are sorted by label, ordered randomly within each class, and assigned to folds round-robin.
    """
    # The hash is uniformly distributed, so its leading bits give evenly sized slices.
    bits = get_shuffle_partitions(df.sparkSession).bit_length() + 2
    keyed_df = df.withColumn(_RANDOM_KEY, shuffle_key(id_col, seed))
    sliced_df = keyed_df.withColumn(
        SLICE,
        shiftleft(col(label_col).cast("bigint"), bits)
        + shiftright(_RANDOM_KEY, 64 - bits),
    )
    numbered_df = add_row_numbers(sliced_df, [], [_RANDOM_KEY, id_col], _POSITION)
    return add_columns(
        numbered_df, {output_col: pmod(_POSITION, lit(n_folds)).cast("int")}
    ).drop(_RANDOM_KEY, _POSITION)


def assign_random_halves(
    df: DataFrame, id_col: str, seed: int, output_col: str = "half"
) -> DataFrame:
    """Add a random split into exactly equal ``fit`` and ``holdout`` halves; any leftover row goes to ``holdout``.

    The median hash of the unique id is found in a few scans. Each row is then assigned by comparing its own hash
    with the median, which avoids shuffling the rows.
    """
    random_key = shuffle_key(id_col, seed)
    median = _find_median_key(df.select(random_key.alias(_RANDOM_KEY)))
    return add_columns(
        df, {output_col: when(random_key < median, FIT_HALF).otherwise(HOLDOUT_HALF)}
    )


def assign_time_folds(
    df: DataFrame, day_col: str, id_col: str, n_folds: int
) -> DataFrame:
    """Add backtest folds: the last ``n_folds`` of ``n_folds + 1`` equal blocks in ``(day_col, id_col)`` order.

    Earlier rows get fold -1. ``n_fit`` is the number of rows before the fold, which are available for training.
    """
    n_rows = df.count()
    fold_size = n_rows // (n_folds + 1)
    first_fold_start = n_rows - n_folds * fold_size
    fold = expr(
        f"IF({_POSITION} >= {first_fold_start}, ({_POSITION} - {first_fold_start}) DIV {max(fold_size, 1)}, NULL)"
    )
    columns = {
        FOLD: coalesce(fold.cast("int"), lit(NEVER_HELD_OUT)),
        "n_fit": first_fold_start + fold * fold_size,
    }
    return add_columns(
        add_chronological_index(df, day_col, id_col, _POSITION), columns
    ).drop(_POSITION)


def _assign_days_greedily(
    days_by_size: Sequence[tuple[int, object]], n_folds: int
) -> list[tuple[object, int]]:
    fold_heap = [(0, fold) for fold in range(n_folds)]
    assignments = []
    for day_size, day in days_by_size:
        fold_size, fold = fold_heap[0]
        heapq.heapreplace(fold_heap, (fold_size + day_size, fold))
        assignments.append((day, fold))
    return assignments


def _find_median_key(keys_df: DataFrame) -> int:
    """Find a threshold with half the keys below it by radix selection, counting at most 8,192 buckets per scan."""
    remaining_rank, threshold = None, 0
    for shift in (51, 38, 25, 12, 0):
        leading_bits = shiftright(_RANDOM_KEY, shift)
        bucket_counts = sorted(keys_df.groupBy(leading_bits).count().collect())
        if remaining_rank is None:
            remaining_rank = sum(count for _, count in bucket_counts) // 2
        for prefix, count in bucket_counts:
            if remaining_rank < count:
                keys_df = keys_df.filter(leading_bits == prefix)
                threshold = prefix << shift
                break
            remaining_rank -= count
        if remaining_rank == 0:
            break
    return threshold
