"""Distributed row numbering and prefix sums over groups of any size.

A standard window sorts an entire group in one task. These operators split each group into ordered slices and sum
each slice independently. Only the slice totals are combined, to compute each slice's starting offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    spark_partition_id,
    when,
    zeroifnull,
)

from daymark.operators.lookup import Lookup, attach
from daymark.operators.sketches import MIN_RANK_ERROR, approx_quantile_edges
from daymark.operators.skew import NUM_SALTS, find_hot_keys, add_num_salts
from daymark.runtime import materialize, get_shuffle_partitions, materialize_as_parquet

SLICE = "_slice"

_POSITION = "_place"
_TASK_SIZED = "task_sized"


def slice_by_range(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition rows by ``keys`` into slices of similar size, regardless of the key distribution.

    Range boundaries are resampled on every execution, so the result is materialized. Best suited to aggregated data.
    """
    sliced = rows.repartitionByRange(*keys).withColumn(SLICE, spark_partition_id())
    return materialize(sliced).withMetadata(SLICE, {_TASK_SIZED: True})


def slice_by_time(rows: DataFrame, day: str, row_id: str) -> DataFrame:
    """Assign slice ids in ``(day, row_id)`` order, without shuffling or materializing the rows.

    Days are split at quantiles of the numeric id, so a slice is no larger than a shuffle partition even if
    one day contains all rows. The quantiles only affect load balancing, not results.
    """
    num_buckets = max(get_shuffle_partitions(rows.sparkSession), 2)
    edges = approx_quantile_edges(
        rows, [row_id], num_buckets, max(0.5 / num_buckets, MIN_RANK_ERROR)
    ).collect()
    splits = [
        float("-inf"),
        *sorted({row["edge"] or 0.0 for row in edges}),
        float("inf"),
    ]
    bucketed = Bucketizer(splits=splits, inputCol=row_id, outputCol=SLICE).transform(
        rows
    )
    return bucketed.withColumn(
        SLICE, shiftleft(col(day).cast("bigint"), 32) + col(SLICE).cast("bigint")
    )


def merge_small_group_slices(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge the slices of each group that fits in one task, to reduce the number of slice offsets to join."""
    key = [col(name) for name in by]
    with_num_salts = add_num_salts(rows, key, find_hot_keys(rows, key))
    return with_num_salts.withColumn(
        SLICE, when(col(NUM_SALTS) > 1, col(SLICE)).otherwise(0)
    ).drop(NUM_SALTS)


def add_prefix_sums(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Add the exclusive prefix sum of each expression within its group. The first row of a group gets 0.

    ``rows`` must come from one of the ``slice_*`` functions or have its own ``SLICE`` column that is non-decreasing
    in ``order`` within each group. Null is a valid group key.
    """
    slice_key = [*by, SLICE]
    slice_totals = rows.groupBy(*slice_key).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    slice_window = _preceding_rows(Window.partitionBy(*by).orderBy(SLICE))
    offsets = slice_totals.withColumns(
        {name: F.sum(name).over(slice_window) for name in exprs}
    )
    with_offsets = attach(
        rows,
        Lookup.by_columns(offsets.dropna(how="all", subset=list(exprs)), slice_key),
    )
    if rows.schema[SLICE].metadata.get(_TASK_SIZED):
        # With so few slices, hash partitioning would put several in one task and leave other tasks idle.
        with_offsets = with_offsets.repartitionById(
            get_shuffle_partitions(rows.sparkSession), SLICE
        )

    row_window = _preceding_rows(Window.partitionBy(*slice_key).orderBy(*order))
    return with_offsets.withColumns(
        {
            name: zeroifnull(name) + zeroifnull(F.sum(expr).over(row_window))
            for name, expr in exprs.items()
        }
    ).drop(SLICE)


def add_row_numbers(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], output: str
) -> DataFrame:
    """Add zero-based row numbers within each group, sorted by ``order``. The input must already be sliced."""
    return add_prefix_sums(rows, by, order, {output: lit(1)})


def number_by_range(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], output: str
) -> DataFrame:
    """Combine ``slice_by_range`` and ``add_row_numbers`` in one shuffle by sorting and numbering within partitions."""
    sort_keys, slice_key = [*by, *order], [*by, SLICE]
    position_exprs = {
        SLICE: spark_partition_id(),
        _POSITION: monotonically_increasing_id(),
    }
    materialized = materialize_as_parquet(
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(position_exprs)
    )
    slice_stats = materialized.groupBy(*slice_key).agg(
        count("*").alias(output), F.min(_POSITION).alias(_POSITION)
    )
    preceding_count = zeroifnull(
        F.sum(output).over(_preceding_rows(Window.partitionBy(*by).orderBy(SLICE)))
    )
    offsets = Lookup.by_columns(
        slice_stats.select(
            *slice_key, (preceding_count - col(_POSITION)).alias(output)
        ),
        slice_key,
    )
    return (
        attach(materialized, offsets)
        .withColumn(output, col(output) + col(_POSITION))
        .drop(SLICE, _POSITION)
    )


def add_chronological_index(
    rows: DataFrame, day: str, row_id: str, output: str = "row_index"
) -> DataFrame:
    """Add a global zero-based row index ordered by day, then id."""
    return add_row_numbers(slice_by_time(rows, day, row_id), [], [row_id], output)


def get_last_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, sorted by ``order``.

    Spark keeps only one row per key in each task before the shuffle, so hot keys do not cause skew.
    """
    latest_first = Window.partitionBy(*keys).orderBy(
        *(desc(column) for column in order)
    )
    return (
        rows.withColumn(_POSITION, row_number().over(latest_first))
        .filter(col(_POSITION) == 1)
        .drop(_POSITION)
    )


def rank_report(report: DataFrame, order: Sequence[Column], top_n: int) -> DataFrame:
    """Return the first ``top_n`` rows of a report sorted by ``order``, with a one-based ``rank`` column."""
    return (
        report.orderBy(*order)
        .limit(top_n)
        .withColumn("rank", row_number().over(Window.orderBy(*order)))
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
