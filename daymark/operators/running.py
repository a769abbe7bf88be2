"""Running counts and means in ``(day, id)`` order, and their final values over the fit rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    when,
)

from daymark.functions.statistics import ROW_COUNT
from daymark.operators.columns import (
    FEATURE,
    VALUE,
    add_columns,
    unpivot_values,
    union_all,
)
from daymark.operators.lookup import Lookup, attach, join_side_tables
from daymark.operators.ordering import (
    SLICE,
    add_row_numbers,
    slice_by_time,
    merge_small_group_slices,
    add_prefix_sums,
)
from daymark.operators.tallies import aggregate_by_value


def add_running_counts(
    rows: DataFrame,
    columns: Sequence[str],
    output_pattern: str,
    day: str,
    row_id: str,
    is_fit_row: Column,
) -> DataFrame:
    """For each column, add the count of preceding fit rows with the same value.

    Non-fit rows get the column's ``max_running_counts`` result regardless of their own value.
    ``output_pattern`` is a format string such as ``"{}_nth"``.
    """
    fit_rows = rows.filter(is_fit_row)
    sliced = slice_by_time(fit_rows.select(row_id, day, *columns), day, row_id)
    unpivoted = unpivot_values(sliced, columns, [row_id, day, SLICE])
    numbered = add_row_numbers(
        merge_small_group_slices(unpivoted, [VALUE, FEATURE]),
        [VALUE, FEATURE],
        [day, row_id],
        ROW_COUNT,
    )
    # An input row's unpivoted records are spread across tasks, so partial aggregation would only widen the shuffle rows.
    per_row = (
        numbered.repartition(row_id)
        .groupBy(row_id)
        .agg(
            *(
                F.max(when(col(FEATURE) == name, col(ROW_COUNT))).alias(
                    output_pattern.format(name)
                )
                for name in columns
            )
        )
    )
    max_counts = max_running_counts(fit_rows, columns, output_pattern)
    output_exprs = {
        name: when(is_fit_row, col(name)).otherwise(count)
        for name, count in max_counts.items()
    }
    return join_side_tables(rows, [per_row], [row_id]).withColumns(output_exprs)


def max_running_counts(
    fit_rows: DataFrame, columns: Sequence[str], output_pattern: str
) -> dict[str, int | None]:
    """Return each column's maximum running count: the count of its most frequent value minus one."""
    max_counts = dict(
        aggregate_by_value(fit_rows, columns)
        .groupBy(FEATURE)
        .agg(F.max(ROW_COUNT) - 1)
        .collect()
    )
    return {output_pattern.format(name): max_counts.get(name) for name in columns}


def add_running_mean(
    rows: DataFrame,
    keys: Sequence[str],
    measure: str,
    output: str,
    day: str,
    row_id: str,
    is_fit_row: Column,
) -> DataFrame:
    """Add the running mean of ``measure`` over each key's fit rows, including the current row.

    A null measure yields null and counts as zero for later rows. Non-fit rows get their key's value from
    ``last_running_means``. Rows with a null key get null.
    """
    is_eligible = coalesce(is_fit_row & _all_not_null(keys), lit(False))
    sliced = merge_small_group_slices(
        slice_by_time(rows.filter(is_eligible), day, row_id), keys
    )
    totals = add_prefix_sums(
        sliced, keys, [day, row_id], {"_sum": col(measure), "_rows": lit(1)}
    )
    mean = (col("_sum") + col(measure)) / (col("_rows") + 1)
    with_last_mean = attach(
        rows.filter(~is_eligible),
        last_running_means(rows.filter(is_fit_row), keys, measure, output, day, row_id),
    )
    return union_all(
        [add_columns(totals, {output: mean}).drop("_sum", "_rows"), with_last_mean]
    )


def last_running_means(
    fit_rows: DataFrame,
    keys: Sequence[str],
    measure: str,
    output: str,
    day: str,
    row_id: str,
) -> Lookup:
    """Build a lookup of the running mean at each key's last fit row, using only aggregations.

    The mean is null if that row's measure is null.
    """
    per_day = (
        fit_rows.filter(_all_not_null(keys))
        .groupBy(*keys, day)
        .agg(
            F.sum(measure).alias("_sum"),
            F.count("*").alias("_rows"),
            max_by(isnull(measure), row_id).alias("_gap"),
        )
    )
    last_means = per_day.groupBy(*keys).agg(
        when(~max_by("_gap", day), F.sum("_sum") / F.sum("_rows")).alias(output)
    )
    return Lookup.by_columns(last_means, keys)


def _all_not_null(keys: Sequence[str]) -> Column:
    return least(lit(True), *map(isnotnull, keys))
