"""Row counts and label statistics per category value: the aggregation shared by all count and target encoders."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from daymark.functions.statistics import ROW_COUNT, label_count_name, label_sum_name
from daymark.operators.columns import FEATURE, VALUE, unpivot_values

_COUNTED = "_counted"


def count_and_sum_exprs(labels: Sequence[str], count_col: str = "*") -> list[Column]:
    """Build aggregate expressions for the row count and each label's count and sum, which ignore null labels."""
    per_label = (
        (
            count(label).alias(label_count_name(label)),
            F.sum(label).alias(label_sum_name(label)),
        )
        for label in labels
    )
    return [
        count(count_col).alias(ROW_COUNT),
        *(aggregate for pair in per_label for aggregate in pair),
    ]


def sum_exprs(names: Sequence[str]) -> list[Column]:
    """Build a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def aggregate_by_value(
    rows: DataFrame,
    columns: Sequence[str],
    labels: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute counts and label sums per ``feature``, ``value`` (including null) and ``by``, for all columns in one scan.

    Partial aggregation runs before the shuffle, so frequent values cost no more than rare ones.
    """
    unpivoted = unpivot_values(rows, columns, [*by, *labels])
    return unpivoted.groupBy(FEATURE, VALUE, *by).agg(*count_and_sum_exprs(labels))


def value_counts(
    rows: DataFrame, columns: Sequence[str], drop_null: bool = False
) -> DataFrame:
    """Return the row count ``n`` and its ``share`` of all rows for each ``feature`` and ``value``."""
    counts = aggregate_by_value(rows, columns).withColumn(
        "share", col(ROW_COUNT) / rows.agg(count("*")).scalar()
    )
    return counts.dropna(subset=[VALUE]) if drop_null else counts


@dataclass(frozen=True)
class GroupedAggregates:
    """Counts and label sums per ``group``, such as a day or fold: by category value (``own``) and in total (``overall``)."""

    own: DataFrame
    overall: DataFrame
    group: str

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        group: str,
        labels: Sequence[str],
        counted: Column | None = None,
    ) -> GroupedAggregates:
        """Aggregate the rows matching ``counted``, by default all rows with a non-null group.

        Rows excluded by ``counted`` do not affect the aggregates, but their value and group still appear in the
        output so that they can be encoded.
        """
        unpivoted = unpivot_values(
            _mask_uncounted_rows(rows, group, columns, labels, counted),
            columns,
            [group, _COUNTED, *labels],
        )
        per_value = unpivoted.groupBy(FEATURE, VALUE, group).agg(
            *count_and_sum_exprs(labels, _COUNTED)
        )
        return cls(per_value, aggregate_by_group(rows, group, labels, counted), group)

    @classmethod
    def of_stored(
        cls, per_value: DataFrame, group: str, any_feature: str
    ) -> GroupedAggregates:
        """Build from stored per-value aggregates. Every feature covers all rows, so any one gives the overall totals."""
        agg_cols = [
            name for name in per_value.columns if name not in (FEATURE, VALUE, group)
        ]
        return cls(
            per_value,
            per_value.filter(col(FEATURE) == any_feature)
            .groupBy(group)
            .agg(*sum_exprs(agg_cols)),
            group,
        )


def aggregate_by_group(
    rows: DataFrame, group: str, labels: Sequence[str], counted: Column | None = None
) -> DataFrame:
    """Aggregate the rows matching ``counted`` per group. Groups with no matching rows still appear in the output."""
    return (
        _mask_uncounted_rows(rows, group, [], labels, counted)
        .groupBy(group)
        .agg(*count_and_sum_exprs(labels, _COUNTED))
    )


def _mask_uncounted_rows(
    rows: DataFrame,
    group: str,
    keep_cols: Sequence[str],
    labels: Sequence[str],
    counted: Column | None,
) -> DataFrame:
    """Drop rows with a null group, and set the labels and an indicator column to null unless ``counted`` is true."""
    counted = lit(True) if counted is None else counted
    masked_labels = (when(counted, col(label)).alias(label) for label in labels)
    return rows.filter(isnotnull(group)).select(
        group, *keep_cols, when(counted, 1).alias(_COUNTED), *masked_labels
    )
