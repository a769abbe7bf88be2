"""Categorical encoders fitted on a fixed training set, regardless of event day."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, lit, zeroifnull

from daymark.functions.statistics import (
    ROW_COUNT,
    Statistic,
    AggregateLookup,
    constant_aggregates,
    required_labels,
    no_rows,
    aggregate_names,
)
from daymark.operators.columns import FEATURE, VALUE
from daymark.operators.folds import NEVER_HELD_OUT
from daymark.operators.lookup import Lookup, Probe, attach
from daymark.operators.tallies import (
    GroupedAggregates,
    count_and_sum_exprs,
    aggregate_by_value,
)

_HELD_OUT_FOLD = "_left_out"


def fit_counts(
    train_df: DataFrame, columns: Sequence[str], output_pattern: str
) -> Lookup:
    """Fit a count encoder, naming its outputs with a pattern like ``"{}_n"``. Null and unseen values get null.

    The count includes the encoded row itself and later days, so it is not point-in-time correct.
    """
    counts = aggregate_by_value(train_df, columns).dropna(subset=[VALUE])
    return Lookup.build(
        counts,
        [VALUE],
        [
            Probe(name, [name], {output_pattern.format(name): ROW_COUNT})
            for name in columns
        ],
    )


def fit_statistics(
    train_df: DataFrame, columns: Sequence[str], statistics: Mapping[str, Statistic]
) -> Lookup:
    """Fit per-value ``statistics``, which are keyed by output patterns like ``"click_rate_{}"``.

    Null is its own category, and unseen values get the statistic's result for an empty group. Applying the lookup
    to the training rows leaks their labels; use ``encode_out_of_fold`` for those rows.
    """
    labels = required_labels(statistics.values())
    default_exprs = [
        statistic.of(no_rows, col).alias(_lookup_column(pattern))
        for pattern, statistic in statistics.items()
    ]
    global_stats = (
        train_df.agg(*count_and_sum_exprs(labels)).select("*", *default_exprs).first()
    )

    encoding_exprs = _statistic_columns(
        statistics, col, constant_aggregates(global_stats)
    )
    lookup_df = aggregate_by_value(train_df, columns, labels).select(
        FEATURE, VALUE, *encoding_exprs
    )
    defaults = {
        _lookup_column(pattern): global_stats[_lookup_column(pattern)]
        for pattern in statistics
    }
    return Lookup.build(
        lookup_df, [VALUE], _build_probes(columns, statistics), defaults
    )


def encode_out_of_fold(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, Statistic],
    fold_col: str,
) -> DataFrame:
    """Add statistics computed from the other folds to prevent target leakage.

    Rows with a null ``fold_col`` are excluded from fitting and encoded using all folds. Out-of-fold aggregates are
    the total minus the row's own fold, so one aggregation covers every fold.
    """
    labels = required_labels(statistics.values())
    agg_cols = aggregate_names(labels)
    keyed_df = df.withColumn(_HELD_OUT_FOLD, coalesce(fold_col, lit(NEVER_HELD_OUT)))
    per_fold = GroupedAggregates.of(
        keyed_df, columns, _HELD_OUT_FOLD, labels, counted=isnotnull(fold_col)
    )

    def sum_out_of_fold(scope: str, *partition_cols: str) -> list[Column]:
        window = Window.partitionBy(*partition_cols)
        return [
            (F.sum(agg_col).over(window) - zeroifnull(agg_col)).alias(
                f"_{scope}_{agg_col}"
            )
            for agg_col in agg_cols
        ]

    value_aggs = per_fold.own.select(
        FEATURE, VALUE, _HELD_OUT_FOLD, *sum_out_of_fold("own", VALUE, FEATURE)
    )
    # Safe to broadcast: one row per fold.
    global_aggs = broadcast(
        per_fold.overall.select(_HELD_OUT_FOLD, *sum_out_of_fold("all"))
    )
    encoding_exprs = _statistic_columns(
        statistics, lambda name: col(f"_own_{name}"), lambda name: col(f"_all_{name}")
    )
    lookup_df = value_aggs.join(global_aggs, _HELD_OUT_FOLD).select(
        FEATURE, VALUE, _HELD_OUT_FOLD, *encoding_exprs
    )
    lookup = Lookup.build(
        lookup_df,
        [VALUE, _HELD_OUT_FOLD],
        _build_probes(columns, statistics, _HELD_OUT_FOLD),
    )
    return attach(keyed_df, lookup).drop(_HELD_OUT_FOLD)


def _lookup_column(output_pattern: str) -> str:
    return output_pattern.format(VALUE)


def _statistic_columns(
    statistics: Mapping[str, Statistic],
    value_aggs: AggregateLookup,
    global_aggs: AggregateLookup,
) -> list[Column]:
    return [
        statistic.of(value_aggs, global_aggs).alias(_lookup_column(pattern))
        for pattern, statistic in statistics.items()
    ]


def _build_probes(
    columns: Sequence[str], statistics: Mapping[str, Statistic], *extra_join_keys: str
) -> list[Probe]:
    return [
        Probe(
            name,
            (name, *extra_join_keys),
            {pattern.format(name): _lookup_column(pattern) for pattern in statistics},
        )
        for name in columns
    ]
