"""Point-in-time features: statistics of a row's categorical values, computed from earlier days only.

The input is pre-aggregated by feature, value and day. Window functions run over these aggregates, so each window
holds one row per day regardless of the value's frequency. The result is joined back on value and day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, when

from daymark.functions.statistics import (
    ROW_COUNT,
    Statistic,
    AggregateLookup,
    constant_aggregates,
    label_mean,
    required_labels,
    no_rows,
    aggregate_names,
)
from daymark.operators.columns import FEATURE, VALUE
from daymark.operators.lookup import Lookup, Probe, attach
from daymark.operators.tallies import GroupedAggregates, sum_exprs, aggregate_by_group


@dataclass(frozen=True)
class LookbackWindow:
    """A window from ``oldest`` to ``newest`` days before a row's day; ``oldest=None`` leaves the start unbounded.

    The window is measured in calendar days, so days without rows do not extend it.
    """

    oldest: int | None
    newest: int = 1

    def __post_init__(self) -> None:
        if self.newest < 1 or (self.oldest is not None and self.oldest < self.newest):
            raise ValueError(f"{self} does not lie before the row's day")

    def total(self, agg_col: str, day_col: str, day_window: WindowSpec) -> Column:
        """Sum ``agg_col`` over the lookback window. ``day_window`` must be ordered by ``day_col``."""
        start = Window.unboundedPreceding if self.oldest is None else -self.oldest
        return F.sum(agg_col).over(day_window.rangeBetween(start, -self.newest))

    def covers(self, day: Column, as_of_day: int) -> Column:
        """Return whether ``day`` falls within the lookback window for ``as_of_day``."""
        if self.oldest is None:
            return day <= as_of_day - self.newest
        return day.between(as_of_day - self.oldest, as_of_day - self.newest)


@dataclass(frozen=True)
class HybridLookbackWindow:
    """A lookback window that uses ``before`` for rows before ``switch_day`` and ``after`` from that day onward."""

    before: LookbackWindow
    after: LookbackWindow
    switch_day: int

    def total(self, agg_col: str, day_col: str, day_window: WindowSpec) -> Column:
        before_sum, after_sum = (
            lookback.total(agg_col, day_col, day_window)
            for lookback in (self.before, self.after)
        )
        return when(col(day_col) < self.switch_day, before_sum).otherwise(after_sum)

    def covers(self, day: Column, as_of_day: int) -> Column:
        return (self.before if as_of_day < self.switch_day else self.after).covers(
            day, as_of_day
        )


PREVIOUS_DAY = LookbackWindow(1)
TRAILING_WEEK = LookbackWindow(7)
ALL_EARLIER = LookbackWindow(None)


@dataclass(frozen=True)
class HistoryEncoding:
    """A statistic for each of ``columns`` over a lookback window. ``output`` is a name pattern like ``"{}_share"``."""

    output: str
    columns: Sequence[str]
    statistic: Statistic
    span: LookbackWindow | HybridLookbackWindow

    @property
    def outputs(self) -> list[str]:
        return [self.output.format(column) for column in self.columns]

    @property
    def entry(self) -> str:
        """The encoding's column name in the lookup table."""
        return self.output.format(VALUE)


def encode_history(
    df: DataFrame,
    encodings: Sequence[HistoryEncoding],
    day_col: str,
    history_filter: Column | None = None,
    fitted: Lookup | None = None,
) -> DataFrame:
    """Add encodings computed from rows on earlier days that match ``history_filter`` (all rows by default).

    All columns, labels and lookback windows share one aggregation. Rows with a null day get nulls. To reuse all or
    part of an existing ``build_history_lookup`` result for these rows, pass it as ``fitted``.
    """
    return attach(
        df,
        fitted
        or build_history_lookup(
            aggregate_history(df, encodings, day_col, history_filter), encodings
        ),
    )


def aggregate_history(
    df: DataFrame,
    encodings: Sequence[HistoryEncoding],
    day_col: str,
    history_filter: Column | None = None,
) -> GroupedAggregates:
    """Compute the daily aggregates required by the encodings."""
    return GroupedAggregates.of(
        df,
        get_source_columns(encodings),
        day_col,
        _get_labels(encodings),
        history_filter,
    )


def encode_daily_aggregates(
    daily_aggs: GroupedAggregates, encodings: Sequence[HistoryEncoding]
) -> DataFrame:
    """Add one column per encoding, named by its ``entry``, to the per-value daily aggregates."""
    day_col = daily_aggs.group
    lookbacks = list(dict.fromkeys(encoding.span for encoding in encodings))

    def build_window_sums(scope: str, *partition_cols: str) -> list[Column]:
        day_window = Window.partitionBy(*partition_cols).orderBy(day_col)
        return [
            lookback.total(agg_col, day_col, day_window).alias(
                f"_{scope}_{index}_{agg_col}"
            )
            for index, lookback in enumerate(lookbacks)
            for agg_col in aggregate_names(
                _get_labels(
                    [encoding for encoding in encodings if encoding.span == lookback]
                )
            )
        ]

    def make_agg_lookup(
        scope: str, lookback: LookbackWindow | HybridLookbackWindow
    ) -> AggregateLookup:
        return lambda agg_col: col(f"_{scope}_{lookbacks.index(lookback)}_{agg_col}")

    value_aggs = daily_aggs.own.select("*", *build_window_sums("own", VALUE, FEATURE))
    # Safe to broadcast: one row per calendar day, regardless of data volume.
    global_aggs = broadcast(
        daily_aggs.overall.select(day_col, *build_window_sums("all"))
    )
    encoding_exprs = (
        encoding.statistic.of(
            make_agg_lookup("own", encoding.span), make_agg_lookup("all", encoding.span)
        ).alias(encoding.entry)
        for encoding in encodings
    )
    return value_aggs.join(global_aggs, day_col).select(
        *daily_aggs.own.columns, *encoding_exprs
    )


def build_history_lookup(
    daily_aggs: GroupedAggregates,
    encodings: Sequence[HistoryEncoding],
    from_day: int | None = None,
) -> Lookup:
    """Build a lookup of encodings keyed by value and day, optionally limited to ``from_day`` onward."""
    lookup_df = encode_daily_aggregates(daily_aggs, encodings)
    if from_day is not None:
        lookup_df = lookup_df.filter(col(daily_aggs.group) >= from_day)
    return Lookup.build(
        lookup_df, [VALUE, daily_aggs.group], _build_probes(encodings, daily_aggs.group)
    )


def encode_values_for_day(
    daily_aggs: GroupedAggregates, encodings: Sequence[HistoryEncoding], as_of_day: int
) -> tuple[DataFrame, dict[str, float | None]]:
    """Return the encodings for ``as_of_day`` as a DataFrame of known values and a dict of defaults for unseen values.

    The DataFrame has ``feature``, ``value``, the value's row count ``n`` and each encoding's ``entry`` column.
    """
    window_sums = [
        F.sum(
            when(encoding.span.covers(col(daily_aggs.group), as_of_day), col(agg_col))
        ).alias(encoding.entry + agg_col)
        for encoding in encodings
        for agg_col in aggregate_names(_get_labels([encoding]))
    ]

    def build_encoding_expr(
        encoding: HistoryEncoding,
        value_aggs: AggregateLookup,
        global_aggs: AggregateLookup,
    ) -> Column:
        entry = encoding.entry
        return encoding.statistic.of(
            lambda name: value_aggs(entry + name),
            lambda name: global_aggs(entry + name),
        ).alias(entry)

    default_exprs = (
        build_encoding_expr(encoding, no_rows, col) for encoding in encodings
    )
    global_stats = (
        daily_aggs.overall.agg(*window_sums).select("*", *default_exprs).first()
    )
    encoding_exprs = (
        build_encoding_expr(encoding, col, constant_aggregates(global_stats))
        for encoding in encodings
    )
    values_df = (
        daily_aggs.own.groupBy(FEATURE, VALUE)
        .agg(*sum_exprs([ROW_COUNT]), *window_sums)
        .filter(col(ROW_COUNT) > 0)
    )
    defaults = {encoding.entry: global_stats[encoding.entry] for encoding in encodings}
    return values_df.select(FEATURE, VALUE, ROW_COUNT, *encoding_exprs), defaults


def build_day_lookup(
    daily_aggs: GroupedAggregates, encodings: Sequence[HistoryEncoding], as_of_day: int
) -> Lookup:
    """Build a lookup of encodings for ``as_of_day``, keyed by value only, with defaults for unseen values."""
    values_df, defaults = encode_values_for_day(daily_aggs, encodings, as_of_day)
    return Lookup.build(values_df, [VALUE], _build_probes(encodings), defaults)


def fit_period_means(
    df: DataFrame,
    measure_col: str,
    lookbacks: Mapping[str, LookbackWindow],
    day_col: str,
    history_filter: Column | None = None,
) -> Lookup:
    """Build a daily lookup of the measure's mean over each lookback window, weighting all history rows equally."""
    daily_aggs = aggregate_by_group(df, day_col, [measure_col], history_filter)
    day_window = Window.orderBy(day_col)

    def build_window_mean(lookback: LookbackWindow) -> Column:
        return label_mean(
            lambda agg_col: lookback.total(agg_col, day_col, day_window), measure_col
        )

    means = daily_aggs.select(
        day_col,
        *(
            build_window_mean(lookback).alias(name)
            for name, lookback in lookbacks.items()
        ),
    )
    return Lookup.by_columns(means, [day_col])


def period_means_for_day(
    history_df: DataFrame,
    measure_col: str,
    lookbacks: Mapping[str, LookbackWindow],
    day_col: str,
    as_of_day: int,
) -> dict[str, float | None]:
    """Compute the ``fit_period_means`` values for a single day, which need not have any rows yet."""
    means = (
        avg(when(lookback.covers(col(day_col), as_of_day), col(measure_col))).alias(
            name
        )
        for name, lookback in lookbacks.items()
    )
    return history_df.agg(*means).first().asDict()


def get_source_columns(encodings: Sequence[HistoryEncoding]) -> list[str]:
    """Return the distinct categorical columns that the encodings read."""
    return list(
        dict.fromkeys(column for encoding in encodings for column in encoding.columns)
    )


def _get_labels(encodings: Sequence[HistoryEncoding]) -> list[str]:
    return required_labels(encoding.statistic for encoding in encodings)


def _build_probes(
    encodings: Sequence[HistoryEncoding], *extra_join_keys: str
) -> list[Probe]:
    return [
        Probe(
            column,
            (column, *extra_join_keys),
            {
                encoding.output.format(column): encoding.entry
                for encoding in encodings
                if column in encoding.columns
            },
        )
        for column in get_source_columns(encodings)
    ]
