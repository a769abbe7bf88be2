"""Statistics that compute categorical encodings from aggregates.

Each statistic takes per-category and global aggregates over the same training rows. It is independent of how
those rows are selected, so it can be shared by static, out-of-fold and daily encoders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, try_divide, when

ROW_COUNT = "n"

AggregateLookup = Callable[[str], Column]


def label_count_name(label: str) -> str:
    """Return the name of the aggregate that counts the label's non-null values."""
    return f"count_{label}"


def label_sum_name(label: str) -> str:
    """Return the name of the aggregate that sums the label's values."""
    return f"sum_{label}"


def aggregate_names(labels: Iterable[str]) -> list[str]:
    """Return the names of all aggregates tracked for the given labels."""
    return [
        ROW_COUNT,
        *(
            name
            for label in labels
            for name in (label_count_name(label), label_sum_name(label))
        ),
    ]


def label_mean(aggs: AggregateLookup, label: str) -> Column:
    """Return the label mean over the aggregated rows, or null if there are none."""
    return try_divide(aggs(label_sum_name(label)), aggs(label_count_name(label)))


@dataclass(frozen=True)
class RelativeFrequency:
    """Frequency encoding: the category's fraction of the training rows. Unseen categories get null, not zero."""

    label = None

    def of(
        self, category_aggs: AggregateLookup, global_aggs: AggregateLookup
    ) -> Column:
        return when(
            category_aggs(ROW_COUNT) > 0,
            category_aggs(ROW_COUNT) / global_aggs(ROW_COUNT),
        )


@dataclass(frozen=True)
class TargetMean:
    """Target encoding that blends the category mean with the global mean (Micci-Barreca, 2001).

    The category's weight is a sigmoid of its row count and equals 0.5 at ``midpoint`` rows. Smaller
    ``smoothing`` values make the sigmoid steeper.
    """

    label: str
    smoothing: float = 0.1
    midpoint: int = 20

    def __post_init__(self) -> None:
        if self.smoothing <= 0:
            raise ValueError(f"smoothing must be positive, got {self.smoothing}")

    def of(
        self, category_aggs: AggregateLookup, global_aggs: AggregateLookup
    ) -> Column:
        count = category_aggs(label_count_name(self.label))
        prior = label_mean(global_aggs, self.label)
        weight = 1 / (1 + exp((self.midpoint - count) / self.smoothing))
        return when(
            count > 0,
            weight * label_mean(category_aggs, self.label) + (1 - weight) * prior,
        ).otherwise(prior)


@dataclass(frozen=True)
class PriorMean:
    """Target encoding smoothed with ``pseudo_rows`` observations at the global mean (Prokhorenkova et al., 2018).

    A category seen only once gets the global mean, since its own mean would just reproduce that row's label.
    """

    label: str
    pseudo_rows: float = 1.0

    def of(
        self, category_aggs: AggregateLookup, global_aggs: AggregateLookup
    ) -> Column:
        count = category_aggs(label_count_name(self.label))
        prior = label_mean(global_aggs, self.label)
        smoothed_mean = (
            category_aggs(label_sum_name(self.label)) + self.pseudo_rows * prior
        ) / (count + self.pseudo_rows)
        return when(count > 1, smoothed_mean).otherwise(prior)


Statistic = RelativeFrequency | TargetMean | PriorMean


def required_labels(statistics: Iterable[Statistic]) -> list[str]:
    """Return the sorted, distinct labels that the statistics depend on."""
    return sorted({statistic.label for statistic in statistics if statistic.label})


def constant_aggregates(values: Mapping[str, float | None]) -> AggregateLookup:
    """Build a lookup that returns precomputed aggregates as literal columns."""
    return lambda name: lit(values[name]).cast("double")


def no_rows(_tally: str) -> Column:
    """Return zero for every aggregate, representing a category unseen in training."""
    return lit(0)
