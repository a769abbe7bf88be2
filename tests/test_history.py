"""Test history features against hand-computed values on a 15-row dataset."""

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, when

from daymark.functions.statistics import PriorMean, RelativeFrequency, TargetMean
from daymark.operators.crosses import encode_crosses
from daymark.operators.history import (
    ALL_EARLIER,
    PREVIOUS_DAY,
    TRAILING_WEEK,
    HistoryEncoding,
    LookbackWindow,
    build_day_lookup,
    encode_history,
    fit_period_means,
    aggregate_history,
)
from daymark.operators.lookup import attach
from daymark.operators.running import add_running_counts, add_running_mean
from tests.comparison import assert_same_rows

SCHEMA = "id bigint, day int, a int, b int, x double, y int"
ROWS = [
    (1, 45, 10, 1, 0.0, 1),
    (2, 45, 10, 1, 0.5, 1),
    (3, 45, 20, 2, 1.25, 0),
    (4, 45, None, 1, 1.75, 0),
    (5, 46, 10, 1, 1.0, 1),
    (6, 46, 30, 2, None, 0),
    (7, 46, None, 1, 2.0, 0),
    (8, 47, 30, 2, 3.0, 1),
    (9, 47, 20, 2, 0.5, 0),
    (10, 53, 10, 1, 1.5, 0),
    (11, 54, 10, 1, 2.5, 1),
    (12, 66, 40, 3, 4.0, 0),
    (13, 66, 10, 1, 0.5, 1),
    (14, 67, 40, 3, 1.0, None),
    (15, 67, 10, 1, 2.0, None),
]
ENCODINGS = [
    HistoryEncoding("{}_yesterday", ["a"], RelativeFrequency(), PREVIOUS_DAY),
    HistoryEncoding("{}_week", ["a"], RelativeFrequency(), TRAILING_WEEK),
    HistoryEncoding("{}_target", ["a"], TargetMean("y"), ALL_EARLIER),
    HistoryEncoding("{}_prior", ["a", "b"], PriorMean("y"), ALL_EARLIER),
]
NO_HISTORY = [None] * 4


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA).cache()


def collect_columns(df):
    return dict(zip(df.columns, map(list, zip(*df.orderBy("id").collect()))))


def test_keyed_encodings(rows):
    actual = collect_columns(encode_history(rows, ENCODINGS, "day", col("day") < 67))
    yesterday = [2 / 4, None, 1 / 4, 1 / 3, None, None, 1, None, None, 1 / 2, 1 / 2]
    week = [2 / 4, None, 1 / 4, 1 / 7, 1 / 7, 1 / 5, 1 / 3, None, None, 1 / 2, 1 / 2]
    global_mean = (
        [2 / 4] * 3 + [3 / 7] * 2 + [4 / 9, 4 / 10] + [5 / 11] * 2 + [6 / 13] * 2
    )
    prior = [
        2.5 / 3,
        0.5,
        0.5,
        3 / 7,
        3 / 7,
        31 / 36,
        3.4 / 5,
        5 / 11,
        49 / 66,
        6 / 13,
        71 / 91,
    ]
    for name, expected in {
        "yesterday": yesterday,
        "week": week,
        "target": global_mean,
        "prior": prior,
    }.items():
        assert actual[f"a_{name}"] == pytest.approx(NO_HISTORY + expected)


def test_period_means_are_row_weighted_and_use_calendar_days(rows):
    actual = collect_columns(
        attach(
            rows,
            fit_period_means(
                rows, "x", {"all": ALL_EARLIER, "week_ago": LookbackWindow(7, 7)}, "day"
            ),
        )
    )
    expanding_means = (
        [3.5 / 4] * 3
        + [6.5 / 6] * 2
        + [10 / 8, 11.5 / 9]
        + [14 / 10] * 2
        + [18.5 / 12] * 2
    )
    assert actual["all"] == pytest.approx(NO_HISTORY + expanding_means)
    assert actual["week_ago"] == [None] * 9 + [1.5, 1.75] + [None] * 4


def test_encode_crosses_in_whole_growing_and_frozen_modes(rows):
    outputs = {"{}": "whole", "{}_growing": "growing", "{}_frozen": "frozen"}
    actual = collect_columns(
        encode_crosses(
            rows, rows.filter("day < 67"), {"ab": ("a", "b")}, "day", "id", outputs
        )
    )
    assert actual["ab"] == [0, 0, 1, 2, 0, 3, 2, 3, 1, 0, 0, 4, 0, 4, 0]
    assert actual["ab_growing"] == NO_HISTORY + [0, -1, 2, 3, 1, 0, 0, -1, 0, 4, 0]
    assert actual["ab_frozen"] == NO_HISTORY + [0, -1, 2, -1, 1, 0, 0, -1, 0, -1, 0]


def test_running_features_carry_forward_to_holdout_rows(rows):
    is_train = col("day") < 66
    counts = collect_columns(
        add_running_counts(rows, ["a"], "{}_nth", "day", "id", is_train)
    )
    assert counts["a_nth"] == [0, 1, 0, 0, 2, 0, 1, 1, 1, 3, 4, 4, 4, 4, 4]
    means = collect_columns(
        add_running_mean(rows, ["a", "b"], "x", "mean", "day", "id", is_train)
    )
    assert means["mean"] == [
        0,
        0.25,
        1.25,
        None,
        0.5,
        None,
        None,
        1.5,
        0.875,
        0.75,
        1.1,
        None,
        1.1,
        None,
        1.1,
    ]


def test_day_lookup_matches_windowed_encoding(rows):
    lookup = build_day_lookup(
        aggregate_history(rows.filter("day < 66"), ENCODINGS, "day"), ENCODINGS, 66
    )
    windowed_df = encode_history(rows, ENCODINGS, "day").filter("day = 66")
    assert_same_rows(
        attach(rows.filter("day = 66"), lookup).collect(), windowed_df.collect()
    )


@settings(max_examples=4, deadline=None, database=None)
@given(
    day=strategies.sampled_from([46, 47, 53, 66]), partitions=strategies.integers(1, 7)
)
def test_no_leakage_from_current_or_future_days(rows, day, partitions):
    flipped_df = rows.withColumn(
        "y", when(col("day") >= day, 1 - col("y")).otherwise(col("y"))
    )
    altered_df = flipped_df.filter(col("day") <= day).repartition(partitions)
    expected_df, actual_df = (
        encode_history(df, ENCODINGS, "day").filter(col("day") <= day)
        for df in (rows, altered_df)
    )
    assert_same_rows(actual_df.drop("y").collect(), expected_df.drop("y").collect())


@pytest.mark.parametrize("bounds", [(7, 0), (1, 2)])
def test_lookback_window_rejects_invalid_bounds(bounds):
    with pytest.raises(ValueError):
        LookbackWindow(*bounds)
