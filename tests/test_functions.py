import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, explode, lit

from daymark.functions.calendar import cycle_phase, recency_weight, week_index, weekday
from daymark.functions.keys import cross_key, hash_columns
from daymark.functions.losses import normalized_entropy, row_log_loss
from daymark.functions.numeric import bin_index, log_scale, smoothed_ratio, quantize
from daymark.functions.statistics import PriorMean, RelativeFrequency, TargetMean
from daymark.layout import WEEKDAY_CYCLE


def apply(spark, column_fn, values, dtype="double"):
    df = spark.range(1).select(explode(lit(values).cast(f"array<{dtype}>")).alias("x"))
    return [result for (result,) in df.select(column_fn(col("x"))).collect()]


def test_quantize_rounds_half_to_even(spark):
    assert apply(spark, lambda x: quantize(x, 0.5), [1.25, 1.75, -1.25, None]) == [
        2,
        4,
        -2,
        None,
    ]


@pytest.mark.parametrize("unit", [0.0, None])
def test_quantize_returns_null_for_zero_or_null_unit(spark, unit):
    assert apply(spark, lambda x: quantize(x, unit), [1.0]) == [None]


def test_log_and_ratio_are_null_where_undefined(spark):
    assert apply(spark, log_scale, [0.0, -1.0, -2.0]) == [0, None, None]
    assert apply(spark, lambda x: smoothed_ratio(lit(6), x), [2.0, -1.0, None]) == [
        2,
        None,
        None,
    ]


def test_bins_are_right_closed_and_may_be_empty(spark):
    values = [-0.1, 0.0, 1.0, 1.1, 3.0, 3.1, None]
    assert apply(spark, lambda x: bin_index(x, [0.0, 1.0, 1.0, 3.0]), values) == [
        None,
        0,
        0,
        2,
        2,
        None,
        None,
    ]
    assert apply(spark, lambda x: bin_index(x, [None] * 4), [1.0]) == [None]


def test_week_index_weekday_and_recency_weight(spark):
    assert apply(spark, week_index, [53, 54, 60, 61, 67, 68], "int") == [
        1,
        2,
        2,
        3,
        3,
        4,
    ]
    assert apply(spark, weekday, [-1, 0, 66], "int") == [6, 0, 3]
    assert apply(
        spark, lambda day: recency_weight(day, 45), [45, 65], "int"
    ) == pytest.approx([0.9, 1.1])


def test_cycle_phase_wraps_and_strict_mode_rejects_unlisted_codes(spark):
    codes = [WEEKDAY_CYCLE[6], WEEKDAY_CYCLE[0], WEEKDAY_CYCLE[1], None]
    assert apply(
        spark, lambda code: cycle_phase(code, lit(6), WEEKDAY_CYCLE), codes, "int"
    ) == [1, 0, None, None]
    assert apply(
        spark,
        lambda code: cycle_phase(code, lit(6), WEEKDAY_CYCLE, True),
        codes[:2],
        "int",
    ) == [1, 0]
    with pytest.raises(SparkRuntimeException, match="not listed for weekday 6"):
        apply(
            spark,
            lambda code: cycle_phase(code, lit(6), WEEKDAY_CYCLE, True),
            codes,
            "int",
        )


def encode(spark, statistic, counts):
    """Evaluate ``statistic`` for an all-positive category at each count, given 100 total rows with 20% positives."""
    totals = {"n": 100, "count_y": 100, "sum_y": 20}
    return apply(
        spark,
        lambda n: statistic.of(lambda _: n, lambda agg_name: lit(totals[agg_name])),
        counts,
        "bigint",
    )


def test_target_mean_shifts_from_prior_to_category_mean_at_20_rows(spark):
    assert encode(spark, TargetMean("y"), [None, 0, 19, 20, 21]) == pytest.approx(
        [0.2, 0.2, 0.2, 0.6, 1], abs=1e-4
    )
    assert encode(spark, TargetMean("y", smoothing=1e-4), [1]) == [0.2]


def test_prior_mean_falls_back_to_prior_for_single_row_category(spark):
    assert encode(spark, PriorMean("y"), [0, 1, 2]) == pytest.approx(
        [0.2, 0.2, 2.2 / 3]
    )


def test_relative_frequency_is_null_for_unseen_category(spark):
    assert encode(spark, RelativeFrequency(), [None, 0, 5]) == [None, None, 0.05]


def test_losses_are_finite_or_null_at_probabilities_zero_and_one(spark):
    losses = apply(
        spark, lambda score: row_log_loss(lit(1), score, 1e-7), [0.0, 1.0, None]
    )
    assert losses == [pytest.approx(-math.log(1e-7)), pytest.approx(1e-7), None]
    entropies = apply(
        spark, lambda rate: normalized_entropy(lit(math.log(2)), rate), [0.0, 0.5, 1.0]
    )
    assert entropies == [None, pytest.approx(1), None]


def test_composite_keys_preserve_null_position(spark):
    df = spark.sql("VALUES (1, NULL), (NULL, 1) AS t(a, b)")
    keys = df.select(cross_key(col("a"), col("b")), hash_columns(["a", "b"])).collect()
    assert [key for key, _ in keys] == ["1-nan", "nan-1"]
    assert keys[0][1] != keys[1][1]
