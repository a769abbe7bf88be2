import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from daymark.layout import LABEL_PREFIXES, HIGH_CARDINALITY_COLUMNS
from daymark.operators.folds import (
    assign_day_folds,
    assign_random_halves,
    assign_stratified_folds,
    assign_time_folds,
)
from daymark.operators.ordering import (
    SLICE,
    get_last_row_per_key,
    slice_by_range,
    slice_by_time,
    add_prefix_sums,
)
from daymark.operators.quantiles import fit_edges
from daymark.queries import encoders, splits
from daymark.queries.inputs import load_all_rows
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame skewed towards one day and one group, with a single outlier ID."""
    return spark.range(2001, numPartitions=5).selectExpr(
        "IF(id = 7, 9000000000000000000, id * 7919 % 2003) AS id",
        "int(IF(id % 10 < 7, 50, id % 13 - 2)) AS day",
        "CASE WHEN id % 3 > 0 THEN 0 WHEN id % 5 > 0 THEN id % 50 END AS grp",
        "int(id % 9 = 0) AS y",
    )


def assert_balanced_folds(fold_ids, n_folds):
    sizes = Counter(fold_ids)
    assert (
        set(sizes) == set(range(n_folds))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_sliced_prefix_sums_match_window_function(rows, no_broadcast, by):
    window = (
        Window.partitionBy(*by)
        .orderBy("day", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = rows.withColumn("before", zeroifnull(F.sum("y").over(window))).collect()
    for sliced_df in (
        slice_by_range(rows, [*by, "day", "id"]),
        slice_by_time(rows, "day", "id"),
    ):
        assert (
            sliced_df.groupBy(*by, SLICE).count().agg(F.max("count")).first()[0] < 400
        )
        assert_same_rows(
            add_prefix_sums(
                sliced_df, by, ["day", "id"], {"before": col("y")}
            ).collect(),
            expected,
        )


def test_last_row_per_key_preserves_null_key(spark):
    df = spark.sql(
        "VALUES (1, 1, 'a'), (1, 2, 'b'), (1, 2, 'b'), (NULL, 1, 'c') AS t(key, day, text)"
    )
    assert_same_rows(
        get_last_row_per_key(df, ["key"], ["day"]).collect(),
        [(1, 2, "b"), (None, 1, "c")],
    )


def test_quantile_edges_for_zero_one_and_two_rows(spark):
    assert fit_edges(spark.range(0), "id", 4) == [None] * 5
    assert fit_edges(spark.range(3, 4), "id", 4) == [3] * 5
    assert fit_edges(spark.range(2), "id", 4) == [0, 0.25, 0.5, 0.75, 1]


def test_stratified_folds_are_balanced_and_deterministic_per_seed(rows):
    assignments = assign_stratified_folds(rows, "y", "id", 22, 42).collect()
    for labels in ({0}, {1}, {0, 1}):
        assert_balanced_folds((row.fold for row in assignments if row.y in labels), 22)
    assert_same_rows(
        assign_stratified_folds(
            rows.repartition(3, "day"), "y", "id", 22, 42
        ).collect(),
        assignments,
    )
    assert (
        len(
            set(assign_stratified_folds(rows, "y", "id", 22, 43).collect())
            & set(assignments)
        )
        < 200
    )


@pytest.mark.parametrize("count", [0, 1, 2, 2001])
def test_random_halves_have_exact_sizes(spark, count):
    sizes = Counter(
        row.half for row in assign_random_halves(spark.range(count), "id", 42).collect()
    )
    assert (sizes["fit"], sizes["holdout"]) == (count // 2, count - count // 2)


def test_random_halves_depend_on_seed_not_id_order(rows):
    halves = assign_random_halves(rows, "id", 42).collect()
    assert_same_rows(
        assign_random_halves(rows.repartition(3, "day"), "id", 42).collect(), halves
    )
    assert (
        900
        < len(set(assign_random_halves(rows, "id", 43).collect()) & set(halves))
        < 1100
    )
    ordered_halves = [row.half for row in sorted(halves)]
    assert (
        900
        < sum(
            first != second for first, second in zip(ordered_halves, ordered_halves[1:])
        )
        < 1100
    )


def test_each_day_is_assigned_to_fold_with_fewest_rows(spark):
    df = spark.sql("SELECT explode(array(1, 1, 1, 2, 2, 3, 3, 4)) AS day")
    actual = assign_day_folds(df, "day", {"two": 2, "nine": 9}).distinct().collect()
    assert_same_rows(actual, [(1, 0, 0), (3, 1, 1), (2, 1, 2), (4, 0, 3)])


def test_time_folds_assign_remainder_to_initial_training_window(spark):
    df = spark.range(11).withColumn("day", lit(1))
    actual = [
        (row.fold, row.n_fit)
        for row in assign_time_folds(df, "day", "id", 2).orderBy("id").collect()
    ]
    assert actual == [(-1, None)] * 5 + [(0, 5)] * 3 + [(1, 8)] * 3
    assert {row.fold for row in assign_time_folds(df, "day", "id", 22).collect()} == {
        -1
    }


def test_random_split_jobs_cover_every_labelled_row(spark, odd_dir):
    assignments = splits.stratified_folds(spark, odd_dir).collect()
    assert len({row.f_0 for row in assignments}) == len(assignments) == 701
    assert_balanced_folds((row.fold for row in assignments if row.is_installed), 22)
    assert Counter(
        row.half for row in splits.random_halves(spark, odd_dir).collect()
    ) == {"fit": 350, "holdout": 351}


def test_out_of_fold_encodings_match_refit_on_other_folds(spark, odd_dir):
    rows_by_id = {
        row.f_0: row.asDict() for row in load_all_rows(spark, odd_dir).collect()
    }
    encoded = [
        rows_by_id[row.f_0] | row.asDict()
        for row in encoders.target_encode_out_of_fold(spark, odd_dir).collect()
    ]
    assert len(encoded) == len(rows_by_id)
    for label, prefix in LABEL_PREFIXES.items():
        fold_col = f"{prefix}_fold"
        train_rows = [row for row in encoded if row[fold_col] is not None]
        assert train_rows == [row for row in encoded if row["split"] == "train"]
        assert_balanced_folds((row[fold_col] for row in train_rows if row[label]), 5)
        for row in encoded:
            fit_rows = [
                other for other in train_rows if other[fold_col] != row[fold_col]
            ]
            prior = sum(other[label] for other in fit_rows) / len(fit_rows)
            for name in HIGH_CARDINALITY_COLUMNS:
                targets = [
                    other[label] for other in fit_rows if other[name] == row[name]
                ]
                weight = 1 / (1 + math.exp(-(len(targets) - 20) / 0.1))
                expected = (
                    weight * sum(targets) / len(targets) + (1 - weight) * prior
                    if targets
                    else prior
                )
                assert row[f"{prefix}_te_{name}"] == pytest.approx(expected, abs=1e-12)
