import gc
import math
import re
import threading
from collections import Counter
from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, SparkContext, cloudpickle
from pyspark.sql.functions import col, expr, lit, nullif, raise_error, when

from daymark.models import binned, histograms
from daymark.models.boosting import (
    BoostedModel,
    BoostingSettings,
    FitSpec,
    fit_boosted,
    fit_models,
    patience_runs_out,
    estimate_stopping_round,
    score_matrix,
    split_counts,
)
from daymark.models.matrix import FEATURE_ARRAY, FEATURES, InputLayout, TrainingMatrix
from daymark.operators.metrics import loss_report
from tests.comparison import assert_same_rows

SMALL_SETTINGS = BoostingSettings(
    max_leaves=4,
    min_leaf_rows=20,
    input_share=1,
    learning_rate=0.3,
    max_rounds=4,
    max_bins=16,
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows whose label depends on two non-adjacent ``kind`` categories and on ``gap`` being null."""
    features_df = spark.range(3000).selectExpr(
        "id",
        "int(id % 3) AS fold",
        "int(rand(1) * 6) * 100 AS kind",
        "IF(rand(2) < 0.8, true, NULL) AS gap",
        "rand(3) AS noise",
    )
    return features_df.selectExpr(
        "*",
        "int(rand(4) < 0.05 + IF(kind IN (100, 400), 0.5, 0) + IF(gap, 0, 0.3)) AS y",
    )


@pytest.fixture(scope="module")
def matrix(rows):
    layout = InputLayout.fit(rows, ["noise", "kind", "gap"], ["kind"], 2000)
    return TrainingMatrix.build(rows, layout, ["id"], ["fold", "y"], 3000)


@pytest.fixture(scope="module")
def sides(matrix):
    return matrix.rows.filter("fold > 0"), matrix.rows.filter("fold = 0")


@pytest.fixture(scope="module")
def model(matrix, sides):
    return fit_boosted(*sides, matrix.layout, "y", SMALL_SETTINGS)


@pytest.fixture
def passes():
    """Force small inputs across multiple tasks and count the histogram aggregation jobs."""
    with mock.patch.object(binned, "MIN_TASK_ROWS", 1000):
        with mock.patch.object(
            binned, "summed_by_fit", wraps=binned.summed_by_fit
        ) as aggregation_spy:
            yield aggregation_spy


@pytest.mark.parametrize(
    ("losses", "last"),
    [([3, 2, 2, 2, 1], 4), ([3, 4, 2, 5, 6], 5), ([3, 2, 1], None), ([1, 2, 3, 0], 3)],
)
def test_patience_counts_from_first_minimum_loss(losses, last):
    assert patience_runs_out(losses, 2) == last


def test_settings_derive_max_depth_and_reject_zero_learning_rate():
    assert [
        BoostingSettings(max_leaves=leaves).max_depth for leaves in (2, 491, 512)
    ] == [1, 8, 9]
    with pytest.raises(ValueError):
        BoostingSettings(learning_rate=0)


def test_model_learns_synthetic_signal(model, sides):
    report = loss_report(model.score(sides[1]), "y", "score").first()
    assert report.normalized_entropy < 0.75
    assert report.log_loss == pytest.approx(model.valid_loss)
    assert "feature 1 in {" in model.trees.toDebugString


def test_early_stopping_truncates_model_at_best_round(matrix, sides):
    overfit_settings = replace(
        SMALL_SETTINGS,
        max_leaves=64,
        min_leaf_rows=1,
        learning_rate=1,
        max_rounds=500,
        patience=3,
    )
    model = fit_boosted(*sides, matrix.layout, "y", overfit_settings)
    curve = model.curve(matrix.rows.sparkSession).collect()
    (best,) = (row for row in curve if row.is_best)
    assert [row.round_no for row in curve] == list(range(1, best.round_no + 4))
    assert model.trees.getNumTrees == best.round_no
    losses = [
        loss_report(model.score(df), "y", "score").first().log_loss for df in sides
    ]
    assert losses == pytest.approx([best.train_loss, best.valid_loss])


def test_boosting_continues_while_loss_decreases(matrix, sides):
    settings = replace(
        SMALL_SETTINGS, max_leaves=2, learning_rate=0.9, max_rounds=14, patience=2
    )
    single_class_df = sides[0].withColumn("y", lit(0))
    assert (
        fit_boosted(
            single_class_df, single_class_df, matrix.layout, "y", settings
        ).best_round
        == 14
    )


def test_validation_labels_do_not_leak_into_training(matrix, sides, model):
    train_df, valid_df = sides
    flipped_model = fit_boosted(
        train_df,
        valid_df.withColumn("y", 1 - col("y")),
        matrix.layout,
        "y",
        SMALL_SETTINGS,
    )
    assert flipped_model.train_losses == pytest.approx(model.train_losses)


@pytest.mark.parametrize("best", [150, 400, 1200])
def test_stopping_estimate_covers_best_round_with_bounded_overshoot(best):
    losses = [0.3 + 0.01 * math.log(round_no / best) ** 2 for round_no in range(1, 201)]
    assert best + 100 <= estimate_stopping_round(losses, 100) <= 1.7 * (best + 100)


def test_scores_are_independent_of_default_parallelism(rows, matrix):
    scores = []
    for cores in (2, 4):
        with mock.patch.object(SparkContext, "defaultParallelism", cores):
            matrix_df = TrainingMatrix.build(
                rows, matrix.layout, ["id"], ["y"], 64_000
            ).rows
            scores.append(
                fit_boosted(matrix_df, matrix_df, matrix.layout, "y", SMALL_SETTINGS)
                .score(rows)
                .collect()
            )
    assert_same_rows(*scores)


def test_high_cardinality_categories_stay_distinct_or_raise(spark):
    df = spark.range(3000).selectExpr(
        "id", "id % 100 AS code", "pmod(hash(id % 100), 2) AS y"
    )
    layout = InputLayout.fit(df, ["code"], ["code"], 3000)
    matrix_df = TrainingMatrix.build(df, layout, ["id"], ["y"], 3000).rows
    scored_df = fit_boosted(matrix_df, matrix_df, layout, "y", SMALL_SETTINGS).score(
        matrix_df
    )
    assert scored_df.filter("round(score) != y").isEmpty()
    with pytest.raises(ValueError, match="code has over 48 values"):
        InputLayout.fit(df, ["code"], ["code"], 50)


def test_weights_apply_to_training_but_not_validation_loss(matrix, sides, model):
    train_df, valid_df = (df.withColumn("weight", 1.0 + 9 * col("y")) for df in sides)
    weighted_model = fit_boosted(train_df, valid_df, matrix.layout, "y", SMALL_SETTINGS)
    baseline, weighted = (
        loss_report(fitted.score(valid_df), "y", "score").first()
        for fitted in (model, weighted_model)
    )
    assert weighted.mean_score > baseline.mean_score + 0.1
    assert weighted.log_loss == pytest.approx(weighted_model.valid_loss)


def test_saved_model_preserves_scores_and_split_counts(spark, rows, model, tmp_path):
    model.save(spark, str(tmp_path))
    unseen_df = rows.withColumn(
        "kind", expr("CASE id % 9 WHEN 0 THEN NULL WHEN 1 THEN -7 ELSE kind END")
    )
    assert_same_rows(
        BoostedModel.load(spark, str(tmp_path)).score(unseen_df).collect(),
        model.score(unseen_df).collect(),
    )
    splits = Counter(
        model.layout.names[int(index)]
        for index in re.findall(r"If \(feature (\d+)", model.trees.toDebugString)
    )
    ranked = sorted(splits.items(), key=lambda item: (-item[1], item[0]))[:2]
    assert split_counts(spark, str(tmp_path), top=2).collect() == [
        (*item, rank) for rank, item in enumerate(ranked, 1)
    ]


def test_fit_uses_one_pass_per_level_without_retraining_trees(matrix, sides, passes):
    stump_settings = replace(
        SMALL_SETTINGS, max_leaves=2, learning_rate=1, max_rounds=10_000, patience=3
    )
    model = fit_boosted(*sides, matrix.layout, "y", stump_settings)
    assert passes.call_count == len(model.valid_losses) + 1 == model.best_round + 4


@pytest.mark.parametrize("collected_bytes", [0, 1 << 30])
def test_model_is_independent_of_partitioning(
    matrix, sides, model, passes, collected_bytes
):
    with mock.patch.object(binned, "_COLLECTED_BYTES", collected_bytes):
        actual = fit_boosted(
            *(df.repartition(5) for df in sides), matrix.layout, "y", SMALL_SETTINGS
        )
    assert passes.called and (actual.train_losses, actual.valid_losses) == (
        model.train_losses,
        model.valid_losses,
    )


def test_histogram_tasks_are_idempotent(matrix, sides, model, passes):
    count_blocks = binned.count_blocks
    with mock.patch.object(
        binned,
        "count_blocks",
        lambda *args: count_blocks(*args) and count_blocks(*args),
    ):
        assert (
            fit_boosted(*sides, matrix.layout, "y", SMALL_SETTINGS).train_losses
            == model.train_losses
        )


def test_batched_fits_share_passes_and_match_individual_fits(rows, matrix, passes):
    labelled_df = matrix.rows.withColumn("z", col("y") * (col("id") % 2))
    is_holdout = col("fold") == 0
    deep_settings = replace(SMALL_SETTINGS, max_leaves=8, max_bins=40)
    specs = [
        FitSpec("z", SMALL_SETTINGS),
        FitSpec("y", deep_settings),
        FitSpec("y", SMALL_SETTINGS, ["gap", "noise"]),
    ]
    models = fit_models(labelled_df, matrix.layout, is_holdout, specs)
    assert passes.call_count == deep_settings.max_rounds * deep_settings.max_depth + 1
    for spec, model in zip(specs, models):
        assert (
            fit_models(labelled_df, matrix.layout, is_holdout, [spec])[0].valid_losses
            == model.valid_losses
        )
    scored_df = models[2].score(rows.filter(is_holdout))
    assert loss_report(scored_df, "y", "score").first().log_loss == pytest.approx(
        models[2].valid_loss
    )


@pytest.mark.parametrize(
    ("column", "value"), [("y", "nullif(y, 1)"), ("y", "2 * y"), ("weight", "y - 0.5")]
)
def test_rejects_invalid_labels_and_weights(matrix, sides, column, value):
    with pytest.raises(ValueError, match="must be 0 or 1"):
        fit_boosted(
            sides[0].withColumn(column, expr(value)),
            sides[1],
            matrix.layout,
            "y",
            SMALL_SETTINGS,
        )


def test_partition_blocks_balances_skewed_blocks():
    block_sizes = {"a": 131, "b": 25, "c": 131, "d": 1, "e": 130}
    partitions = binned.partition_blocks(block_sizes, 4)
    task_rows = [
        [(block, start + row) for block, start, size in slices for row in range(size)]
        for slices in partitions
    ]
    assert sorted(map(len, task_rows)) == [104, 104, 105, 105]
    assert sum(task_rows, []) == [
        (block, row) for block, size in block_sizes.items() for row in range(size)
    ]


def test_histogram_tasks_exclude_imported_modules_from_gc(spark, matrix, sides, passes):
    count_blocks = binned.count_blocks
    tasks_over_limit = spark.sparkContext.accumulator(0)

    def count_blocks_spy(*args):
        tasks_over_limit.add(int(len(gc.get_objects()) > 35_000))
        return count_blocks(*args)

    with mock.patch.object(binned, "count_blocks", count_blocks_spy):
        fit_boosted(*sides, matrix.layout, "y", SMALL_SETTINGS)
    assert passes.called and tasks_over_limit.value == 0


def test_fits_with_same_sampled_features_reuse_joint_codes(tmp_path):
    columns = {
        "inputs": [[0.0, 1.0], [1.0, 1.0]] * 200,
        "_fold": [0] * 400,
        "_weight": [1.0] * 400,
        "y": [0, 1] * 200,
    }
    (block_metadata,) = histograms.write_blocks(
        str(tmp_path), [np.array([0.5])] * 2, [pa.record_batch(columns)]
    )
    request = histograms.HistogramRequest(
        histograms.Target("y", 1, False, 1.0, 0.0), 0, [0, 1], [2, 2], np.arange(4)
    )
    slices = [histograms.BlockSlice(block_metadata["block"][0].as_py(), 0, 400)]
    with mock.patch.object(
        histograms, "_joint_code", wraps=histograms._joint_code
    ) as joint_code_spy:
        results = histograms.count_blocks(
            str(tmp_path), dict.fromkeys("abc", request), slices
        )
    assert joint_code_spy.call_count == 1
    assert [sums[2].tolist() for _, (sums, _, _) in results] == [
        [[200, 200, 0, 400]]
    ] * 3


@pytest.mark.parametrize("past_only", [True, False])
def test_local_subtree_training_matches_level_wise_in_fewer_passes(
    matrix, passes, past_only
):
    deep_settings = replace(
        SMALL_SETTINGS, max_leaves=256, min_leaf_rows=3, max_rounds=2, max_bins=64
    )
    weighted_df = matrix.rows.withColumn("weight", 1.0 + col("id") % 5)
    specs = [
        FitSpec("y", settings, past_only=past_only)
        for settings in (deep_settings, replace(SMALL_SETTINGS, max_rounds=3))
    ]
    local_subtree_models = fit_models(weighted_df, matrix.layout, col("fold"), specs)
    # Four levels per round, one pass for the final losses, and one for the shallow fit during the first subtree handover.
    assert passes.call_count == 4 * deep_settings.max_rounds + 2
    with mock.patch.object(binned, "_HANDOVER_ROWS", 0):
        level_wise_models = fit_models(weighted_df, matrix.layout, col("fold"), specs)
    assert local_subtree_models[0].trees.trees[0].depth == deep_settings.max_depth
    for actual, expected in zip(local_subtree_models, level_wise_models):
        assert (actual.train_losses, actual.valid_losses) == (
            expected.train_losses,
            expected.valid_losses,
        )
        assert sorted(actual.score(matrix.rows).collect()) == sorted(
            expected.score(matrix.rows).collect()
        )


def test_count_blocks_is_pickled_once_for_all_levels(matrix, sides, passes):
    original_reducer = cloudpickle.Pickler.reducer_override
    matches = []

    def reducer_spy(pickler, value):
        matches.append(value is histograms.count_blocks)
        return original_reducer(pickler, value)

    with mock.patch.object(cloudpickle.Pickler, "reducer_override", reducer_spy):
        fit_boosted(*sides, matrix.layout, "y", SMALL_SETTINGS)
    assert passes.call_count > 1 and sum(matches) == 1


def test_block_packs_features_into_one_field_per_dtype(tmp_path):
    features = np.random.default_rng(1).integers(0, 400, (50, 30))
    bin_edges = [np.arange(300 if index % 3 else 5) + 0.5 for index in range(30)]
    columns = {
        "inputs": (features * 1.0).tolist(),
        "_fold": [0] * 50,
        "_weight": [1.0] * 50,
        "y": [0, 1] * 25,
    }
    (block_metadata,) = histograms.write_blocks(
        str(tmp_path), bin_edges, [pa.record_batch(columns)]
    )
    block_slice = histograms.BlockSlice(block_metadata["block"][0].as_py(), 7, 20)
    assert len(pa.ipc.open_file(tmp_path / block_slice.block / "rows").schema) == 4
    read_column = histograms._open_column_reader(
        *histograms.resolve_mmap_filesystem(str(tmp_path)), block_slice
    )
    assert read_column("y").tolist() == columns["y"][7:27]
    for index, edges in enumerate(bin_edges):
        assert (
            read_column(index).tolist()
            == np.minimum(features[7:27, index], len(edges)).tolist()
        )


def test_fit_skips_vector_assembly_and_matches_vector_input(matrix, sides, model):
    raising_col = when(raise_error("a vector was built").isNull(), col("features"))
    without_vectors = [df.withColumn("features", raising_col) for df in sides]
    only_vectors = [df.select("id", "fold", "y", "features") for df in sides]
    for splits in (without_vectors, only_vectors):
        assert (
            fit_boosted(*splits, matrix.layout, "y", SMALL_SETTINGS).valid_losses
            == model.valid_losses
        )


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 300])
def test_bin_values_matches_searchsorted(size):
    edges = np.arange(size, dtype=float)
    values = np.r_[edges, edges + 0.5, -0.0, -np.inf, np.inf, np.nan]
    bins = histograms._bin_values(edges, values)
    assert (
        bins.dtype == np.min_scalar_type(size)
        and bins.tolist() == edges.searchsorted(values).tolist()
    )


def test_small_task_results_are_padded_without_affecting_sums(
    matrix, sides, model, passes
):
    original_collect = RDD.collect
    padding_per_partition = []

    def collect_spy(rdd):
        records = original_collect(rdd)
        padding_per_partition.append(
            sum(isinstance(record, bytes) for record in records)
            / rdd.getNumPartitions()
        )
        return records

    with mock.patch.object(RDD, "collect", collect_spy):
        assert (
            fit_boosted(*sides, matrix.layout, "y", SMALL_SETTINGS).valid_losses
            == model.valid_losses
        )
    assert passes.called and padding_per_partition == [1] * passes.call_count


def test_fit_and_score_do_not_evaluate_feature_columns_in_spark(rows, matrix):
    weight = 0.9 + col("id") % 21 / 100
    is_holdout = col("fold") == 0
    matrix_df = matrix.rows.withColumn("weight", weight)
    raw_df = rows.withColumn("weight", weight)
    raise_on_eval = raise_error("the inputs were assembled").isNull()
    guarded_df = matrix_df.withColumns(
        {name: when(raise_on_eval, col(name)) for name in (FEATURES, FEATURE_ARRAY)}
    )
    vectors_df = matrix_df.select("id", "fold", "y", "weight", FEATURES)
    specs = [
        FitSpec("y", SMALL_SETTINGS),
        FitSpec("y", SMALL_SETTINGS, ["gap", "noise"]),
    ]
    full_model, subset_model = fit_models(guarded_df, matrix.layout, is_holdout, specs)
    expected_models = fit_models(vectors_df, matrix.layout, is_holdout, specs)
    assert [full_model.valid_losses, subset_model.valid_losses] == [
        model.valid_losses for model in expected_models
    ]

    actual_df = score_matrix(guarded_df, {"whole": full_model, "part": subset_model})
    expected_df = (
        expected_models[1]
        .score(expected_models[0].score(raw_df, "whole"), "part")
        .drop(*matrix.layout.names)
    )
    assert actual_df.dtypes == expected_df.dtypes
    np.testing.assert_allclose(
        sorted(actual_df.collect()), sorted(expected_df.collect()), rtol=1e-12
    )


def test_score_matrix_handles_shuffled_and_duplicate_rows_from_two_matrices(
    rows, matrix, model
):
    modified_df = rows.withColumns(
        {"id": nullif(col("id") % 7, lit(0)), "kind": nullif("kind", lit(100))}
    )
    second_df = TrainingMatrix.build(
        modified_df, matrix.layout, ["id"], ["fold", "y"], 3000
    ).rows
    union_df = (
        matrix.rows.filter("id % 4 > 0")
        .union(second_df)
        .union(second_df.filter("fold = 1"))
        .repartition(5)
    )
    scored_df = model.score(union_df, "walked")
    results = score_matrix(scored_df, {"score": model}).collect()
    assert len(results) == 2250 + 3000 + 1000
    assert [row.score for row in results] == pytest.approx(
        [row.walked for row in results], rel=1e-12
    )


def test_matrix_preserves_rows_across_files_and_allows_empty_input(spark):
    layout = InputLayout(["twice"], {})
    df = spark.range(40_000, numPartitions=1).selectExpr("id", "2 * id AS twice")
    matrix_df = TrainingMatrix.build(df, layout, ["id"], [], 1).rows
    assert len(matrix_df.inputFiles()) == 3
    assert sorted(matrix_df.select("id", FEATURE_ARRAY).collect()) == [
        (i, [2.0 * i]) for i in range(40_000)
    ]
    assert TrainingMatrix.build(df.limit(0), layout, ["id"], [], 0).rows.isEmpty()
