import math
from dataclasses import replace

import pytest
from daymark.models.boosting import QUICK, BoostingSettings
from daymark.plans.features import FeatureBuilder, save_splits
from daymark.plans.matrices import FOLD_MODES, TrainingRows, fit_holdout
from daymark.plans.recipes import RAW, Recipe, resolve_recipe
from daymark.queries import models
from daymark.queries.inputs import load_labelled_rows, load_unlabelled_rows
from daymark.sources import files
from daymark.sources.tables import Table

TINY_SETTINGS = BoostingSettings(
    max_leaves=2,
    min_leaf_rows=20,
    input_share=1,
    learning_rate=0.3,
    max_rounds=3,
    max_bins=16,
)
WEEKLY_RECIPE = Recipe("weekly", ("share_trailing_week",))


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return load_labelled_rows(spark, odd_dir), load_unlabelled_rows(spark, odd_dir)


def valid_losses(pairs):
    """Return the log loss of the (label, score) pairs and of a baseline that always predicts their base rate."""
    base_rate = sum(label for label, _ in pairs) / len(pairs)
    loss = -sum(
        math.log(score if label else 1 - score) for label, score in pairs
    ) / len(pairs)
    return loss, -(
        base_rate * math.log(base_rate) + (1 - base_rate) * math.log(1 - base_rate)
    )


def assert_beats_the_base_rate(
    spark, data_dir, predictions, score_col, label_col="is_installed"
):
    labels = dict(
        load_labelled_rows(spark, data_dir).select("f_0", label_col).collect()
    )
    assert all(0 < row[score_col] < 1 for row in predictions)
    loss, baseline_loss = valid_losses(
        [
            (labels[row.row_id], row[score_col])
            for row in predictions
            if row.split == "valid"
        ]
    )
    assert loss < baseline_loss


def test_training_reads_stored_features_without_copying(tables, tmp_path):
    training_rows = TrainingRows.built_by(FeatureBuilder(*tables, RAW))
    stored_df = save_splits(training_rows.features, f"{tmp_path}/features").read()
    matrix = TrainingRows.stored_in(stored_df, RAW).holdout_matrix()
    assert set(matrix.rows.inputFiles()) == set(stored_df.inputFiles())
    assert (
        fit_holdout(matrix, TINY_SETTINGS).valid_losses
        == fit_holdout(training_rows.holdout_matrix(), TINY_SETTINGS).valid_losses
    )


def test_click_and_install_models_beat_the_base_rate_on_the_sample(spark, medium_dir):
    predictions = models.click_and_install_models(spark, medium_dir).collect()
    for label in ("is_clicked", "is_installed"):
        assert_beats_the_base_rate(spark, medium_dir, predictions, label, label)


@pytest.mark.parametrize(
    ("job", "score"),
    [
        (models.train_and_submit_holdout, "is_installed"),
        (models.quick_run_recent_days, "score"),
        (models.recency_weighted_model, "score"),
        (models.train_and_submit_day_folds, "score"),
        (models.train_and_submit_stratified_folds, "score"),
        (models.train_and_submit_time_folds, "score"),
    ],
)
def test_training_jobs_learn_synthetic_signal(spark, odd_dir, job, score):
    predictions = job(spark, odd_dir, TINY_SETTINGS).collect()
    assert len({row.row_id for row in predictions}) == len(predictions)
    assert sum(row.split == "test" for row in predictions) == 61
    assert_beats_the_base_rate(
        spark,
        odd_dir,
        [row for row in predictions if row.asDict().get("fold") != -1],
        score,
    )


@pytest.mark.parametrize("mode", FOLD_MODES)
def test_all_22_folds_beat_the_base_rate_on_the_sample(spark, medium_dir, mode):
    predictions = getattr(models, f"train_and_submit_{mode}")(
        spark, medium_dir, replace(QUICK, max_rounds=5)
    ).collect()
    assert {row.fold for row in predictions} - {-1} == {None, *range(22)}
    assert_beats_the_base_rate(
        spark, medium_dir, [row for row in predictions if row.fold != -1], "score"
    )


def test_quick_fit_triggers_early_stopping_on_the_sample(spark, medium_dir):
    curve = models.learning_curve(spark, medium_dir).collect()
    (best,) = (row for row in curve if row.is_best)
    assert len(curve) == best.round_no + 100 and best.valid_loss < curve[0].valid_loss


def test_run_summary_contains_learning_curves_of_scoring_model(
    spark, odd_dir, tmp_path
):
    overfit_settings = replace(
        TINY_SETTINGS,
        max_leaves=16,
        min_leaf_rows=2,
        max_rounds=10_000,
        patience=2,
        learning_rate=1,
    )
    test, train, valid = sorted(
        models.full_default_run(
            spark, odd_dir, overfit_settings, str(tmp_path)
        ).collect()
    )
    assert (test.n_rows, test.curve, test.log_loss, test.normalized_entropy) == (
        61,
        None,
        None,
        None,
    )
    assert (
        valid.best_round
        == valid.curve.index(min(valid.curve)) + 1
        == valid.n_rounds - 2
    )
    for split in (train, valid):
        assert len(split.curve) == split.n_rounds and split.log_loss == pytest.approx(
            split.curve[split.best_round - 1]
        )
    assert (
        spark.read.csv(f"{tmp_path}/run/submission", sep="\t", header=True).count()
        == 61
    )


def test_tuning_saves_settings_with_lowest_validation_loss(spark, odd_dir, tmp_path):
    candidates = [
        replace(TINY_SETTINGS, min_leaf_rows=600),
        TINY_SETTINGS,
        TINY_SETTINGS,
    ]
    trials = models.tune_model_settings(
        spark, odd_dir, candidates, f"{tmp_path}/best"
    ).collect()
    assert [trial.is_best for trial in trials] == [False, True, False] and trials[1][
        1:-1
    ] == trials[2][1:-1]
    assert (
        BoostingSettings(**files.read_json(spark, f"{tmp_path}/best/boosting.json"))
        == TINY_SETTINGS
    )


def test_training_loss_decreases_and_signal_feature_has_highest_importance(
    spark, odd_dir
):
    curve = models.learning_curve(spark, odd_dir, TINY_SETTINGS).collect()
    assert (
        curve[-1].train_loss < curve[0].train_loss
        and sum(row.is_best for row in curve) == 1
    )
    assert (
        models.split_importance(spark, odd_dir, TINY_SETTINGS)
        .filter("rank = 1")
        .first()
        .feature
        == "f_5"
    )


def test_saved_model_reproduces_training_job_scores(spark, odd_dir):
    scores = models.score_with_saved_model(
        spark, odd_dir, replace(TINY_SETTINGS, max_leaves=16, min_leaf_rows=5)
    ).collect()
    assert len(scores) == 61 and len({row.score for row in scores}) > 1
    assert [row.score for row in scores] == pytest.approx(
        [row.score_direct for row in scores], abs=1e-9
    )


def test_forward_selection_keeps_feature_family_only_if_validation_loss_improves(
    spark, odd_dir
):
    steps = models.forward_feature_selection(
        spark, odd_dir, replace(TINY_SETTINGS, max_leaves=4, input_share=0.5)
    ).collect()
    sizes = {
        "raw": 62,
        "ratio": 1,
        "shares": 6,
        "frequencies": 20,
        "crosses": 8,
        "daily_means": 2,
        "prior_means": 12,
    }
    assert [step.family for step in steps] == [*sizes, "week"]
    n_selected, best_loss = 0, math.inf
    for step in steps:
        assert (step.n_inputs, step.kept) == (
            n_selected + sizes.get(step.family, 1),
            step.valid_loss < best_loss,
        )
        if step.kept:
            n_selected = step.n_inputs
            best_loss = step.valid_loss
