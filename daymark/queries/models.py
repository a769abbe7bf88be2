"""Training, scoring and model selection jobs. Most default to the quick boosting settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daymark.layout import CLICK, DAY, ID, INSTALL, LABELS, SPLIT
from daymark.models.boosting import QUICK, SCORE, BoostingSettings
from daymark.models.matrix import WEIGHT
from daymark.operators.folds import FOLD, is_labelled, is_train
from daymark.plans import selection
from daymark.plans.features import FeatureBuilder
from daymark.plans.matrices import TrainingRows, fit_holdout
from daymark.plans.recipes import RECENT, STANDARD, WEIGHTED
from daymark.plans.serving import Scorer, train_scorer
from daymark.plans.training import Run, RunSettings, score_column, train_and_submit
from daymark.queries.inputs import load_labelled_rows, load_unlabelled_rows
from daymark.runtime import new_scratch_path
from daymark.sources.predictions import ROW_ID

TUNING_CANDIDATES = (
    QUICK,
    replace(QUICK, max_leaves=4, input_share=0.8),
    replace(QUICK, max_leaves=16, min_leaf_rows=300, learning_rate=0.4),
    replace(QUICK, min_leaf_rows=30, input_share=0.2, learning_rate=0.5),
)


def train_and_submit_holdout(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingSettings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Run the main pipeline: train the install model with the validation day held out, then score it and the test day."""
    return held_out_predictions(
        _run_training(spark, data_dir, RunSettings(STANDARD, boosting), output)
    )


def full_default_run(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingSettings = BoostingSettings(),
    output: str | None = None,
) -> DataFrame:
    """Run the full pipeline with production settings and return per-split loss curves and the selected model's metrics."""
    return _run_training(
        spark, data_dir, RunSettings(STANDARD, boosting), output
    ).summary()


def tune_model_settings(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[BoostingSettings] = TUNING_CANDIDATES,
    output: str | None = None,
) -> DataFrame:
    """Evaluate candidate hyperparameters on the same features and save those with the lowest validation loss."""
    path = output or new_scratch_path(spark, "tuning")
    return selection.tune_boosting(
        load_labelled_rows(spark, data_dir), STANDARD, candidates, path
    )


def train_and_submit_day_folds(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingSettings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Run 22-fold cross-validation grouped by day. Test scores are averaged across the fold models."""
    return _get_fold_scores(
        _run_training(
            spark, data_dir, RunSettings(STANDARD, boosting, "day_folds"), output
        )
    )


def train_and_submit_stratified_folds(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingSettings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Run shuffled 22-fold cross-validation stratified by install label. Test scores are averaged across the fold models."""
    return _get_fold_scores(
        _run_training(
            spark, data_dir, RunSettings(STANDARD, boosting, "stratified_folds"), output
        )
    )


def train_and_submit_time_folds(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingSettings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Run a 22-fold expanding-window backtest. Test scores are averaged across the fold models."""
    return _get_fold_scores(
        _run_training(
            spark, data_dir, RunSettings(STANDARD, boosting, "time_folds"), output
        )
    )


def quick_run_recent_days(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingSettings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Run the main pipeline on data from day 55 onwards, for quick experiments."""
    return _get_install_scores(
        _run_training(spark, data_dir, RunSettings(RECENT, boosting), output),
        DAY,
        SPLIT,
    )


def recency_weighted_model(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingSettings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Run the main pipeline with higher sample weights for recent days."""
    return _get_install_scores(
        _run_training(spark, data_dir, RunSettings(WEIGHTED, boosting), output),
        SPLIT,
        WEIGHT,
    )


def click_and_install_models(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingSettings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Train one model per label on the same features, so click predictions come from a dedicated model."""
    run = _run_training(
        spark, data_dir, RunSettings(STANDARD, boosting, labels=LABELS), output
    )
    return held_out_predictions(run, click=CLICK)


def learning_curve(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings = QUICK
) -> DataFrame:
    """Return the install model's training and validation loss per boosting round, and the early-stopping round."""
    training_rows = TrainingRows.built_by(
        FeatureBuilder(load_labelled_rows(spark, data_dir), None, STANDARD)
    )
    return fit_holdout(training_rows.holdout_matrix(), boosting).curve(spark)


def split_importance(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingSettings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Return the install model's top 50 features by split count."""
    output = output or new_scratch_path(spark, "training")
    return train_and_submit(
        load_labelled_rows(spark, data_dir),
        None,
        output,
        RunSettings(STANDARD, boosting),
    ).importance()


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingSettings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Save a model with its encodings, then return test scores from both the reloaded and the in-memory model."""
    test_df = load_unlabelled_rows(spark, data_dir)
    path = output or new_scratch_path(spark, "scorer")
    scorer, matrix = train_scorer(
        FeatureBuilder(load_labelled_rows(spark, data_dir), test_df, STANDARD), boosting
    )
    scorer.save(spark, path)
    direct_scores_df = scorer.model.score(
        matrix.rows.filter(~is_labelled()), "score_direct"
    )
    return direct_scores_df.select(col(ID).alias(ROW_ID), "score_direct").join(
        Scorer.load(spark, path).score(test_df), ROW_ID
    )


def forward_feature_selection(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingSettings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Add the standard feature families one at a time, keep those that reduce validation loss, and save the recipe."""
    steps_df, selected_recipe = selection.select_families(
        load_labelled_rows(spark, data_dir), boosting
    )
    selection.save_recipe(
        spark, selected_recipe, output or new_scratch_path(spark, "recipe")
    )
    return steps_df


def drop_drifted_and_retrain(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingSettings = QUICK,
    threshold: float = 0.75,
    output: str | None = None,
) -> DataFrame:
    """Drop drifted raw columns, report the effect on validation loss, and save the recipe without them."""
    report_df, pruned_recipe = selection.drop_drifted(
        load_labelled_rows(spark, data_dir), boosting, threshold
    )
    selection.save_recipe(
        spark, pruned_recipe, output or new_scratch_path(spark, "recipe")
    )
    return report_df


def held_out_predictions(run: Run, click: str = INSTALL) -> DataFrame:
    """Return a holdout run's validation and test predictions. ``click`` selects the model used for the click column."""
    score_columns = (
        col(score_column(model)).alias(label)
        for label, model in ((CLICK, click), (INSTALL, INSTALL))
    )
    return (
        run.scores()
        .filter(~is_train())
        .select(col(ID).alias(ROW_ID), SPLIT, *score_columns)
    )


def _run_training(
    spark: SparkSession, data_dir: str, settings: RunSettings, output: str | None
) -> Run:
    labelled_df = load_labelled_rows(spark, data_dir)
    test_df = load_unlabelled_rows(spark, data_dir)
    return train_and_submit(
        labelled_df, test_df, output or new_scratch_path(spark, "training"), settings
    )


def _get_fold_scores(run: Run) -> DataFrame:
    return _get_install_scores(run, SPLIT, FOLD)


def _get_install_scores(run: Run, *columns: str) -> DataFrame:
    return run.scores().select(
        col(ID).alias(ROW_ID), *columns, col(score_column(INSTALL)).alias(SCORE)
    )
