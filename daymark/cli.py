"""Command-line interface for the jobs: ``python -m daymark <job> --help``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from daymark.layout import (
    CATEGORICAL_COLUMNS,
    DAY,
    FOLD_SCORES_SCHEMA,
    ID,
    INGESTED_SCHEMA,
    INSTALL,
    LABELS,
    NUMERIC_COLUMNS,
    UNLABELLED_SCHEMA,
)
from daymark.models.boosting import NAMED_SETTINGS, SCORE, BoostingSettings
from daymark.operators.drift import adversarial_scores
from daymark.plans.features import FeatureBuilder, build_feature_tables
from daymark.plans.ingest import ingest_delivery, deduplicate_by_id
from daymark.plans.late_rows import merge_late_rows
from daymark.plans.publication import publish
from daymark.plans.quality import validate_tables
from daymark.plans.recipes import RECIPES, Recipe, resolve_recipe
from daymark.plans.selection import (
    drop_drifted,
    save_recipe,
    select_families,
    tune_boosting,
)
from daymark.plans.serving import Scorer, train_scorer
from daymark.plans.serving_skew import measure_serving_skew
from daymark.plans.training import (
    FOLDS,
    HOLDOUT,
    SPLIT_MODES,
    Run,
    RunSettings,
    run_delivery,
    train_and_submit,
)
from daymark.runtime import build_session
from daymark.sources import files
from daymark.sources.impressions import read_labelled, read_parquet, read_unlabelled
from daymark.sources.predictions import ROW_ID, write_predictions
from daymark.sources.shard_reports import infer_schema, build_load_report
from daymark.sources.shards import read_shard_headers, read_shard_lines
from daymark.sources.tables import Output, Table, is_committed_output
from daymark.streaming.ingest import start_ingest

Job = Callable[[SparkSession, argparse.Namespace], None]

_OPTIONS = {
    "delivery": {
        "required": True,
        "help": "folder that holds train/*.csv and test/*.csv",
    },
    "labelled": {
        "required": True,
        "help": "labelled impressions: Parquet, or a table written by another job",
    },
    "test": {
        "required": True,
        "help": "impressions to score: *.parquet, a table written by another job, or text",
    },
    "late": {"required": True, "help": "labelled impressions that came late"},
    "scorer": {"required": True, "help": "where the fit job saved its model"},
    "scores": {
        "required": True,
        "help": "the fold models' scores for the test rows: row_id, fold, score",
    },
    "candidates": {
        "required": True,
        "help": "JSON file with a list of boosting settings",
    },
    "day": {"required": True, "type": int, "help": "the labelled day to replay"},
    "output": {"required": True, "help": "folder for the results"},
    "recipe": {
        "default": "standard",
        "help": f"one of {', '.join(RECIPES)}, or a saved recipe.json",
    },
    "boosting": {
        "default": "production",
        "help": f"one of {', '.join(NAMED_SETTINGS)}, or a JSON file of settings",
    },
    "seed": {"type": int, "help": "replaces the seed of the boosting settings"},
    "split": {"default": HOLDOUT, "choices": SPLIT_MODES},
    "folds": {"type": int, "default": FOLDS},
    "labels": {
        "nargs": "+",
        "default": [INSTALL],
        "choices": LABELS,
        "help": "one model is fitted per label",
    },
    "threshold": {
        "type": float,
        "default": 0.75,
        "help": "drift score from which a column is dropped",
    },
    "every": {
        "help": "keep running and look for shards at this interval, such as '1 minute'"
    },
}
_TRAINING_OPTIONS = ("recipe", "boosting", "seed", "split", "folds", "labels")
_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="daymark", description="Features and response models for impression logs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    _JOBS[args.job][0](spark or build_session(f"daymark {args.job}"), args)


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    def decorator(job: Job) -> Job:
        _JOBS[name] = (job, options)
        return job

    return decorator


@_register_job("inspect", "delivery", "output")
def _inspect(spark: SparkSession, given: argparse.Namespace) -> None:
    """Report on a delivery's shards and column types without ingesting it."""
    lines_df = read_shard_lines(spark, given.delivery)
    Table(spark, f"{given.output}/files").write(build_load_report(lines_df))
    column_types_df = infer_schema(lines_df, read_shard_headers(spark, given.delivery))
    _show_report(
        Table(spark, f"{given.output}/columns")
        .write(column_types_df)
        .orderBy("source", "column_name")
    )


@_register_job("ingest", "delivery", "output")
def _ingest(spark: SparkSession, given: argparse.Namespace) -> None:
    """Ingest a delivery into the train, test and quarantine tables."""
    tables = ingest_delivery(spark, given.delivery, given.output)
    print(
        json.dumps(
            {name: table.read().count() for name, table in tables._asdict().items()}
        )
    )


@_register_job("watch", "delivery", "output", "every")
def _watch(spark: SparkSession, given: argparse.Namespace) -> None:
    """Incrementally append new shards with exactly-once semantics."""
    start_ingest(
        spark, given.delivery, given.output, every=given.every
    ).awaitTermination()


@_register_job("validate", "labelled", "test")
def _validate(spark: SparkSession, given: argparse.Namespace) -> None:
    """Count rows that violate the feature pipeline's data quality constraints."""
    labelled_df = read_labelled(spark, given.labelled)
    test_df = read_unlabelled(spark, given.test)
    _show_report(
        validate_tables(
            {
                "labelled": (labelled_df, INGESTED_SCHEMA),
                "test": (test_df, UNLABELLED_SCHEMA),
            }
        )
    )


@_register_job("merge", "labelled", "late", "output")
def _merge(spark: SparkSession, given: argparse.Namespace) -> None:
    """Upsert late-arriving rows into a stored copy of the labelled table."""
    merged_df = merge_late_rows(
        _load_labelled(spark, given), read_labelled(spark, given.late), given.output
    )
    _show_report(merged_df.groupBy("outcome").count())


@_register_job("features", "labelled", "test", "output", "recipe")
def _build_features(spark: SparkSession, given: argparse.Namespace) -> None:
    """Build a recipe's features and save them by split."""
    print(
        json.dumps(
            build_feature_tables(
                *_load_tables(spark, given), _load_recipe(spark, given), given.output
            ).folders()
        )
    )


@_register_job("train", "labelled", "test", "output", *_TRAINING_OPTIONS)
def _train(spark: SparkSession, given: argparse.Namespace) -> None:
    """Build features, fit and evaluate the models, and write the prediction file."""
    _print_run_summary(
        train_and_submit(
            *_load_tables(spark, given), given.output, _build_run_settings(spark, given)
        )
    )


@_register_job("run", "delivery", "output", *_TRAINING_OPTIONS)
def _run(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run ingestion and training end to end, resuming an interrupted run if there is one."""
    _print_run_summary(
        run_delivery(
            spark, given.delivery, given.output, _build_run_settings(spark, given)
        )
    )


@_register_job("fit", "labelled", "output", "recipe", "boosting", "seed")
def _fit(spark: SparkSession, given: argparse.Namespace) -> None:
    """Fit the install model and save it with the encodings for the next day."""
    builder = FeatureBuilder(
        _load_labelled(spark, given), None, _load_recipe(spark, given)
    )
    scorer, _ = train_scorer(builder, _load_boosting_settings(spark, given))
    scorer.save(spark, given.output)
    print(
        json.dumps(
            {
                "valid_loss": scorer.model.valid_loss,
                "best_round": scorer.model.best_round,
            }
        )
    )


@_register_job("score", "scorer", "test", "output")
def _score(spark: SparkSession, given: argparse.Namespace) -> None:
    """Score the test rows using only a saved model and write the prediction file."""
    scores_df = Scorer.load(spark, given.scorer).score(_load_test(spark, given))
    with Output(spark, given.output).publishing() as output_dir:
        write_predictions(scores_df, output_dir, ROW_ID, SCORE, SCORE)
    print(given.output)


@_register_job("drift", "labelled", "recipe")
def _detect_drift(spark: SparkSession, given: argparse.Namespace) -> None:
    """Rank raw columns by univariate adversarial validation score (validation day vs. other days)."""
    is_validation_day = col(DAY) == _load_recipe(spark, given).valid_day
    _show_report(
        adversarial_scores(
            _load_labelled(spark, given),
            [*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS],
            is_validation_day,
            ID,
        )
    )


@_register_job(
    "drop-drifted", "labelled", "output", "recipe", "threshold", "boosting", "seed"
)
def _drop_drifted(spark: SparkSession, given: argparse.Namespace) -> None:
    """Save the recipe without drifted columns, and compare validation loss before and after."""
    labelled_df = _load_labelled(spark, given)
    report_df, stable_recipe = drop_drifted(
        labelled_df,
        _load_boosting_settings(spark, given),
        given.threshold,
        _load_recipe(spark, given),
    )
    _show_report(report_df)
    print(save_recipe(spark, stable_recipe, given.output))


@_register_job("select", "labelled", "output", "boosting", "seed")
def _select_features(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run stepwise selection over the standard feature families and save the resulting recipe."""
    steps_df, selected_recipe = select_families(
        _load_labelled(spark, given), _load_boosting_settings(spark, given)
    )
    _show_report(steps_df)
    print(save_recipe(spark, selected_recipe, given.output))


@_register_job("tune", "labelled", "candidates", "output", "recipe")
def _tune(spark: SparkSession, given: argparse.Namespace) -> None:
    """Evaluate candidate boosting settings and save the best to a file for --boosting."""
    candidates = [
        BoostingSettings(**settings)
        for settings in files.read_json(spark, given.candidates)
    ]
    _show_report(
        tune_boosting(
            _load_labelled(spark, given),
            _load_recipe(spark, given),
            candidates,
            given.output,
        )
    )
    print(f"{given.output}/boosting.json")


@_register_job("replay", "labelled", "day", "recipe")
def _replay(spark: SparkSession, given: argparse.Namespace) -> None:
    """Replay a past day and report training-serving skew for each feature."""
    _show_report(
        measure_serving_skew(
            _load_labelled(spark, given), _load_recipe(spark, given), given.day
        ).orderBy(desc("n_changed"), "feature")
    )


@_register_job("publish", "labelled", "test", "scores", "output", "recipe")
def _publish(spark: SparkSession, given: argparse.Namespace) -> None:
    """Publish the raw tables, features and blended predictions to fixed paths."""
    scores_df = read_parquet(spark, given.scores, FOLD_SCORES_SCHEMA)
    for path in publish(
        *_load_tables(spark, given), scores_df, given.output, _load_recipe(spark, given)
    ):
        print(f"{given.output}/{path}")


def _load_tables(
    spark: SparkSession, given: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return _load_labelled(spark, given), _load_test(spark, given)


def _load_labelled(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Load labelled impressions, deduplicating ingested tables by id because ingestion keeps duplicates."""
    df = read_labelled(spark, given.labelled)
    return deduplicate_by_id(df) if is_committed_output(spark, given.labelled) else df


def _load_test(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    if is_committed_output(spark, given.test):
        return deduplicate_by_id(Table(spark, given.test).read())
    return read_unlabelled(spark, given.test)


def _load_recipe(spark: SparkSession, given: argparse.Namespace) -> Recipe:
    return resolve_recipe(
        files.read_json(spark, given.recipe)
        if given.recipe.endswith(".json")
        else given.recipe
    )


def _load_boosting_settings(
    spark: SparkSession, given: argparse.Namespace
) -> BoostingSettings:
    settings = NAMED_SETTINGS.get(given.boosting) or BoostingSettings(
        **files.read_json(spark, given.boosting)
    )
    return settings if given.seed is None else replace(settings, seed=given.seed)


def _build_run_settings(spark: SparkSession, given: argparse.Namespace) -> RunSettings:
    return RunSettings(
        _load_recipe(spark, given),
        _load_boosting_settings(spark, given),
        given.split,
        given.folds,
        tuple(given.labels),
    )


def _print_run_summary(run: Run) -> None:
    print(json.dumps({"folder": run.folder, "metrics": run.metrics()}, indent=1))


def _show_report(report_df: DataFrame) -> None:
    report_df.show(200, truncate=False)
