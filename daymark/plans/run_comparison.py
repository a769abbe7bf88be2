"""Compare, blend and calibrate runs using their logged scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    size,
    sqrt,
    stddev_samp,
    transform,
    try_element_at,
)

from daymark.functions.losses import FOLD_CLIP, RUN_CLIP, clip_probability, row_log_loss
from daymark.layout import INSTALL
from daymark.models.boosting import SCORE
from daymark.models.stacking import blend_loss, fit_blend_weights
from daymark.operators.calibration import calibrate, fit_isotonic
from daymark.operators.columns import create_small_df
from daymark.plans.evaluation import LOGGED, RUN, logged_per_row, scored_rows
from daymark.runtime import materialize
from daymark.sources.predictions import ROW_ID
from daymark.sources.tables import Table

# Blending requires one aggregate for every pair of runs.
MAX_BLENDED_RUNS = 64

_BLEND_WEIGHTS_SCHEMA = f"""
    {RUN} string, n_scored bigint, n_rows bigint,
    weight double, run_loss double, equal_loss double, blend_loss double"""


def compute_paired_losses(scores_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Return log losses, mean difference and standard error for each pair of runs, over the ``n`` rows both scored.

    A ``mean_diff`` several ``std_error`` below zero means ``run_a`` is significantly better. Pairs are generated
    from each row's small array of runs to avoid a self-join of the score log.
    """
    exploded_df = logged_per_row(scores_df, labelled_df).select(
        INSTALL, LOGGED, explode(LOGGED).alias("a")
    )
    pairs_df = exploded_df.select(INSTALL, "a", explode(LOGGED).alias("b")).filter(
        col("a")[RUN] < col("b")[RUN]
    )
    loss_a, loss_b = (
        row_log_loss(col(INSTALL), col(side)[SCORE], RUN_CLIP) for side in "ab"
    )
    return pairs_df.groupBy(
        col("a")[RUN].alias("run_a"), col("b")[RUN].alias("run_b")
    ).agg(
        count("*").alias("n"),
        avg(loss_a).alias("loss_a"),
        avg(loss_b).alias("loss_b"),
        avg(loss_a - loss_b).alias("mean_diff"),
        (stddev_samp(loss_a - loss_b) / sqrt(count("*"))).alias("std_error"),
    )


def compute_blend_weights(scores_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Return each run's ``weight`` in the blend that minimizes loss on the labelled rows, with losses for comparison.

    If a run has no score for a row, it is imputed with the mean of the other runs' scores.
    """
    logged_df = materialize(logged_per_row(scores_df, labelled_df))
    runs = (
        logged_df.select(inline(LOGGED))
        .groupBy(RUN)
        .count()
        .orderBy(RUN)
        .take(MAX_BLENDED_RUNS + 1)
    )
    if len(runs) > MAX_BLENDED_RUNS:
        raise ValueError(f"Choose at most {MAX_BLENDED_RUNS} runs to blend")
    if not runs:
        return scores_df.sparkSession.createDataFrame([], _BLEND_WEIGHTS_SCHEMA)

    # The probability that each run assigned to the true label.
    likelihoods = transform(
        LOGGED,
        lambda entry: F.abs(
            1 - col(INSTALL) - clip_probability(entry[SCORE], FOLD_CLIP)
        ),
    )
    mean = aggregate(likelihoods, lit(0.0), lambda acc, x: acc + x) / size(LOGGED)
    by_run_df = logged_df.select(
        map_from_arrays(col(LOGGED)[RUN], likelihoods).alias("chances"),
        mean.alias("mean"),
    )
    columns = (coalesce(try_element_at("chances", lit(run)), "mean") for run, _ in runs)
    names = [f"run_{index}" for index in range(len(runs))]
    wide_df = materialize(by_run_df.select(*columns).toDF(*names))

    weights = fit_blend_weights(wide_df, names)
    weight_vectors = ([1 / len(runs)] * len(runs), weights, *np.eye(len(runs)))
    n_rows, equal_loss, best_loss, *run_losses = wide_df.agg(
        count("*"), *(blend_loss(names, w) for w in weight_vectors)
    ).first()
    report_rows = [
        (*run, n_rows, weight, loss, equal_loss, best_loss)
        for run, weight, loss in zip(runs, weights, run_losses)
    ]
    return create_small_df(scores_df.sparkSession, report_rows, _BLEND_WEIGHTS_SCHEMA)


def calibrate_runs(
    scores_df: DataFrame, labelled_df: DataFrame, path: str
) -> DataFrame:
    """Calibrate each run's scores to install rates by isotonic regression, overwriting ``path`` with the fitted steps."""
    scored_df = materialize(scored_rows(scores_df, labelled_df))
    calibration_df = Table(scores_df.sparkSession, path).write(
        fit_isotonic(scored_df, INSTALL, SCORE, RUN)
    )
    return calibrate(scored_df.select(RUN, ROW_ID, SCORE), calibration_df, SCORE, RUN)
