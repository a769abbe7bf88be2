import random
from collections import defaultdict

import numpy as np
import pytest

from daymark.operators import calibration
from daymark.operators.calibration import calibrate, fit_isotonic
from daymark.plans.run_comparison import compute_blend_weights
from daymark.queries import scores
from daymark.queries.inputs import load_labelled_rows, load_run_scores
from tests.comparison import assert_same_rows, connect_duckdb


def fetch_scored_rows(data_dir, predicate="true"):
    sql = f"WITH {scores.SCORED_ROWS_SQL} SELECT run_name, row_id, score, is_installed FROM scored WHERE {predicate}"
    return connect_duckdb(data_dir).sql(sql).fetchall()


def brute_force_isotonic_regression(pairs):
    """Fit each score by the max-min formula: the max over starts of the min label mean of intervals containing it."""
    unique_scores, inverse = np.unique(
        [score for score, _ in pairs], return_inverse=True
    )
    cum_counts, cum_positives = (
        np.r_[0, np.cumsum(np.bincount(inverse, weights))]
        for weights in (None, [y for _, y in pairs])
    )
    fitted = np.zeros(len(unique_scores))
    for start in range(len(unique_scores)):
        means = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return dict(zip(unique_scores.tolist(), fitted.tolist()))


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_calibration_matches_exact_isotonic_regression(
    spark, request, tmp_path, folder
):
    rows = fetch_scored_rows(data_dir := request.getfixturevalue(folder))
    fits = {
        run: brute_force_isotonic_regression([row[2:] for row in rows if row[0] == run])
        for run in {row[0] for row in rows}
    }
    actual_df = scores.calibrate_run_scores(spark, data_dir, f"{tmp_path}/steps")
    assert_same_rows(
        actual_df.collect(),
        [(run, row_id, score, fits[run][score]) for run, row_id, score, _ in rows],
    )
    assert sum(
        step.n for step in spark.read.parquet(f"{tmp_path}/steps").collect()
    ) == len(rows)


def test_isotonic_fit_with_multilevel_pooling_calibrates_unseen_scores(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(calibration, "_SLICES_PER_TASK", 2)
    rng = random.Random(1)
    pairs = [
        (score / 300, int(rng.random() < abs(score - 100) / 200))
        for score in rng.choices(range(300), k=900)
    ]
    train_df = spark.createDataFrame(
        [("run", *pair) for pair in pairs], "run string, score double, y int"
    ).coalesce(1)
    fitted = brute_force_isotonic_regression(pairs)
    expected = [
        (-1.0, fitted[min(fitted)]),
        (None, None),
        *((score + 1e-4, value) for score, value in fitted.items()),
    ]
    unseen_df = spark.createDataFrame(
        [("run", score) for score, _ in expected], "run string, score double"
    ).coalesce(1)
    steps_df = fit_isotonic(train_df, "y", "score", "run").cache()
    assert_same_rows(
        calibrate(unseen_df, steps_df, "score", "run").drop("run").collect(), expected
    )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_blend_weights_minimize_log_loss(spark, request, folder):
    likelihoods_by_id = defaultdict(dict)
    data_dir = request.getfixturevalue(folder)
    for run, row_id, score, label in fetch_scored_rows(data_dir, "f_1 = 66"):
        clipped = min(max(score, 1e-7), 1 - 1e-7)
        likelihoods_by_id[row_id][run] = clipped if label else 1 - clipped
    report = scores.stack_runs(spark, data_dir).collect()
    runs = [result.run_name for result in report]
    likelihoods = np.array(
        [
            [row.get(run, np.mean([*row.values()])) for run in runs]
            for row in likelihoods_by_id.values()
        ]
    )

    def log_loss(weights):
        return -np.log(likelihoods @ weights).mean()

    weights = np.array([result.weight for result in report])
    uniform_weights = np.full(len(report), 1 / len(report))
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
    for result, one_hot_weights in zip(report, np.eye(len(report))):
        assert (result.n_scored, result.n_rows) == (
            sum(result.run_name in row for row in likelihoods_by_id.values()),
            len(likelihoods_by_id),
        )
        assert result[4:] == pytest.approx(
            (log_loss(one_hot_weights), log_loss(uniform_weights), log_loss(weights))
        )
    em_weights = uniform_weights
    for _ in range(20_000):
        em_weights = (
            em_weights
            * (likelihoods.T @ (1 / (likelihoods @ em_weights)))
            / len(likelihoods)
        )
    assert log_loss(weights) <= log_loss(em_weights) + 1e-7


def test_blend_weights_are_empty_for_day_without_scores(spark, odd_dir):
    assert compute_blend_weights(
        load_run_scores(spark, odd_dir),
        load_labelled_rows(spark, odd_dir).filter("f_1 = 0"),
    ).isEmpty()
