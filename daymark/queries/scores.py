"""Evaluation metrics and ensembling for scores logged by previous model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daymark.layout import DAY, INSTALL, HIGH_CARDINALITY_COLUMNS, VALID_DAY
from daymark.models.boosting import SCORE
from daymark.operators.diagnostics import cold_start_report
from daymark.operators.metrics import approx_auc, loss_report, roc_auc
from daymark.plans.evaluation import RUN, blend_and_submit, fold_report, scored_rows
from daymark.plans.run_comparison import (
    compute_blend_weights,
    calibrate_runs,
    compute_paired_losses,
)
from daymark.queries.inputs import (
    load_fold_scores,
    load_labelled_rows,
    load_run_scores,
    load_unlabelled_rows,
)
from daymark.queries.sql_parts import log_loss_sql, unpivot_sql
from daymark.runtime import new_scratch_path

SCORED_ROWS_SQL = """
scored AS (
    SELECT * FROM (SELECT DISTINCT * FROM valid_scores WHERE score IS NOT NULL) JOIN impressions_train ON f_0 = row_id
)"""

LOSS_AND_ENTROPY_SQL = f"""
avg({log_loss_sql("is_installed", "score", "1e-15")}) AS log_loss,
CASE WHEN install_rate NOT IN (0, 1)
     THEN log_loss / -(install_rate * ln(install_rate) + (1 - install_rate) * ln(1 - install_rate))
END AS normalized_entropy"""


def run_loss_and_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's log loss and normalized entropy on its held-out rows."""
    report_df = loss_report(_load_scored_rows(spark, data_dir), INSTALL, SCORE, [RUN])
    return report_df.withColumnRenamed("label_rate", "install_rate").drop("mean_score")


RUN_LOSS_AND_ENTROPY_SQL = f"""
WITH {SCORED_ROWS_SQL}
SELECT run_name, count(*) AS n, avg(is_installed) AS install_rate, {LOSS_AND_ENTROPY_SQL} FROM scored GROUP BY run_name
"""


def fold_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's log loss and its run's pooled out-of-fold loss on the validation day."""
    return fold_report(
        load_run_scores(spark, data_dir), load_labelled_rows(spark, data_dir), VALID_DAY
    )


FOLD_LOSSES_SQL = f"""
WITH {SCORED_ROWS_SQL},
losses AS (SELECT run_name, fold, f_1, {log_loss_sql("is_installed", "score", "1e-7")} AS loss FROM scored)
SELECT run_name, fold, count(*) AS n, avg(loss) AS fold_loss,
       (SELECT avg(loss) FROM losses d WHERE d.run_name = l.run_name AND d.f_1 = 66) AS last_day_loss
FROM losses l
GROUP BY run_name, fold
"""


def run_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    return roc_auc(_load_scored_rows(spark, data_dir), INSTALL, SCORE, [RUN])


RUN_AUC_SQL = f"""
WITH {SCORED_ROWS_SQL},
ranked AS (
    SELECT run_name, is_installed,
           rank() OVER (PARTITION BY run_name ORDER BY score)
               + (count(*) OVER (PARTITION BY run_name, score) - 1) / 2 AS mid_rank
    FROM scored
)
SELECT run_name, count(*) FILTER (is_installed = 1) AS n_positive, count(*) FILTER (is_installed = 0) AS n_negative,
       (sum(mid_rank * is_installed) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked
GROUP BY run_name
"""


def approx_run_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC AUC to within 0.002, without ranking the scores."""
    return approx_auc(_load_scored_rows(spark, data_dir), INSTALL, SCORE, [RUN])


def cold_start_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's metrics on rows with unseen versus previously seen category values."""
    labelled_df = load_labelled_rows(spark, data_dir)
    scored_df = scored_rows(
        load_run_scores(spark, data_dir), labelled_df, [DAY, *HIGH_CARDINALITY_COLUMNS]
    )
    report_df = cold_start_report(
        scored_df, labelled_df, HIGH_CARDINALITY_COLUMNS, DAY, INSTALL, SCORE, [RUN]
    )
    return report_df.withColumnRenamed("label_rate", "install_rate")


COLD_START_METRICS_SQL = f"""
WITH {SCORED_ROWS_SQL},
history AS (SELECT DISTINCT * FROM {unpivot_sql("impressions_train", HIGH_CARDINALITY_COLUMNS)}),
marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM history h WHERE h.feature = r.feature AND h.value IS NOT DISTINCT FROM r.value AND h.f_1 < r.f_1
    ) AS is_seen
    FROM {unpivot_sql("scored", HIGH_CARDINALITY_COLUMNS, "run_name, f_1, is_installed, score")} r
)
SELECT run_name, feature, is_seen, count(*) AS n, avg(is_installed) AS install_rate, avg(score) AS mean_score,
       {LOSS_AND_ENTROPY_SQL}
FROM marked
GROUP BY run_name, feature, is_seen
"""


def blend_and_write_submission(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Average the fold models' scores for each test row, and write the prediction file."""
    return blend_and_submit(
        load_fold_scores(spark, data_dir),
        load_unlabelled_rows(spark, data_dir),
        output or new_scratch_path(spark, "submission"),
    )


BLEND_AND_WRITE_SUBMISSION_SQL = """
SELECT f_0 AS row_id, avg(score) AS is_clicked, avg(score) AS is_installed, count(score)::INT AS n_folds
FROM impressions_test LEFT JOIN (SELECT DISTINCT * FROM test_scores) s ON s.row_id = f_0
GROUP BY f_0
"""


def compare_runs_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean log loss difference and its standard error for each pair of runs, on the rows both scored."""
    return compute_paired_losses(
        load_run_scores(spark, data_dir), load_labelled_rows(spark, data_dir)
    )


COMPARE_RUNS_PAIRED_SQL = f"""
WITH {SCORED_ROWS_SQL},
losses AS (SELECT run_name, row_id, {log_loss_sql("is_installed", "score", "1e-15")} AS loss FROM scored)
SELECT a.run_name AS run_a, b.run_name AS run_b, count(*) AS n, avg(a.loss) AS loss_a, avg(b.loss) AS loss_b,
       avg(a.loss - b.loss) AS mean_diff, stddev_samp(a.loss - b.loss) / sqrt(count(*)) AS std_error
FROM losses a JOIN losses b ON a.row_id = b.row_id AND a.run_name < b.run_name
GROUP BY ALL
"""


def stack_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the blend weights that minimize the log loss of the runs' held-out scores on the validation day."""
    return compute_blend_weights(
        load_run_scores(spark, data_dir),
        load_labelled_rows(spark, data_dir).filter(col(DAY) == VALID_DAY),
    )


def calibrate_run_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Calibrate each run's scores to observed install rates with a monotonic mapping, and save the mapping."""
    path = output or new_scratch_path(spark, "calibration")
    return calibrate_runs(
        load_run_scores(spark, data_dir), load_labelled_rows(spark, data_dir), path
    )


def _load_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_rows(
        load_run_scores(spark, data_dir), load_labelled_rows(spark, data_dir)
    )
