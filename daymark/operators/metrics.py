"""Per-group binary classification metrics for predicted probabilities, and fold score blending."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count,
    count_if,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from daymark.functions.losses import RUN_CLIP, normalized_entropy, row_log_loss
from daymark.functions.numeric import double_array
from daymark.operators.ordering import slice_by_range, add_prefix_sums

POSITIVES = "n_positive"
NEGATIVES = "n_negative"
LOSS_TOTALS = ("n", "sum_label", "sum_score", "sum_loss")

_NEGATIVES_BELOW = "_negatives_below"


def aggregate_loss_totals(
    scored: DataFrame, label: str, score: str, by: Sequence[str], clip: float = RUN_CLIP
) -> DataFrame:
    """Compute ``LOSS_TOTALS`` per group. They can be summed across groups or batches before ``compute_loss_metrics``."""
    exprs = (lit(1), col(label), col(score), row_log_loss(col(label), col(score), clip))
    totals = (F.sum(expr).alias(name) for name, expr in zip(LOSS_TOTALS, exprs))
    return scored.dropna(subset=[label, score]).groupBy(*by).agg(*totals)


def compute_loss_metrics(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``label_rate``, ``mean_score``, ``log_loss`` and ``normalized_entropy`` from loss totals."""
    label_rate, mean_score, log_loss = (
        col(name) / col("n") for name in LOSS_TOTALS[1:]
    )
    return totals.select(
        *by,
        "n",
        label_rate.alias("label_rate"),
        mean_score.alias("mean_score"),
        log_loss.alias("log_loss"),
        normalized_entropy(log_loss, label_rate).alias("normalized_entropy"),
    )


def loss_report(
    scored: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    clip: float = RUN_CLIP,
) -> DataFrame:
    """Compute log loss and normalized entropy per group, ignoring rows with a missing label or score."""
    return compute_loss_metrics(
        aggregate_loss_totals(scored, label, score, by, clip), by
    )


def roc_auc(
    scored: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact ROC AUC per group. Ties count as half, and the result is null if either class is missing.

    Counts the negatives below each distinct score instead of enumerating pairs. Ranking of large groups is
    distributed across tasks.
    """
    counts = (
        scored.dropna(subset=[label, score])
        .groupBy(*by, score)
        .agg(
            count_if(col(label) == 1).alias(POSITIVES),
            count_if(col(label) == 0).alias(NEGATIVES),
        )
    )
    return _aggregate_auc(
        add_prefix_sums(
            slice_by_range(counts, [*by, score]),
            by,
            [score],
            {_NEGATIVES_BELOW: col(NEGATIVES)},
        ),
        by,
    )


def binned_auc(bins: DataFrame, score: Column, by: Sequence[str]) -> DataFrame:
    """Compute ROC AUC from a bounded number of bins per group, each with ``n_positive`` and ``n_negative`` counts."""
    counts = bins.groupBy(*by, score.alias("_score")).agg(
        *(F.sum(name).alias(name) for name in (POSITIVES, NEGATIVES))
    )
    lower_scores_window = (
        Window.partitionBy(*by)
        .orderBy("_score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return _aggregate_auc(
        counts.withColumn(
            _NEGATIVES_BELOW, zeroifnull(F.sum(NEGATIVES).over(lower_scores_window))
        ),
        by,
    )


def approx_auc(
    scored: DataFrame,
    label: str,
    score: str,
    by: Sequence[str],
    tolerance: float = 0.002,
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``tolerance`` in a single pass, without ranking the rows.

    Each class is summarised by evenly spaced score quantiles, each representing an equal fraction of its rows.
    The CDF error per class is less than half the tolerance for any score distribution, and the AUC error is
    bounded by the sum of the two classes' errors.
    """
    num_quantiles = math.ceil(2 / tolerance)
    midpoints = double_array((i + 0.5) / num_quantiles for i in range(num_quantiles))
    class_quantiles = (
        scored.dropna(subset=[label, score])
        .groupBy(*by, label)
        .agg(
            count("*").alias("n"),
            percentile_approx(score, midpoints, 5 * num_quantiles).alias("quantiles"),
        )
    )
    exploded = class_quantiles.select(
        *by, label, "n", posexplode("quantiles").alias("point", score)
    )
    # Weight each quantile by its full class count. This keeps the weights integral and does not change the AUC.
    weighted = exploded.withColumns(
        {POSITIVES: col("n") * col(label), NEGATIVES: col("n") * (1 - col(label))}
    )
    auc = binned_auc(weighted, col(score), by)
    return auc.withColumns(
        {name: F.expr(f"{name} DIV {num_quantiles}") for name in (POSITIVES, NEGATIVES)}
    )


def blend_scores(
    fold_scores: DataFrame, row_id: str, fold: str, score: str
) -> DataFrame:
    """Return each row's mean score across folds and its ``n_folds``, after deduplicating (fold, score) pairs."""
    deduplicated_scores = sort_array(collect_set(struct(fold, score)))[score].alias(
        score
    )
    per_row = (
        fold_scores.dropna(subset=[score]).groupBy(row_id).agg(deduplicated_scores)
    )
    total = aggregate(score, lit(0.0), lambda acc, x: acc + x)
    return per_row.select(
        row_id, (total / size(score)).alias(score), size(score).alias("n_folds")
    )


def _aggregate_auc(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    u_statistic = F.sum(col(POSITIVES) * (col(_NEGATIVES_BELOW) + col(NEGATIVES) / 2))
    num_pairs = F.sum(POSITIVES).cast("double") * F.sum(NEGATIVES)
    return ranked.groupBy(*by).agg(
        F.sum(POSITIVES).alias(POSITIVES),
        F.sum(NEGATIVES).alias(NEGATIVES),
        try_divide(u_statistic, num_pairs).alias("auc"),
    )
