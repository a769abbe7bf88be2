"""Cross-entropy losses for predicted probabilities, using the natural logarithm."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, log, try_divide, when

# Probability clipping epsilons: RUN_CLIP for whole runs, FOLD_CLIP for folds and individual encodings.
RUN_CLIP = 1e-15
FOLD_CLIP = 1e-7


def clip_probability(score: Column, eps: float = RUN_CLIP) -> Column:
    """Clip the score to ``[eps, 1 - eps]``, preserving nulls."""
    return when(score < eps, eps).when(score > 1 - eps, 1 - eps).otherwise(score)


def group_log_loss(
    positive_count: Column, row_count: Column, score: Column, eps: float = RUN_CLIP
) -> Column:
    """Return the total log loss for a group of rows that share the same score."""
    clipped = clip_probability(score, eps)
    return -(
        positive_count * log(clipped) + (row_count - positive_count) * log(1 - clipped)
    )


def row_log_loss(label: Column, score: Column, eps: float = RUN_CLIP) -> Column:
    """Return the log loss for a single row with a 0/1 label."""
    return group_log_loss(label, lit(1), score, eps)


def normalized_entropy(log_loss: Column, base_rate: Column) -> Column:
    """Return log loss relative to a ``base_rate`` baseline (below 1 is better), or null for a single class."""
    entropy = -(base_rate * log(base_rate) + (1 - base_rate) * log(1 - base_rate))
    return try_divide(log_loss, entropy)
