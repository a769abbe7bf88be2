"""Isotonic calibration: fit an exact isotonic (non-decreasing) regression of labels on scores for each group.

The pool adjacent violators algorithm (PAVA) can merge in any order, so it runs on each slice of the distinct scores
independently, then again over progressively wider slices. ``n`` rows produce at most about ``n ** (2 / 3)`` steps.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from daymark.operators.columns import union_all
from daymark.operators.lookup import Lookup, attach
from daymark.operators.ordering import SLICE, slice_by_range, add_prefix_sums
from daymark.runtime import get_shuffle_partitions

CALIBRATED = "calibrated"

_SLICES_PER_TASK = 64


def fit_isotonic(
    scored: DataFrame, label_col: str, score: str, group_col: str
) -> DataFrame:
    """Fit increasing steps per group: zero-based ``step``, score range ``low`` to ``high``, ``n`` and ``calibrated``."""

    def pool_adjacent_violators(steps: pd.DataFrame) -> pd.DataFrame:
        steps, pooled = steps.sort_values("low"), []
        for low, high, n, positives in zip(
            *(steps[name].tolist() for name in ("low", "high", "n", "ones"))
        ):
            while pooled and pooled[-1][3] * n >= positives * pooled[-1][2]:
                low, _, prev_n, prev_positives = pooled.pop()
                n = n + prev_n
                positives = positives + prev_positives
            pooled.append((low, high, n, positives))
        next_keys = {
            group_col: steps[group_col].iloc[0],
            SLICE: steps[SLICE].iloc[0] // _SLICES_PER_TASK,
        }
        return pd.DataFrame(pooled, columns=["low", "high", "n", "ones"]).assign(
            **next_keys, step=range(len(pooled))
        )

    counts = (
        scored.dropna(subset=[label_col, score])
        .groupBy(group_col, col(score).alias("low"))
        .agg(count("*").alias("n"), F.sum(label_col).alias("ones"))
    )
    steps = slice_by_range(counts, [group_col, "low"]).withColumns(
        {"high": col("low"), "step": lit(0).cast("bigint")}
    )
    for _ in range(
        1
        + math.ceil(
            math.log(get_shuffle_partitions(scored.sparkSession), _SLICES_PER_TASK)
        )
    ):
        steps = steps.groupBy(group_col, SLICE).applyInPandas(
            pool_adjacent_violators, steps.schema
        )
    return steps.select(
        group_col,
        "step",
        "low",
        "high",
        "n",
        (col("ones") / col("n")).alias(CALIBRATED),
    )


def calibrate(
    rows: DataFrame, steps: DataFrame, score: str, group_col: str
) -> DataFrame:
    """Add ``calibrated`` from the last fitted step that starts at or below the score, defaulting to the first step.

    Scores and step boundaries are sorted together, so a score's step index is the running count of boundaries.
    """
    boundaries = steps.where("step > 0").select(
        group_col, col("low").alias(score), lit(0).alias("_is_score")
    )
    distinct_scores = (
        rows.select(group_col, score, lit(1).alias("_is_score"))
        .dropna(subset=[score])
        .distinct()
    )
    order_cols = [score, "_is_score"]
    sliced_df = slice_by_range(
        union_all([boundaries, distinct_scores]), [group_col, *order_cols]
    )
    score_steps = add_prefix_sums(
        sliced_df, [group_col], order_cols, {"step": 1 - col("_is_score")}
    ).where("_is_score = 1")
    calibrated_df = attach(
        score_steps,
        Lookup.by_columns(
            steps.select(group_col, "step", CALIBRATED), [group_col, "step"]
        ),
    )
    return attach(
        rows,
        Lookup.by_columns(
            calibrated_df.select(group_col, score, CALIBRATED), [group_col, score]
        ),
    )
