"""Detect training-serving skew: model inputs whose training values use data that is unavailable at scoring time."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
)

from daymark.functions.keys import quoted
from daymark.layout import DAY, ID
from daymark.operators.columns import FEATURE, create_feature_names_df, union_all
from daymark.plans.features import FeatureBuilder
from daymark.plans.recipes import Recipe
from daymark.runtime import run_in_parallel, materialize


def measure_serving_skew(
    labelled_df: DataFrame, recipe: Recipe, day: int, tolerance: float = 1e-9
) -> DataFrame:
    """Compare a past day's inputs as built for training and for serving (without that day's labels or later days).

    Returns one row per ``feature`` with the day's ``n_rows``, ``n_changed``, ``mean_training`` and ``mean_serving``.
    A row counts as changed if exactly one value is null or the two differ by more than the relative ``tolerance``.
    """
    history_df = labelled_df.filter(col(DAY) < day)
    day_df = labelled_df.filter(col(DAY) == day)
    feature_array = expr(
        f"array({', '.join(f'double({quoted(name)})' for name in recipe.inputs)})"
    )

    def build_features(name: str, builder: FeatureBuilder) -> DataFrame:
        return materialize(builder.build().select(ID, feature_array.alias(name)))

    build_tasks = [
        lambda: build_features(
            "training", FeatureBuilder(labelled_df, None, recipe, only_day=day)
        ),
        lambda: build_features(
            "serving",
            FeatureBuilder(
                history_df, day_df, replace(recipe, valid_day=day - 1), only_day=day
            ),
        ),
    ]
    training_df, serving_df = run_in_parallel(labelled_df.sparkSession, build_tasks)
    joined_df = training_df.join(serving_df, ID).withColumn(FEATURE, lit(recipe.inputs))
    unpivoted_df = joined_df.select(
        ID, inline(arrays_zip(FEATURE, "training", "serving"))
    )

    training = col("training")
    serving = col("serving")
    exceeds_tolerance = F.abs(training - serving) > tolerance * greatest(
        F.abs(training), F.abs(serving)
    )
    return (
        union_all(
            [
                unpivoted_df,
                create_feature_names_df(labelled_df.sparkSession, recipe.inputs),
            ]
        )
        .groupBy(FEATURE)
        .agg(
            count(ID).alias("n_rows"),
            count_if(exceeds_tolerance | (training.isNull() != serving.isNull())).alias(
                "n_changed"
            ),
            avg(training).alias("mean_training"),
            avg(serving).alias("mean_serving"),
        )
    )
