"""Row ordering, validation splits and fold assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daymark.layout import (
    CATEGORICAL_COLUMNS,
    DAY,
    FIRST_RECENT_DAY,
    ID,
    INSTALL,
    LABELS,
    REDUNDANT,
    SHARD,
    SPLIT,
    TEST,
    TRAIN,
    VALID_DAY,
)
from daymark.operators import folds, ordering
from daymark.operators.columns import filter_day_range, union_with_source
from daymark.plans.features import FOLD_SEED, save_splits
from daymark.plans.training import FOLDS
from daymark.queries.inputs import (
    load_all_rows,
    load_labelled_rows,
    packed_columns,
    load_unlabelled_rows,
)
from daymark.queries.sql_parts import SPLITS_SQL, packed_columns_sql
from daymark.runtime import new_scratch_path

_NON_REDUNDANT_CODES = [name for name in CATEGORICAL_COLUMNS if name not in REDUNDANT]


def trim_recent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent labelled rows and all test rows without the redundant columns, for quick experiments."""
    recent_df = filter_day_range(
        load_labelled_rows(spark, data_dir), DAY, FIRST_RECENT_DAY, VALID_DAY
    )
    combined_df = union_with_source(
        {TRAIN: recent_df, TEST: load_unlabelled_rows(spark, data_dir)}, "source"
    )
    return combined_df.select(
        ID, DAY, "source", *packed_columns(_NON_REDUNDANT_CODES), *LABELS
    )


TRIM_RECENT_DAYS_SQL = f"""
WITH {SPLITS_SQL}
SELECT f_0, f_1, CASE split WHEN 'test' THEN 'test' ELSE 'train' END AS source,
       {packed_columns_sql(_NON_REDUNDANT_CODES)}, is_clicked, is_installed
FROM all_rows WHERE split = 'test' OR f_1 BETWEEN 55 AND 66
"""


def save_time_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the train, validation and test splits so each can be read independently, and return the stored rows."""
    table = save_splits(
        load_all_rows(spark, data_dir).drop(SHARD),
        output or new_scratch_path(spark, "splits"),
    )
    return table.read().select(ID, DAY, SPLIT, *packed_columns(), *LABELS)


SAVE_TIME_SPLITS_SQL = f"""
WITH {SPLITS_SQL} SELECT f_0, f_1, split, {packed_columns_sql()}, is_clicked, is_installed FROM all_rows
"""


def chronological_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a zero-based index to the labelled rows, ordered by day and then ID."""
    return ordering.add_chronological_index(
        load_labelled_rows(spark, data_dir).select(ID, DAY), DAY, ID
    )


CHRONOLOGICAL_INDEX_SQL = """
SELECT f_0, f_1, row_number() OVER (ORDER BY f_1, f_0) - 1 AS row_index FROM impressions_train
"""


def day_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's 22-fold and 5-fold assignments, grouped by day and balanced by row count."""
    return folds.assign_day_folds(
        load_labelled_rows(spark, data_dir).select(ID, DAY),
        DAY,
        {"fold": FOLDS, "fold_of_5": 5},
    )


def _day_fold_assignment_sql(num_folds: int) -> str:
    return f"""(
        WITH RECURSIVE
        days AS (
            SELECT f_1, count(*) AS n, row_number() OVER (ORDER BY n DESC, f_1 DESC) AS turn
            FROM impressions_train GROUP BY f_1
        ),
        dealt(turn, f_1, fold, loads) AS (
            SELECT 0::BIGINT, NULL::INT, NULL::INT, [0::BIGINT FOR i IN range({num_folds})]
            UNION ALL
            SELECT days.turn, days.f_1, list_position(loads, list_min(loads)) - 1,
                   [loads[i + 1] + n * (i + 1 = list_position(loads, list_min(loads)))::INT FOR i IN range({num_folds})]
            FROM dealt JOIN days ON days.turn = dealt.turn + 1
        )
        SELECT f_1, fold FROM dealt
    )"""


DAY_FOLDS_SQL = f"""
SELECT f_0, f_1, many.fold, few.fold AS fold_of_5
FROM impressions_train JOIN {_day_fold_assignment_sql(22)} many USING (f_1) JOIN {_day_fold_assignment_sql(5)} few USING (f_1)
"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign rows to 22 equal-sized folds, stratified by install label."""
    return folds.assign_stratified_folds(
        load_labelled_rows(spark, data_dir).select(ID, INSTALL),
        INSTALL,
        ID,
        FOLDS,
        FOLD_SEED,
    )


def time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to 22 chronological backtest folds, with the number of earlier rows each fold trains on."""
    return folds.assign_time_folds(
        load_labelled_rows(spark, data_dir).select(ID, DAY), DAY, ID, FOLDS
    )


TIME_FOLDS_SQL = f"""
SELECT f_0, f_1,
       CASE WHEN row_index >= n - 22 * m THEN (row_index - (n - 22 * m)) // m ELSE -1 END::INT AS fold,
       CASE WHEN fold >= 0 THEN n - (22 - fold) * m END AS n_fit
FROM (SELECT *, count(*) OVER () AS n, n // 23 AS m FROM ({CHRONOLOGICAL_INDEX_SQL}))
"""


def random_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the input for drift detection: flag validation-day rows and assign each row to a random half."""
    flagged_df = load_labelled_rows(spark, data_dir).select(
        ID, (col(DAY) == VALID_DAY).cast("int").alias("target")
    )
    return folds.assign_random_halves(flagged_df, ID, FOLD_SEED)
