"""Input table loaders for the built-in jobs, and helpers that pack wide rows into array columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from daymark.layout import (
    CATEGORICAL_COLUMNS,
    CONTINUOUS,
    COUNTS,
    DAY,
    FOLD_SCORES_SCHEMA,
    RUN_SCORES_SCHEMA,
    VALID_DAY,
)
from daymark.operators.folds import split_by_time
from daymark.sources.impressions import read_labelled, read_parquet, read_unlabelled

LABELLED_TABLE = "impressions_train"
TEST_TABLE = "impressions_test"
LATE_TABLE = "impressions_late"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labelled(spark, table_path(data_dir, LABELLED_TABLE))


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled rows, excluding the validation day."""
    return load_labelled_rows(spark, data_dir).filter(col(DAY) != VALID_DAY)


def load_unlabelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_unlabelled(spark, table_path(data_dir, TEST_TABLE))


def load_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labelled(spark, table_path(data_dir, LATE_TABLE))


def load_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of the labelled and test rows, with a column identifying each row's split."""
    return split_by_time(
        load_labelled_rows(spark, data_dir),
        DAY,
        VALID_DAY,
        load_unlabelled_rows(spark, data_dir),
    )


def load_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "valid_scores"), RUN_SCORES_SCHEMA)


def load_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "test_scores"), FOLD_SCORES_SCHEMA)


def load_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an archived delivery with one row per line: ``shard_path``, ``line_no`` and ``line_text``."""
    return spark.read.parquet(table_path(data_dir, "shard_lines")).select(
        "shard_path", "line_no", "line_text"
    )


def to_array_column(columns: Iterable[str], alias: str) -> Column:
    """Combine the columns into a single array column, preserving nulls in position."""
    return expr(f"array({', '.join(columns)}) AS {alias}")


def packed_columns(
    categorical_columns: Sequence[str] = CATEGORICAL_COLUMNS,
) -> list[Column | str]:
    """Return the impression feature columns, with the categorical and count columns packed into two arrays."""
    return [
        to_array_column(categorical_columns, "codes"),
        to_array_column(COUNTS, "measures"),
        *CONTINUOUS,
    ]
