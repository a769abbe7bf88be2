"""Schemas, column groups and day boundaries for the impression log."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def field_names(*indices: int) -> tuple[str, ...]:
    """Return anonymized column names: ``field_names(2, 4)`` is ``("f_2", "f_4")``."""
    return tuple(f"f_{index}" for index in indices)


def _build_crosses(*pairs: tuple[int, int]) -> dict[str, tuple[str, ...]]:
    return {f"f_{left}_{right}": field_names(left, right) for left, right in pairs}


ID = "f_0"
DAY = "f_1"
CLICK = "is_clicked"
INSTALL = "is_installed"
SHARD = "file_name"
LABELS = (CLICK, INSTALL)
LABEL_PREFIXES = {CLICK: "click", INSTALL: "install"}

SPLIT = "split"
TRAIN, VALID, TEST = "train", "valid", "test"

FIRST_DAY = 45
FIRST_RECENT_DAY = 55
VALID_DAY = 66
TEST_DAY = 67

CATEGORICAL_COLUMNS = field_names(*range(2, 42))
NUMERIC_COLUMNS = field_names(*range(42, 80))
CONTINUOUS = field_names(43, 58, 59)
# Integer counts scaled by a factor that the source does not disclose.
COUNTS = tuple(name for name in NUMERIC_COLUMNS if name not in CONTINUOUS)

HIGH_CARDINALITY_COLUMNS = field_names(2, 4, 6, 13, 15, 18)
COUNT_ENCODED_COLUMNS = field_names(2, 3, 4, 5, 6, 8, *range(12, 25), 32)
# One constant column, two duplicates of f_23 and three duplicates of f_26.
REDUNDANT = field_names(7, 24, 25, 27, 28, 29)

MAIN_CROSSES = _build_crosses((2, 4), (4, 6), (3, 15), (13, 15))
CROSSES = MAIN_CROSSES | _build_crosses((22, 31), (6, 15), (6, 18), (15, 18), (4, 15))

# The f_9 codes follow a weekly cycle: on weekday w, the code is entry w or the next entry.
WEEKDAY_CODED = "f_9"
WEEKDAY_CYCLE = (869, 21533, 31372, 6675, 14659, 9638, 23218)

UNLABELLED_SCHEMA = StructType(
    [
        StructField(ID, LongType()),
        StructField(DAY, IntegerType()),
        *(StructField(name, LongType()) for name in CATEGORICAL_COLUMNS),
        *(StructField(name, DoubleType()) for name in NUMERIC_COLUMNS),
    ]
)
LABELLED_SCHEMA = StructType(
    [*UNLABELLED_SCHEMA, *(StructField(name, IntegerType()) for name in LABELS)]
)
INGESTED_SCHEMA = StructType([*LABELLED_SCHEMA, StructField(SHARD, StringType())])

# Scores logged by earlier models: per fold model for test rows, and per run for held-out labelled rows.
FOLD_SCORES_SCHEMA = (
    StructType()
    .add("row_id", LongType())
    .add("fold", IntegerType())
    .add("score", DoubleType())
)
RUN_SCORES_SCHEMA = StructType(
    [*FOLD_SCORES_SCHEMA, StructField("run_name", StringType())]
)
