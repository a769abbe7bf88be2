"""Helpers for selecting, adding, unpivoting, unioning and filling columns and rows. None of them shuffles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from daymark.functions.keys import quoted

FEATURE = "feature"
VALUE = "value"
PAIR = ("value_a", "value_b")


def add_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append columns, raising ``ValueError`` if any already exists."""
    require_new_columns(df, columns)
    return df.withColumns(dict(columns)) if columns else df


def require_new_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if a name already exists or is repeated: two features must never share a column."""
    existing = {name.lower() for name in df.columns}
    for name in names:
        if name.lower() in existing:
            raise ValueError(f"Column {name} already exists")
        existing.add(name.lower())


def get_input_columns(df: DataFrame, exclude: Iterable[str]) -> list[str]:
    """Return the model input columns in schema order, omitting those in ``exclude``, such as ids and labels."""
    excluded = set(exclude)
    return [name for name in df.columns if name not in excluded]


def filter_day_range(
    df: DataFrame, day_col: str, first_day: int, last_day: int
) -> DataFrame:
    """Return the rows from ``first_day`` to ``last_day``, inclusive."""
    return df.filter(col(day_col).between(first_day, last_day))


def flag_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a 0/1 ``<column>_is_null`` indicator so that a model can identify missing values after imputation."""
    return add_columns(
        df, {f"{name}_is_null": isnull(name).cast("int") for name in columns}
    )


def fill_missing(df: DataFrame, columns: Sequence[str], value: int = -1) -> DataFrame:
    """Replace nulls in the numeric ``columns`` with ``value``."""
    return df.fillna(value, subset=list(columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union named DataFrames, recording the name of each row's source in ``source_col``."""
    return union_all(df.withColumn(source_col, lit(name)) for name, df in dfs.items())


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid a round trip through the Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(struct_type.names, row)) for row in rows]),
        struct_type,
    )


def create_feature_names_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Create one row per feature name, so that reports can include features with no data."""
    return create_small_df(spark, ([name] for name in names), f"{FEATURE} string")


def unpivot_values(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and column, with ``id_cols``, ``feature`` (the column name) and ``value``.

    In long format, a single scan and aggregation can handle any number of columns.
    """
    common_type = _find_common_type(df, columns)
    expressions = {name: f"CAST({quoted(name)} AS {common_type})" for name in columns}
    return unpivot_expressions(df, expressions, id_cols)


def unpivot_pairs(
    df: DataFrame, pairs: Mapping[str, Sequence[str]], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot named column pairs into ``value_a`` and ``value_b``. See ``unpivot_values``."""
    common_type = _find_common_type(
        df, [name for pair in pairs.values() for name in pair]
    )
    fields_ddl = ", ".join(f"{field}: {common_type}" for field in PAIR)
    expressions = {
        cross: f"CAST(({quoted(a)}, {quoted(b)}) AS STRUCT<{fields_ddl}>)"
        for cross, (a, b) in pairs.items()
    }
    return unpivot_expressions(df, expressions, id_cols).select(
        *id_cols, FEATURE, f"{VALUE}.*"
    )


def unpivot_expressions(
    df: DataFrame, expressions: Mapping[str, str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot named SQL expressions of the same type. See ``unpivot_values``."""
    value_cols = [
        expr(f"{expression} AS {quoted(feature)}")
        for feature, expression in expressions.items()
    ]
    return df.unpivot(list(id_cols), value_cols, FEATURE, VALUE)


def _find_common_type(df: DataFrame, columns: Sequence[str]) -> str:
    """Return a common SQL type that preserves each column's distinct values."""
    types = {_widen_type(df.schema[name].dataType) for name in columns}
    return types.pop() if len(types) == 1 else "string"


def _widen_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "bigint"
    if isinstance(data_type, FractionalType) and data_type.typeName() != "decimal":
        return "double"
    return data_type.simpleString()
