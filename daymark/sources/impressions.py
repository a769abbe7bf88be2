"""Readers for impression tables, with schema enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daymark.layout import INGESTED_SCHEMA, UNLABELLED_SCHEMA
from daymark.sources.shards import read_unlabelled_text
from daymark.sources.tables import Table, is_committed_output

# Narrower types that can be losslessly upcast to each declared type.
_NARROWER_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint"},
    "double": {"float"},
}

# By default, file streams ignore files over a week older than the newest one, but late files must be processed too.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an unexpected type."""


def conform_to_schema(
    df: DataFrame, schema: StructType, widen: bool = True
) -> DataFrame:
    """Validate ``df`` and select the columns of ``schema`` in order. With ``widen``, narrower types are upcast."""
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
        and not (widen and actual_types.get(name) in _NARROWER_TYPES.get(dtype, ()))
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    return (
        df
        if list(actual_types.items()) == list(expected_types.items())
        else df.to(schema)
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read plain Parquet or a committed ``Table`` and apply ``conform_to_schema``.

    Passing the schema to the Spark reader instead would silently fill missing columns with nulls.
    """
    df = (
        Table(spark, path).read()
        if is_committed_output(spark, path)
        else spark.read.parquet(path)
    )
    try:
        return conform_to_schema(df, schema)
    except SchemaError as error:
        raise SchemaError(f"{path}: {error}") from None


def read_labelled(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled impressions, including their source shard name."""
    return read_parquet(spark, path, INGESTED_SCHEMA)


def read_unlabelled(spark: SparkSession, path: str) -> DataFrame:
    """Read impressions to score from a ``.parquet`` path or a ``Table``, falling back to TSV with a header row."""
    if path.rstrip("/").endswith(".parquet") or is_committed_output(spark, path):
        return read_parquet(spark, path, UNLABELLED_SCHEMA)
    return read_unlabelled_text(spark, path)


def stream_parquet(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, regardless of file age."""
    return (
        spark.readStream.schema(schema)
        .options(**ANY_FILE_AGE, maxFilesPerTrigger=files_per_batch)
        .parquet(folder)
    )
