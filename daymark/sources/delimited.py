"""Generic reader for TSV files with a header row, for logs other than the impression shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daymark.layout import SHARD
from daymark.sources.shards import file_stem, source_path


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    pattern: str = "*",
) -> DataFrame:
    """Read the TSV files matching ``pattern`` and add a ``file_name`` column. Empty fields and NaN are read as null.

    Without a ``schema``, types are inferred, which requires an extra scan. A header that does not match the schema
    or a malformed line fails the job.
    """
    reader = spark.read.options(
        sep="\t",
        header=True,
        nullValue="NaN",
        enforceSchema=False,
        mode="FAILFAST",
        pathGlobFilter=pattern,
    )
    return reader.csv(path, schema, inferSchema=schema is None).withColumn(
        SHARD, file_stem(source_path())
    )
