"""Reports on raw shards: per-file load statistics and schema inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    size,
    split,
    substring_index,
    when,
    zeroifnull,
)

from daymark.layout import DAY, ID
from daymark.operators.lookup import Lookup, attach
from daymark.sources import shards
from daymark.sources.shards import (
    ACCEPTED,
    LINE,
    PATH,
    REJECTED,
    SKIPPED,
    SOURCE,
    STATUS,
)


def build_load_report(lines_df: DataFrame) -> DataFrame:
    """Report each file's skipped, rejected and accepted line counts, its day range, and the number of accepted lines
    whose ID is duplicated within the same source directory.

    Lines are pre-aggregated by file and ID, so an ID's window partition has one row per file regardless of duplicates.
    """
    is_accepted = col(STATUS) == ACCEPTED

    def extract_field(position: int, dtype: str) -> Column:
        return when(
            is_accepted,
            substring_index(substring_index(LINE, "\t", position), "\t", -1).cast(
                dtype
            ),
        )

    def count_lines_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("n"))))

    keyed_df = shards.validate_lines(lines_df).select(
        PATH,
        SOURCE,
        STATUS,
        extract_field(1, "bigint").alias(ID),
        extract_field(2, "int").alias(DAY),
    )
    id_counts_df = keyed_df.groupBy(PATH, SOURCE, STATUS, ID).agg(
        count("*").alias("n"),
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
    )
    flagged_df = id_counts_df.withColumn(
        "repeated", is_accepted & (F.sum("n").over(Window.partitionBy(ID, SOURCE)) > 1)
    )
    return flagged_df.groupBy(PATH, isnotnull(SOURCE).alias("is_shard")).agg(
        F.sum("n").alias("n_lines"),
        *(
            count_lines_where(col(STATUS) == status).alias(f"n_{status}")
            for status in (SKIPPED, REJECTED, ACCEPTED)
        ),
        count_lines_where(col("repeated")).alias("n_repeated_ids"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def infer_schema(lines_df: DataFrame, headers: DataFrame) -> DataFrame:
    """Count missing, integer, decimal and other values per source directory and column, and infer a common type.

    Column names come from each file's header. Header lines and lines with a different field count are excluded.
    """
    header_lookup = Lookup.by_columns(
        headers.select(PATH, shards.strip_carriage_return(col(LINE)).alias("header")),
        [PATH],
    )
    shard_lines_df = lines_df.select(
        PATH, shards.shard_source(col(PATH)).alias(SOURCE), LINE
    ).dropna(subset=[SOURCE])
    parsed_df = attach(shard_lines_df, header_lookup).select(
        SOURCE,
        split("header", "\t").alias("column_name"),
        shards.split_fields(col(LINE)).alias("field"),
    )
    is_data_row = (size("field") == size("column_name")) & (
        col("field") != col("column_name")
    )
    fields_df = parsed_df.select(
        SOURCE, inline(when(is_data_row, arrays_zip("column_name", "field")))
    )

    field = col("field")
    count_columns = ("n_missing", "n_integer", "n_decimal", "n_other")
    type_code = (
        when(shards.is_missing(field), 0)
        .when(shards.is_integer(field), 1)
        .when(shards.is_decimal(field), 2)
    )
    type_counts_df = (
        fields_df.select(SOURCE, "column_name", type_code.otherwise(3).alias("kind"))
        .groupBy(SOURCE, "column_name")
        .agg(
            *(
                count_if(col("kind") == code).alias(name)
                for code, name in enumerate(count_columns)
            )
        )
    )
    is_double = (col("n_decimal") > 0) | (col("n_integer") == 0)
    inferred_type = (
        when(col("n_other") > 0, "string").when(is_double, "double").otherwise("bigint")
    )
    return type_counts_df.withColumn("inferred_type", inferred_type)
