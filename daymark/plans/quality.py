"""Jobs to run on impression tables before training: data quality validation and type downcasting."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, isnull, least, lit
from pyspark.sql.types import StructType

from daymark.functions.calendar import cycle_phase
from daymark.layout import (
    CATEGORICAL_COLUMNS,
    COUNTS,
    DAY,
    ID,
    HIGH_CARDINALITY_COLUMNS,
    NUMERIC_COLUMNS,
    WEEKDAY_CODED,
    WEEKDAY_CYCLE,
)
from daymark.operators.audits import (
    cast_columns,
    infer_narrowest_types,
    count_rule_violations,
)
from daymark.operators.columns import union_with_source
from daymark.runtime import run_in_parallel, materialize
from daymark.sources.impressions import conform_to_schema
from daymark.sources.tables import Table


def validate_tables(tables: Mapping[str, tuple[DataFrame, StructType]]) -> DataFrame:
    """Check the feature code's assumptions, returning ``n_rows`` and violations (``n_bad``) per table and ``rule``.

    A missing column or a type that does not match the table's schema fails the job instead.
    """
    rules = {
        "missing_category": greatest(*map(isnull, HIGH_CARDINALITY_COLUMNS)),
        "bad_count": least(*(coalesce(name, lit(-1.0)) for name in COUNTS)) < 0,
        "unlisted_f_9": cycle_phase(
            col(WEEKDAY_CODED), col(DAY), WEEKDAY_CYCLE
        ).isNull(),
    }
    reports = {
        name: count_rule_violations(
            conform_to_schema(df, schema, widen=False),
            ID,
            [DAY, *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS],
            rules,
        )
        for name, (df, schema) in tables.items()
    }
    return union_with_source(reports, "table_name").select(
        "table_name", "rule", "n_rows", "n_bad"
    )


def write_downcast_tables(tables: Mapping[str, DataFrame], output: str) -> DataFrame:
    """Write each table under ``output`` using the narrowest types that fit all tables, and return the type report.

    Shared types keep the schemas compatible. Readers widen the columns again before any arithmetic.
    """
    report_df = materialize(infer_narrowest_types(tables))
    shared_types = dict(report_df.select("column_name", "shared_type").collect())
    spark = report_df.sparkSession

    def write_table(name: str) -> None:
        Table(spark, f"{output}/{name}").write(cast_columns(tables[name], shared_types))

    run_in_parallel(spark, (partial(write_table, name) for name in tables))
    return report_df
