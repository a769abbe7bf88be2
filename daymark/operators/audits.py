"""Data quality checks for an event table: duplicate rows, redundant columns and oversized types."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    col,
    count,
    inline,
    lit,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from daymark.functions.keys import quoted, hash_columns
from daymark.operators.columns import (
    FEATURE,
    VALUE,
    create_feature_names_df,
    unpivot_pairs,
    unpivot_values,
    union_all,
    union_with_source,
)
from daymark.runtime import materialize

_COLUMNS_PER_SCAN = 28
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
_FLOAT_MAX = (2 - 2**-23) * 2.0**127


def count_rule_violations(
    df: DataFrame,
    id_col: str,
    content_cols: Sequence[str],
    row_rules: Mapping[str, Column],
) -> DataFrame:
    """Return the total row count (``n_rows``) and violating row count (``n_bad``) for each ``rule``.

    Two built-in rules run in addition to ``row_rules``: ``repeated_id`` flags rows with a duplicate id, and
    ``repeated_content`` flags rows whose ``content_cols`` values also appear under another id. Content is compared by
    a 128-bit hash to avoid shuffling wide rows; the collision probability for a trillion rows is about 1 in 10^15.
    """
    digest = [
        hash_columns(content_cols, seed).alias(f"_digest_{seed}") for seed in (1, 2)
    ]
    by_id = df.groupBy(id_col).agg(count("*").alias("n"), (count("*") > 1).alias("bad"))
    by_content = df.groupBy(*digest).agg(
        count("*").alias("n"), (F.min(id_col) < F.max(id_col)).alias("bad")
    )

    def build_report(
        source_df: DataFrame, row_count: Column, rules: Mapping[str, Column]
    ) -> DataFrame:
        violation_counts = (
            zeroifnull(F.sum(when(violated, row_count))).alias(rule)
            for rule, violated in rules.items()
        )
        totals = source_df.agg(
            zeroifnull(F.sum(row_count)).alias("n_rows"), *violation_counts
        )
        return totals.unpivot("n_rows", list(rules), "rule", "n_bad").select(
            "rule", "n_rows", "n_bad"
        )

    reports = [
        build_report(by_id, col("n"), {"repeated_id": col("bad")}),
        build_report(by_content, col("n"), {"repeated_content": col("bad")}),
    ]
    return union_all(
        [*reports, build_report(df, lit(1), row_rules)] if row_rules else reports
    )


def find_redundant_columns(
    df: DataFrame, columns: Sequence[str], id_col: str
) -> DataFrame:
    """Return ``n_values``, a ``verdict`` (constant, duplicate or keep) and ``same_as`` for each ``feature``.

    A column duplicates an earlier one, named in ``same_as``, if their values map one-to-one, i.e. both group the rows
    identically. Each column gets a signature of its row groups that is independent of the actual values, so only
    columns with matching signatures need an exact comparison.
    """
    hashed_df = unpivot_values(
        df.withColumn("_mark", xxhash64(id_col)), columns, ["_mark"]
    )
    group_hashes = hashed_df.groupBy(FEATURE, VALUE).agg(
        xxhash64(count("*"), bit_xor("_mark")).alias("group")
    )
    profile = group_hashes.groupBy(FEATURE).agg(
        count("*").alias("n_values"), bit_xor("group").alias("signature")
    )
    features_df = create_feature_names_df(df.sparkSession, columns)
    profile = materialize(features_df.join(profile, FEATURE, "left").fillna(0))

    column_stats = {
        name: (n_values, signature) for name, n_values, signature in profile.collect()
    }
    columns_by_signature = defaultdict(list)
    for name in columns:
        if column_stats[name][0] > 1:
            columns_by_signature[column_stats[name]].append(name)
    duplicate_of = _confirm_duplicates(
        df,
        list(columns_by_signature.values()),
        {name: column_stats[name][0] for name in columns},
    )

    same_as = lit(None).cast("string")
    for name, original in duplicate_of.items():
        same_as = when(col(FEATURE) == name, original).otherwise(same_as)
    verdict = (
        when(col("n_values") <= 1, "constant")
        .when(same_as.isNotNull(), "duplicate")
        .otherwise("keep")
    )
    return profile.select(
        FEATURE, "n_values", verdict.alias("verdict"), same_as.alias("same_as")
    )


def _confirm_duplicates(
    df: DataFrame, candidate_groups: list[list[str]], n_values: Mapping[str, int]
) -> dict[str, str]:
    """Map duplicates to their originals. Columns of cardinality n map one-to-one iff they form n distinct pairs."""
    duplicate_of = {}
    while pairs := {
        name: (group[0], name) for group in candidate_groups for name in group[1:]
    }:
        n_pairs = dict(
            unpivot_pairs(df, pairs).distinct().groupBy(FEATURE).count().collect()
        )
        duplicate_of |= {
            name: first
            for name, (first, _) in pairs.items()
            if n_pairs[name] == n_values[name]
        }
        candidate_groups = [
            [name for name in group[1:] if name not in duplicate_of]
            for group in candidate_groups
        ]
    return duplicate_of


def infer_narrowest_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each numeric column's range and the narrowest type that fits it, per table and across all tables.

    The output columns are ``column_name``, ``min_value``, ``max_value``, ``<table>_type`` and ``shared_type``.
    Doubles are downcast to floats unless a value is out of range. This loses precision, so downcast only for storage.
    """
    ranges = union_with_source(
        {name: _compute_column_ranges(df) for name, df in tables.items()}, "table"
    )
    per_table_type = _narrowest_type(col("whole"), col("low"), col("high"))
    return ranges.groupBy("column_name").agg(
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        *(
            F.max(when(col("table") == name, per_table_type)).alias(f"{name}_type")
            for name in tables
        ),
        _narrowest_type(bool_and("whole"), F.min("low"), F.max("high")).alias(
            "shared_type"
        ),
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns listed in ``types`` to the given SQL types."""
    return df.withColumns(
        {name: col(name).cast(types[name]) for name in df.columns if name in types}
    )


def _compute_column_ranges(df: DataFrame) -> DataFrame:
    """Compute each numeric column's min and max. Batching stays within codegen limits and reads no extra data."""
    range_exprs = [
        f"struct({field.name!r} AS column_name, {isinstance(field.dataType, IntegralType)} AS whole, "
        f"double(min({quoted(field.name)})) AS low, double(max({quoted(field.name)})) AS high)"
        for field in df.schema
        if isinstance(field.dataType, (IntegralType, FloatType, DoubleType))
    ]
    scans = (
        df.selectExpr(f"array({', '.join(batch)}) AS entries")
        for batch in batched(range_exprs, _COLUMNS_PER_SCAN)
    )
    return union_all(scans).select(inline("entries"))


def _narrowest_type(is_integral: Column, low: Column, high: Column) -> Column:
    sql_type = when(
        ~is_integral,
        when((low < -_FLOAT_MAX) | (high > _FLOAT_MAX), "double").otherwise("float"),
    )
    for name, bits in _INTEGER_BITS.items():
        sql_type = sql_type.when(
            low.isNull() | ((low >= -(2 ** (bits - 1))) & (high < 2 ** (bits - 1))),
            name,
        )
    return sql_type.otherwise("bigint")
