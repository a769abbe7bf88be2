"""Recover integer counts from columns that were scaled by an unknown unit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from daymark.functions.keys import quoted
from daymark.functions.numeric import double_sql, smoothed_ratio, quantize
from daymark.operators.columns import FEATURE, add_columns

Units = Mapping[str, float | None]


def infer_column_units(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the minimum (``lowest``) and second-smallest distinct value (``unit``) of each ``feature``.

    The minimum is assumed to represent a count of zero, and nulls are ignored. All columns share two scans, and
    each task emits a single row.
    """
    # Adding zero widens to double and normalizes -0.0 to 0.0.
    value_exprs = [f"({quoted(name)} + 0D)" for name in columns]
    min_literals = [
        double_sql(value)
        for value in df.selectExpr(*(f"min({expr})" for expr in value_exprs)).first()
    ]
    structs_sql = ", ".join(
        f"struct({name!r} AS {FEATURE}, {minimum} AS lowest, min(IF({expr} > {minimum}, {expr}, NULL)) AS unit)"
        for name, expr, minimum in zip(columns, value_exprs, min_literals)
    )
    return df.selectExpr(f"array({structs_sql}) AS entries").selectExpr(
        "inline(entries)"
    )


def fit_units(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's unit, or None for a column with fewer than two distinct values."""
    return {
        row[FEATURE]: row["unit"] for row in infer_column_units(df, columns).collect()
    }


def recover_counts(df: DataFrame, units: Units) -> DataFrame:
    """Replace each column in ``units`` with its integer count. A missing or zero unit yields null."""
    return df.withColumns({name: quantize(name, unit) for name, unit in units.items()})


def add_count_ratios(
    df: DataFrame,
    numerator: str,
    denominators: Sequence[str],
    output_pattern: str,
    units: Units,
) -> DataFrame:
    """Add the smoothed ratio of the numerator count to each denominator count, named using ``output_pattern``."""
    count = quantize(numerator, units[numerator])
    ratios = {
        output_pattern.format(name): smoothed_ratio(count, quantize(name, units[name]))
        for name in denominators
    }
    return add_columns(df, ratios)
