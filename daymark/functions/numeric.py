"""Numeric feature transforms. Null operands and division by zero return null instead of raising."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit, log1p, rint, try_divide, when


def quantize(measure: Column | str, unit: float | None) -> Column:
    """Round ``measure / unit`` to the nearest integer, rounding half to even."""
    return rint(try_divide(measure, lit(unit)))


def log_scale(measure: Column | str) -> Column:
    """Apply ``ln(1 + measure)`` to compress a long tail while preserving zero. Returns null for values <= -1."""
    return log1p(measure)


def smoothed_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / (denominator + 1)``, which stays finite when the denominator is zero."""
    return try_divide(numerator, denominator + 1)


def bin_index(measure: Column, edges: Sequence[float | None]) -> Column:
    """Return the zero-based index of the right-closed bin for ascending ``edges``, or null if out of range.

    Bin 0 includes the lowest edge. Duplicate edges produce empty bins.
    """
    edges_exceeded = sum(((measure > edge).cast("int") for edge in edges[1:-1]), lit(0))
    return when(measure.between(edges[0], edges[-1]), edges_exceeded)


def bin_bounds(index: Column, edges: Sequence[float | None]) -> tuple[Column, Column]:
    """Return the lower and upper edges of the bin at ``index``."""
    edge_array = double_array(edges)
    return get(edge_array, index), get(edge_array, index + 1)


def double_array(values: Iterable[float | None]) -> Column:
    """Build a literal array of doubles with a single ``expr`` call, regardless of length."""
    return expr(f"array({', '.join(map(double_sql, values))})")


def double_sql(value: float | None) -> str:
    """Format a double as a SQL expression without losing precision."""
    return "double(NULL)" if value is None else f"double('{value!r}')"
