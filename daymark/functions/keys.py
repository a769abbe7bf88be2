"""Null-safe keys and hashes built from column values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, xxhash64


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def cross_key(*columns: Column) -> Column:
    """Build a readable feature cross key such as ``17-4``, or ``17-nan`` if a value is null."""
    return concat_ws(
        "-", *(coalesce(column.cast("string"), lit("nan")) for column in columns)
    )


def hash_columns(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a null-safe 64-bit hash. Spark's built-in hash skips nulls, so (1, null) and (null, 1) would collide."""
    hash_args = ", ".join(f"{quoted(name)} IS NULL, {quoted(name)}" for name in columns)
    return expr(f"xxhash64({seed:d}, {hash_args})")


def shuffle_key(id_col: str, seed: int) -> Column:
    """Return a pseudorandom 64-bit sort key from the row id and seed, so task retries are deterministic."""
    return xxhash64(lit(seed), id_col)
