"""Ordinal encoding of feature crosses: category pairs get consecutive codes in order of first occurrence."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    shiftleft,
    shiftright,
    when,
    zeroifnull,
)

from daymark.operators.columns import FEATURE, PAIR, add_columns, unpivot_pairs
from daymark.operators.lookup import Lookup, Probe, attach
from daymark.operators.ordering import number_by_range

UNKNOWN_CODE = -1

Crosses = Mapping[str, Sequence[str]]


def compute_pair_stats(
    rows: DataFrame, crosses: Crosses, day: str, row_id: str
) -> DataFrame:
    """Compute the first occurrence (``first_day``, ``first_id``), ``last_day`` and ``n`` per cross and value pair."""
    initial_stats = {
        "first_day": col(day),
        "first_id": col(row_id),
        "last_day": col(day),
        "n": lit(1),
    }
    return merge_registers(
        unpivot_pairs(rows, crosses, [day, row_id]).withColumns(initial_stats)
    )


def merge_registers(registers: DataFrame) -> DataFrame:
    """Merge partial pair statistics into one row per cross and value pair.

    Grouping by day first lets both steps use hash aggregation; the minimum of a (day, id) struct would sort all rows.
    """
    common_aggs = (F.max("last_day").alias("last_day"), F.sum("n").alias("n"))
    per_day = registers.groupBy(FEATURE, *PAIR, "first_day").agg(
        F.min("first_id").alias("first_id"), *common_aggs
    )
    first_seen_aggs = (
        F.min("first_day").alias("first_day"),
        min_by("first_id", "first_day").alias("first_id"),
    )
    return per_day.groupBy(FEATURE, *PAIR).agg(*first_seen_aggs, *common_aggs)


def build_cross_vocabulary(
    rows: DataFrame, crosses: Crosses, day: str, row_id: str
) -> DataFrame:
    """Return pair statistics with a zero-based ``code`` that numbers each cross's pairs by first occurrence."""
    return number_by_range(
        _compute_pair_stats_packed(rows, crosses, day, row_id),
        [FEATURE],
        ["first_day", "first_id"],
        "code",
    )


def fit_crosses(train_df: DataFrame, crosses: Crosses, day: str, row_id: str) -> Lookup:
    """Build the vocabulary lookup. After attaching it, call ``decode_crosses`` to produce the features."""
    probes = [
        Probe(
            cross,
            pair,
            {_code_column(cross): "code", _first_seen_column(cross): "first_day"},
        )
        for cross, pair in crosses.items()
    ]
    return Lookup.build(
        build_cross_vocabulary(train_df, crosses, day, row_id), PAIR, probes
    )


def decode_crosses(
    joined_df: DataFrame,
    crosses: Crosses,
    day: str,
    outputs: Mapping[str, str],
    first_day: int | None = None,
) -> DataFrame:
    """Convert joined vocabulary columns to codes. ``outputs`` maps patterns like ``"{}_code"`` to a vocabulary mode:

    - ``whole``: every fitted pair.
    - ``growing``: the pairs seen before the row's day.
    - ``frozen``: the pairs seen on ``first_day``, the first training day.

    Out-of-vocabulary pairs get -1. The last two modes return null on ``first_day``, which has no prior history.
    """
    columns = {
        pattern.format(cross): _code_for_dictionary(mode, cross, col(day), first_day)
        for cross in crosses
        for pattern, mode in outputs.items()
    }
    return add_columns(joined_df, columns).drop(
        *map(_code_column, crosses), *map(_first_seen_column, crosses)
    )


def encode_crosses(
    rows: DataFrame,
    train_df: DataFrame,
    crosses: Crosses,
    day: str,
    row_id: str,
    outputs: Mapping[str, str],
) -> DataFrame:
    """Fit the vocabularies and add the codes described in ``decode_crosses``."""
    needs_first_day = set(outputs.values()) != {"whole"}
    first_day = train_df.agg(F.min(day)).first()[0] if needs_first_day else None
    return decode_crosses(
        attach(rows, fit_crosses(train_df, crosses, day, row_id)),
        crosses,
        day,
        outputs,
        first_day,
    )


def _compute_pair_stats_packed(
    rows: DataFrame, crosses: Crosses, day: str, row_id: str
) -> DataFrame:
    """Compute pair statistics in one aggregation if day and id pack into a bigint, else use ``compute_pair_stats``."""
    types = dict(rows.dtypes)
    if not {types[day], types[row_id]} <= {"tinyint", "smallint", "int", "bigint"}:
        return compute_pair_stats(rows, crosses, day, row_id)
    bounds = (
        zeroifnull(agg_fn(name)) for name in (day, row_id) for agg_fn in (F.min, F.max)
    )
    min_day, max_day, min_id, max_id, null_count = rows.agg(
        *bounds, count_if(isnull(day) | isnull(row_id))
    ).first()
    id_bits = (max_id - min_id).bit_length()
    if null_count or id_bits + (max_day - min_day).bit_length() > 63:
        return compute_pair_stats(rows, crosses, day, row_id)

    packed_key = shiftleft(col(day).cast("bigint") - min_day, id_bits) + (
        col(row_id).cast("bigint") - min_id
    )
    agg_exprs = (
        F.min(packed_key).alias("_first"),
        F.max(day).alias("last_day"),
        count("*").alias("n"),
    )
    pair_stats = (
        unpivot_pairs(rows, crosses, [day, row_id])
        .groupBy(FEATURE, *PAIR)
        .agg(*agg_exprs)
    )
    first_day = (
        (shiftright("_first", id_bits) + min_day).cast(types[day]).alias("first_day")
    )
    first_id = (
        (col("_first").bitwiseAND((1 << id_bits) - 1) + min_id)
        .cast(types[row_id])
        .alias("first_id")
    )
    return pair_stats.select(FEATURE, *PAIR, first_day, first_id, "last_day", "n")


def _code_for_dictionary(
    mode: str, cross: str, day: Column, first_day: int | None
) -> Column:
    code = col(_code_column(cross))
    first_seen = col(_first_seen_column(cross))
    if mode == "whole":
        return coalesce(code, lit(UNKNOWN_CODE))
    if mode not in ("growing", "frozen"):
        raise ValueError(f"Unknown dictionary {mode!r}; use whole, growing or frozen")
    in_vocabulary = first_seen < day if mode == "growing" else first_seen == first_day
    return when(
        ~day.eqNullSafe(first_day), when(in_vocabulary, code).otherwise(UNKNOWN_CODE)
    )


def _code_column(cross: str) -> str:
    return f"_code_{cross}"


def _first_seen_column(cross: str) -> str:
    return f"_first_seen_{cross}"
