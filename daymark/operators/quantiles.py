"""Exact quantiles and quantile binning, based on a distributed ranking of distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, isnotnull, when

from daymark.operators.columns import FEATURE, VALUE
from daymark.operators.ordering import slice_by_range, add_prefix_sums

BIN = "bin"
NULL_BIN = -1


def compute_quantile_edges(rows: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Compute the exact ``edge`` for each ``k`` from 0 to ``num_bins``, and the non-null count ``n``.

    Edge k is at position k(n-1)/num_bins of the sorted values, with linear interpolation. Spark's exact percentile
    collects every distinct value in one task; this avoids that by using a distributed prefix sum of value counts.
    """
    values = rows.select((col(column) + 0.0).alias(VALUE)).dropna()
    counts = slice_by_range(values.groupBy(VALUE).count(), [VALUE])
    total = counts.agg(F.sum("count")).first()[0] or 0
    ranked = add_prefix_sums(counts, [], [VALUE], {"below": col("count")})

    def value_at_sql(position: int) -> str:
        return f"max(IF(below <= {position}, {VALUE}, NULL))"

    edge_exprs = []
    for k in range(num_bins + 1):
        position, remainder = divmod(k * (total - 1), num_bins)
        low = value_at_sql(position)
        high = value_at_sql(position + 1)
        edge_exprs.append(
            f"{low} + ({high} - {low}) * {remainder / num_bins!r}D"
            if remainder
            else low
        )
    edges = ranked.selectExpr(f"array({', '.join(edge_exprs)}) AS edges")
    return edges.selectExpr("posexplode(edges) AS (k, edge)", f"{total}L AS n")


def fit_edges(rows: DataFrame, column: str, num_bins: int) -> list[float | None]:
    """Collect ``compute_quantile_edges`` into an ascending list. All edges are None if there are no non-null values."""
    return [
        row["edge"]
        for row in sorted(compute_quantile_edges(rows, column, num_bins).collect())
    ]


def aggregate_by_quantile_bin(
    counts: DataFrame, order: Sequence[str], count_cols: Sequence[str], num_bins: int
) -> DataFrame:
    """Sum ``count_cols`` per ``feature`` and exact quantile ``bin``.

    ``counts`` has one row per feature and distinct value, ranked by ``order``, and its ``count_cols`` sum to that
    value's row count. A value's bin is the number of cut points, at ranks ceil(kn/num_bins), strictly below it, so
    equal values share a bin. Nulls go in bin -1.
    """
    is_not_null = isnotnull(coalesce(*order))
    row_count = when(is_not_null, sum(map(col, count_cols)))
    sliced = slice_by_range(counts, [FEATURE, *order])
    feature_totals = sliced.groupBy(FEATURE).agg(F.sum(row_count).alias("_present"))
    ranked = add_prefix_sums(sliced, [FEATURE], order, {"_below": row_count}).join(
        broadcast(feature_totals), FEATURE
    )
    bin_index = when(
        is_not_null, expr(f"int(_below * {num_bins:d} DIV _present)")
    ).otherwise(NULL_BIN)
    return ranked.groupBy(FEATURE, bin_index.alias(BIN)).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
