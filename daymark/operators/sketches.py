"""Approximate statistics from fixed-size sketches, for tables too large to sort or build exact lookups for."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from daymark.functions.keys import quoted, hash_columns
from daymark.functions.numeric import double_array
from daymark.operators.columns import (
    FEATURE,
    VALUE,
    create_feature_names_df,
    require_new_columns,
    unpivot_values,
    union_all,
)
from daymark.runtime import materialize, get_shuffle_partitions

# 2^14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14
_SKETCHES_PER_MERGE_TASK = 64

# The tightest rank error bound supported by Spark's largest quantile sketch.
MIN_RANK_ERROR = 0.00016


def approx_cardinalities(
    rows: DataFrame, features: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the distinct count ``n_values`` of each ``feature``, which may span multiple columns.

    Null counts as a value, and ``n_null`` is the exact number of rows with a null in any of the feature's columns.
    Builds one HyperLogLog sketch per feature in a single scan.
    """
    sketch_aggs = {
        name: (
            hll_sketch_agg(hash_columns(columns), _REGISTER_BITS),
            expr(
                f"count_if({' OR '.join(f'{quoted(column)} IS NULL' for column in columns)})"
            ),
        )
        for name, columns in features.items()
    }
    merged = _sketch_features(rows, sketch_aggs, hll_union_agg)
    return merged.select(
        FEATURE,
        hll_sketch_estimate("sketch").alias("n_values"),
        col("n").alias("n_null"),
    )


def approx_quantile_edges(
    rows: DataFrame, columns: Sequence[str], num_bins: int, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quantile ``edge`` for each ``feature`` and each ``k`` from 1 to ``num_bins - 1``.

    Each edge's rank is within ``rank_error`` of k/num_bins, and ``n`` is the exact non-null count. Builds one KLL
    sketch (Karnin, Lang and Liberty, 2016) per column in a single scan. The sketch is randomised, and sized so that
    its 99% error bound is a third of the allowed error.
    """
    if rank_error < MIN_RANK_ERROR:
        raise ValueError(
            f"A sketch cannot keep a rank error under {MIN_RANK_ERROR}; use the exact quantiles"
        )
    sketch_size = math.ceil(10 / rank_error)
    sketch_aggs = {
        name: (
            kll_sketch_agg_double(col(name).cast("double"), sketch_size),
            F.count(name),
        )
        for name in columns
    }
    merged = _sketch_features(
        rows, sketch_aggs, lambda sketch: kll_merge_agg_double(sketch, sketch_size)
    )
    edges = kll_sketch_get_quantile_double(
        "sketch", double_array(k / num_bins for k in range(1, num_bins))
    )
    per_feature = merged.select(FEATURE, "n", when(col("n") > 0, edges).alias("edges"))
    exploded = per_feature.withColumn("k", explode(sequence(lit(1), lit(num_bins - 1))))
    return exploded.select(FEATURE, "k", get("edges", col("k") - 1).alias("edge"), "n")


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch per column (Cormode and Muthukrishnan, 2005), stored as a table of counters.

    Each of ``depth`` hash functions maps a value to one of its ``width`` counters, and the estimated count is the
    minimum of those counters. It never underestimates, and overestimates by more than ``error * N`` with
    probability at most ``(error * width) ** -depth``.
    """

    counters: DataFrame
    columns: Sequence[str]
    value_type: str
    width: int
    depth: int

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        width: int = 1 << 15,
        depth: int = 3,
    ) -> CountMinSketch:
        """Fit the sketch on non-null values. Per-task memory and shuffle output are bounded by the sketch size."""
        values = unpivot_values(rows, columns).dropna(subset=[VALUE])
        cells = ", ".join(
            _counter_index_sql(VALUE, hash_index, width) for hash_index in range(depth)
        )
        counters = (
            values.selectExpr(FEATURE, f"explode(array({cells})) AS cell")
            .groupBy(FEATURE, "cell")
            .count()
        )
        return cls(
            materialize(counters),
            tuple(columns),
            values.schema[VALUE].dataType.simpleString(),
            width,
            depth,
        )

    def encode(self, rows: DataFrame, output_pattern: str) -> DataFrame:
        """Add the estimated count of each column's value, or null for null values.

        ``output_pattern`` is a format string such as ``"{}_n"``.
        """
        require_new_columns(rows, map(output_pattern.format, self.columns))
        joined, estimates = rows, []
        for i, column in enumerate(self.columns):
            # Safe to broadcast: at most width * depth rows, regardless of input size.
            counters = broadcast(self.counters.filter(col(FEATURE) == column))
            count_cols = [
                f"_count_{i}_{hash_index}" for hash_index in range(self.depth)
            ]
            for hash_index, name in enumerate(count_cols):
                cell = _counter_index_sql(
                    f"CAST({quoted(column)} AS {self.value_type})",
                    hash_index,
                    self.width,
                )
                aliased_counters = counters.selectExpr(
                    f"cell AS {name}_cell", f"count AS {name}"
                )
                joined = joined.join(
                    aliased_counters, expr(f"{cell} = {name}_cell"), "left"
                )
            min_count = array_min(array(*map(zeroifnull, count_cols)))
            estimates.append(
                when(isnotnull(column), min_count).alias(output_pattern.format(column))
            )
        return joined.select(*rows.columns, *estimates)


def _counter_index_sql(value_sql: str, hash_index: int, width: int) -> str:
    return f"{hash_index * width} + pmod(xxhash64({hash_index}, {value_sql}), {width})"


def _sketch_features(
    rows: DataFrame,
    sketch_aggs: Mapping[str, tuple[Column, Column]],
    merge: Callable[[str], Column],
) -> DataFrame:
    """Compute a ``sketch`` and a count ``n`` for each feature from its pair of aggregate expressions.

    Sketches are merged by tree aggregation, since a global aggregate would send all partial sketches to one task.
    """
    num_groups = get_shuffle_partitions(rows.sparkSession)
    feature_structs = (
        struct(lit(name).alias(FEATURE), sketch.alias("sketch"), count.alias("n"))
        for name, (sketch, count) in sketch_aggs.items()
    )
    grouped = rows.withColumn("_group", spark_partition_id() % num_groups).groupBy(
        "_group"
    )
    sketches = grouped.agg(array(*feature_structs).alias("entries")).select(
        "_group", inline("entries")
    )

    merge_aggs = (merge("sketch").alias("sketch"), zeroifnull(F.sum("n")).alias("n"))
    while num_groups > _SKETCHES_PER_MERGE_TASK:
        num_groups = math.ceil(num_groups / _SKETCHES_PER_MERGE_TASK)
        sketches = sketches.groupBy(
            FEATURE, (col("_group") % num_groups).alias("_group")
        ).agg(*merge_aggs)
    return (
        union_all(
            [sketches, create_feature_names_df(rows.sparkSession, list(sketch_aggs))]
        )
        .groupBy(FEATURE)
        .agg(*merge_aggs)
    )
