"""Lookup tables for fitted encodings, and the joins that apply them to a DataFrame.

The join strategy depends on each feature's measured size. Tiny features are inlined in the plan as literal maps,
small ones are broadcast, and the rest use a shuffle join with salted hot keys.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import BinaryType, StringType

from daymark.functions.keys import quoted
from daymark.operators.columns import FEATURE, require_new_columns
from daymark.operators.skew import (
    find_hot_keys,
    find_hot_keys_batch,
    salted_left_join,
    null_safe_join_conditions,
)
from daymark.runtime import materialize, get_shuffle_partitions, materialize_as_parquet
from daymark.sources import files

BROADCAST_BYTES_KEY = "spark.daymark.lookup.broadcastBytes"

# Maximum bytes of entries in one task's hash table. Also the default broadcast threshold.
_TASK_BYTES = 64 * 1024 * 1024
# Spark map lookups are linear scans, so they only outperform a join for small maps.
_MAX_INLINED_ENTRIES = 100
_INLINED_TYPES = {"int", "bigint", "double"}
_SIDE_TABLES_PER_JOIN = 4
# Up to this many full-row shuffles are cheaper than shuffling only the keys and joining the results back.
_MAX_ROW_SHUFFLES = 2
_ROW = "_lookup_row"
_PROBE = "_probe"
_SERVED = "_served_probe"

Entry = Mapping[str, float | None]


@dataclass(frozen=True)
class Probe:
    """Join specification for one feature of a lookup.

    ``columns`` are the input columns that match the lookup's keys, in order. ``outputs`` maps each output column
    to its source column in the lookup table.
    """

    feature: str
    columns: Sequence[str]
    outputs: Mapping[str, str]


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with at most one entry per feature and key. Null is a valid key.

    ``sizes`` holds each feature's size in bytes, and ``inlined`` the entries of features small enough to inline.
    ``defaults`` maps table columns to fallback values for unmatched rows, which otherwise get null.
    """

    table: DataFrame
    keys: Sequence[str]
    probes: Sequence[Probe]
    defaults: Entry
    sizes: Mapping[str, int]
    inlined: Mapping[str, Sequence[Entry]]

    @classmethod
    def build(
        cls,
        table: DataFrame,
        keys: Sequence[str],
        probes: Sequence[Probe],
        defaults: Entry | None = None,
    ) -> Lookup:
        """Materialize ``table`` and measure the size of each feature.

        Files are sorted by feature so that joining a small feature can skip the Parquet pages of the large ones.
        """
        value_cols = dict.fromkeys(
            value_col for probe in probes for value_col in probe.outputs.values()
        )
        materialized = materialize_as_parquet(
            table.select(FEATURE, *keys, *value_cols).sortWithinPartitions(FEATURE)
        )
        feature_stats = (
            materialized.groupBy(FEATURE)
            .agg(count("*"), F.sum(_estimate_entry_bytes(materialized)))
            .collect()
        )

        inlined = defaultdict(list)
        inline_features = [
            feature
            for feature, num_entries, _ in feature_stats
            if num_entries <= _MAX_INLINED_ENTRIES
        ]
        if (
            inline_features
            and len(keys) == 1
            and all(dtype in _INLINED_TYPES for _, dtype in materialized.dtypes[1:])
        ):
            for entry in materialized.filter(
                col(FEATURE).isin(inline_features)
            ).collect():
                inlined[entry[FEATURE]].append(entry.asDict())
        sizes = {feature: size for feature, _, size in feature_stats}
        return cls(
            materialized,
            list(keys),
            list(probes),
            dict(defaults or {}),
            sizes,
            dict(inlined),
        )

    @classmethod
    def by_columns(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Build a lookup that joins on ``keys`` by name and outputs all other columns of ``table``."""
        key_aliases = {key: f"key_{i}" for i, key in enumerate(keys)}
        probe = Probe(
            "only", keys, {name: name for name in table.columns if name not in keys}
        )
        entries = table.withColumnsRenamed(key_aliases).withColumn(
            FEATURE, lit(probe.feature)
        )
        return cls.build(entries, list(key_aliases.values()), [probe])

    def size(self, probe: Probe) -> int:
        return self.sizes.get(probe.feature, 0)

    @property
    def outputs(self) -> list[str]:
        return [name for probe in self.probes for name in probe.outputs]

    def without(self, outputs: Collection[str]) -> Lookup:
        """Return a copy of the lookup that excludes the given outputs."""
        probes = (
            replace(
                probe,
                outputs={
                    name: value_col
                    for name, value_col in probe.outputs.items()
                    if name not in outputs
                },
            )
            for probe in self.probes
        )
        return replace(self, probes=[probe for probe in probes if probe.outputs])

    def divided(self) -> tuple[Lookup, Lookup]:
        """Split into the smallest features that together fit the broadcast threshold, and the rest."""
        threshold = get_broadcast_threshold(self.table.sparkSession)
        sorted_probes = sorted(self.probes, key=self.size)
        num_broadcast = sum(
            total <= threshold for total in accumulate(map(self.size, sorted_probes))
        )
        return replace(self, probes=sorted_probes[:num_broadcast]), replace(
            self, probes=sorted_probes[num_broadcast:]
        )

    def by_inlining(self) -> tuple[Lookup, Lookup]:
        """Split into inlined features and features that require a join."""
        inlined = [probe for probe in self.probes if probe.feature in self.inlined]
        return replace(self, probes=inlined), replace(
            self, probes=[probe for probe in self.probes if probe not in inlined]
        )

    def save(self, folder: str) -> None:
        self.table.write.parquet(f"{folder}/entries")
        metadata = vars(self) | {
            "table": None,
            "probes": [asdict(probe) for probe in self.probes],
        }
        files.create_json(self.table.sparkSession, f"{folder}/lookup.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Lookup:
        metadata = files.read_json(spark, f"{folder}/lookup.json")
        probes = [Probe(**probe) for probe in metadata["probes"]]
        return cls(
            **metadata
            | {"table": spark.read.parquet(f"{folder}/entries"), "probes": probes}
        )


def attach(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Add the lookup's output columns without dropping or duplicating rows.

    The smallest features are broadcast as long as their combined size stays within
    ``spark.daymark.lookup.broadcastBytes``. The rest are shuffle-joined first, while the rows are still narrow.
    Their hot keys are detected together, which recomputes ``rows``, so materialize expensive inputs first.
    If many features need a shuffle, the rows are materialized with an id and shuffled once to join the result
    of ``look_up``.
    """
    outputs = [pair for probe in lookup.probes for pair in probe.outputs.items()]
    require_new_columns(rows, (name for name, _ in outputs))

    small, large = lookup.divided()
    joined, output_exprs = rows, {name: col(name) for name, _ in outputs}
    if len(large.probes) > _MAX_ROW_SHUFFLES:
        rows_with_id = materialize_as_parquet(
            rows.withColumn(_ROW, monotonically_increasing_id())
        )
        side_table = look_up(
            rows_with_id, large, [_ROW], find_hot_keys(*_explode_probes(rows, large))
        )
        joined = join_side_tables(rows_with_id, [side_table], [_ROW])
    else:
        join_keys = [_row_join_key(lookup, probe) for probe in large.probes]
        for probe, hot in zip(large.probes, find_hot_keys_batch(rows, join_keys)):
            joined = _shuffle_join(joined, lookup, probe, hot)
    for probe in small.probes:
        if probe.feature in lookup.inlined:
            output_exprs |= {
                name: _inline_lookup_value(lookup, probe, value_col)
                for name, value_col in probe.outputs.items()
            }
        else:
            joined = _broadcast_join(joined, lookup, probe)

    for name, value_col in outputs:
        if (default := lookup.defaults.get(value_col)) is not None:
            output_exprs[name] = coalesce(output_exprs[name], lit(default))
    return joined.select(
        *rows.columns, *(expr.alias(name) for name, expr in output_exprs.items())
    )


def look_up(
    rows: DataFrame, lookup: Lookup, key: Sequence[str], hot: DataFrame | None = None
) -> DataFrame:
    """Return a side table of the unique row ``key`` and the lookup's outputs, using one shuffle join for all features.

    Only the row key is shuffled with each probe value, so the cost per feature is independent of the feature count.
    Hot keys are detected unless supplied in ``hot``.
    """
    exploded, join_key = _explode_probes(rows, lookup, key)
    hot = find_hot_keys(exploded, join_key) if hot is None else hot

    entry_key = [f"_entry_key_{i}" for i in range(len(lookup.keys))]
    features = [probe.feature for probe in lookup.probes]
    value_cols = dict.fromkeys(
        value_col for probe in lookup.probes for value_col in probe.outputs.values()
    )
    value_aliases = {value_col: f"_entry_{i}" for i, value_col in enumerate(value_cols)}
    renamed = [
        col(quoted(column)).alias(name)
        for column, name in (*zip(lookup.keys, entry_key), *value_aliases.items())
    ]
    probe_indices = F.filter(
        lit(list(range(len(features)))), lambda i: lit(features)[i] == col(FEATURE)
    )
    entries = lookup.table.filter(col(FEATURE).isin(features)).select(
        *renamed, explode(probe_indices).alias(_SERVED)
    )
    hint = _choose_join_hint(rows.sparkSession, sum(map(lookup.size, lookup.probes)))
    joined = salted_left_join(
        exploded, join_key, entries, [*entry_key, _SERVED], hot, hint
    )

    def build_output_expr(probe_index: int, value_col: str) -> Column:
        value = first(
            when(col(_PROBE) == probe_index, col(value_aliases[value_col])),
            ignorenulls=True,
        )
        return (
            value
            if (default := lookup.defaults.get(value_col)) is None
            else coalesce(value, lit(default))
        )

    output_exprs = (
        build_output_expr(probe_index, value_col).alias(name)
        for probe_index, probe in enumerate(lookup.probes)
        for name, value_col in probe.outputs.items()
    )
    # An input row's exploded records are spread across tasks, so partial aggregation would only widen the shuffle rows.
    return joined.repartition(*key).groupBy(*key).agg(*output_exprs)


def join_side_tables(
    rows: DataFrame, side_tables: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Left-join side tables, each containing the unique row ``key`` and some feature columns.

    Side tables scale with the input, so they are never broadcast. All joins share one partitioning, so the input
    is shuffled only once, and the unique join key rules out skew.
    """
    require_new_columns(
        rows,
        (name for table in side_tables for name in table.columns if name not in key),
    )
    return reduce(
        lambda joined, table: joined.join(table.hint("merge"), list(key), "left"),
        side_tables,
        rows,
    )


def join_complete_side_tables(
    rows: DataFrame, side_tables: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Like ``join_side_tables``, for side tables that each contain every row.

    The side tables are joined to each other first, so wide input rows are copied only once. A task holds one sort
    buffer per joined table, so tables are joined in batches with materialized intermediate results to bound
    task memory.
    """

    def join_batch(tables: Sequence[DataFrame]) -> DataFrame:
        return join_side_tables(tables[0], tables[1:], key)

    def materialize_batch(tables: Sequence[DataFrame]) -> DataFrame:
        return materialize(join_batch(tables)) if len(tables) > 1 else tables[0]

    while len(side_tables) > _SIDE_TABLES_PER_JOIN:
        side_tables = [
            materialize_batch(batch)
            for batch in batched(side_tables, _SIDE_TABLES_PER_JOIN)
        ]
    return (
        join_side_tables(rows, [join_batch(side_tables)], key) if side_tables else rows
    )


def broadcast_if_small(
    rows: DataFrame, size_proxy: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``rows`` is within the threshold.

    If given, ``size_proxy`` is measured instead and must be at least as large as ``rows``.
    """
    measured = rows if size_proxy is None else size_proxy
    size_bytes = measured.agg(F.sum(_estimate_entry_bytes(measured))).first()[0] or 0
    return (
        broadcast(rows)
        if size_bytes <= get_broadcast_threshold(rows.sparkSession)
        else rows
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the per-lookup broadcast threshold in bytes. Defaults to -1 if auto-broadcast joins are disabled."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return int(
        spark.conf.get(
            BROADCAST_BYTES_KEY, "-1" if broadcast_disabled else str(_TASK_BYTES)
        )
    )


def _estimate_entry_bytes(table: DataFrame) -> Column:
    var_length_cols = [
        field.name
        for field in table.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    lengths = (
        zeroifnull(octet_length(name)) for name in var_length_cols if name != FEATURE
    )
    return sum(lengths, lit(8 * len(table.columns)))


def _select_entries(lookup: Lookup, probe: Probe) -> tuple[DataFrame, list[str]]:
    """Return the feature's entries, aliased to the probe's output names, and their join key column names."""
    key = {f"_entry_key_{i}": name for i, name in enumerate(lookup.keys)}
    select_exprs = (
        f"{quoted(column)} AS {quoted(name)}"
        for name, column in {**key, **probe.outputs}.items()
    )
    return lookup.table.filter(col(FEATURE) == probe.feature).selectExpr(
        *select_exprs
    ), list(key)


def _row_join_key(lookup: Lookup, probe: Probe) -> list[Column]:
    dtypes = dict(lookup.table.dtypes)
    pairs = zip(probe.columns, lookup.keys, strict=True)
    return [F.expr(f"CAST({quoted(name)} AS {dtypes[key]})") for name, key in pairs]


def _inline_lookup_value(lookup: Lookup, probe: Probe, value_col: str) -> Column:
    (key,), (row_key,), dtypes = (
        lookup.keys,
        _row_join_key(lookup, probe),
        dict(lookup.table.dtypes),
    )

    def to_sql_literal(value: float | None, column: str) -> str:
        return (
            f"CAST({'NULL' if value is None else repr(str(value))} AS {dtypes[column]})"
        )

    values = {entry[key]: entry[value_col] for entry in lookup.inlined[probe.feature]}
    null_case = when(
        row_key.isNull(), F.expr(to_sql_literal(values.pop(None, None), value_col))
    )
    map_args = ", ".join(
        f"{to_sql_literal(code, key)}, {to_sql_literal(value, value_col)}"
        for code, value in values.items()
    )
    return (
        null_case.otherwise(F.expr(f"map({map_args})")[row_key])
        if map_args
        else null_case
    )


def _broadcast_join(rows: DataFrame, lookup: Lookup, probe: Probe) -> DataFrame:
    entries, key = _select_entries(lookup, probe)
    return rows.join(
        broadcast(entries),
        null_safe_join_conditions(_row_join_key(lookup, probe), key),
        "left",
    ).drop(*key)


def _explode_probes(
    rows: DataFrame, lookup: Lookup, keep: Sequence[str] = ()
) -> tuple[DataFrame, list[Column]]:
    """Explode each row into one record per probe, and return the result with its join key columns."""
    key_names = [f"_row_key_{i}" for i in range(len(lookup.keys))]
    probe_keys = (
        zip(_row_join_key(lookup, probe), key_names) for probe in lookup.probes
    )
    key_structs = (
        struct(*(expr.alias(name) for expr, name in pairs)) for pairs in probe_keys
    )
    exploded = rows.select(
        *keep, posexplode(array(*key_structs)).alias(_PROBE, "_asked")
    ).select(*keep, _PROBE, "_asked.*")
    return exploded, [col(name) for name in (*key_names, _PROBE)]


def _choose_join_hint(spark: SparkSession, entry_bytes: int) -> str:
    """Choose a shuffle hash join, which avoids a sort, if a partition's entries fit in memory; otherwise sort-merge."""
    return (
        "shuffle_hash"
        if entry_bytes / get_shuffle_partitions(spark) <= _TASK_BYTES
        else "merge"
    )


def _shuffle_join(
    rows: DataFrame, lookup: Lookup, probe: Probe, hot: DataFrame
) -> DataFrame:
    hint = _choose_join_hint(rows.sparkSession, lookup.size(probe))
    entries, key = _select_entries(lookup, probe)
    return salted_left_join(
        rows, _row_join_key(lookup, probe), entries, key, hot, hint
    ).drop(*key)
