"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from daymark.functions.keys import quoted
from daymark.runtime import materialize, get_shuffle_partitions

NUM_SALTS = "_ways"

# A key is hot if its row count exceeds this fraction of an average shuffle partition.
_HOT_KEY_FRACTION = 0.25


def find_hot_keys(rows: DataFrame, key: Sequence[Column]) -> DataFrame:
    """Return the hot keys in ``rows`` and the number of salts for each.

    Each hot key exceeds a fixed fraction of the average partition size, so there are at most four per
    shuffle partition regardless of table size.
    """
    return find_hot_keys_batch(rows, [key])[0]


def find_hot_keys_batch(
    rows: DataFrame, keys: Sequence[Sequence[Column]]
) -> list[DataFrame]:
    """Like ``find_hot_keys``, for multiple keys of the same types, unpivoted and counted in a single aggregation."""
    if not keys:
        return []
    num_buckets = get_shuffle_partitions(rows.sparkSession) / _HOT_KEY_FRACTION
    rows_per_salt = rows.agg(greatest(count("*") / num_buckets, lit(1.0))).scalar()
    key_structs = (
        struct(*(expr.alias(f"_hot_{i}") for i, expr in enumerate(key))) for key in keys
    )
    unpivoted = rows.select(
        posexplode(array(*key_structs)).alias("_which", "_key")
    ).select("_which", "_key.*")
    counts = unpivoted.groupBy(unpivoted.columns).count()
    num_salts = ceil(col("count") / rows_per_salt).cast("int")
    hot_keys = materialize(
        counts.withColumn(NUM_SALTS, num_salts).filter(col(NUM_SALTS) > 1).drop("count")
    )
    return [
        hot_keys.filter(col("_which") == key_index).drop("_which")
        for key_index in range(len(keys))
    ]


def add_num_salts(
    rows: DataFrame, key: Sequence[Column], hot_keys: DataFrame
) -> DataFrame:
    """Add ``NUM_SALTS`` by broadcast-joining the bounded result of ``find_hot_keys``. All other keys get 1."""
    key_names = [name for name in hot_keys.columns if name != NUM_SALTS]
    joined = rows.join(
        broadcast(hot_keys), null_safe_join_conditions(key, key_names), "left"
    )
    return joined.withColumn(NUM_SALTS, coalesce(NUM_SALTS, lit(1))).drop(*key_names)


def salted_left_join(
    rows: DataFrame,
    row_key: Sequence[Column],
    entries: DataFrame,
    entry_key: Sequence[str],
    hot_keys: DataFrame,
    hint: str,
) -> DataFrame:
    """Left-join ``rows`` to ``entries``, salting ``hot_keys`` to spread them across tasks.

    ``entries`` must have at most one row per key. The salt combines a hash of the row with its source partition id,
    so exact duplicates are spread out too. A hot key's entry is replicated once per salt; other keys are neither
    salted nor replicated. ``hint`` is the Spark hint for the shuffle join strategy.
    """
    hashable_cols = (
        quoted(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    row_hash = F.hash(*hashable_cols).cast("bigint") + spark_partition_id()
    salt = when(
        col(NUM_SALTS) > 1, pmod(row_hash, col(NUM_SALTS)).cast("int")
    ).otherwise(0)
    salted_rows = (
        add_num_salts(rows, row_key, hot_keys)
        .withColumn("_row_salt", salt)
        .drop(NUM_SALTS)
    )
    salts = explode(sequence(lit(0), col(NUM_SALTS) - 1))
    with_num_salts = add_num_salts(entries, [col(name) for name in entry_key], hot_keys)
    replicated_entries = with_num_salts.withColumn("_entry_salt", salts).drop(NUM_SALTS)
    join_conditions = [
        *null_safe_join_conditions(row_key, entry_key),
        col("_row_salt") == col("_entry_salt"),
    ]
    return salted_rows.join(
        replicated_entries.hint(hint), join_conditions, "left"
    ).drop("_row_salt", "_entry_salt")


def null_safe_join_conditions(
    key: Sequence[Column], key_names: Sequence[str]
) -> list[Column]:
    """Build equality join conditions in which null matches null."""
    return [
        expr.eqNullSafe(col(name)) for expr, name in zip(key, key_names, strict=True)
    ]
