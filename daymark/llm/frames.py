"""Shared DataFrame helpers for the corpus operators, including materialization and skew-resistant joins."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from daymark.runtime import new_scratch_path, get_shuffle_partitions

PASSTHROUGH = "others"

_SALT = "_salt"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows may contain entire documents, so check the page size after every row and keep row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def utf8(column: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b""))


def pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``PASSTHROUGH`` struct of all columns but ``text`` to avoid name collisions."""
    return docs.select(
        "doc_id",
        "text",
        struct(*map(_quote_identifier, docs.drop("text").columns)).alias(PASSTHROUGH),
    )


def unpack_passthrough_columns(
    df: DataFrame, docs: DataFrame, overrides: Mapping[str, Column] | None = None
) -> DataFrame:
    """Undo ``pack_passthrough_columns``, restoring the columns of ``docs`` and applying any matching ``overrides``."""
    column_exprs = {"text": col("text"), **(overrides or {})}
    return df.select(
        *(
            column_exprs.get(name, col(PASSTHROUGH)[name]).alias(name)
            for name in docs.columns
        )
    )


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and disable NumPy huge pages, unless already configured for the session.

    Tasks allocate many large, short-lived buffers. On virtual machines, the resulting page faults can cost
    ten times as much as the computation itself.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 8_000_000)
    spark.sparkContext.environment.setdefault("NUMPY_MADVISE_HUGEPAGE", "0")


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Configure the workers, then apply ``func`` with ``mapInArrow``."""
    configure_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, by default in the shared folder, and read it back.

    The result survives executor loss. Its shuffle files are cleaned up immediately, so they do not accumulate
    on executor disks across an operator's steps.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
    return spark.read.schema(df.schema).parquet(path)


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of an integer column, or 0 if there are no rows."""
    return df.agg(F.sum(column)).first()[0] or 0


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggregates: Sequence[Column],
    filter_groups: Callable[[DataFrame], DataFrame] = lambda groups_df: groups_df,
) -> DataFrame:
    """Join each row to its group's ``aggregates``, keeping only the groups returned by ``filter_groups``.

    Unlike a window function, this does not shuffle a whole group to one partition. Rows are salted by the
    ``salt_by`` column, and the aggregates are replicated for each salt in the group. ``df`` is scanned twice.
    Rows with null keys are dropped.
    """
    salted_df = _with_salt(df, salt_by)
    groups_df = filter_groups(
        salted_df.groupBy(key).agg(*aggregates, collect_set(_SALT).alias(_SALT))
    )
    return salted_df.join(
        groups_df.withColumn(_SALT, explode(_SALT)), [key, _SALT]
    ).drop(_SALT)


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join ``df`` to a lookup table with one row per key, salted as in ``with_group_aggregates``."""
    salted_df = _with_salt(df, salt_by)
    replicated_df = (
        salted_df.select(join_key, _SALT).distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, _SALT], "left").drop(_SALT)


def top_per_group(
    df: DataFrame, key: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``rank``. Each task applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def hash_range_bucket(hash_col: Column | str, num_buckets: int) -> Column:
    """Map a 64-bit hash to one of ``num_buckets`` equal-width ranges, preserving hash order."""
    return shiftright((shiftright(hash_col, 32) + (1 << 31)) * num_buckets, 32).cast(
        "int"
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        _SALT, pmod(F.hash(salt_by), lit(4 * get_shuffle_partitions(df.sparkSession)))
    )
