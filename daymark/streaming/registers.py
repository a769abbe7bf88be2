"""Incrementally maintained tables over a stream of labelled impressions. Late-arriving rows are never dropped."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    explode,
    flatten,
    max_by,
    sequence,
    size,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from daymark.functions.calendar import DAYS_PER_WEEK
from daymark.functions.statistics import ROW_COUNT
from daymark.layout import DAY, ID, HIGH_CARDINALITY_COLUMNS, MAIN_CROSSES, SHARD
from daymark.operators.columns import FEATURE, VALUE
from daymark.operators.crosses import Crosses, merge_registers, compute_pair_stats
from daymark.operators.tallies import sum_exprs, aggregate_by_value
from daymark.streaming.sinks import SummaryTable, start

FOR_DAY = "for_day"

_SHARDS_SEEN = "shards_seen"

Transform = Callable[[DataFrame], DataFrame]


def start_latest_rows(
    updates_df: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest row per ID, ordered by shard name. A late-arriving older version never replaces it."""

    def aggregate_batch(rows: DataFrame) -> DataFrame:
        return _merge_versions(rows.withColumn(_SHARDS_SEEN, array(SHARD)))

    return _start_summary_stream(
        updates_df, output, aggregate_batch, _merge_versions, trigger_interval
    )


def read_latest_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest row per ID, with the number of shards containing that ID as ``n_versions``."""
    latest_df = SummaryTable(spark, output, _merge_versions).read()
    return latest_df.withColumn("n_versions", size(_SHARDS_SEEN)).drop(_SHARDS_SEEN)


def start_weekly_counts(
    impressions_df: DataFrame,
    output: str,
    columns: Sequence[str] = HIGH_CARDINALITY_COLUMNS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain rolling row counts over the previous seven days for each category value and day."""

    def aggregate_batch(rows: DataFrame) -> DataFrame:
        # Explode daily counts rather than raw rows to keep the 7x fan-out small.
        following_week = explode(sequence(col(DAY) + 1, col(DAY) + DAYS_PER_WEEK))
        return _merge_counts(
            aggregate_by_value(rows, columns, by=[DAY]).withColumn(
                FOR_DAY, following_week
            )
        )

    return _start_summary_stream(
        impressions_df, output, aggregate_batch, _merge_counts, trigger_interval
    )


def read_weekly_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read ``feature``, ``value``, ``for_day``, the count ``n`` and its ``share`` of rows in the seven-day window."""
    counts_table = SummaryTable(spark, output, _merge_counts)
    # Safe to broadcast: one row per feature and calendar day, regardless of data volume.
    totals_df = broadcast(
        counts_table.table.read()
        .groupBy(FEATURE, FOR_DAY)
        .agg(F.sum(ROW_COUNT).alias("total"))
    )
    share = (col(ROW_COUNT) / col("total")).alias("share")
    return (
        counts_table.read()
        .join(totals_df, [FEATURE, FOR_DAY])
        .select(FEATURE, VALUE, FOR_DAY, ROW_COUNT, share)
    )


def start_pair_stats(
    impressions_df: DataFrame,
    output: str,
    crosses: Crosses = MAIN_CROSSES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the first occurrence, last occurrence and count of each pair of category values."""
    return _start_summary_stream(
        impressions_df,
        output,
        lambda rows: compute_pair_stats(rows, crosses, DAY, ID),
        merge_registers,
        trigger_interval,
    )


def read_pair_stats(spark: SparkSession, output: str) -> DataFrame:
    """Read ``cross_name``, ``value_a``, ``value_b``, ``first_day``, ``first_id``, ``last_day`` and ``n`` per pair."""
    return (
        SummaryTable(spark, output, merge_registers)
        .read()
        .withColumnRenamed(FEATURE, "cross_name")
    )


def _start_summary_stream(
    stream_df: DataFrame,
    output: str,
    aggregate_batch: Transform,
    merge: Transform,
    trigger_interval: str | None,
) -> StreamingQuery:
    table = SummaryTable(stream_df.sparkSession, output, merge)
    return start(
        stream_df,
        output,
        lambda rows, batch_id: table.add(aggregate_batch(rows), batch_id),
        trigger_interval,
    )


def _merge_versions(rows: DataFrame) -> DataFrame:
    """Deduplicate by ID, keeping the row with the greatest shard name and the distinct shard names seen."""
    payload = struct(*(name for name in rows.columns if name not in (ID, _SHARDS_SEEN)))
    distinct_shards = array_distinct(flatten(collect_set(_SHARDS_SEEN)))
    return (
        rows.groupBy(ID)
        .agg(max_by(payload, SHARD).alias("row"), distinct_shards.alias(_SHARDS_SEEN))
        .select(ID, "row.*", _SHARDS_SEEN)
    )


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(FEATURE, VALUE, FOR_DAY).agg(*sum_exprs([ROW_COUNT]))
