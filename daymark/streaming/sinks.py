"""Exactly-once delivery of micro-batches to tables.

After a restart, Spark replays the last batch with the same batch ID. Each commit records its batch ID, so a table
skips batches it has already committed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daymark.sources.tables import Table

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``output``.

    The query runs at ``trigger_interval`` (e.g. ``"1 minute"``), or by default processes the available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output}/_progress")
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.foreachBatch(write_batch).start()


def is_new_batch(table: Table, batch_id: int) -> bool:
    return batch_id > table.note().get("batch", -1)


def append_batch(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch unless it has already been committed."""
    if is_new_batch(table, batch_id):
        table.add_part(str(batch_id), batch_df, note={"batch": batch_id})


class SummaryTable:
    """A persisted aggregate that merges each batch incrementally, however late its data arrives.

    ``merge`` must be associative and reduce its input to one row per key. No watermark or in-memory state is
    needed. Each batch's summary is stored as a partition, and partitions covering the same number of batches
    are compacted on write, so after n batches a reader merges at most log2(n) + 1 partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.table = Table(spark, path)
        self.merge = merge

    def add(self, summary_df: DataFrame, batch_id: int) -> None:
        """Merge a batch's summary (one row per key) into the table unless it has already been committed."""
        if not is_new_batch(self.table, batch_id):
            return
        batch_counts = dict(self.table.note().get("covered", {}))
        merged_batch_count = 1
        compacted_partitions = []
        while (
            batch_counts and next(reversed(batch_counts.values())) <= merged_batch_count
        ):
            partition, batch_count = batch_counts.popitem()
            compacted_partitions.append(partition)
            merged_batch_count += batch_count
        if compacted_partitions:
            summary_df = self.merge(
                summary_df.unionByName(self.table.read(compacted_partitions))
            )
        self.table.add_part(
            str(batch_id),
            summary_df,
            compacted_partitions,
            {
                "batch": batch_id,
                "covered": batch_counts | {str(batch_id): merged_batch_count},
            },
        )

    def read(self) -> DataFrame:
        """Return the aggregate over all committed batches."""
        return self.merge(self.table.read())


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default queries started in this block to RocksDB instead of on-heap state. Session settings take precedence."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
