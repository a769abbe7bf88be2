"""Exactly-once streaming ingestion of shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daymark.plans.ingest import (
    DESTINATION,
    TABLE_COLUMNS,
    IngestedTables,
    validate_output_path,
    route_lines,
)
from daymark.sources import shards
from daymark.sources.impressions import ANY_FILE_AGE
from daymark.sources.tables import write_routed_tables
from daymark.streaming.sinks import is_new_batch, start


def start_ingest(
    spark: SparkSession,
    delivery: str,
    output: str,
    files_per_batch: int = 1000,
    every: str | None = None,
) -> StreamingQuery:
    """Append each new shard under ``delivery`` to the ``IngestedTables`` under ``output``.

    Lines are validated as in the batch job. Shards must appear atomically, so upload with another suffix and rename.
    Tables populated by the batch job are rejected, because the stream would ingest their shards again.
    """
    validate_output_path(spark, delivery, output)
    folders = [f"{delivery}/{source}" for source in shards.SCHEMAS]
    shards.require_visible_shards(spark, folders)
    tables = IngestedTables.at(spark, output)._asdict()
    if any("fingerprint" in table.note() for table in tables.values()):
        raise ValueError(
            f"{output} was filled by the batch job; run that again, or stream into another folder"
        )
    text_df = (
        spark.readStream.schema(shards.TEXT_SCHEMA)
        .options(
            **shards.TEXT_OPTIONS,
            pathGlobFilter=shards.SHARD_PATTERN,
            maxFilesPerTrigger=files_per_batch,
        )
        .options(**ANY_FILE_AGE)
        .text(f"{delivery}/{{{','.join(shards.SCHEMAS)}}}")
    )
    lines_df = shards.with_shard_path(text_df)
    routed_df = route_lines(lines_df)
    for name, table in tables.items():
        table.create(routed_df.select(*TABLE_COLUMNS[name]).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        shards.require_visible_shards(spark, folders)
        if pending_tables := {
            name: columns
            for name, columns in TABLE_COLUMNS.items()
            if is_new_batch(tables[name], batch_id)
        }:
            write_routed_tables(
                route_lines(batch_df),
                DESTINATION,
                output,
                pending_tables,
                {"batch": batch_id},
                append_as=str(batch_id),
            )

    return start(lines_df, output, write_batch, every)
