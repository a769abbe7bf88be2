"""Ingest job: load a delivery of raw shards into typed train and test tables and a quarantine table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from daymark.functions.keys import hash_columns
from daymark.layout import DAY, ID, LABEL_PREFIXES, SHARD, TEST, TRAIN
from daymark.operators.columns import union_with_source
from daymark.operators.ordering import get_last_row_per_key
from daymark.runtime import materialize_as_parquet
from daymark.sources import files, shards
from daymark.sources.fingerprints import listing_fingerprint
from daymark.sources.shards import LINE, PATH, REASON, REJECTED, SKIPPED, SOURCE, STATUS
from daymark.sources.tables import Table, write_routed_tables

QUARANTINE = "quarantine"
DESTINATION = "destination"

TABLE_COLUMNS = {
    TRAIN: [*shards.SCHEMAS[TRAIN].names, SHARD],
    TEST: [*shards.SCHEMAS[TEST].names, SHARD],
    QUARANTINE: list(shards.QUARANTINE_COLUMNS),
}


class IngestedTables(NamedTuple):
    """Output tables of the ingest job: accepted lines as typed rows, and rejected lines with their reasons."""

    train: Table
    test: Table
    quarantine: Table

    @classmethod
    def at(cls, spark: SparkSession, output: str) -> IngestedTables:
        return cls(*(Table(spark, f"{output}/{name}") for name in cls._fields))

    def rows(self) -> DataFrame:
        """Union the train and test rows, recording each row's input folder in ``source``."""
        return union_with_source(
            {TRAIN: self.train.read(), TEST: self.test.read()}, SOURCE
        )

    def summary(self) -> DataFrame:
        """Count rows, clicks and installs per source, shard and day, for reconciliation with upstream totals."""
        label_sums = (
            F.sum(label).alias(f"n_{prefix}s")
            for label, prefix in LABEL_PREFIXES.items()
        )
        return (
            self.rows()
            .groupBy(SOURCE, SHARD, DAY)
            .agg(count("*").alias("n_rows"), *label_sums)
        )


def ingest_delivery(spark: SparkSession, delivery: str, output: str) -> IngestedTables:
    """Load ``train/*.csv`` and ``test/*.csv`` under ``delivery`` into three tables under ``output``.

    Each line is read and parsed once, with no shuffle. Invalid lines are quarantined without failing the job, and
    duplicates are kept. This is a no-op if the tables were already fully written from the same files.
    """
    validate_output_path(spark, delivery, output)
    metadata = {
        "fingerprint": listing_fingerprint(
            spark, shards.list_shard_folders(spark, delivery), shards.SHARD_PATTERN
        )
    }
    tables = IngestedTables.at(spark, output)
    if any(table.note() != metadata for table in tables):
        write_routed_tables(
            route_lines(shards.read_shard_lines(spark, delivery)),
            DESTINATION,
            output,
            TABLE_COLUMNS,
            metadata,
        )
    return tables


def route_lines(lines_df: DataFrame) -> DataFrame:
    """Validate lines and return the non-skipped ones with their destination and the columns of all three tables."""
    is_rejected = col(STATUS) == REJECTED
    diagnostic_columns = [
        when(is_rejected, col(name)).alias(name) for name in (PATH, LINE, "n_fields")
    ]
    destination = (
        when(is_rejected, QUARANTINE).otherwise(col(SOURCE)).alias(DESTINATION)
    )
    validated_df = shards.validate_lines(lines_df).filter(col(STATUS) != SKIPPED)
    return shards.parse_accepted(
        validated_df, [SHARD, *diagnostic_columns, REASON, destination]
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep each id's row from the latest shard, breaking ties deterministically. The feature job needs unique ids."""
    return materialize_as_parquet(
        get_last_row_per_key(df, [ID], [SHARD, hash_columns(df.columns)])
    )


def validate_output_path(spark: SparkSession, delivery: str, output: str) -> None:
    """Raise ValueError if the output tables would be written inside the input folders."""
    for source in shards.SCHEMAS:
        if files.is_inside(spark, f"{output}/{source}", f"{delivery}/{source}"):
            raise ValueError(
                f"The output {output} must lie outside the shard folders of {delivery}"
            )
