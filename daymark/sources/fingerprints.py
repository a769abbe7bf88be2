"""Fingerprints for checking whether a stored result was built from the current inputs and parameters."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, shiftright

from daymark.functions.keys import hash_columns


def fingerprint(*parts: object) -> str:
    """Return a digest of ``parts``. Their ``repr`` must be stable across processes."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]


def content_fingerprint(df: DataFrame) -> str:
    """Return a digest of the schema and data, independent of row order. Requires one full scan."""
    hashes_df = df.select(hash_columns(df.columns).alias("hash"))
    # Duplicate rows cancel out in the XOR, so include the sum as well.
    aggregates = hashes_df.agg(
        count("*"), bit_xor("hash"), F.sum(shiftright("hash", 44))
    ).first()
    return fingerprint(df.dtypes, tuple(aggregates))


def listing_fingerprint(
    spark: SparkSession, folders: Sequence[str], pattern: str = "*"
) -> str:
    """Return a digest of the paths, sizes and modification times of the files in ``folders``, without opening them."""
    listing_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(list(folders))
    )
    return content_fingerprint(listing_df.select("path", "length", "modificationTime"))
