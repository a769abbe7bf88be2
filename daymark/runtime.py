"""Spark session utilities: shared scratch space, checkpointing and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

Result = TypeVar("Result")

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
# The JVM does not JIT-compile larger methods, which makes stages over wide rows several times slower.
_JIT_METHOD_LIMIT_BYTES = "8000"

_checkpoint_setup_lock = threading.Lock()


def build_session(
    name: str = "daymark",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with adaptive query execution, UTC time zone and no Spark UI. ``settings`` are Spark properties."""
    builder = (
        SparkSession.builder.appName(name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # A recipe generates several hundred classes, so enlarge the codegen cache to avoid recompiling them.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(_HUGE_METHOD_LIMIT_KEY, _JIT_METHOD_LIMIT_BYTES)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_codegen_limit(spark: SparkSession) -> None:
    """Cap generated method size at the JVM's JIT limit, unless the session already sets a limit."""
    if spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(_HUGE_METHOD_LIMIT_KEY, _JIT_METHOD_LIMIT_BYTES)


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a Spark property for the duration of the block, unless it is already set."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def get_shared_dir(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session without executors of its own may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
            if not configured_dir and not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR} to a folder that all executors share."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="daymark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so later scans benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring the AQE initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
