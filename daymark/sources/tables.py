"""Crash-safe job outputs that any tool can read directly from their path.

Spark's overwrite mode deletes the old data before writing the new, and cannot overwrite a table it is reading. This
module writes to a staging folder and renames it into place, archiving the data it replaces. Staged and archived data
live in ``_history/<name>`` next to the output, hidden from readers. Nothing is deleted, and each output supports a
single writer at a time. Numbered commit records in ``_commits`` store the lineage of each version.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from daymark.sources import files

CommitMetadata = Mapping[str, Any]

_PARTITION_COLUMN = "part"
_PENDING_COMMIT_PATH = "_commits/pending.json"
_REPLACED_PREFIX = "replaced-"


class Output:
    """An output folder that is overwritten as a whole. Each commit's ``note`` holds its lineage metadata."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        parent, _, name = self.path.rpartition("/")
        self._history = f"{parent}/_history/{name}"
        self._ready = f"{self._history}/ready"
        self._records: dict[int, dict[str, Any]] = {}
        # Recover if the last writer crashed between archiving the old folder and moving the new one into place.
        if not files.exists(spark, self.path) and files.exists(spark, self._ready):
            self._move_once(self._ready, self.path)

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the output does not exist."""
        latest_version = max(self._records, default=0)
        if not files.exists(self.spark, _commit_record_path(self.path, latest_version)):
            stems = (
                name.removesuffix(".json")
                for name in files.list_names(self.spark, f"{self.path}/_commits")
            )
            return max((int(stem) for stem in stems if stem.isdigit()), default=0)
        while files.exists(
            self.spark, _commit_record_path(self.path, latest_version + 1)
        ):
            latest_version += 1
        return latest_version

    def note(self, version: int | None = None) -> dict[str, Any]:
        """Return a commit's metadata (the latest by default), or an empty dict if there are no commits.

        Only commits since the last full overwrite are available.
        """
        return self._record(version)["note"] if self.version else {}

    def holds(self, fingerprint: str) -> bool:
        """Return whether the latest commit was built from the inputs and parameters with this fingerprint."""
        return self.note().get("fingerprint") == fingerprint

    def folder(self) -> str:
        """Return the output path. Raise if nothing has been committed."""
        self._record()
        return self.path

    def superseded(self) -> list[str]:
        """List archived data and orphaned staging folders, which are safe to delete when no writer is active."""
        return [
            f"{self._history}/{name}"
            for name in files.list_names(self.spark, self._history)
        ]

    @contextmanager
    def publishing(self, note: CommitMetadata | None = None) -> Iterator[str]:
        """Yield a staging path and commit it as the output if the block succeeds."""
        staging_path = self._draft()
        yield staging_path
        self._swap_in(staging_path, {"note": dict(note or {})})

    def _draft(self) -> str:
        """Return a new staging path. Raise if the output folder has data files but no commits."""
        if not self.version and any(
            name[0] not in "_." for name in files.list_names(self.spark, self.path)
        ):
            raise FileExistsError(
                f"{self.path} holds files that no job of this library has written"
            )
        return f"{self._history}/draft-{_generate_unique_id()}"

    def _swap_in(self, staging_path: str, commit_record: Mapping[str, Any]) -> None:
        # A folder moved by take_over already has its commit record if an earlier attempt crashed here.
        if not files.exists(
            self.spark,
            record_path := _commit_record_path(staging_path, self.version + 1),
        ):
            files.create_json(self.spark, record_path, commit_record)
        for source, target in ((staging_path, self._ready), (self._ready, self.path)):
            if files.exists(self.spark, target) and files.exists(self.spark, source):
                files.move(
                    self.spark,
                    target,
                    f"{self._history}/{_REPLACED_PREFIX}{_generate_unique_id()}",
                )
            self._move_once(source, target)

    def _move_once(self, source: str, target: str) -> None:
        """Rename idempotently: an earlier attempt or another process opening the output may have done so already."""
        with suppress(FileExistsError):
            files.move(self.spark, source, target)

    def _record(self, version: int | None = None) -> dict[str, Any]:
        version = self.version if version is None else version
        if not version:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        if version not in self._records:
            self._records = {
                version: files.read_json(
                    self.spark, _commit_record_path(self.path, version)
                )
            }
        return self._records[version]


class Table(Output):
    """A Parquet table with optional ``part=<name>`` partitions, such as days or splits, that can be replaced separately.

    If a job crashes while renaming partitions, external readers miss some until this class next opens the table.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._finish_moves()

    def parts(self) -> list[str]:
        return list(self.folders())

    def folders(self) -> dict[str, str]:
        """Return a mapping from partition name to folder path."""
        return _list_partition_folders(self.spark, self.path)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table, or only the given ``partitions``. Missing partitions are treated as empty."""
        reader = self.spark.read.schema(StructType.fromJson(self._record()["schema"]))
        folders = self.folders()
        if partitions is None:
            return reader.parquet(*(folders.values() or [self.path]))
        return reader.parquet(
            *(
                folders[name]
                for name in dict.fromkeys(map(str, partitions))
                if name in folders
            )
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.version:
            self._amend({}, (), None, schema)

    def write(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        note: CommitMetadata | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df``, optionally partitioned by a column, and return the stored table."""
        self._adopt(_write(df, partition_by, self._draft()), note, df.schema)
        return self.read()

    def replace_parts(
        self,
        df: DataFrame,
        partition_by: str,
        old: Iterable[object],
        note: CommitMetadata | None = None,
    ) -> None:
        """Replace the ``old`` partitions with ``df`` in one commit, leaving the other partitions untouched."""
        self._amend(
            _list_partition_folders(
                self.spark, _write(df, partition_by, self._draft())
            ),
            old,
            note,
            df.schema,
        )

    def add_part(
        self,
        name: str,
        df: DataFrame,
        old: Iterable[object] = (),
        note: CommitMetadata | None = None,
    ) -> None:
        """Add ``df`` as a single partition and drop the ``old`` partitions in one commit."""
        self._amend({name: _write(df, None, self._draft())}, old, note, df.schema)

    def cached(
        self,
        fingerprint: str,
        compute: Callable[[], DataFrame],
        partition_by: str | None = None,
    ) -> DataFrame:
        """Return the stored table, computing and writing it first unless its latest commit matches ``fingerprint``."""
        if self.holds(fingerprint):
            return self.read()
        return self.write(compute(), partition_by, {"fingerprint": fingerprint})

    def take_over(
        self, source: Table, partition: str, note: CommitMetadata | None = None
    ) -> None:
        """Overwrite the table with one partition of ``source``, moving its files rather than copying them."""
        staging_path = self._draft()
        df = source.read([partition])
        self._adopt(
            source.folders().get(partition) or _write(df, None, staging_path),
            note,
            df.schema,
        )

    def _adopt(
        self, staging_path: str, note: CommitMetadata | None, schema: StructType
    ) -> None:
        self._swap_in(
            staging_path, {"note": dict(note or {}), "schema": schema.jsonValue()}
        )

    def _amend(
        self,
        staging_paths: Mapping[str, str],
        old: Iterable[object],
        note: CommitMetadata | None,
        schema: StructType,
    ) -> None:
        """Commit a list of renames, archiving old partitions before adding new ones so readers never see duplicates."""
        dropped = dict.fromkeys(map(str, old))
        archive_path = f"{self._history}/{_REPLACED_PREFIX}{_generate_unique_id()}"
        partition_paths = {
            name: f"{self.path}/{_PARTITION_COLUMN}={name}"
            for name in (*dropped, *staging_paths)
        }
        existing = [
            name
            for name in partition_paths
            if files.exists(self.spark, partition_paths[name])
        ]
        if conflicts := [name for name in existing if name not in dropped]:
            raise ValueError(
                f"New rows fall in parts of {self.path} that are not being replaced: {conflicts}"
            )
        moves = [
            (partition_paths[name], f"{archive_path}/{_PARTITION_COLUMN}={name}")
            for name in existing
        ]
        moves += [
            (staging_path, partition_paths[name])
            for name, staging_path in staging_paths.items()
        ]
        moves += [
            (
                f"{self.path}/{_PENDING_COMMIT_PATH}",
                _commit_record_path(self.path, self.version + 1),
            )
        ]
        commit_record = {
            "note": dict(note or {}),
            "schema": schema.jsonValue(),
            "moves": moves,
        }
        files.create_json(
            self.spark, f"{self.path}/{_PENDING_COMMIT_PATH}", commit_record
        )
        self._finish_moves()

    def _finish_moves(self) -> None:
        if files.exists(
            self.spark, pending_path := f"{self.path}/{_PENDING_COMMIT_PATH}"
        ):
            for source, target in files.read_json(self.spark, pending_path)["moves"]:
                self._move_once(source, target)


def is_committed_output(spark: SparkSession, path: str) -> bool:
    """Return whether a job has committed an output at ``path``."""
    return files.is_folder(spark, f"{path.rstrip('/')}/_commits")


def write_routed_tables(
    df: DataFrame,
    route_column: str,
    root: str,
    table_columns: Mapping[str, Sequence[str]],
    note: CommitMetadata,
    append_as: str | None = None,
) -> None:
    """Write several tables under ``root`` in one pass, routing each row to the table named in ``route_column``.

    ``table_columns`` maps each table to its columns; external readers also see the other tables' columns. The
    tables are overwritten unless ``append_as`` names a new partition to append to each.
    """
    spark = df.sparkSession
    tables = {name: Table(spark, f"{root}/{name}") for name in table_columns}
    staging_paths = {name: table._draft() for name, table in tables.items()}
    routed_df = df.select(
        *dict.fromkeys(name for columns in table_columns.values() for name in columns),
        col(route_column).alias(_PARTITION_COLUMN),
    )
    written_paths = _list_partition_folders(
        spark,
        _write(routed_df, _PARTITION_COLUMN, next(iter(tables.values()))._draft()),
    )
    for name, table in tables.items():
        table_df = df.select(*table_columns[name])
        if append_as:
            table._amend(
                {append_as: written_paths[name]} if name in written_paths else {},
                (),
                note,
                table_df.schema,
            )
        else:
            table._adopt(
                written_paths.get(name)
                or _write(table_df.limit(0), None, staging_paths[name]),
                note,
                table_df.schema,
            )


def _write(df: DataFrame, partition_by: str | None, folder: str) -> str:
    writer = (
        df.write
        if partition_by is None
        else df.withColumn(_PARTITION_COLUMN, col(partition_by)).write.partitionBy(
            _PARTITION_COLUMN
        )
    )
    writer.parquet(folder)
    return folder


def _list_partition_folders(spark: SparkSession, folder: str) -> dict[str, str]:
    names = (
        name
        for name in files.list_names(spark, folder)
        if name.startswith(f"{_PARTITION_COLUMN}=")
    )
    return {
        name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}" for name in names
    }


def _commit_record_path(folder: str, version: int) -> str:
    return f"{folder}/_commits/{version:08d}.json"


def _generate_unique_id() -> str:
    return uuid.uuid4().hex[:12]
