"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, including hidden files that Spark's readers ignore."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI with ``..`` segments resolved."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_inside(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(f"{qualify_path(spark, folder)}/")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically by writing a temporary file and renaming it. Fails if ``path`` exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    _, temp_path = get_fs_and_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    move(spark, temp_path.toString(), path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Fails if the target exists."""
    fs, target_path = get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not (
        fs.mkdirs(target_path.getParent())
        and fs.rename(get_fs_and_path(spark, source)[1], target_path)
    ):
        raise OSError(f"Could not rename {source} to {target}")


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
