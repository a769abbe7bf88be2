"""Fault injection helpers that crash a job just before or just after a commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest import mock

import pytest

from daymark.sources import files


def crash_before_commit(table: str, skip: int = 0) -> AbstractContextManager[None]:
    """Inject and expect a crash before a commit to a path ending in ``table``, after ``skip`` successful commits."""
    return _inject_crash(table, skip, renames=0)


def crash_after_commit(table: str, renames: int = 0) -> AbstractContextManager[None]:
    """Inject and expect a crash after the first commit to ``table`` and the given number of subsequent ``renames``."""
    return _inject_crash(table, 0, renames + 1)


@contextmanager
def _inject_crash(table: str, skip: int, renames: int) -> Iterator[None]:
    parent, _, name = table.rpartition("/")
    original_move = files.move
    commits = []
    moves_since_commit = []

    def move_or_crash(spark, source, target):
        if target.endswith(
            (f"{table}/_commits/pending.json", f"{parent}/_history/{name}/ready")
        ):
            commits.append(target)
        if len(commits) > skip:
            moves_since_commit.append(target)
        if len(moves_since_commit) > renames:
            raise RuntimeError("stopped by the test")
        original_move(spark, source, target)

    with mock.patch.object(files, "move", move_or_crash), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
