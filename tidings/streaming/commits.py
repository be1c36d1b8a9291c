"""Read a table incrementally by commit.

Spark's file source lists the entire directory on every trigger and picks up files as they appear. This
stream uses the commit number as its offset instead. Each trigger checks only the next commit numbers,
regardless of history size, and requires a success marker, so incomplete commits are never read.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidings.sources import storage
from tidings.sources.tables import Table

BatchHandler = Callable[[DataFrame, int], None]
Transform = Callable[[DataFrame], DataFrame]
Comparison = Callable[[DataFrame, DataFrame | None], DataFrame]


class _Batch(NamedTuple):
    """A range of commits from ``first`` (inclusive) to ``end`` (exclusive)."""

    number: int
    first: int
    end: int


@dataclass(frozen=True)
class CommitStream:
    """Streams an append-only table from commit ``first``, with at most ``max_commits`` per batch.

    The optional ``compare`` runs before all other steps to reduce a batch to its changes. It also receives
    the rows of the preceding commit, or None if that commit is outside the stream or has expired.
    """

    table: Table
    first: int = 0
    max_commits: int = 60
    steps: tuple[Transform, ...] = ()
    compare: Comparison | None = None

    def transform(self, step: Transform) -> "CommitStream":
        """Return a stream that applies ``step`` to each batch, like ``DataFrame.transform``."""
        return replace(self, steps=(*self.steps, step))

    def resumed(self, checkpoint: str) -> "CommitStream":
        """Resume from a checkpoint. Earlier commits are ignored, as the job's settings may have changed."""
        last_completed = self._noted(storage.join_path(checkpoint, "done"))
        return replace(self, first=last_completed.end) if last_completed else self

    def drain(self, checkpoint: str, handler: BatchHandler) -> None:
        """Pass all new commits to ``handler`` in batches numbered from 0.

        Each batch is recorded in ``checkpoint`` before and after processing. An incomplete batch is
        replayed with the same commits, so the handler can detect a replay by its batch number.
        """
        started_path, completed_path = (
            storage.join_path(checkpoint, name) for name in ("begun", "done")
        )
        last_completed = self._noted(completed_path) or _Batch(
            -1, self.first, self.first
        )
        last_started = self._noted(started_path) or last_completed
        batch = (
            last_started
            if last_started > last_completed
            else self._following(last_completed)
        )
        while batch.first < batch.end:
            self._note(started_path, batch)
            handler(self._read(batch), batch.number)
            self._note(completed_path, batch)
            batch = self._following(batch)

    def _read(self, batch: _Batch) -> DataFrame:
        df = self.table.read_commits(*range(batch.first, batch.end))
        previous_number = batch.first - 1
        if self.compare:
            has_previous = previous_number >= self.first and self.table.commit(
                previous_number
            )
            df = self.compare(
                df, self.table.read_commits(previous_number) if has_previous else None
            )
        return reduce(lambda acc, step: step(acc), self.steps, df)

    def _following(self, batch: _Batch) -> _Batch:
        end = batch.end
        while end - batch.end < self.max_commits and self.table.commit(end):
            end += 1
        return _Batch(batch.number + 1, batch.end, end)

    def _note(self, path: str, batch: _Batch) -> None:
        storage.write_note(self.table.spark, path, " ".join(map(str, batch)) + "\n")

    def _noted(self, path: str) -> _Batch | None:
        """Read a checkpoint file, or return None if it is missing or truncated. The other file is then intact."""
        content = storage.read_text_file(self.table.spark, path)
        return _Batch(*map(int, content.split())) if content.endswith("\n") else None
