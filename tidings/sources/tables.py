"""Parquet tables with atomic overwrite, append and upsert."""

import posixpath
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidings.sources import storage

# Compact a keyed table into a full snapshot after this many updates to keep reads cheap.
UPDATES_PER_SNAPSHOT = 100

_COMMIT_PATH_PATTERN = re.compile(r".*/(\d{10})/(full|part)-[0-9a-f]+")

_MARKER, _LATEST = "_SUCCESS", "_latest"

_parse_schema = cache(StructType.fromDDL)


class Commit(NamedTuple):
    """Metadata for a completed write."""

    number: int
    is_full: bool
    path: str

    @classmethod
    def at(cls, path: str) -> "Commit | None":
        """Parse a commit directory path, or return None if it does not match the naming pattern."""
        match = _COMMIT_PATH_PATTERN.fullmatch(path)
        return match and cls(int(match[1]), match[2] == "full", path)


@dataclass(frozen=True)
class Table:
    """A single-writer table stored as numbered commits, each a plain Parquet directory.

    Each commit attempt is written to a unique directory under the commit number. It becomes visible
    only once it is recorded in ``_latest`` and has an empty success marker. No files are renamed, so
    commits are also atomic on object stores. If a writer stops after updating ``_latest``, the next
    writer adds the marker instead of rewriting the data. Readers see the latest full commit plus
    subsequent partial commits; with a ``key``, newer rows replace older ones. Files are never deleted.

    ``partition_by`` must be a non-null column whose value never changes for a key. When it is set,
    updates rewrite only the affected partitions and reads need no join. ``rebalance`` adds a shuffle
    that merges small partitions and splits large ones to produce reasonably sized files.
    ``options`` are passed to the Parquet writer.

    Streaming jobs pass their batch id as the commit ``number``, which makes writes idempotent:
    a batch replayed after a restart is skipped if it is already committed.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    key: Sequence[str] = ()
    partition_by: str | None = None
    rebalance: bool = True
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return self._fields().names

    def commits(self) -> list[Commit]:
        """List all completed commits, oldest first."""
        return self._marked(self.path, "[0-9]*/*")

    def commit(self, number: int) -> Commit | None:
        """Return the given commit if it is complete, without listing other commits."""
        return max(
            self._marked(storage.join_path(self.path, f"{number:010d}"), "*"),
            default=None,
        )

    def next_number(self) -> int:
        """Return the default number for the next commit. For use by the writer only."""
        latest = self._settled()
        return latest.number + 1 if latest else 0

    def has(self, number: int) -> bool:
        """Check whether a commit exists. For use by the writer, which may retry only the latest commit."""
        latest = self.next_number() - 1
        if number < latest:
            raise RuntimeError(
                f"{self.path} is at commit {latest}, not {number}: it belongs to another checkpoint"
            )
        return number == latest

    def superseded(self) -> list[str]:
        """List the superseded commit directories that a retention policy can expire."""
        commits = self.commits()
        return [
            commit.path
            for commit in commits[: len(commits) - len(_get_active_commits(commits))]
        ]

    def replace(self, rows: DataFrame, number: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, "full", number)

    def append(self, rows: DataFrame, number: int | None = None) -> None:
        """Append rows, or upsert them if the table has a key. Upserted rows must have unique keys."""
        if not self.key and not self.partition_by:
            self._write(rows, "part", number)
            return
        next_number = self.next_number()
        if len(_get_active_commits(self.commits())) > UPDATES_PER_SNAPSHOT:
            self.replace(self._overlay(self.read(), storage.materialize(rows)), number)
        elif self.partition_by:
            updates_df = storage.materialize(rows)
            self._write(
                self._overlay(self.read_partitions_of(updates_df), updates_df),
                "part",
                number,
            )
        else:
            number = next_number if number is None else number
            self._write(
                rows.withColumn("_commit", F.lit(number).cast("long")), "part", number
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to commit ``before``."""
        active = _get_active_commits(
            [
                commit
                for commit in self.commits()
                if before is None or commit.number < before
            ]
        )
        if self.partition_by:
            return self._latest_partitions(active)
        base_df = self._scan([commit.path for commit in active if commit.is_full])
        delta_paths = [commit.path for commit in active if not commit.is_full]
        if not delta_paths:
            return base_df
        updates_df = (
            self._latest(delta_paths)
            if self.key and len(delta_paths) > 1
            else self._scan(delta_paths)
        )
        return self._overlay(base_df, updates_df) if active[0].is_full else updates_df

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the current data for the partitions present in ``rows``."""
        partition_values = [
            value for (value,) in rows.select(self.partition_by).distinct().collect()
        ]
        return self.read().filter(F.col(self.partition_by).isin(partition_values))

    def read_commits(self, *numbers: int) -> DataFrame:
        """Read the rows written by the given commits, all of which must be complete."""
        commits = [self.commit(number) for number in numbers]
        if None in commits:
            raise LookupError(
                f"{self.path} has no commit {numbers[commits.index(None)]}"
            )
        return self._scan([commit.path for commit in commits])

    def _marked(self, directory: str, pattern: str) -> list[Commit]:
        markers = storage.find(self.spark, directory, f"{pattern}/{_MARKER}")
        return sorted(
            filter(None, (Commit.at(posixpath.dirname(marker)) for marker in markers))
        )

    def _fields(self) -> StructType:
        return (
            _parse_schema(self.schema) if isinstance(self.schema, str) else self.schema
        )

    def _settled(self) -> Commit | None:
        """Return the latest commit, adding its success marker if the writer stopped before doing so."""
        name = storage.read_text_file(self.spark, storage.join_path(self.path, _LATEST))
        latest = Commit.at(storage.join_path(self.path, name))
        if latest is None:
            return max(self.commits(), default=None)
        if not storage.exists(self.spark, storage.join_path(latest.path, _MARKER)):
            self._publish(name)
        return latest

    def _publish(self, name: str) -> None:
        storage.write_note(self.spark, storage.join_path(self.path, name, _MARKER))

    def _scan(self, paths: list[str], **options: str) -> DataFrame:
        schema = self._fields()
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _latest(self, paths: list[str]) -> DataFrame:
        schema = self._fields()
        reader = self.spark.read.schema(StructType(list(schema)).add("_commit", "long"))
        latest_row = F.max_by(F.struct(*schema.names), "_commit").alias("row")
        return reader.parquet(*paths).groupBy(*self.key).agg(latest_row).select("row.*")

    def _latest_partitions(self, active_commits: list[Commit]) -> DataFrame:
        """Read each partition from the latest commit that contains it."""
        dfs, seen_partitions = [], set()
        for commit in reversed(active_commits):
            partition_dirs = storage.find(
                self.spark, commit.path, f"{self.partition_by}=*"
            )
            if unseen_dirs := [
                path
                for path in partition_dirs
                if posixpath.basename(path) not in seen_partitions
            ]:
                dfs.append(self._scan(unseen_dirs, basePath=commit.path))
            seen_partitions.update(map(posixpath.basename, partition_dirs))
        return reduce(DataFrame.union, dfs) if dfs else self._scan([])

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = (
            base_df.join(updates_df, list(self.key), "left_anti")
            if self.key
            else base_df
        )
        return unchanged_df.unionByName(updates_df).select(*base_df.columns)

    def _write(self, rows: DataFrame, kind: str, number: int | None) -> None:
        if number is None:
            number = self.next_number()
        elif self.has(number):
            return
        writer = rows.write
        if partition_col := self.partition_by:
            writer = (
                rows.hint("rebalance", partition_col) if self.rebalance else rows
            ).write.partitionBy(partition_col)
        name = f"{number:010d}/{kind}-{uuid.uuid4().hex[:12]}"
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.options(**self.options).parquet(storage.join_path(self.path, name))
        storage.write_note(self.spark, storage.join_path(self.path, _LATEST), name)
        self._publish(name)


def _get_active_commits(commits: list[Commit]) -> list[Commit]:
    """Return the latest full commit and all subsequent partial commits."""
    return commits[
        max((i for i, commit in enumerate(commits) if commit.is_full), default=0) :
    ]


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()
