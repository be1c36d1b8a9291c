"""Deduplicate a stream by id over its entire history, keeping the first row in a given order.

Spark's ``dropDuplicates`` keeps an arbitrary row within a micro-batch, shuffles all duplicates of an id
to one task, and can only be seeded by streaming historical ids through it. This module deduplicates each
batch with an ordered aggregation, then checks it against a persistent index. Both steps run in the JVM
and can spill to disk.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.sources import storage
from tidings.sources.tables import Table

# Use small Parquet pages for the index, since each id lookup reads a whole page.
_IDS_PER_PAGE = 1000
_BYTES_PER_ID = 40
_BYTES_PER_PAGE = _BYTES_PER_ID * _IDS_PER_PAGE

# Approximate minimum file size when splitting a commit across shuffle partitions.
_MIN_FILE_BYTES = 1 << 20

# Parquet prunes pages per value for equality predicates, but only by min/max range for a long IN list.
# Going far beyond this many predicates slows down query planning and compilation.
_MAX_EQUALITY_PREDICATES = 200


@dataclass(frozen=True)
class SeenIndex:
    """Persistent index of the ids a job has emitted, stored as table commits each sorted by id hash.

    Commit 0 holds the seed ids. Later commits follow a Fenwick tree layout: commit ``n`` holds the new
    ids from the ``n & -n`` batches ending with the ``n``-th. Both the number of commits read per batch
    and the number of times an id is rewritten grow logarithmically with the batch count.

    For batches of up to ``lookup_ids`` rows, a hash filter is pushed down to the scan if the index is
    large; very small batches read only the pages that could contain their ids. Batches of up to
    ``broadcast_ids`` rows are broadcast to avoid shuffling the index, and the matching ids are then
    broadcast for the anti join. Larger batches use a regular join.
    """

    spark: SparkSession
    path: str
    lookup_ids: int = 20_000
    broadcast_ids: int = 1_000_000

    @property
    def table(self) -> Table:
        """The backing table. Commits overlap, so a full read contains duplicate ids."""
        options = {"parquet.page.row.count.limit": str(_IDS_PER_PAGE)}
        return Table(self.spark, self.path, "slot bigint, id string", options=options)

    def seed(self, ids_df: DataFrame) -> None:
        """Seed the index with existing ids. ``ids_df`` is read only if the index has never been written to."""
        if self.table.next_number() == 0:
            self.table.append(
                _with_id_hash(ids_df.select("id").distinct()).orderBy("slot"), 0
            )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is fully committed to the index, so a replay can be skipped."""
        return self.table.has(batch_id + 1)

    @contextmanager
    def admitting(
        self, batch_df: DataFrame, batch_id: int, order_cols: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield the batch after :func:`deduplicate_by_id`, excluding previously seen ids.

        New ids are committed to the index only if the ``with`` block exits without an error. Replaying
        a batch yields the same rows.
        """
        deduped_df = deduplicate_by_id(batch_df, order_cols).persist()
        new_df = deduped_df
        try:
            n_rows = deduped_df.count()
            if prior_commits := self._commits_before(batch_id):
                seen_df = self.known_among(deduped_df, prior_commits, n_rows)
                seen_df = (
                    F.broadcast(seen_df) if n_rows <= self.broadcast_ids else seen_df
                )
                new_df = deduped_df.join(seen_df, "id", "left_anti").persist()
            yield new_df.select(*batch_df.columns)
            commit_id = batch_id + 1
            commits_to_merge = [
                commit
                for commit in prior_commits
                if commit > _clear_lowest_set_bit(commit_id)
            ]
            ids_df = new_df.select("id").union(
                self.table.read_commits(*commits_to_merge).select("id")
            )
            self._write(
                ids_df,
                commit_id,
                n_rows * _BYTES_PER_ID + self._size_of(commits_to_merge),
            )
        finally:
            new_df.unpersist()
            deduped_df.unpersist()

    def known_among(
        self, df: DataFrame, commits: Sequence[int], n_rows: int | None = None
    ) -> DataFrame:
        """Return the ids in ``commits`` that may match ``df``. Pass ``n_rows`` to avoid counting ``df``."""
        seen_df = self.table.read_commits(*commits)
        n_rows = df.count() if n_rows is None else n_rows
        if (
            0
            < n_rows
            <= min(self.lookup_ids, self._size_of(commits) // _BYTES_PER_PAGE)
        ):
            id_hashes = df.select(F.xxhash64("id")).toArrow()[0].to_pylist()
            seen_df = seen_df.filter(
                f"slot IN ({', '.join(f'{id_hash}L' for id_hash in id_hashes)})"
            )
            if n_rows <= _MAX_EQUALITY_PREDICATES:
                seen_df = seen_df.filter(
                    " OR ".join(f"slot = {id_hash}L" for id_hash in id_hashes)
                )
        if n_rows <= self.broadcast_ids:
            seen_df = seen_df.join(F.broadcast(df.select("id")), "id", "left_semi")
        return seen_df.select("id")

    def _commits_before(self, batch_id: int) -> list[int]:
        commits = [0] if self.table.commit(0) else []
        commit_id = batch_id
        while commit_id:
            commits.append(commit_id)
            commit_id = _clear_lowest_set_bit(commit_id)
        return commits

    def _size_of(self, commits: Sequence[int]) -> int:
        return sum(
            storage.get_size_bytes(self.spark, self.table.commit(commit_id).path)
            for commit_id in commits
        )

    def _write(self, ids_df: DataFrame, commit_id: int, estimated_bytes: int) -> None:
        """Write ids range-partitioned by hash, deriving the file count from ``estimated_bytes``.

        Hashes are uniformly distributed, so equal-width ranges work. ``orderBy`` would need an extra
        pass over the ids to sample range boundaries.
        """
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        n_files = min(estimated_bytes // _MIN_FILE_BYTES + 1, n_partitions)
        partition_id = (
            F.width_bucket("slot", F.lit(-(2.0**63)), F.lit(2.0**63), n_files) - 1
        )
        partitioned_df = _with_id_hash(ids_df).repartitionById(
            n_files, partition_id.cast("int")
        )
        self.table.append(partitioned_df.sortWithinPartitions("slot"), commit_id)


def _with_id_hash(ids_df: DataFrame) -> DataFrame:
    return ids_df.dropna().select(F.xxhash64("id").alias("slot"), "id")


def deduplicate_by_id(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Keep the first row per ``id`` by ``order_cols``. Rows with a null id are deduplicated on ``order_cols``."""
    sort_key = F.struct(*order_cols)
    first_row = F.min_by(F.struct(*df.columns), sort_key).alias("row")
    return (
        df.groupBy("id", F.when(F.col("id").isNull(), sort_key))
        .agg(first_row)
        .select("row.*")
    )


def _clear_lowest_set_bit(number: int) -> int:
    return number & (number - 1)
