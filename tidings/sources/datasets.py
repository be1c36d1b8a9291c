"""Batch and streaming readers for the stored input tables."""

import math
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import schemas
from tidings.sources import storage

# Tables in a data directory. Each is a Parquet file or directory named ``<name>.parquet``.
TABLE_SCHEMAS = {
    "feeds": schemas.FEEDS_SCHEMA,
    "feed_snapshots": schemas.SNAPSHOTS_SCHEMA,
    "damaged_snapshots": schemas.SNAPSHOTS_SCHEMA,
    "feed_entries": schemas.ENTRIES_SCHEMA,
    "published_ids": schemas.SENT_IDS_SCHEMA,
    "news_messages": schemas.MESSAGES_SCHEMA,
    "sentiment_archive": schemas.ARCHIVE_SCHEMA,
    "lexicon": schemas.LEXICON_SCHEMA,
    "lexicon_edits": schemas.LEXICON_EDITS_SCHEMA,
    "rated_articles": schemas.RATINGS_SCHEMA,
    "coin_aliases": schemas.ALIASES_SCHEMA,
    "price_ticks": schemas.TICKS_SCHEMA,
}

# Spark does not split a scan below about 4 MiB, but 128 KiB of compressed text keeps a core busy.
_MIN_SPLIT_BYTES = 4 << 20
_TEXT_BYTES_PER_TASK = 128 << 10

# Parquet row groups are not splittable either. This much data per core gives every core a row group.
_MAX_ROW_GROUP_BYTES = 128 << 20

# Bytes read per core in each micro-batch while a stream catches up on a backlog.
_BACKLOG_BYTES_PER_CORE = 512 << 20

# Maximum number of duplicate keys to broadcast.
BROADCAST_KEYS = 500_000


def backlog_batch_bytes(spark: SparkSession) -> int:
    """Return the number of backlog bytes to read per micro-batch."""
    return spark.sparkContext.defaultParallelism * _BACKLOG_BYTES_PER_CORE


@dataclass(frozen=True)
class Dataset:
    """A Parquet file or directory with an explicit schema."""

    spark: SparkSession
    path: str
    schema: str

    def size(self) -> int:
        """Return the stored size in bytes."""
        return storage.get_size_bytes(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the dataset as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_distinct(self, key: Sequence[str]) -> DataFrame:
        """Read the dataset deduplicated on the ``key`` columns, which must be non-null.

        A key-only scan finds the duplicate keys. If there are few enough to broadcast, duplicates
        are filtered out by file path and row index, which avoids shuffling the other columns.
        """
        indexed_df = self.read().withColumn(
            "_place", F.xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        key_counts_df = indexed_df.groupBy(*key).agg(
            F.min("_place").alias("_kept"), F.count("*").alias("_copies")
        )
        duplicate_keys = (
            key_counts_df.filter(F.col("_copies") > 1)
            .drop("_copies")
            .limit(BROADCAST_KEYS + 1)
            .toArrow()
        )
        if len(duplicate_keys) > BROADCAST_KEYS:
            return self.read().dropDuplicates(list(key))
        joined_df = indexed_df.join(
            F.broadcast(self.spark.createDataFrame(duplicate_keys)), list(key), "left"
        )
        return joined_df.filter(
            F.coalesce("_kept", "_place") == F.col("_place")
        ).select(*self.read().columns)

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Read the dataset as a stream, oldest files first, optionally limited to ``batch_bytes`` per trigger.

        If the directory has a Spark file sink manifest, only committed files are read.
        """
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        if storage.is_directory(self.spark, self.path):
            return reader.parquet(storage.escape_glob(self.path))
        # The streaming file source only accepts a single file if its path is a glob pattern.
        parent_dir, filename = posixpath.split(
            storage.escape_glob(self.path.rstrip("/"))
        )
        return reader.parquet(posixpath.join(parent_dir, f"{{{filename}}}"))

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` if scanning this dataset would leave at least half of the cores idle.

        Intended for CPU-heavy text processing. Large datasets are returned unchanged to avoid a shuffle.
        """
        size_bytes = self.size()
        num_cores = self.spark.sparkContext.defaultParallelism
        num_tasks = min(num_cores, math.ceil(size_bytes / _TEXT_BYTES_PER_TASK))
        if num_tasks <= 1 or size_bytes >= num_cores * _MAX_ROW_GROUP_BYTES:
            return rows
        needs_repartition = (
            2 * size_bytes <= num_tasks * _MIN_SPLIT_BYTES
            or 2 * self._splits_with_rows() <= num_tasks
        )
        return rows.repartition(num_tasks) if needs_repartition else rows

    def _splits_with_rows(self) -> int:
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        splits_df = reader.parquet(self.path).select(
            "_metadata.file_path", "_metadata.file_block_start"
        )
        return splits_df.distinct().count()


@dataclass(frozen=True)
class Catalog:
    """Provides access by name to the service's tables in a data directory."""

    spark: SparkSession
    folder: str

    def dataset(self, name: str) -> Dataset:
        """Return the :class:`Dataset` for the named table."""
        return Dataset(
            self.spark,
            storage.join_path(self.folder, f"{name}.parquet"),
            TABLE_SCHEMAS[name],
        )

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.dataset(name).read()

    def texts(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if needed for text parsing, searching or scoring."""
        dataset = self.dataset(name)
        return dataset.spread(dataset.read())

    def fetches(self, name: str = "feed_snapshots") -> DataFrame:
        """Read feed snapshots, deduplicated by poll and feed and repartitioned if needed for parsing."""
        dataset = self.dataset(name)
        return dataset.spread(dataset.read_distinct(["poll_id", "feed_pos"]))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream with no ordering guarantee."""
        dataset = self.dataset(name)
        return dataset.spread(dataset.stream(backlog_batch_bytes(self.spark)))
