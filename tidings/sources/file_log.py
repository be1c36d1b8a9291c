"""An append-only Parquet directory with atomic commits for both batch and streaming Spark readers.

Spark's streaming file sink records the files of each completed batch in a manifest, which readers use
instead of listing the directory. This module uses the same manifest to commit ordinary batch writes.
Commits need no renames, and files that appear one by one, as on an object store, are hidden until then.
"""

import uuid
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidings.sources import storage

_MANIFEST = "_spark_metadata"
_SINKS = "org.apache.spark.sql.execution.streaming.sinks"


@dataclass(frozen=True)
class FileLog:
    """A single-writer, append-only log of batches with consecutive IDs starting at 0.

    Streams read the manifest on every trigger. Setting ``retention`` expires old entries to keep that
    fast, but a reader lagging by more than the retention misses them. Data files are never deleted.
    """

    spark: SparkSession
    path: str
    schema: str
    retention: timedelta | None = None

    def next_number(self) -> int:
        """Return the next batch ID, which equals the number of committed batches."""
        latest_batch_id = self._manifest().getLatestBatchId()
        return latest_batch_id.get() + 1 if latest_batch_id.isDefined() else 0

    def has(self, batch_id: int) -> bool:
        """Return whether the writer's batch is committed. Raise unless it is the latest or next batch."""
        next_batch_id = self.next_number()
        if batch_id not in (next_batch_id - 1, next_batch_id):
            raise RuntimeError(
                f"{self.path} awaits batch {next_batch_id}, not {batch_id} of another checkpoint"
            )
        return batch_id < next_batch_id

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit a batch idempotently, skipping it if it is already committed."""
        if not self.has(batch_id):
            self.commit(self.write(df, batch_id), batch_id)

    def write(self, df: DataFrame, batch_id: int) -> str:
        """Write an uncommitted batch and return its directory, which is unique to this attempt."""
        self._open()
        batch_dir = storage.join_path(
            self.path, f"batch={batch_id:010d}-{uuid.uuid4().hex[:12]}"
        )
        df.write.parquet(batch_dir)
        return batch_dir

    def commit(self, batch_dir: str, batch_id: int) -> None:
        """Atomically make all Parquet files in ``batch_dir`` visible to readers."""
        file_statuses = storage.statuses(self.spark, batch_dir, "*.parquet")
        sink_status_class = storage.get_java_class(
            self.spark, f"{_SINKS}.SinkFileStatus"
        )
        entries = self.spark.sparkContext._gateway.new_array(
            sink_status_class, len(file_statuses)
        )
        for i, file_status in enumerate(file_statuses):
            entries[i] = sink_status_class.apply(file_status)
        if not self._manifest().add(batch_id, entries):
            raise RuntimeError(
                f"another writer has committed batch {batch_id} to {self.path}"
            )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        self._open()
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )

    def stream(self) -> DataFrame:
        """Stream the committed batches. A micro-batch may contain several, but never a partial one."""
        self._open()
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.path)

    def _open(self) -> None:
        storage.create_directory(self.spark, storage.join_path(self.path, _MANIFEST))

    def _manifest(self):
        spark = self.spark
        optional_long = storage.get_java_class(spark, "java.util.OptionalLong")
        retention_ms = (
            optional_long.of(self.retention // timedelta(milliseconds=1))
            if self.retention
            else optional_long.empty()
        )
        retention = storage.get_java_class(
            spark, "scala.jdk.javaapi.OptionConverters"
        ).toScala(retention_ms)
        sink_log_class = storage.get_java_class(spark, f"{_SINKS}.FileStreamSinkLog")
        return sink_log_class(
            sink_log_class.VERSION(),
            spark._jsparkSession,
            storage.join_path(self.path, _MANIFEST),
            retention,
        )
