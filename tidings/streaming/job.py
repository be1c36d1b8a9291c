"""Shared streaming job infrastructure: output and checkpoint paths, triggers and query supervision."""

import logging
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidings.functions import times
from tidings.sources import storage
from tidings.sources.tables import Table
from tidings.sources.topics import LATEST, Topic
from tidings.streaming.commits import BatchHandler, CommitStream

log = logging.getLogger(__name__)

# Use instead of a trigger interval to process all available data and then stop.
TRIGGER_AVAILABLE_NOW = None

# Process new input as soon as the previous micro-batch finishes.
TRIGGER_IMMEDIATE = timedelta(0)

TriggerInterval = timedelta | None
QueryStarter = Callable[[], StreamingQuery]
Stream = DataFrame | CommitStream

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONFIG = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that writes to ``<root>/<name>`` and checkpoints to ``<root>/checkpoints/<name>``.

    ``root`` may be a local directory or any writable Hadoop-compatible URI, such as ``s3a://bucket/news``.
    """

    spark: SparkSession
    root: str

    name: ClassVar[str]

    def __post_init__(self) -> None:
        storage.require_root(self.root)

    @property
    def output(self) -> str:
        """The job's main output directory."""
        return storage.join_path(self.root, self.name)

    @property
    def checkpoint(self) -> str:
        """The job's checkpoint directory."""
        return storage.join_path(self.root, "checkpoints", self.name)

    def subscribe(self, topic: Topic, starting_offsets: str = LATEST) -> DataFrame:
        """Read the topic as this job's input. ``starting_offsets`` applies only before the first checkpoint."""
        return topic.stream(starting_offsets, f"{self.checkpoint}_start")

    def _table(
        self, schema: str, key_columns: Sequence[str] = (), suffix: str = ""
    ) -> Table:
        return Table(self.spark, self.output + suffix, schema, key_columns)

    def _start(
        self, writer: DataStreamWriter, every: TriggerInterval
    ) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.checkpoint)
        if every is TRIGGER_AVAILABLE_NOW:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=times.interval(every)).start()

    def _start_files(self, df: DataFrame, every: TriggerInterval) -> StreamingQuery:
        """Append to Parquet through Spark's file sink, which writes each row exactly once."""
        return self._start(
            df.writeStream.format("parquet").option("path", self.output), every
        )

    def _start_batches(
        self, stream: Stream, handler: BatchHandler, every: TriggerInterval
    ) -> StreamingQuery:
        """Pass each batch's new or updated rows to ``handler``, which must tolerate replays."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with storage.temporary_staging_dirs(self.spark):
                handler(batch, batch_id)

        if isinstance(stream, CommitStream):
            commits = stream.resumed(self.checkpoint)
            return self._on_every_tick(
                lambda: commits.drain(self.checkpoint, process_batch), every
            )
        return self._start(
            stream.writeStream.outputMode("update").foreachBatch(process_batch), every
        )

    def _on_every_tick(
        self, callback: Callable[[], object], every: TriggerInterval
    ) -> StreamingQuery:
        """Run ``callback`` on every trigger, or once for ``TRIGGER_AVAILABLE_NOW``."""
        rate_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return self._start_batches(rate_df, lambda batch, batch_id: callback(), every)

    def _start_table(
        self, df: DataFrame, table: Table, every: TriggerInterval
    ) -> StreamingQuery:
        """Commit each batch's new or updated rows to a table exactly once."""
        return self._start_batches(
            df, lambda batch, batch_id: commit_batch(table, batch, batch_id), every
        )


def commit_batch(table: Table, batch: DataFrame, batch_id: int) -> None:
    """Write a batch unless it is already committed. It is evaluated either way to update Spark's state."""
    if table.has(batch_id):
        batch.write.format("noop").mode("append").save()
    else:
        table.append(batch, batch_id)


@contextmanager
def cached_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache and fully materialize a batch for reuse by multiple sinks, then unpersist it on exit."""
    batch.persist()
    try:
        batch.count()
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of the on-heap state store for queries started in this context.

    Intended for state that grows with the data. Existing session settings are not overridden.
    """
    missing_config = {
        key: value
        for key, value in _ROCKSDB_CONFIG.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_config.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_config:
            spark.conf.unset(key)


@contextmanager
def _capture_stop_signals() -> Iterator[list[int]]:
    """Record SIGINT and SIGTERM in this context instead of running their usual handlers.

    PySpark's own handler calls into the JVM, which breaks any in-flight call awaiting a query.
    """
    received: list[int] = []
    on_main_thread = threading.current_thread() is threading.main_thread()
    stop_signals = (signal.SIGINT, signal.SIGTERM) if on_main_thread else ()
    previous_handlers = {
        sig: signal.signal(sig, lambda signum, frame: received.append(signum))
        for sig in stop_signals
    }
    try:
        yield received
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler or signal.SIG_DFL)


def supervise_queries(
    *starters: QueryStarter, until_all_end: bool = False
) -> list[StreamingQuery]:
    """Run queries concurrently until one terminates or fails, or the process receives a stop signal.

    All queries are then stopped and any failure is raised. Available-now queries are expected to
    terminate; set ``until_all_end`` to wait for all of them and raise if interrupted.
    """
    queries: list[StreamingQuery] = []
    should_continue = any if until_all_end else all
    with _capture_stop_signals() as interrupts:
        try:
            for start_query in starters:
                queries.append(start_query())
            while not interrupts and should_continue(
                query.isActive for query in queries
            ):
                for query in queries:
                    query.awaitTermination(0.05)
            for query in queries:
                if (error := query.exception()) is not None:
                    raise error
        finally:
            for query in queries:
                query.stop()
    if interrupts:
        log.info("interrupted; stopped %d streaming queries", len(queries))
        if until_all_end:
            raise KeyboardInterrupt
    return queries


def await_completion(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish, and raise if it fails."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query
