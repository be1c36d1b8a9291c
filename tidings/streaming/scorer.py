"""Streaming jobs that write scored articles to a shared log and fan it out to downstream sinks.

The archive, monitor, window and late-message sinks each read the log with their own checkpoint.
Each message is therefore scored once, and any sink can stop, lag or be reset independently.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings import schemas, settings
from tidings.functions import times
from tidings.operators import messages, timeseries
from tidings.sources import storage
from tidings.sources.file_log import FileLog
from tidings.sources.tables import Table
from tidings.streaming.job import TriggerInterval, StreamJob
from tidings.streaming.seen import SeenIndex

# Maximum number of rows the console monitor prints per batch.
CONSOLE_ROWS = 20


@dataclass(frozen=True)
class ScoredLogWriter(StreamJob):
    """Writes each scored message to the log exactly once, committing batches atomically.

    Each row includes its ``batch_id`` and ``high_water``, the maximum ``collected_at`` across all earlier
    batches. Lateness is therefore fixed at commit time and does not depend on when a sink reads the
    message or how it batches its reads. See ``FileLog`` for ``retention``.
    """

    retention: timedelta | None = None

    name = "scored"

    @property
    def files(self) -> FileLog:
        """The underlying file log, readable as a table or a stream."""
        return FileLog(
            self.spark, self.output, schemas.SCORED_LOG_SCHEMA, self.retention
        )

    def start(
        self, scored_df: DataFrame, every: TriggerInterval = settings.SCORE_INTERVAL
    ) -> StreamingQuery:
        """Start the query on a stream of scored messages."""
        return self._start_batches(
            scored_df.select(
                *schemas.PARTITION_OFFSET_COLUMNS, *schemas.ARCHIVE_COLUMNS
            ),
            self._append,
            every,
        )

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.files.has(batch_id):
            return
        prev_high_water = (
            int(storage.read_text_file(self.spark, self._mark(batch_id - 1)))
            if batch_id
            else 0
        )
        metadata = {
            "batch_id": F.lit(batch_id).cast("long"),
            "high_water": F.timestamp_micros(F.lit(prev_high_water)),
        }
        batch_path = self.files.write(batch_df.withColumns(metadata), batch_id)
        written_df = self.spark.read.schema(schemas.SCORED_LOG_SCHEMA).parquet(
            batch_path
        )
        batch_high_water = written_df.agg(F.max(F.unix_micros("collected_at"))).first()[
            0
        ]
        storage.write_note(
            self.spark,
            self._mark(batch_id),
            str(max(prev_high_water, batch_high_water or 0)),
        )
        self.files.commit(batch_path, batch_id)

    def _mark(self, batch_id: int) -> str:
        """Return the path of a batch's high-water mark file. A replay needs only the previous batch's mark."""
        return storage.join_path(self.checkpoint, f"high_water_{batch_id % 2}")


@dataclass(frozen=True)
class ArchiveWriter(StreamJob):
    """Appends each scored message to a Parquet directory exactly once."""

    name = "sentiment"

    def start(
        self, scored_df: DataFrame, every: TriggerInterval = settings.WRITE_INTERVAL
    ) -> StreamingQuery:
        """Start the query on a stream of scored messages."""
        return self._start_files(scored_df.select(*schemas.ARCHIVE_COLUMNS), every)

    def read(self) -> DataFrame:
        """Return all messages archived so far."""
        return self.spark.read.schema(schemas.ARCHIVE_SCHEMA).parquet(self.output)


@dataclass(frozen=True)
class ConsoleMonitor(StreamJob):
    """Prints the first rows of each batch untruncated, and stores the full batch if ``record`` is set.

    Unlike Spark's console sink, which collects the whole batch, this fetches only the rows it displays.
    """

    record: bool = False

    name = "monitor"

    @property
    def table(self) -> Table:
        """The table of all rows received while ``record`` is enabled."""
        return self._table(
            "collected_at timestamp, sentiment string, sentiment_score float, title string, source string"
        )

    def start(
        self, scored_df: DataFrame, every: TriggerInterval = settings.MONITOR_INTERVAL
    ) -> StreamingQuery:
        """Start the query on a stream of scored messages."""
        return self._start_batches(
            scored_df.select(*schemas.MONITOR_COLUMNS), self._show, every
        )

    def _show(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.record:
            self.table.append(batch_df, batch_id)
            batch_df = self.table.read_commits(batch_id)
        print(f"Batch {batch_id}")
        batch_df.show(CONSOLE_ROWS, truncate=False)


@dataclass(frozen=True)
class LateMessageWriter(StreamJob):
    """Appends each late message exactly once. A message is late if its window closed before it was scored."""

    window: timedelta = settings.WINDOW_DURATION
    lateness: timedelta = settings.WATERMARK_DELAY

    name = "late_messages"

    def is_late(self) -> Column:
        """Return a non-null boolean column that flags late rows in the scored log."""
        window_end = times.shift(
            times.floor_to_window("collected_at", self.window), self.window
        )
        # Spark initializes its watermark to the epoch, so pre-epoch windows are always closed.
        watermark = F.greatest(
            times.shift("high_water", -self.lateness), F.timestamp_micros(F.lit(0))
        )
        return F.coalesce(window_end <= watermark, F.lit(False))

    def start(
        self, log_df: DataFrame, every: TriggerInterval = settings.WRITE_INTERVAL
    ) -> StreamingQuery:
        """Start the query on the scored log stream."""
        return self._start_files(log_df.filter(self.is_late()), every)

    def read(self) -> DataFrame:
        """Return the late messages with the full scored log schema."""
        return self.spark.read.schema(schemas.SCORED_LOG_SCHEMA).parquet(self.output)

    def counts(self) -> DataFrame:
        """Count late messages per log batch, omitting batches with none."""
        return self.read().groupBy("batch_id").agg(F.count("*").alias("n_dropped"))


@dataclass(frozen=True)
class WindowWriter(StreamJob):
    """Appends windowed sentiment aggregates once the watermark, delayed by ``lateness``, closes each window.

    State is kept only for open windows. Only messages captured by ``late`` are dropped as late: Spark's
    watermark advances between whole log batches, so it is never ahead of the logged watermark.
    As with any stateful query, ``window`` and ``lateness`` must not change for an existing checkpoint.
    """

    window: timedelta = settings.WINDOW_DURATION
    lateness: timedelta = settings.WATERMARK_DELAY

    name = "windows"

    @property
    def late(self) -> LateMessageWriter:
        """The job that stores the late messages excluded from these windows."""
        return LateMessageWriter(self.spark, self.root, self.window, self.lateness)

    def start(
        self, log_df: DataFrame, every: TriggerInterval = settings.WRITE_INTERVAL
    ) -> StreamingQuery:
        """Start the query on the scored log stream."""
        on_time_df = log_df.filter(~self.late.is_late()).select(
            "collected_at", "sentiment", "sentiment_score"
        )
        watermarked_df = on_time_df.withWatermark(
            "collected_at", times.interval(self.lateness)
        )
        return self._start_files(
            timeseries.window_sentiment(watermarked_df, self.window), every
        )

    def read(self) -> DataFrame:
        """Return the aggregates for closed windows."""
        return self.spark.read.schema(schemas.WINDOWS_SCHEMA).parquet(self.output)

    def with_fates(self, log_df: DataFrame) -> DataFrame:
        """Add each logged message's windowing status. The window and late-message sinks must be caught up.

        The ``fate`` column is ``no_time``, ``late``, ``open`` or ``counted``. ``n_articles`` and ``avg_score``
        are the aggregates written for the message's window and sentiment label, or null if there are none.
        """
        late_df = self.late.read().select(
            *schemas.PARTITION_OFFSET_COLUMNS, F.lit(True).alias("is_late")
        )
        windowed_df = log_df.withColumn(
            "window_start", times.floor_to_window("collected_at", self.window)
        )
        status = (
            F.when(F.col("collected_at").isNull(), "no_time")
            .when(F.col("is_late"), "late")
            .when(F.col("n_articles").isNull(), "open")
            .otherwise("counted")
        )
        return (
            windowed_df.join(late_df, list(schemas.PARTITION_OFFSET_COLUMNS), "left")
            .join(self.read(), ["window_start", "sentiment"], "left")
            .select(*log_df.columns, status.alias("fate"), "n_articles", "avg_score")
        )


@dataclass(frozen=True)
class ArticleDeduplicator(StreamJob):
    """Deduplicates messages by article id, keeping the first, and quarantines messages with a null id."""

    name = "unique_articles"

    @property
    def table(self) -> Table:
        """The output table of deduplicated articles."""
        return self._table(
            "id string, msg_partition bigint, msg_offset bigint, title string, summary string, "
            "link string, source string, published_at string, collected_at timestamp"
        )

    @property
    def set_aside(self) -> Table:
        """The quarantine table of messages with a null id, including their raw payloads."""
        return self._table(
            "msg_partition bigint, msg_offset bigint, msg_value binary",
            suffix="_set_aside",
        )

    @property
    def seen(self) -> SeenIndex:
        """The index of ids already emitted."""
        return SeenIndex(self.spark, f"{self.checkpoint}_seen")

    def start(
        self, raw_df: DataFrame, every: TriggerInterval = settings.WRITE_INTERVAL
    ) -> StreamingQuery:
        """Start the query on raw topic messages, which must arrive in ``msg_time`` order."""
        rejected_value = F.when(F.col("id").isNull(), F.col("msg_value")).alias(
            "msg_value"
        )
        decoded_df = messages.decode(raw_df).select(
            *self.table.columns, "msg_time", rejected_value
        )
        return self._start_batches(decoded_df, self._route, every)

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.seen.admitting(
            batch_df, batch_id, ["msg_time", *schemas.PARTITION_OFFSET_COLUMNS]
        ) as new_df:
            has_id = F.col("id").isNotNull()
            self.table.append(
                new_df.filter(has_id).select(*self.table.columns), batch_id
            )
            self.set_aside.append(
                new_df.filter(~has_id).select(*self.set_aside.columns), batch_id
            )
