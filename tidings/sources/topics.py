"""Message topics backed by Kafka, or by a directory when no broker is available."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import schemas
from tidings.sources import storage
from tidings.sources.datasets import Dataset, backlog_batch_bytes
from tidings.sources.file_log import FileLog
from tidings.sources.tables import Table

EARLIEST, LATEST = "earliest", "latest"

# Require acks from all in-sync replicas, retry a send up to three times and block for at most 5 s.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.max.block.ms": "5000",
}

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


class Topic(Protocol):
    """Interface for a message topic. Reads return rows matching ``schemas.MESSAGES_SCHEMA``."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, starting_offsets: str, offsets_path: str) -> DataFrame:
        """Read the topic as a stream. A new query starts from the earliest or latest offsets.

        ``offsets_path`` is a query-specific path where the topic may persist its starting offsets.
        """

    def publish(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        """Publish rows with a binary ``value`` and an optional ``key``. Raises if any send fails."""


def _validate_starting_offsets(starting_offsets: str) -> None:
    if starting_offsets not in (EARLIEST, LATEST):
        raise ValueError(
            f"start must be {EARLIEST!r} or {LATEST!r}, not {starting_offsets!r}"
        )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``schemas.MESSAGES_SCHEMA``."""
    return kafka_df.select(
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_time"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector.

    ``options``, such as security settings or rate limits, are passed through to the connector.
    """

    spark: SparkSession
    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.brokers or not self.name:
            raise ValueError("a Kafka topic needs brokers and a name")

    def reader_options(self, starting_offsets: str) -> dict[str, str]:
        """Build the Kafka source options."""
        _validate_starting_offsets(starting_offsets)
        defaults = {"subscribe": self.name, "startingOffsets": starting_offsets}
        return {"kafka.bootstrap.servers": self.brokers, **defaults, **self.options}

    def writer_options(self) -> dict[str, str]:
        """Build the Kafka sink options."""
        defaults = {"topic": self.name, **KAFKA_PRODUCER_OPTIONS}
        return {"kafka.bootstrap.servers": self.brokers, **defaults, **self.options}

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.reader_options(EARLIEST)
        )
        return from_kafka_rows(reader.load())

    def stream(self, starting_offsets: str, offsets_path: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(starting_offsets)
        )
        return from_kafka_rows(reader.load())

    def publish(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        messages_df.write.format("kafka").options(**self.writer_options()).save()


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic holding a Kafka topic dump or the output of a single publisher.

    Each batch is published atomically. Offsets increase across batches, and a replayed batch
    is not published again.
    """

    spark: SparkSession
    path: str
    name: str = "news-raw"

    @property
    def _log(self) -> FileLog:
        return FileLog(self.spark, self.path, schemas.MESSAGES_SCHEMA)

    def read(self) -> DataFrame:
        storage.create_directory(self.spark, self.path)
        reader = self.spark.read.schema(schemas.MESSAGES_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.path)

    def stream(self, starting_offsets: str, offsets_path: str) -> DataFrame:
        _validate_starting_offsets(starting_offsets)
        storage.create_directory(self.spark, self.path)
        dataset = Dataset(self.spark, self.path, schemas.MESSAGES_SCHEMA)
        messages_df = dataset.spread(dataset.stream(backlog_batch_bytes(self.spark)))
        if starting_offsets == EARLIEST:
            return messages_df
        end_offsets = Table(
            self.spark, offsets_path, "msg_partition bigint, end_offset bigint"
        )
        max_offset = F.max("msg_offset").alias("end_offset")
        end_offsets.replace(
            self.read().groupBy("msg_partition").agg(max_offset), number=0
        )
        is_new = F.col("end_offset").isNull() | (
            F.col("msg_offset") > F.col("end_offset")
        )
        return (
            messages_df.join(end_offsets.read(), "msg_partition", "left")
            .filter(is_new)
            .drop("end_offset")
        )

    def publish(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        commit_number = self._log.next_number() if batch_id is None else batch_id
        row_index = F.monotonically_increasing_id() % _ROWS_PER_TASK
        key = F.col("key") if "key" in messages_df.columns else F.lit(None)
        records_df = messages_df.select(
            F.spark_partition_id().cast("long").alias("msg_partition"),
            (row_index + commit_number * _ROWS_PER_TASK).alias("msg_offset"),
            F.lit(self.name).alias("topic"),
            key.cast("binary").alias("msg_key"),
            F.col("value").alias("msg_value"),
            F.current_timestamp().alias("msg_time"),
        )
        self._log.append(records_df, commit_number)


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, or a folder topic for any other ``uri``.

    A Kafka URI may include connector options as query parameters, e.g. ``?maxOffsetsPerTrigger=1000000``.
    """
    if not uri.startswith("kafka://"):
        return FolderTopic(spark, storage.require_root(uri))
    parts = urlsplit(uri)
    return KafkaTopic(
        spark, parts.netloc, parts.path.removeprefix("/"), dict(parse_qsl(parts.query))
    )
