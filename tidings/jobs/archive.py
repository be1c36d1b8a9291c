"""Maintain a deduplicated article archive alongside the append-only archive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions import times
from tidings.operators import archive, articles, scoring
from tidings.operators.scoring import Scorer
from tidings.sources import storage, tables
from tidings.sources.tables import Table

_TABLE_SCHEMA = f"{schemas.ARCHIVE_SCHEMA}, day date, n_copies bigint"


@dataclass(frozen=True)
class CleanArchive:
    """The ``articles`` table under ``root``, with rejected rows stored alongside it."""

    spark: SparkSession
    root: str

    @property
    def table(self) -> Table:
        """The deduplicated table, with one row per article id."""
        return Table(
            self.spark,
            storage.join_path(self.root, "articles"),
            _TABLE_SCHEMA,
            ["id"],
            partition_by="day",
        )

    def compact(self, scored_df: DataFrame) -> None:
        """Overwrite the table with the deduplicated archive, partitioned by day.

        Rows missing an id or timestamp are written to ``set_aside_rows``.
        """
        tables.save(
            scored_df.filter(~archive.has_id_and_timestamp()),
            storage.join_path(self.root, "set_aside_rows"),
        )
        self.table.replace(archive.deduplicate_articles(scored_df))

    def backfill(self, raw_df: DataFrame, scorer: Scorer) -> DataFrame:
        """Score topic messages, upsert them by id, and return all articles with their ``action``.

        Existing articles get the new score and label; new articles are inserted. Only the earliest
        message per id is used. Only the affected day partitions are rewritten, in a single commit.
        Messages missing an id or timestamp are written to ``set_aside_messages``.
        """
        scored_df = self._score_usable(raw_df, scorer)
        incoming_df = articles.first_per_id(
            scored_df, ["collected_at", *schemas.PARTITION_OFFSET_COLUMNS]
        )
        changes_df = storage.materialize(self._changes(incoming_df))
        self.table.append(changes_df.drop("action"))
        merged_df = self.table.read().join(
            changes_df.select("id", "action"), "id", "left"
        )
        return merged_df.select(*schemas.ARCHIVE_COLUMNS, "action").fillna(
            "kept", "action"
        )

    def _score_usable(self, raw_df: DataFrame, scorer: Scorer) -> DataFrame:
        """Score messages once, return those with an id and timestamp, and save the rejected payloads."""
        rejected_value = F.when(
            ~archive.has_id_and_timestamp(), F.col("msg_value")
        ).alias("msg_value")
        messages_df = scoring.score_messages(raw_df, scorer)
        scored_df = storage.materialize(
            messages_df.select(
                *schemas.PARTITION_OFFSET_COLUMNS,
                *schemas.ARCHIVE_COLUMNS,
                rejected_value,
            )
        )
        rejected_df = scored_df.filter(~archive.has_id_and_timestamp()).select(
            *schemas.PARTITION_OFFSET_COLUMNS, "msg_value"
        )
        tables.save(rejected_df, storage.join_path(self.root, "set_aside_messages"))
        return scored_df.filter(archive.has_id_and_timestamp()).drop("msg_value")

    def _changes(self, incoming_df: DataFrame) -> DataFrame:
        """Build the rows to upsert: the new score and label, keeping the metadata of existing articles."""
        metadata = F.struct("title", "source", "collected_at", "n_copies")
        existing_df = self.table.read().select("id", metadata.alias("known"))
        joined_df = incoming_df.withColumn("n_copies", F.lit(1).cast("long")).join(
            existing_df, "id", "left"
        )
        action = F.when(F.col("known").isNull(), "inserted").otherwise("updated")
        resolved_df = joined_df.withColumns(
            {"origin": F.coalesce("known", metadata), "action": action}
        )
        changes_df = resolved_df.select(
            "id", "sentiment", "sentiment_score", "origin.*", "action"
        )
        return changes_df.withColumn("day", times.to_utc_date("collected_at")).select(
            *self.table.columns, "action"
        )
