"""Incrementally update a stored sentiment time series."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import settings
from tidings.functions import measures, times
from tidings.functions.nulls import all_not_null
from tidings.operators import messages
from tidings.operators.scoring import Scorer
from tidings.sources import storage
from tidings.sources.tables import Table

_KEY_COLUMNS = ["window_start", "sentiment"]
_TOTALS_SCHEMA = "window_start timestamp, sentiment string, n_articles bigint, score_sum double, n_added bigint, day date"
_OFFSETS_SCHEMA = "msg_partition bigint, first_offset bigint, last_offset bigint"
_START_SCHEMA = "id string, collected_at timestamp, sentiment string, sentiment_score float, day date"


@dataclass(frozen=True)
class WindowTotals:
    """Article counts and score sums per window and label, stored under ``root``.

    Each run first writes its delta and the merged offset range of each topic partition to a
    write-ahead log (the ledger), then applies the delta to the totals under the same commit number.
    If a run fails between the two writes, the next run completes it. Only day partitions with new
    messages are read and rewritten, so cost scales with the new data rather than the history.
    """

    spark: SparkSession
    root: str
    window: timedelta = settings.WINDOW_DURATION

    @property
    def _start(self) -> Table:
        return Table(
            self.spark,
            storage.join_path(self.root, "start"),
            _START_SCHEMA,
            partition_by="day",
        )

    @property
    def _totals(self) -> Table:
        return Table(
            self.spark,
            storage.join_path(self.root, "totals"),
            _TOTALS_SCHEMA,
            _KEY_COLUMNS,
            partition_by="day",
        )

    @property
    def _ledger(self) -> Table:
        return Table(
            self.spark,
            storage.join_path(self.root, "ledger"),
            f"{_TOTALS_SCHEMA}, {_OFFSETS_SCHEMA}",
        )

    def create(self, archive_df: DataFrame) -> None:
        """Initialize the series from a snapshot of the archive, unless it is already initialized."""
        if self._start.next_number() == 0:
            snapshot_df = archive_df.filter(all_not_null("collected_at")).withColumn(
                "day", times.to_utc_date("collected_at")
            )
            self._start.replace(snapshot_df.select(*self._start.columns))
        if self._totals.next_number() == 0:
            self._totals.replace(self._sums(self._start.read(), are_added=False))

    def merge(self, raw_df: DataFrame, archive_df: DataFrame, scorer: Scorer) -> None:
        """Merge the messages that are neither already merged nor in the initial archive snapshot.

        Offsets must be contiguous within each partition, as they are when read from a topic.
        """
        self.create(archive_df)
        if self._ledger.next_number() > self._totals.next_number():
            self._apply(self._totals.next_number())
        ranges_df = (
            self._ledger.read()
            .select("msg_partition", "first_offset", "last_offset")
            .dropna()
        )
        is_merged = F.col("msg_offset").between(
            F.col("first_offset"), F.col("last_offset")
        )
        is_new = ~F.coalesce(is_merged, F.lit(False))
        # Safe to broadcast: there is only one offset range per topic partition.
        new_df = (
            raw_df.join(F.broadcast(ranges_df), "msg_partition", "left")
            .filter(is_new)
            .select(*raw_df.columns)
        )
        articles_df = scorer.judge(messages.decode(new_df)).withColumn(
            "day", times.to_utc_date("collected_at")
        )
        scored_df = storage.materialize(
            articles_df.select("msg_partition", "msg_offset", *self._start.columns)
        )
        updated_ranges_df = (
            ranges_df.union(
                scored_df.select("msg_partition", "msg_offset", "msg_offset")
            )
            .groupBy("msg_partition")
            .agg(
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
            )
        )
        commit_number = self._totals.next_number()
        delta_df = self._sums(self._unarchived(scored_df), are_added=True)
        self._ledger.replace(
            delta_df.unionByName(updated_ranges_df, allowMissingColumns=True),
            commit_number,
        )
        self._apply(commit_number)

    def read(self) -> DataFrame:
        """Read the series. ``n_added`` counts the articles in each row that came from merged messages."""
        return self._totals.read().select(
            "window_start",
            times.shift("window_start", self.window).alias("window_end"),
            "sentiment",
            "n_articles",
            (F.col("score_sum") / F.col("n_articles")).alias("avg_score"),
            "n_added",
        )

    def _sums(self, scored_df: DataFrame, are_added: bool) -> DataFrame:
        window_start = times.floor_to_window("collected_at", self.window).alias(
            "window_start"
        )
        sums_df = scored_df.groupBy(window_start, "sentiment").agg(
            measures.n_articles(), measures.score_sum()
        )
        return sums_df.withColumns(
            {
                "n_added": F.col("n_articles") * int(are_added),
                "day": times.to_utc_date("window_start"),
            }
        )

    def _unarchived(self, scored_df: DataFrame) -> DataFrame:
        """Return the timestamped messages whose (id, timestamp) is not in the initial archive snapshot."""
        join_keys = ["id", "collected_at"]
        timestamped_df = scored_df.dropna(subset="collected_at")
        archived_df = (
            self._start.read_partitions_of(timestamped_df)
            .select(*join_keys)
            .dropna()
            .distinct()
        )
        return timestamped_df.join(archived_df, join_keys, "left_anti")

    def _apply(self, commit_number: int) -> None:
        delta_df = (
            self._ledger.read_commits(commit_number)
            .dropna(subset="window_start")
            .select(*self._totals.columns)
        )
        existing_df = self._totals.read_partitions_of(delta_df).join(
            delta_df, _KEY_COLUMNS, "left_semi"
        )
        sums = (
            F.sum(name).alias(name) for name in ("n_articles", "score_sum", "n_added")
        )
        self._totals.append(
            delta_df.unionByName(existing_df).groupBy(*_KEY_COLUMNS, "day").agg(*sums),
            commit_number,
        )
