"""Ingestion jobs that poll feeds and publish new, relevant articles."""

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings import schemas, settings
from tidings.operators import articles, feeds, messages, repeats
from tidings.operators.articles import SelectionConfig
from tidings.sources.fetch import FetchPolicy, fetch_feeds
from tidings.sources.tables import Table
from tidings.sources.topics import Topic
from tidings.streaming.commits import CommitStream
from tidings.streaming.job import TriggerInterval, Stream, StreamJob
from tidings.streaming.seen import SeenIndex

log = logging.getLogger(__name__)

EntryParser = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Poller(StreamJob):
    """Fetches all listed feeds on every trigger and stores each poll as one commit.

    Fetches are not replayable, so downstream jobs read the stored snapshots. Poll ids start at 1
    and continue from the last stored poll after a restart. ``locate`` returns the URL column
    to fetch for a given poll id.
    """

    policy: FetchPolicy = FetchPolicy()
    locate: Callable[[int], Column] = lambda poll_id: F.col("source")

    name = "snapshots"

    @property
    def table(self) -> Table:
        """The table of fetched documents and errors from all polls."""
        return self._table(schemas.SNAPSHOTS_SCHEMA)

    def stream(self) -> CommitStream:
        """Stream complete stored polls in order, using the poll id as the offset."""
        return CommitStream(self.table, first=1)

    def poll(self, feeds_df: DataFrame) -> int:
        """Fetch and store the next poll, and return its id."""
        poll_id = max(self.table.next_number(), 1)
        fetched_df = fetch_feeds(feeds_df, self.policy, self.locate(poll_id))
        self.table.append(
            fetched_df.select(F.lit(poll_id).cast("long").alias("poll_id"), "*"),
            poll_id,
        )
        log.info("stored poll %d", poll_id)
        return poll_id

    def start(
        self, feeds_df: DataFrame, every: timedelta = settings.POLL_INTERVAL
    ) -> StreamingQuery:
        """Start a query that polls indefinitely."""
        return self._on_every_tick(lambda: self.poll(feeds_df), every)

    def run_until(
        self,
        feeds_df: DataFrame,
        last_poll_id: int,
        every: timedelta = settings.POLL_INTERVAL,
    ) -> None:
        """Poll until ``last_poll_id`` is committed."""
        done = threading.Event()

        def poll_unless_done() -> None:
            if not done.is_set() and self.poll(feeds_df) >= last_poll_id:
                done.set()

        if max(self.table.next_number(), 1) <= last_poll_id:
            query = self._on_every_tick(poll_unless_done, every)
            try:
                while not (done.is_set() or query.awaitTermination(0.05)):
                    continue
            finally:
                query.stop()


@dataclass(frozen=True)
class Collector(StreamJob):
    """Publishes one topic message per new relevant article in a stream of feed snapshots.

    ``reader`` parses documents into entries; use ``salvage.salvage_entries`` for lenient parsing. Ids
    are marked as seen only after all messages in the batch have been published.
    """

    topic: Topic
    selection: SelectionConfig = SelectionConfig()
    reader: EntryParser = feeds.parse_entries

    name = "collector"

    @property
    def seen(self) -> SeenIndex:
        """The index of published ids. Seed it to take over from another collector."""
        return SeenIndex(self.spark, f"{self.checkpoint}_seen")

    @property
    def _report(self) -> Table:
        return self._table("poll_id bigint, n_published bigint", suffix="_polls")

    def start(
        self, snapshots: Stream, every: TriggerInterval = settings.POLL_INTERVAL
    ) -> StreamingQuery:
        """Start the query. Snapshots must arrive as complete polls, in order.

        For a ``CommitStream`` of stored polls, only changed documents are parsed.
        """
        if isinstance(snapshots, CommitStream):
            snapshots = replace(snapshots, compare=repeats.clear_repeated_bodies)
        return self._start_batches(
            snapshots.transform(self._sightings), self._publish, every
        )

    def poll_counts(self) -> DataFrame:
        """Return the number of articles published per poll, including polls with none."""
        return (
            self._report.read()
            .groupBy("poll_id")
            .agg(F.sum("n_published").alias("n_published"))
        )

    def _sightings(self, snapshots_df: DataFrame) -> DataFrame:
        candidates_df = articles.select_candidates(
            self.reader(snapshots_df), self.selection
        )
        # Add placeholder rows with a null id so that polls with no new articles are still reported.
        return candidates_df.unionByName(
            snapshots_df.select("poll_id"), allowMissingColumns=True
        )

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.seen.has(batch_id):
            return
        with self.seen.admitting(
            batch_df, batch_id, schemas.ENTRY_POSITION_COLUMNS
        ) as unseen_df:
            articles_df = articles.as_articles(unseen_df.dropna(subset="id"))
            self.topic.publish(messages.encode(articles_df), batch_id)
            counts_df = unseen_df.groupBy("poll_id").agg(
                F.count("id").alias("n_published")
            )
            # Coalesce to a single file, since there is only one small row per poll.
            self._report.append(counts_df.coalesce(1), batch_id)
        published_counts = (
            self._report.read_commits(batch_id).toArrow()["n_published"].to_pylist()
        )
        log.info(
            "published %d articles from %d polls",
            sum(published_counts),
            len(published_counts),
        )


@dataclass(frozen=True)
class NewArticleFilter(StreamJob):
    """Emits the first relevant occurrence of each article not already sent by a previous run."""

    selection: SelectionConfig = SelectionConfig()

    name = "first_sightings"

    @property
    def table(self) -> Table:
        """The output table of first occurrences emitted so far."""
        return self._table(
            "id string, poll_id bigint, feed_pos bigint, entry_pos bigint, source string, "
            "fetched_at timestamp"
        )

    @property
    def seen(self) -> SeenIndex:
        """The index of previously sent ids and ids emitted by this job."""
        return SeenIndex(self.spark, f"{self.checkpoint}_seen")

    def start(
        self,
        entries_df: DataFrame,
        sent_ids: DataFrame,
        every: TriggerInterval = settings.POLL_INTERVAL,
    ) -> StreamingQuery:
        """Start the query on complete, ordered polls. ``sent_ids`` is read only on the first run."""
        self.seen.seed(sent_ids)
        relevant_df = self.selection.relevant(entries_df).select(*self.table.columns)
        return self._start_batches(relevant_df, self._append_new, every)

    def _append_new(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.seen.admitting(
            batch_df, batch_id, schemas.ENTRY_POSITION_COLUMNS
        ) as unseen_df:
            self.table.append(unseen_df, batch_id)
