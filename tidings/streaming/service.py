"""Orchestrate the polling, collection and scoring jobs so they start and stop together."""

import logging
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidings import settings
from tidings.operators import feeds, scoring
from tidings.operators.articles import SelectionConfig
from tidings.operators.scoring import Scorer
from tidings.sources import storage
from tidings.sources.datasets import Dataset, backlog_batch_bytes
from tidings.sources.fetch import FetchPolicy
from tidings.sources.topics import LATEST, Topic
from tidings.streaming.collector import Collector, Poller, EntryParser
from tidings.streaming.job import (
    TRIGGER_AVAILABLE_NOW,
    TriggerInterval,
    QueryStarter,
    await_completion,
    supervise_queries,
)
from tidings.streaming.scorer import (
    ArchiveWriter,
    ConsoleMonitor,
    ScoredLogWriter,
    WindowWriter,
)

log = logging.getLogger(__name__)

# How often the collector checks for new poll results.
_HANDOFF_INTERVAL = timedelta(seconds=2)


@dataclass(frozen=True)
class CollectorService:
    """Ingests articles into ``topic`` using a collector and, for a feed list, an upstream poller.

    ``source`` is either a feed list or a dataset of externally fetched documents, delivered as
    files containing complete polls. A dataset backlog is processed in size-limited batches.
    """

    spark: SparkSession
    root: str
    source: DataFrame | Dataset
    topic: Topic
    selection: SelectionConfig = SelectionConfig()
    policy: FetchPolicy = FetchPolicy()
    reader: EntryParser = feeds.parse_entries

    @property
    def collector(self) -> Collector:
        """The job that publishes articles to the topic."""
        return Collector(self.spark, self.root, self.topic, self.selection, self.reader)

    def starters(self, every: timedelta = settings.POLL_INTERVAL) -> list[QueryStarter]:
        """Return query starters for :func:`supervise_queries`. Each poll is collected as soon as it is stored."""
        if isinstance(self.source, Dataset):
            return [
                partial(
                    self.collector.start,
                    self.source.stream(backlog_batch_bytes(self.spark)),
                    every,
                )
            ]
        poller = Poller(self.spark, self.root, self.policy)
        start_collector = partial(
            self.collector.start, poller.stream(), min(every, _HANDOFF_INTERVAL)
        )
        return [partial(poller.start, self.source, every), start_collector]

    def once(self) -> None:
        """Publish new articles, polling once first if the source is a feed list."""
        if isinstance(self.source, Dataset):
            documents_df = self.source.stream(backlog_batch_bytes(self.spark))
        else:
            poller = Poller(self.spark, self.root, self.policy)
            poller.poll(self.source)
            documents_df = poller.stream()
        await_completion(self.collector.start(documents_df, TRIGGER_AVAILABLE_NOW))


@dataclass(frozen=True)
class ScoringService:
    """Scores each message in ``topic`` once into a log that feeds independently checkpointed sinks.

    The archive is always written. ``monitor`` and ``windows`` are optional, and ``windows`` also enables
    the late-message sink. ``retention`` controls how long the log lists a batch for its readers.
    """

    spark: SparkSession
    root: str
    topic: Topic
    scorer: Scorer
    start: str = LATEST
    monitor: ConsoleMonitor | None = None
    windows: WindowWriter | None = None
    strict: bool = False
    retention: timedelta | None = None

    def __post_init__(self) -> None:
        if self.scorer is None:
            raise ValueError("a scorer is required")
        storage.require_root(self.root)

    @property
    def archive(self) -> ArchiveWriter:
        """The job that archives scored messages."""
        return ArchiveWriter(self.spark, self.root)

    @property
    def log(self) -> ScoredLogWriter:
        """The job that writes the scored log."""
        return ScoredLogWriter(self.spark, self.root, self.retention)

    def starters(
        self,
        write_interval: timedelta = settings.WRITE_INTERVAL,
        monitor_interval: timedelta = settings.MONITOR_INTERVAL,
    ) -> list[QueryStarter]:
        """Return the scoring and sink query starters for :func:`supervise_queries`."""
        score_interval = min(write_interval, monitor_interval, settings.SCORE_INTERVAL)
        return [
            self._scoring(score_interval),
            *self._outputs(write_interval, monitor_interval),
        ]

    def once(self) -> None:
        """Score all available topic messages into the log, then flush it to every sink."""
        supervise_queries(self._scoring(TRIGGER_AVAILABLE_NOW), until_all_end=True)
        self.flush()

    def flush(self) -> None:
        """Run all sinks until they have caught up with the log."""
        supervise_queries(
            *self._outputs(TRIGGER_AVAILABLE_NOW, TRIGGER_AVAILABLE_NOW),
            until_all_end=True
        )
        self.report()

    def report(self) -> None:
        """Log the number of late messages dropped from the windowed aggregation."""
        if self.windows:
            log.info("messages dropped as late: %d", self.windows.late.read().count())

    def _scoring(self, every: TriggerInterval) -> QueryStarter:
        raw_df = self.log.subscribe(self.topic, self.start)
        return partial(
            self.log.start,
            scoring.score_messages(raw_df, self.scorer, self.strict),
            every,
        )

    def _outputs(
        self, write_interval: TriggerInterval, monitor_interval: TriggerInterval
    ) -> list[QueryStarter]:
        sinks = [(self.archive, write_interval)]
        if self.monitor:
            sinks.append((self.monitor, monitor_interval))
        if self.windows:
            sinks += [
                (self.windows, write_interval),
                (self.windows.late, write_interval),
            ]
        return [
            partial(job.start, self.log.files.stream(), every) for job, every in sinks
        ]
