"""Orchestrate the dashboard and alert jobs on the live topic so they start and stop together."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidings import settings
from tidings.operators import coins, messages, scoring
from tidings.operators.scoring import Scorer
from tidings.sources.datasets import Dataset
from tidings.sources.topics import LATEST, Topic
from tidings.streaming.dashboards import (
    CoinSessions,
    LiveWindows,
    PriceBars,
    SourceDashboard,
    SourceBoard,
)
from tidings.streaming.job import TriggerInterval, QueryStarter
from tidings.streaming.scorer import ArticleDeduplicator
from tidings.streaming.signals import (
    BearishAlerts,
    SentimentReversalDetector,
    IdleSourceDetector,
)

# Jobs grouped by input type: raw messages, scored messages or scored coin mentions.
_MESSAGE_JOBS = (ArticleDeduplicator, IdleSourceDetector)
_SCORE_JOBS = (LiveWindows, SourceBoard)
_MENTION_JOBS = (
    SourceDashboard,
    CoinSessions,
    SentimentReversalDetector,
    BearishAlerts,
    PriceBars,
)

WATCHER_JOBS = {job.name: job for job in (*_MESSAGE_JOBS, *_SCORE_JOBS, *_MENTION_JOBS)}


@dataclass(frozen=True)
class WatcherService:
    """Runs selected ``WATCHER_JOBS`` on one topic, each with its own output and checkpoint under ``root``.

    Coin mention jobs require ``aliases``. Price bars also require ``ticks``, and alerts ``alert_topic``.
    """

    spark: SparkSession
    root: str
    topic: Topic
    scorer: Scorer
    start: str = LATEST
    aliases: DataFrame | None = None
    ticks: Dataset | None = None
    alert_topic: Topic | None = None

    def starters(
        self, job_names: Sequence[str], every: TriggerInterval = settings.WRITE_INTERVAL
    ) -> list[QueryStarter]:
        """Return query starters for :func:`supervise_queries`. A missing input raises before any job starts."""
        return [self._starter(job_name, every) for job_name in dict.fromkeys(job_names)]

    def _starter(self, job_name: str, every: TriggerInterval) -> QueryStarter:
        job_cls = WATCHER_JOBS[job_name]
        output_topics = (
            [self._required("alert_topic", job_name)]
            if job_cls is BearishAlerts
            else []
        )
        job = job_cls(self.spark, self.root, *output_topics)
        raw_df = job.subscribe(self.topic, self.start)
        if job_cls in _MESSAGE_JOBS:
            return partial(job.start, raw_df, every)
        if job_cls in _SCORE_JOBS:
            return partial(
                job.start, scoring.score_messages(raw_df, self.scorer), every
            )
        mentions_df = self.scorer.judge(
            coins.extract_mentions(
                messages.decode(raw_df), self._required("aliases", job_name)
            )
        )
        tick_streams = (
            [self._required("ticks", job_name).stream()] if job_cls is PriceBars else []
        )
        return partial(job.start, mentions_df, *tick_streams, every)

    def _required(self, field: str, job_name: str) -> DataFrame | Dataset | Topic:
        if getattr(self, field) is None:
            raise ValueError(f"{job_name} needs {field}")
        return getattr(self, field)
