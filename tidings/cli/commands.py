"""Command handlers that build and run jobs from parsed command-line arguments."""

import inspect
import os
import pkgutil
from argparse import Namespace
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidings import schemas, settings
from tidings.cli.options import READERS
from tidings.functions.valence import Thresholds
from tidings.jobs.archive import CleanArchive
from tidings.jobs.publishing import publish_unsent
from tidings.jobs.totals import WindowTotals
from tidings.jobs.validation import validate_messages
from tidings.learning import classifiers
from tidings.learning.classifiers import LearnedScorer, LearnedSelection, TextClassifier
from tidings.operators.articles import SelectionConfig
from tidings.operators.custom_scoring import CustomScorer
from tidings.operators.phrases import Phrasebook
from tidings.operators.scoring import RuleScorer, Scorer
from tidings.plans.registry import named_queries
from tidings.sources import lists, storage
from tidings.sources.datasets import Dataset
from tidings.sources.fetch import FetchPolicy
from tidings.sources.tables import Table
from tidings.sources.topics import EARLIEST, open_topic
from tidings.streaming.job import TRIGGER_AVAILABLE_NOW, supervise_queries
from tidings.streaming.labels import Jury, PredictionWriter
from tidings.streaming.scorer import ConsoleMonitor, WindowWriter
from tidings.streaming.service import CollectorService, ScoringService
from tidings.streaming.watching import WatcherService

# Defaults for local mode. Not applied under spark-submit, to preserve the deployment's configuration.
_LOCAL_SPARK_CONFIG = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "8"}


def collect(given: Namespace) -> None:
    """Poll feeds and publish new relevant articles."""
    collector_service = _build_collector(_get_spark_session(given), given)
    if given.once:
        collector_service.once()
    else:
        supervise_queries(*collector_service.starters(given.poll_every))


def score(given: Namespace) -> None:
    """Score each message once for the archive, monitor, time series and late-message sinks."""
    scoring_service = _scoring(_get_spark_session(given), given, given.start)
    if given.once:
        scoring_service.once()
    else:
        supervise_queries(
            *scoring_service.starters(given.write_every, given.monitor_every)
        )
        scoring_service.report()


def run(given: Namespace) -> None:
    """Run the collector and scoring services together."""
    spark = _get_spark_session(given)
    collector_service = _build_collector(spark, given)
    scoring_service = _scoring(spark, given, EARLIEST)
    if given.once:
        collector_service.once()
        scoring_service.once()
    else:
        scoring_starters = scoring_service.starters(
            given.write_every, given.monitor_every
        )
        supervise_queries(
            *scoring_starters, *collector_service.starters(given.poll_every)
        )
        scoring_service.report()


def watch(given: Namespace) -> None:
    """Update dashboards and alerts from the topic."""
    spark = _get_spark_session(given)
    watcher_service = WatcherService(
        spark,
        given.root,
        open_topic(spark, given.topic),
        _build_scorer(spark, given),
        given.start,
        aliases=(
            Dataset(spark, given.aliases, schemas.ALIASES_SCHEMA).read()
            if given.aliases
            else None
        ),
        ticks=(
            Dataset(spark, given.ticks, schemas.TICKS_SCHEMA) if given.ticks else None
        ),
        alert_topic=open_topic(spark, given.alert_topic) if given.alert_topic else None,
    )
    trigger = TRIGGER_AVAILABLE_NOW if given.once else given.write_every
    supervise_queries(
        *watcher_service.starters(given.watchers, trigger), until_all_end=given.once
    )


def label(given: Namespace) -> None:
    """Label messages with saved classifiers and report agreement with the rule-based scorer."""
    spark = _get_spark_session(given)
    rule_scorer = RuleScorer(lists.read_lexicon(spark, given.lexicon))
    models = Jury.load(given.relevance_model, given.sentiment_model, rule_scorer)
    job = PredictionWriter(spark, given.root)
    messages = job.subscribe(open_topic(spark, given.topic), given.start)
    trigger = TRIGGER_AVAILABLE_NOW if given.once else given.write_every
    supervise_queries(
        partial(job.start, messages, models, trigger), until_all_end=given.once
    )
    job.agreement().show()


def publish(given: Namespace) -> None:
    """Publish relevant entries in one batch, skipping those already sent."""
    with _batch_session(given) as spark:
        entries = Dataset(spark, given.entries, schemas.ENTRIES_SCHEMA).read()
        sent_log = Table(
            spark, storage.join_path(given.root, "sent"), schemas.SENT_IDS_SCHEMA
        )
        published = publish_unsent(
            entries, open_topic(spark, given.topic), sent_log, _build_selection(given)
        )
        print(f"published {published.count()} articles")


def validate(given: Namespace) -> None:
    """Split the topic's messages into valid articles and quarantined records."""
    with _batch_session(given) as spark:
        validate_messages(open_topic(spark, given.topic).read(), given.root)


def compact(given: Namespace) -> None:
    """Deduplicate an archive to one row per article."""
    with _batch_session(given) as spark:
        CleanArchive(spark, given.root).compact(
            Dataset(spark, given.archive, schemas.ARCHIVE_SCHEMA).read()
        )


def backfill(given: Namespace) -> None:
    """Rescore the topic's messages and merge them into a compacted archive."""
    with _batch_session(given) as spark:
        messages = open_topic(spark, given.topic).read()
        merged = CleanArchive(spark, given.root).backfill(
            messages, _build_scorer(spark, given)
        )
        merged.groupBy("action").count().show()


def totals(given: Namespace) -> None:
    """Merge the topic's new messages into a stored time series seeded from an archive."""
    with _batch_session(given) as spark:
        messages = open_topic(spark, given.topic).read()
        archive = Dataset(spark, given.archive, schemas.ARCHIVE_SCHEMA)
        WindowTotals(spark, given.root).merge(
            messages, archive.read(), _build_scorer(spark, given)
        )


def train(given: Namespace) -> None:
    """Train a sentiment or relevance classifier on reader ratings."""
    train_fn = (
        classifiers.train_sentiment_classifier
        if given.model == "sentiment"
        else classifiers.train_relevance_classifier
    )
    with _batch_session(given) as spark:
        train_fn(
            Dataset(spark, given.ratings, schemas.RATINGS_SCHEMA).read(), given.root
        )


def query(given: Namespace) -> None:
    """Run a predefined query against a data directory."""
    with _batch_session(given) as spark:
        result = named_queries()[given.name](spark, given.data)
        if given.output:
            result.write.parquet(given.output)
        else:
            result.show(given.rows, truncate=False)


def list_queries(given: Namespace) -> None:
    """List the predefined queries."""
    for name, query_fn in named_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn)}")


def _get_spark_session(given: Namespace) -> SparkSession:
    is_submitted = (
        "PYSPARK_GATEWAY_PORT" in os.environ
        or SparkSession.getActiveSession() is not None
    )
    overrides = dict(setting.split("=", 1) for setting in given.conf)
    defaults = {} if is_submitted else _LOCAL_SPARK_CONFIG
    return (
        SparkSession.builder.appName("tidings")
        .config(map=defaults | overrides)
        .getOrCreate()
    )


@contextmanager
def _batch_session(given: Namespace) -> Iterator[SparkSession]:
    """Yield a Spark session and remove the command's staging directories on exit."""
    spark = _get_spark_session(given)
    with storage.temporary_staging_dirs(spark):
        yield spark


def _build_scorer(spark: SparkSession, given: Namespace) -> Scorer:
    thresholds = Thresholds(given.threshold, -given.threshold)
    if (given.phrases or given.emoji) and not given.lexicon:
        raise ValueError("--phrases and --emoji need --lexicon")
    if given.lexicon:
        lexicon = lists.read_lexicon(spark, given.lexicon)
        return RuleScorer(
            lexicon, thresholds, phrasebook=_load_phrasebook(spark, given)
        )
    if given.scorer:
        return CustomScorer(
            pkgutil.resolve_name(given.scorer), thresholds, given.scorer_file
        )
    return LearnedScorer(
        TextClassifier.load(given.sentiment_model, len(settings.LABELS))
    )


def _load_phrasebook(spark: SparkSession, given: Namespace) -> Phrasebook | None:
    if not (given.emoji or given.phrases):
        return None
    emoji = lists.read_entry_list(spark, given.emoji, schemas.EMOJI_SCHEMA)
    return Phrasebook(
        emoji, lists.read_entry_list(spark, given.phrases, schemas.PHRASES_SCHEMA)
    )


def _build_selection(given: Namespace) -> SelectionConfig:
    if not given.relevance_model:
        return SelectionConfig(given.keywords, given.summary_length)
    classifier = TextClassifier.load(given.relevance_model)
    return LearnedSelection(summary_length=given.summary_length, classifier=classifier)


def _get_feed_source(spark: SparkSession, given: Namespace) -> DataFrame | Dataset:
    if given.snapshots:
        return Dataset(spark, given.snapshots, schemas.SNAPSHOTS_SCHEMA)
    if given.feeds:
        return lists.read_feed_list(spark, given.feeds)
    return lists.create_feed_list(spark, given.feed or settings.DEFAULT_FEEDS)


def _build_collector(spark: SparkSession, given: Namespace) -> CollectorService:
    schemes = (
        (*FetchPolicy.schemes, "file") if given.allow_files else FetchPolicy.schemes
    )
    policy = FetchPolicy(
        timeout_seconds=given.timeout, max_bytes=given.max_bytes, schemes=schemes
    )
    source = _get_feed_source(spark, given)
    topic = open_topic(spark, given.topic)
    collector_service = CollectorService(
        spark,
        given.root,
        source,
        topic,
        _build_selection(given),
        policy,
        READERS[given.reader],
    )
    if given.sent_ids:
        collector_service.collector.seen.seed(
            Dataset(spark, given.sent_ids, schemas.SENT_IDS_SCHEMA).read()
        )
    return collector_service


def _scoring(
    spark: SparkSession, given: Namespace, starting_offsets: str
) -> ScoringService:
    return ScoringService(
        spark,
        given.root,
        open_topic(spark, given.topic),
        _build_scorer(spark, given),
        starting_offsets,
        monitor=None if given.no_monitor else ConsoleMonitor(spark, given.root),
        windows=(
            None
            if given.no_windows
            else WindowWriter(spark, given.root, given.window, given.lateness)
        ),
        strict=given.strict,
        retention=given.log_retention,
    )
