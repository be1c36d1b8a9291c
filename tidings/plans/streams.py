"""Streaming jobs that run over the stored tables until all available input is processed.

Order-sensitive jobs replay one day of input per micro-batch, or one week when reading the archive.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidings import schemas
from tidings.functions import times
from tidings.learning import classifiers
from tidings.operators import coins, custom_scoring, feeds, messages, salvage, scoring
from tidings.operators.scoring import Scorer
from tidings.plans.collection import published_articles
from tidings.plans.sentiment import rule_scorer
from tidings.sources import storage
from tidings.sources.datasets import Catalog, backlog_batch_bytes
from tidings.sources.topics import EARLIEST, FolderTopic
from tidings.streaming import dashboards, signals
from tidings.streaming.collector import Collector, NewArticleFilter, EntryParser
from tidings.streaming.job import (
    TRIGGER_IMMEDIATE,
    TRIGGER_AVAILABLE_NOW,
    await_completion,
    supervise_queries,
)
from tidings.streaming.labels import Jury, PredictionWriter
from tidings.streaming.replay import to_commit_stream, replay_in_order
from tidings.streaming.scorer import (
    ArchiveWriter,
    ConsoleMonitor,
    ScoredLogWriter,
    ArticleDeduplicator,
    WindowWriter,
)
from tidings.streaming.service import ScoringService

log = logging.getLogger(__name__)

_StreamStarter = Callable[[DataFrame], StreamingQuery]


def _stored_topic(catalog: Catalog) -> FolderTopic:
    return FolderTopic(catalog.spark, catalog.dataset("news_messages").path)


def _scored_messages(catalog: Catalog) -> DataFrame:
    return scoring.score_messages(catalog.stream("news_messages"), rule_scorer(catalog))


def _archived_mentions(catalog: Catalog) -> DataFrame:
    return coins.extract_mentions(
        catalog.stream("sentiment_archive"), catalog.table("coin_aliases")
    )


def _replay_polls(catalog: Catalog, name: str, start: _StreamStarter) -> None:
    replay_in_order(
        catalog.dataset(name),
        "poll_id",
        times.to_window_index("fetched_at", times.DAY),
        start,
    )


def _replay_topic(catalog: Catalog, start: _StreamStarter) -> None:
    replay_in_order(
        catalog.dataset("news_messages"),
        "msg_time",
        times.to_window_index("msg_time", times.DAY),
        start,
    )


def _replay_into(writer: ScoredLogWriter, catalog: Catalog, scorer: Scorer) -> None:
    _replay_topic(
        catalog,
        lambda raw_df: writer.start(
            scoring.score_messages(raw_df, scorer), TRIGGER_IMMEDIATE
        ),
    )


def _run_window_writer(catalog: Catalog) -> WindowWriter:
    root = storage.new_staging_path(catalog.spark, "windows")
    log_writer = ScoredLogWriter(catalog.spark, root)
    window_writer = WindowWriter(catalog.spark, root)
    _replay_into(log_writer, catalog, rule_scorer(catalog))
    starters = (
        partial(job.start, log_writer.files.stream(), TRIGGER_AVAILABLE_NOW)
        for job in (window_writer, window_writer.late)
    )
    supervise_queries(*starters, until_all_end=True)
    return window_writer


def _run_collector(
    catalog: Catalog,
    root: str,
    name: str = "feed_snapshots",
    reader: EntryParser = feeds.parse_entries,
) -> FolderTopic:
    topic = FolderTopic(catalog.spark, storage.join_path(root, "topic"))
    collector = Collector(catalog.spark, root, topic, reader=reader)
    _replay_polls(catalog, name, partial(collector.start, every=TRIGGER_IMMEDIATE))
    return topic


def collect_feeds_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed snapshots through the collector and return the published articles."""
    return published_articles(
        _run_collector(
            Catalog(spark, data_dir), storage.new_staging_path(spark, "collector")
        )
    )


def collect_damaged_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream malformed and unsafe documents through the lenient parser and return the published articles."""
    catalog = Catalog(spark, data_dir)
    root = storage.new_staging_path(spark, "collector")
    return published_articles(
        _run_collector(catalog, root, "damaged_snapshots", salvage.salvage_entries)
    )


def collect_snapshot_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a backlog of stored polls, skipping already published IDs, and count new articles per poll."""
    catalog = Catalog(spark, data_dir)
    root = storage.new_staging_path(spark, "collector")
    polls_df = to_commit_stream(
        catalog.dataset("feed_snapshots"),
        "poll_id",
        times.to_window_index("fetched_at", times.DAY),
    )
    collector = Collector(
        spark, root, FolderTopic(spark, storage.join_path(root, "topic"))
    )
    collector.seen.seed(catalog.table("published_ids"))
    await_completion(collector.start(polls_df, TRIGGER_AVAILABLE_NOW))
    return collector.poll_counts()


def score_topic_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the scorer and return the resulting archive."""
    job = ArchiveWriter(spark, storage.new_staging_path(spark, "scorer"))
    await_completion(
        job.start(_scored_messages(Catalog(spark, data_dir)), TRIGGER_AVAILABLE_NOW)
    )
    return job.read()


def monitor_and_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the console monitor alongside the archive writer and return every row the monitor received."""
    catalog = Catalog(spark, data_dir)
    root = storage.new_staging_path(spark, "monitor")
    monitor = ConsoleMonitor(spark, root, record=True)
    ScoringService(
        spark, root, _stored_topic(catalog), rule_scorer(catalog), EARLIEST, monitor
    ).once()
    return monitor.table.read()


def feeds_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector and scorer end to end, connected only by a topic, and return the archive."""
    catalog = Catalog(spark, data_dir)
    root = storage.new_staging_path(spark, "service")
    scorer = rule_scorer(catalog)
    service = ScoringService(
        spark, root, _run_collector(catalog, root), scorer, EARLIEST
    )
    service.once()
    return service.archive.read()


def stream_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic with a ten-minute watermark delay and return the closed five-minute windows."""
    window_writer = _run_window_writer(Catalog(spark, data_dir))
    log.info("messages dropped as late: %d", window_writer.late.read().count())
    return window_writer.read()


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored messages that arrived after their window closed, with partition, offset and archive columns."""
    return (
        _run_window_writer(Catalog(spark, data_dir))
        .late.read()
        .select(*schemas.PARTITION_OFFSET_COLUMNS, *schemas.ARCHIVE_COLUMNS)
    )


def score_once_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic once with a Python scorer, fan out to all four sinks, and return each message's outcome."""
    catalog = Catalog(spark, data_dir)
    root = storage.new_staging_path(spark, "scorer")
    scorer = custom_scoring.word_balance_scorer(catalog.table("lexicon"))
    window_writer = WindowWriter(spark, root)
    service = ScoringService(
        spark,
        root,
        _stored_topic(catalog),
        scorer,
        EARLIEST,
        ConsoleMonitor(spark, root),
        window_writer,
    )
    _replay_into(service.log, catalog, scorer)
    service.flush()
    scored_df = service.log.files.read().select(
        *schemas.PARTITION_OFFSET_COLUMNS,
        "id",
        "collected_at",
        "sentiment",
        "sentiment_score"
    )
    return window_writer.with_fates(scored_df)


def stream_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both classifiers, then apply them to the topic stream alongside the rule-based scorer."""
    catalog = Catalog(spark, data_dir)
    root = storage.new_staging_path(spark, "labels")
    relevance_path = storage.join_path(root, "relevance_model")
    sentiment_path = storage.join_path(root, "sentiment_model")
    ratings_df = catalog.texts("rated_articles")
    classifiers.train_relevance_classifier(ratings_df, relevance_path)
    classifiers.train_sentiment_classifier(ratings_df, sentiment_path)
    job = PredictionWriter(spark, root)
    models = Jury.load(relevance_path, sentiment_path, rule_scorer(catalog))
    await_completion(
        job.start(catalog.stream("news_messages"), models, TRIGGER_AVAILABLE_NOW)
    )
    log.info("agreement with the rules: %s", job.agreement().collect())
    return job.read()


def stream_first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each relevant article not published by earlier collector runs."""
    catalog = Catalog(spark, data_dir)
    job = NewArticleFilter(spark, storage.new_staging_path(spark, "sightings"))
    start = partial(
        job.start, sent_ids=catalog.table("published_ids"), every=TRIGGER_IMMEDIATE
    )
    _replay_polls(catalog, "feed_entries", start)
    return job.table.read()


def stream_deduplicated_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic, dropping retries and republished articles."""
    job = ArticleDeduplicator(spark, storage.new_staging_path(spark, "unique"))
    _replay_topic(Catalog(spark, data_dir), partial(job.start, every=TRIGGER_IMMEDIATE))
    return job.table.read()


def stream_live_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute sentiment dashboard table, including open windows and late messages."""
    job = dashboards.LiveWindows(spark, storage.new_staging_path(spark, "live"))
    await_completion(
        job.start(_scored_messages(Catalog(spark, data_dir)), TRIGGER_AVAILABLE_NOW)
    )
    return job.table.read()


def stream_source_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest headline and running counts for each feed."""
    job = dashboards.SourceBoard(spark, storage.new_staging_path(spark, "board"))
    await_completion(
        job.start(_scored_messages(Catalog(spark, data_dir)), TRIGGER_AVAILABLE_NOW)
    )
    return job.table.read()


def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment per coin over thirty-minute windows that slide every five minutes."""
    job = dashboards.SourceDashboard(spark, storage.new_staging_path(spark, "sliding"))
    await_completion(
        job.start(_archived_mentions(Catalog(spark, data_dir)), TRIGGER_AVAILABLE_NOW)
    )
    return job.table.read()


def stream_coin_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize mentions per coin and return each session's size and sentiment."""
    job = dashboards.CoinSessions(spark, storage.new_staging_path(spark, "bursts"))
    await_completion(
        job.start(_archived_mentions(Catalog(spark, data_dir)), TRIGGER_AVAILABLE_NOW)
    )
    return job.read()


def stream_sentiment_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute sentiment and price bars per coin from the news and price streams."""
    catalog = Catalog(spark, data_dir)
    job = dashboards.PriceBars(spark, storage.new_staging_path(spark, "bars"))
    ticks_df = catalog.dataset("price_ticks").stream(backlog_batch_bytes(spark))
    await_completion(
        job.start(_archived_mentions(catalog), ticks_df, TRIGGER_AVAILABLE_NOW)
    )
    return job.table.read()


def stream_bearish_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active alerts for coins with bearish coverage from multiple feeds within fifteen minutes."""
    catalog = Catalog(spark, data_dir)
    root = storage.new_staging_path(spark, "alerts")
    alert_topic = FolderTopic(spark, storage.join_path(root, "topic"), "news-sentiment")
    job = signals.BearishAlerts(spark, root, alert_topic)
    mentions_df = coins.extract_mentions(
        messages.decode(catalog.stream("news_messages")), catalog.table("coin_aliases")
    )
    await_completion(
        job.start(rule_scorer(catalog).judge(mentions_df), TRIGGER_AVAILABLE_NOW)
    )
    return job.read()


def stream_idle_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a feed published nothing to the topic for more than fifteen minutes."""
    job = signals.IdleSourceDetector(spark, storage.new_staging_path(spark, "silences"))
    _replay_topic(Catalog(spark, data_dir), partial(job.start, every=TRIGGER_IMMEDIATE))
    return job.table.read()


def stream_sentiment_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events where three consecutive articles reversed a coin's sentiment signal."""
    catalog = Catalog(spark, data_dir)
    job = signals.SentimentReversalDetector(
        spark, storage.new_staging_path(spark, "flips")
    )
    archive = catalog.dataset("sentiment_archive")
    aliases_df = catalog.table("coin_aliases")
    week_index = times.to_window_index("collected_at", 7 * times.DAY)
    replay_in_order(
        archive,
        "collected_at",
        week_index,
        lambda df: job.start(coins.extract_mentions(df, aliases_df), TRIGGER_IMMEDIATE),
    )
    return job.table.read()
