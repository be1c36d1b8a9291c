"""Tests for streaming jobs across micro-batches, restarts and replays, using synthetic feeds and messages."""

import os
import random
import signal
import threading
import time
from datetime import timedelta
from fnmatch import fnmatch
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tests.support import (
    START,
    assert_matches_sql,
    at,
    data_dir,
    append_parquet_file,
    make_message,
    collect_sorted_rows,
    run_sql,
)
from tidings import schemas
from tidings.operators import articles, coins, custom_scoring, feeds, salvage, scoring
from tidings.operators.scoring import RuleScorer
from tidings.plans import sql, streams
from tidings.plans.collection import published_articles
from tidings.sources import lists, storage
from tidings.sources.datasets import Catalog, Dataset
from tidings.sources.fetch import FetchPolicy
from tidings.sources.file_log import FileLog
from tidings.sources.topics import EARLIEST, LATEST, FolderTopic
from tidings.streaming import dashboards, signals
from tidings.streaming.collector import Collector, NewArticleFilter, Poller
from tidings.streaming.job import (
    TRIGGER_AVAILABLE_NOW,
    await_completion,
    supervise_queries,
)
from tidings.streaming.replay import replay_slices, replay_in_order
from tidings.streaming.scorer import ConsoleMonitor, ArticleDeduplicator, WindowWriter
from tidings.streaming.service import CollectorService, ScoringService

pytestmark = pytest.mark.usefixtures("few_state_stores")

WINDOW_COLUMNS = ("window_start", "sentiment", "n_articles", "avg_score")
FILE_ONLY_POLICY = FetchPolicy(schemes=("file",))


class StreamHarness:
    """Drive a streaming job from an input directory. Each `process` call runs one batch, then stops the job."""

    def __init__(self, spark, input_dir, schema, start):
        self.dataset = Dataset(spark, str(input_dir), schema)
        self.start = start

    def process(self, *rows):
        append_parquet_file(Path(self.dataset.path), rows, self.dataset.schema)
        return self.resume()

    def resume(self):
        return await_completion(
            self.start(self.dataset.stream(), every=TRIGGER_AVAILABLE_NOW)
        )


def delete_last_commit(job):
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
    commits_dir = Path(job.root, "checkpoints", job.name, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in list(commits_dir.iterdir()):
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def feed(*titles):
    return (
        "<rss><channel>"
        + "".join(f"<item><title>{title}</title></item>" for title in titles)
        + "</channel></rss>"
    )


def make_fetch_row(poll_id, feed_pos, body):
    return (poll_id, feed_pos, f"feed{feed_pos}", body, None, at(poll_id))


def wait_for(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.3)


def test_collector_publishes_each_article_exactly_once(spark, tmp_path, monkeypatch):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    job = Collector(spark, str(tmp_path), topic)
    harness = StreamHarness(spark, tmp_path / "in", schemas.SNAPSHOTS_SCHEMA, job.start)
    harness.process(
        make_fetch_row(1, 2, feed("btc a")),
        make_fetch_row(1, 1, feed("rain", "btc a")),
        make_fetch_row(1, 0, "<html>"),
        make_fetch_row(2, 0, None),
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="broker down"):
        patch.setattr(FolderTopic, "publish", lambda *args: int("broker down"))
        harness.process(
            make_fetch_row(3, 0, feed("btc a", "btc b")),
            make_fetch_row(3, 0, feed("btc a", "btc b")),
        )
    harness.resume()
    delete_last_commit(job)
    harness.process(make_fetch_row(900, 0, feed("btc b", "btc a")))
    assert collect_sorted_rows(published_articles(topic), "title", "source") == [
        ("btc a", "feed1"),
        ("btc b", "feed0"),
    ]
    assert collect_sorted_rows(job.poll_counts()) == [(1, 1), (2, 0), (3, 1), (900, 0)]


def test_poller_resumes_from_next_poll_id(spark, tmp_path):
    (tmp_path / "feed").write_text("first")
    feed_list = lists.create_feed_list(
        spark, [(tmp_path / "feed").as_uri(), (tmp_path / "gone").as_uri()]
    )
    poller = Poller(spark, str(tmp_path / "out"), FILE_ONLY_POLICY)
    poller.run_until(feed_list, 2, every=timedelta(0))
    (tmp_path / "feed").write_text("second")
    poller.run_until(feed_list, 3, every=timedelta(0))
    assert collect_sorted_rows(poller.table.read(), "poll_id", "feed_pos", "body") == [
        (1, 0, "first"),
        (1, 1, None),
        (2, 0, "first"),
        (2, 1, None),
        (3, 0, "second"),
        (3, 1, None),
    ]


def test_scorer_starts_at_latest_offset_and_resumes_from_checkpoint(
    spark, tmp_path, scorer, capsys
):
    append_parquet_file(
        tmp_path / "topic",
        [make_message(0, {"title": "before the start"})],
        schemas.MESSAGES_SCHEMA,
    )
    root = (tmp_path / "out").as_uri()
    long_title = "good " * 30 + "end"
    monitor = ConsoleMonitor(spark, root, record=True)
    job = ScoringService(
        spark,
        root,
        FolderTopic(spark, str(tmp_path / "topic")),
        scorer,
        monitor=monitor,
    )
    assert job.start == LATEST
    job.once()
    append_parquet_file(
        tmp_path / "topic",
        [make_message(1, {"title": long_title}), make_message(0, None, partition=1)],
        schemas.MESSAGES_SCHEMA,
    )
    job.once()
    job.once()
    assert collect_sorted_rows(job.archive.read(), "title", "sentiment") == [
        (None, "NEUTRAL"),
        (long_title, "BULLISH"),
    ]
    assert collect_sorted_rows(monitor.table.read()) == collect_sorted_rows(
        job.archive.read(), *schemas.MONITOR_COLUMNS
    )
    assert long_title in capsys.readouterr().out


def test_scoring_service_requires_root_and_scorer(spark, tmp_path, scorer):
    topic = FolderTopic(spark, str(tmp_path))
    for root_arg, scorer_arg in ((None, scorer), (str(tmp_path), None)):
        with pytest.raises(ValueError):
            ScoringService(spark, root_arg, topic, scorer_arg)


def test_sink_failure_stops_all_queries(spark, tmp_path, scorer, monkeypatch):
    append_parquet_file(
        tmp_path / "topic", [make_message(0, {})], schemas.MESSAGES_SCHEMA
    )
    monkeypatch.setattr(ConsoleMonitor, "_show", lambda *args: int("console gone"))
    job = ScoringService(
        spark,
        str(tmp_path),
        FolderTopic(spark, str(tmp_path / "topic")),
        scorer,
        EARLIEST,
        ConsoleMonitor(spark, str(tmp_path)),
    )
    with pytest.raises(Exception, match="console gone"):
        supervise_queries(*job.starters())
    assert spark.streams.active == []


@pytest.mark.parametrize("stop", [signal.SIGINT, signal.SIGTERM])
def test_service_runs_end_to_end_until_interrupted(spark, tmp_path, scorer, stop):
    (tmp_path / "feed").write_text(feed("btc is good"))
    root = str(tmp_path / "out")
    trigger_interval = timedelta(seconds=2)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    feed_list = lists.create_feed_list(spark, [(tmp_path / "feed").as_uri()])
    collector_service = CollectorService(
        spark, root, feed_list, topic, policy=FILE_ONLY_POLICY
    )
    scoring_service = ScoringService(spark, root, topic, scorer, EARLIEST)

    def await_output_then_interrupt():
        try:
            wait_for(lambda: len(spark.streams.active) == 4)
            wait_for(lambda: scoring_service.archive.read().count() == 1)
            (tmp_path / "feed").write_text(feed("eth is bad", "btc is good"))
            wait_for(lambda: scoring_service.archive.read().count() >= 2)
        finally:
            os.kill(os.getpid(), stop)

    original_handler = signal.getsignal(stop)
    starters = [
        *scoring_service.starters(trigger_interval),
        *collector_service.starters(trigger_interval),
    ]
    threading.Thread(target=await_output_then_interrupt, daemon=True).start()
    supervise_queries(*starters)
    assert spark.streams.active == []
    assert signal.getsignal(stop) is original_handler
    assert collect_sorted_rows(
        scoring_service.archive.read(), "title", "sentiment"
    ) == [
        ("btc is good", "BULLISH"),
        ("eth is bad", "BEARISH"),
    ]


def test_windows_are_emitted_once_and_late_messages_are_recorded(
    spark, tmp_path, scorer
):
    job = WindowWriter(spark, str(tmp_path))
    topic = FolderTopic(spark, str(tmp_path / "in"))

    def process_batch(*event_times):
        append_parquet_file(
            tmp_path / "in",
            [make_message(0, {"collected_at": ts}) for ts in event_times],
            schemas.MESSAGES_SCHEMA,
        )
        ScoringService(spark, job.root, topic, scorer, EARLIEST, windows=job).once()

    process_batch(at(1), at(5, microseconds=-1), at(5), None)
    process_batch(at(22))
    assert collect_sorted_rows(job.read(), "window_start", "n_articles") == [
        (START, 2),
        (at(5), 1),
    ]
    assert job.late.read().isEmpty()
    process_batch(at(2), at(3), at(11), at(25))
    assert collect_sorted_rows(job.read(), "window_start", "n_articles") == [
        (START, 2),
        (at(5), 1),
        (at(10), 1),
    ]
    assert collect_sorted_rows(job.late.read(), "collected_at") == [(at(2),), (at(3),)]


def test_deduplicator_never_expires_ids_and_quarantines_malformed_messages(
    spark, tmp_path
):
    job = ArticleDeduplicator(spark, str(tmp_path))
    harness = StreamHarness(spark, tmp_path / "in", schemas.MESSAGES_SCHEMA, job.start)
    harness.process(
        make_message(0, {"id": "a"}, at(2), partition=1),
        make_message(5, {"id": "a"}, at(2)),
        make_message(6, b"{", at(2)),
        make_message(7, b"{", at(2)),
    )
    delete_last_commit(job)
    harness.process(
        make_message(8, {"id": "a"}, at(days=9)),
        make_message(9, {"id": "b", "collected_at": at(days=-99)}, at(days=9)),
    )
    assert collect_sorted_rows(job.table.read(), "id", "msg_offset") == [
        ("a", 5),
        ("b", 9),
    ]
    assert collect_sorted_rows(job.set_aside.read(), "msg_offset", "msg_value") == [
        (6, b"{"),
        (7, b"{"),
    ]


def make_mention_row(minutes, sentiment="BULLISH", article_id=None):
    return (article_id, "btc", "s", sentiment, 0.5, at(minutes))


def make_mention_harness(spark, tmp_path, job, aliases):
    return StreamHarness(
        spark,
        tmp_path / "in",
        schemas.ARCHIVE_SCHEMA,
        lambda df, every: job.start(coins.extract_mentions(df, aliases), every=every),
    )


def test_late_mention_merges_two_sessions(spark, tmp_path, aliases):
    job = dashboards.CoinSessions(spark, str(tmp_path))
    harness = make_mention_harness(spark, tmp_path, job, aliases)
    harness.process(
        make_mention_row(0),
        make_mention_row(5),
        make_mention_row(15),
        make_mention_row(20.001),
    )
    assert collect_sorted_rows(job.read(), "first_at", "n_articles") == [
        (START, 2),
        (at(15), 1),
        (at(20.001), 1),
    ]
    delete_last_commit(job)
    harness.process(make_mention_row(10), make_mention_row(0))
    assert collect_sorted_rows(job.read(), "first_at", "n_articles") == [
        (START, 5),
        (at(20.001), 1),
    ]


def test_sentiment_reversals_match_reference_state_machine(spark, tmp_path, aliases):
    rng = random.Random(2)
    labels = [
        label
        for _ in range(60)
        for label in [rng.choice(["BULLISH", "BEARISH"])] * rng.randrange(1, 4)
    ]
    expected, current_signal = [], None
    for n in range(2, len(labels)):
        if labels[n - 2] == labels[n - 1] == labels[n] != current_signal:
            current_signal = labels[n]
            expected.append(("BTC", len(expected) + 1, current_signal, at(n), None))
    job = signals.SentimentReversalDetector(spark, str(tmp_path))
    harness = make_mention_harness(spark, tmp_path, job, aliases)
    rows = [make_mention_row(n, label) for n, label in enumerate(labels)]
    # Place batch boundaries after the first and second mentions of a run that reverses the signal.
    reversal_index = next(n for n in range(len(labels)) if at(n) == expected[3][3])
    harness.process(*rows[: reversal_index - 1])
    harness.process(
        rows[reversal_index - 1], make_mention_row(reversal_index - 0.5, "NEUTRAL")
    )
    delete_last_commit(job)
    harness.process(*rows[reversal_index:])
    assert collect_sorted_rows(job.table.read()) == expected


def test_idle_source_is_reported_before_it_resumes(spark, tmp_path):
    job = signals.IdleSourceDetector(spark, str(tmp_path))
    harness = StreamHarness(spark, tmp_path / "in", schemas.MESSAGES_SCHEMA, job.start)
    harness.process(
        make_message(0, {"source": "a"}, START),
        make_message(1, {"source": "b"}, at(1)),
        make_message(2, None, at(16)),
    )
    assert collect_sorted_rows(job.table.read()) == [("a", START, None)]
    delete_last_commit(job)
    harness.process(
        make_message(3, {"source": "b"}, at(16)),
        make_message(4, {"source": "a"}, at(20)),
    )
    assert collect_sorted_rows(job.table.read()) == [("a", START, at(20))]


def test_later_alert_supersedes_earlier_alert(spark, tmp_path, aliases):
    job = signals.BearishAlerts(
        spark, str(tmp_path), FolderTopic(spark, str(tmp_path / "alerts"))
    )
    harness = make_mention_harness(spark, tmp_path, job, aliases)

    def make_bearish_row(article_id, source, score):
        return (article_id, "btc", source, "BEARISH", score, at(3))

    harness.process(
        make_bearish_row("a", "x", -0.25),
        make_bearish_row("b", "x", -0.25),
        make_bearish_row("c", None, -0.25),
    )
    assert job.read().isEmpty()
    harness.process(make_bearish_row("a", "y", -0.5), make_bearish_row("a", "y", -0.5))
    harness.process(
        make_bearish_row("a", "x", -0.25), make_bearish_row("d", "y", -0.25)
    )
    assert job.topic.read().count() == 2
    assert collect_sorted_rows(job.read()) == [("BTC", START, 3, 2, -0.5)]


def test_price_bars_are_independent_of_stream_arrival_order(spark, tmp_path, aliases):
    job = dashboards.PriceBars(spark, str(tmp_path))
    ticks = Dataset(spark, str(tmp_path / "ticks"), schemas.TICKS_SCHEMA)
    harness = StreamHarness(
        spark,
        tmp_path / "in",
        schemas.ARCHIVE_SCHEMA,
        lambda df, every: job.start(
            coins.extract_mentions(df, aliases), ticks.stream(), every
        ),
    )
    append_parquet_file(
        Path(ticks.path),
        [
            (2, "BTC", 11.0, at(1)),
            (9, "ZZZ", 5.0, at(1)),
            (3, "BTC", float("nan"), at(4)),
        ],
        schemas.TICKS_SCHEMA,
    )
    harness.process(make_mention_row(7))
    append_parquet_file(
        Path(ticks.path),
        [(2, "BTC", 11.0, at(1)), (1, "BTC", 10.0, at(1)), (4, "BTC", 0.0, at(4))],
        schemas.TICKS_SCHEMA,
    )
    harness.process(make_mention_row(2))
    assert collect_sorted_rows(job.table.read()) == [
        ("BTC", START, 1, 0.5, 2, 10.0, 11.0),
        ("BTC", at(5), 1, 0.5, 0, None, None),
        ("ZZZ", START, 0, None, 1, 5.0, 5.0),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stream_first_sightings",
        "stream_live_windows",
        "stream_source_board",
        "stream_sliding_sentiment",
    ],
)
def test_results_are_independent_of_batch_boundaries_and_restarts(
    spark, tmp_path, name
):
    input_dir = data_dir("sf0.001")
    root = str(tmp_path)
    catalog = Catalog(spark, input_dir)
    score = partial(scoring.score_messages, scorer=RuleScorer(catalog.table("lexicon")))
    # The last three jobs accept rows in any order, so their input is replayed out of event-time order.
    job, table, order_by, build_inputs = {
        "stream_first_sightings": (
            NewArticleFilter(spark, root),
            "feed_entries",
            "poll_id",
            lambda df: (df, catalog.table("published_ids")),
        ),
        "stream_live_windows": (
            dashboards.LiveWindows(spark, root),
            "news_messages",
            "msg_offset",
            lambda df: (score(df),),
        ),
        "stream_source_board": (
            dashboards.SourceBoard(spark, root),
            "news_messages",
            "msg_offset",
            lambda df: (score(df),),
        ),
        "stream_sliding_sentiment": (
            dashboards.SourceDashboard(spark, root),
            "sentiment_archive",
            "sentiment_score",
            lambda df: (coins.extract_mentions(df, catalog.table("coin_aliases")),),
        ),
    }[name]
    dataset = catalog.dataset(table)
    median = dataset.read().agg(F.median(order_by)).first()[0]
    slices = replay_slices(dataset, order_by, F.col(order_by) > median)
    queries = [
        await_completion(job.start(*build_inputs(df), TRIGGER_AVAILABLE_NOW))
        for df in slices
    ]
    assert len(queries) >= 2
    assert_matches_sql(job.table.read(), sql.load_statement(name), input_dir)


def test_replay_runs_single_query_with_one_batch_per_period(spark, tmp_path):
    append_parquet_file(
        tmp_path / "stored", [(n,) for n in (25, 3, 11, None, 12, 3)], "n int"
    )
    batches, queries = [], []

    def start_query(df):
        writer = df.writeStream.foreachBatch(
            lambda batch_df, batch_id: batches.append(collect_sorted_rows(batch_df))
        )
        queries.append(
            writer.option("checkpointLocation", str(tmp_path / "checkpoint")).start()
        )
        return queries[-1]

    replay_in_order(
        Dataset(spark, str(tmp_path / "stored"), "n int"),
        "n",
        F.floor(F.col("n") / 10),
        start_query,
    )
    assert batches == [[(None,), (3,), (3,)], [(11,), (12,)], [(25,)]]
    assert len(queries) == 1 and not queries[0].isActive


@pytest.mark.parametrize(
    "last_step", ["written", "published", "reported", "remembered"]
)
def test_interrupted_batch_is_published_and_archived_exactly_once(
    spark, tmp_path, scorer, monkeypatch, last_step
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    root = str(tmp_path)
    harness = StreamHarness(
        spark,
        tmp_path / "in",
        schemas.SNAPSHOTS_SCHEMA,
        Collector(spark, root, topic).start,
    )
    scoring_service = ScoringService(spark, root, topic, scorer, EARLIEST)
    original_write_note = storage.write_note
    failure_patterns = {
        "published": "*_polls/_latest",
        "reported": "*_seen/_latest",
        "remembered": "*_seen/*/_SUCCESS",
    }

    def fail_on_matching_path(spark, path, content=""):
        if fnmatch(path, failure_patterns[last_step]):
            raise OSError("stopped")
        original_write_note(spark, path, content)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        if last_step == "written":
            patch.setattr(FileLog, "commit", lambda *args: int("stopped"))
        patch.setattr(storage, "write_note", fail_on_matching_path)
        harness.process(make_fetch_row(1, 0, feed(*(f"btc {n}" for n in range(9)))))
    assert topic.read().count() == (0 if last_step == "written" else 9)
    scoring_service.once()
    harness.resume()
    scoring_service.once()
    titles = [(f"btc {n}",) for n in range(9)]
    assert (
        collect_sorted_rows(published_articles(topic), "title")
        == collect_sorted_rows(scoring_service.archive.read(), "title")
        == titles
    )


def test_collector_ignores_uncommitted_poll(spark, tmp_path, monkeypatch):
    (tmp_path / "feed").write_text(feed("btc a"))
    feed_list = lists.create_feed_list(spark, [(tmp_path / "feed").as_uri()] * 2)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    poller = Poller(spark, str(tmp_path), FILE_ONLY_POLICY)
    with monkeypatch.context() as patch, pytest.raises(ValueError, match="stopped"):
        patch.setattr(storage, "write_note", lambda *args: int("stopped"))
        poller.poll(feed_list)
    assert list(Path(poller.output).rglob("*.parquet"))
    await_completion(
        Collector(spark, str(tmp_path), topic).start(
            poller.stream(), TRIGGER_AVAILABLE_NOW
        )
    )
    assert topic.read().isEmpty()


def test_collector_parses_each_document_once(spark, tmp_path):
    def parse_with_metrics(snapshots_df):
        return feeds.parse_entries(
            snapshots_df.observe("read", F.count("body").alias("n"))
        )

    job = Collector(
        spark,
        str(tmp_path),
        FolderTopic(spark, str(tmp_path / "topic")),
        reader=parse_with_metrics,
    )
    harness = StreamHarness(spark, tmp_path / "in", schemas.SNAPSHOTS_SCHEMA, job.start)
    harness.process(make_fetch_row(1, 0, feed("btc a")))
    query = harness.process(make_fetch_row(2, 0, feed("btc a", "btc b")))
    assert query._jsq.explainInternal(False).count("CollectMetrics") == 1
    assert job.seen.table.read_commits(2).count() == 2


def test_malformed_feed_stream_matches_lenient_batch_parser(spark):
    input_dir = data_dir("sf0.001")
    entries_df = salvage.salvage_entries(
        Catalog(spark, input_dir).table("damaged_snapshots")
    )
    expected = collect_sorted_rows(
        articles.as_articles(articles.first_sightings(entries_df))
    )
    assert (
        collect_sorted_rows(streams.collect_damaged_feeds(spark, input_dir)) == expected
    )
    assert expected and all(
        link == "" or link.startswith("http") for _, _, _, link, *_ in expected
    )


def test_malformed_feeds_are_cleaned_before_filtering_and_id_generation(
    spark, tmp_path
):
    def make_snapshot_row(poll_id, body):
        return (poll_id, 0, "https://a.example/news/rss", body, None, at(days=poll_id))

    def make_item(title, link, summary=""):
        return f"<item><title>{title}</title><link>{link}</link><description>{summary}</description></item>"

    first_body = (
        "<rss>"
        + make_item("<b>btc</b> up", "../one")
        + make_item("rain", "/two", "<script>bitcoin</script>wet")
    )
    padded_summary = "<script>" + "x" * 600 + "</script>" + "y" * 600 + " eth"
    second_body = (
        "<RSS>"
        + make_item("btc up", "https://a.example/one")
        + make_item("long", "/three", padded_summary)
    )
    snapshots = [
        make_snapshot_row(0, first_body),
        make_snapshot_row(0, first_body),
        make_snapshot_row(1, None),
        make_snapshot_row(2, second_body + "<item><title>btc up</title><li"),
        make_snapshot_row(3, "<html>btc"),
    ]
    append_parquet_file(
        tmp_path / "damaged_snapshots.parquet", snapshots, schemas.SNAPSHOTS_SCHEMA
    )
    published_df = streams.collect_damaged_feeds(spark, str(tmp_path))
    assert collect_sorted_rows(
        published_df, "title", "link", "summary", "published_at", "collected_at"
    ) == [
        ("btc up", "", "", "", "2025-03-18T00:00:00.000000+00:00"),
        ("btc up", "https://a.example/one", "", "", "2025-03-16T00:00:00.000000+00:00"),
        (
            "long",
            "https://a.example/three",
            "y" * 500,
            "",
            "2025-03-18T00:00:00.000000+00:00",
        ),
    ]
    assert (
        published_df.filter(F.col("id") == F.md5(F.concat("title", "link"))).count()
        == 3
    )


def test_streaming_and_batch_scores_match_with_large_lexicon(
    spark, tmp_path, lexicon, scorer
):
    filler_df = spark.range(100_001).select(
        F.concat(F.lit("w"), "id"), F.lit("word"), F.lit(1.0)
    )
    large_lexicon_df = lexicon.union(filler_df)
    titles = ["not very good", "bad bad BAD!", "not very good", "", None, "w100000 w7"]
    append_parquet_file(
        tmp_path / "topic",
        [make_message(n, {"id": str(n), "title": t}) for n, t in enumerate(titles)],
        schemas.MESSAGES_SCHEMA,
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    job = ScoringService(
        spark, str(tmp_path), topic, RuleScorer(large_lexicon_df), EARLIEST
    )
    job.once()
    streamed_rows = collect_sorted_rows(job.archive.read())
    assert streamed_rows == collect_sorted_rows(
        scoring.score_messages(topic.read(), job.scorer), *schemas.ARCHIVE_COLUMNS
    )
    assert (
        streamed_rows[:5]
        == collect_sorted_rows(
            scoring.score_messages(topic.read(), scorer), *schemas.ARCHIVE_COLUMNS
        )[:5]
    )
    assert streamed_rows[5][3] == "BULLISH"
    files = (
        urlsplit(path).path
        for path in custom_scoring.word_balance_scorer(large_lexicon_df).files
    )
    assert custom_scoring.word_balance(*files)("good good bad") == 1 / 3


def test_scoring_service_counts_late_messages_per_batch(spark, tmp_path, scorer):
    windows = WindowWriter(spark, str(tmp_path))
    job = ScoringService(
        spark,
        str(tmp_path),
        FolderTopic(spark, str(tmp_path / "in")),
        scorer,
        EARLIEST,
        windows=windows,
    )
    for batch in (
        [(60, "good")],
        [(1, "good"), (2, "good"), (2, "bad"), (7, ""), (58, "bad")],
    ):
        payloads = [
            {"collected_at": at(minute), "title": title} for minute, title in batch
        ]
        append_parquet_file(
            tmp_path / "in",
            [make_message(0, payload) for payload in payloads],
            schemas.MESSAGES_SCHEMA,
        )
        job.once()
    assert collect_sorted_rows(windows.late.counts(), "n_dropped") == [(4,)]


def test_window_aggregation_drops_only_late_messages(spark):
    input_dir = data_dir("sf0.01")
    actual_windows = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            streams.stream_sentiment_windows(spark, input_dir), *WINDOW_COLUMNS
        )
    }
    droppable_sql = """
        SELECT time_bucket(INTERVAL 5 MINUTE, collected_at), sentiment, count(*) FROM {{scored_messages}}
        SEMI JOIN (SELECT * FROM {{late_messages}} WHERE droppable) USING (msg_partition, msg_offset)
        GROUP BY ALL
    """
    droppable_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            run_sql(sql.expand_subqueries(droppable_sql), input_dir)
        )
    }
    for *key, expected_count, expected_mean in collect_sorted_rows(
        run_sql(sql.load_statement("closed_windows"), input_dir), *WINDOW_COLUMNS
    ):
        actual_count, actual_mean = actual_windows.pop(tuple(key), (0, None))
        assert (
            expected_count - droppable_counts.get(tuple(key), 0)
            <= actual_count
            <= expected_count
        )
        assert actual_count < expected_count or actual_mean == pytest.approx(
            expected_mean, abs=1e-9
        )
    assert not actual_windows
