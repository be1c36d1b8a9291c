import hashlib

import pytest

from tests.support import (
    ALIASES,
    LEXICON,
    at,
    data_dir,
    append_parquet_file,
    make_message,
    collect_sorted_rows,
)
from tidings import cli, schemas, settings
from tidings.jobs.archive import CleanArchive
from tidings.jobs.totals import WindowTotals
from tidings.plans.collection import published_articles
from tidings.sources.topics import FolderTopic
from tidings.streaming import dashboards, signals
from tidings.streaming.scorer import ArticleDeduplicator
from tidings.streaming.service import CollectorService
from tidings.streaming.watching import WATCHER_JOBS

pytestmark = pytest.mark.usefixtures("few_state_stores")


def test_end_to_end_from_feed_to_clean_archive(spark, tmp_path, capsys):
    # Synthetic feed and lexicons.
    (tmp_path / "feed.xml").write_text(
        "<rss><item><title>Bitcoin soars</title></item><item><title>Rain</title></item></rss>"
    )
    (tmp_path / "words.tsv").write_text("soars\t2.0\n")
    (tmp_path / "other.tsv").write_text("soars\t-2.0\n")
    root = str(tmp_path / "out")
    clean_root = str(tmp_path / "clean")
    topic_args = ["--topic", str(tmp_path / "topic")]
    feed_args = ["--feed", (tmp_path / "feed.xml").as_uri(), "--allow-files"]
    cli.main(
        [
            "run",
            "--once",
            "--root",
            root,
            *topic_args,
            *feed_args,
            "--lexicon",
            str(tmp_path / "words.tsv"),
        ]
    )
    cli.main(["collect", "--once", "--root", root, *topic_args, *feed_args])
    assert "Bitcoin soars" in capsys.readouterr().out
    archive_df = spark.read.schema(schemas.ARCHIVE_SCHEMA).parquet(f"{root}/sentiment")
    assert collect_sorted_rows(archive_df, "title", "sentiment") == [
        ("Bitcoin soars", "BULLISH")
    ]
    cli.main(["compact", "--root", clean_root, "--archive", f"{root}/sentiment"])
    cli.main(
        [
            "backfill",
            "--root",
            clean_root,
            *topic_args,
            "--lexicon",
            str(tmp_path / "other.tsv"),
        ]
    )
    assert collect_sorted_rows(
        CleanArchive(spark, clean_root).table.read(), "title", "sentiment"
    ) == [("Bitcoin soars", "BEARISH")]


def test_collect_supports_forgiving_reader_and_max_bytes(spark, tmp_path):
    # Synthetic feeds, deliberately truncated.
    (tmp_path / "cut.xml").write_text(
        "<rss><item><title>Bitcoin <b>soars</b></title><desc"
    )
    (tmp_path / "large.xml").write_text(
        f"<rss><item><title>Ethereum</title>{' ' * 100}"
    )
    feed_args = [
        arg
        for name in ("cut", "large")
        for arg in ("--feed", (tmp_path / f"{name}.xml").as_uri())
    ]
    topic = str(tmp_path / "topic")
    options = ["--reader", "forgiving", "--max-bytes", "99", "--allow-files"]
    cli.main(
        [
            "collect",
            "--once",
            "--root",
            str(tmp_path / "out"),
            "--topic",
            topic,
            *feed_args,
            *options,
        ]
    )
    assert collect_sorted_rows(
        published_articles(FolderTopic(spark, topic)), "title"
    ) == [("Bitcoin soars",)]


def test_new_collector_skips_previously_sent_ids(spark, tmp_path):
    # Synthetic feed in which one article has already been sent.
    (tmp_path / "feed").write_text(
        "<rss><item><title>btc a</title></item><item><title>btc b</title></item>"
    )
    append_parquet_file(
        tmp_path / "sent",
        [(hashlib.md5(b"btc a").hexdigest(), at(0))],
        schemas.SENT_IDS_SCHEMA,
    )
    topic = str(tmp_path / "topic")
    feed_args = ["--feed", (tmp_path / "feed").as_uri(), "--allow-files"]
    sent_ids_args = ["--sent-ids", str(tmp_path / "sent")]
    cli.main(
        [
            "collect",
            "--once",
            "--root",
            str(tmp_path / "out"),
            "--topic",
            topic,
            *feed_args,
            *sent_ids_args,
        ]
    )
    assert collect_sorted_rows(
        published_articles(FolderTopic(spark, topic)), "title"
    ) == [("btc b",)]


def test_collect_falls_back_to_default_feeds(spark, tmp_path, monkeypatch):
    started_jobs = []
    monkeypatch.setattr(CollectorService, "once", lambda job: started_jobs.append(job))
    cli.main(
        [
            "collect",
            "--once",
            "--root",
            str(tmp_path),
            "--topic",
            str(tmp_path / "topic"),
        ]
    )
    assert collect_sorted_rows(started_jobs[0].source) == list(
        enumerate(settings.DEFAULT_FEEDS)
    )


@pytest.fixture
def scored_topic(tmp_path):
    """Return CLI options for a topic of synthetic bearish articles on one coin from three feeds, plus one retry."""
    articles = [
        {
            "id": name,
            "title": "Bitcoin crash",
            "source": name,
            "collected_at": at(minute),
        }
        for minute, name in enumerate("abcc")
    ]
    append_parquet_file(
        tmp_path / "topic",
        [make_message(n, article) for n, article in enumerate(articles)],
        schemas.MESSAGES_SCHEMA,
    )
    append_parquet_file(tmp_path / "words", LEXICON, schemas.LEXICON_SCHEMA)
    return [
        "--topic",
        str(tmp_path / "topic"),
        "--lexicon",
        str(tmp_path / "words"),
        "--start",
        "earliest",
    ]


def test_all_watchers_run_on_one_topic(spark, tmp_path, scored_topic):
    append_parquet_file(tmp_path / "aliases", ALIASES, schemas.ALIASES_SCHEMA)
    append_parquet_file(
        tmp_path / "ticks", [(1, "BTC", 9.0, at(1))], schemas.TICKS_SCHEMA
    )
    root = str(tmp_path / "out")
    alert_topic = str(tmp_path / "alerts")
    coin_args = [
        "--aliases",
        str(tmp_path / "aliases"),
        "--ticks",
        str(tmp_path / "ticks"),
    ]
    cli.main(
        [
            "watch",
            *WATCHER_JOBS,
            "--once",
            "--root",
            root,
            *scored_topic,
            *coin_args,
            "--alert-topic",
            alert_topic,
        ]
    )
    assert collect_sorted_rows(ArticleDeduplicator(spark, root).table.read(), "id") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert collect_sorted_rows(
        dashboards.LiveWindows(spark, root).table.read(), "n_articles"
    ) == [(4,)]
    assert collect_sorted_rows(
        dashboards.PriceBars(spark, root).table.read(), "n_articles", "n_ticks"
    ) == [(4, 1)]
    assert collect_sorted_rows(
        signals.SentimentReversalDetector(spark, root).table.read(), "signal", "id"
    ) == [("BEARISH", "c")]
    active_alerts_df = signals.BearishAlerts(
        spark, root, FolderTopic(spark, alert_topic)
    ).read()
    assert collect_sorted_rows(active_alerts_df, "symbol", "n_sources") == [("BTC", 3)]


def test_no_watcher_starts_when_required_input_is_missing(
    spark, tmp_path, scored_topic
):
    with pytest.raises(ValueError, match="flips needs aliases"):
        cli.main(
            [
                "watch",
                "live_windows",
                "flips",
                "--root",
                str(tmp_path / "out"),
                *scored_topic,
            ]
        )
    assert not spark.streams.active


def test_scores_topic_with_trained_model(spark, tmp_path, scored_topic):
    topic_args = scored_topic[:2]
    model_path = str(tmp_path / "model")
    root = str(tmp_path / "out")
    ratings_path = f"{data_dir('sf0.01')}/rated_articles.parquet"
    cli.main(["train", "sentiment", "--ratings", ratings_path, "--root", model_path])
    options = ["--once", "--start", "earliest", "--no-monitor", "--no-windows"]
    cli.main(
        [
            "score",
            *options,
            "--root",
            root,
            *topic_args,
            "--sentiment-model",
            model_path,
        ]
    )
    assert spark.read.parquet(f"{root}/sentiment").dropna().count() == 4


def test_score_accepts_phrase_lists_and_scorer_files(spark, tmp_path, scored_topic):
    (tmp_path / "phrases.tsv").write_text("Bitcoin crash\tword\t2\nwhether or not\n")
    base_args = ["score", "--once", "--no-monitor", "--no-windows"]
    phrase_args = [*scored_topic, "--phrases", str(tmp_path / "phrases.tsv")]
    scorer_args = [
        *scored_topic[:2],
        "--start",
        "earliest",
        "--scorer",
        "tidings.operators.custom_scoring:word_balance",
    ]
    scorer_args += ["--scorer-file", str(tmp_path / "words" / "00000.parquet")]
    for options, label in ((phrase_args, "BULLISH"), (scorer_args, "BEARISH")):
        cli.main([*base_args, "--root", str(tmp_path / label), *options])
        assert (
            collect_sorted_rows(
                spark.read.parquet(str(tmp_path / label / "sentiment")), "sentiment"
            )
            == [(label,)] * 4
        )


def test_validate_reports_missing_fields(spark, tmp_path, scored_topic, caplog):
    cli.main(["validate", "--root", str(tmp_path / "out"), *scored_topic[:2]])
    assert "{'missing_field': 4}" in caplog.text


def test_publish_and_totals_are_idempotent(spark, tmp_path, capsys):
    append_parquet_file(
        tmp_path / "entries",
        [(0, 0, 0, "s", "btc good", None, "l", None, at(1))],
        schemas.ENTRIES_SCHEMA,
    )
    append_parquet_file(
        tmp_path / "archive",
        [("old", "t", "s", "BULLISH", 0.5, at(2))],
        schemas.ARCHIVE_SCHEMA,
    )
    append_parquet_file(tmp_path / "words", LEXICON, schemas.LEXICON_SCHEMA)
    common_args = ["--root", str(tmp_path / "out"), "--topic", str(tmp_path / "topic")]
    scoring_args = [
        "--archive",
        str(tmp_path / "archive"),
        "--lexicon",
        str(tmp_path / "words"),
    ]
    for _ in range(2):
        cli.main(["publish", *common_args, "--entries", str(tmp_path / "entries")])
        cli.main(["totals", *common_args, *scoring_args])
    assert capsys.readouterr().out.splitlines() == [
        "published 1 articles",
        "published 0 articles",
    ]
    assert collect_sorted_rows(
        WindowTotals(spark, str(tmp_path / "out")).read(), "n_articles", "n_added"
    ) == [(2, 1)]


def test_queries_can_be_listed_and_run(spark, tmp_path, capsys):
    cli.main(["list"])
    assert "window_sentiment: The five-minute" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "window_sentiment",
            "--data",
            data_dir("sf0.001"),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0


@pytest.mark.parametrize(
    "arguments",
    [
        ["score", "--topic", "t", "--lexicon", "l"],
        ["score", "--topic", "t", "--root", "r"],
    ],
)
def test_score_requires_root_and_lexicon(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
