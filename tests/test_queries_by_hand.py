"""Test built-in queries on small synthetic inputs against hand-computed results."""

import hashlib
import math
from datetime import date

import pytest

from tests.support import (
    ALIASES,
    LEXICON,
    START,
    assert_same_rows,
    at,
    append_parquet_file,
    make_message,
    collect_sorted_rows,
)
from tidings.plans.registry import named_queries
from tidings.sources.datasets import TABLE_SCHEMAS

DAY_1 = date(2025, 3, 16)
DAY_2 = date(2025, 3, 17)
UP, DOWN, FLAT = "BULLISH", "BEARISH", "NEUTRAL"


@pytest.fixture
def run(spark, tmp_path):
    """Run a query over the given tables. Other tables are empty, except the lexicon and aliases."""

    def run_query(name, *columns, **tables):
        input_dir = tmp_path / name
        for table, schema in TABLE_SCHEMAS.items():
            rows = ({"lexicon": LEXICON, "coin_aliases": ALIASES} | tables).get(
                table, []
            )
            append_parquet_file(input_dir / f"{table}.parquet", rows, schema)
        return collect_sorted_rows(
            named_queries()[name](spark, str(input_dir)), *columns
        )

    return run_query


def entry(poll_id, source, title, link=None, summary=None, published=None, entry_pos=0):
    return (
        poll_id,
        ord(source),
        entry_pos,
        source,
        title,
        summary,
        link,
        published,
        at(poll_id),
    )


def fetch(poll_id, n_items=None, error=None, source="a"):
    body = (
        None
        if n_items is None
        else f"<rss>{'<item><title>t</title></item>' * n_items}</rss>"
    )
    return (poll_id, ord(source), source, body, error, at(poll_id))


def archived(title="t", sentiment=UP, score=0.5, when=START, source="s", article=None):
    return (article, title, source, sentiment, score, when)


def compound(valence):
    return round(valence / math.sqrt(valence**2 + 15), 4)


def test_union_deduplicates_fetches_but_not_entries(run):
    entries = [entry(1, "a", " x ")] * 2
    fetches = [fetch(2, 1)] * 2
    rows = run(
        "union_feed_sightings",
        "origin",
        "title",
        "link",
        feed_entries=entries,
        feed_snapshots=fetches,
    )
    assert rows == [
        ("entries", " x ", ""),
        ("entries", " x ", ""),
        ("snapshots", "t", ""),
    ]


def test_article_lifetimes_report_edits_and_id_collisions(run):
    entries = [
        entry(1, "b", "ab", "c"),
        entry(1, "b", "ab", "c"),
        entry(2, "a", "a", "bc", ""),
        entry(5, "a", "abc", None, "new"),
    ]
    assert run("article_lifetimes", feed_entries=entries) == [
        (hashlib.md5(b"abc").hexdigest(), at(1), at(5), "b", 3, 2, 2, True)
    ]


def test_feed_health_counts_only_configured_feeds_and_entries_from_successful_fetches(
    run,
):
    fetches = [
        fetch(1, 2),
        fetch(1, 2),
        fetch(2, 0),
        fetch(3, 5, "timeout"),
        fetch(4),
        fetch(1, 1, source="z"),
    ]
    assert run(
        "feed_health", feeds=[(ord("a"), "a"), (0, "never")], feed_snapshots=fetches
    ) == [
        (0, "never", 0, 0, 0, 0, None, None),
        (ord("a"), "a", 4, 1, 2, 2, 0.25, at(1)),
    ]


def test_outage_ends_at_first_fetch_without_error(run):
    fetches = [
        fetch(1, 1, "x"),
        fetch(90, error="x"),
        fetch(90, error="x"),
        fetch(91),
        fetch(92, error="x"),
    ]
    assert run("feed_outages", feed_snapshots=[*fetches, fetch(1, 1, source="b")]) == [
        ("a", 1, at(1), at(90), 2, at(91)),
        ("a", 2, at(92), at(92), 1, None),
    ]


def test_feed_turnover_counts_reappearing_article_as_added(run):
    titles_by_poll = {1: "xyy", 4: "yz", 9: "x"}
    entries = [
        entry(poll_id, "a", title, entry_pos=n)
        for poll_id, titles in titles_by_poll.items()
        for n, title in enumerate(titles)
    ]
    assert [
        row[:1] + row[2:] for row in run("feed_turnover", feed_entries=entries)
    ] == [
        (1, None, 2, None, None, None),
        (4, 1, 2, 1, 1, False),
        (9, 4, 1, 1, 2, True),
    ]


def test_publication_delay_parses_rfc_822_and_iso_8601_dates(run):
    dates = [
        "Xxx, 16 Mar 2025 01:00:00 +0100",
        "2025-03-16T00:00:30Z",
        "2025-03-16T00:02:00+00:00",
        "2025-02-30T00:00:00Z",
        "today",
    ]
    entries = [
        entry(1, "a", f"btc {n}", published=text, entry_pos=n)
        for n, text in enumerate(dates)
    ]
    assert run("publication_delay", feed_entries=[*entries, entry(1, "b", "btc")]) == [
        ("a", 5, 3, 1, 30, 60),
        ("b", 1, 0, 0, None, None),
    ]


def test_influence_rank_counts_each_follower_once_per_article(run):
    entries = [
        entry(1, "a", "x"),
        entry(2, "b", "x"),
        entry(3, "b", "x"),
        entry(4, "b", None),
        entry(5, "a", "", ""),
    ]
    assert run("feed_influence_rank", feed_entries=entries) == [
        ("a", 1, pytest.approx(1.85 / 2.85)),
        ("b", 0, pytest.approx(1 / 2.85)),
    ]


def test_distinguishes_retries_from_republished_articles(run):
    payloads = [{"id": "a", "source": "s"}] * 3 + [{"id": "a"}, {"id": "A"}, {}, {}]
    messages = [make_message(n, payload, at(n)) for n, payload in enumerate(payloads)]
    assert run("republished_articles", news_messages=messages) == [
        ("a", 4, 2, 1, 1, at(0), at(3))
    ]


def test_reconciliation_assigns_first_matching_status(run):
    rows = run(
        "reconcile_article_ids",
        published_ids=[(article_id, START) for article_id in "aacd"],
        news_messages=[
            make_message(0, {"id": "b"}),
            make_message(1, {"id": "c"}),
            make_message(2, None),
        ],
        sentiment_archive=[
            archived(article=article_id) for article_id in ("a", "a", "b", None)
        ],
    )
    assert rows == [
        ("a", 2, 0, 2, "doubled"),
        ("b", 0, 1, 1, "archived"),
        ("c", 1, 1, 0, "pending"),
        ("d", 1, 0, 0, "lost"),
    ]


def test_applies_only_latest_edit_per_token(run):
    lexicon = [(token, "word", 1.0) for token in "abcd"]
    edits = [
        (9, "a", "word", 1.0),
        (1, "a", None, None),
        (2, "b", "word", None),
        (3, "c", "negator", -0.74),
    ]
    edits += [(4, "e", "word", 2.0), (5, "f", None, 1.0)]
    assert run(
        "apply_lexicon_edits",
        "token",
        "kind",
        "change",
        lexicon=lexicon,
        lexicon_edits=edits,
    ) == [
        ("a", "word", "same"),
        ("c", "negator", "changed"),
        ("d", "word", "same"),
        ("e", "word", "added"),
    ]


def test_rescoring_applies_negator_and_word_edits(run):
    messages = [
        make_message(n, {"title": title})
        for n, title in enumerate(["not good", "great", "bad", "not now"])
    ]
    edits = [(1, "not", None, None), (2, "great", "word", 1.0)]
    columns = ("msg_offset", "old_score", "new_score", "label_changed")
    assert run(
        "rescore_after_edits", *columns, news_messages=messages, lexicon_edits=edits
    ) == [
        (0, pytest.approx(compound(-1.48)), pytest.approx(compound(2)), True),
        (1, pytest.approx(compound(3)), pytest.approx(compound(1)), False),
    ]


def test_word_impact_reports_sign_reversals_separately(run):
    messages = [
        make_message(0, {"title": "good and good"}),
        make_message(1, {"title": "not good"}),
    ]
    lexicon = [
        ("good", "word", 2.0),
        ("unused", "word", -1.0),
        ("not", "negator", -0.74),
    ]
    rows = run("lexicon_word_impact", news_messages=messages, lexicon=lexicon)
    assert_same_rows(
        rows, [("good", 3, 2, 1, 4.0, -1.48), ("unused", 0, 0, 0, 0.0, 0.0)]
    )


def make_rating_rows(*ratings):
    return [
        (n, "id", title, None, "s", rating, None)
        for n, (title, rating) in enumerate(ratings)
    ]


def test_lexicon_gap_requires_unknown_token_in_three_rated_rows(run):
    ratings = make_rating_rows(
        ("Moon moon very rare", UP),
        ("moon! very rare", UP),
        ("moon very", DOWN),
        ("moon", FLAT),
        ("rare", None),
    )
    assert run("lexicon_gaps", rated_articles=ratings) == [("moon", 4, 2, 1, 0.25)]


def test_confusion_matrix_and_threshold_sweep(run):
    ratings = make_rating_rows(
        ("good", UP), ("gains", FLAT), ("bad", UP), ("good", None)
    )
    confusion = {
        row[:2]: row[2:] for row in run("scorer_confusion", rated_articles=ratings)
    }
    assert (
        len(confusion) == 9
        and confusion[UP, UP] == (1, 0.5, 0.5)
        and confusion[FLAT, UP] == (1, 1.0, 0.5)
    )
    assert confusion[DOWN, DOWN] == (0, None, 0.0) and confusion[UP, FLAT] == (
        0,
        0.0,
        None,
    )
    # The three scores are 0.4588, 0.3612 and -0.5423.
    sweep = {row[0]: row[1:] for row in run("threshold_sweep", rated_articles=ratings)}
    assert [sweep[percent][:3] for percent in (36, 37, 46, 55)] == [
        (2, 1, 0),
        (1, 1, 1),
        (0, 1, 2),
        (0, 0, 3),
    ]
    assert [percent for percent, row in sweep.items() if row[4]] == [37]


def test_text_variants_score_different_parts_of_summary(run):
    summary = f"good <a {'x' * 480}> filler words here terrible"
    assert run(
        "text_choice_effect", feed_entries=[entry(1, "a", "btc", summary=summary)]
    ) == [
        ("no_markup", UP, DOWN, 1),
        ("title_only", UP, FLAT, 1),
        ("uncut", UP, DOWN, 1),
    ]


def test_rollup_distinct_id_counts_are_not_additive(run):
    rows = [
        archived(article="a"),
        archived("t", DOWN, -0.25, at(days=1), None, "a"),
        archived(when=None),
    ]
    columns = ("level", "day", "source", "n_articles", "n_ids", "avg_score")
    assert run("sentiment_rollup", *columns, sentiment_archive=rows) == [
        ("all", None, None, 2, 1, 0.125),
        ("day", DAY_1, None, 1, 1, 0.5),
        ("day", DAY_2, None, 1, 1, -0.25),
        ("day_source", DAY_1, "s", 1, 1, 0.5),
        ("day_source", DAY_2, "", 1, 1, -0.25),
        ("source", None, "", 1, 1, -0.25),
        ("source", None, "s", 1, 1, 0.5),
    ]


def test_bias_is_measured_against_other_sources_in_the_same_hour(run):
    scores = [
        ("a", 0.5, 0),
        ("a", 0.25, 59),
        ("b", -0.25, 30),
        ("a", 0.75, 60),
        ("c", 0.5, 200),
        (None, 1.0, 0),
    ]
    rows = [
        archived(score=score, when=at(minute), source=source)
        for source, score, minute in scores
    ]
    assert_same_rows(
        run("source_bias", sentiment_archive=rows),
        [("a", 3, 0.5, 2, 0.625), ("b", 1, -0.25, 1, -0.625), ("c", 1, 0.5, 0, None)],
    )


def test_top_headlines_break_ties_by_time_and_id(run):
    rows = [
        archived(article=article_id, when=at(article_id < "k"))
        for article_id in "abcdefghijkl"
    ]
    rows += [
        archived("t", DOWN, score, article=str(score)) for score in (-0.25, -0.5)
    ] + [archived("t", FLAT, article="n")]
    assert run("top_headlines", "sentiment", "place", "id", sentiment_archive=rows) == [
        (DOWN, 1, "-0.5"),
        (DOWN, 2, "-0.25"),
        *((UP, rank, article_id) for rank, article_id in enumerate("klabcdefgh", 1)),
    ]


def test_trending_terms_compare_against_previous_calendar_day(run):
    rows = [
        archived("Old old"),
        *[archived("old new", when=at(days=1))] * 2,
        archived("old", when=at(days=3)),
    ]
    assert_same_rows(
        run(
            "trending_terms",
            "day",
            "place",
            "term",
            "n_previous",
            "growth",
            sentiment_archive=rows,
        ),
        [
            (DAY_1, 1, "old", 0, 1.2),
            (DAY_2, 1, "new", 0, 1.4),
            (DAY_2, 2, "old", 1, 7 / 6),
            (date(2025, 3, 19), 1, "old", 0, 1.2),
        ],
    )


def test_volume_spike_requires_three_articles_and_nonzero_six_hour_baseline(run):
    minutes = [0] * 3 + [360] * 3 + [400] * 2 + [765] * 9
    rows = run(
        "news_volume_spikes",
        sentiment_archive=[archived(when=at(minute)) for minute in minutes],
    )
    assert rows == [(at(360), 3, 3, 72.0, 0.5)]


def test_sentiment_regime_spans_hours_without_articles(run):
    hourly_labels = [(0, UP), (0, FLAT), (5, UP), (6, UP), (6, DOWN)]
    rows = [
        archived("BTC bitcoin", label, when=at(hours=hour))
        for hour, label in hourly_labels
    ]
    assert run("sentiment_regimes", sentiment_archive=rows) == [
        ("BTC", START, at(hours=6), UP, None, 2, 3),
        ("BTC", at(hours=6), at(hours=7), FLAT, UP, 1, 2),
    ]


def test_co_mentions_do_not_pair_aliases_of_same_coin(run):
    titles = ["eth and btc", "bitcoin (BTC)", "ether", "xrp", "weather", None]
    rows = [archived(title, when=None) for title in titles]
    assert run("coin_co_mentions", sentiment_archive=rows) == [
        ("BTC", "ETH", 1, 1.0, 0.5)
    ]


def test_hit_rate_counts_unchanged_price_as_miss(run):
    ticks = [
        (1, "BTC", 100.0, START),
        (2, "BTC", 110.0, at(30)),
        (3, "ETH", 5.0, START),
        (4, "ETH", 5.0, at(30)),
    ]
    articles = [
        ("a", "btc eth", UP),
        ("b", "btc", DOWN),
        ("c", "xrp", UP),
        ("d", "btc", FLAT),
    ]
    rows = [
        archived(title, label, when=at(1), article=article_id)
        for article_id, title, label in articles
    ]
    assert_same_rows(
        run("signal_hit_rate", sentiment_archive=rows, price_ticks=ticks),
        [("s", DOWN, 1, 0, 0.0, 0.1), ("s", UP, 2, 1, 0.5, 0.05)],
    )


def test_backtest_holds_position_across_tick_gaps_and_deducts_fees(run):
    quotes = [
        (2, "BTC", 999.0, 1),
        (1, "BTC", 100.0, 1),
        (0, "BTC", -1.0, 1),
        (3, "BTC", 110.0, 5),
        (4, "BTC", 121.0, 6),
    ]
    tables = {
        "price_ticks": [
            (*tick, at(hours=hour)) for *tick, hour in [*quotes, (5, "btc", 1.0, 1)]
        ],
        "sentiment_archive": [
            archived("btc", label, when=at(hours=hour))
            for hour, label in ((0, UP), (4, DOWN), (6, UP))
        ],
    }
    assert_same_rows(
        run("backtest_sentiment_signal", **tables),
        [
            ("BTC", at(hours=1), 100.0, 1, -0.001, 0.999, 1.0),
            ("BTC", at(hours=5), 110.0, -1, 0.098, 1.097, 1.1),
            ("BTC", at(hours=6), 121.0, 0, -0.101, 0.996, 1.21),
        ],
    )
    assert_same_rows(
        run("backtest_summary", **tables), [("BTC", 3, 0.996, 1.21, 0.101)]
    )
