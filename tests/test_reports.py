"""Tests for report edge cases not covered by the shared tables."""

import math
from collections import Counter
from datetime import timedelta

import pytest

from tests.support import (
    START,
    assert_same_rows,
    at,
    data_dir,
    make_df,
    make_message,
    get_physical_plan,
    collect_sorted_rows,
)
from tidings import schemas
from tidings.operators import (
    archive,
    articles,
    coins,
    evaluation,
    feed_reports,
    prices,
    propagation,
    stories,
    timeseries,
    topic_reports,
)

HOURLY_SCHEMA = (
    "symbol string, hour_start timestamp, n_articles bigint, avg_score double"
)


def make_entries_df(spark, *rows):
    """Build a feed entries DataFrame from (poll_id, source, title, link) tuples."""
    entries = [
        (poll_id, 0, n, source, title, None, link, None, at(poll_id))
        for n, (poll_id, source, title, link) in enumerate(rows)
    ]
    return make_df(spark, entries, schemas.ENTRIES_SCHEMA)


@pytest.mark.parametrize(
    "inline_limit", [100, 1], ids=["inlined aliases", "joined aliases"]
)
def test_coin_symbols_match_whole_terms_and_are_deduplicated(
    spark, aliases, inline_limit
):
    symbols_by_title = {
        "$BTC: Bitcoin and XRP/ETH": ["BTC", "XRP", "ETH"],
        "method ébtc btc2": [],
        "": [],
        None: [],
    }
    tagged_df = coins.with_symbols(
        make_df(spark, [(title,) for title in symbols_by_title], "title string"),
        aliases,
        inline_limit,
    )
    assert dict(tagged_df.collect()) == symbols_by_title


@pytest.mark.parametrize("half_life_hours", [6, 0.01])
def test_decayed_sentiment_is_numerically_stable_across_decades(spark, half_life_hours):
    hours = [-480_000, *range(0, 9000, 37), 9001, 9002]
    rows = [("BTC", at(hours=hour), 1 + hour % 3, math.sin(hour)) for hour in hours]
    expected = []
    for hour in hours:
        weights = [
            (n * 0.5 ** ((hour - event_hour) / half_life_hours), score)
            for event_hour, (_, _, n, score) in zip(hours, rows)
            if event_hour <= hour
        ]
        total = sum(weight for weight, _ in weights)
        expected.append(
            (
                "BTC",
                at(hours=hour),
                total,
                sum(weight * score for weight, score in weights) / total,
            )
        )
    assert_same_rows(
        collect_sorted_rows(
            coins.decayed_sentiment(
                make_df(spark, rows, HOURLY_SCHEMA), timedelta(hours=half_life_hours)
            )
        ),
        expected,
    )


def test_price_reaction_finds_prices_before_and_after_article(
    spark, aliases, many_blocks
):
    articles = [
        (article_id, "btc", "s", "BULLISH", 0.5, at(minutes))
        for article_id, minutes in {
            "a": -61,
            "b": -60,
            "c": 0,
            "d": 60,
            "e": 9000,
        }.items()
    ]
    ticks = [
        (1, "BTC", 10.0, START),
        (2, "BTC", 20.0, START),
        (3, "BTC", 30.0, at(60)),
        (4, "BTC", math.inf, at(61)),
        (5, "ETH", 1.0, at(-999)),
    ]
    reactions = prices.price_reaction(
        make_df(spark, articles, schemas.ARCHIVE_SCHEMA),
        aliases,
        make_df(spark, ticks, schemas.TICKS_SCHEMA),
    )
    assert collect_sorted_rows(
        reactions, "id", "price_before", "price_after", "price_return"
    ) == [
        ("a", None, None, None),
        ("b", None, 20.0, None),
        ("c", 20.0, 30.0, 0.5),
        ("d", 30.0, None, None),
        ("e", 30.0, None, None),
    ]


def test_correlation_is_null_for_constant_series(spark):
    hourly_df = make_df(
        spark, [("BTC", at(hours=hour), 1, 0.1) for hour in range(4)], HOURLY_SCHEMA
    )
    ticks = make_df(
        spark,
        [(hour, "BTC", 1.0 + hour * hour, at(hours=hour)) for hour in range(4)],
        schemas.TICKS_SCHEMA,
    )
    assert collect_sorted_rows(
        prices.lead_lag(hourly_df, prices.hourly_returns(ticks), 0)
    ) == [("BTC", 0, 3, None)]


def test_sentiment_index_covers_full_days_and_looks_back_across_midnight(spark):
    rows = [
        (None, None, None, label, 0.0, timestamp)
        for label, timestamp in [
            ("BULLISH", at(-1)),
            ("BEARISH", at(50)),
            ("BEARISH", None),
        ]
    ]
    index = collect_sorted_rows(
        timeseries.sentiment_index(make_df(spark, rows, schemas.ARCHIVE_SCHEMA))
    )
    assert len(index) == 2 * 288
    assert {
        (START, 0, 1, 1.0),
        (at(50), 1, 2, 0.0),
        (at(55), 0, 1, -1.0),
        (at(110), 0, 0, None),
    } <= set(index)


def test_late_messages_are_detected_across_partitions_with_microsecond_precision(
    spark, many_blocks
):
    timestamps = [
        (at(20), START),
        (at(10), START),
        (at(10, microseconds=-1), START),
        (at(15), at(1)),
        (at(26), at(1)),
        (at(14), at(-1)),
    ]
    messages_df = make_df(
        spark,
        [
            make_message(n, {"collected_at": event_time}, arrival_time, n)
            for n, (event_time, arrival_time) in enumerate(timestamps)
        ],
        schemas.MESSAGES_SCHEMA,
    )
    assert collect_sorted_rows(
        topic_reports.late_messages(messages_df),
        "msg_offset",
        "high_water",
        "droppable",
    ) == [
        (2, at(20), True),
        (3, at(26), False),
    ]


def test_reverted_title_creates_new_version(spark, many_blocks):
    entries = make_entries_df(
        spark,
        (0, "s", "a", "l"),
        (1, "s", "a", "l"),
        (2, "s", None, "l"),
        (3, "s", "a", "l"),
        (4, "s", "x", ""),
    )
    assert collect_sorted_rows(stories.headline_history(entries.union(entries))) == [
        ("s", "l", 1, "a", START, at(2), 2),
        ("s", "l", 2, "", at(2), at(3), 1),
        ("s", "l", 3, "a", at(3), None, 1),
    ]


def test_stories_cluster_transitively_on_nonblank_titles_and_links(spark):
    connected_rows = [(0, "s", f"t{(n + 1) // 2}", f"l{n // 2}") for n in range(30)]
    isolated_rows = [
        (0, "s", None, "x"),
        (0, "s", "", "y"),
        (0, "s", "y!", None),
        (0, "s", "l0", "t0"),
    ]
    actual = collect_sorted_rows(
        stories.story_clusters(make_entries_df(spark, *connected_rows, *isolated_rows))
    )
    assert Counter(size for _, _, size in actual) == {30: 30, 1: 4}
    cluster_rows = [row for row in actual if row[2] == 30]
    assert {story_id for _, story_id, _ in cluster_rows} == {
        min(article_id for article_id, _, _ in cluster_rows)
    }


def test_first_per_story_selects_earliest_relevant_article(spark):
    rows = [
        (0, "s", "off topic", "1"),
        (1, "s", "btc up", "1"),
        (2, "t", "btc up", "2"),
        (3, "s", "eth", "3"),
    ]
    entries = make_entries_df(spark, *rows)
    first_articles = stories.first_per_story(
        articles.first_sightings(entries), stories.story_clusters(entries)
    )
    assert collect_sorted_rows(first_articles, "poll_id", "title") == [
        (1, "btc up"),
        (3, "eth"),
    ]


def test_longer_watermark_delay_drops_fewer_messages(spark, many_blocks):
    event_times = [at(20), at(14), at(9), at(4), None]
    messages = [
        make_message(n, {"collected_at": event_time}, at(21))
        for n, event_time in enumerate(event_times)
    ]
    sweep = topic_reports.lateness_sweep(
        make_df(spark, messages, schemas.MESSAGES_SCHEMA), [0, 5, 10, 16]
    )
    assert collect_sorted_rows(sweep) == [
        (0, 4, 3, 0.75),
        (5, 4, 3, 0.75),
        (10, 4, 2, 0.5),
        (16, 4, 0, 0.0),
    ]


def test_partition_health_reports_offset_gaps_and_invalid_and_delayed_messages(spark):
    messages = [
        make_message(3, {"collected_at": START}, at(10)),
        make_message(7, {"collected_at": START}, at(11)),
        make_message(8, None),
        make_message(0, {}, partition=1),
    ]
    health = topic_reports.partition_health(
        make_df(spark, messages, schemas.MESSAGES_SCHEMA)
    )
    assert collect_sorted_rows(health) == [
        (0, 3, 3, 1, 1, at(11), 0.75),
        (1, 1, 0, 0, 0, START, 0.25),
    ]


def test_reader_agreement_compares_ratings_of_same_article(spark):
    rows = [
        ("a", "BULLISH"),
        ("a", "BULLISH"),
        ("a", "BEARISH"),
        ("a", None),
        ("b", "BULLISH"),
        ("c", "NEUTRAL"),
    ]
    ratings = make_df(
        spark,
        [{"id": article_id, "rating": rating} for article_id, rating in rows],
        schemas.RATINGS_SCHEMA,
    )
    expected = [("BEARISH", 1, 1, 0.0), ("BULLISH", 3, 2, 0.5), ("NEUTRAL", 1, 0, None)]
    assert collect_sorted_rows(evaluation.reader_agreement(ratings)) == expected


def test_removing_keyword_loses_only_exclusive_matches(spark):
    rows = [
        ("BTC and ETH", True),
        ("a method", False),
        ("eth", True),
        ("btc", None),
        (None, True),
    ]
    ratings = make_df(
        spark,
        [{"title": title, "relevant": is_relevant} for title, is_relevant in rows],
        schemas.RATINGS_SCHEMA,
    )
    expected = [("btc", 1, 1.0, 0, 0), ("eth", 3, 2 / 3, 1, 1), ("xrp", 0, None, 0, 0)]
    assert (
        collect_sorted_rows(
            evaluation.keyword_precision(ratings, ["btc", "eth", "xrp"])
        )
        == expected
    )


def test_feed_overlap_counts_neither_feed_as_first_on_tie(spark):
    entries = make_entries_df(
        spark,
        (0, "b", "t", "1"),
        (0, "a", "t", "1"),
        (1, "c", "t", "1"),
        (5, "a", "t", "2"),
        (0, "c", None, None),
        (0, "a", "", ""),
    )
    assert collect_sorted_rows(feed_reports.feed_overlap(entries)) == [
        ("a", "b", 1, 0.5, 0, 0),
        ("a", "c", 1, 0.5, 1, 0),
        ("b", "c", 1, 1.0, 1, 0),
    ]


def test_evaluations_without_ratings_return_zero_count_rows(spark, scorer):
    ratings = make_df(
        spark, [(1, "a", "good", None, "s", None, True)], schemas.RATINGS_SCHEMA
    )
    assert (
        collect_sorted_rows(
            evaluation.confusion_matrix(ratings, scorer), "n_rows", "share_of_rating"
        )
        == [(0, None)] * 9
    )
    sweep = collect_sorted_rows(evaluation.threshold_sweep(ratings, scorer))
    assert sweep == [(pct, 0, 0, 0, None, pct == 1) for pct in range(1, 100)]


@pytest.mark.parametrize("broadcast_terms", [100, 0], ids=["broadcast", "shuffled"])
def test_valences_propagate_through_title_co_occurrence(
    spark, lexicon, broadcast_terms
):
    titles = ["Good moon moon", "Good moon moon", "moon very dust", "...", None]
    archive_df = make_df(
        spark,
        [(None, title, None, "NEUTRAL", 0.0, None) for title in titles],
        schemas.ARCHIVE_SCHEMA,
    )
    candidates_df = propagation.expand_lexicon(archive_df, lexicon, 2, broadcast_terms)
    assert_same_rows(
        collect_sorted_rows(candidates_df),
        [("dust", 1, 0.5 / 3), ("moon", 2, (1.25 + 0.5 / 3) / 2)],
    )


def test_top_n_reports_apply_partial_limit_before_shuffle(spark):
    archive_df = spark.read.parquet(f"{data_dir('sf0.001')}/sentiment_archive.parquet")
    for report in (archive.top_headlines, archive.trending_terms):
        assert any(
            "WindowGroupLimit" in line and "Partial" in line
            for line in get_physical_plan(report(archive_df)).splitlines()
        )
