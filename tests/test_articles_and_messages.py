import hashlib
import json

import pytest
from pyspark.sql import functions as F

from tests.support import (
    START,
    at,
    make_df,
    make_message,
    get_physical_plan,
    collect_sorted_rows,
)
from tidings import schemas
from tidings.functions import times
from tidings.operators import articles, collector_reports, messages
from tidings.operators.articles import SelectionConfig


def md5(content):
    return hashlib.md5(content.encode()).hexdigest()


def sightings(spark, *rows):
    """Build feed entries from (poll, feed, title, summary, link) tuples, giving each a unique position."""
    entries = [
        (poll, feed, position, f"feed{feed}", *fields, None, at(poll))
        for position, (poll, feed, *fields) in enumerate(rows)
    ]
    return make_df(spark, entries, schemas.ENTRIES_SCHEMA)


def published(entries_df, config=SelectionConfig()):
    return articles.as_articles(articles.first_sightings(entries_df, config))


def test_keywords_match_substrings_but_not_across_fields(spark):
    entries_df = sightings(
        spark,
        (0, 0, "BITCOIN", None, "a"),
        (0, 0, "New method", "Ethereum", "b"),
        (0, 0, "bit", "coin", "c"),
        (0, 0, None, None, "d"),
    )
    assert collect_sorted_rows(
        articles.matched_keywords(entries_df), "title", "keywords"
    ) == [
        ("BITCOIN", "bitcoin"),
        ("New method", "eth,ethereum"),
    ]


def test_keywords_are_configurable_and_matched_literally(spark):
    entries_df = sightings(
        spark,
        (0, 0, "C++ rises", "abcdef", "a"),
        (0, 0, "cxx", None, "b"),
        (0, 0, "abc++", None, "c"),
    )
    assert collect_sorted_rows(
        published(entries_df, SelectionConfig(["C++"], 2)), "title", "summary"
    ) == [
        ("C++ rises", "ab"),
        ("abc++", ""),
    ]
    assert collect_sorted_rows(
        collector_reports.keyword_hits(entries_df, ["C++", "zzz"])
    ) == [
        ("c++", 2, 2, 1),
        ("zzz", 0, 0, 0),
    ]
    assert published(entries_df, SelectionConfig([])).isEmpty()


def test_summary_is_truncated_by_code_points_after_keyword_filter(spark):
    entries_df = sightings(spark, (0, 0, "t", "🚀" * 500 + "btc", "a"))
    assert collect_sorted_rows(published(entries_df), "summary") == [("🚀" * 500,)]
    assert collect_sorted_rows(collector_reports.ingest_funnel(entries_df)) == [
        ("feed0", 1, 1, 1, 1, 1)
    ]


def test_deduplication_keeps_earliest_relevant_entry_per_id(spark):
    entries_df = sightings(
        spark,
        (2, 0, "ab", "btc later", "c"),
        (1, 2, "ab", "btc other feed", "c"),
        (1, 1, "a", "btc first", "bc"),
        (0, 0, "ab", "off topic", "c"),
        (3, 0, None, "btc", None),
    )
    assert collect_sorted_rows(published(entries_df)) == [
        (
            md5("abc"),
            "a",
            "btc first",
            "bc",
            "feed1",
            "",
            "2025-03-16T00:01:00.000000+00:00",
        ),
        (md5(""), "", "btc", "", "feed0", "", "2025-03-16T00:03:00.000000+00:00"),
    ]
    assert collect_sorted_rows(
        collector_reports.poll_counts(entries_df), "poll_id", "n_published"
    ) == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
    ]


def test_messages_are_unkeyed_unescaped_json_with_article_fields(spark):
    encoded_df = messages.encode(
        published(sightings(spark, (0, 0, 'é "btc"', None, "l")))
    )
    assert encoded_df.columns == ["value"]
    value = bytes(encoded_df.first().value)
    assert "é".encode() in value
    assert tuple(json.loads(value)) == schemas.ARTICLE_COLUMNS


def test_articles_round_trip_through_json(spark):
    titles = ['btc \\ " \n \x00  ', "btc 🚀 İ", "btc " + "x" * 40_000]
    articles_df = published(
        sightings(spark, *((0, 0, title, None, None) for title in titles))
    )
    parsed_df = messages.read_fields(
        messages.encode(articles_df).select(F.col("value").alias("msg_value"))
    )
    assert collect_sorted_rows(
        parsed_df, *schemas.ARTICLE_COLUMNS
    ) == collect_sorted_rows(articles_df)


def test_malformed_messages_are_retained_with_unreadable_status(spark):
    # Intentionally malformed payloads.
    values = [
        None,
        b"",
        b" ",
        b"{bad",
        b'{"id": "a", "title": "cut',
        b'[{"id": "a"}]',
        b"null",
        b"7",
        b"\x1f\x8b\xff",
    ]
    raw_df = make_df(
        spark,
        [make_message(offset, value) for offset, value in enumerate(values)],
        schemas.MESSAGES_SCHEMA,
    )
    assert collect_sorted_rows(
        messages.with_status(raw_df), "status", *schemas.ARTICLE_COLUMNS
    ) == [("unreadable", *[None] * 7)] * len(values)


def test_json_keys_are_case_sensitive_and_scalars_are_cast_to_string(spark):
    raw_df = make_df(
        spark,
        [
            make_message(
                0, {"ID": "x", "title": 12, "summary": True, "link": None, "tags": [1]}
            )
        ],
        schemas.MESSAGES_SCHEMA,
    )
    assert collect_sorted_rows(
        messages.decode(raw_df), "id", "title", "summary", "link"
    ) == [(None, "12", "true", None)]


def test_parses_collection_timestamps(spark):
    cases = {
        "2025-03-16T00:00:07.000001+00:00": at(seconds=7, microseconds=1),
        "2025-03-15T21:00:00-03:00": START,
        "2025-03-16T00:00:00Z": START,
        "2025-03-16T00:00:00": START,
        "2025-02-30T00:00:00Z": None,
        "16/03/2025 10:15": None,
        "2025": None,
        "now": None,
        "": None,
    }
    raw_df = make_df(
        spark,
        [
            make_message(offset, {"collected_at": text})
            for offset, text in enumerate(cases)
        ],
        schemas.MESSAGES_SCHEMA,
    )
    assert [
        timestamp
        for _, timestamp in collect_sorted_rows(
            messages.decode(raw_df), "msg_offset", "collected_at"
        )
    ] == list(cases.values())
    with pytest.raises(Exception, match="unreadable collected_at"):
        messages.decode(raw_df, strict=True).collect()
    assert messages.decode(raw_df.filter("msg_offset < 4"), strict=True).count() == 4


def test_parses_publication_dates(spark):
    cases = {
        "Sun, 16 Mar 2025 01:00:00 +0100": START,
        "Xyz, 16 Mar 2025 00:00:00 GMT": START,
        "2025-03-15T21:00:00-03:00": START,
        "Mon, 31 Feb 2025 00:00:00 GMT": None,
        "Sun, 16 Mrz 2025 00:00:00 GMT": None,
        "Sun, 16 Mar 2025 00:00:00 EST": None,
        "2025-03-16T00:00:00": None,
        "yesterday": None,
    }
    dates_df = make_df(spark, [(text,) for text in cases], "text string").withColumn(
        "at", times.parse_feed_date(F.col("text"))
    )
    assert dict(collect_sorted_rows(dates_df)) == cases


def test_status_reports_first_validation_failure(spark):
    valid_article = {
        "id": md5("tl"),
        "title": "t",
        "summary": "",
        "link": "l",
        "source": "",
        "published_at": "",
        "collected_at": START,
    }
    cases = [
        ("ok", valid_article | {"extra": 1}),
        ("missing_field", {}),
        ("missing_field", valid_article | {"link": None, "collected_at": "x"}),
        ("bad_time", valid_article | {"collected_at": "", "id": "x"}),
        (
            "wrong_id",
            valid_article | {"id": valid_article["id"].upper(), "summary": "x" * 501},
        ),
        ("long_summary", valid_article | {"summary": "x" * 501}),
    ]
    raw_df = make_df(
        spark,
        [make_message(offset, value) for offset, (_, value) in enumerate(cases)],
        schemas.MESSAGES_SCHEMA,
    )
    assert [
        status
        for _, status in collect_sorted_rows(
            messages.with_status(raw_df), "msg_offset", "status"
        )
    ] == [expected_status for expected_status, _ in cases]


def test_filter_does_not_duplicate_json_parsing(spark):
    raw_df = spark.range(1).select(
        F.col("id").cast("string").cast("binary").alias("msg_value")
    )
    assert (
        get_physical_plan(
            messages.decode(raw_df).dropna(subset=["id", "collected_at"])
        ).count("Generate")
        == 2
    )
