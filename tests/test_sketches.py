"""Tests that approximate reports are exact on small edge cases and within tolerance on large inputs."""

from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import START, at, data_dir, make_df, collect_sorted_rows, run_sql
from tidings import schemas
from tidings.operators import sketches
from tidings.plans import collection, history, sql
from tidings.sources import tables


@pytest.fixture(scope="module")
def odd_entries(spark):
    """Return two days of entries with duplicates, missing text and title/link pairs whose IDs collide."""
    rows = [
        ("a", "ab", "c", START),
        ("a", "ab", "c", START),
        ("b", "a", "bc", at(days=1, microseconds=-1)),
        ("a", None, None, START),
        ("a", "", "", at(days=1)),
        ("b", "<b>Ünï 42</b>", None, at(days=1)),
        ("b", "a method", None, at(days=1)),
    ]
    fields = ("source", "title", "link", "fetched_at")
    return make_df(
        spark, [dict(zip(fields, row)) for row in rows], schemas.ENTRIES_SCHEMA
    )


def test_distinct_article_counts_are_exact_for_small_input(odd_entries):
    first_day = START.date()
    second_day = at(days=1).date()
    assert collect_sorted_rows(
        sketches.distinct_articles(sketches.article_sketches(odd_entries))
    ) == [
        ("all", None, None, 7, 4),
        ("day", first_day, None, 4, 2),
        ("day", second_day, None, 3, 3),
        ("day_source", first_day, "a", 3, 2),
        ("day_source", first_day, "b", 1, 1),
        ("day_source", second_day, "a", 1, 1),
        ("day_source", second_day, "b", 2, 2),
        ("source", None, "a", 4, 2),
        ("source", None, "b", 3, 3),
    ]


def test_rejected_term_counts_are_exact_for_small_input(odd_entries):
    term_counts_df = sketches.frequent_terms(sketches.rejected_terms(odd_entries))
    assert dict(term_counts_df.collect()) == {
        "ab": 2,
        "a": 1,
        "b": 2,
        "ünï": 1,
        "42": 1,
    }


def test_score_quantiles_are_exact_for_small_input(spark):
    rows = [(None, -1.0), ("", 0.0), (None, 0.0), ("", 1.0), ("alone", 0.25)]
    scored_df = make_df(spark, rows, "source string, sentiment_score float")
    expected = [("", 4, -1.0, -1.0, 0.0, 0.0, 1.0), ("alone", 1, *[0.25] * 5)]
    assert collect_sorted_rows(sketches.score_quantiles(scored_df)) == expected


def test_bloom_filter_matches_edge_case_ids_exactly(spark):
    sent_df = make_df(spark, [("",), ("AB",), ("AB",), ("é",)], "id string")
    probe_df = make_df(
        spark, [("",), ("AB",), ("ab",), ("ab",), ("é",), (" ",)], "id string"
    )
    result_df = sketches.probe_bloom_filter(
        probe_df, sketches.build_bloom_filter(sent_df)
    )
    assert collect_sorted_rows(result_df) == [
        ("", True),
        (" ", False),
        ("AB", True),
        ("ab", False),
        ("é", True),
    ]


def test_distinct_article_estimates_are_within_tolerance(spark):
    input_dir = data_dir("sf0.01")
    counts_sql = """
        SELECT fetched_at::DATE AS day, source, count(*), count(DISTINCT id)
        FROM {{sightings}} GROUP BY CUBE (day, source)
    """
    exact_counts = {
        (day, source): counts
        for day, source, *counts in collect_sorted_rows(
            run_sql(sql.expand_subqueries(counts_sql), input_dir)
        )
    }
    estimates = collect_sorted_rows(
        collection.approx_distinct_articles(spark, input_dir)
    )
    assert {(day, source) for _, day, source, _, _ in estimates} == set(exact_counts)
    for level, day, source, n_observations, approx_ids in estimates:
        assert level == (
            "_".join(["day"] * bool(day) + ["source"] * bool(source)) or "all"
        )
        assert n_observations == exact_counts[day, source][0]
        assert abs(approx_ids - exact_counts[day, source][1]) <= max(
            2, 0.05 * exact_counts[day, source][1]
        )


def test_quantiles_are_within_rank_error_bound(spark):
    input_dir = data_dir("sf0.1")
    scores = defaultdict(list)
    archived = run_sql(
        "SELECT coalesce(source, ''), sentiment_score FROM sentiment_archive", input_dir
    )
    for source, score in collect_sorted_rows(archived):
        scores[source].append(score)
    estimates = collect_sorted_rows(history.approx_score_quantiles(spark, input_dir))
    assert {source: n for source, n, *_ in estimates} == {
        source: len(values) for source, values in scores.items()
    }
    for source, n, *quantiles in estimates:
        for probability, value in zip(sketches.QUANTILES.values(), quantiles):
            assert value in scores[source]
            assert (
                sum(score < value for score in scores[source])
                <= (probability + 0.01) * n + 1
            )
            assert (
                sum(score <= value for score in scores[source])
                >= (probability - 0.01) * n - 1
            )


def test_frequent_terms_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    term = (
        F.when(row_id % 3 == 0, "hot")
        .when(row_id % 999 == 1, "just enough")
        .when(row_id % 2100 == 2, "too rare")
        .otherwise(row_id.cast("string"))
    )
    occurrences_df = spark.range(1_000_000, numPartitions=8).select(term.alias("term"))
    estimates = dict(sketches.frequent_terms(occurrences_df).collect())
    assert set(estimates) == {"hot", "just enough"}
    assert (
        abs(estimates["hot"] - 333_334) <= 500
        and abs(estimates["just enough"] - 1001) <= 500
    )
    assert sketches.frequent_terms(make_df(spark, [], "term string")).isEmpty()


def test_rejected_term_counts_are_within_error_bound(spark):
    input_dir = data_dir("sf0.01")
    terms_sql = r"""
        SELECT unnest(regexp_extract_all(searched, '[\p{L}\p{N}]+')) FROM {{sightings}} WHERE NOT is_relevant
    """
    exact_counts = Counter(
        term
        for (term,) in collect_sorted_rows(
            run_sql(sql.expand_subqueries(terms_sql), input_dir)
        )
    )
    estimates = dict(collection.approx_top_terms(spark, input_dir).collect())
    error_bound = 0.0005 * exact_counts.total()
    assert {
        term for term, count in exact_counts.items() if count >= 2 * error_bound
    } <= set(estimates)
    assert all(
        exact_counts[term] >= error_bound >= abs(count - exact_counts[term])
        for term, count in estimates.items()
    )


@pytest.mark.parametrize("n_sent", [0, 300, 100_000])
def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path, n_sent):
    def make_ids_df(start, end):
        return spark.range(start, end).select(
            F.md5(F.col("id").cast("string")).alias("id")
        )

    bloom_df = tables.save(
        sketches.build_bloom_filter(
            make_ids_df(0, n_sent).union(make_ids_df(0, n_sent))
        ),
        str(tmp_path),
    )
    assert (
        sum(path.stat().st_size for path in Path(tmp_path).rglob("*.parquet"))
        <= 2 * n_sent + 4096
    )
    assert (
        sketches.probe_bloom_filter(make_ids_df(0, n_sent), bloom_df)
        .filter("maybe_sent")
        .count()
        == n_sent
    )
    assert (
        sketches.probe_bloom_filter(make_ids_df(-50_000, 0), bloom_df)
        .filter("maybe_sent")
        .count()
        <= 500
    )
