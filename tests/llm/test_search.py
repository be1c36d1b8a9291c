"""Tests comparing ranked search with brute-force scoring. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    run_reference_sql,
)
from tests.support import data_dir, make_df, get_physical_plan, collect_sorted_rows
from tidings.llm import k2_treap, queries
from tidings.llm.search import SearchIndex

ITEMS_SCHEMA = "item_id bigint, text string"


def extract_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_top_k(docs, items, k):
    doc_term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    n_docs = len(doc_term_freqs)
    n_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)

    def score(tf, query_terms):
        length_norm = 50 + 50 * tf.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + 20 * length_norm))
            for term in query_terms
        )

    for item_id in dict(items):
        query_terms = {
            term
            for other_id, text in items
            if other_id == item_id
            for term in extract_terms(text)
        }
        ranked = sorted(
            (-score(tf, query_terms), doc_id is None, doc_id)
            for doc_id, tf in doc_term_freqs
        )[:k]
        yield from (
            (item_id, i + 1, doc_id, -neg_score)
            for i, (neg_score, _, doc_id) in enumerate(ranked)
            if neg_score
        )


@pytest.mark.parametrize(
    "n_rows, n_columns", [(1, 1), (7, 1), (3, 5), (300, 33), (40, 3000)]
)
def test_treap_round_trips_points_and_finds_top_k_columns(n_rows, n_columns):
    rng = np.random.default_rng(n_rows)
    matrix = rng.integers(1, 20, (n_rows, n_columns)) * (
        rng.random((n_rows, n_columns)) < 0.2
    )
    matrix[:, -1] += 1
    treap = k2_treap.K2Treap.unpack(
        k2_treap.pack(*np.nonzero(matrix), matrix[matrix > 0])
    )
    points = zip(treap.rows >> treap.spacing, treap.columns, treap.impacts)
    assert sorted(points) == list(zip(*np.nonzero(matrix), matrix[matrix > 0]))
    for k, prior_scores in ((1, []), (10, []), (10, [50, 90, 400]), (5000, [])):
        rows = rng.permutation(n_rows)[:6]
        weights = rng.integers(1, 5, len(rows))
        scores = weights @ matrix[rows]
        threshold = max([1, *sorted([*scores, *prior_scores], reverse=True)[k - 1 : k]])
        columns, top_scores = treap.best_columns(
            rows, weights, k, np.array(prior_scores, np.int64)
        )
        assert (
            columns.tolist() == np.flatnonzero(scores >= threshold).tolist()
            and (top_scores == scores[columns]).all()
        )


def test_search_prunes_ranges_that_cannot_reach_top_k(monkeypatch):
    columns = np.arange(1 << 15)
    visit_counts = []
    original_bounds = k2_treap._bounds
    treap = k2_treap.K2Treap.unpack(
        k2_treap.pack(columns * 0, columns, columns * 7919 % (1 << 15) + 1)
    )
    monkeypatch.setattr(
        k2_treap,
        "_bounds",
        lambda *args: visit_counts.append(len(args[0])) or original_bounds(*args),
    )
    _, scores = treap.best_columns(
        np.array([0]), np.array([1]), 3, np.zeros(0, np.int64)
    )
    assert (
        sorted(scores) == [32766, 32767, 32768]
        and sum(visit_counts) < len(columns) / 10
    )


@pytest.mark.parametrize("shard_bytes, block_bytes", [(1 << 20, 1 << 20), (3000, 2000)])
def test_ranking_is_independent_of_shard_and_block_size(
    spark, tmp_path, shard_bytes, block_bytes
):
    rng = random.Random(1)
    texts = [generate_text(rng.randint(1, 80), seed).title() for seed in range(300)] + [
        generate_text(20, 999)
    ] * 150
    docs = list(zip(rng.sample(range(-100, 900), len(texts)), texts))
    items = [(n, generate_text(3 + n, 999 - n % 7)) for n in range(25)]
    index = SearchIndex.build(
        documents(spark, docs).repartition(3), str(tmp_path), shard_bytes=shard_bytes
    )
    ranked_df = SearchIndex(spark, index.path).search(
        make_df(spark, items, ITEMS_SCHEMA), 12, block_bytes
    )
    assert collect_sorted_rows(ranked_df) == sorted(brute_force_top_k(docs, items, 12))
    assert "WindowGroupLimit" in get_physical_plan(
        ranked_df
    ) and "NestedLoop" not in get_physical_plan(ranked_df)


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    docs_df = edge_case_documents(spark).withColumns(
        dict.fromkeys(("term", "score", "rank", "item_id"), F.lit("own"))
    )
    items = [
        (1, None),
        (2, " -_ "),
        (3, "unheard"),
        (4, "ǅ İ,ß"),
        (5, "X" * 100_000),
        (6, generate_text(20_000, 7)),
    ]
    items += [
        (None, generate_text(9, 6)),
        (None, generate_text(9, 4)),
        (8, "ba BA ba"),
        (8, "ba BA ba"),
    ]
    queries_df = make_df(spark, items, ITEMS_SCHEMA).withColumns(
        dict.fromkeys(("doc_id", "weight"), F.lit("own"))
    )
    index = SearchIndex.build(docs_df, str(tmp_path / "odd"))
    assert set(collect_sorted_rows(index.search(queries_df))) == set(
        brute_force_top_k(collect_sorted_rows(docs_df, "doc_id", "text"), items, 50)
    )
    assert index.search(queries_df.limit(0)).isEmpty()
    assert (
        SearchIndex.build(docs_df.limit(0), str(tmp_path / "empty"))
        .search(queries_df)
        .isEmpty()
    )


def test_ranking_matches_reference_sql_on_shared_dataset(spark):
    assert collect_sorted_rows(
        queries.ranked_documents(spark, data_dir("sf0.01"))
    ) == run_reference_sql("ranked_documents")
