from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    edited,
    word_ngrams,
    edge_case_documents,
    generate_text,
    stored,
    split_words,
)
from tests.support import data_dir, make_df, collect_sorted_rows
from tidings.llm import near_duplicates, queries
from tidings.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_duplicate_clusters,
)


def brute_force_clusters(texts):
    ngram_sets = [
        set(word_ngrams(words) or [tuple(words)])
        for words in (split_words((text or "").lower()) for text in texts)
    ]
    inverted_index = defaultdict(list)
    for i, ngrams in enumerate(ngram_sets):
        for ngram in ngrams:
            inverted_index[ngram].append(i)
    neighbors = []
    for i, ngrams in enumerate(ngram_sets):
        overlaps = Counter(
            j for ngram in ngrams for j in inverted_index[ngram] if j != i
        )
        neighbors.append(
            [
                j
                for j, n in overlaps.items()
                if 5 * n >= 4 * (len(ngrams) + len(ngram_sets[j]) - n)
            ]
        )
    cluster_ids = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (i := stack.pop()) not in cluster_ids:
                cluster_ids[i] = root
                stack += neighbors[i]
    return [(i, cluster_ids[i], len(neighbors[i])) for i in range(len(texts))]


def test_lsh_banding_meets_target_recall():
    for recall in (0.9, 0.99, 0.9999):
        bands, rows = SimilarityConfig(recall=recall).banding()
        assert 1 - (1 - 0.8**rows) ** bands >= recall and bands * rows <= 128
    assert SimilarityConfig(recall=0.9).banding()[1] > SimilarityConfig().banding()[1]
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.1, max_hashes=8).banding()


@pytest.mark.parametrize("block_texts", [7, 512])
def test_clusters_and_link_counts_are_exact_for_any_block_size(spark, block_texts):
    base_text = generate_text(150, 1)
    edit_chain = [generate_text(200, 2)]
    for step in range(12):
        edit_chain.append(edited(edit_chain[-1], 3, step))
    boundary_text = generate_text(49, 3)
    texts = [
        *(edited(base_text, seed % 5, seed) for seed in range(120)),
        *edit_chain,
        *(
            f"{generate_text(60, 4)} {generate_text(40, 100 + seed)}"
            for seed in range(30)
        ),
        boundary_text,
        " ".join(boundary_text.split()[:40]),
        " ".join(boundary_text.split()[10:]),
        base_text.upper().replace(" ", " \n"),
    ]
    clusters_df = assign_duplicate_clusters(
        documents(spark, texts), SimilarityConfig(block_texts=block_texts)
    )
    assert collect_sorted_rows(
        clusters_df, "doc_id", "class_id", "n_links"
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_all_core_pairs_meet_jaccard_threshold(threshold):
    common_hashes = np.arange(100, dtype=np.uint64)
    rng = np.random.default_rng(0)
    variants = [
        np.append(
            rng.permutation(common_hashes)[n_missing:],
            rng.integers(100, 1 << 40, n_added, np.uint64),
        )
        for n_missing in range(0, 30, 2)
        for n_added in range(0, 60, 3)
    ]
    core = [
        set(hashes.tolist())
        for hashes in variants
        if near_duplicates.is_in_core(hashes, common_hashes, threshold)
    ]
    assert 0 < len(core) < len(variants)
    assert all(
        len(left & right) >= threshold * len(left | right)
        for left, right in combinations(core, 2)
    )


def test_large_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    base_text = generate_text(120, 1)
    assignment_dfs = []
    original_fn = near_duplicates._seats
    cluster_texts = [f"{base_text} visit {i}" for i in range(6_000)]
    # The first outlier matches every text in the cluster but is too dissimilar for its core; the second matches none.
    outliers = [
        f"{base_text} {generate_text(20, 2)}",
        f"{base_text} {generate_text(60, 3)}",
    ]

    def capture_assignments(members, shared):
        assignment_dfs.append(original_fn(members, shared))
        return assignment_dfs[-1]

    monkeypatch.setattr(near_duplicates, "_seats", capture_assignments)
    clusters_df = assign_duplicate_clusters(
        documents(spark, [*cluster_texts, cluster_texts[0], *outliers]),
        SimilarityConfig(block_texts=100),
    )
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id", "n_links") == [
        *((doc_id, 0, 6_001) for doc_id in range(6_002)),
        (6_002, 6_002, 0),
    ]
    assert assignment_dfs[0].count() < 3 * len(cluster_texts)


def test_skewed_bucket_block_pairs_are_spread_across_partitions(spark):
    non_core = [
        (7, block, 0, block, 1 + block % 2)
        for block in (*range(300), *range(2_000, 2_300))
    ]
    core = [(7, 500, i // 32, 1_000 + i, 5) for i in range(100)]
    schema = "bucket bigint, party bigint, lane bigint, block bigint, count bigint"
    pairs_df = near_duplicates._candidate_block_pairs(
        make_df(spark, non_core + core, schema)
    )
    actual = collect_sorted_rows(pairs_df.withColumn("task", F.spark_partition_id()))
    expected = [
        (left[3], right[3])
        for left in non_core + core
        for right in non_core + core
        if left[1] < right[1]
    ]
    expected += [(block, block) for *_, block, count in non_core if count > 1]
    assert [row[:2] for row in actual] == sorted(expected)
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 3
    )


def test_clusters_match_brute_force_on_shared_dataset(spark):
    texts = [
        doc["text"] for doc in sorted(stored("sf0.01"), key=lambda doc: doc["doc_id"])
    ]
    clusters_df = queries.near_duplicate_classes(spark, data_dir("sf0.01"))
    assert collect_sorted_rows(
        clusters_df, "doc_id", "class_id", "n_links"
    ) == brute_force_clusters(texts)


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = edge_case_documents(spark).withColumns(
        {"_digest": F.lit(1), "row": F.lit(2), "a.b": F.lit(3)}
    )
    assert collect_sorted_rows(assign_duplicate_clusters(docs_df)) == [
        (None, None, 0, 0, 1),
        (1, 1, 2, 1, 3),
        (2, 1, 2, 1, 3),
        (3, 1, 2, 0, 3),
        (4, 4, 0, 0, 1),
        (4, 4, 1, 1, 2),
        (4, 4, 1, 1, 2),
        *((doc_id, doc_id, 0, 0, 1) for doc_id in (7, 8, 9)),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (None, 1, 4, 4, 7, 8, 9)
    ]
    assert assign_duplicate_clusters(docs_df.limit(0)).isEmpty()


@pytest.mark.parametrize("broadcast_texts", [0, 1000])
def test_deduplication_keeps_same_rows_with_and_without_broadcast(
    spark, broadcast_texts
):
    rows = [
        (5, generate_text(200, 1)),
        (3, generate_text(200, 1)),
        (3, generate_text(200, 1)),
        (4, edited(generate_text(200, 1), 1, 1)),
    ]
    rows += [
        (7, generate_text(200, 2)),
        (6, edited(generate_text(200, 2), 1, 1)),
        (8, generate_text(200, 3)),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows), SimilarityConfig(broadcast_texts=broadcast_texts)
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[1],
        rows[5],
        rows[6],
    ]
