"""Tests for benchmark decontamination. The items and documents built here are synthetic."""

import math
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    edited,
    word_ngrams,
    edge_case_documents,
    generate_text,
    stored,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tidings.llm import decontamination, queries
from tidings.llm.decontamination import MatchConfig

BENCHMARK_SCHEMA = "item_id bigint, text string"


def shingles(text):
    return word_ngrams(re.findall(r"[^\W_]+", text.lower()))


def brute_force_matches(texts, items):
    item_freq = Counter(
        shingle for item in set(items) for shingle in set(shingles(item))
    )
    for item_id, item in enumerate(items):
        size = len(shingles(item))
        weights = {
            shingle: math.ceil(64 / (1 + math.log(item_freq[shingle])))
            for shingle in shingles(item)
        }
        for doc_id, text in enumerate(texts):
            doc_shingles = shingles(text)
            windows = [
                set(doc_shingles[start : start + size])
                for start in range(max(len(doc_shingles) - size, 0) + 1)
            ]
            scores = [
                sum(weights[shingle] for shingle in window & weights.keys())
                / (sum(weights.values()) + 64 * len(window - weights.keys()))
                for window in windows
            ]
            if max(scores) >= 0.8:
                yield doc_id, item_id, max(scores), scores.index(max(scores))


@pytest.mark.parametrize("broadcast_rows", [0, 100_000])
def test_matches_agree_with_brute_force_search(spark, broadcast_rows):
    template = "which of the following statements about the passage is true "
    items = [generate_text(n_words, n_words) for n_words in (5, 15, 40, 120)] + [
        template + generate_text(30, i) for i in range(3)
    ]
    texts = [
        *(
            f"{generate_text(7 * i, 900 + i)} {item}, {generate_text(i * 11, 950 + i)}"
            for i, item in enumerate(items)
        ),
        *(
            f"{generate_text(50, 800 + n)} {edited(items[3], n, n)} {generate_text(9, 7)}"
            for n in range(1, 5)
        ),
        items[2].upper().replace(" ", "!\n"),
        " ".join(items[2].split()[:36]),
        " ".join(items[2].split()[:20]),
        f"{items[1]} {generate_text(3, 1)} {items[1]} {items[2]}",
        template + generate_text(30, 77),
        generate_text(300, 78),
    ]
    matches = decontamination.find_benchmark_matches(
        documents(spark, texts),
        make_df(spark, enumerate(items), BENCHMARK_SCHEMA),
        MatchConfig(broadcast_rows=broadcast_rows),
    )
    expected = list(brute_force_matches(texts, items))
    assert_same_rows(collect_sorted_rows(matches), expected)
    assert len(expected) >= 12 and "Python" not in get_physical_plan(matches)


def test_finds_item_in_very_long_document_without_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    item = generate_text(40, 1)
    docs = documents(
        spark,
        [
            f"{generate_text(100_000, 2)} {item} {generate_text(100_000, 3)}",
            generate_text(50, 4),
        ],
    )
    matches = decontamination.find_benchmark_matches(
        docs,
        make_df(spark, [(7, item)], BENCHMARK_SCHEMA),
        MatchConfig(broadcast_rows=0),
    )
    assert collect_sorted_rows(matches) == [(0, 7, 1.0, 100_000)]


def test_partial_matches_are_not_combined_across_duplicate_ids(spark):
    words = generate_text(40, 1).split()
    texts = [
        words[:22] + generate_text(18, 2).split(),
        generate_text(18, 3).split() + words[18:],
        words,
    ]
    docs = make_df(
        spark, zip((1, 1, 2), map(" ".join, texts)), "doc_id bigint, text string"
    )
    matches = decontamination.find_benchmark_matches(
        docs, make_df(spark, [(7, " ".join(words))], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(matches) == [(2, 7, 1.0, 0)]


def test_finds_short_items_and_items_without_whitespace(spark):
    question = (
        "下列哪一项是太阳系中体积最大的行星请从四个选项中选出正确答案并说明你的理由"
    )
    texts = [
        "Who wrote Hamlet?",
        "So: who WROTE hamlet, then?",
        "Who wrote it? Hamlet",
        question,
        f"练习{question}谢谢",
    ]
    items = make_df(spark, enumerate(["Who wrote Hamlet?", question]), BENCHMARK_SCHEMA)
    assert collect_sorted_rows(
        decontamination.find_benchmark_matches(
            documents(spark, [*texts, "who wrote"]), items
        )
    ) == [(0, 0, 1.0, 0), (1, 0, 1.0, 1), (3, 1, 1.0, 0), (4, 1, 1.0, 2)]


def test_finds_very_long_item_within_time_limit(spark):
    item = generate_text(5000, 1)
    start_time = time.monotonic()
    docs = documents(
        spark, [f"{generate_text(3000, 2)} {item} {generate_text(3000, 3)}"]
    )
    assert collect_sorted_rows(
        decontamination.find_benchmark_matches(
            docs, make_df(spark, [(7, item)], BENCHMARK_SCHEMA)
        )
    ) == [(0, 7, 1.0, 3000)]
    assert time.monotonic() - start_time < 90


def test_recall_is_high_near_similarity_threshold(spark):
    items = [generate_text(50, seed).split() for seed in range(300)]
    texts = [" ".join([*words[:20], "edited", *words[21:]]) for words in items]
    benchmark = make_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    matches = collect_sorted_rows(
        decontamination.find_benchmark_matches(documents(spark, texts), benchmark)
    )
    assert all(
        doc_id == item_id and similarity == 41 / 51
        for doc_id, item_id, similarity, _ in matches
    )
    assert len(matches) >= 0.9 * len(items)


def test_block_join_returns_each_fingerprint_within_hamming_radius_once(spark):
    rng, config = random.Random(3), MatchConfig()
    item_fingerprint = rng.getrandbits(config.n_bits)
    distances = [rng.randint(config.radius - 5, config.radius + 5) for _ in range(400)]
    fingerprints = [
        item_fingerprint ^ sum(1 << bit for bit in rng.sample(range(config.n_bits), n))
        for n in distances
    ]

    def split_into_blocks(value):
        return [
            (value >> offset) % 2**config.block_bits
            for offset in range(0, config.n_bits, config.block_bits)
        ]

    rows = [
        (i, 9, split_into_blocks(fingerprint))
        for i, fingerprint in enumerate(fingerprints)
    ]
    windows = make_df(spark, rows, "at int, shelf int, fingerprint array<int>")
    items = make_df(
        spark,
        [(0, 9, split_into_blocks(item_fingerprint))],
        "item int, shelf int, item_fingerprint array<int>",
    )
    candidates = decontamination.join_similar_fingerprints(windows, items, config, 1)
    assert collect_sorted_rows(candidates, "at") == [
        (i,) for i, distance in enumerate(distances) if distance <= config.radius
    ]


def test_simhash_bits_follow_weighted_majority(spark):
    heavy_code, light_code_a, light_code_b = (
        key * 128 + weight for key, weight in [(1, 2), (2, 1), (3, 1)]
    )
    codes = make_df(
        spark,
        [
            ([heavy_code],),
            ([light_code_a],),
            ([light_code_b],),
            ([heavy_code, light_code_a, light_code_b],),
        ],
        "codes array<long>",
    )
    *single_hashes, combined_hash = (
        row[0]
        for row in codes.select(
            decontamination.simhash(F.col("codes"), MatchConfig())
        ).collect()
    )
    assert (
        combined_hash
        == [first & (second | third) for first, second, third in zip(*single_hashes)]
        != single_hashes[0]
    )


def test_flags_documents_containing_full_item_in_shared_dataset(spark):
    items = [item["text"] for item in stored("sf0.01", "benchmark")]
    expected_ids = {
        doc["doc_id"]
        for doc in stored("sf0.01")
        if any(item in doc["text"] for item in items)
    }
    flagged = queries.benchmark_contamination(spark, data_dir("sf0.01")).filter(
        "contaminated"
    )
    assert (
        expected_ids
        and {doc_id for (doc_id,) in collect_sorted_rows(flagged, "doc_id")}
        == expected_ids
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = edge_case_documents(spark).withColumns(
        {"_leaked": F.lit(1), "size": F.lit(2), "words": F.lit(3)}
    )
    items = [
        (1, generate_text(60, 5)),
        (1, generate_text(60, 5)),
        (None, generate_text(60, 6)),
        (2, None),
        (3, "x y"),
        (4, ""),
    ]
    benchmark = make_df(spark, items, BENCHMARK_SCHEMA)
    clean_docs = decontamination.drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id") == [
        (doc_id,) for doc_id in (1, 2, 3, 4, 4, 7, 8, 9)
    ]
    assert (
        decontamination.flag_contaminated(docs, benchmark.limit(0))
        .filter("NOT contaminated")
        .count()
        == 10
    )
    assert decontamination.flag_contaminated(docs.limit(0), benchmark).isEmpty()
