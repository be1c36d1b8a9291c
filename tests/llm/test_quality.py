import base64
import random
import re
from collections import Counter

import zstandard
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    word_ngrams,
    edge_case_documents,
    generate_text,
    stored,
    split_words,
)
from tests.support import data_dir, collect_sorted_rows
from tidings.llm import queries
from tidings.llm.quality import QualityRules, evaluate_quality

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 8)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def passes_quality_filter(text):
    def is_ratio_in_range(content):
        min_ratio, max_ratio = QualityRules().band(len(content))
        return (
            min_ratio <= len(zstandard.compress(content, 3)) / len(content) <= max_ratio
        )

    content = text.encode()
    starts = range(0, len(content), 1024) if len(content) > 1024 else ()
    chunks = [content[min(start, len(content) - 1024) :][:1024] for start in starts]
    n_failed = sum(not is_ratio_in_range(chunk) for chunk in chunks)
    return (
        not reference_quality_metrics(0, text)[-1]
        and is_ratio_in_range(content)
        and n_failed <= 0.3 * len(chunks)
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "\n",
        " \r\n",
        "é😀",
        "\x0b",
        "\xa0",
        "<#>",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += ["a b c d", "e f g h", "a b c d", "e f g h", "x " * 9, "x " * 8]
    assert collect_sorted_rows(
        evaluate_quality(documents(spark, texts)), *METRIC_COLUMNS
    ) == [reference_quality_metrics(*row) for row in enumerate(texts)]


def test_low_quality_text_is_rejected_with_expected_reason(spark):
    rng = random.Random(2)

    def generate_noise(n_words):
        return " ".join(
            base64.b64encode(rng.randbytes(30)).decode() for _ in range(n_words)
        )

    def generate_boilerplate(n_lines):
        return "\n".join(
            f"add_this_product_to_your_shopping_basket_now_{n}" for n in range(n_lines)
        )

    cases = [
        (generate_text(25, 1), None),
        (generate_text(400, 2), None),
        (generate_text(30_000, 3), None),
        (generate_text(19, 4), "too_short"),
        ((generate_text(30, 5) + " ") * 2, "repeated_words"),
        (generate_boilerplate(200), "repetitive"),
        (generate_noise(100), "incompressible"),
        (generate_text(1500, 6) + generate_boilerplate(150), "repetitive_chunks"),
        (generate_text(1500, 7) + generate_noise(160), "incompressible_chunks"),
    ]
    quality_df = evaluate_quality(documents(spark, [text for text, _ in cases]))
    assert collect_sorted_rows(quality_df, "doc_id", "reason", "kept") == [
        (doc_id, reason, not reason) for doc_id, (_, reason) in enumerate(cases)
    ]


def test_compression_filter_keeps_high_quality_documents_in_shared_dataset(spark):
    quality_df = queries.compression_quality(spark, data_dir("sf0.01"))
    assert collect_sorted_rows(quality_df, *METRIC_COLUMNS) == sorted(
        reference_quality_metrics(doc["doc_id"], doc["text"])
        for doc in stored("sf0.01")
    )
    assert dict(collect_sorted_rows(quality_df, "doc_id", "kept")) == {
        doc["doc_id"]: passes_quality_filter(doc["text"]) for doc in stored("sf0.01")
    }
    high_quality_ids = {
        label["doc_id"] for label in stored("sf0.01", "labels") if label["quality"]
    }
    assert not high_quality_ids & {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            quality_df.filter("NOT kept AND NOT base_failed"), "doc_id"
        )
    }


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = edge_case_documents(spark).withColumns(
        {"_quality": F.lit(1), "kept": F.lit("replaced")}
    )
    quality_df = evaluate_quality(docs_df)
    assert Counter(collect_sorted_rows(quality_df, *METRIC_COLUMNS)) == Counter(
        reference_quality_metrics(doc.doc_id, doc.text) for doc in docs_df.collect()
    )
    assert collect_sorted_rows(quality_df.filter("kept"), "doc_id", "_quality") == [
        (None, 1),
        (4, 1),
        (4, 1),
        (4, 1),
        (7, 1),
    ]
    assert evaluate_quality(docs_df.limit(0)).isEmpty()
