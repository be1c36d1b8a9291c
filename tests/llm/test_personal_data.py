"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import documents, edge_case_documents, generate_text, stored
from tests.support import data_dir, make_df, collect_sorted_rows
from tidings.llm import boosting, queries
from tidings.llm.pii import candidates, examples, redaction


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 10 <= len(digits) <= 15),
}


def reference_pii_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return redaction.train(
        examples.generate_synthetic_examples(
            documents(spark, [generate_text(200, seed) for seed in range(20)])
        )
    )


TEXT_FRAGMENTS = st.sampled_from(
    [
        *"a.@+- (1é😀",
        "b.c",
        "@x.y",
        "1.2.",
        "256",
        "0007",
        "4111 1111",
        "11111111",
        "+12345",
    ]
)


@settings(max_examples=1500)
@given(st.lists(TEXT_FRAGMENTS, max_size=25).map("".join))
def test_strict_spans_match_reference(text):
    assert candidates.find_strict_spans(text) == reference_pii_spans(text)


@pytest.mark.parametrize(
    "piece", ["a", "1", "1.", "1 ", "a@", "@a.", "+1", "(", "a:", " at a", "a dot "]
)
def test_span_detection_takes_linear_time_on_repetitive_input(piece):
    text = piece * 50_000
    start_time = time.process_time()
    candidates.find_strict_spans(text), candidates.find_candidate_spans(text)
    assert time.process_time() - start_time < 10


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.random((9000, 3))
    true_probs = np.where((features[:, 0] > 0.5) ^ (features[:, 1] > 0.25), 0.9, 0.1)
    labels = rng.random(len(features)) < true_probs
    trees = boosting.BoostedTrees.fit(
        features[:3000], labels[:3000], n_trees=20, depth=3
    )
    slope, intercept = boosting.fit_platt_scaling(
        trees.margins(features[3000:6000]), labels[3000:6000]
    )
    predicted_probs = boosting.sigmoid(
        slope * trees.margins(features[6000:]) + intercept
    )
    assert np.abs(predicted_probs - true_probs[6000:]).mean() < 0.06
    assert (
        boosting.threshold_for_precision(
            np.array([0.6, 0.7, 0.8, 0.9]), np.array([1, 0, 1, 1]), 0.9
        )
        == 0.8
    )


def test_model_precision_and_recall_on_holdout_set(spark, model):
    holdout_df = examples.generate_synthetic_examples(
        documents(spark, [generate_text(200, 99)]), 500, seed=1
    ).withColumnRenamed("spans", "true")
    rows = redaction.detect_pii(holdout_df, model).collect()
    expected = {(row.text, *span) for row in rows for span in row.true}
    detected = {
        (row.text, *span[:3]): span.certain for row in rows for span in row.spans
    }
    model_spans = {span for span, is_strict in detected.items() if not is_strict}
    assert (
        len(expected & detected.keys()) > 0.95 * len(expected)
        and len(expected & model_spans) > 0.95 * len(model_spans) > 300
    )


def test_training_requires_labeled_spans(spark):
    with pytest.raises(ValueError, match="too few spans"):
        redaction.train(
            make_df(spark, [("order 2025550143", [])], examples.EXAMPLES_SCHEMA)
        )


def test_redaction_masks_pii_based_on_context(spark, model):
    cases = {
        "😀 ann@example.org or 10.0.0.1, 4111 1111 1111 1111": "😀 <EMAIL> or <IP>, <CARD>",
        "please call 2025550143 soon": "please call <PHONE> soon",
        "please call 2 0 2 5 5 5 0 1 4 3 soon": "please call <PHONE> soon",
        "then 4111 1111 1111 1112 and 5500000000000005": "then 4111 1111 1111 1112 and 5500000000000005",
        "your order 2025550143 is sent": "your order 2025550143 is sent",
        "write to ann [at] example [dot] org today": "write to <EMAIL> today",
        "we are at (202) 555-0143, since 2021-03-04": "we are at <PHONE>, since 2021-03-04",
        "+12025550143@example.org": "<EMAIL>",
        "Licensed under the Apache License, Version 2.0.": "Licensed under the Apache License, Version 2.0.",
    }
    assert collect_sorted_rows(
        redaction.redact(documents(spark, cases), model), "doc_id", "text"
    ) == list(enumerate(cases.values()))


def test_pii_spans_match_reference_on_shared_dataset(spark):
    rows_by_id = {
        row.doc_id: row
        for row in queries.pii_spans(spark, data_dir("sf0.01")).collect()
    }
    n_model_spans = 0
    for doc in stored("sf0.01"):
        row, spans = rows_by_id[doc["doc_id"]], reference_pii_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans) for pii_type in PII_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        n_model_spans += row.spans.count(":") // 2 - len(serialized_spans)
    assert n_model_spans < len(rows_by_id) / 100


def test_handles_edge_cases_and_empty_input(spark, model):
    docs_df = edge_case_documents(spark).withColumns(
        {"_masked": F.lit(1), "spans": F.lit("replaced")}
    )
    redacted_df = redaction.redact(docs_df, model)
    assert collect_sorted_rows(redacted_df.drop("spans")) == collect_sorted_rows(
        docs_df.drop("spans")
    )
    assert redacted_df.filter(F.size("spans") == 0).count() == 10
    assert redaction.redact(docs_df.limit(0), model).isEmpty()
    assert examples.generate_synthetic_examples(docs_df.limit(0), 5).count() == 5
