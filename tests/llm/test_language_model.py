import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    stored,
    split_words,
)
from tests.support import assert_same_rows, data_dir, collect_sorted_rows
from tidings.llm import gru, language_model, queries
from tidings.llm.frames import is_held_out
from tidings.llm.language_model import TrainingConfig

SMALL_SHAPE = gru.NetworkShape(
    n_units=4, n_classes=5, class_size=3, window=4, n_lanes=3
)
SYMBOLS = np.arange(SMALL_SHAPE.n_symbols)
BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def random_weights():
    rng = np.random.default_rng(0)
    initial_weights = gru.initial_weights(SMALL_SHAPE, np.ones(SMALL_SHAPE.n_symbols))
    return {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in initial_weights.items()
    }


def reference_log_likelihood(weights, symbols):
    state, prev_symbol, total = np.zeros(4), 0, 0.0
    for symbol in symbols:
        input_proj = (
            weights["input"] @ weights["embedding"][:, prev_symbol]
            + weights["gate_bias"][:, 0]
        ).reshape(3, 4)
        recurrent_proj = (weights["recurrent"] @ state).reshape(3, 4)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - recurrent_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * recurrent_proj[2]
        )
        class_idx, member_idx = divmod(symbol, 3)
        layers = [(weights["class"], weights["class_bias"], class_idx)]
        layers += [
            (
                weights["member"][class_idx],
                weights["member_bias"][class_idx],
                member_idx,
            )
        ]
        for matrix, bias, target in layers:
            logits = matrix @ state + bias[:, 0]
            total += logits[target] - math.log(np.exp(logits).sum())
        prev_symbol = symbol
    return total


def reference_unigram_scores(docs, is_training):
    tokenized_docs = [
        (
            doc_id,
            [
                *split_words(
                    re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
                ),
                None,
            ],
        )
        for doc_id, text in docs
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, tokens in tokenized_docs:
        score = math.fsum(math.log10((counts[token] + 0.1) / total) for token in tokens)
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), score


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(1)
    weights = random_weights()
    state, (inputs, targets) = rng.normal(size=(4, 3)), rng.choice(SYMBOLS, (2, 5, 3))

    def loss(vector):
        return -gru.ForwardPass(
            gru.unflatten(vector, weights), state, inputs, targets
        ).log_chances.sum()

    vector = gru.flatten(weights)
    numeric_grads = [
        (loss(vector + delta) - loss(vector - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(vector))
    ]
    assert gru.flatten(
        gru.ForwardPass(weights, state, inputs, targets).gradients()
    ) == pytest.approx(numeric_grads, abs=1e-6)


def test_batched_windows_match_full_sequence_log_likelihoods():
    rng = np.random.default_rng(2)
    weights = random_weights()
    sequences = [
        [*rng.choice(SYMBOLS[1:], length), 0] for length in (0, 90, 3, 4, 17, 0, 41, 8)
    ]
    offsets = np.cumsum([0, *map(len, sequences)])
    actual = gru.log_likelihoods(
        weights, SMALL_SHAPE, np.concatenate(sequences).astype(np.uint16), offsets
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(weights, sequence) for sequence in sequences]
    )


def test_untrained_network_matches_unigram_model_including_rare_words(spark):
    texts = [generate_text(80, seed).title() for seed in range(30)]
    config = TrainingConfig(shape=SMALL_SHAPE, rates=(0.0,), n_common=20)
    scored = language_model.train_and_score(
        documents(spark, texts), F.col("doc_id") < 5, config
    )
    assert_same_rows(
        collect_sorted_rows(scored, *BASE_COLUMNS),
        reference_unigram_scores(enumerate(texts), lambda doc_id: doc_id >= 5),
    )
    assert all(
        row.score == pytest.approx(row.base_score, rel=1e-3) for row in scored.collect()
    )


def test_trained_model_scores_match_reference_implementation(spark):
    texts = [generate_text(80, seed) for seed in range(30)]
    model = language_model.train_language_model(
        documents(spark, texts[5:]), TrainingConfig(SMALL_SHAPE, n_common=60)
    )
    counts = Counter(token for text in texts[5:] for token in [*text.split(), ""])
    common_symbols = {
        row["token"]: row["symbol"] for row in model.vocabulary.common.to_pylist()
    }

    def get_symbol(token):
        return common_symbols.get(
            token, 14 - xxhash.xxh3_64_intdigest(token.encode()) % 3
        )

    symbol_counts = Counter(dict.fromkeys((12, 13, 14), 0.1))
    for token, count in counts.items():
        symbol_counts[get_symbol(token)] += count + 0.1

    def score(tokens):
        emission_log_prob = sum(
            math.log10((counts[token] + 0.1) / symbol_counts[get_symbol(token)])
            for token in tokens
        )
        return (
            reference_log_likelihood(model.weights, map(get_symbol, tokens))
            / math.log(10)
            + emission_log_prob
        )

    scored = collect_sorted_rows(
        language_model.score_documents(documents(spark, texts), model),
        "doc_id",
        "score",
    )
    assert [actual for _, actual in scored] == pytest.approx(
        [score([*text.split(), ""]) for text in texts]
    )


def test_scores_do_not_depend_on_partitioning(spark):
    docs = documents(spark, [generate_text(80, seed) for seed in range(60)])
    config = TrainingConfig(SMALL_SHAPE, rates=(0.02, 0.01), tokens_per_shard=700)
    baseline, *results = (
        collect_sorted_rows(
            language_model.train_and_score(docs.repartition(n), is_held_out(10), config)
        )
        for n in (1, 4, 16)
    )
    for result in results:
        assert_same_rows(result, baseline)


def test_model_learns_word_order(spark):
    sentence = "the quick brown fox jumps over a lazy dog "
    model = language_model.train_language_model(
        documents(spark, [sentence * 12] * 200).repartition(2)
    )
    eval_docs = documents(
        spark, [sentence * 3, " ".join(reversed(sentence.split() * 3))]
    )
    (_, forward_score, base_score), (_, reversed_score, _) = collect_sorted_rows(
        language_model.score_documents(eval_docs, model),
        "doc_id",
        "score",
        "base_score",
    )
    assert reversed_score < base_score < base_score / 3 < forward_score < 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    scored = queries.language_model_scores(spark, data_dir("sf0.01"))
    docs = [(doc["doc_id"], doc["text"]) for doc in stored("sf0.01")]
    assert_same_rows(
        collect_sorted_rows(scored, *BASE_COLUMNS),
        reference_unigram_scores(docs, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10),
    )
    score, base_score = (
        scored.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert 0.98 * base_score < score < 0


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = edge_case_documents(spark).withColumns({"row": F.lit(1), "token": F.lit(2)})
    pairs = [(doc.doc_id, doc.text) for doc in docs.collect()]
    for held_out, is_training in (
        (F.lit(False), lambda doc_id: True),
        (F.lit(True), lambda doc_id: False),
    ):
        scored = language_model.train_and_score(docs, held_out)
        assert_same_rows(
            collect_sorted_rows(scored, *BASE_COLUMNS),
            reference_unigram_scores(pairs, is_training),
        )
        assert all(
            math.isfinite(row.score) and row.score <= 0 for row in scored.collect()
        )
    assert language_model.train_and_score(docs.limit(0), is_held_out(10)).isEmpty()
