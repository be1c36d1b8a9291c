import heapq
import itertools
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import documents, edge_case_documents, generate_text, stored
from tests.support import data_dir, collect_sorted_rows
from tidings.llm import queries, token_store, tokenization
from tidings.llm.huffman import HuffmanCode, code_lengths
from tidings.llm.token_store import TokenFormat, tokenizer_path

COUNTS = st.lists(
    st.integers(0, 1000) | st.integers(0, 10**12), min_size=1, max_size=60
).filter(any)


def load_reference_encoder(name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of():
    return load_reference_encoder()


@pytest.fixture(scope="module")
def encoder():
    return tokenization.Encoder(Path(tokenizer_path()).read_text(encoding="utf-8"))


@given(COUNTS)
def test_code_lengths_match_huffman_cost_when_limit_is_not_binding(counts):
    heap = sorted(count % 1000 + 1 for count in counts)
    cost = 0
    weights = np.array(heap)
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert code_lengths(weights, 25) @ weights == (cost or weights[0])


def test_length_limited_code_is_optimal():
    counts = np.array([1, 1, 2, 4, 8, 16, 40])
    valid_lengths = (
        candidate
        for candidate in itertools.product(range(1, 5), repeat=7)
        if sum(2.0**-bits for bits in candidate) <= 1
    )
    lengths = code_lengths(counts, 4)
    assert lengths.max() == 4 and lengths @ counts == min(
        np.dot(candidate, counts) for candidate in valid_lengths
    )
    with pytest.raises(ValueError):
        code_lengths(counts, 2)


def test_codes_are_canonical():
    payload, checkpoints = HuffmanCode(np.array([2, 1, 3, 0, 3], np.uint8)).encode(
        np.array([0, 1, 2, 4]), 2
    )
    assert (payload, checkpoints.tolist()) == (
        bytes([0b10_0_110_11, 0b1_0000000]),
        [0, 3],
    )


@settings(deadline=None)
@given(COUNTS, st.integers(6, 20), st.integers(1, 40), st.integers(1, 500))
def test_decoding_from_checkpoint_returns_remaining_symbols(
    counts, max_bits, interval, n_symbols
):
    code = HuffmanCode(code_lengths(np.array(counts), max_bits))
    symbols = np.random.default_rng(n_symbols).choice(np.flatnonzero(counts), n_symbols)
    payload, checkpoints = code.encode(symbols, interval)
    for checkpoint_idx in {0, len(checkpoints) - 1}:
        remaining = symbols[checkpoint_idx * interval :]
        assert (
            code.decode(
                payload, checkpoints[checkpoint_idx:], interval, len(remaining)
            ).tolist()
            == remaining.tolist()
        )


TEXT_FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r'.!0aZé😀\x00\x1c\x85\xa0\u2003\u3000\u1680",
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "漢",
        "42",
    ]
)


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(TEXT_FRAGMENTS).map("".join) | st.text(), min_size=1, max_size=4
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_encoder_handles_full_cache_and_other_vocabularies(
    encoder, ids_of, monkeypatch
):
    monkeypatch.setattr(tokenization, "_CACHED_PIECES", 20)
    for text in (generate_text(100, seed) for seed in range(4)):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)
    word_encoder = tokenization.Encoder(
        Path(tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    assert word_encoder.encode(pa.array(["Hello  there", ""]))[
        0
    ].tolist() == load_reference_encoder("word_bpe_49k.json")("Hello  there")


def test_tokens_round_trip_on_shared_dataset(spark, ids_of, many_blocks):
    expected, start = [], 0
    for doc in sorted(stored("sf0.001"), key=lambda doc: doc["doc_id"]):
        ids = np.array([*ids_of(doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        collect_sorted_rows(queries.stored_tokens(spark, data_dir("sf0.001")))
        == expected
    )


def test_read_range_returns_tokens_in_input_order(spark, tmp_path, ids_of):
    rows = [(9 - i, generate_text(50, i)) for i in range(10)]
    token_format = TokenFormat(end_id=50256, block_ids=200, interval=16)
    token_store.write_tokens(
        documents(spark, rows),
        str(tmp_path),
        tokenizer_path(),
        token_format,
        by_id=False,
    )
    stream = [token_id for _, text in rows for token_id in (*ids_of(text), 50256)]
    for start, end in ((0, 10**9), (37, 38), (190, 777), (5, 5)):
        chunks = sorted(
            token_store.read_range(spark, str(tmp_path), start, end).collect()
        )
        assert [token_id for chunk in chunks for token_id in chunk.ids] == stream[
            start:end
        ]


def test_handles_edge_cases_and_empty_input(spark, tmp_path, ids_of):
    docs_df = edge_case_documents(spark).withColumns(
        {"position": F.lit(1), "shard": F.lit(2)}
    )
    token_store.write_tokens(docs_df, str(tmp_path / "odd"), tokenizer_path())
    token_rows = (
        token_store.read_tokens(spark, str(tmp_path / "odd")).orderBy("start").collect()
    )
    input_docs = sorted(docs_df.collect(), key=lambda doc: doc.doc_id or 0)
    assert [(row.doc_id, row.ids) for row in token_rows] == [
        (doc.doc_id, [*ids_of(doc.text), 2]) for doc in input_docs
    ]
    token_store.write_tokens(
        docs_df.limit(0), str(tmp_path / "empty"), tokenizer_path()
    )
    assert token_store.read_tokens(spark, str(tmp_path / "empty")).isEmpty()
