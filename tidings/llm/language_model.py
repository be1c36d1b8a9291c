"""Score whole documents with a recurrent language model trained on the corpus.

Tokens are ASCII-lowercased words plus an end token. The ``gru`` network predicts the next token's
frequency class and then the member within that class. The most frequent tokens each have a dedicated
symbol. Every other word is hashed as a whole to a symbol in its class, which is also used as the network
input. Words that share a symbol split its probability according to their exact corpus counts, so the
vocabulary size is unbounded.

Training is data-parallel with parameter averaging: each round trains a copy of the weights on every
shard, then averages the copies. Each document is used in exactly one round. A hash determines its round,
shard and sort order, so the model is independent of the input partitioning and the number of cores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm import gru, workers
from tidings.llm.frames import text_or_empty
from tidings.llm.words import Words, hash_strings
from tidings.sources.storage import materialize

# Words are never empty, so the empty string is safe to use as the end token.
_END_TOKEN = ""
_MAX_COMMON_WORD_LENGTH = 64
_COUNTS_PER_FLUSH = 1_000_000
_SYMBOL_BYTES_PER_PASS = 16 << 20

_ENCODED_SCHEMA = (
    "row bigint, doc_id bigint, symbols binary, n_known bigint, log_counts double, "
    "log_shares double, rare array<string>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``smoothing`` is added to every count, including that of an unknown word.

    Counts for the ``n_common`` most frequent words are broadcast; the rest are looked up with a join. The
    last ``hashed_share`` of the network's classes is reserved for words without a dedicated symbol.
    """

    shape: gru.NetworkShape = gru.NetworkShape()
    smoothing: float = 0.1
    rates: tuple[float, ...] = (0.02, 0.015, 0.01, 0.004)
    min_updates: int = 40
    n_common: int = 300_000
    hashed_share: float = 0.25
    tokens_per_shard: int = 1_000_000
    seed: int = 0

    @property
    def n_own(self) -> int:
        """The number of tokens with a dedicated (non-hashed) symbol."""
        return (
            self.shape.n_classes - math.ceil(self.hashed_share * self.shape.n_classes)
        ) * self.shape.class_size


@dataclass(frozen=True)
class Vocabulary:
    """A DataFrame of all training token ``counts``, plus bounded-size summaries held on the driver.

    ``common`` holds the most frequent words with their counts and symbol ids. ``masses`` holds the
    smoothed count of every symbol.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    common: pa.Table
    masses: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model's vocabulary, network weights and training configuration."""

    vocabulary: Vocabulary
    weights: gru.Weights
    schedule: TrainingConfig


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train the model on all rows of ``docs``, which must have ``doc_id`` and ``text`` columns."""
    vocabulary = count_tokens(docs, config)
    return _train(_encode(docs, vocabulary, config), vocabulary, config)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document with a trained model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.
    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` is the
    same under the smoothed unigram baseline.

    Null or empty text is scored as a single end token. Duplicate rows are scored separately, and extra
    columns are ignored. A model trained on no text still gives finite scores. Long texts are scored
    sequentially without truncation, and an empty input gives an empty result.
    """
    return _score(_encode(docs, model.vocabulary, model.schedule), model)


def train_and_score(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows not matching ``held_out``, a predicate on ``doc_id``, then score all rows.

    This saves one scan of the text over training and scoring separately. See :func:`score_documents`.
    """
    vocabulary = count_tokens(docs.filter(~held_out), config)
    encoded_df = _encode(docs, vocabulary, config)
    return _score(encoded_df, _train(encoded_df.filter(~held_out), vocabulary, config))


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts))


def count_tokens(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Vocabulary:
    """Build the vocabulary from token counts, pre-aggregating within each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array([], pa.string())
        totals = np.zeros(0)
        for batch in workers.limit_batch_bytes(batches):
            words = _words(batch["text"])
            merged = pc.dictionary_encode(
                pa.concat_arrays(
                    [tokens, words.distinct.view(pa.string()), pa.array([_END_TOKEN])]
                )
            )
            counts = np.concatenate([totals, np.bincount(words.codes), [len(batch)]])
            tokens = merged.dictionary
            totals = np.bincount(merged.indices.to_numpy(), counts)
            if len(tokens) > _COUNTS_PER_FLUSH:
                yield pa.record_batch(
                    {"token": tokens, "count": totals.astype(np.int64)}
                )
                tokens = pa.array([], pa.string())
                totals = np.zeros(0)
        yield pa.record_batch({"token": tokens, "count": totals.astype(np.int64)})

    partial_counts_df = workers.map_batches(
        docs.select(text_or_empty().alias("text")),
        count_partition,
        "token string, count bigint",
    )
    counts_df = materialize(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    return _build_vocabulary(counts_df, config)


def _build_vocabulary(counts_df: DataFrame, config: TrainingConfig) -> Vocabulary:
    shape = config.shape
    smoothing = config.smoothing
    is_end = F.col("token") == _END_TOKEN
    n_tokens, n_distinct, n_end_tokens = counts_df.agg(
        F.sum("count"), F.count("*"), F.sum(F.when(is_end, F.col("count")))
    ).first()
    words_df = counts_df.filter(
        ~is_end & (F.length("token") <= _MAX_COMMON_WORD_LENGTH)
    )
    top_words = _most_frequent_words(words_df, max(config.n_common, config.n_own))
    common = pa.concat_tables(
        [pa.table([[_END_TOKEN], [n_end_tokens or 0]], top_words.schema), top_words]
    )
    common = common.append_column(
        "symbol", [_common_symbols(common, n_tokens or 0, config)]
    ).combine_chunks()

    def assign_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "symbol": _rare_symbols(batch["token"], shape),
                    "count": batch["count"],
                }
            )

    min_count = pc.min(top_words["count"]).as_py() or math.inf
    rare_df = counts_df.filter(
        ~is_end
        & ((F.length("token") > _MAX_COMMON_WORD_LENGTH) | (F.col("count") < min_count))
    )
    hashed_df = workers.map_batches(
        rare_df, assign_symbols, "symbol bigint, count bigint"
    )
    symbol_counts = np.bincount(
        common["symbol"], common["count"].to_numpy() + smoothing, shape.n_symbols
    )
    for symbol, count in (
        hashed_df.groupBy("symbol")
        .agg(F.sum("count") + smoothing * F.count("*"))
        .collect()
    ):
        symbol_counts[symbol] += count
    symbol_counts[-shape.class_size :] += smoothing
    return Vocabulary(counts_df, n_tokens or 0, n_distinct, common, symbol_counts)


def _common_symbols(
    common: pa.Table, n_tokens: int, config: TrainingConfig
) -> np.ndarray:
    """Assign symbols to the top tokens by rank and hash the rest within equal-frequency classes."""
    shape, n_dedicated = config.shape, config.n_own
    dedicated_counts, hashed_counts = np.split(
        common["count"].to_numpy(), [n_dedicated]
    )
    n_hashed_classes = (shape.n_symbols - n_dedicated) // shape.class_size
    classes = (
        (np.cumsum(hashed_counts) - 1)
        * n_hashed_classes
        // max(n_tokens - dedicated_counts.sum(), 1)
    )
    members = (
        _rare_symbols(common["token"][n_dedicated:].combine_chunks(), shape)
        % shape.class_size
    )
    return np.append(
        np.arange(len(dedicated_counts)),
        n_dedicated + classes * shape.class_size + members,
    )


def _rare_symbols(words: pa.Array, shape: gru.NetworkShape) -> np.ndarray:
    """Hash rare and out-of-vocabulary words to symbols in the last class."""
    return (
        shape.n_symbols - 1 - (hash_strings(words) % shape.class_size).astype(np.int64)
    )


def _most_frequent_words(words_df: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` words by descending count, dropping a tied group that does not fit."""
    histogram_df = words_df.groupBy("count").agg(F.count("*").alias("n"))
    top_bins = histogram_df.orderBy(F.desc("count")).limit(max_words).toArrow()
    top_counts = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["n"].to_numpy()) <= max_words
    ]
    top_words_df = words_df.filter(
        F.col("count") >= int(top_counts[-1]) if len(top_counts) else F.lit(False)
    )
    return top_words_df.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )


def _encode(
    docs: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> DataFrame:
    """Encode each text as ``symbols`` and compute partial scores from the broadcast word counts.

    ``log_counts`` is the sum of the log smoothed counts, and ``log_shares`` is the sum of
    log P(word | symbol). Both treat ``rare`` words as unknown until their counts are joined in scoring.
    """
    shape = config.shape
    smoothing = config.smoothing
    n_dedicated = config.n_own
    symbol_counts = vocabulary.masses
    common_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary.common)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = common_broadcast.value
        known_counts = np.append(common["count"].to_numpy(), 0)
        for batch in workers.limit_batch_bytes(batches):
            words = _words(batch["text"])
            distinct = words.distinct.view(pa.string())
            ranks = pc.index_in(distinct, common["token"]).fill_null(-1).to_numpy()
            symbols = common["symbol"].to_numpy()[ranks]
            symbols[ranks < 0] = _rare_symbols(distinct.filter(ranks < 0), shape)
            log_counts = np.log10(known_counts[ranks] + smoothing)
            log_shares = (log_counts - np.log10(symbol_counts[symbols])) * (
                symbols >= n_dedicated
            )
            is_rare = (ranks < 0)[words.codes]
            n_rare = workers.segment_sums(is_rare, words.offsets)
            stream = np.insert(
                symbols.astype(np.uint16)[words.codes],
                words.offsets[1:],
                gru.END_SYMBOL,
            )
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "doc_id": batch["doc_id"],
                    "symbols": workers.as_binary(
                        stream, workers.sizes_to_offsets(words.counts + 1)
                    ),
                    "n_known": words.counts - n_rare + (known_counts[0] > 0),
                    "log_counts": workers.segment_sums(
                        log_counts[words.codes], words.offsets
                    )
                    + math.log10(known_counts[0] + smoothing),
                    "log_shares": workers.segment_sums(
                        log_shares[words.codes], words.offsets
                    ),
                    "rare": workers.as_lists(
                        distinct.take(words.codes[is_rare]),
                        workers.sizes_to_offsets(n_rare),
                    ),
                }
            )

    texts_df = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    return materialize(workers.map_batches(texts_df, encode_partition, _ENCODED_SCHEMA))


def _iter_symbol_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in workers.limit_batch_bytes(batches, "symbols", _SYMBOL_BYTES_PER_PASS):
        data, offsets = workers.get_string_buffers(batch["symbols"])
        yield batch, data.view(np.uint16), offsets // 2


def _train(
    encoded_df: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> LanguageModel:
    weights = gru.initial_weights(config.shape, vocabulary.masses, config.seed)
    n_rounds = len(config.rates)
    key = F.xxhash64(F.lit(config.seed), "doc_id", "symbols")
    n_shards = vocabulary.n_tokens // (n_rounds * config.tokens_per_shard) + 1
    keyed_df = encoded_df.select(key.alias("key"), "symbols")
    shard_id = F.pmod(F.hash("key"), F.lit(n_shards))
    for round_idx, learning_rate in enumerate(config.rates):
        sharded_df = keyed_df.filter(
            F.pmod("key", F.lit(n_rounds)) == round_idx
        ).repartitionById(n_shards, shard_id)
        weights = _train_and_average_shards(
            weights, sharded_df.sortWithinPartitions("key"), config, learning_rate
        )
    return LanguageModel(vocabulary, weights, config)


def _train_and_average_shards(
    weights: gru.Weights,
    sequences_df: DataFrame,
    config: TrainingConfig,
    learning_rate: float,
) -> gru.Weights:
    """Train a copy of the weights for one pass on each shard and average them, weighted by symbol count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = gru.AdamOptimizer(weights, config.shape, learning_rate)
        n_symbols = 0
        for _, symbols, _ in _iter_symbol_batches(batches):
            optimizer.learn(symbols, config.min_updates)
            n_symbols += len(symbols)
        if n_symbols:
            yield pa.record_batch(
                {"n_symbols": [n_symbols], "values": [optimizer.vector]}
            )

    shard_weights_df = workers.map_batches(
        sequences_df, train_partition, "n_symbols bigint, values array<float>"
    )
    # Decimal addition is exact, so the sum is deterministic regardless of shard order.
    weighted_value = F.col("value").cast("decimal(17, 9)") * F.col("n_symbols")
    weighted_mean = F.sum(weighted_value).cast("double") / F.sum("n_symbols")
    exploded_df = shard_weights_df.select(
        "n_symbols", F.posexplode("values").alias("at", "value")
    )
    averaged = (
        exploded_df.groupBy("at")
        .agg(weighted_mean.alias("value"))
        .toArrow()
        .sort_by("at")
    )
    vector = averaged["value"].to_numpy().astype(np.float32)
    return gru.unflatten(vector, weights) if len(vector) else weights


def _score(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    vocabulary = model.vocabulary
    weights = model.weights
    shape = model.schedule.shape
    smoothing = model.schedule.smoothing

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, symbols, offsets in _iter_symbol_batches(batches):
            network_scores = gru.log_likelihoods(
                weights, shape, symbols, offsets
            ) / math.log(10)
            output_batch = batch.drop_columns("symbols").append_column(
                "n_tokens", np.diff(offsets)
            )
            yield output_batch.append_column("network", network_scores)

    base_schema = "row bigint, doc_id bigint, n_known bigint, log_counts double, log_shares double"
    scored_df = workers.map_batches(
        encoded_df.drop("rare"),
        score_partition,
        f"{base_schema}, n_tokens bigint, network double",
    )
    # The most frequent words are excluded from this join, which avoids skew from hot keys in typical text.
    rare_stats_df = (
        encoded_df.select("row", F.explode("rare").alias("token"))
        .join(vocabulary.counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") / smoothing + 1)).alias("gain"),
        )
    )
    rare_correction = F.coalesce("gain", F.lit(0.0))
    log_total = math.log10(
        vocabulary.n_tokens + smoothing * (vocabulary.n_distinct + 1)
    )
    return scored_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + rare_correction - F.col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (F.col("network") + F.col("log_shares") + rare_correction).alias("score"),
    )
