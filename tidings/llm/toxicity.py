"""Score texts for toxicity after deobfuscating their spelling.

The classifier is a noisy-OR model: each deobfuscated word has some probability of making its text
toxic, and the text is clean only if none does. An insult therefore counts as much in a long text as
in a short one. A word's hazard is the sum of the weights of the word and of its prefixes, which
generalises to other forms of the same stem. A sparse prior leaves nearly all weights at zero.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import workers
from tidings.llm.deobfuscation import (
    Deobfuscator,
    fit_character_model,
    join_spaced_characters,
)
from tidings.llm.boosting import sigmoid
from tidings.llm.frames import (
    broadcast_if_small,
    sample_by_hash,
    unique_column_name,
    text_or_empty,
)
from tidings.llm.words import Words, hash_strings
from tidings.sources.storage import materialize, temporary_staging_dirs

THRESHOLD = 0.5

_STEM_LENGTHS = (4, 6)

# Expected fraction of an offensive word's occurrences that are in texts labelled toxic.
_PURITY = 0.98

# Pseudo-count of clean texts for a feature whose association with toxic texts may be due to chance.
_DOUBT = 4

# Smaller weights are noise, and would add up over a long clean text.
_MIN_WEIGHT = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_examples`` caps the labelled rows, which are sampled by a hash of their ID.

    A feature must occur in at least ``min_support`` distinct toxic texts, and at least ``min_lift`` times
    as often in toxic texts as in clean ones. All such features are fitted. ``prior_odds`` is the prior
    odds that a feature is offensive.
    """

    max_examples: int = 50_000
    min_support: int = 2
    min_lift: float = 3.0
    prior_odds: float = 1e-4
    n_steps: int = 500


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, the baseline hazard (``leak``), and the ``weights`` of hashed ``features``."""

    characters: np.ndarray
    leak: float
    features: np.ndarray
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and the classifier on those with a ``toxic`` label.

    Labels are joined on ``doc_id``. Labels with a null field are ignored, and an ID with conflicting
    labels is toxic. Identical texts are deduplicated. Without toxic examples, every text gets the
    same low score.
    """
    char_model = fit_character_model(docs)
    deduped_labels_df = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sampled_df = sample_by_hash(
        deduped_labels_df, F.xxhash64("doc_id"), config.max_examples
    )
    labelled_df = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_df, config.max_examples), "doc_id"
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deobfuscator = Deobfuscator(char_model)
        for batch in workers.limit_batch_bytes(batches):
            words, text_indices, word_ids = _deobfuscate_words(
                batch["text"], deobfuscator
            )
            features = _features(words)[word_ids]
            offsets = (
                np.searchsorted(text_indices, np.arange(len(batch) + 1))
                * features.shape[1]
            )
            yield batch.drop_columns("text").append_column(
                "features", workers.as_lists(features.ravel(), offsets)
            )

    texts_df = labelled_df.select(
        F.xxhash64(text_or_empty()).alias("key"), "toxic", text_or_empty().alias("text")
    )
    with temporary_staging_dirs(docs.sparkSession):
        deduped_df = texts_df.groupBy("key").agg(
            F.max("toxic").alias("toxic"), F.first("text").alias("text")
        )
        examples_df = workers.map_batches(
            deduped_df,
            extract_features,
            "key bigint, toxic boolean, features array<int>",
        )
        return ToxicityModel(
            char_model, *_fit_noisy_or(materialize(examples_df), config)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, and ``predicted``, which is 1 at or above ``THRESHOLD``.

    Only ``text`` is used. Null or empty text gets the baseline score. Existing ``score`` and ``predicted``
    columns are replaced, and others pass through. Empty input produces empty output. Long text is not
    truncated; scoring it takes linear time and about ten times its size in memory.
    """
    scored_df = docs.withColumn("score", _score(docs.sparkSession, model))
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    score_col = unique_column_name(docs, "_score")
    return (
        docs.withColumn(score_col, _score(docs.sparkSession, model))
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def deobfuscate_texts(docs: DataFrame, char_model: np.ndarray) -> DataFrame:
    """Add ``restored``, the deobfuscated ``text`` that the classifier uses, to help explain its scores."""

    def deobfuscate(texts: pa.Array, deobfuscator: Deobfuscator) -> pa.Array:
        words = Words.of(join_spaced_characters(texts))
        restored = deobfuscator.restore(words.distinct.view(pa.string())).take(
            words.codes
        )
        joined = pc.binary_join(workers.as_lists(restored, words.offsets), " ")
        return pc.utf8_trim(pc.replace_substring_regex(joined, " +", " "), " ")

    return docs.withColumn(
        "restored",
        _apply_text_udf(docs.sparkSession, char_model, deobfuscate, "string"),
    )


def _apply_text_udf(
    spark: SparkSession,
    char_model: np.ndarray,
    func: Callable[[pa.Array, Deobfuscator], pa.Array],
    return_type: str,
) -> Column:
    workers.ship_package(spark)

    @F.arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(char_model)
        for texts in batches:
            yield workers.map_chunks(texts, lambda chunk: func(chunk, deobfuscator))

    # Marked non-deterministic so that a downstream filter on the result does not re-evaluate the UDF.
    return text_udf.asNondeterministic()(text_or_empty())


def _score(spark: SparkSession, model: ToxicityModel) -> Column:
    def score_texts(texts: pa.Array, deobfuscator: Deobfuscator) -> pa.Array:
        words, text_indices, word_ids = _deobfuscate_words(texts, deobfuscator)
        features = _features(words)
        weight_indices = (
            pc.index_in(features.ravel(), pa.array(model.features))
            .fill_null(-1)
            .to_numpy()
        )
        hazards = (
            np.append(model.weights, 0.0)[weight_indices]
            .reshape(features.shape)
            .sum(axis=1)
        )
        return pa.array(
            -np.expm1(
                -model.leak - np.bincount(text_indices, hazards[word_ids], len(texts))
            )
        )

    return _apply_text_udf(spark, model.characters, score_texts, "double")


def _deobfuscate_words(
    texts: pa.Array, deobfuscator: Deobfuscator
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch's deobfuscated vocabulary, and each occurrence's text index and vocabulary index."""
    raw_words = Words.of(join_spaced_characters(texts))
    restored = Words.of(deobfuscator.restore(raw_words.distinct.view(pa.string())))
    n_parts = restored.counts[raw_words.codes]
    word_ids = restored.codes[
        workers.concat_ranges(restored.offsets[raw_words.codes], n_parts)
    ]
    return (
        restored.distinct.view(pa.string()),
        np.repeat(raw_words.owners(), n_parts),
        word_ids,
    )


def _features(words: pa.Array) -> np.ndarray:
    """Return 32-bit hashes of each word and its stems, with 0 where the word is too short for a stem."""
    lengths = pc.utf8_length(words).to_numpy()
    columns = [hash_strings(words)]
    for stem_length in _STEM_LENGTHS:
        stems = pc.dictionary_encode(pc.utf8_slice_codeunits(words, 0, stem_length))
        columns.append(
            hash_strings(stems.dictionary, stem_length)[stems.indices.to_numpy()]
            * (lengths > stem_length)
        )
    return np.column_stack(columns).astype(np.int32)


def _select_candidate_features(
    examples_df: DataFrame, toxic_rate: float, config: TrainingConfig
) -> pa.Table:
    """Return one row per candidate feature and toxic text containing it, with counts and ``support``.

    Support is the smallest of the distinct counts of toxic texts, preceding words and following words,
    so that a text's rare words do not look offensive just because it has many near-duplicates.
    """
    stride = 1 + len(_STEM_LENGTHS)
    word_start = F.col("at") - F.col("at") % stride
    occurrences_df = (
        examples_df.select(
            "key", "toxic", "features", F.posexplode("features").alias("at", "feature")
        )
        .withColumns(
            {
                "before": F.get("features", word_start - stride),
                "after": F.get("features", word_start + stride),
            }
        )
        .drop("features")
        .fillna(0, ["before", "after"])
        .filter(F.col("feature") != 0)
    )
    totals_df = occurrences_df.groupBy("feature").agg(
        F.count_if("toxic").alias("n_toxic"), F.count("*").alias("n_all")
    )
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_all") - F.col("n_toxic")
    meets_min_lift = (
        n_toxic * (1 - toxic_rate) >= config.min_lift * toxic_rate * n_clean
    )
    high_lift_df = totals_df.filter(meets_min_lift & (n_toxic >= config.min_support))
    toxic_df = materialize(occurrences_df.filter("toxic").join(high_lift_df, "feature"))
    support = F.least(*map(F.count_distinct, ("key", "before", "after"))).alias(
        "support"
    )
    supported_df = (
        toxic_df.groupBy("feature")
        .agg(support)
        .filter(F.col("support") >= config.min_support)
    )
    candidates_df = toxic_df.join(supported_df, "feature")
    counts = (
        candidates_df.groupBy("feature", "support", "n_toxic", "n_all", "key")
        .count()
        .toArrow()
    )
    return counts.sort_by([("feature", "ascending"), ("key", "ascending")])


def _fit_noisy_or(
    examples_df: DataFrame, config: TrainingConfig
) -> tuple[float, np.ndarray, np.ndarray]:
    """Maximise the posterior using expectation-maximisation (EM).

    Clean texts contribute only through each feature's total count, so candidate feature counts are
    collected only for toxic texts. The likelihood alone needs just one offensive feature to explain a
    toxic text; the prior gives weight to every feature whose association is unlikely to be chance.
    """
    n_toxic, n_texts = examples_df.agg(F.count_if("toxic"), F.count("*")).first()
    toxic_rate = (n_toxic + 1) / (n_texts + 2)
    candidates = _select_candidate_features(examples_df, toxic_rate, config)
    features, first_indices, columns = np.unique(
        candidates["feature"].to_numpy(), return_index=True, return_inverse=True
    )
    rows = np.unique(candidates["key"].to_numpy(), return_inverse=True)[1]
    counts = candidates["count"].to_numpy()
    support, toxic_counts, total_counts = (
        candidates[name].to_numpy()[first_indices]
        for name in ("support", "n_toxic", "n_all")
    )
    p_offensive = sigmoid(
        np.log(config.prior_odds)
        + support * np.log(_PURITY / toxic_rate)
        + (total_counts - toxic_counts) * np.log((1 - _PURITY) / (1 - toxic_rate))
    )
    exposure = total_counts + p_offensive + _DOUBT * (1 - p_offensive)
    leak, weights = 0.1, np.full(len(features), 0.1)
    for _ in range(config.n_steps):
        inv_p_toxic = -1 / np.expm1(
            -leak - np.bincount(rows, weights[columns] * counts, n_toxic)
        )
        weights = (
            weights * np.bincount(columns, inv_p_toxic[rows] * counts, len(features))
            + p_offensive
        ) / exposure
        leak = (leak * inv_p_toxic.sum() + 0.01) / (n_texts + 1)
    meets_min_weight = weights >= _MIN_WEIGHT
    return (
        float(leak),
        features[meets_min_weight].astype(np.int32),
        weights[meets_min_weight],
    )
