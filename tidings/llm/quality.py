"""Reject repetitive and incompressible text based on its zstandard compression ratio.

The compression ratio of prose falls within a band whose bounds decrease with text length. Boilerplate
and spam fall below the band, and encoded or random data above it. Fixed-size chunks are also checked,
because the overall ratio of a long document can mask a low-quality section.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm import workers
from tidings.llm.frames import unique_column_name, text_or_empty
from tidings.llm.words import Words, mix_bits, window_hashes

# (length in bytes, min ratio, max ratio), where the ratio is compressed size / uncompressed size.
PROSE_BANDS = (
    (64, 0.50, 1.30),
    (256, 0.38, 1.00),
    (1024, 0.28, 0.74),
    (4096, 0.22, 0.68),
    (16384, 0.18, 0.64),
    (65536, 0.15, 0.62),
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
        "base_failed boolean, kept boolean, reason string, ratio double",
        "n_chunks bigint, n_repetitive_chunks bigint, n_incompressible_chunks bigint",
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Ratio bounds are interpolated between the entries of ``bands`` by log length."""

    bands: Sequence[tuple[int, float, float]] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_bad_chunk_share: float = 0.3
    level: int = 3
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30

    def band(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum acceptable compression ratios for the given lengths."""
        lengths, min_ratios, max_ratios = np.transpose(self.bands)
        log_size = np.log(np.maximum(n_bytes, 1))
        return np.interp(log_size, np.log(lengths), min_ratios), np.interp(
            log_size, np.log(lengths), max_ratios
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, a ``kept`` flag and a rejection ``reason`` based on the ``text`` column.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in repeated n-grams. ``base_failed`` flags too few words or too many
    repeated words. Any other text is kept if its ``ratio`` and enough of its chunk ratios are within
    the band. The last chunk is aligned to the end of the text, so the chunks cover all of it.

    Null text is treated as empty and rejected as too short. Rows are evaluated independently. Existing
    columns named like the outputs are overwritten, and others pass through. Empty input yields empty
    output. Long texts are not truncated and need about 15 times their size in memory.
    """
    workers.ship_package(docs.sparkSession)

    @F.arrow_udf(f"struct<{_METRICS_SCHEMA}>")
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = zstandard.ZstdCompressor(level=rules.level)
        for texts in batches:
            yield workers.map_chunks(
                texts, lambda sub_batch: _evaluate_batch(sub_batch, rules, compressor)
            )

    metrics_col = unique_column_name(docs, "_quality")
    # Mark the UDF non-deterministic so that a downstream filter on its result does not re-evaluate it.
    with_metrics = docs.withColumn(
        metrics_col, compute_metrics.asNondeterministic()(text_or_empty())
    )
    fields = with_metrics.schema[metrics_col].dataType.names
    return with_metrics.withColumns(
        {field: F.col(metrics_col)[field] for field in fields}
    ).drop(metrics_col)


def _evaluate_batch(
    texts: pa.Array, rules: QualityRules, compressor: zstandard.ZstdCompressor
) -> pa.Array:
    counts = _compute_text_counts(texts, rules.repeat_window)
    content, offsets = workers.get_string_buffers(texts)
    sizes = np.diff(offsets)
    chunk_bytes = rules.chunk_bytes

    def compute_ratios(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        view = memoryview(content)
        compressed_sizes = [
            len(compressor.compress(view[start:end]))
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.array(compressed_sizes) / np.maximum(ends - starts, 1)

    ratio = compute_ratios(offsets[:-1], offsets[1:])
    n_chunks = np.where(sizes > chunk_bytes, -(-sizes // chunk_bytes), 0)
    starts = (
        np.repeat(offsets[:-1], n_chunks)
        + workers.concat_ranges(np.zeros_like(n_chunks), n_chunks) * chunk_bytes
    )
    starts = np.minimum(starts, np.repeat(offsets[1:] - chunk_bytes, n_chunks))
    chunk_ratios, (chunk_min, chunk_max) = compute_ratios(
        starts, starts + chunk_bytes
    ), rules.band(chunk_bytes)
    n_low = workers.segment_sums(
        chunk_ratios < chunk_min, workers.sizes_to_offsets(n_chunks)
    )
    n_high = workers.segment_sums(
        chunk_ratios > chunk_max, workers.sizes_to_offsets(n_chunks)
    )
    min_ratio, max_ratio = rules.band(sizes)
    too_many_bad_chunks = n_low + n_high > rules.max_bad_chunk_share * n_chunks
    failures = {
        "too_short": counts["n_words"] < rules.min_words,
        "repeated_words": 100 * counts["n_repeat_words"]
        > rules.max_repeat_percent * counts["n_words"],
        "repetitive": ratio < min_ratio,
        "incompressible": ratio > max_ratio,
        "repetitive_chunks": too_many_bad_chunks & (n_low >= n_high),
        "incompressible_chunks": too_many_bad_chunks,
    }
    reason = np.select(list(failures.values()), list(failures), "")
    results = {
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": reason == "",
        "reason": pa.array(reason, mask=reason == ""),
        "ratio": ratio,
        "n_chunks": n_chunks,
        "n_repetitive_chunks": n_low,
        "n_incompressible_chunks": n_high,
    }
    return pa.record_batch(counts | results).to_struct_array()


def _compute_text_counts(texts: pa.Array, window_size: int) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    content, offsets = workers.get_string_buffers(texts)
    lengths = pc.utf8_length(words.distinct.view(pa.string())).to_numpy()
    counts = (
        words.counts,
        workers.segment_sums(lengths[words.codes], words.offsets),
        np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[content]), offsets)),
        _count_duplicate_lines(texts),
        workers.segment_sums(_in_repeated_window(words, window_size), words.offsets),
    )
    return dict(zip(_COUNT_COLUMNS, counts))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    text_indices = pc.list_parent_indices(lines_per_text).filter(has_word).to_numpy()
    keys = np.sort(
        text_indices << 32
        | pc.dictionary_encode(lines.filter(has_word)).indices.to_numpy()
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _in_repeated_window(words: Words, window_size: int) -> np.ndarray:
    """Flag each word covered by an n-gram that repeats within its text. N-grams are compared by 64-bit hash."""
    text_indices = words.owners()
    hashes = window_hashes(
        mix_bits((text_indices << 32 | words.codes).view(np.uint64)), window_size
    )
    sorted_hashes = np.sort(hashes)
    repeated_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    starts = (
        pc.indices_nonzero(pc.is_in(hashes, repeated_hashes))
        .to_numpy()
        .astype(np.int64)
    )
    covered = np.zeros(len(text_indices), bool)
    for offset in range(window_size):
        covered[starts + offset] = True
    return covered
