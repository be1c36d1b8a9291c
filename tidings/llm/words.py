"""Vectorised word splitting and n-gram hashing for batches of texts."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidings.llm.workers import as_binary, get_string_buffers, sizes_to_offsets

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, split on ASCII whitespace. Each ``distinct`` word is processed once.

    ``codes`` holds each word's index in ``distinct``, and ``offsets`` the index of each text's first word.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. ``texts`` must not contain nulls."""
        content, text_offsets = get_string_buffers(texts)
        in_word = (content != 0x20) & (content - np.uint8(0x09) > 0x0D - 0x09)
        is_word_start = in_word.copy()
        is_word_start[1:] &= ~in_word[:-1]
        text_starts = text_offsets[:-1][text_offsets[:-1] < len(content)]
        is_word_start[text_starts] = in_word[text_starts]
        word_bytes = content[in_word]
        word_starts = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
        encoded = pc.dictionary_encode(as_binary(word_bytes, word_starts))
        offsets = np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return each word's 64-bit hash, which is stable across batches."""
        return hash_strings(self.distinct)[self.codes]


def hash_strings(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    byte_strings = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings, repeat(seed)),
        np.uint64,
        len(values),
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values, omitting incomplete trailing windows."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    mixed = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        mixed ^= hashes[offset : offset + n_windows]
        mixed *= HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(31)
    return mixed


def ngram_hashes(words: Words, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated n-gram hashes and each text's offset.

    A text with fewer than ``ngram_size`` words, including an empty one, is padded to a single n-gram.
    """
    counts = words.counts
    pad_sizes = np.maximum(ngram_size - counts, 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_sizes), 0)
    hashes = window_hashes(padded, ngram_size)
    cross_text_indices = (
        sizes_to_offsets(counts + pad_sizes)[1:-1, None] - np.arange(1, ngram_size)
    ).ravel()
    return np.delete(hashes, cross_text_indices), sizes_to_offsets(
        counts + pad_sizes - ngram_size + 1
    )
