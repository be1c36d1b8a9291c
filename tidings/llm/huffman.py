"""Vectorized canonical, length-limited Huffman coding for token ids."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# A code plus its bit offset within a byte must fit in the decoder's 32-bit window.
MAX_CODE_LENGTH = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge. Unused symbols get 0."""
    used_symbols = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_LENGTH or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"{len(used_symbols)} symbols cannot have codes of at most {max_bits} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    leaves = counts[used_symbols].astype(np.int64)
    leaf_masks, packages = [], leaves[:0]
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_symbols[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code defined by ``lengths``. Codes are ordered by length, then by symbol."""

    lengths: np.ndarray

    @cached_property
    def width(self) -> int:
        """The maximum code length in bits."""
        return int(self.lengths.max(initial=1))

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray]:
        """The symbols in canonical order and the number of lookup table entries for each."""
        used_symbols = np.flatnonzero(self.lengths)
        symbols = used_symbols[np.argsort(self.lengths[used_symbols], kind="stable")]
        return symbols, 1 << (self.width - self.lengths[symbols].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each symbol's code, left-aligned in a 64-bit integer."""
        symbols, slot_counts = self._slots
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[symbols] = (np.cumsum(slot_counts) - slot_counts).astype(
            np.uint64
        ) << np.uint64(64 - self.width)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding lookup table, mapping the next ``width`` bits to ``symbol << 5 | code_length``."""
        symbols, slot_counts = self._slots
        table = np.repeat(symbols << 5 | self.lengths[symbols], slot_counts).astype(
            np.uint32
        )
        return np.pad(table, (0, (1 << self.width) - len(table)))

    def encode(self, symbols: np.ndarray, interval: int) -> tuple[bytes, np.ndarray]:
        """Return the MSB-first bitstream and the bit offset of every ``interval``-th symbol."""
        if not len(symbols):
            return b"", np.zeros(0, np.int64)
        lengths = self.lengths.take(symbols)
        if not lengths.all():
            raise ValueError("a symbol has no code")
        ends = np.cumsum(lengths, dtype=np.int64)
        starts = ends - lengths
        # Codes are shorter than a 32-bit word, so their starts never skip a word and each spans at most two.
        shifted_codes = self._codes.take(symbols) >> (starts & 31).view(np.uint64)
        word_pairs = np.add.reduceat(
            shifted_codes, np.flatnonzero(np.diff(starts >> 5, prepend=-1))
        )
        words = np.append(word_pairs >> np.uint64(32), np.uint64(0))
        words[1:] |= word_pairs & np.uint64(0xFFFFFFFF)
        return (
            words.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8],
            starts[::interval],
        )

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, interval: int, n_symbols: int
    ) -> np.ndarray:
        """Decode ``n_symbols`` symbols starting at the first checkpoint, vectorized across checkpoints."""
        padded = payload + bytes(4)
        lookahead = np.ndarray(len(payload) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        bit_offsets = checkpoints.astype(np.uint32)
        entries = np.empty((min(interval, n_symbols), len(bit_offsets)), np.uint32)
        for entry in entries:
            bits = lookahead.take(bit_offsets >> 3, mode="clip") << (bit_offsets & 7)
            self._table.take(bits >> (32 - self.width), out=entry, mode="clip")
            bit_offsets += entry & 31
        return (entries.T >> 5).ravel()[:n_symbols]
