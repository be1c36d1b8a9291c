"""Encode texts with a ``tokenizers`` vocabulary, caching the token IDs of each distinct word."""

import functools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidings.llm.workers import (
    as_binary,
    get_string_buffers,
    sizes_to_offsets,
    concat_ranges,
)

# Above this cache size, the pieces used by the fewest batches are evicted (LFU).
_CACHED_PIECES = 600_000
_PIECES_PER_CALL = 2048

# Bytes that cannot start a whitespace character. In UTF-8, non-ASCII whitespace starts with
# C2, E1, E2 or E3.
_IS_NON_SPACE = np.arange(256) > 0x20
_IS_NON_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_LETTER = np.array([byte < 0x80 and chr(byte).isalpha() for byte in range(256)])


def _splits_like_gpt2(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and config.get("normalizer") is None
        and not config["model"].get("dropout")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


class Encoder:
    """Caching encoder whose output exactly matches ``encode(text, add_special_tokens=False)``.

    Byte-level BPE pre-tokenizes text into words before merging, so text can be split at any guaranteed
    word boundary and the token IDs of each piece cached. Other tokenizers encode whole texts.
    Special token strings are encoded as ordinary text, so documents cannot inject special tokens.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _splits_like_gpt2(json.loads(definition))
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self._bytes_of = np.array(
            [len(self._tokenizer.id_to_token(i) or "") for i in range(self.n_ids)]
        )
        self._pieces = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's offset. ``texts`` must not contain nulls."""
        if not self._by_pieces:
            encodings = (
                self._tokenizer.encode(text.as_py(), add_special_tokens=False)
                for text in texts
            )
            ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
            return np.concatenate(ids), sizes_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        content, text_offsets = get_string_buffers(texts)
        starts = _piece_starts(content, text_offsets)
        pieces = pc.dictionary_encode(as_binary(content, starts))
        slots = self._places(pieces.dictionary)
        codes = pieces.indices.to_numpy()
        id_starts = self._offsets[slots]
        sizes = (self._offsets[slots + 1] - id_starts)[codes]
        return (
            self._ids[concat_ranges(id_starts[codes], sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(starts, text_offsets)],
        )

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache slot of each distinct piece, adding any that are not yet cached."""
        if len(self._pieces) > _CACHED_PIECES:
            self._keep(
                np.argsort(-self._uses, kind="stable")[: _CACHED_PIECES * 4 // 5]
            )
        # The batch is the smaller side, so the hash table is built from it and probed with the cache.
        batch_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        slots = np.full(len(pieces), -1)
        slots[batch_indices[batch_indices >= 0]] = np.flatnonzero(batch_indices >= 0)
        is_new = slots < 0
        slots[is_new] = len(self._pieces) + np.arange(is_new.sum())
        self._add(pieces.filter(is_new))
        self._uses[slots] += 1
        return slots

    def _keep(self, slots: np.ndarray) -> None:
        sizes = np.diff(self._offsets)[slots]
        self._ids, self._offsets = self._ids[
            concat_ranges(self._offsets[slots], sizes)
        ], sizes_to_offsets(sizes)
        self._pieces, self._uses = self._pieces.take(slots), self._uses[slots]

    def _add(self, pieces: pa.Array) -> None:
        encoded = [self._ids[:0]]
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            words = (
                pieces[start : start + _PIECES_PER_CALL].view(pa.string()).to_pylist()
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [words], is_pretokenized=True, add_special_tokens=False
            )
            encoded.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(encoded)
        ends = np.searchsorted(
            sizes_to_offsets(self._bytes_of[ids]), get_string_buffers(pieces)[1][1:]
        )
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._uses = np.pad(self._uses, (0, len(pieces)))


def _piece_starts(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return safe split offsets: text boundaries, spaces that precede a word, and ends of ASCII letter runs."""
    is_start = np.zeros(len(content) + 1, bool)
    is_letter = _IS_LETTER[content]
    is_start[1:-1] = is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
    is_prefix_space = (content[:-1] == 0x20) & _IS_NON_SPACE[content[1:]]
    is_prefix_space[
        text_offsets[(text_offsets > 0) & (text_offsets < len(content))] - 1
    ] = False
    is_start[: len(is_prefix_space)] |= is_prefix_space
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


@functools.lru_cache(maxsize=1)
def get_encoder(definition: str) -> Encoder:
    """Return the per-process encoder for a tokenizer's JSON, so that its cache is reused across tasks."""
    return Encoder(definition)
