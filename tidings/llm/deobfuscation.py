"""Deobfuscate words like ``1d10t``, ``i d i o t``, ``idiiot`` or ``idiooot`` with a noisy channel model.

A word that looks obfuscated is expanded into a lattice with one step per character or run of characters,
each listing candidate decodings and their channel log probabilities. Viterbi search finds the most likely
path under a character trigram model of the corpus. Other words have a single path and are left unchanged.
"""

import functools
import math
import re
from collections.abc import Iterator
from itertools import groupby
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm import workers
from tidings.llm.frames import text_or_empty

# Maps leetspeak digits and symbols to the letters they can represent.
LEET = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}

# Channel log probabilities: a symbol substituted for a letter, a separator inside a word, an elongated
# letter, a doubled letter, and a symbol that does not represent a letter.
_SUBSTITUTION, _GAP, _REPETITION, _DOUBLING, _NOISE = map(
    math.log, (0.5, 0.5, 0.3, 0.01, 0.001)
)

# The model maps UTF-8 bytes to symbols: 0 is a word boundary, 1-26 are a-z, and non-ASCII bytes share the rest.
_N_SYMBOLS = 64
_BYTE_TO_SYMBOL = np.zeros(256, np.int32)
_BYTE_TO_SYMBOL[ord("a") : ord("z") + 1] = np.arange(1, 27)
_BYTE_TO_SYMBOL[0x80:] = 27 + np.arange(0x80) % (_N_SYMBOLS - 27)
_PSEUDO_COUNT = 8.0

_LEET_CHAR = "[0-9@$!|+*]"
_SPACED_CHARS_PATTERN = r"(?:^|\s)(?:[\pL0-9@$] ){2}[\pL0-9@$](?:$|[^\pL0-9@$])"
_SPACED_RUN = re.compile(
    r"(?<!\S)[\w@$](?: [\w@$]){2,}+(?![\w@$])|(?<!\S)[\w@$](?: [\w@$](?= )){2,}+"
)
_EDGE_PUNCTUATION_PATTERN = r"^[^\pL\pN@$]+|(?:[^\pL\pN$]|\$\$\$+)+$"
_REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in ascii_lowercase)
_OBFUSCATION_PATTERN = (
    rf"\pL{_LEET_CHAR}|{_LEET_CHAR}\pL|[\pL\pN][._-][\pL\pN]|{_REPEATED_LETTER_PATTERN}"
)

# Spaced-out letters are joined with this separator so that they stay one token until decoding.
_JOIN_CHAR = "_"


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character trigram model, returning the log probability of each symbol given the previous two."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_SYMBOLS**3, np.int64)
        for batch in workers.limit_batch_bytes(batches):
            content, offsets = workers.get_string_buffers(pc.utf8_lower(batch["text"]))
            symbols = np.insert(_BYTE_TO_SYMBOL[content], np.append(0, offsets), 0)
            # Reset the context at each word boundary.
            first_symbols = symbols[:-2] * (symbols[1:-1] > 0)
            trigrams = (
                first_symbols * _N_SYMBOLS + symbols[1:-1]
            ) * _N_SYMBOLS + symbols[2:]
            counts += np.bincount(trigrams, minlength=len(counts))
        observed = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch({"trigram": observed, "count": counts[observed]})

    partial_counts = workers.map_batches(
        docs.select(text_or_empty().alias("text")),
        count_trigrams,
        "trigram bigint, count bigint",
    )
    totals = (
        partial_counts.groupBy("trigram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_N_SYMBOLS**3)
    counts[totals["trigram"].to_numpy()] = totals["count"].to_numpy()
    counts = counts.reshape((_N_SYMBOLS,) * 3)
    probs = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        probs = (ngram_counts + _PSEUDO_COUNT * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + _PSEUDO_COUNT
        )
    return np.log(probs).astype(np.float32)


def build_lattice(word: str) -> Iterator[list[tuple[str, float]]]:
    """Yield a list of (candidate, log probability) pairs per lattice step. A space marks a word boundary."""
    for character, run in groupby(word):
        run_length = len(list(run))
        if character.isalpha():
            letters = {character: 0.0}
        elif character in LEET:
            letters = dict.fromkeys(LEET[character], _SUBSTITUTION)
        else:
            yield [("", _GAP), (" ", _GAP)]
            continue
        candidates = [
            (letter * min(run_length, 3), log_prob)
            for letter, log_prob in letters.items()
        ]
        repeat_log_prob = _DOUBLING if run_length == 2 else _REPETITION
        for length in range(1, min(run_length, 3)):
            candidates += [
                (letter * length, log_prob + repeat_log_prob)
                for letter, log_prob in letters.items()
            ]
        yield candidates if character.isalpha() else [*candidates, (" ", _NOISE)]


def _rare_double_letter_patterns(model: np.ndarray) -> Iterator[str]:
    """Yield a regex per letter that matches it doubled where the model makes that less likely than the channel."""
    for letter in ascii_lowercase:
        log_probs = model[:, _BYTE_TO_SYMBOL[ord(letter)], _BYTE_TO_SYMBOL[ord(letter)]]
        common_predecessors = "".join(
            prev
            for prev in ascii_lowercase
            if log_probs[_BYTE_TO_SYMBOL[ord(prev)]] >= _DOUBLING
        )
        yield f"(?:^|[^ {common_predecessors}]){letter * 2}"


class Deobfuscator:
    """Decodes obfuscated words using a model from :func:`fit_character_model`."""

    def __init__(self, model: np.ndarray) -> None:
        self._log_chance = memoryview(model.ravel())
        self._symbol_of = _BYTE_TO_SYMBOL.tolist()
        self._suspect = "|".join(
            [_OBFUSCATION_PATTERN, *_rare_double_letter_patterns(model)]
        )
        self._advance = functools.lru_cache(1 << 16)(self._advance)
        self.viterbi = functools.lru_cache(1 << 16)(self.viterbi)

    def _advance(self, state: int, candidate: str) -> tuple[int, float]:
        """Consume a candidate, returning the next state (the last two symbols) and its log probability."""
        log_prob = 0.0
        for byte in candidate.encode():
            symbol = self._symbol_of[byte]
            if symbol or state:
                log_prob += self._log_chance[state * _N_SYMBOLS + symbol]
                state = symbol and state % _N_SYMBOLS * _N_SYMBOLS + symbol
        return state, log_prob

    def viterbi(self, word: str) -> str:
        """Return the most likely decoding of a word's lattice."""
        best = {0: (0.0, None)}
        for candidates in (*build_lattice(word), [(" ", 0.0)]):
            next_best = {}
            for state, (score, path) in best.items():
                for candidate, channel_score in candidates:
                    next_state, model_score = self._advance(state, candidate)
                    if (
                        next_state not in next_best
                        or score + channel_score + model_score
                        > next_best[next_state][0]
                    ):
                        next_best[next_state] = (
                            score + channel_score + model_score,
                            (candidate, path),
                        )
            best = next_best
        candidates, path = [], best[0][1]
        while path:
            candidate, path = path
            candidates.append(candidate)
        return "".join(reversed(candidates)).strip()

    def restore(self, words: pa.Array) -> pa.Array:
        """Strip surrounding punctuation from lowercase words and deobfuscate each into zero or more words."""
        stripped = pc.utf8_trim(words, ".,")
        is_alpha = pc.utf8_is_alpha(stripped)
        trimmed = pc.replace_substring_regex(
            stripped.filter(pc.invert(is_alpha)), _EDGE_PUNCTUATION_PATTERN, ""
        )
        stripped = pc.replace_with_mask(stripped, pc.invert(is_alpha), trimmed)
        needs_decoding = pc.match_substring_regex(stripped, self._suspect)
        decoded = pa.array(
            map(self.viterbi, stripped.filter(needs_decoding).to_pylist()),
            stripped.type,
        )
        return pc.replace_with_mask(stripped, needs_decoding, decoded)


def join_spaced_characters(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and join each run of three or more space-separated characters into one token."""
    texts = pc.utf8_lower(texts)
    is_spaced = pc.match_substring_regex(texts, _SPACED_CHARS_PATTERN)
    spaced = texts.filter(is_spaced).to_pylist()
    joined = [
        _SPACED_RUN.sub(lambda match: match[0].replace(" ", _JOIN_CHAR), text)
        for text in spaced
    ]
    return pc.replace_with_mask(texts, is_spaced, pa.array(joined, texts.type))
