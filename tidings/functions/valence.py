"""Rule-based sentiment scoring as Spark expressions, based on Hutto and Gilbert's VADER (ICWSM 2014)."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings import settings
from tidings.functions.binding import let
from tidings.functions.text import count_char, is_upper_case, lowercase_array
from tidings.functions.wordlist import lookup

# Lexicon entry types.
WORD = "word"
MODIFIER = "modifier"
NEGATOR = "negator"

# Rule weights.
CAPITALS_BOOST = 0.733
NEGATION_FACTOR = -0.74
DECAY_BY_DISTANCE = (1.0, 0.95, 0.9)
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_BOOST, MOST_EXCLAMATIONS = 0.292, 4
QUESTION_BOOST, MANY_QUESTIONS_BOOST = 0.18, 0.96
NORMALIZATION_ALPHA = 15

# A valence sum this close to zero is floating-point error from words that cancel out.
_ZERO_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Thresholds:
    """Inclusive score thresholds for labeling an article bullish or bearish."""

    bullish: float = settings.BULLISH_THRESHOLD
    bearish: float = settings.BEARISH_THRESHOLD

    def __post_init__(self) -> None:
        if self.bearish >= self.bullish:
            raise ValueError("the bearish threshold must lie below the bullish one")

    def label(self, score: Column) -> Column:
        """Map a score to BULLISH, BEARISH or NEUTRAL."""
        return (
            F.when(score >= self.bullish, settings.BULLISH)
            .when(score <= self.bearish, settings.BEARISH)
            .otherwise(settings.NEUTRAL)
        )


@dataclass(frozen=True)
class _TokenizedText:
    """A tokenized text. All fields are already evaluated, so reusing them causes no recomputation."""

    look_up: Callable[[Column], Column]
    tokens: Column
    words: Column
    mixed_case: Column
    first_but: Column

    def entry(self, pos: Column) -> Column:
        return self.look_up(F.get(self.words, pos))

    def emphasis(self, pos: Column) -> Column:
        is_emphasized = self.mixed_case & is_upper_case(F.get(self.tokens, pos))
        return F.when(is_emphasized, CAPITALS_BOOST).otherwise(0.0)

    def in_context(self, valence: Column, pos: Column, decay: Column) -> Column:
        """Adjust ``valence`` if the token at ``pos`` is a modifier or negator."""

        def adjust_valence(entry: Column) -> Column:
            boost = decay * (entry["value"] + self.emphasis(pos))
            is_negative_contraction = entry.isNull() & F.get(self.words, pos).contains(
                "n't"
            )
            return (
                F.when(
                    entry["kind"] == MODIFIER,
                    valence + F.when(valence < 0, -boost).otherwise(boost),
                )
                .when(
                    (entry["kind"] == NEGATOR) | is_negative_contraction,
                    valence * NEGATION_FACTOR,
                )
                .otherwise(valence)
            )

        return let(self.entry(pos), adjust_valence)

    def contrast(self, pos: Column) -> Column:
        return (
            F.when((self.first_but < 0) | (pos == self.first_but), 1.0)
            .when(pos < self.first_but, BEFORE_BUT)
            .otherwise(AFTER_BUT)
        )

    def weigh(self, pos: Column) -> Column:
        """Return a struct with the sentiment word at ``pos``, its lexicon value and its final valence."""
        decay_factors = F.lit(list(DECAY_BY_DISTANCE))

        def build_struct(value: Column) -> Column:
            valence = F.aggregate(
                F.sequence(F.lit(1), F.size(decay_factors)),
                value + F.signum(value) * self.emphasis(pos),
                lambda acc, offset: self.in_context(
                    acc, pos - offset, F.get(decay_factors, offset - 1)
                ),
            )
            return F.struct(
                pos.cast("long").alias("pos"),
                F.get(self.words, pos).alias("token"),
                value.alias("value"),
                (valence * self.contrast(pos)).alias("valence"),
            )

        return let(self.entry(pos)["value"], build_struct)


def valences(
    tokens: Column, lexicon: Column, overrides: Column | None = None
) -> Column:
    """Return the sentiment words in ``tokens``, in order, as structs of pos, token, value and valence.

    Each word starts at its lexicon value. Upper case boosts it unless the whole text is upper case,
    the three preceding tokens may modify or negate it, and a "but" down-weights the words before it
    and up-weights those after it. ``overrides`` maps words to entries that replace the lexicon's.
    """

    def compute_valences(buckets: Column, raw_tokens: Column, words: Column) -> Column:
        def lookup_entry(word: Column) -> Column:
            lexicon_entry = lookup(buckets, word)
            return (
                lexicon_entry
                if overrides is None
                else F.coalesce(overrides[word], lexicon_entry)
            )

        sentiment_positions = F.transform(
            words,
            lambda word, pos: F.when(lookup_entry(word)["kind"] == WORD, pos).otherwise(
                -1
            ),
        )
        text_features = F.struct(
            F.exists(raw_tokens, lambda token: ~is_upper_case(token)).alias(
                "mixed_case"
            ),
            (F.array_position(words, "but") - 1).alias("first_but"),
        )

        def score_words(features: Column) -> Column:
            tokenized = _TokenizedText(
                lookup_entry,
                raw_tokens,
                words,
                features["mixed_case"],
                features["first_but"],
            )
            return F.transform(
                F.array_remove(sentiment_positions, -1),
                lambda pos: tokenized.weigh(pos),
            )

        return let(text_features, score_words)

    return let(
        lexicon,
        lambda buckets: let(
            tokens,
            lambda raw: let(
                lowercase_array(raw),
                lambda words: compute_valences(buckets, raw, words),
            ),
        ),
    )


def _punctuation_boost(text: Column) -> Column:
    exclamation_boost = (
        F.least(count_char(text, "!"), F.lit(MOST_EXCLAMATIONS)) * EXCLAMATION_BOOST
    )
    question_boost = let(
        count_char(text, "?"),
        lambda n: F.when(n > 3, MANY_QUESTIONS_BOOST)
        .when(n > 1, n * QUESTION_BOOST)
        .otherwise(0.0),
    )
    return exclamation_boost + question_boost


def compound_score(text: Column, word_valences: Column) -> Column:
    """Combine a text's :func:`valences` into a score in [-1, 1], rounded to four decimals (0 if none)."""

    def normalize(total: Column) -> Column:
        boosted = total + F.signum(total) * let(text, _punctuation_boost)
        normalized = let(
            boosted, lambda s: F.round(s / F.sqrt(s * s + NORMALIZATION_ALPHA), 4)
        )
        return F.when(F.abs(total) > _ZERO_TOLERANCE, normalized).otherwise(0.0)

    return let(
        F.aggregate(
            word_valences["valence"], F.lit(0.0), lambda acc, valence: acc + valence
        ),
        normalize,
    )
