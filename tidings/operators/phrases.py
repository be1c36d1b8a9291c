"""Match emoji and multi-word phrases, which single-token lookups miss.

Matching is leftmost-longest and non-overlapping. Hash lookups first find the few entries that occur in
a text, regardless of the size of the lookup tables. A regex built per row from only those entries then
scans the text. Everything is a native Spark expression, so it works in both batch and streaming queries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions import text
from tidings.functions.binding import let, with_pushdown_barrier
from tidings.functions.wordlist import INLINE_LIMIT, WordList, lookup

# Unicode variation selector 16, which requests colour emoji presentation.
_EMOJI_VARIATION_SELECTOR = r"\x{FE0F}"


class Phrasebook:
    """Emoji and phrase matcher for tables with ``schemas.EMOJI_SCHEMA`` and ``schemas.PHRASES_SCHEMA``.

    Entries can be any length. An emoji is replaced with its ``words``, even inside a word. Tokens that
    match a phrase case-insensitively are merged into one token, whose kind and value override the
    lexicon's; a phrase without them is neutral. Blank entries are ignored, and duplicate keys resolve
    to the maximum entry.
    """

    def __init__(
        self, emoji: DataFrame, phrases: DataFrame, inline_limit: int = INLINE_LIMIT
    ) -> None:
        characters = F.regexp_extract_all("emoji", F.lit("(?s)."), 0)
        emoji_entries = emoji.select(
            characters.alias("units"), text.null_to_empty("words").alias("entry")
        )
        self._emoji = _NgramTable(emoji_entries, "", inline_limit)
        ascii_chars = (
            emoji_entries.select(F.explode("units").alias("unit"))
            .filter(F.octet_length("unit") == 1)
            .distinct()
        )
        # Most text is ASCII, so only look up the ASCII characters that appear in an emoji entry.
        self._emoji_part = "|".join(
            [
                r"\P{ASCII}",
                *(rf"\x{ord(row.unit):02X}" for row in ascii_chars.collect()),
            ]
        )
        words = F.regexp_extract_all(
            F.lower("phrase"), F.lit(r"\P{IsWhite_Space}++"), 0
        )
        entry = F.struct("kind", F.coalesce("value", F.lit(0.0)).alias("value"))
        phrase_entries = phrases.select(words.alias("units"), entry.alias("entry"))
        self._phrases = _NgramTable(phrase_entries, " ", inline_limit)

    def with_reading(self, df: DataFrame, name: str, content: Column) -> DataFrame:
        """Add a struct column with ``content`` normalised and tokenised. Null is treated as empty text.

        ``text`` has emoji replaced with words, ``tokens`` has phrases merged, and ``phrases`` maps each
        phrase to its kind and value. ``n_emoji`` and ``n_phrases`` count the matches, including repeats.
        """
        text_df = with_pushdown_barrier(df, "_text", text.null_to_empty(content))
        emoji_chars = F.regexp_extract_all("_text", F.lit(self._emoji_part), 0)
        with_emoji = self._emoji.with_found(text_df, "_emoji", emoji_chars)
        replaced_df = with_pushdown_barrier(
            with_emoji, "_spelt", _replace_emoji(F.col("_text"), F.col("_emoji"))
        )
        tokenised_df = with_pushdown_barrier(
            replaced_df.drop("_text", "_emoji"),
            "_tokens",
            text.tokens(F.col("_spelt.text")),
        )
        with_phrases = self._phrases.with_found(
            tokenised_df, "_phrases", text.lowercase_array(F.col("_tokens"))
        )
        merged_df = with_pushdown_barrier(
            with_phrases, "_joined", _joined(F.col("_tokens"), F.col("_phrases"))
        )
        result = F.struct("_spelt.*", "_joined.*", F.col("_phrases").alias("phrases"))
        return merged_df.select(*df.columns, result.alias(name))


class _NgramTable:
    """Lookup table that maps each n-gram of ``units`` (characters or words) to an ``entry``."""

    def __init__(self, table: DataFrame, separator: str, inline_limit: int) -> None:
        entries = (
            table.filter(F.size("units") > 0)
            .groupBy("units")
            .agg(F.max("entry").alias("entry"))
        )
        lengths_by_first_unit = entries.groupBy(F.col("units")[0].alias("unit")).agg(
            F.collect_set(F.size("units")).alias("n")
        )
        keyed_entries = entries.withColumn("run", F.array_join("units", separator))
        self._separator = separator
        self._lengths = WordList(
            lengths_by_first_unit, "unit", F.col("n"), inline_limit
        )
        self._entries = WordList(keyed_entries, "run", F.col("entry"), inline_limit)

    def with_found(self, df: DataFrame, name: str, units: Column) -> DataFrame:
        """Add a map of the n-grams matched in ``units``, with each n-gram ordered before its prefixes."""
        lookup_df, lengths = self._lengths.reach(
            with_pushdown_barrier(df, "_units", units), F.col("_units")
        )
        candidates_df = with_pushdown_barrier(
            lookup_df, "_runs", let(lengths, self._candidates)
        ).select(*df.columns, "_runs")
        lookup_df, entries = self._entries.reach(candidates_df, F.col("_runs"))
        return with_pushdown_barrier(
            lookup_df, name, let(entries, self._listed)
        ).select(*df.columns, name)

    def _candidates(self, lengths: Column) -> Column:
        def build_ngrams(unit: Column, index: Column) -> Column:
            def slice_ngram(length: Column) -> Column:
                return F.array_join(
                    F.slice("_units", index + 1, length), self._separator
                )

            return F.transform(lookup(lengths, unit), slice_ngram)

        return F.array_distinct(
            F.flatten(F.array_compact(F.transform("_units", build_ngrams)))
        )

    @staticmethod
    def _listed(entries: Column) -> Column:
        ngrams = F.sort_array(
            F.filter("_runs", lambda ngram: lookup(entries, ngram).isNotNull()),
            asc=False,
        )
        return F.map_from_entries(
            F.transform(ngrams, lambda ngram: F.struct(ngram, lookup(entries, ngram)))
        )


def _escape_keys(entries: Column) -> Column:
    """Return the map's keys, escaped for use as regex literals."""
    return F.transform(
        F.map_keys(entries), lambda key: F.regexp_replace(key, r"\p{Punct}", r"\\$0")
    )


def _replace_emoji(content: Column, emoji_map: Column) -> Column:
    def build_result(replaced_text: Column, n_emoji: Column) -> Column:
        return F.struct(
            replaced_text.alias("text"), n_emoji.cast("long").alias("n_emoji")
        )

    def append_replacement(prefix: Column, emoji: Column) -> Column:
        return F.concat_ws(
            "", prefix, F.concat(F.lit(" "), emoji_map[emoji], F.lit(" "))
        )

    def replace(pattern: Column) -> Column:
        segments = F.zip_with(
            F.split(content, pattern),
            F.regexp_extract_all(content, pattern, 1),
            append_replacement,
        )
        return let(
            segments,
            lambda parts: build_result(F.array_join(parts, ""), F.size(parts) - 1),
        )

    emoji_pattern = F.concat(
        F.lit("("),
        F.array_join(_escape_keys(emoji_map), "|"),
        F.lit(f"){_EMOJI_VARIATION_SELECTOR}*+"),
    )
    return F.when(F.size(emoji_map) > 0, let(emoji_pattern, replace)).otherwise(
        build_result(content, F.lit(0))
    )


def _joined(tokens: Column, phrase_map: Column) -> Column:
    """Merge the tokens of each matched phrase into one token and count the matches.

    Each token is encoded as a tab-separated (lowercase, original) pair, so matching ignores case while
    the output preserves it. This relies on tokens containing no whitespace.
    """

    def build_result(merged: Column, n_phrases: Column) -> Column:
        return F.struct(
            merged.alias("tokens"), n_phrases.cast("long").alias("n_phrases")
        )

    def with_phrase_count(merged: Column) -> Column:
        return build_result(
            merged,
            F.size(
                F.filter(merged, lambda token: phrase_map[F.lower(token)].isNotNull())
            ),
        )

    token_pairs = F.array_join(
        F.transform(tokens, lambda token: F.concat_ws("\t", F.lower(token), token)), " "
    )
    patterns = F.transform(
        _escape_keys(phrase_map),
        lambda phrase: F.regexp_replace(phrase, "[^ ]++", "$0\t[^ ]++"),
    )
    matches = F.regexp_extract_all(
        token_pairs, F.array_join(F.array_append(patterns, "[^ ]++"), "|"), 0
    )
    merged_tokens = F.transform(
        matches, lambda match: F.regexp_replace(match, "(?<![^ ])[^\t]++\t", "")
    )
    return F.when(
        F.size(phrase_map) > 0, let(merged_tokens, with_phrase_count)
    ).otherwise(build_result(tokens, F.lit(0)))
