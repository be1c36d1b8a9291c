"""Text expressions for article IDs, keyword matching and tokenisation."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_WHITESPACE = r"\P{IsWhite_Space}"
_WORD_CHAR = r"[^\p{IsWhite_Space}\p{Punct}]"

# Group 1 captures the token: a plain word (by far the most common case), three or more characters
# with surrounding punctuation stripped, or the entire non-whitespace sequence.
_TOKEN_PATTERN = (
    rf"(?:\p{{Punct}}++(?={_NON_WHITESPACE}{{2,}}{_WORD_CHAR}))?"
    rf"([A-Za-z]++(?= )|{_WORD_CHAR}{_NON_WHITESPACE}+{_WORD_CHAR}|{_NON_WHITESPACE}++)(?: |{_NON_WHITESPACE}*+)"
)
_TERM_PATTERN = r"[\p{L}\p{N}]+"
_UPPER_CASE_PATTERN = r"^(?=[^\p{IsLowercase}\p{IsTitlecase}]*+$).*?\p{IsUppercase}"


def null_to_empty(column: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(column, F.lit(""))


def article_id(title: str = "title", link: str = "link") -> Column:
    """Return the hex MD5 of title and link concatenated without a separator, treating nulls as empty."""
    return F.md5(F.concat_ws("", title, link))


def digest(content: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest, used in comparisons to avoid shuffling the full text."""
    return F.unhex(F.sha2(content, 256))


def article_text(
    title: Column | str = "title", summary: Column | str = "summary"
) -> Column:
    """Build the text to score by joining title and summary with a space, skipping nulls."""
    return F.concat_ws(" ", title, summary)


def search_text(
    title: Column | str = "title", summary: Column | str = "summary"
) -> Column:
    """Build the lowercase text for keyword matching by joining title and summary with a space."""
    return F.lower(F.concat(null_to_empty(title), F.lit(" "), null_to_empty(summary)))


def normalize_keywords(keywords: Iterable[str]) -> list[str]:
    """Lowercase and deduplicate the keywords, preserving their order."""
    return list(dict.fromkeys(keyword.lower() for keyword in keywords))


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Return whether ``text``, which must be lowercase, contains any keyword as a substring."""
    normalized = normalize_keywords(keywords)
    minimal_keywords = [
        word
        for word in normalized
        if not any(other != word and other in word for other in normalized)
    ]
    return reduce(
        operator.or_, (text.contains(word) for word in minimal_keywords), F.lit(False)
    )


def keyword_matches(text: Column, keywords: Iterable[str]) -> Column:
    """Return an array of the sorted keywords, with null in place of each one not found in ``text``."""
    matches = (
        F.when(text.contains(word), word)
        for word in sorted(normalize_keywords(keywords))
    )
    return F.array(*matches).cast("array<string>")


def contains_word(text: Column, word: str) -> Column:
    """Return whether ``word`` occurs in ``text`` with no adjacent letter in a-z."""
    escaped = r"\Q" + word.replace(r"\E", r"\E\\E\Q") + r"\E"
    return text.rlike(rf"{escaped}(?<![a-z]{escaped})(?![a-z])")


def tokens(text: Column) -> Column:
    """Tokenise text on whitespace for scoring, preserving case.

    Leading and trailing ASCII punctuation is stripped unless fewer than three characters would
    remain, which keeps emoticons intact.
    """
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 1)


def lowercase_array(strings: Column) -> Column:
    """Lowercase every string in an array."""
    return F.transform(strings, lambda string: F.lower(string))


def words(text: Column) -> Column:
    """Return lowercase tokens for lexicon lookup."""
    return lowercase_array(tokens(text))


def terms(text: Column | str) -> Column:
    """Extract lowercase alphanumeric terms for text analysis, keeping duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)


def is_upper_case(token: Column) -> Column:
    """Return whether the token has at least one uppercase letter and no lowercase letters."""
    return token.rlike(_UPPER_CASE_PATTERN)


def count_char(text: Column, char: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(char), F.lit(""))
    )
