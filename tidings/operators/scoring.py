"""Score and label article sentiment using a lexicon and rules."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions import text, valence
from tidings.functions.binding import with_pushdown_barrier
from tidings.functions.valence import Thresholds
from tidings.functions.wordlist import INLINE_LIMIT, WordList
from tidings.operators import messages
from tidings.operators.phrases import Phrasebook


class Scorer(Protocol):
    """Interface for the sentiment scorers used by the scoring jobs."""

    def judge(self, articles: DataFrame) -> DataFrame:
        """Add ``sentiment_score`` and ``sentiment`` to rows with a title and a summary."""


class RuleScorer:
    """Stateless lexicon-based scorer for batch and streaming queries. Uses no Python UDFs.

    ``lexicon`` must match ``schemas.LEXICON_SCHEMA``. If a ``phrasebook`` is given, its emoji and phrases
    are also scored, and every result includes the ``n_emoji`` and ``n_phrases`` columns.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        thresholds: Thresholds = Thresholds(),
        inline_limit: int = INLINE_LIMIT,
        phrasebook: Phrasebook | None = None,
    ) -> None:
        if lexicon is None:
            raise ValueError("a lexicon is required")
        self.thresholds = thresholds
        self.phrasebook = phrasebook
        self._words = WordList(
            lexicon, "token", F.struct("kind", "value"), inline_limit
        )
        if self._words.is_empty:
            raise ValueError(
                "the lexicon is empty, so every article would come out neutral"
            )

    def _weigh(
        self, df: DataFrame, content: Column
    ) -> tuple[DataFrame, Column, Column]:
        """Return the DataFrame with helper columns, the preprocessed text, and its valences."""
        if self.phrasebook is None:
            tokens, phrases = text.tokens(content), None
        else:
            df = self.phrasebook.with_reading(df, "_reading", content)
            content, tokens, phrases = (
                F.col("_reading")[field] for field in ("text", "tokens", "phrases")
            )
        lookup_df, lexicon = self._words.reach(df, text.lowercase_array(tokens))
        return lookup_df, content, valence.valences(tokens, lexicon, phrases)

    @property
    def _counts(self) -> tuple[str, ...]:
        return ("_reading.n_emoji", "_reading.n_phrases") if self.phrasebook else ()

    def with_score(
        self, df: DataFrame, name: str = "score", content: Column | None = None
    ) -> DataFrame:
        """Add the score of ``content`` (title and summary by default) as a double rounded to four decimals."""
        lookup_df, processed_text, valences = self._weigh(
            df, text.article_text() if content is None else content
        )
        scored_df = with_pushdown_barrier(
            lookup_df, name, valence.compound_score(processed_text, valences)
        )
        return scored_df.select(*df.columns, *self._counts, name)

    def with_valences(self, df: DataFrame, name: str = "valences") -> DataFrame:
        """Add the array of each article's sentiment words, as described in ``valence.valences``."""
        lookup_df, _, valences = self._weigh(df, text.article_text())
        return with_pushdown_barrier(lookup_df, name, valences).select(
            *df.columns, *self._counts, name
        )

    def judge(self, articles: DataFrame) -> DataFrame:
        """Add ``sentiment_score`` and ``sentiment``. The label is computed before the score is cast to float."""
        return with_sentiment(
            self.with_score(articles, "_score"), "_score", self.thresholds
        )


def with_sentiment(df: DataFrame, score_col: str, thresholds: Thresholds) -> DataFrame:
    """Replace a double score column with a 32-bit ``sentiment_score`` and a ``sentiment`` label."""
    sentiment_columns = {
        "sentiment_score": F.col(score_col).cast("float"),
        "sentiment": thresholds.label(F.col(score_col)),
    }
    return df.withColumns(sentiment_columns).drop(score_col)


def score_messages(raw: DataFrame, scorer: Scorer, strict: bool = False) -> DataFrame:
    """Decode, score and label topic messages, one row per message. Malformed messages are labelled neutral."""
    return scorer.judge(messages.decode(raw, strict=strict))
