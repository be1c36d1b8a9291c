"""Maintain the sentiment lexicon and measure its impact on scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings import schemas, settings
from tidings.functions import text
from tidings.functions.binding import let
from tidings.functions.nulls import all_not_null
from tidings.functions.valence import WORD, Thresholds
from tidings.functions.wordlist import WordList, lookup
from tidings.operators import messages
from tidings.operators.scoring import RuleScorer


def apply_edits(lexicon: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert each token's latest edit into the lexicon and set ``change`` to added, changed or same.

    An edit with a null kind or value deletes the token.
    """
    entry = F.struct("kind", "value")
    latest_edits = edits.groupBy("token").agg(F.max_by(entry, "edit_id").alias("edit"))
    merged = lexicon.select("token", entry.alias("old")).join(
        latest_edits, "token", "full"
    )
    new_entry = F.coalesce("edit", "old")
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("old") != new_entry, "changed")
        .otherwise("same")
    )
    return merged.select(
        "token",
        new_entry["kind"].alias("kind"),
        new_entry["value"].alias("value"),
        change_type.alias("change"),
    ).dropna(subset=["kind", "value"])


def changed_scores(
    raw_messages: DataFrame,
    old_lexicon: DataFrame,
    new_lexicon: DataFrame,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return the messages that two lexicons score differently, flagging label changes.

    Only messages containing a token that differs between the lexicons are scored.
    """
    decoded = messages.decode(raw_messages, ["id", "title", "summary"])
    affected = _filter_by_tokens(decoded, _differing_tokens(old_lexicon, new_lexicon))
    scored = RuleScorer(new_lexicon).with_score(
        RuleScorer(old_lexicon).with_score(affected, "old"), "new"
    )
    old_label = thresholds.label(F.col("old"))
    new_label = thresholds.label(F.col("new"))
    return scored.filter(F.col("old") != F.col("new")).select(
        *schemas.PARTITION_OFFSET_COLUMNS,
        "id",
        F.col("old").cast("float").alias("old_score"),
        F.col("new").cast("float").alias("new_score"),
        old_label.alias("old_sentiment"),
        new_label.alias("new_sentiment"),
        (old_label != new_label).alias("label_changed"),
    )


def _differing_tokens(old_lexicon: DataFrame, new_lexicon: DataFrame) -> DataFrame:
    entry_cols = ["token", "kind", "value"]
    entry_counts = (
        old_lexicon.select(*entry_cols)
        .union(new_lexicon.select(*entry_cols))
        .groupBy(*entry_cols)
        .count()
    )
    return entry_counts.filter(F.col("count") == 1).select("token").distinct()


def _filter_by_tokens(articles: DataFrame, tokens: DataFrame) -> DataFrame:
    words = text.words(text.article_text())
    with_buckets, buckets = WordList(tokens, "token", F.lit(True)).reach(
        articles, words
    )
    contains_token = let(
        buckets,
        lambda bound_buckets: F.exists(words, lambda word: lookup(bound_buckets, word)),
    )
    return with_buckets.filter(contains_token).select(*articles.columns)


def word_impact(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Report each sentiment word's occurrences, valence totals and polarity reversals due to context."""
    with_valences = RuleScorer(lexicon).with_valences(articles)
    valence = F.col("use.valence")
    is_first_occurrence = (
        F.array_position("valences.token", F.col("use.token")) == F.col("at") + 1
    )
    totals = (
        with_valences.select(
            "valences", F.posexplode_outer("valences").alias("at", "use")
        )
        .groupBy(F.col("use.token").alias("token"))
        .agg(
            F.count("*").alias("n_uses"),
            F.count_if(is_first_occurrence).alias("n_messages"),
            F.count_if(valence * F.col("use.value") < 0).alias("n_reversed"),
            F.sum(F.greatest(valence, F.lit(0.0))).alias("positive_total"),
            F.sum(F.least(valence, F.lit(0.0))).alias("negative_total"),
        )
    )
    return (
        lexicon.filter(F.col("kind") == WORD)
        .select("token")
        .join(totals, "token", "left")
        .fillna(0)
    )


def lexicon_gaps(
    ratings: DataFrame, lexicon: DataFrame, min_rows: int = 3
) -> DataFrame:
    """Find tokens missing from the lexicon, with the net sentiment of the rated articles containing them."""
    words = F.array_distinct(text.words(text.article_text()))
    return (
        ratings.filter(all_not_null("rating"))
        .select("rating", F.explode(words).alias("token"))
        .groupBy("token")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("rating") == settings.BULLISH).alias("n_bullish"),
            F.count_if(F.col("rating") == settings.BEARISH).alias("n_bearish"),
        )
        .filter(F.col("n_rows") >= min_rows)
        .join(lexicon, "token", "left_anti")
        .withColumn("lean", (F.col("n_bullish") - F.col("n_bearish")) / F.col("n_rows"))
    )
