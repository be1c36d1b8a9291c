"""Estimate valences for out-of-lexicon words by label propagation over headline co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions import text
from tidings.functions.nulls import all_not_null
from tidings.functions.valence import WORD
from tidings.sources.storage import IterationCheckpointer, materialize

# Maximum vocabulary size to broadcast, at about 30 bytes per term.
MAX_BROADCAST_TERMS = 3_000_000


def expand_lexicon(
    archive: DataFrame,
    lexicon: DataFrame,
    n_iterations: int = 10,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return each out-of-lexicon headline term with its title count and estimated valence.

    Each iteration sets a title's valence to the mean over its terms, then each non-seed term's valence
    to the mean over its titles. The seeds are the lexicon's sentiment words. If the vocabulary is small
    enough to broadcast, an iteration keeps the titles in their partitions and shuffles only per-term
    sums. Otherwise it falls back to a shuffle join.
    """
    occurrences = _uses(archive)
    vocabulary = _build_vocabulary(occurrences, lexicon)
    can_broadcast = vocabulary.count() <= max_broadcast_terms

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if can_broadcast else df

    non_seed_df = _non_seed_occurrences(
        occurrences.join(maybe_broadcast(vocabulary), "term")
    ).persist()
    valences = vocabulary.select("term_no", F.lit(0.0).alias("valence"))
    checkpointer = IterationCheckpointer()
    try:
        for _ in range(n_iterations):
            valences = checkpointer.advance(
                _propagate_once(non_seed_df, maybe_broadcast(valences))
            )
    finally:
        non_seed_df.unpersist()
    unknown_terms = vocabulary.filter(F.col("kind").isNull())
    return unknown_terms.join(valences, "term_no").select("term", "n_titles", "valence")


def _uses(archive: DataFrame) -> DataFrame:
    """Return one row per distinct title and term. Title ids are materialised to keep them stable."""
    titles = archive.filter(all_not_null("title")).select("title").distinct()
    terms = F.array_distinct(text.terms("title")).alias("terms")
    indexed_titles = materialize(
        titles.select(F.monotonically_increasing_id().alias("title_no"), terms)
    )
    return indexed_titles.select("title_no", F.explode("terms").alias("term"))


def _build_vocabulary(occurrences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each term with an id, its lexicon ``kind`` and, for seed terms, its ``fixed`` valence."""
    seed_valence = F.when(F.col("kind") == WORD, F.col("value")).alias("fixed")
    lexicon_terms = lexicon.select(F.col("token").alias("term"), "kind", seed_valence)
    term_counts = (
        occurrences.groupBy("term")
        .agg(F.count("*").alias("n_titles"))
        .join(lexicon_terms, "term", "left")
    )
    return materialize(
        term_counts.withColumn("term_no", F.monotonically_increasing_id())
    )


def _non_seed_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return non-seed term occurrences with their title's loop-invariant term count and seed valence sum."""
    title_window = Window.partitionBy("title_no")
    with_title_stats = occurrences.select(
        "title_no",
        "term_no",
        "fixed",
        F.count("*").over(title_window).alias("n_terms"),
        F.coalesce(F.sum("fixed").over(title_window), F.lit(0.0)).alias("fixed_sum"),
    )
    return with_title_stats.filter(F.col("fixed").isNull()).drop("fixed")


def _propagate_once(non_seed_df: DataFrame, valences: DataFrame) -> DataFrame:
    mean_valence = (F.max("fixed_sum") + F.sum("valence")) / F.max("n_terms")
    title_valences = (
        non_seed_df.join(valences, "term_no")
        .groupBy("title_no")
        .agg(mean_valence.alias("tone"))
    )
    # Both sides are already partitioned by title, so this join needs no shuffle.
    joined_df = non_seed_df.join(title_valences.hint("merge"), "title_no")
    return joined_df.groupBy("term_no").agg(F.avg("tone").alias("valence"))
