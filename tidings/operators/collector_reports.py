"""Collector ingestion metrics by poll, feed and keyword."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings import settings
from tidings.functions import text
from tidings.functions.measures import sum_where
from tidings.operators import articles
from tidings.operators.articles import SelectionConfig
from tidings.sources.storage import materialize


def _id_if_relevant() -> Column:
    return F.when(F.col("is_relevant"), F.col("id")).alias("id")


def poll_counts(
    entries: DataFrame, keywords: Sequence[str] = settings.KEYWORDS
) -> DataFrame:
    """Count the feeds, entries, relevant entries and newly published articles in each poll."""
    flagged = articles.with_relevance(entries, keywords)
    sightings = materialize(
        articles.deduplicate_sightings(flagged, "fetched_at", _id_if_relevant())
    )
    poll_stats = sightings.groupBy("poll_id").agg(
        F.min("fetched_at").alias("started_at"),
        F.count_distinct("feed_pos").alias("n_feeds"),
        F.count("*").alias("n_entries"),
        F.count("id").alias("n_relevant"),
    )
    first_polls = (
        sightings.dropna(subset="id")
        .groupBy("id")
        .agg(F.min("poll_id").alias("poll_id"))
    )
    published_counts = first_polls.groupBy("poll_id").agg(
        F.count("*").alias("n_published")
    )
    return poll_stats.join(published_counts, "poll_id", "left").fillna(0, "n_published")


def ingest_funnel(
    entries: DataFrame, selection: SelectionConfig = SelectionConfig()
) -> DataFrame:
    """Count entries per source: total, relevant, published, truncated, and with no keyword after truncation."""
    is_truncated = F.length("summary") > selection.summary_length
    truncated_text = F.when(
        is_truncated, text.search_text(summary=selection.cut("summary"))
    )
    flagged = articles.with_relevance(entries, selection.keywords).withColumn(
        "kept", truncated_text
    )
    is_keyword_lost = ~text.contains_any(F.col("kept"), selection.keywords)
    sightings = materialize(
        articles.deduplicate_sightings(
            flagged, "source", _id_if_relevant(), is_keyword_lost.alias("is_lost")
        )
    )
    entry_counts = sightings.groupBy("source").agg(
        F.count("*").alias("n_entries"), F.count("id").alias("n_relevant")
    )
    published_counts = (
        articles.first_per_id(sightings.dropna(subset="id"))
        .groupBy("source")
        .agg(
            F.count("*").alias("n_published"),
            F.count("is_lost").alias("n_cut"),
            F.count_if("is_lost").alias("n_keyword_lost"),
        )
    )
    return entry_counts.join(published_counts, "source", "left").fillna(0)


def keyword_hits(
    entries: DataFrame, keywords: Sequence[str] = settings.KEYWORDS
) -> DataFrame:
    """Count entries per keyword: all matches, exclusive matches and substring-only matches."""
    normalized_keywords = text.normalize_keywords(keywords)
    search_text = F.col("searched")
    # One character per keyword: "-" for no match, "w" for a whole word, "i" for a substring only.
    match_codes = [
        F.when(~search_text.contains(keyword), "-")
        .when(text.contains_word(search_text, keyword), "w")
        .otherwise("i")
        for keyword in normalized_keywords
    ]
    pattern_counts = (
        articles.deduplicate_sightings(
            articles.with_search_text(entries), F.concat(*match_codes).alias("marks")
        )
        .groupBy("marks")
        .agg(F.count("*").alias("n"))
    )
    # A zero-count placeholder ensures every keyword gets a row, even if the input is empty.
    placeholder = entries.sparkSession.range(1).select(
        F.lit("-" * len(normalized_keywords)), F.lit(0)
    )
    match_code = F.substr("marks", F.col("place") + 1, F.lit(1))
    is_sole_match = text.count_char(F.col("marks"), "-") == len(normalized_keywords) - 1

    return (
        pattern_counts.union(placeholder)
        .select(
            "*",
            F.posexplode(F.lit(normalized_keywords).cast("array<string>")).alias(
                "place", "keyword"
            ),
        )
        .groupBy("keyword")
        .agg(
            sum_where(match_code != "-").alias("n_entries"),
            sum_where((match_code != "-") & is_sole_match).alias("n_sole"),
            sum_where(match_code == "i").alias("n_inside_only"),
        )
    )
