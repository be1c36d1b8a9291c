"""Build articles from feed entry sightings: filter by keyword, deduplicate and exclude sent ids."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings import schemas, settings
from tidings.functions import text, times
from tidings.functions.binding import with_pushdown_barrier


@dataclass(frozen=True)
class SelectionConfig:
    """Keyword filter and maximum summary length for the articles the collector publishes."""

    keywords: Sequence[str] = settings.KEYWORDS
    summary_length: int = settings.MAX_SUMMARY_LENGTH

    def relevant(self, entries: DataFrame) -> DataFrame:
        """Return the entries that match a configured keyword, with their article ``id``."""
        return filter_relevant(entries, self.keywords)

    def cut(self, summary: Column | str) -> Column:
        """Truncate the summary to ``summary_length`` code points, ignoring word boundaries."""
        return F.substring(summary, 1, self.summary_length)


def with_search_text(entries: DataFrame) -> DataFrame:
    """Add ``searched``, the lowercase text used for keyword matching."""
    return with_pushdown_barrier(entries, "searched", text.search_text())


def with_relevance(
    entries: DataFrame, keywords: Sequence[str] = settings.KEYWORDS
) -> DataFrame:
    """Add the article ``id`` and ``is_relevant``: whether the title or full summary contains a keyword."""
    is_relevant = text.contains_any(F.col("searched"), keywords)
    flagged = with_search_text(entries).withColumns(
        {"id": text.article_id(), "is_relevant": is_relevant}
    )
    return flagged.drop("searched")


def filter_relevant(
    entries: DataFrame, keywords: Sequence[str] = settings.KEYWORDS
) -> DataFrame:
    """Return the entries that match a keyword, with their article ``id``."""
    return with_relevance(entries, keywords).filter("is_relevant").drop("is_relevant")


def matched_keywords(
    entries: DataFrame, keywords: Sequence[str] = settings.KEYWORDS
) -> DataFrame:
    """Return the relevant entries with their matched keywords, sorted and comma-separated."""
    search_text = F.col("searched")
    return (
        with_search_text(entries)
        .filter(text.contains_any(search_text, keywords))
        .select(
            *schemas.ENTRY_POSITION_COLUMNS,
            "source",
            text.article_id().alias("id"),
            text.null_to_empty("title").alias("title"),
            F.array_join(text.keyword_matches(search_text, keywords), ",").alias(
                "keywords"
            ),
        )
    )


def deduplicate_sightings(entries: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return distinct rows of the position columns and ``extra_cols``, dropping the entry text first."""
    return entries.select(*schemas.ENTRY_POSITION_COLUMNS, *extra_cols).distinct()


def first_per_id(
    df: DataFrame, order_by: Sequence[Column | str] = schemas.ENTRY_POSITION_COLUMNS
) -> DataFrame:
    """Return the first row for each id according to ``order_by``.

    Partial aggregation means each task emits one row per id, however many duplicates it reads.
    """
    value_cols = [name for name in df.columns if name != "id"]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("first")
    return df.groupBy("id").agg(first_row).select("id", "first.*")


def select_candidates(
    entries: DataFrame, selection: SelectionConfig = SelectionConfig()
) -> DataFrame:
    """Return the relevant sightings, truncating summaries only after keyword matching.

    Filtering runs before deduplication, so an irrelevant sighting cannot suppress a relevant one.
    """
    return selection.relevant(entries).withColumn("summary", selection.cut("summary"))


def first_sightings(
    entries: DataFrame, selection: SelectionConfig = SelectionConfig()
) -> DataFrame:
    """Return the first relevant sighting of each article, ordered by poll, feed and entry position."""
    return first_per_id(select_candidates(entries, selection))


def exclude_sent(df: DataFrame, sent_ids: DataFrame) -> DataFrame:
    """Drop the rows whose id has already been sent."""
    return df.join(sent_ids.select("id").distinct(), "id", "left_anti")


def as_articles(sightings: DataFrame) -> DataFrame:
    """Convert sightings to the article message schema of seven non-null string columns."""
    return sightings.select(
        "id",
        text.null_to_empty("title").alias("title"),
        text.null_to_empty("summary").alias("summary"),
        text.null_to_empty("link").alias("link"),
        "source",
        text.null_to_empty("published").alias("published_at"),
        times.format_iso("fetched_at").alias("collected_at"),
    )
