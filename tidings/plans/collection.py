"""Queries for feed ingestion and collector reporting."""

from pyspark.sql import DataFrame, SparkSession

from tidings import schemas
from tidings.functions import text
from tidings.jobs import publishing
from tidings.operators import (
    articles,
    collector_reports,
    evaluation,
    feed_reports,
    feeds,
    messages,
    repeats,
    salvage,
    sketches,
    stories,
)
from tidings.sources import storage, tables
from tidings.sources.datasets import Catalog
from tidings.sources.tables import Table
from tidings.sources.topics import FolderTopic, Topic


def published_articles(topic: Topic) -> DataFrame:
    """Read the articles on a topic, leaving each field as the raw string that was published."""
    return messages.read_fields(topic.read()).select(*schemas.ARTICLE_COLUMNS)


def parse_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fetched RSS and Atom documents into one row per complete entry."""
    return feeds.parse_entries(Catalog(spark, data_dir).fetches())


def salvage_and_sanitise_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all recoverable entries, even from malformed documents, with sanitised HTML and absolute links."""
    return salvage.salvage_entries(Catalog(spark, data_dir).fetches())


def repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and bytes per feed that duplicate an earlier fetch and can skip parsing."""
    return repeats.repeats_by_feed(Catalog(spark, data_dir).fetches())


def union_feed_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union pre-parsed entries with those parsed from raw documents, tagging each row with its origin."""
    return feeds.union_sightings(
        {
            "entries": Catalog(spark, data_dir).table("feed_entries"),
            "snapshots": parse_feed_documents(spark, data_dir),
        }
    )


def relevant_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that pass the keyword filter, with their matched keywords."""
    return articles.matched_keywords(Catalog(spark, data_dir).texts("feed_entries"))


def publish_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each relevant article once and return the messages read back from the topic."""
    topic = FolderTopic(spark, storage.new_staging_path(spark, "topic"))
    publishing.publish_articles(Catalog(spark, data_dir).texts("feed_entries"), topic)
    return published_articles(topic)


def publish_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the articles that no earlier run has sent, and record them in a copy of the sent log."""
    catalog = Catalog(spark, data_dir)
    staging_dir = storage.new_staging_path(spark, "restart")
    sent_log = Table(
        spark, storage.join_path(staging_dir, "sent"), schemas.SENT_IDS_SCHEMA
    )
    sent_log.replace(catalog.table("published_ids"))
    topic = FolderTopic(spark, storage.join_path(staging_dir, "topic"))
    return publishing.publish_unsent(catalog.texts("feed_entries"), topic, sent_log)


def poll_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles published per poll, including polls with no new articles."""
    return collector_reports.poll_counts(Catalog(spark, data_dir).texts("feed_entries"))


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries per feed that pass the filter, remain after deduplication and are truncated."""
    return collector_reports.ingest_funnel(
        Catalog(spark, data_dir).texts("feed_entries")
    )


def keyword_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each keyword's total, exclusive and substring-only matches."""
    return collector_reports.keyword_hits(
        Catalog(spark, data_dir).texts("feed_entries")
    )


def keyword_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each keyword's precision against reader relevance ratings, and the impact of removing it."""
    return evaluation.keyword_precision(
        Catalog(spark, data_dir).texts("rated_articles")
    )


def article_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each article's listing period, source count, summary variants and id collisions."""
    return stories.article_lifetimes(Catalog(spark, data_dir).table("feed_entries"))


def headline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the headline version history of each link."""
    history = stories.headline_history(Catalog(spark, data_dir).table("feed_entries"))
    return tables.save(history, storage.new_staging_path(spark, "headlines"))


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster article ids into stories by shared titles and links."""
    return stories.story_clusters(Catalog(spark, data_dir).table("feed_entries"))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each configured feed fails or returns an empty result."""
    catalog = Catalog(spark, data_dir)
    return feed_reports.feed_health(
        catalog.table("feeds"), catalog.texts("feed_snapshots")
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive failed fetches with the feed's recovery time."""
    return feed_reports.feed_outages(Catalog(spark, data_dir).table("feed_snapshots"))


def feed_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the entries added and removed per fetch, to identify feeds polled too often or too rarely."""
    return feed_reports.feed_turnover(Catalog(spark, data_dir).table("feed_entries"))


def publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from stated publication time to collection, per feed."""
    return feed_reports.publication_delay(
        Catalog(spark, data_dir).texts("feed_entries")
    )


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds share articles and which feed lists them first."""
    return feed_reports.feed_overlap(Catalog(spark, data_dir).table("feed_entries"))


def feed_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank feeds by how much other influential feeds follow them."""
    return feed_reports.feed_influence(Catalog(spark, data_dir).table("feed_entries"))


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a sketch of article ids per day and feed, then merge the sketches to estimate distinct counts."""
    daily_sketches = sketches.article_sketches(
        Catalog(spark, data_dir).table("feed_entries")
    )
    return sketches.distinct_articles(
        tables.save(daily_sketches, storage.new_staging_path(spark, "sketches"))
    )


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms in rejected entries, which may indicate missing keywords."""
    return sketches.frequent_terms(
        sketches.rejected_terms(Catalog(spark, data_dir).texts("feed_entries"))
    )


def approx_seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the sent ids and probe it with every listed article id."""
    catalog = Catalog(spark, data_dir)
    bloom_filter = sketches.build_bloom_filter(catalog.table("published_ids"))
    saved_filter = tables.save(bloom_filter, storage.new_staging_path(spark, "seen"))
    article_ids = catalog.table("feed_entries").select(text.article_id().alias("id"))
    return sketches.probe_bloom_filter(article_ids, saved_filter)
