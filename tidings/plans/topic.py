"""Batch queries over the article topic."""

from pyspark.sql import DataFrame, SparkSession

from tidings import schemas
from tidings.jobs import validation
from tidings.operators import messages, topic_reports
from tidings.sources import storage
from tidings.sources.datasets import Catalog


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed article row. Malformed messages are kept with null fields."""
    decoded_df = messages.decode(Catalog(spark, data_dir).texts("news_messages"))
    return decoded_df.select(
        *schemas.PARTITION_OFFSET_COLUMNS, *schemas.ARTICLE_COLUMNS
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid messages to a table, quarantine the rest, and return each message's status."""
    raw_df = Catalog(spark, data_dir).texts("news_messages")
    return validation.validate_messages(
        raw_df, storage.new_staging_path(spark, "validated")
    ).statuses()


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages more than ten minutes late, flagging those a windowed aggregation may have dropped."""
    return topic_reports.late_messages(Catalog(spark, data_dir).texts("news_messages"))


def sweep_watermark_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages the windowed stream might drop for each candidate watermark delay."""
    return topic_reports.lateness_sweep(Catalog(spark, data_dir).texts("news_messages"))


def summarize_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's share of the load, missing offsets, and malformed or delayed messages."""
    return topic_reports.partition_health(
        Catalog(spark, data_dir).texts("news_messages")
    )


def republished_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles that appear on the topic more than once because of retries or republishing."""
    return topic_reports.republished_articles(
        Catalog(spark, data_dir).texts("news_messages")
    )


def reconcile_article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published IDs, topic and archive, marking articles as lost, pending, archived or duplicated."""
    catalog = Catalog(spark, data_dir)
    return topic_reports.reconcile_ids(
        catalog.table("published_ids"),
        catalog.texts("news_messages"),
        catalog.table("sentiment_archive"),
    )
