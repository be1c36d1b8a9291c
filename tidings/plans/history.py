"""Queries for archive maintenance and reporting."""

from pyspark.sql import DataFrame, SparkSession

from tidings.jobs.archive import CleanArchive
from tidings.jobs.totals import WindowTotals
from tidings.operators import archive, sketches, timeseries
from tidings.plans.sentiment import rule_scorer
from tidings.sources import storage
from tidings.sources.datasets import Catalog


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).table("sentiment_archive")


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive deduplicated by article and partitioned by day, and return the saved table."""
    clean_archive = CleanArchive(spark, storage.new_staging_path(spark, "archive"))
    clean_archive.compact(_read_archive(spark, data_dir))
    return clean_archive.table.read()


def backfill_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole topic and merge it by id into a compacted copy of the archive."""
    catalog = Catalog(spark, data_dir)
    clean_archive = CleanArchive(spark, storage.new_staging_path(spark, "archive"))
    clean_archive.compact(catalog.table("sentiment_archive"))
    return clean_archive.backfill(catalog.texts("news_messages"), rule_scorer(catalog))


def window_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the archive into a five-minute sentiment time series."""
    return timeseries.window_sentiment(_read_archive(spark, data_dir))


def merge_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the archive's time series and merge in the topic messages that are not yet archived."""
    catalog = Catalog(spark, data_dir)
    totals = WindowTotals(spark, storage.new_staging_path(spark, "totals"))
    totals.merge(
        catalog.texts("news_messages"),
        catalog.table("sentiment_archive"),
        rule_scorer(catalog),
    )
    return totals.read()


def sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a gap-filled, one-hour rolling market sentiment index at five-minute intervals."""
    return timeseries.sentiment_index(_read_archive(spark, data_dir))


def news_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect five-minute windows whose article volume far exceeds the mean of the preceding six hours."""
    return timeseries.volume_spikes(_read_archive(spark, data_dir))


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by day and feed, with subtotals for each and a grand total."""
    return archive.sentiment_rollup(_read_archive(spark, data_dir))


def top_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most bullish and ten most bearish articles per day."""
    return archive.top_headlines(_read_archive(spark, data_dir))


def source_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's bullish bias relative to the other feeds in the same period."""
    return archive.source_bias(_read_archive(spark, data_dir))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty fastest-rising headline terms per day."""
    return archive.trending_terms(Catalog(spark, data_dir).texts("sentiment_archive"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate sentiment score quantiles per feed."""
    return sketches.score_quantiles(_read_archive(spark, data_dir))
