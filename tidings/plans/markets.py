"""Queries for per-coin sentiment and price analysis."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import coins, prices
from tidings.sources import storage, tables
from tidings.sources.datasets import Catalog

log = logging.getLogger(__name__)


def coin_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's hourly sentiment from the headlines that mention it."""
    catalog = Catalog(spark, data_dir)
    return coins.hourly_sentiment(
        catalog.texts("sentiment_archive"), catalog.table("coin_aliases")
    )


def decayed_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each coin's sentiment using exponential decay with a six-hour half-life."""
    return coins.decayed_sentiment(coin_sentiment(spark, data_dir))


def sentiment_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each coin's history into bullish, bearish and neutral regimes."""
    return coins.sentiment_regimes(coin_sentiment(spark, data_dir))


def coin_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coins that co-occur in headlines, with their lift and sentiment."""
    catalog = Catalog(spark, data_dir)
    return coins.co_mentions(
        catalog.texts("sentiment_archive"), catalog.table("coin_aliases")
    )


def article_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the price of each coin an article mentions, at collection time and one hour later."""
    catalog = Catalog(spark, data_dir)
    return prices.price_reaction(
        catalog.table("sentiment_archive"),
        catalog.table("coin_aliases"),
        catalog.table("price_ticks"),
    )


def signal_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each feed's bullish and bearish articles preceded a price move in the same direction."""
    return prices.signal_hit_rate(article_price_reaction(spark, data_dir))


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each coin's hourly sentiment with its returns at leads and lags of up to six hours."""
    returns = prices.hourly_returns(Catalog(spark, data_dir).table("price_ticks"))
    return prices.lead_lag(coin_sentiment(spark, data_dir), returns)


def _backtest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = Catalog(spark, data_dir)
    hourly_sentiment = coin_sentiment(spark, data_dir)
    return prices.backtest(
        hourly_sentiment, catalog.table("coin_aliases"), catalog.table("price_ticks")
    )


def backtest_sentiment_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each coin's sentiment signal against buy-and-hold, returning hourly results net of fees."""
    trades = storage.materialize(_backtest_trades(spark, data_dir))
    report_path = storage.new_staging_path(spark, "backtest")
    tables.save(prices.backtest_summary(trades), report_path)
    log.info(
        "each coin's final equity, beside that of holding it, is in %s", report_path
    )
    return trades


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each coin's backtest against buy-and-hold: trades, final equity and maximum drawdown."""
    return prices.backtest_summary(_backtest_trades(spark, data_dir))
