"""Aggregate expressions over scored rows, shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings import settings


def n_articles() -> Column:
    """Return the row count."""
    return F.count("*").alias("n_articles")


def avg_score() -> Column:
    """Return the mean of the 32-bit sentiment scores."""
    return F.avg("sentiment_score").alias("avg_score")


def score_sum() -> Column:
    """Sum the 32-bit sentiment scores, as a partial aggregate for computing means later."""
    return F.sum("sentiment_score").alias("score_sum")


def count_label(label: str) -> Column:
    """Count the rows with the given label, with an alias such as ``n_bullish``."""
    return F.count_if(F.col("sentiment") == label).alias(f"n_{label.lower()}")


def net_bullish() -> Column:
    """Return the bullish row count minus the bearish row count."""
    net_count = count_label(settings.BULLISH) - count_label(settings.BEARISH)
    return net_count.alias("net_bullish")


def sum_where(condition: Column, count_col: str = "n") -> Column:
    """Sum ``count_col`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))


def day_source_grouping_level() -> Column:
    """Return the name of a row's grouping set in ``cube("day", "source")``."""
    return F.get(
        F.lit(["day_source", "day", "source", "all"]), F.grouping_id().cast("int")
    ).alias("level")
