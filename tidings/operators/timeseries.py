"""The sentiment time series and its derived metrics.

Rows are first aggregated to one per window. Rolling totals are then computed by exploding each
window's counts to the following windows, which avoids sorting the series in a single task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings import settings
from tidings.functions import measures, times
from tidings.functions.nulls import all_not_null


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct of a windowed aggregate into ``window_start`` and ``window_end``."""
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]


def window_sentiment(
    scored: DataFrame, window: timedelta = settings.WINDOW_DURATION
) -> DataFrame:
    """Compute the article count and mean score per label and epoch-aligned window of ``collected_at``.

    Supports batch and streaming DataFrames. Rows with a null timestamp are dropped.
    """
    return (
        scored.groupBy(F.window("collected_at", times.interval(window)), "sentiment")
        .agg(measures.n_articles(), measures.avg_score())
        .select(*window_bounds(), "sentiment", "n_articles", "avg_score")
    )


def _aggregate_by_slot(
    scored: DataFrame, window: timedelta, *aggregates: Column
) -> DataFrame:
    slot = times.to_window_index("collected_at", window).alias("slot")
    return (
        scored.filter(all_not_null("collected_at"))
        .groupBy(slot)
        .agg(F.count("*").alias("n"), *aggregates)
    )


def _explode_to_later_slots(slots: DataFrame, max_offset: int) -> DataFrame:
    """Replicate each row to its own slot and the next ``max_offset`` slots, with the offset in ``age``."""
    exploded = slots.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max_offset)))
    )
    return exploded.withColumn("slot", F.col("slot") + F.col("age"))


def _count_windows(duration: timedelta, window: timedelta) -> int:
    if duration < window or duration % window:
        raise ValueError(f"{duration} is not a whole number of {window} windows")
    return duration // window


def sentiment_index(
    scored: DataFrame,
    window: timedelta = settings.WINDOW_DURATION,
    lookback: timedelta = times.HOUR,
) -> DataFrame:
    """Compute (bullish - bearish) / total articles over ``lookback``, for every window of each day with data."""
    slots_per_day = _count_windows(times.DAY, window)
    slots = _aggregate_by_slot(scored, window, measures.net_bullish())
    day_start_slot = F.col("slot") - F.pmod("slot", F.lit(slots_per_day))
    days = slots.select(day_start_slot.alias("midnight")).distinct()
    time_spine = days.select(
        F.explode(F.sequence("midnight", F.col("midnight") + slots_per_day - 1)).alias(
            "slot"
        )
    )
    rolling_totals = (
        _explode_to_later_slots(slots, _count_windows(lookback, window) - 1)
        .groupBy("slot")
        .agg(
            measures.sum_where(F.col("age") == 0).alias("n_articles"),
            F.sum("n").alias("n_trailing"),
            (F.sum("net_bullish") / F.sum("n")).alias("mood_index"),
        )
    )
    gap_filled = time_spine.join(rolling_totals, "slot", "left").fillna(
        0, ["n_articles", "n_trailing"]
    )
    return gap_filled.select(
        times.window_index_to_start("slot", window).alias("window_start"),
        "n_articles",
        "n_trailing",
        "mood_index",
    )


def volume_spikes(
    scored: DataFrame,
    window: timedelta = settings.WINDOW_DURATION,
    baseline: timedelta = timedelta(hours=6),
    min_articles: int = 3,
    min_ratio: float = 4,
) -> DataFrame:
    """Return windows with at least ``min_ratio`` times the mean volume of the preceding ``baseline`` period."""
    n_windows = _count_windows(baseline, window)
    is_current = F.col("age") == 0
    n_articles = F.col("n_articles")
    n_before = F.col("n_before")
    return (
        _explode_to_later_slots(
            _aggregate_by_slot(scored, window, measures.avg_score()), n_windows
        )
        .groupBy("slot")
        .agg(
            measures.sum_where(is_current).alias("n_articles"),
            measures.sum_where(~is_current).alias("n_before"),
            F.max(F.when(is_current, F.col("avg_score"))).alias("avg_score"),
        )
        .filter(
            (n_articles >= min_articles)
            & (n_before > 0)
            & (n_windows * n_articles >= min_ratio * n_before)
        )
        .select(
            times.window_index_to_start("slot", window).alias("window_start"),
            "n_articles",
            "n_before",
            (n_windows * n_articles / n_before).alias("ratio"),
            "avg_score",
        )
    )
