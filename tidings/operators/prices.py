"""Analyse the relationship between news sentiment and prices."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings import settings
from tidings.functions import times
from tidings.operators import archive, coins, sequences


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks with a finite, positive price. In Spark, NaN compares greater than infinity."""
    return ticks.filter((F.col("price") > 0) & (F.col("price") < math.inf))


def tick_order() -> Column:
    """Return the sort key for a symbol's ticks."""
    return F.struct("tick_time", "tick_id")


def price_reaction(
    scored_articles: DataFrame,
    aliases: DataFrame,
    ticks: DataFrame,
    horizon: timedelta = times.HOUR,
) -> DataFrame:
    """Return the latest price at collection and within ``horizon`` after it, per article and mentioned coin.

    This is an as-of join. Each mention produces two lookup rows, which are unioned with the ticks,
    ordered by time and forward-filled with a running maximum that tolerates skew across coins.
    """
    mention_columns = ["id", "symbol", "source", "sentiment", "collected_at"]
    mentions = coins.extract_mentions(
        archive.deduplicate_articles(scored_articles), aliases
    )
    lookup_times = F.array("collected_at", times.shift("collected_at", horizon))
    lookups = mentions.select(
        *mention_columns, F.posexplode(lookup_times).alias("question", "at")
    )
    quotes = (
        valid_ticks(ticks)
        .groupBy("symbol", F.col("tick_time").alias("at"))
        .agg(F.max_by("price", "tick_id").alias("price"))
    )
    # Quotes have a null id and nulls sort first, so a quote precedes lookups with the same timestamp.
    timeline = lookups.unionByName(quotes, allowMissingColumns=True)
    quote = F.when(F.col("price").isNotNull(), F.struct("at", "price"))
    filled_df = sequences.with_running_max(
        timeline, ["symbol"], ["at", "id"], "quote", quote
    )
    is_after_collection = (F.col("question") == 1) & (
        F.col("quote.at") > F.col("collected_at")
    )
    return (
        filled_df.dropna(subset="id")
        .groupBy(*mention_columns)
        .agg(
            F.max(F.when(F.col("question") == 0, F.col("quote.price"))).alias(
                "price_before"
            ),
            F.max(F.when(is_after_collection, F.col("quote.price"))).alias(
                "price_after"
            ),
        )
        .withColumn("price_return", F.col("price_after") / F.col("price_before") - 1)
    )


def signal_hit_rate(reactions: DataFrame) -> DataFrame:
    """Compute how often the price moved in the predicted direction, per source and sentiment label."""
    price_change = F.col("price_after") - F.col("price_before")
    is_hit = F.when(F.col("sentiment") == settings.BULLISH, price_change > 0).otherwise(
        price_change < 0
    )
    return (
        reactions.filter(F.col("sentiment") != settings.NEUTRAL)
        .dropna(subset=["source", "price_before", "price_after"])
        .groupBy("source", "sentiment")
        .agg(
            F.count("*").alias("n_signals"),
            F.count_if(is_hit).alias("n_hits"),
            F.avg(is_hit.cast("int")).alias("hit_rate"),
            F.avg("price_return").alias("avg_return"),
        )
    )


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """Compute the close-to-close ``price_return`` per coin and UTC ``hour`` index.

    An hour is included only if both it and the previous hour have a tick; prices are not forward-filled.
    """
    closes = (
        valid_ticks(ticks)
        .groupBy("symbol", times.to_window_index("tick_time", times.HOUR).alias("hour"))
        .agg(F.max_by("price", tick_order()).alias("close"))
    )
    prev_close = F.max("close").over(
        Window.partitionBy("symbol").orderBy("hour").rangeBetween(-1, -1)
    )
    return closes.select(
        "symbol", "hour", (F.col("close") / prev_close - 1).alias("price_return")
    ).dropna()


def backtest(
    hourly_sentiment: DataFrame,
    aliases: DataFrame,
    ticks: DataFrame,
    fee: float = 0.001,
) -> DataFrame:
    """Backtest trading each coin at the hourly open on the previous hour's majority sentiment.

    Positions have a fixed notional and are held until the coin's next hour with a tick. Each position
    change costs ``fee`` per unit. ``equity`` and the buy-and-hold benchmark ``hold_equity`` both start
    from 1. There is no look-ahead. Ticks are aggregated by hour first, so each coin's window partition
    grows with the time range rather than with tick volume.
    """
    opens = (
        valid_ticks(ticks)
        .groupBy(
            "symbol", times.floor_to_window("tick_time", times.HOUR).alias("hour_start")
        )
        .agg(F.min_by("price", tick_order()).alias("open_price"))
        .join(aliases, "symbol", "left_semi")
    )
    signals = hourly_sentiment.select(
        "symbol",
        times.shift("hour_start", times.HOUR).alias("hour_start"),
        F.signum(F.col("n_bullish") - F.col("n_bearish")).cast("int").alias("position"),
    )
    symbol_window = Window.partitionBy("symbol").orderBy("hour_start")
    price = F.col("open_price")
    prev_position = F.lag("position", default=0).over(symbol_window)
    price_return = F.coalesce(price / F.lag(price).over(symbol_window) - 1, F.lit(0.0))
    return (
        opens.join(signals, ["symbol", "hour_start"], "left")
        .fillna(0, "position")
        .withColumn(
            "net_return",
            prev_position * price_return
            - fee * F.abs(F.col("position") - prev_position),
        )
        .withColumn("equity", 1 + F.sum("net_return").over(symbol_window))
        .withColumn("hold_equity", price / F.first(price).over(symbol_window))
    )


def backtest_summary(trades: DataFrame) -> DataFrame:
    """Summarise a :func:`backtest` per coin: trade count, final and buy-and-hold equity, and max drawdown."""
    symbol_window = Window.partitionBy("symbol").orderBy("hour_start")
    drawdown = F.greatest(F.max("equity").over(symbol_window), F.lit(1.0)) - F.col(
        "equity"
    )
    is_trade = F.col("position") != F.lag("position", default=0).over(symbol_window)
    return (
        trades.withColumns({"fall": drawdown, "is_trade": is_trade})
        .groupBy("symbol")
        .agg(
            F.count_if("is_trade").alias("n_trades"),
            F.max_by("equity", "hour_start").alias("final_equity"),
            F.max_by("hold_equity", "hour_start").alias("final_hold_equity"),
            F.max("fall").alias("max_drawdown"),
        )
    )


def lead_lag(
    hourly_sentiment: DataFrame, returns: DataFrame, max_lag_hours: int = 6
) -> DataFrame:
    """Correlate hourly sentiment with the return ``lag_hours`` later, per coin and lag."""
    lagged_df = hourly_sentiment.withColumn(
        "lag_hours", F.explode(F.sequence(F.lit(-max_lag_hours), F.lit(max_lag_hours)))
    ).withColumn(
        "hour", times.to_window_index("hour_start", times.HOUR) + F.col("lag_hours")
    )
    score = F.col("avg_score")
    price_return = F.col("price_return")
    is_defined = (
        (F.count("*") >= 3)
        & (F.min(score) < F.max(score))
        & (F.min(price_return) < F.max(price_return))
    )
    correlation = F.try_divide(
        F.covar_pop(score, price_return),
        F.stddev_pop(score) * F.stddev_pop(price_return),
    )
    return (
        lagged_df.join(returns, ["symbol", "hour"])
        .groupBy("symbol", "lag_hours")
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(is_defined, correlation).alias("correlation"),
        )
    )
