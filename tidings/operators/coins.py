"""Sentiment reports by coin.

Mentions are skewed: one coin can appear in a third of all headlines. Reports therefore pre-aggregate
to one row per coin and hour, so window partitions grow with time rather than with article volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings import settings
from tidings.functions import measures, text, times
from tidings.functions.binding import with_pushdown_barrier
from tidings.functions.nulls import all_not_null
from tidings.functions.wordlist import INLINE_LIMIT, WordList, lookup
from tidings.sources.storage import materialize

# To avoid overflow, decay is computed from the start of an era: a time bucket of this many half-lives.
_HALF_LIVES_PER_ERA = 512
# After this many further eras, a weight underflows to exactly zero in double precision.
_LOOKBACK_ERAS = 3


def with_symbols(
    df: DataFrame, aliases: DataFrame, inline_limit: int = INLINE_LIMIT
) -> DataFrame:
    """Add ``symbols``: the distinct coins whose aliases occur as whole terms in the title."""
    terms = text.terms(text.null_to_empty("title"))
    with_buckets, buckets = WordList(
        aliases, "alias", F.col("symbol"), inline_limit
    ).reach(df, terms)
    symbols = F.array_compact(F.transform(terms, lambda term: lookup(buckets, term)))
    return with_pushdown_barrier(
        with_buckets, "symbols", F.array_distinct(symbols)
    ).select(*df.columns, "symbols")


def extract_mentions(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per timestamped article and ``symbol`` in its title. Supports streaming."""
    tagged = with_symbols(df.filter(all_not_null("collected_at")), aliases)
    return tagged.select(*df.columns, F.explode("symbols").alias("symbol"))


def hourly_sentiment(scored: DataFrame, aliases: DataFrame) -> DataFrame:
    """Aggregate mentions by coin and UTC hour: total, bullish and bearish counts, and mean score."""
    hour_start = times.floor_to_window("collected_at", times.HOUR).alias("hour_start")
    return (
        extract_mentions(scored, aliases)
        .groupBy("symbol", hour_start)
        .agg(
            measures.n_articles(),
            measures.count_label(settings.BULLISH),
            measures.count_label(settings.BEARISH),
            measures.avg_score(),
        )
    )


def decayed_sentiment(
    hourly: DataFrame, half_life: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Compute each coin's exponentially weighted mean score as of each hour in ``hourly``."""
    half_lives = F.unix_micros("hour_start") / times.to_micros(half_life)
    row_era = F.floor(half_lives / _HALF_LIVES_PER_ERA)
    exploded = hourly.withColumn(
        "era", F.explode(F.sequence(row_era, row_era + _LOOKBACK_ERAS))
    )
    scale = F.pow(2.0, half_lives - F.col("era") * _HALF_LIVES_PER_ERA)
    running_window = (
        Window.partitionBy("symbol", "era")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weight = F.col("n_articles") * scale
    totals = exploded.withColumns(
        {
            "weight": F.sum(weight).over(running_window),
            "weighted": F.sum(weight * F.col("avg_score")).over(running_window),
        }
    )
    return totals.filter(F.col("era") == row_era).select(
        "symbol",
        "hour_start",
        (F.col("weight") / scale).alias("total_weight"),
        (F.col("weighted") / F.col("weight")).alias("decayed_score"),
    )


def sentiment_regimes(hourly: DataFrame) -> DataFrame:
    """Find runs of the same hourly majority sentiment per coin. Hours without mentions do not end a run."""
    net_bullish = F.col("n_bullish") - F.col("n_bearish")
    majority_label = (
        F.when(net_bullish > 0, settings.BULLISH)
        .when(net_bullish < 0, settings.BEARISH)
        .otherwise(settings.NEUTRAL)
    )
    symbol_window = Window.partitionBy("symbol").orderBy("hour_start")
    is_regime_start = ~F.col("mood").eqNullSafe(F.col("previous_mood"))
    return (
        hourly.withColumn("mood", majority_label)
        .withColumn("previous_mood", F.lag("mood").over(symbol_window))
        .withColumn("regime", F.count_if(is_regime_start).over(symbol_window))
        .groupBy("symbol", "regime")
        .agg(
            F.min("hour_start").alias("regime_start"),
            times.shift(F.max("hour_start"), times.HOUR).alias("regime_end"),
            F.min("mood").alias("mood"),
            F.min_by("previous_mood", "hour_start").alias("previous_mood"),
            F.count("*").alias("n_hours"),
            F.sum("n_articles").alias("n_articles"),
        )
        .drop("regime")
    )


def co_mentions(scored: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute the article count, lift and mean score for coin pairs that co-occur in headlines.

    Articles are aggregated by their set of coins before pairs are generated.
    """
    symbol_sets = materialize(
        with_symbols(scored, aliases)
        .filter(F.size("symbols") > 0)
        .groupBy(F.sort_array("symbols").alias("symbols"))
        .agg(F.count("*").alias("n"), measures.score_sum())
    )
    exploded = symbol_sets.select("*", F.posexplode("symbols").alias("at", "symbol_a"))
    symbol_counts = exploded.groupBy("symbol_a").agg(F.sum("n").alias("n_a"))
    pair_stats = (
        exploded.withColumn(
            "symbol_b",
            F.explode(F.slice("symbols", F.col("at") + 2, F.size("symbols"))),
        )
        .groupBy("symbol_a", "symbol_b")
        .agg(
            F.sum("n").alias("n_articles"),
            (F.sum("score_sum") / F.sum("n")).alias("avg_score"),
        )
    )
    n_tagged_articles = symbol_sets.agg(F.sum("n")).scalar()
    lift = (F.col("n_articles") / F.col("n_a")) * (n_tagged_articles / F.col("n_b"))
    joined = pair_stats.join(symbol_counts, "symbol_a").join(
        symbol_counts.toDF("symbol_b", "n_b"), "symbol_b"
    )
    return joined.select(
        "symbol_a", "symbol_b", "n_articles", lift.alias("lift"), "avg_score"
    )
