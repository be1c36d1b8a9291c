"""Reports over the archive of scored articles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings import schemas, settings
from tidings.functions import measures, text, times
from tidings.functions.nulls import all_not_null

# Additive smoothing for both days' counts, so that rare terms do not dominate the trends.
TREND_SMOOTHING = 5


def has_id_and_timestamp() -> Column:
    """Check that ``id`` and ``collected_at`` are non-null, as required in the cleaned archive."""
    return all_not_null("id", "collected_at")


def deduplicate_articles(archive: DataFrame) -> DataFrame:
    """Return the earliest row for each ID, with its ``day`` and the ID's row count, ``n_copies``.

    Rows without an ID or timestamp are dropped. Ties are broken by source and title (nulls last), then
    score and label, so the result does not depend on partitioning or row order.
    """
    earliest = F.min(
        F.struct(
            "collected_at",
            F.col("source").isNull().alias("lacks_source"),
            "source",
            F.col("title").isNull().alias("lacks_title"),
            "title",
            "sentiment_score",
            "sentiment",
        )
    )
    return (
        archive.filter(has_id_and_timestamp())
        .groupBy("id")
        .agg(earliest.alias("row"), F.count("*").alias("n_copies"))
        .select("id", "row.*", "n_copies")
        .select(
            *schemas.ARCHIVE_COLUMNS,
            times.to_utc_date("collected_at").alias("day"),
            "n_copies",
        )
    )


def sentiment_rollup(archive: DataFrame) -> DataFrame:
    """Aggregate counts and mean score by day and source, with subtotals for each and a grand total."""
    dated_df = archive.filter(all_not_null("collected_at")).withColumns(
        {
            "day": times.to_utc_date("collected_at"),
            "source": text.null_to_empty("source"),
        }
    )
    totals_df = dated_df.cube("day", "source").agg(
        measures.day_source_grouping_level(),
        measures.n_articles(),
        F.count_distinct("id").alias("n_ids"),
        *map(measures.count_label, settings.LABELS),
        measures.avg_score(),
    )
    return totals_df.select("level", *totals_df.drop("level").columns)


def _top_n_per_group(
    df: DataFrame, group_cols: list[str], order_by: list[Column | str], places: int
) -> DataFrame:
    """Return the top ``places`` rows per group. Spark applies the limit in each task before shuffling."""
    ranked_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("place") <= places)


def top_headlines(archive: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's most bullish and most bearish articles, ranking earlier ones first on ties."""
    non_neutral_df = deduplicate_articles(archive).filter(
        F.col("sentiment") != settings.NEUTRAL
    )
    score = F.col("sentiment_score")
    strongest_first = F.when(F.col("sentiment") == settings.BULLISH, -score).otherwise(
        score
    )
    top_df = _top_n_per_group(
        non_neutral_df,
        ["day", "sentiment"],
        [strongest_first, "collected_at", "id"],
        places,
    )
    return top_df.select(
        "day", "sentiment", "place", "id", "title", "source", "sentiment_score"
    )


def source_bias(archive: DataFrame) -> DataFrame:
    """Compute how far each source's scores exceed, on average, the other sources' mean for the same hour."""
    hourly_df = (
        archive.filter(all_not_null("source", "collected_at"))
        .groupBy(
            "source", times.to_window_index("collected_at", times.HOUR).alias("hour")
        )
        .agg(F.count("*").alias("n"), measures.score_sum())
    )
    hour_window = Window.partitionBy("hour")
    n, total = F.col("n"), F.col("score_sum")
    peer_mean = F.try_divide(
        F.sum(total).over(hour_window) - total, F.sum(n).over(hour_window) - n
    )
    n_compared = measures.sum_where(F.col("excess").isNotNull())
    return (
        hourly_df.withColumn("excess", total - n * peer_mean)
        .groupBy("source")
        .agg(
            F.sum(n).alias("n_articles"),
            (F.sum(total) / F.sum(n)).alias("avg_score"),
            n_compared.alias("n_compared"),
            F.try_divide(F.sum("excess"), n_compared).alias("bias"),
        )
    )


def trending_terms(archive: DataFrame, places: int = 20) -> DataFrame:
    """Return each day's headline terms with the highest day-over-day growth in article count."""
    daily_df = (
        archive.filter(all_not_null("title", "collected_at"))
        .select(
            times.to_utc_date("collected_at").alias("day"),
            "sentiment_score",
            F.explode(F.array_distinct(text.terms("title"))).alias("term"),
        )
        .groupBy("day", "term")
        .agg(measures.n_articles(), measures.avg_score())
    )
    previous_day_window = (
        Window.partitionBy("term").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    growth = (F.col("n_articles") + TREND_SMOOTHING) / (
        F.col("n_previous") + TREND_SMOOTHING
    )
    growth_df = daily_df.withColumn(
        "n_previous",
        F.coalesce(F.sum("n_articles").over(previous_day_window), F.lit(0)),
    ).withColumn("growth", growth)
    top_df = _top_n_per_group(
        growth_df, ["day"], [F.desc("growth"), F.desc("n_articles"), "term"], places
    )
    return top_df.select(
        "day", "place", "term", "n_articles", "n_previous", "growth", "avg_score"
    )
