"""Reports on feed reliability, freshness, overlap and influence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions import text, times
from tidings.functions.measures import sum_where
from tidings.operators import articles, feeds, graphs, sequences
from tidings.operators.articles import SelectionConfig
from tidings.sources.storage import materialize


def feed_health(feed_list: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Report how often fetches failed or returned no entries, for each feed in ``feed_list``."""
    entry_count = F.when(F.col("error").isNull(), feeds.entry_count()).alias("found")
    fetches = snapshots.select(
        "poll_id", "feed_pos", "fetched_at", entry_count
    ).distinct()
    totals = fetches.groupBy("feed_pos").agg(
        F.count("*").alias("n_fetches"),
        F.count_if(F.col("found").isNull()).alias("n_failed"),
        F.count_if(F.col("found") == 0).alias("n_empty"),
        F.sum("found").alias("n_entries"),
        F.max(F.when(F.col("found") > 0, F.col("fetched_at"))).alias("last_entries_at"),
    )
    count_cols = ["n_fetches", "n_failed", "n_empty", "n_entries"]
    failure_rate = F.try_divide("n_failed", "n_fetches").alias("failure_rate")
    feed_stats = feed_list.join(totals, "feed_pos", "left").fillna(0, count_cols)
    return feed_stats.select(
        "feed_pos", "source", *count_cols, failure_rate, "last_entries_at"
    )


def feed_outages(snapshots: DataFrame) -> DataFrame:
    """Return each run of consecutive failed fetches per source, with its recovery time."""
    order_by = ["fetched_at", "poll_id", "feed_pos"]
    fetches = snapshots.select(
        "source", *order_by, F.col("error").isNotNull().alias("failed")
    ).distinct()
    runs = sequences.summarise_runs(
        fetches, ["source"], order_by, "failed", "fetched_at"
    )
    # Failed and successful runs alternate, so the first outage is run 1 or 2, the second run 3 or 4.
    return runs.filter("failed").select(
        "source",
        F.shiftright(F.col("run_no") + 1, 1).alias("outage_no"),
        F.col("first_at").alias("started_at"),
        F.col("last_at").alias("last_failed_at"),
        F.col("n_rows").alias("n_failures"),
        F.col("next_at").alias("recovered_at"),
    )


def feed_turnover(entries: DataFrame) -> DataFrame:
    """Count articles added and removed since the feed's previous fetch, and flag possible gaps."""
    fetch_key = ["feed_pos", "poll_id"]
    article_ids = materialize(
        entries.select(*fetch_key, F.unhex(text.article_id()).alias("id")).distinct()
    )
    id_counts = article_ids.groupBy(*fetch_key).agg(F.count("*").alias("n_ids"))
    fetches = sequences.with_running_max(
        id_counts,
        ["feed_pos"],
        ["poll_id"],
        "previous",
        F.struct("poll_id", "n_ids"),
        include_current=False,
    ).withColumn("previous_poll_id", F.col("previous.poll_id"))
    previous_ids = article_ids.withColumnRenamed("poll_id", "previous_poll_id")
    retained_counts = (
        article_ids.join(fetches.select(*fetch_key, "previous_poll_id"), fetch_key)
        .join(previous_ids, ["feed_pos", "previous_poll_id", "id"], "left_semi")
        .groupBy(*fetch_key)
        .agg(F.count("*").alias("n_kept"))
    )
    n_retained = F.when(F.col("previous").isNotNull(), F.coalesce("n_kept", F.lit(0)))
    return fetches.join(retained_counts, fetch_key, "left").select(
        "poll_id",
        "feed_pos",
        "previous_poll_id",
        "n_ids",
        (F.col("n_ids") - n_retained).alias("n_added"),
        (F.col("previous.n_ids") - n_retained).alias("n_removed"),
        (n_retained == 0).alias("possible_gap"),
    )


def publication_delay(
    entries: DataFrame, selection: SelectionConfig = SelectionConfig()
) -> DataFrame:
    """Report the delay in seconds from stated publication time to collection, per source.

    The median and 95th percentile are exact. They are computed from a cumulative count over the
    distinct delays, which avoids shuffling all of a source's articles to one task.
    """
    relevant = selection.relevant(entries)
    first_sightings = articles.first_per_id(
        relevant.select(
            "id", *schemas.ENTRY_POSITION_COLUMNS, "source", "published", "fetched_at"
        )
    )
    published_at = times.parse_feed_date(F.col("published"))
    delay = F.unix_seconds("fetched_at") - F.unix_seconds(published_at)
    histogram = materialize(
        first_sightings.groupBy("source", delay.alias("delay")).agg(
            F.count("*").alias("n")
        )
    )

    def compute_delay_percentile(percentile: int) -> Column:
        return F.min(
            F.when(
                F.col("n_so_far") * 100 >= F.col("n_dated") * percentile, F.col("delay")
            )
        )

    totals = histogram.groupBy("source").agg(
        F.sum("n").alias("n_articles"),
        sum_where(F.col("delay").isNotNull()).alias("n_dated"),
        sum_where(F.col("delay") < 0).alias("n_future"),
    )
    dated_count = F.when(F.col("delay").isNotNull(), F.col("n"))
    return (
        sequences.with_running_sum(
            histogram, ["source"], ["delay"], "n_so_far", dated_count
        )
        .join(materialize(totals), "source")
        .groupBy(*totals.columns)
        .agg(
            compute_delay_percentile(50).alias("median_delay_s"),
            compute_delay_percentile(95).alias("p95_delay_s"),
        )
    )


def _has_title_or_link() -> Column:
    """Check for a title or link. Entries with neither all share one id and would match falsely."""
    return F.concat_ws("", "title", "link") != ""


def feed_overlap(entries: DataFrame) -> DataFrame:
    """Compute the article overlap for each pair of sources, and how often each source was first.

    The output is pairwise, but sightings are never self-joined. Each article is reduced to a
    ``lineup``: an array of its sources with their first-seen ranks, bounded by the number of feeds.
    Identical arrays are aggregated, then exploded to one row per source and rebalanced across
    tasks before pairs are generated.
    """
    first_seen = materialize(
        entries.filter(_has_title_or_link())
        .groupBy(text.article_id().alias("id"), "source")
        .agg(F.min("fetched_at").alias("since"))
    )
    article_counts = first_seen.groupBy("source").agg(F.count("*").alias("size"))
    source_rank = (
        F.dense_rank().over(Window.partitionBy("id").orderBy("since")).alias("place")
    )
    ranking_counts = (
        first_seen.select("id", F.struct("source", source_rank).alias("member"))
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("member")).alias("lineup"))
        .filter(F.size("lineup") > 1)
        .groupBy("lineup")
        .agg(F.count("*").alias("n"))
    )
    remaining_sources = F.slice("lineup", F.col("at") + 2, F.size("lineup"))
    source_pairs = (
        ranking_counts.select("*", F.posexplode("lineup").alias("at", "a"))
        .select("n", "a", remaining_sources.alias("others"))
        .hint("rebalance")
        .select("n", "a", F.explode("others").alias("b"))
    )

    pair_counts = source_pairs.groupBy(
        F.col("a.source").alias("source_a"), F.col("b.source").alias("source_b")
    ).agg(
        F.sum("n").alias("n_shared"),
        sum_where(F.col("a.place") < F.col("b.place")).alias("n_a_first"),
        sum_where(F.col("a.place") > F.col("b.place")).alias("n_b_first"),
    )
    joined = pair_counts.join(
        article_counts.toDF("source_a", "size_a"), "source_a"
    ).join(article_counts.toDF("source_b", "size_b"), "source_b")
    jaccard = F.col("n_shared") / (
        F.col("size_a") + F.col("size_b") - F.col("n_shared")
    )
    return joined.select(
        "source_a",
        "source_b",
        "n_shared",
        jaccard.alias("jaccard"),
        "n_a_first",
        "n_b_first",
    )


def feed_influence(entries: DataFrame, damping: float = 0.85) -> DataFrame:
    """Rank sources by PageRank, counting each republished article as a vote for its earliest source."""
    first_seen = entries.groupBy(
        F.when(_has_title_or_link(), text.article_id()).alias("id"), "source"
    ).agg(F.min(F.struct("fetched_at", *schemas.ENTRY_POSITION_COLUMNS)).alias("since"))
    # After aggregation an article has at most one row per feed, so window partitions stay small.
    first_source = F.min_by("source", "since").over(Window.partitionBy("id"))
    target = F.when(
        F.col("id").isNotNull() & (first_source != F.col("source")), first_source
    )
    source_target_counts = materialize(
        first_seen.select(F.col("source").alias("origin"), target.alias("target"))
        .groupBy("origin", "target")
        .agg(F.count("*").alias("weight"))
    )
    edges = source_target_counts.dropna(subset="target")
    ranks = graphs.pagerank(
        source_target_counts.select(F.col("origin").alias("node")).distinct(),
        edges,
        damping,
    )
    vote_counts = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("n_votes")
    )
    return ranks.join(vote_counts, "node", "left").select(
        F.col("node").alias("source"),
        F.coalesce("n_votes", F.lit(0)).alias("n_votes"),
        F.col("rank").alias("influence"),
    )
