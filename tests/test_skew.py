"""Tests that tasks stay balanced when one hot key accounts for a third of the rows."""

import pytest
from pyspark.sql import functions as F

from tests.support import START, make_df, get_physical_plan, collect_sorted_rows
from tidings.learning import term_weights
from tidings.operators import (
    archive,
    articles,
    coins,
    feed_reports,
    stories,
    timeseries,
    topic_reports,
)
from tidings.operators.lookups import join_skewed

N_ROWS = 24_000

pytestmark = pytest.mark.usefixtures("many_blocks")

# AQE only splits skewed join partitions above a size threshold, so lower it for the test data.
SKEW_JOIN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def assert_skew_is_split(df):
    n_rows = len(df.collect())
    assert "skew=true" in get_physical_plan(df)
    return n_rows


def skewed_key(hot_key, default_key):
    return F.when(F.col("id") % 3 == 0, hot_key).otherwise(default_key)


def prefixed_id(prefix, id_col):
    return F.concat(F.lit(prefix), id_col)


@pytest.fixture(scope="module")
def entries(spark):
    """Return feed entries where a third of the rows repeat one article from a single feed."""
    row_id = F.col("id")
    return spark.range(N_ROWS, numPartitions=4).select(
        row_id.alias("poll_id"),
        skewed_key(0, row_id % 50).alias("feed_pos"),
        F.lit(0).alias("entry_pos"),
        prefixed_id("feed ", skewed_key(0, row_id % 50)).alias("source"),
        prefixed_id("Bitcoin ", skewed_key(0, row_id)).alias("title"),
        F.lit(None).cast("string").alias("summary"),
        prefixed_id("link ", skewed_key(0, row_id)).alias("link"),
        F.lit(None).cast("string").alias("published"),
        F.timestamp_add("SECOND", row_id, F.lit(START)).alias("fetched_at"),
    )


@pytest.fixture(scope="module")
def scored(entries):
    """Return archive rows where a third are duplicates of a single record."""
    return entries.select(
        F.md5("link").alias("id"),
        "title",
        "source",
        F.lit("BULLISH").alias("sentiment"),
        F.lit(0.5).cast("float").alias("sentiment_score"),
        F.when(F.col("link") == "link 0", START)
        .otherwise(F.col("fetched_at"))
        .alias("collected_at"),
    )


def shuffle_partition_sizes(node):
    """Yield a list of partition sizes, in bytes, for each completed shuffle in a physical plan."""
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from shuffle_partition_sizes(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        if node_type == "ShuffleQueryStageExec" and node.mapStats().isDefined():
            yield list(node.mapStats().get().bytesByPartitionId())
        yield from shuffle_partition_sizes(node.plan())
    else:
        for i in range(node.children().size()):
            yield from shuffle_partition_sizes(node.children().apply(i))


def max_partition_share(df):
    """Run the query and return its largest shuffle partition's size as a fraction of its largest shuffle."""
    df.collect()
    partition_sizes = list(
        shuffle_partition_sizes(df._jdf.queryExecution().executedPlan())
    )
    return max(map(max, partition_sizes)) / max(map(sum, partition_sizes))


def test_max_partition_share_detects_hot_key(entries):
    assert (
        max_partition_share(
            entries.repartition("link").select(F.md5(F.col("poll_id").cast("string")))
        )
        > 0.25
    )


@pytest.mark.parametrize(
    "report",
    [
        articles.first_sightings,
        stories.article_lifetimes,
        stories.headline_history,
        feed_reports.feed_turnover,
    ],
)
def test_repeated_feed_entry_does_not_cause_skew(entries, configure, report):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert max_partition_share(report(entries)) < 0.2


@pytest.mark.parametrize(
    "report",
    [archive.deduplicate_articles, archive.sentiment_rollup, archive.top_headlines],
)
def test_duplicate_articles_do_not_cause_skew(scored, report):
    assert max_partition_share(report(scored)) < 0.2


def test_duplicate_messages_do_not_cause_skew(scored):
    raw_df = scored.select(
        F.to_json(F.struct("id", "source")).cast("binary").alias("msg_value"),
        "collected_at",
    )
    assert (
        max_partition_share(
            topic_reports.republished_articles(raw_df.toDF("msg_value", "msg_time"))
        )
        < 0.2
    )


def test_story_clustering_uses_skew_join_for_hot_headline(entries, configure):
    configure(SKEW_JOIN_CONFIG)
    reprints_df = entries.withColumn("link", prefixed_id("link ", F.col("poll_id")))
    match_keys_df = reprints_df.select(
        F.md5("link").alias("id"), F.array(stories._match_key("title")).alias("handles")
    )
    assert_skew_is_split(stories._build_star_edges(match_keys_df.checkpoint()))
    assert (
        stories.story_clusters(reprints_df).agg(F.max("story_size")).first()[0]
        == N_ROWS // 3
    )


def test_late_messages_uses_skew_join_for_hot_timestamp(spark, configure):
    configure(SKEW_JOIN_CONFIG)
    row_id = F.col("id")
    collected_at = F.timestamp_add("HOUR", -(row_id % 2), F.lit(START)).alias(
        "collected_at"
    )
    raw_df = spark.range(N_ROWS, numPartitions=4).select(
        F.lit(0).alias("msg_partition"),
        row_id.alias("msg_offset"),
        F.to_json(F.struct(F.md5(row_id.cast("string")).alias("id"), collected_at))
        .cast("binary")
        .alias("msg_value"),
        F.timestamp_add("SECOND", skewed_key(0, row_id), F.lit(START)).alias(
            "msg_time"
        ),
    )
    assert assert_skew_is_split(topic_reports.late_messages(raw_df)) == N_ROWS // 2


def test_join_skewed_does_not_shuffle_hot_key(entries, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = entries.select("link", F.md5(F.col("poll_id").cast("string")).alias("content"))
    counts_df = df.groupBy("link").count()
    plain_join_df = df.join(counts_df, "link")
    skew_join_df = join_skewed(df, counts_df, "link", "count")
    assert max_partition_share(skew_join_df) < 0.2 < max_partition_share(plain_join_df)
    assert collect_sorted_rows(skew_join_df) == collect_sorted_rows(plain_join_df)


@pytest.mark.parametrize("max_hot_keys", [1, 3, 100])
def test_join_skewed_result_is_independent_of_max_hot_keys(spark, max_hot_keys):
    df = make_df(
        spark,
        [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None), (5, "z")],
        "n int, key string",
    )
    lookup_df = make_df(
        spark,
        [("a", 9), ("b", 1), ("c", None), (None, 9), ("y", 0)],
        "key string, load int",
    )
    joined_df = join_skewed(df, lookup_df, "key", "load", max_hot_keys)
    assert collect_sorted_rows(joined_df) == [
        ("a", 1, 9),
        ("a", 1, 9),
        ("b", 2, 1),
        ("c", 3, None),
    ]
    assert join_skewed(df, lookup_df.limit(0), "key", "load", max_hot_keys).isEmpty()


@pytest.mark.parametrize(
    "n_keys, first_load, broadcasts, shuffles_rows",
    [(10, 1, True, False), (11, 1, False, True), (11, 100, True, True)],
)
def test_join_skewed_broadcasts_only_small_tables_or_hot_keys(
    spark, configure, n_keys, first_load, broadcasts, shuffles_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    load = F.when(F.col("id") == 0, first_load).otherwise(1)
    joined_df = join_skewed(
        spark.range(100), spark.range(n_keys).withColumn("load", load), "id", "load", 10
    )
    plan = get_physical_plan(joined_df)
    assert ("BroadcastExchange" in plan, "hashpartitioning" in plan) == (
        broadcasts,
        shuffles_rows,
    )
    assert joined_df.count() == n_keys


def test_intercept_term_does_not_cause_skew_with_large_vocabulary(
    scored, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    partition_shares = []
    original_join = term_weights._with_term_values

    def join_spy(*args):
        partition_shares.append(max_partition_share(joined_df := original_join(*args)))
        return joined_df

    monkeypatch.setattr(term_weights, "_with_term_values", join_spy)
    weights_df = term_weights.fit_term_weights(
        scored, str(tmp_path), min_articles=1, n_passes=1
    )
    assert weights_df.count() > 10_000 and max(partition_shares) < 0.2


def test_time_series_are_partially_aggregated_before_shuffle(scored, aliases):
    for series_df in (
        timeseries.window_sentiment(scored),
        coins.hourly_sentiment(scored, aliases),
    ):
        series_df.collect()
        assert (
            sum(
                map(
                    sum,
                    shuffle_partition_sizes(
                        series_df._jdf.queryExecution().executedPlan()
                    ),
                )
            )
            < N_ROWS
        )
