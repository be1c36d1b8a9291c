"""Continuously updated tables that handle out-of-order and arbitrarily late data.

Each is a streaming aggregation without a watermark. State holds one row per key, not per article,
and each batch upserts the keys it changed.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings import schemas, settings
from tidings.functions import measures, times
from tidings.operators import prices, timeseries
from tidings.sources.tables import Table
from tidings.streaming import dedup
from tidings.streaming.job import TriggerInterval, StreamJob, rocksdb_state_store


@dataclass(frozen=True)
class LiveWindows(StreamJob):
    """Maintains the sentiment time series, including open windows and updates from late messages."""

    window: timedelta = settings.WINDOW_DURATION

    name = "live_windows"

    @property
    def table(self) -> Table:
        """The output table, with one row per window and sentiment label."""
        return self._table(schemas.WINDOWS_SCHEMA, ["window_start", "sentiment"])

    def start(
        self, scored_df: DataFrame, every: TriggerInterval = settings.WRITE_INTERVAL
    ) -> StreamingQuery:
        """Start the query on a stream of scored messages."""
        return self._start_table(
            timeseries.window_sentiment(scored_df, self.window), self.table, every
        )


@dataclass(frozen=True)
class SourceBoard(StreamJob):
    """Tracks each feed's latest headline and running counts. A late message never replaces a newer one."""

    name = "source_board"

    @property
    def table(self) -> Table:
        """The output table, with one row per source."""
        return self._table(
            "source string, n_articles bigint, n_bullish bigint, n_bearish bigint, "
            "latest_at timestamp, latest_title string, latest_score float",
            ["source"],
        )

    def start(
        self, scored_df: DataFrame, every: TriggerInterval = settings.WRITE_INTERVAL
    ) -> StreamingQuery:
        """Start the query on a stream of scored messages."""
        headline = F.struct(
            F.col("collected_at").alias("latest_at"),
            *schemas.PARTITION_OFFSET_COLUMNS,
            F.col("title").alias("latest_title"),
            F.col("sentiment_score").alias("latest_score"),
        )
        source_stats_df = (
            scored_df.dropna(subset=["source", "collected_at"])
            .groupBy("source")
            .agg(
                measures.n_articles(),
                measures.count_label(settings.BULLISH),
                measures.count_label(settings.BEARISH),
                F.max(headline).alias("latest"),
            )
            .select("*", "latest.*")
        )
        return self._start_table(
            source_stats_df.select(*self.table.columns), self.table, every
        )


@dataclass(frozen=True)
class SourceDashboard(StreamJob):
    """Aggregates sentiment per coin over sliding windows of duration ``length`` and slide ``step``."""

    length: timedelta = timedelta(minutes=30)
    step: timedelta = settings.WINDOW_DURATION

    name = "sliding_sentiment"

    @property
    def table(self) -> Table:
        """The output table, with one row per coin and window."""
        return self._table(
            "symbol string, window_start timestamp, window_end timestamp, n_articles bigint, "
            "net_bullish bigint, avg_score double",
            ["symbol", "window_start"],
        )

    def start(
        self, mentions_df: DataFrame, every: TriggerInterval = settings.WRITE_INTERVAL
    ) -> StreamingQuery:
        """Start the query on a stream of coin mentions."""
        window = F.window(
            "collected_at", times.interval(self.length), times.interval(self.step)
        )
        window_stats_df = (
            mentions_df.groupBy("symbol", window)
            .agg(measures.n_articles(), measures.net_bullish(), measures.avg_score())
            .select(
                "symbol",
                *timeseries.window_bounds(),
                "n_articles",
                "net_bullish",
                "avg_score",
            )
        )
        return self._start_table(window_stats_df, self.table, every)


@dataclass(frozen=True)
class CoinSessions(StreamJob):
    """Sessionizes each coin's mentions, starting a new session after more than ``gap`` of inactivity.

    Spark's session windows would shuffle all mentions of a coin to one task and, without a watermark,
    rewrite every session in every batch. This job instead maintains panes (tumbling windows) of width
    ``gap``. All mentions in a pane belong to the same session, so a session is a sequence of panes,
    and a late row that merges two sessions updates only one pane.
    """

    gap: timedelta = timedelta(minutes=5)

    name = "coin_bursts"

    @property
    def _panes(self) -> Table:
        return self._table(
            "symbol string, pane bigint, first_at timestamp, last_at timestamp, n_articles bigint, "
            "score_sum double",
            ["symbol", "pane"],
        )

    def start(
        self, mentions_df: DataFrame, every: TriggerInterval = settings.WRITE_INTERVAL
    ) -> StreamingQuery:
        """Start the query on a stream of coin mentions."""
        panes_df = mentions_df.groupBy(
            "symbol", times.to_window_index("collected_at", self.gap).alias("pane")
        ).agg(
            F.min("collected_at").alias("first_at"),
            F.max("collected_at").alias("last_at"),
            measures.n_articles(),
            measures.score_sum(),
        )
        return self._start_table(panes_df, self._panes, every)

    def read(self) -> DataFrame:
        """Return one row per session, including sessions that are still open."""
        symbol_window = Window.partitionBy("symbol").orderBy("pane")
        is_new_session = times.gap_exceeds(
            F.lag("last_at").over(symbol_window), "first_at", self.gap
        )
        return (
            self._panes.read()
            .withColumn("burst", F.count_if(is_new_session).over(symbol_window))
            .groupBy("symbol", "burst")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("n_articles").alias("n_articles"),
                (F.sum("score_sum") / F.sum("n_articles")).alias("avg_score"),
            )
            .drop("burst")
        )


@dataclass(frozen=True)
class PriceBars(StreamJob):
    """Aggregates sentiment and price bars for each coin.

    News and ticks are unioned into a single aggregation. Unlike a stream-stream join, this buffers
    no rows and works regardless of which stream is ahead.
    """

    window: timedelta = settings.WINDOW_DURATION

    name = "price_bars"

    @property
    def table(self) -> Table:
        """The output table, with one row per coin and window that has news, ticks or both."""
        return self._table(
            "symbol string, window_start timestamp, n_articles bigint, avg_score double, "
            "n_ticks bigint, open_price double, close_price double",
            ["symbol", "window_start"],
        )

    def start(
        self,
        mentions_df: DataFrame,
        ticks_df: DataFrame,
        every: TriggerInterval = settings.WRITE_INTERVAL,
    ) -> StreamingQuery:
        """Start the query on streams of coin mentions and price ticks."""
        news_df = mentions_df.select("symbol", "collected_at", "sentiment_score")
        unique_ticks_df = dedup.deduplicate_stream(
            prices.valid_ticks(ticks_df), ["tick_id"]
        )
        window_start = times.floor_to_window(
            F.coalesce("collected_at", "tick_time"), self.window
        )
        tick_order = F.when(F.col("tick_id").isNotNull(), prices.tick_order())
        bars_df = (
            news_df.unionByName(unique_ticks_df, allowMissingColumns=True)
            .groupBy("symbol", window_start.alias("window_start"))
            .agg(
                F.count("collected_at").alias("n_articles"),
                measures.avg_score(),
                F.count("tick_id").alias("n_ticks"),
                F.min_by("price", tick_order).alias("open_price"),
                F.max_by("price", tick_order).alias("close_price"),
            )
        )
        with rocksdb_state_store(self.spark):
            return self._start_table(bars_df, self.table, every)
