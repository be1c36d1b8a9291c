"""Streaming jobs that detect bearish coverage, idle sources and sentiment reversals."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings import settings
from tidings.functions import times
from tidings.operators import messages, sequences
from tidings.sources.tables import Table
from tidings.sources.topics import Topic
from tidings.streaming import dedup
from tidings.streaming.job import (
    TriggerInterval,
    StreamJob,
    cached_batch,
    rocksdb_state_store,
)

ALERT_SCHEMA = "symbol string, window_start timestamp, n_articles bigint, n_sources bigint, worst_score float"


@dataclass(frozen=True)
class BearishAlerts(StreamJob):
    """Publishes an alert when a coin's bearish article and source counts reach their thresholds in a window.

    An alert is republished whenever its metrics change. Alerts are keyed by coin and window, so
    each update supersedes the previous one, including on a compacted Kafka topic.
    """

    topic: Topic
    window: timedelta = timedelta(minutes=15)
    min_articles: int = 2
    min_sources: int = 2

    name = "bearish_alerts"

    def start(
        self, mentions_df: DataFrame, every: TriggerInterval = settings.WRITE_INTERVAL
    ) -> StreamingQuery:
        """Start the query on a stream of scored coin mentions, which may arrive in any order."""
        fields = ("id", "source", "sentiment_score")

        def mask_other_fields(field: str) -> Column:
            return F.struct(
                *(
                    F.when(F.lit(name == field), F.col(name)).alias(name)
                    for name in fields
                )
            )

        # Explode id, source and score into separate rows. After deduplication, plain counts equal
        # distinct counts, which avoids storing an unbounded set in a single state row.
        exploded_df = (
            mentions_df.filter(F.col("sentiment") == settings.BEARISH)
            .dropna(subset=["id", "source"])
            .select(
                "symbol",
                times.floor_to_window("collected_at", self.window).alias(
                    "window_start"
                ),
                F.inline(F.array(*map(mask_other_fields, fields))),
            )
        )
        alerts_df = (
            dedup.deduplicate_stream(exploded_df)
            .groupBy("symbol", "window_start")
            .agg(
                F.count("id").alias("n_articles"),
                F.count("source").alias("n_sources"),
                F.min("sentiment_score").alias("worst_score"),
            )
            .filter(
                (F.col("n_articles") >= self.min_articles)
                & (F.col("n_sources") >= self.min_sources)
            )
        )
        with rocksdb_state_store(self.spark):
            return self._start_batches(alerts_df, self._publish, every)

    def read(self) -> DataFrame:
        """Return the latest alert on the topic for each coin and window."""
        alert = F.from_json(F.col("msg_value").cast("string"), ALERT_SCHEMA)
        latest_df = (
            self.topic.read()
            .groupBy("msg_key")
            .agg(F.max_by(alert, "msg_offset").alias("alert"))
        )
        return latest_df.select("alert.*")

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached_batch(batch_df) as alerts_df:
            formatted_df = alerts_df.withColumn(
                "window_start", times.format_iso("window_start")
            )
            self.topic.publish(
                messages.encode(
                    formatted_df, F.concat_ws(" ", "symbol", "window_start")
                ),
                batch_id,
            )


@dataclass(frozen=True)
class IdleSourceDetector(StreamJob):
    """Records when a source is idle for longer than the ``patience`` timeout, and when it resumes.

    Idle time is measured against stream time, the latest ``msg_time`` of any message. The only
    state kept between batches is each source's last arrival time.
    """

    patience: timedelta = timedelta(minutes=15)

    name = "silences"

    @property
    def table(self) -> Table:
        """The output table, with one row per idle period. ``resumed_at`` is null until the source resumes."""
        return self._table(
            "source string, silent_since timestamp, resumed_at timestamp",
            ["source", "silent_since"],
        )

    @property
    def _memory(self) -> Table:
        return self._table("source string, last_at timestamp", suffix="_memory")

    def start(
        self, raw_df: DataFrame, every: TriggerInterval = settings.WRITE_INTERVAL
    ) -> StreamingQuery:
        """Start the query on raw topic messages, which must arrive in ``msg_time`` order."""
        arrivals_df = messages.decode(raw_df, ["source"]).select("source", "msg_time")
        return self._start_batches(arrivals_df, self._advance, every)

    def _advance(self, arrivals_df: DataFrame, batch_id: int) -> None:
        # Gaps within a timeout-sized window cannot exceed the timeout, so only its first and last arrivals matter.
        windows_df = arrivals_df.groupBy(
            "source", times.to_window_index("msg_time", self.patience)
        ).agg(F.min("msg_time").alias("first_at"), F.max("msg_time").alias("last_at"))
        state_df = self._memory.read(before=batch_id).withColumn(
            "first_at", F.col("last_at")
        )
        with cached_batch(
            windows_df.select(*state_df.columns).union(state_df)
        ) as spans_df:
            stream_time = spans_df.agg(F.max("last_at")).scalar()
            source_window = Window.partitionBy("source").orderBy("first_at", "last_at")
            idle_periods_df = (
                spans_df.dropna(subset="source")
                .select(
                    "source",
                    F.col("last_at").alias("silent_since"),
                    F.lead("first_at").over(source_window).alias("resumed_at"),
                )
                .filter(
                    times.gap_exceeds(
                        "silent_since",
                        F.coalesce("resumed_at", stream_time),
                        self.patience,
                    )
                )
            )
            self.table.append(idle_periods_df, batch_id)
            self._memory.replace(
                spans_df.groupBy("source").agg(F.max("last_at").alias("last_at")),
                batch_id,
            )


@dataclass(frozen=True)
class SentimentReversalDetector(StreamJob):
    """Emits a reversal when ``streak`` consecutive mentions of a coin oppose its current signal.

    This is a per-coin state machine, but the data is skewed: one coin may account for a third of the
    news. Batches are therefore processed in blocks by :func:`tidings.operators.sequences.debounce`
    rather than row by row. The state kept between batches is each coin's signal, reversal count and
    current streak.
    """

    streak: int = 3

    name = "flips"

    @property
    def table(self) -> Table:
        """The output table, with one row per reversal."""
        return self._table(
            "symbol string, flip_no bigint, signal string, flipped_at timestamp, id string"
        )

    @property
    def _memory(self) -> Table:
        return self._table(
            "symbol string, signal string, flip_no bigint, sentiment string, run_pos bigint",
            suffix="_memory",
        )

    def start(
        self, mentions_df: DataFrame, every: TriggerInterval = settings.WRITE_INTERVAL
    ) -> StreamingQuery:
        """Start the query on coin mentions, which must arrive ordered by ``collected_at``, id and sentiment."""
        projected_df = mentions_df.select("symbol", "collected_at", "id", "sentiment")
        non_neutral_df = projected_df.filter(F.col("sentiment") != settings.NEUTRAL)
        return self._start_batches(non_neutral_df, self._advance, every)

    def _advance(self, mentions_df: DataFrame, batch_id: int) -> None:
        state_df = self._memory.read(before=batch_id)
        order_cols = ["phase", "collected_at", "lacks_id", "id", "sentiment", "copy"]
        seeded_df = self._resumed(mentions_df, state_df)
        debounced = sequences.debounce(
            seeded_df, ["symbol"], order_cols, "sentiment", self.streak
        )
        self.table.append(self._flips(debounced.switches, state_df), batch_id)
        reversals_df = self.table.read_commits(batch_id)
        self._memory.replace(
            self._to_remember(debounced.open_runs, reversals_df, state_df), batch_id
        )

    def _resumed(self, mentions_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Prepend synthetic rows with null timestamps that restore each coin's signal and current streak."""
        signal_cols = F.col("signal").alias("sentiment"), F.lit(self.streak).alias(
            "copies"
        )
        signals_df = state_df.dropna(subset="signal").select(
            "symbol", *signal_cols, F.lit(0).alias("phase")
        )
        streaks_df = state_df.select(
            "symbol",
            "sentiment",
            F.col("run_pos").alias("copies"),
            F.lit(1).alias("phase"),
        )
        counts_df = mentions_df.groupBy(*mentions_df.columns).agg(
            F.count("*").alias("copies"), F.lit(2).alias("phase")
        )
        # Cap consecutive duplicates at ``streak``, since additional copies do not change the result.
        copy_indices = F.sequence(F.lit(1), F.least("copies", F.lit(self.streak)))
        return counts_df.unionByName(
            signals_df.union(streaks_df), allowMissingColumns=True
        ).withColumns(
            {"copy": F.explode(copy_indices), "lacks_id": F.col("id").isNull()}
        )

    def _flips(self, switches_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Return reversals triggered by non-synthetic rows, continuing the numbering from the saved state."""
        prev_counts_df = state_df.select("symbol", "flip_no")
        reversals_df = switches_df.dropna(subset="collected_at").join(
            prev_counts_df, "symbol", "left"
        )
        # If the coin already had a signal, switch 1 only restores it and has already been counted.
        flip_no = F.col("switch_no") + F.coalesce(F.col("flip_no") - 1, F.lit(0))
        return reversals_df.select(
            "symbol", flip_no, "sentiment", "collected_at", "id"
        ).toDF(*self.table.columns)

    def _to_remember(
        self, open_runs_df: DataFrame, reversals_df: DataFrame, state_df: DataFrame
    ) -> DataFrame:
        """Build the next state from each coin's latest reversal across all batches and its current streak."""
        signals_df = (
            reversals_df.unionByName(state_df, allowMissingColumns=True)
            .groupBy("symbol")
            .agg(
                F.max_by("signal", "flip_no").alias("signal"),
                F.max("flip_no").alias("flip_no"),
            )
        )
        streaks_df = open_runs_df.withColumnRenamed("n_rows", "run_pos")
        return streaks_df.join(signals_df, "symbol", "left").select(
            *self._memory.columns
        )
