"""Reports on the article topic: late data, duplicates and reconciliation across pipeline stages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings import schemas, settings
from tidings.functions import text, times
from tidings.functions.measures import sum_where
from tidings.operators import messages, sequences
from tidings.sources.storage import materialize

# Default watermark delays to compare, in minutes.
LATENESS_THRESHOLDS_MINUTES = (0, 1, 2, 5, 10, 15, 30, 60, 120, 360)


def late_messages(
    raw: DataFrame,
    window: timedelta = settings.WINDOW_DURATION,
    watermark_delay: timedelta = settings.WATERMARK_DELAY,
) -> DataFrame:
    """Return messages that arrived more than ``watermark_delay`` behind the topic's maximum event time.

    ``high_water`` is that maximum at the time of arrival. ``droppable`` flags messages whose window
    may already have closed, so the streaming aggregation may have dropped them.
    """
    decoded = messages.decode(raw, ["id", "collected_at"]).dropna(subset="collected_at")
    events = materialize(
        decoded.select(
            *schemas.PARTITION_OFFSET_COLUMNS, "msg_time", "id", "collected_at"
        )
    )
    arrivals = events.groupBy("msg_time").agg(
        F.min("collected_at").alias("oldest"), F.max("collected_at").alias("newest")
    )
    running_max = sequences.with_running_max(
        arrivals, [], ["msg_time"], "high_water", F.col("newest")
    )
    late_arrivals = running_max.filter(
        times.gap_exceeds("oldest", "high_water", watermark_delay)
    )
    closes_at = times.shift(
        times.floor_to_window("collected_at", window), window + watermark_delay
    )
    return (
        events.join(late_arrivals.select("msg_time", "high_water"), "msg_time")
        .filter(times.gap_exceeds("collected_at", "high_water", watermark_delay))
        .select(
            *schemas.PARTITION_OFFSET_COLUMNS,
            "id",
            "collected_at",
            "high_water",
            (closes_at <= F.col("high_water")).alias("droppable"),
        )
    )


def lateness_sweep(
    raw: DataFrame,
    minutes: Sequence[int] = LATENESS_THRESHOLDS_MINUTES,
    window: timedelta = settings.WINDOW_DURATION,
) -> DataFrame:
    """Count the timestamped messages that the streaming aggregation could drop at each watermark delay.

    A longer delay drops fewer messages but adds latency to every window. All delays are evaluated in
    one scan. As in :func:`late_messages`, a message is droppable if its window may have closed.
    """
    decoded = messages.decode(raw, ["collected_at"]).dropna(subset="collected_at")
    window_end = times.shift(
        times.floor_to_window("collected_at", window), window
    ).alias("window_end")
    arrivals = decoded.groupBy("msg_time", window_end).agg(
        F.count("*").alias("n"), F.unix_micros(F.max("collected_at")).alias("newest")
    )
    # Break msg_time ties by descending event time so that tied rows share the same running maximum.
    with_sort_key = arrivals.withColumn("newest_first", -F.col("newest"))
    running_max = sequences.with_running_max(
        with_sort_key, [], ["msg_time", "newest_first"], "level", F.col("newest")
    )
    lateness_micros = F.col("level") - F.unix_micros("window_end")

    def build_metrics(delay_minutes: int) -> Column:
        is_droppable = lateness_micros >= times.to_micros(
            timedelta(minutes=delay_minutes)
        )
        return F.struct(
            F.lit(delay_minutes).alias("lateness_minutes"),
            F.sum("n").alias("n_messages"),
            sum_where(is_droppable).alias("n_droppable"),
        )

    metrics = (
        running_max.agg(F.array(*map(build_metrics, minutes)).alias("losses"))
        .select(F.inline("losses"))
        .fillna(0)
    )
    return metrics.withColumn(
        "share_droppable", F.try_divide("n_droppable", "n_messages")
    )


def partition_health(
    raw: DataFrame, max_latency: timedelta = settings.WATERMARK_DELAY
) -> DataFrame:
    """Report each topic partition's share of messages, missing offsets, and unreadable or slow messages.

    A message is slow if it reached the broker more than ``max_latency`` after it was collected.
    """
    fields = messages.read_fields(raw, ["collected_at"])
    is_slow = times.gap_exceeds(
        times.parse_iso(F.col("collected_at")), "msg_time", max_latency
    )
    offset_span = F.max("msg_offset") - F.min("msg_offset") + 1
    metrics = fields.groupBy("msg_partition").agg(
        F.count("*").alias("n_messages"),
        (offset_span - F.count("*")).alias("n_missing_offsets"),
        F.count_if(~F.col("is_readable")).alias("n_unreadable"),
        F.count_if(is_slow).alias("n_slow"),
        F.max("msg_time").alias("last_arrival"),
    )
    return metrics.withColumn(
        "share_of_topic", F.col("n_messages") / raw.agg(F.count("*")).scalar()
    )


def republished_articles(raw: DataFrame) -> DataFrame:
    """Report duplicate articles on the topic, counting byte-identical retries and resends with a new payload."""
    payload_hash = text.digest("msg_value").alias("content")
    versions = (
        messages.read_fields(raw, ["id", "source"])
        .dropna(subset="id")
        .groupBy("id", "source", payload_hash)
        .agg(
            F.count("*").alias("n"),
            F.min("msg_time").alias("first"),
            F.max("msg_time").alias("last"),
        )
    )
    return (
        versions.groupBy("id")
        .agg(
            F.sum("n").alias("n_messages"),
            F.sum(F.col("n") - 1).alias("n_retries"),
            (F.count("*") - 1).alias("n_resent"),
            F.count_distinct("source").alias("n_sources"),
            F.min("first").alias("first_arrival"),
            F.max("last").alias("last_arrival"),
        )
        .filter(F.col("n_messages") > 1)
    )


def reconcile_ids(sent_ids: DataFrame, raw: DataFrame, archive: DataFrame) -> DataFrame:
    """Count each article id's rows in the sent log, topic and archive, and assign a reconciliation status."""
    stages = {
        "n_sent": sent_ids,
        "n_on_topic": messages.decode(raw, ["id"]),
        "n_archived": archive,
    }
    sent, on_topic, archived = (
        df.select("id", F.lit(i).alias("stage")) for i, df in enumerate(stages.values())
    )
    counts = (
        F.count_if(F.col("stage") == i).alias(name) for i, name in enumerate(stages)
    )
    status = (
        F.when(F.col("n_archived") > 1, "doubled")
        .when(F.col("n_archived") == 1, "archived")
        .when(F.col("n_on_topic") > 0, "pending")
        .otherwise("lost")
    )
    all_ids = sent.union(on_topic).union(archived).dropna(subset="id")
    return all_ids.groupBy("id").agg(*counts).withColumn("status", status)
