"""Detect duplicate feed documents by content hash to avoid parsing them again.

A feed polled every minute usually returns an identical response. All its entries were seen on the first
fetch, so a duplicate cannot contain new articles, and hashing is much cheaper than parsing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.sources.storage import materialize

_FETCH_KEY = ["poll_id", "feed_pos"]


def with_repeat_flag(
    snapshots: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Add ``is_repeat``, true if the source already returned the same body in ``snapshots`` or ``earlier``.

    Bodies are compared per source, because relative links resolve differently for each source. Failed
    fetches are never repeats, and duplicate rows of one fetch get the same flag. Grouping uses only the
    body's hash. The first fetches are materialised so that Spark knows their size and avoids shuffling
    bodies when they are small enough to broadcast.
    """
    fetches = snapshots.select(*_FETCH_KEY, "source", "body")
    if earlier is not None:
        fetches = fetches.union(earlier.select(*fetches.columns))
    by_hash = fetches.dropna(subset="body").groupBy(
        "source", F.unhex(F.sha2("body", 256))
    )
    first_fetches = materialize(
        by_hash.agg(F.min(F.struct(*_FETCH_KEY)).alias("fetch")).select("fetch.*")
    )
    flagged_df = snapshots.join(
        first_fetches.withColumn("is_repeat", F.lit(False)), _FETCH_KEY, "left"
    )
    is_repeat = F.coalesce("is_repeat", F.col("body").isNotNull())
    return flagged_df.select(*snapshots.columns, is_repeat.alias("is_repeat"))


def clear_repeated_bodies(
    snapshots: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Null out the bodies flagged by :func:`with_repeat_flag` so they yield no entries. All rows are kept."""
    flagged_df = with_repeat_flag(snapshots, earlier)
    return flagged_df.withColumn(
        "body", F.when(~F.col("is_repeat"), F.col("body"))
    ).drop("is_repeat")


def repeats_by_feed(fetches: DataFrame) -> DataFrame:
    """Count the total and repeated documents and bytes for each source."""
    body_size = F.coalesce(F.octet_length("body"), F.lit(0))
    return (
        with_repeat_flag(fetches)
        .groupBy("source")
        .agg(
            F.count("body").alias("n_documents"),
            F.count_if("is_repeat").alias("n_repeats"),
            F.sum(body_size).alias("n_bytes"),
            F.sum(body_size * F.col("is_repeat").cast("int")).alias("repeated_bytes"),
        )
    )
