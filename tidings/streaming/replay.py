"""Replay a stored table through a streaming job in its original arrival order."""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.sources import storage
from tidings.sources.datasets import Dataset
from tidings.sources.file_log import FileLog
from tidings.sources.tables import Table
from tidings.streaming.commits import CommitStream


def replay_slices(
    dataset: Dataset, order_by: str, period: Column
) -> Iterator[DataFrame]:
    """Publish the dataset one slice at a time, yielding the same streaming DataFrame after each.

    Slices arrive in ascending ``order_by`` order. Each starts at the minimum ``order_by`` value of
    a ``period``, such as the arrival date, so slice boundaries depend only on the data and rows with
    equal ``order_by`` values stay in the same slice.
    """
    spark = dataset.spark
    file_log = FileLog(spark, storage.new_staging_path(spark, "replay"), dataset.schema)
    _add_slice_column(dataset, order_by, period).write.partitionBy("slice").parquet(
        file_log.path
    )
    stream_df = file_log.stream()
    for commit_number, slice_dir in enumerate(
        storage.find(spark, file_log.path, "slice=*")
    ):
        file_log.commit(slice_dir, commit_number)
        yield stream_df


def replay_in_order(
    dataset: Dataset,
    order_by: str,
    period: Column,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Run a single query with one batch per slice from :func:`replay_slices`, then stop it."""
    with ExitStack() as stack:
        query = None
        for stream_df in replay_slices(dataset, order_by, period):
            if query is None:
                query = start_query(stream_df)
                stack.callback(query.stop)
            # The first call may return early if a trigger checked for data just before the slice arrived.
            query.processAllAvailable()
            query.processAllAvailable()


def to_commit_stream(dataset: Dataset, order_by: str, period: Column) -> CommitStream:
    """Commit each slice (see :func:`replay_slices`) to a new table and stream one commit per batch."""
    spark = dataset.spark
    staging_path = storage.new_staging_path(spark, "replay")
    table = Table(spark, storage.new_staging_path(spark, "commits"), dataset.schema)
    _add_slice_column(dataset, order_by, period).write.partitionBy("slice").parquet(
        staging_path
    )
    for slice_dir in storage.find(spark, staging_path, "slice=*"):
        table.append(Dataset(spark, slice_dir, dataset.schema).read())
    return CommitStream(table, max_commits=1)


def _add_slice_column(dataset: Dataset, order_by: str, period: Column) -> DataFrame:
    """Add a ``slice`` label that preserves ``order_by`` order. Null values go to the first slice."""
    sort_key = F.col(order_by).cast("double")
    df = dataset.spread(dataset.read())
    period_starts = (
        dataset.read()
        .groupBy(period)
        .agg(F.min(sort_key).alias("first"))
        .dropna(subset="first")
        .collect()
    )
    boundaries = sorted({row.first for row in period_starts})[1:]
    if not boundaries:
        return df.withColumn("slice", F.lit("0"))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="_rank", outputCol="_slice"
    )
    slice_label = F.format_string("%08d", F.col("_slice").cast("int"))
    keyed_df = df.withColumn("_rank", sort_key).fillna(-math.inf, "_rank")
    return bucketizer.transform(keyed_df).select(
        *df.columns, slice_label.alias("slice")
    )
