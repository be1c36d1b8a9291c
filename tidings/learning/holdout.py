"""Train/holdout split and reporting of evaluation metrics."""

import logging

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidings.sources import storage, tables

log = logging.getLogger(__name__)

# Ids are hashes, so these leading digits select 3/16 of the articles, including all their duplicates.
HELD_OUT_DIGITS = ("0", "1", "2")


def is_held_out() -> Column:
    """Return whether a row's article belongs to the holdout set."""
    return F.substring("id", 1, 1).isin(*HELD_OUT_DIGITS)


def report(spark: SparkSession, root: str, metrics: dict[str, float | None]) -> None:
    """Log a model's metrics and save them to the ``quality`` table under ``root``."""
    log.info("held-out quality of %s: %s", root, metrics)
    columns = (
        F.lit(value).cast("double").alias(name) for name, value in metrics.items()
    )
    tables.save(
        spark.range(1, numPartitions=1).select(*columns),
        storage.join_path(root, "quality"),
    )
