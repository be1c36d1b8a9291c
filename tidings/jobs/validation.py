"""Validate topic messages and quarantine the malformed ones."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings import schemas, settings
from tidings.operators import messages
from tidings.sources.tables import Table

log = logging.getLogger(__name__)

ACCEPTED, QUARANTINED = "accepted", "quarantined"


@dataclass(frozen=True)
class ValidationResult:
    """The stored output of :func:`validate_messages`."""

    rows: DataFrame

    def accepted(self) -> DataFrame:
        """Return the valid messages, decoded."""
        accepted_df = self.rows.filter(F.col("outcome") == ACCEPTED)
        return accepted_df.select(
            *schemas.PARTITION_OFFSET_COLUMNS, *schemas.ARTICLE_COLUMNS
        )

    def quarantined(self) -> DataFrame:
        """Return the invalid messages with their raw payload and failure status."""
        quarantined_df = self.rows.filter(F.col("outcome") == QUARANTINED)
        return quarantined_df.select(
            *schemas.PARTITION_OFFSET_COLUMNS, "id", "status", "msg_value"
        )

    def statuses(self) -> DataFrame:
        """Return the partition, offset, id and status of every message."""
        return self.rows.select(*schemas.PARTITION_OFFSET_COLUMNS, "id", "status")

    def counts(self) -> dict[str, int]:
        """Count messages by status."""
        return dict(sorted(self.rows.groupBy("status").count().collect()))


def validate_messages(
    raw_df: DataFrame, path: str, max_summary_length: int = settings.MAX_SUMMARY_LENGTH
) -> ValidationResult:
    """Validate each message and write it to ``outcome=accepted`` or ``outcome=quarantined``.

    Both partitions are written in a single pass and commit, so each message lands in exactly one.
    """
    is_valid = F.col("status") == messages.OK
    content_columns = [name for name in schemas.ARTICLE_COLUMNS if name != "id"]
    routed_df = messages.with_status(raw_df, max_summary_length).select(
        *schemas.PARTITION_OFFSET_COLUMNS,
        "id",
        "status",
        *(F.when(is_valid, F.col(name)).alias(name) for name in content_columns),
        F.when(~is_valid, F.col("msg_value")).alias("msg_value"),
        F.when(is_valid, ACCEPTED).otherwise(QUARANTINED).alias("outcome"),
    )
    table = Table(
        raw_df.sparkSession,
        path,
        routed_df.schema,
        partition_by="outcome",
        rebalance=False,
    )
    table.replace(routed_df)
    result = ValidationResult(table.read())
    log.info("messages by status: %s", result.counts())
    return result
