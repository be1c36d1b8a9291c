"""Deduplicate rows before a streaming aggregation."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    df: DataFrame, key_columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate a stream with a flat schema. Rows that match on ``key_columns`` must be identical.

    Each Arrow batch is deduplicated first, so heavily duplicated keys do not skew the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(
        key_columns and list(key_columns)
    )
