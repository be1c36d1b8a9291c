"""DataFrame helpers shared by the corpus operators."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum row count for broadcasting a narrow table.
MAX_BROADCAST_ROWS = 500_000


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def text_digest(column: str = "text") -> Column:
    """Return the 16-byte MD5 digest of the text."""
    return F.unhex(F.md5(text_or_empty(column)))


def is_held_out(folds: int, id_col: str = "doc_id") -> Column:
    """Return whether a document is in the holdout fold, the one of ``folds`` excluded from training.

    Rows with a null id are never held out.
    """
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))


def sample_by_hash(df: DataFrame, hash_col: Column, n_rows: int) -> DataFrame:
    """Sample up to ``n_rows`` rows with the lowest values of a uniform hash.

    Rows that are very unlikely to be selected are filtered out first, so the single task that merges
    the per-partition top rows reads about twice the sample size, regardless of the partition count.
    """
    fraction = (2 * n_rows + 100) / max(df.count(), 1)
    candidates = df.filter(hash_col.cast("double") / 2.0**64 + 0.5 <= fraction)
    return candidates.orderBy(hash_col).limit(n_rows)


def broadcast_if_small(
    df: DataFrame, n_rows: int, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if ``n_rows``, an upper bound on the row count, is within ``limit``."""
    return F.broadcast(df) if n_rows <= limit else df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted to handle special characters in their names."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def restore_write_order(df: DataFrame) -> DataFrame:
    """Sort rows read from Parquet into the order Spark wrote them; return other DataFrames unchanged.

    A scan orders files by size rather than name, so it does not preserve the write order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        return df.orderBy(
            F.length(metadata["file_name"]),
            metadata["file_name"],
            metadata["row_index"],
        )
    except AnalysisException:
        return df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
