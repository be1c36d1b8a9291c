"""Lookup joins for DataFrames with heavily skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
is not true of a side just aggregated by the join key. This module broadcasts the hot keys instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.sources.storage import materialize

MAX_HOT_KEYS = 10_000


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    size_col: str,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner join ``df`` with ``lookup_df``, which must have one row per ``join_key``.

    ``size_col`` is the lookup column giving each key's size in ``df``, in rows or bytes. Keys above
    ``1 / max_hot_keys`` of the total size are broadcast; there are always fewer than ``max_hot_keys``
    of these hot keys. The rest are shuffled, so no key sends more than that fraction to one task.
    A lookup table with at most ``max_hot_keys`` keys is broadcast in full. ``df`` is scanned twice
    only if there are both hot and non-hot keys. Null keys never match; wrap them in a struct for
    a null-safe join.
    """
    lookup_df = materialize(lookup_df)
    n_keys, total_size, max_size = lookup_df.agg(
        F.count("*"), F.sum(size_col), F.max(size_col)
    ).first()
    if n_keys <= max_hot_keys:
        return df.join(F.broadcast(lookup_df), join_key)
    hot_threshold = (total_size or 0) / max_hot_keys
    if (max_size or 0) <= hot_threshold:
        return df.join(lookup_df, join_key)
    is_hot = F.coalesce(F.col(size_col) > hot_threshold, F.lit(False))
    hot_lookup_df = lookup_df.filter(is_hot)
    non_hot_df = df.join(
        F.broadcast(hot_lookup_df.select(join_key)), join_key, "left_anti"
    )
    return df.join(F.broadcast(hot_lookup_df), join_key).union(
        non_hot_df.join(lookup_df.filter(~is_hot), join_key)
    )
