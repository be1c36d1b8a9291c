"""Window functions for skewed keys that have too many rows for one task.

A standard window sends all rows for a key to one task, and a single feed or coin can account for a
third of a table. These functions range-partition the rows into blocks by key and sort order, evaluate
the window within each block, and then apply a carry-over from the preceding blocks. At most one key
can span each block boundary, so there is at most one carry-over per block, and the carry-overs can be
broadcast regardless of data size.

Keys must not be null. Rows that tie on ``order_by`` stay in one block, so callers should make it unique.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidings.sources.storage import materialize

BLOCK_COLUMN = "_block"
_RUN_COLUMNS = (BLOCK_COLUMN, "_row", "run_no", "run_pos")


def _n_blocks(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partition_by_range(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows by ``keys`` and ``order_by``, adding the partition id as ``BLOCK_COLUMN``.

    Duplicate rows end up in the same partition, so they can be dropped without another shuffle.
    """
    return rows.repartitionByRange(_n_blocks(rows), *keys, *order_by).withColumn(
        BLOCK_COLUMN, F.spark_partition_id()
    )


def partition_by_block(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign each block its own partition, avoiding the collisions of hash partitioning.

    Rows that already have a ``BLOCK_COLUMN`` from :func:`partition_by_range` are not range-partitioned again.
    """
    partitioned_df = (
        rows
        if BLOCK_COLUMN in rows.columns
        else partition_by_range(rows, keys, order_by)
    )
    return partitioned_df.repartitionById(_n_blocks(rows), F.col(BLOCK_COLUMN))


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    value: Column,
    frame_end: int,
    aggregate: Callable[[str], Column],
    combine: Callable[[str, str], Column],
) -> DataFrame:
    block_window = _cumulative_frame(
        Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order_by), frame_end
    )
    blocks = partition_by_block(rows, keys, order_by).withColumn("_value", value)
    staged_df = materialize(
        blocks.withColumn(name, aggregate("_value").over(block_window))
    )
    preceding_blocks = _cumulative_frame(
        Window.partitionBy(*keys).orderBy(BLOCK_COLUMN), -1
    )
    carryovers = (
        staged_df.groupBy(*keys, BLOCK_COLUMN)
        .agg(aggregate("_value").alias("_value"))
        .select(
            *keys,
            BLOCK_COLUMN,
            aggregate("_value").over(preceding_blocks).alias("_carry"),
        )
        .filter(F.col("_carry").isNotNull())
    )
    joined_df = staged_df.join(F.broadcast(carryovers), [*keys, BLOCK_COLUMN], "left")
    return joined_df.select(*rows.columns, combine(name, "_carry").alias(name))


def with_running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    value: Column,
    include_current: bool = True,
) -> DataFrame:
    """Add the running maximum of ``value`` for each key, ignoring nulls.

    If ``value`` is a struct that starts with the sort columns, this gives the latest value and can be
    used as a lag or a forward fill.
    """
    return _with_running_aggregate(
        rows,
        keys,
        order_by,
        name,
        value,
        0 if include_current else -1,
        F.max,
        F.greatest,
    )


def with_running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    value: Column,
) -> DataFrame:
    """Add the running sum of ``value`` for each key, including the current row."""

    def add(block_sum: str, carryover: str) -> Column:
        return F.coalesce(F.col(block_sum) + F.col(carryover), block_sum, carryover)

    return _with_running_aggregate(rows, keys, order_by, name, value, 0, F.sum, add)


def with_runs(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Number the runs of consecutive rows with equal ``value_col`` (gaps and islands).

    Adds ``run_no``, the 1-based run number within each key, and ``run_pos``, the 1-based position in the run.
    """
    numbered_df = _number_runs_within_blocks(rows, keys, order_by, value_col)
    return _number_runs_across_blocks(
        materialize(numbered_df.select(*rows.columns, *_RUN_COLUMNS)), keys, value_col
    )


def _number_runs_within_blocks(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Number rows and runs independently within each block, and flag the last row of each run."""
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order_by)
    # Wrap the value in a struct to distinguish a null value from the null that lag/lead return at a block boundary.
    current = F.struct(value_col)
    row_markers = {
        "_row": F.row_number().over(block_window),
        "_is_first": ~current.eqNullSafe(F.lag(current).over(block_window)),
        "_is_last": ~current.eqNullSafe(F.lead(current).over(block_window)),
    }
    run_start = F.max(F.when(F.col("_is_first"), F.col("_row"))).over(
        _cumulative_frame(block_window, 0)
    )
    run_columns = {
        "run_no": F.count_if("_is_first").over(_cumulative_frame(block_window, 0)),
        "run_pos": F.col("_row") + 1 - run_start,
    }
    return (
        partition_by_block(rows, keys, order_by)
        .withColumns(row_markers)
        .withColumns(run_columns)
    )


def _number_runs_across_blocks(
    staged_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    boundary_rows: DataFrame | None = None,
) -> DataFrame:
    """Convert block-local run numbering to per-key numbering. The blocks must be materialised.

    If only some keys can span multiple blocks, pass their rows as ``boundary_rows``.
    """
    carryovers = _run_carries(
        staged_df if boundary_rows is None else boundary_rows, keys, value_col
    )
    joined_df = staged_df.join(F.broadcast(carryovers), [*keys, BLOCK_COLUMN], "left")
    run_pos_offset = F.when(F.col("run_no") == 1, F.col("_open_rows"))
    return joined_df.select(
        *staged_df.drop(*_RUN_COLUMNS).columns,
        (F.col("run_no") + F.coalesce("_closed_runs", F.lit(0))).alias("run_no"),
        (F.col("run_pos") + F.coalesce(run_pos_offset, F.lit(0)))
        .cast("long")
        .alias("run_pos"),
    )


def _boundary_key_rows(staged_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows for each block's first and last key, the only keys that can span blocks."""
    key = F.struct(*keys)
    first_rows = staged_df.filter(F.col("_row") == 1)
    boundary_keys = first_rows.groupBy(BLOCK_COLUMN).agg(
        F.array(F.min(key), F.max(key)).alias("edges")
    )
    return staged_df.join(
        F.broadcast(boundary_keys.select(F.inline("edges"))), list(keys), "left_semi"
    )


def _run_carries(
    staged_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """For each block that continues a key, count the runs already closed and the rows so far in the open run."""
    block_stats = staged_df.groupBy(*keys, BLOCK_COLUMN).agg(
        F.max("_row").alias("n_rows"),
        F.max("run_no").alias("n_runs"),
        F.max_by("run_pos", "_row").alias("n_tail"),
        F.min_by(value_col, "_row").alias("head"),
        F.max_by(value_col, "_row").alias("tail"),
    )
    key_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    preceding_blocks = _cumulative_frame(key_window, -1)
    has_prev_block = F.row_number().over(key_window) > 1
    with_offsets = block_stats.withColumns(
        {
            "has_earlier": has_prev_block,
            "joins": has_prev_block
            & F.col("head").eqNullSafe(F.lag("tail").over(key_window)),
            "offset": F.coalesce(F.sum("n_rows").over(preceding_blocks), F.lit(0)),
        }
    )
    n_new_runs = F.col("n_runs") - F.col("joins").cast("int")
    last_run_offset = F.when(
        n_new_runs > 0, F.col("offset") + F.col("n_rows") - F.col("n_tail")
    )
    open_run_length = F.when(
        F.col("joins"), F.col("offset") - F.max(last_run_offset).over(preceding_blocks)
    )
    n_closed_runs = F.sum(n_new_runs).over(preceding_blocks) - F.col("joins").cast(
        "int"
    )
    carryovers = with_offsets.withColumns(
        {"_closed_runs": n_closed_runs, "_open_rows": open_run_length}
    )
    return carryovers.filter("has_earlier").select(
        *keys, BLOCK_COLUMN, "_closed_runs", "_open_rows"
    )


def summarise_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    timestamp_col: str,
) -> DataFrame:
    """Return one row per run of equal ``value_col``, with ``run_no``, the value, ``n_rows`` and timestamps.

    ``first_at`` and ``last_at`` are the ``timestamp_col`` of the run's first and last rows. ``next_at`` is
    the next run's ``first_at``, or null for the last run.
    """
    # The summary needs only the first and last row of each run, so only those are materialised.
    endpoints = _number_runs_within_blocks(rows, keys, order_by, value_col).filter(
        (F.col("run_pos") == 1) | F.col("_is_last")
    )
    staged_df = materialize(
        endpoints.select(*keys, value_col, timestamp_col, *_RUN_COLUMNS)
    )
    numbered_df = _number_runs_across_blocks(
        staged_df, keys, value_col, _boundary_key_rows(staged_df, keys)
    )
    is_run_start = F.col("run_pos") == 1
    # Also emit each run's first row into the previous run's group, to get next_at without a self-join.
    run_offsets = F.when(is_run_start & (F.col("run_no") > 1), F.lit([0, 1])).otherwise(
        F.lit([0])
    )
    is_current_run = F.col("_back") == 0
    current_run_pos = F.when(is_current_run, F.col("run_pos"))
    return (
        numbered_df.withColumn("_back", F.explode(run_offsets))
        .groupBy(*keys, (F.col("run_no") - F.col("_back")).alias("run_no"))
        .agg(
            F.min_by(value_col, current_run_pos).alias(value_col),
            F.max(current_run_pos).alias("n_rows"),
            F.min_by(timestamp_col, current_run_pos).alias("first_at"),
            F.max_by(timestamp_col, current_run_pos).alias("last_at"),
            F.max(F.when(~is_current_run, F.col(timestamp_col))).alias("next_at"),
        )
    )


@dataclass(frozen=True)
class DebounceResult:
    """State transitions (``switches``) and the value and ``n_rows`` of each key's last run (``open_runs``)."""

    switches: DataFrame
    open_runs: DataFrame


def debounce(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    min_streak: int,
) -> DebounceResult:
    """Track a per-key state that changes only after ``min_streak`` consecutive rows with equal ``value_col``.

    A switch is a row that initialises or changes the state; ``switch_no`` numbers the switches from 1.
    The rows are sorted once, and only candidate switches and each block's last row are materialised.
    """
    if min_streak < 1:
        raise ValueError("a streak needs at least one row")
    staged_df = materialize(
        _candidate_switches(rows, keys, order_by, value_col, min_streak)
    )
    numbered_df = _number_runs_across_blocks(staged_df, keys, value_col)
    # Adjacent values within a segment (_stretch) differ, so treat each segment as a block of single-row runs.
    run_columns = {
        BLOCK_COLUMN: F.col("_stretch"),
        "_row": F.col("_nth"),
        "run_no": F.col("_nth"),
        "run_pos": F.lit(1),
    }
    confirmed_df = (
        numbered_df.filter(F.col("run_pos") == min_streak)
        .dropna(subset="_stretch")
        .withColumns(run_columns)
    )
    switches = _number_runs_across_blocks(confirmed_df, keys, value_col).filter(
        F.col("run_pos") == 1
    )
    last_run = F.max(
        F.struct("run_no", F.col("run_pos").alias("n_rows"), value_col)
    ).alias("_last")
    return DebounceResult(
        switches.select(*rows.columns, F.col("run_no").alias("switch_no")),
        numbered_df.groupBy(*keys)
        .agg(last_run)
        .select(*keys, f"_last.{value_col}", "_last.n_rows"),
    )


def _candidate_switches(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    min_streak: int,
) -> DataFrame:
    """Return each block's last row and its candidate switches, with segment ``_stretch`` and position ``_nth``.

    A block has two segments. The first is the start of its first run, which may complete a streak from
    an earlier block. The second holds the switches found by evaluating the rest of the block in isolation.
    """
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order_by)
    is_after_first_run = F.col("run_no") > 1
    confirmed_value = F.when(
        is_after_first_run & (F.col("run_pos") == min_streak), F.struct(value_col)
    )
    prev_state = F.last(confirmed_value, ignorenulls=True).over(
        _cumulative_frame(block_window, -1)
    )
    flags = {
        "_turns": confirmed_value.isNotNull() & ~confirmed_value.eqNullSafe(prev_state),
        "_ends": F.lead("_row").over(block_window).isNull(),
    }
    is_candidate = F.when(is_after_first_run, F.col("_turns")).otherwise(
        F.col("run_pos") <= min_streak
    )
    flagged_df = _number_runs_within_blocks(
        rows, keys, order_by, value_col
    ).withColumns(flags)
    return flagged_df.filter(is_candidate | F.col("_ends")).select(
        *rows.columns,
        *_RUN_COLUMNS,
        F.when(
            is_candidate, 2 * F.col(BLOCK_COLUMN) + is_after_first_run.cast("int")
        ).alias("_stretch"),
        F.greatest(
            F.count_if("_turns").over(_cumulative_frame(block_window, 0)), F.lit(1)
        ).alias("_nth"),
    )
