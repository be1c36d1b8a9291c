"""Tests that the seen-ID index scans and shuffles only the data a batch needs."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_df, get_physical_plan, collect_sorted_rows
from tests.test_commit_streams import OBSERVATIONS_SCHEMA, register_new_rows
from tidings.sources.tables import Table
from tidings.streaming.seen import SeenIndex


def make_id_range_df(spark, *bounds):
    return spark.range(*bounds).select(
        F.col("id").cast("string").alias("id"), F.lit(0).alias("place")
    )


def count_scanned_rows(node):
    """Return the total number of rows output by the file scans of an executed plan."""
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return count_scanned_rows(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return count_scanned_rows(node.plan())
    if node_type == "FileSourceScanExec":
        return node.metrics().apply("numOutputRows").value()
    return sum(
        count_scanned_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_small_lookup_scans_only_matching_pages(spark, tmp_path):
    index = SeenIndex(spark, str(tmp_path))
    index.seed(make_id_range_df(spark, 300_000))
    known_df = index.known_among(make_id_range_df(spark, 299_980, 300_010), [0])
    assert sorted(row.id for row in known_df.collect()) == [
        str(n) for n in range(299_980, 300_000)
    ]
    assert (
        0 < count_scanned_rows(known_df._jdf.queryExecution().executedPlan()) <= 30_000
    )


def test_merged_ids_are_read_once_and_stored_in_sorted_ranges(
    spark, tmp_path, monkeypatch
):
    plans, original_append = [], Table.append

    def append_spy(table, df, commit_number):
        plans.append(get_physical_plan(df))
        original_append(table, df, commit_number)

    monkeypatch.setattr(Table, "append", append_spy)
    index = SeenIndex(spark, str(tmp_path))
    for batch_id, bounds in enumerate([(0, 60_000), (50_000, 110_000)]):
        with index.admitting(make_id_range_df(spark, *bounds), batch_id, ["place"]):
            pass
    assert len(plans) == 2 and not any("rangepartitioning" in plan for plan in plans)
    files = Path(index.table.commit(2).path.removeprefix("file:")).glob("*.parquet")
    slot_ranges = sorted(pq.read_table(file)["slot"].to_pylist() for file in files)
    slots = [slot for slot_range in slot_ranges for slot in slot_range]
    assert len(slot_ranges) > 1 and len(slots) == 110_000
    assert all(previous < current for previous, current in pairwise(slots))


def test_known_ids_are_dropped_without_reshuffling_batch(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    index = SeenIndex(spark, str(tmp_path))
    index.seed(make_id_range_df(spark, 2))
    with index.admitting(
        make_df(spark, [("1", 0), ("2", 1)], OBSERVATIONS_SCHEMA), 0, ["place"]
    ) as new_df:
        assert collect_sorted_rows(new_df) == [("2", 1)]
        assert "SortMergeJoin" not in get_physical_plan(
            new_df
        ) and "LeftAnti, BuildRight" in get_physical_plan(new_df)


def test_empty_batches_and_null_ids_do_not_corrupt_index(spark, tmp_path):
    index = SeenIndex(spark, str(tmp_path))
    assert register_new_rows(index, [], 0) == []
    assert register_new_rows(index, [(None, 1), (None, 1), ("", 3), ("", 2)], 1) == [
        (None, 1),
        ("", 2),
    ]
    assert register_new_rows(index, [], 2) == []
    assert register_new_rows(index, [(None, 1), ("", 4), ("a", 5)], 3) == [
        (None, 1),
        ("a", 5),
    ]
    assert collect_sorted_rows(index.table.read_commits(4), "id") == [("",), ("a",)]
