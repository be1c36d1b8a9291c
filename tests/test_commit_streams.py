"""Tests for commit streams and the seen-ID deduplication index."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    append_parquet_file,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.test_skew import max_partition_share
from tidings.sources import storage
from tidings.sources.file_log import FileLog
from tidings.sources.tables import Table
from tidings.streaming.commits import CommitStream
from tidings.streaming.job import await_completion
from tidings.streaming.seen import SeenIndex, deduplicate_by_id

NUMBERS_SCHEMA = "n int"
OBSERVATIONS_SCHEMA = "id string, place int"


def create_commits(table_dir, commit_ids):
    """Write completed commits without Spark, each containing its commit ID as the only row."""
    for commit_id in commit_ids:
        attempt_dir = table_dir / f"{commit_id:010d}" / "part-0a"
        append_parquet_file(attempt_dir, [(commit_id,)], NUMBERS_SCHEMA)
        (attempt_dir / "_SUCCESS").touch()


def collect_batches(stream, checkpoint_dir):
    batches = []
    stream.drain(
        str(checkpoint_dir),
        lambda df, batch_id: batches.append(
            (batch_id, [n for (n,) in collect_sorted_rows(df)])
        ),
    )
    return batches


@pytest.fixture
def stream(spark, tmp_path):
    return CommitStream(
        Table(spark, str(tmp_path / "table"), NUMBERS_SCHEMA), first=1, max_commits=2
    )


def test_commits_are_read_once_in_order_in_bounded_batches(stream, tmp_path):
    assert collect_batches(stream, tmp_path) == []
    create_commits(tmp_path / "table", [1, 2, 3, 5])
    doubled_stream = stream.transform(lambda df: df.select(F.col("n") * 2))
    assert collect_batches(doubled_stream, tmp_path) == [(0, [2, 4]), (1, [6])]
    create_commits(tmp_path / "table", [4])
    assert collect_batches(stream, tmp_path) == [(2, [4, 5])]


def test_failed_batch_is_retried_with_same_commits(stream, tmp_path):
    create_commits(tmp_path / "table", [1])
    with pytest.raises(ValueError):
        stream.drain(str(tmp_path), lambda df, batch_id: int("stopped"))
    create_commits(tmp_path / "table", [2])
    assert collect_batches(stream, tmp_path) == [(0, [1]), (1, [2])]


@pytest.mark.parametrize(
    "torn, expected", [("begun", [(1, [3])]), ("done", [(0, [1, 2]), (1, [3])])]
)
def test_partially_written_checkpoint_loses_no_commits(
    spark, stream, tmp_path, torn, expected
):
    create_commits(tmp_path / "table", [1, 2])
    collect_batches(stream, tmp_path)
    create_commits(tmp_path / "table", [3])
    storage.write_note(spark, str(tmp_path / torn), "0 1")
    assert collect_batches(stream, tmp_path) == expected


def test_commit_is_not_read_until_success_marker_exists(stream, tmp_path):
    abandoned_dir, attempt_dir = (
        tmp_path / "table" / "0000000001" / name for name in ("part-0a", "part-0b")
    )
    append_parquet_file(abandoned_dir, [(9,)], NUMBERS_SCHEMA)
    for n in range(3):
        append_parquet_file(attempt_dir, [(n,)], NUMBERS_SCHEMA)
        assert collect_batches(stream, tmp_path) == [] and stream.table.commits() == []
    (attempt_dir / "_SUCCESS").touch()
    assert collect_batches(stream, tmp_path) == [(0, [0, 1, 2])]


def test_file_listing_per_trigger_does_not_grow_with_commit_count(
    spark, tmp_path, monkeypatch
):
    listing_sizes = {}
    original_statuses = storage.statuses
    for n_commits in (10, 1000):
        table_dir = tmp_path / str(n_commits)
        create_commits(table_dir, range(n_commits + 1))
        storage.write_note(
            spark, str(table_dir / "done"), f"7 {n_commits - 1} {n_commits}\n"
        )

        def spy_statuses(spark, path, pattern):
            listing_sizes.setdefault(n_commits, []).append(
                len(list(Path(path).rglob("*")))
            )
            return original_statuses(spark, path, pattern)

        monkeypatch.setattr(storage, "statuses", spy_statuses)
        assert collect_batches(
            CommitStream(Table(spark, str(table_dir), NUMBERS_SCHEMA)), table_dir
        ) == [(8, [n_commits])]
    assert listing_sizes[10] == listing_sizes[1000]


def test_file_log_commits_are_atomic_for_native_spark_readers(spark, tmp_path):
    log = FileLog(spark, str(tmp_path / "log"), NUMBERS_SCHEMA)
    batches = []

    def process_available_batches():
        writer = log.stream().writeStream.foreachBatch(
            lambda df, batch_id: batches.append(collect_sorted_rows(df))
        )
        await_completion(
            writer.option("checkpointLocation", str(tmp_path / "reader"))
            .trigger(availableNow=True)
            .start()
        )

    abandoned_dir = log.write(
        make_df(spark, [(1,), (2,)], NUMBERS_SCHEMA).repartition(2), 0
    )
    attempt_dir = shutil.copytree(abandoned_dir, tmp_path / "log" / "again")
    process_available_batches()
    assert batches == [] and log.read().isEmpty()
    log.commit(str(attempt_dir), 0)
    log.append(make_df(spark, [(9,)], NUMBERS_SCHEMA), 0)
    process_available_batches()
    assert batches == [collect_sorted_rows(log.read())] == [[(1,), (2,)]]
    with pytest.raises(RuntimeError, match="another checkpoint"):
        log.append(make_df(spark, [(9,)], NUMBERS_SCHEMA), 5)


def register_new_rows(index, rows, batch_id):
    with index.admitting(
        make_df(index.spark, rows, OBSERVATIONS_SCHEMA), batch_id, ["place"]
    ) as new_df:
        return collect_sorted_rows(new_df)


def test_index_deduplication_matches_python_set(spark, tmp_path, few_state_stores):
    rng, seen_ids = random.Random(5), {"1", "2"}
    SeenIndex(spark, str(tmp_path)).seed(
        make_df(spark, [("1",), ("2",), ("2",), (None,)], "id string")
    )
    for batch_id in range(7):
        index = SeenIndex(spark, str(tmp_path), broadcast_ids=batch_id % 2 * 1000)
        index.seed(
            spark.range(1).select(
                F.raise_error("read again").cast("string").alias("id")
            )
        )
        rows = [(str(rng.randrange(80)), position) for position in range(30)]
        expected = [
            (None, 7),
            *(
                row
                for row in rows
                if row[0] not in seen_ids and not seen_ids.add(row[0])
            ),
        ]
        batch_rows = rng.sample([*rows, *rows[:5], (None, 7), (None, 7)], 37)
        assert register_new_rows(index, batch_rows, batch_id) == [
            expected[0],
            *sorted(expected[1:]),
        ]
    assert register_new_rows(index, batch_rows, batch_id) == [
        expected[0],
        *sorted(expected[1:]),
    ]
    assert {
        row.id for row in index.table.read_commits(0, 4, 6, 7).collect()
    } == seen_ids


def test_failed_batch_ids_are_not_marked_as_seen(spark, tmp_path):
    index = SeenIndex(spark, str(tmp_path))
    with pytest.raises(OSError), index.admitting(
        make_df(spark, [("a", 1)], OBSERVATIONS_SCHEMA), 0, ["place"]
    ):
        raise OSError("broker down")
    assert not index.has(0) and register_new_rows(index, [("a", 1)], 0) == [("a", 1)]


def test_missing_index_raises_instead_of_emitting_duplicates(spark, tmp_path):
    with pytest.raises(LookupError):
        register_new_rows(SeenIndex(spark, str(tmp_path)), [("a", 1)], 3)


def test_small_batch_lookup_uses_predicate_pushdown_on_large_index(spark, tmp_path):
    index = SeenIndex(spark, str(tmp_path))
    index.seed(spark.range(100_000).select(F.col("id").cast("string")))
    known_df = index.known_among(
        make_df(spark, [("5",), ("99999",), ("new",), (None,)], "id string"), [0]
    )
    assert collect_sorted_rows(known_df) == [("5",), ("99999",)]
    assert "PushedFilters: [In(slot" in get_physical_plan(
        known_df
    ) and "hashpartitioning" not in get_physical_plan(known_df)


def test_deduplication_avoids_hot_key_skew_and_python_udfs(spark, many_blocks):
    position = F.col("id")
    skewed_df = spark.range(24_000, numPartitions=4).select(
        F.md5(F.when(position % 3 == 0, 0).otherwise(position).cast("string")).alias(
            "id"
        ),
        position.alias("place"),
    )
    deduplicated_df = deduplicate_by_id(skewed_df, ["place"])
    assert max_partition_share(deduplicated_df) < 0.2
    assert "Python" not in get_physical_plan(
        deduplicated_df
    ) and "Arrow" not in get_physical_plan(deduplicated_df)
