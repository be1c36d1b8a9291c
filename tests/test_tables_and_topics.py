from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock, call
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tests.support import START, make_df, collect_sorted_rows
from tidings import schemas
from tidings.sources import storage, tables, topics
from tidings.sources.tables import Table
from tidings.sources.topics import FolderTopic, KafkaTopic

PAIRS_SCHEMA = "name string, n int"


def test_keyed_table_supports_upserts_and_time_travel(spark, tmp_path):
    table = Table(spark, str(tmp_path), PAIRS_SCHEMA, ["name"])
    assert collect_sorted_rows(table.read()) == []
    table.replace(make_df(spark, [("a", 1), ("b", 1)], PAIRS_SCHEMA))
    table.append(make_df(spark, [("b", 2), ("c", 2)], PAIRS_SCHEMA))
    table.append(make_df(spark, [("c", None)], PAIRS_SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2), ("c", None)]
    assert collect_sorted_rows(table.read(before=2)) == [("a", 1), ("b", 2), ("c", 2)]
    table.replace(make_df(spark, [("z", 9)], PAIRS_SCHEMA))
    assert collect_sorted_rows(table.read()) == [("z", 9)]
    assert len(table.superseded()) == 3


def test_updates_are_compacted_into_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "UPDATES_PER_SNAPSHOT", 1)
    table = Table(spark, str(tmp_path), PAIRS_SCHEMA, ["name"])
    for n, name in enumerate("abab"):
        table.append(make_df(spark, [(name, n)], PAIRS_SCHEMA))
    assert [commit.is_full for commit in table.commits()] == [False, False, True, False]
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 3)]


def test_append_is_idempotent_and_rejects_batch_from_another_checkpoint(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), PAIRS_SCHEMA)
    for batch_id in (0, 1, 1):
        table.append(make_df(spark, [("a", batch_id)], PAIRS_SCHEMA), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]
    with pytest.raises(RuntimeError, match="another checkpoint"):
        table.append(make_df(spark, [("a", 5)], PAIRS_SCHEMA), 0)


def test_read_ignores_uncommitted_writes(spark, tmp_path):
    table = Table(spark, str(tmp_path), PAIRS_SCHEMA)
    table.replace(make_df(spark, [("kept", 1)], PAIRS_SCHEMA))
    with pytest.raises(Exception, match="lost executor"):
        table.replace(
            spark.range(1).select(
                F.raise_error("lost executor").cast("string").alias("name"),
                F.lit(1).alias("n"),
            )
        )
    # Simulate a writer that stopped before creating the _SUCCESS marker.
    no_marker_writer = make_df(spark, [("torn", 2)], PAIRS_SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(str(tmp_path / "0000000001" / "full-abc"))
    assert collect_sorted_rows(table.read()) == [("kept", 1)]


def test_removes_only_staging_dirs_created_inside_context(spark):
    def get_staging_dir(df):
        return Path(urlsplit(df.inputFiles()[0]).path).parent

    outside_dir = get_staging_dir(storage.materialize(spark.range(1)))
    with storage.temporary_staging_dirs(spark):
        inside_dir = get_staging_dir(storage.materialize(spark.range(1)))
    assert outside_dir.exists() and not inside_dir.exists()
    assert str(outside_dir).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("root", [None, "", " "])
def test_missing_root_is_rejected(root):
    with pytest.raises(ValueError):
        storage.join_path(root, "sentiment")


def test_folder_topic_assigns_unique_increasing_offsets_per_partition(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    assert topic.read().isEmpty()
    for batch_id in (0, 1, 1):
        topic.publish(
            spark.range(0, 6, 1, 2).select(F.lit(bytes([batch_id])).alias("value")),
            batch_id,
        )
    messages = collect_sorted_rows(
        topic.read(), "msg_offset", "msg_partition", "msg_value", "msg_key"
    )
    assert [value for _, _, value, _ in messages] == [b"\0"] * 6 + [b"\1"] * 6
    assert len({row[:2] for row in messages}) == 12 and not any(
        key for *_, key in messages
    )


def test_kafka_options(spark):
    topic = topics.open_topic(spark, "kafka://one:9092,two:9092/news")
    assert topic.reader_options("latest") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "news",
        "startingOffsets": "latest",
    }
    assert KafkaTopic(
        spark, "one:9092", "news", {"kafka.retries": "9"}
    ).writer_options() == {
        "kafka.bootstrap.servers": "one:9092",
        "topic": "news",
        "kafka.acks": "all",
        "kafka.retries": "9",
        "kafka.max.block.ms": "5000",
    }
    rate_limited = topics.open_topic(
        spark, "kafka://one:9092/news?maxOffsetsPerTrigger=5"
    )
    assert (
        rate_limited.name,
        rate_limited.reader_options("latest")["maxOffsetsPerTrigger"],
    ) == ("news", "5")
    with pytest.raises(ValueError):
        topics.open_topic(spark, "kafka://one:9092")
    with pytest.raises(ValueError):
        topic.reader_options("soon")


def test_kafka_records_are_converted_to_messages_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    converted = topics.from_kafka_rows(
        make_df(spark, [(None, b"{}", "news", 3, 7, START)], schema)
    )
    assert converted.dtypes == make_df(spark, [], schemas.MESSAGES_SCHEMA).dtypes
    assert collect_sorted_rows(converted) == [(3, 7, "news", None, b"{}", START)]


def test_next_number_does_not_check_every_commit(spark, tmp_path, monkeypatch):
    for commit_number in (*range(40), 41):
        commit_dir = tmp_path / f"{commit_number:010d}" / "part-0a"
        commit_dir.mkdir(parents=True)
        if commit_number < 40:
            (commit_dir / "_SUCCESS").touch()
    exists_calls, original_exists = [], storage.exists
    monkeypatch.setattr(
        storage,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    assert Table(spark, str(tmp_path), PAIRS_SCHEMA).next_number() == 40
    assert len(exists_calls) <= 2


def test_writer_finds_next_commit_number_without_listing_files(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), PAIRS_SCHEMA)
    table.append(make_df(spark, [("a", 0)], PAIRS_SCHEMA))
    monkeypatch.setattr(Table, "commits", None)
    with monkeypatch.context() as patch:
        patch.setattr(storage, "find", None)
        table.append(make_df(spark, [("b", 1)], PAIRS_SCHEMA), 1)
        assert table.next_number() == 2
    assert collect_sorted_rows(table.read_commits(1)) == [("b", 1)]


def test_partitioned_table_rewrites_affected_partitions_and_preserves_partitioning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "UPDATES_PER_SNAPSHOT", 2)
    schema = f"{PAIRS_SCHEMA}, day int"
    table = Table(spark, str(tmp_path), schema, ["name"], partition_by="day")
    table.replace(make_df(spark, [("a", 0, 1), ("b", 0, 2), ("c", 0, 2)], schema))
    for n in range(1, 5):
        table.append(make_df(spark, [("b", n, 2)], schema))
        assert collect_sorted_rows(table.read()) == [
            ("a", 0, 1),
            ("b", n, 2),
            ("c", 0, 2),
        ]
    partition_dirs = [
        sorted(path.name for path in Path(urlsplit(commit.path).path).glob("day=*"))
        for commit in table.commits()
    ]
    assert partition_dirs == [
        ["day=1", "day=2"],
        ["day=2"],
        ["day=2"],
        ["day=1", "day=2"],
        ["day=2"],
    ]


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = storage.IterationCheckpointer()
    state = spark.range(1)
    paths = []
    for _ in range(3):
        state = checkpointer.advance(state.withColumn("id", F.col("id") + 1))
        paths.append(Path(urlsplit(state.inputFiles()[0]).path).parent)
    assert [path.exists() for path in paths] == [
        False,
        False,
        True,
    ] and collect_sorted_rows(state) == [(3,)]


def test_kafka_publish_passes_messages_and_options_to_connector(spark):
    messages = Mock()
    topic = KafkaTopic(spark, "one:9092", "news")
    topic.publish(messages, 7)
    assert (
        messages.mock_calls
        == call.write.format("kafka")
        .options(**topic.writer_options())
        .save()
        .call_list()
    )
