"""Tests for detecting duplicate feed documents. All feeds are synthetic."""

import random
from datetime import datetime, timezone

from tests.support import make_df, get_physical_plan, collect_sorted_rows
from tests.test_commit_streams import NUMBERS_SCHEMA, collect_batches, create_commits
from tidings import schemas
from tidings.operators import feeds, messages, repeats
from tidings.operators.articles import SelectionConfig
from tidings.sources.tables import Table
from tidings.sources.topics import FolderTopic
from tidings.streaming.collector import Collector, Poller
from tidings.streaming.commits import CommitStream
from tidings.streaming.job import TRIGGER_AVAILABLE_NOW, await_completion

FETCHES_SCHEMA = "poll_id bigint, feed_pos bigint, source string, body string"
NOON = datetime(2025, 3, 16, 12, tzinfo=timezone.utc)


def test_duplicate_flags_match_set_based_reference(spark, many_blocks):
    rng, seen, expected = random.Random(2), set(), []
    rows = [
        (poll_id, pos, f"feed {pos % 4}", rng.choice([None, "", *"abcdefgh"]))
        for poll_id in range(12)
        for pos in range(6)
    ]
    for row in rows:
        expected.append((*row, row[3] is not None and row[2:] in seen))
        seen.add(row[2:])
    batch_rows = rng.sample([*rows[6:], *rows[6:12]], len(rows))
    flagged_df = repeats.with_repeat_flag(
        make_df(spark, batch_rows, FETCHES_SCHEMA),
        make_df(spark, rows[:6], FETCHES_SCHEMA),
    )
    assert collect_sorted_rows(flagged_df) == sorted(
        [*expected[6:], *expected[6:12]], key=lambda row: row[:2]
    )
    assert "hashpartitioning" not in get_physical_plan(flagged_df)
    assert repeats.clear_repeated_bodies(make_df(spark, [], FETCHES_SCHEMA)).isEmpty()


def test_batch_is_compared_only_with_commit_from_same_run(spark, tmp_path):
    previous_commits = []

    def record_previous_commit(batch_df, previous_df):
        previous_commits.append(previous_df and collect_sorted_rows(previous_df))
        return batch_df

    stream = CommitStream(
        Table(spark, str(tmp_path / "table"), NUMBERS_SCHEMA),
        1,
        2,
        compare=record_previous_commit,
    )
    create_commits(tmp_path / "table", range(4))
    collect_batches(stream.resumed(str(tmp_path)), tmp_path)
    create_commits(tmp_path / "table", range(4, 7))
    assert collect_batches(stream.resumed(str(tmp_path)), tmp_path) == [
        (2, [4, 5]),
        (3, [6]),
    ]
    assert previous_commits == [None, [(2,)], None, [(5,)]]


def test_collector_skips_unchanged_documents_until_restart(spark, tmp_path):
    root = str(tmp_path)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    parsed_keys = []
    polls = Poller(spark, root).table

    def append_poll(poll_id, *titles):
        bodies = (f"<rss><item><title>{title}</title></item></rss>" for title in titles)
        rows = [
            (poll_id, pos, f"feed {pos}", body, None, NOON)
            for pos, body in enumerate(bodies)
        ]
        polls.append(make_df(spark, rows, schemas.SNAPSHOTS_SCHEMA), poll_id)

    def record_and_parse(snapshots):
        parsed_keys.extend(
            collect_sorted_rows(snapshots.dropna(subset="body"), "poll_id", "feed_pos")
        )
        return feeds.parse_entries(snapshots)

    for poll_id, title in enumerate(["bitcoin up", "bitcoin up", "bitcoin down"], 1):
        append_poll(poll_id, title, "gold flat")
    collector = Collector(spark, root, topic, reader=record_and_parse)
    stream = CommitStream(polls, 1, max_commits=1)
    await_completion(collector.start(stream, TRIGGER_AVAILABLE_NOW))
    assert parsed_keys == [(1, 0), (1, 1), (3, 0)]
    append_poll(4, "bitcoin down", "gold flat")
    await_completion(
        Collector(spark, root, topic, SelectionConfig(["bitcoin", "gold"])).start(
            stream, TRIGGER_AVAILABLE_NOW
        )
    )
    assert collect_sorted_rows(collector.poll_counts()) == [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 1),
    ]
    published_titles = collect_sorted_rows(messages.read_fields(topic.read()), "title")
    assert published_titles == [("bitcoin down",), ("bitcoin up",), ("gold flat",)]
