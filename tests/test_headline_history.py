"""Test that headline history is correct across partitions and avoids unnecessary shuffles."""

import random
from itertools import groupby

import pytest

from tests.support import at, make_df, get_physical_plan, collect_sorted_rows
from tests.test_skew import shuffle_partition_sizes
from tidings.operators import sequences, stories
from tidings.sources.storage import materialize

pytestmark = pytest.mark.usefixtures("many_blocks")

OBSERVATIONS_SCHEMA = (
    "poll_id bigint, feed_pos bigint, entry_pos bigint, source string, link string, title string, "
    "fetched_at timestamp"
)


@pytest.fixture(scope="module")
def sightings():
    """Return synthetic observations in poll order. A third share one link, and some have no link or title."""
    rng = random.Random(3)

    def choose_link(poll_id):
        return (
            "advert"
            if poll_id % 3 == 0
            else rng.choice([None, "", *map(str, range(400))])
        )

    titles = ["a"] * 12 + ["A", "", None]
    return [
        (
            poll_id,
            0,
            0,
            rng.choice("st"),
            choose_link(poll_id),
            rng.choice(titles),
            at(poll_id),
        )
        for poll_id in range(6000)
    ]


def reference_history(observations):
    rows_with_link = sorted(
        (row for row in observations if row[4]), key=lambda row: row[3:5]
    )
    for key, rows in groupby(rows_with_link, lambda row: row[3:5]):
        runs = [
            (title, [row[6] for row in run])
            for title, run in groupby(rows, lambda row: row[5] or "")
        ]
        end_times = [timestamps[0] for _, timestamps in runs[1:]] + [None]
        for version, ((title, timestamps), end_time) in enumerate(
            zip(runs, end_times), 1
        ):
            yield *key, version, title, timestamps[0], end_time, len(timestamps)


def test_history_matches_reference_with_duplicates_and_missing_values(spark, sightings):
    entries_df = make_df(
        spark, [*sightings[::-1], *sightings[::7]], OBSERVATIONS_SCHEMA
    )
    assert collect_sorted_rows(stories.headline_history(entries_df)) == list(
        reference_history(sightings)
    )


def test_empty_input_returns_empty_history(spark):
    assert stories.headline_history(make_df(spark, [], OBSERVATIONS_SCHEMA)).isEmpty()


def test_keeps_observation_with_null_source_and_timestamp(spark):
    entries_df = make_df(
        spark, [(0, 0, 0, None, "l", None, None)] * 2, OBSERVATIONS_SCHEMA
    )
    assert collect_sorted_rows(stories.headline_history(entries_df)) == [
        (None, "l", 1, "", None, None, 1)
    ]


def test_deduplication_adds_no_extra_shuffle(spark, sightings, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        sequences,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    stories.headline_history(make_df(spark, sightings, OBSERVATIONS_SCHEMA))
    (plan,) = map(get_physical_plan, materialized_dfs)
    assert plan.count("Exchange") == 2 and "hashpartitioning" not in plan


def test_single_partition_links_are_not_shuffled_for_carry_over_state(spark):
    entries_df = make_df(
        spark,
        [(n, 0, 0, "s", f"link {n}", "a", at(n)) for n in range(6000)],
        OBSERVATIONS_SCHEMA,
    )
    history_df = stories.headline_history(entries_df)
    history_df.collect()
    *other_shuffle_sizes, versions_shuffle_size = sorted(
        map(
            sum,
            shuffle_partition_sizes(history_df._jdf.queryExecution().executedPlan()),
        )
    )
    assert sum(other_shuffle_sizes) < versions_shuffle_size / 5
