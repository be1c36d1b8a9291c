"""Test partitioned debouncing against a row-by-row reference state machine."""

import random

import pytest

from tests.support import make_df, collect_sorted_rows
from tidings.operators import sequences

INPUT_SCHEMA = "key string, pos bigint, value string"


def reference_debounce(rows, streak):
    transitions, states, runs = [], {}, {}
    for key, pos, value in rows:
        previous_value, run_length = runs.get(key, (value, 0))
        runs[key] = value, run_length + 1 if value == previous_value else 1
        history = states.setdefault(key, [])
        if runs[key][1] == streak and history[-1:] != [value]:
            history.append(value)
            transitions.append((key, pos, value, len(history)))
    return sorted(transitions), sorted((key, *run) for key, run in runs.items())


@pytest.mark.parametrize(
    ("streak", "n_blocks"), [(1, 8), (2, 1), (3, 8), (3, 60), (7, 60)]
)
def test_debounce_matches_reference_regardless_of_partition_count(
    spark, configure, streak, n_blocks
):
    configure({"spark.sql.shuffle.partitions": str(n_blocks)})
    rng = random.Random(streak)
    runs = [
        [rng.choice(["up", "down", None])] * rng.choice([1, 1, 2, 3, 4, 9])
        for _ in range(60)
    ]
    values_by_key = {
        "hot": sum(runs, []),
        "steady": ["up"] * 30,
        "wavering": ["up", "down"] * 8,
        "lone": ["up"],
    }
    rows = [
        (key, pos, value)
        for key, values in values_by_key.items()
        for pos, value in enumerate(values)
    ]
    df = make_df(spark, rng.sample(rows, len(rows)), INPUT_SCHEMA)
    result = sequences.debounce(df, ["key"], ["pos"], "value", streak)
    assert (
        collect_sorted_rows(result.switches),
        collect_sorted_rows(result.open_runs),
    ) == reference_debounce(rows, streak)


def test_debounce_handles_empty_input_and_rejects_zero_streak(spark):
    empty_df = make_df(spark, [], INPUT_SCHEMA)
    result = sequences.debounce(empty_df, ["key"], ["pos"], "value", 3)
    assert result.switches.isEmpty() and result.open_runs.isEmpty()
    with pytest.raises(ValueError, match="at least one row"):
        sequences.debounce(empty_df, ["key"], ["pos"], "value", 0)
