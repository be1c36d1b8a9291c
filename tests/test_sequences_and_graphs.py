"""Tests for the skew-resistant sequence and graph operators against reference implementations."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, collect_sorted_rows
from tidings.operators import graphs, sequences

pytestmark = pytest.mark.usefixtures("many_blocks")

INPUT_SCHEMA = "key string, pos int, value int"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows whose hot key has a constant run and a null run, each spanning several blocks."""
    rng = random.Random(5)
    hot_values = (
        [rng.choice([1, 2, None]) for _ in range(150)]
        + [7] * 260
        + [None] * 260
        + [rng.randrange(3) for _ in range(90)]
    )
    other_rows = [
        (key, pos, rng.choice([1, 2, None]))
        for key in "abyz"
        for pos in range(rng.randrange(1, 30))
    ]
    return sorted(
        [("hot", pos, value) for pos, value in enumerate(hot_values)] + other_rows,
        key=lambda row: row[:2],
    )


def shuffled(spark, rows):
    return make_df(spark, random.Random(1).sample(rows, len(rows)), INPUT_SCHEMA)


def reference_running_aggregate(rows, key, pos, agg_func):
    values = [
        value
        for row_key, row_pos, value in rows
        if row_key == key and row_pos <= pos and value is not None
    ]
    return agg_func(values) if values else None


def group_consecutive_runs(rows):
    for key, key_rows in itertools.groupby(rows, key=lambda row: row[0]):
        yield key, [
            list(run) for _, run in itertools.groupby(key_rows, key=lambda row: row[2])
        ]


@pytest.mark.parametrize("include_current", [True, False])
def test_running_max(spark, rows, include_current):
    result_df = sequences.with_running_max(
        shuffled(spark, rows), ["key"], ["pos"], "most", F.col("value"), include_current
    )
    expected = [
        (
            key,
            pos,
            reference_running_aggregate(
                rows, key, pos if include_current else pos - 1, max
            ),
        )
        for key, pos, _ in rows
    ]
    assert collect_sorted_rows(result_df, "key", "pos", "most") == expected


def test_running_sum(spark, rows):
    result_df = sequences.with_running_sum(
        shuffled(spark, rows), ["key"], ["pos"], "total", F.col("value")
    )
    assert collect_sorted_rows(result_df, "key", "pos", "total") == [
        (key, pos, reference_running_aggregate(rows, key, pos, sum))
        for key, pos, _ in rows
    ]


def test_runs_are_numbered_across_blocks(spark, rows):
    expected = [
        (key, row[1], run_no, run_pos)
        for key, runs in group_consecutive_runs(rows)
        for run_no, run in enumerate(runs, 1)
        for run_pos, row in enumerate(run, 1)
    ]
    numbered_df = sequences.with_runs(shuffled(spark, rows), ["key"], ["pos"], "value")
    assert (
        collect_sorted_rows(numbered_df, "key", "pos", "run_no", "run_pos") == expected
    )


def test_runs_are_summarised_across_blocks(spark, rows):
    expected = [
        (
            key,
            run_no,
            run[0][2],
            len(run),
            run[0][1],
            run[-1][1],
            next_run and next_run[0][1],
        )
        for key, runs in group_consecutive_runs(rows)
        for run_no, (run, next_run) in enumerate(zip(runs, [*runs[1:], None]), 1)
    ]
    summary_df = sequences.summarise_runs(
        shuffled(spark, rows), ["key"], ["pos"], "value", "pos"
    )
    assert collect_sorted_rows(summary_df) == expected


def test_hot_key_is_distributed_across_blocks(spark, rows):
    block_sizes_df = (
        sequences.partition_by_block(shuffled(spark, rows), ["key"], ["pos"])
        .groupBy("_block")
        .count()
    )
    assert max(size for _, size in block_sizes_df.collect()) < len(rows) / 4


def test_connected_components_of_chains_stars_and_cycles(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    chain = range(100, 400)
    star = range(1000, 1500)
    cycle = range(10, 15)
    edges = [
        *itertools.pairwise(chain),
        *((1250, leaf) for leaf in star),
        *itertools.pairwise([*cycle, 10]),
        (1, 1),
        (10, 11),
    ]
    assignments = collect_sorted_rows(
        graphs.connected_components(make_df(spark, edges, "a int, b int")),
        "component",
        "node",
    )
    components = [
        [node for _, node in members]
        for _, members in itertools.groupby(assignments, key=lambda row: row[0])
    ]
    assert components == [list(cycle), list(chain), list(star)]


@pytest.mark.parametrize("damping", [0.1, 0.85])
def test_pagerank_matches_closed_form_solution(spark, damping):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 5), (3, 2, 1), (3, 4, 2)]
    transition_matrix = np.zeros((6, 6))
    for origin, target, weight in edges:
        transition_matrix[origin, target] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(6) - damping * transition_matrix.T, np.full(6, (1 - damping) / 6)
    )
    ranks_df = graphs.pagerank(
        make_df(spark, [(node,) for node in range(6)], "node int"),
        make_df(spark, edges, "origin int, target int, weight int"),
        damping,
        tolerance=1e-10,
    )
    assert_same_rows(collect_sorted_rows(ranks_df), enumerate(expected.tolist()))
