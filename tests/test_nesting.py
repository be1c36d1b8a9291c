"""Test stackless marker matching against a stack-based reference implementation."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.support import make_df
from tidings.functions import nesting

MARKERS_SCHEMA = "marks array<struct<at: int, name: string, step: int>>"


def reference_spans(markers):
    end_by_start, stacks = {}, defaultdict(list)
    for pos, name, step in markers:
        if step == nesting.WHOLE:
            end_by_start[pos] = pos
        elif step == nesting.OPENS:
            end_by_start[pos] = None
            stacks[name].append(pos)
        elif stacks[name]:
            end_by_start[stacks[name].pop()] = pos
    return list(end_by_start.items())


def random_markers(spark, names):
    rng = random.Random(1)
    steps = (1, 1, 1, 0, -1, -1, -1)
    rows = [
        ([(pos, rng.choice(names), rng.choice(steps)) for pos in range(n % 40)],)
        for n in range(400)
    ]
    return make_df(spark, rows, MARKERS_SCHEMA)


def test_spans_match_per_name_stack_reference(spark):
    spans_df = random_markers(spark, "abc").withColumn(
        "spans", nesting.spans(F.col("marks"))
    )
    for markers, spans in spans_df.collect():
        assert [(span.at, span.end) for span in spans] == reference_spans(markers)


def test_outermost_spans_exclude_nested_spans(spark):
    outermost_col = nesting.outermost_spans(nesting.spans(F.col("marks")))
    for markers, actual in (
        random_markers(spark, "a").withColumn("outer", outermost_col).collect()
    ):
        spans = reference_spans(markers)
        expected = [
            pos
            for pos, _ in spans
            if not any(start < pos < (end or 0) for start, end in spans)
        ]
        assert [span.at for span in actual] == expected
