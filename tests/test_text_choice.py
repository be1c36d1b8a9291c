"""Test that text variants are labelled correctly in edge cases and computed once per article."""

import re

import pytest

from tests.support import make_df, get_physical_plan, collect_sorted_rows
from tidings.operators import evaluation
from tidings.operators.articles import SelectionConfig
from tidings.operators.scoring import RuleScorer

OBSERVATIONS_SCHEMA = "poll_id bigint, feed_pos bigint, entry_pos bigint, title string, summary string, link string"
UP, DOWN, FLAT = "BULLISH", "BEARISH", "NEUTRAL"

# Synthetic titles and summaries, with expected labels for: standard, title_only, uncut, no_markup.
CASES = [
    ("btc good", None, (UP, UP, UP, UP)),
    ("btc bad", "", (DOWN, DOWN, DOWN, DOWN)),
    (None, "btc good", (UP, FLAT, UP, UP)),
    ("btc", "1 < 2 > bad", (DOWN, FLAT, DOWN, DOWN)),
    ("btc", "<b>great</b>", (FLAT, FLAT, FLAT, UP)),
    ("btc good", "nothing else to say here terrible", (UP, UP, DOWN, UP)),
    ("btc", "<a href='somewhere else'>bad", (FLAT, FLAT, FLAT, DOWN)),
]


@pytest.mark.parametrize("inline_limit", [100, 1])
def test_handles_null_text_literal_angle_brackets_and_duplicates(
    spark, lexicon, inline_limit
):
    rows = [
        (1, 0, n, title, summary, str(n) if n else None)
        for n, (title, summary, _) in enumerate(CASES)
    ]
    rows += [
        *rows,
        (2, 0, 0, "btc good", "terrible", None),
        (2, 0, 1, None, None, None),
    ]
    entries = make_df(spark, rows, OBSERVATIONS_SCHEMA)
    scorer = RuleScorer(lexicon, inline_limit=inline_limit)
    result = evaluation.text_choice_effect(
        entries, scorer, SelectionConfig(summary_length=20)
    )
    transitions = [
        (variant, standard_label, label)
        for _, _, (standard_label, *labels) in CASES
        for variant, label in zip(("title_only", "uncut", "no_markup"), labels)
    ]
    assert collect_sorted_rows(result) == sorted(
        (*key, transitions.count(key)) for key in set(transitions)
    )


def test_empty_input_returns_no_rows(spark, scorer):
    assert evaluation.text_choice_effect(
        make_df(spark, [], OBSERVATIONS_SCHEMA), scorer
    ).isEmpty()


def test_summaries_are_truncated_once_and_not_copied_to_each_variant(spark, scorer):
    entries = make_df(spark, [(1, 0, 0, "btc", "good", "l")], OBSERVATIONS_SCHEMA)
    plan = get_physical_plan(evaluation.text_choice_effect(entries, scorer))
    assert len(re.findall(r"substring\([\w#.]*summary", plan)) == 1
    assert "summary" not in plan[: plan.index("Generate inline")]
