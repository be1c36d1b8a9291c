import math
import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    LEXICON,
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tidings import schemas
from tidings.functions import text
from tidings.functions.valence import Thresholds
from tidings.operators import custom_scoring
from tidings.operators.custom_scoring import CustomScorer
from tidings.operators.scoring import RuleScorer
from tidings.sources import lists

ARTICLES_SCHEMA = "n int, title string, summary string"

SCORING_CASES = [
    (None, 0.0, "NEUTRAL"),
    ("", 0.0, "NEUTRAL"),
    ("holds meeting!!", 0.0, "NEUTRAL"),
    ("looks good", 0.4588, "BULLISH"),
    ("looks bad", -0.5423, "BEARISH"),
    ("looks very good", 0.5095, "BULLISH"),
    ("very much good", 0.5070, "BULLISH"),
    ("is slightly bad", -0.4951, "BEARISH"),
    ("is not good", -0.3570, "BEARISH"),
    ("isn't good", -0.3570, "BEARISH"),
    ("isn’t good", 0.4588, "BULLISH"),
    ("not very good", -0.4013, "BEARISH"),
    ("looks GREAT", 0.6940, "BULLISH"),
    ("LOOKS GREAT", 0.6124, "BULLISH"),
    ("was good but now terrible", -0.6705, "BEARISH"),
    ("posts gains!!", 0.4738, "BULLISH"),
    ("posts gains!!!!!!", 0.5673, "BULLISH"),
    ("may crash??", -0.5204, "BEARISH"),
    ("good crash!!!", 0.0, "NEUTRAL"),
    ("fine :)", 0.4588, "BULLISH"),
    ("(ÓTIMO)", 0.5423, "BULLISH"),
    ("edgeup", 0.0500, "BULLISH"),
    ("edgelow", 0.0499, "NEUTRAL"),
]

WHITESPACE_PATTERN = "[\t-\r \x85\xa0  -     　]+"


def reference_tokens(content):
    raw_tokens = filter(None, re.split(WHITESPACE_PATTERN, content))
    return [
        (
            token
            if len(token.strip(string.punctuation)) < 3
            else token.strip(string.punctuation)
        )
        for token in raw_tokens
    ]


def reference_valences(content):
    """Apply the scoring rules token by token, yielding (position, word, valence) per sentiment word."""
    entries = {token: (kind, value) for token, kind, value in LEXICON}
    tokens = reference_tokens(content)
    words = [token.lower() for token in tokens]
    emphasis = [
        0.733 * (token.isupper() and not all(map(str.isupper, tokens)))
        for token in tokens
    ]
    for pos, word in enumerate(words):
        kind, valence = entries.get(word, (None, 0))
        if kind != "word":
            continue
        valence += math.copysign(emphasis[pos], valence)
        for prev_pos, distance_weight in zip(range(pos - 1, -1, -1), (1, 0.95, 0.9)):
            kind, value = entries.get(words[prev_pos], (None, 0))
            if kind == "modifier":
                valence += (
                    distance_weight
                    * (value + emphasis[prev_pos])
                    * (-1 if valence < 0 else 1)
                )
            elif kind == "negator" or (kind is None and "n't" in words[prev_pos]):
                valence *= -0.74
        if "but" in words:
            valence *= 0.5 if pos < words.index("but") else 1.5
        yield pos, word, valence


def reference_score(content):
    total = sum(valence for _, _, valence in reference_valences(content))
    if abs(total) <= 1e-9:
        return 0.0
    n_question_marks = content.count("?")
    boost = 0.292 * min(content.count("!"), 4) + (
        0.96
        if n_question_marks > 3
        else 0.18 * n_question_marks * (n_question_marks > 1)
    )
    total += math.copysign(boost, total)
    return round(total / math.sqrt(total * total + 15), 4)


@pytest.fixture(scope="module")
def word_salad():
    rng = random.Random(7)
    words = [token for token, _, _ in LEXICON] + [
        "but",
        "don't",
        "the",
        "42",
        "İ",
        "a.b",
        "--",
        "ß",
    ]

    def random_token():
        word = rng.choice([str, str, str.upper, str.title])(rng.choice(words))
        return (
            rng.choice(["", "", "", '"', "("])
            + word
            + rng.choice(["", "", "", "!", "?", "..."])
        )

    return [
        "".join(
            random_token() + rng.choice(" \t\n\xa0 ") for _ in range(rng.randrange(14))
        )
        for _ in range(1500)
    ]


def test_scores_match_expected_values(spark, scorer):
    articles = make_df(
        spark,
        [(n, title, None) for n, (title, _, _) in enumerate(SCORING_CASES)],
        ARTICLES_SCHEMA,
    )
    actual = collect_sorted_rows(
        scorer.judge(articles), "n", "sentiment_score", "sentiment"
    )
    assert [(round(score, 4), label) for _, score, label in actual] == [
        row[1:] for row in SCORING_CASES
    ]


@pytest.mark.parametrize(
    "inline_limit", [1000, 3], ids=["inlined lexicon", "joined lexicon"]
)
def test_rule_scorer_matches_reference_implementation(
    spark, lexicon, word_salad, inline_limit
):
    scorer = RuleScorer(lexicon, inline_limit=inline_limit)
    articles = make_df(
        spark,
        [(n, None, content) for n, content in enumerate(word_salad)],
        ARTICLES_SCHEMA,
    )
    valences = scorer.with_valences(articles).select("n", F.inline("valences"))
    expected = [
        (n, *word)
        for n, content in enumerate(word_salad)
        for word in reference_valences(content)
    ]
    assert_same_rows(
        collect_sorted_rows(valences, "n", "pos", "token", "valence"), expected
    )
    assert_same_rows(
        collect_sorted_rows(scorer.with_score(articles), "n", "score"),
        enumerate(map(reference_score, word_salad)),
    )


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text("ab_.'!:) \t\xa0É🚀", max_size=12), min_size=30, max_size=60))
def test_tokenizer_matches_reference_implementation(spark, contents):
    tokens_df = make_df(spark, enumerate(contents), "n int, content string").select(
        "n", text.tokens(F.col("content"))
    )
    assert [tokens for _, tokens in sorted(tokens_df.collect())] == list(
        map(reference_tokens, contents)
    )


def test_long_text_is_not_truncated(spark, scorer):
    articles = make_df(
        spark, [(0, "x", "filler " * 100_000 + "terrible")], ARTICLES_SCHEMA
    )
    assert collect_sorted_rows(scorer.judge(articles), "sentiment") == [("BEARISH",)]


def test_scoring_runs_once_without_python_udfs_or_shuffle(spark, scorer):
    articles = spark.range(3).select(
        F.col("id").cast("string").alias("title"), F.lit("").alias("summary")
    )
    plan = get_physical_plan(
        scorer.judge(articles).filter(F.col("sentiment") == "BEARISH")
    )
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_thresholds_are_configurable_and_inclusive(spark):
    scores = make_df(spark, [(0.3,), (0.2999,), (-0.1,), (-0.0999,)], "score double")
    labels = scores.select(Thresholds(0.3, -0.1).label(F.col("score")))
    assert [row[0] for row in labels.collect()] == [
        "BULLISH",
        "NEUTRAL",
        "BEARISH",
        "NEUTRAL",
    ]
    with pytest.raises(ValueError):
        Thresholds(0.1, 0.1)


def test_missing_or_empty_lexicon_is_rejected(spark):
    for lexicon in (None, make_df(spark, [], schemas.LEXICON_SCHEMA)):
        with pytest.raises(ValueError):
            RuleScorer(lexicon)


def test_tsv_lexicon_includes_default_modifiers_and_negators(spark, tmp_path):
    path = tmp_path / "words.tsv"
    path.write_text("Good\t2.0\t0.5\t[2, 2]\nno\t-1.2\nnot a line\n")
    scorer = RuleScorer(lists.read_lexicon(spark, str(path)))
    scored_df = scorer.with_score(
        make_df(spark, [(0, "very good", None), (1, "no good", None)], ARTICLES_SCHEMA)
    )
    assert collect_sorted_rows(scored_df, "n", "score") == [(0, 0.5095), (1, -0.357)]


def test_custom_scorer_errors_are_isolated_per_row(spark):
    titles = ["0.5", "oops", "-0.05", "nan", None]
    scored_df = CustomScorer(lambda: float).judge(
        make_df(
            spark, [(n, title, None) for n, title in enumerate(titles)], ARTICLES_SCHEMA
        )
    )
    assert [
        (round(score, 4), *rest)
        for _, score, *rest in collect_sorted_rows(
            scored_df.drop("title", "summary"),
            "n",
            "sentiment_score",
            "sentiment",
            "failed",
        )
    ] == [
        (0.5, "BULLISH", False),
        (0.0, "NEUTRAL", True),
        (-0.05, "BEARISH", False),
        (0.0, "NEUTRAL", True),
        (0.0, "NEUTRAL", False),
    ]


def test_custom_scorer_setup_error_fails_job(spark):
    def failing_setup():
        raise ImportError("no such scorer")

    with pytest.raises(Exception, match="no such scorer"):
        CustomScorer(failing_setup).judge(
            make_df(spark, [(0, "good", None)], ARTICLES_SCHEMA)
        ).collect()


def test_vader_adapter_returns_compound_score(monkeypatch):
    # Stub the VADER package, since it is not a project dependency.
    class FakeVaderModule:
        class SentimentIntensityAnalyzer:
            def polarity_scores(self, content):
                return {"pos": 1.0, "compound": len(content) / 10}

    monkeypatch.setattr(
        custom_scoring.importlib, "import_module", lambda name: FakeVaderModule
    )
    assert custom_scoring.setup_vader()("four") == 0.4
