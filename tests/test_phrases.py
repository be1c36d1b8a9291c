"""Tests for emoji and phrase handling in the rule scorer. All texts and valences are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    append_parquet_file,
    make_df,
    make_message,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.test_scoring import ARTICLES_SCHEMA, reference_tokens
from tidings import schemas
from tidings.operators import scoring
from tidings.operators.phrases import Phrasebook
from tidings.operators.scoring import RuleScorer
from tidings.sources import lists
from tidings.sources.datasets import Dataset
from tidings.streaming.job import TRIGGER_AVAILABLE_NOW, await_completion
from tidings.streaming.scorer import ArchiveWriter

EMOJI = [
    *lists.DEFAULT_EMOJI,
    ("🙌🙌🙌", "not bad"),
    ("#\ufe0f\u20e3", "tag"),
    ("\\o/", "great!"),
    ("🙈", ""),
]
PHRASES = [
    *lists.DEFAULT_PHRASES,
    ("of a kind", "word", 1.0),
    ("crash", "word", 0.5),
    ("a+b (c.d", "word", 2.0),
    ("isn't it", None, None),
    ("very " * 11 + "good", "word", 4.0),
]

SCORING_CASES = [
    (None, 0, 0, 0.0),
    ("looks good", 0, 0, 0.4588),
    ("btc📈\ufe0fnow", 1, 0, 0.3612),
    ("💎🙌", 1, 0, 0.6124),
    ("💎\ufe0f🙌", 1, 0, 0.0),
    ("is not bad", 0, 1, 0.296),
    ("is NOT BAD", 0, 1, 0.4466),
    ("is NOT bad", 0, 1, 0.296),
    ("not, bad; not bad", 0, 2, 0.5267),
    ("🙌🙌🙌", 1, 1, 0.296),
    ("despite a deficit", 0, 1, 0.1027),
    ("whether or not bad", 0, 1, -0.5423),
    ("kind of good", 0, 1, 0.4033),
    ("cannot be good", 0, 1, -0.357),
    ("isn't it good", 0, 1, 0.4588),
    ("panic and loss followed", 0, 1, -0.6597),
    ("\\o/", 1, 0, 0.6476),
    ("crash", 0, 1, 0.128),
]


def phrasebook(spark, emoji=EMOJI, phrases=PHRASES, **options):
    tables = lists.create_entry_list(
        spark, emoji, schemas.EMOJI_SCHEMA
    ), lists.create_entry_list(spark, phrases, schemas.PHRASES_SCHEMA)
    return Phrasebook(*tables, **options)


@pytest.fixture(scope="module")
def phrase_scorer(spark, lexicon):
    return RuleScorer(lexicon, phrasebook=phrasebook(spark))


def greedy_longest_match(sequence, entries):
    """Yield (slice, is_match) for each longest matching entry or single unmatched element."""
    pos = 0
    while pos < len(sequence):
        length = max(
            (
                len(entry)
                for entry in entries
                if sequence[pos : pos + len(entry)] == entry
            ),
            default=0,
        )
        yield slice(pos, pos + max(length, 1)), length > 0
        pos += max(length, 1)


def reference_phrase_parse(content):
    expanded_text = ""
    n_emoji = 0
    follows_emoji = False
    for span, is_match in greedy_longest_match(content, dict(EMOJI)):
        if not (follows_emoji and content[span] == "\ufe0f"):
            expanded_text += (
                f" {dict(EMOJI)[content[span]]} " if is_match else content[span]
            )
            n_emoji = n_emoji + is_match
            follows_emoji = is_match
    tokens = reference_tokens(expanded_text)
    spans = list(
        greedy_longest_match(
            [token.lower() for token in tokens],
            [phrase.split() for phrase, *_ in PHRASES],
        )
    )
    return (
        expanded_text,
        n_emoji,
        [" ".join(tokens[span]) for span, _ in spans],
        sum(matched for _, matched in spans),
    )


def test_scores_match_expected_values(spark, phrase_scorer):
    articles = make_df(
        spark,
        [(n, title, None) for n, (title, *_) in enumerate(SCORING_CASES)],
        ARTICLES_SCHEMA,
    )
    scored_df = phrase_scorer.with_score(articles.checkpoint())
    actual = collect_sorted_rows(
        scored_df, "n", "title", "n_emoji", "n_phrases", "score"
    )
    assert [row[1:] for row in actual] == SCORING_CASES
    assert "Python" not in get_physical_plan(
        scored_df
    ) and "Exchange" not in get_physical_plan(scored_df)


@pytest.mark.parametrize(
    "inline_limit", [1000, 2], ids=["inlined lists", "joined lists"]
)
def test_phrase_parsing_matches_reference_implementation(spark, inline_limit):
    rng = random.Random(4)
    fragments = [
        *(entry[0] for entry in EMOJI + PHRASES),
        *"a kind of not very 🙌 \ufe0f # İ".split(),
        "very " * 7,
    ]

    def random_fragment():
        return rng.choice([str, str, str.upper])(rng.choice(fragments)) + rng.choice(
            ["", " ", " ", ", ", "\xa0"]
        )

    texts = ["".join(random_fragment() for _ in range(n % 12)) for n in range(600)]
    texts_df = make_df(spark, enumerate(texts), "n int, content string")
    parsed_df = phrasebook(spark, inline_limit=inline_limit).with_reading(
        texts_df, "reading", F.col("content")
    )
    actual = collect_sorted_rows(
        parsed_df.select("n", "reading.*"),
        "n",
        "text",
        "n_emoji",
        "tokens",
        "n_phrases",
    )
    assert [row[1:] for row in actual] == list(map(reference_phrase_parse, texts))


def test_text_with_many_matches_is_not_truncated(spark, phrase_scorer):
    articles = make_df(
        spark, [(0, "x", "🚀 whether or not " * 50_000 + "terrible")], ARTICLES_SCHEMA
    )
    assert collect_sorted_rows(
        phrase_scorer.judge(articles), "n_emoji", "n_phrases", "sentiment"
    ) == [(50_000, 50_000, "BEARISH")]


def test_empty_and_blank_lists_do_not_affect_scores(spark, lexicon, scorer):
    articles = make_df(
        spark,
        [(n, title, "good") for n, (title, *_) in enumerate(SCORING_CASES)],
        ARTICLES_SCHEMA,
    )
    blank_phrasebook = phrasebook(spark, [], [(None, "word", 1.0), (" ", "word", 1.0)])
    scored_df = RuleScorer(lexicon, phrasebook=blank_phrasebook).with_score(articles)
    assert_same_rows(
        collect_sorted_rows(scored_df, "n", "score"),
        collect_sorted_rows(scorer.with_score(articles), "n", "score"),
    )


def test_streaming_scores_match_batch(spark, tmp_path, phrase_scorer):
    messages = [
        make_message(n, {"id": f"{n:02d}", "title": title})
        for n, (title, *_) in enumerate(SCORING_CASES)
    ]
    append_parquet_file(tmp_path / "topic", messages, schemas.MESSAGES_SCHEMA)
    stream_df = Dataset(
        spark, str(tmp_path / "topic"), schemas.MESSAGES_SCHEMA
    ).stream()
    job = ArchiveWriter(spark, str(tmp_path))
    await_completion(
        job.start(
            scoring.score_messages(stream_df, phrase_scorer), TRIGGER_AVAILABLE_NOW
        )
    )
    actual = [
        round(score, 4)
        for _, score in collect_sorted_rows(job.read(), "id", "sentiment_score")
    ]
    assert actual == [score for *_, score in SCORING_CASES]
